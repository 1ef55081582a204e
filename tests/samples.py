"""Small test tables. All data is synthetic, including the malformed cells and lines."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from auscult.clinical import CLINICAL_COLUMNS, CLINICAL_TYPES, FEATURE_COLUMNS
from auscult.sources.tables import SCHEMAS

NAN = float("nan")
START = datetime(2024, 1, 31, 23, 30, 0, 123456, tzinfo=UTC)
VALID_CSV_LINE = "63,1,4,145,233,1,2,150,0,2.3,3,0,6,0"

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", tz="UTC"),
    "array<double>": pa.list_(pa.float64()),
    "array<array<double>>": pa.list_(pa.list_(pa.float64())),
}

EDGE_CASE_VALUES = [
    *(None, "", "?", " ? ", "\t", "??"),
    *(
        "1",
        "1.0",
        "001",
        "+1",
        "1.000E+00",
        "3.",
        ".5",
        "-0",
        "-0.0",
        "2.50",
        "4",
        "44",
        "7",
        "-9",
        "1e-999",
    ),
    *(
        " 3\t",
        "\x0b6\x0c",
        "2\r\n",
        "3\xa0",
        "3\N{LINE SEPARATOR}",
        "3\x85",
        "3\x00",
        "1 2",
    ),
    *("999999999999999", "1e15", "1E20", "1e999", "-1e999", "1" * 400),
    *(
        "1,5",
        "3d",
        "2f",
        "0x1A",
        "NaN",
        "Infinity",
        "inf",
        "３",
        "1_0",
        "1.2.3",
        ".",
        "-",
        "e5",
        "1e",
        '"1"',
    ),
    *("Typical", " NORMAL ", "ATÍPICA", "a  typical", "unknown", "it's", "x" * 5000),
]


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in SCHEMAS[table_name].items()
        }
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each table as a single Parquet file and return the data directory."""
    for table_name, rows in tables.items():
        write_table(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


def append_table_file(data_dir: Path, table_name: str, rows: list[dict]) -> str:
    """Append a Parquet file to a multi-file table and return the data directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    write_table(
        table_dir / f"{len(list(table_dir.glob('*.parquet'))):04d}.parquet",
        table_name,
        rows,
    )
    return str(data_dir)


def exam(exam_id: int, **values) -> dict:
    """Build a complete exam row with typical default values. Also valid as an intake exam."""
    defaults = dict(
        zip(
            CLINICAL_COLUMNS,
            [63.0, 1, 4, 145.0, 233.1, 1, 2, 150.0, 0, 0.1, 3, 0.0, 6, 0],
        )
    )
    timestamps = dict.fromkeys(("examined_at", "loaded_at", "sent_at"), START)
    return {"exam_id": exam_id, "site_id": 1, **timestamps, **defaults, **values}


def make_sheet_row(row_id: int, exam_id: int | None, **values) -> dict:
    defaults = dict(zip(CLINICAL_COLUMNS, VALID_CSV_LINE.split(",")))
    return {
        "row_id": row_id,
        "exam_id": exam_id,
        "site_id": 2,
        "saved_at": START,
        **defaults,
        **values,
    }


def make_csv_line_rows(file_name: str, lines: list[str]) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": i, "landed_at": START, "line": line}
        for i, line in enumerate(lines, 1)
    ]


def make_outcome_row(
    outcome_id: int, exam_id: int, target: int | None, days: int = 0
) -> dict:
    return {
        "outcome_id": outcome_id,
        "exam_id": exam_id,
        "confirmed_at": START + timedelta(days),
        "target": target,
    }


def make_score_log_row(
    case_id: int, model_name: str, label: int | None, prediction: int | None, **values
) -> dict:
    defaults = {"site_id": 1, "scored_at": START, "probability": [0.2] * 5}
    return (
        {
            "case_id": case_id,
            "model_name": model_name,
            "label": label,
            "prediction": prediction,
        }
        | defaults
        | values
    )


def make_released_model_row(model_id: int, **values) -> dict:
    rng = random.Random(model_id)
    model = {
        "model_id": model_id,
        "cp_codes": [4.0, 3.0, 2.0],
        "thal_codes": [3.0, 7.0, 6.0],
        "slope_codes": [2.0, 1.0],
        "means": [54.0, 130.0, 240.0, 150.0, 1.0],
        "stddevs": [9.0, 17.0, 50.0, 22.0, 1.2],
        "intercepts": [rng.gauss(0, 1) for _ in range(5)],
        **values,
    }
    n_slots = len(model["cp_codes"] + model["thal_codes"] + model["slope_codes"]) + 8
    return {
        "weights": [[rng.gauss(0, 1) for _ in range(n_slots)] for _ in range(5)],
        **model,
    }


def generate_random_exams(
    count: int, seed: int = 0, first_id: int = 0, gap_rate: float = 0.0
) -> list[dict]:
    """Generate exams with class-dependent features. A third share one site; a few have invalid codes and outliers."""
    rng = random.Random(seed)
    exams = []
    for exam_id in range(first_id, first_id + count):
        target = rng.choice([0, 0, 0, 1, 1, 2, 3, 4])
        examined_at = START + timedelta(
            days=rng.choice([0, 0, 1, 29, 60, 61]), minutes=rng.choice([0, 29, 30])
        )
        row = exam(
            exam_id,
            site_id=rng.choice(
                [1, 1, 1, 2, 3, 2**60 + 1, None, 99, rng.randrange(100, 130)]
            ),
            examined_at=rng.choice([examined_at] * 9 + [None]),
            loaded_at=START + timedelta(days=rng.randrange(6)),
            sent_at=examined_at + timedelta(days=rng.choice([0, 0, 40])),
            age=float(rng.choice([rng.randint(30, 70) + 2 * target] * 30 + [0, 120])),
            sex=int(rng.random() < 0.5 + target / 10),
            cp=rng.choice([1, 2, 3, 4] * 8 + [4] * 6 * target + [9, 44]),
            trestbps=float(rng.choice([10 * rng.randint(11, 15)] * 30 + [0, 310])),
            chol=rng.gauss(240, 50),
            fbs=rng.randrange(2),
            restecg=rng.randrange(3),
            thalach=float(int(rng.gauss(165 - 12 * target, 15))),
            exang=int(rng.random() < 0.2 + target / 8),
            oldpeak=max(-0.0, int(rng.gauss(8 * target, 7)) / 10),
            slope=rng.choice([1, 2, 3] * 8 + [-9]),
            ca=float(rng.randrange(4)),
            thal=rng.choice([3, 3, 6, 7] + [7] * target),
            target=target,
        )
        for name, data_type in CLINICAL_TYPES.items():
            if rng.random() < gap_rate:
                row[name] = rng.choice([None, NAN]) if data_type == "double" else None
        exams.append(row)
    return exams


def _make_edge_case_csv_lines() -> list[dict]:
    fields = VALID_CSV_LINE.split(",")
    values = [
        cell for cell in EDGE_CASE_VALUES if cell is not None and "\n" not in cell
    ]
    edge_case_lines = [
        ",".join([*fields[:i], value, *fields[i + 1 :]])
        for value in values
        for i in (0, 6, 13)
    ]
    header = ",".join(CLINICAL_COLUMNS)
    bom = "\N{BYTE ORDER MARK}"
    malformed = [
        header,
        bom + header.upper(),
        "",
        " \r",
        "\xa0",
        "," * 13,
        "," * 14,
        VALID_CSV_LINE.replace(",", ";"),
    ]
    malformed += [
        VALID_CSV_LINE[:-2],
        VALID_CSV_LINE * 2,
        f'"{VALID_CSV_LINE}"',
        bom + VALID_CSV_LINE,
        "#" + VALID_CSV_LINE,
        "1," * 9000,
    ]
    well_formed = [
        ",".join(str(row[name]) for name in CLINICAL_COLUMNS)
        for row in generate_random_exams(150, seed=5)
    ]
    return [
        *make_csv_line_rows("fields.csv", edge_case_lines),
        *make_csv_line_rows(
            "Fields.csv",
            [
                VALID_CSV_LINE,
                VALID_CSV_LINE,
                VALID_CSV_LINE + "\r",
                VALID_CSV_LINE[:-1] + "7",
                VALID_CSV_LINE + ".5",
            ],
        ),
        *make_csv_line_rows("a b/ü=1.csv", malformed),
        *make_csv_line_rows("", well_formed),
    ]


def _make_edge_case_score_log(rng: random.Random) -> list[dict]:
    rows = []
    for case_id in range(120):
        label = rng.choice([0, 0, 1, 2, 3, 4, None])
        for model_name in rng.sample(["a", "B", "b", "é"], rng.randint(1, 4)):
            probs = [
                rng.choice([0.0, 0.1, 0.3, 0.7, 1.0, rng.random()]) for _ in range(5)
            ]
            invalid_probs = [
                None,
                [],
                probs[:4],
                [*probs, 0.0],
                [*probs[:4], None],
                [NAN, *probs[1:]],
            ]
            rows.append(
                make_score_log_row(
                    case_id,
                    model_name,
                    rng.choice([label] * 9 + [1]),
                    rng.choice([label, label, 0, 1, 3, None]),
                    site_id=rng.choice([1, 1, 2, 99, None, rng.randrange(100, 130)]),
                    scored_at=START + timedelta(days=rng.choice([0, 1, 4, 5, 29, 91])),
                    probability=rng.choice([probs] * 24 + invalid_probs),
                )
            )
    rows += [make_score_log_row(500 + i, "healthy only", 0, 0) for i in range(3)] + [
        make_score_log_row(600, "never usable", None, None)
    ]
    rows += [make_score_log_row(700, name, 1, 1) for name in ("twin 1", "twin 2")]
    return rows + rng.sample(rows, 40) + [rows[0]] * 150


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build all tables with missing values, duplicates, ties, unmatched keys and malformed numeric strings."""
    rng = random.Random(1)
    intake = generate_random_exams(150, seed=2, first_id=390, gap_rate=0.03)
    intake += [
        exam(900, cp=2.5, thal=NAN),
        exam(901, cp=-0.0, slope=None),
        exam(902, cp=0.0, age=1e200, chol=-1e150),
    ]
    intake += [
        exam(903, **dict.fromkeys(FEATURE_COLUMNS)),
        *(exam(910 + i, site_id=7) for i in range(12)),
    ]
    outcomes = [
        make_outcome_row(
            i,
            rng.randrange(380, 560),
            rng.choice([0, 1, 2, 3, 4, None]),
            rng.randrange(3),
        )
        for i in range(250)
    ]
    sheet_rows = [
        make_sheet_row(
            row_id,
            rng.choice([None, 5, rng.randrange(350, 450)]),
            site_id=rng.choice([2, None]),
            saved_at=START + timedelta(rng.randrange(3)),
            **{
                name: rng.choice(EDGE_CASE_VALUES)
                for name in rng.sample(CLINICAL_COLUMNS, rng.choice([0, 1, 14]))
            },
        )
        for row_id in range(200)
    ]
    sheet_rows += [
        make_sheet_row(1000 + i, 1000 + i, cp=cell, thal=cell)
        for i, cell in enumerate(EDGE_CASE_VALUES)
    ]
    aliases = [
        ("cp", "typical", 1),
        ("cp", "atípica", 2),
        ("cp", "44", 4),
        ("cp", "7", 5),
        ("thal", "normal", 3),
    ]
    aliases += [("slope", "normal", 1), ("thal", "1", 6), ("thal", "2.50", 3)]
    sites = [
        (1, "Nord, Haus 1", "Ås"),
        (2, "Süd", "Ås"),
        (3, "Süd", None),
        (4, "No exams", "ås"),
    ]
    sites += [(2**60 + 1, "Far", "")]
    return {
        "exams": generate_random_exams(400, gap_rate=0.01),
        "csv_lines": _make_edge_case_csv_lines(),
        "sheet_rows": sheet_rows,
        "intake_exams": intake + rng.sample(intake, 30) + [intake[0]] * 90,
        "outcomes": outcomes + rng.sample(outcomes, 40),
        "score_log": _make_edge_case_score_log(rng),
        "released_models": [
            make_released_model_row(2),
            make_released_model_row(
                7, cp_codes=[0.0, 2.5, 4.0, 1.0], stddevs=[9.0, 0.0, 50.0, 22.0, 1.2]
            ),
            make_released_model_row(-1, thal_codes=[]),
            make_released_model_row(3, intercepts=[0.0] * 5, weights=[[0.0] * 16] * 5),
        ],
        "code_aliases": [
            dict(zip(SCHEMAS["code_aliases"], alias)) for alias in aliases
        ],
        "sites": [dict(zip(SCHEMAS["sites"], site)) for site in sites],
    }


def make_learnable_tables() -> dict[str, list[dict]]:
    """Build enough exams to evaluate a model, including missing values, duplicates and codes that occur only once."""
    exams = generate_random_exams(3000, seed=3, gap_rate=0.01)
    exams += [row | {"exam_id": -1 - i} for i, row in enumerate(exams[:40])]
    exams += [
        row | {"thal": 100 + i}
        for i, row in enumerate(generate_random_exams(15, seed=4, first_id=2**62))
    ]
    lines = [
        ",".join(
            "?" if row[name] is None else str(row[name]) for name in CLINICAL_COLUMNS
        )
        for row in exams
    ]
    lines += [
        ",".join(CLINICAL_COLUMNS),
        "",
        VALID_CSV_LINE[:-2],
        VALID_CSV_LINE[:-1] + "7",
        VALID_CSV_LINE + ".5",
    ]
    return {"exams": exams, "csv_lines": make_csv_line_rows("exams.csv", lines)}


def make_empty_tables() -> dict[str, list[dict]]:
    """Build empty tables, except for `released_models`, which always has at least one row."""
    return {name: [] for name in SCHEMAS} | {
        "released_models": [make_released_model_row(1)]
    }


def make_constant_tables() -> dict[str, list[dict]]:
    """Build tables with zero-variance exams: a single class and a single value per feature."""
    return make_empty_tables() | {
        "exams": [exam(exam_id) for exam_id in range(30)] + [exam(30, chol=NAN)],
        "csv_lines": make_csv_line_rows("same.csv", [VALID_CSV_LINE] * 30),
        "sheet_rows": [make_sheet_row(1, 1)],
        "intake_exams": [exam(100), exam(101, age=20.0, cp=1)],
        "outcomes": [make_outcome_row(1, 100, 0)],
        "score_log": [
            make_score_log_row(case_id, "only", 0, 0) for case_id in range(3)
        ],
    }
