"""Schemas and batch and streaming readers for the input tables.

A data folder holds each table as ``<name>.parquet``, either a single file or a folder of files. A table that a job has
stored there under ``<name>``, such as a snapshot or the landed CSV lines, takes precedence in both kinds of read.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from auscult.clinical import (
    CATEGORICAL_COLUMNS,
    CLINICAL_COLUMNS,
    CLINICAL_TYPES,
    FEATURE_COLUMNS,
)
from auscult.functions.missing import is_complete
from auscult.functions.names import quoted
from auscult.runtime import create_local_dataframe
from auscult.sources.files import Folder
from auscult.sources.stored import StoredTable, read_published

FILES_PER_BATCH_SETTING = "spark.auscult.stream.maxFilesPerBatch"
DEFAULT_FILES_PER_BATCH = 10_000

LOCAL_RELEASES = "own_releases"

SCHEMAS: Mapping[str, Mapping[str, str]] = {
    "exams": {
        "exam_id": "bigint",
        "site_id": "bigint",
        "examined_at": "timestamp",
        "loaded_at": "timestamp",
        **CLINICAL_TYPES,
    },
    "csv_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "landed_at": "timestamp",
        "line": "string",
    },
    "sheet_rows": {
        "row_id": "bigint",
        "exam_id": "bigint",
        "site_id": "bigint",
        "saved_at": "timestamp",
        **dict.fromkeys(CLINICAL_COLUMNS, "string"),
        "remark": "string",
    },
    "intake_exams": {
        "exam_id": "bigint",
        "site_id": "bigint",
        "examined_at": "timestamp",
        "sent_at": "timestamp",
        **dict.fromkeys(FEATURE_COLUMNS, "double"),
    },
    "outcomes": {
        "outcome_id": "bigint",
        "exam_id": "bigint",
        "confirmed_at": "timestamp",
        "target": "int",
    },
    "score_log": {
        "case_id": "bigint",
        "model_name": "string",
        "site_id": "bigint",
        "scored_at": "timestamp",
        "label": "int",
        "prediction": "int",
        "probability": "array<double>",
    },
    "released_models": {
        "model_id": "bigint",
        **{f"{name}_codes": "array<double>" for name in CATEGORICAL_COLUMNS},
        "means": "array<double>",
        "stddevs": "array<double>",
        "intercepts": "array<double>",
        "weights": "array<array<double>>",
    },
    "code_aliases": {"column_name": "string", "spelling": "string", "code": "int"},
    "sites": {"site_id": "bigint", "site_name": "string", "area": "string"},
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in column_types.items()
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema, so that a missing column raises an error instead of being read as null."""
    if StoredTable(spark, f"{data_dir}/{name}").exists():
        return read_published(spark, data_dir, name)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_complete_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exams that have all 14 clinical values, for use in analysis and training."""
    return read_table(spark, data_dir, "exams").filter(is_complete(CLINICAL_COLUMNS))


def read_intake_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the intake exams, deduplicated by ``exam_id``."""
    return read_table(spark, data_dir, "intake_exams").dropDuplicates(["exam_id"])


def read_released_models(
    spark: SparkSession, data_dir: str, releases_dir: str | None = None
) -> DataFrame:
    """Union the delivered models with the local releases in ``releases_dir``, which defaults to ``data_dir``."""
    dfs = [create_local_dataframe(spark, [], to_ddl(SCHEMAS["released_models"]))]
    if Folder(spark, data_dir).has("released_models.parquet"):
        dfs = [read_table(spark, data_dir, "released_models")]
    if (
        local_releases := StoredTable(
            spark, f"{releases_dir or data_dir}/{LOCAL_RELEASES}"
        )
    ).exists():
        if (
            conflict := local_releases.read()
            .join(dfs[0], "model_id", "left_semi")
            .first()
        ):
            raise ValueError(
                f"model {conflict.model_id} was released here, but one with that id has been delivered too"
            )
        dfs.append(local_releases.read())
    return reduce(
        DataFrame.unionByName, (df.select(*SCHEMAS["released_models"]) for df in dfs)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, out_dir: str
) -> DataFrame:
    """Read a table as a file stream, for a job that checkpoints to ``out_dir``.

    Delivered files are picked up as they arrive. For a stored table, a run reads only the parts committed at startup.
    """
    files_per_batch = spark.conf.get(
        FILES_PER_BATCH_SETTING, str(DEFAULT_FILES_PER_BATCH)
    )
    # By default Spark skips files a week older than the newest one. Raise maxFileAge to include late deliveries.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    table = StoredTable(spark, f"{data_dir}/{name}")
    marker_folder = Folder(spark, f"{out_dir}/_followed")
    if parts := [part.name for part in table.folder.current_parts()]:
        if "key" in table.notes() and len(parts) > 1:
            raise ValueError(
                f"rows of {table.folder.path} have been changed in place, which a stream can't follow"
            )
        _validate_append_only(marker_folder, name, parts[0])
        reader = reader.schema(read_published(spark, data_dir, name).schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(f"{table.folder.path}/{{{','.join(parts)}}}")
    if not Folder(spark, data_dir).has(f"{name}.parquet"):
        raise FileNotFoundError(f"there is no table {name} in {data_dir}")
    _validate_append_only(marker_folder, name, "delivered")
    # The file source rejects a plain path to a single file, but a glob works for both files and folders.
    return reader.schema(to_ddl(SCHEMAS[name])).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )


def _validate_append_only(marker_folder: Folder, name: str, first_part: str) -> None:
    """Record the table's first part and raise if it later changes, since a stream treats every new file as new rows."""
    if not marker_folder.has(name):
        marker_folder.write_text(name, first_part)
    elif marker_folder.read_text(name) != first_part:
        raise ValueError(
            f"the table {name} has been replaced since the stream began; give it a new output folder"
        )
