"""Tests for stored tables and for jobs that must be safe to interrupt and rerun."""

import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from auscult.plans import (
    explore,
    features,
    features_sql,
    profile,
    quality,
    relations,
    upkeep,
    upkeep_sql,
)
from auscult.runtime import create_local_dataframe
from auscult.sources.stored import KeyedTable, StoredTable, read_published
from tests import samples
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    to_sorted_rows,
    run_sql,
    stop_before_commit,
)


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_local_dataframe(spark, pairs, "id int, text string")


def test_retried_batch_overwrites_previous_attempt(spark, rows, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.append(rows((1, "a")), batch=0)
    table.append(rows((2, "lost")), batch=1)
    table.append(rows((2, "b")), batch=1)
    assert to_sorted_rows(table.read()) == [(1, "a"), (2, "b")]
    table.replace(table.read().filter("id = 2"))
    assert to_sorted_rows(table.read()) == [(2, "b")]
    assert len(table.folder.obsolete_paths()) == 3


def test_failed_or_rejected_write_leaves_table_unchanged(spark, rows, tmp_path):
    def assert_no_null_text(df):
        assert df.filter("text IS NULL").isEmpty()

    table = StoredTable(spark, str(tmp_path), check=assert_no_null_text)
    table.replace(rows((1, "a")))
    with pytest.raises(AssertionError):
        table.replace(rows((1, None)))
    with pytest.raises(Exception, match="task failed"):
        table.replace(
            spark.range(3).select(
                "id", F.raise_error("task failed").cast("string").alias("text")
            )
        )
    assert to_sorted_rows(table.read()) == [(1, "a")]
    assert (
        to_sorted_rows(table.replace(rows((2, "b"))))
        == to_sorted_rows(table.read())
        == [(2, "b")]
    )


def test_compaction_preserves_upsert_results(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], max_parts=3)
    expected = {}
    for batch in [0, 1, 2, 3, 3, 4, 5]:
        changes = {
            batch % 3: f"from {batch}",
            None: f"null key {batch}",
            10 + batch: None,
        }
        table.upsert(rows(*changes.items()), batch)
        expected |= changes
        assert sorted(to_sorted_rows(table.read()), key=str) == sorted(
            expected.items(), key=str
        )
        assert len(table.folder.current_parts()) <= 3


def test_deleted_keys_remain_deleted_until_upserted_again(spark, rows, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/keyed", ["id"], max_parts=2)
    table.upsert(rows((1, "a"), (2, "b"), (3, "c")), step=1)
    table.upsert(rows((2, "kept")), remove=rows((1, None), (2, None)), step=2)
    assert to_sorted_rows(read_published(spark, str(tmp_path), "keyed")) == [
        (2, "kept"),
        (3, "c"),
    ]
    table.upsert(rows(), remove=rows((3, None)), step=3)
    assert to_sorted_rows(table.read()) == [(2, "kept")]
    assert len(table.folder.current_parts()) == 2 and table.notes()["step"] == 3
    table.upsert(rows((1, "back")))
    assert to_sorted_rows(read_published(spark, str(tmp_path), "keyed")) == [
        (1, "back"),
        (2, "kept"),
    ]


def test_small_upserts_are_compacted_without_rewriting_large_base_part(
    spark, rows, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["id"], max_parts=8)
    table.upsert(
        spark.range(20_000).selectExpr("int(id) AS id", "md5(string(id)) AS text")
    )
    (base_part,) = table.folder.current_parts()
    for batch in range(40):
        table.upsert(
            rows((batch % 25, f"from {batch}")),
            remove=rows((19_999, None)) if batch == 0 else None,
        )
        parts = KeyedTable(spark, str(tmp_path), ["id"]).folder.current_parts()
        assert (
            parts[0] == base_part and len(parts) <= 8 and parts[-1].batch == batch + 1
        )
    assert table.read().count() == 19_999
    changed = table.read().filter("text LIKE 'from%'").collect()
    assert dict(changed) == {batch % 25: f"from {batch}" for batch in range(40)}


def test_append_compaction_does_not_duplicate_interrupted_or_retried_batches(
    spark, rows, tmp_path
):
    table = StoredTable(spark, f"{tmp_path}/log", max_parts=2)
    for batch in range(4):
        with stop_before_commit("log"):
            table.append(rows((batch, "stopped")), batch)
        for text in ("replaced", "kept"):
            table.append(rows((batch, text)), batch)
    assert to_sorted_rows(table.read()) == [(batch, "kept") for batch in range(4)]
    assert len(table.folder.current_parts()) == 2


def test_chained_incremental_jobs_with_late_data_match_full_refresh(spark, tmp_path):
    tables = samples.make_edge_case_tables()
    out_dir = tmp_path / "out"
    feeds = {name: tables[name] for name in ("intake_exams", "outcomes")}
    late_load_time = samples.START + timedelta(3)

    def run_pipeline(base_dir):
        samples.write_tables(base_dir / "merged", **feeds)
        merged = upkeep.merge_sheet_rows(spark, str(tmp_path), str(base_dir))
        confirmed = upkeep.append_confirmed_exams(
            spark, str(base_dir / "merged"), str(base_dir)
        )
        return (
            merged,
            confirmed,
            upkeep.refresh_monthly_summary(
                spark, str(base_dir / "confirmed"), str(base_dir), runs=1
            ),
        )

    for is_late in (False, True):
        exams = [
            row
            for row in tables["exams"]
            if (row["loaded_at"] == late_load_time or row["exam_id"] == 7) == is_late
        ]
        samples.append_table_file(tmp_path, "exams", exams)
        samples.append_table_file(
            tmp_path, "sheet_rows", tables["sheet_rows"][is_late::2]
        )
        results = run_pipeline(out_dir)
    assert len(exams) > 1
    assert_matches_sql(results[0], upkeep_sql.MERGE_SHEET_ROWS, str(tmp_path))
    for incremental_df, full_refresh_df in zip(
        results, run_pipeline(tmp_path / "fresh")
    ):
        assert_same_rows(incremental_df, full_refresh_df)


def test_extend_feature_table_reuses_saved_encoding_and_adds_no_duplicates(
    spark, tmp_path
):
    exams = samples.generate_random_exams(90)
    out_dir = str(tmp_path / "out")
    early_exams = [
        exam | {"loaded_at": samples.START - timedelta(90)} for exam in exams[:30]
    ]
    data_dir = samples.append_table_file(tmp_path, "exams", early_exams)
    initial_rows = to_sorted_rows(
        features.extend_feature_table(spark, data_dir, out_dir)
    )
    samples.append_table_file(
        tmp_path, "exams", [*exams[30:], samples.exam(1000, cp=77)]
    )
    with stop_before_commit("features"):
        features.add_to_feature_table(spark, data_dir, out_dir)
    for _ in range(2):
        table = features.extend_feature_table(spark, data_dir, out_dir)
        assert_matches_sql(table, features_sql.EXTEND_FEATURE_TABLE, data_dir)

    samples.append_table_file(
        tmp_path, "exams", [early_exams[0] | {"exam_id": 2000, "age": 200.0}]
    )
    samples.append_table_file(tmp_path, "intake_exams", early_exams)
    assert (
        to_sorted_rows(
            features.extend_feature_table(spark, data_dir, out_dir).filter(
                "exam_id < 30"
            )
        )
        == initial_rows
    )
    assert read_published(spark, out_dir, "features").count() == table.count() + 1
    assert to_sorted_rows(
        features.encode_new_exams(spark, data_dir, features_dir=out_dir)
    ) == [row[:-1] for row in initial_rows]


@pytest.mark.parametrize(
    ("job", "sql", "table"),
    [
        (upkeep.merge_sheet_rows, upkeep_sql.MERGE_SHEET_ROWS, "merged/exams"),
        (
            upkeep.append_confirmed_exams,
            upkeep_sql.APPEND_CONFIRMED_EXAMS,
            "confirmed/exams",
        ),
        (
            upkeep.nightly_exam_upkeep,
            upkeep_sql.NIGHTLY_EXAM_UPKEEP,
            "current/taken_loads",
        ),
    ],
    ids=["sheets", "findings", "nightly"],
)
def test_incremental_upserts_recover_from_interruption_and_are_idempotent(
    spark, tmp_path, job, sql, table
):
    tables = samples.make_edge_case_tables()
    out_dir = str(tmp_path / "out")
    tables["exams"].sort(key=lambda exam: exam["loaded_at"])
    for name, all_rows in tables.items():
        data_dir = samples.append_table_file(
            tmp_path, name, all_rows[: len(all_rows) // 2]
        )
    assert_matches_sql(job(spark, data_dir, out_dir), sql, data_dir)

    for name, all_rows in tables.items():
        samples.append_table_file(tmp_path, name, all_rows[len(all_rows) // 2 :])
    with stop_before_commit(table):
        job(spark, data_dir, out_dir)
    for _ in range(2):
        assert_matches_sql(job(spark, data_dir, out_dir), sql, data_dir)


def test_incremental_runs_write_only_changes_and_revert_retracted_outcomes(
    spark, tmp_path
):
    out_dir = tmp_path / "out"
    next_load_time = samples.START + timedelta(1)
    samples.append_table_file(
        tmp_path,
        "exams",
        [*map(samples.exam, range(50)), samples.exam(50, loaded_at=next_load_time)],
    )
    samples.append_table_file(
        tmp_path,
        "intake_exams",
        [samples.exam(exam_id, age=40.0) for exam_id in (7, 100, 101, 102)],
    )
    outcomes = [
        samples.make_outcome_row(exam_id, exam_id, target=3)
        for exam_id in (7, 100, 101, 102)
    ]
    data_dir = samples.append_table_file(tmp_path, "outcomes", outcomes)
    assert upkeep.append_confirmed_exams(spark, data_dir, str(out_dir)).count() == 54

    revised_targets = {7: None, 100: None, 101: 2}
    samples.append_table_file(
        tmp_path,
        "outcomes",
        [
            samples.make_outcome_row(-key, key, target, days=1)
            for key, target in revised_targets.items()
        ],
    )
    confirmed = upkeep.append_confirmed_exams(spark, data_dir, str(out_dir))
    assert_matches_sql(confirmed, upkeep_sql.APPEND_CONFIRMED_EXAMS, data_dir)
    latest_part_df = spark.read.parquet(
        str(max((out_dir / "confirmed" / "exams").iterdir()))
    )
    assert sorted(row.exam_id for row in latest_part_df.collect()) == [7, 100, 101]

    class_counts = profile.class_distribution(
        spark, str(out_dir / "confirmed")
    ).collect()
    assert {row.target: row.n for row in class_counts} == {0: 51, 2: 1, 3: 1}


def test_sheet_rows_with_null_exam_id_are_quarantined_unchanged(
    spark, awkward_dir, tmp_path
):
    upkeep.merge_sheet_rows(spark, awkward_dir, str(tmp_path))
    unmatched = read_published(spark, str(tmp_path), "unmatched_sheet_rows")
    assert_matches_sql(unmatched, "FROM sheet_rows WHERE exam_id IS NULL", awkward_dir)


def test_monthly_summary_counts_each_load_exactly_once(spark, tmp_path):
    exams = samples.make_edge_case_tables()["exams"]
    out_dir = str(tmp_path / "out")
    dates = [samples.START + timedelta(days) for days in range(-1, 9)]
    data_dir = samples.append_table_file(
        tmp_path, "exams", [exam for exam in exams if exam["loaded_at"] <= dates[4]]
    )

    assert upkeep.summarise_new_loads(
        spark, data_dir, out_dir, cut_off=dates[0]
    ).isEmpty()
    early_dir = samples.write_tables(
        tmp_path / "early",
        exams=[exam for exam in exams if exam["loaded_at"] <= dates[2]],
    )
    for cut_off in (dates[2], dates[2], dates[1]):
        summary = upkeep.summarise_new_loads(spark, data_dir, out_dir, cut_off)
        assert_matches_sql(summary, upkeep_sql.REFRESH_MONTHLY_SUMMARY, early_dir)
    with stop_before_commit("monthly_summary"):
        upkeep.summarise_new_loads(spark, data_dir, out_dir, dates[3])
    upkeep.summarise_new_loads(spark, data_dir, out_dir, cut_off=dates[9])

    samples.append_table_file(
        tmp_path, "exams", [exam for exam in exams if exam["loaded_at"] > dates[4]]
    )
    summary = upkeep.summarise_new_loads(spark, data_dir, out_dir, cut_off=dates[9])
    assert_matches_sql(summary, upkeep_sql.REFRESH_MONTHLY_SUMMARY, data_dir)


def test_cleaning_publishes_missing_counts_and_rejects_string_columns(
    spark, awkward_dir, tmp_path
):
    quality.clean_exam_table(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        read_published(spark, str(tmp_path), "missing_counts"),
        quality.missing_counts(spark, awkward_dir),
    )
    spark.createDataFrame(run_sql("FROM sheet_rows", awkward_dir)).write.parquet(
        str(tmp_path / "exams.parquet")
    )
    with pytest.raises(ValueError, match="age should be a number but is string"):
        quality.clean_exam_table(spark, str(tmp_path))


def test_published_exploration_reports_match_standalone_jobs(
    spark, awkward_dir, tmp_path
):
    explore.explore_exams(spark, awkward_dir, str(tmp_path))
    jobs = [
        quality.missing_counts,
        profile.age_histogram,
        profile.age_density,
        profile.box_stats,
    ]
    reports = {
        job.__name__: job(spark, awkward_dir)
        for job in [*jobs, relations.correlation_matrix]
    }
    reports["age_anova"] = relations.anova_by_class(spark, awkward_dir).filter(
        "column_name = 'age'"
    )
    reports["sex_chi_square"] = relations.chi_square_by_class(
        spark, awkward_dir
    ).filter("column_name = 'sex'")
    for name, expected in reports.items():
        assert_same_rows(read_published(spark, str(tmp_path), name), expected)
    assert read_published(spark, str(tmp_path), "column_importances").count() == 10
