"""Tests that streaming results are independent of micro-batch boundaries, arrival order and restarts."""

import random

import pytest
from auscult.sources.csv import DeliveryStore
from auscult.sources.tables import FILES_PER_BATCH_SETTING
from auscult.streaming import jobs, jobs_sql
from tests import samples
from tests.helpers import (
    assert_matches_sql,
    settings,
    stop_after_commit,
    stop_before_commit,
)

# Maps each job to (reference SQL, streaming source tables, last table committed).
STREAMING_JOBS = {
    jobs.stream_load_csv: (jobs_sql.STREAM_LOAD_CSV, ["csv_lines"], "delivered_files"),
    jobs.stream_score_intake: (
        jobs_sql.STREAM_SCORE_INTAKE,
        ["intake_exams"],
        "intake_scores",
    ),
    jobs.stream_daily_quality: (
        jobs_sql.STREAM_DAILY_QUALITY,
        ["intake_exams"],
        "daily_quality",
    ),
    jobs.stream_class_summary: (
        jobs_sql.STREAM_CLASS_SUMMARY,
        ["exams"],
        "class_summary",
    ),
    jobs.stream_confusion_counts: (
        jobs_sql.STREAM_CONFUSION_COUNTS,
        ["score_log"],
        "weekly_confusion",
    ),
    jobs.stream_label_exams: (
        jobs_sql.STREAM_LABEL_EXAMS,
        ["intake_exams", "outcomes"],
        "exam_labels",
    ),
}


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_matches_sql_with_late_data_duplicates_and_restarts(spark, tmp_path, job):
    sql, source_tables, last_table = STREAMING_JOBS[job]
    tables = samples.make_edge_case_tables()
    out_dir = str(tmp_path / "out")
    rows_by_source = {name: tables.pop(name) for name in source_tables}
    data_dir = samples.write_tables(tmp_path, **tables)
    for name, rows in rows_by_source.items():
        random.Random(0).shuffle(rows)
        (tmp_path / f"{name}.parquet").mkdir()

    def append_batches(*batch_indices: int) -> None:
        for batch_index in batch_indices:
            for name, rows in rows_by_source.items():
                samples.append_table_file(tmp_path, name, rows[batch_index::5])

    with settings(spark, {FILES_PER_BATCH_SETTING: "1"}):
        assert job(spark, data_dir, out_dir).isEmpty()
        append_batches(0, 1)
        assert_matches_sql(job(spark, data_dir, out_dir), sql, data_dir)
        append_batches(2, 3, 4)
        for inject_failure in (stop_before_commit, stop_after_commit):
            with inject_failure(last_table):
                job(spark, data_dir, out_dir)
        for _ in range(2):
            assert_matches_sql(job(spark, data_dir, out_dir), sql, data_dir)


def test_csv_stream_counts_match_stored_rows(spark, awkward_dir, tmp_path):
    counts = jobs.stream_load_csv(spark, awkward_dir, str(tmp_path)).toPandas()
    store = DeliveryStore(spark, f"{tmp_path}/streamed_deliveries")
    complete_exams = store.exams(complete_only=True)
    assert (
        complete_exams.count()
        == complete_exams.dropna().count()
        == counts.n_complete.sum()
    )
    assert store.quarantine().count() == counts.n_rejected.sum()


def test_stream_preserves_session_config_and_stops_queries(spark, constant_dir):
    original_conf = spark.conf.getAll
    jobs.stream_class_summary(spark, constant_dir)
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active


def test_missing_source_path_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table exams"):
        jobs.stream_class_summary(spark, str(tmp_path / "typo"))
