"""Incrementally update stored tables as corrections, findings and nightly loads arrive, in any order.

A load is the set of exams that share a ``loaded_at``. Each table tracks processed loads by a signature: row count and
id checksum. A run processes loads with an unseen signature, so late-arriving and partial loads are picked up.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.clinical import CLINICAL_COLUMNS, NUMERIC_COLUMNS, TARGET
from auscult.functions.dates import utc_month
from auscult.functions.missing import as_number, is_complete
from auscult.operators.keyed import (
    null_safe_join,
    get_latest_per_key,
    split_by_bloom_filter,
    bloom_anti_join,
)
from auscult.operators.moments import (
    compute_column_moments,
    summarise_moments,
    merge_moments,
)
from auscult.plans.holdout import has_valid_target
from auscult.plans.sheets import get_latest_sheet_exams
from auscult.runtime import (
    broadcast_if_small,
    checkpoint,
    resolve_output_folder,
    run_concurrently,
)
from auscult.sources.stored import KeyedTable, StoredTable, publish_table
from auscult.sources.tables import read_table

_LOAD_SIGNATURE_COLUMNS = ["loaded_at", "load_size", "load_checksum"]
_SHEET = "sheet"
_INTAKE = "intake"
_DATABASE = "database"


def merge_sheet_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert spreadsheet corrections and new spreadsheet exams into a replica of the exam table.

    Other jobs can read the replica with ``<out_dir>/merged`` as their data folder. Rows without an exam id can't be
    matched and are written to the ``unmatched_sheet_rows`` table.
    """
    folder = resolve_output_folder(spark, out_dir)
    exams = read_table(spark, data_dir, "exams")
    updates = _prepare_sheet_updates(
        read_table(spark, data_dir, "sheet_rows"), exams, folder
    )
    return _upsert_replica(f"{folder}/merged", exams, updates).drop(
        "examined_at", "loaded_at"
    )


def read_confirmed_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated intake exams whose latest finding is conclusive, with that finding's target."""
    return _join_confirmed_outcomes(
        read_table(spark, data_dir, "intake_exams"),
        read_table(spark, data_dir, "outcomes"),
    )


def append_confirmed_exams(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert intake exams into a replica of the exam table once their finding is confirmed.

    Returns the replica. To retrain on it, pass ``<out_dir>/confirmed`` to a training job as its data folder.
    """
    folder = resolve_output_folder(spark, out_dir)
    updates = _to_replica_schema(read_confirmed_exams(spark, data_dir), _INTAKE)
    return _upsert_replica(
        f"{folder}/confirmed", read_table(spark, data_dir, "exams"), updates
    ).drop("loaded_at")


def nightly_exam_upkeep(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sync loads, sheet rows and confirmed intake exams into one exam table, and refresh its monthly summary.

    Other jobs can read the table with ``<out_dir>/current`` as their data folder.
    """
    tables = (
        read_table(spark, data_dir, name)
        for name in ("exams", "sheet_rows", "intake_exams", "outcomes")
    )
    return sync_exams(*tables, resolve_output_folder(spark, out_dir))


def sync_exams(
    exams: DataFrame,
    sheet_rows: DataFrame,
    intake_exams: DataFrame,
    outcomes: DataFrame,
    folder: str,
) -> DataFrame:
    """Run the ``nightly_exam_upkeep`` sync on the given inputs, writing only changes that earlier runs haven't applied.

    Each exam is taken in full from its highest-priority source: confirmed intake, then sheets, then the database.
    Returns, per month and class, the number of complete exams, their intake and sheet counts, and their mean measures.
    """
    intake_updates = _to_replica_schema(
        _join_confirmed_outcomes(intake_exams, outcomes), _INTAKE
    )
    updates = (
        _prepare_sheet_updates(sheet_rows, exams, folder)
        .join(intake_updates, "exam_id", "left_anti")
        .union(intake_updates)
    )
    current_exams = _upsert_replica(f"{folder}/current", exams, updates)
    moments = _refresh_load_moments(
        current_exams,
        _compute_load_signatures(current_exams),
        f"{folder}/current",
        by=["source"],
    )
    is_first_measure = f"column_name = '{NUMERIC_COLUMNS[0]}'"
    summary = moments.groupBy("month", TARGET).agg(
        F.expr(f"sum(n) FILTER (WHERE {is_first_measure}) AS n"),
        *(
            F.expr(
                f"sum(IF({is_first_measure} AND source = '{source}', n, 0)) AS n_{source}"
            )
            for source in (_INTAKE, _SHEET)
        ),
        *(_weighted_mean(name) for name in NUMERIC_COLUMNS),
    )
    return publish_table(summary, f"{folder}/current", "monthly_summary")


def summarise_new_loads(
    spark: SparkSession, data_dir: str, out_dir: str, cut_off: datetime | None = None
) -> DataFrame:
    """Merge unprocessed loads up to ``cut_off`` into the stored monthly summary and return it."""
    exams = read_table(spark, data_dir, "exams")
    load_filter = F.col("loaded_at") <= cut_off if cut_off else None
    return _publish_summary(
        _refresh_load_moments(
            exams, _compute_load_signatures(exams), out_dir, load_filter
        ),
        out_dir,
    )


def refresh_monthly_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Backfill the monthly per-class summary from all loads, in several runs so a failure loses only one run's work."""
    folder = resolve_output_folder(spark, out_dir)
    exams = read_table(spark, data_dir, "exams")
    loads = _compute_load_signatures(exams)
    loaded_at_micros = F.unix_micros("loaded_at")
    start, end = loads.agg(F.min(loaded_at_micros), F.max(loaded_at_micros)).first()
    for run in range(1, runs if end is not None else 0):
        _refresh_load_moments(
            exams,
            loads,
            folder,
            loaded_at_micros <= start + (end - start) * run // runs,
        )
    return _publish_summary(_refresh_load_moments(exams, loads, folder), folder)


def _join_confirmed_outcomes(intake_exams: DataFrame, outcomes: DataFrame) -> DataFrame:
    latest_findings = get_latest_per_key(
        outcomes, ["exam_id"], ["confirmed_at", "outcome_id"]
    )
    conclusive_findings = latest_findings.filter(F.isnotnull(TARGET)).select(
        "exam_id", TARGET
    )
    return intake_exams.dropDuplicates(["exam_id"]).join(conclusive_findings, "exam_id")


def _prepare_sheet_updates(
    sheet_rows: DataFrame, exams: DataFrame, folder: str
) -> DataFrame:
    """Return the latest sheet row per exam, with its exam date from the database. Quarantine rows without an id."""
    publish_table(sheet_rows.filter("exam_id IS NULL"), folder, "unmatched_sheet_rows")
    exam_dates, _ = split_by_bloom_filter(
        exams.select("exam_id", "examined_at"), sheet_rows, ["exam_id"]
    )
    return _to_replica_schema(
        get_latest_sheet_exams(sheet_rows).join(exam_dates, "exam_id", "left"), _SHEET
    )


def _to_replica_schema(df: DataFrame, source: str, *extra_columns: str) -> DataFrame:
    clinical_values = map(as_number, CLINICAL_COLUMNS)
    return df.select(
        "exam_id",
        "site_id",
        "examined_at",
        *extra_columns,
        F.lit(source).alias("source"),
        *clinical_values,
    )


def _compute_load_signatures(exams: DataFrame) -> DataFrame:
    signature = (
        F.count("*").alias("load_size"),
        F.bit_xor(F.xxhash64("exam_id")).alias("load_checksum"),
    )
    return checkpoint(exams.groupBy("loaded_at").agg(*signature))


def _filter_by_loads(exams: DataFrame, loads: DataFrame) -> DataFrame:
    """Filter exams to the given loads. The range predicate is pushed down to skip files of older and newer loads."""
    bounds = loads.agg(
        F.unix_micros(F.min("loaded_at")), F.unix_micros(F.max("loaded_at"))
    ).first()
    in_bounds = F.col("loaded_at").between(
        *(F.timestamp_micros(F.lit(bound).cast("bigint")) for bound in bounds)
    )
    return exams.filter(in_bounds).join(
        broadcast_if_small(loads.select("loaded_at")), "loaded_at", "left_semi"
    )


def _upsert_replica(folder: str, exams: DataFrame, updates: DataFrame) -> DataFrame:
    """Sync a stored replica of ``exams``, with ``updates`` upserted over the database rows.

    Only the first run writes the full table. Later runs write the changed rows and revert retracted updates, e.g. when
    a finding becomes inconclusive. Each run's updates form a separate load, so the replica can itself be the exam table
    of these jobs. Processed loads are recorded last, which is safe because reprocessing a load is idempotent.
    """
    spark = exams.sparkSession
    replica = KeyedTable(spark, f"{folder}/exams", ["exam_id"])
    load_log = StoredTable(spark, f"{folder}/taken_loads")
    loads, updates = run_concurrently(
        spark, lambda: _compute_load_signatures(exams), lambda: checkpoint(updates)
    )
    db_rows = _to_replica_schema(exams, _DATABASE, "loaded_at")
    deleted_ids = None
    if not replica.exists():
        db_rows = bloom_anti_join(db_rows, updates, ["exam_id"])
    else:
        processed_loads = load_log.read() if load_log.exists() else loads.limit(0)
        changed_loads = checkpoint(
            loads.unionByName(processed_loads)
            .groupBy(*_LOAD_SIGNATURE_COLUMNS)
            .count()
            .filter("count = 1")
        )
        is_db_row = F.col("source") == _DATABASE
        applied_updates = checkpoint(
            replica.read().filter(~is_db_row).select(*updates.columns)
        )
        replicated_rows = checkpoint(
            _filter_by_loads(replica.read().filter(is_db_row), changed_loads).select(
                *db_rows.columns
            )
        )
        retracted_ids = broadcast_if_small(
            applied_updates.join(updates, "exam_id", "left_anti").select("exam_id")
        )

        pending_rows = _filter_by_loads(db_rows, changed_loads).unionByName(
            db_rows.join(retracted_ids, "exam_id", "left_semi")
        )
        pending_rows = checkpoint(
            bloom_anti_join(pending_rows, updates, ["exam_id"]).select(*db_rows.columns)
        )
        retained_ids = pending_rows.select("exam_id").union(updates.select("exam_id"))
        deleted_ids = retracted_ids.union(replicated_rows.select("exam_id")).join(
            retained_ids, "exam_id", "left_anti"
        )
        db_rows = bloom_anti_join(
            pending_rows, replicated_rows, pending_rows.columns
        ).dropDuplicates(["exam_id"])
        updates = null_safe_join(
            updates, applied_updates, updates.columns, "left_anti"
        ).dropDuplicates(["exam_id"])
    replica.upsert(
        db_rows.unionByName(updates.withColumn("loaded_at", F.lit(datetime.now(UTC)))),
        remove=deleted_ids,
    )
    load_log.replace(loads)
    return replica.read()


def _refresh_load_moments(
    exams: DataFrame,
    loads: DataFrame,
    folder: str,
    load_filter: Column | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Refresh and return the stored moments of complete exams per load, month and class.

    Only new or changed loads that match ``load_filter`` are read. Stale moments of changed loads are dropped.
    """
    table = StoredTable(exams.sparkSession, f"{folder}/load_moments")
    pending_loads = loads if load_filter is None else loads.filter(load_filter)
    if table.exists():
        pending_loads = checkpoint(
            pending_loads.join(table.read(), _LOAD_SIGNATURE_COLUMNS, "left_anti")
        )
    complete_exams = _filter_by_loads(exams, pending_loads).filter(
        is_complete(CLINICAL_COLUMNS) & has_valid_target()
    )
    complete_exams = complete_exams.withColumns(
        {"month": utc_month("examined_at"), TARGET: F.col(TARGET).cast("int")}
    )
    moments = pending_loads.join(
        compute_column_moments(
            complete_exams, NUMERIC_COLUMNS, ["loaded_at", "month", TARGET, *by]
        ),
        "loaded_at",
        "left",
    )
    if table.exists():
        moments = moments.unionByName(
            table.read().join(loads, _LOAD_SIGNATURE_COLUMNS, "left_semi")
        )
    return table.replace(moments).filter("n IS NOT NULL")


def _publish_summary(moments: DataFrame, folder: str) -> DataFrame:
    return publish_table(
        summarise_moments(merge_moments(moments, ["month", TARGET])),
        folder,
        "monthly_summary",
    )


def _weighted_mean(measure: str) -> Column:
    filter_clause = f"FILTER (WHERE column_name = '{measure}')"
    return F.expr(
        f"sum(mean * n) {filter_clause} / sum(n) {filter_clause} AS {measure}"
    )


JOBS = (
    merge_sheet_rows,
    append_confirmed_exams,
    nightly_exam_upkeep,
    summarise_new_loads,
    refresh_monthly_summary,
)
