"""Ingest CSV deliveries: validate each line, parse the valid ones, and track files so that none is loaded twice."""

import logging
import sys

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auscult.clinical import CLINICAL_COLUMNS
from auscult.functions.text import DECIMAL_PATTERN, MISSING_PATTERN
from auscult.runtime import broadcast_if_small, checkpoint
from auscult.sources.stored import MAX_PARTS, StoredTable
from auscult.sources.tables import to_ddl

ACCEPTED_STATUSES = ("complete", "incomplete")
REJECTED_STATUSES = ("blank", "wrong_width", "bad_value")

LINE_SCHEMA = to_ddl(dict.fromkeys(CLINICAL_COLUMNS, "double"))

_CSV_OPTIONS = {
    "nullValue": "?",
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
}
_DELIMITER_COUNT = len(CLINICAL_COLUMNS) - 1
_MAX_LOGGED_FILES = 20

log = logging.getLogger(__name__)


def read_csv_lines(
    spark: SparkSession, path: str, skip_files: DataFrame | None = None
) -> DataFrame:
    """Read raw CSV files into the ``csv_lines`` schema, excluding those whose ``file_name`` is in ``skip_files``.

    Files are identified by base name. Only a line feed ends a line, and a byte order mark at the start of a file is
    dropped. Large files are split across tasks. Lines are numbered within each block and offset by the preceding blocks,
    so only one row per block is shuffled. A second scan might split the files differently, hence the checkpoint.
    """
    # Spark returns a URI-encoded file name. Escape plus signs, which url_decode would otherwise turn into spaces.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    lines = spark.read.text(path, lineSep="\n").select(
        file_name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("position"),
    )
    lines = checkpoint(
        lines
        if skip_files is None
        else lines.join(broadcast_if_small(skip_files), "file_name", "left_anti")
    )
    blocks = lines.groupBy("file_name", "block").agg(
        F.count("*").alias("n"), F.max("position").alias("last")
    )
    cumulative_lines = F.sum("n").over(Window.partitionBy("file_name").orderBy("block"))
    offsets = blocks.select(
        "file_name", "block", (cumulative_lines - F.col("last")).alias("offset")
    )
    return lines.join(broadcast_if_small(offsets), ["file_name", "block"]).select(
        "file_name",
        (F.col("position") + F.col("offset")).alias("line_no"),
        "landed_at",
        "line",
    )


def _all_fields_match(line: Column, pattern: str) -> Column:
    field_pattern = rf"\s*+(?:{pattern})\s*+"
    return line.rlike(rf"\A{field_pattern}(?:,{field_pattern}){{{_DELIMITER_COUNT}}}\z")


def _has_double_overflow(line: Column) -> Column:
    """True if a value overflows a double. Only lines with an exponent or over ~300 bytes need to be split and checked."""
    may_overflow = (
        line.contains("e")
        | line.contains("E")
        | (F.octet_length(line) > sys.float_info.max_10_exp)
    )
    values = F.split(line, ",").try_cast("array<double>")
    return (
        may_overflow & F.arrays_overlap(values, F.lit([float("inf"), float("-inf")]))
    ).eqNullSafe(True)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add a ``status`` column with each line's validation result.

    A line is accepted if it has 14 comma-separated fields, each a finite number, empty or '?'. Quoting is not supported,
    and a header is rejected like any other non-numeric line.
    """
    line = F.col("line")
    is_finite = ~_has_double_overflow(line)
    status = (
        F.when(_all_fields_match(line, DECIMAL_PATTERN) & is_finite, "complete")
        .when(
            _all_fields_match(line, f"{DECIMAL_PATTERN}|{MISSING_PATTERN}") & is_finite,
            "incomplete",
        )
        .when(line.rlike(r"\A\s*+\z"), "blank")
        .when(F.regexp_count(line, F.lit(",")) != _DELIMITER_COUNT, "wrong_width")
        .otherwise("bad_value")
    )
    return lines.withColumn("status", status)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``status``, parse accepted lines into the 14 clinical columns, and keep the raw text of rejected lines."""
    is_accepted = F.col("status").isin(*ACCEPTED_STATUSES)
    line = F.col("line")
    parsed = validate_lines(lines).select(
        "file_name",
        "line_no",
        "landed_at",
        "status",
        F.when(~is_accepted, line).alias("line"),
        # Spark's CSV parser is more permissive than validate_lines, so only parse accepted lines.
        F.from_csv(F.when(is_accepted, line), LINE_SCHEMA, _CSV_OPTIONS).alias("exam"),
    )
    return parsed.select(
        "file_name", "line_no", "landed_at", "line", "exam.*", "status"
    )


def count_lines_per_file(validated_lines: DataFrame) -> DataFrame:
    """Return each file's arrival time, line number range, line counts by status and first rejected line number."""
    status = F.col("status")
    return validated_lines.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        F.count("*").alias("n_lines"),
        *(
            F.count_if(status == name).alias(f"n_{name}")
            for name in ACCEPTED_STATUSES + REJECTED_STATUSES
        ),
        F.count_if(status.isin(*ACCEPTED_STATUSES)).alias("n_accepted"),
        F.count_if(status.isin(*REJECTED_STATUSES)).alias("n_rejected"),
        F.min(F.when(status.isin(*REJECTED_STATUSES), F.col("line_no"))).alias(
            "first_rejected_line"
        ),
    )


class DeliveryStore:
    """Storage for loaded deliveries: parsed exams, a quarantine of rejected lines, and a ledger of line counts per file.

    Exams and quarantine are partitions of one table, so a load parses its lines once and commits both atomically.
    The ledger is written last. A load that fails before then is retried under the same batch number, which
    replaces its earlier output.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._lines = StoredTable(
            spark,
            f"{folder}/delivered_lines",
            partition_by=["status"],
            max_parts=MAX_PARTS,
        )
        self._ledger = StoredTable(
            spark, f"{folder}/delivered_files", max_parts=MAX_PARTS
        )

    def load_batch(self, lines: DataFrame, batch: int) -> None:
        """Store one numbered batch of lines. Reloading the same batch is idempotent."""
        stored_lines = self._lines.append(parse_lines(lines), batch)
        self._ledger.append(count_lines_per_file(stored_lines), batch)

    def load_new_files(self, lines: DataFrame) -> None:
        """Store the lines of files that are not yet in the ledger.

        A file's lines must arrive together. Logs a warning for files that have gained lines since they were loaded.
        """
        if self._ledger.exists():
            loaded_files = broadcast_if_small(
                self.ledger().select("file_name", "n_lines")
            )
            grown_files = (
                lines.groupBy("file_name")
                .count()
                .join(loaded_files, "file_name")
                .filter("count > n_lines")
            )
            for row in grown_files.take(_MAX_LOGGED_FILES):
                log.warning(
                    "%s has grown to %d lines, but only the first %d to arrive were loaded",
                    *row,
                )
            lines = lines.join(loaded_files, "file_name", "left_anti")
        self.load_batch(lines, self._ledger.folder.next_batch())

    def exams(self, complete_only: bool = False) -> DataFrame:
        """Return the accepted lines as parsed exams, with their source file and line number."""
        statuses = ["complete"] if complete_only else ACCEPTED_STATUSES
        return self._with_status(*statuses).select(
            "file_name", "line_no", *CLINICAL_COLUMNS
        )

    def quarantine(self) -> DataFrame:
        """Return the raw rejected lines with their rejection reason."""
        return self._with_status(*REJECTED_STATUSES).select(
            "file_name", "line_no", "status", "line"
        )

    def ledger(self) -> DataFrame:
        """Return the ``count_lines_per_file`` output for all batches; a file that spans batches has a row in each."""
        return self._ledger.read()

    def _with_status(self, *statuses: str) -> DataFrame:
        return self._lines.read().filter(F.col("status").isin(*statuses))
