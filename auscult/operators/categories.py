"""Operators for listing and ranking category codes and for handling unseen ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auscult.functions.missing import as_number, is_missing
from auscult.operators.frequencies import value_counts
from auscult.operators.keyed import get_latest_per_key
from auscult.operators.reshape import to_long
from auscult.operators.running import with_running_totals
from auscult.runtime import broadcast_if_small

UNKNOWN = "unknown"


def distinct_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct (``column_name``, ``value``) pairs."""
    return to_long(df, columns).distinct()


def rank_category_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each column's codes from 0 by descending frequency, then alphabetically, to match the feature encoding."""
    category = F.regexp_replace(F.col("value").cast("string"), r"\.0$", "")
    counts = value_counts(df, columns).withColumns(
        {"category": category, "codes": F.lit(1)}
    )
    ranked = with_running_totals(
        counts, ["column_name"], [-F.col("n"), "category"], ["codes"]
    )
    return ranked.selectExpr(
        "column_name",
        "value",
        "category",
        "n",
        "int(codes_so_far - 1) AS category_index",
    )


def apply_category_fallback(
    df: DataFrame, columns: Sequence[str], known_codes: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Resolve normalised category strings to known codes, falling back to an alias lookup and then to 'unknown'.

    Adds ``n_aliased`` and ``n_unknown``, the number of values per row resolved by alias and set to 'unknown'.
    """
    code_lookup = known_codes.selectExpr(
        "column_name",
        "string(value) AS spelling",
        "string(value) AS code",
        "true AS direct",
    )
    alias_lookup = aliases.selectExpr(
        "column_name", "spelling", "string(code) AS code", "false AS direct"
    )
    lookup = broadcast_if_small(
        get_latest_per_key(
            code_lookup.unionByName(alias_lookup),
            ["column_name", "spelling"],
            ["direct"],
        )
    )

    resolved = df.withColumns({"n_aliased": F.lit(0), "n_unknown": F.lit(0)})
    for name in columns:
        column_lookup = lookup.filter(F.col("column_name") == name).select(
            F.col("spelling").alias(name), "code", "direct"
        )
        updates = {
            name: F.coalesce("code", F.lit(UNKNOWN)),
            "n_aliased": F.expr("n_aliased + int(direct <=> false)"),
            "n_unknown": F.expr("n_unknown + int(code IS NULL)"),
        }
        resolved = (
            resolved.join(column_lookup, name, "left")
            .withColumns(updates)
            .drop("code", "direct")
        )
    return resolved.select(*df.columns, "n_aliased", "n_unknown")


def find_unseen_codes(
    df: DataFrame, columns: Sequence[str], known_codes: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Return the values that are not known codes, in long format. Missing values are included with a null ``value``."""
    long_df = to_long(df.select(*keep, *map(as_number, columns)), columns, keep)
    return long_df.join(
        broadcast_if_small(known_codes), ["column_name", "value"], "left_anti"
    )


def flag_unseen_codes(
    df: DataFrame, columns: Sequence[str], known_codes: DataFrame
) -> DataFrame:
    """Add ``has_unseen_code``, true if any non-missing value is not a known code. Supports streaming DataFrames."""
    known_codes = broadcast_if_small(known_codes)
    flagged = df.withColumn("has_unseen_code", F.lit(False))
    for name in columns:
        column_codes = known_codes.filter(F.col("column_name") == name).select(
            F.col("value").alias("_known")
        )
        has_unseen = F.col("has_unseen_code") | (F.isnull("_known") & ~is_missing(name))
        flagged = flagged.join(column_codes, F.col(name) == F.col("_known"), "left")
        flagged = flagged.withColumn("has_unseen_code", has_unseen).drop("_known")
    return flagged


def compare_category_mappings(
    ranking: DataFrame, models: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare each code's index from ``rank_category_codes`` with its index in each model's ``<column>_codes`` list."""
    code_lists = models.select(
        "model_id", *(F.col(f"{name}_codes").alias(name) for name in columns)
    )
    saved = to_long(code_lists, columns, ["model_id"]).select(
        "model_id", "column_name", F.posexplode("value").alias("model_index", "code")
    )
    current = ranking.withColumn(
        "model_ids", models.agg(F.collect_list("model_id")).scalar()
    ).selectExpr(
        "explode(model_ids) AS model_id",
        "column_name",
        "double(value) AS code",
        "category_index AS current_index",
        "n",
    )
    status = F.expr(
        """CASE WHEN model_index IS NULL THEN 'new' WHEN current_index IS NULL THEN 'gone'
                WHEN model_index = current_index THEN 'aligned' ELSE 'moved' END"""
    )
    joined = saved.join(current, ["model_id", "column_name", "code"], "full")
    return joined.withColumns({"n": F.zeroifnull("n"), "status": status})
