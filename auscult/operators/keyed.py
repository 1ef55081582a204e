"""Joins and upserts by key. Comparisons are null-safe, so null keys (such as an unknown site) match each other."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auscult.functions.names import quoted
from auscult.runtime import checkpoint

# Maximum Bloom filter size in 64-bit words, so it can be broadcast regardless of the number of keys.
_FILTER_WORDS = 2**20


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join using null-safe equality, keeping the key columns of ``left``."""
    right_names = {name: f"_right_{name}" for name in key}
    join_condition = " AND ".join(
        f"{quoted(name)} <=> {quoted(right_name)}"
        for name, right_name in right_names.items()
    )
    return left.join(
        right.withColumnsRenamed(right_names), F.expr(join_condition), how
    ).drop(*right_names.values())


def split_by_bloom_filter(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``left``, without shuffling it, into rows whose key may be in ``right`` and rows whose key is not.

    A saturated Bloom filter yields more false positives in the first DataFrame, but never false negatives.
    """
    # Cast the keys to a common type, since equal numbers of different types hash differently.
    common_dtypes = (
        left.select(*map(quoted, key)).union(right.select(*map(quoted, key))).dtypes
    )
    key_hash = F.xxhash64(
        *(F.col(quoted(name)).cast(data_type) for name, data_type in common_dtypes)
    )
    bit_mask = "shiftleft(1L, int(_digest & 63)) | shiftleft(1L, int(shiftright(_digest, 6) & 63))"
    bloom_columns = {
        "_word": F.pmod(F.shiftright("_digest", 12), F.lit(_FILTER_WORDS)),
        "_bits": F.expr(bit_mask),
    }
    left_hashed, right_hashed = (
        df.withColumn("_digest", key_hash).withColumns(bloom_columns)
        for df in (left, right)
    )
    probed = left_hashed.join(
        F.broadcast(right_hashed.groupBy("_word").agg(F.bit_or("_bits").alias("_set"))),
        "_word",
        "left",
    )
    may_match = F.expr("(_set & _bits) <=> _bits")
    columns = list(map(quoted, left.columns))
    return probed.filter(may_match).select(columns), probed.filter(~may_match).select(
        columns
    )


def bloom_anti_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Perform a left anti join with a Bloom pre-filter, for a large table in which most rows have no match.

    ``left`` is read twice, but only candidate matches are shuffled.
    """
    candidates, unmatched = split_by_bloom_filter(left, right, key)
    return unmatched.union(
        null_safe_join(candidates, right.select(*map(quoted, key)), key, "left_anti")
    )


def with_group_aggregates(
    df: DataFrame, key: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Join each group's aggregates back onto its rows. Avoids a window, which would hold a whole group in one task."""
    df = checkpoint(df)
    return null_safe_join(
        df,
        df.groupBy(*key).agg(*(expr.alias(name) for name, expr in aggregates.items())),
        key,
    )


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the latest row according to ``order_by``.

    Each task shuffles only one candidate per key, even for hot keys.
    """
    value_columns = [name for name in df.columns if name not in key]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by))
    return df.groupBy(*key).agg(latest.alias("_latest")).select(*key, "_latest.*")


def upsert(target: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``target``, replacing whole rows. Columns missing from either side are null-filled."""
    unchanged = null_safe_join(target, updates.select(*key), key, "left_anti")
    return unchanged.unionByName(updates, allowMissingColumns=True)
