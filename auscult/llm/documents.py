"""Column expressions for document text, words and keys.

A word is a run of characters other than ASCII whitespace. This matches both ``\\S+`` in Java and ``bytes.split`` in
Python, so the JVM and Python workers split text identically. Likewise, ``bytes.lower`` only affects A to Z.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auscult.functions.names import quoted

KEY_TYPE = "struct<doc_id: long, digest: long>"


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(quoted(name)), F.lit(""))


def text_bytes(name: str = "text") -> Column:
    return text_or_empty(name).cast("binary").alias("bytes")


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def document_key(*columns: str) -> Column:
    """Build a key from the id and a hash of the text and ``columns``, for joining results back to their documents.

    Unlike the id alone, it still matches when the id is null and distinguishes different documents that share an id.
    """
    digest = F.xxhash64(text_or_empty(), *(F.xxhash64(name) for name in columns))
    # Cast to the type the key has when read back, so joins can reuse an existing partitioning on it.
    return F.struct(doc_id(), digest).cast(KEY_TYPE).alias("document")


def with_document_key(docs: DataFrame, *columns: str) -> DataFrame:
    """Return the ``document`` key and the input columns, nested in a ``row`` struct to avoid name collisions."""
    return docs.select(
        document_key(*columns), F.struct(*map(quoted, docs.columns)).alias("row")
    )


def deduplicate_by_key(keyed_docs: DataFrame) -> DataFrame:
    """Keep one row per key of ``with_document_key`` output. Tasks deduplicate locally before the shuffle."""
    key_window = Window.partitionBy("document").orderBy("document")
    return (
        keyed_docs.withColumn("place", F.row_number().over(key_window))
        .filter("place = 1")
        .drop("place")
    )


def replace_text(keyed_docs: DataFrame, text: Column) -> DataFrame:
    """Unpack ``with_document_key`` output, replacing the text and recomputing ``n_chars`` if present."""
    names = keyed_docs.schema["row"].dataType.names
    replacements = {
        "text": F.col("text"),
        "n_chars": F.char_length("text").cast("long"),
    }
    columns = (replacements.get(name, F.col("row")[name]).alias(name) for name in names)
    return keyed_docs.select("row", text.alias("text")).select(*columns)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), func)[0]


def collect_ordered(order_col: str, value_col: str) -> Column:
    """Collect a group's values into an array sorted by ``order_col``."""
    return F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col]
