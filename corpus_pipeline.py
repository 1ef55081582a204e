"""Build training sequences from raw documents: quality filtering, deduplication, source mixing and sequence packing.

Each stage writes its output as Parquet for the next to read, so no stage depends on another stage's executors.
An interrupted run resumes after its last completed stage when restarted with the same ``out_dir``.

Every stage processes texts without truncation and returns empty output for empty input. A null id, language or source
is treated as a regular value. All but the last stage pass extra columns through unchanged, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession

from auscult.llm import mixing, packing, quality, repeats, simhash
from auscult.llm.jobs import MIX_RECIPE
from auscult.runtime import resolve_output_folder
from auscult.sources.stored import StoredTable
from auscult.sources.tables import read_table

# Fifty four-byte words plus spaces. Prose has longer words; passages with shorter words need more to be removed.
MIN_PASSAGE_BYTES = 250


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a base quality rule or are outliers for their language and source.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return quality.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster, linking those whose three-word-shingle SimHashes are within Hamming distance 3.

    The smallest id is kept, exactly once even if its row is duplicated. Null and empty texts form a single cluster.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove the remaining duplicate passages and drop documents that become empty as a result.

    Null and empty texts are unchanged. Duplicate rows match each other, so all copies of a long text are dropped.
    """
    return repeats.drop_repeated_passages(docs, min_bytes=MIN_PASSAGE_BYTES)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents so that each source has its target share of the word count.

    Null and empty texts are dropped. Duplicate rows count as separate documents.
    """
    return mixing.mix_documents(docs, MIX_RECIPE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents. Return one row per document segment, with its token ``ids`` and sequence position.

    A null or empty text yields only the end token. Duplicate rows are each packed.
    """
    return packing.explode_segments(packing.pack_documents(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``, storing each stage's output under the stage name."""
    folder = resolve_output_folder(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = StoredTable(spark, f"{folder}/{name}")
        docs = (
            table.read()
            if table.exists()
            else table.replace(stage(spark, docs, sf_dir))
        )
    return docs
