"""Corpus jobs. Each reads full tables from a data directory, applies one operator and reports on every row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.llm import (
    chat,
    fingerprints,
    mixing,
    packing,
    quality,
    repeats,
    simhash,
    suffix_tree,
    toxicity,
    warc,
)
from auscult.runtime import resolve_output_folder
from auscult.sources.tables import read_table

MIX_RECIPE = mixing.MixConfig(
    mixing.cyclic_weights([3, 1, 2]), budget=1.5, max_epochs=2
)
TOXICITY_THRESHOLD = 0.7


def chat_perspectives(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Render each conversation once per participant, with that participant as assistant and a matching loss mask."""
    return chat.render_chat_per_speaker(
        read_table(spark, data_dir, "conversations"), tokenizer
    )


def benchmark_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each benchmark item's containment in the corpus using FracMinHash sketches."""
    items = read_table(spark, data_dir, "benchmark").selectExpr(
        "item_id AS doc_id", "text"
    )
    scores = fingerprints.estimate_containment(
        items, read_table(spark, data_dir, "documents")
    )
    return scores.withColumnRenamed("doc_id", "item_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and reject documents that fail a base rule or are outliers by language and source."""
    results = quality.evaluate_quality(read_table(spark, data_dir, "documents"))
    return results.select("document.doc_id", *results.drop("document").columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash and the minimum id in its near-duplicate cluster (Hamming radius 3)."""
    return simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    ).select(
        "document.doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        F.col("representative.doc_id").alias("component_id"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with weights 3, 1, 2, ... to 150% of the corpus size and report the words sampled per document."""
    mix = mixing.plan_mix(read_table(spark, data_dir, "documents"), MIX_RECIPE)
    return mixing.count_sampled_words(mix).select(
        "document.doc_id", "size", "source_size", "target", "taken", "source"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack all documents into cost-balanced 1024-token sequences and list each segment with its checksum."""
    segments = packing.explode_segments(
        packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer)
    )
    return segments.drop("ids")


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a probabilistic suffix tree on six sevenths of the documents and compute each text's log probability."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    with suffix_tree.read_corpus(docs, trains=~held_out) as corpus:
        tree = suffix_tree.fit_suffix_tree(corpus)
        scores = suffix_tree.score_documents(corpus, tree)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tree.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of at least 400 bytes and report removal counts and a hash of the remaining text."""
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return repeats.remove_repeated_spans(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a factorization machine on two thirds of the labelled documents and score every text for toxicity."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    scores = toxicity.score_toxicity(docs, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write pages to dictionary-compressed WARC files, with duplicates as revisits, and list the records read back."""
    archive_dir = f"{resolve_output_folder(spark, out_dir)}/archives"
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.index_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by the CRC-32 of the id string, so other tools can reproduce it. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


JOBS = (
    quality_verdicts,
    near_duplicates,
    repeated_passages,
    benchmark_containment,
    language_scores,
    toxicity_scores,
    source_mix,
    packed_pieces,
    chat_perspectives,
    archive_pages,
)
