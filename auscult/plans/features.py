"""Feature engineering jobs that encode exams as feature vectors."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.clinical import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from auscult.models.codebook import Codebook
from auscult.models.encoding import FeatureSpec, Scaling, index_column
from auscult.operators.categories import rank_category_codes
from auscult.plans.holdout import read_labelled_exams
from auscult.runtime import resolve_output_folder
from auscult.sources.stored import MAX_PARTS, StoredTable
from auscult.sources.tables import read_complete_exams, read_intake_exams

INDEX_COLUMNS = tuple(map(index_column, CATEGORICAL_COLUMNS))
INITIAL_CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)


def category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and index category codes by descending frequency, breaking ties by the code's string value."""
    return rank_category_codes(
        read_complete_exams(spark, data_dir), CATEGORICAL_COLUMNS
    ).drop("value")


def feature_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every position of the feature vector back to its source column and category."""
    codebook = Codebook.learn(read_complete_exams(spark, data_dir))
    return (
        codebook.slots()
        .filter(F.lit(codebook.scaling.n_rows > 0))
        .select("slot", "column_name", "kind", "category")
    )


def standardise_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the five numeric columns to mean 0 and standard deviation 1. Constant columns become 0."""
    exams = read_complete_exams(spark, data_dir)
    scaling = Scaling.learn(exams)
    return exams.select(
        "exam_id",
        *(F.expr(scaling.measure_sql(name)).alias(name) for name in NUMERIC_COLUMNS),
    )


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_off: datetime | None = None,
) -> DataFrame:
    """Fit category indices and scaling on the complete exams, and save them alongside the feature table.

    If ``cut_off`` is given, only exams loaded before it are used.
    """
    folder = resolve_output_folder(spark, out_dir)
    exams = read_labelled_exams(spark, data_dir)
    exams = exams.filter(F.col("loaded_at") < cut_off) if cut_off else exams
    codebook = Codebook.learn(exams)
    table = _get_feature_table(spark, folder)
    # Version the encoding per build, so an interrupted build leaves the old vectors paired with the old encoding.
    encoding_path = f"feature_encodings/{table.folder.next_batch()}"
    codebook.save(f"{folder}/{encoding_path}")
    return table.replace(_build_feature_rows(codebook, exams), encoding=encoding_path)


def add_to_feature_table(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Append complete exams that are not yet in the feature table, using its saved encoding without refitting."""
    codebook = _load_codebook(spark, out_dir)
    table = _get_feature_table(spark, out_dir)
    if codebook.scaling.n_rows:
        new_exams = read_labelled_exams(spark, data_dir).join(
            table.read(), "exam_id", "left_anti"
        )
        table.append(_build_feature_rows(codebook, new_exams), **table.notes())
    return table.read()


def extend_feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_off: datetime | None = INITIAL_CUTOFF,
) -> DataFrame:
    """Incrementally load the feature table, using a fixed encoding fitted on exams loaded before ``cut_off``."""
    folder = resolve_output_folder(spark, out_dir)
    if (
        not _get_feature_table(spark, folder).exists()
        or not _load_codebook(spark, folder).scaling.n_rows
    ):
        build_feature_table(spark, data_dir, folder, cut_off)
    return add_to_feature_table(spark, data_dir, folder)


def strict_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature vectors with no slots for the rarest or unknown codes. Numeric columns are scaled, not centred."""
    exams = read_complete_exams(spark, data_dir)
    codebook = Codebook.learn(exams, FeatureSpec(centre=False, strict=True))
    return codebook.with_features(exams).select("exam_id", "features")


def encode_new_exams(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> DataFrame:
    """Encode intake exams with the encoding fitted on the training exams. Unseen codes map to the unknown slot.

    If ``features_dir`` is given, use the encoding saved with the feature table in that directory.
    """
    if features_dir:
        codebook = _load_codebook(spark, features_dir)
    else:
        codebook = Codebook.learn(read_complete_exams(spark, data_dir))
    return codebook.with_features(read_intake_exams(spark, data_dir)).select(
        "exam_id", *INDEX_COLUMNS, "features"
    )


def _get_feature_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, f"{folder}/features", max_parts=MAX_PARTS)


def _load_codebook(spark: SparkSession, folder: str) -> Codebook:
    if not (encoding_path := _get_feature_table(spark, folder).notes().get("encoding")):
        raise FileNotFoundError(f"no feature table has been built in {folder}")
    return Codebook.load(spark, f"{folder}/{encoding_path}")


def _build_feature_rows(codebook: Codebook, exams: DataFrame) -> DataFrame:
    return codebook.with_features(exams).select(
        "exam_id", *INDEX_COLUMNS, "features", "label"
    )


JOBS = (
    category_ranking,
    feature_slots,
    standardise_measures,
    build_feature_table,
    add_to_feature_table,
    extend_feature_table,
    strict_feature_vectors,
    encode_new_exams,
)
