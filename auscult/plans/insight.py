"""Model interpretability jobs: decision rules, feature importances, odds ratios and likelihood-ratio tests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.clinical import CATEGORICAL_COLUMNS, FEATURE_COLUMNS, NUMERIC_COLUMNS
from auscult.functions.tails import chi_square_tail
from auscult.models.classifiers import fit_model
from auscult.models.deviance import nested_deviances
from auscult.models.encoding import FeatureSpec, Scaling
from auscult.models.logistic import fit_per_group, fit_unpenalised
from auscult.models.trees import column_importances, rule_table, slot_importances
from auscult.plans.holdout import (
    EXAM_KEY,
    DEFAULT_TRAINING_CONFIG,
    Tuning,
    empty_if_untrainable,
    read_labelled_exams,
    split,
    with_presence_label,
)
from auscult.runtime import cached, create_local_dataframe
from auscult.sources.tables import read_complete_exams

TOP_COLUMNS = 10

# Codes that get a dummy variable. Each column's remaining codes, mainly the unremarkable one, form the reference level.
CONTRASTS = {"cp": (1, 2, 3), "thal": (6, 7), "slope": (2, 3), "restecg": (1, 2)}


def _indicators(column: str) -> dict[str, Column]:
    return {
        f"{column}_{code}": (F.col(column) == code).cast("double")
        for code in CONTRASTS[column]
    }


@empty_if_untrainable(
    "node int, column_name string, code int, threshold double, n bigint, class_counts array<bigint>, prediction int"
)
def tree_rules(
    spark: SparkSession, data_dir: str, tuning: Tuning = DEFAULT_TRAINING_CONFIG
) -> DataFrame:
    """Fit a decision tree on all complete exams and list its nodes as rules in the original, unscaled units.

    Node ``i`` routes exams that match its ``code``, or are at most its ``threshold``, to ``2i`` and others to ``2i + 1``.
    """
    unscaled_spec = FeatureSpec(centre=False, scale=False)
    model = fit_model(
        read_labelled_exams(spark, data_dir), tuning.tree(), EXAM_KEY, unscaled_spec
    )
    return rule_table(spark, model).withColumn("code", F.col("code").cast("int"))


@empty_if_untrainable(
    "slot int, column_name string, category string, importance double"
)
def forest_slot_importances(
    spark: SparkSession, data_dir: str, tuning: Tuning = DEFAULT_TRAINING_CONFIG
) -> DataFrame:
    """List the feature slots with non-zero random forest importance, along with their source column and category."""
    train, _ = split(read_labelled_exams(spark, data_dir), tuning)
    return slot_importances(spark, fit_model(train, tuning.forest(), EXAM_KEY)).filter(
        "importance > 0"
    )


@empty_if_untrainable("place int, column_name string, importance double")
def top_ten_column_importances(
    spark: SparkSession, data_dir: str, tuning: Tuning = DEFAULT_TRAINING_CONFIG
) -> DataFrame:
    """Rank the top ten severity predictors by random forest importance, treating all 13 columns as numeric."""
    numeric_spec = FeatureSpec(
        categories=(), measures=FEATURE_COLUMNS, centre=False, scale=False
    )
    model = fit_model(
        read_labelled_exams(spark, data_dir), tuning.forest(), EXAM_KEY, numeric_spec
    )
    return column_importances(spark, model).filter(F.col("place") <= TOP_COLUMNS)


def presence_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute disease presence odds ratios per standard deviation of each numeric column and for each dummy variable.

    Constant terms are uninformative and get an odds ratio of 1.
    """
    exams = with_presence_label(read_complete_exams(spark, data_dir))
    contrasts = {
        term: expr
        for name in CATEGORICAL_COLUMNS
        for term, expr in _indicators(name).items()
    }
    exams = exams.withColumns(contrasts)
    terms = (*NUMERIC_COLUMNS, *contrasts)
    scaling = Scaling.learn(exams, FeatureSpec(categories=(), measures=terms))
    standardised = exams.withColumns(
        {name: F.expr(scaling.measure_sql(name)) for name in NUMERIC_COLUMNS}
    )
    estimates = (
        fit_unpenalised(standardised, [term for term in terms if scaling.stddevs[term]])
        if scaling.n_rows
        else {}
    )
    coefficients = (
        (term, scaling.n_rows, estimates.get(term, 0.0))
        for term in ("intercept", *terms)
    )
    coefficients = create_local_dataframe(
        spark, coefficients, "term string, n bigint, coefficient double"
    )
    return coefficients.selectExpr("term", "n", "exp(coefficient) AS odds_ratio")


def adjusted_column_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each of the 13 columns in a logistic regression of disease presence, adjusting for the other twelve.

    These likelihood-ratio tests also cover the five columns that the classifiers do not use.
    """
    exams = with_presence_label(read_complete_exams(spark, data_dir))
    numeric_features = [name for name in FEATURE_COLUMNS if name not in CONTRASTS]
    # Standardising does not affect the deviance, but keeps each iteration's linear system well conditioned.
    scaling = Scaling.learn(
        exams, FeatureSpec(categories=(), measures=numeric_features)
    )
    terms_by_column = {
        name: {name: F.expr(scaling.measure_sql(name))} for name in numeric_features
    }
    terms_by_column |= {name: _indicators(name) for name in CONTRASTS}
    terms = {
        term: expr
        for column_terms in terms_by_column.values()
        for term, expr in column_terms.items()
    }

    results = []
    if scaling.n_rows:
        with cached(exams.withColumns(terms).select("label", *terms)) as design_df:
            full_deviance, *reduced_deviances = nested_deviances(
                design_df, list(terms), [[], *map(list, terms_by_column.values())]
            )
        for (name, column_terms), deviance in zip(
            terms_by_column.items(), reduced_deviances
        ):
            results.append(
                (
                    name,
                    scaling.n_rows,
                    len(column_terms),
                    full_deviance,
                    max(deviance, full_deviance),
                )
            )
    schema = "column_name string, n bigint, dof int, full_deviance double, reduced_deviance double"
    results = create_local_dataframe(spark, results, schema)
    return results.withColumn(
        "p_value",
        chi_square_tail(F.expr("reduced_deviance - full_deviance"), F.col("dof")),
    )


def site_presence_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a penalised logistic regression of disease presence per site, to compare numeric feature effects."""
    exams = with_presence_label(read_complete_exams(spark, data_dir))
    scaling = Scaling.learn(exams)
    standardised = exams.withColumns(
        {name: F.expr(scaling.measure_sql(name)) for name in NUMERIC_COLUMNS}
    )
    models = fit_per_group(standardised, "site_id", NUMERIC_COLUMNS, EXAM_KEY)
    odds_ratios = F.map_from_arrays(
        F.lit(["intercept", *NUMERIC_COLUMNS]), F.transform("coefficients", F.exp)
    )
    return models.select(
        "site_id", F.explode(odds_ratios).alias("term", "odds_ratio"), "n"
    ).select("site_id", "term", "n", "odds_ratio")


JOBS = (
    tree_rules,
    forest_slot_importances,
    top_ten_column_importances,
    presence_odds_ratios,
    adjusted_column_tests,
    site_presence_models,
)
