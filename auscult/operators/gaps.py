"""Profile missing values and measure the impact of dropping incomplete rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auscult.functions.missing import count_missing, is_complete
from auscult.functions.names import quoted, text_literal
from auscult.operators.frequencies import compute_proportions
from auscult.operators.moments import compute_column_moments, summarise_moments
from auscult.operators.reshape import add_missing_column_rows


def flag_missing_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Replace each column with an indicator (1 if missing, otherwise 0) and add the row total ``n_missing``."""
    flags = (count_missing([name]).alias(name) for name in columns)
    return df.select(*keep, *flags, count_missing(columns).alias("n_missing"))


def count_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count cells and missing values per column and in a 'total' row, before and after dropping incomplete rows."""
    flags = flag_missing_values(df, columns)

    def counts_expr(name: str, flag_col: str, cells_per_row: int) -> str:
        return f"""struct(
            {text_literal(name)} AS column_name,
            {cells_per_row} * count(*) AS n_cells,
            coalesce(sum({quoted(flag_col)}), 0) AS n_missing,
            {cells_per_row} * count_if(n_missing = 0) AS n_cells_after,
            coalesce(sum(IF(n_missing = 0, {quoted(flag_col)}, 0)), 0) AS n_missing_after)"""

    structs = [
        *(counts_expr(name, name, 1) for name in columns),
        counts_expr("total", "n_missing", len(columns)),
    ]
    return flags.selectExpr(f"array({', '.join(structs)}) AS lines").select(
        F.inline("lines")
    )


def count_missing_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each combination of columns that are missing together, with its row count ``n`` and ``share``."""
    patterns = compute_proportions(
        flag_missing_values(df, columns), [*columns, "n_missing"]
    )
    missing_names = ", ".join(
        f"IF({quoted(name)} = 1, {text_literal(name)}, NULL)" for name in columns
    )
    return patterns.selectExpr(
        f"concat_ws(',', {missing_names}) AS pattern",
        "n_missing AS n_columns",
        "n",
        "share",
    )


def compute_completeness(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Count rows, complete rows and missing values per group.

    ``worst_column`` is the column with the most missing values, with ties broken by name.
    """
    rank_structs = ", ".join(
        f"struct(-sum({quoted(name)}) AS rank, {text_literal(name)} AS name)"
        for name in columns
    )
    grouped = flag_missing_values(df, columns, by).groupBy(*by)
    return grouped.agg(
        F.count("*").alias("n"),
        F.expr("count_if(n_missing = 0) AS n_complete"),
        F.sum("n_missing").alias("n_missing_cells"),
        F.expr(
            f"IF(sum(n_missing) > 0, array_min(array({rank_structs})).name, NULL) AS worst_column"
        ),
    )


def compute_complete_case_bias(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compare each column's mean between incomplete and complete rows.

    ``std_diff`` is the standardised mean difference, using the pooled standard deviation. A magnitude above about 0.1
    indicates that the complete rows are not representative of the table.
    """
    group_stats = summarise_moments(
        compute_column_moments(
            df.withColumn("kept", is_complete(columns)), columns, ["kept"]
        )
    )

    def select_stats(condition: str) -> Column:
        return F.expr(f"max(IF({condition}, struct(n, mean, stddev), NULL))")

    pivoted = group_stats.groupBy("column_name").agg(
        select_stats("kept").alias("kept"), select_stats("NOT kept").alias("dropped")
    )
    return add_missing_column_rows(pivoted, columns).selectExpr(
        "column_name",
        "coalesce(kept.n, 0) AS n_kept",
        "coalesce(dropped.n, 0) AS n_dropped",
        "kept.mean AS mean_kept",
        "dropped.mean AS mean_dropped",
        "try_divide(dropped.mean - kept.mean, hypot(kept.stddev, dropped.stddev) / sqrt(2)) AS std_diff",
    )
