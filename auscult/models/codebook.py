"""Feature encoding that keeps category codes in a lookup table to support high-cardinality columns."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.functions.missing import is_complete
from auscult.functions.names import quoted
from auscult.models.encoding import (
    DEFAULT_FEATURE_SPEC,
    FeatureSpec,
    Scaling,
    index_column,
)
from auscult.operators.categories import rank_category_codes
from auscult.runtime import broadcast_if_small, create_local_dataframe, run_concurrently
from auscult.sources.stored import StoredTable


@dataclass(frozen=True)
class Codebook:
    """A lookup table from ``codes`` to ``category_index``, with each category's cardinality and the measure scaling."""

    scaling: Scaling
    codes: DataFrame
    n_codes: Mapping[str, int]

    @classmethod
    def learn(
        cls, df: DataFrame, spec: FeatureSpec = DEFAULT_FEATURE_SPEC
    ) -> "Codebook":
        """Index codes by descending frequency, breaking ties by string value. ``df`` must have no missing inputs."""
        scaling, ranked = run_concurrently(
            df.sparkSession,
            lambda: Scaling.learn(df, spec),
            lambda: broadcast_if_small(rank_category_codes(df, spec.categories)),
        )
        codes = ranked.selectExpr(
            "column_name", "category", "double(value) AS code", "category_index"
        )
        cardinalities = codes.agg(
            *(F.count_if(F.col("column_name") == name) for name in spec.categories)
        ).first()
        return cls(scaling, codes, dict(zip(spec.categories, cardinalities)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Codebook":
        table = StoredTable(spark, path)
        codes = table.read().filter("kind = 'code'").drop("slot", "kind")
        metadata = table.notes()
        return cls(
            Scaling.from_json(metadata["scaling"]),
            broadcast_if_small(codes),
            metadata["n_codes"],
        )

    def save(self, path: str) -> None:
        """Save the ``slots`` as a table, with the scaling and cardinalities in its metadata."""
        table = StoredTable(self.codes.sparkSession, path)
        table.replace(
            self.slots(), scaling=self.scaling.to_json(), n_codes=self.n_codes
        )

    def slots(self) -> DataFrame:
        """Return one row describing each feature vector ``slot``. Its ``kind`` is 'code', 'unknown' or 'measure'."""
        spec = self.scaling.spec
        *offsets, measure_offset = accumulate(
            map(self._width, spec.categories), initial=0
        )
        offset = F.map_from_arrays(F.lit(list(spec.categories)), F.lit(offsets))[
            F.col("column_name")
        ]
        known = self.codes.select(
            (offset + F.col("category_index")).alias("slot"),
            F.lit("code").alias("kind"),
            "*",
        )
        others = [
            (measure_offset + i, "measure", name)
            for i, name in enumerate(spec.measures)
        ]
        if not spec.strict:
            others += [
                (start + self.n_codes[name], "unknown", name)
                for start, name in zip(offsets, spec.categories)
            ]
        others = create_local_dataframe(
            self.codes.sparkSession, others, "slot int, kind string, column_name string"
        )
        return known.unionByName(others, allowMissingColumns=True)

    def with_indices(self, df: DataFrame) -> DataFrame:
        """Add ``<category>_index`` columns. Unseen or missing codes get the index after the last known code."""
        for name, n_codes in self.n_codes.items():
            lookup = self.codes.filter(F.col("column_name") == name).selectExpr(
                "code AS _code", "category_index AS _rank"
            )
            df = df.join(lookup, F.col(name) == F.col("_code"), "left")
            df = df.withColumn(
                index_column(name), F.coalesce("_rank", F.lit(n_codes))
            ).drop("_code", "_rank")
        return df

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add the index columns and the ``features`` array, which is null where a measure is missing."""
        spec = self.scaling.spec
        measures_sql = (
            f"array({', '.join(map(self.scaling.measure_sql, spec.measures))})"
        )
        vector = F.expr(
            f"concat({', '.join(map(self._indicators, spec.categories))}, {measures_sql})"
        )
        features = F.when(is_complete(spec.measures), vector)
        for name in spec.categories if spec.strict else ():
            error_message = F.concat_ws(
                " ",
                F.lit(f"unseen or missing code in {name}:"),
                F.col(name).cast("string"),
            )
            is_known = F.col(index_column(name)) < self.n_codes[name]
            features = F.when(is_known, features).otherwise(
                F.raise_error(error_message)
            )
        return self.with_indices(df).withColumn("features", features)

    def _width(self, category: str) -> int:
        return (
            max(self.n_codes[category] - 1, 0)
            if self.scaling.spec.strict
            else self.n_codes[category] + 1
        )

    def _indicators(self, category: str) -> str:
        """Build SQL that one-hot encodes a category by slicing a constant array so its only 1 is at the row's index."""
        zeros = f"array_repeat(0D, {self.n_codes[category]})"
        start = f"{self.n_codes[category] + 1} - {quoted(index_column(category))}"
        return f"slice(concat({zeros}, array(1D), {zeros}), {start}, {self._width(category)})"
