"""Fitted preprocessing stored as a DataFrame to support features of any cardinality."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from staycast.functions.sql_text import quote_identifier
from staycast.functions.values import array_literal
from staycast.ml.preprocessing import (
    ONE_HOT,
    SCALED,
    Slot,
    SlotSource,
    fit_slots,
    join_category_code,
)
from staycast.operators.columns import check_name_collisions, require_columns
from staycast.operators.timeline import with_window_measures, running_count
from staycast.schema import INT, struct_of
from staycast.sources.scratch import cached, materialize, create_small_dataframe

# Number of most frequent categories a model retains in addition to those used in tree splits.
# They do not affect predictions, but let monitoring distinguish known from unseen categories.
MAX_COLLECTED_CATEGORIES = 10_000


def assign_slot_indices(slots_df: DataFrame) -> DataFrame:
    """Replace the `place` sort key from `fit_slots` with a zero-based `slot` index."""
    indexed_df = with_window_measures(
        slots_df.withColumn("vector", F.lit(0)),
        "vector",
        ["place"],
        n=running_count(F.lit(True)),
    )
    return indexed_df.selectExpr("int(n - 1) AS slot", "* EXCEPT (vector, place, n)")


@dataclass(frozen=True)
class SlotTable:
    """Materialized output of `assign_slot_indices`. Only numeric slots are kept on the driver."""

    table: DataFrame
    categorical: Sequence[str]
    numeric: dict[int, Slot]

    @classmethod
    def fit(
        cls, df: DataFrame, categorical_cols: Sequence[str], numeric_cols: Sequence[str]
    ) -> "SlotTable":
        """Fit one slot per category (code point order, nulls last), then one per numeric column."""
        with cached(fit_slots(df, categorical_cols, numeric_cols)) as slots_df:
            return cls.read(
                materialize(assign_slot_indices(slots_df), "slots"), categorical_cols
            )

    @classmethod
    def read(cls, table: DataFrame, categorical_cols: Sequence[str]) -> "SlotTable":
        return cls(
            table,
            categorical_cols,
            _collect_slots_by_index(table.filter(F.col("kind") == SCALED)),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the sparse vector `features`, a map from slot to value that omits one-hot zeros.

        Missing numeric values are kept as null entries.
        """
        categories_df = self._categories().withColumn("code", F.col("slot"))
        active_slots = F.array_compact(
            F.slice("inputs", 1, len(self.categorical))
        ).cast("array<int>")
        features = F.map_from_arrays(
            F.concat(active_slots, array_literal(self.numeric, "int")),
            F.concat(
                F.array_repeat(F.lit(1.0), F.size(active_slots)),
                F.slice("inputs", len(self.categorical) + 1, len(self.numeric)),
            ),
        )
        return (
            self.with_inputs(df, categories_df)
            .withColumn("features", features)
            .drop("inputs")
        )

    def cells(self, vectors_df: DataFrame) -> DataFrame:
        """Explode `features` into a row per `slot` with `feature` and `value`, including zeros."""
        bounds = F.min("slot").alias("first"), F.max("slot").alias("last")
        spans_df = self.table.groupBy("feature").agg(*bounds)
        spans_array = array_literal(
            map(Row.asDict, spans_df.collect()), spans_df.schema.simpleString()
        )
        value_expr = "if(map_contains_key(features, slot), features[slot], 0) AS value"
        return (
            vectors_df.withColumn("_span", F.explode(spans_array))
            .withColumn("slot", F.explode(F.sequence("_span.first", "_span.last")))
            .selectExpr("* EXCEPT (features, _span)", "_span.feature", value_expr)
        )

    def coded_categories(self, min_rows: float) -> DataFrame:
        """Return categories with at least `min_rows` rows, with a zero-based `code` per `input`."""
        frequent_df = self._categories().filter(F.col("n_values") >= min_rows)
        indexed_df = with_window_measures(
            frequent_df, "input", ["slot"], code=running_count(F.lit(True))
        )
        return materialize(
            indexed_df.withColumn("code", F.expr("int(code - 1)")), "categories"
        )

    def with_inputs(self, df: DataFrame, categories_df: DataFrame) -> DataFrame:
        """Add the `inputs` array: category codes (null if unmatched), then scaled numeric values."""
        require_columns(
            df, [*self.categorical, *(s.feature for s in self.numeric.values())]
        )
        check_name_collisions(df, ["inputs"])
        code_cols = [f"_code_{index}" for index in range(len(self.categorical))]
        for index, (feature, code_col) in enumerate(zip(self.categorical, code_cols)):
            df = join_category_code(
                df,
                quote_identifier(feature),
                categories_df.filter(f"input = {index}"),
                code_col,
            )
        input_exprs = [f"double({code_col})" for code_col in code_cols] + [
            s.scaled for s in self.numeric.values()
        ]
        return df.withColumn("inputs", F.expr(f"array({', '.join(input_exprs)})")).drop(
            *code_cols
        )

    def numbers_of(
        self, sources: Collection[SlotSource], categories_df: DataFrame
    ) -> dict[SlotSource, int]:
        """Map the given (input, code) pairs and all numeric inputs to their slot indices."""
        records = [source._asdict() for source in sources]
        sources_df = create_small_dataframe(
            self.table.sparkSession, records, struct_of(input=INT, code=INT)
        )
        matched_rows = (
            categories_df.join(sources_df, ["input", "code"])
            .select("input", "code", "slot")
            .collect()
        )
        numeric_slots = enumerate(self.numeric, len(self.categorical))
        return {SlotSource(*row[:2]): row.slot for row in matched_rows} | {
            SlotSource(index, None): slot for index, slot in numeric_slots
        }

    def listed(self, used_slots: Collection[int]) -> dict[int, Slot]:
        """Collect used, frequent and numeric slots for a model, keyed and ordered by index."""
        is_used = F.expr(f"slot IN ({', '.join(map(str, [-1, *used_slots]))})")
        ranked_df = self.table.filter(F.col("kind") == ONE_HOT).orderBy(
            is_used.desc(), F.desc("n_values"), "slot"
        )
        return (
            _collect_slots_by_index(
                ranked_df.limit(len(used_slots) + MAX_COLLECTED_CATEGORIES)
            )
            | self.numeric
        )

    def _categories(self) -> DataFrame:
        return self.table.filter(F.col("kind") == ONE_HOT).select(
            self._input().alias("input"), "category", "slot", "n_values"
        )

    def _input(self) -> Column:
        features = array_literal(self.categorical, "string")
        return (F.array_position(features, F.col("feature")) - 1).cast("int")


def _collect_slots_by_index(slots_df: DataFrame) -> dict[int, Slot]:
    rows = sorted(slots_df.select("slot", *Slot._fields).collect())
    return {row.slot: Slot(*row[1:]) for row in rows}
