"""One-hot encoding and standardization, fitted with aggregations and applied as SQL expressions."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions.sql_text import finite_or_null, sql_literal, quote_identifier
from staycast.functions.values import array_literal
from staycast.operators.columns import check_name_collisions, require_columns
from staycast.operators.joins import lookup_join
from staycast.operators.statistics import compute_feature_statistics
from staycast.schema import INT, SLOT_SCHEMA, STRING, struct_of, types_of
from staycast.sources.scratch import materialize, create_small_dataframe

ONE_HOT, SCALED = "one_hot", "scaled"

# Vocabularies above this size use a hash join; smaller ones scan an array literal.
MAX_INLINE_CATEGORIES = 128

_CODES_SCHEMA = struct_of(category=STRING, code=INT)


class Slot(NamedTuple):
    """One position in the feature vector."""

    feature: str
    kind: str
    category: str | None = None
    mean: float | None = 0.0
    scale: float = 1.0

    @property
    def scaled(self) -> str:
        """SQL expression for the standardized value of a numeric slot."""
        return f"({finite_or_null(quote_identifier(self.feature))} - {sql_literal(self.mean)}) / {sql_literal(self.scale)}"


class SlotSource(NamedTuple):
    """A slot's input index and, for a one-hot slot, the category code that sets it to 1."""

    input: int
    code: int | None


@dataclass(frozen=True)
class Preprocessor:
    """Fitted preprocessing stored with a model. `SlotTable` handles fitting and vectorization.

    Trees read each row as a compact `inputs` array with one number per feature, where
    categorical features are represented by their category codes.
    """

    slots: tuple[Slot, ...]

    @classmethod
    def scaler(cls, rows: DataFrame, numeric_cols: Sequence[str]) -> "Preprocessor":
        """Fit a preprocessor that only standardizes numeric features."""
        slot_rows = (
            fit_slots(rows, [], numeric_cols).select("place", *Slot._fields).collect()
        )
        return cls(tuple(Slot(*row[1:]) for row in sorted(slot_rows)))

    def to_table(self, spark: SparkSession) -> DataFrame:
        records = [
            {"slot": index, **slot._asdict()} for index, slot in enumerate(self.slots)
        ]
        return create_small_dataframe(
            spark, records, struct_of(slot=INT, **types_of(SLOT_SCHEMA))
        )

    @property
    def columns(self) -> list[str]:
        """Required input columns."""
        return list(dict.fromkeys(slot.feature for slot in self.inputs))

    @cached_property
    def inputs(self) -> dict[Slot, dict[str | None, int]]:
        """Mapping from each input (a slot with its category cleared) to its category codes."""
        inputs = {}
        for slot in self.slots:
            codes = inputs.setdefault(slot._replace(category=None), {})
            if slot.kind == ONE_HOT:
                codes.setdefault(slot.category, len(codes))
        return inputs

    @cached_property
    def sources(self) -> list[SlotSource]:
        """Input index and category code of each slot."""
        indexed_inputs = {
            key: (index, codes)
            for index, (key, codes) in enumerate(self.inputs.items())
        }
        slot_inputs = [
            (slot, *indexed_inputs[slot._replace(category=None)]) for slot in self.slots
        ]
        return [
            SlotSource(index, codes.get(slot.category))
            for slot, index, codes in slot_inputs
        ]

    def with_inputs(
        self, rows: DataFrame, used_slots: Collection[int] = ()
    ) -> DataFrame:
        """Add the `inputs` array. Missing numbers and categories not in `used_slots` are null."""
        require_columns(rows, self.columns)
        check_name_collisions(rows, ["inputs"])
        code_cols = []
        input_exprs = []
        used_sources = {self.sources[slot] for slot in used_slots}
        for index, (slot, all_codes) in enumerate(self.inputs.items()):
            column = quote_identifier(slot.feature)
            codes = {
                value: code
                for value, code in all_codes.items()
                if (index, code) in used_sources
            }
            if slot.kind == SCALED:
                input_exprs.append(slot.scaled)
            elif len(codes) <= MAX_INLINE_CATEGORIES:
                vocabulary = f"array({', '.join(map(sql_literal, [*codes, '']))})"
                position = f"int(array_position({vocabulary}, string({column})))"
                code = f"get(array({', '.join(map(sql_literal, codes.values()))}), {position} - 1)"
                input_exprs.append(
                    f"double(if(isnull({column}), {sql_literal(codes.get(None))}, {code}))"
                )
            else:
                code_cols.append(f"_code_{index}")
                records = [
                    {"category": value, "code": code} for value, code in codes.items()
                ]
                codes_df = create_small_dataframe(
                    rows.sparkSession, records, _CODES_SCHEMA
                )
                rows = join_category_code(
                    rows, column, materialize(codes_df, "codes"), code_cols[-1]
                )
                input_exprs.append(f"double({code_cols[-1]})")
        return rows.withColumn(
            "inputs", F.expr(f"array({', '.join(input_exprs)})")
        ).drop(*code_cols)


def fit_slots(
    rows: DataFrame, categorical_cols: Sequence[str], numeric_cols: Sequence[str]
) -> DataFrame:
    """Compute slots and their `n_values` in one aggregation over a batch or streaming DataFrame.

    Sort the result by `place` to order slots by feature, then by category with nulls last.
    """
    features = array_literal([*categorical_cols, *numeric_cols], "string")
    is_categorical = f"feature_no <= {len(categorical_cols)}"
    return (
        compute_feature_statistics(rows, categorical_cols, numeric_cols)
        .withColumn("feature_no", F.array_position(features, F.col("feature")))
        .selectExpr(
            "struct(feature_no, isnull(category), category) AS place",
            "feature",
            f"if({is_categorical}, '{ONE_HOT}', '{SCALED}') AS kind",
            "category",
            f"if({is_categorical}, n_rows, n_values) AS n_values",
            f"if({is_categorical}, 0, mean) AS mean",
            "scale",
        )
    )


def join_category_code(
    rows: DataFrame, column: str, codes_df: DataFrame, name: str
) -> DataFrame:
    """Join `column` to `category` in a materialized lookup table and add its `code` as `name`."""
    # Prefix non-null values and map null to '' so the join key also matches the null category.
    key_template = "coalesce('=' || string({}), '') AS _category"
    lookup_df = codes_df.selectExpr(key_template.format("category"), f"code AS {name}")
    return lookup_join(
        rows.selectExpr("*", key_template.format(column)), lookup_df, ["_category"]
    ).drop("_category")
