"""Model signatures: the input fields a model expects and the output it produces."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staycast.functions.sql_text import finite_or_null, quote_identifier
from staycast.schema import BIGINT, INT, STRING, struct_of
from staycast.sources.scratch import create_small_dataframe


class Field(NamedTuple):
    """A signature field. `n_missing` counts its null, NaN or infinite training values."""

    field_name: str
    field_type: str
    n_missing: int


@dataclass(frozen=True)
class Signature:
    fields: tuple[Field, ...]
    output: Field = Field("prediction", "int", 0)

    @classmethod
    def infer(cls, df: DataFrame) -> "Signature":
        """Infer a signature with one field per column, preserving column order and types."""
        value_exprs = [
            (
                finite_or_null(quote_identifier(name))
                if dtype in ("float", "double")
                else quote_identifier(name)
            )
            for name, dtype in df.dtypes
        ]
        missing_counts = df.selectExpr(
            *[f"count_if(isnull({expr}))" for expr in value_exprs]
        ).first()
        return cls(
            tuple(Field(*column, n) for column, n in zip(df.dtypes, missing_counts))
        )

    @classmethod
    def from_json(cls, data: dict) -> "Signature":
        return cls(
            tuple(Field(**field) for field in data["inputs"]), Field(**data["output"])
        )

    def to_json(self) -> dict:
        return {
            "inputs": [field._asdict() for field in self.fields],
            "output": self.output._asdict(),
        }

    @property
    def schema(self) -> StructType:
        columns = [
            f"{quote_identifier(name)} {dtype}" for name, dtype, _ in self.fields
        ]
        return StructType.fromDDL(", ".join(columns))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per field with its `field_no`, marked `required` if never missing."""
        records = [
            {"field_no": i, **field._asdict()} for i, field in enumerate(self.fields)
        ]
        schema = struct_of(
            field_no=INT, field_name=STRING, field_type=STRING, n_missing=BIGINT
        )
        return create_small_dataframe(spark, records, schema).selectExpr(
            "*", "n_missing = 0 AS required"
        )
