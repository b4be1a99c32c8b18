"""Infer the narrowest type that can represent a column's values, and cast to it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from cardsift.functions import sql, text
from cardsift.operators.columns import fields_except
from cardsift.operators.stage import Stage

# Ordered from narrowest to widest: each type accepts the values of those before it.
TYPES = ("empty", "int", "bigint", "double", "string")


def _narrowest_type_index(value: Column) -> Column:
    """Return the index in `TYPES` of the narrowest type that can represent a trimmed string."""
    is_integer = text.is_full_match(value, text.INTEGER_PATTERN)
    return (
        F.when(
            value.isNull() | value.isin("", *text.NULL_MARKERS), TYPES.index("empty")
        )
        .when(is_integer & value.try_cast("int").isNotNull(), TYPES.index("int"))
        .when(is_integer & value.try_cast("bigint").isNotNull(), TYPES.index("bigint"))
        .when(F.abs(text.number(value)) < float("inf"), TYPES.index("double"))
        .otherwise(TYPES.index("string"))
    )


def infer_types(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return n_values, n_not_numeric and inferred_type for each group of `value` strings."""
    return (
        cells.withColumn("kind", _narrowest_type_index(F.trim("value")))
        .groupBy(*keys)
        .agg(
            F.count_if(F.col("kind") > TYPES.index("empty")).alias("n_values"),
            F.count_if(F.col("kind") == TYPES.index("string")).alias("n_not_numeric"),
            F.lit(list(TYPES))[F.max("kind")].alias("inferred_type"),
        )
    )


def infer_file_types(headers: DataFrame, records: DataFrame) -> DataFrame:
    """Infer each file's column types from the records whose field count matches its header.

    Records are aggregated before the join with headers, so a large file does not skew the join.
    """
    keys = ["file_id", "n_fields", "index"]
    columns = headers.selectExpr(
        "file_id",
        "size(names) as n_fields",
        "posexplode(names) as (index, column_name)",
    )
    cells = records.selectExpr(
        "file_id", "size(fields) as n_fields", "fields"
    ).selectExpr("file_id", "n_fields", "posexplode_outer(fields) as (index, value)")
    return columns.join(infer_types(cells, keys), keys, "left").selectExpr(
        "file_id",
        "index + 1 as column_no",
        "column_name",
        "coalesce(n_values, 0) as n_values",
        "coalesce(n_not_numeric, 0) as n_not_numeric",
        "coalesce(inferred_type, 'empty') as inferred_type",
    )


@dataclass
class TypeCoercion(Stage):
    """Casts numeric strings to numeric types and downcasts longs that fit in an int.

    At transform time, values that cannot be cast to the fitted type become null.
    """

    types: dict[str, str]

    @classmethod
    def fit(cls, df: DataFrame, exclude: Sequence[str] = ()) -> TypeCoercion:
        fields = fields_except(df, exclude)
        names = [
            f.name for f in fields if isinstance(f.dataType, (StringType, LongType))
        ]
        values = sql.array(f"string({sql.quote(name)})" for name in names)
        cells = df.selectExpr(f"posexplode({values}) as (position, value)")
        numeric = infer_types(cells, ["position"]).filter(
            "inferred_type not in ('empty', 'string')"
        )
        return cls(
            {
                names[row.position]: row.inferred_type
                for row in sorted(numeric.collect())
            }
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        def cast_column(name: str, dtype: str) -> Column:
            value = F.trim(F.col(sql.quote(name)).cast("string"))
            return F.when(
                text.is_full_match(value, text.DECIMAL_PATTERN), value.try_cast(dtype)
            )

        return df.withColumns(
            {name: cast_column(name, dtype) for name, dtype in self.types.items()}
        )
