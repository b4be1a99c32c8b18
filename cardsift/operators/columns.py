"""Select columns by type and align them by name."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType, StructField

from cardsift.functions import sql


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ValueError listing all missing columns, if there are any."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"Missing required columns: {', '.join(missing)}")


def fields_except(df: DataFrame, exclude: Iterable[str]) -> list[StructField]:
    excluded = set(exclude)
    return [field for field in df.schema if field.name not in excluded]


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    return [
        f.name
        for f in fields_except(df, exclude)
        if isinstance(f.dataType, NumericType)
    ]


def text_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    return [
        f.name for f in fields_except(df, exclude) if isinstance(f.dataType, StringType)
    ]


def select_by_name(df: DataFrame, *columns: str) -> DataFrame:
    """Select columns by literal name, quoting names to allow special characters."""
    return df.selectExpr(*map(sql.quote, columns))


def align_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select `keep`, then `features` in order by exact name, filling missing features with 0."""
    existing_columns = set(df.columns)
    aligned = [
        sql.quote(n) if n in existing_columns else f"0D as {sql.quote(n)}"
        for n in features
    ]
    return df.selectExpr(*map(sql.quote, keep), *aligned)
