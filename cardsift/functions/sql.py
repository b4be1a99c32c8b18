"""SQL string builders for expressions that are repeated over many columns.

A Column tree costs several calls into the JVM per node, which adds up to seconds on a
46-column table. The equivalent SQL string costs one call and produces the same plan.
"""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float | None) -> str:
    """Format `value` as a double literal without losing precision."""
    if value is None:
        return "double(null)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def string(value: str) -> str:
    """Format `value` as an escaped string literal."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def stack(rows: Sequence[Sequence[str]], *names: str) -> str:
    """Build a `stack` generator that expands each input row into the given rows of expressions."""
    cells = ", ".join(cell for row in rows for cell in row)
    return f"stack({len(rows)}, {cells}) as ({', '.join(names)})"


def let(name: str, value: str, body: str) -> str:
    """Bind `value` to `name` in `body` so it is evaluated once, even if a lambda reuses it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def is_finite(name: str) -> str:
    """Build a predicate that is false (never null) for null, NaN and infinite values."""
    return f"({quote(name)} is not null and abs(double({quote(name)})) < double('inf'))"


def finite(name: str) -> str:
    """Cast a column to double, mapping NaN and infinities to null and -0.0 to 0.0."""
    return f"if(abs(double({quote(name)})) < double('inf'), double({quote(name)}) + 0D, null)"


def missing_to_null(field: StructField) -> str:
    """Map NaN and infinities to null in a floating-point column. Leave other types unchanged."""
    is_float = isinstance(field.dataType, (DoubleType, FloatType))
    return finite(field.name) if is_float else quote(field.name)


def to_aliased_columns(exprs: Mapping[str, str]) -> list[Column]:
    """Convert a mapping of names to SQL expressions into aliased Columns."""
    return [F.expr(f"{expr} as {quote(name)}") for name, expr in exprs.items()]


def with_sql_columns(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in one projection."""
    if not exprs:
        return df
    return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})
