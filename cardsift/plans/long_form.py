"""Compute per-column statistics in a single grouped query.

A wide table is melted to (position, value) rows and grouped by position. The melt feeds the
partial aggregate directly, so only one row per column and task is shuffled, and the number of
jobs and the size of the generated code do not grow with the number of columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.functions import sql
from cardsift.plans.staging import local_table


def melt(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot to one (*keep, position, value) row per finite value.

    `position` is the index into `columns`.
    """
    values = sql.array(f"double({sql.quote(name)})" for name in columns)
    return (
        df.selectExpr(
            *map(sql.quote, keep), f"posexplode({values}) as (position, value)"
        )
        .filter(sql.is_finite("value"))
        .withColumn("value", F.expr("value + 0D"))
    )


def column_name_at(columns: Sequence[str], position_col: str = "position") -> Column:
    """Return an expression that maps a position to its column name."""
    return F.expr(f"string({sql.array(map(sql.string, columns))}[{position_col}])")


def reindex_by_columns(
    stats: DataFrame, columns: Sequence[str], name_col: str
) -> DataFrame:
    """Add column names to `stats`, filling in null statistics for columns that have no row.

    `stats` must have at most one row per position.
    """
    names = local_table(
        stats.sparkSession, enumerate(columns), f"position int, {name_col} string"
    )
    return names.join(F.broadcast(stats), "position", "left")


def rank_columns(report: DataFrame, score: Column) -> DataFrame:
    """Add `rank_no` to a report with one row per column, by descending score and then position."""
    entry = F.struct((-score).alias("order"), "position", F.struct("*").alias("row"))
    ordered = report.agg(F.array_sort(F.collect_list(entry)).alias("entries"))
    return ordered.selectExpr("posexplode(entries)").selectExpr(
        "col.row.*", "pos + 1 as rank_no"
    )
