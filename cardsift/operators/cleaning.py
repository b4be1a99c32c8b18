"""Remove duplicate, incomplete and out-of-range rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from cardsift.functions import sql
from cardsift.operators import outliers
from cardsift.operators.columns import select_by_name, require_columns
from cardsift.operators.validation import (
    LABEL_RULES,
    input_rules,
    is_labelled,
    is_valid,
)
from cardsift.plans.concurrency import run_concurrently
from cardsift.plans.staging import checkpointed, local_table
from cardsift.schema import ID, INPUTS, LABEL, MEASURES
from cardsift.settings import validate_choice


def _group_by_values(df: DataFrame, columns: Sequence[str]) -> GroupedData:
    """Group by `columns`, treating all kinds of missing value as equal.

    Partial aggregation combines duplicates map-side, so a heavily duplicated row is shuffled
    only once per task. A window over the same keys would send every duplicate to one partition.
    """
    normalised_exprs = [
        f"{sql.missing_to_null(field) if field.name in columns else sql.quote(field.name)}"
        f" as {sql.quote(field.name)}"
        for field in df.schema
    ]
    return df.selectExpr(*normalised_exprs).groupBy(*map(sql.quote, columns))


def find_duplicate_groups(df: DataFrame, id_column: str = ID) -> DataFrame:
    """Return each distinct row, ignoring the id, with its first_<id>, last_<id> and `copies`."""
    columns = [name for name in df.columns if name != id_column]
    return _group_by_values(df, columns).agg(*_duplicate_group_aggregates(id_column))


def _duplicate_group_aggregates(id_column: str) -> list[Column]:
    return [
        F.min(id_column).alias(f"first_{id_column}"),
        F.max(id_column).alias(f"last_{id_column}"),
        F.count("*").alias("copies"),
    ]


def deduplicate_with_counts(
    df: DataFrame, strategy: str = "keep_first", id_column: str = ID
) -> DataFrame:
    """Return first_<id>, last_<id>, `copies` and the `retained` row for each group of equal rows.

    The retained row keeps its original values. To reduce shuffle size, it carries only the values
    that cannot be recovered from the grouping key, such as infinities.
    """
    columns = [name for name in df.columns if name != id_column]
    float_columns = [
        name
        for name, dtype in df.dtypes
        if dtype in ("double", "float") and name in columns
    ]
    special_values = {
        name: f"if({sql.finite(name)} is null or {sql.quote(name)} = 0, {sql.quote(name)}, null)"
        for name in float_columns
    }
    original_values = F.struct(id_column, *sql.to_aliased_columns(special_values))
    min_or_max_by = F.max_by if _keeps_last(strategy) else F.min_by
    groups = _group_by_values(df.withColumn("_own", original_values), columns).agg(
        *_duplicate_group_aggregates(id_column),
        min_or_max_by("_own", id_column).alias("_own"),
    )
    restored = {name: sql.quote(name) for name in df.columns}
    restored |= {
        name: f"coalesce(_own.{sql.quote(name)}, {sql.quote(name)})"
        for name in float_columns
    }
    restored[id_column] = f"_own.{sql.quote(id_column)}"
    return groups.withColumn(
        "retained", F.struct(*sql.to_aliased_columns(restored))
    ).drop(*columns, "_own")


def _keeps_last(strategy: str) -> bool:
    """Return whether `strategy` keeps the last duplicate; 'drop' is an alias of 'keep_first'."""
    validate_choice("duplicate strategy", strategy, "drop", "keep_first", "keep_last")
    return strategy == "keep_last"


def deduplicate(
    df: DataFrame,
    columns: Sequence[str],
    strategy: str = "keep_first",
    id_column: str = ID,
) -> DataFrame:
    """Deduplicate on `columns`, keeping the first or last row by id with all its other columns."""
    min_or_max, min_or_max_by = (
        (F.max, F.max_by) if _keeps_last(strategy) else (F.min, F.min_by)
    )
    other_columns = [name for name in df.columns if name not in (*columns, id_column)]
    deduplicated_df = _group_by_values(df, columns).agg(
        min_or_max(id_column).alias(id_column),
        *[
            min_or_max_by(sql.quote(name), id_column).alias(name)
            for name in other_columns
        ],
    )
    return select_by_name(deduplicated_df, *df.columns)


def drop_missing(df: DataFrame, columns: Sequence[str] = INPUTS) -> DataFrame:
    """Drop rows with a missing value in any of `columns`."""
    return df.filter(
        " and ".join(
            f"{sql.missing_to_null(df.schema[c])} is not null" for c in columns
        )
    )


def clean_transactions(df: DataFrame, id_column: str = ID) -> DataFrame:
    """Return the id, inputs and label of the first occurrence of each valid, labelled row."""
    columns = (*INPUTS, LABEL)
    require_columns(df, (id_column, *columns))
    valid_df = select_by_name(df, id_column, *columns).filter(
        is_labelled() & is_valid()
    )
    return deduplicate(valid_df, columns, id_column=id_column)


def cleaning_report(df: DataFrame) -> DataFrame:
    """Count the input rows, output rows and affected cells of each cleaning step, in order."""
    spark, columns = df.sparkSession, (*INPUTS, LABEL)
    rules = [*input_rules(), *LABEL_RULES]
    n_missing = " + ".join(
        f"int({rule.broken})" for rule in rules if rule.name == "missing"
    )
    n_out_of_range = " + ".join(
        f"int({rule.broken})" for rule in rules if rule.name != "missing"
    )
    distinct_df = checkpointed(
        _group_by_values(select_by_name(df, *columns), columns)
        .count()
        .selectExpr(
            *MEASURES,
            "count as copies",
            f"{n_missing} as gaps",
            f"{n_out_of_range} as strays",
        )
    )
    clean_df = distinct_df.filter("gaps + strays = 0")

    def count_outlier_flags() -> int:
        counts = outliers.count_outliers(
            clean_df, outliers.fit_fences(clean_df, MEASURES)
        )
        return sum(
            sorted(counts.values(), reverse=True)[: outliers.MAX_FLAGGED_COLUMNS]
        )

    totals_df = distinct_df.selectExpr(
        "coalesce(sum(copies), 0) as raw",
        "count(*) as distinct",
        "count_if(gaps = 0) as complete",
        "count_if(gaps + strays = 0) as clean",
        "coalesce(sum(gaps), 0) as gaps",
        "coalesce(sum(if(gaps = 0, strays, 0)), 0) as strays",
    )
    totals, n_flags = run_concurrently(spark, totals_df.first, count_outlier_flags)
    steps = [
        (1, "duplicates", totals.raw, totals.distinct, 0),
        (2, "missing", totals.distinct, totals.complete, totals.gaps),
        (3, "out_of_range", totals.complete, totals.clean, totals.strays),
        (4, "outliers", totals.clean, totals.clean, n_flags),
    ]
    schema = "step_no int, step_name string, rows_in long, rows_out long, n_cells long"
    return local_table(spark, steps, schema)
