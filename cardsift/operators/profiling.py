"""Data profiling: missing values, distinct counts, class balance, hourly activity and sampling.

Every profile covers all rows. Null, NaN and infinite values count as missing; empty strings do not.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsift.functions import clock, draws, sql, statistics
from cardsift.operators.balancing import count_classes
from cardsift.operators.cleaning import find_duplicate_groups
from cardsift.operators.columns import numeric_columns
from cardsift.plans.long_form import reindex_by_columns, melt, column_name_at
from cardsift.plans.order_statistics import column_quantiles
from cardsift.plans.sampling import draw_sample
from cardsift.plans.staging import local_table
from cardsift.schema import AMOUNT, CATEGORIES, ID, LABEL, TIME
from cardsift.settings import DEFAULT_SEED

ALL_DAYS = -1

# 2**14 HyperLogLog registers give a standard error under 1%.
_SKETCH_BITS = 14


def data_columns(df: DataFrame, id_column: str = ID) -> list[str]:
    return [name for name in df.columns if name != id_column]


def _missing_indicators(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return one SQL expression per column: 1 if the value is missing, else 0."""
    return [f"int({sql.missing_to_null(df.schema[name])} is null)" for name in columns]


def missing_mask(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a mask with one character per column: '1' if the value is missing, else '0'."""
    flags = [
        f"if({indicator} = 1, '1', '0')"
        for indicator in _missing_indicators(df, columns)
    ]
    return F.expr(f"concat({', '.join(flags)})")


def overview(
    df: DataFrame,
    id_column: str = ID,
    categories: Sequence[str] = CATEGORIES,
    is_distinct: bool = False,
) -> DataFrame:
    """Return a one-row summary of shape, missing cells, duplicates, class balance and time span.

    Counting duplicates shuffles every column. Set `is_distinct` to skip it for deduplicated input.
    """
    columns = data_columns(df, id_column)
    n_numeric = len(numeric_columns(df, exclude=(id_column, *categories)))
    groups_df = (
        df.withColumn("copies", F.lit(1))
        if is_distinct
        else find_duplicate_groups(df, id_column)
    )
    totals_df = groups_df.selectExpr(
        "coalesce(sum(copies), 0) as n_rows",
        f"coalesce(sum(copies * ({' + '.join(_missing_indicators(df, columns))})), 0) as missing_cells",
        "coalesce(sum(copies - 1), 0) as duplicate_rows",
        f"coalesce(sum(copies) filter (where {LABEL} = 0), 0) as n_legit",
        f"coalesce(sum(copies) filter (where {LABEL} = 1), 0) as n_fraud",
        f"max({sql.finite(TIME)}) as span",
    )
    return totals_df.selectExpr(
        "n_rows",
        f"{len(columns)} as n_columns",
        f"{n_numeric} as n_numeric",
        f"{len(columns) - n_numeric} as n_categorical",
        "missing_cells",
        "duplicate_rows",
        "try_divide(duplicate_rows, n_rows) as duplicate_share",
        "n_legit",
        "n_fraud",
        "try_divide(greatest(n_legit, n_fraud), least(n_legit, n_fraud)) as imbalance_ratio",
        f"span / {clock.SECONDS_PER_HOUR} as span_hours",
        f"span / {clock.SECONDS_PER_DAY} as span_days",
    )


def missing_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count missing values per column, banded as 'high' above 30% and 'medium' above 5%."""
    counts_sql = sql.array(
        f"coalesce(sum({indicator}), 0)"
        for indicator in _missing_indicators(df, columns)
    )
    missing_pct = F.col("missing_pct")
    band = (
        F.when(missing_pct > 30, "high")
        .when(missing_pct > 5, "medium")
        .otherwise("low")
    )
    return (
        df.selectExpr("count(*) as n_rows", f"{counts_sql} as counts")
        .selectExpr("*", "posexplode(counts) as (position, n_missing)")
        .withColumn(
            "missing_pct", F.expr(statistics.ratio_or_zero("100 * n_missing", "n_rows"))
        )
        .select(
            column_name_at(columns).alias("column_name"),
            "n_missing",
            "missing_pct",
            band.alias("band"),
            F.expr("aggregate(counts, 0L, (total, n) -> total + n) as total_missing"),
            F.expr("size(array_remove(counts, 0L)) as columns_affected"),
        )
    )


def missing_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows for each combination of missing columns."""
    patterns_df = df.groupBy(missing_mask(df, columns).alias("missing_mask")).count()
    return patterns_df.selectExpr(
        "missing_mask",
        "length(replace(missing_mask, '0')) as n_missing_columns",
        "count as n_rows",
        f"try_divide(count, {df.count()}L) as row_share",
    )


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact non-missing and distinct counts per column, with one shuffle per data type."""
    structs_by_type = defaultdict(list)
    for position, name in enumerate(columns):
        field = df.schema[name]
        structs_by_type[field.dataType].append(
            f"struct({position}, {sql.missing_to_null(field)} as value)"
        )
    count_dfs = [
        df.selectExpr(f"inline({sql.array(structs)}) as (position, value)")
        .filter("value is not null")
        .groupBy("position")
        .agg(
            F.count("*").alias("n_values"),
            F.count_distinct("value").alias("n_distinct"),
        )
        for structs in structs_by_type.values()
    ]
    counts_df = reindex_by_columns(
        reduce(DataFrame.union, count_dfs), columns, "column_name"
    )
    return counts_df.drop("position").fillna(0)


def distinct_counts_approx(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate distinct counts per column, by day and for `ALL_DAYS`, without shuffling raw values.

    Builds one HyperLogLog sketch per column and day, then merges them for the overall estimate.
    """
    values = [sql.missing_to_null(df.schema[name]) for name in columns]
    hashed_df = df.selectExpr(
        f"{clock.day_number(TIME)} as day",
        *[
            f"nvl2({value}, xxhash64({value}), null) as c{i}"
            for i, value in enumerate(values)
        ],
    )
    sketches_sql = sql.array(
        f"struct(count(c{i}) as n, hll_sketch_agg(c{i}, {_SKETCH_BITS}) as sketch)"
        for i in range(len(columns))
    )
    # An all-null row does not affect the counts, but ensures empty input still yields ALL_DAYS rows.
    null_row_df = local_table(df.sparkSession, [(None,)], "day long")
    return (
        hashed_df.unionByName(null_row_df, allowMissingColumns=True)
        .groupBy("day")
        .agg(F.expr(sketches_sql).alias("cells"))
        .selectExpr("day", "posexplode(cells) as (position, cell)")
        .withColumn("day_no", F.expr(f"explode(array(day, {ALL_DAYS}))"))
        .filter("day_no is not null")
        .groupBy(column_name_at(columns).alias("column_name"), "day_no")
        .agg(
            F.sum("cell.n").alias("n_values"),
            F.hll_sketch_estimate(F.hll_union_agg("cell.sketch")).alias("n_distinct"),
        )
    )


def quantiles_approx(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quantiles in a single scan, each within `rank_error` * n ranks of the exact value."""
    probabilities = [percentile / 100 for percentile in percentiles]
    # Use half the error tolerance for the sketch, leaving the rest for rank rounding.
    estimates = F.percentile_approx("value", probabilities, round(2 / rank_error))
    quantiles_df = (
        melt(df, columns)
        .groupBy("position")
        .agg(F.count("*").alias("n"), estimates.alias("at"))
    )
    return (
        reindex_by_columns(quantiles_df, columns, "feature")
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("index", "pct"))
        .selectExpr(
            "feature", "pct", "coalesce(n, 0) as n_values", "at[index] as estimate"
        )
    )


def class_distribution(df: DataFrame) -> DataFrame:
    """Return each class's row count, percentage and training weight, plus the imbalance ratio."""
    sizes = count_classes(df)
    imbalance_ratio = max(sizes) / min(sizes) if min(sizes) else None
    weights = (1.0, sizes.fraud_weight if sizes.legit else None)
    rows = [
        (label, size, 100 * size / sum(sizes), imbalance_ratio, weights[label])
        for label, size in enumerate(sizes)
        if size
    ]
    schema = f"{LABEL} int, n_rows long, pct double, imbalance_ratio double, class_weight double"
    return local_table(df.sparkSession, rows, schema)


def hourly_profile(df: DataFrame) -> DataFrame:
    """Count rows, frauds and amounts above the overall 95th percentile by hour of day."""
    (amount_p95,) = column_quantiles(df, [AMOUNT], [0.95])[AMOUNT]
    labelled_count = f"count_if({LABEL} in (0, 1))"
    fraud_count = f"count_if({LABEL} = 1)"
    return (
        df.filter(sql.is_finite(TIME))
        .groupBy(F.expr(clock.hour_of_day(TIME)).alias("hour_of_day"))
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(f"{labelled_count} as n_labelled"),
            F.expr(f"{fraud_count} as n_fraud"),
            F.expr(f"try_divide(100D * {fraud_count}, {labelled_count}) as fraud_pct"),
            F.expr(
                f"count_if({sql.finite(AMOUNT)} > {sql.double(amount_p95)}) as n_high_value"
            ),
        )
    )


def sample_rows(
    df: DataFrame, size: int, seed: int = DEFAULT_SEED, id_column: str = ID
) -> DataFrame:
    """Sample exactly `size` rows uniformly without replacement, or all rows if there are fewer."""
    return draw_sample(df, df.count(), size, "sample", seed, id_column)


def nested_samples(
    df: DataFrame, sizes: Sequence[int], seed: int = DEFAULT_SEED, id_column: str = ID
) -> DataFrame:
    """Take nested samples from one random ordering, adding `sample_size` and a 1-based `draw_no`."""
    sample_window = Window.partitionBy("sample_size").orderBy(
        draws.random_uniform("sample", seed, id_column), id_column
    )
    return (
        sample_rows(df, max(sizes), seed, id_column)
        .withColumn("sample_size", F.explode(F.lit(list(sizes))))
        .withColumn("draw_no", F.row_number().over(sample_window))
        .filter("draw_no <= sample_size")
    )
