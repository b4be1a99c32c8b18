"""Oversample the fraud class with SMOTE (Chawla et al. 2002) or ADASYN (He et al. 2008).

Oversampling is not a stage of the feature set, because it must never run on held-out rows.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.functions import draws, sql
from cardsift.operators.columns import select_by_name
from cardsift.plans.concurrency import run_concurrently
from cardsift.plans.lookup import join_lookup
from cardsift.plans.neighbours import (
    as_points,
    compact_partitions,
    nearest,
    nearest_approx,
    empty_neighbours,
)
from cardsift.plans.running_totals import with_row_number
from cardsift.plans.staging import checkpointed, local_table
from cardsift.schema import ID, LABEL, SPLIT
from cardsift.settings import DEFAULT_SEED, BalanceSettings

DRAWS_PER_CHUNK = 65_536

_MIN_DRAWS_PER_TASK = 10_000
_MAX_DRAWS_PER_TASK = 1_000_000


class ClassSizes(NamedTuple):
    legit: int = 0
    fraud: int = 0

    @property
    def fraud_weight(self) -> float:
        """The weight per fraud row that gives both classes the same total weight."""
        return self.legit / self.fraud if self.legit and self.fraud else 1.0


_CLASS_COUNTS = (f"count_if({LABEL} = 0)", f"count_if({LABEL} = 1)")


def count_classes(df: DataFrame) -> ClassSizes:
    return ClassSizes(*df.selectExpr(*_CLASS_COUNTS).first())


def count_classes_by(df: DataFrame, group_column: str) -> dict[str | int, ClassSizes]:
    """Return the class sizes of each split or fold."""
    counts = df.groupBy(group_column).agg(*map(F.expr, _CLASS_COUNTS))
    return {row[0]: ClassSizes(*row[1:]) for row in counts.collect()}


def required_synthetic_count(
    sizes: ClassSizes, settings: BalanceSettings = BalanceSettings()
) -> int:
    """Return the number of fraud rows to generate, or 0 if there are too few fraud neighbours."""
    if settings.strategy == "none" or sizes.fraud <= settings.neighbours:
        return 0
    return max(0, math.floor(Fraction(str(settings.ratio)) * sizes.legit) - sizes.fraud)


class Oversampler:
    """Generates synthetic fraud samples from labelled rows whose `columns` are all finite.

    Distances are computed over `columns`; `extra_columns` are only interpolated. Pass `sizes` to
    avoid a scan when the classes have already been counted.
    """

    def __init__(
        self,
        rows: DataFrame,
        columns: Sequence[str],
        settings: BalanceSettings = BalanceSettings(),
        seed: int = DEFAULT_SEED,
        id_column: str = ID,
        extra_columns: Sequence[str] = (),
        sizes: ClassSizes | None = None,
    ) -> None:
        self._spark = rows.sparkSession
        self._settings = settings
        self._seed = seed
        self._measured = columns
        self._columns = [*columns, *extra_columns]
        self._id_column = id_column
        self._rows = select_by_name(rows, id_column, LABEL, *self._columns)
        self.sizes = sizes or count_classes(rows)
        self._wanted = required_synthetic_count(self.sizes, settings)
        self._fraud_bytes = self.sizes.fraud * 8 * (len(self._columns) + 8)
        frauds = as_points(rows, self._columns, id_column, tag=LABEL).filter("tag = 1")
        self._frauds = compact_partitions(frauds)
        self._fraud_points = self._frauds.withColumn(
            "vector", F.slice("vector", 1, len(columns))
        )

    @cached_property
    def near_frauds(self) -> DataFrame:
        """Each fraud's nearest fraud neighbours (excluding itself), as in `neighbours.nearest`."""
        return self._nearest(self._fraud_points)

    @cached_property
    def near_rows(self) -> DataFrame:
        """Each fraud's nearest other rows of either class, with the label as `neighbour_tag`."""
        return self._nearest(
            as_points(self._rows, self._measured, self._id_column, tag=LABEL)
        )

    def smote(self) -> DataFrame:
        """Generate exactly the required number of fraud rows with SMOTE.

        Base samples are drawn uniformly with replacement. Returns base_id, draw_no (from 1),
        neighbour_id, u and the interpolated columns.
        """
        lookup_bytes = self._fraud_bytes * (self._settings.neighbours + 1)
        samples = join_lookup(
            self._drawn_bases(), self._numbered_bases(), ["base_no"], lookup_bytes
        )
        return self._interpolate(samples)

    def smote_by_base(self) -> DataFrame:
        """Like `smote`, but with draw_no starting from 1 for each base sample."""
        quotas = self._drawn_bases().groupBy("base_no").agg(F.count("*").alias("quota"))
        return self._interpolate(
            self._dealt(quotas.join(self._numbered_bases(), "base_no"))
        )

    def adasyn(self) -> DataFrame:
        """Generate approximately the required number of fraud rows with ADASYN.

        Each base sample's quota is proportional to its number of legitimate neighbours. Returns
        base_id, draw_no (from 1 per base), legit_neighbours, neighbour_id, u and the interpolated
        columns.
        """

        def count_legit_neighbours() -> DataFrame:
            legit_count = F.expr("int(count_if(neighbour_tag = 0)) as legit_neighbours")
            pairs = self.near_rows if self._wanted else empty_neighbours(self._spark)
            return checkpointed(
                pairs.groupBy(F.col("id").alias("base_id")).agg(legit_count)
            )

        legit_counts, bases = run_concurrently(
            self._spark, count_legit_neighbours, self._neighbourhoods
        )
        total = legit_counts.agg(F.sum("legit_neighbours")).first()[0] or 1
        possible_counts = range(self._settings.neighbours + 1)
        quotas = sql.array(
            f"{round(Fraction(self._wanted * n, total))}L" for n in possible_counts
        )
        base_quotas = legit_counts.withColumn(
            "quota", F.expr(f"{quotas}[legit_neighbours]")
        )
        samples = self._dealt(base_quotas.filter("quota > 0").join(bases, "base_id"))
        return self._interpolate(samples, "legit_neighbours")

    def balanced(self, synthetic: DataFrame | None = None) -> DataFrame:
        """Union the real rows with `synthetic`, generated by the configured strategy by default.

        Synthetic rows have `is_synthetic` set, and base_id and draw_no in place of an id.
        """
        if synthetic is None:
            synthetic = (
                self.adasyn() if self._settings.strategy == "adasyn" else self.smote()
            )
        labelled_synthetic = synthetic.withColumns(
            {LABEL: F.lit(1), "is_synthetic": F.lit(True)}
        )
        real = self._rows.withColumn("is_synthetic", F.lit(False))
        return real.unionByName(labelled_synthetic, allowMissingColumns=True)

    def _nearest(self, candidates: DataFrame) -> DataFrame:
        frauds = self._fraud_points
        k = self._settings.neighbours
        if self._settings.exact_neighbours:
            return nearest(frauds, candidates, k)
        return nearest_approx(frauds, candidates, k, seed=self._seed)

    def _drawn_bases(self) -> DataFrame:
        draw_numbers = self._spark.range(1, self._wanted + 1, 1, self._n_tasks()).toDF(
            "draw_no"
        )
        base_no = (
            draws.random_int(max(self.sizes.fraud, 1), "base", self._seed, "draw_no")
            + 1
        )
        return draw_numbers.withColumn("base_no", base_no)

    def _numbered_bases(self) -> DataFrame:
        return with_row_number(self._neighbourhoods(), ["base_id"], "base_no")

    def _dealt(self, bases: DataFrame) -> DataFrame:
        """Replicate each base sample `quota` times.

        One base can account for most of the rows, so repartition in chunks to avoid skew.
        """
        chunk = f"sequence(start, least(quota, start + {DRAWS_PER_CHUNK - 1}))"
        return (
            bases.withColumn(
                "start", F.expr(f"explode(sequence(1L, quota, {DRAWS_PER_CHUNK}L))")
            )
            .repartition(self._n_tasks(), "base_id", "start")
            .withColumn("draw_no", F.expr(f"explode({chunk})"))
        )

    def _neighbourhoods(self) -> DataFrame:
        """Return each fraud's id, `base` vector and nearest fraud `neighbours`, sorted by rank."""
        neighbours = self.near_frauds if self._wanted else empty_neighbours(self._spark)
        pairs = neighbours.select("id", "neighbour_rank", "neighbour_id")
        vectors = self._frauds.selectExpr("id as neighbour_id", "vector")
        neighbour_struct = F.struct("neighbour_rank", "neighbour_id", "vector")
        return (
            join_lookup(pairs, vectors, ["neighbour_id"], self._fraud_bytes)
            .groupBy("id")
            .agg(F.array_sort(F.collect_list(neighbour_struct)).alias("neighbours"))
            .join(self._frauds, "id")
            .selectExpr("id as base_id", "vector as base", "neighbours")
        )

    def _interpolate(self, samples: DataFrame, *keep: str) -> DataFrame:
        """Interpolate a random point between each sampled base and one of its neighbours."""
        key = (self._seed, "base_id", "draw_no")
        neighbour_index = draws.random_int(
            self._settings.neighbours, "neighbour", *key
        ).cast("int")
        interpolated_exprs = [
            f"base[{i}] + u * (neighbour.vector[{i}] - base[{i}]) as {sql.quote(name)}"
            for i, name in enumerate(self._columns)
        ]
        return samples.withColumns(
            {
                "neighbour": F.col("neighbours")[neighbour_index],
                "u": draws.random_uniform("step", *key),
            }
        ).selectExpr(
            "base_id",
            "draw_no",
            *keep,
            "neighbour.neighbour_id",
            "u",
            *interpolated_exprs,
        )

    def _n_tasks(self) -> int:
        parallelism = self._spark.sparkContext.defaultParallelism
        min_tasks = math.ceil(self._wanted / _MAX_DRAWS_PER_TASK)
        return max(1, min_tasks, min(parallelism, self._wanted // _MIN_DRAWS_PER_TASK))


def balance_summary(
    spark: SparkSession, split_sizes: Mapping[str, ClassSizes], n_synthetic: int
) -> DataFrame:
    """Return the size and fraud rate of the full dataset, each split and the balanced train set."""
    train, val, test = (
        split_sizes.get(name, ClassSizes()) for name in ("train", "val", "test")
    )
    total = ClassSizes(*map(sum, zip(train, val, test)))
    stages = [
        ("all", sum(total), total.fraud, 0),
        ("train", sum(train), train.fraud, 0),
        (
            "train_balanced",
            sum(train) + n_synthetic,
            train.fraud + n_synthetic,
            n_synthetic,
        ),
        ("val", sum(val), val.fraud, 0),
        ("test", sum(test), test.fraud, 0),
    ]
    fraud_rate = "try_divide(n_fraud, n_rows)"
    schema = "stage string, n_rows long, n_fraud long, n_synthetic long"
    return local_table(spark, stages, schema).selectExpr(
        "*",
        f"try_divide(n_rows, {sum(total)}L) as row_share",
        f"{fraud_rate} as fraud_rate",
        f"try_divide({fraud_rate}, try_divide({total.fraud}L, {sum(total)}L)) as rate_ratio",
    )


def summarise_balance(splits: DataFrame, balanced_train: DataFrame) -> DataFrame:
    """Compute the `balance_summary` from a split dataset and its balanced training set."""
    spark = splits.sparkSession
    count_synthetic = balanced_train.filter("is_synthetic").count
    return balance_summary(
        spark,
        *run_concurrently(
            spark, lambda: count_classes_by(splits, SPLIT), count_synthetic
        ),
    )
