"""Training of MLlib tree ensembles, and export of boosted trees to the stored model format."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.functions import sql
from cardsift.operators.balancing import ClassSizes
from cardsift.operators.ensemble import Tree, TreeEnsemble
from cardsift.plans.staging import checkpointed
from cardsift.schema import LABEL
from cardsift.settings import DEFAULT_SEED, BoostSettings
from cardsift.sources.folders import create_scratch_folder

_SMALL_TASK_ROWS = 4_000
_MAX_TASK_ROWS = 250_000
_CACHED_ROWS_PER_CORE = 2 * _MAX_TASK_ROWS
_VECTOR = "_vector"

# Beyond this depth, caching each row's node ID is faster than traversing from the root per level.
_SHALLOW_DEPTH = 10

# Declaring both classes in the label metadata saves MLlib a scan and allows single-class input.
_TWO_CLASSES = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def prepare_training_rows(
    df: DataFrame, features: Sequence[str], n_rows: int, trees_at_once: int = 1
) -> DataFrame:
    """Repartition and sort rows deterministically by key, then checkpoint them for repeated fits.

    MLlib samples per partition, so a seeded fit is only reproducible with the same partitioning
    and row order. The key consists of all non-feature columns. Each tree level runs one job, so
    small datasets get few partitions, and the count grows until tasks reach their maximum size.
    """
    return checkpointed(_repartition_and_sort(df, features, n_rows, trees_at_once))


def prepare_training_vectors(
    df: DataFrame, features: Sequence[str], n_rows: int
) -> DataFrame:
    """Prepare rows as in `prepare_training_rows`, with the features assembled into one vector.

    Intended for fits that use all of `features`. MLlib reads its input three times per fit and
    would otherwise rebuild the vectors on each read.
    """
    sorted_df = _repartition_and_sort(df, features, n_rows, trees_at_once=1)
    key_columns = [
        sql.quote(name) for name in sorted_df.columns if name not in features
    ]
    return checkpointed(
        sorted_df.select(*key_columns, _vector(sorted_df, features).alias(_VECTOR))
    )


def max_concurrent_fits(spark: SparkSession, n_rows: int) -> int:
    """Return the number of concurrent fits on `n_rows` rows needed to keep all cores busy.

    Each running fit caches its own binned copy of the rows, so more would only waste memory.
    """
    return math.ceil(
        spark.sparkContext.defaultParallelism * _CACHED_ROWS_PER_CORE / max(n_rows, 1)
    )


def _repartition_and_sort(
    df: DataFrame, features: Sequence[str], n_rows: int, trees_at_once: int
) -> DataFrame:
    if n_rows == 0:
        raise ValueError("There are no training rows to fit on")
    n_partitions = max(
        1, math.cbrt(n_rows * trees_at_once / _SMALL_TASK_ROWS), n_rows / _MAX_TASK_ROWS
    )
    partition_key = F.xxhash64(
        *[sql.quote(name) for name in df.columns if name not in features]
    )
    return df.repartition(math.ceil(n_partitions), partition_key).sortWithinPartitions(
        partition_key
    )


def _vector(rows: DataFrame, features: Sequence[str]) -> Column:
    if _VECTOR in rows.columns:
        return F.col(_VECTOR).alias("features")
    values = sql.array(f"double({sql.quote(name)})" for name in features)
    return array_to_vector(F.expr(values)).alias("features")


def labelled_vectors(
    rows: DataFrame, features: Sequence[str], *extra_columns: Column
) -> DataFrame:
    """Convert rows to MLlib's input format: `label`, `features` and any `extra_columns`."""
    label = F.col(LABEL).cast("double").alias("label", metadata=_TWO_CLASSES)
    return rows.select(label, *extra_columns, _vector(rows, features))


def _class_weight_column(class_sizes: ClassSizes, use_class_weights: bool) -> Column:
    fraud_weight = class_sizes.fraud_weight if use_class_weights else 1.0
    return F.when(F.col(LABEL) == 1, fraud_weight).otherwise(1.0).alias("weight")


def prepare_validated_input(
    rows: DataFrame,
    features: Sequence[str],
    class_sizes: ClassSizes,
    use_class_weights: bool,
) -> DataFrame:
    """Return the validated labels, weights and vectors that `fit_boosted_trees` trains on.

    MLlib validates every value on each of its three reads per fit. These casts and checks match
    MLlib's exactly, so while this result is cached, Spark serves those reads from the cache.
    """

    def validate(
        value: Column,
        is_missing: Column,
        missing_msg: str,
        is_invalid: Column,
        invalid_msg: str,
    ) -> Column:
        message = F.concat(F.lit(f"{invalid_msg}, but got "), value.cast("string"))
        checks = F.when(is_missing, F.raise_error(missing_msg)).when(
            is_invalid, F.raise_error(message)
        )
        return checks.otherwise(value)

    label, weight = (F.col(name).cast("double") for name in ("label", "weight"))
    vector = F.col("features")
    values = F.unwrap_udt(vector).getField("values")
    weighted_df = labelled_vectors(
        rows, features, _class_weight_column(class_sizes, use_class_weights)
    )
    cast_df = weighted_df.withColumn("label", label).withColumn("weight", weight)
    return cast_df.select(
        validate(
            label,
            label.isNull() | label.isNaN(),
            "Labels MUST NOT be Null or NaN",
            (label != 0) & (label != 1),
            "Labels MUST be in {0, 1}",
        ).alias("label"),
        validate(
            weight,
            weight.isNull() | weight.isNaN(),
            "Weights MUST NOT be Null or NaN",
            (weight < 0) | (weight == math.inf),
            "Weights MUST NOT be Negative or Infinity",
        ).alias("weight"),
        validate(
            vector,
            vector.isNull(),
            "Vectors MUST NOT be Null",
            F.exists(values, lambda x: x.isNaN() | (x == -math.inf) | (x == math.inf)),
            "Vector values MUST NOT be NaN or Infinity",
        ).alias("features"),
    )


def fit_boosted_trees(
    rows: DataFrame,
    features: Sequence[str],
    class_sizes: ClassSizes,
    settings: BoostSettings = BoostSettings(),
    seed: int = DEFAULT_SEED,
) -> GBTClassificationModel:
    """Fit a GBT classifier on `prepare_training_rows` output. `class_sizes` sets the fraud weight."""
    weight = _class_weight_column(class_sizes, settings.class_weights)
    classifier = GBTClassifier(
        weightCol="weight",
        maxIter=settings.n_trees,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(math.ceil(settings.column_share * len(features))),
        minInstancesPerNode=settings.min_leaf_weight,
        minInfoGain=settings.min_gain,
        maxBins=settings.max_bins,
        seed=seed,
    )
    return classifier.fit(labelled_vectors(rows, features, weight))


def with_probability(
    model: GBTClassificationModel,
    df: DataFrame,
    features: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """Return the `keep` columns and the model's predicted fraud `probability`."""
    scored_df = model.transform(df.select(*keep, _vector(df, features)))
    return scored_df.select(
        *keep, vector_to_array("probability")[1].alias("probability")
    )


def export_trees(
    spark: SparkSession, model: GBTClassificationModel, features: Sequence[str]
) -> TreeEnsemble:
    """Convert a GBT model to a `TreeEnsemble` by reading the node table that MLlib saves.

    MLlib's log-odds are twice the weighted sum of its leaf values. It routes values equal to a
    split threshold left, so each exported `cut` is the next representable double above it.
    """
    model_folder = create_scratch_folder(spark) / "model"
    model.save(model_folder.path)
    node_table = (
        model_folder.read_table("data").select("treeID", "nodeData.*").toArrow()
    )
    weights = model.treeWeights
    nodes_by_tree = defaultdict(list)
    for node in node_table.sort_by("id").to_pylist():
        split = node["split"]
        cover = node["impurityStats"][0]
        entry = dict.fromkeys(
            ("feature", "cut", "left_pos", "right_pos", "leaf", "gain")
        )
        if node["leftChild"] < 0:
            entry.update(leaf=2 * weights[node["treeID"]] * node["prediction"])
        else:
            entry.update(
                feature=features[split["featureIndex"]],
                cut=math.nextafter(split["leftCategoriesOrThreshold"][0], math.inf),
                left_pos=node["leftChild"],
                right_pos=node["rightChild"],
                gain=node["gain"] * cover,
            )
        nodes_by_tree[node["treeID"] + 1].append({**entry, "cover": cover})
    return TreeEnsemble(
        [Tree(tree_no, nodes_by_tree[tree_no]) for tree_no in sorted(nodes_by_tree)]
    )


def forest_importance(
    rows: DataFrame,
    features: Sequence[str],
    n_trees: int,
    max_depth: int,
    seed: int = DEFAULT_SEED,
) -> dict[str, float]:
    """Fit a random forest on `prepare_training_rows` output and return impurity-based importances."""
    classifier = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        cacheNodeIds=max_depth > _SHALLOW_DEPTH,
        seed=seed,
    )
    forest = classifier.fit(labelled_vectors(rows, features))
    return dict(zip(features, forest.featureImportances.toArray().tolist()))
