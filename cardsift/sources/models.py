"""Storage for released models: a versioned model store or a pair of registry tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cardsift.operators.ensemble import TreeEnsemble
from cardsift.operators.feature_set import FeatureSet
from cardsift.operators.features import (
    AMOUNT_FEATURES,
    TIME_FEATURES,
    AmountFeatures,
    TimeFeatures,
)
from cardsift.operators.outliers import OutlierFlags
from cardsift.operators.scaling import Scaler
from cardsift.operators.scoring import FraudModel
from cardsift.schema import MEASURES
from cardsift.settings import DEFAULT_THRESHOLD
from cardsift.sources.folders import Folder, new_run
from cardsift.sources.tables import read_table

FIRST_VERSION = "v1.0.0"


class ModelNotFound(FileNotFoundError):
    """Raised when the requested model is not found in storage."""


def _threshold_or_default(threshold: float | None) -> float:
    return DEFAULT_THRESHOLD if threshold is None else threshold


class ModelStore:
    """Versioned model store with one folder per release; the latest is the current model.

    Models that have not passed the release gate are stored alongside as candidates, which `load`
    never returns.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._root = Folder(spark, str(path))

    def versions(self) -> dict[str, Folder]:
        """Map each released version to its folder, oldest first."""
        runs = [run for _, run in self._root.complete_parts("run")]
        return {run.read_document("model.json")["version"]: run for run in runs}

    def publish(self, model: FraudModel) -> FraudModel:
        """Store the model as the next version, make it current, and return it with that version."""
        released_model = replace(model, version=self._next_version())
        with new_run(self._root.spark, self._root.path) as run:
            _write_model(released_model, run)
        return released_model

    def load(self, version: str | None = None) -> FraudModel:
        """Load the given version, defaulting to the latest release."""
        return _read_model(
            _resolve_version_folder(self.versions(), version, self._root.path)
        )

    def save_candidate(self, model: FraudModel) -> FraudModel:
        """Save the model as a candidate for the next version, without releasing it."""
        candidate = replace(model, version=self._next_version())
        last_number = max(
            (n for n, _ in self._root.complete_parts("candidate")), default=0
        )
        with self._root.new_part("candidate", last_number + 1) as folder:
            _write_model(candidate, folder)
        return candidate

    def load_candidate(self) -> FraudModel:
        """Load the latest candidate."""
        candidates = self._root.complete_parts("candidate")
        if not candidates:
            raise ModelNotFound(f"{self._root.path} holds no candidate")
        return _read_model(candidates[-1][1])

    def _next_version(self) -> str:
        if not (versions := list(self.versions())):
            return FIRST_VERSION
        major_minor, _, patch = versions[-1].rpartition(".")
        return f"{major_minor}.{int(patch) + 1}"


class ModelRegistry:
    """Registry backed by the `model_bundles` (one row per release) and `model_trees` tables."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark, self._path = spark, str(data_dir)
        self.bundles = read_table(spark, data_dir, "model_bundles")

    @cached_property
    def trees(self) -> DataFrame:
        return read_table(self._spark, self._path, "model_trees")

    def bundle_ids(self) -> list[int]:
        """Return the bundle ids of all releases, oldest first."""
        return sorted(
            row.bundle_id for row in self.bundles.select("bundle_id").collect()
        )

    def load(
        self, version: str | None = None, bundle_id: int | None = None
    ) -> FraudModel:
        """Load the latest release, optionally filtered by version and bundle id."""
        bundle = self._newest(version, bundle_id)
        trees_df = self.trees.filter(F.col("bundle_id") == bundle.bundle_id)
        return FraudModel(
            features=_feature_set_from_bundle(bundle),
            trees=TreeEnsemble.from_table(trees_df, bundle.base_margin),
            threshold=_threshold_or_default(bundle.threshold),
            version=bundle.model_version,
            trained_on=bundle.feature_names,
        )

    def load_features(self, version: str | None = None) -> FeatureSet:
        """Load a release's fitted feature set without reading its trees."""
        return _feature_set_from_bundle(self._newest(version, None))

    def _newest(self, version: str | None, bundle_id: int | None) -> Row:
        bundles_df = self.bundles
        if version is not None:
            bundles_df = bundles_df.filter(F.col("model_version") == version)
        if bundle_id is not None:
            bundles_df = bundles_df.filter(F.col("bundle_id") == bundle_id)
        bundle = bundles_df.orderBy(F.desc("bundle_id")).first()
        if bundle is None:
            raise ModelNotFound(
                f"{self._path} holds no model {version or bundle_id or ''}".strip()
            )
        return bundle


def load_model(
    spark: SparkSession, path: str, version: str | None = None
) -> FraudModel:
    """Load a model from the registry tables at `path` if present, otherwise from a model store."""
    if (Folder(spark, str(path)) / "model_bundles.parquet").exists():
        return ModelRegistry(spark, path).load(version)
    return ModelStore(spark, path).load(version)


def _write_model(model: FraudModel, folder: Folder) -> None:
    model.features.save(folder)
    folder.write_table("trees", model.trees.to_table(folder.spark).coalesce(1))
    folder.write_document(
        "model.json",
        {
            "version": model.version,
            "stored_at": datetime.now(UTC).isoformat(timespec="seconds"),
            "threshold": model.threshold,
            "base_margin": model.trees.base_margin,
            "metrics": model.metrics,
            "trained_on": model.trained_on,
        },
    )


def _read_model(folder: Folder) -> FraudModel:
    metadata = folder.read_document("model.json")
    if not (folder / "trees").exists():
        raise ModelNotFound(f"{folder.path} has no trees")
    return FraudModel(
        features=FeatureSet.load(folder),
        trees=TreeEnsemble.from_table(
            folder.read_table("trees"), metadata["base_margin"]
        ),
        threshold=_threshold_or_default(metadata.get("threshold")),
        version=metadata["version"],
        metrics=metadata.get("metrics", {}),
        trained_on=metadata.get("trained_on"),
    )


def _resolve_version_folder(
    versions: dict[str, Folder], version: str | None, path: str
) -> Folder:
    if not versions:
        raise ModelNotFound(f"{path} holds no model; train and release one first")
    if version is None:
        return list(versions.values())[-1]
    if version not in versions:
        raise ModelNotFound(
            f"{path} holds no model {version}, only {', '.join(versions)}"
        )
    return versions[version]


def _feature_set_from_bundle(bundle: Row) -> FeatureSet:
    """Build the default feature set from the statistics in a registry row."""
    outlier_flags = OutlierFlags(
        {fence.feature: (fence.lo, fence.hi) for fence in bundle.fences}
    )
    amount_features = AmountFeatures(
        bundle.amount_mean, bundle.amount_std, bundle.amount_p95, bundle.amount_edges
    )
    scaler = Scaler(
        {entry.feature: (entry.center, entry.spread) for entry in bundle.scaler}
    )
    feature_names = [*MEASURES, *outlier_flags.names, *TIME_FEATURES, *AMOUNT_FEATURES]
    return FeatureSet(
        [outlier_flags, TimeFeatures(), amount_features, scaler], feature_names
    )
