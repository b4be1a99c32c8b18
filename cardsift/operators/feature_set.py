"""The pipeline of fitted stages that transforms raw transactions into model features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from cardsift.operators.columns import (
    align_features,
    numeric_columns,
    select_by_name,
    require_columns,
)
from cardsift.operators.encoding import (
    BinaryEncoder,
    Encoder,
    FrequencyEncoder,
    OneHotEncoder,
    fit_encoder,
)
from cardsift.operators.features import AmountFeatures, Interactions, TimeFeatures
from cardsift.operators.imputation import KNNImputer, SimpleImputer
from cardsift.operators.outliers import OutlierClip, OutlierFlags, fit_fences
from cardsift.operators.power import PowerTransform
from cardsift.operators.scaling import Scaler
from cardsift.operators.stage import Stage, load_stages, save_stages
from cardsift.plans.concurrency import map_concurrently, run_concurrently
from cardsift.schema import ID, INPUTS, MEASURES, TIME
from cardsift.settings import CleaningSettings, FeatureSettings, Settings
from cardsift.sources.folders import Folder

NAMES_FILE = "feature_names.json"

STAGE_TYPES = (
    SimpleImputer,
    KNNImputer,
    OutlierFlags,
    OutlierClip,
    TimeFeatures,
    AmountFeatures,
    Interactions,
    BinaryEncoder,
    OneHotEncoder,
    FrequencyEncoder,
    PowerTransform,
    Scaler,
)


@dataclass(frozen=True)
class FeatureSet:
    """Fitted pipeline stages and the ordered names of the model's feature columns."""

    stages: Sequence[Stage]
    names: Sequence[str]

    @classmethod
    def fit(
        cls, train_df: DataFrame, settings: Settings = Settings(), id_column: str = ID
    ) -> FeatureSet:
        """Fit each stage on the output of the preceding stages. The defaults give 46 features.

        Every fitted stage scans `train_df`, some several times, so it should be materialised.
        """
        options = settings.features
        require_columns(train_df, (id_column, *INPUTS, *options.categories))
        df = select_by_name(train_df, id_column, *INPUTS, *options.categories)
        imputers = _fit_imputers(df, settings.cleaning, id_column)
        df = _apply_stages(imputers, df)

        if settings.cleaning.outliers == "clip":
            outlier_stages = _fit_outlier_stages(df, settings.cleaning)
            feature_stages = _fit_feature_stages(
                _apply_stages(outlier_stages, df), options
            )
        else:
            # Flagging leaves the inputs of downstream stages unchanged, so fit both concurrently.
            outlier_stages, feature_stages = run_concurrently(
                df.sparkSession,
                lambda: _fit_outlier_stages(df, settings.cleaning),
                lambda: _fit_feature_stages(df, options),
            )
        features_df = _apply_stages([*outlier_stages, *feature_stages], df)
        names = numeric_columns(features_df, exclude=(id_column, *options.drop_columns))
        return cls([*imputers, *outlier_stages, *feature_stages], names)

    @classmethod
    def load(cls, folder: Folder) -> FeatureSet:
        return cls(load_stages(folder, STAGE_TYPES), folder.read_document(NAMES_FILE))

    def save(self, folder: Folder) -> None:
        save_stages(self.stages, folder)
        folder.write_document(NAMES_FILE, list(self.names))

    @property
    def imputes(self) -> bool:
        """Whether rows with missing inputs can be transformed."""
        imputers = (stage for stage in self.stages if isinstance(stage, SimpleImputer))
        return any(TIME in imputer.fills for imputer in imputers)

    @property
    def flags(self) -> OutlierFlags:
        """The `OutlierFlags` stage, or an empty one if outlier flagging is disabled."""
        flag_stages = (
            stage for stage in self.stages if isinstance(stage, OutlierFlags)
        )
        return next(flag_stages, OutlierFlags({}))

    @property
    def category_columns(self) -> list[str]:
        """The encoded categorical columns, sorted by feature name."""
        encoders = [stage for stage in self.stages if isinstance(stage, Encoder)]
        features = sorted(
            entry for encoder in encoders for entry in encoder.features.items()
        )
        return [column for _, column in features if column in self.names]

    def keeping(self, names: Sequence[str]) -> FeatureSet:
        """Return a copy that outputs only `names`; Catalyst prunes the unused columns."""
        return replace(self, names=list(names))

    def keyed_by(self, id_column: str | None) -> FeatureSet:
        """Return a copy that uses a different ID column. `None` disables KNN imputation."""
        stages = []
        for stage in self.stages:
            if not isinstance(stage, KNNImputer):
                stages.append(stage)
            elif id_column is not None:
                stages.append(replace(stage, id_column=id_column))
        return replace(self, stages=stages)

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the `keep` columns, which no stage may modify, then the features in order."""
        require_columns(df, INPUTS)
        return align_features(_apply_stages(self.stages, df), self.names, keep)


def _apply_stages(stages: Sequence[Stage], df: DataFrame) -> DataFrame:
    return PipelineModel(list(stages)).transform(df)


def _fit_imputers(
    df: DataFrame, cleaning: CleaningSettings, id_column: str
) -> list[Stage]:
    if cleaning.missing == "drop":
        return []
    if cleaning.missing != "knn":
        return [SimpleImputer.fit(df, INPUTS, cleaning.missing)]
    # Elapsed time would dominate the KNN distance, so exclude it and impute it with the median.
    exact = cleaning.exact_neighbours
    knn_imputer = KNNImputer.fit(df, MEASURES, id_column=id_column, exact=exact)
    return [knn_imputer, SimpleImputer.fit(df, [TIME], "median")]


def _fit_outlier_stages(df: DataFrame, cleaning: CleaningSettings) -> list[Stage]:
    if cleaning.outliers not in ("flag", "clip"):
        return []
    fences = fit_fences(df, MEASURES, cleaning.fence_method, cleaning.zscore_limit)
    return [
        (
            OutlierFlags.fit(df, fences)
            if cleaning.outliers == "flag"
            else OutlierClip(fences)
        )
    ]


def _fit_feature_stages(df: DataFrame, options: FeatureSettings) -> list[Stage]:
    """Fit the derivation, encoding and scaling stages, each on the preceding stages' output."""
    stages = [TimeFeatures()] if options.time else []
    if options.amount:
        stages.append(AmountFeatures.fit(df))
    if options.interactions:
        stages.append(Interactions())
    if options.power_transform:
        # Skip flags, bins and categories: a power transform only suits continuous columns.
        features_df = _apply_stages(stages, df.drop(*options.categories))
        continuous_columns = [
            name for name, dtype in features_df.dtypes if dtype == "double"
        ]
        stages.append(PowerTransform.fit(features_df, continuous_columns))
    stages += map_concurrently(
        df.sparkSession, partial(fit_encoder, df), options.categories
    )
    features_df = _apply_stages(stages, df)
    if binary_columns := [
        stage.column for stage in stages if isinstance(stage, BinaryEncoder)
    ]:
        # Null and unseen categories are encoded as null, which models cannot handle.
        stages.append(SimpleImputer("constant", dict.fromkeys(binary_columns, 0.0)))
    columns_to_scale = [
        name for name in options.scale_columns if name in features_df.columns
    ]
    return [*stages, Scaler.fit(features_df, columns_to_scale, options.scaler)]
