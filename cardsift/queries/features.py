"""Feature engineering queries. Statistics come from the labelled history or a stored model."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.functions import sql
from cardsift.operators import features
from cardsift.operators.cleaning import deduplicate
from cardsift.operators.encoding import FrequencyEncoder, fit_encoder
from cardsift.operators.feature_set import FeatureSet
from cardsift.operators.power import PowerTransform
from cardsift.operators.scaling import SCALERS, Scaler
from cardsift.operators.stage import save_stages
from cardsift.operators.validation import is_labelled, is_valid
from cardsift.plans.concurrency import map_concurrently
from cardsift.plans.moments import column_moments
from cardsift.queries.shared import (
    engineered_history,
    history,
    new_transactions,
    select_with_numbered_flags,
)
from cardsift.schema import AMOUNT, CATEGORIES, ID, INPUTS, LABEL, MEASURES, TIME
from cardsift.settings import CleaningSettings, FeatureSettings, Settings
from cardsift.sources.folders import new_run, materialize
from cardsift.sources.models import ModelRegistry
from cardsift.sources.tables import TaskSize

LINEAR_MODEL_SETTINGS = Settings(
    cleaning=CleaningSettings(missing="median"),
    features=FeatureSettings(
        interactions=True, categories=CATEGORIES, power_transform=True, scaler="robust"
    ),
)


def _union_with_origin(history_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Union historical and new rows, adding an `origin` column with the source table name."""
    return history_df.select(F.lit("card_txns").alias("origin"), "*").unionByName(
        new_df.withColumn("origin", F.lit("new_txns")), allowMissingColumns=True
    )


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hour, day, night, weekend, business-hour and cyclic features for the history."""
    return features.TimeFeatures().transform(history(spark, data_dir).select(ID, TIME))


def amount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log, z-score, square root, quintile and high-value features for new amounts."""
    stage = features.AmountFeatures.fit(history(spark, data_dir))
    return stage.transform(new_transactions(spark, data_dir)).select(
        ID, *features.AMOUNT_FEATURES
    )


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise interaction terms, which a linear model cannot learn on its own."""
    history_df = history(spark, data_dir).withColumn(
        "log_amount", F.expr(features.log_amount())
    )
    interaction_columns = ["_x_".join(pair) for pair in features.INTERACTION_PAIRS]
    return (
        features.Interactions().transform(history_df).select(ID, *interaction_columns)
    )


def encode_categoricals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the encoded categoricals of new transactions in long format and save the encoders."""
    history_df = history(spark, data_dir)
    encoders = map_concurrently(
        spark, lambda column: fit_encoder(history_df, column), CATEGORIES
    )
    with new_run(spark, output) as run:
        save_stages(encoders, run)
    struct_fields = [
        f"{sql.string(feature)}, '{encoder.kind}', double({sql.quote(column)})"
        for encoder in encoders
        for feature, column in encoder.features.items()
    ]
    encoded_df = PipelineModel(encoders).transform(new_transactions(spark, data_dir))
    array_expr = sql.array(f"struct({fields})" for fields in struct_fields)
    cast_expr = f"cast({array_expr} as array<struct<feature string, encoding string, value double>>)"
    return encoded_df.selectExpr(ID, f"inline({cast_expr})")


def encode_frequency(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode merchants in historical and new rows by historical frequency and save the encoder."""
    history_df = history(spark, data_dir).select(ID, "merchant_id")
    encoder = FrequencyEncoder.fit(history_df, "merchant_id", "merchant_share")
    with new_run(spark, output) as run:
        save_stages([encoder], run)
    return encoder.transform(
        _union_with_origin(
            history_df, new_transactions(spark, data_dir).select(*history_df.columns)
        )
    )


def power_transform(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a normalizing power transform to each skewed measure and write the transformed history."""
    history_df = history(spark, data_dir, TaskSize.LIGHT)
    stage = PowerTransform.fit(history_df, MEASURES)
    with new_run(spark, output) as run:
        save_stages([stage], run)
        run.write_table("transformed", stage.transform(history_df))
    return stage.report(history_df)


def scale_amounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply standard, min-max and robust scaling to new rows' amount columns; save the scalers."""
    in_range = f"{sql.finite(AMOUNT)} >= 0"
    history_df = history(spark, data_dir).select(AMOUNT).filter(in_range)
    new_df = new_transactions(spark, data_dir).select(ID, AMOUNT).filter(in_range)
    moments = column_moments(history_df, [AMOUNT])[AMOUNT]
    amount_stage = features.AmountFeatures(
        moments.mean, moments.sample_std, high_value=None, edges=None
    )

    columns = FeatureSettings().scale_columns
    features_df = amount_stage.transform(history_df)
    scalers = map_concurrently(
        spark, lambda method: Scaler.fit(features_df, columns, method), SCALERS
    )
    with new_run(spark, output) as run:
        for method, scaler in zip(SCALERS, scalers):
            save_stages([amount_stage, scaler], run / method)
    stack_rows = [
        [sql.string(name), *(scaler.formula(name) for scaler in scalers)]
        for name in columns
    ]
    return amount_stage.transform(new_df).selectExpr(
        ID, sql.stack(stack_rows, "feature", *SCALERS)
    )


def engineer_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the 46 model columns for the clean history; save the fitted state and feature names."""
    features_df, feature_set = engineered_history(spark, data_dir)
    with new_run(spark, output) as run:
        feature_set.save(run)
    return select_with_numbered_flags(
        features_df, [ID, LABEL], feature_set.flags, feature_set.names
    )


def engineer_features_all_options(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a fully imputed feature table for linear models from the clean history and new rows.

    Applies median imputation, adds interaction terms and categorical encodings, power-transforms
    skewed columns, and applies robust scaling to amounts. The fitted state is saved.
    """
    in_range = is_valid(allow_missing=True)
    valid_df = history(spark, data_dir, TaskSize.LIGHT).filter(is_labelled() & in_range)
    train_df = materialize(deduplicate(valid_df, (*INPUTS, *CATEGORIES, LABEL)))
    feature_set = FeatureSet.fit(train_df, LINEAR_MODEL_SETTINGS)
    with new_run(spark, output) as run:
        feature_set.save(run)
    combined_df = _union_with_origin(
        train_df, new_transactions(spark, data_dir).filter(in_range)
    )
    return feature_set.transform(combined_df, keep=["origin", ID, LABEL])


def apply_stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the current model's feature set to valid new transactions without refitting."""
    feature_set = ModelRegistry(spark, data_dir).load_features()
    features_df = feature_set.transform(
        new_transactions(spark, data_dir).filter(is_valid()), keep=[ID]
    )
    return select_with_numbered_flags(
        features_df, [ID], feature_set.flags, feature_set.names
    )
