"""Scoring with a released model. Rows are scored independently, so no shuffle is needed."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.functions import sql
from cardsift.operators.columns import require_columns
from cardsift.operators.ensemble import TreeEnsemble, margin_to_probability
from cardsift.operators.feature_set import FeatureSet
from cardsift.operators.validation import input_errors
from cardsift.schema import INPUTS
from cardsift.settings import DEFAULT_THRESHOLD

DECISION_COLUMNS = ("probability", "prediction", "is_fraud")
MODEL_METADATA_COLUMNS = ("threshold", "model_version")


@dataclass(frozen=True)
class FraudModel:
    """The feature pipeline, tree ensemble and threshold used to classify raw transactions.

    `trained_on` lists the columns the trees were fitted on, for older releases where they differ
    from the columns that `features` derives.
    """

    features: FeatureSet
    trees: TreeEnsemble
    threshold: float = DEFAULT_THRESHOLD
    version: str | None = None
    metrics: Mapping[str, float | None] = field(default_factory=dict)
    trained_on: Sequence[str] | None = None

    def score(
        self, df: DataFrame, keep: Sequence[str] = (), impute_by: str | None = None
    ) -> DataFrame:
        """Validate raw rows, derive features and score them. Supports batch and streaming input.

        Returns `keep`, `errors`, `valid`, `DECISION_COLUMNS` (null for invalid rows) and
        `MODEL_METADATA_COLUMNS`. The probability is rounded to six decimals after thresholding.

        A missing input makes a row invalid, unless the model was trained with imputation and
        `impute_by` names the ID column of a batch DataFrame.
        """
        require_columns(df, INPUTS)
        errors = input_errors(
            allow_missing=impute_by is not None and self.features.imputes
        )
        feature_set = self.features.keyed_by(impute_by)
        features_df = feature_set.transform(
            df.withColumn("errors", errors), keep=[*keep, "errors"]
        )
        scored_df = self.score_features(features_df, keep=[*keep, "errors"])
        return scored_df.withColumn("valid", F.size("errors") == 0).selectExpr(
            *map(sql.quote, keep),
            "errors",
            "valid",
            "if(valid, round(probability, 6), null) as probability",
            "if(valid, prediction, null) as prediction",
            "if(valid, prediction = 1, null) as is_fraud",
            *MODEL_METADATA_COLUMNS,
        )

    def score_features(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Score precomputed features in any column order. Absent feature columns default to 0.

        Returns `keep`, the unrounded `probability`, `prediction` and `MODEL_METADATA_COLUMNS`.
        Probability and prediction are null if a row's decision path depends on a missing value.
        """
        probability = margin_to_probability(
            self.trees.margin(available=set(df.columns) - set(keep))
        )
        threshold = sql.double(self.threshold)
        return df.withColumn("probability", probability).selectExpr(
            *map(sql.quote, keep),
            "probability",
            f"int(probability >= {threshold}) as prediction",
            f"{threshold} as threshold",
            f"{sql.string('unknown' if self.version is None else self.version)} as model_version",
        )


def scoring_summary(
    scored_df: DataFrame, keys: Sequence[str] = (), extra: Sequence[Column] = ()
) -> DataFrame:
    """Return the scored row count and the predicted fraud count and rate per group."""
    return scored_df.groupBy(*keys).agg(
        F.count("prediction").alias("total"),
        F.expr("count_if(prediction = 1) as fraud_count"),
        F.avg("prediction").alias("fraud_rate"),
        *extra,
    )
