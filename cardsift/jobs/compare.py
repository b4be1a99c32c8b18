"""Compare linear models with boosted trees on the same held-out rows."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.jobs.train import fit_model, package
from cardsift.operators.balancing import Oversampler, required_synthetic_count
from cardsift.operators.ensemble import margin_to_probability
from cardsift.operators.evaluation import RUN, Evaluation
from cardsift.operators.linear import CLASSIFIERS, fit_linear_score
from cardsift.operators.preparation import Prepared
from cardsift.operators.selection import select_features
from cardsift.operators.training import prepare_training_vectors
from cardsift.plans.concurrency import map_concurrently, run_concurrently
from cardsift.plans.staging import checkpointed, local_table
from cardsift.settings import Settings
from cardsift.sources.folders import new_run

BOOSTED_MODEL_NAME = "boosted"


def compare_models(
    prepared: Prepared, settings: Settings, output_dir: str | None
) -> DataFrame:
    """Return each model's score and prediction for every row, along with its test metrics.

    Linear models are fit on the balanced training set with the selected features; boosted trees use
    the original rows and all features. Each model's threshold is tuned on the validation set.
    Writes the `scores` table and `comparison.csv` (one row per model) to the run folder.
    """
    spark = prepared.rows.sparkSession
    (n_selected, linear_scores), boosted_score = run_concurrently(
        spark,
        lambda: _fit_linear(prepared, settings),
        lambda: _fit_boosted(prepared, settings),
    )
    model_sizes = [(name, n_selected, None) for name in linear_scores]
    model_sizes.append(
        (BOOSTED_MODEL_NAME, len(prepared.features.names), settings.boost.n_trees)
    )
    models_df = local_table(
        spark, model_sizes, f"{RUN} string, n_features int, n_trees int"
    )
    scored_dfs = [
        prepared.rows.select(
            F.lit(name).alias(RUN), *prepared.keys, score.alias("probability")
        )
        for name, score in (linear_scores | {BOOSTED_MODEL_NAME: boosted_score}).items()
    ]
    with new_run(spark, output_dir) as run:
        scores_df = run.write_table("scores", reduce(DataFrame.union, scored_dfs))
        eval_df = Evaluation(scores_df, settings.release).verdicts()
        metrics_df = eval_df.select(
            RUN, "threshold", "test_auprc", "test_precision", "test_recall"
        )
        comparison_df = checkpointed(models_df.join(metrics_df, RUN).coalesce(1))
        run.write_reports(
            {"comparison.csv": comparison_df.withColumnRenamed(RUN, "model_name")}
        )
    return scores_df.join(F.broadcast(comparison_df), RUN).selectExpr(
        f"{RUN} as model_name",
        *prepared.keys,
        "probability as score",
        "int(probability >= threshold) as prediction",
        *comparison_df.drop(RUN).columns,
    )


def _fit_linear(
    prepared: Prepared, settings: Settings
) -> tuple[int, dict[str, Column]]:
    """Fit the linear models and return the selected feature count and each model's score column."""
    train_df = prepared.train
    sampling_args = (settings.seed, prepared.id_column)
    features = select_features(
        train_df, prepared.features.names, settings.selection, *sampling_args
    ).names
    sampler = Oversampler(train_df, features, settings.balance, *sampling_args)
    n_rows = sum(sampler.sizes) + required_synthetic_count(
        sampler.sizes, settings.balance
    )
    vectors_df = prepare_training_vectors(sampler.balanced(), features, n_rows)
    scores = map_concurrently(
        vectors_df.sparkSession,
        partial(fit_linear_score, vectors_df, features),
        CLASSIFIERS,
    )
    return len(features), dict(zip(CLASSIFIERS, scores))


def _fit_boosted(prepared: Prepared, settings: Settings) -> Column:
    model = package(prepared, fit_model(prepared, settings.boost, settings.seed))
    return margin_to_probability(model.trees.margin(prepared.features.names))
