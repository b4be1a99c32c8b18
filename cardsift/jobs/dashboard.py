"""Publish the summaries and samples that the data dashboard reads."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.functions import sql
from cardsift.jobs.ingest import read_snapshot
from cardsift.operators import profiling
from cardsift.operators.balancing import (
    ClassSizes,
    balance_summary,
    count_classes,
    required_synthetic_count,
    summarise_balance,
)
from cardsift.operators.cleaning import clean_transactions
from cardsift.operators.column_profile import ColumnProfile
from cardsift.operators.correlation import correlation_matrix
from cardsift.operators.features import log_amount
from cardsift.operators.preparation import Prepared
from cardsift.operators.selection import select_features
from cardsift.operators.splitting import SPLIT_ORDER, split_sizes
from cardsift.operators.validation import is_labelled, is_valid
from cardsift.plans.concurrency import map_concurrently, run_concurrently
from cardsift.plans.staging import checkpointed, local_table
from cardsift.schema import AMOUNT, ID, INPUTS, LABEL, SPLIT
from cardsift.settings import Settings
from cardsift.sources.folders import Folder, get_latest_run, new_run, materialize

ROW_SAMPLE_SIZE = 5_000
AMOUNT_SAMPLE_SIZE = 10_000

# Metric values keyed by report, then by item.
DashboardMetrics = dict[str, dict[str, float | None]]


def export_dashboard(
    df: DataFrame, output_dir: str | None, settings: Settings = Settings()
) -> DataFrame:
    """Publish an export that replaces the previous one and return (report, item, value) metrics.

    Summaries cover all rows; the samples are only used for scatter plots.
    """
    with new_run(df.sparkSession, output_dir) as run:
        summaries, *_ = run_concurrently(
            run.spark,
            lambda: _publish_summaries(df, df, run),
            lambda: _publish_cleaned(df, run, settings),
            lambda: _publish_samples(df, run, settings.seed),
        )
    return _build_metrics_df(summaries)


def export_prepared_run(
    spark: SparkSession, prepared_dir: str, output_dir: str | None, settings: Settings
) -> DataFrame:
    """Publish the dashboard for the latest `prepare_lines` run, using only that run's files.

    Returns metrics as (report, item, value): actual split sizes, dropped row counts, skewness
    before and after feature engineering, and the features that `settings` selects on the training
    set, with their importance, rank and mutual information. Correlations and the clean sample
    also come from the training set.
    """
    source_run = get_latest_run(spark, prepared_dir)
    prepared = Prepared.load(source_run)
    raw_df = read_snapshot(source_run)
    train_df = (
        source_run.read_table("train_clean")
        .drop(SPLIT)
        .withColumnRenamed(prepared.id_column, ID)
    )
    skewness = {
        f"skew_{stage}": values
        for stage, values in source_run.read_document("skewness.json").items()
    }
    with new_run(spark, output_dir) as run:
        run.write_document("skew_comparison.json", skewness)
        split_metrics, selection_metrics, *_ = run_concurrently(
            spark,
            lambda: _publish_split_sizes(source_run, prepared, raw_df, run),
            lambda: _publish_feature_selection(prepared, settings, run),
            lambda: _publish_summaries(raw_df, train_df, run),
            lambda: _publish_samples(raw_df, run, settings.seed),
            lambda: _publish_clean_sample(train_df, run, settings.seed),
        )
    rows = [
        (report, item, None if value is None else float(value))
        for report, values in (split_metrics | skewness | selection_metrics).items()
        for item, value in values.items()
    ]
    return local_table(spark, rows, "report string, item string, value double")


def _publish_split_sizes(
    source_run: Folder, prepared: Prepared, raw_df: DataFrame, run: Folder
) -> DashboardMetrics:
    summary_df = summarise_balance(
        prepared.rows, source_run.read_table("train_balanced")
    )
    _publish_balance(summary_df, run)
    total_row, *stage_rows = summary_df.collect()
    allow_missing = (
        source_run.read_document("settings.json")["cleaning"]["missing"] != "drop"
    )
    counts_df = raw_df.filter(is_labelled()).agg(
        F.count("*"), F.count_if(is_valid(allow_missing))
    )
    n_labelled, n_valid = counts_df.first()
    return {
        "split_rows": {row.stage: row.n_rows for row in stage_rows},
        "split_frauds": {row.stage: row.n_fraud for row in stage_rows},
        "split_fraud_rate": {row.stage: row.fraud_rate for row in stage_rows},
        "dropped": {
            "invalid": n_labelled - n_valid,
            "repeat": n_valid - total_row.n_rows,
        },
    }


def _publish_feature_selection(
    prepared: Prepared, settings: Settings, run: Folder
) -> DashboardMetrics:
    selection_args = (settings.selection, settings.seed, prepared.id_column)
    selection = select_features(
        prepared.train, prepared.features.names, *selection_args
    )
    selected = {name: selection.outcomes[name] for name in selection.names}
    ranked_names = sorted(selected, key=lambda name: -(selected[name].importance or 0))
    metrics = {
        "selected": {name: name in selected for name in selection.outcomes},
        "mi": {name: outcome.mi for name, outcome in selected.items()},
        "importance": {name: selected[name].importance for name in ranked_names},
        "rank": {name: rank for rank, name in enumerate(ranked_names, start=1)},
    }
    run.write_document("selected_features.json", selection.names)
    run.write_document("mutual_information.json", metrics["mi"])
    run.write_document(
        "ranking.json", {key: metrics[key] for key in ("rank", "importance")}
    )
    return metrics


def _publish_summaries(
    df: DataFrame, corr_input_df: DataFrame, run: Folder
) -> dict[str, DataFrame]:
    report_builders = {
        "overview.json": lambda: profiling.overview(df),
        "hourly.csv": lambda: profiling.hourly_profile(df),
        "correlation_matrix.csv": lambda: correlation_matrix(corr_input_df, INPUTS),
        "classes.json": lambda: profiling.class_distribution(df),
        "missing.json": lambda: profiling.missing_profile(
            df, profiling.data_columns(df)
        ),
        "skewness.json": ColumnProfile(df, INPUTS).shape_moments,
    }

    def publish_report(name: str) -> DataFrame:
        report_df = checkpointed(report_builders[name]().coalesce(1))
        run.write_reports({name: report_df})
        return report_df

    return dict(
        zip(
            report_builders,
            map_concurrently(run.spark, publish_report, report_builders),
        )
    )


def _publish_samples(df: DataFrame, run: Folder, seed: int) -> None:
    amounts_df = df.select(ID, AMOUNT, F.expr(log_amount()).alias("log_amount"), LABEL)
    run.write_reports(
        {
            "raw_sample.csv": profiling.sample_rows(df, ROW_SAMPLE_SIZE, seed),
            "amount_sample.csv": profiling.sample_rows(
                amounts_df, AMOUNT_SAMPLE_SIZE, seed
            ),
        }
    )


def _publish_cleaned(df: DataFrame, run: Folder, settings: Settings) -> None:
    """Publish a sample of the cleaned data, plus split and balance sizes from its class counts."""
    clean_df = materialize(clean_transactions(df))
    sizes_by_class = split_sizes(
        dict(enumerate(count_classes(clean_df))), settings.split
    )
    sizes_by_split = dict(
        zip(SPLIT_ORDER, map(ClassSizes, sizes_by_class[0], sizes_by_class[1]))
    )
    summary_df = balance_summary(
        run.spark,
        sizes_by_split,
        required_synthetic_count(sizes_by_split["train"], settings.balance),
    )
    _publish_balance(summary_df, run)
    _publish_clean_sample(clean_df, run, settings.seed)


def _publish_clean_sample(clean_df: DataFrame, run: Folder, seed: int) -> None:
    run.write_reports(
        {"clean_sample.csv": profiling.sample_rows(clean_df, ROW_SAMPLE_SIZE, seed)}
    )


def _publish_balance(summary_df: DataFrame, run: Folder) -> None:
    run.write_reports(
        {
            "splits.json": summary_df.filter("stage != 'train_balanced'").coalesce(1),
            "balance.json": summary_df.filter("stage like 'train%'").coalesce(1),
        }
    )


def _build_metrics_df(summaries: dict[str, DataFrame]) -> DataFrame:
    overview_df = summaries["overview.json"]
    missing_df = summaries["missing.json"]
    hours_df = local_table(
        overview_df.sparkSession, [(hour,) for hour in range(24)], "hour_of_day int"
    )
    hourly_df = hours_df.join(summaries["hourly.csv"], "hour_of_day", "left")
    input_names = sql.array(map(sql.string, INPUTS))
    pairs_df = summaries["correlation_matrix.csv"].filter(
        f"array_position({input_names}, feature_a) < array_position({input_names}, feature_b)"
    )
    totals_expr = """stack(6,
        'overview', 'rows', double(n_rows),
        'overview', 'missing_cells', double(missing_cells),
        'class_count', '0', double(n_legit),
        'class_count', '1', double(n_fraud),
        'class_pct', '0', try_divide(100D * n_legit, n_rows),
        'class_pct', '1', try_divide(100D * n_fraud, n_rows))"""
    metric_dfs = [
        overview_df.selectExpr(totals_expr),
        missing_df.selectExpr(
            "'overview'", "'columns_with_missing'", "max(columns_affected)"
        ),
        missing_df.selectExpr("'missing_pct'", "column_name", "missing_pct"),
        hourly_df.selectExpr(
            "'hour_count'", "string(hour_of_day)", "coalesce(n_rows, 0)"
        ),
        summaries["skewness.json"].selectExpr("'skewness'", "feature", "skewness"),
        pairs_df.selectExpr(
            "'correlation'", "concat(feature_a, '|', feature_b)", "correlation"
        ),
    ]
    return reduce(DataFrame.union, metric_dfs).toDF("report", "item", "value")
