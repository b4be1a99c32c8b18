"""Build model-ready splits and fitted preprocessing state from raw rows, without data leakage.

Each run writes `train_clean`, `features` by split, `train_balanced`, the fitted state and feature
names, and the summaries `split_balance.json` and `skewness.json`.
A run from CSV files also writes the `raw` snapshot and `train_profile`.
"""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardsift.functions import sql
from cardsift.jobs.explore import write_profile
from cardsift.jobs.ingest import write_snapshot
from cardsift.operators.balancing import ClassSizes, Oversampler, balance_summary
from cardsift.operators.column_profile import ColumnProfile
from cardsift.operators.preparation import (
    Prepared,
    Splits,
    derive_features,
    split_and_clean,
)
from cardsift.operators.selection import SelectionResult, select_features
from cardsift.operators.splitting import SPLIT_ORDER, filter_splits
from cardsift.operators.validation import is_valid
from cardsift.plans.concurrency import run_concurrently
from cardsift.schema import ID, INPUTS, LABEL, SPLIT
from cardsift.settings import Settings
from cardsift.sources.folders import Folder, new_run
from cardsift.sources.lines import read_lines

LINE_ID = "line_id"


@dataclass(frozen=True)
class PreparationResult:
    """Inputs and outputs of a preparation run."""

    raw: DataFrame
    splits: Splits
    prepared: Prepared
    selection: SelectionResult | None
    settings: Settings

    def outcomes(self) -> DataFrame:
        """Return every row assigned to a split with its `outcome`, plus features for 'kept' rows.

        Dropped rows are 'invalid' or 'repeat' ('repeat_or_outlier' if outlier removal is enabled).
        """
        cleaning = self.settings.cleaning
        assigned_df = self.splits.assigned
        keys = self.prepared.keys
        is_valid_row = is_valid(allow_missing=cleaning.missing != "drop")
        invalid_df = assigned_df.filter(~is_valid_row).select(
            *keys, F.lit("invalid").alias("outcome")
        )
        # Held-out rows are dropped only if invalid, so the anti join only needs training IDs.
        drop_reason = "repeat_or_outlier" if cleaning.outliers == "remove" else "repeat"
        dropped_train_df = (
            filter_splits(assigned_df.filter(is_valid_row), "train")
            .select(*keys, F.lit(drop_reason).alias("outcome"))
            .join(self.splits.train, self.prepared.id_column, "left_anti")
        )
        retained_df = self.prepared.rows.withColumn("outcome", F.lit("kept"))
        return invalid_df.unionByName(dropped_train_df).unionByName(
            retained_df, allowMissingColumns=True
        )


def prepare_table(
    raw_df: DataFrame, settings: Settings, output_dir: str | None, id_column: str = ID
) -> PreparationResult:
    """Build model-ready splits from a typed snapshot."""
    with new_run(raw_df.sparkSession, output_dir) as run:
        splits = split_and_clean(raw_df, settings, id_column, run)
        prepared, selection = _write_features(splits, settings, run, id_column)
    return PreparationResult(raw_df, splits, prepared, selection, settings)


def prepare_lines(
    lines_df: DataFrame, settings: Settings, output_dir: str | None
) -> PreparationResult:
    """Build model-ready splits from the numbered lines of labelled CSV exports."""
    with new_run(lines_df.sparkSession, output_dir) as run:
        raw_df = write_snapshot(lines_df, run)
        splits = split_and_clean(raw_df, settings, LINE_ID, run)
        train_df = splits.train.drop(SPLIT)
        (prepared, selection), _ = run_concurrently(
            run.spark,
            lambda: _write_features(splits, settings, run, LINE_ID),
            lambda: write_profile(train_df, run / "train_profile", LINE_ID, raw=False),
        )
    return PreparationResult(raw_df, splits, prepared, selection, settings)


def prepare_folder(
    spark: SparkSession, csv_dir: str, settings: Settings, output_dir: str
) -> PreparationResult:
    """Build model-ready splits from a folder of labelled CSV files with headers."""
    return prepare_lines(read_lines(spark, csv_dir), settings, output_dir)


def _write_features(
    splits: Splits, settings: Settings, run: Folder, id_column: str
) -> tuple[Prepared, SelectionResult | None]:
    prepared, selection = derive_features(splits, settings, id_column), None
    if settings.selection.method != "none":
        train_df = prepared.train
        features = prepared.features.names
        selection = select_features(
            train_df, features, settings.selection, settings.seed, id_column
        )
        prepared = prepared.keeping(selection.names)
        run.write_reports({"selection.json": selection.table(run.spark).coalesce(1)})

    observation = Observation()
    count_exprs = {
        name: sql.array(
            f"count_if({SPLIT} = '{name}' and {LABEL} = {label})" for label in (0, 1)
        )
        for name in SPLIT_ORDER
    }
    prepared = replace(
        prepared,
        rows=prepared.rows.observe(observation, *sql.to_aliased_columns(count_exprs)),
    ).save(run)
    sizes_by_split = {
        name: ClassSizes(*counts) for name, counts in observation.get.items()
    }
    run_concurrently(
        run.spark,
        lambda: _write_balanced(prepared, sizes_by_split, settings, run),
        lambda: run.write_document(
            "skewness.json", _compute_skewness(splits, prepared)
        ),
    )
    run.write_document("settings.json", asdict(settings))
    return prepared, selection


def _write_balanced(
    prepared: Prepared,
    sizes_by_split: Mapping[str, ClassSizes],
    settings: Settings,
    run: Folder,
) -> None:
    sampling_args = (settings.balance, settings.seed, prepared.id_column)
    sampler = Oversampler(
        prepared.train,
        prepared.features.names,
        *sampling_args,
        sizes=sizes_by_split["train"],
    )
    observation = Observation()
    balanced_df = sampler.balanced().observe(
        observation, F.expr("count_if(is_synthetic) as n_synthetic")
    )
    run.write_table("train_balanced", balanced_df)
    summary_df = balance_summary(
        run.spark, sizes_by_split, observation.get["n_synthetic"]
    )
    run.write_reports({"split_balance.json": summary_df.coalesce(1)})


def _compute_skewness(
    splits: Splits, prepared: Prepared
) -> dict[str, dict[str, float | None]]:
    """Compute skewness for the cleaned and flagged training columns and for the final features."""
    flags = prepared.features.flags
    profiles_by_stage = {
        "before": ColumnProfile(flags.transform(splits.train), [*INPUTS, *flags.names]),
        "after": ColumnProfile(prepared.train, prepared.features.names),
    }
    return {
        stage: {name: stats.skewness for name, stats in profile.overall().items()}
        for stage, profile in profiles_by_stage.items()
    }
