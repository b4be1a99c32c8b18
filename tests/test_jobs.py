"""Integration tests for jobs on real files: outputs, idempotent reruns and failure handling."""

import json
import random
import shutil
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from cardsift.cli import main
from cardsift.jobs import ingest, score
from cardsift.operators.feature_set import FeatureSet
from cardsift.queries import preparation
from cardsift.queries.ingestion_sql import INGESTED_LINES
from cardsift.queries.preparation_sql import PREPARED_LINES
from cardsift.schema import INPUTS
from cardsift.settings import Settings
from cardsift.sources import uploads
from cardsift.sources.folders import get_latest_run, new_run
from cardsift.sources.lines import read_lines
from cardsift.sources.models import ModelNotFound, ModelStore, load_model
from tests.comparison import assert_same_rows, run_sql
from tests.frames import df_from_rows, make_labelled_rows
from tests.odd_tables import HEADER, csv_line, inputs

SMALL_RUN_CONFIG = (
    "n_folds = 2\n[boost]\nn_trees = 2\nmax_depth = 2\n[search]\nenabled = false\n"
)


def write_files(folder: Path, **files: list[str]) -> str:
    folder.mkdir()
    for name, lines in files.items():
        (folder / f"{name}.csv").write_bytes(
            "".join(f"{line}\n" for line in lines).encode()
        )
    return str(folder)


def make_export_lines(n_rows: int) -> list[str]:
    rows = make_labelled_rows(n_rows)
    lines = [
        f"{csv_line({name: row[name] for name in INPUTS})},{row['fraud']}"
        for row in rows
    ]
    return [",".join([*HEADER, "Class"]), *lines]


def test_latest_run_ignores_incomplete_runs(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        get_latest_run(spark, tmp_path)
    for answer in (1, 2):
        with new_run(spark, tmp_path) as run:
            run.write_document("answer.json", answer)
    with pytest.raises(ZeroDivisionError), new_run(spark, tmp_path) as run:
        run.write_document("answer.json", 3)
        raise ZeroDivisionError
    assert len(list(tmp_path.iterdir())) == 2
    (tmp_path / "run-000009-killed").mkdir()
    assert get_latest_run(spark, tmp_path).read_document("answer.json") == 2


def test_line_numbers_are_consecutive_across_file_partitions(spark, tmp_path):
    files = {
        "a": [f"line {n}\rstill" if n % 9 else "" for n in range(3000)],
        "b c": ["only"],
    }
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_lines(spark, write_files(tmp_path / "in", **files))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [
        (line.file_id, line.line_no, line.line_text) for line in sorted(lines.collect())
    ] == [
        (file_id, line_no, text)
        for file_id, file in enumerate(files.values(), start=1)
        for line_no, text in enumerate(file, start=1)
    ]


def test_ingestion_quarantines_invalid_lines_and_is_idempotent(spark, tmp_path):
    folder = write_files(
        tmp_path / "in",
        day1=make_export_lines(4),
        day2=[*make_export_lines(1), "", "made-up junk"],
    )
    snapshots = []
    for _ in range(2):
        ingest.ingest_folder(spark, folder, tmp_path / "out")
        raw = get_latest_run(spark, tmp_path / "out") / "raw"
        snapshots.append(
            raw.read_table("destination=snapshot").orderBy("line_id").collect()
        )
    assert len(snapshots[0]) == 5 and snapshots[0] == snapshots[1]
    (invalid,) = raw.read_table("destination=quarantine").collect()
    assert (Path(invalid.file_path).name, invalid.line_no, invalid.line_text) == (
        "day2.csv",
        4,
        "made-up junk",
    )


def test_preparation_matches_reference_sql_given_same_splits(spark, tmp_path, data_dir):
    actual = preparation.prepare_dataset(
        spark, data_dir, str(tmp_path / "out")
    ).toArrow()
    pq.write_table(
        actual.select(["line_id", "split_name"]), tmp_path / "splits.parquet"
    )
    shutil.copy(f"{data_dir}/export_lines.parquet", tmp_path)
    assert_same_rows(actual, run_sql(PREPARED_LINES, tmp_path))

    run = get_latest_run(spark, tmp_path / "out")
    balanced = run.read_table("train_balanced").toPandas()
    train_ids = set(run.read_table("train_clean").toPandas().line_id)
    assert balanced.fraud.mean() == 0.5
    assert set(balanced[["line_id", "base_id", "neighbour_id"]].stack()) == train_ids
    assert run.read_table("train_profile/overview").first().n_rows == len(train_ids)


def test_report_metrics_match_run_outputs(spark, sample_dir, tmp_path):
    rows = preparation.prepare_and_report(spark, sample_dir, str(tmp_path)).toPandas()
    metrics = {
        report: dict(zip(group.item, group.value))
        for report, group in rows.groupby("report")
    }
    run, export = (
        get_latest_run(spark, tmp_path / name) for name in ("prepared", "dashboard")
    )
    splits = dict(list(run.read_table("features").toPandas().groupby("split_name")))
    splits["train_balanced"] = run.read_table("train_balanced").toPandas()
    assert metrics["split_rows"] == {name: len(split) for name, split in splits.items()}
    assert metrics["split_fraud_rate"] == {
        name: split.fraud.mean() for name, split in splits.items()
    }
    summary = pd.read_json(
        *Path(run.path).glob("split_balance.json/part-*"), lines=True
    )
    assert dict(zip(summary.stage[1:], summary.n_fraud[1:])) == metrics["split_frauds"]
    dropped_df = preparation.prepare_dataset(spark, sample_dir).where(
        "outcome != 'kept'"
    )
    assert metrics["dropped"] == dict(dropped_df.groupBy("outcome").count().collect())

    clean = run.read_table("train_clean").toPandas()
    assert (len(metrics["skew_before"]), len(metrics["skew_after"])) == (35, 46)
    assert metrics["skew_before"]["time_s"] == pytest.approx(clean.time_s.skew())
    assert metrics["skew_after"]["log_amount"] == pytest.approx(
        splits["train"].log_amount.skew()
    )
    selected = export.read_document("selected_features.json")
    assert {"v4", "v14"} <= set(selected) == set(metrics["mi"]) and len(selected) == 20
    ranked = sorted(selected, key=lambda name: -metrics["importance"][name])
    assert [metrics["rank"][name] for name in ranked] == list(range(1, 21))
    sample = pd.read_csv(*Path(export.path).glob("clean_sample.csv/part-*"))
    assert set(sample.txn_id) == set(clean.line_id)


def test_cli_trains_from_csv_and_scores_end_to_end(spark, tmp_path):
    (tmp_path / "small.toml").write_text(SMALL_RUN_CONFIG)
    folder = write_files(tmp_path / "in", all=make_export_lines(300))
    out = tmp_path / "out"
    assert (
        main(["train-from-csv", folder, str(out), f"--settings={tmp_path}/small.toml"])
        == 0
    )

    holdout_df = df_from_rows(spark, make_labelled_rows(100, seed=1))
    holdout_df.write.parquet(str(tmp_path / "unseen"))
    command = ["score", str(tmp_path / "unseen"), str(tmp_path / "scored")]
    assert main([*command, f"--models={tmp_path}/nothing"]) == 1
    assert main([*command, f"--models={out}/models"]) == 0
    scored_df = (
        get_latest_run(spark, tmp_path / "scored")
        .read_table("scores")
        .join(holdout_df, "txn_id")
    )
    assert scored_df.where("prediction = fraud").count() >= 90


def test_explore_and_dashboard_read_ingested_snapshot(spark, tmp_path):
    snapshot, profile, dashboard = (
        str(tmp_path / name) for name in ("snapshot", "profile", "board")
    )
    assert (
        main(
            [
                "ingest",
                write_files(tmp_path / "in", all=make_export_lines(100)),
                snapshot,
            ]
        )
        == 0
    )
    assert (
        main(["explore", snapshot, profile])
        == main(["dashboard", snapshot, dashboard])
        == 0
    )

    reports = get_latest_run(spark, profile)
    histogram_totals = (
        reports.read_table("histograms").groupBy("row_group").sum("n_rows")
    )
    assert dict(histogram_totals.collect()) == {
        "all": 30 * 100,
        "legit": 30 * 80,
        "fraud": 30 * 20,
    }
    assert reports.read_table("column_statistics").count() == 31
    top_correlations = reports.read_table("label_correlations").where("rank_no <= 2")
    assert {row.feature for row in top_correlations.collect()} == {"v4", "v14"}

    run_dir = Path(get_latest_run(spark, dashboard).path)
    for name in ("raw_sample", "clean_sample", "amount_sample"):
        assert len(pd.read_csv(*run_dir.glob(f"{name}.csv/part-*"))) == 100
    balance = pd.read_json(*run_dir.glob("balance.json/part-*"), lines=True)
    assert balance.n_fraud.tolist() == [14, 56]


def test_model_store_increments_versions_and_supports_rollback(
    spark, odd_dir, tmp_path
):
    store = ModelStore(spark, tmp_path)
    model = load_model(spark, odd_dir)
    with pytest.raises(ModelNotFound):
        store.load()
    first = store.publish(replace(model, metrics={"test_f1": 0.5}))
    store.publish(replace(model, threshold=None))
    assert (store.load().version, store.load().threshold) == ("v1.0.1", 0.5)

    df = df_from_rows(spark, make_labelled_rows(30))
    loaded = store.load("v1.0.0")
    assert loaded.metrics == {"test_f1": 0.5}
    assert (
        loaded.score(df, ["txn_id"]).collect() == first.score(df, ["txn_id"]).collect()
    )
    with pytest.raises(ModelNotFound, match="only v1.0.0, v1.0.1"):
        store.load("v2.0.0")
    Path(store.versions()["v1.0.1"].path, "fitted_state.json").unlink()
    with pytest.raises(FileNotFoundError, match="fitted_state"):
        store.load()


def test_scoring_is_idempotent_and_quarantines_rejected_rows(spark, odd_dir, tmp_path):
    rows = make_labelled_rows(5)
    rows[0] |= {"v2": None, "amount": -3.0}
    for _ in range(2):
        score.score_table(df_from_rows(spark, rows), odd_dir, tmp_path)
    scores = get_latest_run(spark, tmp_path) / "scores"
    (rejected,) = scores.read_table("destination=quarantine").collect()
    assert scores.read_table("destination=scored").count() == 4
    assert (rejected.errors, rejected.rejected_row.amount) == (
        ["v2:missing", "amount:negative"],
        -3,
    )


def test_model_with_imputer_fills_nulls_but_rejects_malformed_lines(
    spark, odd_dir, tmp_path
):
    rows = make_labelled_rows(30)
    store_dir = str(tmp_path / "models")
    donors = df_from_rows(spark, rows).withColumnRenamed("txn_id", "line_id")
    features = FeatureSet.fit(
        donors, Settings.from_toml("[cleaning]\nmissing = 'knn'"), "line_id"
    )
    ModelStore(spark, store_dir).publish(
        replace(load_model(spark, odd_dir), features=features)
    )

    incomplete_df = df_from_rows(spark, [rows[0] | {"v4": None}])
    assert (
        score.score_table(incomplete_df, store_dir, tmp_path / "table")
        .first()
        .probability
        is not None
    )
    header = ",".join(HEADER)
    folder = write_files(
        tmp_path / "in", a=[header, csv_line(inputs(random.Random(0))), "1", header]
    )
    lines = score.score_upload_folder(
        spark, folder, store_dir, tmp_path / "uploads"
    ).lines
    assert [line.status for line in sorted(lines.collect())] == [
        "scored",
        "invalid",
        "invalid",
    ]


def test_feature_csv_columns_are_resolved_by_name(spark, odd_dir, tmp_path):
    model = load_model(spark, odd_dir)
    df = df_from_rows(spark, make_labelled_rows(30))
    engineered = model.features.transform(df, ["txn_id"]).toPandas()
    engineered.iloc[:, ::-1].assign(note="a, b").to_csv(
        tmp_path / "in.csv", index=False
    )
    scored = score.score_feature_csv(
        spark, tmp_path / "in.csv", model, tmp_path / "out"
    ).toPandas()
    expected = model.score(df, ["txn_id"]).toPandas()
    assert scored.probability.tolist() == pytest.approx(
        expected.probability.tolist(), abs=1e-6
    )
    summary = get_latest_run(spark, tmp_path / "out").read_document("summary.json")
    assert (summary["total"], summary["fraud_count"]) == (30, expected.prediction.sum())


def test_scored_uploads_preserve_input_layout(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(uploads, "LINES_PER_PART", 4)
    rows = [inputs(random.Random(n), n % 2) for n in range(6)]
    reordered_header = ["note", *reversed(HEADER)]
    folder = write_files(
        tmp_path / "in",
        a=[",".join(HEADER), *map(csv_line, rows), "1,2"],
        b=[
            ",".join(reordered_header),
            *(csv_line(row, reordered_header, note='"x, ""y"""') for row in rows),
        ],
        c=["Time,Amount", "1,2"],
    )
    score.score_upload_folder(spark, folder, odd_dir, tmp_path / "out")

    run_dir = Path(get_latest_run(spark, tmp_path / "out").path)
    standard, reordered = (
        pd.concat(
            map(pd.read_csv, sorted(run_dir.glob(f"scored/file_id={n}/*/part-*")))
        )
        for n in (1, 2)
    )
    assert reordered.columns.tolist() == [
        *reordered_header,
        "probability",
        "prediction",
        "is_fraud",
    ]
    assert reordered.Time.tolist() == [row["time_s"] for row in rows]
    assert set(reordered.note) == {'x, "y"'}
    assert reordered.probability.tolist() == standard.probability.tolist()
    quarantine = pd.read_parquet(run_dir / "quarantine.parquet")
    assert quarantine.reasons.map(list).tolist() == [["field_count"]]
    lines = [
        line
        for part in run_dir.glob("files.json/part-*")
        for line in part.read_text().splitlines()
    ]
    file_summaries = sorted(
        (f["file_id"], f["total"], len(f["missing_columns"]))
        for f in map(json.loads, lines)
    )
    assert file_summaries == [(1, 6, 0), (2, 6, 0), (3, 0, 28)]
