"""Streams give the same result however their input is cut, and across stops and restarts."""

import os
import shutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cardsift.plans.staging import local_table
from cardsift.queries import monitoring, monitoring_sql
from cardsift.settings import StreamSettings
from cardsift.sources.folders import Folder
from cardsift.sources.models import ModelNotFound
from cardsift.sources.tables import read_folder_stream
from cardsift.streaming import keyed_table, monitors
from cardsift.streaming.alerts import start_alerts
from cardsift.streaming.keyed_table import KeyedTable
from cardsift.streaming.scoring import start_scoring, start_scoring_with_counts
from tests.background import run_in_background, get_selected_params
from tests.comparison import assert_same_rows, run_sql
from tests.odd_tables import make_log_entry, to_table


@pytest.fixture(scope="module", autouse=True)
def two_state_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def pieces(
    data_dir: str, name: str, n_pieces: int, shuffled: bool = False
) -> list[pa.Table]:
    """The table in pieces. Requests can be delivered twice, so each piece repeats a few."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    order = (
        np.random.default_rng(0).permutation(len(table))
        if shuffled
        else np.arange(len(table))
    )
    again = order[: 5 if "request_id" in table.column_names else 0]
    return [table.take(np.r_[rows, again]) for rows in np.array_split(order, n_pieces)]


def write_micro_batch(piece: pa.Table, folder: Path) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    number = len(list(folder.iterdir()))
    pq.write_table(piece, folder / f"{number}.parquet")
    os.utime(folder / f"{number}.parquet", (1e9 + number, 1e9 + number))


# Each stream's final result in SQL, the table it follows, and whether that may come in any order.
STREAMS = {
    monitoring.stream_dashboard: (monitoring_sql.DASHBOARD, "request_log", True),
    monitoring.stream_alerts: (monitoring_sql.ALERT_STATES, "request_log", False),
    monitoring.stream_score: (monitoring_sql.PREDICTION_LOG, "score_requests", True),
    monitoring.stream_score_and_monitor: (
        monitoring_sql.COUNTS_PER_MINUTE,
        "score_requests",
        True,
    ),
    monitoring.stream_drift_monitor: (monitoring_sql.DECILE_DRIFT, "new_txns", True),
    monitoring.stream_prediction_totals: (
        monitoring_sql.PREDICTION_TOTALS,
        "request_log",
        True,
    ),
    monitoring.stream_bucket_histograms: (
        monitoring_sql.BUCKET_COUNTS,
        "request_log",
        True,
    ),
    monitoring.stream_prediction_rate: (
        monitoring_sql.PREDICTION_RATE,
        "request_log",
        False,
    ),
    monitoring.stream_flagged_share: (
        monitoring_sql.FLAGGED_SHARE,
        "request_log",
        False,
    ),
    monitoring.stream_window_quantiles: (
        monitoring_sql.WINDOW_QUANTILES,
        "request_log",
        False,
    ),
}


@pytest.fixture(scope="module")
def restarted(request, spark, odd_dir, tmp_path_factory):
    """The streams' results after their input came in three pieces, with a restart before each."""
    root = tmp_path_factory.mktemp("restarted")

    def run(query):
        _, name, any_order = STREAMS[query]
        arriving = root / query.__name__ / "tables"
        output = root / query.__name__ / "out"
        shutil.copytree(
            odd_dir, arriving, ignore=shutil.ignore_patterns(f"{name}.parquet")
        )
        for piece in pieces(odd_dir, name, 3, any_order):
            write_micro_batch(piece, arriving / f"{name}.parquet")
            result = query(spark, str(arriving), str(output))
        return result.toArrow()

    yield from run_in_background(
        run, [case["query"] for case in get_selected_params(request)]
    )


@pytest.mark.parametrize("query", STREAMS)
def test_restarts_lose_and_double_nothing(restarted, odd_dir, query):
    assert_same_rows(restarted[query].result(), run_sql(STREAMS[query][0], odd_dir))


def test_timely_monitors_forget_old_state_without_dropping_a_row(
    spark, odd_dir, tmp_path
):
    for piece in pieces(odd_dir, "request_log", 8):
        write_micro_batch(piece, tmp_path / "log")
    log = read_folder_stream(spark, tmp_path / "log", "request_log", files_per_batch=1)
    running = monitors.ERROR_RATE.start(log, Folder(spark, str(tmp_path / "out")))
    assert_same_rows(
        running.wait().toArrow(), run_sql(monitoring_sql.ERROR_RATE, odd_dir)
    )
    progress = running.queries[0].recentProgress
    for operator in (0, 1):
        assert (
            sum(batch.stateOperators[operator].numRowsRemoved for batch in progress) > 0
        )


def test_forgetting_ids_by_arrival_time_drops_no_late_request(spark, odd_dir, tmp_path):
    for piece in pieces(odd_dir, "request_log", 4, shuffled=True):
        write_micro_batch(piece, tmp_path / "log")
    log = read_folder_stream(spark, tmp_path / "log", "request_log", files_per_batch=1)
    output = Folder(spark, str(tmp_path / "out"))
    settings = StreamSettings(forget_ids_after_s=900)
    checks = monitors.start_dashboard(log, output, settings).wait()
    assert_same_rows(checks.toArrow(), run_sql(monitoring_sql.DASHBOARD, odd_dir))


def test_alerts_survive_a_crash_and_write_no_check_twice(
    spark, odd_dir, tmp_path, monkeypatch
):
    for piece in pieces(odd_dir, "request_log", 5):
        write_micro_batch(piece, tmp_path / "log")
    log = read_folder_stream(spark, tmp_path / "log", "request_log", files_per_batch=1)
    output = Folder(spark, str(tmp_path / "out"))
    upsert = KeyedTable.upsert
    writes = []

    def crash_twice(table, rows, batch_id):
        """Fail between a batch's two writes, and later between its last write and its commit."""
        upsert(table, rows, batch_id)
        writes.append(("state" in rows.columns, batch_id))
        if writes[-1] in ((False, 1), (True, 3)) and writes.count(writes[-1]) == 1:
            raise OSError("made-up crash")

    monkeypatch.setattr(KeyedTable, "upsert", crash_twice)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            start_alerts(log, output).wait()
    expected = run_sql(monitoring_sql.ALERT_STATES, odd_dir)
    assert_same_rows(start_alerts(log, output).wait().toArrow(), expected)
    written = spark.read.parquet(f"{output.path}/table/*/rows")
    assert written.count() == written.select("rule_name", "check_at").distinct().count()
    assert written.filter("state = 'firing'").select("batch_id").distinct().count() > 1


def test_continuous_scoring_feeds_the_counts(spark, odd_dir, tmp_path):
    first, second = pieces(odd_dir, "score_requests", 2)
    write_micro_batch(first, tmp_path / "in")
    requests = read_folder_stream(spark, tmp_path / "in", "score_requests")
    output = Folder(spark, str(tmp_path / "out"))
    settings = StreamSettings(interval_s=1)
    running = start_scoring_with_counts(requests, odd_dir, output, settings)
    try:
        write_micro_batch(second, tmp_path / "spare")
        (tmp_path / "in" / "1.parquet").hardlink_to(tmp_path / "spare" / "0.parquet")
        for query in running.queries:
            query.processAllAvailable()
    finally:
        running.stop()
    assert_same_rows(
        running.read().toArrow(), run_sql(monitoring_sql.COUNTS_PER_MINUTE, odd_dir)
    )


def test_scoring_does_not_start_without_a_model(spark, tmp_path):
    requests = read_folder_stream(spark, tmp_path, "score_requests")
    with pytest.raises(ModelNotFound):
        start_scoring(
            requests, str(tmp_path / "models"), Folder(spark, str(tmp_path / "out"))
        )


def test_snapshots_bound_what_a_keyed_table_reads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "BATCHES_PER_SNAPSHOT", 3)
    batches = [local_table(spark, [(n % 4, n)], "key int, value int") for n in range(5)]
    table = KeyedTable(Folder(spark, str(tmp_path)), batches[0].schema, ["key"])
    assert table.read().collect() == []
    for batch_id, rows in enumerate(batches):
        table.upsert(rows, batch_id)
    reopened = KeyedTable.open(Folder(spark, str(tmp_path)))
    assert dict(reopened.read().collect()) == {0: 4, 1: 1, 2: 2, 3: 3}
    assert dict(reopened.read(as_of=1).collect()) == {0: 0, 1: 1}
    assert reopened.changed_in(3).collect() == [(3, 3)]
    assert len({Path(file).parent for file in reopened.read().inputFiles()}) == 2


def test_a_writer_removes_only_the_replaced_parts_that_it_wrote(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "BATCHES_PER_SNAPSHOT", 3)
    batches = [local_table(spark, [(n % 4, n)], "key int, value int") for n in range(6)]
    folder = Folder(spark, str(tmp_path))
    schema = batches[0].schema
    KeyedTable(folder, schema, ["key"]).upsert(batches[0], 0)
    restarted = KeyedTable(folder, schema, ["key"], keep_replaced=2)
    on_disk = []
    for batch_id in range(1, 6):
        restarted.upsert(batches[batch_id], batch_id)
        on_disk.append([number for number, _ in folder.complete_parts("batch")])
    assert on_disk[-2:] == [[0, 1, 2, 3, 4], [0, 3, 4, 5]]
    assert dict(KeyedTable.open(folder).read().collect()) == {0: 4, 1: 5, 2: 2, 3: 3}


@pytest.mark.parametrize(
    ("start", "statement"),
    [
        (monitors.start_dashboard, monitoring_sql.DASHBOARD),
        (start_alerts, monitoring_sql.ALERT_STATES),
    ],
    ids=["dashboard", "alerts"],
)
def test_a_batch_in_order_reads_no_more_as_the_history_grows(
    spark, tmp_path, monkeypatch, start, statement
):
    monkeypatch.setattr(keyed_table, "BATCHES_PER_SNAPSHOT", 1)
    for hour in range(7):
        entries = [
            make_log_entry(3600 * hour + 60 * n, 500 if n % 2 else 200)
            for n in range(40)
        ]
        write_micro_batch(to_table(entries), tmp_path / "request_log.parquet")
    rows_opened = []
    upsert = KeyedTable.upsert
    open_parts = KeyedTable._rows

    def starting(table, rows, batch_id):
        rows_opened.extend([0] * (batch_id + 1 - len(rows_opened)))
        upsert(table, rows, batch_id)

    def counting(table, parts):
        rows_opened[-1] += sum(
            len(pq.read_table(f"{part.folder.path}/rows")) for part in parts
        )
        return open_parts(table, parts)

    monkeypatch.setattr(KeyedTable, "upsert", starting)
    monkeypatch.setattr(KeyedTable, "_rows", counting)
    log = read_folder_stream(
        spark, tmp_path / "request_log.parquet", "request_log", files_per_batch=1
    )
    running = start(log, Folder(spark, str(tmp_path / "out")))
    running.queries[0].awaitTermination()
    # The first batch closes fewer checks, and every second one writes a snapshot.
    assert rows_opened[3:5] == rows_opened[5:7] and all(rows_opened)
    assert_same_rows(running.read().toArrow(), run_sql(statement, tmp_path))
