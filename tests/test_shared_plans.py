"""Tests that force exact ranks, running totals and lookup joins onto their large-data paths."""

from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardsift.operators.encoding import FrequencyEncoder
from cardsift.plans import lookup, order_statistics
from cardsift.plans.order_statistics import OrderStatistics, column_quantiles
from cardsift.plans.running_totals import running_totals, with_row_number
from cardsift.plans.staging import local_table, shared_folder
from tests.frames import make_df, physical_plan


@pytest.mark.parametrize(
    ("cells_per_pass", "max_fetched"), [(4, 100), (65_536, 0), (4, 250_000)]
)
def test_quantiles_are_exact_for_any_distribution(
    spark, monkeypatch, cells_per_pass, max_fetched
):
    monkeypatch.setattr(order_statistics, "MAX_FETCHED", max_fetched)
    monkeypatch.setattr(order_statistics, "CELLS_PER_PASS", cells_per_pass)
    rng = np.random.default_rng(0)
    columns = {
        "normal": rng.normal(size=999),
        "offset": 1e9 + rng.random(999),
        "tied": np.where(rng.random(999) < 0.4, 1.0, rng.normal(1, 0.01, 999)),
        "wide": rng.normal(size=999) * 10.0 ** rng.integers(-300, 300, 999),
        "constant": np.zeros(999),
    }
    probabilities = (0, 0.01, 0.25, 0.5, 0.6, 0.95, 1)
    actual = column_quantiles(make_df(spark, **columns), list(columns), probabilities)
    for name, values in columns.items():
        np.testing.assert_allclose(
            actual[name], np.quantile(values, probabilities), rtol=1e-12
        )


def test_quantile_at_integer_rank_returns_exact_value(spark):
    df = make_df(
        spark, amount=[*map(float, range(1, 11)), 100.0, None], v1=[float("nan")] * 12
    )
    actual = column_quantiles(df, ["amount", "v1"], (0.2, 0.6, 0.95))
    assert actual == {"amount": [3.0, 7.0, 55.0], "v1": [None] * 3}


def test_ranks_distinguish_longs_beyond_double_precision(spark, monkeypatch):
    monkeypatch.setattr(order_statistics, "CELLS_PER_PASS", 8)
    monkeypatch.setattr(order_statistics, "MAX_FETCHED", 20)
    values = [-(2**63), *range(2**62, 2**62 + 100), 2**63 - 1]
    stats = OrderStatistics(
        local_table(spark, [(0, v) for v in values], "position int, value long")
    )
    assert stats.values_at({0: [0, 37, 101]}) == {
        (0, rank): values[rank] for rank in (0, 37, 101)
    }


def test_running_totals_accumulate_across_range_partitions(spark, many_partitions):
    keys = ["hot"] * 300 + [None] * 40 + ["cold"] * 3
    df = make_df(spark, key=keys, step=[n % 7 for n in range(len(keys))])
    result = running_totals(
        df, ["key"], [F.desc("txn_id")], {"total": "step"}
    ).toPandas()
    result = result.sort_values("txn_id", ascending=False)
    assert (
        result.total.tolist()
        == result.groupby("key", dropna=False).step.cumsum().tolist()
    )
    assert len(result) == len(keys)


def test_running_totals_accumulate_across_batches_and_treat_null_as_zero(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    rows = [
        (None, "a", 1),
        (None, "a", None),
        (None, "a", -4),
        ("a", None, 5),
        ("a", "a", None),
    ]
    rows += [("a", "a", 7), ("a", "a", 2**40)]
    numbered = [(n, *row) for n, row in enumerate(rows)]
    df = local_table(session, numbered, "n int, x string, y string, step long")
    result = sorted(running_totals(df, ["x", "y"], ["n"], {"total": "step"}).collect())
    assert [row.total for row in result] == [1, 1, -3, 5, 0, 7, 2**40 + 7]
    assert running_totals(df.limit(0), ["x"], ["n"], {"total": "step"}).collect() == []


def test_running_totals_do_not_reshuffle_range_partitions(spark, capsys):
    df = make_df(spark, key=["a", "b"], step=[1, 2])
    plan = physical_plan(
        running_totals(df, ["key"], ["txn_id"], {"total": "step"}), capsys
    )
    plan_without_offsets, _ = plan.split("BroadcastExchange")
    assert (
        "Scan ExistingRDD" in plan_without_offsets
        and "Exchange" not in plan_without_offsets
    )


def test_row_numbers_have_no_gaps(spark, many_partitions):
    numbered = with_row_number(spark.range(0, 1000, 2), ["id"], "n").collect()
    assert sorted(numbered) == [(2 * n, n + 1) for n in range(500)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_salts_hot_keys_and_matches_unsalted_join(spark, capsys, how):
    df = make_df(spark, key=[1] * 400 + [None] * 400 + list(range(2, 1500)))
    lookup_df = spark.range(1, 1000).selectExpr("id as key", "id * 2 as twice")
    joined_df = lookup.join_lookup(
        df, lookup_df, ["key"], lookup.BROADCAST_BYTES + 1, how
    )
    assert "_salt" in physical_plan(joined_df, capsys)
    expected_df = df.join(lookup_df, "key", how)
    assert (
        joined_df.orderBy("txn_id").collect() == expected_df.orderBy("txn_id").collect()
    )


def test_salt_counts_are_proportional_to_key_frequency(spark):
    df = make_df(spark, key=[0] * 1000 + [1] * 30 + [*range(2, 1972)])
    key_hash = F.xxhash64("key")
    salt_counts_df = df.select("key", lookup._salt_counts(df, key_hash).alias("salts"))
    assert dict(salt_counts_df.where("salts > 1").collect()) == {0: 334, 1: 10}


def test_hot_and_null_keys_are_salted_from_expected_frequencies(spark):
    frequencies_df = local_table(
        spark, [(0, 0.3335), (1, 0.0005)], "key long, share double"
    )
    salt_counts = lookup._expected_salt_counts(
        frequencies_df, ["key"], F.xxhash64("key"), "share"
    )
    keys_df = local_table(spark, zip([0, 1, 2, None]), "key long")
    assert dict(keys_df.select("key", salt_counts).collect()) == {
        0: 334,
        1: 1,
        2: 1,
        None: 1000,
    }


def test_streaming_join_is_salted_from_historical_key_frequencies(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    encoder = FrequencyEncoder.fit(
        make_df(spark, key=[1, 1, 1, 2, None]), "key", "share"
    )
    df = make_df(spark, key=[1] * 50 + [2, 3, None])
    df.write.parquet(str(tmp_path / "rows"))
    stream = encoder.transform(
        spark.readStream.schema(df.schema).parquet(str(tmp_path / "rows"))
    )
    writer = stream.writeStream.format("memory").queryName("salted_shares")
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    assert "_salt" in physical_plan(query, capsys)
    actual = spark.table("salted_shares").orderBy("txn_id").collect()
    assert [row.share for row in actual] == [0.75] * 50 + [0.25, 0, 0]


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_checkpoint_dir_is_required_except_in_local_mode():
    configured_session = make_mock_session("yarn", "hdfs:///checkpoints")
    assert shared_folder(configured_session) == "hdfs:///checkpoints"
    configured_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///checkpoints"
    )
    assert "cardsift-" in shared_folder(make_mock_session("local[2]", None))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_mock_session("yarn", None))
