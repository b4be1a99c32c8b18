"""Test helpers to build small DataFrames, read tables and capture query plans."""

import random
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tests.odd_tables import inputs, to_table


def make_df(spark: SparkSession, **columns) -> DataFrame:
    """Build a DataFrame from equal-length columns, adding a sequential `txn_id`."""
    rows = [dict(zip(columns, values)) for values in zip(*columns.values())]
    return spark.createDataFrame(
        to_table([{"txn_id": n, **row} for n, row in enumerate(rows)])
    )


def make_labelled_rows(n_rows: int, seed: int = 0) -> list[dict]:
    """Generate valid transactions, with every fifth one labelled as fraud."""
    rng = random.Random(seed)
    labels = [int(n % 5 == 0) for n in range(n_rows)]
    return [
        {"txn_id": n, **inputs(rng, fraud), "fraud": fraud}
        for n, fraud in enumerate(labels)
    ]


def df_from_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(to_table(rows))


def read_pandas_table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(Path(data_dir) / f"{name}.parquet")


def physical_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out
