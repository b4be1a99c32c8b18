"""Categorical encoders. The encoding is chosen once, from the training data.

Requests and uploads have no categorical columns, so a missing column is treated as all nulls.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from cardsift.operators.columns import select_by_name
from cardsift.operators.stage import Stage
from cardsift.plans.lookup import join_lookup
from cardsift.plans.staging import checkpointed

MAX_ONE_HOT_VALUES = 15

_BYTES_PER_FREQUENCY_ROW = 32


def _as_text(column: str) -> Column:
    return F.col(column).cast("string")


def _ensure_column(
    df: DataFrame, column: str, dtype: DataType | str = "string"
) -> DataFrame:
    return (
        df if column in df.columns else df.withColumn(column, F.lit(None).cast(dtype))
    )


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    categories_df = df.select(F.col(column).alias("category")).dropna()
    return checkpointed(categories_df.groupBy("category").count())


@dataclass
class BinaryEncoder(Stage):
    """Encodes two categories as 0 and 1; null and unseen values become null."""

    kind: ClassVar[str] = "binary"
    column: str
    values: list[str]

    @property
    def features(self) -> dict[str, str]:
        """Mapping of feature name to output column."""
        return {self.column: self.column}

    def _transform(self, df: DataFrame) -> DataFrame:
        category, (first, second) = _as_text(self.column), self.values
        encoded = F.when(category == first, 0).when(category == second, 1)
        return _ensure_column(df, self.column).withColumn(self.column, encoded)


@dataclass
class OneHotEncoder(Stage):
    """Replaces a column with a 0/1 indicator column for each category except the first."""

    kind: ClassVar[str] = "onehot"
    column: str
    values: list[str]

    @property
    def features(self) -> dict[str, str]:
        """Mapping of feature name to output column.

        Spark column names are case-insensitive, so 'Debit' and 'debit' would collide. Values
        with characters outside `[a-z0-9_]` are sanitised and suffixed with their checksum.
        """
        names = {}
        for value in self.values[1:]:
            sanitized = re.sub("[^a-z0-9_]", "_", value.lower())
            suffix = (
                sanitized
                if sanitized == value
                else f"{sanitized}_{zlib.crc32(value.encode()):08x}"
            )
            names[f"{self.column}_{value}"] = f"{self.column}_{suffix}"
        return names

    def _transform(self, df: DataFrame) -> DataFrame:
        category = _as_text(self.column)
        indicators = [
            category.eqNullSafe(value).cast("int").alias(name)
            for value, name in zip(self.values[1:], self.features.values())
        ]
        return (
            _ensure_column(df, self.column).select("*", *indicators).drop(self.column)
        )


@dataclass
class FrequencyEncoder(Stage):
    """Writes each category's relative frequency among non-null training rows to `output`.

    Null and unseen values become 0. The lookup table grows with the data, so it stays a
    DataFrame, whose size is estimated at fit time.
    """

    kind: ClassVar[str] = "frequency"
    column: str
    output: str
    shares: DataFrame
    table_bytes: int

    @classmethod
    def fit(
        cls, df: DataFrame, column: str, output: str | None = None
    ) -> FrequencyEncoder:
        return cls.from_counts(_value_counts(df, column), column, output or column)

    @classmethod
    def from_counts(
        cls, counts_df: DataFrame, column: str, output: str
    ) -> FrequencyEncoder:
        entry_bytes = F.octet_length(_as_text("category")) + _BYTES_PER_FREQUENCY_ROW
        n_rows, table_bytes = counts_df.agg(F.sum("count"), F.sum(entry_bytes)).first()
        frequencies_df = counts_df.select(
            "category", (F.col("count") / F.lit(n_rows)).alias("share")
        )
        return cls(column, output, frequencies_df, table_bytes or 0)

    @property
    def features(self) -> dict[str, str]:
        """Mapping of feature name to output column."""
        return {self.output: self.output}

    def _transform(self, df: DataFrame) -> DataFrame:
        frequencies_df = self.shares.toDF(self.column, "_share")
        df = _ensure_column(df, self.column, frequencies_df.schema[0].dataType)
        joined_df = join_lookup(
            df,
            frequencies_df,
            [self.column],
            self.table_bytes,
            "left",
            expected_share="_share",
        )
        frequency = F.coalesce("_share", F.lit(0.0))
        return (
            select_by_name(joined_df, *df.columns, "_share")
            .withColumn(self.output, frequency)
            .drop("_share")
        )


Encoder = BinaryEncoder | OneHotEncoder | FrequencyEncoder


def fit_encoder(df: DataFrame, column: str) -> Encoder:
    """Fit an encoder by cardinality: binary for two values, one-hot up to 15, else frequency."""
    counts_df = _value_counts(df, column)
    category_rows = counts_df.select(_as_text("category")).take(MAX_ONE_HOT_VALUES + 1)
    if len(category_rows) > MAX_ONE_HOT_VALUES:
        return FrequencyEncoder.from_counts(counts_df, column, column)
    values = sorted(row[0] for row in category_rows)
    return (
        BinaryEncoder(column, values)
        if len(values) == 2
        else OneHotEncoder(column, values)
    )
