"""Nearest-neighbour mutual information between numeric columns and the label (Ross 2014).

For every row the estimator needs m, the number of rows closer than its k-th nearest row of the
same class. In one dimension these are adjacent in sort order, so Spark range-partitions and
sorts the values and each task processes sorted runs. Only the first and last k rows of a class
in a run can have neighbours outside it; a second pass counts these boundary rows against the
adjacent runs.

Ties are broken by infinitesimal noise. Adding it to the value would lose it to rounding, so each
point is encoded as the complex number value + noise * i, which NumPy orders by value, then noise.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cardsift.functions import draws, sql, statistics
from cardsift.operators.balancing import count_classes
from cardsift.plans.long_form import reindex_by_columns
from cardsift.plans.lookup import join_lookup
from cardsift.plans.running_totals import running_totals
from cardsift.plans.staging import checkpointed
from cardsift.schema import ID, LABEL
from cardsift.settings import DEFAULT_SEED
from cardsift.sources.folders import materialize

NEIGHBOURS = 3
BLOCK_ROWS = 1_000_000

_SORT_KEY_FIELDS = {"value": pa.float64(), "noise": pa.float64()}
_BOUNDARY_ROW_FIELDS = {
    "label": pa.int32(),
    "n_after": pa.int64(),
    **_SORT_KEY_FIELDS,
    "open": pa.bool_(),
}
_RUN_SCHEMA = pa.schema(
    {
        "position": pa.int32(),
        "start": pa.struct(_SORT_KEY_FIELDS),
        "points": pa.list_(pa.binary()),
        "sizes": pa.list_(pa.int64()),
        "tally": pa.list_(pa.struct({"m": pa.int64(), "n_rows": pa.int64()})),
        "ends": pa.list_(pa.struct(_BOUNDARY_ROW_FIELDS)),
    }
)
_PROBE_KEY = ("position", "label", "rank")
_BYTES_PER_PROBE = 256


def _points(values: pa.Array, noises: pa.Array) -> np.ndarray:
    return (
        np.column_stack([np.asarray(values), np.asarray(noises)]).view(complex).ravel()
    )


def _knn_interval(windows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the open interval around each window's centre, out to its k-th nearest neighbour."""
    centre = windows[:, [NEIGHBOURS]]
    left, right = (
        windows[:, NEIGHBOURS - k : NEIGHBOURS + 1],
        windows[:, NEIGHBOURS:][:, : k + 1],
    )
    min_radius_idx = np.maximum(centre - left, right - centre).argmin(
        axis=1, keepdims=True
    )
    left, right = (
        np.take_along_axis(side, min_radius_idx, axis=1) for side in (left, right)
    )
    # Use the neighbour itself as the bound on its side: a rounded sum could miss a block of ties.
    is_left = centre - left >= right - centre
    lo = np.where(is_left, left, centre - (right - centre))
    hi = np.where(is_left, centre + (centre - left), right)
    return lo.ravel(), hi.ravel()


def _count_within(points: np.ndarray, windows: np.ndarray, k: int) -> np.ndarray:
    """Count the sorted `points` inside each window's k-NN interval."""
    lo, hi = _knn_interval(windows, k)
    return np.maximum(
        points.searchsorted(hi, "left") - points.searchsorted(lo, "right"), 0
    )


def _split_sorted_runs(
    batches: Iterator[pa.RecordBatch], block_rows: int
) -> Iterator[pa.Table]:
    """Buffer value-sorted batches into blocks and split each block into one run per column.

    Runs are copied one at a time, so a task never holds two copies of a block in memory.
    """
    buffer = []
    for batch in chain(batches, [None]):
        if buffer and (batch is None or sum(map(len, buffer)) >= block_rows):
            yield from _split_by_column(pa.Table.from_batches(buffer))
            buffer = []
        buffer.append(batch)


def _split_by_column(block: pa.Table) -> Iterator[pa.Table]:
    for position in block["position"].unique().sort():
        yield block.filter(pc.equal(block["position"], position))


def _summarise_runs(
    batches: Iterator[pa.RecordBatch], k_of: Mapping[int, int], block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield each run's points by class, histogram of m over interior rows, and boundary rows.

    A boundary row is `open` if its m is still unknown; the others are included as its neighbours.
    """
    for run in _split_sorted_runs(batches, block_rows):
        points, labels = _points(run["value"], run["noise"]), np.asarray(run[LABEL])
        by_class = [points[labels == label] for label in (0, 1)]
        m_counts, boundary_rows = [], []
        for label, k in k_of.items():
            class_points = by_class[label]
            if len(class_points) > 2 * NEIGHBOURS:
                windows = sliding_window_view(class_points, 2 * NEIGHBOURS + 1)
                m = k + _count_within(by_class[1 - label], windows, k)
                m_counts += zip(*np.unique(m, return_counts=True))
            n_after = np.arange(len(class_points))[::-1]
            edge_distance = np.minimum(n_after, n_after[::-1])
            for i in np.flatnonzero(edge_distance < 2 * NEIGHBOURS):
                boundary_rows.append(
                    (
                        label,
                        n_after[i],
                        class_points[i].real,
                        class_points[i].imag,
                        edge_distance[i] < NEIGHBOURS,
                    )
                )
        start = (points[0].real, points[0].imag)
        packed = [class_points.tobytes() for class_points in by_class]
        fields = (
            run["position"][0].as_py(),
            start,
            packed,
            list(map(len, by_class)),
            m_counts,
            boundary_rows,
        )
        yield pa.record_batch([[value] for value in fields], _RUN_SCHEMA)


def _count_in_runs(
    batches: Iterator[pa.RecordBatch], k_of: Mapping[int, int]
) -> Iterator[pa.RecordBatch]:
    """For each run, count the opposite-class rows inside each probe's k-NN interval."""
    for batch in batches:
        for points, probe_list in zip(batch["points"], batch["probes"]):
            probes = pa.RecordBatch.from_struct_array(probe_list.values)
            windows = _points(probes["values"].flatten(), probes["noises"].flatten())
            windows = windows.reshape(-1, 2 * NEIGHBOURS + 1)
            counts = np.zeros(len(probes), dtype="i8")
            for label, k in k_of.items():
                other_class_points = np.frombuffer(
                    points[1 - label].as_py(), dtype=complex
                )
                label_mask = np.asarray(probes["label"]) == label
                counts[label_mask] = _count_within(
                    other_class_points, windows[label_mask], k
                )
            yield probes.select(_PROBE_KEY).append_column("others", pa.array(counts))


def _build_runs(points: DataFrame, k_of: Mapping[int, int]) -> DataFrame:
    # Sort all columns together: with value as the leading key, Spark can use the sort prefix alone.
    sorted_df = points.repartitionByRange(*_SORT_KEY_FIELDS).sortWithinPartitions(
        *_SORT_KEY_FIELDS
    )
    summarise = partial(_summarise_runs, k_of=k_of, block_rows=BLOCK_ROWS)
    return materialize(sorted_df.mapInArrow(summarise, from_arrow_schema(_RUN_SCHEMA)))


def _run_metadata(runs_df: DataFrame) -> DataFrame:
    """Drop the points and add per-column run numbers and cumulative row counts for each class."""
    sizes_df = runs_df.drop("points").selectExpr(
        "*", "1 as one", "sizes[0] as n_0", "sizes[1] as n_1"
    )
    totals = {"run_no": "one", "reached_0": "n_0", "reached_1": "n_1"}
    return checkpointed(running_totals(sizes_df, ["position"], ["start"], totals))


def _build_probes(metadata_df: DataFrame) -> DataFrame:
    """Return each open boundary row and its same-class neighbours, once per run it may overlap.

    Neighbours are collected by exploding each boundary row to the surrounding ranks in its class
    and grouping by rank.
    """
    offsets = range(-NEIGHBOURS, NEIGHBOURS + 1)
    values = [
        f"nvl(near[{offset}].value, {sql.double(math.copysign(math.inf, offset))})"
        for offset in offsets
    ]
    noises = [f"nvl(near[{offset}].noise, 0D)" for offset in offsets]
    run_range = (
        f"nvl(near[{offsets[0]}].run_no, 1), nvl(near[{offsets[-1]}].run_no, n_runs)"
    )
    neighbour = "struct(offset, struct(value, noise, open, run_no))"
    run_counts_df = metadata_df.groupBy("position").agg(F.count("*").alias("n_runs"))
    return (
        metadata_df.selectExpr(
            "position", "run_no", "reached_0", "reached_1", "inline(ends)"
        )
        .withColumn("offset", F.explode(F.lit(list(offsets))))
        .withColumn(
            "rank", F.expr("if(label = 0, reached_0, reached_1) - n_after - offset")
        )
        .groupBy(*_PROBE_KEY)
        .agg(F.expr(f"map_from_entries(collect_list({neighbour})) as near"))
        .where("near[0].open")
        .join(F.broadcast(run_counts_df), "position")
        .selectExpr(
            *_PROBE_KEY,
            f"{sql.array(values)} as values",
            f"{sql.array(noises)} as noises",
            f"explode(sequence({run_range})) as run_no",
        )
    )


def _count_neighbours(points: DataFrame, k_of: Mapping[int, int]) -> DataFrame:
    """Return neighbour counts as (position, m, n_rows) rows that together cover every point.

    The probes (a few dozen per run) are lookup-joined to the materialized runs, so the points are
    shuffled only once.
    """
    runs_df = _build_runs(points, k_of)
    metadata_df = _run_metadata(runs_df)
    probes_df = materialize(
        _build_probes(metadata_df)
        .groupBy("position", "run_no")
        .agg(F.collect_list(F.struct(*_PROBE_KEY, "values", "noises")).alias("probes"))
        .join(metadata_df.select("position", "run_no", "start"), ["position", "run_no"])
    )
    size_bytes = (
        probes_df.agg(F.sum(F.size("probes")) * _BYTES_PER_PROBE).first()[0] or 0
    )
    count_fn = partial(_count_in_runs, k_of=k_of)
    boundary_counts_df = (
        join_lookup(
            runs_df.select("position", "start", "points"),
            probes_df,
            ["position", "start"],
            size_bytes,
        )
        .select("points", "probes")
        .mapInArrow(count_fn, "position int, label int, rank long, others long")
        .groupBy(*_PROBE_KEY)
        .agg(
            F.expr(
                f"if(label = 0, {k_of.get(0, 0)}, {k_of.get(1, 0)}) + sum(others) as m"
            )
        )
        .selectExpr("position", "m", "1L as n_rows")
    )
    return metadata_df.selectExpr("position", "inline(tally)").union(boundary_counts_df)


def mutual_information(
    df: DataFrame, columns: Sequence[str], seed: int = DEFAULT_SEED, id_column: str = ID
) -> DataFrame:
    """Return (position, feature, n_rows, mi) per column over all labelled rows, with mi in nats.

    Missing values are treated as 0, and any class with a single row is excluded.
    """
    class_sizes = {
        label: size for label, size in enumerate(count_classes(df)) if size > 1
    }
    k_of = {label: min(NEIGHBOURS, size - 1) for label, size in class_sizes.items()}
    values = sql.array(f"double({sql.quote(name)})" for name in columns)
    points = (
        df.where(F.col(LABEL).isin(*class_sizes))
        .selectExpr(id_column, LABEL, f"posexplode({values}) as (position, value)")
        .select(
            "position",
            LABEL,
            F.expr(f"coalesce({sql.finite('value')}, 0D) as value"),
            draws.normal("ties", seed, id_column, "position").alias("noise"),
        )
    )
    digamma_sum = F.expr(f"sum(n_rows * {statistics.digamma('m')}) as total")
    totals_df = _count_neighbours(points, k_of).groupBy("position").agg(digamma_sum)

    n = sum(class_sizes.values())
    class_terms = "".join(
        f" + {size}L * ({statistics.digamma(k_of[label])} - {statistics.digamma(size)})"
        for label, size in class_sizes.items()
    )
    estimate = f"{statistics.digamma(n)} + (-total{class_terms}) / {n}L"
    return reindex_by_columns(totals_df, columns, "feature").selectExpr(
        "position",
        "feature",
        f"{n}L as n_rows",
        f"greatest({estimate}, 0D) as mi" if n else "double(null) as mi",
    )
