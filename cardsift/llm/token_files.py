"""Store token ids in compact binary shards that training jobs can read with only NumPy.

Ids are remapped to their corpus frequency rank so that common tokens get the shortest `varbyte`
codes. A folder contains `manifest.json`, which stores `id_of_rank` and the shard list, and one
`shard-<number>.bin` per `doc_id` range. Each shard is a sequence of blocks:

    header     BLOCK_HEADER: magic, then the sizes of the next three sections and their CRC-32
    documents  one DOCUMENT entry per document
    control    one byte per four tokens; each document starts on a new control byte
    data       the encoded ranks

Tasks access the folder through `pyarrow.fs`, so it can be a shared mount, HDFS or an object store.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.llm import varbyte
from cardsift.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    slice_by_size,
)
from cardsift.llm.storage import locate, to_absolute_uri, materialize_compressed
from cardsift.llm.tokenization import ID_BYTES
from cardsift.plans.concurrency import run_concurrently
from cardsift.plans.running_totals import running_totals
from cardsift.plans.staging import local_table
from cardsift.sources.folders import Folder

MANIFEST = "manifest.json"
MAGIC = b"RVB1"
BLOCK_HEADER = "<4sIIII"
DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
BLOCK_TOKENS = 2**17
SHARD_TOKENS = 2**24

_SORT_COLUMNS = ("has_id", "doc_id", "digest", "row_no")


def write_tokens(
    tokens: DataFrame, folder: Folder, shard_tokens: int = SHARD_TOKENS
) -> None:
    """Write the (doc_id, ids) output of `tokenize` to a new folder, sorted by ascending `doc_id`.

    Frequency ties are broken by token id. Null document ids sort first. Duplicate rows are
    preserved, and rows with the same `doc_id` are ordered by token digest. Each shard contains the
    documents that start within one range of `shard_tokens` tokens, regardless of length skew.
    Shards get their final names only once complete, and the manifest is written last, so executor
    loss or job cancellation never exposes partial output.
    """
    if (folder / MANIFEST).exists():
        raise FileExistsError(f"{folder.path} already holds token files")
    # Materialize a row number as a tiebreaker so shard boundaries can fall between duplicate rows.
    staged_df = materialize_compressed(
        tokens.selectExpr(
            "doc_id is not null as has_id",
            "coalesce(bigint(doc_id), 0) as doc_id",
            "xxhash64(ids) as digest",
            "monotonically_increasing_id() as row_no",
            f"length(ids) div {ID_BYTES} as n_tokens",
            "ids",
        )
    )
    counts, boundaries = run_concurrently(
        folder.spark,
        count_token_ids(staged_df).toArrow,
        lambda: _find_shard_boundaries(staged_df, shard_tokens),
    )
    id_of_rank = counts.sort_by([("count", "descending"), ("id", "ascending")])[
        "id"
    ].to_numpy()
    encoded_df = staged_df.mapInArrow(
        partial(_encode, id_of_rank=id_of_rank, firsts=boundaries),
        f"{staged_df.drop('ids').schema.toDDL()}, shard int, control binary, data binary",
    )
    shard_stats_df = (
        encoded_df.repartitionById(max(1, len(boundaries)), "shard")
        .sortWithinPartitions(*_SORT_COLUMNS)
        .mapInArrow(
            partial(_write_shard, folder_uri=to_absolute_uri(folder)),
            "number int, file string, n_documents long, n_tokens long",
        )
    )
    shards = [row.asDict() for row in sorted(shard_stats_df.collect())]
    folder.write_document(
        MANIFEST, {"shards": shards, "id_of_rank": id_of_rank.tolist()}
    )


def read_tokens(folder: Folder) -> DataFrame:
    """Read (doc_id, start, n_tokens, ids) per document, where `start` is its global token offset.

    A corrupt or truncated shard raises an error.
    """
    manifest = folder.read_document(MANIFEST)
    uri = to_absolute_uri(folder)
    paths = [f"{uri}/{shard['file']}" for shard in manifest["shards"]]
    offsets = sizes_to_offsets(
        [shard["n_tokens"] for shard in manifest["shards"]]
    ).tolist()
    shards_df = local_table(
        folder.spark,
        zip(paths, offsets, offsets[1:]),
        "path string, start long, end long",
    )
    return shards_df.repartition(max(1, len(paths))).mapInArrow(
        partial(_read_shards, id_of_rank=np.array(manifest["id_of_rank"], "<u4")),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def count_token_ids(tokens: DataFrame) -> DataFrame:
    """Return (id, count) across all documents, with at most one row per vocabulary entry."""
    partial_counts_df = tokens.select("ids").mapInArrow(
        _count_ids, "id long, count long"
    )
    return partial_counts_df.groupBy("id").agg(F.sum("count").alias("count"))


def read_blocks(
    shard: BinaryIO, id_of_rank: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the `DOCUMENT` entries and concatenated token ids for each block of an open shard."""
    while header := shard.read(struct.calcsize(BLOCK_HEADER)):
        magic, *sizes, checksum = struct.unpack(BLOCK_HEADER, header)
        if magic != MAGIC or zlib.crc32(body := shard.read(sum(sizes))) != checksum:
            raise ValueError("A block of the token shard is damaged")
        entries, control, data = np.split(
            np.frombuffer(body, np.uint8), np.cumsum(sizes[:2])
        )
        documents = entries.view(DOCUMENT)
        ranks = varbyte.decode(control, data)[_non_padding_mask(documents["n_tokens"])]
        yield documents, id_of_rank.take(ranks)


def _non_padding_mask(n_tokens: np.ndarray) -> np.ndarray:
    """Return a mask of token positions after padding each document to whole control bytes."""
    n_tokens = n_tokens.astype(np.int64)
    run_lengths = np.column_stack([n_tokens, -n_tokens % varbyte.GROUP]).ravel()
    return np.repeat(np.tile([True, False], len(n_tokens)), run_lengths)


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(0, np.int64)
    for batch in batches:
        counts = np.bincount(
            flatten_bytes(batch["ids"])[0].view("<u4"), minlength=len(totals)
        )
        counts[: len(totals)] += totals
        totals = counts
    seen_ids = np.flatnonzero(totals)
    yield pa.record_batch({"id": seen_ids, "count": totals[seen_ids]})


def _find_shard_boundaries(staged_df: DataFrame, shard_tokens: int) -> np.ndarray:
    """Return the sort key of each shard's first document, without scanning the `ids` column."""
    totals_df = running_totals(
        staged_df.drop("ids"), [], _SORT_COLUMNS, {"end": "n_tokens"}
    )
    shard_groups = totals_df.groupBy(F.expr(f"(end - n_tokens) div {shard_tokens}"))
    boundaries_df = shard_groups.agg(
        F.min(F.struct(*_SORT_COLUMNS)).alias("first")
    ).select("first.*")
    return np.sort(_sort_keys(boundaries_df.toArrow()))


def _sort_keys(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.rec.fromarrays(
        [np.asarray(rows[name], np.int64) for name in _SORT_COLUMNS]
    )


def _encode(
    batches: Iterator[pa.RecordBatch], id_of_rank: np.ndarray, firsts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    rank_of_id = np.zeros(id_of_rank.max(initial=0) + 1, "<u4")
    rank_of_id[id_of_rank] = np.arange(len(id_of_rank))
    for batch in batches:
        n_tokens = batch["n_tokens"].to_numpy()
        shard_ids = pa.array(
            firsts.searchsorted(_sort_keys(batch), "right") - 1, pa.int32()
        )
        for chunk in slice_by_size(n_tokens, BLOCK_TOKENS):
            is_token = _non_padding_mask(n_tokens[chunk])
            ranks = np.zeros(len(is_token), "<u4")
            ranks[is_token] = rank_of_id.take(
                flatten_bytes(batch["ids"][chunk])[0].view("<u4")
            )
            control, data = varbyte.encode(ranks)
            control_sizes = -(-n_tokens[chunk] // varbyte.GROUP)
            data_sizes = np.diff(
                sizes_to_offsets(varbyte.DATA_BYTES.take(control))[
                    sizes_to_offsets(control_sizes)
                ]
            )
            yield (
                batch[chunk]
                .drop_columns("ids")
                .append_column("shard", shard_ids[chunk])
                .append_column("control", to_binary_array(control, control_sizes))
                .append_column("data", to_binary_array(data, data_sizes))
            )


def _encode_block(batch: pa.RecordBatch) -> bytes:
    documents = np.rec.fromarrays([batch[name] for name in DOCUMENT.names], DOCUMENT)
    sections = [
        documents.tobytes(),
        flatten_bytes(batch["control"])[0],
        flatten_bytes(batch["data"])[0],
    ]
    body = b"".join(sections)
    return (
        struct.pack(BLOCK_HEADER, MAGIC, *map(len, sections), zlib.crc32(body)) + body
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    shard_id = first_batch["shard"][:1]
    n_documents = 0
    n_tokens = 0
    filename = f"shard-{shard_id[0].as_py():06d}.bin"
    fs, folder = locate(folder_uri)
    fs.create_dir(folder)
    temp_path = f"{folder}/.{filename}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as shard:
        for batch in chain([first_batch], batches):
            sizes = batch["n_tokens"].to_numpy()
            n_documents, n_tokens = n_documents + len(sizes), n_tokens + int(
                sizes.sum()
            )
            for chunk in slice_by_size(sizes, BLOCK_TOKENS):
                shard.write(_encode_block(batch[chunk]))
    fs.move(temp_path, f"{folder}/{filename}")
    yield pa.record_batch(
        {
            "number": shard_id,
            "file": [filename],
            "n_documents": [n_documents],
            "n_tokens": [n_tokens],
        }
    )


def _read_shards(
    batches: Iterator[pa.RecordBatch], id_of_rank: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for shard_info in chain.from_iterable(batch.to_pylist() for batch in batches):
        (fs, path), start = locate(shard_info["path"]), shard_info["start"]
        with fs.open_input_stream(path, compression=None) as shard:
            for documents, ids in read_blocks(shard, id_of_rank):
                n_tokens = documents["n_tokens"].astype(np.int64)
                columns = {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=~documents["has_id"]
                    ),
                    "start": start + sizes_to_offsets(n_tokens)[:-1],
                    "n_tokens": n_tokens,
                    "ids": to_binary_array(ids, n_tokens),
                }
                yield pa.record_batch(columns)
                start += len(ids)
        if start != shard_info["end"]:
            raise ValueError(f"{path} does not hold the tokens that the manifest lists")
