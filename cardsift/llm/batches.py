"""Utilities for running NumPy code on Arrow batches, sliced to limit worker memory usage."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2**19


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices with a total size of at most `limit` plus one item."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concatenate_parts(parts: Iterable[Sequence[np.ndarray]]) -> Iterator[np.ndarray]:
    """Concatenate corresponding arrays across all parts."""
    return map(np.concatenate, zip(*parts))


def to_list_array(
    values: pa.Array | np.ndarray, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group `values` into lists by `parent_indices`, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_lists + 1)), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def flatten_bytes(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes and the size of each value."""
    _, offset_buffer, data_buffer = values.buffers()
    offset_dtype = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    offsets = np.frombuffer(
        offset_buffer, offset_dtype, values.offset + len(values) + 1
    )[values.offset :]
    return np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ], np.diff(offsets)


def to_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Split the buffer of `data` into binary values, with `sizes` given in elements."""
    offsets = (sizes_to_offsets(sizes) * data.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def map_texts(
    kernel: Callable[[list[bytes]], pa.Array],
    result_type: str,
    text: Column | str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `kernel` to a text column as an Arrow UDF.

    The kernel receives UTF-8 bytes, with nulls passed as empty, and returns one value per text.
    Texts are never split, so memory usage scales with `slice_bytes` or the longest text.
    """

    @F.arrow_udf(result_type)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        slices = slice_by_size(pc.binary_length(texts).to_numpy(), slice_bytes)
        return pa.concat_arrays(
            [kernel(texts[batch_slice].to_pylist()) for batch_slice in slices]
        )

    return apply_kernel(F.coalesce(text, F.lit("")).cast("binary"))
