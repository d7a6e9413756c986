"""Helpers for processing Arrow batches of text with NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from orderloom.llm.documents import WHITE_SPACE

Batches = Iterator[pa.RecordBatch]
Value = TypeVar("Value")

BATCH_BYTES = 2**22
SLICE_BYTES = 2**19

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


class WorkerCachedValue(Generic[Value]):
    """A bounded-size broadcast value, deserialized once per Python worker and cached across tasks."""

    def __init__(self, spark: SparkSession, value: Value):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Value:
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache["packed"])
        return cache["value"]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Call `mapInArrow`, limiting batches to `BATCH_BYTES` unless the session already sets a limit.

    A task holds several off-heap copies of a batch, which uses too much memory at the default size.
    """
    conf = df.sparkSession.conf
    conf.set(_BATCH_SETTING, conf.get(_BATCH_SETTING, str(BATCH_BYTES)))
    return df.mapInArrow(func, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict[str, pa.Array | np.ndarray]],
    schema: str,
    column: str = "text",
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each slice from `slice_batches` to produce the columns of `schema`."""

    def process_partition(batches: Batches) -> Batches:
        return (
            pa.record_batch(func(batch))
            for batch in slice_batches(batches, column, size)
        )

    return map_batches(df, process_partition, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of at most `size` bytes of `column` plus one row.

    This bounds a task's intermediate arrays, which are many times larger than the input text.
    """
    # Once glibc has freed one large block, it reuses memory instead of calling mmap each time.
    np.empty(4 * BATCH_BYTES, np.uint8)
    for batch in filter(len, batches):
        lengths = pc.binary_length(batch[column]).to_numpy()
        starts = np.flatnonzero(
            np.diff(lengths_to_offsets(lengths)[:-1] // size, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges_to_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the given ranges into one concatenated array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def unpack_binary(
    values: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary column as a flat data array and its row offsets."""
    binary = values.cast(pa.large_binary())
    _, offset_buf, data_buf = binary.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    data = np.frombuffer(data_buf or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return data, (offsets - offsets[0]) // data.itemsize


def pack_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from flat `data` and row `offsets`. Inverse of `unpack_binary`."""
    byte_offsets = (offsets * data.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def bytes_isin(data: np.ndarray, values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that appear in `values`."""
    return np.frombuffer(
        data.tobytes().translate(bytes(n in values for n in range(256))), bool
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class WordSpans:
    """Word spans in a batch of texts, as `starts` and `ends` offsets into their UTF-8 `data`.

    The words of text i have indices from `bounds[i]` to `bounds[i + 1]` (exclusive).
    """

    def __init__(self, texts: pa.Array):
        self.data, text_offsets = unpack_binary(texts)
        in_word = ~bytes_isin(self.data, WHITE_SPACE.encode())
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, text_offsets)

    def hashes(self) -> np.ndarray:
        """Hash each word to 64 bits by summing position-dependent hashes of its 8-byte blocks."""
        n_blocks = (self.ends - self.starts + 7) >> 3
        offsets = lengths_to_offsets(n_blocks)
        positions = np.repeat(self.starts - 8 * offsets[:-1], n_blocks) + np.arange(
            0, 8 * offsets[-1], 8
        )
        remaining_bytes = (np.repeat(self.ends, n_blocks) - positions).view(np.uint64)
        u64_view = np.ndarray(
            len(self.data), "<u8", self.data.tobytes() + bytes(8), strides=(1,)
        )
        blocks = u64_view[positions] << (8 * (8 - np.minimum(remaining_bytes, 8)))
        prefix_sums = np.zeros(len(positions) + 1, np.uint64)
        np.cumsum(
            mix64(mix64(blocks) + remaining_bytes * _GOLDEN_RATIO), out=prefix_sums[1:]
        )
        return np.diff(prefix_sums[offsets])
