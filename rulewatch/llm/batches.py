"""Shared Arrow utilities for Python tasks: size-bounded text batches and flat word arrays."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Approximate bytes of text a task processes at a time. A longer document is processed whole.
SLICE_BYTES = 2 << 20
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# Token ids are serialized as little-endian unsigned 32-bit integers, in one binary value per text.
ID_TYPE = np.dtype("<u4")


def sanitize_text(column: str = "text") -> Column:
    """Sanitize operator input text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``SLICE_BYTES`` unless the session already sets a byte limit."""
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, SLICE_BYTES)


class _DeferredCall:
    """A wrapper that unpickles to the result of ``function(*args)``."""

    def __init__(self, function: Callable, *args: object) -> None:
        self._call = function, args

    def __reduce__(self) -> tuple:
        return self._call


def broadcast_per_worker(
    spark: SparkSession, factory: Callable, *args: object
) -> Broadcast:
    """Create a broadcast that each Python worker initializes once with ``factory(*args)`` and reuses across tasks."""
    return spark.sparkContext.broadcast(
        _DeferredCall(pickle.loads, cloudpickle.dumps(_DeferredCall(factory, *args)))
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices containing about ``target_bytes`` of ``text`` each."""
    for batch in filter(len, batches):
        _, offsets = flatten_bytes(batch["text"])
        split_points = np.flatnonzero(np.diff(offsets[:-1] // target_bytes)) + 1
        for start, end in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, end - start)
            # Arrow would otherwise retain each slice's working memory, even while the worker is idle.
            pa.default_memory_pool().release_unused()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array with no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the segments of ``values`` delimited by ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    return np.bincount(offsets_to_segment_ids(offsets), values, len(offsets) - 1)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), offsets
        )

    @classmethod
    def cut(
        cls, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> "Words":
        """Split the output of ``flatten_bytes`` at text boundaries and before each byte flagged as a word start."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return cls.of(
            to_binary_array(data, word_offsets), np.searchsorted(word_offsets, offsets)
        )
