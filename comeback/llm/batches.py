"""Helpers for processing Arrow batches inside Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

MAX_BATCH_BYTES = 4 << 20
MAX_CACHE_BYTES = 32 << 20
# With full documents, the default 10,000-row batch uses a lot of memory in both the JVM and the Python worker.
ARROW_BATCH_CONFIG = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(MAX_BATCH_BYTES)
}


def iter_text_slices(
    texts: pa.Array, max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices of ``texts``, each under ``max_bytes`` excluding its last row."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``text``, since tokenizing it takes several times that much memory."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in iter_text_slices(batch["text"]))


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables, each under ``max_bytes`` excluding its last batch."""
    buffer, buffer_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffer_bytes += batch.nbytes
        if buffer_bytes >= max_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def make_arrow_mapper(
    generate_rows: Callable[[Iterator], Iterator[tuple]], ddl: str
) -> tuple[Callable, StructType]:
    """Wrap a row generator as a ``mapInArrow`` function and schema. Rows are emitted in batches of a few megabytes."""
    schema = StructType.fromDDL(ddl)
    row_type = to_arrow_type(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in generate_rows(batches):
            buffer.append(row)
            buffer_bytes += sum(map(sys.getsizeof, row))
            if buffer_bytes >= MAX_BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return map_batches, schema


def lengths_to_offsets(lengths: np.ndarray | pa.Array) -> np.ndarray:
    """Convert list lengths to offsets: the start of each list, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(np.asarray(lengths), dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sum_by_list(values: np.ndarray | pa.Array, lists: pa.ListArray) -> np.ndarray:
    """Sum ``values`` per list, given one value for each flattened element of ``lists``."""
    return np.diff(
        lengths_to_offsets(values)[lengths_to_offsets(lists.value_lengths())]
    )


class WordCache:
    """Memoizes an expensive per-word function over arrays of words, computing each distinct word only once.

    Above ``max_bytes``, the most recently added half is evicted, as it holds the rarer words. Results are unaffected.
    """

    def __init__(
        self, result_type: pa.DataType, max_bytes: int = MAX_CACHE_BYTES
    ) -> None:
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._results = pa.array([], result_type)

    def apply(self, func: Callable[[str], Any], words: pa.Array) -> pa.Array:
        """Apply ``func`` to each word, reusing cached results.

        Every call must pass the same function. It is not stored, since a bound method would create a reference cycle.
        """
        encoded = words.cast(pa.string()).dictionary_encode()
        # Look up the cached words in the batch dictionary, not the reverse, so that the smaller set is hashed.
        batch_indices = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = encoded.dictionary.take(misses)
        self._words = pa.concat_arrays([self._words, new_words])
        new_results = pa.array(
            map(func, new_words.to_numpy(zero_copy_only=False)), self._results.type
        )
        self._results = pa.concat_arrays([self._results, new_results])
        results = self._results.take(cache_indices).take(encoded.indices)
        while (
            len(self._words)
            and self._words.nbytes + self._results.nbytes > self._max_bytes
        ):
            half = len(self._words) // 2
            self._words, self._results = self._words[:half], self._results[:half]
        # Arrow's memory pool would otherwise retain the memory of every previous copy of the cache.
        pa.default_memory_pool().release_unused()
        return results


class WorkerSingleton:
    """An object built lazily from a broadcast ``source``, once per Python worker, and reused across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[[Any], Any], source: Any
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"source": source})

    def get(self) -> Any:
        # Each worker caches its own copy of a broadcast value for as long as its tasks use it.
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["source"])
        return cache["built"]
