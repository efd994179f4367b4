"""Aggregation of corpus-wide counts into a fixed-size array."""

from collections.abc import Callable, Iterable, Iterator
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedmart.llm.batches import from_bytes, to_bytes

_PART_CELLS = 1 << 10
_PARTS_SCHEMA = "part long, cells binary"


def aggregate_count_array(
    df: DataFrame,
    shape: tuple[int, ...],
    update_counts: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Build an integer array of the given shape by calling ``update_counts(counts, batch)`` on every batch.

    Each task computes partial counts. These are split into chunks and summed per chunk in a shuffle, so
    the driver collects only one array. Integer sums are independent of row order and partitioning.
    """
    num_cells = prod(shape)

    def allocate_counts() -> tuple[np.ndarray, np.ndarray]:
        chunks = np.zeros((-(-num_cells // _PART_CELLS), _PART_CELLS), np.int64)
        return chunks, chunks.ravel()[:num_cells].reshape(shape)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, counts = allocate_counts()
        for batch in batches:
            update_counts(counts, batch)
        yield _serialize_nonzero_chunks(chunks)

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _serialize_nonzero_chunks(
            _accumulate_chunks(allocate_counts()[0], batches)
        )

    chunks, counts = allocate_counts()
    _accumulate_chunks(
        chunks,
        df.mapInArrow(count_partition, _PARTS_SCHEMA)
        .repartition("part")
        .mapInArrow(merge_chunks, _PARTS_SCHEMA)
        .toArrow()
        .to_batches(),
    )
    return counts


def _serialize_nonzero_chunks(chunks: np.ndarray) -> pa.RecordBatch:
    chunk_ids = np.flatnonzero(chunks.any(axis=1))
    return pa.record_batch(
        [
            chunk_ids,
            from_bytes(chunks[chunk_ids].ravel(), np.full(len(chunk_ids), _PART_CELLS)),
        ],
        ["part", "cells"],
    )


def _accumulate_chunks(
    chunks: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> np.ndarray:
    for batch in batches:
        batch_chunks = (
            to_bytes(batch["cells"])[0].view(np.int64).reshape(-1, _PART_CELLS)
        )
        for chunk_id, counts in zip(
            batch["part"].to_pylist(), batch_chunks, strict=True
        ):
            chunks[chunk_id] += counts
    return chunks
