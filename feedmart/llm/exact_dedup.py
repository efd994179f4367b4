"""Exact deduplication using polynomial fingerprints combined from per-chunk hashes.

The fingerprint of bytes ``b`` is the sum of ``b[i] * base**i`` modulo a prime. A chunk that starts at
byte ``n`` contributes its own hash times ``base**n``, so the chunks of a large text can be hashed in
parallel. Rows with equal fingerprints are only candidate duplicates and are verified by comparing chunks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.llm.batches import (
    from_bytes,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    to_bytes,
)
from feedmart.llm.frames import (
    join_on_row_key,
    apply_dedup_decisions,
    row_key,
    salted_join,
    small_batches,
    sanitize_text,
)
from feedmart.operators.copies import spread
from feedmart.operators.joins import broadcast_if_small
from feedmart.operators.per_key import count_by_key
from feedmart.scratch import materialize


@dataclass(frozen=True)
class PolynomialHash:
    """Fingerprinting parameters. They affect performance but never the deduplication result."""

    chunk_bytes: int = 1 << 16
    base: int = 1_000_003
    primes: tuple[int, ...] = (2_147_483_647, 2_147_483_629)

    def __post_init__(self) -> None:
        if (
            not 0 < self.chunk_bytes * 256 * max(self.primes) < 2**63
            or max(self.primes) >= 2**31
        ):
            raise ValueError("the hash of a chunk must fit in 63 bits")

    def powers(self) -> np.ndarray:
        """Return ``base**i`` modulo each prime for every byte position ``i`` in a chunk."""
        primes = np.array(self.primes)[:, None]
        powers = np.ones_like(primes)
        while (num_powers := powers.shape[1]) < self.chunk_bytes:
            powers = np.hstack(
                [powers, powers * self.shift(num_powers)[:, None] % primes]
            )
        return powers

    def shift(self, length: int) -> np.ndarray:
        """Return the multiplier that shifts a hash by ``length`` bytes, for each prime."""
        return np.array([pow(self.base, length, prime) for prime in self.primes])


def mark_exact_duplicates(
    docs: DataFrame,
    polynomial: PolynomialHash = PolynomialHash(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group identical texts, ignoring ASCII case, and add ``keep_id``, ``group_size`` and ``kept``.

    ``keep_id`` is the largest id in the group, with null ids sorting lowest. Null and empty texts form one group.
    Repeated rows all count toward ``group_size``, and ``kept`` is true for every row whose id equals its ``keep_id``.
    Long texts are compared in full. Existing columns with these names are replaced; empty input gives empty output.
    """
    decisions = _resolve_duplicates(docs, polynomial, key, text)
    is_kept = F.col("row.id").eqNullSafe(F.col("keep_id")).alias("kept")
    return join_on_row_key(
        docs,
        row_key(key, text),
        decisions.select("row", "keep_id", "group_size", is_kept),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    polynomial: PolynomialHash = PolynomialHash(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return exactly one unmodified row per ``mark_exact_duplicates`` group, breaking id ties by row content."""
    return apply_dedup_decisions(
        docs, row_key(key, text), _resolve_duplicates(docs, polynomial, key, text)
    )


def compute_fingerprints(texts: DataFrame, polynomial: PolynomialHash) -> DataFrame:
    """Given ``(row, text)``, return each distinct ``row`` with its number of ``copies`` and its ``fingerprint``.

    Single-chunk texts are hashed in their input partition. Longer texts are chunked and repartitioned first.
    """
    is_multi_chunk = F.octet_length("text") > polynomial.chunk_bytes
    schema = f"{texts.select('row').schema.toDDL()}, start long, length long, hashes array<long>"
    single_chunk_hashes = texts.filter(~is_multi_chunk).mapInArrow(
        lambda batches: _hash_chunks(_chunk_batches(batches, polynomial), polynomial),
        schema,
    )
    repartitioned_chunks = spread(
        _chunk_texts(texts.filter(is_multi_chunk), polynomial), ["row", "start"]
    )
    chunk_hashes = single_chunk_hashes.union(
        repartitioned_chunks.mapInArrow(
            lambda batches: _hash_chunks(batches, polynomial), schema
        )
    )
    hash_sums = [
        (F.sum(F.col("hashes")[n]) % prime).alias(f"hash_{n}")
        for n, prime in enumerate(polynomial.primes)
    ]
    fingerprint = F.struct(F.sum("length").alias("length"), *hash_sums).alias(
        "fingerprint"
    )
    return (
        count_by_key(chunk_hashes, chunk_hashes.columns, "copies")
        .groupBy("row")
        .agg(F.max("copies").alias("copies"), fingerprint)
    )


def _resolve_duplicates(
    docs: DataFrame, polynomial: PolynomialHash, key: str, text: str
) -> DataFrame:
    texts = docs.select(
        row_key(key, text).alias("row"), sanitize_text(text).alias("text")
    )
    with small_batches(docs.sparkSession):
        fingerprints = materialize(compute_fingerprints(texts, polynomial))
        decisions = _select_survivors(fingerprints)
        candidates = decisions.filter(F.col("group_size") > F.col("copies")).select(
            "row", "fingerprint"
        )
        variants = _resolve_hash_collisions(
            _chunk_texts(texts.join(broadcast_if_small(candidates), "row"), polynomial)
        )
    if variants is None:
        return decisions
    return _select_survivors(
        fingerprints.join(variants, "row", "left").withColumn(
            "fingerprint", F.struct("fingerprint", "variants")
        )
    )


def _select_survivors(fingerprints: DataFrame) -> DataFrame:
    """Select the row to keep for each fingerprint."""
    groups = fingerprints.groupBy("fingerprint").agg(
        F.max("row").alias("winner"), F.sum("copies").alias("group_size")
    )
    joined = salted_join(
        fingerprints, materialize(groups), "fingerprint", "group_size", "row"
    )
    decision_cols = {
        "keep_id": F.col("winner.id"),
        "wins": F.col("row") == F.col("winner"),
    }
    return materialize(joined.withColumns(decision_cols).drop("winner"))


def _resolve_hash_collisions(chunks: DataFrame) -> DataFrame | None:
    """Compare chunks with the same fingerprint and offset, returning None if there are no collisions.

    Chunks are deduplicated by content with map-side aggregation, so each task shuffles only one copy
    of each. Where chunks differ, each affected row is returned with the list of its chunk ``variants``.
    """
    position_cols = ["fingerprint", "start"]
    distinct_chunks = chunks.select(*position_cols, "chunk").distinct()
    collisions = materialize(
        count_by_key(distinct_chunks, position_cols)
        .filter(F.col("cnt") > 1)
        .select(*position_cols)
    )
    if collisions.isEmpty():
        return None
    variant_id = F.row_number().over(
        Window.partitionBy(*position_cols).orderBy("chunk")
    )
    colliding_chunks = chunks.join(
        broadcast_if_small(collisions), position_cols, "left_semi"
    )
    chunk_variants = (
        colliding_chunks.select(*position_cols, "chunk")
        .distinct()
        .withColumn("variant", variant_id)
    )
    row_variants = colliding_chunks.join(chunk_variants, [*position_cols, "chunk"])
    return row_variants.groupBy("row").agg(
        F.sort_array(F.collect_set(F.struct("start", "variant"))).alias("variants")
    )


def _chunk_texts(texts: DataFrame, polynomial: PolynomialHash) -> DataFrame:
    schema = f"{texts.drop('text').schema.toDDL()}, start long, chunk binary"
    return texts.mapInArrow(lambda batches: _chunk_batches(batches, polynomial), schema)


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], polynomial: PolynomialHash
) -> Iterator[pa.RecordBatch]:
    """Split each ASCII-lowercased text into byte chunks, one per row. An empty text yields one empty chunk."""
    chunk_size = polynomial.chunk_bytes
    for batch in batches:
        data, lengths = to_bytes(pc.ascii_lower(batch["text"]))
        chunk_counts = np.maximum(1, -(-lengths // chunk_size))
        row_indices = list_parent_indices(chunk_counts)
        starts = concat_ranges(0, chunk_counts) * chunk_size
        chunks = from_bytes(data, np.minimum(chunk_size, lengths[row_indices] - starts))
        passthrough = batch.drop_columns("text").take(row_indices)
        yield passthrough.append_column("start", pa.array(starts)).append_column(
            "chunk", chunks
        )


def _hash_chunks(
    batches: Iterator[pa.RecordBatch], polynomial: PolynomialHash
) -> Iterator[pa.RecordBatch]:
    """Replace each chunk with its length and its hashes, shifted by the chunk's byte offset in the text."""
    powers = polynomial.powers()
    primes = np.array(polynomial.primes)
    for batch in batches:
        data, lengths = to_bytes(batch["chunk"])
        hashes = [
            (powers[:, :length] @ data[offset : offset + length])
            % primes
            * polynomial.shift(start)
            % primes
            for offset, length, start in zip(
                lengths_to_offsets(lengths)[:-1],
                lengths,
                batch["start"].to_pylist(),
                strict=True,
            )
        ]
        output_batch = batch.drop_columns("chunk").append_column(
            "length", pa.array(lengths)
        )
        yield output_batch.append_column(
            "hashes", pa.array(hashes, pa.list_(pa.int64()))
        )
