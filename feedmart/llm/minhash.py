"""Shingling, MinHash signatures, and pairwise document comparison within a tile."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedmart.llm.batches import (
    to_list_array,
    slice_by_weight,
    hash_lists,
    list_sums,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    find_run_starts,
    splitmix64,
    split_words,
    iter_text_blocks,
    to_bytes,
    rebatch_by_key,
)

VALUE_BITS = 32

# Blocks are sized so that their working arrays fit in the CPU cache.
_BLOCK_BYTES = 1 << 19
_BLOCK_PAIRS = 1 << 13


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    ``coordinates`` is the signature length. ``miss_rate`` bounds the false negative probability for a pair
    exactly at the threshold; the probability drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 128
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.min_matches < 1
        ):
            raise ValueError(
                "the threshold must be a percentage that this many coordinates can detect"
            )

    @property
    def min_matches(self) -> int:
        """Minimum number of matching signature coordinates for two texts to be a candidate pair."""
        p, n = self.percent / 100, self.coordinates
        cdf = accumulate(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= self.miss_rate for probability in cdf)


class Shingles:
    """Lowercased word n-grams for a block of texts. A text with fewer than ``width`` words is one short shingle."""

    def __init__(self, texts: pa.Array, width: int) -> None:
        words, word_counts = split_words(pc.ascii_lower(texts))
        encoded = words.dictionary_encode()
        offsets = lengths_to_offsets(word_counts + width - 1)
        padded = np.zeros(offsets[-1], np.int32)
        padded[concat_ranges(offsets[:-1], word_counts)] = (
            encoded.indices.to_numpy() + 1
        )
        self.counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
        shingle_starts = concat_ranges(offsets[:-1], self.counts)
        self._vocabulary = encoded.dictionary
        self._columns = [padded[shingle_starts + i] for i in range(width)]

    def sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle ids and their count. Ids are collision-free within the block."""
        shingle_ids = np.zeros(self.counts.sum(), np.int64)
        vocab_size = len(self._vocabulary) + 1
        for word_ids in self._columns:
            if int(shingle_ids.max(initial=0)) * vocab_size >= 2**62:
                shingle_ids = _to_dense_ids(shingle_ids)
            shingle_ids = shingle_ids * vocab_size + word_ids
        packed_keys = np.sort(
            list_parent_indices(self.counts) << 32 | _to_dense_ids(shingle_ids)
        )
        distinct = packed_keys[find_run_starts(packed_keys)]
        return distinct & 0xFFFFFFFF, np.bincount(
            distinct >> 32, minlength=len(self.counts)
        )

    def signatures(self, num_hashes: int) -> np.ndarray:
        """Return one signature per text. Minima have zero high bits, so are rehashed before truncation to 32 bits."""
        word_hashes = np.append(np.uint64(0), hash_lists(*to_bytes(self._vocabulary)))
        hashes = np.zeros(self.counts.sum(), np.uint64)
        for word_ids in self._columns:
            hashes = splitmix64(hashes ^ word_hashes[word_ids])
        non_empty = np.flatnonzero(self.counts)
        starts = lengths_to_offsets(self.counts)[non_empty]
        minima = np.zeros((len(self.counts), num_hashes), np.uint64)
        permuted = np.empty_like(hashes)
        for coordinate, factor in enumerate(splitmix64(np.arange(num_hashes)) | 1):
            minima[non_empty, coordinate] = np.minimum.reduceat(
                np.multiply(hashes, factor, out=permuted), starts
            )
        return splitmix64(minima).astype(np.int32)


def sketch_texts(
    batches: Iterator[pa.Array], similarity: SimilarityConfig
) -> Iterator[pa.Array]:
    """Compute the shingle set ``size`` and MinHash ``signature`` of each text."""
    for texts in iter_text_blocks(batches, _BLOCK_BYTES):
        shingles = Shingles(texts, similarity.shingle_words)
        values = shingles.signatures(similarity.coordinates).ravel()
        signatures = to_list_array(values, np.full(len(texts), similarity.coordinates))
        yield pa.StructArray.from_arrays(
            [pa.array(shingles.sets()[1]), signatures], ["size", "signature"]
        )


def count_collisions(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Find candidate pairs by comparing each probe with its tile's members, which must be sorted before it.

    Yields the documents in pairs with enough signature collisions, listing each probe's matches in ``partners``.
    A pair is skipped if it is already connected, fails the size filter, shares none of the tile's posting lists
    (identified by ``coordinates``), or also shares an ``earlier`` list, which emits it instead. If both documents
    are probes, the smaller node id emits the pair. Only the low byte of each signature value is compared, which
    can overcount collisions but never undercount them.
    """
    min_matches = similarity.min_matches
    for batch in rebatch_by_key(batches, "tile"):
        tile, node, label, size = (
            batch[name].to_numpy() for name in ("tile", "node", "label", "size")
        )
        as_probe, probing = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("as_probe", "probing")
        )
        signatures = to_bytes(batch["low_bytes"])[0].reshape(len(batch), -1)
        # Index earlier lists by coordinate. Probes and members use different sentinels so empty slots never match.
        earlier = np.full(signatures.shape, -1) - as_probe[:, None]
        list_ids = batch["earlier"].flatten().to_numpy()
        earlier[
            list_parent_indices(batch["earlier"].value_lengths().to_numpy()),
            list_ids >> VALUE_BITS,
        ] = list_ids
        in_list = np.zeros(signatures.shape, bool)
        coordinates = batch["coordinates"]
        in_list[
            list_parent_indices(coordinates.value_lengths().to_numpy()),
            coordinates.flatten().to_numpy(),
        ] = True

        probes = np.flatnonzero(as_probe)
        members = np.flatnonzero(~as_probe)
        starts = np.searchsorted(tile[members], tile[probes])
        counts = np.searchsorted(tile[members], tile[probes], "right") - starts
        n_partners = np.zeros(len(batch), np.int64)
        is_partner = np.zeros(len(batch), bool)
        partners = [node[:0]]
        for block in slice_by_weight(counts, _BLOCK_PAIRS):
            left = np.repeat(probes[block], counts[block])
            right = members[concat_ranges(starts[block], counts[block])]
            min_size = np.minimum(size[left], size[right])
            max_size = np.maximum(size[left], size[right])
            is_eligible = (label[left] != label[right]) & (
                100 * min_size >= similarity.percent * max_size
            )
            is_eligible &= ~probing[right] | (node[left] < node[right])
            left = left[is_eligible]
            right = right[is_eligible]
            is_candidate = (
                np.count_nonzero(signatures[left] == signatures[right], axis=1)
                >= min_matches
            )
            is_candidate[is_candidate] = (
                in_list[left[is_candidate]] & in_list[right[is_candidate]]
            ).any(axis=1)
            is_candidate[is_candidate] = ~(
                earlier[left[is_candidate]] == earlier[right[is_candidate]]
            ).any(axis=1)
            np.add.at(n_partners, left[is_candidate], 1)
            is_partner[right[is_candidate]] = True
            partners.append(node[right[is_candidate]])
        result = batch.select(["tile", "node", "label", "row"])
        yield result.append_column(
            "partners", to_list_array(np.concatenate(partners), n_partners)
        ).filter(is_partner | (n_partners > 0))


def verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Check the exact Jaccard similarity between each text and its ``partners``, which are in the same tile."""
    for batch in rebatch_by_key(batches, "tile"):
        offsets = np.append(find_run_starts(batch["tile"].to_numpy()), len(batch))
        tile_bytes = list_sums(
            pc.binary_length(batch["text"]).to_numpy(), np.diff(offsets)
        )
        for block in slice_by_weight(tile_bytes, _BLOCK_BYTES):
            edges = np.array(
                list(
                    _find_spanning_edges(
                        batch[offsets[block.start] : offsets[block.stop]], similarity
                    )
                ),
                np.int64,
            )
            yield pa.record_batch(list(edges.reshape(-1, 2).T), ["node", "other"])


def _find_spanning_edges(
    tiles: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield only the (partner label, probe label) edges needed to connect similar texts, not one per pair."""
    shingles, sizes = Shingles(tiles["text"], similarity.shingle_words).sets()
    starts = lengths_to_offsets(sizes)
    node = tiles["node"].to_numpy()
    label = tiles["label"].to_numpy()
    order = np.argsort(node)
    partner_rows = order[
        np.searchsorted(node[order], tiles["partners"].flatten().to_numpy())
    ]
    partner_offsets = lengths_to_offsets(tiles["partners"].value_lengths().to_numpy())
    component = label.copy()
    in_probe = np.zeros(len(shingles), bool)
    for probe in np.flatnonzero(np.diff(partner_offsets)):
        candidates = partner_rows[partner_offsets[probe] : partner_offsets[probe + 1]]
        candidates = candidates[component[candidates] != component[probe]]
        probe_shingles = shingles[starts[probe] : starts[probe + 1]]
        in_probe[probe_shingles] = True
        overlap = list_sums(
            in_probe[shingles[concat_ranges(starts[candidates], sizes[candidates])]],
            sizes[candidates],
        )
        in_probe[probe_shingles] = False
        matches = candidates[
            100 * overlap
            >= similarity.percent * (sizes[probe] + sizes[candidates] - overlap)
        ]
        matched_components, first_indices = np.unique(
            component[matches], return_index=True
        )
        component[np.isin(component, matched_components)] = component[probe]
        yield from (
            (partner, label[probe]) for partner in label[matches[first_indices]]
        )


def _to_dense_ids(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
