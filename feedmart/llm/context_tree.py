"""A byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

A byte is predicted as eight binary decisions. Each decision, identified by the preceding bits, has a tree
whose nodes are the byte contexts of every depth. A node's weighted probability is the average of its
Krichevsky-Trofimov (KT) estimate and the product of its children's, which mixes all prunings of the tree.

These probabilities depend only on counts, so training reduces to counting n-grams: a byte and its context,
packed into an integer with the predicted byte highest and the oldest byte lowest. Subtrees rooted at two-byte
contexts are weighted independently on the executors. Only the fixed-size upper tree is collected to the driver.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from feedmart.llm.batches import (
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    find_run_starts,
    to_bytes,
)
from feedmart.llm.language_model import BLOCK_BYTES, CountModel
from feedmart.operators.copies import get_shuffle_partitions, spread

DEPTH = 4

# This byte never occurs in valid UTF-8. It pads the initial context and marks the end of a text.
BOUNDARY = b"\xff"

_SUBTREE_DEPTH = 2
_UPPER_TREE_NODES = 256 * 256


class ContextTreeModel(CountModel):
    """A model over contexts of up to ``depth`` bytes. Items are ASCII-lowercased bytes plus an end-of-text marker.

    Scoring does not update the counts, so texts are scored independently. At the default depth a subtree has
    at most 256**3 n-grams regardless of corpus size; each extra context byte multiplies that bound by 256.
    """

    def __init__(
        self, training_df: DataFrame, depth: int = DEPTH, text: str = "text"
    ) -> None:
        if not _SUBTREE_DEPTH <= depth <= 6:
            raise ValueError(f"the depth must lie between {_SUBTREE_DEPTH} and 6")
        super().__init__(training_df, text, partial(_iter_ngrams, depth=depth), "long")
        self.depth = depth
        schema = "node long, zeros double, ones double, log_children double"
        summaries_df = self._subtrees(self.counts).applyInArrow(
            lambda ngrams: _summarise_subtrees(ngrams, depth), schema
        )
        nodes, *sums = (
            summaries_df.groupBy("node")
            .sum("zeros", "ones", "log_children")
            .toArrow()
            .columns
        )
        dense = np.zeros((3, _UPPER_TREE_NODES))
        dense[:, nodes.to_numpy()] = [values.to_numpy() for values in sums]
        self._crown = _Level(np.arange(_UPPER_TREE_NODES), *dense)

    def evaluate(self, items_df: DataFrame) -> DataFrame:
        depth, upper_tree = self.depth, self._crown
        ngrams_df = self.counts.unionByName(items_df, allowMissingColumns=True).fillna(
            0
        )
        schema = "item long, uses long, count long, log10_p double"
        return self._subtrees(ngrams_df).applyInArrow(
            lambda table: _predict(table, depth, upper_tree), schema
        )

    def _subtrees(self, ngrams_df: DataFrame) -> GroupedData:
        """Group n-grams into hash buckets of complete subtrees. With few partitions, a bucket holds several."""
        context = (
            F.shiftright("item", 8 * (self.depth - _SUBTREE_DEPTH))
            % 256**_SUBTREE_DEPTH
        )
        bucket = F.pmod(
            F.xxhash64(context), F.lit(8 * get_shuffle_partitions(ngrams_df))
        )
        return spread(ngrams_df.withColumn("group", bucket), ["group"]).groupBy("group")


class _Level:
    """The nodes at one depth, sorted by a key that packs the decision, then the context (oldest byte lowest)."""

    def __init__(
        self,
        keys: np.ndarray,
        zeros: np.ndarray,
        ones: np.ndarray,
        log_children: np.ndarray | None,
    ) -> None:
        self.keys = keys
        self.zeros = zeros
        self.ones = ones
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if log_children is None:
            self.log_weighted = log_kt
            self.own_share = np.ones(len(keys))
        else:
            log_total = np.logaddexp(log_kt, log_children)
            self.log_weighted = log_total - math.log(2)
            self.own_share = np.exp(log_kt - log_total)

    def parent_sums(self) -> list[np.ndarray]:
        """Return the parent keys and the sums of their children's zero counts, one counts and log probabilities."""
        starts = find_run_starts(self.keys >> 8)
        sums = (
            np.add.reduceat(values, starts)
            for values in (self.zeros, self.ones, self.log_weighted)
        )
        return [self.keys[starts] >> 8, *sums]

    def parent_of(self, nodes: np.ndarray) -> np.ndarray:
        return list_parent_indices(
            np.diff(find_run_starts(self.keys >> 8), append=len(self.keys))
        )[nodes]

    def mix(
        self, nodes: np.ndarray, bits: np.ndarray, child_prob: np.ndarray | float
    ) -> np.ndarray:
        """Return each bit's probability, mixing its node's KT estimate with that of the child on its context path."""
        zeros = self.zeros[nodes]
        ones = self.ones[nodes]
        weight = self.own_share[nodes]
        return (
            weight * (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
            + (1 - weight) * child_prob
        )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    return np.fromiter(map(math.lgamma, values.tolist()), float, len(values))


def _iter_bit_decisions(
    ngrams: np.ndarray, counts: np.ndarray, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, list]]:
    """For each of the eight bit positions, yield every n-gram's bit and leaf index, and the tree levels bottom-up."""
    byte = ngrams >> 8 * depth
    context = ngrams % 256**depth
    for bit_index in range(8):
        decision = (byte | 256) >> (8 - bit_index)
        bits = byte >> (7 - bit_index) & 1
        keys, leaves = np.unique(decision << 8 * depth | context, return_inverse=True)
        levels = [
            _Level(
                keys,
                np.bincount(leaves, counts * (1 - bits)),
                np.bincount(leaves, counts * bits),
                None,
            )
        ]
        for _ in range(depth - _SUBTREE_DEPTH):
            levels.append(_Level(*levels[-1].parent_sums()))
        yield bits, leaves, levels


def _summarise_subtrees(ngrams: pa.Table, depth: int) -> pa.Table:
    """Aggregate complete subtrees into partial sums for the lowest nodes of the upper tree."""
    trees = _iter_bit_decisions(
        ngrams["item"].to_numpy(), ngrams["count"].to_numpy(), depth
    )
    names = ["node", "zeros", "ones", "log_children"]
    return pa.concat_tables(
        pa.table(levels[-1].parent_sums(), names) for _, _, levels in trees
    )


def _predict(table: pa.Table, depth: int, upper_tree: _Level) -> pa.Table:
    """Score the n-grams with ``uses`` > 0. Unseen n-grams add zero-count nodes, which do not affect the weights."""
    ngrams = table.group_by("item", use_threads=False).aggregate(
        [("uses", "sum"), ("count", "sum")]
    )
    ngrams = ngrams.select(["item", "uses_sum", "count_sum"]).rename_columns(
        ["item", "uses", "count"]
    )
    root = _Level(*upper_tree.parent_sums())
    log10_p = np.zeros(len(ngrams))
    for bits, nodes, levels in _iter_bit_decisions(
        ngrams["item"].to_numpy(), ngrams["count"].to_numpy(), depth
    ):
        upper_nodes = levels[0].keys[nodes] >> 8 * (depth - 1)
        prob = 0.5
        for level in levels:
            prob = level.mix(nodes, bits, prob)
            nodes = level.parent_of(nodes)
        log10_p += np.log10(
            root.mix(upper_nodes >> 8, bits, upper_tree.mix(upper_nodes, bits, prob))
        )
    return ngrams.append_column("log10_p", pa.array(log10_p)).filter(
        pc.greater(ngrams["uses"], 0)
    )


def _iter_ngrams(texts: pa.Array, depth: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield one n-gram per byte and end-of-text marker, in bounded batches with per-text counts."""
    lowercased = pc.ascii_lower(texts).cast(pa.binary())
    data, lengths = to_bytes(
        pc.binary_join_element_wise(BOUNDARY * depth, lowercased, BOUNDARY, b"")
    )
    ends = lengths_to_offsets(lengths)[1:]
    is_ngram_start = np.ones(len(data), bool)
    is_ngram_start[concat_ranges(ends - depth, np.full(len(texts), depth))] = False
    windows = np.ndarray(
        len(data), "<i8", np.append(data, np.zeros(7, np.uint8)), strides=1
    )
    for start in range(0, len(data), 2 * BLOCK_BYTES):
        stop = start + 2 * BLOCK_BYTES
        ngrams = windows[start:stop][is_ngram_start[start:stop]]
        ngrams &= 256 ** (depth + 1) - 1
        yield pa.array(ngrams), np.clip(ends - depth, start, stop) - np.clip(
            ends - lengths, start, stop
        )
