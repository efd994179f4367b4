"""Vectorized byte-pair encoding (BPE) that applies the vocabulary's merges to a batch of words.

An inverted index maps each merge to the positions where its token pair occurs. Merges are applied in rank
order, and only the pairs adjacent to a merged token are reindexed.
"""

import base64
from collections.abc import Sequence
from heapq import heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from feedmart.llm.batches import list_sums, lengths_to_offsets, find_run_starts

_NONE = -1


class Vocabulary:
    """Byte-level BPE vocabulary where a token's rank is its id. Two tokens merge if their concatenation is a token."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        ranks = {token: rank for rank, token in enumerate(tokens)}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self.tokens = pa.array(tokens, pa.binary())
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = pd.Index(np.array(list(merges), np.int64))
        self._merged = np.array([*merges.values(), _NONE], np.int32)

    @classmethod
    def from_rank_file(cls, path: str) -> "Vocabulary":
        """Load a file with one base64 token and its rank per line. Ranks must be contiguous and start at 0."""
        lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls([tokens[rank] for rank in range(len(lines))])

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or -1 if the pair has no merge or either id is -1."""
        return self._merged[
            self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        ]


def replay_merges(
    data: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Encode words given as bytes, returning the flattened token ids and the token count per word."""
    symbols = _SymbolList(data, lengths, vocabulary)
    while symbols.ranks:
        symbols.apply_next_merge()
    is_token = symbols.token != _NONE
    return symbols.token[is_token], list_sums(is_token, lengths + 1)


class _SymbolList:
    """Doubly linked list of the tokens of all words, with a sentinel before and after each word."""

    def __init__(
        self, data: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary
    ) -> None:
        self.vocabulary = vocabulary
        self.token = np.insert(
            vocabulary.byte_ids[data], lengths_to_offsets(lengths), _NONE
        )
        positions = np.arange(len(self.token), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        # Rank of the merge between each symbol and its successor. Index entries with a different rank are stale.
        self.pending = np.full(len(self.token), _NONE, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.ranks: list[int] = []
        self._post(positions[:-1], vocabulary.merged(self.token[:-1], self.token[1:]))

    def apply_next_merge(self) -> None:
        rank = heappop(self.ranks)
        postings = np.concatenate(self.index.pop(rank))
        matches = np.sort(postings[self.pending[postings] == rank])
        if not len(matches):
            return
        pos = self._leftmost(matches)
        left, removed = self.before[pos], self.after[pos]
        right = self.after[removed]

        # Look up the new pairs each merge creates, as if merges were applied from left to right.
        merged_ids, adjacent = np.full(len(pos), rank), np.append(
            False, right[:-1] == pos[1:]
        )
        neighbours = np.concatenate(
            [np.where(adjacent, rank, self.token[left]), merged_ids, self.token[right]]
        )
        new_ranks = self.vocabulary.merged(
            neighbours[: -len(pos)], neighbours[len(pos) :]
        ).reshape(2, -1)
        higher_priority = np.flatnonzero(
            ((new_ranks != _NONE) & (new_ranks < rank)).any(axis=0)
        )
        if len(higher_priority):
            # A new pair with a lower rank must be merged first, so requeue the remaining merges.
            count = higher_priority[0] + 1
            deferred = matches[matches > removed[count - 1]]
            self._post(deferred, np.full(len(deferred), rank))
            pos, left, removed, right, adjacent = (
                values[:count] for values in (pos, left, removed, right, adjacent)
            )
            new_ranks = new_ranks[:, :count]

        self.token[pos], self.token[removed], self.pending[removed] = rank, _NONE, _NONE
        self.after[pos], self.before[right] = right, pos
        new_ranks[1, :-1][adjacent[1:]] = new_ranks[0, adjacent]
        self._post(
            np.append(left[~adjacent], pos),
            np.append(new_ranks[0, ~adjacent], new_ranks[1]),
        )

    def _leftmost(self, matches: np.ndarray) -> np.ndarray:
        """Select the leftmost non-overlapping pairs by taking every other pair in each overlapping run."""
        overlaps = self.after[matches[:-1]] == matches[1:]
        if not overlaps.any():
            return matches
        indices = np.arange(len(matches))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return matches[(indices - run_start) % 2 == 0]

    def _post(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self.pending[positions] = ranks
        entries = np.sort((ranks.astype(np.int64) << 32 | positions)[ranks != _NONE])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = find_run_starts(ranks)
        for rank, (start, stop) in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), None]), strict=True
        ):
            if rank not in self.index:
                self.index[rank] = []
                heappush(self.ranks, rank)
            self.index[rank].append(positions[start:stop])
