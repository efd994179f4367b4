"""Prefix filtering for MinHash signatures.

A signature's prefix consists of its shortest posting lists, at least one of which it shares with any near
duplicate. Posting lists are keyed by coordinate and value. To compute their lengths, each block of signatures
sends its packed distinct values and counts to the buckets that own them, and receives one byte per value. With
this pre-aggregation, even a list covering a third of the corpus costs only one entry per block.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.batches import to_list_array, from_bytes, find_run_starts, to_bytes
from feedmart.llm.minhash import VALUE_BITS, SimilarityConfig
from feedmart.operators.copies import spread

_BLOCK_BITS = 13
_BUCKET_VALUES = 1 << 21
_NAME_BITS = 48

# A posting list with fewer nodes than this fits in a single window buffer.
SHORT_LIST = 1 << 12


def find_prefixes(
    nodes: DataFrame, n_nodes: int, config: SimilarityConfig
) -> DataFrame:
    """Return the ``(node, row, size, signature)`` nodes that share enough posting lists to have a near duplicate.

    The signature is replaced by its ``low_bytes`` and the shared lists in its ``prefix``, shortest first.
    ``central`` sums the log lengths of all the node's lists. The first ``n_short`` lists in the prefix have fewer
    than ``SHORT_LIST`` nodes. ``n_nodes`` is an upper bound on the node count, used to size the buckets.
    """
    buckets_per_coordinate = ceil(n_nodes / _BUCKET_VALUES)
    blocks = spread(
        nodes.withColumn("block", F.shiftright("node", _BLOCK_BITS)), ["block"]
    )
    requests = blocks.groupBy("block").applyInArrow(
        lambda block: _build_count_requests(block, buckets_per_coordinate),
        "block long, bucket long, values binary, counts binary",
    )
    responses = requests.groupBy("bucket").applyInArrow(
        _answer_count_requests, "block long, bucket long, grades binary"
    )
    prefix_schema = "low_bytes binary, prefix array<long>, n_short long, central long"
    cogrouped = (
        blocks.toDF(*blocks.columns)
        .groupBy("block")
        .cogroup(responses.groupBy("block"))
    )
    return cogrouped.applyInArrow(
        lambda block, block_responses: _select_prefixes(block, block_responses, config),
        f"{nodes.select('node', 'row', 'size').schema.toDDL()}, {prefix_schema}",
    )


def _get_posting_keys(block: pa.Table) -> np.ndarray:
    values = (
        block["signature"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .view(np.uint32)
        .reshape(len(block), -1)
    )
    return np.arange(values.shape[1]) << VALUE_BITS | values


def _build_count_requests(block: pa.Table, buckets_per_coordinate: int) -> pa.Table:
    keys, counts = np.unique(_get_posting_keys(block), return_counts=True)
    buckets = keys * buckets_per_coordinate >> VALUE_BITS
    starts = find_run_starts(buckets)
    lengths = np.diff(starts, append=len(keys))
    packed = from_bytes(keys.astype(np.uint32), lengths), from_bytes(
        counts.astype(np.uint16), lengths
    )
    block_ids = pa.repeat(block["block"][0], len(starts))
    return pa.table(
        [block_ids, buckets[starts], *packed], ["block", "bucket", "values", "counts"]
    )


def _log_list_length(length: np.ndarray | int) -> np.ndarray:
    """Quantize a posting list's length to one byte on a log scale. Only single-node lists map to 0."""
    return (4 * np.log2(length)).astype(np.uint8)


def _answer_count_requests(asked: pa.Table) -> pa.Table:
    values, lengths = to_bytes(asked["values"].combine_chunks())
    counts = to_bytes(asked["counts"].combine_chunks())[0].view(np.uint16)
    list_indices = np.unique(values.view(np.uint32), return_inverse=True)[1]
    log_lengths = _log_list_length(np.bincount(list_indices, counts))
    return asked.select(["block", "bucket"]).append_column(
        "grades", from_bytes(log_lengths[list_indices], lengths // 4)
    )


def _select_prefixes(
    block: pa.Table, responses: pa.Table, config: SimilarityConfig
) -> pa.Table:
    keys = _get_posting_keys(block)
    log_lengths_by_key = to_bytes(
        responses.sort_by("bucket")["grades"].combine_chunks()
    )[0]
    log_lengths = log_lengths_by_key[np.unique(keys, return_inverse=True)[1]].reshape(
        keys.shape
    )
    is_candidate = np.count_nonzero(log_lengths, axis=1) >= config.min_matches
    keys = keys[is_candidate]
    log_lengths = log_lengths[is_candidate].astype(np.int64)
    shortest = np.sort(log_lengths << _NAME_BITS | keys)[
        :, : config.coordinates - config.min_matches + 1
    ]
    is_shared = shortest >> _NAME_BITS > 0
    prefix_columns = {
        "low_bytes": from_bytes(
            keys.astype(np.uint8).ravel(), np.full(len(keys), config.coordinates)
        ),
        "prefix": to_list_array(
            shortest[is_shared] % (1 << _NAME_BITS), is_shared.sum(axis=1)
        ),
        "n_short": (
            is_shared & (shortest >> _NAME_BITS < _log_list_length(SHORT_LIST))
        ).sum(axis=1),
        "central": log_lengths.sum(axis=1),
    }
    return pa.table(
        {name: block[name].filter(is_candidate) for name in ("node", "row", "size")}
        | prefix_columns
    )
