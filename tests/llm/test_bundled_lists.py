"""Test that near-deduplication shuffles a text once per posting list bundle and misses no pairs. All text is synthetic."""

import random
from unittest import mock

import pyarrow as pa

from feedmart.llm import near_dedup, prefixes
from feedmart.llm.minhash import SimilarityConfig, count_collisions
from tests.llm.support import EDGE_CASE_ROWS, make_docs_df, make_docs, random_text
from tests.llm.test_dedup import apply_random_edits, expected_near_duplicates
from tests.support.rows import row_multiset


def test_text_is_tiled_once_per_bundle_unless_pruned_by_size(spark):
    word_lists = [random_text(seed, 200).split() for seed in range(40)]
    below_threshold = [
        variant for words in word_lists[:20] for variant in (words[:175], words[25:])
    ]
    size_mismatched = [
        variant for words in word_lists[20:] for variant in (words, words[:155])
    ]
    docs_df = make_docs_df(
        spark, make_docs(map(" ".join, below_threshold + size_mismatched))
    )
    with mock.patch.object(
        near_dedup, "_in_tiles", wraps=near_dedup._in_tiles
    ) as tiling_spy:
        assert near_dedup.mark_near_duplicates(docs_df).filter("kept").count() == 80
    assert [call.args[0].count() for call in tiling_spy.call_args_list] == [
        len(below_threshold)
    ] * 2


def test_short_and_long_posting_lists_match_brute_force_with_edge_cases(
    session_as_if_large,
):
    rng = random.Random(6)
    base_words = random_text("growing", 129).split()
    groups = [
        apply_random_edits(random_text(size, 100), rng, rng.randint(1, 3))
        for size in (2, 3, 8, 18, 20, 90)
        for _ in range(size)
    ]
    at_threshold = [
        " ".join(base_words[: n_shingles + 4]) for n_shingles in (51, 64, 80, 100, 125)
    ]
    rows = make_docs(groups + at_threshold) + EDGE_CASE_ROWS
    rows += rows[::7]
    with mock.patch.object(prefixes, "SHORT_LIST", 16):
        marked_df = near_dedup.mark_near_duplicates(
            make_docs_df(session_as_if_large, rows)
        )
    assert row_multiset(
        marked_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == expected_near_duplicates(rows, 5)


def test_bundled_texts_are_paired_only_if_they_share_a_posting_list():
    common_fields = {"tile": 0, "row": 0, "size": 10, "low_bytes": bytes(128)}
    rows = [
        common_fields
        | {
            "node": node,
            "label": node,
            "coordinates": list_ids,
            "probing": node == 3,
            "as_probe": node == 3,
        }
        for node, list_ids in {1: [5], 2: [5, 9], 3: [9]}.items()
    ]
    tile = pa.RecordBatch.from_pylist(rows).append_column(
        "earlier", pa.array([[]] * 3, pa.list_(pa.int64()))
    )
    (actual,) = count_collisions(iter([tile]), SimilarityConfig())
    assert actual.select(["node", "partners"]).to_pydict() == {
        "node": [2, 3],
        "partners": [[], [2]],
    }
