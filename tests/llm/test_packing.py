"""Tests for sequence packing against the tokenizers library and the bin-packing lower bound, and for the full pipeline."""

import random
import struct
import zlib
from collections import Counter, defaultdict, deque
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from feedmart.llm import packing, queries
from feedmart.llm.linear_grouping import PackingConfig, plan_layouts, round_up_to_groups
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_dicts,
    make_doc,
    make_docs_df,
    make_docs,
    random_text,
    write_corpus,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


@pytest.fixture(scope="module")
def tokenizer(tokenizer_folder):
    return Tokenizer.from_file(str(tokenizer_folder / queries.PACKING_TOKENIZER))


def expected_pieces(rows, tokenizer):
    for row in rows:
        token_ids = [
            *tokenizer.encode(row["text"] or "", add_special_tokens=False).ids,
            1,
        ]
        for piece_index, start in enumerate(range(0, len(token_ids), 4096)):
            piece_tokens = token_ids[start : start + 4096]
            yield row["doc_id"], piece_index, start, len(piece_tokens), zlib.crc32(
                struct.pack(f"<{len(piece_tokens)}I", *piece_tokens)
            )


def assert_packed(packed_rows, input_rows, tokenizer):
    assert Counter(
        tuple(row[name] for name in PIECE_COLUMNS) for row in packed_rows
    ) == Counter(expected_pieces(input_rows, tokenizer))
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces), strict=True)
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 4096
    assert (
        len(sequences) <= 1.005 * sum(row["length"] for row in packed_rows) / 4096 + 1
    )


def test_packs_all_pieces_contiguously_with_near_optimal_sequence_count(
    spark, corpus, tokenizer, tmp_path
):
    rng = random.Random(1)
    fragments = [
        *"  \n.,'sT1İΣßǅé\u0301\xa0\x1c\u1100\u1161漢<|",
        "'ll",
        "word",
        "<|endoftext|>",
        "\N{GRINNING FACE}",
    ]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 20))) for _ in range(2_000)
    ]
    boundary_texts = ["a " * 4095, "a " * 4096]
    rows = (
        corpus
        + EDGE_CASE_ROWS
        + [
            make_doc(2_000 + index, text)
            for index, text in enumerate(fuzz_texts + boundary_texts)
        ]
    )
    assert_packed(
        collect_dicts(queries.packed_sequences(spark, write_corpus(tmp_path, rows))),
        rows,
        tokenizer,
    )


def test_assembled_sequences_round_trip_with_custom_tokenizer(spark, tokenizer_folder):
    tokenizer_path = str(tokenizer_folder / "byte_bpe_50k.json")
    texts = [random_text(n, n % 7) for n in range(40)]
    docs = make_docs_df(spark, make_docs(texts))
    with pytest.raises(ValueError, match="word by word"):
        packing.tokenize_and_chunk(docs, tokenizer_path, 50_256, by_word=True)
    packed_df = packing.pack(
        packing.tokenize_and_chunk(docs, tokenizer_path, 50_256, capacity=32),
        PackingConfig(capacity=32),
    )
    decode = Tokenizer.from_file(tokenizer_path).decode
    decoded_texts = []
    for sequence in collect_dicts(packing.assemble_sequences(packed_df)):
        pieces = np.split(
            np.frombuffer(sequence["ids"], "<u4"), sequence["offsets"][1:]
        )
        decoded_texts += [decode(piece[:-1].tolist()) for piece in pieces]
    assert sorted(decoded_texts) == sorted(texts)


def test_lengths_are_rounded_up_within_groups_of_equal_cardinality():
    groups = round_up_to_groups({9: 2, 8: 3, 6: 1, 5: 3}, groups=3)
    assert groups == {
        9: deque([(9, 2), (8, 1)]),
        8: deque([(8, 2), (6, 1)]),
        5: deque([(5, 3)]),
    }


def test_bin_configurations_reach_optimum_missed_by_best_fit():
    scale = 10**10
    histogram = {51: 6 * scale, 27: 6 * scale, 26: 6 * scale, 23: 12 * scale}
    assert (
        sum(
            layout.bins
            for layout in plan_layouts(
                histogram, PackingConfig(100, large_share=0.2, groups=5)
            )
        )
        == 9 * scale
    )
    assert (
        sum(
            layout.bins
            for layout in plan_layouts(histogram, PackingConfig(100, large_share=1))
        )
        == 11 * scale
    )


def test_planned_layouts_contain_exactly_the_input_items():
    rng = random.Random(2)
    for _ in range(200):
        config = PackingConfig(
            rng.randint(1, 60), rng.choice([0, 0.1, 0.3, 0.6]), rng.randint(1, 12)
        )
        histogram = {
            rng.randint(1, config.capacity): rng.choice([1, 3, 50, 10**9])
            for _ in range(rng.randint(0, 20))
        }
        packed_counts = Counter()
        for layout in plan_layouts(histogram, config):
            assert (
                0
                < sum(length * count for length, count in layout.items)
                <= config.capacity
            )
            for length, count in layout.items:
                packed_counts[length] += count * layout.bins
        assert packed_counts == histogram
    for length in (None, 0, 4097):
        with pytest.raises(ValueError, match="between 1 and 4096"):
            plan_layouts({length: 1}, PackingConfig())


def test_pipeline_applies_every_stage(spark, tokenizer, tmp_path):
    # The email address is synthetic.
    duplicate_text = random_text("copied", 40)
    near_duplicate_text = random_text("similar", 100)
    pii_text = random_text("private", 20) + " ann@mail.example"
    texts = [
        "too short",
        "over and over " * 9,
        duplicate_text,
        duplicate_text.upper(),
        near_duplicate_text,
        near_duplicate_text + " more",
        pii_text,
    ]
    rows = make_docs(
        texts + [random_text(n, 20) + "\nAll rights reserved." for n in range(7, 11)]
    )
    expected_docs = [
        rows[3],
        rows[4],
        make_doc(6, random_text("private", 20) + " [EMAIL]"),
    ]
    expected_docs += [make_doc(n, random_text(n, 20)) for n in range(7, 11)]
    assert_packed(
        collect_dicts(corpus_pipeline.run(spark, write_corpus(tmp_path, rows))),
        expected_docs,
        tokenizer,
    )


def test_pipeline_returns_empty_result_for_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert (result_df.columns, result_df.count()) == (
        [*PIECE_COLUMNS, "sequence_id", "offset"],
        0,
    )
