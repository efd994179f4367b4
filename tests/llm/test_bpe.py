"""Test BPE encoding against tiktoken and verify round-trip decoding."""

import hashlib
import random
import struct
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken

from feedmart.llm import bpe, queries
from feedmart.llm.merge_replay import Vocabulary
from tests.llm.support import EDGE_CASE_ROWS, collect_dicts, make_docs_df, write_corpus
from tests.support.rows import row_multiset

BYTES = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def vocabulary(tokenizer_folder):
    return Vocabulary.from_rank_file(tokenizer_folder / queries.RANK_FILE)


def make_reference_encoder(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def assert_matches_reference_encoder(texts, vocabulary):
    actual = [
        ids
        for chunk in bpe.encode_block(pa.array(texts), vocabulary)
        for ids in chunk.to_pylist()
    ]
    encode = make_reference_encoder(vocabulary)
    assert [
        text[:40]
        for text, ids in zip(texts, actual, strict=True)
        if ids != encode(text)
    ] == []


def test_round_trip_digests_match_tiktoken_and_source_text(
    spark, corpus, vocabulary, tmp_path
):
    def compute_digests(row):
        ids = encode(row["text"] or "")
        payloads = struct.pack(f"<{len(ids)}I", *ids), (row["text"] or "").encode()
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    rows = corpus + EDGE_CASE_ROWS
    encode = make_reference_encoder(vocabulary)
    assert row_multiset(
        queries.bpe_round_trip(spark, write_corpus(tmp_path, rows))
    ) == Counter(map(compute_digests, rows))


def test_decode_restores_original_text(spark, vocabulary):
    actual = collect_dicts(
        bpe.decode(
            bpe.encode(make_docs_df(spark, EDGE_CASE_ROWS), vocabulary), vocabulary
        )
    )
    assert [row["decoded"].decode() for row in actual] == [
        row["text"] or "" for row in EDGE_CASE_ROWS
    ]
    null_tokens_df = spark.sql(
        "SELECT explode(array(NULL, array(97, NULL, 98))) AS token_ids"
    )
    assert [
        row["decoded"]
        for row in collect_dicts(bpe.decode(null_tokens_df, Vocabulary(BYTES)))
    ] == [b"", b"ab"]


def test_whitespace_contractions_and_long_runs_match_tiktoken(vocabulary):
    rng = random.Random(1)
    fragments = [
        *"  \n\t\r'sdt1!é\x1c\x85\xa0\u2003\u200b漢",
        "'ll",
        "the",
        "<|endoftext|>",
        "\N{GRINNING FACE}",
        "e\u0301",
    ]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 20))) for _ in range(5_000)
    ]
    assert_matches_reference_encoder(
        [*fuzz_texts, "a" * 9_001, " " * 5_000 + "x", "ha" * 4_000, "=" * 7_777],
        vocabulary,
    )
    assert_matches_reference_encoder([""], vocabulary)


def test_unicode_letter_unknown_to_tiktoken_is_treated_as_symbol(vocabulary):
    rng, new_letter = random.Random(2), "\ua7ce"
    fragments = [*"  \n\t'sa1!é\x00\x85\xa0", "'ll", new_letter]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 20))) for _ in range(5_000)
    ]
    assert_matches_reference_encoder(
        [*fuzz_texts, " " * 5_000 + new_letter, new_letter * 3_000 + "'s"], vocabulary
    )


def test_character_classes_match_tiktoken_in_unicode_planes_with_letters():
    probe_vocabulary = Vocabulary(
        [*BYTES, *(prefix + byte for prefix in (b"a", b"1", b"!") for byte in BYTES)]
    )
    chars = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"a{char}1{char}!{char}" for char in chars[i : i + 256])
        for i in range(0, len(chars), 256)
    ]
    assert_matches_reference_encoder(texts, probe_vocabulary)


@pytest.mark.parametrize("seed", range(20))
def test_newly_enabled_lower_rank_merge_takes_priority(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(30)
    )
    texts = ["".join(rng.choices("aab", k=rng.randint(1, 30))) for _ in range(100)]
    assert_matches_reference_encoder(texts, Vocabulary([*BYTES, *tokens]))
