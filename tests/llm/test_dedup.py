"""Test exact and near-deduplication against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedmart.llm import exact_dedup, near_dedup, queries
from feedmart.llm.batches import rebatch_by_key
from feedmart.llm.components import connected_components
from feedmart.llm.exact_dedup import PolynomialHash
from feedmart.llm.frames import salted_join
from feedmart.llm.minhash import Shingles, SimilarityConfig
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_doc,
    make_docs_df,
    ascii_lower,
    make_docs,
    random_text,
    split_words,
    write_corpus,
)
from tests.support.rows import row_multiset, values
from tests.support.sql import assert_same_result

pytestmark = pytest.mark.usefixtures("side_by_side")


def make_shingles(text, width):
    words = split_words(ascii_lower(text))
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def find_components(num_nodes, edges):
    components = [{node} for node in range(num_nodes)]
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            for node in components[right]:
                components[node] = components[left]
    return components


def expected_near_duplicates(rows, width):
    shingle_sets = [make_shingles(row["text"], width) for row in rows]

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= 80 * (len(left) + len(right) - overlap)

    components = find_components(
        len(rows),
        (
            (i, j)
            for i, j in combinations(range(len(rows)), 2)
            if is_similar(shingle_sets[i], shingle_sets[j])
        ),
    )
    component_ids = [
        min({rows[node]["doc_id"] for node in component} - {None}, default=None)
        for component in components
    ]
    return Counter(
        (row["doc_id"], len(shingles), component_id, row["doc_id"] == component_id)
        for row, shingles, component_id in zip(
            rows, shingle_sets, component_ids, strict=True
        )
    )


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def test_exact_duplicates_match_reference_sql(spark, corpus, tmp_path):
    case_variants = [
        make_doc(2001, "Été"),
        make_doc(2002, "éTé"),
        make_doc(2003, "ÉTé"),
        make_doc(2004, EDGE_CASE_ROWS[-1]["text"].upper()),
    ]
    folder = write_corpus(tmp_path, corpus + EDGE_CASE_ROWS + case_variants)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        expected = connection.sql(queries.EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_same_result(queries.exact_duplicates(spark, folder).toArrow(), expected)


@pytest.mark.parametrize("chunk_bytes", [3, 64, 1 << 16])
def test_fingerprint_is_independent_of_chunk_size(spark, chunk_bytes):
    texts = ["", "\x00", "Abc", "ÄÖÜ" * 50, random_text(1, 200)]
    hasher = PolynomialHash(chunk_bytes)
    df = make_docs_df(spark, make_docs(texts) * 2).select(
        F.col("doc_id").alias("row"), "text"
    )
    for row_id, copies, (length, *hashes) in exact_dedup.compute_fingerprints(
        df, hasher
    ).collect():
        data = ascii_lower(texts[row_id]).encode()
        full_hash = sum(byte * hasher.base**i for i, byte in enumerate(data))
        assert (copies, length, hashes) == (
            2,
            len(data),
            [full_hash % prime for prime in hasher.primes],
        )


def test_fingerprint_collisions_are_resolved_by_comparing_chunks(session_as_if_large):
    rng = random.Random(3)
    texts = ["".join(rng.choices("abAB", k=6)) for _ in range(300)]
    weak_hasher = PolynomialHash(chunk_bytes=2, base=2, primes=(3,))
    marked_df = exact_dedup.mark_exact_duplicates(
        make_docs_df(session_as_if_large, make_docs(texts)), weak_hasher
    )
    keep_ids = {text.lower(): doc_id for doc_id, text in enumerate(texts)}
    group_sizes = Counter(map(str.lower, texts))
    expected = Counter(
        (doc_id, keep_ids[text.lower()], group_sizes[text.lower()])
        for doc_id, text in enumerate(texts)
    )
    assert row_multiset(marked_df, "doc_id", "keep_id", "group_size") == expected


def test_skewed_duplicate_group_is_reduced_to_one_row(session_as_if_large):
    text = F.when(F.col("id") % 3 == 0, "Copied").otherwise(F.col("id").cast("string"))
    docs_df = session_as_if_large.range(9_000).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    assert values(exact_dedup.drop_exact_duplicates(docs_df), "doc_id") == [
        n for n in range(9_000) if n % 3 or n == 8_997
    ]


def test_near_duplicates_match_brute_force(spark, corpus, tmp_path):
    boundary_rows = [
        make_doc(2001, "a b c d e"),
        make_doc(2002, "A B\nC D E f"),
        make_doc(2003, "u v w x"),
        make_doc(2004, "u v w x y"),
    ]
    rows = (
        corpus
        + EDGE_CASE_ROWS
        + boundary_rows
        + [make_doc(2005, "ALONE "), make_doc(2006, EDGE_CASE_ROWS[-1]["text"][9_000:])]
    )
    assert row_multiset(
        queries.near_duplicates(spark, write_corpus(tmp_path, rows))
    ) == expected_near_duplicates(rows, 2)


def test_finds_all_duplicates_in_chains_and_large_cluster_near_threshold(
    session_as_if_large,
):
    rng = random.Random(4)
    original = random_text("original", 100)
    chain_words = random_text("chain", 600).split()
    cluster = [
        apply_random_edits(original, rng, rng.randint(1, 3)) for _ in range(1_500)
    ]
    chain = [" ".join(chain_words[i : i + 100]) for i in range(0, 500, 10)]
    rows = make_docs(rng.sample(cluster + chain, len(cluster) + len(chain)))
    marked_df = near_dedup.mark_near_duplicates(make_docs_df(session_as_if_large, rows))
    assert row_multiset(
        marked_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == expected_near_duplicates(rows, 5)


def test_minhash_collision_rate_is_consistent_with_match_threshold():
    pairs = [[f"{pair}-{n}" for n in range(50)] for pair in range(2_000)]
    texts = [" ".join(words) for pair in pairs for words in (pair[:45], pair[5:])]
    signatures = Shingles(pa.array(texts), 1).signatures(128)
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(128 * 0.8, rel=0.01)
    assert collisions.std() == pytest.approx(np.sqrt(128 * 0.8 * 0.2), rel=0.1)
    assert collisions.min() >= SimilarityConfig().min_matches == 82


def test_connected_components_on_sparse_graph(spark):
    rng = random.Random(5)
    edges = [tuple(rng.sample(range(120), 2)) for _ in range(70)]
    expected = Counter(
        (node, min(component))
        for node, component in enumerate(find_components(120, edges))
        if len(component) > 1
    )
    assert (
        row_multiset(
            connected_components(spark.createDataFrame(edges, "node long, other long"))
        )
        == expected
    )


def test_salted_join_spreads_hot_key_across_partitions(session_as_if_large):
    df = session_as_if_large.range(60_000).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )
    joined_df = salted_join(df, df.groupBy("key").count(), "key", "count", "id")
    partition_counts = row_multiset(
        joined_df.withColumn("task", F.spark_partition_id()).filter(
            "key = 0 AND count = 20000"
        ),
        "task",
    )
    assert (
        partition_counts.total() == 20_000 and max(partition_counts.values()) < 10_000
    )


def test_rebatch_by_key_splits_at_group_boundaries():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [], [1, 2], [2], [3, 4])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1, 1, 1],
        [2, 2, 3],
        [4],
    ]
