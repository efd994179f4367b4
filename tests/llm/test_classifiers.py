"""Test language identification and the quality classifier on held-out documents and against brute force."""

from itertools import pairwise, product
from statistics import mean

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedmart.llm import language_id, quality_classifier, queries
from feedmart.llm.network import fit_temperature, train_network
from feedmart.llm.totals import aggregate_count_array
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_dicts,
    make_doc,
    make_docs_df,
    held_out,
    make_docs,
    random_text,
    write_corpus,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def collect_by_id(df):
    return {row["doc_id"]: row for row in collect_dicts(df)}


def test_identifies_language_of_held_out_docs_without_labels(spark, corpus, tmp_path):
    masked_rows = [
        row | {"lang": "hidden"} if held_out(row["doc_id"], 5) else row
        for row in corpus
    ]
    predictions = collect_by_id(
        queries.languages(spark, write_corpus(tmp_path, masked_rows + EDGE_CASE_ROWS))
    )
    assert all(
        row["held_out"] == held_out(doc_id, 5) and 0 <= row["score"] <= 1
        for doc_id, row in predictions.items()
    )
    assert {row["lang_pred"] for row in predictions.values()} == {
        "de",
        "en",
        "es",
        "fr",
        "und",
    }
    assert (
        mean(
            predictions[row["doc_id"]]["lang_pred"] == row["lang"]
            for row in corpus
            if held_out(row["doc_id"], 5)
        )
        > 0.97
    )


def test_segments_mixed_text_at_language_and_script_boundaries(spark):
    english = "the weather was rather nice this month"
    german = "zwölf schöne Bücher liegen zwischen Kirschbäumen"
    training_rows = [
        make_doc(1, english),
        make_doc(2, german, "de"),
        make_doc(3, "хорошая погода", "ru"),
        make_doc(4, "12", "digits"),
    ]
    profiles = language_id.fit_profiles(make_docs_df(spark, training_rows))
    mixed_text = f"\N{GRINNING FACE} {english.upper()}: {german}; юж!"
    texts = [
        mixed_text,
        f"{english} liegen {english}",
        None,
        "",
        "1 + 2",
        " \N{COMBINING ACUTE ACCENT}",
        "漢字",
    ]
    predictions = collect_by_id(
        language_id.identify_language(make_docs_df(spark, make_docs(texts)), profiles)
    )
    spans = [
        (mixed_text[span["start"] : span["end"]], span["lang"])
        for span in predictions[0]["lang_spans"]
    ]
    assert spans == [(english.upper(), "en"), (german, "de"), ("юж", "ru")]
    assert (predictions[0]["lang_pred"], predictions[0]["score"]) == (
        "de",
        pytest.approx(43 / 77),
    )
    assert [span["lang"] for span in predictions[1]["lang_spans"]] == ["en"]
    assert {
        (predictions[n]["lang_pred"], predictions[n]["score"]) for n in (2, 3, 4, 5)
    } == {("und", 0.0)}
    assert predictions[6]["lang_pred"] in profiles.languages == ["de", "en", "ru"]
    assert (
        collect_by_id(
            language_id.identify_language(
                make_docs_df(spark, make_docs([None])), profiles
            )
        )[0]["lang_spans"]
        == []
    )


def test_viterbi_finds_optimal_path():
    rng = np.random.default_rng(1)
    lengths = np.array([0, 1, 6, 3, 0, 5, 6, 2])
    scores = rng.normal(size=(3, lengths.sum()))
    labels = language_id.viterbi(scores, lengths, 0.7)
    for word_indices in np.split(np.arange(lengths.sum()), np.cumsum(lengths)[:-1]):
        path_scores = {
            path: sum(scores[index] for index in zip(path, word_indices))
            - 0.7 * sum(a != b for a, b in pairwise(path))
            for path in product(range(3), repeat=len(word_indices))
        }
        assert tuple(labels[word_indices]) == max(path_scores, key=path_scores.get)


def test_held_out_quality_predictions_are_accurate_and_calibrated(spark, corpus_folder):
    predictions = collect_by_id(queries.quality_scores(spark, corpus_folder))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in predictions.values()
    )
    labels = pq.read_table(f"{corpus_folder}/labels.parquet").to_pylist()
    test_set = [
        (row["quality"], predictions[row["doc_id"]])
        for row in labels
        if held_out(row["doc_id"], 5)
    ]
    for label in (0, 1):
        assert (
            mean(
                row["predicted"] == label
                for quality, row in test_set
                if quality == label
            )
            > 0.85
        )
    assert mean((row["score"] - quality) ** 2 for quality, row in test_set) < 0.03


def test_sampled_training_with_edge_case_labels_is_independent_of_partitioning(spark):
    rows = make_docs(
        random_text(n, 40).replace(" ", " " if n % 2 else "$$$ ") for n in range(200)
    )
    edge_case_labels = [
        (None, 1),
        (3, None),
        (1001, 0),
        (1001, 1),
        (1008, 1),
        (77_777, 0),
    ]
    labels_df = spark.createDataFrame(
        [(n, n % 2) for n in range(100)] + edge_case_labels, "doc_id long, quality int"
    )
    docs_df = make_docs_df(spark, rows + EDGE_CASE_ROWS)
    model, repartitioned_model = (
        quality_classifier.fit_classifier(df, labels_df, 60)
        for df in (docs_df, docs_df.repartition(3))
    )
    assert np.array_equal(model.vectors, repartitioned_model.vectors)
    assert np.allclose(model.network.weights[0], repartitioned_model.network.weights[0])
    predictions = collect_by_id(quality_classifier.classify(docs_df, model))
    assert (
        all(0 <= row["score"] <= 1 for row in predictions.values())
        and predictions[1001]["score"] == predictions[1002]["score"]
    )
    assert [predictions[n]["predicted"] for n in range(100, 200)] == [
        n % 2 for n in range(100, 200)
    ]


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(2).normal(size=(1_200, 2))
    labels = points.prod(axis=1) > 0
    network = train_network(points[:1_000], labels[:1_000].astype(float))
    assert (
        np.mean((network.probabilities(points[1_000:]) > 0.5) == labels[1_000:]) > 0.95
    )
    assert train_network(points[:0], labels[:0]).probabilities(points[:2]).tolist() == [
        0.5,
        0.5,
    ]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(3)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_count_arrays_are_summed_across_partitions(spark):
    def update_counts(counts, batch):
        np.add.at(counts, (batch["id"].to_numpy() % 3, batch["cell"].to_numpy()), -1)

    df = spark.range(21_000, numPartitions=5).withColumn("cell", F.col("id") % 700)
    assert np.array_equal(
        aggregate_count_array(df, (3, 700), update_counts), np.full((3, 700), -10)
    )
