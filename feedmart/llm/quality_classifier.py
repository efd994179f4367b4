"""A quality classifier based on random-indexing word vectors (Kanerva et al., 2000).

Each token has a sparse random index vector, and its word vector is the sum of its neighbours' index vectors
across the corpus. Each word produces two tokens: its spelling and its word shape, which rare words share
with frequent ones. Documents are mean-pooled per token type and scored by a small neural network.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.batches import (
    from_bytes,
    hash_lists,
    list_sums,
    lengths_to_offsets,
    list_parent_indices,
    splitmix64,
    split_words,
    iter_text_blocks,
    to_bytes,
)
from feedmart.llm.frames import column, sanitize_text
from feedmart.llm.network import Network, train_network
from feedmart.llm.totals import aggregate_count_array
from feedmart.operators.joins import broadcast_if_small
from feedmart.scratch import materialize

MAX_EXAMPLES = 20_000
THRESHOLD = 0.3

# Tokens are hashed into a fixed number of buckets, capping the vectors at 9 MB regardless of corpus size.
SPELLING_BUCKETS = 1 << 15
SHAPE_BUCKETS = 1 << 11
DIMENSIONS = 64

_SIGNS = (1, -1, 1, -1)
_N_FEATURES = 2 * DIMENSIONS + 2
_BLOCK_BYTES = 2 << 20

# A word shape preserves punctuation and collapses each run of capitals, digits or other letters to one symbol.
_BYTE_CLASSES = np.arange(256, dtype=np.uint8)
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[0x80:] = ord("a")


@dataclass(frozen=True)
class QualityClassifier:
    vectors: np.ndarray
    network: Network


def fit_word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Fit a unit-length vector per token from adjacent-word co-occurrences in all texts. Requires no labels."""

    def accumulate_batch(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        seeds = np.arange(len(_SIGNS) * len(acc)).reshape(len(_SIGNS), -1)
        nonzero_dims = (splitmix64(seeds) % DIMENSIONS).astype(np.uint8)
        for texts in iter_text_blocks([batch[0]], _BLOCK_BYTES):
            tokens, word_counts = _tokenize(texts)
            same_text = np.diff(list_parent_indices(word_counts)) == 0
            bigrams = (
                (tokens[:, :-1] * len(acc) + tokens[:, 1:])
                .astype(np.uint32)
                .compress(same_text, axis=1)
            )
            unique_bigrams, bigram_counts = np.unique(bigrams, return_counts=True)
            left, right = np.divmod(unique_bigrams.astype(np.int64), len(acc))
            for sign, dims in zip(_SIGNS, nonzero_dims, strict=True):
                np.add.at(
                    acc.ravel(), left * DIMENSIONS + dims[right], sign * bigram_counts
                )
                np.add.at(
                    acc.ravel(), right * DIMENSIONS + dims[left], sign * bigram_counts
                )

    sums = aggregate_count_array(
        docs.select(sanitize_text(text).alias("text")),
        (SPELLING_BUCKETS + SHAPE_BUCKETS, DIMENSIONS),
        accumulate_batch,
    )
    return (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)).astype(
        np.float32
    )


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityClassifier:
    """Fit word vectors on all documents, then train the network on at most ``max_examples`` labelled ones.

    Examples are sampled by id hash. Labels are 0 or 1; null labels and null ids are ignored. Duplicate ids
    use the mean label and the lexicographically largest text. With no training examples, the classifier
    scores every document 0.5.
    """
    vectors = fit_word_vectors(docs, text)

    @F.arrow_udf("binary")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_blocks(batches, _BLOCK_BYTES):
            yield from_bytes(
                _pool_features(texts, vectors).ravel(), np.full(len(texts), _N_FEATURES)
            )

    texts = docs.select(column(key).alias("id"), sanitize_text(text).alias("text"))
    targets = labels.select(
        column(key).alias("id"), column(label).cast("double").alias("target")
    ).dropna()
    targets = (
        targets.groupBy("id")
        .agg(F.avg("target").alias("target"))
        .join(texts.select("id").distinct(), "id")
    )
    sampled_targets = _sample_by_hash(materialize(targets), max_examples)
    examples = (
        texts.join(broadcast_if_small(sampled_targets), "id")
        .groupBy(*sampled_targets.columns)
        .agg(F.max("text").alias("text"))
    )
    train_table = (
        examples.select("draw", "target", extract_features("text").alias("features"))
        .toArrow()
        .sort_by("draw")
    )
    features = (
        to_bytes(train_table["features"].combine_chunks())[0]
        .view(np.float32)
        .reshape(-1, _N_FEATURES)
    )
    return QualityClassifier(
        vectors, train_network(features.astype(float), train_table["target"].to_numpy())
    )


def classify(
    docs: DataFrame,
    classifier: QualityClassifier,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    Null or empty texts are scored as having no words, and long texts are not truncated. Only the text column
    is read, so duplicate rows get identical results. Existing columns with the output names are overwritten.
    Empty input produces empty output.
    """

    @F.arrow_udf("double")
    def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_blocks(batches, _BLOCK_BYTES):
            yield pa.array(
                classifier.network.probabilities(
                    _pool_features(texts, classifier.vectors)
                )
            )

    scored = docs.withColumn("score", predict_proba(sanitize_text(text)))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _sample_by_hash(df: DataFrame, sample_size: int) -> DataFrame:
    """Return the rows with the lowest id hashes. A conservative pre-filter avoids sorting most other rows."""
    fraction = (2 * sample_size + 100) / max(df.count(), 1)
    candidates = df.withColumn("draw", F.xxhash64("id")).filter(
        F.col("draw") / 2.0**64 + 0.5 <= fraction
    )
    return materialize(candidates.orderBy("draw", "id").limit(sample_size))


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the spelling and shape token ids of each word, and the word count of each text.

    The shape token also encodes whether the word repeats the previous one.
    """
    words, word_counts = split_words(texts)
    encoded = words.dictionary_encode()
    vocab_ids, (data, lengths) = encoded.indices.to_numpy(), to_bytes(
        encoded.dictionary
    )
    classes = _BYTE_CLASSES[data]
    is_run_start = classes != np.roll(classes, 1)
    is_run_start[lengths_to_offsets(lengths)[:-1]] = True
    spellings = (hash_lists(data, lengths) % SPELLING_BUCKETS).view(np.int64)
    shapes = (
        hash_lists(classes[is_run_start], list_sums(is_run_start, lengths))
        % (SHAPE_BUCKETS // 2)
    ).view(np.int64)
    is_repeat = vocab_ids == np.roll(vocab_ids, 1)
    is_repeat[lengths_to_offsets(word_counts)[:-1][word_counts > 0]] = False
    return (
        np.stack(
            [
                spellings[vocab_ids],
                (SPELLING_BUCKETS + 2 * shapes)[vocab_ids] + is_repeat,
            ]
        ),
        word_counts,
    )


def _pool_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return each text's mean spelling vector, mean shape vector, log word count and type-token ratio."""
    tokens, word_counts = _tokenize(texts)
    means = np.zeros((len(texts), 2, DIMENSIONS))
    type_token_ratios = np.zeros(len(texts))
    for row, (start, stop) in enumerate(
        pairwise(lengths_to_offsets(word_counts).tolist())
    ):
        if start < stop:
            unique_tokens, token_counts = np.unique(
                tokens[:, start:stop], return_counts=True
            )
            weights = (token_counts / (stop - start)).astype(np.float32)
            embeddings = vectors.take(unique_tokens, axis=0)
            split = unique_tokens.searchsorted(SPELLING_BUCKETS)
            means[row], type_token_ratios[row] = (
                weights[:split] @ embeddings[:split],
                weights[split:] @ embeddings[split:],
            ), split / (stop - start)
    return np.column_stack(
        [means.reshape(len(texts), -1), np.log1p(word_counts), type_token_ratios]
    ).astype(np.float32)
