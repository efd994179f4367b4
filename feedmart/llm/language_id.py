"""Span-level language identification for mixed-language text.

A word's script determines its candidate languages, which are then scored using character n-grams.
Viterbi decoding assigns the best language to each word, with a penalty for every language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.batches import (
    to_list_array,
    hash_lists,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    find_run_starts,
    iter_text_blocks,
)
from feedmart.llm.frames import column, sanitize_text, with_struct_fields
from feedmart.llm.scripts import N_SCRIPTS, Words, find_words, build_script_table
from feedmart.llm.totals import aggregate_count_array

UNDETERMINED = "und"
MAX_LANGUAGES = 256
SWITCH_PENALTY = 20.0
MIN_SCRIPT_SHARE = 0.01

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
_NGRAM_ORDERS = 3
# Smoothing weight of the distribution pooled over all languages. It bounds the influence of any single n-gram.
_POOLED_SHARE = 0.01
_BLOCK_BYTES = 3 << 20
_RESULT_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start long, end long, lang string, score double>>"


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language log probabilities of hashed n-grams, and the scripts each language is a candidate for."""

    languages: list[str]
    log_probabilities: np.ndarray
    candidates: np.ndarray


def fit_profiles(
    docs_df: DataFrame,
    min_script_share: float = MIN_SCRIPT_SHARE,
    text: str = "text",
    lang: str = "lang",
) -> LanguageProfiles:
    """Fit profiles on all labelled rows. Raise ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.

    A language is a candidate for scripts that cover at least ``min_script_share`` of its words, and for scripts
    with no other candidate. Duplicate rows are all counted. Languages whose texts have no letters are skipped.
    """
    labelled_df = docs_df.select(
        sanitize_text(text).alias("text"), column(lang).cast("string").alias("lang")
    )
    labelled_df = labelled_df.filter(F.col("lang").isNotNull())
    languages = sorted(
        row.lang
        for row in labelled_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"cannot learn more than {MAX_LANGUAGES} languages")
    scripts = build_script_table()

    def update_counts(table: np.ndarray, batch: pa.RecordBatch) -> None:
        for language in batch["lang"].unique().to_pylist():
            for texts in iter_text_blocks(
                [batch["text"].filter(pc.equal(batch["lang"], language))], _BLOCK_BYTES
            ):
                _count_words(
                    table[languages.index(language)], find_words(texts, scripts)
                )

    counts = aggregate_count_array(
        labelled_df, (len(languages), _BUCKETS + N_SCRIPTS), update_counts
    )
    fitted_indices = np.flatnonzero(counts.any(axis=1))
    ngram_probs, script_shares = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts[fitted_indices], [_BUCKETS])
    )
    pooled_probs = (ngram_probs.sum(axis=0) + 1 / _BUCKETS) / (len(fitted_indices) + 1)
    candidates = script_shares >= min_script_share
    return LanguageProfiles(
        [languages[index] for index in fitted_indices],
        np.log((1 - _POOLED_SHARE) * ngram_probs + _POOLED_SHARE * pooled_probs).astype(
            np.float32
        ),
        candidates | ~candidates.any(axis=0),
    )


def identify_language(
    docs_df: DataFrame,
    profiles: LanguageProfiles,
    switch_penalty: float = SWITCH_PENALTY,
    text: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and ``lang_spans``, an array of ``(start, end, lang, score)``.

    Span offsets are in code points, from the first letter to one past the last. A span's score is the probability
    of its language. The prediction is the language covering the most letters, with ties broken by name. Its score
    is the sum of its span scores, each weighted by the span's share of the text's letters. Null texts and texts
    without letters get ``und`` with score 0, as do all texts if ``profiles`` has no languages.

    Long texts are not truncated. Only the text column is read, so duplicate rows get identical results.
    Existing output columns are overwritten; empty input gives empty output.
    """
    scripts = build_script_table()
    block_bytes = _BLOCK_BYTES * 8 // max(8, len(profiles.languages))

    @F.arrow_udf(_RESULT_SCHEMA)
    def predict_languages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_blocks(batches, block_bytes):
            yield _identify_block(find_words(texts, scripts), profiles, switch_penalty)

    undetermined = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(
        f"struct<{_RESULT_SCHEMA}>"
    )
    return with_struct_fields(
        docs_df,
        predict_languages(sanitize_text(text)) if profiles.languages else undetermined,
    )


def viterbi(
    scores: np.ndarray, words_per_text: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the best language for each word, given ``scores[language, word]``. Ties favour not switching.

    Decoding is vectorized across texts. Words are reordered by position, longest text first, so each step
    operates on one contiguous slice covering the texts that still have words left.
    """
    steps = concat_ranges(0, words_per_text)
    active_counts = np.bincount(steps)
    step_starts = lengths_to_offsets(active_counts)
    inverse_order = step_starts[steps] + np.repeat(
        np.argsort(np.argsort(-words_per_text, kind="stable")), words_per_text
    )
    order = np.empty_like(inverse_order)
    order[inverse_order] = np.arange(len(inverse_order))
    transitions = list(
        zip(
            step_starts[:-2].tolist(),
            step_starts[1:-1].tolist(),
            active_counts[1:].tolist(),
            strict=True,
        )
    )

    path_scores = scores.take(order, axis=1)
    for prev_start, start, count in transitions:
        previous = path_scores[:, prev_start : prev_start + count]
        path_scores[:, start : start + count] += np.maximum(
            previous - np.maximum.reduce(previous), -penalty
        )

    labels = path_scores.argmax(axis=0)
    no_switch = path_scores - path_scores.max(axis=0) >= -penalty
    columns = np.arange(len(inverse_order))
    for prev_start, start, count in reversed(transitions):
        next_labels = labels[start : start + count]
        previous = slice(prev_start, prev_start + count)
        np.copyto(
            labels[previous],
            next_labels,
            where=no_switch[next_labels, columns[previous]],
        )
    return labels[inverse_order]


def _extract_features(words: Words) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the hash buckets of each vocabulary entry and of the 1-, 2- and 3-grams around each of its letters."""
    code_points = words.entry_points.astype(np.uint64)
    offsets = lengths_to_offsets(words.entry_lengths)
    prev_points = np.roll(code_points, 1)
    next_points = np.roll(code_points, -1)
    prev_points[offsets[:-1]] = next_points[offsets[1:] - 1] = ord(" ")
    bigrams = prev_points << 21 | code_points
    word_buckets, *ngram_buckets = (
        (values * np.uint64(0x9E3779B97F4A7C15) >> (64 - _BUCKET_BITS)).view(np.int64)
        for values in (
            hash_lists(words.entry_points, words.entry_lengths),
            code_points,
            bigrams,
            bigrams << 21 | next_points,
        )
    )
    return word_buckets, ngram_buckets


def _count_words(counts: np.ndarray, words: Words) -> None:
    frequencies = np.bincount(words.entry)
    word_buckets, ngram_buckets = _extract_features(words)
    np.add.at(counts, word_buckets, frequencies)
    np.add.at(counts[_BUCKETS:], words.entry_scripts, frequencies)
    for buckets in ngram_buckets:
        np.add.at(counts, buckets, np.repeat(frequencies, words.entry_lengths))


def _score_words(words: Words, profiles: LanguageProfiles) -> np.ndarray:
    """Return log likelihoods by language and word, averaged over the n-gram orders because they overlap."""
    word_buckets, ngram_buckets = _extract_features(words)
    starts = lengths_to_offsets(words.entry_lengths)[:-1]
    entry_scores = np.array(
        [
            log_p[word_buckets]
            + np.add.reduceat(sum(log_p[buckets] for buckets in ngram_buckets), starts)
            for log_p in profiles.log_probabilities
        ]
    )
    entry_scores[~profiles.candidates[:, words.entry_scripts]] = -np.inf
    return ((entry_scores - entry_scores.max(axis=0)) / _NGRAM_ORDERS).take(
        words.entry, axis=1
    )


def _identify_block(
    words: Words, profiles: LanguageProfiles, penalty: float
) -> pa.StructArray:
    languages = pa.array([*profiles.languages, UNDETERMINED])
    n_texts = len(words.per_text)
    scores = _score_words(words, profiles)
    lengths = words.entry_lengths[words.entry]
    text_indices = list_parent_indices(words.per_text)
    labels = viterbi(scores, words.per_text, penalty)

    first_words = find_run_starts(text_indices * len(languages) + labels)
    last_words = np.append(first_words, len(labels))[1:] - 1
    span_text_indices = text_indices[first_words]
    span_labels = labels[first_words]
    letter_counts = np.add.reduceat(lengths, first_words)
    span_scores = np.add.reduceat(scores, first_words, axis=1).astype(float)
    confidence = np.exp(
        span_scores[span_labels, np.arange(len(first_words))]
        - np.logaddexp.reduce(span_scores)
    )
    fields = [
        words.start[first_words],
        words.start[last_words] + lengths[last_words],
        languages.take(span_labels),
        confidence,
    ]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang", "score"])

    coverage = np.zeros((n_texts, len(languages)))
    np.add.at(coverage, (span_text_indices, span_labels), letter_counts)
    predicted = np.where(
        words.per_text > 0, coverage.argmax(axis=1), len(languages) - 1
    )
    weighted_counts = np.bincount(
        span_text_indices,
        letter_counts * confidence * (span_labels == predicted[span_text_indices]),
        n_texts,
    )
    score = weighted_counts / np.maximum(coverage.sum(axis=1), 1)
    fields = [
        languages.take(predicted),
        score,
        to_list_array(spans, np.bincount(span_text_indices, minlength=n_texts)),
    ]
    return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "lang_spans"])
