"""Rule-based quality filtering: text statistics and per-host boilerplate removal.

Uses only built-in Spark functions. Line frequencies are counted by shuffling hashes rather than text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.frames import (
    WHITE_SPACE,
    WORD,
    join_on_row_key,
    evaluate_once,
    column,
    positions,
    row_key,
    salted_join,
    sanitize_text,
    with_struct_fields,
)
from feedmart.operators.columns import with_columns_evaluated_once
from feedmart.operators.joins import MAX_BROADCAST_ROWS
from feedmart.operators.per_key import count_by_key
from feedmart.scratch import materialize

SYMBOL = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    A line is boilerplate if it appears in more than ``line_documents`` of a host's documents, regardless of host
    size. Lines of at most ``short_line_words`` words, such as the end of a wrapped sentence, repeat by chance, so
    they must also appear in more than ``line_share`` of those documents. A text fails if it has fewer than
    ``min_words`` words, or if more than ``repeat_percent`` of its words are in repeated n-grams of length
    ``window_words``. It is flagged as ``depleted`` if boilerplate removal leaves fewer than ``min_words`` words,
    or less than ``left_percent`` of the original count.
    """

    line_documents: int = 3
    line_share: float = 0.01
    min_words: int = 10
    window_words: int = 5
    repeat_percent: int = 20
    left_percent: int = 20
    short_line_words: int = 2


def assess(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    key: str = "doc_id",
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Add the fields of ``text_statistics``, followed by ``base_failed``, ``n_removed_lines``, ``n_words_left``,
    ``depleted``, ``kept`` and ``clean_text`` (the text with boilerplate removed).

    Lines are compared after normalising case, whitespace and digits; blank lines are never removed. Duplicate
    documents count once, so duplication alone does not make a text boilerplate. Null hosts are grouped as one
    host. Null or empty texts have no words and fail; long texts are not truncated. Null ids and duplicate rows
    are assessed normally. Existing columns with the output names are overwritten. Empty input produces empty
    output.
    """
    assessed = _assess_documents(docs, limits, key, text, host)
    added_cols = assessed.drop("document").columns
    input_cols = [
        F.col("document")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    ]
    return assessed.select(*input_cols, *added_cols)


def clean(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    key: str = "doc_id",
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Return the rows that pass ``assess``, with the input columns only and boilerplate removed from the text."""
    output_cols = [
        (F.col("clean_text") if name == text else F.col("document")[name]).alias(name)
        for name in docs.columns
    ]
    return (
        _assess_documents(docs, limits, key, text, host)
        .filter("kept")
        .select(*output_cols)
    )


def text_statistics(
    text: Column, ngram_size: int = QualityThresholds.window_words
) -> Column:
    """Return a struct of counts for a non-null text.

    The fields are ``n_words``, ``word_chars`` (total word length), ``n_symbols``, ``n_dup_lines`` (non-blank
    lines that duplicate an earlier line) and ``n_repeat_words`` (words covered by a repeated n-gram).
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def compute_counts(words: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_dup_lines": evaluate_once(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words, ngram_size),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    return evaluate_once(F.regexp_extract_all(text, F.lit(WORD), 0), compute_counts)


def _assess_documents(
    docs: DataFrame, limits: QualityThresholds, key: str, text: str, host: str
) -> DataFrame:
    """Return each input row as a ``document`` struct, alongside the columns that ``assess`` adds."""
    keyed_docs = docs.select(
        F.struct(*map(column, docs.columns)).alias("document"),
        row_key(key, text, host).alias("row"),
        F.xxhash64(column(host)).alias("host"),
        sanitize_text(text).alias("text"),
    )
    removals = _find_boilerplate_lines(keyed_docs, limits)
    with_stats = with_columns_evaluated_once(
        keyed_docs, counts=text_statistics(F.col("text"), limits.window_words)
    )
    joined = join_on_row_key(
        with_struct_fields(with_stats, F.col("counts")), F.col("row"), removals
    )

    n_words = F.col("n_words")
    original_text = F.col("document")[text]
    n_remaining = n_words - F.coalesce("removed_words", F.lit(0))
    failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.repeat_percent * n_words
    )
    too_few_remaining = (n_remaining < n_words) & (
        (n_remaining < limits.min_words)
        | (100 * n_remaining < limits.left_percent * n_words)
    )
    result_cols = {
        "base_failed": failed,
        "n_removed_lines": F.coalesce(F.array_size("removed"), F.lit(0)).cast("long"),
        "n_words_left": n_remaining,
        "depleted": too_few_remaining,
        "kept": ~failed & ~too_few_remaining,
        "clean_text": F.when(F.col("removed").isNull(), original_text).otherwise(
            _remove_lines(original_text, F.col("removed"))
        ),
    }
    return joined.withColumns(result_cols).drop(
        "row", "host", "text", "counts", "removed", "removed_words"
    )


def _find_boilerplate_lines(
    keyed_docs: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """For each row with boilerplate, return the line indices to drop (``removed``) and their total word count."""
    hashed = materialize(
        keyed_docs.select(
            "row",
            "host",
            F.transform(F.split("text", "\n"), _summarise_line).alias("lines"),
        )
    )
    non_blank_lines = F.filter("lines", lambda line: line["words"] > 0)
    documents = hashed.withColumn("content", F.xxhash64(non_blank_lines))
    lines = (
        documents.select(
            "row", "host", "content", F.posexplode("lines").alias("number", "summary")
        )
        .select(
            "row",
            "content",
            "number",
            "summary.words",
            F.struct("host", "summary.hash").alias("line"),
        )
        .filter(F.col("words") > 0)
    )

    grouped_by_line = count_by_key(lines, ["line", "words", "content"]).groupBy(
        "line", "words"
    )
    line_counts = grouped_by_line.agg(
        F.count("*").alias("documents"), F.sum("cnt").alias("uses")
    )
    frequent_lines = line_counts.filter(
        F.col("documents") > limits.line_documents
    ).withColumn("host", F.col("line.host"))
    host_counts = materialize(
        count_by_key(
            documents.select("host", "content").distinct(), ["host"], "host_documents"
        )
    )
    boilerplate = salted_join(
        frequent_lines, host_counts, "host", "host_documents", "line"
    ).filter(
        (F.col("words") > limits.short_line_words)
        | (F.col("documents") > limits.line_share * F.col("host_documents"))
    )
    boilerplate = materialize(boilerplate.select("line", "uses"))

    matched_lines = (
        salted_join(lines, boilerplate, "line", "uses", "row")
        .select("row", "number", "words")
        .distinct()
    )
    removals = matched_lines.groupBy("row").agg(
        F.collect_list("number").alias("removed"), F.sum("words").alias("removed_words")
    )
    n_removed_lines = boilerplate.agg(F.sum("uses")).first()[0] or 0
    return (
        F.broadcast(materialize(removals))
        if n_removed_lines <= MAX_BROADCAST_ROWS
        else removals
    )


def _summarise_line(line: Column) -> Column:
    def build_summary(words: Column) -> Column:
        normalised = F.regexp_replace(F.lower(F.concat_ws(" ", words)), "[0-9]+", "0")
        return F.struct(
            F.xxhash64(normalised).alias("hash"), F.size(words).alias("words")
        )

    return evaluate_once(F.array_remove(F.split(line, WHITE_SPACE), ""), build_summary)


def _remove_lines(text: Column, line_indices: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(positions(F.size(lines)), line_indices), lambda i: lines[i]
        )

    return F.concat_ws("\n", evaluate_once(F.split(text, "\n"), filter_lines))


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by repeated n-grams.

    A hash check rules out most texts. For the rest, sorting the n-grams themselves gives an exact count.
    """
    starts = positions(F.size(words) - ngram_size + 1)
    hashes = F.transform(
        starts,
        lambda start: F.xxhash64(
            *(words[start + offset] for offset in range(ngram_size))
        ),
    )
    ngrams = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", F.slice(words, start + 1, ngram_size)).alias("words"),
            start.alias("start"),
        ),
    )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                F.get(sorted_ngrams, i - 1)["words"],
                F.get(sorted_ngrams, i + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        increments = F.transform(
            repeat_starts,
            lambda start, i: F.least(
                F.lit(ngram_size), start - F.get(repeat_starts, i - 1)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    return F.when(
        evaluate_once(hashes, _count_duplicates) > 0,
        evaluate_once(
            evaluate_once(F.sort_array(ngrams), find_repeat_starts), count_covered_words
        ),
    ).otherwise(0)
