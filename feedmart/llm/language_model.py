"""Text scoring with count-based language models whose size can grow with the corpus.

A model tokenizes a text into items and sums their log probabilities. The most frequent items are sent to the
executors in a bounded lookup table, which also keeps hot keys out of the shuffle. Occurrences of all other
items are joined against the distributed model, so the scores are exact.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.concurrency import run_concurrently
from feedmart.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    split_words,
    iter_text_blocks,
)
from feedmart.llm.frames import (
    join_on_row_key,
    row_key,
    salted_join,
    stored,
    sanitize_text,
)
from feedmart.operators.per_key import count_by_key
from feedmart.scratch import materialize, get_shared_folder
from feedmart.sources import files

FREQUENT_ITEMS = 1 << 18
BLOCK_BYTES = 3 << 20

_MAX_FREQUENT_ITEM_LENGTH = 64

# Tokenizes a block of texts into one or more batches of items, each with the number of items per text.
Splitter = Callable[[pa.Array], Iterator[tuple[pa.Array, np.ndarray]]]


class CountModel(ABC):
    """Base class holding the training ``counts`` per ``item``. Null texts count as empty; duplicate rows all count."""

    def __init__(
        self, training_df: DataFrame, text: str, split: Splitter, item_type: str
    ) -> None:
        def count_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for texts in iter_text_blocks((batch[0] for batch in batches), BLOCK_BYTES):
                for items, _ in split(texts):
                    yield pa.record_batch(
                        pc.value_counts(items).flatten(), ["item", "count"]
                    )

        partial_counts_df = training_df.select(
            sanitize_text(text).alias("text")
        ).mapInArrow(count_items, f"item {item_type}, count long")
        self.counts = materialize(
            partial_counts_df.groupBy("item").agg(F.sum("count").alias("count"))
        )
        self.split, self.item_type = split, item_type

    @abstractmethod
    def evaluate(self, items_df: DataFrame) -> DataFrame:
        """Add the training ``count`` and log probability ``log10_p`` to distinct ``(item, uses)`` rows."""


class UnigramModel(CountModel):
    """A unigram model with additive smoothing over ASCII-lowercased words and an end-of-text token."""

    def __init__(
        self, training_df: DataFrame, smoothing: float = 0.1, text: str = "text"
    ) -> None:
        super().__init__(training_df, text, _split_words_with_eos, "string")
        n_tokens, self.n_distinct = self.counts.agg(
            F.sum("count"), F.count("*")
        ).first()
        self.n_tokens = n_tokens or 0
        self.smoothing = smoothing

    def evaluate(self, items_df: DataFrame) -> DataFrame:
        smoothed_total = self.n_tokens + self.smoothing * (self.n_distinct + 1)
        counts_df = items_df.join(self.counts, "item", "left").fillna({"count": 0})
        return counts_df.withColumn(
            "log10_p", F.log10((F.col("count") + self.smoothing) / smoothed_total)
        )


def score_texts(
    docs_df: DataFrame,
    models: Mapping[str, CountModel],
    max_frequent_items: int = FREQUENT_ITEMS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add a struct column named after each model, with ``n_items``, ``n_known`` (seen in training) and ``log10_p``.

    Null and empty texts are scored as just the end-of-text token, and long texts are not truncated. A model with
    no training data treats every item as unknown. Rows with null or duplicate ids are scored normally. Existing
    output columns are overwritten; empty input gives empty output. ``max_frequent_items`` affects performance only.
    """
    spark, names = docs_df.sparkSession, list(models)
    lookup_tables = run_concurrently(
        spark,
        *(
            lambda model=model: _collect_frequent_items(model, max_frequent_items)
            for model in models.values()
        ),
    )
    scorers = [
        (model.split, table)
        for model, table in zip(models.values(), lookup_tables, strict=True)
    ]
    types = (
        f"struct<n_items long, log10_p double, rare array<{model.item_type}>>"
        for model in models.values()
    )

    @F.arrow_udf(
        ", ".join(
            f"`{name}` {fields}" for name, fields in zip(names, types, strict=True)
        )
    )
    def compute_partial_scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_blocks(batches, BLOCK_BYTES):
            yield pa.StructArray.from_arrays(
                [_score_frequent(texts, *scorer) for scorer in scorers], names
            )

    scored_df = docs_df.select(
        row_key(key, text).alias("row"),
        compute_partial_scores(sanitize_text(text)).alias("scores"),
    )
    with files.own_folder(spark, get_shared_folder(spark)) as folder:
        partial_scores_df = stored(
            scored_df.dropDuplicates(["row"]), files.join(folder, "scores")
        )
        score_dfs = run_concurrently(
            spark,
            *(
                lambda name=name: _add_rare_item_scores(
                    partial_scores_df, name, models[name]
                )
                for name in names
            ),
        )
    return join_on_row_key(
        docs_df,
        row_key(key, text),
        reduce(lambda left, right: left.join(right, "row"), score_dfs),
    )


def _collect_frequent_items(model: CountModel, limit: int) -> pa.Table:
    short_items_df = model.counts.filter(
        F.octet_length(F.col("item").cast("string")) <= _MAX_FREQUENT_ITEM_LENGTH
    )
    # Use a count threshold to avoid sorting the items. A corpus of n items has fewer than sqrt(2n) distinct counts.
    histogram = (
        count_by_key(short_items_df, ["count"])
        .toArrow()
        .sort_by([("count", "descending")])
    )
    excluded_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["cnt"].to_numpy()) > limit
    ]
    frequent_df = short_items_df.filter(
        F.col("count") > int(excluded_counts.max(initial=0))
    ).withColumnRenamed("count", "uses")
    return (
        model.evaluate(frequent_df).select("item", "log10_p").toArrow().combine_chunks()
    )


def _score_frequent(
    texts: pa.Array, split: Splitter, frequent_items: pa.Table
) -> pa.StructArray:
    """Return each text's item count, the total log probability of its frequent items, and its ``rare`` items."""
    log10_p = np.append(frequent_items["log10_p"].to_numpy(), 0.0)
    n_items, n_rare = np.zeros((2, len(texts)), np.int64)
    sums, rare_items = np.zeros(len(texts)), []
    for items, counts in split(texts):
        lookup_indices = (
            pc.index_in(items, frequent_items["item"].cast(items.type))
            .fill_null(-1)
            .to_numpy()
        )
        rare_indices = np.flatnonzero(lookup_indices < 0)
        offsets = lengths_to_offsets(counts)
        sums[counts > 0] += np.add.reduceat(
            log10_p[lookup_indices], offsets[:-1][counts > 0]
        )
        n_items += counts
        n_rare += np.diff(np.searchsorted(rare_indices, offsets))
        rare_items.append(items.take(rare_indices))
    fields = [n_items, sums, to_list_array(pa.concat_arrays(rare_items), n_rare)]
    return pa.StructArray.from_arrays(fields, ["n_items", "log10_p", "rare"])


def _add_rare_item_scores(
    partial_scores_df: DataFrame, name: str, model: CountModel
) -> DataFrame:
    model_scores = F.col("scores")[name]
    occurrences_df = partial_scores_df.select(
        "row", F.explode(model_scores["rare"]).alias("item")
    )
    item_scores_df = materialize(
        model.evaluate(count_by_key(occurrences_df, ["item"], "uses"))
    )
    rare_scores_df = salted_join(
        occurrences_df, item_scores_df, "item", "uses", "row"
    ).select(
        "row",
        F.lit(0).alias("n_items"),
        (F.col("count") == 0).cast("long").alias("n_unknown"),
        "log10_p",
    )
    combined_df = rare_scores_df.union(
        partial_scores_df.select(
            "row", model_scores["n_items"], F.lit(0), model_scores["log10_p"]
        )
    )
    totals = F.struct(
        F.sum("n_items").alias("n_items"),
        (F.sum("n_items") - F.sum("n_unknown")).alias("n_known"),
        F.sum("log10_p").alias("log10_p"),
    )
    return materialize(combined_df.groupBy("row").agg(totals.alias(name)))


def _split_words_with_eos(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield the ASCII-lowercased words, then one empty string per text as its end-of-text token."""
    yield split_words(pc.ascii_lower(texts))
    yield pa.array([""] * len(texts), texts.type), np.ones(len(texts), np.int64)
