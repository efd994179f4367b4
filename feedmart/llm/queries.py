"""Queries that take ``(spark, folder)`` and run each corpus operator on the full tables of a dataset folder.

Results contain counts, flags and digests instead of the texts, spans and token ids that the operators
return, so two runs over a large corpus are cheap to compare.
"""

import math
import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.concurrency import run_concurrently
from feedmart.llm import (
    bpe,
    chat,
    exact_dedup,
    language_id,
    near_dedup,
    packing,
    pii,
    quality_rules,
)
from feedmart.llm.batches import ID_TYPE
from feedmart.llm.context_tree import ContextTreeModel
from feedmart.llm.frames import sanitize_text
from feedmart.llm.language_model import UnigramModel, score_texts
from feedmart.llm.merge_replay import Vocabulary
from feedmart.llm.minhash import SimilarityConfig
from feedmart.llm.quality_classifier import classify, fit_classifier
from feedmart.sources import files

# Tokenizer files under $TOKENIZER_DIR, and the end-of-document token id used for packing.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1

# File sizes to repartition: from the smallest that justifies a shuffle up to a typical row group size.
_REPARTITION_BYTES_RANGE = (4 << 20, 128 << 20)


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table. Repartition a single file that may be one row group, to avoid running on one core."""
    df = spark.read.parquet(files.join(folder, f"{name}.parquet"))
    if (
        len(df.inputFiles()) == 1
        and not df.filter(
            F.col("_metadata.file_size").between(*_REPARTITION_BYTES_RANGE)
        ).isEmpty()
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def is_held_out(n_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to the holdout fold, one of ``n_folds``. Null ids are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == 0, F.lit(True)
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a context tree and a unigram baseline, with a 10% holdout."""
    docs = read_table(spark, folder)
    train_docs = docs.filter(~is_held_out(10))
    unigram, tree = run_concurrently(
        spark, lambda: UnigramModel(train_docs), lambda: ContextTreeModel(train_docs)
    )
    return score_texts(docs, {"words": unigram, "bytes": tree}).select(
        "doc_id",
        is_held_out(10).alias("held_out"),
        F.col("words.n_items").alias("n_tokens"),
        "words.n_known",
        F.lit(unigram.n_tokens).cast("long").alias("train_tokens"),
        F.col("words.log10_p").alias("base_score"),
        F.col("bytes.log10_p").alias("score"),
        (-math.log2(10) * F.col("bytes.log10_p") / F.col("bytes.n_items")).alias(
            "bits_per_byte"
        ),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near duplicates at a Jaccard threshold of 0.8 on word bigrams, marking the smallest id as kept."""
    marked = near_dedup.mark_near_duplicates(
        read_table(spark, folder), SimilarityConfig(shingle_words=2)
    )
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded text."""
    vocabulary = Vocabulary.from_rank_file(_get_tokenizer_path(RANK_FILE))
    return bpe.encode_and_decode(read_table(spark, folder), vocabulary).select(
        "doc_id",
        (F.length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format each conversation and return digests of the turns and loss text recovered from the result."""
    return chat.audit_conversations(
        chat.format_conversations(turns, chat.compile_default_template())
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language and number of monolingual spans, with a 20% holdout."""
    docs = read_table(spark, folder)
    predictions = language_id.identify_language(
        docs, language_id.fit_profiles(docs.filter(~is_held_out(5)))
    )
    n_spans = F.size("lang_spans").alias("n_spans")
    return predictions.select(
        "doc_id", is_held_out(5).alias("held_out"), "lang_pred", "score", n_spans
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in each document: counts and a digest of the four base kinds, and all spans."""
    kinds = dict.fromkeys(recognizer.kind for recognizer in pii.RECOGNIZERS)
    base_names = [recognizer.name for recognizer in pii.BASE_RECOGNIZERS]

    def filter_spans(field: str, value: str) -> Column:
        return F.filter("pii_spans", lambda span: span[field] == value)

    def format_spans(field: str, values: list[str]) -> Column:
        spans = F.concat(*(filter_spans(field, value) for value in values))
        labels = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.concat_ws(",", F.array_distinct(labels))

    return pii.find_personal_data(read_table(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_spans("recognizer", name)).cast("long").alias(f"n_{name}")
            for name in base_names
        ),
        F.sha2(format_spans("recognizer", base_names), 256).alias("base_sha256"),
        format_spans("kind", list(kinds)).alias("spans"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the largest id in each group as kept."""
    digest = F.sha2(
        F.translate(sanitize_text("text"), ascii_uppercase, ascii_lowercase), 256
    )
    marked = exact_dedup.mark_exact_duplicates(
        read_table(spark, folder).withColumn("text_sha256", digest)
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_DUPLICATES_SQL = f"""
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
           doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, sha256(lowered) AS text_sha256
    FROM (SELECT doc_id, translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS lowered
          FROM documents)
    WINDOW same AS (PARTITION BY lowered)
"""


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being labelled high quality, with 20% of the labels held out."""
    docs = read_table(spark, folder)
    labels = read_table(spark, folder, "labels")
    scored = classify(docs, fit_classifier(docs, labels.filter(~is_held_out(5))))
    return scored.select(
        "doc_id", is_held_out(5).alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and quality check results, before and after boilerplate removal."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assessed = quality_rules.assess(read_table(spark, folder))
    return assessed.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_words_left",
        "depleted",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in packed training sequences of 4,096 tokens."""
    return packing_manifest(read_table(spark, folder))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack documents, replacing each chunk's token ids with a checksum to avoid shuffling tokens."""
    chunks = packing.tokenize_and_chunk(
        docs, _get_tokenizer_path(PACKING_TOKENIZER), END_ID, by_word=True
    )
    return packing.pack(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def _get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
