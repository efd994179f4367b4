"""Pack tokenized documents into fixed-capacity training sequences with little padding and no unnecessary splits."""

import string
import struct
from collections import Counter
from collections.abc import Iterator
from pathlib import Path
from unicodedata import is_normalized

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from feedmart.llm.batches import ID_TYPE, slice_by_weight, to_bytes
from feedmart.llm.frames import column, small_batches, sanitize_text
from feedmart.llm.linear_grouping import Layout, PackingConfig, plan_layouts
from feedmart.operators.copies import get_shuffle_partitions
from feedmart.operators.joins import broadcast_if_small
from feedmart.operators.per_key import count_by_key
from feedmart.scratch import create_local_df, materialize

_BLOCK_BYTES = 1 << 21
_CACHED_WORDS = 650_000
_CACHED_WORD_BYTES = 64
_PUNCTUATION = string.punctuation.encode()
_SLOT_SCHEMA = StructType(
    [
        StructField(name, LongType())
        for name in ("length", "first", "end", "repeats", "sequence_id", "offset")
    ]
)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int = PackingConfig.capacity,
    by_word: bool = False,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split texts over ``capacity`` into full chunks and a remainder.

    Returns the key, ``piece``, ``start``, ``length`` and ``ids`` (the chunk's token ids as ``ID_TYPE`` bytes).
    A null or empty text produces one chunk containing only the EOS token. Every row is chunked, even if its id
    is null or duplicated. Other columns are not read, and empty input produces empty output.

    ``by_word`` caches token ids so each task encodes a repeated word only once. It requires a tokenizer that
    discards whitespace and splits between letters and punctuation.
    """
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    if by_word:
        _WordTokenCache(Tokenizer.from_str(tokenizer_json)).verify()
    eos_bytes = _as_bytes([eos_id])
    bytes_per_id = ID_TYPE.itemsize

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A reused worker's Arrow pool retains memory freed by earlier tasks, which the word cache cannot use.
        pa.default_memory_pool().release_unused()
        cache = _WordTokenCache(Tokenizer.from_str(tokenizer_json))
        encode = cache.encode if by_word else cache.encode_whole
        for batch in batches:
            for block in slice_by_weight(to_bytes(batch["text"])[1], _BLOCK_BYTES):
                encoded = (
                    encode(doc) + eos_bytes
                    for doc in batch["text"][block].cast(pa.large_binary()).to_pylist()
                )
                records = [
                    (row, chunk, ids[offset : offset + capacity * bytes_per_id])
                    for row, ids in enumerate(encoded, block.start)
                    for chunk, offset in enumerate(
                        range(0, len(ids), capacity * bytes_per_id)
                    )
                ]
                rows, chunks, ids = map(pa.array, zip(*records, strict=True))
                yield pa.record_batch(
                    [batch["id"].take(rows), chunks.cast(pa.int32()), ids],
                    ["id", "piece", "ids"],
                )

    texts = docs.select(column(key).alias("id"), sanitize_text(text).alias("text"))
    return texts.mapInArrow(
        tokenize_batches, f"{texts.select('id').schema.toDDL()}, piece int, ids binary"
    ).select(
        F.col("id").alias(key),
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.length("ids") / bytes_per_id).cast("long").alias("length"),
        "ids",
    )


def pack(chunks: DataFrame, config: PackingConfig = PackingConfig()) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``. Fails unless every ``length`` is from 1 to the capacity.

    The packing plan is computed from the length histogram of the whole table. Each chunk is mapped to a slot by
    its rank among chunks of the same length. Sequences are numbered from 0 and have no gaps. Duplicate rows get
    separate slots. Existing columns with the output names are overwritten, and empty input produces empty output.
    """
    input_df = chunks.drop("sequence_id", "offset")
    row = F.struct(*map(column, input_df.columns))
    salt = F.pmod(F.xxhash64(row.cast("string")), F.lit(get_shuffle_partitions(chunks)))
    rows = input_df.select(
        row.alias("row"),
        F.col("length").cast("long").alias("length"),
        salt.alias("lane"),
    )
    with small_batches(chunks.sparkSession):
        rows = materialize(rows)
    bucket_sizes = materialize(count_by_key(rows, ["length", "lane"]))
    # At most `capacity` distinct lengths are valid, so collecting one extra is enough to fail on invalid input.
    histogram = dict(
        bucket_sizes.groupBy("length").agg(F.sum("cnt")).take(config.capacity + 1)
    )
    slots = create_local_df(
        chunks.sparkSession, _iter_slots(plan_layouts(histogram, config)), _SLOT_SCHEMA
    )

    bucket_offset = F.sum("cnt").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("cnt")
    rank_in_bucket = (
        F.row_number().over(
            Window.partitionBy("length", "lane").orderBy(F.col("row").cast("string"))
        )
        - 1
    )
    offsets_df = bucket_sizes.select("length", "lane", bucket_offset.alias("before"))
    ranked = rows.withColumn("in_lane", rank_in_bucket).join(
        offsets_df, ["length", "lane"]
    )
    rank = F.col("before") + F.col("in_lane")
    packed = ranked.join(broadcast_if_small(slots), "length").filter(
        (rank >= F.col("first")) & (rank < F.col("end"))
    )
    return packed.withColumn("place", rank - F.col("first")).select(
        "row.*",
        F.expr("sequence_id + place div repeats").alias("sequence_id"),
        F.expr("`offset` + place % repeats * length").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per ``sequence_id``, with its token ``ids`` and chunk ``offsets``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = packed.groupBy("sequence_id").agg(chunks)
    return sequences.select(
        "sequence_id",
        concatenated.alias("ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _iter_slots(layouts: list[Layout]) -> Iterator[tuple[int, ...]]:
    """Yield a slot per layout item, with the rank range it covers and its starting sequence id and offset."""
    next_rank, sequence_id = Counter(), 0
    for layout in layouts:
        offset = 0
        for length, repeats in layout.items:
            yield length, next_rank[length], next_rank[
                length
            ] + repeats * layout.bins, repeats, sequence_id, offset
            next_rank[length] += repeats * layout.bins
            offset += repeats * length
        sequence_id += layout.bins


class _WordTokenCache(dict):
    """Cache mapping words to their token ids as bytes. Cleared when full.

    Alphabetic words go directly to the tokenizer's model, bypassing its expensive normalizer and pre-tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        self.tokenize_word = tokenizer.model.tokenize
        self.spelling = _CharNormalizationMap(tokenizer)

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def encode_whole(self, text: bytes) -> bytes:
        return _as_bytes(
            self.tokenizer.encode(text.decode(), add_special_tokens=False).ids
        )

    def verify(self) -> None:
        sample = "Two  Lines,\nof TEXT... it's café no. 12!".encode()
        has_preprocessing = (
            self.tokenizer.normalizer is not None
            and self.tokenizer.pre_tokenizer is not None
        )
        if not has_preprocessing or self.encode(sample) != self.encode_whole(sample):
            raise ValueError("this tokenizer does not encode a text word by word")

    def __missing__(self, word: bytes) -> bytes:
        stripped = word.rstrip(_PUNCTUATION)
        decoded = stripped.decode()
        normalized = (
            decoded.translate(self.spelling)
            if decoded.isalpha() and is_normalized("NFC", decoded)
            else " "
        )
        if " " in normalized:
            ids = self.encode_whole(word)
        elif stripped != word:
            ids = self[stripped] + self[word[len(stripped) :]]
        else:
            ids = _as_bytes([token.id for token in self.tokenize_word(normalized)])
        if len(self) >= _CACHED_WORDS:
            self.clear()
        if len(word) <= _CACHED_WORD_BYTES:
            self[word] = ids
        return ids


class _CharNormalizationMap(dict):
    """Map each code point to its normalized form, or to a space if the tokenizer splits words on it."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer

    def __missing__(self, code_point: int) -> str:
        normalized = self.tokenizer.normalizer.normalize_str(f"a{chr(code_point)}a")
        (first, _), *rest = self.tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        return self.setdefault(code_point, " " if rest else first[1:-1])


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
