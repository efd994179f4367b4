"""Byte-level BPE encoding and decoding with a given vocabulary.

No shuffle is needed: each task applies the merges to the distinct words in each block of its documents.
"""

from collections.abc import Iterable, Iterator
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from feedmart.llm.batches import (
    ID_TYPE,
    to_list_array,
    from_bytes,
    list_sums,
    lengths_to_offsets,
    iter_text_blocks,
    to_bytes,
)
from feedmart.llm.frames import column, sanitize_text, with_struct_fields
from feedmart.llm.merge_replay import Vocabulary, replay_merges

# Pre-tokenize into English contractions and runs of letters, digits, symbols or whitespace. Merges never cross these words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Words are deduplicated per block. Replaying merges needs about 50 bytes of memory per byte of distinct words.
BLOCK_BYTES = 18 << 20
_REPLAY_BYTES = 2 << 20
_STEP_BYTES = 1 << 20


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Tokenize the text into ``token_ids``. In each word, the lowest-ranked pair is merged first, leftmost on ties.

    There are no special tokens. Null or empty text produces no ids, and long text is not truncated. No other
    column is read, so duplicate rows get identical results. An existing ``token_ids`` column is overwritten.
    Empty input produces an empty result.
    """

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_blocks(batches, BLOCK_BYTES):
            yield from encode_block(texts, vocabulary)

    return docs.withColumn("token_ids", encode_udf(sanitize_text(text_col)))


def decode(
    docs: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into the binary column ``decoded``. Nulls produce no bytes; an unknown id fails the job."""
    decode_udf = F.arrow_udf(
        lambda token_ids: decode_block(token_ids, vocabulary), "binary"
    )
    return docs.withColumn("decoded", decode_udf(column(ids_col)))


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Encode and then decode in one Python worker, adding ``ids`` (as ``ID_TYPE`` bytes) and ``decoded``."""

    @F.arrow_udf("ids binary, decoded binary")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_blocks(batches, BLOCK_BYTES):
            for token_ids in encode_block(texts, vocabulary):
                id_bytes = from_bytes(
                    token_ids.flatten().to_numpy().astype(ID_TYPE),
                    token_ids.value_lengths().to_numpy(),
                )
                yield pa.StructArray.from_arrays(
                    [id_bytes, decode_block(token_ids, vocabulary)], ["ids", "decoded"]
                )

    return with_struct_fields(docs, round_trip_udf(sanitize_text(text_col)))


def decode_block(token_ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    data, lengths = to_bytes(vocabulary.tokens.take(token_ids.flatten()).fill_null(b""))
    return from_bytes(
        data, list_sums(lengths, token_ids.value_lengths().fill_null(0).to_numpy())
    )


def encode_block(texts: pa.Array, vocabulary: Vocabulary) -> Iterator[pa.ListArray]:
    """Yield the token ids of the texts in chunks, preserving input order."""
    segments, counts = zip(
        *map(_split_segments, iter_text_blocks([texts], _STEP_BYTES)), strict=True
    )
    dict_encoded = pa.chunked_array(segments).dictionary_encode()
    words = pa.array(
        _pretokenize(dict_encoded.chunk(0).dictionary.to_pylist()),
        pa.list_(pa.string()),
    )
    segment_token_ids = _concat_lists(
        _encode_words(words.flatten(), vocabulary), words.value_lengths().to_numpy()
    )
    for chunk, segments_per_text in zip(dict_encoded.chunks, counts, strict=True):
        yield _concat_lists(segment_token_ids.take(chunk.indices), segments_per_text)


def _split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split where a space or newline follows a visible ASCII character. Return the segments and their count per text.

    ``SPLIT_PATTERN`` never matches or looks across these boundaries, so it only needs to run on distinct segments.
    """
    data, lengths = to_bytes(texts)
    offsets = lengths_to_offsets(lengths)
    previous = data[:-1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        ((data[1:] == ord(" ")) | (data[1:] == ord("\n")))
        & (previous > 0x20)
        & (previous < 0x7F)
    )
    is_boundary[offsets] = False
    split_offsets = np.flatnonzero(is_boundary)
    insert_indices = np.searchsorted(split_offsets, offsets)
    return (
        from_bytes(
            data, np.diff(np.insert(split_offsets, insert_indices, offsets))
        ).cast(pa.string()),
        np.diff(insert_indices) + 1,
    )


def _pretokenize(segments: Iterable[str]) -> Iterator[list[str]]:
    """Yield the matches of ``SPLIT_PATTERN`` in each segment.

    The regex package supports new Unicode letters before tokenizer libraries do. Segments with a code point
    unassigned in Python's Unicode database therefore fall back to the slower engine in the tokenizers package.
    """
    find_words = regex.compile(SPLIT_PATTERN).findall
    find_spans = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
    for segment in segments:
        if (
            segment.isascii()
            or segment.isprintable()
            or "Cn" not in map(category, segment)
        ):
            yield find_words(segment)
        else:
            yield [word for word, _ in find_spans(segment)]


def _encode_words(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return each word's token ids. A word in the vocabulary maps to its token, even if merges would not produce it."""
    dict_encoded = words.cast(pa.binary()).dictionary_encode()
    vocab_size = len(vocabulary.tokens)
    lookup_indices = (
        pc.index_in(dict_encoded.dictionary, vocabulary.tokens)
        .fill_null(-1)
        .to_numpy()
        .copy()
    )
    oov_words = dict_encoded.dictionary.filter(lookup_indices < 0)
    lookup_indices[lookup_indices < 0] = vocab_size + np.arange(len(oov_words))
    vocab_token_ids = to_list_array(
        np.arange(vocab_size, dtype=np.int32), np.ones(vocab_size, int)
    )
    oov_token_ids = (
        to_list_array(*replay_merges(*to_bytes(block), vocabulary))
        for block in iter_text_blocks([oov_words], _REPLAY_BYTES)
    )
    return pa.concat_arrays([vocab_token_ids, *oov_token_ids]).take(
        lookup_indices[dict_encoded.indices.to_numpy()]
    )


def _concat_lists(lists: pa.ListArray, group_sizes: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive lists in groups of the given sizes."""
    return to_list_array(
        lists.flatten(), list_sums(lists.value_lengths().to_numpy(), group_sizes)
    )
