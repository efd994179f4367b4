"""Word segmentation by Unicode script: a word is a run of letters from the same script."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from feedmart.llm.batches import from_bytes, lengths_to_offsets, to_bytes

# Unicode blocks by script. Letters outside these ranges share a fallback script.
SCRIPT_RANGES = {
    "Latin": (
        (0x0000, 0x036F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F), (0xA640, 0xA69F)),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Sinhala": ((0x0D80, 0x0DFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Lao": ((0x0E80, 0x0EFF),),
    "Tibetan": ((0x0F00, 0x0FFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3005, 0x3006), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}

# Script ids start at 1; 0 is reserved for code points that are neither letters nor combining marks.
N_SCRIPTS = len(SCRIPT_RANGES) + 2

_COMBINING_MARK_FLAG = 0x80


class Words(NamedTuple):
    """Dictionary-encoded words for a block of texts. ``entry`` indexes the block's lowercase vocabulary."""

    per_text: np.ndarray
    start: np.ndarray
    entry: np.ndarray
    entry_points: np.ndarray
    entry_lengths: np.ndarray
    entry_scripts: np.ndarray


def build_script_table() -> np.ndarray:
    """Build a lookup table from code point to script id. Combining marks get their block's id plus a flag bit."""
    script_ids = np.full(0x110000, N_SCRIPTS - 1, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in blocks:
            script_ids[first : last + 1] = script_id
    table = np.zeros_like(script_ids)
    all_chars = (
        np.arange(len(table), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for pattern, flag in ((r"\p{L}+", 0), (r"\p{M}+", _COMBINING_MARK_FLAG)):
        for match in regex.finditer(pattern, all_chars):
            table[match.start() : match.end()] = (
                script_ids[match.start() : match.end()] | flag
            )
    return table


def find_words(texts: pa.Array, script_table: np.ndarray) -> Words:
    """Split texts into words at script boundaries, skipping runs that contain only combining marks."""
    lengths = pc.utf8_length(texts).to_numpy()
    code_points = np.frombuffer(
        str(to_bytes(pc.utf8_lower(texts))[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    offsets = lengths_to_offsets(lengths)
    char_classes = script_table[code_points]
    script_ids = char_classes & (_COMBINING_MARK_FLAG - 1)
    is_boundary = np.ones(len(code_points) + 1, bool)
    is_boundary[1:-1] = script_ids[1:] != script_ids[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    run_lengths = np.diff(boundaries)
    mark_counts = np.bincount(
        np.searchsorted(
            boundaries, np.flatnonzero(char_classes >= _COMBINING_MARK_FLAG), "right"
        )
        - 1,
        minlength=len(run_lengths),
    )
    is_word = (script_ids[boundaries[:-1]] > 0) & (run_lengths > mark_counts)

    encoded = from_bytes(code_points, run_lengths).filter(is_word).dictionary_encode()
    vocab_bytes, byte_lengths = to_bytes(encoded.dictionary)
    vocab_code_points = vocab_bytes.view("<u4")
    vocab_lengths = byte_lengths // 4
    vocab_scripts = script_table[
        vocab_code_points[lengths_to_offsets(vocab_lengths)[:-1]]
    ] & (_COMBINING_MARK_FLAG - 1)
    starts = boundaries[:-1][is_word]
    word_counts = np.diff(np.searchsorted(starts, offsets))
    starts -= np.repeat(offsets[:-1], word_counts)
    return Words(
        word_counts,
        starts,
        encoded.indices.to_numpy(),
        vocab_code_points,
        vocab_lengths,
        vocab_scripts,
    )
