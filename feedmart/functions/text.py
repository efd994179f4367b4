"""Column expressions for cleaning and measuring text."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points with the Unicode White_Space property, which excludes zero-width spaces.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))


def trim_text(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` strips only ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def blank_to_null(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    return F.nullif(trim_text(text), F.lit(""))


def letter_count(text: Column | str) -> Column:
    """Count the ASCII letters in the text."""
    return F.length(F.regexp_replace(text, "[^A-Za-z]+", "")).cast("long")


def character_count(text: Column | str) -> Column:
    """Count the code points in the text."""
    return F.length(text).cast("long")


def full_match_or_null(text: Column, pattern: str) -> Column:
    """Return the text if it fully matches the pattern, otherwise null."""
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text)


def digest(columns: Sequence[str]) -> Column:
    """Return the SHA-256 of the columns cast to strings, prefixed with their lengths for an unambiguous encoding."""
    texts = [F.col(name).cast("string") for name in columns]
    lengths = [
        F.coalesce(F.octet_length(text), F.lit(-1)).cast("string") for text in texts
    ]
    return F.unhex(F.sha2(F.concat_ws(":", *lengths, *texts), 256))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in input order, or null if none is true."""
    names = [F.when(condition, F.lit(name)) for name, condition in conditions.items()]
    return F.nullif(F.concat_ws(",", *names), F.lit(""))
