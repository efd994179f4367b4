"""Finding and masking personal data, with built-in Spark functions alone and without a shuffle.

A pattern proposes spans, a validator confirms them, and the words around a span raise or lower its score.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.frames import evaluate_once, column, positions, sanitize_text

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.3
CONTEXT_PENALTY = 0.2

# Context words that suggest a number is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "release",
    "build",
    "isbn",
    "order",
    "invoice",
    "serial",
    "sku",
    "tracking",
)


@dataclass(frozen=True)
class Recognizer:
    """One way to find one kind of personal data.

    The Java ``pattern`` proposes its leftmost, non-overlapping, non-empty matches, and those that
    ``confirm`` rejects are dropped without a retry. The others start at ``score``. ``supporting_words``
    nearby add ``SUPPORT``, and ``DOUBTING_WORDS`` take off ``DOUBT``. Every match holds a character of the
    class ``trigger``, so that a text without one need not be searched.
    """

    name: str
    kind: str
    pattern: str
    score: float
    supporting_words: tuple[str, ...]
    confirm: Callable[[Column], Column] = F.isnotnull
    trigger: str = "[0-9]"


def passes_luhn(number: Column) -> Column:
    """Check whether the digits in a string have a valid Luhn checksum."""

    def weight_digit(digit: Column, index: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (index % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    return (
        _array_sum(
            F.transform(F.split(F.reverse(_extract_digits(number)), ""), weight_digit)
        )
        % 10
        == 0
    )


def passes_mod_97(account: Column) -> Column:
    """Check whether an IBAN has valid check digits (ISO 7064)."""
    rotated = F.regexp_replace(F.replace(account, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    values = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    return (
        F.aggregate(
            values,
            F.lit(0),
            lambda acc, x: (acc * F.when(x > 9, 100).otherwise(10) + x) % 97,
        )
        == 1
    )


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: F.length(_extract_digits(match)).between(
        min_digits, max_digits
    )


def _card_validator(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda match: _digit_count_validator(min_digits, max_digits)(
        match
    ) & passes_luhn(match)


def _is_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


# Context words for each PII type, in English, German, French and Spanish.
_EMAIL_WORDS = ("email", "e-mail", "mail", "contact", "kontakt", "courriel", "correo")
_IP_WORDS = ("ip", "address", "host", "server", "client", "adresse", "dirección")
_CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "kreditkarte",
    "carte",
    "tarjeta",
)
_PHONE_WORDS = (
    "phone",
    "telephone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_BANK_WORDS = ("iban", "account", "bank", "konto", "compte", "cuenta")
_SSN_WORDS = ("ssn", "social security")

# Possessive quantifiers and lookbehinds don't change the matches; they keep matching linear and avoid stack overflows.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_DIGIT_RUN = r"[0-9](?:[ -]?[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

# Fixed formats, which match even when adjacent to another number.
_FORMATTED_CARD = r"\b[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}\b"
_FORMATTED_PHONE = r"(?:\+1 ?)?\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}\b"
_LOCAL_PHONE = r"\b[0-9]{3}([ .-])[0-9]{3}\1[0-9]{4}\b"
_IBAN = (
    r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b"
)
_SSN = r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"

# Validated matches from these recognizers reach ``MIN_SCORE`` regardless of context.
BASE_RECOGNIZERS = (
    Recognizer("email", "email", _EMAIL, 0.9, _EMAIL_WORDS, trigger="[@]"),
    Recognizer("ip", "ip", _IP, 0.7, _IP_WORDS, _is_ip),
    Recognizer("card", "card", _DIGIT_RUN, 0.8, _CARD_WORDS, _card_validator(16, 19)),
    Recognizer(
        "phone", "phone", _PHONE, 0.7, _PHONE_WORDS, _digit_count_validator(8, 15)
    ),
)
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer("laid_out_card", "card", _FORMATTED_CARD, 0.6, _CARD_WORDS, passes_luhn),
    Recognizer(
        "short_card", "card", _DIGIT_RUN, 0.3, _CARD_WORDS, _card_validator(13, 15)
    ),
    Recognizer("laid_out_phone", "phone", _FORMATTED_PHONE, 0.6, _PHONE_WORDS),
    Recognizer("local_phone", "phone", _LOCAL_PHONE, 0.3, _PHONE_WORDS),
    Recognizer("iban", "iban", _IBAN, 0.8, _BANK_WORDS, passes_mod_97),
    Recognizer("ssn", "ssn", _SSN, 0.3, _SSN_WORDS, _is_ssn),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    text: str = "text",
) -> DataFrame:
    """Add ``pii_spans``: sorted ``(start, end, kind, recognizer, score)`` structs scoring at least ``min_score``.

    Offsets are zero-based, counted in code points, and end-exclusive. Spans from different recognizers may
    overlap or coincide. Null or empty texts have no spans, and long texts are not truncated. Only the text
    column is read, so duplicate rows get identical results. An existing ``pii_spans`` column is overwritten.
    Empty input produces empty output.
    """
    return docs.withColumn(
        "pii_spans", _find_all_spans(sanitize_text(text), recognizers, min_score)
    )


def redact(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    text: str = "text",
) -> DataFrame:
    """Replace each span found by ``find_personal_data`` with a placeholder for its type, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder with the type of the first. Texts without spans,
    including nulls, are unchanged. No rows are dropped.
    """

    def apply_mask(spans: Column) -> Column:
        return F.when(
            F.size(spans) > 0, _mask_spans(sanitize_text(text), spans)
        ).otherwise(column(text))

    return docs.withColumn(
        text,
        evaluate_once(
            _find_all_spans(sanitize_text(text), recognizers, min_score), apply_mask
        ),
    )


def _find_all_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    trigger_pattern = (
        "[" + "".join(sorted({recognizer.trigger for recognizer in recognizers})) + "]"
    )

    def run_recognizers(full_text: Column) -> Column:
        results = F.array(
            *(_find_matches(full_text, recognizer) for recognizer in recognizers)
        )
        spans = F.flatten(
            F.transform(
                F.filter(results, lambda result: result.isNotNull()), _matches_to_spans
            )
        )
        accepted = F.sort_array(
            F.filter(spans, lambda span: span["score"] >= min_score)
        )
        return F.when(full_text.rlike(trigger_pattern), accepted).otherwise(F.array())

    return evaluate_once(text, run_recognizers)


def _find_matches(text: Column, recognizer: Recognizer) -> Column:
    """Return a struct of ``matches``, their ``confirmed`` flags and the surrounding ``gaps``; null if none match."""

    def build_result(matches: Column) -> Column:
        fields = {
            "kind": F.lit(recognizer.kind),
            "recognizer": F.lit(recognizer.name),
            "score": F.lit(recognizer.score),
            "support": F.lit(_build_keyword_pattern(recognizer.supporting_words)),
            "matches": matches,
            "confirmed": F.transform(matches, recognizer.confirm),
            "gaps": F.split(text, recognizer.pattern),
        }
        return F.when(
            F.size(matches) > 0,
            F.struct(*(value.alias(name) for name, value in fields.items())),
        )

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), build_result
    )


def _matches_to_spans(search: Column) -> Column:
    """Convert matches to scored spans. Spark doesn't expose match offsets, so derive them from match and gap lengths."""
    matches = search["matches"]
    gaps = search["gaps"]
    context_chars = F.lit(CONTEXT_CHARS)

    def compute_score(context: Column) -> Column:
        boost = F.when(
            F.regexp_like(context, search["support"]), CONTEXT_BOOST
        ).otherwise(0.0)
        penalty = F.when(
            context.rlike(_build_keyword_pattern(NEGATIVE_CONTEXT_WORDS)),
            CONTEXT_PENALTY,
        ).otherwise(0.0)
        return F.least(F.round(search["score"] + boost - penalty, 2), F.lit(1.0))

    def build_span(end: Column, number: Column) -> Column:
        context = F.concat_ws(
            " ",
            F.right(gaps[number], context_chars),
            F.left(gaps[number + 1], context_chars),
        )
        span = F.struct(
            (end - F.length(matches[number])).alias("start"),
            end.alias("end"),
            search["kind"].alias("kind"),
            search["recognizer"].alias("recognizer"),
            evaluate_once(context, compute_score).alias("score"),
        )
        return F.when(search["confirmed"][number], span)

    segment_lengths = F.transform(
        matches, lambda match, number: F.length(gaps[number]) + F.length(match)
    )
    return F.transform(evaluate_once(segment_lengths, _cumulative_sum), build_span)


def _build_keyword_pattern(words: Sequence[str]) -> str:
    return rf"(?iU)\b(?:{'|'.join(map(re.escape, words)) or '(?!)'})\b"


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda acc, x: acc + x)


def _cumulative_sum(values: Column) -> Column:
    """Compute prefix sums in blocks of about sqrt(n) elements, because each append copies the array."""
    block_size = F.ceil(F.sqrt(F.size(values))).cast("int")

    def scan(numbers: Column, initial: Column) -> Column:
        initial_sums = F.array(initial).cast("array<int>")
        return F.aggregate(
            numbers,
            initial_sums,
            lambda acc, number: F.array_append(acc, F.element_at(acc, -1) + number),
        )

    def scan_blocks(blocks: Column) -> Column:
        def scan_from_offsets(offsets: Column) -> Column:
            return F.flatten(
                F.transform(
                    blocks,
                    lambda block, i: F.slice(scan(block, offsets[i]), 2, block_size),
                )
            )

        return evaluate_once(
            scan(F.transform(blocks, _array_sum), F.lit(0)), scan_from_offsets
        )

    return evaluate_once(
        F.transform(
            positions(block_size),
            lambda i: F.slice(values, i * block_size + 1, block_size),
        ),
        scan_blocks,
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, merging overlaps.

    Starts and ends are sorted independently. A span gets a new placeholder if it starts at or after all
    preceding ends.
    """

    def replace_spans(utf32: Column, ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 is fixed-width, which avoids rescanning the string from the start for each span.
            # The decoder strips one byte order mark, so prepend one to preserve any in the text itself.
            chunk = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), chunk), "UTF-32")

        def build_segment(span: Column, number: Column) -> Column:
            prev_end = F.coalesce(F.get(ends, number - 1), F.lit(0))
            segment = F.concat(
                slice_text(prev_end, span["start"]),
                F.lit("["),
                F.upper(span["kind"]),
                F.lit("]"),
            )
            return F.when(span["start"] >= prev_end, segment)

        return F.concat_ws(
            "",
            F.transform(spans, build_segment),
            slice_text(F.element_at(ends, -1), F.length(text)),
        )

    return evaluate_once(
        F.encode(text, "UTF-32"),
        lambda utf32: evaluate_once(
            F.sort_array(spans["end"]), partial(replace_spans, utf32)
        ),
    )
