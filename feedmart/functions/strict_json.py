"""Strict JSON object parsing in the JVM.

``from_json`` alone is too permissive to validate a feed: it ignores trailing content after the
first value and returns partial results for malformed input.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from feedmart.schemas import STRING, columns_of, schema_of

STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}

# The parser's 50,000-character key limit is not configurable, so long keys are truncated before parsing.
# The pattern scans string by string and stops at a well-formed key longer than 25,000 characters.
_MAX_KEY_LENGTH = 50_000
_JSON_CHAR_PATTERN = r'(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
_KEY_START = f'"{_JSON_CHAR_PATTERN}{{{_MAX_KEY_LENGTH // 2}}}+'
_KEY_END = rf'{_JSON_CHAR_PATTERN}++(?="\s*+:)'
_LONG_KEY_PATTERN = rf'\G((?:[^"]++|(?!{_KEY_START}{_KEY_END})"{_JSON_CHAR_PATTERN}*+")*+{_KEY_START}){_KEY_END}"'


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse text into a struct, returning null unless it is exactly one JSON object matching the schema.

    String fields accept any value: strings are unescaped and other types keep their JSON representation.
    Duplicate keys use the last value. Missing keys yield null; use ``has_keys`` to distinguish them from
    explicit nulls.
    """
    return _parse_with_sentinels(text, schema_of(**columns_of(schema), _seal=STRING))


def has_keys(text: Column, keys: Sequence[str]) -> Column:
    """Check whether a JSON object contains all the given top-level keys."""
    # After replacing explicit nulls, a null field can only mean a missing key.
    field_names = [key.replace("null", "true") for key in keys]
    text_without_nulls = F.replace(
        _truncate_long_keys(text), F.lit("null"), F.lit("true")
    )
    fields = F.from_json(
        text_without_nulls,
        schema_of(**dict.fromkeys(field_names, STRING)),
        STRICT_OPTIONS,
    )
    return _evaluate_once(
        fields,
        lambda parsed: F.forall(
            F.array(*(parsed[name] for name in field_names)), F.isnotnull
        ),
    )


def get_key_types(text: Column) -> Column:
    """Return an array of ``(key_name, json_type)`` for the distinct top-level keys, or null if not a JSON object."""
    map_type = MapType(STRING, STRING)
    # Adding a space after every quote preserves the structure and makes strings the only values
    # that start with a space. This distinguishes the string "1" from the number 1.
    marked_text = F.replace(text, F.lit('"'), F.lit('" '))
    reversed_entries = F.struct(
        F.reverse(F.map_keys(_parse_with_sentinels(text, map_type))).alias("keys"),
        F.reverse(F.map_values(_parse_with_sentinels(marked_text, map_type))).alias(
            "values"
        ),
    )

    def build_key_types(parsed: Column) -> Column:
        def build_entry(key: Column) -> Column:
            value = F.element_at(
                parsed["values"], F.array_position(parsed["keys"], key).cast("int")
            )
            return F.struct(
                key.alias("key_name"), _infer_json_type(value).alias("json_type")
            )

        return F.transform(F.array_distinct(parsed["keys"]), build_entry)

    return _evaluate_once(reversed_entries, build_key_types)


def _parse_with_sentinels(text: Column, schema: StructType | MapType) -> Column:
    """Parse the text as the middle element of a three-element array, between two sentinel objects.

    Anything other than a single object makes the array malformed or displaces a sentinel. The input
    cannot forge the sentinels because they contain the hash of the input itself.
    """
    sentinel = F.xxhash64(text).cast("string")
    opening = F.lit('{"items":[{"_seal":')
    closing = F.lit(',{"_seal":')
    wrapped_text = F.concat(
        opening,
        sentinel,
        F.lit("},"),
        _truncate_long_keys(text),
        closing,
        sentinel,
        F.lit("}]}"),
    )
    options = {**STRICT_OPTIONS, "columnNameOfCorruptRecord": "broken"}

    def extract_payload(parsed: Column) -> Column:
        items = parsed["items"]
        sentinels_match = (
            (F.size(items) == 3)
            & (F.get(items, 0)["_seal"] == sentinel)
            & (F.get(items, 2)["_seal"] == sentinel)
        )
        return F.when(parsed["broken"].isNull() & sentinels_match, F.get(items, 1))

    return _evaluate_once(
        F.from_json(
            wrapped_text, schema_of(items=ArrayType(schema), broken=STRING), options
        ),
        extract_payload,
    )


def _truncate_long_keys(text: Column) -> Column:
    return F.when(
        F.octet_length(text) > _MAX_KEY_LENGTH,
        F.regexp_replace(text, _LONG_KEY_PATTERN, '$1"'),
    ).otherwise(text)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _infer_json_type(marked_value: Column) -> Column:
    return (
        F.when(marked_value.isNull(), "null")
        .when(marked_value.startswith(" "), "string")
        .when(marked_value.startswith("{"), "object")
        .when(marked_value.startswith("["), "array")
        .when(marked_value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
