"""Format conversations for fine-tuning, producing the rendered text and loss spans for each."""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmart.llm.frames import column, sanitize_text
from feedmart.llm.template import RenderBuffer, Template, compile_template, unescape
from feedmart.operators.per_key import count_by_key

TURNS_PER_SECTION = 1_024
PART_CHARS = 1 << 22

CONTROL_STRINGS = ("<turn>", "<text>", "</turn>")
DEFAULT_CHAT_TEMPLATE = (
    "{% for message in messages %}"
    "<turn>{{ escape(message.role) }}<text>"
    "{% if message.role == 'assistant' %}{% generation %}{{ escape(message.content) }}{% endgeneration %}"
    "{% else %}{{ escape(message.content) }}{% endif %}"
    "</turn>\n"
    "{% endfor %}"
    "{% if add_generation_prompt %}<turn>assistant<text>{% endif %}"
)

_TURN_PATTERN = re.compile("<turn>(.*?)<text>(.*?)</turn>\n", re.DOTALL)


def compile_default_template(add_generation_prompt: bool = False) -> Template:
    """Compile the default template. Escaping prevents turn injection, and ``audit_conversations`` can parse its output."""
    return compile_template(
        DEFAULT_CHAT_TEMPLATE,
        CONTROL_STRINGS,
        add_generation_prompt=add_generation_prompt,
    )


def format_conversations(
    turns: DataFrame,
    template: Template,
    turns_per_section: int = TURNS_PER_SECTION,
    key_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Render the turns in order and return the key column, ``first_turn``, ``formatted`` and ``loss_spans``.

    A conversation usually produces one row. Long ones are split by turn number into sections rendered in
    parallel, and a row also ends after the turn that takes it past ``PART_CHARS``. To rebuild the full text,
    concatenate the rows in order of ``first_turn``, the number of preceding turns. Spans are code point offsets
    within their row.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by role, then text.
    Rows are not deduplicated. Null ids form one conversation. Other columns are ignored, and empty input
    produces an empty result.
    """
    section_number = F.floor(column(turn_col) / turns_per_section)
    messages = turns.select(
        F.struct(column(key_col).alias("id"), section_number.alias("number")).alias(
            "section"
        ),
        column(turn_col).alias("turn"),
        sanitize_text(role_col).alias("role"),
        sanitize_text(text_col).alias("content"),
    )
    conversation_window = Window.partitionBy("section.id")
    turn_offset = F.sum("cnt").over(
        conversation_window.orderBy(F.asc_nulls_last("section.number"))
    ) - F.col("cnt")
    sections = count_by_key(messages, ["section"]).select(
        "section",
        turn_offset.alias("before"),
        F.sum("cnt").over(conversation_window).alias("total"),
    )
    ordered = (
        messages.repartition("section")
        .join(sections.hint("shuffle_hash"), "section", "left")
        .sortWithinPartitions("section", F.asc_nulls_last("turn"), "role", "content")
        .select("section.id", "before", "total", "role", "content")
    )
    fields_ddl = "first_turn long, formatted string, loss_spans array<struct<start long, end long>>"
    return _map_partitions(
        ordered, lambda sorted_rows: _render_sections(sorted_rows, template), fields_ddl
    ).withColumnRenamed("id", key_col)


def audit_conversations(formatted: DataFrame, key_col: str = "conv_id") -> DataFrame:
    r"""Parse conversations rendered with ``compile_default_template`` and compute digests of their content.

    ``turns_sha256`` hashes role, \n, text, \n for each of the ``n_turns`` turns. ``loss_sha256`` hashes the
    unescaped text in the loss spans, whose length is ``loss_chars``. Hashing is sequential, so all rows of a
    conversation stream through one task.
    """
    parts = formatted.select(
        column(key_col).alias("id"), "first_turn", "formatted", "loss_spans"
    )
    ordered = (
        parts.repartition("id")
        .sortWithinPartitions("id", "first_turn")
        .drop("first_turn")
    )
    fields_ddl = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return _map_partitions(
        ordered, _digest_conversations, fields_ddl
    ).withColumnRenamed("id", key_col)


def _render_sections(turns: Iterable[tuple], template: Template) -> Iterator[tuple]:
    for (conversation_id, turn_offset, total_turns), section in groupby(
        turns, itemgetter(0, 1, 2)
    ):
        buffer, first_turn = RenderBuffer(), turn_offset
        for index, (*_, role, content) in enumerate(section, turn_offset):
            if buffer.length > PART_CHARS:
                yield conversation_id, first_turn, "".join(buffer.pieces), buffer.spans
                buffer, first_turn = RenderBuffer(), index
            if index == 0:
                template.opening((), buffer)
            template.turn(
                (role, content, index, index == 0, index == total_turns - 1), buffer
            )
            if index == total_turns - 1:
                template.closing((), buffer)
        yield conversation_id, first_turn, "".join(buffer.pieces), buffer.spans


def _digest_conversations(parts: Iterable[tuple]) -> Iterator[tuple]:
    for conversation_id, conversation_parts in groupby(parts, itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, formatted, spans in conversation_parts:
            for role, content in _TURN_PATTERN.findall(formatted):
                turns_hash.update(f"{unescape(role)}\n{unescape(content)}\n".encode())
                n_turns += 1
            loss_text = "".join(
                unescape(formatted[span["start"] : span["end"]]) for span in spans
            )
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
            formatted_chars += len(formatted)
        yield conversation_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars


def _map_partitions(
    df: DataFrame,
    transform: Callable[[Iterable[tuple]], Iterator[tuple]],
    fields_ddl: str,
) -> DataFrame:
    """Apply ``transform`` to each partition's rows in order. It must yield ``id`` followed by the ``fields_ddl`` fields."""
    schema = StructType([df.schema["id"], *StructType.fromDDL(fields_ddl)])
    row_type = pa.struct(to_arrow_schema(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        buffer, estimated_size = [], 0
        for row in transform(input_rows):
            buffer.append(row)
            estimated_size += sum(
                len(value) if isinstance(value, str) else 8 for value in row
            )
            if estimated_size > PART_CHARS:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, estimated_size = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return df.mapInArrow(process_partition, schema)
