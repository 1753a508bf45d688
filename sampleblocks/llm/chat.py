"""Format conversations as training text with a loss mask."""

import re
from collections.abc import Callable, Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sampleblocks.bounds import require_positive
from sampleblocks.llm.columns import text_or_empty, with_arrow_columns
from sampleblocks.llm.template_compiler import Template

CONTROL_STRINGS = {"turn_start": "<turn>", "role_end": "<says>", "turn_end": "</turn>"}
TURN_TEMPLATE = r"""
{%- for message in messages -%}
    {{ turn_start }}{{ message.role | escape }}{{ role_end }}
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ message.text | escape }}{% endgeneration %}
    {%- else -%}
        {{ message.text | escape }}
    {%- endif -%}
    {{ turn_end + '\n' }}
{%- endfor -%}
"""

_TURN_PATTERN = re.compile(
    "{turn_start}(.*?){role_end}(.*?){turn_end}\n".format(**CONTROL_STRINGS), re.DOTALL
)
_TURNS_PER_BATCH = 1 << 13


def make_escaper(control_strings: Iterable[str]) -> Callable[[str], str]:
    """Return a function that doubles backslashes and inserts one after the first character of each control string."""
    controls = list(control_strings)
    if any(len(control) < 2 or "\\" in control for control in controls):
        raise ValueError(
            "a control string needs two characters or more, and no backslash"
        )
    first_char_patterns = (
        f"{re.escape(control[0])}(?={re.escape(control[1:])})" for control in controls
    )
    escape_pattern = re.compile("|".join([r"\\", *first_char_patterns]))
    return lambda text: escape_pattern.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Reverse the escaping applied by any function from :func:`make_escaper`."""
    return re.sub(r"(?s)\\(.)", r"\1", text)


def compile_chat_template(
    source: str = TURN_TEMPLATE, control_strings: Mapping[str, str] = CONTROL_STRINGS
) -> Template:
    """Compile a template with the control strings as constants and an ``escape`` filter that escapes them."""
    return Template(
        source, control_strings, {"escape": make_escaper(control_strings.values())}
    )


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse the output of the default template into ``(role, text)`` pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def format_conversations(
    turns: DataFrame, template: Template | None = None, part_turns: int = 512
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``first_turn``, ``n_turns``, ``formatted`` and ``loss_spans``, the ranges of code points in
    ``formatted`` that a model should learn to generate. A conversation with turns numbered in ``[0, part_turns)``
    produces one row. A longer one is rendered in chunks across several tasks; reassemble it by concatenating them in
    order of ``first_turn``, the number of turns preceding each chunk.

    Turns are ordered by turn number (nulls last), then by role and text. Duplicate rows are kept as separate turns. A
    null role or text becomes an empty string, and all rows with a null ``conv_id`` form one conversation.
    """
    require_positive(part_turns=part_turns)
    template = template or compile_chat_template()
    spans_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))

    def render(*columns: pa.Array) -> list[pa.Array]:
        texts, spans = zip(
            *map(template.render, *(column.to_pylist() for column in columns))
        )
        return [pa.array(texts, pa.string()), pa.array(spans, spans_type)]

    schema = "formatted string, loss_spans array<struct<start: int, end: int>>"
    inputs = F.col("messages"), F.col("first_turn"), F.col("n_total")
    rendered = with_arrow_columns(
        _chunk_turns(turns, part_turns),
        schema,
        render,
        *inputs,
        max_bytes=_TURNS_PER_BATCH,
    )
    return rendered.select(
        "conv_id",
        "first_turn",
        F.size("messages").alias("n_turns"),
        "formatted",
        "loss_spans",
    )


def _chunk_turns(turns: DataFrame, part_turns: int) -> DataFrame:
    """Group consecutive messages into chunks of up to ``part_turns``, with offsets from row counts per turn range."""
    turn = F.col("turn").cast("long")
    section = F.struct("conv_id", F.floor(turn / part_turns).alias("number")).alias(
        "section"
    )
    messages = turns.select(
        section,
        turn.alias("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    conversation_window = Window.partitionBy("section.conv_id")
    cumulative_window = conversation_window.orderBy(
        F.col("section.number").asc_nulls_last()
    )
    section_counts = messages.groupBy("section").agg(F.count("*").alias("n_rows"))
    section_counts = section_counts.select(
        "section",
        (F.sum("n_rows").over(cumulative_window) - F.col("n_rows")).alias("n_before"),
        F.sum("n_rows").over(conversation_window).alias("n_total"),
    )
    section_window = Window.partitionBy("section").orderBy("turn", "role", "text")
    position = F.col("place")
    return (
        messages.join(section_counts, "section")
        .withColumn("place", F.row_number().over(section_window) - 1)
        .groupBy(
            "section",
            "n_total",
            (F.col("n_before") + position - position % part_turns).alias("first_turn"),
        )
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(position, F.struct("role", "text").alias("message"))
                )
            ).alias("placed")
        )
        .select(
            "section.conv_id",
            "first_turn",
            "n_total",
            F.col("placed.message").alias("messages"),
        )
    )
