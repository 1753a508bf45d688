"""Tests for the template language and conversation formatting. All chat turns are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sampleblocks.bounds import create_local_dataframe
from sampleblocks.llm.chat import (
    CONTROL_STRINGS,
    compile_chat_template,
    make_escaper,
    format_conversations,
    parse_turns,
    unescape,
)
from sampleblocks.llm.queries import chat_round_trip
from sampleblocks.llm.template_compiler import Template
from sampleblocks.llm.template_syntax import Constant, For, Name, Print, TemplateError
from tests.helpers import collect_rows
from tests.llm.corpora import add_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
MESSAGES = [{"role": "user", "text": " Hi "}, {"role": "assistant", "text": "Yo"}]
SPECIAL_STRINGS = [*CONTROL_STRINGS.values(), "\\", "<", "/turn>", "\n", "é", "{{ 1 }}"]
TEXT_STRATEGY = st.lists(st.sampled_from(SPECIAL_STRINGS)).map("".join)


def each(body):
    return "{% for m in messages %}" + body + "{% endfor %}"


@pytest.mark.parametrize(
    "source, expected",
    [
        (each("{{ '[' + m.text | trim | upper + ']' }}"), "[HI][YO]"),
        (
            each("{{ loop.index }}/{{ loop.length }}{{ ',' if not loop.last }}"),
            "1/2,2/2",
        ),
        (
            each(
                "{% if m['role'] == 'x' %}a{% elif loop.index0 % 2 %}b{% else %}c{% endif %}"
            ),
            "cb",
        ),
        (
            each(
                "{{ m.missing or m.role[-1] }}{{ m.role not in ['user', 'tool'] and 7 - 2 - 1 }}"
            ),
            "rFalset4",
        ),
        (
            "{% set n = 1 %}" + each("{% set n = n + 1 %}{{ n }}") + "{{ n ~ none }}",
            "221",
        ),
        (
            each(
                " {#- note -#} {% for c in 'ab' -%}\n {{ c }} {%- endfor %}{{ '}}' }}"
            ),
            "ab}}ab}}",
        ),
        (each("{{ m.__class__ | default('no') | replace('n', \"\\t\") }}"), "\to\to"),
    ],
)
def test_renders_supported_template_syntax(source, expected):
    assert Template(source).render(MESSAGES)[0] == expected


@pytest.mark.parametrize(
    "source",
    [
        "no loop",
        each("") + each(""),
        each("{{ messages }}"),
        each("{{ __import__('os') }}"),
        each("{{ m.text.__class__ }}"),
        each("{{ m.text | format }}"),
        each("{{ 'a' * 1000000 }}"),
        each("{% include 'file' %}"),
        each("{% if m %}"),
        each("{% endif %}"),
        each("{{ m "),
        each("{{ }}"),
    ],
)
def test_rejects_malformed_and_forbidden_templates(source):
    with pytest.raises(TemplateError):
        Template(source).render(MESSAGES)


def test_constants_are_folded():
    source = (
        "{{ start + '!' }} {% if plain %}{{ 1 + 2 }}{% else %}{{ unknown }}{% endif %}"
        + each("{{ plain and m }}")
    )
    tree = Template(source, {"start": "<s>", "plain": True}).tree
    assert repr(tree) == repr(
        [Print(Constant("<s>! 3")), For("m", Name("messages"), [Print(Name("m"))])]
    )


def test_nested_generation_blocks_mark_one_span():
    source = each(
        "-{% generation %}a{% generation %}b{% endgeneration %}{% endgeneration %}"
    )
    assert Template(source).render(MESSAGES) == ("-ab-ab", [(1, 3), (4, 6)])


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(TEXT_STRATEGY | st.just("assistant"), TEXT_STRATEGY)))
def test_arbitrary_conversation_round_trips(turns):
    text, spans = compile_chat_template().render(
        [{"role": role, "text": content} for role, content in turns]
    )
    assert parse_turns(text) == turns
    assert all(
        text.count(control) == len(turns) for control in CONTROL_STRINGS.values()
    )
    assert [unescape(text[start:end]) for start, end in spans] == [
        content for role, content in turns if role == "assistant"
    ]


def test_overlapping_control_strings_are_escaped():
    escaped = make_escaper(["##", "#:"])("###: \\")
    assert (
        "##" not in escaped and "#:" not in escaped and unescape(escaped) == "###: \\"
    )


def test_concatenated_parts_match_full_conversation(spark):
    template = Template(
        "BEGIN " + each("{{ loop.index }}/{{ loop.length }}:{{ m.text }} ") + "END"
    )
    turn_numbers = [-3, 0, 1, *[2] * 9, 7, 100, None, None]
    rows = [
        (1, turn_number, "user", f"{i:02}")
        for i, turn_number in enumerate(turn_numbers)
    ]
    parts = format_conversations(
        create_local_dataframe(spark, rows[::-1], TURN_SCHEMA), template, part_turns=4
    ).collect()
    expected, _ = template.render([{"text": row[3]} for row in rows])
    assert "".join(part.formatted for part in sorted(parts)) == expected
    assert max(part.n_turns for part in parts) == 4


def test_round_trip_digests_match_for_edge_case_conversations(spark):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    conversations = {
        1: [
            (0, "user", None),
            (1, None, "a"),
            (1, "assistant", "b"),
            (1, "assistant", "b"),
            (None, "assistant", ""),
        ],
        2: [(turn, "assistant", f"\U0001f600 </turn>\\{turn}") for turn in range(1500)],
        None: [(0, "system", "long " * 400_000)],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    turns_df = add_conflicting_columns(
        create_local_dataframe(spark, rows, TURN_SCHEMA), "section", "formatted"
    )
    actual = {row[0]: row[1:5] for row in collect_rows(chat_round_trip(turns_df))}
    assert actual.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(text for _, role, text in turns if role == "assistant")
        assert actual[conv_id] == (
            len(turns),
            hash_text(transcript),
            len(assistant_text),
            hash_text(assistant_text),
        )


def test_empty_table(spark):
    assert chat_round_trip(create_local_dataframe(spark, [], TURN_SCHEMA)).count() == 0
