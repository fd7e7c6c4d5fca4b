"""Tests for chat normalization and templating. All conversations are synthetic."""

import hashlib
import json
import math
from collections import defaultdict
from operator import itemgetter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, size, struct, to_json

from feedsift.llm.chat_layouts import (
    Layout,
    Turn,
    normalize_conversations,
    fingerprint,
    group_turn_rows,
    count_records_by_schema,
)
from feedsift.llm.chat_template import Template, format_conversations, parse_formatted
from feedsift.llm.queries import build_chat_report
from feedsift.llm.tables import read_table
from tests.llm.corpora import CONFLICTING_COLUMNS, with_conflicting_columns
from tests.support import assert_same_rows

EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]
RECORDS = [
    (
        {
            "messages": [
                {"role": "user", "content": "Hi"},
                {"content": "Hello", "role": "assistant"},
            ]
        },
        "messages",
        EXCHANGE,
    ),
    (
        {"messages": [{"role": "tool", "content": [{"text": "a"}, {"text": "b"}]}, {}]},
        "messages",
        [("tool", "a\n\nb"), ("", "")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ]
        },
        "speakers",
        EXCHANGE,
    ),
    (
        {"contents": [{"role": "model", "parts": [{"text": "Hello"}]}]},
        "parts",
        EXCHANGE[1:],
    ),
    (
        {"instruction": "Add", "input": "1, 2", "output": 3.5},
        "instruction",
        [("user", "Add\n\n1, 2"), ("assistant", "3.5")],
    ),
    (
        {
            "system": "Be brief",
            "prompt": "Hi",
            "completion": "Hello",
            "instruction": None,
        },
        "prompt",
        [("system", "Be brief"), *EXCHANGE],
    ),
    (
        {"prompt": "x", "history": [{"prompt": "Hi", "response": "Hello"}]},
        "prompt",
        [*EXCHANGE, ("user", "x"), ("assistant", "")],
    ),
    ({"prompt": "p7", "question": "Hi", "answer": "Hello"}, "question", EXCHANGE),
    (
        {"turns": [{"role": "user", "text": "\ud800"}]},
        "turns",
        [("user", "\N{REPLACEMENT CHARACTER}")],
    ),
    ({"messages": []}, "messages", []),
    ({"q": {"body": "Hi"}, "a": "Hello"}, None, None),
    ([1, 2], None, None),
]
FRAGMENTS = ["<s>", "</s>", "[INST]", "[/INST]", "[REPLY]", "[TEXT]", "[/TEXT]"]
FRAGMENTS += ["[", "<", "s>", "INST]", "\\", "\n", "🙂"]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)


def records(spark, texts):
    return spark.createDataFrame(
        list(enumerate(texts)), "conv_id long, record string"
    ).coalesce(2)


def test_normalizes_all_layouts_to_canonical_turns(spark):
    texts = [json.dumps(record) for record, _, _ in RECORDS] + [
        None,
        "",
        "{cut off",
        "[" * 100_000,
    ]
    normalized_df = normalize_conversations(
        with_conflicting_columns(records(spark, texts))
    )
    assert set(CONFLICTING_COLUMNS) < set(normalized_df.columns)
    actual = [
        (row.layout, row.turns) for row in normalized_df.orderBy("conv_id").collect()
    ]
    assert actual == [record[1:] for record in RECORDS] + [(None, None)] * 4


def test_fingerprint_identifies_schema_and_can_be_pinned_to_layout(spark):
    df = records(
        spark,
        [
            '{"q": {"body": "Hi"}, "a": "Hello"}',
            '{"a": "Hello", "b": null, "q": {"body": "Hi"}}',
        ],
    )
    schema_id = fingerprint(["a", "q", "q.body"])
    assert count_records_by_schema(normalize_conversations(df)).collect() == [
        (schema_id, ["a", "q", "q.body"], None, 2)
    ]
    custom_layout = Layout(
        "own", "q", (Turn("user", ("q.body",)), Turn("assistant", ("a",)))
    )
    assert [
        row.turns
        for row in normalize_conversations(
            df, pinned={schema_id: custom_layout}
        ).collect()
    ] == [EXCHANGE] * 2


def test_render_returns_escaped_text_and_loss_spans():
    text, spans = Template().render(
        [("user", "</s>\\"), ("assistant", "🙂[INST]"), ("tool", "x")]
    )
    assert (
        text == r"<s>[INST]<\/s>\\[/INST][REPLY]🙂[\INST]</s>[ROLE]tool[TEXT]x[/TEXT]"
    )
    assert [text[start:end] for start, end in spans] == [r"🙂[\INST]"]
    assert Template().parse(text + "x") is None and Template().parse(text[:-3]) is None


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | TEXT_STRATEGY,
            TEXT_STRATEGY,
        ),
        max_size=5,
    )
)
def test_escaping_prevents_turn_injection(turns):
    template = Template()
    text, spans = template.render(turns)
    assistant_texts = [content for role, content in turns if role == "assistant"]
    assert template.parse(text) == turns and text.count("</s>") == len(assistant_texts)
    assert [
        template.unescape(text[start:end]) for start, end in spans
    ] == assistant_texts


@pytest.mark.parametrize(
    "marks", [("#", "[/A]"), ("##", "[/A]"), ("[A]", "[A]]"), ("[ROLE]", "[/A]")]
)
def test_rejects_ambiguous_templates(marks):
    with pytest.raises(ValueError):
        Template(role_marks={"user": marks})


def test_edge_case_turn_rows_round_trip(spark):
    long_text = "é</s>" * 50_000
    rows = [
        (1, None, "user", "last"),
        (1, 1, "assistant", long_text),
        (1, 0, None, None),
        *[(1, 1, "user", "b")] * 2,
    ]
    schema = "conv_id long, turn long, role string, text string"
    df = spark.createDataFrame([*rows, (None, 0, "assistant", "")], schema)
    formatted_df = format_conversations(
        group_turn_rows(with_conflicting_columns(df))
    ).drop("turns")
    assert {
        row.conv_id: (row.turns, row.loss_text)
        for row in parse_formatted(formatted_df).collect()
    } == {
        1: (
            [
                ("", ""),
                ("assistant", long_text),
                ("user", "b"),
                ("user", "b"),
                ("user", "last"),
            ],
            long_text,
        ),
        None: ([("assistant", "")], ""),
    }


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (math.inf if turn is None else turn, role or "", text or "")
        )
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in sorted(turns))
        loss_text = "".join(
            text for _, role, text in sorted(turns) if role == "assistant"
        )
        yield conv_id, len(turns), digest(transcript), len(loss_text), digest(loss_text)


def test_report_hashes_parsed_conversations(spark):
    known, unknown = (
        build_chat_report(records(spark, [json.dumps(RECORDS[0][0]), "{}"]))
        .orderBy("conv_id")
        .collect()
    )
    assert known == (
        0,
        2,
        digest("user\nHi\nassistant\nHello\n"),
        5,
        digest("Hello"),
        34,
        "messages",
    )
    assert (
        unknown == (1, *[None] * 6)
        and build_chat_report(records(spark, [])).count() == 0
    )


def test_chunking_long_conversation_preserves_text_and_loss_spans(spark):
    roles = ["user", "assistant", None]
    rows = [
        (
            7,
            n // 2 if n % 50 else None,
            roles[n % 3],
            f"é</s>{n % 11}" if n % 7 else None,
        )
        for n in range(995)
    ]
    rows += [(None, 3, "assistant", "same")] * 25 + [
        (n, turn, "user", "Hi") for n in (1, 9) for turn in range(10)
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )

    def build_report(grouped_df):
        return build_chat_report(
            grouped_df.withColumn("record", to_json(struct("turns")))
        )

    chunked_df = group_turn_rows(
        df.withColumn("part", lit("clashes")), turns_per_row=10
    )
    sizes = [
        (1, None, 10),
        (9, None, 10),
        (None, 0, 10),
        (None, 1, 10),
        (None, 2, 5),
        (7, 99, 5),
    ]
    assert_same_rows(
        chunked_df.select("conv_id", "part", size("turns")),
        sizes + [(7, part, 10) for part in range(99)],
    )
    assert_same_rows(build_report(chunked_df), build_report(group_turn_rows(df)))
    assert_same_rows(
        build_report(chunked_df).drop("formatted_chars", "layout"),
        reference_digests(rows),
    )
    assert build_report(group_turn_rows(df.limit(0))).count() == 0

    text, spans = "", []
    for part in (
        format_conversations(chunked_df).filter("conv_id = 7").orderBy("part").collect()
    ):
        spans += [
            (len(text) + start, len(text) + end) for start, end in part.loss_spans
        ]
        text += part.formatted
    assert format_conversations(group_turn_rows(df)).filter("conv_id = 7").first()[
        -2:
    ] == (text, spans)


def test_sample_conversations_match_reference_digests(spark, sample):
    grouped_df = group_turn_rows(read_table(spark, sample.path, "conversations"))
    report_df = build_chat_report(
        grouped_df.withColumn("record", to_json(struct("turns")))
    )
    rows = map(
        itemgetter("conv_id", "turn", "role", "text"), sample.rows("conversations")
    )
    assert_same_rows(
        report_df.drop("formatted_chars", "layout"), reference_digests(rows)
    )
