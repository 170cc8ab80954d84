"""Tests for chat formatting. All turns are synthetic, including those that attempt turn injection."""

import hashlib
from random import Random

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import generate_text, table
from txrisk.llm.chat import (
    ChatTemplate,
    Turn,
    ChatParseError,
    compute_conversation_digests,
    format_conversations,
    parse_turns,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string, block string"
TEXT_FRAGMENTS = [
    "[",
    "<",
    "/",
    "\\",
    "s>",
    "INST]",
    "[INST]",
    "</s>",
    "[\\INST]",
    "[/ROLE]",
    "[ANSWER]",
    "user",
    " \n",
    "😀",
]


def test_only_conflicting_turns_are_escaped():
    turns = [
        Turn("user", r"a\b [x]"),
        Turn("assistant", "</s>[INST] ok [/INST]"),
        Turn("tool", r"<\s>"),
    ]
    assert ChatTemplate().render(turns) == (
        r"<s>[INST]a\b [x][/INST][ANSWER]<\/s>[\INST] ok [\/INST]</s>[ROLE]tool[/ROLE]<\\s>[/TURN]",
        2,
    )


def test_random_turns_round_trip():
    template, rng = ChatTemplate(), Random(1)

    def random_text():
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 5)))

    for _ in range(3000):
        turns = [
            Turn(rng.choice([*template.roles, random_text()]), random_text())
            for _ in range(rng.randint(0, 4))
        ]
        assert [turn for turn, _ in template.parse(template.render(turns)[0])] == turns


@pytest.mark.parametrize(
    "text",
    [
        "",
        "x<s>",
        "<s>x",
        "<s>[INST]a",
        "<s>[INST]a</s>",
        "<s></s>",
        "<s> [INST][/INST]",
    ],
)
def test_parser_rejects_malformed_conversations(text):
    with pytest.raises(ChatParseError):
        ChatTemplate().parse(text)


def test_handles_nulls_ties_duplicates_and_column_collisions(spark):
    rows = [
        (1, None, "assistant", "last", "x"),
        (1, 1, "user", None, "x"),
        (1, 1, "assistant", "é</s>", "x"),
        (1, 0, None, "first", "x"),
        (1, 0, None, "first", "x"),
        (None, 0, "user", "hi", None),
    ]

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    transcript = "\nfirst\n\nfirst\nassistant\né</s>\nuser\n\nassistant\nlast\n"
    expected = [
        (1, 5, digest(transcript), 9, digest("é</s>last"), 103),
        (None, 1, digest("user\nhi\n"), 0, digest(""), 18),
    ]
    assert_same_rows(
        compute_conversation_digests(
            format_conversations(table(spark, rows, TURNS_SCHEMA))
        ),
        expected,
    )
    assert (
        compute_conversation_digests(
            format_conversations(table(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )


def test_long_conversation_is_rendered_in_chunks(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], generate_text(turn, 20), None)
        for turn in range(600)
    ]
    turns_df = table(
        spark,
        rows := [*rows, (1, 600, "assistant", generate_text(0, 200_000), None)],
        TURNS_SCHEMA,
    )
    chunked_df = format_conversations(turns_df, part_chars=5000)
    unchunked_df = format_conversations(turns_df, block_turns=1000)
    assert chunked_df.count() > 10 and unchunked_df.count() == 1
    assert [row[4:] for row in sorted(parse_turns(chunked_df).collect())] == [
        row[2:4] for row in rows
    ]
    assert_same_rows(
        *(
            compute_conversation_digests(df).drop("formatted_chars")
            for df in (chunked_df, unchunked_df)
        )
    )
