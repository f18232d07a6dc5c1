"""Tests for chat formatting. All conversations are synthetic."""

import re
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit

from gradfree.llm.chat import format_conversations, read_loss_text, read_turns
from gradfree.session import local_table
from tests.support import get_physical_plan

EDGE_CASE_TEXTS = [
    "</turn>\n<turn>user<text>",
    r"<\more><\\text>\<more>",
    "<tur",
    "n>",
    "😀\\",
    "",
    None,
]
TURNS = [
    *(
        (1, n, ["user", "assistant", "assistant"][n % 3], text)
        for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ),
    (2, 0, "user", "twice"),
    (2, 0, "user", "twice"),
    (2, 0, "assistant", "tied"),
    (2, None, None, "first"),
    (2, 1, "<text>", "odd role"),
    (None, 0, "assistant", "long " * 50_000),
    *((3, n, ["user", "assistant"][n % 2], f"turn {n}") for n in range(300)),
]


def create_turns_df(spark, rows):
    df = local_table(
        spark, rows[::-1], "conv_id bigint, turn bigint, role string, text string"
    )
    return df.withColumns(dict.fromkeys(["part", "blocks", "chars"], lit("mine")))


def test_merges_consecutive_same_role_turns_into_one_block(spark):
    rows = [
        (7, 0, "user", "a"),
        (7, 1, "assistant", "é"),
        (7, 2, "assistant", "c</turn>"),
    ]
    formatted_df = format_conversations(create_turns_df(spark, rows))
    (row,) = formatted_df.collect()
    assert (
        row.text
        == "<turn>user<text>a</turn>\n<turn>assistant<text>é<more>c<\\/turn></turn>\n"
    )
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        "é",
        "c<\\/turn>",
    ]
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(formatted_df))


@pytest.mark.parametrize("part_chars", [2**20, 10_000])
def test_turns_and_loss_mask_round_trip(spark, part_chars):
    text_col = col("text")
    formatted_df = format_conversations(
        create_turns_df(spark, TURNS), part_chars=part_chars
    )
    parsed_df = formatted_df.select(
        "conv_id",
        "part",
        read_turns(text_col),
        read_loss_text(text_col, col("loss_spans")),
    )
    parts_by_conv = {
        k: list(v)
        for k, v in groupby(parsed_df.orderBy(1, 2).collect(), lambda row: row[0])
    }
    assert parts_by_conv.keys() == {1, 2, 3, None}
    assert len(parts_by_conv[3]) == (1 if part_chars == 2**20 else 9)
    for conv_id, parts in parts_by_conv.items():
        conv_turns = [row[1:] for row in TURNS if row[0] == conv_id]
        expected = sorted(
            (-1 if n is None else n, role or "", text or "")
            for n, role, text in conv_turns
        )
        assert [tuple(turn) for part in parts for turn in part[2]] == [
            row[1:] for row in expected
        ]
        assistant_texts = [text for _, role, text in expected if role == "assistant"]
        assert "".join(part[3] for part in parts) == "".join(assistant_texts)


def test_concatenated_parts_match_unsplit_text(spark):
    roles = ["assistant"] * 9 + ["<text>"] * 5 + [""] * 4 + ["user", "assistant"] * 3
    turns = [
        (role, "long " * 900 if n == 4 else EDGE_CASE_TEXTS[n % 6])
        for n, role in enumerate(roles)
    ]
    turns_df = create_turns_df(
        spark, [(None, n, *turn) for n, turn in enumerate(turns)]
    )
    text_col = col("text")
    parsed_cols = read_turns(text_col, col("continued_role")), read_loss_text(
        text_col, col("loss_spans")
    )
    split_df = format_conversations(turns_df, part_chars=700)
    parts = split_df.orderBy("part").select(text_col, *parsed_cols).collect()
    assert len(parts) > 5
    assert (
        "".join(part.text for part in parts)
        == format_conversations(turns_df).first().text
    )
    assert [tuple(turn) for part in parts for turn in part[1]] == turns
    assert "".join(part[2] for part in parts) == "".join(
        text for role, text in turns if role == "assistant"
    )


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(create_turns_df(spark, [])).collect() == []
