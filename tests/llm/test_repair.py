"""Test conversation repair. All conversations are synthetic."""

import random
import re
from collections import defaultdict
from glob import glob

import pytest
from pyspark.sql.functions import lit

from gradfree.llm.repair import audit_repairs, plan_repairs, repair_conversations
from gradfree.llm.turn_edits import EditCosts
from gradfree.session import local_table, sibling_session
from gradfree.sources.files import checkpoint_root
from tests.llm import plain_repair

ROLES = [
    "user",
    "user",
    "assistant",
    "assistant",
    "system",
    "agent",
    "User",
    "tool",
    "",
    None,
]


def table(spark, rows):
    turns = local_table(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return turns.withColumns(
        dict.fromkeys(["copy", "fault", "edit", "cost"], lit("mine"))
    )


def generate_conversation(conv_id, n_rows):
    rng = random.Random(str(conv_id))
    for n in range(n_rows):
        texts = [f"Line {n}.", f"Is it {n}? \n", f"Ja {n}!", f"cut {n}", "Again."]
        texts += [" \x0b", None, "é.\xa0"]
        turn = rng.choices([n, n - 1, 3 * n, None], [12, 1, 1, 1])[0]
        yield conv_id, turn, rng.choice(ROLES), rng.choices(
            texts, [5, 5, 5, 2, 2, 1, 1, 1]
        )[0]


def expected_audits(rows, costs=EditCosts()):
    turns_by_conv = defaultdict(list)
    for conv_id, *row in rows:
        turns_by_conv[conv_id].append(row)
    return {
        conv_id: plain_repair.audit(turns, costs)
        for conv_id, turns in turns_by_conv.items()
    }


def test_repair_matches_hand_computed_example(spark):
    turns = [(0, "system", "Be brief."), (1, "user", "Hi."), (1, "user", "Hi.")]
    turns += [
        (2, "user", "Hello!"),
        (5, "user", " "),
        (6, "user", "And"),
        (7, "user", "Yes?"),
    ]
    turns_df = table(spark, [(9, *turn) for turn in reversed(turns)])
    # Keeping any two of the three valid user rows costs the same; ties prefer D over K and R.
    assert audit_repairs(turns_df).first()[:8] == (9, 2, 1, 1, 1, 5, 9, "KDDKDDR")
    assert repair_conversations(turns_df).collect() == [
        (9, 0, "system", "Be brief."),
        (9, 1, "user", "Hello!"),
        (9, 2, "assistant", "Yes?"),
    ]


@pytest.mark.parametrize(
    "costs",
    [EditCosts(), EditCosts(1, 9, 1, 0), EditCosts(2, 2, 2, 1), EditCosts(9, 7, 3, 2)],
)
def test_audits_match_brute_force_across_arrow_batches(spark, costs):
    spark = sibling_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )
    rows = [
        row for n in range(400) for row in generate_conversation(2**62 + n, 1 + n % 9)
    ]
    rows += [
        *generate_conversation(None, 6),
        *rows[:30],
        (-1, 2**62 + 1, "user", "long " * 10**6 + "."),
    ]
    rows += [(-1, 2**62 + 4, "assistant", "Short.")]
    actual = audit_repairs(table(spark, rows), costs).collect()
    assert len(actual) == 402 and {
        row[0]: row[1:] for row in actual
    } == expected_audits(rows, costs)
    assert any("I" in row.audit for row in actual) == (costs != EditCosts())


def test_large_conversation_spills_and_matches_reference(spark):
    rows = [*generate_conversation(1, 3000), *generate_conversation(2, 5)]
    costs = EditCosts(2, 2, 2, 1)
    actual = audit_repairs(table(spark, rows), costs, block_chars=10_000).collect()
    assert {row[0]: row[1:] for row in actual} == (
        expected := expected_audits(rows, costs)
    )

    steps = plan_repairs(table(spark, rows[:3000]), costs, block_chars=10_000).collect()
    assert [step.step for step in steps] == list(range(len(steps)))
    assert (
        sum(step.cost for step in steps),
        "".join(s.edit for s in steps),
    ) == expected[1][5:7]
    assert re.fullmatch(
        "s?(ua)+", "".join(step.role[0] for step in steps if step.edit != "D")
    )
    assert not glob(f"{checkpoint_root(spark)}/gradfree/repair*")


def test_repair_shuffles_once_and_handles_empty_input(spark):
    audits = audit_repairs(table(spark, list(generate_conversation(1, 3))))
    assert audits._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    empty_df = table(spark, [])
    assert audit_repairs(empty_df).collect() == plan_repairs(empty_df).collect() == []
