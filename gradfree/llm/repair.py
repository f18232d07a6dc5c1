"""Repair conversation structure by streaming over each conversation's sorted turns.

Rows are shuffled once, by conversation. Duplicate detection and turn ordering use Spark's own
sorts, which can spill to disk. Each task then carries the ``turn_edits`` state across Arrow batches.
A row's edit is only known once its conversation ends, so very large conversations spill their rows
and backpointers, block by block, to the shared checkpoint directory. A task holds one block in
memory regardless of conversation length, but each conversation is processed by a single task.
"""

from __future__ import annotations

import hashlib
import json
import string
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from io import StringIO
from itertools import count, groupby
from operator import itemgetter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, right, row_number, rtrim, when

from gradfree.llm import turn_edits
from gradfree.llm.turn_edits import EditCosts
from gradfree.llm.workspace import open_file_system
from gradfree.session import ship_package
from gradfree.sources.files import new_scratch_path, qualify_path

BLOCK_CHARS = 2**22
FAULTS = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_ROW_CHARS = 128
_VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}
_STEPS_SCHEMA = (
    "conv_id bigint, step bigint, edit string, cost bigint, turn bigint, given_role string, "
    "fault string, new_turn bigint, role string, text string"
)
_AUDITS_SCHEMA = ", ".join(
    [
        *(f"{name} bigint" for name in ("conv_id", *COUNT_COLUMNS)),
        "audit string, repaired_sha256 string",
    ]
)


class _RepairStep(NamedTuple):
    edit: str
    cost: int
    turn: int | None
    given_role: str | None
    fault: str | None
    role: str | None
    text: str


def plan_repairs(
    turns: DataFrame, costs: EditCosts = EditCosts(), block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Plan minimum-cost edits to repair conversations (``conv_id``, ``turn``, ``role``, ``text``).

    A valid conversation is either empty, or an optional system row followed by one or more
    user/assistant pairs. Roles are matched on their first letter. Rows are ordered by turn (nulls
    first), role and text. A row's ``fault`` is the first match among ``blank`` (only ASCII
    whitespace), ``duplicate`` (same role and text as an earlier row) and ``truncated`` (does not end
    in one of ``.!?``). Blank and duplicate rows are always deleted. Cost ties are broken by taking
    the lexicographically smallest edit script.

    A null role or text is treated as empty, and rows with a null id form one conversation. Long
    texts are never truncated. Other columns are ignored, and empty input returns no rows. A
    conversation spills every ``block_chars`` characters, which does not affect the result.

    Returns one row per edit: ``conv_id``, the zero-based ``step``, the ``edit`` (``K`` to keep,
    ``R`` to reassign the role, ``D`` to delete, ``I`` to insert an empty row), its ``cost``, the
    input row's ``turn``, ``given_role`` and ``fault``, the resulting ``new_turn`` (consecutive from
    0) and ``role`` (both null for deleted rows), and ``text``.
    """
    return _map_conversations(turns, costs, block_chars, _number_steps, _STEPS_SCHEMA)


def repair_conversations(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Apply :func:`plan_repairs`; return ``conv_id``, renumbered ``turn``, ``role`` and ``text``."""
    repaired = plan_repairs(turns, costs).where(col("edit") != "D")
    return repaired.select("conv_id", col("new_turn").alias("turn"), "role", "text")


def audit_repairs(
    turns: DataFrame, costs: EditCosts = EditCosts(), block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Aggregate the edits from :func:`plan_repairs` per conversation in a streaming pass.

    Returns ``conv_id``, ``gaps`` (count of missing turn numbers), the counts of ``blank``,
    ``duplicate`` and ``truncated`` rows, ``illegal`` (count of invalid role transitions), the total
    ``cost``, the edit codes concatenated into an ``audit`` string, and ``repaired_sha256``: the
    digest of the repaired rows, formatted as ``role:text`` and joined with newlines.
    """
    return _map_conversations(
        turns, costs, block_chars, _summarise_steps, _AUDITS_SCHEMA
    )


def _map_conversations(
    turns: DataFrame,
    costs: EditCosts,
    block_chars: int,
    steps_to_rows: Callable[[Iterator[_RepairStep]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    if min(costs) < 0 or costs.insert < 1:
        raise ValueError(
            "no cost may be negative, and an insertion has to cost something"
        )
    spark = turns.sparkSession
    column_names = [column.split()[0] for column in schema.split(",")]
    ship_package(spark)
    plan_edits = partial(
        _plan_conversation_edits,
        costs,
        block_chars,
        qualify_path(spark, new_scratch_path(spark, "repair")),
    )

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (
            row
            for batch in batches
            for row in zip(*(batch[name].tolist() for name in batch))
        )
        output_rows, n_chars = [], 0
        for conv_id, conv_rows in groupby(rows, itemgetter(0)):
            for values in steps_to_rows(plan_edits(row[1:] for row in conv_rows)):
                output_rows.append((_parse_optional_int(conv_id), *values))
                n_chars += _ROW_CHARS + len(values[-1])
                if n_chars >= block_chars:
                    yield pd.DataFrame(output_rows, columns=column_names, dtype=object)
                    output_rows, n_chars = [], 0
        yield pd.DataFrame(output_rows, columns=column_names, dtype=object)

    return _sort_and_flag_faults(turns).mapInPandas(process_partition, schema)


def _sort_and_flag_faults(turns: DataFrame) -> DataFrame:
    key_cols = [col(name).cast("long") for name in ("conv_id", "turn")]
    text_cols = [coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    occurrence = row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    )
    last_char = right(rtrim("text", lit(string.whitespace)), lit(1))
    fault = (
        when(last_char == "", "blank")
        .when(col("copy") > 1, "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )
    ranked = (
        turns.select(*key_cols, *text_cols)
        .repartition("conv_id")
        .withColumn("copy", occurrence)
    )
    sorted_turns = ranked.sortWithinPartitions(
        "conv_id", "turn", "role", "text", "copy"
    )
    # Cast to string: pandas would lose precision on a 64-bit integer column that contains nulls.
    string_keys = [col(name).cast("string") for name in ("conv_id", "turn")]
    return sorted_turns.select(*string_keys, "role", "text", fault.alias("fault"))


def _parse_optional_int(value: str | None) -> int | None:
    return int(value) if isinstance(value, str) else None


class _SpillStore:
    """Storage for one conversation's spilled blocks. The directory is created on first write."""

    def __init__(self, prefix: str):
        self._prefix, self.n_blocks = prefix, 0

    def append(self, rows: list[tuple], pointers: bytes) -> None:
        if not self.n_blocks:
            self._file_system, self._folder = open_file_system(
                f"{self._prefix}-{uuid.uuid4().hex}"
            )
            self._file_system.create_dir(self._folder)
        self.n_blocks += 1
        for kind, content in (
            ("rows", json.dumps(rows).encode()),
            ("pointers", pointers),
        ):
            with self._file_system.open_output_stream(
                self._path(self.n_blocks - 1, kind)
            ) as file:
                file.write(content)

    def read(self, block: int, kind: str) -> bytes:
        with self._file_system.open_input_stream(self._path(block, kind)) as file:
            return file.read()

    def remove(self) -> None:
        if self.n_blocks:
            self._file_system.delete_dir(self._folder)

    def _path(self, block: int, kind: str) -> str:
        return f"{self._folder}/{block}.{kind}.zst"


def _plan_conversation_edits(
    costs: EditCosts, block_chars: int, prefix: str, rows: Iterable[tuple]
) -> Iterator[_RepairStep]:
    """Yield one conversation's edits using a forward pass, a traceback and a forward replay."""
    spill = _SpillStore(prefix)
    try:
        frontier, buffered_rows, pointers, n_chars = (
            turn_edits.INITIAL_FRONTIER,
            [],
            bytearray(),
            0,
        )
        for row in rows:
            if n_chars >= block_chars:
                spill.append(buffered_rows, bytes(pointers))
                buffered_rows, pointers, n_chars = [], bytearray(), 0
            _, role, text, fault = row
            frontier, row_pointers = turn_edits.advance(
                frontier, role[:1], fault, costs
            )
            buffered_rows.append(row)
            pointers += row_pointers
            n_chars += _ROW_CHARS + len(role) + len(text)

        state = turn_edits.best_final_state(frontier, costs)
        last_block_moves = moves = list(turn_edits.trace_back(pointers, state))
        block_end_states = bytearray(spill.n_blocks)
        for block in reversed(range(spill.n_blocks)):
            _, block_end_states[block] = moves[-1]
            moves = list(
                turn_edits.trace_back(
                    spill.read(block, "pointers"), block_end_states[block]
                )
            )

        for block, end_state in enumerate(block_end_states):
            moves = list(
                turn_edits.trace_back(spill.read(block, "pointers"), end_state)
            )
            yield from _apply_moves(json.loads(spill.read(block, "rows")), moves, costs)
        yield from _apply_moves(buffered_rows, last_block_moves, costs)
        for _ in range(turn_edits.CLOSING_INSERTS[state]):
            role, state = turn_edits.next_role_and_state(state)
            yield _RepairStep("I", costs.insert, None, None, None, role, "")
    finally:
        spill.remove()


def _apply_moves(
    rows: list, reversed_moves: list[tuple[str, int]], costs: EditCosts
) -> Iterator[_RepairStep]:
    for (turn, given_role, text, fault), (move, state) in zip(
        rows, reversed_moves[::-1], strict=True
    ):
        expected_role, state = turn_edits.next_role_and_state(state)
        if move[0] == "I":
            yield _RepairStep("I", costs.insert, None, None, None, expected_role, "")
            expected_role, _ = turn_edits.next_role_and_state(state)
        if move == "D":
            role, cost = None, costs.delete
        else:
            role, cost = (
                (given_role, 0) if move[-1] == "K" else (expected_role, costs.rerole)
            )
            cost += costs.truncated * (fault == "truncated")
        yield _RepairStep(
            move[-1], cost, _parse_optional_int(turn), given_role, fault, role, text
        )


def _number_steps(steps: Iterator[_RepairStep]) -> Iterator[tuple]:
    new_turns = count()
    for step_index, (edit, *other_fields, role, text) in enumerate(steps):
        yield step_index, edit, *other_fields, (
            None if edit == "D" else next(new_turns)
        ), role, text


def _summarise_steps(steps: Iterator[_RepairStep]) -> Iterator[tuple]:
    counts = Counter()
    audit = StringIO()
    digest = hashlib.sha256()
    separator = ""
    previous_turn = None
    role_initial = None
    for step in steps:
        audit.write(step.edit)
        counts["cost"] += step.cost
        counts[step.fault] += 1
        if step.edit != "D":
            digest.update(f"{separator}{step.role}:{step.text}".encode())
            separator = "\n"
        if step.edit != "I":
            transition = role_initial, (role_initial := step.given_role[:1])
            counts["illegal"] += (
                transition[0] is not None and transition not in _VALID_ROLE_TRANSITIONS
            )
        if step.turn is not None:
            counts["gaps"] += (
                0 if previous_turn is None else max(step.turn - previous_turn - 1, 0)
            )
            previous_turn = step.turn
    metrics = (min(counts[name], 2**63 - 1) for name in COUNT_COLUMNS)
    yield *metrics, audit.getvalue(), digest.hexdigest()
