r"""Formatting conversations for training, with SQL functions only.

Adjacent turns of one role are merged into one block::

    <turn>user<text>Hello.<more>Anyone there?</turn>
    <turn>assistant<text>Yes.</turn>

A marker within a role or a text gets a backslash after its bracket, as in ``<\/turn>``, and one
that has backslashes there already gets one more. So no text can open or close a turn, nothing else
is changed, and :func:`read_turns` gives back exactly what went in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    lag,
    lead,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
)

from gradfree.llm.prefix_sums import with_prefix_sums
from gradfree.llm.workspace import materialize

OPEN = "<turn>"
BODY = "<text>"
MORE = "<more>"
CLOSE = "</turn>\n"
_MARKER_TAIL = r"(\\*(?:turn|text|more|/turn)>)"

PART_CHARS = 2**20
_TURN_CHARS = 2**8


def format_conversations(
    turns: DataFrame, loss_role: str = "assistant", part_chars: int = PART_CHARS
) -> DataFrame:
    """Render turns (``conv_id``, ``turn``, ``role``, ``text``) as training text with a loss mask.

    Every row is a turn, repeated rows too. They are ordered by ``turn``, nulls first, and then by
    role and text. A null role or text is empty, the rows without a ``conv_id`` are one
    conversation, and other columns are ignored. A conversation of more than about ``part_chars``
    characters is cut between turns into parts, each with a row of its own, so that no task has to
    hold all of it. Laid end to end, the parts are exactly the uncut text. An empty table gives no
    rows.

    Returns ``conv_id``, ``part`` (null for a whole conversation, else ascending from 0), ``text``,
    ``loss_spans`` (the ``start``, from 0, and the ``length`` in code points of each text of
    ``loss_role``) and ``continued_role``: the role of the block that the part before left open.
    """
    filled = [coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    blocks = _group_blocks_by_part(turns.select("conv_id", "turn", *filled), part_chars)

    def pieces_of(block: Column, place: Column) -> Column:
        opens = (place > 0) | col("continued_role").isNull()
        closes = (place < size("blocks") - 1) | col("open_role").isNull()
        return _render_block(block, loss_role, opens, closes)

    pieces = flatten(transform("blocks", pieces_of))
    return blocks.withColumn("pieces", pieces).select(
        "conv_id",
        "part",
        array_join("pieces.text", "").alias("text"),
        _compute_loss_spans(col("pieces")).alias("loss_spans"),
        "continued_role",
    )


def read_turns(formatted: Column, continued_role: Column | None = None) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted text, merged turns apart again.

    A part of a conversation can begin within a block, so it needs its ``continued_role``.
    """
    if continued_role is not None:
        reopened = concat(
            _format_header(continued_role), substr(formatted, lit(len(MORE) + 1))
        )
        formatted = when(continued_role.isNull(), formatted).otherwise(reopened)

    def turns_of(block: Column) -> Column:
        role = unescape(substring_index(substring_index(block, BODY, 1), OPEN, -1))
        texts = transform(split(substring_index(block, BODY, -1), MORE), unescape)
        return transform(
            texts, lambda text: struct(role.alias("role"), text.alias("text"))
        )

    return flatten(transform(array_remove(split(formatted, CLOSE), ""), turns_of))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All that lies under the loss mask, as it was before escaping."""
    texts = transform(loss_spans, lambda s: substring(formatted, s.start + 1, s.length))
    return array_join(transform(texts, unescape), "")


def escape(text: Column) -> Column:
    """Disarm the template's markers within a text."""
    return regexp_replace(text, "<" + _MARKER_TAIL, r"<\\$1")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return regexp_replace(text, r"<\\" + _MARKER_TAIL, "<$1")


def _group_blocks_by_part(turns: DataFrame, part_chars: int) -> DataFrame:
    """The ``blocks`` of each part, and the roles of those that it shares with its neighbours.

    Only long conversations are cut. The others need no running total.
    """

    def merged(parts: DataFrame) -> DataFrame:
        in_order = sort_array(collect_list(struct("turn", "role", "text")))
        return parts.groupBy("conv_id", "part").agg(
            _merge_roles(in_order).alias("blocks")
        )

    def uncut(short: DataFrame) -> DataFrame:
        no_roles = dict.fromkeys(
            ["continued_role", "open_role"], lit(None).cast("string")
        )
        return merged(short.withColumn("part", lit(None).cast("long"))).withColumns(
            no_roles
        )

    chars = F.length("role") + F.length("text") + _TURN_CHARS
    sizes = turns.groupBy(col("conv_id").alias("long_id")).agg(
        F.sum(chars).alias("chars")
    )
    long = materialize(
        sizes.filter(col("chars") > part_chars).drop("chars"), "long-conversations"
    )
    if long.isEmpty():
        return uncut(turns)
    is_long = col("conv_id").eqNullSafe(col("long_id"))
    summed = with_prefix_sums(
        turns.join(long, is_long, "semi"),
        {"part": chars},
        ["turn"],
        ["conv_id"],
        ["role", "text"],
    )
    cut = summed.withColumn("part", floor(col("part") / part_chars))
    is_own = is_long & (col("part") == col("long_part"))
    parts = (
        merged(cut).join(_find_boundary_roles(cut), is_own).drop("long_id", "long_part")
    )
    return parts.unionByName(uncut(turns.join(long, is_long, "anti")))


def _find_boundary_roles(cut: DataFrame) -> DataFrame:
    """For each part, the role that speaks on both sides of its start, and of its end, if any."""
    order = struct("turn", "role")
    first = col("first.role")
    last = col("last.role")
    parts = cut.groupBy(col("conv_id").alias("long_id"), col("part").alias("long_part"))
    in_order = Window.partitionBy("long_id").orderBy("long_part")
    return parts.agg(F.min(order).alias("first"), F.max(order).alias("last")).select(
        "long_id",
        "long_part",
        when(lag(last).over(in_order) == first, first).alias("continued_role"),
        when(lead(first).over(in_order) == last, last).alias("open_role"),
    )


def _merge_roles(turns: Column) -> Column:
    """Fold ordered turns into blocks of a ``role`` and its consecutive ``texts``."""

    def add(blocks: Column, turn: Column) -> Column:
        last = try_element_at(blocks, lit(-1))
        longer = last.withField("texts", array_append(last.texts, turn.text))
        new = struct(turn.role.alias("role"), array(turn.text).alias("texts"))
        merged = array_append(F.slice(blocks, 1, size(blocks) - 1), longer)
        return when(last.role == turn.role, merged).otherwise(array_append(blocks, new))

    return aggregate(
        turns, array().cast("array<struct<role:string,texts:array<string>>>"), add
    )


def _format_header(role: Column) -> Column:
    return concat(lit(OPEN), escape(role), lit(BODY))


def _render_block(
    block: Column, loss_role: str, opens: Column, closes: Column
) -> Column:
    """A block as pieces of ``text``, each under the ``loss`` or not."""

    def piece(text: Column, loss: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(loss).alias("loss"))

    def introduced(text: Column, place: Column) -> Column:
        marker = when(opens & (place == 0), _format_header(block.role)).otherwise(MORE)
        return array(piece(marker), piece(escape(text), block.role == loss_role))

    end = piece(when(closes, CLOSE).otherwise(""))
    return array_append(flatten(transform(block.texts, introduced)), end)


def _compute_loss_spans(pieces: Column) -> Column:
    def advance(state: Column, piece: Column) -> Column:
        length = F.length(piece.text)
        span = struct(state.at.alias("start"), length.alias("length"))
        spans = when(piece.loss, array_append(state.spans, span)).otherwise(state.spans)
        return struct((state.at + length).alias("at"), spans.alias("spans"))

    none = array().cast("array<struct<start:int,length:int>>")
    start = struct(lit(0).alias("at"), none.alias("spans"))
    return aggregate(pieces, start, advance, lambda state: state.spans)
