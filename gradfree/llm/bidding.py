"""Fill seed documents' context windows with unused nearest neighbours through rounds of bidding.

Half of the seeds are active in the first round, and all of them from the second. In each round:

1. Each seed queries every index shard for its top unused documents, enough to fill a few windows,
   and bids for them. Candidates are deduplicated by family (rows that share a document id), and
   families already in the seed's window are excluded.
2. Each document is offered to the seed that ranks it highest. It is also offered to subsequent
   bidders as long as it has enough tokens to fill all of their windows.
3. Each seed accepts offers in rank order until its window is full. Leftover tokens of the last
   document return to the pool. This auction is repeated a few times over the remaining open bids.

A seed searches again only after exhausting its candidates. Similar seeds compete for the same
documents, so few of them can be filled per round. To reduce contention, such a seed bids first for
its top candidates and then for the top candidates in a pseudo-random sample of the documents. This
reaches lower-ranked documents and reduces overlap with competing seeds.

Each task maintains a running top-k for its seeds while scanning the shards, so a seed emits one
list of bids regardless of the shard count. Seeds, unused documents and their postings are stored as
tables, and the index is rebuilt whenever most of it has been consumed. Once the remaining data fits
in a quarter of a shard, a single task runs the remaining rounds with the same rules.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    inline,
    least,
    lit,
    row_number,
    when,
    zeroifnull,
)

from gradfree.functions.batches import Batches, map_batches, slices
from gradfree.llm.arrays import run_start_mask, mix64
from gradfree.llm.bm25 import NO_SCORE, Queries, Shard, group_into_blocks
from gradfree.llm.joins import join_summaries
from gradfree.llm.postings import CorpusStats, Postings, merge_document_frequencies
from gradfree.llm.tokens import release_encoder
from gradfree.llm.workspace import Lookup, SharedTable, Workspace
from gradfree.session import local_table

GRANTS_SCHEMA = "seed bigint, row_id bigint, auction bigint, rank bigint, length bigint"

# Fixed load that each row adds to a shard on top of its own postings, measured in postings.
ROW_OVERHEAD = 64

_SIDES = ("seeds", "unused")
_MEMBER_COLUMNS = ("row_id", "is_seed", "load", "tokens", "spread", "families")
_POOL_SCHEMA = (
    "part bigint, members array<struct<row_id:bigint, is_seed:boolean, load:bigint, "
    "tokens:bigint, spread:bigint, families:array<bigint>>>, seeds binary, unused binary"
)
_LINK_COLUMNS = ("row_id", "score", "family", "tokens")
_ROW_ID, _SCORE = map(_LINK_COLUMNS.index, ["row_id", "score"])
_BID_COLUMNS = ("seed", "room", "rank", *_LINK_COLUMNS)
_BIDS_SCHEMA = ", ".join(f"{name} bigint" for name in _BID_COLUMNS)

# Rebuild the pool once its stored load reaches this multiple of its remaining load.
_MAX_GROWTH_FACTOR = 4
# Search tasks per shard's worth of seed load, so each has enough work to justify an index scan.
_SEARCHES_PER_SHARD = 8
_LINK_LOAD = 2
_LINKS_AT_ONCE = 2**19
_BIDS_PER_BATCH = 2**16
_AUCTIONS_PER_ROUND = 3
# Up to this rank limit, Spark prunes the bids for a hot document before the shuffle.
_MAX_OFFERS = 999
# A larger spread could overflow 64 bits in the next update.
_MAX_VALUE_TO_SQUARE = 2**28


@dataclass(frozen=True)
class BiddingConfig:
    """Settings for neighbour search and bidding.

    A seed bids for ``windows_asked`` times its share of the unused documents, with a minimum of
    ``least_depth``. It also bids for the top documents in a 1-in-``spread`` sample. After each
    round that leaves it unfilled, its spread is squared and multiplied by ``widening``, so a few
    rounds resolve contention among any number of seeds. ``widening=1`` disables these extra bids,
    at the cost of many more rounds. ``shard_load`` is the number of postings that a task indexes at
    a time, and does not affect the result.
    """

    windows_asked: int = 4
    least_depth: int = 16
    widening: int = 8
    shard_load: int = 2**23

    def __post_init__(self):
        if (
            min(self.windows_asked, self.least_depth) < 1
            or not 1 <= self.shard_load <= 2**25
        ):
            raise ValueError(
                "expected some neighbours, and shards of up to 2 ** 25 postings"
            )
        if not 1 <= self.widening <= 64 or self.widening.bit_count() > 1:
            raise ValueError("the widening must be a power of two, up to 64")


@dataclass(frozen=True)
class _RoundState:
    bidding: BiddingConfig
    number: int
    n_seeds: int
    n_unused: int

    def admits(self, seed: int | np.ndarray | Column) -> bool | np.ndarray | Column:
        """Return whether a seed is active in this round."""
        return seed % 2 <= self.number

    @property
    def depth(self) -> int:
        """Number of neighbours to retrieve per seed."""
        requested = -(-self.bidding.windows_asked * self.n_unused // self.n_seeds)
        return min(max(requested, self.bidding.least_depth), self.n_unused)

    @property
    def auctions(self) -> range:
        """Ids of this round's auctions, numbered consecutively across rounds."""
        return range(
            self.number * _AUCTIONS_PER_ROUND, (self.number + 1) * _AUCTIONS_PER_ROUND
        )

    @property
    def widest_spread(self) -> int:
        """Largest power-of-two spread that still samples about ``depth`` documents."""
        return 1 << (self.n_unused // self.depth).bit_length() - 1


def create_pool(
    segments: DataFrame,
    doc_freqs: DataFrame,
    items: DataFrame,
    corpus: CorpusStats,
    config: BiddingConfig,
    ws: Workspace,
) -> DataFrame:
    """Weight the postings and store them in parts, each with ``seeds`` or an ``unused`` block.

    ``segments`` holds ``postings`` that identify documents by ``address``, and ``doc_freqs`` is the
    output of ``compute_document_frequencies``. Each item has a ``segment``, ``address``,
    ``row_id``, ``load``, ``is_seed`` flag, ``tokens`` (available tokens, or a seed's remaining
    capacity), ``spread`` and the ``families`` of its rows. Each output ``part`` lists its items in
    ``members``.
    """
    freq_lookup = ws.lookup(doc_freqs, "segment", corpus.n_segments)
    item_lookup = ws.lookup(items, "segment", corpus.n_segments)

    def weight_postings(batches: Batches) -> Iterator[_PoolItems]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            if len(members := item_lookup.rows(row["segment"].as_py())):
                freqs = merge_document_frequencies(
                    freq_lookup.rows(row["segment"].as_py())
                )
                postings = Postings.from_bytes(row["postings"].as_buffer()).weighed(
                    freqs, corpus
                )
                id_map = members["address"].to_numpy(), members["row_id"].to_numpy()
                yield from _PoolItems.of(
                    [postings.renamed(*id_map)], members.to_batches()
                ).sides()

    return _build_pool(segments, weight_postings, config, ws)


def fill_windows(
    pool: DataFrame, corpus: CorpusStats, config: BiddingConfig, ws: Workspace
) -> DataFrame:
    """Allocate all tokens of the unused documents to the seeds, which must have enough capacity.

    ``pool`` comes from :func:`create_pool` and is released by this call. Returns one row per
    granted token span, with its ``seed``, ``row_id`` and ``length``, the ``auction`` in which it
    was won and the ``rank`` of the winning bid.
    """
    grants = [local_table(pool.sparkSession, [], GRANTS_SCHEMA)]
    is_seed = col("is_seed")
    items = _explode_members(pool)
    roster = None
    pool_load = 0
    for round_idx in count():
        load_aggs = F.sum("load"), F.sum(when(is_seed, col("load")))
        *counts, load, query_load = items.agg(
            *map(count_if, [is_seed, ~is_seed]), *load_aggs
        ).first()
        now = _RoundState(config, round_idx, *counts)
        if not now.n_unused:
            break
        pool_load = pool_load or load
        is_last = 4 * load <= config.shard_load
        if round_idx:
            roster = ws.lookup(items, "part", corpus.n_segments)
        if round_idx and (is_last or _MAX_GROWTH_FACTOR * load <= pool_load):
            parts = pool.coalesce(
                -(-pool_load // (_MAX_GROWTH_FACTOR * config.shard_load))
            )
            old_pool = pool
            pool = _build_pool(
                parts, partial(_read_pool_parts, roster=roster), config, ws
            )
            items = _explode_members(pool)
            roster = None
            pool_load = load
            ws.release(old_pool)
        if is_last:
            final_grants = map_batches(
                pool.coalesce(1), partial(_run_remaining_rounds, now), GRANTS_SCHEMA
            )
            grants.append(ws.store(final_grants))
            break
        query_load = (query_load + _LINK_LOAD * now.depth * now.n_seeds) // (
            1 if round_idx else 2
        )
        n_tasks = min(
            -(-_SEARCHES_PER_SHARD * query_load // config.shard_load), corpus.n_segments
        )
        seeds = (
            pool.drop("unused").filter(col("seeds").isNotNull()).repartition(n_tasks)
        )
        search = partial(_search, now, ws.share(pool), roster)
        round_grants = _run_auctions(
            ws.store(map_batches(seeds, search, _BIDS_SCHEMA)), now, ws
        )
        items = ws.store(_apply_grants(items, round_grants, now))
        grants.append(round_grants.drop("family"))
    ws.release(pool)
    return reduce(DataFrame.unionByName, grants)


@dataclass(frozen=True)
class _PoolItems:
    """Postings segments of seeds or unused documents, with their members sorted by row id."""

    segments: list[Postings]
    members: pa.RecordBatch

    @classmethod
    def of(cls, segments: list[Postings], members: list[pa.RecordBatch]) -> _PoolItems:
        return cls(
            segments,
            pa.concat_batches(members).select(_MEMBER_COLUMNS).sort_by("row_id"),
        )

    @classmethod
    def gathered(
        cls, parts: Iterable[_PoolItems], target_load: int
    ) -> Iterator[_PoolItems]:
        """Merge consecutive parts, starting a new group once the load reaches ``target_load``."""
        segments, members, load = [], [], 0
        for part in (part for part in parts if part.segments):
            segments += part.segments
            members.append(part.members)
            load += sum(
                len(segment.values) for segment in part.segments
            ) + ROW_OVERHEAD * len(part.members)
            if load >= target_load:
                yield cls.of(segments, members)
                segments, members, load = [], [], 0
        if segments:
            yield cls.of(segments, members)

    def listed(self, row_ids: np.ndarray) -> pa.RecordBatch:
        """Look up members by row id."""
        return self.members.take(
            self.members["row_id"].to_numpy().searchsorted(row_ids)
        )

    def only(self, members: pa.RecordBatch) -> _PoolItems:
        row_ids = members["row_id"].to_numpy()
        filtered = (segment.only(row_ids) for segment in self.segments)
        return _PoolItems(
            [segment for segment in filtered if len(segment.rows)], members
        )

    def sides(self) -> tuple[_PoolItems, ...]:
        """Split the items into seeds and unused documents."""
        is_seed = self.members["is_seed"].to_numpy(zero_copy_only=False)
        return tuple(
            self.only(self.members.filter(mask)) for mask in (is_seed, ~is_seed)
        )

    def due(self, now: _RoundState) -> _PoolItems:
        """Return the seeds that are active in the given round."""
        return self.only(
            self.members.filter(now.admits(self.members["row_id"].to_numpy()))
        )


def _explode_members(pool: DataFrame) -> DataFrame:
    return pool.select("part", inline("members"))


def _build_pool(
    df: DataFrame,
    read_items: Callable[[Batches], Iterator[_PoolItems]],
    config: BiddingConfig,
    ws: Workspace,
) -> DataFrame:
    """Build a pool from the items read from ``df``, without shuffling the postings."""

    def build_parts(batches: Batches) -> Batches:
        release_encoder()
        for items in _PoolItems.gathered(read_items(batches), config.shard_load):
            seeds, unused = items.sides()
            for side, parts in zip(
                _SIDES, [seeds.segments, group_into_blocks(unused.segments)]
            ):
                for part in parts:
                    member_structs = items.listed(part.rows).to_struct_array()
                    members = pa.ListArray.from_arrays(
                        [0, len(member_structs)], member_structs
                    )
                    payload = dict.fromkeys(_SIDES, pa.nulls(1, pa.binary()))
                    payload[side] = [part.to_bytes()]
                    yield pa.record_batch(
                        {"part": part.rows[:1], "members": members, **payload}
                    )
            del items, seeds, unused

    # Store uncompressed: every search reads all blocks, so decompression would be expensive.
    return ws.store(map_batches(df, build_parts, _POOL_SCHEMA), compressed=False)


def _read_pool_parts(
    batches: Batches, roster: Lookup | None = None
) -> Iterator[_PoolItems]:
    """Deserialize the parts whose postings were read, filtered to ``roster`` members if given."""
    for row in (dict(row) for batch in batches for row in batch.to_struct_array()):
        for payload in (
            row[side] for side in _SIDES if side in row and row[side].is_valid
        ):
            postings = Postings.from_bytes(payload.as_buffer())
            if roster is None:
                members = pa.RecordBatch.from_struct_array(row["members"].values)
                yield _PoolItems.of([postings], [members])
            elif len(members := roster.rows(row["part"].as_py())):
                yield _PoolItems.of(
                    [postings.only(members["row_id"].to_numpy())], members.to_batches()
                )


def _search(
    now: _RoundState, pool: SharedTable, roster: Lookup | None, batches: Batches
) -> Batches:
    """Yield bids for a task's seeds, scanning the unused documents one shard at a time."""

    def read_shards() -> Iterator[_PoolItems]:
        # Set the target below the shard load, because the last block may overshoot it.
        blocks = pool.batches(
            ["part", "unused", *["members"] * (roster is None)], n_rows=1
        )
        return _PoolItems.gathered(
            _read_pool_parts(blocks, roster), now.bidding.shard_load // 2
        )

    release_encoder()
    active_seeds = (part.due(now) for part in _read_pool_parts(batches, roster))
    # Allow for skew in the seeds per task, because a second group costs another index scan.
    for seeds in _PoolItems.gathered(
        active_seeds, 2 * now.bidding.shard_load // _SEARCHES_PER_SHARD
    ):
        yield from _generate_bids(now, seeds, read_shards)


def _generate_bids(
    now: _RoundState, seeds: _PoolItems, read_shards: Callable[[], Iterable[_PoolItems]]
) -> Batches:
    """Yield each seed's bids for its top documents across all shards."""
    row_ids = np.concatenate([segment.rows for segment in seeds.segments])
    queries = Shard.queries(seeds.segments)
    query_idx = np.arange(len(row_ids))
    for chunk in slices(len(row_ids), _LINKS_AT_ONCE // now.depth + 1):
        bidders = seeds.listed(row_ids[chunk])
        candidates = _rank_candidates(
            now, bidders, queries.take(query_idx[chunk]), read_shards()
        )
        for batch_slice in slices(len(bidders), _BIDS_PER_BATCH // now.depth + 1):
            yield _deduplicate_by_family(
                bidders[batch_slice], np.hstack(candidates[:, batch_slice])
            )


def _rank_candidates(
    now: _RoundState,
    bidders: pa.RecordBatch,
    queries: Queries,
    shards: Iterable[_PoolItems],
) -> np.ndarray:
    """Merge each shard's candidates into a running top-k, indexed by tier, seed and rank."""
    sample_hashes = mix64(
        (bidders["row_id"].to_numpy() + (now.number << 48)).view(np.uint64)
    )
    spreads = np.minimum(bidders["spread"].to_numpy(), now.widest_spread)
    top_k = np.full((2, len(bidders), now.depth, len(_LINK_COLUMNS)), NO_SCORE)
    for unused in shards:
        shard = Shard(unused.segments, block_documents=None)
        min_scores = top_k[:, :, -1, _SCORE]
        doc_idx, scores = shard.search(
            queries, now.depth, sample_hashes, spreads, least=min_scores
        )
        families = unused.members["families"].flatten().to_numpy()
        doc_metadata = np.column_stack(
            [shard.rows, shard.rows, families, unused.members["tokens"]]
        )
        del shard, unused
        tiers, seed_idx = np.nonzero(scores[..., 0] != NO_SCORE)
        for chunk in slices(len(seed_idx), _BIDS_PER_BATCH // now.depth + 1):
            chunk_idx = tiers[chunk], seed_idx[chunk]
            hits = doc_metadata.take(doc_idx[chunk_idx], axis=0)
            hits[..., _SCORE] = scores[chunk_idx]
            candidates = np.hstack([top_k[chunk_idx], hits])
            order = np.lexsort((candidates[..., _ROW_ID], -candidates[..., _SCORE]))[
                :, : now.depth
            ]
            order += np.arange(len(candidates))[:, None] * 2 * now.depth
            top_k[chunk_idx] = candidates.reshape(-1, len(_LINK_COLUMNS)).take(
                order, axis=0
            )
    return top_k


def _deduplicate_by_family(
    bidders: pa.RecordBatch, candidates: np.ndarray
) -> pa.RecordBatch:
    """Build bids for each seed's top-ranked candidate per family, skipping families it already has.

    If that leaves a seed with no bids, its candidates are deduplicated by row id instead.
    """
    seed_idx, ranks = np.nonzero(candidates[..., _SCORE] != NO_SCORE)
    row_ids, scores, families, tokens = candidates[seed_idx, ranks].T
    seen_families = bidders["families"]
    seen_seed_idx = seen_families.value_parent_indices().to_numpy()
    keep = _first_occurrence_mask(
        np.append(seen_seed_idx, seed_idx), np.append(seen_families.flatten(), families)
    )
    keep = keep[len(seen_seed_idx) :]
    fallback_idx = np.flatnonzero(~np.isin(seed_idx, seed_idx[keep]))
    keep[fallback_idx] = _first_occurrence_mask(
        seed_idx[fallback_idx], row_ids[fallback_idx]
    )
    seed_columns = bidders.select(["row_id", "tokens"]).take(seed_idx).columns
    return pa.record_batch(
        [*seed_columns, ranks, row_ids, scores, families, tokens], _BID_COLUMNS
    ).filter(keep)


def _first_occurrence_mask(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first occurrence of each (key, value) pair."""
    order = np.lexsort((values, keys))
    is_first = np.empty(len(keys), bool)
    is_first[order] = run_start_mask(keys[order]) | run_start_mask(values[order])
    return is_first


def _run_auctions(bids: DataFrame, now: _RoundState, ws: Workspace) -> DataFrame:
    """Run all auctions of a round and return the token spans granted to the seeds."""
    grants = []
    for auction_id in now.auctions:
        if grants:
            bids = ws.store(_refresh_open_bids(bids, grants[-1]))
        grants.append(ws.store(_granted(bids, auction_id)))
    return reduce(DataFrame.union, grants)


def _refresh_open_bids(bids: DataFrame, grants: DataFrame) -> DataFrame:
    """Deduct grants from document tokens and seed capacity, dropping bids where either runs out."""
    for key, amount_col in (("row_id", "tokens"), ("seed", "room")):
        granted_totals = grants.groupBy(key).agg(F.sum("length").alias("gone"))
        bids = join_summaries(bids, granted_totals, key, "left")
        bids = bids.withColumn(amount_col, col(amount_col) - zeroifnull("gone")).drop(
            "gone"
        )
        bids = bids.filter(col(amount_col) > 0)
    return bids


def _granted(bids: DataFrame, auction_id: int) -> DataFrame:
    """Run one auction over the open bids and return the token spans granted to the seeds."""

    def cumulative_window(key: str, *order_by: str | Column) -> Window:
        return (
            Window.partitionBy(key)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    doc_window = cumulative_window("row_id", "rank", desc("score"), "seed")
    window_cols = {
        "place": row_number().over(doc_window),
        "wanted": F.sum("room").over(doc_window),
    }
    top_bids = bids.withColumns(window_cols).filter(col("place") <= _MAX_OFFERS)
    offers = top_bids.filter((col("place") == 1) | (col("wanted") <= col("tokens")))
    preceding_tokens = F.sum("tokens").over(cumulative_window("seed", "rank")) - col(
        "tokens"
    )
    length = least("tokens", col("room") - preceding_tokens).alias("length")
    auction_col = lit(auction_id).cast("long").alias("auction")
    return offers.select(
        "seed", "row_id", auction_col, "rank", length, "family"
    ).filter("length > 0")


def _apply_grants(items: DataFrame, grants: DataFrame, now: _RoundState) -> DataFrame:
    """Update the items with a round's grants, dropping full seeds and exhausted documents."""
    item_grants = grants.withColumn("row_id", explode(array("seed", "row_id")))
    granted_totals = item_grants.groupBy("row_id").agg(
        F.sum("length").alias("traded"), collect_list("family").alias("won")
    )
    won_families = when(col("is_seed"), col("won"))
    is_active_seed = col("is_seed") & now.admits(col("row_id"))
    spread = least("spread", lit(min(now.widest_spread, _MAX_VALUE_TO_SQUARE)))
    next_spread = spread * spread * now.bidding.widening
    updates = {
        "tokens": col("tokens") - zeroifnull("traded"),
        "spread": when(is_active_seed, next_spread).otherwise(col("spread")),
        "families": coalesce(array_union("families", won_families), "families"),
    }
    updated_items = items.join(granted_totals, "row_id", "left").withColumns(updates)
    return updated_items.filter(col("tokens") > 0).select(items.columns)


def _run_remaining_rounds(now: _RoundState, batches: Batches) -> Batches:
    """Run all remaining rounds in a single task, for a pool that is smaller than a shard."""
    seeds, unused = next(_PoolItems.gathered(_read_pool_parts(batches), 2**62)).sides()
    unused = _PoolItems(list(group_into_blocks(unused.segments)), unused.members)

    def read_shards() -> list[_PoolItems]:
        return [unused]

    while len(unused.members):
        now = _RoundState(
            now.bidding, now.number, len(seeds.members), len(unused.members)
        )
        if (active_seeds := seeds.due(now)).segments:
            bids = [
                bid
                for batch in _generate_bids(now, active_seeds, read_shards)
                for bid in batch.to_pylist()
            ]
            member_maps = [
                {m["row_id"]: m for m in side.members.to_pylist()}
                for side in (seeds, unused)
            ]
            grants = [
                g
                for auction_id in now.auctions
                for g in _run_local_auction(bids, *member_maps, auction_id)
            ]
            for seed in filter(now.admits, member_maps[0]):
                spread = min(
                    member_maps[0][seed]["spread"],
                    now.widest_spread,
                    _MAX_VALUE_TO_SQUARE,
                )
                member_maps[0][seed]["spread"] = spread * spread * now.bidding.widening
            if grants:
                yield pa.RecordBatch.from_pylist(grants)
            remaining = (
                [member for member in side.values() if member["tokens"]]
                for side in member_maps
            )
            seeds, unused = (
                side.only(pa.RecordBatch.from_pylist(members, side.members.schema))
                for side, members in zip((seeds, unused), remaining, strict=True)
            )
        now = _RoundState(now.bidding, now.number + 1, now.n_seeds, now.n_unused)


def _run_local_auction(
    bids: list[dict], seeds: dict, unused: dict, auction_id: int
) -> Iterator[dict]:
    """Run the :func:`_granted` auction in memory, updating member tokens and families in place."""
    open_bids = (bid for bid in bids if seeds[bid["seed"]]["tokens"])
    sorted_bids = sorted(
        (bid["row_id"], bid["rank"], -bid["score"], bid["seed"]) for bid in open_bids
    )
    offers = []
    for row_id, doc_bids in groupby(sorted_bids, itemgetter(0)):
        requested_tokens = 0
        for position, (_, rank, _, seed) in enumerate(islice(doc_bids, _MAX_OFFERS)):
            requested_tokens += seeds[seed]["tokens"]
            if not position or requested_tokens <= unused[row_id]["tokens"]:
                offers.append((seed, rank, row_id))
    for seed, rank, row_id in sorted(offers):
        if length := min(seeds[seed]["tokens"], unused[row_id]["tokens"]):
            seeds[seed]["tokens"] -= length
            seeds[seed]["families"] += unused[row_id]["families"]
            unused[row_id]["tokens"] -= length
            yield dict(
                seed=seed, row_id=row_id, auction=auction_id, rank=rank, length=length
            )
