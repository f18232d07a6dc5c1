import math
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import count

import numpy as np
import pytest
from tokenizers import Tokenizer

from gradfree.llm import jobs, workspace
from gradfree.llm.arrays import mix64
from gradfree.llm.bidding import BiddingConfig, _granted
from gradfree.llm.packing import assemble_sequences, pack_documents
from gradfree.llm.tokens import tokenizer_file
from tests.llm.support import ReferenceBm25, documents, generate_text
from tests.support import read_rows


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(jobs.production_packing_config().tokenizer)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def pack(spark, rows, **overrides):
    packed_df = pack_documents(
        documents(spark, rows), replace(jobs.production_packing_config(), **overrides)
    )
    return packed_df.orderBy("sequence_id", "offset")


def group_by_sequence(pieces):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    return [sequences[sequence_id] for sequence_id in range(len(sequences))]


def hash_number(number):
    return int(mix64(np.array([number], np.uint64))[0])


def pack_sequentially(rows, sizes, window, bidding):
    """Run a brute-force reference of the bidding algorithm. Rows must be sorted by row ID."""
    remaining = {row: size % window for row, size in enumerate(sizes) if size % window}
    sequences = [
        [(seed, remaining.pop(seed))]
        for seed in range(math.ceil(sum(remaining.values()) / window))
    ]
    bm25 = ReferenceBm25([text for _, text in rows])
    spreads = [1] * len(sequences)
    for round_index in count():
        if not remaining:
            return sequences, round_index, max(spreads)
        capacities = {
            seed: window - sum(n for _, n in sequence)
            for seed, sequence in enumerate(sequences)
        }
        capacities = {
            seed: capacity for seed, capacity in capacities.items() if capacity
        }
        active_seeds = [seed for seed in capacities if seed % 2 <= round_index]
        docs_per_seed = len(remaining) / len(capacities)
        depth = min(
            max(math.ceil(bidding.windows_asked * docs_per_seed), bidding.least_depth),
            len(remaining),
        )
        max_spread, bids = 2 ** int(math.log2(len(remaining) // depth)), []
        for seed in active_seeds:
            bucket_key, spread = hash_number(seed + (round_index << 48)), min(
                spreads[seed], max_spread
            )
            ranking = bm25.ranking(seed, remaining)
            bucket_hits = [
                hit
                for hit in ranking
                if (hash_number(hit[0]) - bucket_key) % spread == 0
            ]
            hits = ranking[:depth] + bucket_hits[:depth]
            seed_bids = {
                (row, hits.index((row, score)), -score, seed) for row, score in hits
            }
            doc_ids, n_packed = [
                rows[row][0] for row, _ in sequences[seed] + hits
            ], len(sequences[seed])
            bids += [
                bid
                for bid in seed_bids
                if doc_ids.index(rows[bid[0]][0]) == n_packed + bid[1]
            ] or seed_bids
        for _ in range(3):
            demand, offers = Counter(), []
            for row, rank, _, seed in sorted(
                bid for bid in bids if capacities[bid[-1]]
            ):
                if not demand[row] or demand[row] + capacities[seed] <= remaining[row]:
                    offers.append((seed, rank, row))
                demand[row] += capacities[seed]
            for seed, _, row in sorted(offers):
                if length := min(capacities[seed], remaining[row]):
                    sequences[seed].append((row, length))
                    capacities[seed] -= length
                    remaining[row] -= length
        for seed in filter(capacities.get, active_seeds):
            spreads[seed] = min(spreads[seed], max_spread) ** 2 * bidding.widening
        remaining = {row: n_tokens for row, n_tokens in remaining.items() if n_tokens}


@pytest.mark.parametrize(
    ("shard_load", "widening"), [(14_000, 8), (2**23, 8), (2**23, 1)]
)
def test_bidding_rounds_match_brute_force_regardless_of_sharding(
    spark, encode, shard_load, widening
):
    rows = [(n, generate_text(n, 10 + 7 * n % 130)) for n in range(150)]
    rows += rows[20:50] + [(200 + n, "the same few words") for n in range(25)]
    bidding = BiddingConfig(
        windows_asked=1, least_depth=2, widening=widening, shard_load=shard_load
    )
    pieces = pack(
        spark, rows, window=300, segment_bytes=7000, bidding=bidding
    ).collect()

    sorted_rows = [
        (doc_id, dict(rows)[doc_id])
        for _, doc_id in sorted({(p.row_id, p.doc_id) for p in pieces})
    ]
    sizes = [len(encode(text)) for _, text in sorted_rows]
    sort_keys = [
        (not size % 300, len(set(text.split())), doc_id)
        for size, (doc_id, text) in zip(sizes, sorted_rows)
    ]
    assert sort_keys == sorted(sort_keys)
    expected, n_rounds, max_spread = pack_sequentially(sorted_rows, sizes, 300, bidding)
    assert n_rounds > 4 and (max_spread > 1) == (widening > 1)
    actual = [
        [(piece.row_id, piece.length) for piece in sequence]
        for sequence in group_by_sequence(pieces)
    ]
    assert actual[: len(expected)] == expected


def test_packs_each_token_once_with_less_than_one_window_of_padding(spark, encode):
    rows = [(n, generate_text(n, n % 70)) for n in range(1, 150)] + [(150, "a " * 127)]
    rows += [
        (-1, None),
        (0, generate_text(0, 9000)),
        (None, "no id"),
        (None, None),
        rows[5],
        (6, "tie"),
    ]
    packed_df = pack(spark, rows, window=128, segment_bytes=30_000)
    pieces = packed_df.collect()
    reassembled = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.length) == (
            len(reassembled[piece[:2]]),
            len(piece.ids),
        )
        assert piece.ids_crc32 == zlib.crc32(np.array(piece.ids, "<u4"))
        assert (
            piece.start + piece.length == piece.doc_tokens
            or piece.offset + piece.length == 128
        )
        reassembled[piece[:2]] += piece.ids
    assert all(piece.doc_tokens == len(reassembled[piece[:2]]) for piece in pieces)
    expected = Counter((doc_id, *encode(text)) for doc_id, text in rows)
    assert (
        Counter((doc_id, *ids) for (doc_id, _), ids in reassembled.items()) == expected
    )

    sequences = [
        [token_id for piece in sequence for token_id in piece.ids]
        for sequence in group_by_sequence(pieces)
    ]
    assert max(map(len, sequences)) == 128 > sum(128 - len(ids) for ids in sequences)
    assembled = [
        row.ids for row in sorted(assemble_sequences(packed_df, 128, 0).collect())
    ]
    assert assembled == [(ids + [0] * 128)[:128] for ids in sequences]


def test_token_ids_are_sliced_without_join_or_shuffle(spark, encode, monkeypatch):
    plans, original_write = [], workspace._write

    def record_plan(df, *args, **kwargs):
        if "ids" in df.columns:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df, *args, **kwargs)

    monkeypatch.setattr(workspace, "_write", record_plan)
    rows = [(n, generate_text(n, 3 * n)) for n in range(60)]
    reassembled = defaultdict(list)
    pieces = pack(spark, rows, window=128, segment_bytes=2000).collect()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        reassembled[piece.doc_id] += piece.ids
    assert reassembled == {doc_id: encode(text) for doc_id, text in rows}
    assert plans and not any("Join" in plan or "Exchange" in plan for plan in plans)


def test_additional_shards_do_not_emit_extra_rows_per_seed(spark, monkeypatch):
    df_class = type(spark.range(0))
    rows = [(n, generate_text(n, 20 + n % 30)) for n in range(120)]
    original_map_in_arrow = df_class.mapInArrow
    bid_counter = spark.sparkContext.accumulator(0)

    def spy_map_in_arrow(df, func, schema):
        def count_bid_rows(batches):
            for batch in func(batches):
                bid_counter.add(len(batch) * ("room" in batch.schema.names))
                yield batch

        return original_map_in_arrow(df, count_bid_rows, schema)

    def stop_at_first_auction(bids_df, *_):
        raise InterruptedError(bids_df.count())

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    monkeypatch.setattr("gradfree.llm.bidding._granted", stop_at_first_auction)
    for shard_load in (20_000, 1000):
        bid_counter.value, bidding = 0, BiddingConfig(shard_load=shard_load)
        with pytest.raises(InterruptedError) as exc_info:
            pack(spark, rows, window=1000, segment_bytes=2000, bidding=bidding)
        assert 0 < bid_counter.value == exc_info.value.args[0]


def test_subsequent_auction_ranks_only_open_bids(spark, monkeypatch):
    auctions = []

    def stop_at_second_auction(bids_df, *args):
        grants_df = _granted(bids_df, *args)
        auctions.append((bids_df.collect(), grants_df.collect()))
        if len(auctions) == 2:
            raise InterruptedError
        return grants_df

    monkeypatch.setattr("gradfree.llm.bidding._granted", stop_at_second_auction)
    rows = [(n, generate_text(n, 20 + n % 30)) for n in range(120)]
    with pytest.raises(InterruptedError):
        pack(spark, rows, window=400, bidding=BiddingConfig(shard_load=20_000))
    (first_bids, grants), (second_bids, _) = auctions
    allocated = sum(
        (Counter({g.seed: g.length, g.row_id: g.length}) for g in grants), Counter()
    )
    updated_bids = {
        (b.seed, b.row_id, b.room - allocated[b.seed], b.tokens - allocated[b.row_id])
        for b in first_bids
    }
    open_bids = {bid for bid in updated_bids if min(bid[2:]) > 0}
    assert (
        open_bids
        and {(b.seed, b.row_id, b.room, b.tokens) for b in second_bids} == open_bids
    )


def test_packs_same_topic_documents_together(spark):
    topics = [
        "apple pear plum fruit",
        "train rail track station",
        "moon star comet orbit",
    ]
    pieces = pack(
        spark, [(n, f"the {topics[n % 3]}") for n in range(24)], window=24
    ).collect()
    assert [
        len({piece.doc_id % 3 for piece in sequence})
        for sequence in group_by_sequence(pieces)
    ] == [1] * 6


def test_packs_duplicates_into_separate_windows_when_possible(spark):
    pieces = pack(spark, [(1, "apple pear"), (2, "moon star")] * 2, window=6).collect()
    assert [
        {piece.doc_id for piece in sequence} for sequence in group_by_sequence(pieces)
    ] == [{1, 2}] * 2


def test_duplicate_doc_ids_with_null_text_fill_all_windows(spark):
    pieces = pack(spark, [(7, None)] * 500, window=100).collect()
    assert [len(sequence) for sequence in group_by_sequence(pieces)] == [100] * 5


def test_seed_query_uses_all_terms_and_matches_whole_words(spark):
    high_tf, low_tf, unrelated = (
        " ".join(f"{letter}{n}" for n in range(40)) for letter in "hlo"
    )
    filler = f"{unrelated} {unrelated.replace('o', 'p')}"
    seed_text = f"{high_tf} {high_tf} {low_tf} international"
    texts = [
        seed_text,
        *(f"{filler} {text}" for text in ("internationalize", "international", low_tf)),
    ]
    assert [
        piece.doc_id for piece in pack(spark, list(enumerate(texts))).collect()
    ] == [0, 3, 2, 1]


def test_documents_that_fill_whole_windows_need_no_seed(spark):
    pieces = pack(spark, [(1, "a b c"), (2, "a b c d e f g")], window=4).collect()
    assert [(piece.doc_id, piece.start, piece.sequence_id) for piece in pieces] == [
        (1, 0, 0),
        (2, 0, 1),
        (2, 4, 2),
    ]


def test_whitespace_preserving_tokenizer_encodes_full_text(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    text = "Two  spaces,\nand a line."
    (piece,) = pack(spark, [(1, text)], tokenizer=path, end_id=70_000).collect()
    assert piece.ids == [*Tokenizer.from_file(path).encode(text).ids, 70_000]


def test_empty_input_returns_no_rows(spark):
    assert pack(spark, []).collect() == []


def test_job_pieces_match_tokenizer_output(spark, encode, small_tables):
    tokens_by_doc = {
        row["doc_id"]: encode(row["text"])
        for row in read_rows(small_tables, "documents")
    }
    pieces = jobs.packed_pieces(spark, small_tables).collect()
    packed_counts = Counter()
    for piece in sorted(pieces):
        token_ids = np.array(tokens_by_doc[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    lengths = [
        sum(piece.length for piece in sequence)
        for sequence in group_by_sequence(pieces)
    ]
    assert max(lengths) == 4096 and len(lengths) == math.ceil(
        packed_counts.total() / 4096
    )
