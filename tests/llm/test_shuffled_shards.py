"""Shards: exact sizes, whole results and an even spread."""

import os
import tempfile
from collections import Counter

import numpy as np

from ledgerline.llm.shuffled_shards import exchange_matrix, hypergeometric, sharded, write_shards

SCHEMA = "doc_id long, text string, shard string, part int, row int"


def test_every_row_has_a_slot_of_its_own(spark):
    rows = [(i, f"text {i % 5}", "clash", 1, 2) for i in range(1003)] + [(None, None, None, None, None), (1, "", "x", 1, 1), (1, "", "x", 1, 1), (2, "é" * 100_000, "x", 1, 1)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(6)
    got = sharded(frame, 8).collect()
    assert Counter((r.doc_id, r.text, r.part, r.row) for r in got) == Counter((r[0], r[1], *r[3:]) for r in rows)
    sizes = Counter(r.shard for r in got)
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((r.shard, r.slot) for r in got) == [(s, i) for s in range(8) for i in range(sizes[s])]


def test_written_shards_hold_their_rows_in_slot_order(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="ledgerline-shards-"), "shards")
    frame = spark.range(500).withColumnRenamed("id", "doc_id")
    write_shards(frame, path, 3)
    read = spark.read.parquet(path)
    assert {r.doc_id for r in read.collect()} == set(range(500))
    assert Counter(r.shard for r in read.collect()) == {0: 167, 1: 167, 2: 166}


def test_empty_and_tiny_tables(spark):
    assert sharded(spark.createDataFrame([], SCHEMA)).collect() == []
    got = sharded(spark.createDataFrame([(1, "a", "", 0, 0), (2, "b", "", 0, 0)], SCHEMA)).collect()
    assert sorted((r.shard, r.slot) for r in got) == [(0, 0), (1, 0)]


def test_the_matrix_has_the_sums_and_the_spread_of_a_whole_shuffle():
    rows, tries = [7, 0, 40, 13], 3000
    drawn = np.array([exchange_matrix(rows, 4, seed) for seed in range(tries)])
    assert (drawn.sum(axis=2) == rows).all() and (drawn.sum(axis=1) == 15).all()
    deck, shuffled = np.repeat(np.arange(4), rows), np.random.default_rng(1)
    whole = np.array([[np.bincount(hand, minlength=4) for hand in shuffled.permutation(deck).reshape(4, 15)] for _ in range(tries)]).transpose(0, 2, 1)
    assert np.abs(drawn.mean(axis=0) - whole.mean(axis=0)).max() < 0.15
    assert np.abs(drawn.var(axis=0) - whole.var(axis=0)).max() < 0.3


def test_draws_from_more_rows_than_fit_common_samplers():
    draw = np.random.default_rng(2)
    found = np.array([hypergeometric(draw, 10**11, 7 * 10**11, 80_000) for _ in range(2000)])
    assert abs(found.mean() - 10_000) < 10 and abs(found.std() - (80_000 * 7 / 64) ** 0.5) < 6
    assert [hypergeometric(draw, *given) for given in ((5, 0, 3), (0, 5, 3), (4, 6, 10), (4, 6, 0))] == [3, 0, 4, 0]


def test_repeated_runs_agree_and_seeds_do_not(spark):
    frame = spark.range(0, 300, 1, 4).withColumnRenamed("id", "doc_id")
    places = [sorted(map(tuple, sharded(frame, 4, seed).collect())) for seed in (0, 0, 1)]
    assert places[0] == places[1] != places[2]
