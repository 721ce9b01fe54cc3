"""Jaccard groups against a comparison of every pair."""

import random
from collections import Counter
from itertools import combinations

from ledgerline.llm.jaccard_join import _squares, jaccard_components

SCHEMA = "doc_id long, text string, n_shingles string"


def brute_force(rows):
    sets = []
    for _, text, _ in rows:
        words = (text or "").encode().lower().split()
        size = min(5, len(words))
        sets.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            root[find(i)] = find(j)
    groups = {}
    for i, row in enumerate(rows):
        groups.setdefault(find(i), []).append(row[0])
    found = []
    for i, row in enumerate(rows):
        ids = [x for x in groups[find(i)] if x is not None]
        found.append((row[0], len(sets[i]), min(ids) if ids else None))
    return found


def test_groups_equal_the_comparison_of_all_pairs(spark):
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(12):
        base = draw.choices(vocabulary, k=draw.choice([3, 9, 60, 200]))
        for _ in range(draw.choice([1, 2, 25])):
            copy = list(base)
            for _ in range(draw.randrange(0, 1 + len(base) // 25)):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            rows.append((len(rows) * 7 % 1009, " ".join(copy), "x"))
    passage = draw.choices(vocabulary, k=60)
    rows += [(2000 + i, " ".join(passage + draw.choices(vocabulary, k=30)), None) for i in range(30)]
    rows += [(3000, None, None), (3001, "", None), (3002, " \n\t", None), (3003, "One  two\nTHREE", None),
             (3004, "one two three", None), (3005, "é É", None), (3006, "é é", None), (None, rows[0][1], None), rows[5], rows[5]]
    got = jaccard_components(spark.createDataFrame(rows, SCHEMA)).collect()
    order = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(map(tuple, got), key=order) == sorted(brute_force(rows), key=order)


def test_empty_table(spark):
    assert jaccard_components(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_large_region_is_compared_in_squares_that_hold_each_pair_once(spark):
    rows = spark.createDataFrame([(1, i, i % 4 > 0) for i in range(400)] + [(2, i, i > 0) for i in range(5)], "b long, point long, outside boolean")
    first, second = _squares(rows, most=5000)
    pairs = first.alias("p").join(second.alias("q"), ["b", "across", "down"]).select("b", "across", "down", "p.point", "q.point").collect()
    assert sorted((b, p, q) for b, _, _, p, q in pairs) == sorted(
        [(1, p, q) for p in range(400) if p % 4 for q in range(400)] + [(2, p, q) for p in range(1, 5) for q in range(5)]
    )
    squares = Counter(pair[:3] for pair in pairs)
    assert len(squares) == 26 and max(squares.values()) < 10_000
