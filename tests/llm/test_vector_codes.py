"""Vector codes against plain Python that compares every part with every entry."""

import hashlib
import math
import random

from ledgerline.llm.vector_codes import compressed_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string, of_label string"


def brute_force(rows):
    usable = [(i, v, label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    usable.sort(key=lambda r: r[0])
    step = len(usable[0][1]) // 8
    parts = [[[math.floor(4096 * x) for x in v[p * step : (p + 1) * step]] for p in range(8)] for _, v, _ in usable]
    books = [[row[p] for row in parts[:16]] for p in range(8)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(6):
        for p, book in enumerate(books):
            members = {}
            for row in parts:
                members.setdefault(nearest(row[p], book)[1], []).append(row[p])
            books[p] = [[sum(c) // len(c) for c in zip(*members[e])] if e in members else book[e] for e in range(len(book))]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    coded = []
    for (i, _, label), row in zip(usable, parts):
        found = [nearest(part, book) for part, book in zip(row, books)]
        coded.append((i, "".join(f"{e:02x}" for _, e in found), sum(d for d, _ in found), label))
    return sorted((i, code, error, sum(r[2] for r in coded if r[3] == label), digest) for i, code, error, label in coded)


def compare(spark, rows):
    frame = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA).repartition(5)
    assert sorted(map(tuple, compressed_vectors(frame).collect())) == brute_force(rows)


def test_codes_equal_the_comparison_with_every_entry(spark):
    draw = random.Random(8)
    value = lambda: draw.randrange(-900, 900) / 1024
    rows = [(i * 7 % 401, [value() for _ in range(32)], draw.choice([None, 1, 2])) for i in range(300)]
    # Few different values give many equal distances.
    rows += [(500 + i, [draw.choice([-0.5, 0.0, 0.5]) for _ in range(32)], 3) for i in range(200)]
    rows += [rows[0], rows[0], (900, None, 1), (901, [], 1), (902, [float("nan")] * 32, 1), (903, [0.1, None] * 16, 1), (904, [math.inf] * 32, 1)]
    compare(spark, rows)


def test_equal_first_vectors_leave_entries_unused(spark):
    compare(spark, [(i, [0.25] * 16, None) for i in range(20)] + [(20 + i, [i / 8.0] * 16, 1) for i in range(9)])


def test_fewer_vectors_than_entries_and_none(spark):
    compare(spark, [(3, [0.5] * 8, 1), (2, [-0.5] * 8, None)])
    assert compressed_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    assert compressed_vectors(spark.createDataFrame([(1, None, 1, "", "")], SCHEMA)).collect() == []
