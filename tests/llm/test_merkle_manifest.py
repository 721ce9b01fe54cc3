"""The manifest against a tree built whole in plain Python."""

import hashlib
import random

import pytest

from ledgerline.llm.merkle_manifest import completed, places, verified_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received_text string, tree string, entry int"
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    return sha("".join(map(written, (doc_id, source, lang, n_chars, text))))


def levels_of(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i : i + 3])) for i in range(0, len(levels[-1]), 3)])
    return levels


def way_up(levels, at):
    for level in levels[:-1]:
        start = at - at % 3
        yield level[start:at], level[at + 1 : start + 3]
        at //= 3


def brute_force(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:5]))) for s in sources}
    trees = [levels_of([leaf(*r[:5]) for r in own[s]]) for s in sources]
    top = levels_of([t[-1][0] for t in trees])
    for s, (source, tree) in enumerate(zip(sources, trees)):
        for i, row in enumerate(own[source]):
            steps = [*way_up(tree, i), *way_up(top, s)]
            node = leaf(*row[:4], row[5])
            for left, right in steps:
                node = sha("".join([*left, node, *right]))
            proof = sha("".join("".join(left + right) for left, right in steps))
            yield (row[0], tree[0][i], tree[-1][0], top[-1][0], proof, node, node == top[-1][0])


def compare(spark, rows):
    frame = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(7)
    order = lambda r: tuple((x is not None, x) for x in r)
    got = sorted(map(tuple, verified_documents(frame).collect()), key=order)
    assert got == sorted(brute_force(rows), key=order)


def test_roots_and_proofs_equal_a_tree_built_whole(spark):
    draw = random.Random(5)
    text = lambda: "".join(draw.choices("ab\né", k=draw.randrange(12)))
    # The first source takes three segments, the last of a single leaf.
    rows = [(i * 11 % 1459 - 3, "big", "en", i, text(), None) for i in range(1459)]
    rows += [(i, f"s{i % 11}", None, None, text(), None) for i in range(60)]
    rows += [(9000, "lone", "fr", 1, "x", None), (9001, None, None, None, None, None), (9002, "", "fr", 0, "", None), (None, "big", None, 2, "y" * 90_000, None)]
    rows = [(*r[:5], r[4] and r[4].replace("\n", "")) for r in rows]
    compare(spark, rows + rows[:3])


def test_small_trees(spark):
    compare(spark, [(5, "a", "en", 1, "x\n", "x")])
    compare(spark, [(i, None, None, None, None, "" if i else None) for i in range(4)])
    assert verified_documents(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("leaves", [1, 2, 3, 4, 9, 10, 26, 27])
def test_places_follow_from_subtree_sizes(leaves):
    log = completed([f"{i:064d}" for i in range(leaves)], 3)
    level = [f"{i:064d}" for i in range(leaves)]
    for height in range(4):
        assert [log[i] for i in places(height, leaves, 3)] == level
        level = [sha("".join(level[i : i + 3])) for i in range(0, len(level), 3)]
    assert len(log) == places(3, leaves, 3)[-1] + 1
