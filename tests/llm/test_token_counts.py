"""Token counts against a search over all cuts of a word."""

import math
import random
from functools import lru_cache

from ledgerline.llm.token_counts import WORD_START, UnigramCounter, with_token_count

PIECES = [WORD_START, "a", "b", "ab", WORD_START + "a", "ba", "abab", "c", "bb", WORD_START + "cab"]


def best_cut(word):
    scores = {p: -math.log(i) for i, p in enumerate(PIECES, 2)}
    unknown = 2 * min(scores.values())
    text = WORD_START + word

    @lru_cache(None)
    def best(end):
        if end == 0:
            return 0.0, 0
        ways = [(best(s)[0] + scores[text[s:end]], best(s)[1] + 1) for s in reversed(range(end)) if text[s:end] in scores]
        if text[end - 1] not in scores:
            size = len(text[end - 1].encode())
            ways.insert(0, (best(end - 1)[0] + size * unknown, best(end - 1)[1] + size))
        return max(ways, key=lambda x: x[0])

    return best(len(text))


def test_counts_are_those_of_the_likeliest_cut():
    draw = random.Random(1)
    words = ["".join(draw.choices("abcé", k=draw.randrange(1, 9))) for _ in range(500)]
    assert UnigramCounter(PIECES).count(words) == [best_cut(w)[1] for w in words]


def test_odd_texts(spark):
    rows = [(1, "ab  ab\nab", 5), (2, None, 5), (3, "", 5), (4, " \n", 5), (5, "a" * 50_000, None), (1, "ab  ab\nab", 5)]
    got = with_token_count(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int"), PIECES).collect()
    one = best_cut("ab")[1]
    counts = sorted((r["doc_id"], r["n_tokens"]) for r in got)
    assert counts[:5] == [(1, 3 * one), (1, 3 * one), (2, 0), (3, 0), (4, 0)] and counts[5][1] > 40_000
