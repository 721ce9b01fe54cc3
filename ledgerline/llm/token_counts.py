"""How many tokens a unigram tokenizer cuts texts into.

The words of a text are cut independently, so each distinct word is cut once.  Distinct words are
visited in sorted order, which walks their trie: the best scores of all beginnings of a word are kept,
and the next word reuses those of the beginning they share.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Marks the start of a word in the vocabulary's pieces.
WORD_START = "▁"
#: Words whose counts a task keeps; it starts anew with more.
KEPT_WORDS = 1_000_000


class UnigramCounter:
    """Counts the pieces of the likeliest cut of words.

    ``pieces`` come in order of frequency; the chance of a piece follows from its rank by Zipf's law.
    A character that is no piece counts as one token per UTF-8 byte.  Of equally likely cuts, the one
    with the shorter last piece is taken.
    """

    def __init__(self, pieces: Iterable[str]):
        self.scores: dict[str, float] = {}
        for rank, piece in enumerate(pieces, 2):
            self.scores.setdefault(piece, -math.log(rank))
        self.unknown = 2 * min(self.scores.values(), default=-1.0)
        self.endings = {piece[i:] for piece in self.scores for i in range(len(piece))}
        self.counts: dict[str, int] = {}

    def learn(self, words: Iterable[str]) -> None:
        """Cut all ``words`` that are new."""
        if len(self.counts) > KEPT_WORDS:
            self.counts.clear()
        scores, endings = self.scores, self.endings
        last, best, tokens = "", [0.0], [0]
        for word in sorted({w for w in words if w not in self.counts}):
            marked, shared = WORD_START + word, 0
            for a, b in zip(last, marked):
                if a != b:
                    break
                shared += 1
            del best[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(marked) + 1):
                char = marked[end - 1]
                top, count = -math.inf, 0
                if char not in scores:
                    size = len(char.encode("utf-8", "surrogatepass"))
                    top, count = best[end - 1] + size * self.unknown, tokens[end - 1] + size
                start = end - 1
                while start >= 0 and (piece := marked[start:end]) in endings:
                    score = scores.get(piece)
                    if score is not None and best[start] + score > top:
                        top, count = best[start] + score, tokens[start] + 1
                    start -= 1
                best.append(top)
                tokens.append(count)
            last = marked
            self.counts[word] = tokens[-1]

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of every text; null, empty and blank texts have none."""
        split = [(t or "").split() for t in texts]
        found, at = [], 0
        while at < len(split):
            upto, held = at, 0
            while upto < len(split) and (upto == at or held < KEPT_WORDS):
                held += len(split[upto])
                upto += 1
            self.learn({w for words in split[at:upto] for w in words})
            found += [sum(map(self.counts.__getitem__, words)) for words in split[at:upto]]
            at = upto
        return found


def read_pieces(model_file: str) -> list[str]:
    """The ordinary pieces of a SentencePiece model, in the order of their ids."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    return [model.id_to_piece(i) for i in range(model.get_piece_size()) if not special(i)]


def with_token_count(documents: DataFrame, pieces: list[str]) -> DataFrame:
    """``documents`` with ``n_tokens`` for the whole text; a column of that name is replaced."""
    made: list[UnigramCounter] = []

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(UnigramCounter(pieces))
        return pa.array(made[0].count(texts.to_pylist()), pa.int64())

    return documents.withColumn("n_tokens", count(F.col("text").cast("string")))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document; the vocabulary's folder defaults to the environment's TOKENIZER_DIR."""
    pieces = read_pieces(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return with_token_count(spark.read.parquet(f"{data_dir}/documents.parquet"), pieces).select("doc_id", "n_tokens")
