"""Email addresses, IP addresses, card numbers and phone numbers in texts.

Fixed patterns find the plain cases.  A conditional random field over word shapes adds the ones the
patterns miss: numbers that stand next to each other, or phone numbers without a country code.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.random_field import RandomField

KINDS = ("email", "ip", "card", "phone")
SPANS_TYPE = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_PHONE_SHAPE = re.compile(r"[+(]?[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int]


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def is_card(text: str) -> bool:
    """13 to 19 digits whose Luhn sum is a multiple of ten."""
    digits = _digits(text)[::-1]
    return 13 <= len(digits) <= 19 and sum(digits[::2] + [d * 2 - 9 * (d > 4) for d in digits[1::2]]) % 10 == 0


def is_ip(text: str) -> bool:
    return all(len(x.lstrip("0")) <= 3 and int(x[-4:]) <= 255 for x in text.split("."))


def is_phone(text: str) -> bool:
    return 9 <= len(_digits(text)) <= 15


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start, domain = at, _DOMAIN.match(text, at)
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def pattern_spans(text: str) -> dict[str, list[Span]]:
    """What the patterns find, by kind: leftmost matches that do not overlap and pass their kind's test."""
    matches = {"ip": (_IP, is_ip), "card": (_CARD, is_card), "phone": (_PHONE, is_phone)}
    return {"email": list(_emails(text))} | {
        kind: [m.span() for m in pattern.finditer(text) if right(m[0])] for kind, (pattern, right) in matches.items()
    }


def _runs(text: str) -> Iterator[list[Span]]:
    """Runs of neighbouring words that hold a digit or an ``@``; no other word can belong to the four kinds."""
    run: list[Span] = []
    end = 0
    for mark in re.finditer(r"[0-9@]", text):
        at = mark.start()
        if at < end:
            continue
        start = at
        while start > end and not text[start - 1].isspace():
            start -= 1
        if run and text[end:start].strip():
            yield run
            run = []
        end = at
        while end < len(text) and not text[end].isspace():
            end += 1
        run.append((start, end))
    if run:
        yield run


def _shape(word: str) -> str:
    word = re.sub(r"[^\W\d_]+", "a", word[:80])
    return re.sub(r"[0-9]+", lambda m: f"9{len(m[0])}", word)


def _features(words: list[str]) -> list[list[str]]:
    """Features of every word of a run: its shape with and without lengths, its digits, its neighbours."""
    exact = [_shape(w.strip(".,;:!?\"'")) for w in words]
    loose = ["<", *(re.sub(r"9[0-9]+", "9", x) for x in exact), ">"]
    return [
        [exact[i], loose[i + 1], str(min(len(_digits(w)), 20)), str(is_card(w)), loose[i], loose[i + 2], exact[i - 1] if i else "<", "one"]
        for i, w in enumerate(words)
    ]


def labelled_examples(count: int = 500, seed: int = 5) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """A small labelled table: runs of made-up numbers and addresses, with (kind, start, end) of the personal ones."""
    draw = random.Random(seed)
    number = lambda size: "".join(draw.choices("0123456789", k=size))

    def card() -> str:
        head = draw.choice("3456") + number(draw.choice([13, 14, 14, 14]))
        full = next(head + d for d in "0123456789" if is_card(head + d))
        return " ".join(full[i : i + 4] for i in range(0, len(full), 4)) if draw.random() < 0.2 else full

    def phone() -> str:
        area, rest = number(3), f"{number(3)}-{number(4)}"
        return draw.choice([f"+{number(1)} ({area}) {rest}", f"({area}) {rest}", f"{area}-{rest}", f"+{number(2)} {area} {number(3)} {number(4)}"])

    makers = {
        "email": lambda: f"{draw.choice(['kim', 'a.b', 'info'])}{draw.choice(['', '.12', '7'])}@{draw.choice(['mail', 'post9'])}.example.{draw.choice(['com', 'org'])}",
        "ip": lambda: ".".join(str(draw.randrange(256)) for _ in range(4)),
        "card": card,
        "phone": phone,
        "": lambda: draw.choice([number(draw.choice([1, 2, 4, 5, 7, 12, 22])), f"{number(2)}.{number(2)}.{number(4)}", f"{number(4)}-{number(2)}-{number(2)}",
                                 f"{number(1)}.{number(2)}", f"key={number(3)}ab{number(3)}", f"x{number(6)}", f"{number(2)}%", f"{number(3)},{number(3)}", f"@{number(2)}"]),
    }
    rows = []
    for _ in range(count):
        text, spans = "", []
        for kind in draw.choices(list(makers), k=draw.choice([1, 1, 2, 3, 4])):
            made = makers[kind]()
            if kind:
                spans.append((kind, len(text), len(text) + len(made)))
            text += made + draw.choice(["", "", "", ".", ","]) + " "
        rows.append((text, spans))
    return rows


def train_field(examples: list[tuple[str, list[tuple[str, int, int]]]]) -> RandomField:
    """Fit the random field; tag 0 is outside, then two tags a kind: first word and further words."""
    sequences, tags = [], []
    for text, spans in examples:
        for run in _runs(text):
            own = []
            for start, end in run:
                inside = next(((KINDS.index(k), start <= a) for k, a, b in spans if a < end and start < b), None)
                own.append(0 if inside is None else 2 - inside[1] + 2 * inside[0])
            sequences.append(_features([text[a:b] for a, b in run]))
            tags.append(own)
    return RandomField(1 + 2 * len(KINDS)).fit(sequences, tags)


@lru_cache(maxsize=1)
def default_field() -> RandomField:
    return train_field(labelled_examples())


def _checked(kind: str, text: str, start: int, end: int) -> Span | None:
    """The span without punctuation around it, if it is a possible value of its kind."""
    if kind == "email":
        return next(((start + a, start + b) for a, b in _emails(text[start:end])), None)
    pattern, right = {"ip": (_IP, is_ip), "card": (_CARD, is_card), "phone": (_PHONE_SHAPE, is_phone)}[kind]
    found = pattern.search(text, start, end)
    return found.span() if found and right(found[0]) else None


def find_spans(texts: list[str | None], field: RandomField) -> list[list[dict]]:
    """All personal data of every text, by kind and start; what the patterns find always stays."""
    known = [pattern_spans(t) if t else {k: [] for k in KINDS} for t in texts]
    runs = [(i, run) for i, t in enumerate(texts) if t for run in _runs(t)]
    tags = field.decode([_features([texts[i][a:b] for a, b in run]) for i, run in runs]) if runs else []
    added: list[list[tuple[str, Span]]] = [[] for _ in texts]
    for (i, run), own in zip(runs, tags):
        taken = [s for spans in known[i].values() for s in spans if s[0] < run[-1][1] and s[1] > run[0][0]]
        at = 0
        while at < len(run):
            last = at + 1
            if own[at]:
                kind = (own[at] - 1) // 2
                while last < len(run) and own[last] == 2 + 2 * kind:
                    last += 1
                span = _checked(KINDS[kind], texts[i], run[at][0], run[last - 1][1])
                if span and not any(a < span[1] and span[0] < b for a, b in taken):
                    added[i].append((KINDS[kind], span))
            at = last
    return [
        [
            {"kind": kind, "start": a, "end": b, "by_pattern": sure}
            for kind in KINDS
            for a, b, sure in sorted([(*s, True) for s in base[kind]] + [(*s, False) for k, s in more if k == kind])
        ]
        for base, more in zip(known, added)
    ]


def with_personal_data(documents: DataFrame, field: RandomField | None = None) -> DataFrame:
    """``documents`` with ``personal_data``: kind, start, end (code points, end exclusive) and whether a pattern found it.

    Whole texts are searched; a null text has no spans.  A column of that name is replaced.
    """
    field = field or default_field()

    @F.arrow_udf(SPANS_TYPE)
    def search(texts: pa.Array) -> pa.Array:
        kinds = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())])
        return pa.array(find_spans(texts.to_pylist(), field), pa.list_(kinds))

    return documents.withColumn("personal_data", search(F.col("text").cast("string")))


def redacted(documents: DataFrame, field: RandomField | None = None) -> DataFrame:
    """``documents`` with every piece of personal data replaced by its kind, as in ``<email>``; null texts stay null."""
    field = field or default_field()

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        own, out = texts.to_pylist(), []
        for text, spans in zip(own, find_spans(own, field)):
            end, parts = 0, []
            for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
                if s["end"] > end:
                    parts += [text[end : s["start"]], f"<{s['kind']}>"] if s["start"] >= end else []
                    end = s["end"]
            out.append("".join(parts) + text[end:] if parts else text)
        return pa.array(out, pa.string())

    return documents.withColumn("text", redact(F.col("text").cast("string")))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many values of each kind the patterns find, a digest of their places, and all spans."""
    found = with_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    base = F.filter("personal_data", lambda s: s["by_pattern"])
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(places(base), 256).alias("base_sha256"), places(F.col("personal_data")).alias("spans"),
        (F.size("personal_data") - F.size(base)).cast("long").alias("n_added"),
    )
