"""Every corpus operator on rows made up for the test: known cases, and odd rows that must not stop it."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import (
    decontamination,
    language_id,
    page_text,
    personal_data,
    quality_classifier,
    quality_rules,
    repeated_passages,
    source_mix,
)
from ledgerline.llm.hashing import text_shingles
from ledgerline.llm.jaccard_join import SHINGLE_WORDS, one_per_group
from ledgerline.llm.minhash import MinHasher

DRAW = random.Random(4)
VOCABULARY = ["".join(DRAW.choices("abcdefghilmnoprstu", k=DRAW.randrange(2, 9))) for _ in range(900)]
CLASHES = ("id", "text_key", "group", "common", "host", "path", "kept", "key", "seed", "part", "shard", "digest", "entry")
SCHEMA = "doc_id long, text string, lang string, source string, n_words string, size int, slot int"


def prose(words):
    return " ".join(DRAW.choices(VOCABULARY, k=words))


def odd_rows():
    long_text = prose(60_000)
    rows = [(1, None, None, None), (2, "", "en", ""), (3, " \n\t ", "en", "a"), (4, "x", None, "a"), (None, prose(90), "en", None),
            (5, long_text, "en", "a"), (6, "é" * 20_000, "fr", "b"), (7, "1 " * 500, "fr", "b"), (8, "@" * 3000 + "9" * 30_000, "en", "b")]
    rows += [(9, prose(80), "en", "c")] * 3
    return [(*r, "clash", 1, 2) for r in rows]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def classified(documents):
    labels = documents.select("doc_id", F.lit(1).alias("quality"), F.lit("clash").alias("text"))
    return quality_classifier.score_quality(documents, quality_classifier.fit_quality_model(documents, labels))


PER_ROW = {
    "language": lambda d: language_id.with_language(d, language_id.learn_languages(d)),
    "rules": lambda d: quality_rules.judge_documents(quality_rules.measure_documents(d)),
    "personal data": personal_data.with_personal_data,
    "redaction": personal_data.redacted,
    "quality": classified,
    "pages": lambda d: page_text.with_main_text(d.select("doc_id", F.col("source").alias("url"), F.col("text").alias("html"), "n_words")),
}


@pytest.mark.parametrize("name", PER_ROW)
def test_one_result_for_every_odd_row(name, odd, empty):
    got = PER_ROW[name](odd).collect()
    assert Counter(r["doc_id"] for r in got) == Counter(r[0] for r in odd_rows())
    assert {r["n_words"] for r in got} == {"clash"}
    assert PER_ROW[name](empty).collect() == []


def test_no_extra_column_name_stops_an_operator(odd):
    crowded = odd.where("length(text) < 5000").withColumns({name: F.lit("clash") for name in CLASHES})
    benchmark = crowded.select(F.col("doc_id").alias("item_id"), F.lit("nowhere to be found in any of these few texts").alias("text"), *CLASHES)
    keeping = {
        **{name: run for name, run in PER_ROW.items() if name != "pages"},
        "near copies": one_per_group,
        "benchmark": lambda d: decontamination.without_benchmark(d, benchmark),
        "mix": source_mix.mixed_documents,
    }
    for name, run in keeping.items():
        got = run(crowded)
        assert set(crowded.columns) - {"kept"} <= set(got.columns), name
        assert {r["id"] for r in got.collect()} == {"clash"}, name
    repeated_passages.repeated_text(crowded).collect()


def test_short_benchmark_items_drop_no_document(spark):
    documents = spark.createDataFrame([(i, f"{prose(20)} yes {prose(20)}") for i in range(20)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "Yes")], "item_id long, text string")
    assert decontamination.without_benchmark(documents, benchmark).count() == 20
    assert decontamination.without_benchmark(documents, benchmark, least_words=1).count() == 0


def test_short_texts_without_common_words_are_dropped(spark):
    common = ["".join(DRAW.choices("abcdefghilmnoprstu", k=5 + i % 4)) for i in range(24)]
    writing = lambda words: " ".join(DRAW.choice(common if DRAW.random() < 0.25 else VOCABULARY) for _ in range(words))
    sizes = (50, 70, 100, 140)
    rows = [(i, writing(300), "en") for i in range(60)]
    rows += [(100 + n, writing(n), "en") for n in sizes] + [(1000 + n, prose(n), "en") for n in sizes]
    measured = quality_rules.measure_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    dropped = {r.doc_id for r in quality_rules.judge_documents(measured).collect() if not r.kept}
    assert dropped == {1000 + n for n in sizes}


def test_mix_meets_targets_and_limits(spark, odd, empty):
    rows = [(i, prose(DRAW.randrange(1, 300)), "en", f"s{i % 4}" if i % 9 else None, "", 0, 0) for i in range(300)]
    for documents in (spark.createDataFrame(rows, SCHEMA), odd):
        schedule = source_mix.mix_schedule(documents)
        docs = schedule.groupBy("doc_id", "source", "part", "turn", "size", "source_size", "target").agg(F.coalesce(F.sum("words"), F.lit(0)).alias("taken")).collect()
        assert len(docs) == documents.count() and all(d.taken <= 3 * d.size for d in docs)
        taken = Counter()
        for d in docs:
            taken[d.source] += d.taken
        targets = {d.source: (d.target, d.source_size) for d in docs}
        assert all(abs(taken[s] - t) <= 1 and t <= 3 * size + 1e-6 for s, (t, size) in targets.items())
        assert abs(sum(t for t, _ in targets.values()) - sum(d.size for d in docs)) < 1e-3
    assert source_mix.mix_schedule(empty).count() == source_mix.mixed_documents(empty).count() == 0


def test_only_what_slots_draw_is_taken(spark, monkeypatch):
    rows = [(i, prose(100), "en", f"s{i % 3}", "", 0, 0) for i in range(90)]
    documents, slots = spark.createDataFrame(rows, SCHEMA), source_mix._slots
    taken = lambda: {r.source: r.words for r in source_mix.mix_schedule(documents).groupBy("source").agg(F.coalesce(F.sum("words"), F.lit(0)).alias("words")).collect()}
    before = taken()
    # Every other block of one source loses its slot, and so its words.
    monkeypatch.setattr(source_mix, "_slots", lambda *given: slots(*given).where("source != 's1' or block % 2 = 0").checkpoint())
    after = taken()
    assert before["s0"] == after["s0"] and before["s2"] == after["s2"] and 0 < after["s1"] < before["s1"]


def test_targets_share_what_is_over_a_limit(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 490), (None, 0)], "source string, size long")
    got = {r.source: r.target for r in source_mix.source_targets(sizes).collect()}
    # a stops at 30; b and c share the other 970 by 2 to 1.
    assert got == pytest.approx({"a": 30, "b": 970 * 2 / 3, "c": 970 / 3, None: 0})


def test_benchmark_passages_are_found_with_replaced_words(spark, odd, empty):
    items = [(i, prose(40)) for i in range(12)] + [(100, None), (101, ""), (102, "too short")]
    rows = []
    for i, text in items[:12]:
        words = text.split()
        words[i + 5] = words[i + 20] = "other"
        rows += [(i, f"{prose(50)} {' '.join(words)} {prose(30)}"), (i + 50, prose(200))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.benchmark_overlaps(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(i, i) for i in range(12)]
    assert decontamination.without_benchmark(odd, benchmark).count() == odd.count()
    assert decontamination.without_benchmark(odd, benchmark.limit(0)).count() == odd.count()
    assert decontamination.benchmark_overlaps(empty, benchmark).count() == 0


def test_short_quotes_and_short_items_are_found(spark):
    item, short = prose(60).split(), prose(6)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, short), (3, "Lone")], "item_id long, text string")
    quote = lambda start, words: f"{prose(40)} {' '.join(item[start : start + words])} {prose(40)}"
    rows = [(1, quote(25, 10)), (2, quote(20, 13)), (3, quote(50, 10)), (4, f"{prose(30)} {short.upper()} {prose(9)}"), (5, short), (6, "a lone word"),
            (7, quote(30, 6)), (8, f"{prose(20)} {' '.join(short.split()[:5])} other"), (9, "alone"), (10, " ".join(item[30:40]))]
    got = decontamination.benchmark_overlaps(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(1, 1), (2, 1), (3, 1), (4, 2), (5, 2), (6, 3), (10, 1)]
    assert {r.equal_share for r in got if r.item_id > 1} == {1.0}


def shuffled_rows(frame):
    """Rows that each exchange of the collected ``frame`` has written."""
    found, nodes = [], [frame._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        kind = node.getClass().getSimpleName()
        if kind == "ShuffleExchangeExec":
            found.append(node.metrics().apply("shuffleRecordsWritten").value())
        if kind == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            nodes.append(node.plan())
        else:
            nodes += [node.children().apply(i) for i in range(node.children().size())]
    return found


def test_rows_that_share_an_id_are_dropped_by_their_own_text(spark):
    copied, item, *unique = (prose(60) for _ in range(6))
    rows = [(1, copied), (None, copied), (None, unique[0]), (2, unique[1]), (2, copied), (3, unique[2]), (3, unique[2]), (None, unique[3]), (None, unique[3])]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((r.doc_id or 0, r.text) for r in one_per_group(documents).collect())
    assert kept == sorted([(1, copied), (0, unique[0]), (2, unique[1]), (3, unique[2]), (0, unique[3])])
    leaks = [(None, f"{unique[0]} {item}"), (None, unique[1]), (4, item), (4, unique[2])]
    clean = decontamination.without_benchmark(spark.createDataFrame(leaks, "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted((r.doc_id or 0, r.text) for r in clean.collect()) == [(0, unique[1]), (4, unique[2])]


def test_texts_without_copies_are_not_shuffled(spark):
    copied, repeated = prose(60), prose(60)
    rows = [(i, prose(60)) for i in range(300)] + [(1000, copied), (1001, copied), (1002, repeated), (1002, repeated)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
        assert sorted(map(tuple, kept.collect())) == sorted(set(rows) - {(1001, copied)})
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert 0 < max(shuffled_rows(kept)) < 30


def test_repeated_passages_inside_other_text(spark, empty, odd):
    passage, paragraph = prose(55), prose(60).split()
    edited = " ".join(["changed", *paragraph[1:]])
    rows = [(1, f"{prose(70)} {passage} {prose(40)}"), (2, f"{passage} {prose(90)}"), (3, prose(300)), (4, f"{prose(30)}\n{' '.join(paragraph)}"), (5, f"{edited}\n{prose(9)}")]
    got = {r.doc_id: r for r in repeated_passages.repeated_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(got) == {1, 2, 4, 5}
    assert {s.first_doc for s in got[2].stretches} == {1}
    assert [(p.line, p.first_doc) for p in got[5].paragraphs] == [(0, 4)]
    assert repeated_passages.repeated_text(empty).count() == 0
    repeated_passages.repeated_text(odd).collect()


def test_a_line_repeated_in_one_document_names_the_first_one(spark):
    line, other = prose(22), prose(30)
    rows = [(7, f"{other}\n{line}\n{prose(25)}\n{line}\n{line}"), (8, prose(60)), (9, other), (9, other)]
    got = {r.doc_id: r for r in repeated_passages.repeated_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: [(p.line, p.first_doc, p.first_place) for p in r.paragraphs] for i, r in got.items()} == {
        7: [(0, 7, 0), (1, 7, 1), (3, 7, 1), (4, 7, 1)], 9: [(0, 7, 0)],
    }


def test_every_copy_of_a_passage_in_a_document_is_found(spark):
    passage = prose(50)
    rows = [(1, f"{prose(40)} {passage} {prose(30)} {passage} {prose(20)}"), (2, f"{prose(25)} {passage}"), (3, f"{passage} {prose(33)} {passage}")]
    got = {r.doc_id: r.stretches for r in repeated_passages.repeated_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    copies = {1: (40, 120), 2: (25,), 3: (0, 83)}
    for doc, starts in copies.items():
        assert all(any(s <= x.first_word <= s + 30 for x in got[doc]) for s in starts)
        assert {x.first_doc for x in got[doc]} == {1} and all(40 <= x.first_place <= 70 for x in got[doc])
    (alone,) = repeated_passages.repeated_text(spark.createDataFrame(rows[2:], "doc_id long, text string")).collect()
    assert {x.first_word - x.first_place for x in alone.stretches} == {0, 83}


def test_edited_paragraphs_meet_their_only_copy():
    draw = random.Random(1)
    texts = []
    for _ in range(2000):
        # 18 of 24 shingles are in both.
        shared = " ".join(draw.choices(VOCABULARY, k=22))
        texts += [f"{' '.join(draw.choices(VOCABULARY, k=3))} {shared}" for _ in range(2)]
    hasher = MinHasher(repeated_passages.BANDS, repeated_passages.ROWS)
    keys = hasher.keys(hasher.minima([own for _, own in text_shingles(texts, SHINGLE_WORDS)]))
    assert (keys[::2] == keys[1::2]).any(axis=1).all()


def test_personal_data_next_to_each_other():
    text = "call +1 (269) 555-3296 4539578763621486 now, or a.b@mail.example.com. 10.0.0.256 10.0.0.25"
    found = personal_data.find_spans([text], personal_data.default_field())[0]
    assert [(s["kind"], text[s["start"] : s["end"]]) for s in found] == [
        ("email", "a.b@mail.example.com"), ("ip", "10.0.0.25"), ("card", "4539578763621486"), ("phone", "+1 (269) 555-3296"),
    ]


def test_main_text_without_what_surrounds_it():
    html = ("<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a href=x>Menu</a></nav>"
            "<div class='post-1'><h1>Title &amp; more</h1><p>First  <b>part<br>here<p>Second &lt;b&gt;<div class='comments'>Nice!</div></div>"
            "<div class=sidebar>Buy</div><footer>End</footer>")
    assert page_text.main_text(html, None) == "Title & more\n\nFirst part here\n\nSecond <b>"


@pytest.mark.parametrize("page", [
    "<html class=no-sidebar><body class='page has-sidebar'><article class='post comment-open'>{}</article></body></html>",
    "<body class=sidebar><main id=widget><div class='wrap with-sidebar'>{}</div></main></body>",
    "<body><article class=related>{}<article class=comment>Nice!</article></article></body>",
])
def test_names_of_the_page_and_its_article_hide_no_text(page):
    assert page_text.main_text(page.format("<h1>Title</h1><p>First part"), None) == "Title\n\nFirst part"


@pytest.mark.parametrize("html, wanted", [
    ("<body><div class=post><p>Hello.</p><div class=text><p>{}</p></div><p>The end.</p></div></body>", "Hello.\n\n{}\n\nThe end."),
    ("<body><p>Hello.</p><div class=text><p>{}</p></div><p>The end.</p></body>", "Hello.\n\n{}\n\nThe end."),
    ("<article><p class=advert>Buy</p><p>{}<p class=cookie-notice>We use cookies<p>More</article>", "{}\n\nMore"),
    ("<article><p>{} <span class=ad>Buy <span>now</span> here</span> more</p></article>", "{} more"),
    ("<article><p>{}</p><div class=related-work>Others did so too.</div><div class=related-posts>Next</div></article>", "{}\n\nOthers did so too."),
    ("<article><p>{}</p><details><summary>Sum</summary>Body</details></article>", "{}\n\nSum\n\nBody"),
])
def test_nothing_of_an_article_is_dropped_and_no_notice_kept(html, wanted):
    text = prose(60)
    assert page_text.main_text(html.format(text), None) == wanted.format(text)


def test_texts_without_letters_have_no_language():
    assert [language_id.text_vector(t) is None for t in ("² ½ ①", "12 _", "", None, "²a")] == [True, True, True, True, False]


def test_an_article_split_over_containers_is_whole(spark):
    about = prose(40)
    pages, wanted = [], []
    for i in range(4):
        first, second, third = prose(80), prose(60), prose(30)
        inner = f"<div class=entry-content><p>{first}</div><div class='more [&>p]:m'><p>{second}</div><p>{third}"
        menu = f"<div class=top>Site</div><div class=links><a href=x>{prose(20)}</a></div><div class=about>{about}</div>"
        pages += [(2 * i, "http://a/", f"<body>{menu}<article><header class=entry-header><h1>Title</h1></header>{inner}</article></body>"),
                  (2 * i + 1, "http://b/", f"<body>{menu}<div class=post><h1>Title</h1>{inner}</div></body>")]
        wanted += [f"Title\n\n{first}\n\n{second}\n\n{third}"] * 2
    got = page_text.with_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in got] == wanted


def test_held_out_accuracy(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{data}/labels.parquet")
    scored = quality_classifier.document_quality(spark, data).where("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
    documents = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "lang")
    named = language_id.document_languages(spark, data).where("held_out").join(documents, "doc_id")
    assert named.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.95
