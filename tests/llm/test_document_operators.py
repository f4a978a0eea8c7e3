"""Document operators against brute-force versions, on small rows made up here."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskframe.llm import (decontamination, fingerprints, html_text, languages, line_dedup, near_duplicates, packing, quality, suffix_dedup,
                           toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, id long, t string, n long, score double"


def frame(spark, rows, lang=None, source=None):
    """Documents (id, text) with further columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, lang, source, 5, "x", 7, 0.5) for i, t in rows], SCHEMA)


def some_text(random_, n, words=None):
    words = words or [a + b + c for a in "bdk" for b in "aeiou" for c in ("n", "rt", "s", "")]
    return " ".join(random_.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def odd_rows():
    r = random.Random(3)
    base = some_text(r, 300)
    near = base.split(" ")
    near[150] = "other"
    return [(1, base), (2, base), (3, " ".join(near)), (4, None), (5, ""), (6, "  \n\t "), (7, "two words"), (8, "TWO  words"), (9, "é" * 60 + base[:400]),
            (10, some_text(r, 3000) + base), (11, "na " * 400), (12, "\n".join([base[:90], base[200:260], "x"])), (13, some_text(r, 200)), (13, "same id"),
            (None, base), (14, "a" * 49), (15, "a" * 51), (16, "a" * 80)]


def test_fingerprints(spark, odd_rows):
    made = fingerprints.fingerprint(frame(spark, odd_rows).withColumn("again", F.col("text")), ["text", "again"], {"like": ("text", "again")}).collect()
    assert len(made) == len(odd_rows) and all(r["like"] == 1 for r in made)
    by_text = collections.defaultdict(set)
    for (_, text), r in zip(odd_rows, made):
        by_text[text or ""].add(r["text"])
    assert all(len(x) == 1 for x in by_text.values())
    a, b, c = (fingerprints.digests(*_bytes([t])) for t in (odd_rows[0][1], odd_rows[2][1], "Quite other words of no likeness. " * 30))
    assert fingerprints.likeness(a, b)[0] > 0.8 > fingerprints.likeness(a, c)[0]
    assert fingerprints.fingerprint(frame(spark, []), ["text"]).count() == 0


def _bytes(texts):
    from riskframe.llm.textbytes import utf8
    return utf8(pa.array(texts, pa.string()))


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_next_text_in_descending_order(spark, partitions):
    rows = [(i * i, f"text {i}") for i in range(1, 40)] + [(None, "last")]
    got = {r["doc_id"]: r["next_text"] for r in fingerprints.with_next_text(frame(spark, rows), partitions=partitions).collect()}
    order = [(None, "last")] + rows[:-1]
    assert got == {i: order[k - 1][1] for k, (i, _) in enumerate(order)}
    assert fingerprints.with_next_text(frame(spark, [])).count() == 0


def removed(rows, length):
    seen, out = {}, {}
    for i, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            if seen.setdefault(data[k:k + length], i) != i:
                gone[k:k + length] = b"\1" * length
        kept = bytes(c for c, g in zip(data, gone) if not g)
        out.setdefault(i, []).append((len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept))
    return out


@pytest.mark.parametrize("length", [30, 50])
def test_repeated_strings(spark, odd_rows, length):
    got = collections.defaultdict(list)
    for r in suffix_dedup.remove_repeats(frame(spark, odd_rows), length=length).collect():
        got[r["doc_id"]].append((r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])))
    want = removed(odd_rows, length)
    assert {i: sorted(x) for i, x in got.items()} == {i: sorted(x) for i, x in want.items()}
    assert suffix_dedup.remove_repeats(frame(spark, []), length=length).count() == 0


def test_suffix_sort():
    r = random.Random(5)
    data = np.frombuffer("".join(r.choice("ab") for _ in range(400)).encode(), np.uint8)
    start = np.array([r.randrange(350) for _ in range(200)])
    size = np.array([r.randrange(50) for _ in start])
    group = np.array([r.randrange(3) for _ in start])
    order = suffix_dedup.Suffixes(data, start, size).sort(group)
    keys = [(group[i], data[start[i]:start[i] + size[i]].tobytes()) for i in order]
    assert keys == sorted(keys) and sorted(order) == list(range(200))


def components(rows, size=5, percent=75):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    found = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    found[a] = found[b] = min(found[a], found[b])
    return found


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_SHINGLES, 700])
def test_near_duplicates(spark, odd_rows, block):
    """With small blocks, one large group is dealt to several tasks."""
    r = random.Random(8)
    rows = [x for x in odd_rows if x[0] not in (None, 13)]
    original = some_text(r, 150).split(" ")
    for i in range(30):
        copy = list(original)
        for k in r.sample(range(150), r.randrange(1, 9)):
            copy[k] = f"new{i}"
        rows.append((100 + i, " ".join(copy)))
    rows.append((100 + 30, " ".join(original)))
    got = {x["doc_id"]: (x["component_id"], x["kept"]) for x in near_duplicates.near_duplicates(frame(spark, rows), block_shingles=block).collect()}
    assert got == {i: (c, i == c) for i, c in components(rows).items()}


def test_near_duplicates_without_ids_or_rows(spark):
    text = some_text(random.Random(1), 50)
    got = near_duplicates.near_duplicates(frame(spark, [(None, text), (2, text)])).collect()
    assert sorted((r["component_id"] or 0, r["kept"]) for r in got) == [(0, True), (2, True)]
    assert near_duplicates.near_duplicates(frame(spark, [])).count() == 0


def test_near_duplicates_that_meet_only_under_keys_of_other_documents(spark):
    """Every key that the two texts share is also held by a document with a smaller id, a different one each time."""
    first = some_text(random.Random(18), 120).split(" ")
    second = first[:60] + ["other"] + first[61:]

    def keys(words):
        _, _, shingles, counts = next(near_duplicates.shingle_sets(*_bytes([" ".join(words)]), 5))
        return near_duplicates.chunk_keys(shingles, counts)[0]

    windows = [first[k:k + 5] for k in range(len(first) - 4)]
    single = np.array([keys(w) for w in windows])
    mine, rows = keys(first), []
    for i in np.flatnonzero(mine == keys(second)):
        parts = [np.flatnonzero((single[:, i] ^ mine[i]) >> bits & 0xFFFF == 0)[0] for bits in (0, 16, 32)]
        rows.append((int(i), " ".join(w for k in parts for w in windows[k])))
    rows += [(100, " ".join(first)), (101, " ".join(second))]
    got = {x["doc_id"]: x["component_id"] for x in near_duplicates.near_duplicates(frame(spark, rows)).collect()}
    assert got == components(rows) and got[101] == 100


def test_contamination(spark, odd_rows):
    base = odd_rows[0][1].split(" ")
    items = [(1, " ".join(base[20:60])), (2, "TWO words"), (3, None), (4, "..."), (5, " ".join(base[250:263])), (5, "two words")]
    benchmark = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, n long")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = []
    for i, text in odd_rows:
        doc, hit, on = words(text), set(), set()
        for item, t in items:
            w = words(t)
            n = min(13, len(w))
            for a in range(len(w) - n + 1 if w else 0):
                for k in range(len(doc) - n + 1):
                    if doc[k:k + n] == w[a:a + n]:
                        hit |= set(range(k, k + n))
                        on.add(item)
        want.append((i or 0, len(doc), len(hit), sorted(on)))
    got = [(r["doc_id"] or 0, r["n_words"], r["n_hit"], sorted(r["items"])) for r in decontamination.contamination(frame(spark, odd_rows), benchmark).collect()]
    assert sorted(got) == sorted(want)
    assert {r["n_hit"] for r in decontamination.contamination(frame(spark, odd_rows), benchmark.limit(0)).collect()} == {0}
    assert decontamination.contamination(frame(spark, []), benchmark).count() == 0


def test_packing_round_trip(spark, odd_rows):
    import os
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = [(i, t) for i, t in enumerate([t for _, t in odd_rows] + ["<|endoftext|> in a text", " " * 5000 + "x"])]
    pieces = packing.pack(frame(spark, rows).coalesce(2), size=256, windows=3).collect()
    found = collections.defaultdict(dict)
    sequences = collections.defaultdict(list)
    for p in pieces:
        found[p["doc_id"]][p["start"]] = np.frombuffer(bytes(p["ids"]), "<u4")
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.concatenate([found[i][s] for s in sorted(found[i])]).tolist() == ids
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0  # full, or a power of two
    assert packing.pack(frame(spark, [])).count() == 0


def test_site_lines(spark):
    r = random.Random(2)
    rows = [(i, f"Follow us\n{some_text(r, 9)}\n\n{some_text(r, 5)} {i}") for i in range(40)] + [(50, None), (51, ""), (52, "Follow us")]
    docs = frame(spark, rows, source="a").unionByName(frame(spark, [(60, "Follow us\nrare")], source=None))
    got = {x["doc_id"]: x for x in line_dedup.drop_boilerplate_lines(docs).collect()}
    assert all(got[i]["text"] == text.removeprefix("Follow us\n") and got[i]["n_dropped"] == 1 for i, text in rows[:40])
    assert (got[50]["text"], got[51]["text"], got[52]["text"], got[60]["text"]) == (None, "", "", "Follow us\nrare")
    assert line_dedup.drop_boilerplate_lines(frame(spark, [])).count() == 0


def test_line_counts_replace_columns_of_their_names(spark):
    docs = frame(spark, [(1, "one\ntwo")], source="a").withColumn("n_lines", F.lit("old"))
    got = line_dedup.drop_boilerplate_lines(docs)
    assert got.columns.count("n_lines") == 1 and [(x["n_lines"], x["n_dropped"]) for x in got.collect()] == [(2, 0)]


def test_near_copies_of_a_page_keep_their_lines(spark):
    r = random.Random(14)
    article = [some_text(r, 25) for _ in range(8)]
    copies = [(i, "\n".join(["Follow us", *article, f"copy {i}"])) for i in range(20)]
    others = [(i, f"Follow us\n{some_text(r, 30)}") for i in range(20, 60)]
    got = {x["doc_id"]: x["text"] for x in line_dedup.drop_boilerplate_lines(frame(spark, copies + others, source="a")).collect()}
    assert got == {i: text.removeprefix("Follow us\n") for i, text in copies + others}


def test_small_hosts_lose_their_footer(spark):
    r = random.Random(16)
    texts = {i: some_text(r, 30) for i in range(12)}
    rows = [(i, t + ("\nAll rights reserved" if i < 9 else "")) for i, t in texts.items()]
    assert {x["doc_id"]: x["text"] for x in line_dedup.drop_boilerplate_lines(frame(spark, rows, source="a")).collect()} == texts


def test_toxicity_sees_disguised_words(spark):
    r = random.Random(4)
    # Made-up documents: every second one is toxic by one of two words.
    rows = [(i, f"{some_text(r, 30)} {r.choice(['stupid', 'idiot']) if i % 2 else ''} {some_text(r, 30)}") for i in range(300)]
    docs = frame(spark, rows)
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("label"))
    model = toxicity.fit(docs, labels)
    plain = some_text(r, 20)
    tests = [plain, f"{plain} STUPID {plain}", f"{plain} 1d1ot", f"{plain} s t u p i d {plain}", f"{plain} stuuuupid", f"{plain} $tup1d!", f"{plain} i.d.i.o.t", None, ""]
    got = [x["score"] >= 0.7 for x in toxicity.score(frame(spark, list(enumerate(tests))), model).orderBy("doc_id").collect()]
    assert got == [False, True, True, True, True, True, True, False, False]
    empty = toxicity.fit(docs, labels.limit(0))
    assert toxicity.score(docs, empty).where("score > 0.5").count() == 0


def test_quality_from_positives_and_unlabelled_text(spark):
    r = random.Random(6)
    bad = lambda: r.choice(["spam " * 80, " ".join(w + "###" for w in some_text(r, 60).split()), some_text(r, 60).upper().replace(" ", "!! ")])
    rows = [(i, bad() if i % 4 == 0 else some_text(r, r.randrange(30, 200))) for i in range(800)] + [(900, None), (901, "")]
    docs = frame(spark, rows)
    model = quality.fit(docs.where("doc_id < 600"), docs.where("doc_id % 4 != 0 and doc_id < 300").select("doc_id"))
    scored = quality.score(docs, model).collect()
    right = [(x["score"] >= 0.5) == (x["doc_id"] % 4 != 0) for x in scored if 600 <= x["doc_id"] < 900]
    assert np.mean(right) > 0.95 and 0.6 < model.prior < 0.95
    assert {x["score"] for x in quality.score(docs, quality.fit(docs, docs.limit(0).select("doc_id"))).collect()} == {0.5}


def test_languages_and_spans(spark):
    r = random.Random(9)
    words = {"xx": ["kolo", "brata", "zima", "voda"], "yy": ["thing", "where", "shall", "ought"], "el": ["νερό", "φως", "γη"]}
    rows = [(i, some_text(r, 40, words[lang]), lang) for lang in words for i in range(40)]
    model = languages.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = some_text(r, 10, words["xx"]) + ". " + some_text(r, 25, words["yy"])
    tests = [mixed, some_text(r, 5, words["el"]), None, "", "12 — 34", "… —"]
    got = languages.identify(frame(spark, list(enumerate(tests))), model).orderBy("doc_id").collect()
    assert [x["lang_pred"] for x in got] == ["yy", "el", "und", "und", "und", "und"]
    assert [tuple(s) for s in got[0]["lang_spans"]] == [("xx", 10), ("yy", 25)] and got[2]["lang_spans"] == []
    assert languages.identify(frame(spark, [(1, "text")]), None).first()["lang_pred"] == "und"


def test_main_text(spark):
    notice = "<div>This site is run by volunteers and lives on your kind gifts</div>"
    page = lambda body: f"<html><head><title>T</title></head><body><nav>Home</nav>{body}<footer>c</footer></body></html>"
    bodies = {1: "<article><h1>A &amp; B</h1><p>one\n <b>two</b></p><aside>x</aside><div class='comments'>no</div><p>three</article><p>out",
              2: page(notice + "<p>First page tells its own story</p>"), 3: page(notice + "<p>Second page has another one</p>"),
              4: page(notice + "<p>Third</p><script>var a = '<p>';</script><form>Name</form>"), 5: None, 6: "", 7: "<article>cut <b",
              8: "<p hidden>gone</p><p style='display: none'>gone</p>stays"}
    pages = spark.createDataFrame([(i, "http://h.example/" if i < 8 else None, b, "x") for i, b in bodies.items()], "page_id long, url string, html string, id string")
    got = {x["page_id"]: x["text"] for x in html_text.main_text(pages).collect()}
    assert got == {1: "A & B\none two\nthree", 2: "First page tells its own story", 3: "Second page has another one", 4: "Third", 5: "", 6: "", 7: "cut", 8: "stays"}
    assert html_text.main_text(pages.limit(0)).count() == 0


def test_host_strings_count_different_pages_of_the_whole_host(spark):
    """A text on three equal pages stays; a notice on three of 900 pages goes."""
    r = random.Random(15)
    notice = "This site is run by volunteers and lives on your kind gifts"
    texts = {i: f"{some_text(r, 20)} {i}" for i in range(900)}
    rows = [(i, "http://large.example/", f"<p>{t}</p>" + (f"<div>{notice}</div>" if i % 300 == 0 else "")) for i, t in texts.items()]
    rows += [(i, "http://small.example/", f"<p>{texts[1]}</p>") for i in range(900, 903)]
    got = {x["page_id"]: x["text"] for x in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == texts | dict.fromkeys(range(900, 903), texts[1])


@pytest.mark.parametrize("page, text", [
    ("<p title=Bob's>first text</p><p>it's the second</p>", "first text\nit's the second"),
    ("<p title = \"a > b\" lang='x>y' data-a=b\"c>shown</p>", "shown"),
    ("<a href=\"open>broken</a> rest", "broken rest"),
    ("<div class='content has-sidebar'><article>whole</article></div>", "whole"),
    ("<article>one<div class='related-work'>two</div><div class='site-footer'>no</div></article>", "one\ntwo"),
    ("<div id=menu>links<article>the story</article></div><div class=comments><article>a reader</article></div>", "the story"),
    ("<nav><article>teaser</article></nav><main>the story</main>", "the story"),
])
def test_page_blocks_keep_article_text(page, text):
    blocks = html_text.read_blocks(page)
    best = min(zone for zone, _ in blocks if zone != html_text.ASIDE_ZONE)
    assert "\n".join(t for zone, t in blocks if zone == best) == text


def test_links_within_a_task_equal_all_pairs():
    rng = np.random.default_rng(3)
    for percent in (50, 75, 100):
        for _ in range(40):
            base = [rng.integers(0, 40, rng.integers(1, 20)) for _ in range(3)]
            sets = []
            for _ in range(rng.integers(1, 25)):
                kept = base[rng.integers(3)]
                sets.append(np.unique(np.append(kept[rng.random(len(kept)) > 0.1], rng.integers(0, 40, 2))).astype(np.uint64))
            want = list(range(len(sets)))
            for i, a in enumerate(sets):
                for j, b in enumerate(sets[:i]):
                    common = len(np.intersect1d(a, b))
                    if common and 100 * common >= percent * (len(a) + len(b) - common):
                        low, high = sorted((want[i], want[j]))
                        want = [low if c == high else c for c in want]
            assert near_duplicates.linked(sets, percent).tolist() == want


def test_a_template_in_many_short_texts_costs_no_comparison_of_all():
    # Four shingles of every five are common: likeness 0.67. Comparing all pairs would take minutes.
    shared = np.arange(4, dtype=np.uint64)
    sets = [np.append(shared, np.uint64(100 + i)) for i in range(100_000)]
    assert (near_duplicates.linked(sets, 75) == np.arange(len(sets))).all()
