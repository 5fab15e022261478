"""The corpus operators against brute force, round trips and held-out labels.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cadastra.llm import decontaminate, language_id, licenses, main_text, mixture, near_duplicates, passages, quality, sharding, warc

COLUMNS = "doc_id long, text string, lang string, source string, k0 string, label string"


def words_in(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def prose(seed, n, vocabulary=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def table(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "s", "x", "y") for i, t in rows], COLUMNS)


ODD = [(1, None), (2, ""), (3, "..."), (4, "one"), (4, "one"), (None, "one two"), (5, "é" * 3000 + "\n" * 50)]


@pytest.mark.parametrize("rows", [ODD, []])
def test_odd_rows_and_empty_tables(spark, rows):
    docs = table(spark, rows)
    bench = spark.createDataFrame([("a", "one"), ("b", None)], "item_id string, text string")
    assert near_duplicates.near_duplicate_classes(docs).count() == len(rows)
    assert decontaminate.contamination(docs, bench).count() == len(rows)
    assert decontaminate.contamination(docs, bench.limit(0)).where("contaminated").count() == 0
    assert language_id.identify(docs, language_id.learn_prototypes(docs)).count() == len(rows)
    assert quality.rate_quality(docs).where("kept").count() == 0
    assert licenses.scan_licenses(docs).count() == len(rows)
    assert passages.repeated_passages(docs).count() == 0
    assert sharding.sharded_documents(docs).count() == len(rows)
    assert mixture.mix_sources(docs).columns == [*docs.columns, "copy"]


@pytest.mark.parametrize("chunk", [near_duplicates.CHUNK_TEXTS, 3])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(near_duplicates, "CHUNK_TEXTS", chunk)
    rows = []
    for g in range(12):
        base = prose(g, 120).split()
        for c in range(4):
            copy = list(base)
            for k in range(c * 2):
                copy[(k * 37 + c) % 120] = f"x{c}{k}"
            rows.append((g * 10 + c, " ".join(copy)))
    # One large group, whose members are similar to some of the others only.
    rng = random.Random(5)
    for c in range(60):
        copy = prose(99, 120).split()
        for k in rng.sample(range(120), rng.randrange(1, 6)):
            copy[k] = f"y{rng.randrange(9)}"
        rows.append((200 + c, " ".join(copy)))
    rows += [(900, "a a a a a a a a a a"), (901, "a a a a a a a a a a a"), (902, "a a a a a")]

    def shingles(t):
        w = words_in(t)
        return Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4)))

    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and 10 * (sets[i] & sets[j]).total() >= 8 * (sets[i] | sets[j]).total():
                a, b = sorted((find(i), find(j)))
                root[b] = a
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(table(spark, rows)).collect()}
    assert got == {i: find(i) for i in sets}
    assert near_duplicates.without_near_duplicates(table(spark, rows)).count() == len(set(got.values()))


def test_contamination_equals_brute_force(spark):
    items = [("a", prose(1, 30)), ("b", prose(2, 13)), ("c", "Short Item here"), ("d", "solo"), ("e", None)]
    w = words_in(items[0][1])
    rows = [
        (1, f"{prose(7, 40)} {' '.join(w[4:20])} {prose(8, 300)}"), (2, f"{prose(9, 5)} {' '.join(w[:12])}"),
        (3, f"x short, ITEM here! solo short item {items[1][1]}"), (4, items[0][1] + " " + items[0][1]), (5, prose(10, 50)), (6, None),
    ]
    got = decontaminate.contamination(table(spark, rows), spark.createDataFrame(items, "item_id string, text string")).collect()
    for r in got:
        doc, hit, names = words_in(dict(rows)[r["doc_id"]]), set(), set()
        for name, text in items:
            item = words_in(text)
            n = min(13, len(item))
            for i in range(len(item) - n + 1 if n else 0):
                for j in range(len(doc) - n + 1):
                    if doc[j : j + n] == item[i : i + n]:
                        hit |= set(range(j, j + n))
                        names.add(name)
        assert (r["n_words"], r["n_hit"], r["items"]) == (len(doc), len(hit), sorted(names))
        assert r["contaminated"] == (bool(hit) and 20 * len(hit) >= len(doc))


def test_quality_counts_equal_brute_force(spark):
    rows = [(1, "a b c d e f a b c d e g\nx # $\n\nx # $\n \n"), (2, prose(3, 80)), (3, "z " * 40), (4, "a b\tc\x0bd"), (5, None)]
    for r in quality.text_counts(table(spark, rows)).collect():
        text = dict(rows)[r["doc_id"]] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        repeated = {i + k for i in range(len(w) - 4) if runs[tuple(w[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want


def test_language_of_held_out_texts(spark):
    letters = {"aa": "abcdefgh", "bb": "abcdijkl"}
    make = lambda lang, i: " ".join("".join(random.Random(f"{lang}{i}{k}").choices(letters[lang], k=5)) for k in range(40))
    rows = [(i, make(lang, i), lang, "s", "", "") for i in range(60) for lang in letters]
    docs = spark.createDataFrame(rows, COLUMNS)
    prototypes = language_id.learn_prototypes(docs.where("doc_id < 40"))
    assert language_id.identify(docs.where("doc_id >= 40"), prototypes).where("lang <> lang_pred").count() == 0


def test_license_notices():
    search = licenses.Search(tuple((licenses.PHRASES | licenses.NOTICES).items()))
    find = lambda t: licenses.find_notices(licenses.split_words(t), search)
    assert find("The MIT License; mit-license") == [("mit", "mit license", 1, 2, 0), ("mit", "mit license", 3, 2, 0)]
    assert find("under the GNU Genral Public Licence") == [("gpl", "gnu general public license", 2, 4, 2)]
    assert find("permit licensed, accc by") == []
    text = "Permision is herby granted, free of charg, to any persn obtaining a copi"
    assert [n[0] for n in find(f"binary and use {text} of it")] == ["mit"]


def test_short_names_of_licenses_are_exact():
    search = licenses.Search(tuple((licenses.PHRASES | licenses.NOTICES).items()))
    labels = lambda t: [n[0] for n in licenses.find_notices(licenses.split_words(t), search)]
    assert [labels(t) for t in ("a bad license", "an IT license", "MIT licence", "an Apche license")] == [[], [], ["mit"], ["apache"]]
    many = labels("mit license x mit licence y " * 5000)
    assert many == ["mit"] * 10_000


def test_stated_licenses_equal_brute_force(spark, tmp_path):
    rng = random.Random(3)
    parts = [p for phrase in licenses.PHRASES for p in (phrase, phrase.split()[0], phrase.upper().replace(" ", "-"))] + ["by", "x"]
    rows = [(i, " ".join(rng.choices(parts, k=rng.randrange(30)))) for i in range(200)] + [(900, None), (901, "CC by cc BY by")]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    for r in licenses.document_licenses(spark, str(tmp_path)).collect():
        w = words_in(dict(rows)[r["doc_id"]])
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(w)) if w[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places] or [None]
        want = (len(w), len(places), min(starts), max(starts), ",".join(sorted({x for _, x in places})))
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == want
        assert set(filter(None, want[4].split(","))) <= set(r["labels"].split(",")) and (r["score"] == 1.0 if places else r["score"] < 1.0)


def test_repeated_passages(spark):
    shared = prose(1, 60)
    short = prose(2, 20)
    rows = [(i, f"{prose(100 + i, 30)}\n{shared[:200]}\n{shared[200:]}\n{prose(200 + i, 30)}\n{short}") for i in (3, 4)]
    rows += [(5, f"{prose(300, 30)}\n{short}"), (6, prose(301, 90))]
    got = {(r["doc_id"], r["line"], r["removed"]) for r in passages.repeated_passages(table(spark, rows)).collect()}
    assert got == {(3, 1, False), (3, 2, False), (4, 1, True), (4, 2, True)}


def test_repeated_passages_leave_no_shuffle_files(spark):
    def shuffle_files():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in files.mkString("\n").split("\n") if "/shuffle_" in name}

    before = shuffle_files()
    found = passages.repeated_passages(table(spark, [(i, prose(1, 80) + f"\nend {i}") for i in range(4)]))
    until = time.monotonic() + 20  # files go soon after a step, not at once
    while (left := shuffle_files() - before) and time.monotonic() < until:
        time.sleep(0.2)
    assert not left
    assert found.where("removed").select("doc_id").distinct().count() == 3


def test_passages_within_lines_and_in_short_lines(spark):
    inside, verse, least = prose(1, 70), prose(2, 60).split(), prose(3, 51)
    short = "\n".join(" ".join(verse[i : i + 5]) for i in range(0, 60, 5))
    rows = [(i, f"a{i} {prose(100 + i, 80)} b{i} {inside} c{i} {prose(200 + i, 90)} d{i}\ne{i}\n{short}\nf{i}") for i in (3, 4, 5)]
    rows += [(i, f"{prose(300 + i, 40)} g{i} {least} h{i}") for i in (6, 7)]
    rows += [(i, f"{prose(400 + i, 40)} g{i} {least.rsplit(' ', 1)[0]} h{i}") for i in (8, 9)]
    got = {(r["doc_id"], r["line"], r["first_word"], r["n_words"], r["passage_words"], r["first_doc"], r["removed"])
           for r in passages.repeated_passages(table(spark, rows)).collect()}
    want = {(i, 0, 82, 70, 70, 3, i > 3) for i in (3, 4, 5)} | {(i, k, 0, 5, 60, 3, i > 3) for i in (3, 4, 5) for k in range(2, 14)}
    assert got == want | {(i, 0, 41, 51, 51, 6, i > 6) for i in (6, 7)}


def test_a_repeated_id_loses_only_its_copies(spark):
    one, two, three = (prose(i, 40) for i in (1, 2, 3))
    rows = [(1, one), (2, one), (2, two), (3, three), (3, three), (None, one), (1, f"{one}."), (4, None)]
    kept = near_duplicates.without_near_duplicates(table(spark, rows)).collect()
    assert sorted((r["doc_id"], (r["text"] or "").rstrip(".")) for r in kept) == [(1, one), (2, two), (3, three), (4, "")]


def test_documents_without_any_language_label_are_kept(spark):
    docs = table(spark, [(1, "some words"), (2, "..."), (3, None), (4, "é")]).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, docs, "").collect()
    assert {(r["doc_id"], r["lang"]) for r in kept} == {(1, None), (4, None)}


def test_mixture_meets_its_weights(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"), F.when(F.col("id") < 5000, "big").alias("source"))
    sizes = {r["source"]: r["count"] for r in mixture.mix_sources(docs, {"big": 1}).groupBy("source").count().collect()}
    assert set(sizes) == {"big"} and abs(sizes["big"] - 6000) < 300
    for rate in (900, 350, 2_000_000):
        t = spark.range(1).select(mixture.poisson_table(F.lit(float(rate))).alias("t")).head()["t"]
        assert abs(t["below"][rate - t["least"]] - 0.5) < 0.02 and abs(t["below"][-1] - 1) < 1e-8 and t["below"][0] < 1e-15
    exact = [sum(math.exp(-3) * 3**k / math.factorial(k) for k in range(n + 1)) for n in range(12)]
    t = spark.range(1).select(mixture.poisson_table(F.lit(3.0)).alias("t")).head()["t"]
    assert t["least"] == 0 and t["below"][:12] == pytest.approx(exact)


def test_documents_without_an_id_are_spread(spark):
    docs = spark.range(4000).select(F.lit(None).cast("long").alias("doc_id"), F.concat(F.lit("t"), "id").alias("text"), F.lit("s").alias("source"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        per_task = mixture.mix_sources(docs).groupBy(F.spark_partition_id()).count().agg(F.max("count")).head()[0]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert per_task < 1500


CLASHING = ["copy", "_source", "_u", "_text", "_key", "document", "number", "times", "order", "k0", "k1", "at", "label", "group", "members", "hash", "of", "text_hash"]


@pytest.mark.parametrize("empty", [False, True])
def test_every_stage_keeps_columns_of_any_name(spark, tmp_path, empty):
    texts = [(1, prose(1, 60)), (2, prose(1, 60)), (2, prose(2, 60)), (2, prose(2, 60)), (None, prose(3, 60)), (3, None), (4, ""), (5, prose(4, 60))]
    docs = table(spark, texts if not empty else []).drop("k0", "label")
    extra = {name: F.concat(F.lit(f"{name} "), F.coalesce("doc_id", F.lit(0))) for name in CLASHING}
    docs = docs.withColumns({**extra, "a.dot": F.lit(7), "map": F.create_map(F.lit("k"), F.lit(1))})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("a", prose(4, 30))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        got = stage(spark, docs, str(tmp_path))
        assert got.columns[: len(docs.columns)] == docs.columns, name
        for r in got.collect():
            assert all(r[c] == f"{c} {r['doc_id'] or 0}" for c in CLASHING) and r["a.dot"] == 7 and r["map"] == {"k": 1}, name
    end = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert empty == (not end) and 5 not in {r["doc_id"] for r in end}


def test_pages_survive_the_archive(spark, scratch_dir):
    big = "<p>" + "é\r\n\r\nWARC/1.1\r\n" * 30
    rows = [(3, "http://a/ b", big), (1, None, big), (2, "http://c", None), (4, "http://d", "x"), (5, "http://d", "x"), (9, "", big)]
    warc.write_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch_dir}/warc")
    captures = warc.assemble(warc.read_records(spark, f"{scratch_dir}/warc")).collect()
    got = {int(c["metadata"]["fields"]["page-id"]): c["response"] for c in captures}
    assert {i: r["type"] for i, r in got.items()} == {1: "response", 2: "response", 3: "revisit", 4: "response", 5: "response", 9: "revisit"}
    for i, _, html in rows:
        data = (html or "").encode()
        assert got[i]["payload_digest"] == hashlib.sha256(data).hexdigest() and got[i]["payload_bytes"] == len(data)
        assert got[i]["type"] == "revisit" or got[i]["payload"] == data
    assert got[3]["refers_to"] == got[9]["refers_to"] == got[1]["record_id"]


def test_main_text():
    page = """<html><body class="has-sidebar"><div id="cookie-notice">We use cookies</div><nav><a href=x>Home</a></nav>
    <div class="content"><h2>A title</h2><p>First words with text &amp; more, long enough to count.<br>Second   line
    <p>Another one is <a href=y>linked</a> here, and goes on for a while.</div><div class="comments"><p>Nice post!</div>
    <form><p>Name</form><footer>(c)</footer>"""
    want = "A title\nFirst words with text & more, long enough to count. Second line\nAnother one is linked here, and goes on for a while."
    assert main_text.main_text(page) == want
    assert [main_text.main_text(x) for x in (None, "", "<p>", "a <b>b")] == ["", "", "", "a b"]


def test_main_text_in_wrappers_with_telling_names():
    words = "Words of the article, long enough to count, and then some more of them."
    side = '<div class="sidebar"><p>Other things</div>'
    for page in (
        f'<div class="content has-sidebar"><p>{words}</p>{side}</div>',
        f'<form id="page"><div class="no-comments"><p>{words}</p></div>{side}</form>',
        f"<form><div><article><p>{words}</article></div>{side}</form>",
        f'<div><p>{words}</div><div class="comments"><p>{words * 3}</div>',
    ):
        assert main_text.main_text(f"<html><body>{page}</body></html>") == words


def test_names_made_from_headings_stay_in_the_text():
    page = """<body><article><h2 id="related-work">Related work</h2><section id="notice-period"><h2 id="notice-period">Notice period</h2>
    <p id="share-prices-1">Share prices fell.</p></section><div class="share-buttons">Share</div><div class="related-posts">More</div></article>
    <div class="post-comments">Nice</div><section id="comments">Good</section>"""
    assert main_text.main_text(page) == "Related work\nNotice period\nShare prices fell."
    words = "Words of the article, long enough to count, and then some more of them."
    page = f'<body><div class="site-header">Site</div><div class="post-header"><h1>Title</h1></div><div><p>{words * 4}</div><div id="site-footer">(c)</div>'
    assert main_text.main_text(page) == f"Title\n{words * 4}"
    deep = "<body><article>" + "<div class=x>" * 50_000 + "<p>deep" + "</div>" * 50_000 + "</b>" * 50_000
    assert main_text.main_text(deep) == "deep"


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(i, f"text {i // 3 if i < 300 else i}" if i > 40 else "hot") for i in range(1003)]
    got = sharding.assign_shards(table(spark, rows)).collect()
    shards = {}
    for r in got:
        shards.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(map(len, shards.values())) == [125] * 5 + [126] * 3
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    homes = {}
    for r in got:
        homes.setdefault(dict(rows)[r["doc_id"]], set()).add(r["shard"])
    assert sum(len(h) > 1 for h in homes.values()) == 0


def test_groups_stay_together_when_every_text_has_copies(spark):
    def split(sizes):
        groups = [g for g, n in enumerate(sizes) for _ in range(n)]
        docs = spark.createDataFrame(list(enumerate(groups)), "doc_id long, g long").select("doc_id", F.concat(F.lit("text "), "g").alias("text"))
        got = sharding.assign_shards(docs).collect()
        slots, homes = {}, {}
        for r in got:
            slots.setdefault(r["shard"], []).append(r["slot"])
            homes.setdefault(groups[r["doc_id"]], set()).add(r["shard"])
        assert len(got) == len(groups) and all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
        return {sizes[g]: len(h) for g, h in homes.items() if len(h) > 1}

    assert split([5] * 4000) == {}
    # The largest holds a third of all documents, or two shards and a part.
    assert split([4000, 900, *[7] * 1000, *[1] * 100]) == {4000: 3}
