"""Fingerprints against a plain version; all texts are made up."""

from __future__ import annotations

import random
import re
import struct

import xxhash
from pyspark.sql import functions as F

from cadastra.llm import fingerprints

COLUMNS = "doc_id long, text string, changed string, next long, fingerprint string"
SIGNED = lambda h: h - (1 << 64) if h >> 63 else h


def words_in(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def term(word):
    return SIGNED(xxhash.xxh64_intdigest(word.encode(), 42))


def plain_fingerprint(text, lexicon):
    words = {*map(term, words_in(text))}
    words = words & lexicon or words
    out = ""
    for order in range(1, fingerprints.SUBSETS + 1 if words else 0):
        placed = [xxhash.xxh64_intdigest(struct.pack("<i", order), xxhash.xxh64_intdigest(struct.pack("<q", t), 42)) >> 1 for t in words]
        halvings = 63 - min(placed).bit_length()
        digest = 42
        for x in sorted(x for x in placed if x < 1 << (63 - halvings)):
            digest = xxhash.xxh64_intdigest(struct.pack("<q", x), digest)
        out += f"{digest:016x}"[: fingerprints.DIGITS]
    return out


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(f"W{int(rng.paretovariate(0.6)) % 3000}" for _ in range(n))


def test_fingerprints_equal_a_plain_version(spark):
    texts = [prose(i, 5 + i) for i in range(150)] + [None, "", "...", "w1", "unheard", prose(3, 8), "É é " * 5000]
    rows = [(i, t, f"{t} end", len(texts) - i, "") for i, t in enumerate(texts)] + [(None, texts[9], None, None, ""), (9, texts[9], None, 9, "")]
    docs = spark.createDataFrame(rows, COLUMNS)
    held, n = {}, 0
    for r in rows:
        n += bool(words_in(r[1]))
        for w in {*words_in(r[1])}:
            held[term(w)] = held.get(term(w), 0) + 1
    lexicon = {t for t, k in held.items() if 0.02 * n <= k <= 0.2 * n}
    assert lexicon and fingerprints.learn_lexicon(docs, rarest=0.02, commonest=0.2) == sorted(lexicon)
    got = fingerprints.compare_versions(docs, sorted(lexicon), "changed", "next").collect()
    want = sorted((plain_fingerprint(r[1], lexicon), plain_fingerprint(r[2], lexicon)) for r in rows)
    assert sorted((r["fingerprint"], r["edited_fingerprint"]) for r in got) == want
    near = {r["doc_id"]: r["near_next"] for r in got}
    prints = [plain_fingerprint(t, lexicon) for t in texts]
    for i in range(1, len(texts)):
        a, b = prints[i], prints[len(texts) - i]
        if i != 9:
            equal = sum(a[k : k + 8] == b[k : k + 8] for k in range(0, len(a), 8)) / fingerprints.SUBSETS
            assert near[i] == (equal if a and b else float(a == b))


def test_edited_copies_are_nearer_than_others(spark):
    rows = [(i, prose(i, 300), f"{' '.join(prose(i, 300).split()[:240])} {prose(1000 + i, 60)}", (i + 1) % 100, "") for i in range(100)]
    docs = spark.createDataFrame(rows, COLUMNS)
    got = fingerprints.compare_versions(docs, fingerprints.learn_lexicon(docs), "changed", "next")
    least, most = got.agg(F.min("near_edited"), F.max("near_next")).head()
    assert least > 0.2 and most < 0.5 and got.where("near_edited <= near_next").count() == 0


def test_empty_table(spark):
    docs = spark.createDataFrame([], COLUMNS)
    assert fingerprints.learn_lexicon(docs) == []
    assert fingerprints.compare_versions(docs, [], "changed", "next").count() == 0
