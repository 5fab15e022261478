"""Near-duplicate documents by weighted MinHash.

A document is the multiset of its five-word shingles; two documents are near
copies if their multisets have a (weighted) Jaccard similarity of 0.8 or
more, and a class is a set of documents linked by such pairs.

* **Signatures** follow BagMinHash.  Every shingle owns a Poisson process of
  points, each with a time, a signature slot and a weight level.  Levels are
  discretised to whole counts and grouped in blocks (0,1], (1,2], (2,4],
  (4,8] ..., each a process of its own, so a shingle that occurs ``w`` times
  draws from about log2(w) blocks and ignores points above ``w``.  A slot
  keeps the earliest point that falls in it; two documents agree on a slot
  with a probability equal to their weighted Jaccard similarity.  A process
  stops once its time passes the latest slot, so the work is about the
  number of shingles plus slots x log(slots), not their product.
* **Bands** of slots put similar documents in common buckets.
* **Verification** counts the true overlap of the multisets.

Buckets of any size are searched without listing their pairs.  First, every
member is compared with the one that leads its bucket, which settles most
buckets.  Where members of several classes are left, the largest class and
the others are cut into chunks of bounded size, and each task compares two
chunks at once, as a product of matrices; members of the largest class are
not compared with each other.  So every pair that meets in a bucket ends up
compared or in one class.  Texts with the same words count as one node
throughout, however many copies there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm.tables import load, packed
from cadastra.llm.words import blocks, mix, tokenise, Words
from cadastra.operators.joins import broadcast_if_small
from cadastra.operators.ownership import connected_components
from cadastra.session import discard, stored

SHINGLE = 5
SIMILARITY = 0.8
#: 23 bands of 6 slots: a pair of similarity 0.8 meets with probability 0.999.
BANDS, ROWS = 23, 6
#: The most texts, and about the most shingles, in a chunk of a large bucket.
CHUNK_TEXTS, CHUNK_SHINGLES = 512, 2_000_000
#: Shingles counted at once when chunks are compared.
SLAB = 4096


def _uniform(state: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) from random 64-bit values."""
    return ((state >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


def signatures(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, n_texts: int, slots: int) -> np.ndarray:
    """BagMinHash signatures, one row of ``slots`` values for each text, of
    distinct shingles with their counts.  A text without shingles gets
    infinity in every slot."""
    owner, state, low, width = [text], [mix(shingle)], [np.zeros(len(text))], [np.ones(len(text))]
    block = 1
    while len(text) and (more := count > (below := 2 ** (block - 1))).any():
        owner.append(text[more])
        state.append(mix(mix(shingle[more]) + np.uint64(block)))
        low.append(np.full(more.sum(), float(below)))
        width.append(np.full(more.sum(), float(below)))
        block += 1
    weight = np.concatenate([count, *(count[count > 2 ** (k - 1)] for k in range(1, block))]).astype(np.float64)
    owner, state, low, width = map(np.concatenate, (owner, state, low, width))
    time = np.zeros(len(owner))
    best = np.full(n_texts * slots, np.inf)
    while len(owner):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(_uniform(state)) / (slots * width)
        place = mix(state)
        counts = np.ceil(low + width * _uniform(place)) <= weight
        slot = owner * slots + (mix(place) % np.uint64(slots)).astype(np.int64)
        np.minimum.at(best, slot[counts], time[counts])
        latest = best.reshape(n_texts, slots).max(axis=1)
        on = time < latest[owner]
        owner, state, low, width, weight, time = (x[on] for x in (owner, state, low, width, weight, time))
    return best.reshape(n_texts, slots)


FEATURES = [("key", pa.binary()), ("n", pa.int64()), ("bands", pa.list_(pa.int64())), ("grams", pa.list_(pa.int32()))]


def text_keys(words: Words) -> np.ndarray:
    """128 bits for each text, the same for texts of the same words."""
    place = np.arange(len(words.hash), dtype=np.uint64) - words.first[words.text].astype(np.uint64)
    sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(words.hash + mix(place + np.uint64(s))))]) for s in (1, 1 << 40)]
    return np.stack([s[words.first[1:]] - s[words.first[:-1]] for s in sums], axis=1)


def counted_shingles(words: Words, weighted: bool = True) -> Words:
    """Each text's distinct shingles, the second, third ... of equal ones as
    further ones with hashes of their own, so that common hashes count the
    overlap of the multisets.  Unweighted, a shingle counts once however often
    it occurs."""
    text, value, count = _distinct_shingles(words, weighted)
    begins = np.cumsum(count) - count
    again = np.arange(count.sum()) - np.repeat(begins, count)
    first = np.concatenate([[0], np.cumsum(np.bincount(text, count, len(words.first) - 1))]).astype(np.int64)
    return Words(np.repeat(text, count), mix(np.repeat(value, count) + again.astype(np.uint64)), first)


def _distinct_shingles(words: Words, weighted: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text, hash and count of every text's distinct shingles."""
    grams = words.shingles(SHINGLE)
    order = np.argsort(grams.hash)
    # Small numbers are sorted much faster.
    order = order[np.argsort(grams.text[order].astype(np.min_scalar_type(len(words.first))), kind="stable")]
    text, value = grams.text[order], grams.hash[order]
    begins = np.flatnonzero(np.concatenate([[True], (np.diff(text) != 0) | (np.diff(value) != 0)])[: len(text)])
    count = np.diff(np.concatenate([begins, [len(text)]])) if weighted else np.ones(len(begins), dtype=np.int64)
    return text[begins], value[begins], count


def key_column(words: Words) -> pa.Array:
    """:func:`text_keys` as a column; NULL without words."""
    keys = pa.Array.from_buffers(pa.binary(16), len(words.first) - 1, [None, pa.py_buffer(text_keys(words))])
    return pc.if_else(pa.array(np.diff(words.first) > 0), keys.cast(pa.binary()), None)


def gram_column(words: Words, weighted: bool = True) -> pa.Array:
    """The hashes of :func:`counted_shingles`, a list for each text."""
    grams = counted_shingles(words, weighted)
    return pa.ListArray.from_arrays(pa.array(grams.first, pa.int32()), pa.array((grams.hash >> np.uint64(32)).astype(np.uint32).view(np.int32)))


def text_features(words: Words, bands: int, rows: int, weighted: bool = True) -> list[pa.Array]:
    """What the search for candidates needs of each text, as the columns of
    ``FEATURES`` except for ``grams``: ``key`` is the same for texts of the same
    words (NULL without words), and ``n`` the number of shingles."""
    n_texts = len(words.first) - 1
    text, value, count = _distinct_shingles(words, weighted)
    seen = signatures(text, value, count, n_texts, bands * rows)
    h = np.zeros((n_texts, bands), dtype=np.uint64)
    for k in range(rows):
        h = mix(h + np.ascontiguousarray(seen[:, k::rows]).astype(np.float32).view(np.uint32))
    h = mix(h + np.arange(bands, dtype=np.uint64)).view(np.int64)
    some = np.diff(words.first) > 0
    places = pa.array(np.concatenate([[0], np.cumsum(some * bands)]), pa.int32())
    return [
        key_column(words),
        pa.array(np.bincount(text, count, n_texts).astype(np.int64)),
        pc.if_else(pa.array(some), pa.ListArray.from_arrays(places, pa.array(h[some].ravel())), None),
    ]


def _features(bands: int, rows: int):
    """A task's documents, each with its features."""
    schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), *FEATURES])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, "text"):
            own = [batch.column("doc_id").cast(pa.int64()), batch.column("text_hash")]
            words = tokenise(texts)
            yield pa.RecordBatch.from_arrays([*own, *text_features(words, bands, rows), gram_column(words)], schema=schema)

    return run


def _of(grams: DataFrame, keys: DataFrame) -> DataFrame:
    """The shingles of these texts alone."""
    return grams.join(broadcast_if_small(keys.distinct()), "key", "left_semi")


def _verified(edges: DataFrame, grams: DataFrame, similarity: float) -> DataFrame:
    """The pairs of ``edges`` whose multisets overlap enough."""
    grams = _of(grams, edges.select(F.explode(F.array("a", "b")).alias("key")))
    one = edges.join(grams.select(F.col("key").alias("a"), F.col("grams").alias("grams_a")), "a")
    both = one.join(grams.select(F.col("key").alias("b"), F.col("grams").alias("grams_b")), "b")
    common = both.withColumn("common", F.size(F.array_intersect("grams_a", "grams_b")))
    return common.where(F.col("common") >= similarity * (F.size("grams_a") + F.size("grams_b") - F.col("common"))).select("a", "b")


def overlaps(owner: np.ndarray, grams: np.ndarray, n_texts: int) -> np.ndarray:
    """How many shingles each two of ``n_texts`` texts have in common, where
    text ``owner[i]`` has the shingle ``grams[i]``."""
    _, column, count = np.unique(grams, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    column, owner = (np.cumsum(count > 1) - 1)[column[shared]], owner[shared]
    order = np.argsort(column)
    column, owner = column[order], owner[order]
    common = np.zeros((n_texts, n_texts), dtype=np.float32)
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, SLAB):
        lo, hi = np.searchsorted(column, [begin, begin + SLAB])
        has = np.zeros((n_texts, min(SLAB, column[-1] + 1 - begin)), dtype=np.float32)
        has[owner[lo:hi], column[lo:hi] - begin] = 1
        common += has @ has.T
    return common


def _linked(similarity: float):
    """The similar texts of one block, as links that join all that belong
    together: fewer links than texts."""

    def run(block: pa.Table) -> pa.Table:
        key, grams = block.column("key").to_pylist(), block.column("grams").combine_chunks()
        size = grams.value_lengths().to_numpy()
        common = overlaps(np.repeat(np.arange(len(key)), size), grams.flatten().to_numpy(), len(key))
        similar = common >= similarity * (size[:, None] + size[None, :] - common)
        unseen, a, b = np.ones(len(key), dtype=bool), [], []
        for start in range(len(key)):
            reached = [start] if unseen[start] else []
            unseen[start] = False
            while reached:
                one = reached.pop()
                new = np.flatnonzero(similar[one] & unseen).tolist()
                unseen[new] = False
                reached += new
                a += [key[one]] * len(new)
                b += [key[i] for i in new]
        return pa.table({"a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary())})

    return run


def _blocks(members: DataFrame) -> DataFrame:
    """Rows ``(band, i, j, key)``: the texts to compare with one another in
    block ``i, j`` of a bucket, from members ``(band, key, n, class)``.

    Buckets of one class need no block.  In others, the chunks of the largest
    class meet those of all other classes, which also meet one another.
    """
    classes = members.groupBy("band", "class").agg(F.count(F.lit(1)).alias("texts"), F.sum("n").alias("shingles"))
    buckets = classes.groupBy("band").agg(
        F.max(F.struct("texts", "shingles", "class")).alias("main"), F.sum("texts").alias("texts"), F.sum("shingles").alias("shingles")
    )

    def chunks(texts: Column, shingles: Column) -> Column:
        return F.ceil(F.greatest(texts / CHUNK_TEXTS, shingles / CHUNK_SHINGLES))

    others = chunks(F.col("texts") - F.col("main.texts"), F.col("shingles") - F.col("main.shingles"))
    buckets = buckets.where(F.col("texts") > F.col("main.texts")).select(
        "band",
        F.col("main.class").alias("main"),
        F.when(chunks(F.col("texts"), F.col("shingles")) > 1, others).otherwise(0).alias("others"),
        chunks(F.col("main.texts"), F.col("main.shingles")).alias("mains"),
    )
    in_main, place = F.col("class") == F.col("main"), F.xxhash64("key")
    chunk = F.when(F.col("others") == 0, 0).when(in_main, F.col("others") + F.pmod(place, "mains")).otherwise(F.pmod(place, "others"))
    last = F.when(in_main, F.col("others") - 1).otherwise(F.col("others") + F.col("mains") - 1)
    partners = F.when(F.col("others") == 0, F.array(F.lit(0).cast("long"))).otherwise(
        F.filter(F.sequence(F.lit(0).cast("long"), last), lambda x: x != F.col("chunk"))
    )
    return (
        members.join(buckets, "band")
        .withColumn("chunk", chunk)
        .select("band", "key", "chunk", F.explode(partners).alias("partner"))
        .select("band", F.least("chunk", "partner").alias("i"), F.greatest("chunk", "partner").alias("j"), "key")
    )


def similar_texts(features: DataFrame, similarity: float = SIMILARITY, grams_of: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``(key, class)`` of every text that is similar to another one, from
    rows of ``(key, n, bands, grams)``; ``class`` is the least key in it.
    ``grams_of``, where given, makes ``(key, grams)`` for the texts with the
    given keys, so that ``features`` need no shingles."""
    exploded = features.where(F.col("key").isNotNull()).select(F.explode("bands").alias("band"), "key", "n")
    shared = exploded.groupBy("band").agg(F.min(F.struct("key", "n")).alias("leader"), F.max("key").alias("hi")).where("leader.key < hi")
    members = stored(exploded.join(shared.drop("hi"), "band").where("key != leader.key").distinct(), "bucket-members")
    edges = stored(
        members.where(F.least("n", "leader.n") >= similarity * F.greatest("n", "leader.n"))
        .select(F.col("leader.key").alias("a"), F.col("key").alias("b"))
        .distinct(),
        "candidate-pairs",
    )
    keys = members.select(F.explode(F.array("key", "leader.key")).alias("key"))
    wanted = _of(features, keys) if grams_of is None else grams_of(keys.distinct())
    grams = stored(wanted.groupBy("key").agg(F.any_value("grams").alias("grams")), "near-duplicate-shingles")
    found = stored(_verified(edges, grams, similarity), "similar-pairs")
    discard(edges)
    # Leaders have lesser keys, so steps from leader to leader end at the
    # least one.  Classes that four steps don't unite only cost comparisons.
    classes = found.groupBy(F.col("b").alias("key")).agg(F.min("a").alias("class"))
    for _ in range(2):
        classes = stored(classes, "text-classes")
        further = classes.select(F.col("key").alias("class"), F.col("class").alias("next"))
        classes = classes.join(further, "class", "left").select("key", F.coalesce("next", "class").alias("class"))
    labelled = stored(
        members.join(classes, "key", "left").select("band", "key", "n", F.coalesce("class", "key").alias("class")), "bucket-members"
    )
    discard(members)
    open_ = stored(_blocks(labelled), "bucket-blocks")
    discard(labelled)
    texts = open_.join(_of(grams, open_.select("key")), "key")
    more = stored(texts.groupBy("band", "i", "j").applyInArrow(_linked(similarity), "a binary, b binary"), "similar-pairs")
    discard(grams)
    discard(open_)
    return connected_components(found.unionByName(more), "a", "b").select(F.col("node").alias("key"), F.col("label").alias("class"))


def _classes(documents: DataFrame, similarity: float, bands: int, rows: int) -> DataFrame:
    """The rows of :func:`near_duplicate_classes` with ``text_hash`` and, in
    classes of several documents, ``class``, which no other class has."""
    features = stored(
        documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
            _features(bands, rows), "doc_id long, text_hash long, key binary, n long, bands array<long>, grams array<int>"
        ),
        "near-duplicate-features",
    )
    labels = similar_texts(features, similarity)
    texts = features.where(F.col("key").isNotNull()).groupBy("key").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("copies"))
    texts = texts.join(labels, "key", "left").withColumn("class", F.coalesce("class", "key"))
    classes = texts.groupBy("class").agg(F.min("least").alias("class_id"), F.sum("copies").alias("class_size")).where("class_size > 1")
    named = texts.join(classes, "class").select("key", "class", "class_id", "class_size")
    return features.select("doc_id", "text_hash", "key").join(named, "key", "left").select(
        "doc_id",
        F.when(F.col("class_size").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        "text_hash",
        "class",
    )


def near_duplicate_classes(
    documents: DataFrame, similarity: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS
) -> DataFrame:
    """The near-duplicate class of every document.

    One row ``(doc_id, class_id, class_size)`` for each input row;
    ``class_id`` is the least doc_id of the class.  Texts of the same words
    are always in one class.  A text without words (NULL, empty or only
    punctuation) is a class of its own, as is any text like no other.  Texts
    of fewer than five words are compared as one shingle.  Repeated rows and
    repeated doc_ids give one row each; columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    return _classes(documents, similarity, bands, rows).drop("text_hash", "class")


def without_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``documents`` with one row of each near-duplicate class, that with the
    least doc_id, all columns kept.  Rows are told apart by doc_id and text
    together, so a doc_id that stands on several texts loses only the copies.
    """
    copies = _classes(documents, similarity, BANDS, ROWS).where("class_size > 1")
    copies = stored(copies.groupBy("class", "class_id", "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("n")), "near-duplicates")
    leads = copies.where("doc_id <=> class_id")
    least = leads.groupBy("class").agg(F.min("text_hash").alias("least"), F.max("text_hash").alias("last")).where("least < last")
    extra = copies.where("not doc_id <=> class_id").unionByName(leads.join(least, "class").where("text_hash > least").drop("least", "last"))
    extra = stored(extra.select("doc_id", "text_hash"), "near-duplicates")
    repeated = stored(leads.where("n > 1").select("doc_id", "text_hash"), "repeated-rows")

    def among(rows: DataFrame, pairs: DataFrame, how: str) -> DataFrame:
        pairs = broadcast_if_small(pairs.toDF("of", "hash"))
        return rows.join(pairs, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("hash")), how)

    kept = among(packed(documents, doc_id=F.col("doc_id"), text_hash=F.xxhash64("text")), extra, "left_anti")
    if not repeated.isEmpty():
        once = among(kept, repeated, "left_semi").dropDuplicates(["doc_id", "text_hash"])
        kept = among(kept, repeated, "left_anti").unionByName(once)
    return kept.select("document.*")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents of a corpus are copies or near copies of one another?"""
    return near_duplicate_classes(load(spark, data_dir, "documents"))
