"""Finding and removing benchmark passages in training documents.

A benchmark item is known by its windows of 13 consecutive words (an item of
fewer words is one window).  A document word inside any occurrence of a
window is a hit, and a document is contaminated if hits make up a twentieth
of its words or more.

The windows of a benchmark are a small table, the documents are not.  So the
documents are scanned once and never shuffled: any occurrence of a window of
``L`` words covers a whole block of ``k = (L + 1) // 2`` words that starts at
a multiple of ``k``, so only every k-th position of a document is looked up
in a broadcast set of the windows' k-word pieces.  Around each find, the
words themselves are compared with the windows.  A benchmark whose pieces
exceed ``MAX_BROADCAST`` is searched in several parts, each within it.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm.tables import load, packed
from cadastra.llm.words import words_of
from cadastra.operators.joins import broadcast_if_small
from cadastra.session import stored

WINDOW = 13
#: A document is contaminated if 1 / SHARE of its words or more are hits.
SHARE = 20
#: Most pieces to broadcast at once; each takes some tens of bytes.
MAX_BROADCAST = 1_000_000


def row_key(doc_id: str = "doc_id", text: str = "text") -> list[Column]:
    """128 bits that tell rows apart by id and text, NULLs included."""
    return [F.xxhash64(F.lit(i), doc_id, text, F.isnull(doc_id)).alias(f"k{i}") for i in (0, 1)]


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(item_id, len, words)``: the distinct windows of every item, the
    words joined by spaces.  An item without words has none."""
    words = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("w"))
    sized = words.where(F.size("w") > 0).withColumn("len", F.least(F.size("w"), F.lit(window)))
    return sized.select(
        "item_id",
        "len",
        F.explode(F.transform(F.sequence(F.lit(1), F.size("w") - F.col("len") + 1), lambda i: F.array_join(F.slice("w", i, F.col("len")), " "))).alias("words"),
    ).distinct()


def _pieces(windows: DataFrame) -> DataFrame:
    """``(len, piece)``: hashes of the k-word pieces of windows in which a
    multiple of k can fall, with ``k = (len + 1) // 2``."""
    words, k = F.split("words", " "), F.floor((F.col("len") + 1) / 2).cast("int")
    pieces = F.transform(F.sequence(F.lit(1), k), lambda i: F.xxhash64(F.slice(words, i, k)))
    return windows.select("len", F.explode(pieces).alias("piece")).distinct()


def _scan(documents: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """One row for each document (with ``n``, its words), and one for each
    occurrence ``(start, len, item_id)`` of a window, from a single scan."""

    def blocks_of(length: int) -> Column:
        k = (length + 1) // 2
        last = F.size("w") - k
        hashed = F.transform(
            F.sequence(F.lit(0), last, F.lit(k)),
            lambda i: F.struct(i.alias("at"), F.lit(length).alias("len"), F.xxhash64(F.slice("w", i + 1, k)).alias("piece")),
        )
        return F.when(last >= 0, hashed).otherwise(F.array().cast("array<struct<at:int,len:int,piece:bigint>>"))

    no_block = F.struct(F.lit(-1).alias("at"), F.lit(0).alias("len"), F.lit(0).cast("long").alias("piece"))
    words = documents.select(*row_key(), "doc_id", words_of(F.col("text")).alias("w"))
    # The blocks have a projection of their own, so that the explode runs in
    # generated code, which passes the words on without copying them for each
    # block.  It is an outer explode (there is always a block), because for an
    # inner one Spark adds a filter on the size of the blocks and repeats
    # their whole expression in it.
    blocked = words.select("*", F.concat(F.array(no_block), *map(blocks_of, lengths)).alias("blocks"))
    near = (
        blocked.select("k0", "k1", "doc_id", "w", F.explode_outer("blocks").alias("b"))
        .select("k0", "k1", "doc_id", "w", "b.at", "b.len", "b.piece")
        .join(F.broadcast(_pieces(windows).withColumn("known", F.lit(True))), ["len", "piece"], "left")
        .where(F.col("known") | (F.col("at") < 0))
        .withColumn("first", F.greatest(F.col("at") - F.floor((F.col("len") - 1) / 2).cast("int"), F.lit(0)))
        # Only the words around a find go on, so a row stays small however
        # long the text is and however many finds it has.
        .select("k0", "k1", "len", "first", F.least(F.col("at"), F.size("w") - F.col("len")).alias("last"),
                F.when(F.col("at") < 0, F.col("doc_id")).alias("doc_id"), F.when(F.col("at") < 0, F.size("w").cast("long")).alias("n"),
                F.when(F.col("at") >= 0, F.slice("w", F.col("first") + 1, 2 * F.col("len"))).alias("w"))
    )
    around = F.when(
        F.col("w").isNotNull() & (F.col("first") <= F.col("last")),
        F.transform(
            F.sequence(F.col("first"), F.col("last")),
            lambda i: F.struct(i.alias("start"), F.array_join(F.slice("w", i - F.col("first") + 1, F.col("len")), " ").alias("words")),
        ),
    )
    near = near.select("k0", "k1", "doc_id", "n", "len", F.explode_outer(around).alias("c"))
    found = near.select("k0", "k1", "doc_id", "n", "len", "c.start", "c.words").join(F.broadcast(windows), ["len", "words"], "left")
    return found.where(F.col("n").isNotNull() | F.col("found")).select(
        "k0", "k1", "doc_id", "n", F.when(F.col("found"), F.struct("start", "len")).alias("span"), "item_id"
    )


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, share: int = SHARE) -> DataFrame:
    """The benchmark passages in every document.

    One row for each input row: ``k0, k1`` (see :func:`row_key`), ``doc_id``,
    ``n_words``, ``n_hit`` (words in passages), ``spans`` (start and length
    in words of every occurrence of a window), ``items`` (ids of the items
    found, as sorted strings) and ``contaminated``.  A NULL or wordless text
    has no words and is clean; repeated rows get equal results; an empty
    benchmark finds nothing.
    """
    windows = stored(benchmark_windows(benchmark, window).withColumn("found", F.lit(True)), "benchmark-windows")
    sizes = {r["len"]: r["n"] for r in windows.groupBy("len").agg(F.count(F.lit(1)).alias("n")).collect()}  # at most `window` rows
    parts = max(1, math.ceil(sum(n * (length + 1) // 2 for length, n in sizes.items()) / MAX_BROADCAST))
    scans = [
        _scan(documents, windows.where(F.pmod(F.xxhash64("words"), F.lit(parts)) == part), sorted(sizes)).withColumn("part", F.lit(part))
        for part in range(parts)
    ]
    rows = reduce(DataFrame.unionByName, scans).groupBy("k0", "k1").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("n").alias("n_words"),
        F.count(F.when(F.col("part") == 0, F.col("n"))).alias("copies"),
        F.array_sort(F.collect_set("span")).alias("spans"),
        F.array_sort(F.collect_set("item_id")).alias("items"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda acc, x: F.struct(
            F.greatest(acc["end"], x["start"] + x["len"]).alias("end"),
            (acc["n"] + F.greatest(F.lit(0), x["start"] + x["len"] - F.greatest(acc["end"], x["start"]))).alias("n"),
        ),
        lambda acc: acc["n"],
    )
    return (
        rows.withColumn("n_hit", covered)
        .withColumn("contaminated", (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words")))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("k0", "k1", "doc_id", "n_words", "n_hit", "spans", "items", "contaminated")
    )


def decontaminate(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, share: int = SHARE) -> DataFrame:
    """``documents`` without the contaminated ones, all columns kept,
    whatever their names."""
    dirty = stored(contamination(documents, benchmark, window, share).where("contaminated").select("k0", "k1").distinct(), "contaminated-documents")
    k0, k1 = row_key()
    return packed(documents, k0=k0, k1=k1).join(broadcast_if_small(dirty), ["k0", "k1"], "left_anti").select("document.*")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items?"""
    found = contamination(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
