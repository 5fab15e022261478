"""Spreading documents over shards of equal size, copies together.

Documents with equal texts are linked.  Balanced label propagation starts
from shards dealt out by hash.  The members of a group move to the shard that
most of their neighbours are in, as far as its quota reaches, larger groups
first.  Those that it has no room for are drawn to shards that still have
some, and try again, until no waiting group fits anywhere.  So only groups
that are larger than any room left are ever split: fewer than there are
shards.  Documents without links then fill the shards, so that their row
counts differ by one at most.

Identical rows are one row with a number of copies until the end.  Places in
a shard come from sums over small hash buckets, so no task ever holds a whole
shard.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastra.llm.tables import load, packed, whole_row_key
from cadastra.session import stored

SHARDS = 8
#: Rows that are lined up together in one bucket.
BUCKET_ROWS = 100_000


def _lined_up(df: DataFrame, within: Column, first: Column, order: list[str], length: str) -> DataFrame:
    """``df`` with ``at``: where each row begins if all rows with the same
    ``within`` stand in one line, each ``length`` long, those with a lesser
    ``first`` before the others and otherwise by the hashes ``order``.

    A row begins after all earlier buckets and the rows before it in its own.
    """
    buckets = max(1, -(-df.count() // BUCKET_ROWS))
    df = df.withColumn("line", within).withColumn("bucket", first * buckets + F.pmod(F.col(order[0]), F.lit(buckets)))

    def before(partition: list[str], by: list[str], amount: str) -> Column:
        window = Window.partitionBy(*partition).orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(amount).over(window), F.lit(0))

    sums = df.groupBy("line", "bucket").agg(F.sum(length).alias("sum"))
    sums = sums.select("line", "bucket", before(["line"], ["bucket"], "sum").alias("begin"))  # a row for each bucket
    placed = df.withColumn("at", before(["line", "bucket"], order, length)).join(sums, ["line", "bucket"])
    return placed.withColumn("at", F.col("at") + F.col("begin")).drop("line", "bucket", "begin")


def _by_size(members: str) -> Column:
    """A lesser number for larger groups, by powers of two."""
    return (63 - F.floor(F.log2(members))).cast("long")


def _by_shard(values: list[int]) -> Column:
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), F.col("label") + 1)


def propagate(groups: DataFrame, room: list[int]) -> DataFrame:
    """``(group, label)`` of all groups that find a shard with room for them,
    from ``(group, members, label)`` with the shard most members are in.

    In each round after the first, the waiting groups stand in one line along
    the free places of all shards, the largest room and the largest groups
    first.  The first group always fits, so the rounds come to an end; as only
    groups on the border of two shards wait once more, they are few.
    """
    room, waiting, homes = list(room), groups, groups.select("group", "label").limit(0)
    while True:
        waiting = stored(_lined_up(waiting, F.col("label"), _by_size("members"), ["group"], "members"), "waiting-groups")
        fits = F.col("at") + F.col("members") <= _by_shard(room)
        homes = homes.unionByName(waiting.where(fits).select("group", "label"))
        for r in waiting.where(fits).groupBy("label").agg(F.sum("members").alias("n")).collect():  # one row a shard
            room[r["label"]] -= r["n"]
        waiting = waiting.where(~fits & (F.col("members") <= max(room))).select("group", "members")
        if waiting.isEmpty():
            return homes
        order = sorted(range(len(room)), key=lambda i: -room[i])
        label = F.lit(order[0])
        for i, begin in zip(order[1:], accumulate(room[i] for i in order)):
            label = F.when((F.col("at") >= begin) & F.lit(room[i] > 0), F.lit(i)).otherwise(label)
        waiting = _lined_up(waiting, F.lit(0), _by_size("members"), ["group"], "members").withColumn("label", label).drop("at")


def _places(rows: DataFrame, shards: int) -> DataFrame:
    """``rows`` with ``shard``, ``slot`` and ``times``: so many copies of the
    row stand in the shard from this slot on.  Copies may be in two shards."""
    total = rows.agg(F.coalesce(F.sum("copies"), F.lit(0))).head()[0]
    quotas = [total // shards + (i < total % shards) for i in range(shards)]
    votes = rows.where(F.col("group").isNotNull()).groupBy("group", F.pmod("k1", F.lit(shards)).cast("int").alias("label")).agg(F.sum("copies").alias("n"))
    groups = votes.groupBy("group").agg(F.sum("n").alias("members"), F.max_by("label", F.struct("n", F.xxhash64("group", "label"))).alias("label"))
    groups = stored(groups.where("members > 1"), "linked-groups")

    # Groups larger than a shard fill whole shards, from the first one on.
    large = F.col("members") > quotas[-1]
    reserved = groups.where(large).agg(F.coalesce(F.sum("members"), F.lit(0))).head()[0]
    room = [quota - min(quota, max(0, reserved - begin)) for quota, begin in zip(quotas, accumulate([0, *quotas]))]
    homes = propagate(groups.where(~large), room)
    linked = stored(rows.join(groups.drop("label").join(homes, "group", "left"), "group", "left"), "linked-rows")
    settled = stored(_lined_up(linked.where("label is not null"), F.col("label"), F.lit(0).cast("long"), ["k0", "k1"], "copies"), "settled-rows")
    taken = {r["label"]: r["n"] for r in settled.groupBy("label").agg(F.sum("copies").alias("n")).collect()}  # one row a shard

    # All other rows stand in one line along the free slots: first the large
    # groups, each in one piece, then the documents without links.
    piece = F.when(F.col("members") > 1, _by_size("members") * (1 << 20) + F.pmod("group", F.lit(1 << 20))).otherwise(F.lit(1 << 30)).cast("long")
    rest = _lined_up(linked.where("label is null"), F.lit(0), piece, ["k0", "k1"], "copies")
    free = [quota - taken.get(i, 0) for i, quota in enumerate(quotas)]
    parts = []
    for i, begin in zip(range(shards), accumulate([0, *free])):
        start, end = F.greatest("at", F.lit(begin)), F.least(F.col("at") + F.col("copies"), F.lit(begin + free[i]))
        slot = (start - begin + taken.get(i, 0)).cast("long")
        parts.append(F.when(start < end, F.struct(F.lit(i).alias("shard"), slot.alias("slot"), (end - start).cast("long").alias("times"))))
    columns = [*rows.columns, "shard", "slot", "times"]
    rest = rest.withColumn("part", F.explode(F.array_compact(F.array(*parts)))).select("*", "part.*").select(*columns)
    return settled.withColumnsRenamed({"label": "shard", "at": "slot"}).withColumn("times", F.col("copies")).select(*columns).unionByName(rest)


def _each_copy(places: DataFrame, *columns: str) -> DataFrame:
    """One row for each copy, with ``columns``, its ``shard`` and ``slot``."""
    copy = places.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("times") - 1)))
    return copy.select(*columns, "shard", (F.col("slot") + F.col("copy")).alias("slot"))


def _row_places(documents: DataFrame, shards: int) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        *[column.alias(name) for name, column in whole_row_key(documents).items()],
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("group"),
    )
    same = [F.any_value(c).alias(c) for c in ("doc_id", "size", "text_crc32", "group")]
    return _places(stored(rows.groupBy("k0", "k1").agg(*same, F.count(F.lit(1)).alias("copies")), "shard-rows"), shards)


def assign_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every document.

    ``size`` is the text's UTF-8 bytes plus 1, and ``slot`` a gapless number
    from 0 within the shard.  NULL texts count as empty and have no links.
    Identical rows are placed each for itself.  Fewer documents than shards
    leave some shards empty.
    """
    return _each_copy(_row_places(documents, shards), "doc_id", "size", "text_crc32")


def sharded_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """All columns of ``documents`` with their ``shard`` and ``slot``; columns
    of these names are replaced.  Identical rows meet their places through
    one copy of the row."""
    documents = documents.drop("shard", "slot")
    places = _row_places(documents, shards).select("k0", "k1", "shard", "slot", "times")
    once = packed(documents, **whole_row_key(documents)).dropDuplicates(["k0", "k1"])
    return _each_copy(once.join(places, ["k0", "k1"]), "document").select("document.*", "shard", "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which shard does each document go to, and to which place in it?"""
    return assign_shards(load(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
