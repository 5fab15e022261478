"""Mixing sources to target weights by Poisson replication.

Each source gets a repetition rate, so that its expected share of the mixed
text is its target weight.  A document is repeated as often as a Poisson
variable with that mean says: its id, hashed with a seed, is a number in
(0, 1), and the inverse of the distribution turns it into a count.  So
rates below one thin a source out, rates above one repeat it, and the same
seed always gives the same mixture.  The copies are then shuffled globally.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm.tables import load, packed
from cadastra.operators.joins import broadcast_if_small
from cadastra.session import stored

#: Without targets, a source weighs its size to this power: small sources are
#: repeated, large ones thinned out.
SMOOTHING = 0.5


def _uniform(*seeded: Column) -> Column:
    """A number in (0, 1) from a hash."""
    return (F.pmod(F.xxhash64(*seeded), F.lit(2**52)) + 0.5) / float(2**52)


def poisson_table(rate: Column) -> Column:
    """The cumulative probabilities ``below`` of ``least``, ``least`` + 1 ...
    under a Poisson distribution, as far as double precision tells them from
    0 and 1: some 18 standard deviations, so a table grows with the root of
    its rate.  Terms are kept as logarithms, so large rates don't underflow."""
    spread = 9 * F.sqrt(rate) + 20
    least = F.when(rate > 400, F.floor(rate - spread)).otherwise(0).cast("long")
    log = lambda i: F.log(rate) - F.log(i)
    # Stirling's series for the logarithm of least!, exact to 12 digits here.
    factorial = least * F.log(least) - least + F.log(2 * F.pi() * least) / 2 + 1 / (12 * least) - 1 / (360 * F.pow(least, F.lit(3)))
    first = F.when(least > 0, least * F.log(rate) - rate - factorial).otherwise(-rate)
    step = lambda acc, i: F.struct(
        (acc["log"] + log(i)).alias("log"),
        (acc["sum"] + F.exp(acc["log"] + log(i))).alias("sum"),
        F.array_append(acc["table"], acc["sum"] + F.exp(acc["log"] + log(i))).alias("table"),
    )
    start = F.struct(first.alias("log"), F.exp(first).alias("sum"), F.array(F.exp(first)).alias("table"))
    table = F.aggregate(F.sequence(least + 1, F.ceil(rate + spread).cast("long")), start, step, lambda acc: acc["table"])
    return F.struct(
        F.when(rate > 0, least).otherwise(0).cast("long").alias("least"), F.when(rate > 0, table).otherwise(F.array(F.lit(1.0))).alias("below")
    )


def source_rates(documents: DataFrame, targets: dict[str, float] | None = None, total_bytes: float | None = None) -> DataFrame:
    """``(source, bytes, weight, rate)`` for every source in the documents.

    ``targets`` are relative weights; a source that they lack gets none and
    leaves the mixture.  The mixture has the expected size ``total_bytes``
    (default: that of all documents).  NULL is a source like any other.
    """
    sizes = documents.groupBy("source").agg(F.sum(F.octet_length(F.coalesce("text", F.lit(""))) + 1).alias("bytes"))
    if targets is None:
        share = F.pow("bytes", F.lit(SMOOTHING))
    else:
        share = F.coalesce(*[F.when(F.col("source") == name, F.lit(float(w))) for name, w in targets.items()], F.lit(0.0))
    sizes = stored(sizes.withColumn("share", share), "source-sizes")
    total = sizes.agg(F.sum("bytes").alias("all_bytes"), F.sum("share").alias("all_shares"))
    size = F.col("all_bytes") if total_bytes is None else F.lit(float(total_bytes))
    return sizes.join(F.broadcast(total)).select(  # one row of totals
        "source", "bytes", (F.col("share") / F.col("all_shares")).alias("weight"), (F.col("share") / F.col("all_shares") * size / F.col("bytes")).alias("rate")
    )


def mix_sources(
    documents: DataFrame, targets: dict[str, float] | None = None, total_bytes: float | None = None, seed: int = 0, number: str | None = "copy"
) -> DataFrame:
    """The mixture: all columns of ``documents``, one row for each copy, in
    random order, with the copy's number (from 1) in the column ``number``,
    which replaces one of that name; with ``number=None`` it is left out.

    Repeated rows of one doc_id get equal counts; documents without an id
    are told apart by their texts.  A NULL text is repeated like any other.
    """
    rates = source_rates(documents, targets, total_bytes)
    tables = rates.select("source", poisson_table(F.col("rate")).alias("poisson"))
    tables = broadcast_if_small(stored(tables, "source-rates").withColumnRenamed("source", "of"))
    if number:
        documents = documents.drop(number)
    rows = packed(documents, source=F.col("source"), id=F.coalesce(F.col("doc_id"), F.xxhash64("text")))
    counted = rows.join(tables, F.col("source").eqNullSafe(F.col("of"))).withColumn("drawn", _uniform(F.lit(seed), F.col("id")))
    below = F.size(F.filter("poisson.below", lambda below: below < F.col("drawn")))
    copies = counted.select("document", "id", (F.col("poisson.least") + below).alias("times")).where("times > 0")
    copies = copies.select("document", "id", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("number"))
    mixed = copies.withColumn("order", F.xxhash64(F.lit(seed + 1), "id", "number")).repartition("order").sortWithinPartitions("order")
    return mixed.select("document.*", *([F.col("number").alias(number)] if number else []))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus with its sources evened out, ready to train on."""
    return mix_sources(load(spark, data_dir, "documents"))
