"""From raw documents to training shards, in five stages.

Each stage takes the session, the documents that its predecessor kept and the
folder of tables, and returns a DataFrame.  :func:`run` writes each result to
the shared checkpoint folder and hands the copy to the next stage, so a lost
executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm.decontaminate import decontaminate
from cadastra.llm.language_id import UNKNOWN, identify, learn_prototypes
from cadastra.llm.mixture import mix_sources
from cadastra.llm.near_duplicates import without_near_duplicates
from cadastra.llm.sharding import sharded_documents
from cadastra.llm.tables import load, packed
from cadastra.session import stored


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with letters; those without a label get the language found,
    or keep none if no language could be learnt."""
    with_letters = packed(docs.where(F.col("text").rlike(r"\p{L}")), text=F.col("text"))
    found = identify(with_letters, learn_prototypes(docs))
    lang = F.coalesce("document.lang", F.nullif("lang_pred", F.lit(UNKNOWN)))
    return found.select(F.col("document").withField("lang", lang).alias("document")).select("document.*")


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of copies and near copies."""
    return without_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passages to speak of."""
    return decontaminate(docs, load(spark, data_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents thinned out or repeated, so that sources have their weights."""
    return mix_sources(docs, number=None)


def in_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document with its shard and its place there."""
    return sharded_documents(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("mixture", mixed_sources),
    ("shards", in_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training shards made of all documents in a folder of tables."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
