"""Quality rules for documents.

Base rules count what is easily wrong with a text: too few words, symbols,
repeated lines, and words in repeated five-word runs.  The remaining texts
are compared with their language: two histograms, of character classes and
of the language's most common words, must each lie within a Jensen-Shannon
distance of the histogram of all sound documents of that language.  Texts too
short for a stable histogram pass.

All counts come from one scan of the texts, which leaves a small numeric row
for each document; the references are sums of those rows.  Everything is
built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm.tables import load
from cadastra.session import stored

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
RUN = 5
MIN_WORDS = 10
#: Most words in repeated runs, in percent.
MAX_REPEATED = 20

#: The most common words of each language, in alphabetical order.
COMMON_WORDS = {
    "de": "auch auf das dem den der die ein eine für im in ist mit nicht sich und von zu",
    "en": "a and are as at be by for from in is it of on that the this to was with",
    "es": "con de del el en es la las lo los no para por que se su un una y",
    "fr": "au avec dans de des du elle en est et la le les pas pour que qui un une",
}
SLOTS = max(len(words.split()) for words in COMMON_WORDS.values())
CLASSES = ["letters", "spaces", "digits", "symbols", "other"]

#: Greatest distances from the language, and the least texts they apply to.
MAX_CLASS_DISTANCE, MIN_CLASS_CHARS = 0.25, 300
MAX_WORD_DISTANCE, MIN_HISTOGRAM_WORDS = 0.3, 100


def _repeated_words(words: Column, runs: Column) -> Column:
    """How many words lie in runs that occur twice or more, given the hashes
    of all runs.  Equal runs meet by sorting them with their places."""

    def places(s: Column) -> Column:
        same = lambda i, j: s[i]["h"] == F.get(s, j)["h"]
        repeated = F.filter(s, lambda x, i: F.coalesce(same(i, i + 1), F.lit(False)) | F.coalesce(same(i, i - 1), F.lit(False)))
        return F.array_sort(F.transform(repeated, lambda x: x["i"]))

    # A one-element array binds the sorted runs, so they are sorted only once.
    ordered = F.array(F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    starts = F.flatten(F.transform(ordered, places))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda acc, i: F.struct((i + RUN).alias("end"), (acc["n"] + i + RUN - F.greatest(acc["end"], i)).alias("n")),
        lambda acc: acc["n"],
    )
    return F.when(F.size(F.array_distinct(runs)) < F.size(runs), covered).otherwise(F.lit(0).cast("long"))


def text_counts(documents: DataFrame) -> DataFrame:
    """The counts of every document, in a row without its text: the base
    columns, ``classes`` (characters by ``CLASSES``) and ``common`` (places of
    each common word of its language, then all other words)."""
    known = F.create_map(*[x for lang, w in COMMON_WORDS.items() for x in (F.lit(lang), F.array(*map(F.lit, w.split())))])
    text = F.coalesce("text", F.lit(""))
    split = documents.select(
        "doc_id",
        "lang",
        text.alias("text"),
        F.array_remove(F.split(text, SPACES), "").alias("words"),
        F.regexp_replace(text, r"[\p{L}\x20\x09-\x0D]+", "").alias("rest"),
        F.coalesce(F.try_element_at(known, F.col("lang")), F.array().cast("array<string>")).alias("known"),
    )
    n = F.size("words")
    runs = F.when(n >= RUN, F.transform(F.sequence(F.lit(1), n - (RUN - 1)), lambda i: F.xxhash64(F.slice("words", i, RUN)))).otherwise(F.array().cast("array<long>"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = split.select(
        "doc_id", "lang", "known", "words", "rest",
        F.length("text").cast("long").alias("chars"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        runs.alias("runs"),
        lines.alias("lines"),
        F.filter("words", lambda w: F.array_contains("known", w)).alias("hits"),
    )
    symbols, digits = F.regexp_count("rest", F.lit(SYMBOLS)).cast("long"), F.regexp_count("rest", F.lit(r"\p{Nd}")).cast("long")
    places = F.transform("known", lambda w: (F.size("hits") - F.size(F.array_remove("hits", w))).cast("long"))
    padding = F.array_repeat(F.lit(0).cast("long"), SLOTS - F.size("known"))
    return counted.select(
        "doc_id",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        symbols.alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words"), F.col("runs")).alias("n_repeat_words"),
        F.array(
            F.col("word_chars") - F.length("rest"), F.col("chars") - F.col("word_chars"), digits, symbols, F.length("rest") - digits - symbols
        ).alias("classes"),
        F.concat(places, padding, F.array((F.size("words") - F.size("hits")).cast("long"))).alias("common"),
    )


def js_distance(a: Column, b: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms of equal length;
    NULL if either is empty."""
    total = lambda h: F.aggregate(h, F.lit(0.0), lambda s, x: s + x)
    shares = F.zip_with(a, b, lambda x, y: F.struct((x / F.nullif(total(a), F.lit(0.0))).alias("p"), (y / F.nullif(total(b), F.lit(0.0))).alias("q")))
    part = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(F.when(p.isNull(), p).otherwise(0.0))
    return F.sqrt(F.greatest(F.aggregate(shares, F.lit(0.0), lambda s, x: s + (part(x["p"], x["q"]) + part(x["q"], x["p"])) / 2), F.lit(0.0)))


def rate_quality(documents: DataFrame) -> DataFrame:
    """Counts, distances and verdict for every document, one row each.

    ``base_failed``: fewer than 10 words, or more than a fifth of the words
    in repeated runs.  ``kept``: sound, and like its language wherever it is
    long enough to tell.  NULL and empty texts fail.  A document without a
    language is compared with the other ones without; languages that
    ``COMMON_WORDS`` lacks are compared by character classes alone.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    counts = stored(text_counts(documents).withColumn("base_failed", failed), "quality-counts")
    sums = lambda c, n: F.array(*[F.sum(F.col(c)[i]).cast("double") for i in range(n)])
    languages = counts.where(~F.col("base_failed")).groupBy("lang").agg(
        sums("classes", len(CLASSES)).alias("all_classes"), sums("common", SLOTS + 1).alias("all_common")
    ).withColumnRenamed("lang", "of")
    rated = counts.join(languages, F.col("lang").eqNullSafe(F.col("of")), "left").select(
        *counts.columns,
        js_distance(F.col("classes"), F.col("all_classes")).alias("class_distance"),
        F.when(F.col("lang").isin(*COMMON_WORDS), js_distance(F.col("common"), F.col("all_common"))).alias("word_distance"),
    )
    unlike = ((F.col("word_chars") >= MIN_CLASS_CHARS) & (F.col("class_distance") > MAX_CLASS_DISTANCE)) | (
        (F.col("n_words") >= MIN_HISTOGRAM_WORDS) & (F.col("word_distance") > MAX_WORD_DISTANCE)
    )
    return rated.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(unlike, F.lit(False)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are sound enough to train on, and why not the others?"""
    return rate_quality(load(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "class_distance", "word_distance"
    )
