"""Short fingerprints by which copies and edited copies of a text are known.

A lexicon is learnt from the corpus: the words that neither a large nor a tiny
share of the documents hold (a band of inverse document frequencies).  A
document is its distinct words of the lexicon, in a fixed order, and a
fingerprint is the hash of these.

One hash would change with a single word.  So several random orders of the
lexicon are made, and in each the lexicon is halved, and halved again, as long
as the document still has a word in it.  The words of the last subset are
hashed.  Few words stand behind each hash, so about as many hashes stay equal
as words do, in long texts and short ones alike.

Everything is built from DataFrame functions, and texts are not shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.llm.words import words_of
from cadastra.session import stored

#: Words of the lexicon stand in such a share of the documents with words.
#: The lower bound also limits the lexicon's size: to the mean number of
#: distinct words in a document divided by it, in a corpus of any size.
RAREST, COMMONEST = 0.005, 0.1
SUBSETS = 16
#: Hexadecimal digits that a fingerprint spends on each subset.
DIGITS = 8


def term_ids(text: Column) -> Column:
    """The distinct words of a text, as 64-bit hashes."""
    return F.array_distinct(F.transform(words_of(text), lambda w: F.xxhash64(w)))


def learn_lexicon(texts: DataFrame, text: str = "text", rarest: float = RAREST, commonest: float = COMMONEST) -> list[int]:
    """The hashes of the lexicon's words, counted over all ``texts``."""
    words = texts.select(F.explode(term_ids(F.col(text))).alias("term"))
    held = texts.where(F.size(words_of(F.col(text))) > 0).count()
    counts = words.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    band = counts.where((F.col("n") >= rarest * held) & (F.col("n") <= commonest * held))
    return sorted(r["term"] for r in band.select("term").collect())  # bounded, see RAREST


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def fingerprint(text: Column, lexicon: list[int], subsets: int = SUBSETS) -> Column:
    """The fingerprint of a text.

    A text without any word of the lexicon is known by all its words; one
    without words, or NULL, has an empty fingerprint.
    """

    def subset_hash(placed: Column) -> Column:
        # Two numbers have equally many leading zeros if their common bits
        # outweigh the others.
        last = _with(F.array_min(placed), lambda least: F.filter(placed, lambda x: x.bitwiseXOR(least) <= x.bitwiseAND(least)))
        return F.substring(F.lpad(F.hex(F.xxhash64(F.array_sort(last))), 16, "0"), 1, DIGITS)

    def hashes(terms: Column) -> Column:
        # The lexicon in random order, as numbers of 63 bits.  The subsets of
        # a halved lexicon hold the numbers with so many leading zeros.
        placed = lambda order: F.transform(terms, lambda t: F.shiftrightunsigned(F.xxhash64(t, order), 1))
        return F.transform(F.sequence(F.lit(1), F.lit(subsets)), lambda order: _with(placed(order), subset_hash))

    def of_terms(terms: Column) -> Column:
        known = F.filter(terms, lambda t: t.isin(lexicon)) if lexicon else F.array().cast("array<bigint>")
        return _with(known, lambda k: hashes(F.when(F.size(k) > 0, k).otherwise(terms)))

    return F.when(F.size(words_of(text)) > 0, F.lower(F.array_join(_with(term_ids(text), of_terms), ""))).otherwise("")


def likeness(one: Column, other: Column, subsets: int = SUBSETS) -> Column:
    """The share of equal hashes in two fingerprints, from 0 to 1; 1 if both
    are empty."""
    place = lambda i: F.lit(DIGITS) * i + 1
    equal = F.filter(
        F.sequence(F.lit(0), F.lit(subsets - 1)),
        lambda i: F.substr(one, place(i), F.lit(DIGITS)) == F.substr(other, place(i), F.lit(DIGITS)),
    )
    return F.when((one == "") | (other == ""), (one == other).cast("double")).otherwise(F.size(equal) / F.lit(float(subsets)))


def compare_versions(documents: DataFrame, lexicon: list[int], edited: str, other: str) -> DataFrame:
    """How alike are a document, its edited text and another document?

    ``edited`` names the column of edited texts, ``other`` that of the ids of
    the other documents.  One row for each document: ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``.  NULL texts count as empty; of several
    documents with the other's id, that with the least fingerprint counts,
    and a missing one is like none.
    """
    text, changed = (F.coalesce(c, F.lit("")) for c in ("text", edited))
    prints = stored(
        documents.select(
            "doc_id", F.col(other).alias("other"), F.length(text).cast("long").alias("n_chars"), F.sha2(changed, 256).alias("edited_sha256"),
            fingerprint(text, lexicon).alias("fingerprint"), fingerprint(changed, lexicon).alias("edited_fingerprint"),
        ),
        "fingerprints",
    )
    others = prints.groupBy(F.col("doc_id").alias("other")).agg(F.min("fingerprint").alias("other_fingerprint"))
    return prints.join(others, "other", "left").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        F.coalesce(likeness(F.col("fingerprint"), F.col("other_fingerprint")), F.lit(0.0)).alias("near_next"),
    )
