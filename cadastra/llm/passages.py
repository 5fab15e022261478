"""Passages that repeat across documents.

Two searches find them, and each covers what the other can't:

* **Equal words.**  Every run of just over ``MIN_PASSAGE`` words is looked up
  in all other documents, wherever in a line it begins.  Such a run is named
  by the least hash of the shorter runs in it, so equal runs have equal names,
  and only runs whose name occurs in several documents are compared.  What
  such runs cover, taken together, reaches to the word where texts part.
* **Similar paragraphs.**  Paragraphs (lines) are compared by MinHash over
  their sets of five-word shingles: bands, tuned for recall, put similar
  paragraphs in common buckets, true Jaccard similarity decides, and linked
  paragraphs form a cluster.  So copies with small changes are found, too.

A repeated passage is an unbroken stretch of such words, more than
``MIN_PASSAGE`` together; line breaks don't end it, and a shared short line
alone is no passage.  The document with the least id keeps its copy.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm.marks import are_marked, marked
from cadastra.llm.near_duplicates import FEATURES, SIMILARITY, gram_column, key_column, similar_texts, text_features, text_keys
from cadastra.llm.tables import load
from cadastra.llm.words import blocks, mix, split_words, tokenise
from cadastra.operators.joins import broadcast_if_small
from cadastra.session import discard, stored
from cadastra.sources.catalog import session_conf

#: Shorter paragraphs count if they have an equal elsewhere.  They don't break
#: a passage, and make up half of it at most unless its words are all equal.
MIN_PARAGRAPH = 8
MIN_PASSAGE = 50
ROWS = 3
#: Passages are put together for documents of about so many words at a time.
BLOCK_WORDS = 500_000
#: Spark's setting that removes an execution's shuffle files when it ends.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def bands_for(similarity: float, rows: int, recall: float = 0.999) -> int:
    """The least number of bands in which a pair of this similarity meets
    with the probability ``recall`` or more."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def _runs(span: int, wanted: np.ndarray | None = None):
    """A task's runs of ``span`` words, those with the same name and side by
    side in one row: their document, the place of the first, their name, a hash
    of all their words, and a hash for each run.  Only runs with names in the
    bitmap ``wanted``; without one, only the documents and names."""
    inner = (span + 1) // 2
    width = span - inner + 1
    base = 0x9E3779B97F4A7C15
    names = ["doc_id", "text_hash", "start", "name", "words", "runs"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, "text"):
            words = tokenise(texts)
            n = len(words.hash)
            if n < span:
                continue
            power, inverse = (
                np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, b, dtype=np.uint64)])) for b in (base, pow(base, -1, 1 << 64))
            )
            sums = np.concatenate([[np.uint64(0)], np.cumsum(words.hash * power[:-1])])

            def hashes(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
                return mix((sums[end] - sums[begin]) * inverse[begin])

            place = np.arange(n - inner + 1)
            name = _least(hashes(place, place + inner), width)
            start = np.flatnonzero(words.text[: n - span + 1] == words.text[span - 1 :])
            if not len(start):
                continue
            name, text = name[start], words.text[start]
            first = np.flatnonzero(np.concatenate([[True], (np.diff(name) != 0) | (np.diff(text) != 0)]))
            if wanted is None:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(text[first])), pa.array(name[first].view(np.int64))], names=["doc_id", "name"])
                continue
            since = np.arange(len(start)) - np.repeat(first, np.diff(np.append(first, len(start))))
            first = np.flatnonzero(since % width == 0)
            ends = np.append(first[1:], len(start))
            of = text[first]
            columns = [
                batch.column("doc_id").take(pa.array(of)),
                batch.column("text_hash").take(pa.array(of)),
                pa.array((start[first] - words.first[of]).astype(np.int32)),
                pa.array(name[first].view(np.int64)),
                pa.array(mix(hashes(start[first], start[ends - 1] + span) + (ends - first).astype(np.uint64)).view(np.int64)),
                pa.ListArray.from_arrays(
                    pa.array(np.append(first, len(start)), pa.int32()),
                    pa.array((hashes(start, start + span) >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                ),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names).filter(pa.array(are_marked(wanted, name[first] >> np.uint64(32))))

    return run


def equal_stretches(hashed: DataFrame, span: int) -> DataFrame:
    """Stretches of ``span`` words or more that other documents have, too:
    ``doc_id``, ``text_hash``, the words from ``begin`` to before ``end``,
    ``first_doc`` (the least doc_id that has them) and ``at`` (where they begin
    there).  Stretches of one document may overlap."""
    # Most names occur in one document only.  So the first pass passes on names
    # alone, and the second the runs of those that several documents have.
    names = hashed.select("doc_id", "text").mapInArrow(_runs(span), "doc_id long, name long").groupBy("name")
    names = stored(names.agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi")).where("lo < hi").select("name"), "shared-names")
    wanted = marked(names, F.shiftrightunsigned("name", 32))
    runs = hashed.mapInArrow(_runs(span, wanted), "doc_id long, text_hash long, start int, name long, words long, runs array<int>")
    shared = stored(runs.join(broadcast_if_small(names), "name", "left_semi"), "shared-runs")
    # Rows of the same words are looked up once, however many there are.
    rows = shared.groupBy("name", "words").agg(
        F.min(F.struct("doc_id", "start")).alias("first"), F.max("doc_id").alias("hi"), F.any_value("runs").alias("runs")
    )
    each = stored(rows.select("name", "words", "first", "hi", F.posexplode("runs").alias("k", "run")), "single-runs")
    place = F.struct(F.col("first.doc_id").alias("doc_id"), (F.col("first.start") + F.col("k")).alias("at"))
    found = each.groupBy("name", "run").agg(F.min(place).alias("least"), F.max("hi").alias("hi")).where("least.doc_id < hi").drop("hi")
    # Runs of one row lie so close that those equal to one place in another
    # document overlap, so all words from the first to the last are equal.
    stretches = (
        each.select("name", "words", "k", "run")
        .join(found, ["name", "run"])
        .groupBy("name", "words", F.col("least.doc_id").alias("first_doc"), (F.col("least.at") - F.col("k")).alias("shift"))
        .agg(F.min("k").alias("k"), F.max("k").alias("last"))
    )
    placed = shared.select("doc_id", "text_hash", "start", "name", "words").join(stretches, ["name", "words"])
    result = stored(
        placed.select(
            "doc_id",
            "text_hash",
            (F.col("start") + F.col("k")).alias("begin"),
            (F.col("start") + F.col("last") + span).alias("end"),
            "first_doc",
            (F.col("shift") + F.col("k")).alias("at"),
        ),
        "equal-stretches",
    )
    discard(each)
    discard(shared)
    return result


def _paragraphs(bands: int, rows: int, min_words: int):
    """A task's paragraphs: their document, line, first word's place in the
    document, and features except for shingles.  Those of fewer than ``min_words`` words only have
    a key, as they are not compared but looked up."""
    schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("line", pa.int32()), ("begin", pa.int32()), ("n_words", pa.int64()), *FEATURES[:-1]])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, "text"):
            by_text = [(text or "").split("\n") for text in texts]
            lines = [line for own in by_text for line in own]
            words = tokenise(lines)
            n_lines, n_words = np.array([len(own) for own in by_text]), np.diff(words.first)
            first = np.repeat(np.cumsum(n_lines) - n_lines, n_lines)
            of = np.repeat(np.arange(len(texts)), n_lines)
            places = [np.arange(len(lines)) - first, words.first[:-1] - words.first[first], n_words]
            long, short = n_words >= min_words, (n_words > 0) & (n_words < min_words)

            def own(some: np.ndarray) -> list[pa.Array]:
                text = pa.array(of[some])
                return [batch.column("doc_id").take(text), batch.column("text_hash").take(text), *(pa.array(p[some], f.type) for p, f in zip(places, list(schema)[2:]))]

            if long.any():
                yield pa.RecordBatch.from_arrays([*own(long), *text_features(words.only(long), bands, rows, weighted=False)], schema=schema)
            if short.any():
                keys = [hashlib.blake2b(b" ".join(split_words(lines[i])), digest_size=16).digest() for i in np.flatnonzero(short)]
                none = (pa.nulls(len(keys), f.type) for f in list(schema)[6:])
                yield pa.RecordBatch.from_arrays([*own(short), pa.array(keys, pa.binary()), *none], schema=schema)

    return run


def _shingles(wanted: np.ndarray):
    """The shingles of a task's paragraphs, those with keys in ``wanted``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in blocks(batches, "text"):
            words = tokenise([line for text in texts for line in (text or "").split("\n")])
            words = words.only(are_marked(wanted, text_keys(words)[:, 0].copy().view(">u4")[::2]) & (np.diff(words.first) > 0))
            if len(words.hash):
                yield pa.RecordBatch.from_arrays([key_column(words), gram_column(words, weighted=False)], names=["key", "grams"])

    return run


def passage_parts(doc_id: np.ndarray, items: pa.ListArray, min_passage: int, min_paragraph: int) -> dict[str, np.ndarray | pa.Array]:
    """The parts of some documents' passages, in order: the index of their
    document, line, first word in the line, words, words of the passage,
    cluster and first document.

    ``items`` are all lines with words, those with an equal or similar one
    elsewhere once more with ``cluster`` and ``first_doc``, and, without a
    ``line``, the stretches of equal words.
    """
    of = np.repeat(np.arange(len(doc_id)), items.value_lengths().to_numpy())
    rows = items.flatten()
    begin, end, line, first_doc, at = (pc.fill_null(rows.field(f), 0).to_numpy().astype(np.int64) for f in ("begin", "end", "line", "first_doc", "at"))
    is_line, is_found = (rows.field(f).is_valid().to_numpy(zero_copy_only=False) for f in ("line", "first_doc"))
    # The words of all documents are numbered on; each belongs to one line.
    sizes = np.zeros(len(doc_id), dtype=np.int64)
    np.maximum.at(sizes, of[is_line], end[is_line])
    offset = (np.cumsum(sizes) - sizes)[of]
    here, to = begin + offset, end + offset
    _, lines = np.unique(here[is_line], return_index=True)
    lines = np.flatnonzero(is_line)[lines]
    length = end[lines] - begin[lines]
    line_of = np.repeat(np.arange(len(lines)), length)

    # By word: what it belongs to, whether it is sure to count, and whether it
    # lies in a short line, which doesn't break a passage.
    owner = np.full(sizes.sum(), -1)
    copy = first_doc != doc_id[of]
    stretches = np.flatnonzero(is_found & ~is_line)
    stretches = stretches[np.lexsort((begin[stretches], -first_doc[stretches]))]
    for i, a, b in zip(stretches.tolist(), here[stretches].tolist(), to[stretches].tolist()):
        owner[a:b] = i

    def within(some: np.ndarray) -> np.ndarray:
        edges = np.bincount(here[some], minlength=len(owner) + 1) - np.bincount(to[some], minlength=len(owner) + 1)
        return np.cumsum(edges[:-1]) > 0

    equal, removable = owner >= 0, within(stretches[copy[stretches]])
    found = np.full(len(lines), -1)
    alike = np.flatnonzero(is_found & is_line)
    found[np.searchsorted(here[lines], here[alike])] = alike
    found = found[line_of]
    # A line that stays may hold words that can go.
    owner = np.where((found >= 0) & (copy[found] | ~removable), found, owner)
    short = (length < min_paragraph)[line_of]
    counted, sure = owner >= 0, equal | (found >= 0) & ~short

    document = of[lines][line_of]
    inside = counted | short
    new = np.diff(document, prepend=-1) != 0
    begins = np.flatnonzero(inside & (new | ~np.concatenate([[False], inside[:-1]])))
    ends = np.flatnonzero(inside & np.concatenate([new[1:] | ~inside[1:], [True]])[: len(inside)]) + 1
    n_counted, n_sure = (np.diff(np.concatenate([[0], np.cumsum(x)])[np.stack([begins, ends])], axis=0)[0] for x in (counted, sure))
    total = np.zeros(len(owner), dtype=np.int64)
    total[inside] = np.repeat(np.where((n_counted > min_passage) & (2 * n_sure >= n_counted), n_counted, 0), ends - begins)

    cuts = np.flatnonzero((np.diff(line_of, prepend=-1) != 0) | (np.diff(owner, prepend=-2) != 0) | (np.diff(total, prepend=-1) != 0))
    kept, by = counted[cuts] & (total[cuts] > 0), owner[cuts]
    # Overlapping stretches of the same words elsewhere are one part.
    shift = at - begin
    goes_on = kept[1:] & kept[:-1] & ~is_line[by[1:]] & ~is_line[by[:-1]] & (line_of[cuts[1:]] == line_of[cuts[:-1]])
    goes_on &= (first_doc[by[1:]] == first_doc[by[:-1]]) & (shift[by[1:]] == shift[by[:-1]])
    opens = np.concatenate([[True], ~goes_on])[: len(cuts)]
    cuts, kept, by = cuts[opens], kept[opens], by[opens]
    n_words = np.diff(np.append(cuts, len(owner)))[kept]
    cuts, by = cuts[kept], by[kept]
    place = pa.array(shift[by] + cuts - offset[by]).cast(pa.string())
    own = lines[line_of[cuts]]
    return {
        "document": of[own],
        "line": line[own],
        "first_word": cuts - here[own],
        "n_words": n_words,
        "passage_words": total[cuts],
        "cluster": pc.if_else(pa.array(is_line[by]), rows.field("cluster").take(pa.array(by)), pc.binary_join_element_wise(pa.array(first_doc[by]).cast(pa.string()), place, ":")),
        "first_doc": first_doc[by],
    }


def _passages(min_passage: int, min_paragraph: int):
    """The parts of all passages in a task's documents."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("line", pa.int32()), ("first_word", pa.int32()), ("n_words", pa.int64()), ("passage_words", pa.int64())]
        + [("cluster", pa.string()), ("first_doc", pa.int64())]
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Some documents at a time, so that their words fit in memory.
            words = np.cumsum(batch.column("n_words").to_numpy()) // BLOCK_WORDS
            begins = np.flatnonzero(np.diff(words, prepend=-1))
            for begin, end in zip(begins, np.append(begins[1:], batch.num_rows)):
                some = batch.slice(begin, end - begin)
                parts = passage_parts(some.column("doc_id").to_numpy(), some.column("items"), min_passage, min_paragraph)
                doc_id = some.column("doc_id").take(pa.array(parts.pop("document")))
                yield pa.RecordBatch.from_arrays([doc_id, *(pa.array(parts[f.name]).cast(f.type) for f in list(schema)[1:])], schema=schema)

    return run


def repeated_passages(
    documents: DataFrame, min_passage: int = MIN_PASSAGE, min_paragraph: int = MIN_PARAGRAPH, similarity: float = SIMILARITY
) -> DataFrame:
    """Every part of a repeated passage, one for each line or less: ``doc_id``,
    ``line`` and ``first_word`` in it (both from 0), ``n_words``,
    ``passage_words`` (of its whole passage), ``cluster``, ``first_doc`` (the
    least doc_id that has the part) and ``removed`` (this is a copy that can go).

    The cluster of a whole line names the lines like it; that of a part of a
    line is the part's place in ``first_doc``, as ``doc_id:word``.  NULL and
    empty texts have no passages.  What repeats within one document, or in
    repeated rows of one doc_id, does not count.
    """
    hashed = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    columns = "doc_id long, text_hash long, line int, begin int, n_words long, key binary, n long, bands array<long>"
    bands = bands_for(similarity, ROWS)

    def grams_of(keys: DataFrame) -> DataFrame:
        # Shingles are made for paragraphs that share a bucket, not for all.
        keys = stored(keys, "paragraph-keys")
        wanted = marked(keys, F.conv(F.hex(F.substring("key", 1, 4)), 16, 10))
        return hashed.select("text").mapInArrow(_shingles(wanted), "key binary, grams array<int>").join(broadcast_if_small(keys), "key", "left_semi")

    # Each step stores its result, so what it shuffled can go at its end and
    # does not pile up on the executors' disks.
    with session_conf(documents.sparkSession, REMOVE_SHUFFLES, "true"):
        stretches = equal_stretches(hashed, min_passage + 1)
        paragraphs = stored(hashed.mapInArrow(_paragraphs(bands, ROWS, min_paragraph), columns), "paragraphs")
        labels = similar_texts(paragraphs, similarity, grams_of)
    texts = paragraphs.groupBy("key").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi"))
    texts = texts.join(labels, "key", "left").withColumn("class", F.coalesce("class", "key"))
    shared = texts.groupBy("class").agg(F.min("lo").alias("first_doc"), F.max("hi").alias("hi")).where("first_doc < hi")
    named = texts.join(shared.drop("hi"), "class").select("key", F.hex("class").alias("cluster"), "first_doc")
    lines = paragraphs.select("doc_id", "text_hash", "line", "begin", (F.col("begin") + F.col("n_words")).cast("int").alias("end"), "key")
    items = lines.drop("key").unionByName(lines.join(named, "key").drop("key"), allowMissingColumns=True).unionByName(stretches, allowMissingColumns=True)
    by_document = items.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("line", "begin", "end", "first_doc", "cluster", "at")).alias("items"), F.max("end").alias("n_words"))
    parts = by_document.where(F.exists("items", lambda x: x["first_doc"].isNotNull())).mapInArrow(
        _passages(min_passage, min_paragraph),
        "doc_id long, line int, first_word int, n_words long, passage_words long, cluster string, first_doc long",
    )
    return parts.withColumn("removed", F.col("doc_id") != F.col("first_doc"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which passages do documents share, and which copies can go?"""
    return repeated_passages(load(spark, data_dir, "documents"))
