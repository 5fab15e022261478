"""License notices in documents, exact and misspelt.

Notices are short phrases, searched in the words of a text.  Up to ``k``
edits are allowed, by length of the phrase.  A phrase cut into ``k + 1``
pieces has at least one piece intact wherever it occurs with ``k`` edits or
fewer, so one automaton over all pieces locates the candidates, and only
there a bounded-error match verifies the edits and gives the exact span.
Long phrases are cut into ``k + 2`` pieces, of which two must be intact and
about as far apart as in the phrase, so common words start few matches.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import accumulate

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm.tables import load
from cadastra.llm.words import blocks, split_words

#: Phrases that name a license by themselves.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further notices.
NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
#: From so many edits on, a candidate needs two intact pieces.
TWO_PIECES = 4
#: In a phrase with a single edit, words of so many letters must be intact: an
#: edit turns "mit" or "bsd" into another word.
SHORT_WORD = 4
#: One edit is allowed for so many characters of a phrase.
LETTERS_PER_EDIT = 8

MATCH = "array<struct<label:string,phrase:string,word:long,words:long,edits:int>>"


@dataclass(frozen=True)
class Search:
    phrases: tuple[tuple[str, str], ...]
    letters_per_edit: int = LETTERS_PER_EDIT


@cache
def _compiled(search: Search):
    """The automaton of all pieces, and a pattern for each phrase."""
    pieces, patterns = {}, {}
    for phrase, _ in search.phrases:
        edits = len(phrase) // search.letters_per_edit
        n = edits + 1 + (edits >= TWO_PIECES)
        cuts = [len(phrase) * i // n for i in range(n + 1)]
        for a, b in zip(cuts, cuts[1:]):
            pieces.setdefault(phrase[a:b], []).append((phrase, a, edits))
        patterns[phrase] = regex.compile(rf"(?b)(?<= )(?:{regex.escape(phrase, literal_spaces=True)}){{e<={edits}}}(?= )")
    automaton = ahocorasick.Automaton()
    for piece, places in pieces.items():
        automaton.add_word(piece, (len(piece), places))
    automaton.make_automaton()
    return automaton, patterns


def find_notices(words: list[bytes], search: Search) -> list[tuple[str, str, int, int, int]]:
    """``(label, phrase, first word, words, edits)`` of every notice, in
    order.  An inexact match that overlaps an exact one of any phrase is left
    out: it is a part or a variant of it."""
    text = f" {b' '.join(words).decode('utf-8', 'surrogatepass')} "
    automaton, patterns = _compiled(search)
    exact, candidates, seen = set(), set(), {}
    for end, (size, places) in automaton.iter(text):
        for phrase, offset, edits in places:
            start = end + 1 - size - offset
            if text[start - 1 : start + len(phrase) + 1] == f" {phrase} " and start > 0:
                exact.add((start, start + len(phrase), phrase, 0))
            elif edits:
                # Earlier pieces count as long as this one may be in the same place.
                recent = [(a, o) for a, o in seen.get(phrase, ()) if a >= end - len(phrase) - 2 * edits]
                if edits < TWO_PIECES or any(o != offset and abs(a - start) <= edits for a, o in recent):
                    candidates.add((phrase, max(0, start - edits - 1), start + len(phrase) + edits + 1))
                seen[phrase] = [*recent, (start, offset)]
    found = set()
    # For each exact match in order, the furthest end so far.
    begins = sorted((x, y) for x, y, *_ in exact)
    furthest = list(accumulate((y for _, y in begins), max))
    overlaps = lambda a, b: (k := bisect_left(begins, (b,))) > 0 and furthest[k - 1] > a
    for phrase, start, end in candidates:
        if m := patterns[phrase].search(text, start, end):
            a, b = m.start(), m.end()
            a, b = a + len(text[a:b]) - len(text[a:b].lstrip(" ")), b - (len(text[a:b]) - len(text[a:b].rstrip(" ")))
            if a < b and not overlaps(a, b) and _names_intact(phrase, text[a:b], letters_per_edit=search.letters_per_edit):
                found.add((a, b, phrase, sum(m.fuzzy_counts)))
    if not exact and not found:
        return []
    labels = dict(search.phrases)
    starts = list(accumulate((len(w) + 1 for w in text.split(" ")[1:-1]), initial=1))
    word = lambda at: bisect_left(starts, at)
    return [(labels[p], p, word(a), word(b) - word(a), e) for a, b, p, e in sorted(exact | found)]


def _names_intact(phrase: str, match: str, letters_per_edit: int) -> bool:
    return len(phrase) // letters_per_edit > 1 or {w for w in phrase.split() if len(w) <= SHORT_WORD} <= set(match.split())


def scan_licenses(documents: DataFrame, phrases: dict[str, str] | None = None, letters_per_edit: int = LETTERS_PER_EDIT) -> DataFrame:
    """``(doc_id, n_words, notices)`` for every document: each notice with its
    label, phrase, first word (from 0), length in words and number of edits.

    A NULL or wordless text has none; repeated rows get equal results; other
    columns are ignored.
    """
    search = Search(tuple((phrases or PHRASES | NOTICES).items()), letters_per_edit)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.string()), ("word", pa.int64()), ("words", pa.int64()), ("edits", pa.int32())]))
        for batch, texts in blocks(batches, "text"):
            sizes, notices = [], []
            for words in map(split_words, texts):
                sizes.append(len(words))
                notices.append([dict(zip(("label", "phrase", "word", "words", "edits"), n)) for n in find_notices(words, search)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(notices, kind)], names=["doc_id", "n_words", "notices"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, notices {MATCH}")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which license notices does each document carry?  ``score`` tells how
    closely the best one matches (1: word for word; 0: none)."""
    found = scan_licenses(load(spark, data_dir, "documents"))
    stated = F.filter("notices", lambda n: n["phrase"].isin(*PHRASES) & (n["edits"] == 0))
    label = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
    closeness = F.transform("notices", lambda n: 1 - n["edits"] / F.length(n["phrase"]))
    return found.select("doc_id", "n_words", "notices", stated.alias("stated")).select(
        "doc_id",
        "n_words",
        F.size("stated").cast("long").alias("n_base"),
        F.array_min("stated.word").alias("first_word"),
        F.array_max("stated.word").alias("last_word"),
        label("stated").alias("base_labels"),
        label("notices").alias("labels"),
        F.coalesce(F.array_max(closeness), F.lit(0.0)).alias("score"),
    )
