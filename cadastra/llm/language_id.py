"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  A run of three letters is the
product of its letters' vectors, the first rotated by two places and the
second by one, so the order of letters counts.  The profile of a text is the
sum of the vectors of its runs; words are padded with a space letter, so
beginnings and ends of words count too.  A language's prototype is the sum of
the profiles of labelled documents, and a text gets the language whose
prototype has the greatest cosine with its profile.

Letter vectors come from a seed and the code point alone, so every task makes
the same ones and new scripts need no setup.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from cadastra.llm.tables import load
from cadastra.llm.words import blocks, mix

DIMENSIONS = 2048
#: About so many labelled documents of each language make its prototype.
TRAINING_DOCUMENTS = 4_000
TRAINING_TASKS = 32
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def _vectors(codes: np.ndarray, dimensions: int) -> np.ndarray:
    """The +1/-1 vectors of some code points, from hashes of code and place."""
    words = np.arange(dimensions // 64, dtype=np.uint64)
    bits = mix(mix(codes.astype(np.uint64)[:, None] + np.uint64(1)) + words)
    bits = np.unpackbits(bits.astype("<u8").view(np.uint8).reshape(len(codes), -1), axis=1)
    return bits.astype(np.int8) * 2 - 1


def profiles(texts: list[str | None], dimensions: int = DIMENSIONS) -> Iterator[np.ndarray | None]:
    """The profile of each text; None for one without letters."""
    joined = "\n".join((t or "").lower() for t in texts)
    lengths = [len((t or "").lower()) + 1 for t in texts]
    codes = np.frombuffer(f"{joined}\n".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = np.where(_letters()[codes], codes, np.uint32(32))
    text = np.repeat(np.arange(len(texts)), lengths)
    # One space between words, and one before and after each text.
    keep = (codes != 32) | np.concatenate([[True], codes[:-1] != 32])
    codes, text = codes[keep], text[keep]
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    alphabet, index = np.unique(codes, return_inverse=True)
    size = len(alphabet)
    letter = _vectors(alphabet, dimensions)
    rotated, twice = np.roll(letter, 1, axis=1), np.roll(letter, 2, axis=1)
    space = int(np.searchsorted(alphabet, 32))
    for a, b in zip(first[:-1], first[1:]):
        own = index[a:b]
        if not (own != space).any():
            yield None
            continue
        own = np.concatenate([[space], own]) if own[0] != space else own
        runs = (own[:-2] * size + own[1:-1]) * size + own[2:]
        runs, counts = np.unique(runs, return_counts=True)
        total = np.zeros(dimensions, dtype=np.float32)
        for k in range(0, len(runs), 4096):
            r, c = runs[k : k + 4096], counts[k : k + 4096].astype(np.float32)
            total += c @ (twice[r // size**2] * rotated[r // size % size] * letter[r % size]).astype(np.float32)
        yield total


def hashed_part(doc_id: Column, parts: int) -> Column:
    """A document's part from 0 to ``parts - 1``, by the CRC of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def _bundle(dimensions: int):
    """Sums of unit profiles by language, one row for each language of a task."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch, texts in blocks(batches, "text"):
            for lang, v in zip(batch.column("lang").to_pylist(), profiles(texts, dimensions)):
                if v is not None and (norm := np.linalg.norm(v)):
                    sums[lang] = sums.get(lang, 0) + v / norm
        if sums:
            yield pa.RecordBatch.from_pydict({"lang": list(sums), "profile": [v.astype(float) for v in sums.values()]})

    return run


def learn_prototypes(
    labelled: DataFrame, training_documents: int = TRAINING_DOCUMENTS, dimensions: int = DIMENSIONS
) -> dict[str, np.ndarray]:
    """A unit prototype for each non-NULL ``lang`` of the labelled documents.

    Of a language with more than ``training_documents`` documents, about so
    many are used, picked by a hash of their ids.  Nothing but ``text`` and
    ``lang`` enters a prototype.
    """
    labelled = labelled.where(F.col("lang").isNotNull())
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}  # one row a language
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, training_documents / n))])
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share[F.col("lang")])
    sums: dict[str, np.ndarray] = {}
    # The chosen documents, bounded in number, come to a fixed number of tasks,
    # which return one row for each language.
    bundled = chosen.select("lang", "text").repartition(TRAINING_TASKS).mapInArrow(_bundle(dimensions), "lang string, profile array<double>")
    for r in bundled.collect():
        sums[r["lang"]] = sums.get(r["lang"], 0) + np.array(r["profile"])
    return {k: (v / np.linalg.norm(v)).astype(np.float32) for k, v in sorted(sums.items())}


def identify(documents: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` (the cosine with that
    language's prototype, 0 to 1) added; columns of these names are replaced.

    A text that is NULL or has no letter, and any text if no language was
    learnt, gets ``und`` and 0.  Of equal scores, the first language by name
    wins.
    """
    names = list(prototypes)
    matrix = np.stack(list(prototypes.values())) if names else None
    documents = documents.drop("lang_pred", "score")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, "text"):
            langs, scores = [], []
            for v in profiles(texts, matrix.shape[1]) if names else [None] * len(texts):
                cosines = matrix @ (v / max(np.linalg.norm(v), 1e-9)) if v is not None else None
                best = int(cosines.argmax()) if v is not None else None
                langs.append(UNKNOWN if v is None else names[best])
                scores.append(0.0 if v is None else float(min(1.0, max(0.0, cosines[best]))))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=[*batch.schema.names, "lang_pred", "score"]
            )

    schema = StructType([*documents.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return documents.mapInArrow(run, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which language is each document in?  A quarter of the documents is
    held out of training, to measure accuracy on."""
    documents = load(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = (hashed_part(F.col("doc_id"), 4) == 2).alias("held_out")
    prototypes = learn_prototypes(documents.where(hashed_part(F.col("doc_id"), 4) != 2))
    texts = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    return identify(texts, prototypes).drop("text")
