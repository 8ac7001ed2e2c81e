"""Language of a text by multinomial naive Bayes over hashed character n-grams.

1. Spark counts the n-grams of all texts of known language, whole texts, per language and
   hash value.
2. Each language's counts become one row of log-probabilities. The matrix has a fixed number
   of columns and at most LANGUAGES rows, so it can be broadcast.
3. A text's n-grams pick columns of the matrix; their sums and the languages' shares of the
   texts give the probability of each language.

Log-probabilities are whole multiples of 1 / SCALE. Sums of whole numbers don't depend on
their order, so equal texts always get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.llm.words import small_batches, text_bytes

#: Lengths of the n-grams in characters. Longer ones than a letter may hold a word's edges.
SIZES = (1, 3)
#: N-grams are told apart by 2**BITS hash values.
BITS = 16
#: Most languages that a model may tell apart: a bound on its size (64 MB).
LANGUAGES = 256
SCALE = 1 << 20
#: Added to every count, so that an n-gram a language never showed doesn't rule it out.
SMOOTHING = 0.5
#: Text that is read at once, in bytes, and languages whose counts a task holds at once.
BLOCK_BYTES = 1 << 17
HELD_LANGUAGES = 64
UNKNOWN = "und"


@dataclass
class Model:
    """Languages in code-point order, their log-shares of the texts, and a row each of ``table``."""

    languages: list[str]
    shares: np.ndarray
    table: np.ndarray


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter; made once a process."""
    points = (chr(c) if not 0xD800 <= c < 0xE000 else " " for c in range(0x110000))
    return np.fromiter((p.isalpha() for p in points), dtype=bool, count=0x110000)


class Grams:
    """Hash values of the character n-grams of texts, in any script, with capitals as small letters.

    Everything that isn't a letter counts as one and the same edge between words, and no
    n-gram reaches over an edge.
    """

    def __init__(self):
        self.letter = _letters()

    def __call__(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks of hash values, each with the number of the text that it belongs to."""
        texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
        # A line break before each text and after the last: an edge between neighbours.
        nothing, edge = (pa.scalar(x, pa.large_string()) for x in ("", "\n"))
        data, first = text_bytes(pc.binary_join_element_wise(nothing, texts, edge))
        data = np.append(data, np.uint8(10))
        for at in range(0, len(data), BLOCK_BYTES):
            yield self._block(data, first, at, min(at + BLOCK_BYTES, len(data)))

    def _block(self, data: np.ndarray, first: np.ndarray, at: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """N-grams that begin in bytes ``at`` to ``stop``; they may end after it."""
        part = data[at : stop + 4 * max(SIZES)]
        begins = np.flatnonzero((part & 0xC0) != 0x80)
        low, high = (begins[0], begins[-1]) if stop < len(data) else (begins[0], len(part))
        points = np.frombuffer(part[low:high].tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
        begins = begins[: len(points)]
        own = int(np.searchsorted(begins, stop - at))
        text = np.searchsorted(first, begins[:own] + at, side="right") - 1
        letter = self.letter[points]
        key = np.where(letter, points, 0).astype(np.uint64)
        found, owners = [], []
        run, inner = np.zeros(len(key), dtype=np.uint64), np.ones(len(key), dtype=bool)
        for size in range(1, max(SIZES) + 1):
            n = len(key) - size + 1
            if n <= 0:
                break
            run = run[:n] * np.uint64(0x100000001B3) + key[size - 1 :] + np.uint64(1)
            if size > 2:
                inner = inner[:n] & letter[size - 2 : size - 2 + n]
            if size in SIZES:
                sound = inner[:n] & (letter[:n] | letter[size - 1 :] if size < 3 else True)
                sound = np.flatnonzero(sound[:own])
                found.append(((run[sound] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)).astype(np.int32))
                owners.append(text[sound])
        return np.concatenate(found), np.concatenate(owners)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each hash value per language, added up within the task."""
    grams, held = Grams(), {}

    def emptied() -> Iterator[pa.RecordBatch]:
        for lang, counts in held.items():
            places = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(places), pa.string()), pa.array(places, pa.int32()), pa.array(counts[places], pa.int64())],
                names=["lang", "place", "n"],
            )
        held.clear()

    for batch in small_batches(batches, "text"):
        for lang in pc.unique(batch.column("lang")).to_pylist():
            if lang not in held and len(held) == HELD_LANGUAGES:
                yield from emptied()
            counts = held.setdefault(lang, np.zeros(1 << BITS, dtype=np.int64))
            for places, _ in grams(batch.filter(pc.equal(batch.column("lang"), lang)).column("text")):
                counts += np.bincount(places, minlength=1 << BITS)
    yield from emptied()


def _row(counts: pd.DataFrame) -> pd.DataFrame:
    """The log-probabilities of a language from its (at most 2**BITS) counts."""
    total = np.full(1 << BITS, SMOOTHING)
    total[counts["place"]] += counts["n"]
    logs = np.round(np.log(total / total.sum()) * SCALE).astype(np.int32)
    return pd.DataFrame({"lang": counts["lang"].iloc[:1], "logs": [logs.tobytes()]})


def learn(texts: DataFrame) -> Model:
    """A model of the languages in column ``lang`` from column ``text``, of all rows and whole texts.

    Rows without a language or text teach nothing, nor does a text without a letter. More
    than LANGUAGES different values of ``lang`` fail, as they can't be languages. Without
    anything to learn from, the model has no language.
    """
    known = texts.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select(
        F.col("lang").cast("string").alias("lang"), "text"
    )
    shares = known.groupBy("lang").agg(F.count("*").alias("texts")).limit(LANGUAGES + 1).toPandas()
    if len(shares) > LANGUAGES:
        raise ValueError(f"column lang holds more than {LANGUAGES} different values")
    rows = (
        known.mapInArrow(_counts, "lang string, place int, n bigint")
        .groupBy("lang", "place")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang")
        .applyInPandas(_row, "lang string, logs binary")
        .toPandas()
        .merge(shares, on="lang")
        .sort_values("lang", ignore_index=True)
    )
    table = [np.frombuffer(logs, dtype=np.int32) for logs in rows["logs"]]
    return Model(
        rows["lang"].tolist(),
        np.round(np.log(rows["texts"].to_numpy(float) / max(1, rows["texts"].sum())) * SCALE).astype(np.int64),
        np.array(table, dtype=np.int32).reshape(len(table), 1 << BITS),
    )


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """The likeliest language of every whole text: columns doc_id, lang_pred and ``score``.

    Takes doc_id and text; other columns are ignored, and each row gets one row. ``score`` is
    the probability of the language, 0 to 1; of equally likely ones the first in code-point
    order wins. A text that is null or has no letter is ``und`` with a score of 0, and so is
    every text if the model has no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, own = Grams(), shared.value
        names = np.array([*own.languages, UNKNOWN], dtype=object)
        for batch in small_batches(batches, "text"):
            sums = np.zeros((batch.num_rows, len(own.languages)), dtype=np.int64)
            some = np.zeros(batch.num_rows, dtype=bool)
            for places, text in grams(batch.column("text")):
                some[text] = True
                for language, logs in enumerate(own.table):
                    # Sums of whole numbers below 2**53 are exact in double precision.
                    sums[:, language] += np.bincount(text, logs[places], minlength=batch.num_rows).astype(np.int64)
            best, score = np.full(batch.num_rows, len(own.languages)), np.zeros(batch.num_rows)
            if own.languages:
                sums += own.shares
                best[some] = sums[some].argmax(axis=1)
                score[some] = 1 / np.exp((sums[some] - sums[some].max(axis=1, keepdims=True)) / SCALE).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)],
                names=["doc_id", "lang_pred", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(named, f"doc_id {kind}, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: its id's checksum is a multiple of five."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the documents that aren't held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn(docs.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))))
    return identify(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )
