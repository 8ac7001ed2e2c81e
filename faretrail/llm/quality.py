"""Text quality by logistic regression on hashed word n-grams, trained with FTRL-Proximal."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.llm.words import LETTERS_AND_SIGNS, WordHasher, combine, small_batches

#: Weights are kept for 2**BITS hash values.
BITS = 18
#: Labelled rows, at most, that the model is fitted on, chosen by a hash of their id.
TRAINING_ROWS = 15_000
PASSES = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1


class _Features:
    """Hashed single words and pairs of neighbours of each text.

    A word is a run of letters and digits, or a run of signs, with its case. A word next to
    itself is one feature whatever the word is, which tells stuttering texts. Each occurrence
    weighs one over the root of their number, so that long texts don't weigh more.
    """

    def __init__(self):
        self.hasher = WordHasher(LETTERS_AND_SIGNS, fold=False)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of single words and of pairs in the weights, and the first word of each text."""
        words = self.hasher(texts)
        shift = np.uint64(64 - BITS)
        pairs = (combine(words.hashes, 2) >> shift).astype(np.int32)
        pairs[words.hashes[:-1] == words.hashes[1:]] = 0
        return (words.hashes >> shift).astype(np.int32), pairs, words.first


class Ftrl:
    """Follow-the-regularised-leader logistic regression over 2**BITS weights and a bias."""

    def __init__(self):
        self.z = np.zeros((1 << BITS) + 1)
        self.n = np.zeros((1 << BITS) + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(
            np.abs(z) <= L1, 0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2)
        )

    def learn(self, places: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(places)
        gradient = (1 / (1 + np.exp(-np.clip(weights @ values, -35, 35))) - label) * values
        root = np.sqrt(self.n[places])
        self.n[places] += gradient**2
        self.z[places] += gradient - (np.sqrt(self.n[places]) - root) / ALPHA * weights


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    features, examples = _Features(), []
    for batch in small_batches(batches, "text"):
        single, pairs, first = features(batch.column(0))
        for low, high, label in zip(first[:-1], first[1:], batch.column(1).to_pylist()):
            places = np.concatenate([single[low:high], pairs[low : max(low, high - 1)]])
            places, times = np.unique(places, return_counts=True)
            values = np.append(times / np.sqrt(max(1, times.sum())), 1.0).astype(np.float32)
            examples.append((np.append(places, 1 << BITS).astype(np.int32), values, label))
    model = Ftrl()
    order = np.random.default_rng(0)
    for _ in range(PASSES * max(1, min(10, 2000 // max(1, len(examples))))):
        for i in order.permutation(len(examples)):
            model.learn(*examples[i])
    weights = model.weights()
    used = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int64()), pa.array(weights[used], pa.float64())], names=["place", "weight"]
    )


def train(labelled: DataFrame) -> np.ndarray:
    """Weights learnt from ``text`` and ``quality`` (0 or 1) of a bounded number of rows."""
    fitted = (
        labelled.select(F.coalesce("text", F.lit("")).alias("text"), F.col("quality").cast("int"), "turn")
        .repartition(1)
        .sortWithinPartitions("turn", "text")
        .select("text", "quality")
        .mapInArrow(_fit, "place bigint, weight double")
        .toPandas()
    )
    weights = np.zeros((1 << BITS) + 1)
    weights[fitted["place"].to_numpy(dtype=np.int64)] = fitted["weight"]
    return weights


def score(docs: DataFrame, weights: np.ndarray, columns: list[str], name: str = "score") -> DataFrame:
    """``columns`` of ``docs`` and the score of ``text`` as ``name``: 0 to 1, higher for better.

    A null text is scored as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, own = _Features(), shared.value
        for batch in small_batches(batches, "text"):
            single, pairs, first = features(batch.column("text"))
            sums = np.concatenate([[0], np.cumsum(own[single])])
            pair_sums = np.concatenate([[0], np.cumsum(own[pairs])])
            low, high = first[:-1], first[1:]
            last = np.maximum(low, high - 1)
            total = sums[high] - sums[low]
            some = high > low
            total[some] += pair_sums[last[some]] - pair_sums[low[some]]
            margin = total / np.sqrt(np.maximum(1, high - low + last - low)) + own[-1]
            result = 1 / (1 + np.exp(-np.clip(margin, -35, 35)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(result, pa.float64())], names=[*columns, name]
            )

    schema = docs.select(*columns, F.lit(0.0).alias(name)).schema
    return docs.select(*dict.fromkeys([*columns, "text"])).mapInArrow(scored, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: the checksum of its id leaves 1 in threes."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights from the labels of documents that aren't held out.

    Up to TRAINING_ROWS labelled documents are used, those with the smallest hash of their
    id. Labels that are null, or contradict each other for one id, are left out. Without
    labels every score is 0.5.
    """
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("most"))
        .where("quality = most")
        .select("doc_id", "quality", F.xxhash64("doc_id").alias("turn"))
        .orderBy("turn")
        .limit(TRAINING_ROWS)
    )
    # At most TRAINING_ROWS short rows are sent to each executor.
    return train(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, and whether its label was kept for testing."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    weights = learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score(docs, weights, ["doc_id"]).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
