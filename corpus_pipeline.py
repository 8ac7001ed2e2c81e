"""From raw documents to token ids: the steps of a training corpus, one after the other.

Each stage takes the documents that the one before it wrote and returns those it keeps:

1. quality: a classifier learnt from the labels drops low-quality documents.
2. near duplicates: of each group of copies and near copies one document stays.
3. secrets: passwords, keys and tokens in the texts are blanked out; all documents stay.
4. mixing: documents are repeated or left out so that sources reach their target weights.
5. encoding: texts become byte-level BPE ids, which are decoded again to show that they hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.llm import bpe, mixing, near_duplicates, quality, secrets
from faretrail.llm.components import stored, unused


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a quality score of 0.5 or more, by a classifier learnt from ``labels``.

    A null text counts as an empty one. Repeated rows are judged alike.
    """
    score = unused("score", docs)
    weights = quality.learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score(docs, weights, docs.columns, score).where(F.col(score) >= 0.5).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of copies or near copies: the one with the smallest id.

    Equal rows that repeat an id become one. Documents without an id stay.
    """
    groups = stored(near_duplicates.near_duplicates(docs).select("doc_id", "kept"), "groups")
    repeated = groups.groupBy("doc_id").agg(F.count("*").alias("n"), F.max("kept").alias("kept")).where("n > 1")
    gone = groups.where("NOT kept").select("doc_id").union(repeated.select("doc_id")).distinct()
    again = docs.join(repeated.where("kept").select("doc_id"), "doc_id", "leftsemi")
    return docs.join(gone, "doc_id", "leftanti").union(again.dropDuplicates(["doc_id", "text"])).select(*docs.columns)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced by a mark; null texts stay null."""
    return secrets.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as many times as the mix takes it, which may be none.

    Documents without words or without an id aren't taken. Rows that repeat an id are each
    taken as often as the one that the mix takes most.
    """
    copies, copy = unused("copies", docs), unused("copy", docs)
    taken = mixing.mix(docs).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias(copies))
    counted = docs.join(taken, "doc_id")
    return counted.withColumn(copy, F.explode(F.sequence(F.lit(1), copies))).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Per document its token ids, their number, and the text that they decode to.

    A null text counts as an empty one. Every row gets a row.
    """
    ranks = bpe.default_ranks()
    return bpe.decode(bpe.encode(docs, ranks), ranks).select(
        "doc_id", "ids", F.size("ids").cast("bigint").alias("n_tokens"), F.col("bytes").cast("string").alias("text")
    )


STAGES = [
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", blank_secrets),
    ("mixing", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written and read again for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
