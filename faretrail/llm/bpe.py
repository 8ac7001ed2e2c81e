"""Byte-level BPE: long texts are encoded as overlapping chunks that are stitched again.

A text is first split into pre-tokens by a pattern, and each piece is encoded by itself. The
pattern never looks back, so two readings of a text that share one piece boundary agree from
there on. Long texts are therefore cut into chunks that overlap, all chunks are split in
parallel, each from its own start, and neighbours are joined at the first boundary on which
both readings agree. Then the pieces are encoded, in parallel again. Decoding concatenates the
bytes of the tokens.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from faretrail.llm.words import small_batches

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512
#: Text that a task encodes at once.
BATCH_BYTES = 1 << 20
_SPLIT = regex.compile(PATTERN)


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a .tiktoken rank file: token bytes in base 64 and their id."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class Encoder:
    """The library's encoder for a vocabulary. Special tokens are not recognised."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, texts: pa.Array) -> pa.Array:
        """The token ids of each text of a small batch."""
        ids = [self.encoding.encode_to_numpy(t, disallowed_special=()).astype(np.int32) for t in texts.to_pylist()]
        return pa.array(ids, pa.list_(pa.int32()))


def boundaries(text: str, start: int) -> np.ndarray:
    """Where the pieces of ``text`` end, as places in a whole text that it begins at ``start`` of.

    Ends behind white space are left out: how white space is cut depends on what follows it,
    so a text that is cut there could be read in another way. The end of the text is no end
    of a piece.
    """
    ends = (m.end() for m in _SPLIT.finditer(text))
    return np.array([start + e for e in ends if e < len(text) and not text[e - 1].isspace()], dtype=np.int64)


def stitch(texts: list[str], cuts: list[np.ndarray], chunk: int) -> list[str]:
    """A whole text from overlapping chunks, cut only where its pieces end.

    Neighbouring chunks are joined at the first boundary that both readings share. Where a
    piece is longer than the overlap, the chunks are put together and read again as one.
    """
    segments, now, start, at = [], texts[0], 0, 0
    ends = cuts[0]
    for number, (text, own) in enumerate(zip(texts[1:], cuts[1:]), 1):
        shared = np.intersect1d(ends, own)
        shared = shared[shared >= max(at, number * chunk)]
        if len(shared):
            segments.append(now[at - start : shared[0] - start])
            now, start, at, ends = text, number * chunk, int(shared[0]), own
        else:
            now, start = now[at - start : number * chunk - start] + text, at
            ends = boundaries(now, start)
    return [*segments, now[at - start :]]


def encode(docs: DataFrame, ranks: dict[bytes, int], chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Token ids of every whole text: columns doc_id and ``ids``, one row per row of ``docs``.

    Takes doc_id and text; other columns are ignored. A null text counts as empty and has no
    tokens. Special tokens are not recognised: their names are ordinary text. Texts longer
    than ``chunk`` are dealt out to all tasks in chunks to find their pieces, and again in
    segments of whole pieces to encode them; a text of one chunk needs no stitching.
    ``overlap`` must not exceed ``chunk``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in small_batches(batches, "text", BATCH_BYTES):
            columns = [*batch.columns[:-1], encoder(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            starts = range(0, len(row["text"]), chunk)
            yield pa.RecordBatch.from_pylist(
                [row | {"number": n, "text": row["text"][s : s + chunk + overlap]} for n, s in enumerate(starts)], parts
            )

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cuts = []
            for number, text in zip(batch["number"], batch["text"]):
                found = boundaries(text, number * chunk)
                cuts.append(found[(found <= number * chunk + overlap) | (found >= (number + 1) * chunk)])
            yield batch.assign(cuts=cuts)

    def join(group: pd.DataFrame) -> pd.DataFrame:
        copies = int((group["number"] == 0).sum())
        group = group.drop_duplicates("number").sort_values("number")
        texts = stitch(group["text"].tolist(), group["cuts"].tolist(), chunk)
        first = group.iloc[[0] * len(texts)][["doc_id", "mark"]].reset_index(drop=True)
        return first.assign(copies=copies, number=range(len(texts)), text=texts)

    is_long = F.length("text") > chunk
    long = docs.where(is_long).select("doc_id", F.xxhash64("text").alias("mark"), F.lit(0).alias("number"), "text")
    parts = to_arrow_schema(long.schema)
    segments = (
        long.mapInArrow(cut, long.schema)
        .repartition("doc_id", "mark", "number")
        .mapInPandas(read, f"doc_id {kind}, mark bigint, number int, text string, cuts array<bigint>")
        .groupBy("doc_id", "mark")
        .applyInPandas(join, f"doc_id {kind}, mark bigint, copies int, number int, text string")
    )
    found = (
        segments.repartition("doc_id", "mark", "number")
        .mapInArrow(encoded, f"doc_id {kind}, mark bigint, copies int, number int, ids array<int>")
        .groupBy("doc_id", "mark", "copies")
        .agg(F.array_sort(F.collect_list(F.struct("number", "ids"))).alias("segments"))
        .select("doc_id", F.flatten("segments.ids").alias("ids"), F.explode(F.sequence(F.lit(1), "copies")))
    )
    return docs.where(~is_long).mapInArrow(encoded, f"doc_id {kind}, ids array<int>").union(found.drop("col"))


def _texts(ids: pa.ListArray, token) -> Iterator[tuple[list[int], bytes]]:
    """The ids of each row and the bytes that they stand for, one row at a time."""
    flat = ids.flatten().to_numpy()
    ends = np.cumsum(pc.list_value_length(ids).to_numpy()).tolist()
    for low, high in zip([0, *ends], ends):
        own = flat[low:high].tolist()
        yield own, b"".join(map(token, own))


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` (doc_id, ids) with a column ``bytes``: the UTF-8 bytes of the text.

    An id that the vocabulary lacks, or null ids, fail the job.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: token for token, rank in shared.value.items()}.__getitem__
        for batch in batches:
            texts = [text for _, text in _texts(batch.column(1), token)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.binary())], names=["doc_id", "ids", "bytes"]
            )

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(joined, f"doc_id {kind}, ids array<int>, bytes binary")


def digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document its number of tokens and digests of its ids and of the text they decode to.

    Ids and texts are hashed where they are decoded, so neither travels back to Spark.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: token for token, rank in shared.value.items()}.__getitem__
        written = {rank: str(rank) for rank in shared.value.values()}.__getitem__
        for batch in batches:
            rows = [
                (len(ids), sha256(",".join(map(written, ids)).encode()).hexdigest(), sha256(text).hexdigest())
                for ids, text in _texts(batch.column(1), token)
            ]
            counts, of_ids, of_text = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return encode(docs, ranks).mapInArrow(
        hashed, f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )


def default_ranks() -> dict[bytes, int]:
    """The multilingual vocabulary in the folder that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    return digests(spark.read.parquet(f"{folder}/documents.parquet"), default_ranks())
