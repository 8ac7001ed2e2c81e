"""Token counts that follow edits: a segment tree of pre-tokens for each document.

The leaves of a document's tree are runs of whole pre-tokens of about LEAF_CHARS characters,
each with its length and its number of tokens; inner nodes hold the sums below them. A leaf
ends where white space follows something else, which is a pre-token boundary in any text. An
edit can therefore only change the leaves that it touches and the ones that hold its
neighbouring characters. These are encoded again, and the sums above them are updated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.llm.bpe import Encoder, default_ranks
from faretrail.llm.secrets import spans

LEAF_CHARS = 512
#: Where a pre-token ends whatever else the text holds: white space begins, or a run of letters ends.
_CUT = regex.compile(r"(?<=\S)(?=[ \n])|(?<=\p{L})(?=[^\p{L}\s])")
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
TREE = "chars array<int>, tokens array<int>"
EDITS = "array<struct<start:int,end:int,text:string>>"


def leaves(text: str) -> list[str]:
    """``text`` cut at pre-token boundaries into parts of about LEAF_CHARS characters."""
    parts, at = [], 0
    while at < len(text):
        cut = _CUT.search(text, at + LEAF_CHARS)
        parts.append(text[at : cut.start() if cut else len(text)])
        at += len(parts[-1])
    return parts


class TokenTree:
    """Sums of characters and tokens over the leaves of a text; node i has 2i and 2i + 1 below."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of(cls, sizes: list[int], counts: list[int]) -> TokenTree:
        width = 1 << max(0, len(sizes) - 1).bit_length()
        sums = np.zeros((2, 2 * width), dtype=np.int32)
        sums[:, width : width + len(sizes)] = sizes, counts
        while width > 1:
            width //= 2
            sums[:, width : 2 * width] = sums[:, 2 * width : 4 * width : 2] + sums[:, 2 * width + 1 : 4 * width : 2]
        return cls(*sums)

    def leaf(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place``, and the place of its first one."""
        node, start, width = 1, 0, len(self.chars) // 2
        while node < width:
            node *= 2
            if place - start >= self.chars[node]:
                start += int(self.chars[node])
                node += 1
        return node - width, start

    def replace(self, first: int, last: int, sizes: list[int], counts: list[int]) -> TokenTree:
        """The tree with other leaves in place of ``first`` to ``last``, both included."""
        width, room = len(self.chars) // 2, last - first + 1
        if len(sizes) > room:
            a, b = width + first, width + last + 1
            return TokenTree.of(
                [*self.chars[width:a], *sizes, *self.chars[b:]], [*self.tokens[width:a], *counts, *self.tokens[b:]]
            )
        low, high = width + first, width + last
        self.chars[low : high + 1] = sizes + [0] * (room - len(sizes))
        self.tokens[low : high + 1] = counts + [0] * (room - len(counts))
        while low > 1:
            low, high = low // 2, high // 2
            for sums in (self.chars, self.tokens):
                sums[low : high + 1] = sums[2 * low : 2 * high + 2 : 2] + sums[2 * low + 1 : 2 * high + 2 : 2]
        return self


def edit(tree: TokenTree, text: str, edits: list[dict], count) -> tuple[TokenTree, str, int]:
    """Apply edits to a text and its tree; also gives the number of characters encoded again.

    Edits have a start, an end (exclusive) and a new text, all in places of the old text, in
    any order. Where two overlap, the later one starts where the earlier one ends. Places
    beyond the text mean its end. ``count`` gives the number of tokens of a text.
    """
    regions: list[dict] = []
    done = 0
    for change in sorted(edits, key=lambda e: (e["start"], e["end"])):
        start = min(max(change["start"], done), len(text))
        end = min(max(change["end"], start), len(text))
        # The characters next to an edit decide where pre-tokens end, so their leaves count too.
        first, low = tree.leaf(max(0, start - 1))
        last, below = tree.leaf(max(0, min(end, len(text) - 1)))
        if not regions or first > regions[-1]["last"]:
            regions.append({"first": first, "low": low, "parts": [], "done": low})
        region = regions[-1]
        region["parts"] += [text[region["done"] : start], change["text"] or ""]
        region |= {"last": last, "high": below + int(tree.chars[len(tree.chars) // 2 + last]), "done": end}
        done = end
    parts, at, encoded = [], 0, 0
    for region in regions:
        region["text"] = "".join(region["parts"]) + text[region["done"] : region["high"]]
        parts += [text[at : region["low"]], region["text"]]
        at = region["high"]
        encoded += len(region["text"])
    for region in reversed(regions):
        new = leaves(region["text"])
        tree = tree.replace(region["first"], region["last"], [len(x) for x in new], [count(x) for x in new])
    return tree, "".join([*parts, text[at:]]), encoded


def _counter(ranks: dict[bytes, int]):
    encode = Encoder(ranks).encoding.encode_ordinary
    return lambda text: len(encode(text))


def count_tokens(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """doc_id, text, the number of tokens ``n_tokens`` and the ``tree`` of every document.

    A column ``edits``, if there is one, is carried along. Store the result to recount later
    edits from it. A null text counts as empty and has no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(shared.value)
        for batch in batches:
            trees = []
            for text in batch.column("text").to_pylist():
                parts = leaves(text)
                trees.append(TokenTree.of([len(x) for x in parts], [count(x) for x in parts]))
            yield _with_trees(batch, trees)

    names = ["doc_id", "text", *(["edits"] if "edits" in docs.columns else [])]
    docs = docs.select(*names).withColumn("text", F.coalesce("text", F.lit("")))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(counted, f"{fields}, n_tokens bigint, {TREE}")


def _with_trees(batch: pa.RecordBatch, trees: list[TokenTree]) -> pa.RecordBatch:
    ints = pa.list_(pa.int32())
    return pa.RecordBatch.from_arrays(
        [
            *batch.columns,
            pa.array([int(t.tokens[1]) if len(t.tokens) > 1 else 0 for t in trees], pa.int64()),
            pa.array([t.chars for t in trees], ints),
            pa.array([t.tokens for t in trees], ints),
        ],
        names=[*batch.schema.names, "n_tokens", "chars", "tokens"],
    )


def recount(counted: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Apply the column ``edits`` to documents that ``count_tokens`` has counted.

    ``edits`` is an array of (start, end, text) per document, null or empty for none; see
    ``edit`` for its rules. Returns doc_id, the new text, its n_tokens and tree, the former
    count ``n_tokens_before`` and ``n_chars_encoded``, how much text was encoded for it.
    """
    shared = counted.sparkSession.sparkContext.broadcast(ranks)

    def recounted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(shared.value)
        for batch in batches:
            texts, trees, encoded = [], [], []
            chars, tokens = batch.column("chars"), batch.column("tokens")
            for i, (text, edits) in enumerate(zip(batch.column("text").to_pylist(), batch.column("edits").to_pylist())):
                tree = TokenTree(*(np.array(x[i].values.to_numpy()) for x in (chars, tokens)))
                tree, text, n = edit(tree, text, edits, count) if edits else (tree, text, 0)
                texts.append(text)
                trees.append(tree)
                encoded.append(n)
            done = pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(texts, pa.string()),
                    batch.column("n_tokens"),
                    pa.array(encoded, pa.int64()),
                ],
                names=["doc_id", "text", "n_tokens_before", "n_chars_encoded"],
            )
            yield _with_trees(done, trees)

    kind = counted.schema["doc_id"].dataType.simpleString()
    return counted.select("doc_id", "text", "edits", "n_tokens", "chars", "tokens").mapInArrow(
        recounted,
        f"doc_id {kind}, text string, n_tokens_before bigint, n_chars_encoded bigint, n_tokens bigint, {TREE}",
    )


def masked_addresses(text: Column) -> Column:
    """Edits that replace every e-mail address of a text by a mark."""
    found = F.transform(
        spans(text, EMAIL, 0),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit("[email]").alias("text")),
    )
    return F.when(F.contains(text, F.lit("@")), found).otherwise(F.array().cast(EDITS))


def masked_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document before and after its e-mail addresses are masked."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranks = default_ranks()
    edited = recount(count_tokens(docs.withColumn("edits", masked_addresses(F.col("text"))), ranks), ranks)
    return edited.select("doc_id", "n_tokens_before", "n_tokens", "n_chars_encoded")
