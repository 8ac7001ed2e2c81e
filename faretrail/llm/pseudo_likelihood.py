"""Masked pseudo-likelihood of documents under a network trained on the same corpus.

The network sees two tokens on either side of a hidden one and predicts it. The sum of the
log-probabilities of all tokens of a document, each given its neighbours, is its score.

The network's tokens are the commonest words of the corpus; all others share RARE hashed ids.
A word behind such an id has the probability of the id times its own share of the id's
occurrences, so every word of the corpus has a probability of its own. Counts of all words
give these shares and the network's start, a unigram model. It is then trained in passes over
the corpus that together learn from every token: every task learns from its own documents, and
the results are averaged, weighted by the number of examples, before the next pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.llm.components import stored
from faretrail.llm.words import LETTERS_AND_SIGNS, WordHasher, small_batches

GROUPS = 32
GROUP_SIZE = 32
TOKENS = GROUPS * GROUP_SIZE
RARE = 32
#: Words whose shares every task holds, the commonest ones. Shares of others are joined.
HELD = 1 << 17
WIDTH = 16
REACH = (-2, -1, 1, 2)
#: Each pass learns from every PASSES-th token of a document, the next pass from the ones after.
PASSES = 2
BATCH = 2048
RATE = 0.05
#: Learners whose results are averaged, at most; more would not help the network.
LEARNERS = 1024
BLOCK = 4096


class Network:
    """A window network with a two-step output: first a group of tokens, then one in it."""

    def __init__(self, flat: np.ndarray | None = None):
        shapes = {
            "near": (len(REACH), TOKENS + 1, WIDTH),
            "group": (WIDTH, GROUPS),
            "group_bias": (GROUPS,),
            "token": (GROUPS, WIDTH, GROUP_SIZE),
            "token_bias": (GROUPS, GROUP_SIZE),
        }
        size = sum(int(np.prod(s)) for s in shapes.values())
        self.flat = np.zeros(size, dtype=np.float32) if flat is None else flat.astype(np.float32)
        self.parts, at = {}, 0
        for name, shape in shapes.items():
            end = at + int(np.prod(shape))
            self.parts[name] = self.flat[at:end].reshape(shape)
            at = end

    @classmethod
    def unigram(cls, counts: np.ndarray) -> Network:
        """A network that predicts each token by its count, with small random inner weights."""
        net, table = cls(), (counts + 1.0).reshape(GROUPS, GROUP_SIZE)
        random = np.random.default_rng(0)
        for name in ("near", "group", "token"):
            net.parts[name][:] = random.normal(0, 0.1, net.parts[name].shape)
        net.parts["group_bias"][:] = np.log(table.sum(axis=1) / table.sum())
        net.parts["token_bias"][:] = np.log(table / table.sum(axis=1, keepdims=True))
        return net

    def run(self, near: np.ndarray, target: np.ndarray, learn: Network | None = None) -> np.ndarray:
        """Log-probability of each target; with ``learn``, adds the gradients to that network.

        ``near`` has a row of neighbouring tokens for each place in REACH. Targets must be
        sorted by group, as each group has weights of its own.
        """
        p = self.parts
        hidden = np.take(p["near"][0], near[0], axis=0)
        for table, ids in zip(p["near"][1:], near[1:]):
            hidden += np.take(table, ids, axis=0)
        np.tanh(hidden, out=hidden)
        group, token = np.divmod(target, GROUP_SIZE)
        rows = np.arange(len(target))
        chance = _softmax(p["group"].T @ hidden.T + p["group_bias"][:, None])
        result = np.log(chance[group, rows])
        if learn:
            chance[group, rows] -= 1
            learn.parts["group"] += (chance @ hidden).T
            learn.parts["group_bias"] += chance.sum(axis=1)
            back = chance.T @ p["group"].T
        edges = np.searchsorted(group, np.arange(GROUPS + 1))
        for g in np.flatnonzero(np.diff(edges)):
            own = slice(edges[g], edges[g + 1])
            inner = _softmax(p["token"][g].T @ hidden[own].T + p["token_bias"][g][:, None])
            at = token[own], rows[: edges[g + 1] - edges[g]]
            result[own] += np.log(inner[at])
            if learn:
                inner[at] -= 1
                learn.parts["token"][g] += (inner @ hidden[own]).T
                learn.parts["token_bias"][g] += inner.sum(axis=1)
                back[own] += inner.T @ p["token"][g].T
        if learn:
            back *= 1 - hidden**2
            for table, ids in zip(learn.parts["near"], near):
                order = np.argsort(ids, kind="stable")
                ids = ids[order]
                first = np.flatnonzero(np.diff(ids, prepend=-1))
                table[ids[first]] += np.add.reduceat(np.take(back, order, axis=0), first)
        return result


def _softmax(x: np.ndarray) -> np.ndarray:
    """The softmax of each column."""
    x -= x.max(axis=0)
    np.exp(x, out=x)
    x /= x.sum(axis=0)
    return np.maximum(x, 1e-30, out=x)


@dataclass
class Vocabulary:
    """The words of a corpus, as hashes.

    ``common`` are those with a token of their own, sorted, and ``tokens`` their tokens;
    ``sizes`` has the count of each token. ``held`` are the commonest of the other words,
    sorted, and ``held_shares`` the logarithms of their shares of their tokens. ``others`` has
    the remaining words, with columns ``word`` and ``share``.
    """

    common: np.ndarray
    tokens: np.ndarray
    sizes: np.ndarray
    held: np.ndarray
    held_shares: np.ndarray
    others: DataFrame


def _find(words: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word is in the sorted ``known``, and whether it is there at all."""
    if not len(known):
        return np.zeros(len(words), dtype=np.int64), np.zeros(len(words), dtype=bool)
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return at, known[at] == words


class _Windows:
    """The tokens of texts and, for chosen ones, their neighbours."""

    def __init__(self, common: np.ndarray, tokens: np.ndarray):
        self.hasher = WordHasher(LETTERS_AND_SIGNS)
        self.common, self.known = common, tokens.astype(np.int16)

    def read(self, texts: pa.Array) -> np.ndarray:
        """Sets the words and tokens; returns the first token of each text."""
        words = self.hasher(texts)
        self.words = words.hashes
        self.tokens = (TOKENS - RARE + self.words % np.uint64(RARE)).astype(np.int16)
        at, there = _find(self.words, self.common)
        self.tokens[there] = self.known[at[there]]
        self.low = np.repeat(words.first[:-1], np.diff(words.first)).astype(np.int64)
        self.high = np.repeat(words.first[1:], np.diff(words.first)).astype(np.int64)
        return words.first

    def at(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The places sorted by token, their neighbours and tokens; TOKENS beyond a text's ends."""
        places = places[np.argsort(self.tokens[places], kind="stable")]
        near = np.empty((len(REACH), len(places)), dtype=np.int16)
        low, high = self.low[places], self.high[places]
        for row, step in zip(near, REACH):
            there = places + step
            row[:] = np.where((there >= low) & (there < high), np.take(self.tokens, there, mode="clip"), TOKENS)
        return places, near, self.tokens[places]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(LETTERS_AND_SIGNS)
    for batch in small_batches(batches, "text"):
        words, n = np.unique(hasher(batch.column(0)).hashes, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n, pa.int64())], names=["word", "n"])


def vocabulary(docs: DataFrame) -> Vocabulary:
    """All words of the documents, with their tokens and shares."""
    counts = stored(
        docs.select("text").mapInArrow(_count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")),
        "counts",
    )
    top = counts.orderBy(F.desc("n"), "word").limit(TOKENS - RARE + HELD).toPandas()
    words, n = top["word"].to_numpy(dtype=np.int64).view(np.uint64), top["n"].to_numpy(dtype=np.int64)
    common, held = words[: TOKENS - RARE], words[TOKENS - RARE :]
    sizes = np.zeros(TOKENS)
    sizes[: len(common)] = n[: len(common)]
    others = counts.limit(0)
    if len(held):
        less, word = int(n[-1]), int(top["word"].iloc[-1])
        others = counts.where((F.col("n") < less) | ((F.col("n") == less) & (F.col("word") > word)))
    np.add.at(sizes, TOKENS - RARE + (held % np.uint64(RARE)).astype(np.int64), n[len(common) :])
    token = F.pmod("word", F.lit(RARE)).cast("int")
    for row in others.groupBy(token.alias("token")).agg(F.sum("n").alias("n")).collect():
        sizes[TOKENS - RARE + row["token"]] += row["n"]
    whole = np.log(np.maximum(sizes[TOKENS - RARE :], 1))
    order, by_word = np.argsort(common), np.argsort(held)
    shares = np.log(n[len(common) :]) - whole[(held % np.uint64(RARE)).astype(np.int64)]
    logs = F.array(*(F.lit(float(w)) for w in whole))
    return Vocabulary(
        common[order],
        order,
        sizes,
        held[by_word],
        shares[by_word],
        others.select("word", (F.log("n") - F.get(logs, token)).alias("share")),
    )


def train(docs: DataFrame, words: Vocabulary) -> np.ndarray:
    """The weights of a network trained on every token of all documents."""
    context = docs.sparkSession.sparkContext
    known = context.broadcast((words.common, words.tokens))
    flat = Network.unigram(words.sizes).flat
    for turn in range(PASSES):
        start = context.broadcast(flat)

        def learn(batches: Iterator[pa.RecordBatch], turn: int = turn, start=start) -> Iterator[pa.RecordBatch]:
            net, windows, seen = Network(start.value), _Windows(*known.value), 0
            squares = np.full(len(net.flat), 1e-6, dtype=np.float32)
            for batch in small_batches(batches, "text"):
                windows.read(batch.column(0))
                order = np.arange(len(windows.tokens))
                order = order[(order - windows.low) % PASSES == turn]
                order = np.random.default_rng(turn).permutation(order)
                for at in range(0, len(order), BATCH):
                    gradient = Network()
                    places, near, target = windows.at(order[at : at + BATCH])
                    net.run(near, target, gradient)
                    step = gradient.flat / len(places)
                    squares += step * step
                    net.flat -= RATE * step / np.sqrt(squares)
                    seen += len(places)
            if seen:
                blocks = range(0, len(net.flat), BLOCK)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(blocks, pa.int64()),
                        pa.array([float(seen)] * len(blocks)),
                        pa.array([net.flat[b : b + BLOCK].astype(np.float64).tobytes() for b in blocks], pa.binary()),
                    ],
                    names=["block", "weight", "part"],
                )

        kind = "block bigint, weight double, part binary"
        learnt = docs.select("text").coalesce(LEARNERS).mapInArrow(learn, kind)
        means = learnt.repartition("block").mapInArrow(_average, kind).toPandas()
        for block, part in zip(means["block"], means["part"]):
            flat[block : block + BLOCK] = np.frombuffer(part)
    return flat


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The weighted mean of each block of weights over all learners."""
    sums: dict[int, np.ndarray] = {}
    weights: dict[int, float] = {}
    for batch in batches:
        for block, weight, part in zip(*(c.to_pylist() for c in batch.columns)):
            sums[block] = sums.get(block, 0) + weight * np.frombuffer(part)
            weights[block] = weights.get(block, 0) + weight
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(list(sums), pa.int64()),
            pa.array(list(weights.values()), pa.float64()),
            pa.array([(sums[b] / weights[b]).tobytes() for b in sums], pa.binary()),
        ],
        names=["block", "weight", "part"],
    )


def score(docs: DataFrame, words: Vocabulary, flat: np.ndarray) -> DataFrame:
    """doc_id, ``n_tokens`` and ``log_likelihood``, the sum over all tokens of each text."""
    context = docs.sparkSession.sparkContext
    known, weights = context.broadcast((words.common, words.tokens)), context.broadcast(flat)
    held = context.broadcast((words.held, words.held_shares))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, windows = Network(weights.value), _Windows(*known.value)
        for batch in small_batches(batches, "text"):
            first = windows.read(batch.column(2))
            values = np.zeros(len(windows.tokens) + 1)
            for at in range(0, len(windows.tokens), 4 * BATCH):
                places, near, target = windows.at(np.arange(at, min(at + 4 * BATCH, len(windows.tokens))))
                values[places + 1] = net.run(near, target)
            rare = np.flatnonzero(windows.tokens >= TOKENS - RARE)
            at, there = _find(windows.words[rare], held.value[0])
            values[rare[there] + 1] += held.value[1][at[there]]
            rest = rare[~there]
            total = np.diff(np.cumsum(values)[first])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(np.diff(first), pa.int64()),
                    pa.array(total, pa.float64()),
                    pa.ListArray.from_arrays(
                        pa.array(np.searchsorted(rest, first), pa.int32()), pa.array(windows.words[rest].view(np.int64))
                    ),
                ],
                names=["row", "doc_id", "n_tokens", "log_likelihood", "rest"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = stored(
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
            scored, f"row bigint, doc_id {kind}, n_tokens bigint, log_likelihood double, rest array<bigint>"
        ),
        "scores",
    )
    shares = (
        found.select("row", F.explode("rest").alias("word"))
        .join(words.others, "word")
        .groupBy("row")
        .agg(F.sum("share").alias("share"))
    )
    return found.join(shares, "row", "left").select(
        "doc_id", "n_tokens", (F.col("log_likelihood") + F.coalesce("share", F.lit(0.0))).alias("log_likelihood")
    )


def pseudo_likelihood(docs: DataFrame) -> DataFrame:
    """Score every document by how well its tokens follow from their neighbours.

    Takes doc_id and text; other columns are ignored. Returns doc_id, n_tokens,
    log_likelihood (the sum over all tokens, 0 without any) and mean_log_likelihood per
    token, which compares texts of different length and is null without tokens. A null text
    counts as empty. Every row gets a result, also where doc_id is null or repeated.
    """
    words = vocabulary(docs)
    scores = score(docs, words, train(docs, words))
    mean = F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens"))
    return scores.withColumn("mean_log_likelihood", mean)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its pseudo-likelihood under a network trained on all of them."""
    return pseudo_likelihood(spark.read.parquet(f"{folder}/documents.parquet"))
