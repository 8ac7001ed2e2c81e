"""Near-duplicate documents by SuperMinHash signatures, banding and exact confirmation.

1. Every text becomes its set of word shingles, a SuperMinHash signature and band keys.
   Texts with equal sets form one class from here on, however many copies there are.
2. Classes sharing a band are candidates. Each is first compared with the hub of the band: the
   member that shares most bands with others, so the text that the others are copies of. This
   joins up most groups with one comparison per member and band.
3. What is left are classes of different groups that share a band. They are compared in tiles
   of bounded size, within tasks: first by signature, then the likely ones by their full sets.
   A tile returns a spanning forest, a row per class at most, and members of one group never
   meet each other again.

A link always rests on full shingle sets that are similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.llm.components import components, stored
from faretrail.llm.words import WordHasher, mix, shingle_sets, small_batches

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS = 32
BAND_ROWS = 4
SLOTS = BANDS * BAND_ROWS
#: Equal signature slots below which a pair is not compared in full. A pair of similarity
#: 0.75 has 96 on average with a standard deviation under 5, so few in a million are missed.
LEAST_EQUAL_SLOTS = 74
#: Members compared with one text in one task; larger groups are spread over several.
GROUP_CHUNK = 256
#: Members of a tile, and shingles that they may have together.
TILE_ROWS = 512
TILE_SHINGLES = 1 << 20


def super_min_hash(shingles: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """The SuperMinHash signature of a non-empty set of 64-bit values.

    Every element ranks the slots by a random permutation of its own; its value in the slot
    of rank j lies between j and j + 1, and a slot keeps the least value of all elements.
    Ranks are handed out to all elements together, so once every slot is taken no later rank
    can win and the rest is skipped, after one or two ranks for most texts.
    """
    best = np.full(slots, np.inf)
    n = len(shingles)
    state = shingles.copy()
    order = None
    for rank in range(slots):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        value = rank + (state >> np.uint64(11)) * 2.0**-53
        pick = rank + ((state & np.uint64(0x7FF)) * np.uint64(slots - rank) >> np.uint64(11)).astype(np.int64)
        if rank == 0:
            slot, first_pick = pick, pick
        else:
            if order is None:
                order = np.tile(np.arange(slots, dtype=np.int16), (n, 1))
                rows = np.arange(n)
                order[rows, first_pick] = 0
                order[:, 0] = first_pick
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, rank]
        np.minimum.at(best, slot, value)
        if np.isfinite(best).all():
            break
    return best


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in small_batches(batches, "text"):
        sizes, contents, signatures, bands = [], [], [], []
        known: dict[bytes, tuple[bytes, list[int]]] = {}
        for shingles in shingle_sets(hasher(batch.column(1)), SHINGLE_WORDS):
            sizes.append(len(shingles))
            if not len(shingles):
                contents.append(None)
                signatures.append(None)
                bands.append(None)
                continue
            content = xxhash.xxh3_128_digest(shingles.tobytes())
            if content not in known:
                slots = mix(super_min_hash(shingles).view(np.uint64))
                keys = np.zeros(BANDS, dtype=np.uint64)
                for column in slots.reshape(BANDS, BAND_ROWS).T:
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
                keys = mix(keys + np.arange(BANDS, dtype=np.uint64))
                known[content] = slots.astype(np.uint8).tobytes(), keys.view(np.int64)
            contents.append(content)
            signatures.append(known[content][0])
            bands.append(known[content][1])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0).cast(pa.int64()),
                pa.array(sizes, pa.int64()),
                pa.array(contents, pa.binary()),
                pa.array(signatures, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
            ],
            names=["doc_id", "n_shingles", "content", "signature", "bands"],
        )


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids and texts with the hash of their shingle sets, as in the sketches."""
    hasher = WordHasher()
    for batch in small_batches(batches, "text"):
        sets = shingle_sets(hasher(batch.column(1)), SHINGLE_WORDS)
        contents = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(contents, pa.binary())], names=["doc_id", "text", "content"])


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop pairs whose signatures differ so much that the texts can't be near copies."""
    for batch in batches:
        if batch.num_rows:
            one, other = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, SLOTS) for c in (2, 3)
            )
            keep = (one == other).sum(axis=1) >= LEAST_EQUAL_SLOTS
            yield batch.select([0, 1]).filter(pa.array(keep))


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle set of each text, as bytes."""
    hasher = WordHasher()
    for batch in small_batches(batches, "text"):
        sets = [s.tobytes() for s in shingle_sets(hasher(batch.column(1)), SHINGLE_WORDS)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["doc", "shingles"])


def _similar(own: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Which of some non-empty sets are similar enough to one set; all are sorted."""
    sizes = np.array([len(other) for other in others])
    together = np.concatenate(others)
    place = np.minimum(np.searchsorted(own, together), len(own) - 1)
    both = np.add.reduceat((own[place] == together).astype(np.int64), np.cumsum(sizes) - sizes)
    return 100 * both >= SIMILARITY_PERCENT * (len(own) + sizes - both)


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the first set of each group (its hub) and the sets that follow it."""
    group, hub_set = None, np.empty(0, dtype=np.uint64)
    for batch in small_batches(batches, "shingles"):
        hubs, members = [], []
        for hub, part, doc, shingles in zip(*(batch.column(c).to_pylist() for c in range(4))):
            own = np.frombuffer(shingles, dtype=np.uint64)
            if doc == hub:
                group, hub_set = (hub, part), own
            elif group == (hub, part) and _similar(hub_set, [own])[0]:
                hubs.append(hub)
                members.append(doc)
        yield pa.RecordBatch.from_arrays(
            [pa.array(hubs, pa.int64()), pa.array(members, pa.int64())], names=["hub", "doc"]
        )


def _confirm(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (hub, doc) whose full shingle sets are similar enough.

    A group of many members is spread over several tasks, each with a copy of the hub's set,
    and read as a stream.
    """
    parts = pairs.groupBy("hub").agg(F.ceil(F.count("*") / GROUP_CHUNK).alias("parts"))
    placed = pairs.join(parts, "hub").select(
        "hub", F.pmod(F.xxhash64("doc"), "parts").alias("part"), "doc"
    )
    placed = placed.union(placed.select("hub", "part", F.col("hub").alias("doc")).distinct())
    return (
        placed.join(sets, "doc")
        .select("hub", "part", "doc", "shingles")
        .repartition("hub", "part")
        .sortWithinPartitions("hub", "part", F.col("doc") != F.col("hub"))
        .mapInArrow(_confirmed, "hub bigint, doc bigint")
    )


def _compared(tile: pd.DataFrame) -> pd.DataFrame:
    """A spanning forest of the pairs between two tiles that are alike and in different groups.

    Pairs are alike by their signatures, and by their full sets too where the tiles have them.
    """
    signatures = np.frombuffer(b"".join(tile["signature"]), np.uint8).reshape(len(tile), SLOTS)
    sets = [np.frombuffer(s, np.uint64) for s in tile["shingles"]] if "shingles" in tile else None
    doc, part, own_tile = (tile[c].to_numpy() for c in ("doc", "part", "tile"))
    low, high = tile["low"].iloc[0], tile["high"].iloc[0]
    right = np.flatnonzero(own_tile == high)
    joined, edges = np.arange(len(tile)), []
    for i in np.flatnonzero(own_tile == low):
        near = right[(part[right] != part[i]) & (joined[right] != joined[i])]
        if low == high:
            near = near[near > i]
        near = near[(signatures[near] == signatures[i]).sum(axis=1) >= LEAST_EQUAL_SLOTS]
        if sets and len(near):
            near = near[_similar(sets[i], [sets[j] for j in near])]
        if len(near):
            near = near[np.unique(joined[near], return_index=True)[1]]
            edges += [(doc[i], doc[j]) for j in near]
            joined[np.isin(joined, joined[near])] = joined[i]
    return pd.DataFrame(edges, columns=["hub", "doc"], dtype="int64")


def _across(rows: DataFrame, among: str) -> DataFrame:
    """Pairs of classes that are alike, have the same ``among`` and are in different groups.

    Takes doc, part (its group), n_shingles, signature and perhaps shingles; returns a forest
    (hub, doc) of these pairs. The rows of one ``among`` are dealt into tiles, and any two tiles
    meet in one task. Members of its largest group have tiles of their own, which don't meet each
    other: a few stray texts beside a huge group cost one comparison per member.
    """

    def tiles(count: Column, shingles: Column) -> Column:
        return F.ceil(F.greatest(count / TILE_ROWS, shingles / TILE_SHINGLES)).cast("int")

    parts = rows.groupBy(among, "part").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    main_n, main_size = F.col("main.n"), F.col("main.size")
    sizes = (
        parts.groupBy(among)
        .agg(F.max(F.struct("n", "size", "part")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size"))
        .where("n > main.n")
        .select(
            among,
            F.col("main.part").alias("main"),
            tiles(main_n, main_size).alias("mains"),
            tiles(F.col("n") - main_n, F.col("size") - main_size).alias("others"),
        )
    )
    is_main, turn = F.col("part") == F.col("main"), F.xxhash64("doc")
    own = F.when(is_main, F.col("others") + F.pmod(turn, "mains")).otherwise(F.pmod(turn, "others")).cast("int")
    last = F.when(is_main, F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1
    return (
        rows.join(sizes, among)
        .withColumn("tile", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), last)))
        .withColumn("low", F.least("tile", "other"))
        .withColumn("high", F.greatest("tile", "other"))
        .drop("main", "mains", "others", "other", "n_shingles")
        .groupBy(among, "low", "high")
        .applyInPandas(_compared, "hub bigint, doc bigint")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents that are copies or near copies of each other.

    Takes any table with ``doc_id`` and ``text``; other columns are ignored. Words are runs
    of anything but white space, with A-Z as a-z. Documents are linked if their sets of
    five-word shingles have a similarity of 0.75 or more; groups follow links.

    Returns per row of ``docs``: doc_id, n_shingles (size of its set), component_id (the
    smallest doc_id of its group) and kept (whether that is its own). A text that is null or
    has no words is linked with nothing; one of fewer than five words has its whole sequence
    as its only shingle. Rows that repeat a doc_id get one row each, and are linked if their
    texts are. A row with a null doc_id is left out, as it can't be named.
    """
    ids = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    sketches = stored(
        ids.mapInArrow(
            _sketches, "doc_id bigint, n_shingles bigint, content binary, signature binary, bands array<bigint>"
        ),
        "sketches",
    )
    # A class goes by its smallest doc_id, or by a hash where that id has several texts.
    classes = stored(
        sketches.where("content IS NOT NULL")
        .groupBy("content")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("doc", F.col("doc_id")),
        "classes",
    )
    texts = ids.select(F.col("doc_id").alias("doc"), "text")
    repeated = stored(classes.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1"), "repeated")
    repeats = not repeated.isEmpty()
    if repeats:
        name = F.when(F.col("n").isNotNull(), F.xxhash64("content")).otherwise(F.col("doc_id"))
        classes = stored(
            classes.join(repeated, "doc_id", "left").select("content", "doc_id", name.alias("doc")), "classes"
        )
        own = ids.join(repeated, "doc_id", "leftsemi").select("doc_id", "text")
        own = own.mapInArrow(_contents, "doc_id bigint, text string, content binary")
        own = stored(own.join(classes, ["doc_id", "content"]).select("doc", "text"), "texts")
        texts = texts.join(repeated, texts.doc == repeated.doc_id, "leftanti").union(own)
    signed = sketches.join(classes, ["doc_id", "content"]).select("doc", "n_shingles", "signature", "bands")
    signed = signed.dropDuplicates(["doc"])
    bands = signed.select("doc", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(bands.join(shared, "band").select("band", "doc", "n"), "bands")
    weights = stored(members.groupBy("doc").agg(F.sum("n").alias("weight")), "weights")
    signatures = stored(signed.join(weights, "doc", "leftsemi").drop("bands"), "signatures")
    # The only time that texts are shuffled; from here on there are the sets of candidates.
    sets = stored(texts.join(weights, "doc", "leftsemi").mapInArrow(_shingles, "doc bigint, shingles binary"), "sets")

    hubs = (
        members.join(weights, "doc")
        .groupBy("band")
        .agg(F.min(F.struct((-F.col("weight")).alias("less"), "doc")).alias("first"))
        .select("band", F.col("first.doc").alias("hub"))
    )
    likely = (
        members.join(hubs, "band")
        .where("doc != hub")
        .select("hub", "doc")
        .distinct()
        .join(signatures.select("doc", "signature"), "doc")
        .join(signatures.select(F.col("doc").alias("hub"), F.col("signature").alias("hub_signature")), "hub")
        .select("hub", "doc", "signature", "hub_signature")
        .mapInArrow(_likely, "hub bigint, doc bigint")
    )
    groups = stored(components(_confirm(stored(likely, "pairs"), sets)), "groups")

    placed = signatures.join(groups, signatures.doc == groups.node, "left").select(
        signatures["*"], F.coalesce("component", "doc").alias("part")
    )
    near = components(_across(members.select("band", "doc").join(placed, "doc"), "band"))
    near = near.select(F.col("node").alias("doc"), F.col("component").alias("cluster"))
    links = _across(placed.join(near, "doc").join(sets, "doc"), "cluster")
    groups = stored(components(groups.union(links)), "groups")
    in_group = classes.join(groups, classes.doc == groups.node, "left").select(
        "content", "doc_id", "doc", F.coalesce("component", "doc").alias("component")
    )
    if repeats:
        hashed = in_group.where("doc != doc_id").select("component").distinct()
        least = in_group.join(hashed, "component", "leftsemi").groupBy("component").agg(F.min("doc_id").alias("least"))
        in_group = in_group.join(least, "component", "left").withColumn("component", F.coalesce("least", "component"))
    in_group = in_group.select("content", "component")
    return sketches.join(in_group, "content", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        (F.coalesce("component", "doc_id") == F.col("doc_id")).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies; one document per group is marked kept."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
