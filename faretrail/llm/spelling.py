"""Spelling variants: words one edit apart, and the common form behind a rare one.

1. Every letter is hashed to one of eight symbols, so a word becomes a reduced word. Words one
   edit apart have reduced words that are equal or one edit apart.
2. Each reduced word produces its neighbourhood of one edit. Insertions needn't be written out:
   they are the deletions of the longer word, which meets the pair from its side.
3. A join of the neighbourhoods with the reduced vocabulary gives the candidates, and the
   original spellings decide.

Common words cost no more than rare ones here: they are counted before any pair is made.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretrail.llm.components import stored
from faretrail.llm.words import small_batches

#: The letters of words: A to Z in both cases and U+00C0 to U+00FF, here as lower-cased UTF-8.
_WORD = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
_NO_LETTER = re.compile(rb"[^a-z\x80-\xff]")
#: Text that is cut into words at once, in bytes.
BLOCK_BYTES = 1 << 20
SYMBOLS = "abcdefgh"
_LETTERS = "".join(map(chr, (*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100))))
#: Occurrences that a form must have for each one of the word it stands for.
RATIO = 5


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        found, sizes = [], []
        for text in batch.column(1).to_pylist():
            data, words, at = (text or "").encode().lower(), Counter(), 0
            while at < len(data):
                gap = _NO_LETTER.search(data, at + BLOCK_BYTES)
                stop = gap.start() if gap else len(data)
                words.update(_WORD.findall(data, at, stop))
                at = stop
            found.append(words)
            sizes.append(len(words))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0).take(pa.array(np.repeat(np.arange(len(sizes)), sizes))),
                pa.array(chain.from_iterable(found), pa.binary()).cast(pa.string()),
                pa.array(chain.from_iterable(words.values() for words in found), pa.int64()),
            ],
            names=["doc_id", "word", "n"],
        )


def document_words(docs: DataFrame) -> DataFrame:
    """The different words of every whole text: columns doc_id, word and ``n``, its occurrences.

    A word is an unbroken run of A-Z, a-z and U+00C0 to U+00FF, with A-Z as a-z. Takes doc_id
    and text; other columns are ignored. A null text has no words.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_counted, f"doc_id {kind}, word string, n bigint")


def reduced(word: Column) -> Column:
    """``word`` with each letter replaced by its symbol."""
    symbols = "".join(SYMBOLS[ord(letter) % len(SYMBOLS)] for letter in _LETTERS)
    return F.translate(word, _LETTERS, symbols)


def neighbourhood(word: Column) -> Column:
    """A reduced word, all it becomes by a deletion, and by a replacement with a later symbol.

    The other replacements are met from the other word. All are distinct.
    """
    places = F.sequence(F.lit(1), F.length(word))

    def without(place: Column, symbol: Column | str = "") -> Column:
        symbol = F.lit(symbol) if isinstance(symbol, str) else symbol
        return F.concat(F.substring(word, F.lit(1), place - 1), symbol, F.substring(word, place + 1, F.length(word)))

    def replaced(place: Column) -> Column:
        later = F.filter(F.array(*map(F.lit, SYMBOLS)), lambda s: s > F.substring(word, place, F.lit(1)))
        return F.transform(later, lambda s: without(place, s))

    return F.array_distinct(
        F.concat(F.array(word), F.transform(places, lambda place: without(place)), F.flatten(F.transform(places, replaced)))
    )


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of words one inserted, deleted or replaced letter apart, in both directions.

    Takes distinct ``word`` and ``n``; returns word, near, and near_n (the ``n`` of ``near``).
    """
    words = vocabulary.select("word", "n", reduced(F.col("word")).alias("key"))
    others = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "key")
    own = words.select("word", "n", F.col("key").alias("own"), F.explode(neighbourhood(F.col("key"))).alias("key"))
    pairs = own.join(others, "key").where(
        # Words that share a reduced word would meet twice.
        ((F.col("own") != F.col("key")) | (F.col("word") < F.col("near")))
        & (F.levenshtein("word", "near", 1) == 1)
    )
    there = F.struct("word", "near", "near_n")
    back = F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.explode(F.array(there, back)).alias("pair")).select("pair.*")


def roots(forms: DataFrame) -> DataFrame:
    """Where following ``form`` ends for every ``word``: columns word and root.

    Forms must not lead back to their word. Each pass doubles the steps that are behind, so
    the passes grow with the logarithm of the longest chain.
    """
    found = forms.select("word", F.col("form").alias("root"))
    while True:
        found = stored(found, "roots")
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if found.join(further, "root", "leftsemi").isEmpty():
            return found
        found = found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """Group words with the more common spelling that they are one edit away from.

    Takes ``word`` and ``n`` (occurrences) in any number of rows per word, as
    :func:`document_words` gives them; null words are ignored. Words need ``min_length``
    letters and ``min_count`` occurrences in all. Returns per word: word; form, the near word
    with the most occurrences (the first in code-point order of equal ones) if it has at least
    RATIO times as many, else null; root, where following forms ends, the word itself without
    one; n; n_near, the number of near words; and form_n, the occurrences of its form.
    """
    vocabulary = stored(
        words.where(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.sum("n").cast("bigint").alias("n"))
        .where(F.col("n") >= min_count),
        "vocabulary",
    )
    near = (
        near_words(vocabulary)
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    )
    is_form = -F.col("best.less") >= RATIO * F.col("n")
    joined = stored(
        vocabulary.join(near, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(is_form, -F.col("best.less")).alias("form_n"),
        ),
        "forms",
    )
    return joined.join(roots(joined.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
