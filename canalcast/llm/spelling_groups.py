"""Spelling variants: words one edit apart, found by probing edits against Bloom filters.

Every word of the vocabulary is edited in all ways that can lead to another word: one
letter left out, or one replaced by a later letter (the opposite edits start at the other
word). The edits are probed in numpy against Bloom filters of the whole vocabulary, one for
each word length, which are broadcast. Only edits that a filter lets through are written out
and joined with the vocabulary, which removes those that are no words.

The filters have a fixed largest size. A vocabulary beyond it makes them less selective, so
more edits reach the join, but none is lost. In a filter, all bits of a word lie in one
64-bit block, so a probe reads memory once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canalcast.llm.words import mix
from canalcast.session import checkpoint_root

MIN_LENGTH = 5
MIN_COUNT = 3
#: How many times more often than a word its form must occur.
FORM_RATIO = 2
FILTER_BITS = 24
MAX_FILTER_BYTES = 32 << 20
#: Words of this length or more share a filter.
LONG_WORD = 64
_RUN = re.compile("[a-zÀ-ÿ]+")
_GAP = re.compile("[^a-zÀ-ÿ]")
_SLICE_CHARS = 1 << 20
_COUNTED_WORDS = 200_000
_PROBES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_LETTERS = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_HALF, _LOW = np.uint64(32), np.uint64(0xFFFFFFFF)


def _slices(text: str) -> Iterator[str]:
    """A text in pieces of bounded size that cut no word."""
    at = 0
    while at < len(text):
        gap = _GAP.search(text, at + _SLICE_CHARS)
        end = gap.start() if gap else len(text)
        yield text[at:end]
        at = end


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): how often each word occurs in ``docs`` (text).

    Words are the longest runs of A-Z, a-z and the letters from À to ÿ, with A-Z in lower
    case. Tasks count their own words first, so a frequent word sends few rows.
    """

    def table(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"].cast(pa.large_binary()):
                for piece in _slices((text.as_py() or b"").lower().decode()):
                    counts.update(_RUN.findall(piece))
                if len(counts) > _COUNTED_WORDS:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class WordFilters(NamedTuple):
    """Bloom filters by word length: ``blocks`` holds all, that of length i from ``starts[i]``."""

    blocks: np.ndarray
    starts: np.ndarray
    letters: np.ndarray

    def holds(self, raw: np.ndarray, length: int) -> np.ndarray:
        """Which words of ``length``, given by their sums, may be in the vocabulary."""
        shard = min(length, LONG_WORD)
        block, mask = _place(raw, length, int(self.starts[shard + 1] - self.starts[shard]))
        return (self.blocks[int(self.starts[shard]) + block] & mask) == mask

    def has_length(self, length: int) -> bool:
        shard = min(length, LONG_WORD)
        return bool(self.starts[shard + 1] > self.starts[shard])


def _place(raw: np.ndarray, length: int, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each word in a filter of ``blocks``, and the five bits it sets there."""
    h = mix(raw + np.uint64(length))
    mask = np.uint64(1) << (h & np.uint64(63))
    for shift in (6, 12, 18, 24):
        mask |= np.uint64(1) << (h >> np.uint64(shift) & np.uint64(63))
    return ((h >> _HALF) * np.uint64(blocks) >> _HALF).astype(np.int64), mask


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(rows, letters, powers) of the words of each length; letters has one row for each word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        for some in np.array_split(rows, -(-len(rows) * int(length) // _PROBES)):
            joined = "".join(words[i] for i in some)
            letters = np.frombuffer(joined.encode("utf-32-le"), np.uint32).reshape(len(some), length)
            powers = np.full(length + 1, _BASE, np.uint64)
            powers[0] = 1
            yield some, letters, np.cumprod(powers)


def word_filters(vocabulary: DataFrame, max_bytes: int = MAX_FILTER_BYTES) -> WordFilters:
    """Bloom filters of all words of ``vocabulary`` (word), ``max_bytes`` at most together."""
    shard = F.least(F.length("word"), F.lit(LONG_WORD)).alias("shard")
    sizes = dict(vocabulary.groupBy(shard).count().collect())  # a row for each length
    bits = min(FILTER_BITS, max_bytes * 8 / max(1, sum(sizes.values())))
    blocks = np.array([int(sizes.get(i, 0) * bits) // 64 + (i in sizes) for i in range(LONG_WORD + 1)])
    starts = np.concatenate([[0], np.cumsum(blocks)])

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters, powers in _by_length(batch["word"].to_pylist()):
                length = letters.shape[1]
                raw = (_LETTERS[letters] * powers[:-1]).sum(axis=1, dtype=np.uint64)
                block, mask = _place(raw, length, int(blocks[min(length, LONG_WORD)]))
                block += starts[min(length, LONG_WORD)]
                yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(mask.view(np.int64))], ["block", "mask"])

    filled = vocabulary.select("word").mapInArrow(set_bits, "block long, mask long").groupBy("block").agg(F.bit_or("mask").alias("mask")).toArrow()
    held = np.zeros(int(starts[-1]), np.uint64)
    held[filled["block"].to_numpy()] = filled["mask"].to_numpy().view(np.uint64)
    letters = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).where("letter != ''").distinct().collect()
    return WordFilters(held, starts, np.array(sorted(ord(r.letter) for r in letters), np.uint32))


def likely_edits(words: list[str], filters: WordFilters) -> Iterator[tuple[np.ndarray, list[str]]]:
    """(rows of ``words``, other words) one edit apart, as far as the filters can tell.

    Of two words that are one edit apart, only the longer gives the shorter, or the one
    with the earlier letter gives the one with the later letter.
    """
    inverse = np.uint64(pow(_BASE, -1, 2**64))
    for rows, letters, powers in _by_length(words):
        length = letters.shape[1]
        terms = _LETTERS[letters] * powers[:-1]
        sums = np.cumsum(terms, axis=1, dtype=np.uint64)
        if length > 1 and filters.has_length(length - 1):
            shorter = sums - terms + (sums[:, -1:] - sums) * inverse
            first_of_run = np.ones(letters.shape, bool)  # leaving out any letter of "ll" gives the same word
            first_of_run[:, 1:] = letters[:, 1:] != letters[:, :-1]
            word, at = np.nonzero(filters.holds(shorter, length - 1) & first_of_run)
            yield rows[word], [words[r][:i] + words[r][i + 1 :] for r, i in zip(rows[word].tolist(), at.tolist())]
        others = sums[:, -1:] - terms
        for letter in filters.letters:
            word, at = np.nonzero(letters < letter)
            hit = filters.holds(others[word, at] + _LETTERS[letter] * powers[at], length)
            word, at, new = word[hit], at[hit], chr(letter)
            yield rows[word], [words[r][:i] + new + words[r][i + 1 :] for r, i in zip(rows[word].tolist(), at.tolist())]


def near_words(vocabulary: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """(word, n, other, other_n): each pair of words of ``vocabulary`` (word, n) that are one edit apart, once."""
    filters = vocabulary.sparkSession.sparkContext.broadcast(word_filters(vocabulary, max_filter_bytes))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, others in likely_edits(batch["word"].to_pylist(), filters.value):
                if others:
                    found = batch.take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays([found["word"], found["n"], pa.array(others, pa.string())], ["word", "n", "other"])

    likely = vocabulary.select("word", "n").mapInArrow(probe, "word string, n long, other string")
    known = vocabulary.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    return likely.join(known, "other").select("word", "n", "other", "other_n")


def spelling_forms(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = FORM_RATIO,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """The usual form of each word of ``docs`` (text) that may be a spelling variant.

    Words have ``min_length`` letters and ``min_count`` occurrences or more. Returns word,
    form, root, n (occurrences), n_near (words one edit apart) and form_n. ``form`` is the
    most frequent of the near words (ties: the first in code-point order) if it occurs at
    least ``ratio`` times as often, else null; ``root`` is where following forms ends. Null
    and empty texts have no words. A row that occurs twice counts twice. Other columns are
    ignored; no rows give no words.
    """
    checkpoint_root(docs.sparkSession)
    usual = (F.length("word") >= min_length) & (F.col("n") >= min_count)
    vocabulary = word_counts(docs).where(usual).checkpoint()
    pair = [F.col(c) for c in ("word", "n", "other", "other_n")]
    names = ("word", "n", "other", "other_n")
    both = F.array(*(F.struct(*(c.alias(name) for c, name in zip(order, names))) for order in (pair, pair[2:] + pair[:2])))
    near = near_words(vocabulary, max_filter_bytes).select(F.inline(both)).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best")
    )
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    known = vocabulary.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.other")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, -F.col("best.rank")).alias("form_n"),
    ).checkpoint()
    return known.join(_roots(known), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(known: DataFrame) -> DataFrame:
    """(word, root) of every word that has a form. Each pass doubles the steps taken; forms
    grow in frequency, so few passes are needed."""
    roots = known.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        roots = moved.select("word", "root")
        if moved.where("next is not null").isEmpty():
            return roots
