"""Removes passages that occur more than once, at any place in any document.

A passage counts as repeated when a window of ``window`` consecutive words has the
same word sequence as a window that starts elsewhere. Windows are found by doubling:
short windows are counted first, and only those that occur twice are extended to
twice their length, up to the asked one. Longer repeats are chains of repeated
windows, so nothing longer has to be counted.

The first level doesn't count every position. Each full window names one short
window inside it, the one with the smallest hash (the leftmost on a tie). The choice
depends on the words alone, so equal windows name equal short windows at the same
place, and no repeat can be missed.

Documents are dealt into blocks of bounded size. Within a block a hash is sent once,
with its number of occurrences, so a very common passage costs one row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canalcast.llm.words import TextBlock, text_blocks, window_hashes, windows_inside

WINDOW_WORDS = 35
SEED_WORDS = 9
DOCS_PER_BLOCK = 1000
_COUNTED = "block long, hash long, n long"
_RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"


def window_levels(window: int, seed: int) -> list[int]:
    """Window lengths from the seed to the full window, each at most twice the last."""
    levels = [min(seed, window)]
    while levels[-1] < window:
        levels.append(min(2 * levels[-1], window))
    return levels


def _smallest_in_reach(hashes: np.ndarray, reach: int) -> np.ndarray:
    """For each i, the leftmost place of the smallest hash among i .. i + reach - 1."""
    best, span = np.arange(len(hashes)), 1
    while span < reach:
        step = min(span, reach - span)
        left, right = best[:-step], best[step:]
        best = np.where(hashes[right] < hashes[left], right, left)
        span += step
    return best


class _Windows:
    """The full windows of a text block, with their representatives at each level."""

    def __init__(self, block: TextBlock, window: int, seed: int):
        self.words, self.window, self.seed = block.word_hashes(), window, seed
        self.at = np.flatnonzero(windows_inside(block.word_bounds, window))
        if len(self.at):
            seeds = _smallest_in_reach(window_hashes(self.words, seed), window - seed + 1)
            self.anchor = seeds[self.at]

    def starts(self, width: int) -> np.ndarray:
        """Per full window, the start of its part of ``width`` words that holds the seed."""
        last = self.at + self.window - width
        ending_at_seed = np.maximum(self.anchor + self.seed - width, self.at)
        return np.where(self.anchor <= last, self.anchor, np.minimum(ending_at_seed, last))

    def repeated(self, width: int, known: np.ndarray) -> np.ndarray:
        """Which full windows have a part of ``width`` words among the ``known`` (sorted) hashes."""
        hashes = window_hashes(self.words, width)[self.starts(width)]
        if not len(known):
            return np.zeros(len(hashes), bool)
        place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        return known[place] == hashes


def _known(table: pa.Table | None) -> np.ndarray:
    return np.sort(table["hash"].to_numpy().view(np.uint64)) if table is not None else np.zeros(0, np.uint64)


def _count_level(window: int, seed: int, width: int, last: int | None) -> Callable:
    """Hashes of one level in a block of documents, for the windows that the last level kept."""

    def count(docs: pa.Table, kept: pa.Table | None) -> pa.Table:
        known, found = _known(kept), []
        for block in text_blocks(docs["text"]):
            windows = _Windows(block, window, seed)
            if not len(windows.at):
                continue
            starts = windows.starts(width)
            if last is not None:
                starts = starts[windows.repeated(last, known)]
            found.append(window_hashes(windows.words, width)[np.unique(starts)])
        hashes, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
        number = docs["block"][0].as_py() if docs.num_rows else 0
        return pa.table({"block": np.full(len(hashes), number, np.int64), "hash": hashes.view(np.int64), "n": n.astype(np.int64)})

    return count


def _covered(block: TextBlock, window: int, seed: int, known: np.ndarray) -> np.ndarray:
    """Which words of a text block lie in a repeated window."""
    windows = _Windows(block, window, seed)
    change = np.zeros(len(windows.words) + 1, np.int64)
    if len(windows.at):
        hit = windows.at[windows.repeated(window, known)]
        change[hit] += 1
        change[hit + window] -= 1
    return np.cumsum(change)[:-1] > 0


def _remove(window: int, seed: int, with_text: bool) -> Callable:
    def documents(docs: pa.Table, known: np.ndarray) -> Iterator[tuple]:
        for block in text_blocks(docs["text"]):
            gone, data = _covered(block, window, seed, known), block.data.tobytes()
            for i in range(block.n):
                first, end = block.word_bounds[i], block.word_bounds[i + 1]
                words = data[block.bounds[i] : block.bounds[i + 1]].split()
                out = gone[first:end]
                kept = b" ".join(compress(words, ~out) if out.any() else words)
                yield len(words), int(out.sum()), sha256(kept).hexdigest(), kept.decode() if with_text else None

    def remove(docs: pa.Table, repeated: pa.Table) -> pa.Table:
        rows = list(documents(docs, _known(repeated)))
        n_words, n_removed, digest, text = zip(*rows) if rows else ((), (), (), ())
        return pa.table(
            {
                "doc_id": docs["doc_id"].cast(pa.int64()) if docs.num_rows else pa.array([], pa.int64()),
                "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(n_removed, pa.int64()),
                "kept_sha256": pa.array(digest, pa.string()),
                "kept_text": pa.array(text, pa.string()),
            }
        )

    return remove


def _occurring_twice(counted: DataFrame) -> DataFrame:
    """The hashes of each block that occur at least twice in all blocks together."""
    everywhere = F.sum("n").over(Window.partitionBy("hash"))
    return counted.select("block", "hash", everywhere.alias("total")).where("total > 1").drop("total")


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, seed: int = SEED_WORDS, with_text: bool = True
) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its words without those in repeated windows.

    Returns doc_id, n_words, n_removed, kept_sha256 (of the kept words joined by one
    space) and kept_text (null unless ``with_text``). A null or empty text has no words.
    A row that occurs twice repeats itself, so both lose their windows. A text shorter
    than the window loses nothing. Other columns are ignored; no rows give no rows.
    """
    n_blocks = docs.count() // DOCS_PER_BLOCK + 32
    docs = docs.select(
        F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(n_blocks)).alias("block"), "doc_id", "text"
    )
    levels = window_levels(window, seed)
    count = _count_level(window, levels[0], levels[0], None)
    repeated = _occurring_twice(docs.groupBy("block").applyInArrow(lambda block: count(block, None), _COUNTED))
    for last, width in zip(levels, levels[1:]):
        count = _count_level(window, levels[0], width, last)
        blocks = docs.groupBy("block").cogroup(repeated.groupBy("block"))
        repeated = _occurring_twice(blocks.applyInArrow(count, _COUNTED))
    remove = _remove(window, levels[0], with_text)
    return docs.groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(remove, _RESULT)


def unrepeated_documents(spark, tables_dir: str) -> DataFrame:
    """How many words each document loses to repeated passages, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    return remove_repeated_passages(docs, with_text=False).drop("kept_text")
