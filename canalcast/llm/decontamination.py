"""Finds documents that hold a benchmark item, exactly or with a few edits.

An item that occurs with at most k edits has at least one untouched piece when it is cut
into k + 1 pieces. All pieces are searched exactly, and each hit is verified with the
bit-parallel edit distance between the whole item and the text around the hit. Items
under 16 bytes are searched exactly and as whole words, since they'd match by chance.

Items are sent to the executors in chunks of bounded size, so a larger benchmark means
more passes over the documents and never a larger broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canalcast.llm.words import byte_blocks, mix

ERROR_RATE = 0.05
PIECE_BYTES = 16
CHUNK_BYTES = 4_000_000
_RESULT = "doc_id long, item_id long, edits long, end_byte long"
_TABLE_BITS = 22
#: Two characters of one word; scripts written without spaces have a word edge at every character.
_JOINED = re.compile(r"[^\W\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]{2}")


def edit_budget(length: int, error_rate: float = ERROR_RATE) -> int:
    """Allowed edits of an item; none for one shorter than ``PIECE_BYTES``."""
    return min(int(length * error_rate), length - 1) if length >= PIECE_BYTES else 0


def pieces(item: bytes, edits: int) -> list[tuple[int, bytes]]:
    """(offset, piece) of ``edits`` + 1 pieces of nearly equal length."""
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(item: bytes, text: bytes) -> tuple[int, int]:
    """(edits, end) of the part of ``text`` that is nearest to ``item`` (bit-parallel, Myers 1999)."""
    places: dict[int, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, score = full, 0, len(item)
    best = (score, 0)
    for end, c in enumerate(text, 1):
        equal = places.get(c, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right, left = down | ~(diagonal | up) & full, up & diagonal
        score += bool(right & last) - bool(left & last)
        right, left = right << 1 & full, left << 1 & full
        up, down = left | ~(diagonal | right) & full, right & diagonal
        if score < best[0]:
            best = (score, end)
    return best


def _next_bytes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and the second eight bytes from each position on, with zeros after the end."""
    values, width = np.concatenate([data, np.zeros(PIECE_BYTES - 1, np.uint8)]).astype(np.uint64), 1
    while width < 8:
        values = values[:-width] | values[width:] << np.uint64(8 * width)
        width *= 2
    return values[:-8], values[8:]


def _keys(first: np.ndarray, second: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` bytes, ``PIECE_BYTES`` at most, that start at each position."""
    first = first & np.uint64((1 << 8 * min(width, 8)) - 1)
    second = second & np.uint64((1 << 8 * max(width - 8, 0)) - 1)
    return mix(first * np.uint64(0x9E3779B97F4A7C15) ^ second)


def _whole_words(raw: bytes, start: int, stop: int, low: int, high: int) -> bool:
    """Whether ``raw[start:stop]`` neither begins nor ends within a word of the text ``raw[low:high]``."""
    item = raw[start:stop].decode()
    before = raw[max(low, start - 4) : start].decode(errors="ignore")[-1:]
    after = raw[stop : min(high, stop + 4)].decode(errors="ignore")[:1]
    return not (_JOINED.fullmatch(before + item[0]) or _JOINED.fullmatch(item[-1] + after))


class _Index:
    """Pieces by a hash of their first ``width`` bytes."""

    def __init__(self, width: int, found: list[tuple[int, int, bytes]]):
        self.width = width
        keyed = [(_keys(*_next_bytes(np.frombuffer(x[2], np.uint8)), width)[0], *x) for x in found]
        keyed.sort(key=lambda x: x[:3])
        self.keys = np.array([x[0] for x in keyed], np.uint64)
        self.pieces = [x[1:] for x in keyed]
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[self.keys >> np.uint64(64 - _TABLE_BITS)] = True

    def hits(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(positions, places in ``pieces`` of the first with the same hash)."""
        keys = _keys(first, second, self.width)
        at = np.flatnonzero(self.table[keys >> np.uint64(64 - _TABLE_BITS)])
        found = np.searchsorted(self.keys, keys[at])
        hit = self.keys[np.minimum(found, len(self.keys) - 1)] == keys[at]
        return at[hit], found[hit]


class _Items:
    """A chunk of benchmark items with their pieces indexed by the first bytes."""

    def __init__(self, items: list[tuple[int, bytes]], error_rate: float):
        self.items = [(item_id, text, edit_budget(len(text), error_rate)) for item_id, text in items]
        by_width: dict[int, list] = {}
        for i, (_, text, edits) in enumerate(self.items):
            cut = pieces(text, edits)
            width = min(PIECE_BYTES, *(len(piece) for _, piece in cut))
            by_width.setdefault(width, []).extend((i, offset, piece) for offset, piece in cut)
        self.indexes = [_Index(width, found) for width, found in sorted(by_width.items())]

    def search(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, item_id, edits, end) for each item in each text of a block."""
        raw, best, ahead = data.tobytes(), {}, _next_bytes(data)
        for index in self.indexes:
            at, first = index.hits(*ahead)
            texts = np.searchsorted(bounds, at, "right") - 1
            for place, p, text in zip(at.tolist(), first.tolist(), texts.tolist()):
                key, start, end = index.keys[p], int(bounds[text]), int(bounds[text + 1])
                while p < len(index.keys) and index.keys[p] == key:
                    i, offset, piece = index.pieces[p]
                    p += 1
                    if best.get((text, i), (1,))[0] == 0 or raw[place : min(place + len(piece), end)] != piece:
                        continue
                    item_id, item, budget = self.items[i]
                    if len(item) < PIECE_BYTES and not _whole_words(raw, place, place + len(item), start, end):
                        continue
                    low = max(start, place - offset - budget)
                    around = raw[low : min(end, place - offset + len(item) + budget)]
                    exact = around.find(item)
                    edits, stop = (0, exact + len(item)) if exact >= 0 else best_match(item, around)
                    if edits <= budget:
                        best[text, i] = min(best.get((text, i), (edits + 1, 0)), (edits, low + stop - start))
        for (text, i), (edits, stop) in best.items():
            yield text, self.items[i][0], edits, stop


def _search(items: list[tuple[int, bytes]], error_rate: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _Items(items, error_rate)
        for batch in batches:
            rows, found = [], []
            for first, data, bounds in byte_blocks(pc.utf8_lower(batch["text"])):
                for text, *match in index.search(data, bounds):
                    rows.append(first + text)
                    found.append(match)
            ids = batch["doc_id"].cast(pa.int64()).take(pa.array(rows, pa.int64()))
            columns = [pa.array(x, pa.int64()) for x in zip(*found)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "item_id", "edits", "end_byte"])

    return search


def _chunks(benchmark: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    items, size = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").distinct().toLocalIterator():
        text = pc.utf8_lower(pa.scalar(row.text)).as_py().encode()
        if len(text) < PIECE_BYTES and not re.search(r"\w", text.decode()):
            continue
        if size + len(text) > CHUNK_BYTES and items:
            yield items
            items, size = [], 0
        items.append((row.item_id, text))
        size += len(text)
    if items:
        yield items


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, edits, end_byte.

    Upper and lower case count as equal; edits are counted in UTF-8 bytes, and an item of n bytes may
    have ``error_rate`` * n of them. ``end_byte`` is where the best match ends in the text.
    Items shorter than 16 bytes are found only as whole words, and not at all without a letter
    or digit. Null texts match nothing. Repeated documents each get their rows; a repeated item gives one.
    """
    docs = docs.select("doc_id", "text")
    found = [docs.mapInArrow(_search(items, error_rate), _RESULT) for items in _chunks(benchmark)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], _RESULT)


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; a null doc_id is kept."""
    held = benchmark_matches(docs, benchmark, error_rate).select(F.col("doc_id").alias("_held")).distinct()
    return docs.join(held, docs["doc_id"] == held["_held"], "left_anti")


def leaked_benchmark_items(spark, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    root = tables_dir.rstrip("/")
    return benchmark_matches(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
