"""Packs tokenised documents into training sequences with little padding.

A document is cut into full sequences, one piece of a multiple of ``STEP_TOKENS`` and a
shorter end. Packing these is a cutting-stock problem over their lengths, of which there
are few whatever the number of documents, and the short ends fill what others leave free.
Its linear program is solved by column generation: a pattern is a
set of lengths that fill a sequence, and a knapsack by dynamic programming prices the
next pattern. Pattern counts are rounded down, the few pieces left over are packed best-fit,
and each pattern's places are given to the documents of a length by their rank.

A sequence whose length is a power of two needs no padding, so patterns may also fill
such a shorter sequence exactly.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from canalcast.session import checkpoint_root

SEQUENCE_TOKENS = 1024
STEP_TOKENS = 16
END_ID = 0
RANK_GROUP_ROWS = 2000
GAP = 0.001
#: Texts encoded at once. An encoding takes some hundred bytes for each token until its ids are taken.
BATCH_TEXTS = 16
#: Bytes of text in which repeated words are looked for at once.
GROUP_BYTES = 4 << 20
#: Words, and their greatest length, whose ids a worker remembers from one group to the next.
KNOWN_PARTS = 200_000
KNOWN_LENGTH = 32
_END = END_ID.to_bytes(4, "little")
_LETTER = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
#: Last byte but one of every white-space character beyond ASCII in UTF-8, and of some other characters.
_IN_WHITE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])
_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
_PLACED = f"{_PIECES}, sequence_id long, offset long"


@lru_cache(maxsize=2)
def load_tokenizer(tokenizer_file: str) -> Tokenizer:
    """The tokenizer of a JSON file, loaded once for each worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark gives every core a task of its own
    return Tokenizer.from_file(tokenizer_file)


@lru_cache(maxsize=2)
def _known_parts(tokenizer_file: str) -> dict[str, bytes]:
    """Short parts of texts with their ids, at most ``KNOWN_PARTS``, kept for each worker."""
    return {}


def _cuts(texts: pa.LargeStringArray, offsets: np.ndarray, data: np.ndarray, tokenizer: Tokenizer) -> np.ndarray:
    """Places in the bytes ``data`` where parts of ``texts`` start that can be encoded on their own.

    Byte-level pre-tokenization looks at nothing before the word it reads. It always ends one between
    a letter and a digit or sign, and before white space that follows anything else. Texts with an
    added token stay whole, and so do all texts if the tokenizer works in another way.
    """
    cut = np.zeros(len(data) + 1, bool)
    way = tokenizer.pre_tokenizer
    by_words = isinstance(way, pre_tokenizers.ByteLevel) and way.use_regex and not way.add_prefix_space
    if by_words and tokenizer.normalizer is None and tokenizer.truncation is None:
        ascii_, letter, space = data < 128, _LETTER[data], (data == ord(" ")) | (data == ord("\n"))
        black = ascii_ & (data > ord(" "))
        black[1:] |= ~ascii_[1:] & ~_IN_WHITE[data[:-1]]
        cut[1:-1] = letter[:-1] & ~letter[1:] & ascii_[1:] | black[:-1] & space[1:]
        for token in tokenizer.get_added_tokens_decoder().values():
            for row in np.flatnonzero(pc.match_substring(texts, token.content)):
                cut[offsets[row] : offsets[row + 1]] = False
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


def _part_ids(parts: list[str], tokenizer_file: str) -> list[bytes]:
    """Ids of different ``parts`` as little-endian 32-bit numbers, looked up where they are known."""
    tokenizer, known = load_tokenizer(tokenizer_file), _known_parts(tokenizer_file)
    ids = list(map(known.get, parts))
    new = [place for place, own in enumerate(ids) if own is None]
    for at in range(0, len(new), BATCH_TEXTS):
        places = new[at : at + BATCH_TEXTS]
        for place, found in zip(places, tokenizer.encode_batch_fast([parts[i] for i in places], add_special_tokens=False)):
            ids[place] = np.array(found.ids, "<u4").tobytes()
    if len(known) + len(new) > KNOWN_PARTS:  # start again with the words in use
        known.clear()
        new = range(min(len(parts), KNOWN_PARTS))
    known.update((parts[i], ids[i]) for i in new if len(parts[i]) <= KNOWN_LENGTH)
    return ids


def _encode(texts: pa.LargeStringArray, tokenizer_file: str) -> Iterator[np.ndarray]:
    """Ids of each text and ``END_ID``; parts that occur several times are encoded once."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
    content = pa.py_buffer(texts.buffers()[2] or b"")[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    starts = _cuts(texts, offsets, np.frombuffer(content, np.uint8), load_tokenizer(tokenizer_file))
    bounds = pa.py_buffer(np.append(starts, offsets[-1]))
    parts = pa.LargeStringArray.from_buffers(len(starts), bounds, content).dictionary_encode()
    different = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
    ids = pa.array(_part_ids(different, tokenizer_file), pa.large_binary()).take(parts.indices)
    ends = np.frombuffer(ids.buffers()[1], np.int64)[np.searchsorted(starts, offsets)]
    for start, end in zip(ends[:-1], ends[1:]):
        yield np.frombuffer(ids.buffers()[2][start:end].to_pybytes() + _END, "<u4")


def token_ids(texts: pa.Array, tokenizer_file: str) -> Iterator[np.ndarray]:
    """Ids of each text and ``END_ID``, as little-endian 32-bit numbers; a null text counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    before = np.cumsum(pc.binary_length(texts).to_numpy()) // GROUP_BYTES
    groups = np.flatnonzero(np.diff(before, prepend=-1))
    for start, end in zip(groups, [*groups[1:], len(texts)]):
        yield from _encode(texts.slice(start, end - start), tokenizer_file)


def piece_starts(tokens: int, size: int = SEQUENCE_TOKENS, step: int = STEP_TOKENS) -> list[int]:
    """Where the pieces of a document of ``tokens`` ids start."""
    starts = list(range(0, tokens, size))
    end = tokens - tokens % step
    return starts if end in starts or end == tokens else [*starts, end]


def _cut(tokenizer_file: str, size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, pieces = [], []
            for row, ids in enumerate(token_ids(batch["text"], tokenizer_file)):
                starts = piece_starts(len(ids), size)
                for start, end in zip(starts, [*starts[1:], len(ids)]):
                    piece = ids[start:end]
                    rows.append(row)
                    pieces.append((start, len(piece), crc32(piece.tobytes()), len(ids)))
            doc_ids = batch["doc_id"].cast(pa.int64()).take(pa.array(rows, pa.int64()))
            columns = np.array(pieces, np.int64).reshape(-1, 4).T
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays([doc_ids, *map(pa.array, columns)], names)

    return cut


def _best_patterns(lengths: np.ndarray, values: np.ndarray, size: int) -> Iterator[tuple[int, list[int]]]:
    """(cost, places in ``lengths``) of the most valuable content of each allowed sequence length."""
    worth = np.full(size + 1, -np.inf)
    worth[0], last = 0, np.zeros(size + 1, np.int64)
    for fill in range(int(lengths[0]), size + 1):
        fits = np.searchsorted(lengths, fill, "right")
        options = worth[fill - lengths[:fits]] + values[:fits]
        last[fill] = best = int(np.argmax(options))
        worth[fill] = options[best]
    fills = {1 << k: 1 << k for k in range(size.bit_length()) if 1 << k <= size}
    fills[int(np.argmax(worth))] = size
    for fill, cost in fills.items():
        if np.isfinite(worth[fill]) and fill:
            content = []
            while fill:
                content.append(int(last[fill]))
                fill -= int(lengths[last[fill]])
            yield cost, content


def cutting_stock(demand: dict[int, int], size: int = SEQUENCE_TOKENS, gap: float = GAP) -> list[tuple[int, list[int]]]:
    """(how many, piece lengths) of sequences that hold ``demand`` pieces of each length.

    Columns are generated until the linear program is within ``gap`` of its bound.
    """
    if not demand:
        return []
    lengths = np.array(sorted(demand), np.int64)
    need = np.array([demand[n] for n in lengths], float)
    columns = [[i] * int(size // n) for i, n in enumerate(lengths)]
    costs = np.full(len(lengths), float(size))
    inverse = np.diag([1 / len(c) for c in columns])
    amounts = inverse @ need
    for step in range(20 * len(lengths)):
        prices = costs @ inverse
        found = max(_best_patterns(lengths, prices, size), key=lambda p: prices[p[1]].sum() / p[0])
        cost, content = found
        value = prices[content].sum()
        if value <= cost * (1 + gap):
            break
        column = np.bincount(content, minlength=len(lengths)).astype(float)
        change = inverse @ column
        rising = change > 1e-9
        ratios = np.where(rising, amounts / np.where(rising, change, 1), np.inf)
        out = int(np.argmin(ratios))
        columns[out], costs[out] = content, cost
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        if step % 200 == 199:
            inverse = np.linalg.inv(np.array([np.bincount(c, minlength=len(lengths)) for c in columns], float).T)
        amounts = np.maximum(inverse @ need, 0)

    left, patterns = Counter(demand), []
    for amount, content in zip(amounts, columns):
        pieces = Counter(int(lengths[i]) for i in content)
        count = min(int(amount + 1e-6), *(left[n] // k for n, k in pieces.items()))
        if count > 0:
            patterns.append((count, sorted(pieces.elements(), reverse=True)))
            left.subtract({n: k * count for n, k in pieces.items()})
    rest: list[tuple[int, list[int]]] = []
    for n in sorted(left.elements(), reverse=True):
        place = min((i for i, (free, _) in enumerate(rest) if free >= n), key=lambda i: rest[i][0], default=None)
        if place is None:
            rest.append((size - n, [n]))
        else:
            rest[place] = (rest[place][0] - n, [*rest[place][1], n])
    return patterns + [(1, content) for _, content in rest]


def _places(patterns: list[tuple[int, list[int]]]) -> dict[int, np.ndarray]:
    """Per length, rows (first rank, first sequence, pieces in one sequence, offset of the first)."""
    places: dict[int, list[tuple[int, int, int, int]]] = {}
    ranks: Counter[int] = Counter()
    sequence = 0
    for count, content in patterns:
        offset = 0
        for length, k in Counter(content).items():
            places.setdefault(length, []).append((ranks[length], sequence, k, offset))
            ranks[length] += count * k
            offset += length * k
        sequence += count
    return {length: np.array(rows, np.int64) for length, rows in places.items()}


def _place(places: dict[int, np.ndarray]):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch["length"].to_numpy(), batch["rank"].to_numpy()
            sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
            for length in np.unique(lengths):
                own = lengths == length
                table = places[int(length)]
                first, sequence, k, offset = table[np.searchsorted(table[:, 0], ranks[own], "right") - 1].T
                sequences[own] = sequence + (ranks[own] - first) // k
                offsets[own] = offset + (ranks[own] - first) % k * length
            columns = [*batch.columns[:5], pa.array(sequences), pa.array(offsets)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:5], "sequence_id", "offset"])

    return place


def _ranked(pieces: DataFrame, total: int) -> DataFrame:
    """Pieces with their rank among those of their length, counted in groups of bounded size."""
    group = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(total // RANK_GROUP_ROWS + 1))
    pieces = pieces.withColumn("group", group)
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    groups = pieces.groupBy("length", "group").agg(F.count("*").alias("n"))
    groups = groups.select("length", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "group").orderBy("doc_id", "start", "ids_crc32")) - 1
    ranked = pieces.withColumn("within", within).join(groups, ["length", "group"])
    return ranked.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("before") + F.col("within")).alias("rank"))


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document: where it starts, its length, a checksum of its ids,
    the document's number of ids, and its sequence and offset there.

    A document's ids end with id 0; a null or empty text has only that. Pieces follow each
    other without gaps in their sequence. Repeated rows are packed once each. Other columns
    are ignored; no documents give no rows.
    """
    checkpoint_root(docs.sparkSession)
    pieces = docs.select("doc_id", "text").mapInArrow(_cut(tokenizer_file, size), _PIECES).checkpoint()
    # At most size / STEP_TOKENS + STEP_TOKENS rows reach the driver here: one for each length.
    demand = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = _places(cutting_stock(demand, size))
    return _ranked(pieces, sum(demand.values())).mapInArrow(_place(places), _PLACED)


def packed_documents(spark, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
