"""Finds personal data in texts: by pattern, and by a tagger trained on labelled spans.

Patterns find e-mail and IP addresses, card and phone numbers in their usual forms. The
tagger, a character-level network, learns from labelled spans and adds what looks alike
but breaks a pattern. It reads overlapping windows around every digit and ``@``, which
all these kinds contain; the windows' scores are averaged, weighted by the distance from
the window's edge, and each connected stretch of text is decoded once as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canalcast.llm.char_tagger import PADDING, WINDOW, CharTagger, char_classes

KINDS = ["email", "ip", "card", "phone"]
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
TRAIN_WINDOWS = 1500
_MARK = re.compile("[0-9@]")
_STRIDE = WINDOW // 2
Span = tuple[int, int, str]


def luhn_valid(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _holds(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in found.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn_valid(digits)
    return kind != "phone" or 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind) of all pattern matches, in order of start and then of ``KINDS``."""
    found = []
    if _MARK.search(text):
        for rank, (kind, pattern) in enumerate(PATTERNS.items()):
            if kind != "email" or "@" in text:
                found += [(m.start(), rank, m.end(), kind) for m in pattern.finditer(text) if _holds(kind, m[0])]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _stretches(text: str) -> Iterator[tuple[int, int]]:
    """The parts of a text within half a window of a digit or ``@``."""
    start = end = None
    for m in _MARK.finditer(text):
        low, high = max(0, m.start() - _STRIDE), min(len(text), m.end() + _STRIDE)
        if start is None:
            start, end = low, high
        elif low <= end:
            end = high
        else:
            yield start, end
            start, end = low, high
    if start is not None:
        yield start, end


def _windows(text: str) -> Iterator[tuple[int, int, np.ndarray]]:
    """(start of the stretch, place of the window, classes) for overlapping windows."""
    for start, end in _stretches(text):
        classes = char_classes(text[start:end])
        for at in range(0, max(1, len(classes) - _STRIDE), _STRIDE):
            window = np.full(WINDOW, PADDING)
            part = classes[at : at + WINDOW]
            window[: len(part)] = part
            yield start, at, window


def _tags(spans: list[Span], start: int) -> np.ndarray:
    tags = np.zeros(WINDOW, np.int64)
    for low, high, kind in spans:
        first = 1 + 2 * KINDS.index(kind)
        tags[max(0, low - start) : max(0, high - start)] = first + 1
        if 0 <= low - start < WINDOW:
            tags[low - start] = first
    return tags


def _labelled_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        classes, tags = [], []
        for text in batch["text"]:
            text = text.as_py() or ""
            spans = pattern_spans(text)
            for start, at, window in _windows(text):
                classes.append(window.astype(np.uint8).tobytes())
                tags.append(_tags(spans, start + at).astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(classes, pa.binary()), pa.array(tags, pa.binary())], ["classes", "tags"])


def train_tagger(docs: DataFrame, windows: int = TRAIN_WINDOWS) -> CharTagger | None:
    """A tagger that learnt from at most ``windows`` windows of text labelled by the patterns.

    Repeated windows count once. None if no text has a digit or ``@``.
    """
    rows = docs.select("text").mapInArrow(_labelled_windows, "classes binary, tags binary").distinct()
    rows = rows.orderBy(F.xxhash64("classes"), "classes", "tags").limit(windows).collect()
    if not rows:
        return None
    classes, tags = (np.stack([np.frombuffer(r[i], np.uint8) for r in rows]).astype(np.int64) for i in (0, 1))
    tagger = CharTagger(1 + 2 * len(KINDS))
    tagger.train(classes, tags)
    return tagger


def _decode(tagger: CharTagger, texts: list[str]) -> list[list[Span]]:
    """The tagger's spans in each text, from all its windows together."""
    found: list[list[Span]] = [[] for _ in texts]
    windows = [(i, *w) for i, text in enumerate(texts) for w in _windows(text)]
    weight = (np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1]) + 1.0)[:, None]
    stretch: dict[tuple[int, int], list[tuple[int, np.ndarray]]] = {}
    for first in range(0, len(windows), 256):
        part = windows[first : first + 256]
        for (i, start, at, _), scores in zip(part, tagger.emissions(np.stack([w[3] for w in part]))):
            stretch.setdefault((i, start), []).append((at, scores))
    ends = {(i, start): end for i in {w[0] for w in windows} for start, end in _stretches(texts[i])}
    for (i, start), parts in stretch.items():
        length = ends[i, start] - start
        total, weights = np.zeros((length + WINDOW, parts[0][1].shape[1])), np.zeros((length + WINDOW, 1))
        for at, scores in parts:
            total[at : at + WINDOW] += weight * scores
            weights[at : at + WINDOW] += weight
        tags = tagger.best_path(total[:length] / weights[:length])
        low = 0
        while low < length:
            high, tag = low + 1, tags[low]
            if tag:
                inside = tag + tag % 2
                while high < length and tags[high] == inside:
                    high += 1
                found[i].append((start + low, start + high, KINDS[(tag - 1) // 2]))
            low = high
    return found


def _added(text: str, base: list[Span], more: list[Span]) -> list[Span]:
    """Pattern spans, and those of the tagger that touch none of them and hold enough digits or an ``@``.

    The tagger's spans are widened to whole numbers.
    """
    kept = list(base)
    for start, end, kind in more:
        while start and text[start].isdigit() and text[start - 1].isdigit():
            start -= 1
        while end < len(text) and text[end].isdigit() and text[end - 1].isdigit():
            end += 1
        part = text[start:end]
        enough = "@" in part if kind == "email" else sum(map(str.isdigit, part)) >= 6
        if enough and all(end <= low or high <= start for low, high, _ in kept):
            kept.append((start, end, kind))
    return sorted(kept, key=lambda s: (s[0], KINDS.index(s[2])))


def find_personal_data(docs: DataFrame, tagger: CharTagger | None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): how many spans of each kind the patterns find, a digest
    of them, and ``spans``, which adds those of the tagger.

    Spans are written as kind:start:end in characters, end exclusive, joined by commas.
    A null or empty text has none. Repeated rows give repeated results; other columns are ignored.
    """
    counts = [f"n_{kind}" for kind in KINDS]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, max(1, batch.num_rows), 500):
                part = batch.slice(first, 500)
                texts = [t.as_py() or "" for t in part["text"]]
                base = [pattern_spans(text) for text in texts]
                more = _decode(tagger, texts) if tagger else [[] for _ in texts]
                columns = [[sum(s[2] == kind for s in spans) for spans in base] for kind in KINDS]
                digests = [sha256(written(spans).encode()).hexdigest() for spans in base]
                spans = [written(_added(*x)) for x in zip(texts, base, more)]
                arrays = [part["doc_id"].cast(pa.int64()), *[pa.array(c, pa.int64()) for c in columns]]
                arrays += [pa.array(digests, pa.string()), pa.array(spans, pa.string())]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", *counts, "base_sha256", "spans"])

    schema = f"doc_id long, {', '.join(f'{c} long' for c in counts)}, base_sha256 string, spans string"
    return docs.select("doc_id", "text").mapInArrow(find, schema)


def personal_data_in_documents(spark, tables_dir: str) -> DataFrame:
    """Personal data in every document, with a tagger trained on a bounded part of the same texts."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    return find_personal_data(docs, train_tagger(docs))
