"""Deletes lines that a document has in common with an earlier one, by aligning the two.

Two documents are compared when they have something telling in common:

- a rare line, of any length, that few documents hold. All of these are compared.
- a long line, two neighbouring lines, or the whole text. Any number of documents may hold
  these, so each is compared with the first that does, which has the shared part too. This
  gives one pair for each document and not all pairs.

A short line that many documents hold, such as a heading or a bracket, says nothing alone.
A pair is aligned as patience diff does: lines that are unique in both are matched in
their longest common order, and matches grow over equal neighbours. The aligned lines are
deleted from the later document. Only line hashes are moved for this, no texts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONG_LINE_CHARS = 40
RARE_LINE_DOCS = 20


def _in_common_order(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, sorted by their first places, whose second places also rise."""
    tops: list[int] = []
    ends: list[int] = []
    before = [-1] * len(pairs)
    for i, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        before[i] = ends[pile - 1] if pile else -1
        tops[pile : pile + 1] = [b]
        ends[pile : pile + 1] = [i]
    found, i = [], ends[-1] if ends else -1
    while i >= 0:
        found.append(pairs[i])
        i = before[i]
    return found[::-1]


def aligned_lines(earlier: list[int], later: list[int]) -> list[int]:
    """Places in ``later`` of the lines that patience diff aligns with ``earlier``."""
    in_earlier, in_later = Counter(earlier), Counter(later)
    places = {line: i for i, line in enumerate(earlier) if in_earlier[line] == 1}
    unique = [(i, places[line]) for i, line in enumerate(later) if line in places and in_later[line] == 1]
    matched: dict[int, int] = {}
    anchors = [(-1, -1), *_in_common_order(unique), (len(later), len(earlier))]
    for (i, j), (next_i, next_j) in zip(anchors, anchors[1:]):
        a, b = i + 1, j + 1
        while a < next_i and b < next_j and later[a] == earlier[b]:
            matched[a], a, b = b, a + 1, b + 1
        c, d = next_i - 1, next_j - 1
        while c >= a and d >= b and later[c] == earlier[d]:
            matched[c], c, d = d, c - 1, d - 1
        if next_i < len(later):
            matched[next_i] = next_j
    return sorted(matched)


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        gone = [aligned_lines(a, b) for a, b in zip(batch["first_lines"].to_pylist(), batch["lines"].to_pylist())]
        yield pa.RecordBatch.from_arrays([batch["key"], pa.array(gone, pa.list_(pa.int32()))], ["key", "gone"])


def _line_hash(line: Column, long_line_chars: int) -> Column:
    """A hash whose last two bits are 3 for a long line, 2 for a short one and 0 for a blank one."""
    kind = F.when(F.trim(line) == "", 0).when(F.length(line) >= long_line_chars, 3).otherwise(2)
    return F.xxhash64(line).bitwiseAND(F.lit(-4)).bitwiseOR(kind.cast("long"))


def _telling_parts(hashed: DataFrame) -> DataFrame:
    """(key, part): hashes of a text's lines, neighbouring lines and whole; odd ones tell something in any number of texts."""
    written = hashed.select("key", F.filter("lines", lambda x: x.bitwiseAND(F.lit(3)) != 0).alias("lines"))
    others = F.greatest(F.size("lines") - 1, F.lit(0))
    neighbours = F.zip_with(F.slice("lines", 1, others), F.slice("lines", 2, others), lambda a, b: F.xxhash64(a, b).bitwiseOR(F.lit(1)))
    whole = F.array(F.col("key.text").bitwiseOR(F.lit(1)))
    return written.select("key", F.explode(F.array_distinct(F.concat("lines", neighbours, whole))).alias("part"))


def _pairs(held: DataFrame, rare_line_docs: int) -> DataFrame:
    """(key, first): each document with the earlier ones that it is compared with."""
    parts = held.groupBy("part").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1")
    shared = held.join(parts, "part")
    with_first = shared.where("part % 2 != 0 and key != first").select("key", "first")
    few = shared.where(F.col("n") <= rare_line_docs).groupBy("part").agg(F.sort_array(F.collect_list("key")).alias("keys"))
    few = few.select("keys", F.posexplode("keys").alias("i", "key"))
    with_all = few.select("key", F.explode(F.slice("keys", F.lit(1), F.col("i"))).alias("first"))
    return with_first.union(with_all).distinct()


def delete_aligned_lines(docs: DataFrame, long_line_chars: int = LONG_LINE_CHARS, rare_line_docs: int = RARE_LINE_DOCS) -> DataFrame:
    """``docs`` with ``text`` reduced to the lines that no earlier document compared with it has in
    the same order, and ``lines_deleted``, their number.

    Documents are ordered by doc_id, null first, then by a hash of their text. Identical
    rows count as one document and keep the same lines. Null and empty texts are kept as
    they are; a full copy of an earlier document is left with an empty text. Very long
    texts only cost their line hashes. Other columns are passed on.
    """
    key = F.struct(F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text"))
    lines = F.transform(F.split("text", "\n"), lambda x: _line_hash(x, long_line_chars))
    hashed = docs.where("text != ''").select(key.alias("key"), lines.alias("lines")).dropDuplicates(["key"])
    pairs = _pairs(_telling_parts(hashed), rare_line_docs).join(hashed, "key")
    pairs = pairs.join(hashed.select(F.col("key").alias("first"), F.col("lines").alias("first_lines")), "first")
    schema = "key struct<doc_id:long,text:long>, gone array<int>"
    gone = pairs.select("key", "lines", "first_lines").mapInArrow(_align, schema)
    gone = gone.select(F.col("key.doc_id").alias("_doc"), F.col("key.text").alias("_text"), F.explode("gone").alias("_line"))
    gone = gone.groupBy("_doc", "_text").agg(F.collect_set("_line").alias("_gone"))

    same = docs["doc_id"].eqNullSafe(gone["_doc"]) & (F.xxhash64(docs["text"]) == gone["_text"])
    kept = F.expr("array_join(filter(split(text, '\\n'), (x, i) -> not array_contains(_gone, i)), '\\n')")
    result = docs.join(gone, same, "left")
    return result.select(
        *[F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept).alias("text") if c == "text" else docs[c] for c in docs.columns],
        F.coalesce(F.size("_gone"), F.lit(0)).alias("lines_deleted"),
    )


def documents_without_aligned_lines(spark, tables_dir: str) -> DataFrame:
    """All documents without the lines that they share with an earlier one."""
    return delete_aligned_lines(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"))
