"""Exact similarity join of documents as sets of word n-grams, grouped into components.

Two sets with Jaccard similarity of at least ``threshold`` differ in at most H tokens,
where H follows from their sizes. The token universe is hashed into segments, more
segments than H differences can all touch, so at least one segment is the same in both
sets (or differs by one token, where a segment is allowed that). Sets are therefore
matched on whole segments:

- Sizes are cut into bands. A set is indexed for its own band and, if a smaller partner
  can be there, for the band below.
- A segment is indexed by its exact tokens, or by its tokens and all variants with one
  token deleted, which takes half as many segments. A cost model chooses for each band.
- Empty segments match by chance. So there are spare segments: a set with no more empty
  ones than that must share another and leaves the empty ones out of the index.

Equal sets are merged first. The sets that share index entries meet at the smallest of them,
their hub. A group of bounded size is compared by one task, which skips pairs that are
connected already or have too little in common by a count of hashed tokens. The sets of a
larger group are compared exactly with the hub. From the differences to the hub follows which
of them are similar to each other, so such a group is never expanded into all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import exp
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canalcast.llm.components import connected_components
from canalcast.llm.words import mix, text_blocks, window_hashes
from canalcast.session import checkpoint_root

SHINGLE_WORDS = 3
THRESHOLD_PERCENT = 90
CHANCE_MATCH_COST = 500.0
ENTRIES_PER_DOC = 200
#: Groups with more sets or tokens than this are not compared by one task.
GROUP_SETS, GROUP_TOKENS = 2000, 4_000_000
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def shingle_sets(column, words: int) -> Iterator[np.ndarray]:
    """The distinct word n-grams of each text, as sorted hashes; A-Z count as lower case.

    A text with fewer words than ``words`` has its whole sequence as its only n-gram, and
    a text without words has none.
    """
    for block in text_blocks(column, lower=True):
        hashes = block.word_hashes()
        shingles = window_hashes(hashes, words)
        for first, end in zip(block.word_bounds[:-1], block.word_bounds[1:]):
            if end - first >= words:
                yield np.unique(shingles[first : end - words + 1])
            else:
                yield window_hashes(hashes[first:end], end - first) if end > first else hashes[:0]


@lru_cache(maxsize=4096)
def size_band(size: int, percent: int) -> tuple[int, int, int]:
    """(number, smallest, largest) of the band of set sizes that ``size`` falls in."""
    number, low = 0, 1
    while True:
        high = low
        for _ in range(2):
            high = high * 100 // percent
        if size <= high:
            return number, low, high
        number, low = number + 1, high + 1


class Segments(NamedTuple):
    """How a band of sets is cut: ``count`` segments, each with one deletion allowed or none.

    Similar sets agree on more than ``poor`` segments.
    """

    count: int
    deletion: bool
    poor: int


@lru_cache(maxsize=4096)
def allocate_segments(smallest: int, largest: int, percent: int) -> Segments | None:
    """The cheapest segments for pairs whose smaller set has ``smallest`` to ``largest`` tokens.

    None if such sets can only be similar when they are equal.
    """
    differences = (largest + largest * 100 // percent) * (100 - percent) // (100 + percent)
    if not differences:
        return None

    def cost(segments: Segments) -> float:
        tokens = smallest / segments.count
        entries = segments.count * (1 + tokens * segments.deletion)
        expected = segments.count * exp(-tokens) * (1 + tokens * segments.deletion)
        chance, term = 1.0, exp(-expected)
        for k in range(segments.poor + 1):
            chance -= term
            term *= expected / (k + 1)
        return entries + CHANCE_MATCH_COST * max(chance, 0.0)

    spare = sorted({int(1.4**k) - 1 for k in range(30) if 1.4**k <= 2 * differences + 8})
    options = [Segments(differences // (1 + d) + 1 + poor, bool(d), poor) for d in (0, 1) for poor in spare]
    return min(options, key=cost)


def segment_signatures(tokens: np.ndarray, percent: int) -> np.ndarray:
    """The index entries of one set; none if only an equal set can be similar enough."""
    found = [tokens[:0]]
    number, low, _ = size_band(len(tokens), percent)
    below = size_band(low - 1, percent) if low > 1 else None
    for band in (size_band(len(tokens), percent), below):
        if band is None or len(tokens) > band[2] * 100 // percent:
            continue
        segments = allocate_segments(band[1], band[2], percent)
        if segments is None:
            continue
        place = (((tokens >> _HALF) * np.uint64(segments.count)) >> _HALF).astype(np.int64)
        mixed = mix(tokens)
        low_sum = np.bincount(place, (mixed & _LOW).astype(float), segments.count).astype(np.uint64)
        high_sum = np.bincount(place, (mixed >> _HALF).astype(float), segments.count).astype(np.uint64)
        sums = low_sum + (high_sum << _HALF)
        held = np.bincount(place, minlength=segments.count)
        label = (np.arange(segments.count, dtype=np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        label += np.uint64((band[0] + 1) * 0x632BE59BD9B4E019 % 2**64)
        empty = (held <= segments.deletion).sum() > segments.poor
        found.append(mix(sums + label)[(held > 0) | empty])
        if segments.deletion:
            fewer = mix(sums[place] - mixed + label[place])
            found.append(fewer[(held[place] > 1) | empty])
    return np.unique(np.concatenate(found))


def _set_keys(words: int):
    """The size and two hashes of each text's set; equal sets have equal ones."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for tokens in shingle_sets(batch["text"], words):
                rows.append((len(tokens), mix(tokens).sum(dtype=np.uint64), mix(tokens + _LOW).sum(dtype=np.uint64)))
            sizes, first, second = np.array(rows, np.uint64).reshape(-1, 3).view(np.int64).T
            columns = [batch["doc_id"].cast(pa.int64()), *(pa.array(x) for x in (sizes, first, second))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "key_a", "key_b"])

    return keys


def _index(words: int, percent: int, bits: int):
    """The index entries of each text's set, as hashes of ``bits`` bits."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = [segment_signatures(t, percent) if len(t) else t for t in shingle_sets(batch["text"], words)]
            ids = np.repeat(np.arange(len(entries)), [len(e) for e in entries])
            values = np.concatenate([np.zeros(0, np.uint64), *entries]) >> np.uint64(64 - bits)
            ids = batch["doc_id"].cast(pa.int64()).take(pa.array(ids, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), ids], ["entry", "doc_id"])

    return index


def links_among(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Places of similar sets, as many as connect all that are similar directly or through others."""
    sizes = np.array([len(s) for s in sets])
    width = 1 << min(10, max(6, int(sizes.mean()).bit_length()))
    held = np.array([np.bincount((s & np.uint64(width - 1)).astype(np.int64), minlength=width) for s in sets], np.int32)
    label, links = np.arange(len(sets)), []
    for i in range(len(sets) - 1):
        others = i + 1 + np.flatnonzero(label[i + 1 :] != label[i])
        most_common = np.minimum(held[i], held[others]).sum(axis=1)
        for j in others[(100 + percent) * most_common >= percent * (sizes[i] + sizes[others])].tolist():
            if label[i] == label[j]:
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if (100 + percent) * common >= percent * (sizes[i] + sizes[j]):
                links.append((i, j))
                label[label == label[j]] = label[i]
    return links


def _group_links(words: int, percent: int):
    """Links between the texts of each group; the rows of a ``hub`` follow each other."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked() -> pa.RecordBatch:
            found = np.array([(ids[i], ids[j]) for i, j in links_among(sets, percent)], np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

        group, ids, sets = None, [], []
        for batch in batches:
            for hub, one, tokens in zip(batch["hub"].to_pylist(), batch["doc_id"].to_pylist(), shingle_sets(batch["text"], words)):
                if hub != group:
                    if len(ids) > 1:
                        yield linked()
                    group, ids, sets = hub, [], []
                ids.append(one)
                sets.append(tokens)
        if len(ids) > 1:
            yield linked()

    return compare


def _differences(words: int):
    """For pairs of texts, the shingles that only one of both has; only their number for a hub's single partner.

    A pair comes as two rows, the hub's first. Copies of a row change nothing.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = first = None
        for batch in batches:
            found = []
            rows = zip(*(batch[name].to_pylist() for name in ("hub", "one", "alone", "is_hub")), shingle_sets(batch["text"], words))
            for hub, one, alone, is_hub, tokens in rows:
                if is_hub:
                    pair, first = (hub, one), tokens
                elif pair == (hub, one):
                    apart = np.setxor1d(first, tokens, assume_unique=True).view(np.int64)
                    found.append((hub, one, len(first), len(tokens), len(apart), apart[:0] if alone else apart))
                    pair = None
            names = ["hub", "one", "hub_size", "size", "n_apart", "apart"]
            columns = zip(*found) if found else [[]] * len(names)
            types = [pa.int64()] * 5 + [pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return compare


def _links_within(stars: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """Links between sets that were each compared with the same hub, without trying all pairs.

    ``known`` (node, component) has what is connected already; only links between its
    components are looked for, in the groups that hold several.

    Two sets differ where their differences from a third set differ. As the third set this
    takes the majority of the group: what most members have and the hub lacks, or the other
    way round, is turned over. Members that share no difference can then only be similar if
    both are near the majority, so links to the nearest member join them all; every other
    link is between members that share differences, which are few.
    """
    own = stars.select("hub", F.col("hub").alias("one"), F.col("hub_size").alias("size")).distinct()
    members = stars.select("hub", "one", "size").distinct().union(own).join(known.withColumnRenamed("node", "one"), "one", "left")
    members = members.select("hub", "one", "size", F.coalesce("component", "one").alias("component")).checkpoint()
    several = members.groupBy("hub").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("hub")
    members, stars = members.join(several, "hub"), stars.join(several, "hub")
    apart = stars.select("hub", "one", F.explode("apart").alias("token")).distinct()
    groups = members.groupBy("hub").agg(F.count("*").alias("members"))
    usual = apart.groupBy("hub", "token").agg(F.count("*").alias("n")).join(groups, "hub").where("2 * n > members")
    usual = usual.select("hub", "token")
    turned = members.select("hub", "one").join(usual, "hub").select("hub", "one", "token")
    marked = apart.withColumn("side", F.lit(1)).union(turned.withColumn("side", F.lit(2)))
    own_marks = marked.groupBy("hub", "one", "token").agg(F.count("*").alias("sides")).where("sides = 1")
    spread = own_marks.groupBy("hub", "token").agg(F.count("*").alias("n"))
    ranked = own_marks.join(spread, ["hub", "token"]).groupBy("hub", "one").agg(
        F.sort_array(F.collect_list(F.struct("n", "token"))).alias("marks")
    )
    gap = (100 + percent) * F.size("marks") - (100 - percent) * F.col("size")
    members = (
        members.join(ranked, ["hub", "one"], "left")
        .withColumn("marks", F.coalesce(F.col("marks.token"), F.array().cast("array<long>")))
        .withColumn("gap", gap)
    )
    nearest = members.groupBy("hub").agg(F.min(F.struct("gap", "one")).alias("nearest"))
    members = members.join(nearest, "hub").withColumn("joined", F.expr("gap + nearest.gap <= 0")).checkpoint()
    near = members.where("joined and one != nearest.one").select(F.col("nearest.one").alias("a"), F.col("one").alias("b"))

    # Of two similar sets, the one with fewer differences shares one of its H / 2 + 1 rarest
    # with the H + 1 rarest of the other, H being the most that similar sets of the size differ in.
    most = (F.col("size") + F.floor(F.col("size") * 100 / percent)) * (100 - percent) / (100 + percent)
    sized = members.select("hub", "one", "joined", "component", F.size("marks").alias("n"), "marks", F.floor(most).cast("int").alias("most"))
    few = sized.select(
        "hub", F.col("one").alias("other"), F.col("joined").alias("other_joined"), F.col("n").alias("other_n"), F.col("component").alias("other_component"),
        F.explode(F.slice("marks", 1, F.floor(F.col("most") / 2).cast("int") + 1)).alias("token"),
    )
    many = sized.select("hub", "one", "joined", "component", "n", F.explode(F.slice("marks", 1, F.col("most") + 1)).alias("token"))
    fewer = (F.col("other_n") < F.col("n")) | ((F.col("other_n") == F.col("n")) & (F.col("other") < F.col("one")))
    apart_yet = (F.col("component") != F.col("other_component")) & ~(F.col("joined") & F.col("other_joined"))
    pairs = many.join(few, ["hub", "token"]).where(fewer & apart_yet)
    pairs = pairs.select("hub", "one", "other").distinct()
    other = members.select("hub", F.col("one").alias("other"), F.col("gap").alias("other_gap"), F.col("marks").alias("other_marks"))
    pairs = pairs.join(members.select("hub", "one", "gap", "marks"), ["hub", "one"]).join(other, ["hub", "other"])
    common = F.size(F.array_intersect("marks", "other_marks"))
    pairs = pairs.where(F.col("gap") + F.col("other_gap") <= 2 * (100 + percent) * common)
    return near.union(pairs.select("one", "other"))


def _links_of_large_groups(pairs: DataFrame, known: DataFrame, links: DataFrame, words: int, percent: int) -> DataFrame:
    """``links`` and those within the groups of ``pairs`` (hub, one, alone), each compared with its hub."""
    partners = pairs.select("hub", "alone").distinct()
    # Each text goes once to its pairs, then both texts of a pair meet.
    sides = F.array(*(F.struct(F.col(c).alias("doc_id"), F.lit(c == "hub").alias("is_hub")) for c in ("hub", "one")))
    texts = pairs.select("hub", "one", "alone", F.inline(sides)).join(known, "doc_id").drop("doc_id")
    texts = texts.repartition("hub", "one").sortWithinPartitions("hub", "one", F.desc("is_hub"))
    schema = "hub long, one long, hub_size long, size long, n_apart long, apart array<long>"
    stars = texts.mapInArrow(_differences(words), schema).checkpoint()
    similar = (100 + percent) * F.col("n_apart") <= (100 - percent) * (F.col("hub_size") + F.col("size"))
    links = links.union(stars.where(similar).select(F.col("hub").alias("a"), F.col("one").alias("b")))
    # Where all are similar to the hub, or there is only one, nothing is left to compare.
    settled = F.col("alone") | F.col("all_similar")
    open_hubs = stars.groupBy("hub").agg(F.min(similar).alias("all_similar")).join(partners, "hub").where(~settled)
    unsettled = stars.join(open_hubs.select("hub"), "hub")
    return links.union(_links_within(unsettled, connected_components(links), percent))


def similar_document_groups(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = THRESHOLD_PERCENT
) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_shingles and component_id.

    Documents are linked when their sets of ``words``-word shingles have a Jaccard
    similarity of ``percent`` / 100 or more. ``component_id`` is the smallest doc_id that
    links reach. A null, empty or white-space text has no shingles, is linked with
    nothing and is its own component. Rows with equal texts are always together; a null
    doc_id joins the component of its text but never names one. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    schema = "doc_id long, n_shingles long, key_a long, key_b long"
    sets = docs.mapInArrow(_set_keys(words), schema).checkpoint()
    classes = sets.where("n_shingles > 0").groupBy("key_a", "key_b").agg(F.min("doc_id").alias("class_id"))
    class_of = sets.join(classes, ["key_a", "key_b"]).select("doc_id", "class_id", "n_shingles").distinct().checkpoint()

    # Entries are as short as their number allows: few match by chance, and those are sorted out below.
    bits = min(64, (sets.count() * ENTRIES_PER_DOC).bit_length() + 16)
    known = docs.where("doc_id is not null")
    entries = known.mapInArrow(_index(words, percent, bits), "entry long, doc_id long")
    held = entries.withColumn("hub", F.min("doc_id").over(Window.partitionBy("entry")))
    pairs = held.where("hub != doc_id").select("hub", "doc_id").distinct()
    pairs = pairs.join(class_of, "doc_id").select(F.col("hub").alias("doc_id"), F.col("class_id").alias("one"), F.col("n_shingles").alias("size"))
    pairs = pairs.join(class_of, "doc_id").select(F.col("class_id").alias("hub"), F.col("n_shingles").alias("hub_size"), "one", "size")
    pairs = pairs.where("hub != one").distinct()
    bounded = (F.count("*") < GROUP_SETS) & (F.max("hub_size") + F.sum("size") <= GROUP_TOKENS)
    partners = pairs.groupBy("hub").agg((F.count("*") == 1).alias("alone"), bounded.alias("bounded"))
    pairs = pairs.select("hub", "one").join(partners, "hub").checkpoint()

    together = pairs.where("bounded")
    members = together.select("hub", F.col("one").alias("doc_id")).union(together.select("hub", F.col("hub").alias("doc_id")).distinct())
    texts = members.join(known, "doc_id").repartition("hub").sortWithinPartitions("hub")
    links = texts.mapInArrow(_group_links(words, percent), "a long, b long").checkpoint()
    large = pairs.where("not bounded")
    if not large.isEmpty():
        links = _links_of_large_groups(large, known, links, words, percent)
    groups = connected_components(links)

    classes = classes.select("key_a", "key_b", "class_id").join(groups, F.col("class_id") == F.col("node"), "left")
    classes = classes.select("key_a", "key_b", F.coalesce("component", "class_id").alias("component"))
    own = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return sets.join(classes, ["key_a", "key_b"], "left").select(
        "doc_id", "n_shingles", own.alias("component_id")
    )


def document_components(spark, tables_dir: str) -> DataFrame:
    """The group of near-copies that each document belongs to."""
    return similar_document_groups(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"))
