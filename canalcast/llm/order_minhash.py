"""Fingerprints of texts that tell their edit distance, in built-in expressions only.

An order min-hash keeps, for each of ``SIGNATURES`` random orders, the smallest word
k-mers of a text together with their order in the text. A k-mer that repeats counts with
the number of its occurrence, so repeats and moved passages change the fingerprint too.
Each signature takes the smallest k-mer of either half of the hash space and hashes the
two in text order. The share of equal signatures is the likeness of two texts.

A k-mer is one long: its hash in the high bits, its position in the low ones. Exclusive-or
with a constant gives each random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIGNATURES = 32
KMER_WORDS = 3
_PLACE_BITS = 26
#: Halving steps that count up to 2 ** 26 earlier occurrences.
_STEPS = ", ".join(str(1 << k) for k in range(_PLACE_BITS - 1, -1, -1))


def _bound(value: str, name: str, body: str) -> str:
    """SQL for ``body`` with ``name`` standing for ``value``, which is computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _numbered_kmers(text: str, words: int) -> str:
    """SQL for the occurrence-numbered k-mers of a text; the last ones are shorter."""
    mask = (1 << _PLACE_BITS) - 1
    hashes = f"transform(filter(split({text}, '[ \\\\t-\\\\r]+'), w -> w != ''), w -> xxhash64(w))"
    parts = ", ".join(["h", *[f"get(hs, i + {k})" for k in range(1, words)]])
    packed = f"transform(hs, (h, i) -> (xxhash64({parts}) & ~{mask}L) | (i & {mask}))"
    same = f"(get(ks, i - n - s) & ~{mask}L) = (k & ~{mask}L)"
    earlier = f"aggregate(array({_STEPS}), 0, (n, s) -> if(i - n - s >= 0 and {same}, n + s, n))"
    repeated = f"i > 0 and (get(ks, i - 1) & ~{mask}L) = (k & ~{mask}L)"
    numbered = f"if({repeated}, (xxhash64(k & ~{mask}L, {earlier}) & ~{mask}L) | (k & {mask}), k)"
    return _bound(hashes, "hs", _bound(f"sort_array({packed})", "ks", f"transform(ks, (k, i) -> {numbered})"))


def _order(j: int) -> int:
    """A spread-out constant for the j-th random order, with no bits where positions are."""
    value = (j + 1) * 0x9E3779B97F4A7C15 % 2**64 >> _PLACE_BITS << _PLACE_BITS
    return value - 2**64 if value >= 2**63 else value


def add_fingerprints(texts: DataFrame, words: int = KMER_WORDS, signatures: int = SIGNATURES) -> DataFrame:
    """``texts`` with ``fingerprint`` in place of ``text``: hex signatures joined by commas.

    Equal texts have equal fingerprints. A null text counts as empty, and all texts without
    words share one fingerprint. A text of fewer than ``words`` words has shorter k-mers.
    Repeated rows stay; an earlier ``fingerprint`` column is replaced.
    """
    kept = [c for c in texts.columns if c not in ("text", "fingerprint")]
    keys = [*kept, "_text"]
    kmers = texts.select(*kept, F.xxhash64("text").alias("_text"), F.posexplode_outer(F.expr(_numbered_kmers("coalesce(text, '')", words))).alias("_at", "_kmer"))
    half = F.col("_kmer").bitwiseAND(F.lit(1 << _PLACE_BITS)) == 0
    first = F.coalesce(F.col("_at") == 0, F.lit(True))
    kmers = kmers.select(*keys, first.alias("_first"), F.when(half, F.col("_kmer")).alias("_a"), F.when(~half, F.col("_kmer")).alias("_b"))
    least = [F.min(F.col(c).bitwiseXOR(F.lit(_order(j)))).alias(f"{c}{j}") for j in range(signatures) for c in ("_a", "_b")]
    found = kmers.groupBy(*keys).agg(F.count_if("_first").cast("int").alias("_copies"), *least)
    place = F.lit((1 << _PLACE_BITS) - 1)

    def signature(j: int) -> Column:
        a, b = F.col(f"_a{j}"), F.col(f"_b{j}")
        first = F.coalesce(a.bitwiseAND(place) < b.bitwiseAND(place), F.lit(True))
        a, b = F.shiftright(a, _PLACE_BITS), F.shiftright(b, _PLACE_BITS)
        return F.hex(F.when(first, F.xxhash64(a, b, F.lit(0))).otherwise(F.xxhash64(b, a, F.lit(1))))

    fingerprint = F.concat_ws(",", *[signature(j) for j in range(signatures)])
    found = found.select(*kept, fingerprint.alias("fingerprint"), F.explode(F.array_repeat(F.lit(0), F.col("_copies"))).alias("_copy"))
    return found.drop("_copy")


def likeness(one: Column, other: Column) -> Column:
    """The share of equal signatures of two fingerprints, 0 to 1."""
    both = F.arrays_zip(F.split(one, ",").alias("a"), F.split(other, ",").alias("b"))
    return F.size(F.filter(both, lambda x: x["a"] == x["b"])) / F.size(both)
