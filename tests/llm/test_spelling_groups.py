"""Spelling variants against brute force, on small invented texts."""

import random
import re
from collections import Counter

import pytest

from canalcast.llm import spelling_groups
from canalcast.llm.spelling_groups import near_words, spelling_forms, word_counts


def occurrences(texts: list) -> Counter:
    found = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            found["".join(c.lower() if "A" <= c <= "Z" else c for c in run)] += 1
    return found


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.fixture(scope="module")
def texts() -> list:
    draw = random.Random(9)
    words = ["harbour", "harbor", "harbors", "haarbour", "Été", "étésé", "Étésé", "colour", "color", "kolor", "öffnen", "offnen", "letter", "leter", "lettter", "naïve", "naive", "ABCDE", "abcdf", "abcxf", "z" * 70, "z" * 71, "x" + "z" * 69]
    words += ["".join(draw.choices("ab", k=draw.choice([5, 6, 7]))) for _ in range(60)]
    weights = [draw.choice([1, 2, 5, 12, 40, 100]) for _ in words]
    return [" ".join(draw.choices(words, weights, k=300)) + ".\x00×÷1naive2" for _ in range(12)] + [None, "", " \n", "harbour-harbour"]


def test_forms_match_brute_force(spark, texts):
    counts = {w: n for w, n in occurrences(texts).items() if len(w) >= 5 and n >= 3}
    form, near = {}, {}
    for word, n in counts.items():
        near[word] = [o for o in counts if one_edit(word, o)]
        best = min(near[word], key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= 2 * n else None

    def root(word):
        return root(form[word]) if form[word] else word

    expected = [(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    for filter_bytes in (spelling_groups.MAX_FILTER_BYTES, 16):  # a filter too small lets more through, no less
        found = spelling_forms(docs, max_filter_bytes=filter_bytes).collect()
        assert sorted(map(tuple, found)) == sorted(expected)
    assert spelling_forms(docs.limit(0)).count() == 0


def test_filters_let_few_others_through(spark):
    draw = random.Random(2)
    words = sorted({"".join(draw.choices("abcdefghijklmnop", k=8)) for _ in range(3000)})
    vocabulary = spark.createDataFrame([(w, 3) for w in words], "word string, n long")
    filters = spelling_groups.word_filters(vocabulary)
    likely = [(words[r], o) for rows, others in spelling_groups.likely_edits(words, filters) for r, o in zip(rows, others)]
    assert all(one_edit(a, b) for a, b in likely)
    assert len(likely) < 3000 * 8 * 8 * 0.005
    known = set(words)
    assert sorted((a, b) for a, _, b, _ in near_words(vocabulary).collect()) == sorted((a, b) for a, b in likely if b in known)


def test_counts_of_sliced_texts(spark, texts, monkeypatch):
    monkeypatch.setattr(spelling_groups, "_SLICE_CHARS", 7)
    pieces = [list(spelling_groups._slices(t.lower())) for t in texts if t]
    assert ["".join(p) for p in pieces] == [t.lower() for t in texts if t]
    assert sum((Counter(spelling_groups._RUN.findall(x)) for p in pieces for x in p), Counter()) == Counter(
        w for t in texts if t for w in spelling_groups._RUN.findall(t.lower()))
    counted = word_counts(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert dict(map(tuple, counted.collect())) == dict(occurrences(texts))
