"""Operations on document texts, on small invented documents with odd rows among them."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from canalcast.llm import set_join
from canalcast.llm.decontamination import benchmark_matches, best_match, without_benchmark_items
from canalcast.llm.line_alignment import aligned_lines, delete_aligned_lines
from canalcast.llm.order_minhash import add_fingerprints, likeness
from canalcast.llm.repeated_passages import remove_repeated_passages
from canalcast.llm.set_join import similar_document_groups

SCHEMA = "doc_id long, text string, lang string, hub string, score string"


def words(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices([a + b for a in "bdfgklmnprst" for b in ("a", "e", "io", "ou", "än")], k=n)


def frame(spark, texts: dict | list):
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, "en", "x", "y") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, a shared passage, repeats within a text, and texts of no or few words."""
    base, other, passage = words(1, 300), words(2, 200), words(3, 60)
    edited = [*base[:100], "changed", *base[101:]]
    found = {1: base, 2: edited, 3: base, 4: other, 5: other[:50] + passage, 6: passage + words(4, 90), 7: words(5, 40) * 3, 8: ["one"], 9: ["one", "two"]}
    found |= {20 + i: [*base[: 20 * i], f"new{i}", f"more{i}", *base[20 * i + 5 :]] for i in range(12)}
    return {i: " ".join(w) for i, w in found.items()} | {10: "", 11: None, 12: " \n\t ", 13: " ".join(words(6, 3000)), 14: "one"}


def test_repeated_passages_match_brute_force(spark, texts):
    rows = [*texts.items(), (4, texts[4])]
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    seen = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    expected = []
    for (doc_id, _), w in zip(rows, split):
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        expected.append((doc_id, len(w), len(gone), sha256(kept.encode()).hexdigest(), kept))
    assert sorted(map(tuple, remove_repeated_passages(frame(spark, rows)).collect())) == sorted(expected)
    assert remove_repeated_passages(frame(spark, {})).count() == 0


@pytest.mark.parametrize("group_sets", [2, 4, set_join.GROUP_SETS])
@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (2, 60)])
def test_similar_groups_match_brute_force(spark, texts, width, percent, group_sets, monkeypatch):
    monkeypatch.setattr(set_join, "GROUP_SETS", group_sets)
    sets = {}
    for doc_id, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc_id] = {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = similar_document_groups(frame(spark, texts), width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), group[i]) for i, s in sets.items()}


def test_sets_of_a_group_are_connected_as_by_all_pairs():
    draw = np.random.default_rng(2)
    tokens = draw.integers(0, 2**64, 900, dtype=np.uint64)
    sets = [np.unique(draw.permutation(tokens[start : start + 300])[:size]) for start in (0, 20, 40, 600) for size in (300, 290, 270, 250, 40)]
    found = set_join.links_among(sets, 80)
    similar = [(i, j) for i in range(20) for j in range(i) if 180 * len(np.intersect1d(sets[i], sets[j])) >= 80 * (len(sets[i]) + len(sets[j]))]

    def parts(links):
        group = list(range(20))
        for i, j in links:
            group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
        return group

    assert parts(found) == parts(similar) and len(found) < len(similar)


def test_small_groups_need_no_list_of_differences(spark, texts, monkeypatch):
    monkeypatch.setattr(set_join, "_differences", None)
    assert similar_document_groups(frame(spark, texts)).count() == len(texts)


def test_similar_groups_of_repeated_and_missing_rows(spark, texts):
    found = similar_document_groups(frame(spark, [(1, texts[1]), (1, texts[1]), (None, texts[1]), (2, texts[4])])).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 1), (1, 1), (1, 1), (2, 2)]
    assert similar_document_groups(frame(spark, {})).count() == 0


def test_edit_distance_matches_the_table():
    rng = random.Random(0)
    for _ in range(200):
        item, text = (bytes(rng.choices(b"abc", k=rng.randint(1, n))) for n in (12, 30))
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item, 1):
            new = [i]
            for j, x in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != x)))
            row = new
        assert best_match(item, text)[0] == min(row)


def test_benchmark_items_are_found_with_edits(spark, texts):
    item = " ".join(words(9, 40))
    edited = item.replace(item[50:53], "xy", 1).upper()
    docs = frame(spark, texts | {30: f"{texts[4]} {item}", 31: f"{edited} {texts[4]}", 32: item[: len(item) // 2]})
    benchmark = spark.createDataFrame([(5, item), (5, item), (6, None), (7, ""), (8, "short")], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.edits) for r in benchmark_matches(docs, benchmark).collect()}
    assert found.keys() == {30, 31} and found[30] == (5, 0) and 0 < found[31][1] <= 5
    kept = without_benchmark_items(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 2
    assert without_benchmark_items(docs, benchmark.limit(0)).count() == docs.count()


def test_short_benchmark_items_are_found(spark):
    items = {1: "What is pi?", 2: "ada", 3: "圓周率", 4: "?!", 5: "who wrote hamlet now"}
    docs = {1: "So: what is PI?", 2: "Canada, adage", 3: "by Ada.", 4: "求圓周率是多少?!", 5: "Who wrote Hamlet n0w", 6: "whX wrote hamlet n0w", 7: "ada"}
    found = benchmark_matches(frame(spark, docs), spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found.collect()) == [(1, 1, 0), (3, 2, 0), (4, 3, 0), (5, 5, 1), (7, 2, 0)]


def test_patience_alignment_keeps_order():
    assert aligned_lines([1, 2, 3, 4], [9, 2, 3, 8, 4]) == [1, 2, 4]
    assert aligned_lines([1, 2, 3], [3, 1, 2]) == [1, 2]
    assert aligned_lines([7, 7, 1], [7, 7, 1, 7]) == [0, 1, 2]
    assert aligned_lines([], [1]) == aligned_lines([1], []) == []


def test_common_lines_leave_the_later_document(spark):
    lines = [" ".join(words(40 + i, 12)) for i in range(6)]
    docs = {1: "\n".join(lines[:4]), 2: "\n".join(["own start", lines[1], lines[2], "own end"]), 3: "\n".join(lines[:4]), 4: None, 5: "", 6: lines[5]}
    found = delete_aligned_lines(frame(spark, [*docs.items(), (6, lines[5])]))
    kept = {r.doc_id: (r.text, r.lines_deleted) for r in found.collect()}
    assert kept == {1: (docs[1], 0), 2: ("own start\nown end", 2), 3: ("", 4), 4: (None, 0), 5: ("", 0), 6: (lines[5], 0)}
    assert found.count() == 7 and delete_aligned_lines(frame(spark, {})).count() == 0


def test_a_block_leaves_though_an_older_document_has_its_long_line(spark):
    common = " ".join(words(50, 12))
    docs = {1: common, 2: f"own\n{common}\nshort", 3: f"other\n{common}\nshort\nend"} | {i: f"{i}\nshort\n-{i}" for i in range(10, 40)}
    kept = {r.doc_id: r.text for r in delete_aligned_lines(frame(spark, docs)).collect()}
    assert kept == docs | {2: "own\nshort", 3: "other\nend"}


def test_short_lines_count_when_rare_or_in_a_whole_copy(spark):
    docs = {1: "a rose\n\nis red", 2: "a rose\nwas red", 3: "床前明月光\n疑是地上霜", 4: "疑是地上霜\n舉頭望明月"}
    docs |= {i: f"{i}\n\nyes" for i in range(10, 40)} | {50: "yes", 51: "yes"}
    kept = {r.doc_id: r.text for r in delete_aligned_lines(frame(spark, docs)).collect()}
    assert kept == docs | {2: "was red", 4: "舉頭望明月", 51: ""}


def test_fingerprints_follow_edits_and_order(spark, texts):
    w = texts[1].split()
    docs = frame(spark, texts | {40: " ".join(w[150:] + w[:150]), 41: texts[4]})
    found = {r.doc_id: r.fingerprint for r in add_fingerprints(docs).collect()}
    assert found[1] == found[3] and found[4] == found[41] and found[10] == found[11] == found[12] and found[8] == found[14]
    pairs = spark.createDataFrame([(found[1], found[i]) for i in (2, 40, 4, 1)], "a string, b string")
    near, moved, far, same = (r[0] for r in pairs.select(likeness(pairs.a, pairs.b)).collect())
    assert same == 1 and near > 0.8 and near > moved > far and far < 0.1
