"""Conversation repair against brute force, on short conversations made up for the tests."""

import random
import re
from hashlib import md5, sha256
from itertools import product

import pytest

from canalcast.llm.conversation_repair import cheapest_repair, conversation_reports, repair_digests, repaired_conversations

COST = {"K": 0, "R": 3, "D": 4, "I": 3}
FORM = re.compile("(s?(ua)+)?")


def all_repairs(turns):
    """Every repair with at most two inserted turns in a row, as (cost, edits)."""
    gaps = ["", "u", "a", "ua", "au"]
    choices = []
    for initial, fault in turns:
        extra = 3 * (fault == "truncated")
        own = [] if fault in ("blank", "duplicate") else [("K", initial or "?", extra), ("R", "u", 3 + extra), ("R", "a", 3 + extra)]
        choices.append([("D", "", 4), *own])
    for edits in product(*choices):
        for new in product(gaps, repeat=len(turns) + 1):
            roles = new[0] + "".join(e[1] + n for e, n in zip(edits, new[1:]))
            if FORM.fullmatch(roles):
                letters = "I" * len(new[0]) + "".join(e[0] + "I" * len(n) for e, n in zip(edits, new[1:]))
                yield sum(e[2] for e in edits) + 3 * sum(map(len, new)), letters


def from_left(turns):
    """The cheapest repair of longer conversations, turn by turn."""
    def insert(best):
        for _ in range(2):
            for before, role in [("", "u"), ("s", "u"), ("a", "u"), ("u", "a")]:
                if before in best:
                    option = (best[before][0] + 3, best[before][1] + "I")
                    best[role] = min(best.get(role, option), option)
        return best

    best = insert({"": (0, "")})
    for initial, fault in turns:
        after = {}
        for last, (cost, letters) in best.items():
            options = [(last, 4, "D")]
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                options += [(r, extra + 3 * (e == "R"), e) for r, e in [(initial or "?", "K"), ("u", "R"), ("a", "R")]
                            if last + r in ("s", "u", "su", "ua", "au")]
            for role, more, edit in options:
                option = (cost + more, letters + edit)
                after[role] = min(after.get(role, option), option)
        best = insert(after)
    return min(best[end] for end in ("", "a") if end in best)


def test_repair_is_the_cheapest_and_first():
    kinds = [(i, f) for i in ["u", "a", "s", " ", ""] for f in ["", "truncated", "blank"]]
    for n in (0, 1, 2):
        for turns in product(kinds, repeat=n):
            assert cheapest_repair(turns) == min(all_repairs(turns)) == from_left(turns)
    draw = random.Random(3)
    for _ in range(12):
        turns = draw.choices(kinds, k=3)
        assert cheapest_repair(turns) == min(all_repairs(turns))
    for n in (4, 7, 30, 1000):
        for _ in range(20):
            turns = draw.choices(kinds, [8, 3, 1] * 5, k=n)
            assert cheapest_repair(turns) == from_left(turns)


@pytest.fixture(scope="module")
def turns():
    draw = random.Random(7)
    texts = ["Hello.", "What now?", "Fine! \n", "cut off", "", " \t\x0b", "one\x1c", None, "Yes."]
    rows = []
    for conv_id in [*range(25), None]:
        for turn in range(draw.choice([1, 2, 3, 6, 40])):
            number = None if draw.random() < 0.05 else turn + 3 * (turn > 4)
            role = draw.choices([("user", "assistant")[turn % 2], "system", "user", "tool", "", None], [12, 1, 2, 1, 1, 1])[0]
            text = draw.choice(texts) if draw.random() < 0.4 else f"Line {turn} of {conv_id}."
            rows += [(conv_id, number, role, text, "x")] * (2 if draw.random() < 0.1 else 1)
    return rows


def test_reports_and_repaired_turns(spark, turns):
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, audit string")
    found = {r.conv_id: r for r in repair_digests(df).collect()}
    assert len(found) == len({r[0] for r in turns}) == conversation_reports(df).count()
    repaired = {}
    for r in repaired_conversations(df).orderBy("conv_id", "turn").collect():
        repaired.setdefault(r.conv_id, []).append(r)
    for conv_id, report in found.items():
        rows = [(t, r if r is not None else " ", x if x is not None else " ") for c, t, r, x, _ in turns if c == conv_id]
        rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], md5(r[2].encode()).hexdigest()))
        codes, seen = [], set()
        for _, role, text in rows:
            end = text.rstrip(" \t\n\x0b\x0c\r")
            fault = "blank" if not end else "duplicate" if (role, text) in seen else "" if end[-1] in ".!?" else "truncated"
            seen.add((role, text))
            codes.append((role[:1], fault))
        numbers = [t for t, _, _ in rows if t is not None]
        assert report.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert [report.blank, report.duplicate, report.truncated] == [sum(f == x for _, f in codes) for x in ("blank", "duplicate", "truncated")]
        assert report.illegal == sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(codes, codes[1:]))
        assert (report.cost, report.audit) == from_left(codes)
        out = repaired.get(conv_id, [])
        assert FORM.fullmatch("".join(r.role[0] for r in out))
        assert [r.turn for r in out] == list(range(len(out)))
        kept = [text for (_, _, text), edit in zip(rows, report.audit.replace("I", "")) if edit != "D"]
        assert [r.text for r in out if r.edit != "I"] == kept and all(r.text == "" for r in out if r.edit == "I")
        assert report.repaired_sha256 == sha256("\n".join(f"{r.role}:{r.text}" for r in out).encode()).hexdigest()
    assert repair_digests(df.limit(0)).count() == 0
