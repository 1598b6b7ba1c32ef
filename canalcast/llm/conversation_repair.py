"""Conversation repair: the cheapest edits that make a conversation's roles well-formed.

A well-formed conversation is empty or has an optional system turn and then one or more
pairs of a user and an assistant turn. The repair is a weighted parse, a CYK table filled
from short spans of turns to long ones:

- A nonterminal [p q] stands for edits that lead from role state p to role state q. The
  grammar is in Chomsky normal form: [p q] becomes [p r] [r q], or a single turn that is
  kept, given another role or deleted. Inserted turns are closed over at each single turn.
- A cell holds, for each nonterminal, the cheapest edits of its span and, among equally cheap
  ones, those whose letters come first.

Since nonterminals name the state on both sides of a span, every place to split a span
gives the same cell. So each level only joins neighbouring spans, which doubles their
length, and a conversation of n turns takes n joins instead of a table of n * n spans.

Turns are read as a sorted stream and never held together: one pass turns a conversation
into a letter for each turn, the next rewrites its texts by the edits found.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: The role states: at the start, and after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_BEFORE = {"s": (START,), "u": (START, SYSTEM, ASSISTANT), "a": (USER,)}
_AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_SPACE = " \t\n\x0b\x0c\r"
_ORDER = ["turn", "role", "digest"]
_REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_TURN = "conv_id long, turn long, role string, text string, edit string"
_BATCH_ROWS = 1000

Cell = dict[tuple[int, int], tuple[int, str]]


def _cheapest(options: Iterable[tuple[tuple[int, int], tuple[int, str]]]) -> Cell:
    cell: Cell = {}
    for nonterminal, edits in options:
        if nonterminal not in cell or edits < cell[nonterminal]:
            cell[nonterminal] = edits
    return cell


def join_spans(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans together.

    Equally cheap edits of one span never begin with one another, since they differ in
    more than inserted turns. So the first letters overall are the first letters of each part.
    """
    return _cheapest(
        ((p, q), (cost + more, edits + further))
        for (p, r), (cost, edits) in left.items()
        for (s, q), (more, further) in right.items()
        if r == s
    )


def _steps(initial: str, cost: int, edit: str) -> Iterator[tuple[tuple[int, int], tuple[int, str]]]:
    for before in _BEFORE.get(initial, ()):
        yield (before, _AFTER[initial]), (cost, edit)


def _insertions() -> Cell:
    """Any number of inserted turns, none included."""
    nothing: Cell = {(p, p): (0, "") for p in range(4)}
    one = _cheapest(chain(nothing.items(), _steps("u", INSERT_COST, "I"), _steps("a", INSERT_COST, "I")))
    return join_spans(one, one)


INSERTIONS = _insertions()


@lru_cache(maxsize=1024)
def turn_cell(initial: str, fault: str) -> Cell:
    """The cell of one turn, with turns inserted around it.

    ``fault`` is 'blank', 'duplicate', 'truncated' or ''; the first two must be deleted.
    """
    options = [((p, p), (DELETE_COST, "D")) for p in range(4)]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault == "truncated" else 0
        options += [*_steps(initial, extra, "K"), *_steps("u", REROLE_COST + extra, "R"), *_steps("a", REROLE_COST + extra, "R")]
    return join_spans(join_spans(INSERTIONS, _cheapest(options)), INSERTIONS)


def cheapest_repair(turns: Iterable[tuple[str, str]]) -> tuple[int, str]:
    """(cost, edits) for turns given as (initial of the role, fault).

    Edits are K (keep), R (other role), D (delete) and I (insert), in order.
    """
    spans = [turn_cell(*turn) for turn in turns] or [INSERTIONS]
    while len(spans) > 1:
        last = spans[len(spans) & ~1 :]
        spans = [join_spans(a, b) for a, b in zip(spans[::2], spans[1::2])] + last
    return min(spans[0][START, end] for end in (START, ASSISTANT) if (START, end) in spans[0])


def _marked(turns: DataFrame) -> DataFrame:
    """The turns with a digest of the text, which settles their order where ``turn`` is equal."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"), F.md5(text).alias("digest"))


def _stream(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """(conv_id, its rows) of batches sorted by conv_id; rows are tuples of all columns."""
    rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
    return groupby(rows, key=lambda row: row[0])


def _in_batches(rows: Iterator[tuple], columns: str) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of the given Spark columns."""
    fields = [column.split() for column in columns.split(", ")]
    types = {"long": pa.int64(), "string": pa.string()}
    for some in batched(rows, _BATCH_ROWS):
        arrays = [pa.array(values, types[kind]) for values, (_, kind) in zip(zip(*some), fields)]
        yield pa.RecordBatch.from_arrays(arrays, [name for name, _ in fields])


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """One row for each conversation from its (conv_id, turn, initial, fault) in order."""
    for conv_id, rows in _stream(batches):
        codes, first, last, distinct, illegal = [], None, None, 0, 0
        for _, turn, initial, fault in rows:
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
            illegal += bool(codes) and codes[-1][0] + initial not in ("su", "ua", "au")
            codes.append((initial, fault))
        gaps = last - first + 1 - distinct if distinct else 0
        faults = [sum(fault == name for _, fault in codes) for name in ("blank", "duplicate", "truncated")]
        yield conv_id, gaps, *faults, illegal, *cheapest_repair(codes)


def conversation_reports(turns: DataFrame) -> DataFrame:
    """Per conversation of ``turns`` (conv_id, turn, role, text): its faults and cheapest repair.

    Returns conv_id, gaps (missing turn numbers), the number of turns that are blank,
    duplicate (role and text were there before) or truncated (no final . ! or ?), illegal
    (neighbouring roles that may not follow each other), cost and audit (see
    ``cheapest_repair``). Turns are taken by ``turn``, nulls first, equal ones by role and a
    hash of the text. A null role or text is read as one space; a null conv_id is a
    conversation too. Other columns are ignored; no rows give no rows.
    """
    same = "partition by conv_id, role, digest order by turn asc nulls first"
    ended = F.rtrim("text", F.lit(_SPACE))
    fault = (
        F.when(F.col("blank"), "blank").when(F.col("seen") > 1, "duplicate").when(F.col("open"), "truncated").otherwise("")
    )
    marked = _marked(turns).select("conv_id", *_ORDER, (ended == "").alias("blank"), (~F.right(ended, F.lit(1)).isin(".", "!", "?")).alias("open"))
    faults = marked.withColumn("seen", F.expr(f"row_number() over ({same})"))
    short = faults.select("conv_id", *_ORDER, F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"))
    ordered = short.repartition("conv_id").sortWithinPartitions("conv_id", *(F.asc_nulls_first(c) for c in _ORDER))
    codes = ordered.select("conv_id", F.col("turn").cast("long"), "initial", "fault")
    return codes.mapInArrow(lambda batches: _in_batches(_reports(batches), _REPORT), _REPORT)


def _repaired(audit: str, rows: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) of the turns that remain or are new; ``rows`` are (role, text)."""
    previous = ""
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if previous == "u" else "user"
        previous = role[:1]
        yield edit, role, text


def _with_audits(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """The turns of each conversation in order, after a row that holds its report."""
    report = F.struct(*reports.columns)
    heads = reports.select("conv_id", F.lit(0).alias("part"), report.alias("report"))
    texts = _marked(turns).withColumn("part", F.lit(1))
    both = heads.unionByName(texts, allowMissingColumns=True).repartition("conv_id")
    order = ["conv_id", "part", *(F.asc_nulls_first(c) for c in _ORDER)]
    return both.sortWithinPartitions(*order).select("conv_id", "report", "role", "text")


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """The repaired turns of all conversations: conv_id, turn (from 0), role, text and edit.

    Takes ``turns`` as ``conversation_reports`` does. ``edit`` tells kept turns (K) from
    those with another role (R) and inserted ones (I, without text).
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in _stream(batches):
            audit = next(rows)[1]["audit"]
            for turn, (edit, role, text) in enumerate(_repaired(audit, (row[2:] for row in rows))):
                yield conv_id, turn, role, text, edit

    texts = _with_audits(turns, conversation_reports(turns))
    return texts.mapInArrow(lambda batches: _in_batches(rewrite(batches), _TURN), _TURN)


def repair_digests(turns: DataFrame) -> DataFrame:
    """The reports of all conversations with repaired_sha256, a digest of the repaired turns.

    It is taken over ``role:text`` of each turn, joined by line feeds, as the texts pass by.
    """

    columns = f"{_REPORT}, repaired_sha256 string"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, rows in _stream(batches):
            report = next(rows)[1]
            total, joint = sha256(), b""
            for _, role, text in _repaired(report["audit"], (row[2:] for row in rows)):
                total.update(joint + f"{role}:{text}".encode())
                joint = b"\n"
            yield *report.values(), total.hexdigest()

    texts = _with_audits(turns, conversation_reports(turns))
    return texts.mapInArrow(lambda batches: _in_batches(digest(batches), columns), columns)
