"""Repair of conversations with lost, blank, repeated, cut off or mislabelled turns.

A sound conversation is empty, or has an optional system turn and then turns of
user and assistant in alternation, ending with the assistant. The cheapest edits
that make a conversation sound are found by weighted CYK parsing. The repair
grammar has a symbol N(p, q) for each two states of that rule: "these turns lead
from p to q". Its productions are in Chomsky normal form, N(p, q) -> N(p, r) N(r, q),
and each turn is a terminal, with the turns that may be inserted before it closed
over in advance. A cell holds the least cost of a span and, of all audits with
that cost, the least one.

As any split of a span gives the same cells, one split is enough: spans are
combined bottom-up, doubling in length, in linear time. The turns of a long
conversation arrive in several batches, and the cells of one batch are joined to
the best ways so far, so that a task never holds more text than a batch. One
task reads all turns of a conversation, as its digest runs through them in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
BLANKS = " \t\n\v\f\r"

#: What has been said so far: nothing, the system turn, a user turn last, an assistant turn last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn that is kept, by the state before and the turn's initial.
_KEPT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: The state after an inserted or renamed turn, and its role. Each state admits one of the two roles.
_TURN = {NOTHING: (USER, "user"), SYSTEM: (USER, "user"), ASSISTANT: (USER, "user"), USER: (ASSISTANT, "assistant")}
#: How many turns must be inserted at the end.
_OPEN = {NOTHING: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}

Cells = dict[tuple[int, int], tuple[int, str]]


def _least(cells: Cells, key: tuple[int, int], cost: int, audit: str) -> None:
    if key not in cells or (cost, audit) < cells[key]:
        cells[key] = cost, audit


def _terminal(turn: str) -> Cells:
    """The cells of one turn, by its initial; a capital one is cut off, and "-" must be deleted."""
    cells: Cells = {}
    extra = TRUNCATED if turn.isupper() else 0
    for start in range(4):
        state, inserted = start, 0
        while inserted <= 2:  # two inserted turns lead back to where they began or reach what one did not
            cost, audit = INSERT * inserted, "I" * inserted
            _least(cells, (start, state), cost + DELETE, audit + "D")
            if turn != "-":
                _least(cells, (start, _TURN[state][0]), cost + REROLE + extra, audit + "R")
                if (state, turn.lower()) in _KEPT:
                    _least(cells, (start, _KEPT[state, turn.lower()]), cost + extra, audit + "K")
            state, inserted = _TURN[state][0], inserted + 1
    return cells


def _joined(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans together. No audit of a span starts another, so least parts make the least whole."""
    cells: Cells = {}
    for (start, middle), (cost, audit) in left.items():
        for end in range(4):
            if (middle, end) in right:
                more, rest = right[middle, end]
                _least(cells, (start, end), cost + more, audit + rest)
    return cells


def _combined(spans: list[Cells]) -> Cells:
    while len(spans) > 1:
        spans = [_joined(*spans[i : i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    return spans[0]


@lru_cache(maxsize=100_000)
def _short_span(turns: str) -> Cells:
    return _combined([_terminal(turn) for turn in turns])


def parsed(turns: str) -> Cells:
    """The cells of a span of turns, each written as ``_terminal`` takes it."""
    return _combined([_short_span(turns[i : i + 16]) for i in range(0, len(turns), 16)])


def repaired(turns: list[tuple[str, str]], audit: str, state: int) -> Iterator[tuple[str, str]]:
    """The roles and texts that are left of ``turns`` after the edits of ``audit``, from ``state`` on."""
    given = iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(given)
        if edit == "D":
            continue
        if edit == "K":
            state = _KEPT[state, role[0]]
        else:
            state, role = _TURN[state]
        yield role, text


class _Conversation:
    """One conversation, read in parts."""

    def __init__(self) -> None:
        self.blank = self.duplicate = self.truncated = self.illegal = self.turns = 0
        self.first = self.last = None
        self.before = ""
        self.ways = {NOTHING: (0, "", sha256())}  # by state: the cheapest way there and a digest of what it says

    def add(self, rows: list[tuple[int | None, str, str, bool]]) -> None:
        """Rows have the turn's number, role and text, and whether it repeats an earlier one."""
        symbols = []
        for number, role, text, again in rows:
            if number is not None and number != self.last:
                self.turns += 1
                self.first, self.last = number if self.first is None else self.first, number
            initial = role[:1] or " "
            self.illegal += bool(self.before) and self.before + initial not in ("su", "ua", "au")
            self.before = initial
            end = text.rstrip(BLANKS)[-1:]
            cut = end not in (".", "!", "?")
            self.blank += not end
            self.duplicate += bool(end) and again
            self.truncated += bool(end) and not again and cut
            known = initial if initial in "sua" else "x"
            symbols.append("-" if again or not end else known.upper() if cut else known)
        spoken = [(role, text) for _, role, text, _ in rows]
        best: dict[int, tuple[int, str, int, str]] = {}
        for (start, end), (cost, audit) in parsed("".join(symbols)).items():
            if start in self.ways:
                so_far, edits, _ = self.ways[start]
                way = so_far + cost, edits + audit, start, audit
                best[end] = min(way, best.get(end, way))
        self.ways = {end: (cost, edits, self._told(start, repaired(spoken, audit, start))) for end, (cost, edits, start, audit) in best.items()}

    def _told(self, state: int, turns: Iterator[tuple[str, str]]):
        told = self.ways[state][2].copy()
        said = "\n".join(f"{role}:{text}" for role, text in turns)
        told.update(("\n" + said if said and state != NOTHING else said).encode("utf-8", "surrogatepass"))
        return told

    def report(self) -> tuple:
        cost, audit, state = min((cost + INSERT * _OPEN[s], edits + "I" * _OPEN[s], s) for s, (cost, edits, _) in self.ways.items())
        told = self._told(state, repaired([], "I" * _OPEN[state], state))
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, audit, told.hexdigest()


def _in_order(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    text = lambda c: F.coalesce(F.col(c), F.lit(" "))
    return turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"), text(role_col).alias("role"), text(text_col).alias("text"))


_ORDER = ("turn", "role", "text")


def repair_report(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row for each conversation: its faults and its cheapest repair.

    Turns count in the order of their numbers, nulls first, equal ones by role
    and text. Null roles and texts count as one space. A null id is an id like any
    other. Returns ``id_col`` and

    * ``gaps``: numbers missing between the first and the last turn;
    * ``blank, duplicate, truncated``: turns without text, repeating the role and
      text of an earlier turn, or not ending with a full stop, exclamation or
      question mark. A turn counts once, for the first that applies;
    * ``illegal``: neighbours whose roles may not follow each other;
    * ``cost, audit``: the cheapest edits, one letter each: K keeps a turn, R gives it
      another role, D deletes it, I inserts an empty one. Blank and repeated turns
      must go. Of equally cheap audits the least is taken;
    * ``repaired_sha256``: digest of the repaired turns, written ``role:text`` on lines.
    """
    rows = _in_order(turns, id_col, turn_col, role_col, text_col).repartition("id")
    again = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy("turn")) > 1
    ordered = rows.withColumn("again", again).sortWithinPartitions("id", *_ORDER, "again")
    id_type = ordered.schema["id"].dataType.simpleString()

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, key, kind = None, None, None

        def written(done: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array(c, kind) if i == 0 else pa.array(c) for i, c in enumerate(zip(*done))]
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            kind, done = batch.schema.field(0).type, []
            rows = zip(*(column.to_pylist() for column in batch.columns))
            for found, part in groupby(rows, key=lambda row: row[0]):
                if current is None or found != key:
                    if current is not None:
                        done.append((key, *current.report()))
                    current, key = _Conversation(), found
                current.add([row[1:] for row in part])
            if done:
                yield written(done)
        if current is not None:
            yield written([(key, *current.report())])

    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    names = ["id", *counts, "audit", "repaired_sha256"]
    schema = f"id {id_type}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string"
    return ordered.mapInArrow(reports, schema).withColumnRenamed("id", id_col)


def _edits(audit: Column, system: Column) -> Column:
    """For each turn that is left after a repair: its edit, the number of the row it comes from, and its new role."""

    @F.pandas_udf("array<struct<edit:string, row:int, new_role:string>>")
    def listed(audits: pd.Series, systems: pd.Series) -> pd.Series:
        out = []
        for edits, first in zip(audits, systems):
            state, row, left = NOTHING, 0, []
            for edit in edits:
                row += edit != "I"
                if edit == "D":
                    continue
                if edit == "K" and state == NOTHING and first:
                    state, role = SYSTEM, None
                else:
                    state, role = _TURN[state]
                left.append({"edit": edit, "row": None if edit == "I" else row, "new_role": None if edit == "K" else role})
            out.append(left)
        return pd.Series(out, dtype=object)

    return listed(audit, system)


def repaired_turns(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The turns of all conversations after their cheapest repair: ``id_col, position, role, text, edit``.

    Faults and edits are those of ``repair_report``. Positions count from zero; conversations
    of which nothing is left have no rows.
    """
    report = repair_report(turns, id_col, turn_col, role_col, text_col)
    rows = _in_order(turns, id_col, turn_col, role_col, text_col)
    rows = rows.withColumn("row", F.row_number().over(Window.partitionBy("id").orderBy(*_ORDER)))
    # The system turn can only be kept as the first that is left.
    kept = F.length(F.regexp_extract("audit", "^D*K", 0))
    opening = report.select(F.col(id_col).alias("of"), "audit", kept.alias("at"))
    system = rows.join(opening, F.col("id").eqNullSafe(F.col("of")) & (F.col("row") == F.col("at")) & F.col("role").startswith("s"), "left_semi")
    system = system.select(F.col("id").alias("with"), F.lit(True).alias("system"))
    edits = (
        opening.join(system, F.col("of").eqNullSafe(F.col("with")), "left")
        .select("of", F.posexplode(_edits(F.col("audit"), F.coalesce("system", F.lit(False)))).alias("position", "e"))
        .select("of", "position", "e.*")
        .withColumnRenamed("row", "source")
    )
    found = edits.join(rows, F.col("of").eqNullSafe(F.col("id")) & (F.col("source") == F.col("row")), "left")
    return found.select(
        F.col("of").alias(id_col), "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit"
    )
