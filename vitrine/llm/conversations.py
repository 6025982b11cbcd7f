"""Repair conversations whose turns are out of order, empty, repeated or cut off.

A sound conversation has an optional system turn and then users and assistants in turn.
The cheapest repair is the lightest derivation in a weighted deduction system.  Its items
say that the rows from some row on can be completed, at some cost, when the text before them
ended in a given role; keeping, re-roling or deleting the row before, or inserting a turn,
derives further items.  An agenda pops items in the order of cost, so the first derivation
of an item is its lightest, and the search ends with the goal: all rows, nothing before
them.  Costs never fall along a derivation and a free step covers one more row, which makes
the order well founded.  Equal costs go to the edit whose initial comes first; since edits
are put in front of those after them, this also gives the first edit string as a whole.

Turns are sorted over all tasks, so a long conversation is cut into segments.  Each
segment's lightest derivations between all roles are found by itself; at most two segments
a task belong to a conversation that goes on elsewhere, and those are put together first.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from vitrine.session import materialize

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What a turn costs that stays although it is cut off.
TRUNCATED = 3
BLANK_TURN, REPEATED_TURN, TRUNCATED_TURN, SOUND_TURN = "b", "d", "t", "-"
#: The roles that the text may have ended in; START is none, and the only one that a system turn follows.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
BEFORE = {state: [(p, role) for (p, role), q in FOLLOWS.items() if q == state] for state in range(4)}
SOUND_ENDS = (START, ASSISTANT)
ROLE_NAMES = {"u": "user", "a": "assistant"}


@lru_cache(maxsize=1 << 14)
def lightest(marks: str, enter: int = START, leave: int | None = None) -> tuple[int, tuple[str, ...]] | None:
    """Cost and edits of the cheapest repair of the rows in ``marks``, two characters each: fault and role.

    ``enter`` is the role before them. ``leave`` is the one to end in, without inserting after the last
    row; by default they end the conversation. Each row's edits come as one string: what is inserted before
    it, its own, and after the last row what is inserted there. None if no repair ends so.
    """
    rows = len(marks) // 2
    agenda = [(0, 0, "", state, None) for state in (SOUND_ENDS if leave is None else (leave,))]
    done: dict[tuple[int, int], tuple] = {}
    goal = (rows, enter)
    while agenda and goal not in done:
        cost, covered, edit, state, after = heapq.heappop(agenda)
        if (covered, state) in done:
            continue
        done[covered, state] = cost, edit, after
        item = (covered, state)
        if covered or leave is None:
            for p, role in BEFORE[state]:
                if role != "s" and (covered, p) not in done:
                    heapq.heappush(agenda, (cost + COSTS[INSERT], covered, INSERT, p, item))
        if covered == rows:
            continue
        fault, own = marks[2 * (rows - covered) - 2:2 * (rows - covered)]
        heapq.heappush(agenda, (cost + COSTS[DELETE], covered + 1, DELETE, state, item))
        if fault not in (BLANK_TURN, REPEATED_TURN):
            kept = cost + TRUNCATED * (fault == TRUNCATED_TURN)
            for p, role in BEFORE[state]:
                if role == own:
                    heapq.heappush(agenda, (kept, covered + 1, KEEP, p, item))
                if role != "s":
                    heapq.heappush(agenda, (kept + COSTS[REROLE], covered + 1, REROLE, p, item))
    if goal not in done:
        return None
    edits, inserted, at = [], "", goal
    while at is not None:
        _, edit, after = done[at]
        inserted += edit
        if edit not in ("", INSERT):
            edits.append(inserted)
            inserted = ""
        at = after
    if inserted and edits:
        edits[-1] += inserted
    return done[goal][0], tuple(edits)


def place_turns(turns: DataFrame) -> DataFrame:
    """The turns written in order: by conversation, turn, role and text, with ``place`` ascending."""
    keys = ["conv_id", "turn", "role", F.xxhash64("text")]
    columns = [F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text"]
    return materialize(turns.select(*columns).repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(
        "place", F.monotonically_increasing_id()), "turns")


def mark_turns(placed: DataFrame) -> DataFrame:
    """``(conv_id, part, place, marks)``: faults and roles of the turns of a conversation in one written part.

    Blank turns have no visible character, repeated ones the role and text of an earlier turn, and
    truncated ones end without a full stop, exclamation or question mark.
    """
    initial = F.substring(F.coalesce("role", F.lit("")), 1, 1)
    last = F.when(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)), BLANK_TURN).when(
        F.col("text").rlike(r"[^.!?\x20\x09-\x0D][\x20\x09-\x0D]*\z"), TRUNCATED_TURN).otherwise(SOUND_TURN)
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("place")) > 1
    marked = placed.select("conv_id", "role", "place", F.md5("text").alias("digest"), last.alias("last"),
                           F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("initial"))
    fault = F.when(seen & (F.col("last") != BLANK_TURN), REPEATED_TURN).otherwise(F.col("last"))
    rows = marked.select("conv_id", F.shiftright("place", 33).cast("int").alias("part"), "place", F.concat(fault, "initial").alias("mark"))
    return rows.groupBy("conv_id", "part").agg(
        F.min("place").alias("place"), F.array_join(F.sort_array(F.collect_list(F.struct("place", "mark")))["mark"], "").alias("marks"))


def segment_costs(marks: str) -> tuple[list[int | None], list[int]]:
    """What a segment's repairs cost from each role to each and to a sound end, and the order of equal ones."""
    found = [[lightest(marks, enter, leave) for leave in (*range(4), None)] for enter in range(4)]
    order = [sorted(range(5), key=lambda i: "".join(f[i][1]) if f[i] else "~") for f in found]
    return [f[0] if f else None for g in found for f in g], [o.index(i) for o in order for i in range(5)]


def _between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conv, part, marks in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "part", "marks"))):
            rows.append((conv, part, *segment_costs(marks)))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32())))], ["conv_id", "part", "costs", "ranks"])


def join_segments(segments: list[tuple[list[int | None], list[int]]]) -> list[tuple[int, int | None]]:
    """The roles between which each segment of one conversation is repaired in its cheapest repair."""
    choices, ahead = [], {None: 0}
    for costs, ranks in reversed(segments):
        best = {}
        for enter in range(4):
            ways = [(costs[enter * 5 + i] + ahead[leave], ranks[enter * 5 + i], i) for i, leave in enumerate((*range(4), None))
                    if leave in ahead and costs[enter * 5 + i] is not None]
            if ways:
                best[enter] = min(ways)
        choices.append({enter: None if way[2] == 4 else way[2] for enter, way in best.items()})
        ahead = {enter: way[0] for enter, way in best.items()}
    path, state = [], START
    for choice in reversed(choices):
        path.append((state, choice[state]))
        state = choice[state]
    return path


def find_repairs(segments: DataFrame) -> DataFrame:
    """``(conv_id, place, steps)`` for every segment: each row's fault and its edits."""
    several = segments.groupBy("conv_id").agg(F.count("*").alias("n")).filter("n > 1").select(F.col("conv_id").alias("id"))
    # only the first and the last conversation of a part can go on in another one
    split = segments.join(several, F.col("conv_id").eqNullSafe(F.col("id")), "left_semi").select("conv_id", "part", "marks").mapInArrow(
        _between, "conv_id long, part int, costs array<long>, ranks array<int>")
    by_conversation: dict = {}
    for row in sorted(split.collect(), key=lambda r: r["part"]):
        by_conversation.setdefault(row["conv_id"], []).append(row)
    between = {(r["conv_id"], r["part"]): ends for rows in by_conversation.values()
               for r, ends in zip(rows, join_segments([(r["costs"], r["ranks"]) for r in rows]))}

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = []
            for conv, part, marks in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "part", "marks"))):
                _, edits = lightest(marks, *between.get((conv, part), (START, None)))
                steps.append([fault + edit for fault, edit in zip(marks[::2], edits)])
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("place"), pa.array(steps, pa.list_(pa.string()))],
                                             ["conv_id", "place", "steps"])

    return segments.mapInArrow(repair, "conv_id long, place long, steps array<string>")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, step, turn, role, text, fault, edit, new_role)``: every turn and every inserted one, in order.

    Kept and re-roled turns have their role after the repair in ``new_role``, deleted ones null. Inserted
    turns have a ``new_role`` and nothing else. Turns without a number come first; equal numbers are ordered by role
    and text. A null text is blank, a role other than system, user or assistant (by its initial) cannot be
    kept, and rows without a conversation form one. Other columns are not read. An empty table gives no rows.

    All rows of a conversation come from one task, which reads them one after the other and holds none.
    """
    placed = place_turns(turns)
    repairs = find_repairs(materialize(mark_turns(placed), "marks"))
    rows = placed.withColumn("steps", F.lit(None).cast("array<string>")).unionByName(repairs, allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "place", F.col("steps").isNull())

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, step, steps = (), START, 0, iter(())
        for batch in batches:
            out = []
            for conv, turn, role, text, found in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "steps"))):
                if current != (conv,):
                    current, state, step = (conv,), START, 0
                if found is not None:
                    steps = iter(found)
                    continue
                fault, *edits = next(steps)
                for edit in edits:
                    new = None
                    if edit != DELETE:
                        symbol = role[0] if edit == KEEP else "a" if state == USER else "u"
                        state, new = FOLLOWS[state, symbol], role if edit == KEEP else ROLE_NAMES[symbol]
                    out.append((conv, step, None, None, None, None, edit, new) if edit == INSERT else
                               (conv, step, turn, role, text, fault, edit, new))
                    step += 1
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 3 + [pa.string()] * 5)],
                                                 ["conv_id", "step", "turn", "role", "text", "fault", "edit", "new_role"])

    return ordered.mapInArrow(apply, "conv_id long, step long, turn long, role string, text string, fault string, edit string, new_role string")


class _Summary:
    """What the turns of one conversation add up to, taken one by one."""

    def __init__(self, conv: int | None):
        self.conv, self.turns, self.last_turn, self.first_turn = conv, 0, None, None
        self.faults, self.illegal, self.cost, self.edits = {}, 0, 0, []
        self.initial, self.digest, self.written = None, hashlib.sha256(), False

    def add(self, turn: int | None, role: str | None, text: str | None, fault: str | None, edit: str, new_role: str | None) -> None:
        self.edits.append(edit)
        self.cost += COSTS[edit] + TRUNCATED * (fault == TRUNCATED_TURN and edit != DELETE)
        if edit != INSERT:
            self.faults[fault] = self.faults.get(fault, 0) + 1
            initial = (role or "")[:1]
            self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
            self.initial = initial
            if turn is not None and turn != self.last_turn:
                self.first_turn = turn if self.first_turn is None else self.first_turn
                self.turns, self.last_turn = self.turns + 1, turn
        if new_role is not None:
            self.digest.update(f"{chr(10) * self.written}{new_role}:{text or ''}".encode())
            self.written = True

    def row(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return (self.conv, gaps, *(self.faults.get(f, 0) for f in (BLANK_TURN, REPEATED_TURN, TRUNCATED_TURN)), self.illegal,
                self.cost, "".join(self.edits), self.digest.hexdigest())


def summarize_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: its missing turn numbers, faults, role changes
    that a sound one has not, and the cost, edits and resulting text (as a hash of ``role:text`` lines) of its repair."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_ = None

        def rows(done: list[_Summary]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*(d.row() for d in done)), [pa.int64()] * 7 + [pa.string()] * 2)],
                ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"])

        for batch in batches:
            done = []
            for conv, *turn in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault", "edit", "new_role"))):
                if open_ is None or open_.conv != conv:
                    done += [open_] if open_ else []
                    open_ = _Summary(conv)
                open_.add(*turn)
            if done:
                yield rows(done)
        if open_:
            yield rows([open_])

    return repaired.mapInArrow(summarize, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                          "cost long, audit string, repaired_sha256 string")
