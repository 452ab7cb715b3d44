"""Repair of conversations whose turns are blank, repeated, cut short or out of order.

A repaired conversation is empty or an optional system turn followed by pairs
of a user and an assistant turn. Edits have integer costs: keep a turn (0),
give it the role that is due (3), delete it (4) or insert an empty turn (3).
Blank and repeated turns must go; a turn without a closing mark costs 3 more
unless it is deleted. The cheapest edits are a shortest path over a lattice of
turns and roles, found by the auction algorithm: a path grows along the arc
that its last node can afford, and shrinks after raising that node's price.
The prices that remain show which arcs are tight. Among equally cheap edits the
first in alphabetical order of their initials (D, I, K, R) is taken.

A conversation is solved in stretches, from its last turn back, so the work
grows in proportion to its length. One byte per turn decides the edits; texts
are only streamed in order to digest the result, so a very long conversation
takes one task's time but no more memory than its list of edits.

Turns are ordered by ``turn`` (nulls first), then by content. A null text is
blank, and a null role none of the three. A row that holds nothing but its
``conv_id`` names a conversation without adding a turn. Rows without a
``conv_id`` form one conversation. Repeated rows are repeated turns. An empty
table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RETYPE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
SPACE = " \t\n\x0b\x0c\r"
STRETCH = 4

SYSTEM, USER, ASSISTANT, OTHER = range(4)
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
NAMES = {USER: "user", ASSISTANT: "assistant"}

# States of a repaired conversation: nothing yet, or the last role plus one.
START, AFTER_USER = 0, USER + 1
END_PRICES = (0, 2 * INSERT, INSERT, 0)
END_EDITS = ("", "II", "I", "")


def role_due(state: int) -> int:
    """The role that may follow in a state, other than an opening system turn."""
    return ASSISTANT if state == AFTER_USER else USER


def _arcs(code: int, state: int) -> list[tuple[str, int, int, int]]:
    """Edits of a turn in a state: initial, turns consumed, cost and next state, in order of the initials."""
    fault, role = divmod(code, 4)
    due = role_due(state)
    arcs = [("D", 1, DELETE, state), ("I", 0, INSERT, due + 1)]
    if fault not in (BLANK, DUPLICATE):
        more = UNFINISHED if fault == TRUNCATED else 0
        if role == due or (role == SYSTEM and state == START):
            arcs.append(("K", 1, more, role + 1))
        arcs.append(("R", 1, RETYPE + more, due + 1))
    return arcs


ARCS = [[_arcs(code, state) for state in range(4)] for code in range(16)]


@lru_cache(maxsize=100_000)
def _solve(codes: bytes, beyond: tuple[int, ...]) -> list[tuple[int, str, int]]:
    """Cost, edits and final state of the cheapest way through a stretch from each state.

    ``beyond`` holds the exact prices of the states after the stretch.
    """
    last = len(codes)
    price = [[min(beyond)] * 4 for _ in codes] + [list(beyond)]
    for origin in range(4):
        path = [(0, origin)]
        while path[-1][0] < last:
            at, state = path[-1]
            offer, following = min((cost + price[at + step][to], (at + step, to)) for _, step, cost, to in ARCS[codes[at]][state])
            if price[at][state] < offer:
                price[at][state] = offer
                if len(path) > 1:
                    path.pop()
            else:
                path.append(following)

    # Prices off the found paths are only lower bounds, so a tight arc counts if tight arcs lead on to the end.
    tight = [[[] for _ in range(4)] for _ in codes] + [[[("", 0, state)] for state in range(4)]]
    for at in range(last - 1, -1, -1):
        for _ in range(3):  # at most two insertions precede a turn
            for state in range(4):
                tight[at][state] = [
                    (edit, at + step, to)
                    for edit, step, cost, to in ARCS[codes[at]][state]
                    if price[at][state] == cost + price[at + step][to] and tight[at + step][to]
                ]
    found = []
    for origin in range(4):
        at, state, edits = 0, origin, []
        while at < last:
            edit, at, state = tight[at][state][0]
            edits.append(edit)
        found.append((price[0][origin], "".join(edits), state))
    return found


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and initials of the cheapest edits; a code is ``4 * fault + role`` of one turn."""
    cost, prices, solved = 0, END_PRICES, []
    for start in range((len(codes) - 1) // STRETCH * STRETCH, -1, -STRETCH):
        low = min(prices)
        found = _solve(codes[start : start + STRETCH], tuple(p - low for p in prices))
        cost, prices = cost + low, tuple(price for price, _, _ in found)
        solved.append(found)
    state, edits = START, []
    for found in reversed(solved):
        _, some, state = found[state]
        edits.append(some)
    return cost + prices[START], "".join(edits) + END_EDITS[state]


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


class _Turns:
    """The turns of one conversation, read in order."""

    def __init__(self) -> None:
        self.codes = bytearray()
        self.first = self.last = None
        self.distinct = 0

    def add(self, turn: int | None, code: int) -> None:
        self.codes.append(code)
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.distinct += 1

    def report(self) -> dict:
        roles = bytes(code % 4 for code in self.codes)
        faults = bytes(code // 4 for code in self.codes)
        legal = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
        cost, audit = cheapest_edits(bytes(self.codes))
        return {
            "gaps": 0 if self.first is None else self.last - self.first + 1 - self.distinct,
            "blank": faults.count(BLANK),
            "duplicate": faults.count(DUPLICATE),
            "truncated": faults.count(TRUNCATED),
            "illegal": sum(pair not in legal for pair in zip(roles, roles[1:])),
            "cost": cost,
            "audit": audit,
        }


def _reports(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Faults and edits of every conversation; its rows come together and in order."""
    current, turns = None, None
    for batch in batches:
        done = []
        for conv_id, turn, code in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "code"))):
            if turns is None or conv_id != current:
                if turns is not None:
                    done.append({"conv_id": current, **turns.report()})
                current, turns = conv_id, _Turns()
            if code is not None:
                turns.add(turn, code)
        yield pa.RecordBatch.from_pylist(done, schema)
    if turns is not None:
        yield pa.RecordBatch.from_pylist([{"conv_id": current, **turns.report()}], schema)


class _Digest:
    """SHA-256 of a repaired conversation, written turn by turn."""

    def __init__(self, audit: str) -> None:
        self.audit, self.at, self.state, self.written = audit, 0, START, False
        self.sha = hashlib.sha256()

    def write(self, role: int, name: str, text: str) -> None:
        self.sha.update(f"{chr(10) if self.written else ''}{name}:{text}".encode())
        self.state, self.written = role + 1, True

    def insert(self) -> None:
        while self.audit[self.at : self.at + 1] == "I":
            role = role_due(self.state)
            self.write(role, NAMES[role], "")
            self.at += 1

    def turn(self, name: str | None, text: str | None) -> None:
        self.insert()
        edit = self.audit[self.at]
        self.at += 1
        if edit == "K":
            self.write("sua".index(name[0]), name, text or "")
        elif edit == "R":
            role = role_due(self.state)
            self.write(role, NAMES[role], text or "")

    def result(self) -> str:
        self.insert()
        return self.sha.hexdigest()


def _digests(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Reports completed by the digest of the repaired texts; a report comes ahead of its turns."""
    report, digest = None, None
    for batch in batches:
        done = []
        for row in range(batch.num_rows):
            found = batch["report"][row].as_py()
            if found is None:
                digest.turn(batch["role"][row].as_py(), batch["text"][row].as_py())
                continue
            if report is not None:
                done.append({**report, "repaired_sha256": digest.result()})
            report, digest = {"conv_id": batch["conv_id"][row].as_py(), **found}, _Digest(found["audit"])
        yield pa.RecordBatch.from_pylist(done, schema)
    if report is not None:
        yield pa.RecordBatch.from_pylist([{**report, "repaired_sha256": digest.result()}], schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and digest of the repaired text of every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returned per
    ``conv_id``: missing turn numbers (``gaps``), turns that are ``blank``,
    ``duplicate`` or ``truncated`` (the first fault counts), neighbouring roles
    out of order (``illegal``), the ``cost`` of the edits, their initials in
    order (``audit``) and ``repaired_sha256`` of the ``role:text`` lines.
    """
    rows = turns.select("conv_id", "turn", "role", "text")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    is_turn = F.coalesce(F.col("turn").cast("string"), F.col("role"), F.col("text")).isNotNull()
    rows = rows.withColumn("content", F.when(is_turn, content))

    end = F.right(F.rtrim(text, F.lit(SPACE)), F.lit(1))
    initial = F.coalesce(F.array_position(F.array(*map(F.lit, "sua")), F.left(role, F.lit(1))), F.lit(0))
    marks = rows.select(
        "conv_id",
        "turn",
        "content",
        F.when(initial > 0, initial - 1).otherwise(OTHER).alias("role"),
        F.when(end == "", BLANK).when(~end.isin(*".!?"), TRUNCATED).otherwise(0).alias("fault"),
    ).repartition("conv_id", "content")
    # Sorted copies of one text follow each other, so a turn is a repetition if the row before has its content.
    seen = F.expr("lag(content) over (partition by conv_id, content order by turn nulls first)").isNotNull()
    fault = F.when((F.col("fault") != BLANK) & seen, DUPLICATE).otherwise(F.col("fault"))
    codes = marks.select(
        "conv_id", "turn", "content", F.when(F.col("content").isNotNull(), 4 * fault + F.col("role")).cast("int").alias("code")
    )
    name = rows.schema["conv_id"].dataType.simpleString()
    order = [F.col("turn").asc_nulls_first(), "content"]
    session = turns.sparkSession

    def arrow_schema(columns: str) -> pa.Schema:
        return session.createDataFrame([], columns).toArrow().schema

    reported = arrow_schema(f"conv_id {name}, {REPORT}")
    reports = (
        codes.repartition("conv_id")
        .sortWithinPartitions("conv_id", *order)
        .mapInArrow(lambda batches: _reports(batches, reported), f"conv_id {name}, {REPORT}")
    )
    result = f"conv_id {name}, {REPORT}, repaired_sha256 string"
    digested = arrow_schema(result)
    none = F.lit(None)
    heads = reports.select(
        "conv_id", F.struct(*reports.columns[1:]).alias("report"), none.cast(rows.schema["turn"].dataType).alias("turn"),
        none.cast("string").alias("content"), none.cast("string").alias("role"), none.cast("string").alias("text"),
    )
    texts = rows.where("content is not null").select(
        "conv_id", none.cast(heads.schema["report"].dataType).alias("report"), "turn", "content", "role", "text"
    )
    return (
        heads.union(texts)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("report").isNull(), *order)
        .mapInArrow(lambda batches: _digests(batches, digested), result)
    )
