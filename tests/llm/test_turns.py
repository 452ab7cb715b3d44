"""Conversation repair against a search over all edits. All turns here are made up for the tests."""

import hashlib
import heapq
import random

import pytest

from petalwise.llm.turns import cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"
LEGAL = {"su", "ua", "au"}


def search(rows):
    """Cheapest edits and repaired lines by trying edits in order of cost, then of initials."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, at, last, lines = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            return cost, edits, "\n".join(lines)
        if (at, last) in done:
            continue
        done.add((at, last))
        due = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 3, edits + "I", at, due[0], (*lines, due + ":")))
        if at == len(rows):
            continue
        fault, role, text = rows[at]
        heapq.heappush(heap, (cost + 4, edits + "D", at + 1, last, lines))
        if fault in ("blank", "duplicate"):
            continue
        cost += 3 * (fault == "truncated")
        heapq.heappush(heap, (cost + 3, edits + "R", at + 1, due[0], (*lines, f"{due}:{text}")))
        if role[:1] == due[0] or (role[:1] == "s" and last == ""):
            heapq.heappush(heap, (cost, edits + "K", at + 1, role[0], (*lines, f"{role}:{text}")))


def expected(turns):
    """Report of one conversation whose turns come in order, as ``(turn, role, text)``."""
    seen, rows = set(), []
    for _, role, text in turns:
        end = (text or "").rstrip(" \t\n\x0b\x0c\r")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"
        seen.add((role, text))
        rows.append((fault, role or "", text or ""))
    numbers = {turn for turn, _, _ in turns if turn is not None}
    initials = [role[:1] or " " for _, role, _ in rows]
    cost, edits, repaired = search(rows)
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(sum(fault == name for fault, _, _ in rows) for name in ("blank", "duplicate", "truncated")),
        sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])),
        cost,
        edits,
        hashlib.sha256(repaired.encode()).hexdigest(),
    )


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(7)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", "Fine. \t", "ends with\xa0"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", "User"]
    out = {}
    for conv_id in range(150):
        size = rng.choice([1, 2, 3, 4, 6, 9, 30])
        out[conv_id] = [
            (None if n == 0 and rng.random() < 0.2 else 2 * n - n % 3, rng.choice(roles), rng.choice(texts) + rng.choice(["", str(n) + "."]))
            for n in range(size)
        ]
    return out


def test_reports_equal_a_search_over_all_edits(spark, conversations):
    rows = [(conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns]
    table = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), SCHEMA).repartition(5)
    found = {row[0]: tuple(row[1:]) for row in repair_conversations(table).collect()}
    assert found == {conv_id: expected(turns) for conv_id, turns in conversations.items()}


def test_odd_rows(spark):
    long_text = "word " * 200_000 + "end."
    turns = [
        (1, None, None, None),  # names a conversation without turns
        (None, 0, "user", "Hello."),
        (None, 1, "assistant", "Hello."),
        (2, None, None, "no role."),
        (2, 3, "assistant", None),
        (3, 5, "user", long_text),
        (3, 5, "user", long_text),
        (3, 6, "assistant", long_text),
    ]
    table = spark.createDataFrame([(*row, "x") for row in turns], SCHEMA + ", audit string")
    found = {row[0]: tuple(row[1:]) for row in repair_conversations(table).collect()}
    assert found[1] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found[None] == expected([row[1:] for row in turns if row[0] is None])
    assert found[2] == expected([(None, None, "no role."), (3, "assistant", None)])
    assert found[3] == expected([row[1:] for row in turns if row[0] == 3])
    assert repair_conversations(table.limit(0)).collect() == []


def test_long_conversation_is_cheap_to_solve():
    cost, edits = cheapest_edits(bytes([1, 2] * 100_000))
    assert cost == 0 and edits == "K" * 200_000
