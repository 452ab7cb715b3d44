"""Personal data against plain patterns. All names, numbers and addresses here are made up for the tests."""

import hashlib
import random
import re

from petalwise.llm.personal import find_personal_data, personal_data_report


def digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def checked(number: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and checked(digits(v))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
}


def plain_report(text: str | None) -> tuple:
    found = {
        kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text or "") if valid(m.group())]
        for kind, (pattern, valid) in PLAIN.items()
    }
    spans = ",".join(span for kind in found.values() for span in kind)
    return *map(len, found.values()), hashlib.sha256(spans.encode()).hexdigest()


def test_strict_spans_equal_plain_patterns(spark):
    rng = random.Random(4)
    parts = ["a", "b_", "@", "@", ".", "..", "-", " ", "1", "25", "256", "4111111111111111", "+", "+49", "(030)", "é", "🙂", ".com", "_", "\n"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(1500)]
    texts += [None, "", "x" * 2_000 + "@", "7" * 2_000, "1.2.3.4 " * 3_000 + "+49 30 1234567", texts[0]]
    table = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = {row[0]: tuple(row[1:6]) for row in personal_data_report(table).collect()}
    assert found == {i: plain_report(t) for i, t in enumerate(texts)}


def test_votes_add_spans_and_leave_other_text_alone(spark):
    texts = [f"Contact mail: user{i}@example.com or call +49 30 55501{i:02}." for i in range(60)]
    texts += [f"Please call 212 555-01{i:02} today." for i in range(40)]
    texts += ["Write an e-mail to jo (at) example (dot) com"] * 20
    texts += [f"Green Valley has {i} parks, and New Harbour none. Order 4111111111111112." for i in range(200)]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    spans = {row["doc_id"]: [(s["kind"], texts[row["doc_id"]][s["start"] : s["end"]]) for s in row["spans"]] for row in rows}
    assert all(spans[60 + i] == [("phone", f"212 555-01{i:02}")] for i in range(40))
    assert all(spans[100 + i] == [("email", "jo (at) example (dot) com")] for i in range(20))
    assert not any(spans[120 + i] for i in range(200))
    long_runs = [("x" * 1_000_000 + "@",), ("7" * 1_000_000,), ("a.b@" * 200_000,)]
    found = find_personal_data(spark.createDataFrame(long_runs, "text string").selectExpr("length(text) as doc_id", "text")).collect()
    assert all(row["spans"] == [] for row in found if row["doc_id"] != 800_000)
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
