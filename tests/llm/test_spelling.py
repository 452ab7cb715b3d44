"""Spelling variants against a comparison of all words. All texts here are made up for the tests."""

import random
import re
from collections import Counter

from petalwise.llm.spelling import Acceptor, near_pairs, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def expected(texts: list[str | None]) -> dict[str, tuple]:
    found = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            found["".join(c.lower() if c.isascii() else c for c in run)] += 1
    words = {w: n for w, n in found.items() if len(w) >= 5 and n >= 3}
    out = {}
    for word, n in words.items():
        near = [w for w in words if one_edit(word, w)]
        form = min(near, key=lambda w: (-words[w], w), default=None)
        if form is not None and words[form] < 2 * n:
            form = None
        out[word] = (form, n, len(near), words.get(form))
    roots = {}
    for word in out:
        root = word
        while out[root][0] is not None:
            root = out[root][0]
        roots[word] = root
    return {w: (form, roots[w], n, near, form_n) for w, (form, n, near, form_n) in out.items()}


def test_composition_finds_every_pair_once():
    rng = random.Random(2)
    for _ in range(300):
        words = sorted({"".join(rng.choice("aabé") for _ in range(rng.randrange(7))) for _ in range(rng.randrange(40))})
        found = [frozenset(pair) for pair in near_pairs(Acceptor(words))]
        wanted = {frozenset((a, b)) for a in words for b in words if a < b and one_edit(a, b)}
        assert len(found) == len(set(found)) and set(found) == wanted


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice("abéÉ÷Z") for _ in range(rng.randrange(3, 9))) for _ in range(500)]
    counts = [rng.choice([1, 2, 3, 5, 11, 24, 60]) for _ in words]
    stream = [w for w, n in zip(words, counts) for _ in range(n)]
    rng.shuffle(stream)
    giant = "q" * 30_000
    texts = [" ".join(stream[i : i + 40]) for i in range(0, len(stream), 40)]
    texts += [None, "", "12 ?", f"{giant}! {giant}; {giant}", f"{giant}r {giant}r {giant}r"] + ["grüßen 1 GRüßen"] * 2
    table = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n long").repartition(7)
    found = {row[0]: tuple(row[1:]) for row in spelling_variants(table).collect()}
    assert found == expected(texts)
    assert spelling_variants(table.limit(0)).collect() == []
