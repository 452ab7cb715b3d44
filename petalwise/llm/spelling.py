"""Spelling variants: words one edit apart, each led to its most frequent form.

The words with a common beginning form an initial state of the vocabulary's
acceptor. From there the acceptor is composed with a transducer that allows one
edit and with the acceptor again; every accepted path is a pair of near words.
Whatever the edit, two near words share their beginning or their end up to the
middle of the letters they have in common. So each word joins the states of its
beginning and, spelled backwards, of its end, and the states are independent
tasks. A state holds words of two lengths that differ in one half only.

Words are runs of Latin letters in which A-Z count as a-z. Null and empty texts
have none, repeated rows count again, and long texts and words are taken whole.
An empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petalwise.llm.components import stored

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LETTERS = 5
MIN_COUNT = 3
DOMINANCE = 2  # how many times as frequent a word's form must be
COUNTED_WORDS = 200_000


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of the texts with their counts; a word comes again when the counter has been emptied."""

    def counts() -> pa.RecordBatch:
        words: Counter[str] = Counter()
        for run, n in runs.items():
            if len(run) >= MIN_LETTERS:
                words[run.encode().lower().decode()] += n  # bytes have only A-Z to lower
        return pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])

    runs: Counter[str] = Counter()
    for batch in batches:
        for text in batch["text"]:
            runs.update(LETTERS.findall(text.as_py() or ""))
            if len(runs) > COUNTED_WORDS:
                yield counts()
                runs.clear()
    yield counts()


def count_words(documents: DataFrame) -> DataFrame:
    """``word`` and ``n`` of the words of at least five letters that occur at least three times."""
    found = documents.select("text").mapInArrow(_counted, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(f"n >= {MIN_COUNT}")


class Acceptor:
    """The minimal automaton that accepts the given sorted, distinct words.

    A state is its arcs, a dictionary from letters to states, with "" for acceptance;
    states from which the same words lead on are one.
    """

    def __init__(self, words: Iterable[str]) -> None:
        self.states: list[dict[str, int]] = []
        self._known: dict[tuple, int] = {}
        path: list[dict[str, int]] = [{}]
        before = ""
        for word in words:
            common = next((i for i, (a, b) in enumerate(zip(before, word)) if a != b), min(len(before), len(word)))
            self._close(path, before, common)
            path += [{} for _ in word[common:]]
            path[-1][""] = -1
            before = word
        self._close(path, before, 0)
        self.start = self._state(path[0])

    def _state(self, arcs: dict[str, int]) -> int:
        key = tuple(arcs.items())
        if key not in self._known:
            self._known[key] = len(self.states)
            self.states.append(arcs)
        return self._known[key]

    def _close(self, path: list[dict[str, int]], word: str, depth: int) -> None:
        while len(path) > depth + 1:
            state = self._state(path.pop())
            path[-1][word[len(path) - 1]] = state


def near_pairs(acceptor: Acceptor) -> Iterator[tuple[str, str]]:
    """Accepted words one edit apart, each pair once: the acceptor, a one-edit transducer and the acceptor composed.

    A composed state is the states of both acceptors, whether the edit is made,
    and a letter barred as the next one: of equal letters in a row only the last is deleted.
    """
    states = acceptor.states
    left: list[str] = []
    right: list[str] = []
    waiting = [(acceptor.start, acceptor.start, False, "", 0, "", "")]
    while waiting:
        a, b, edited, barred, depth, read, written = waiting.pop()
        if depth:
            del left[depth - 1 :], right[depth - 1 :]
            left.append(read), right.append(written)
        one, other = states[a], states[b]
        depth += 1
        if edited:
            if "" in one and "" in other:
                yield "".join(left), "".join(right)
            if len(other) < len(one):
                shared = [letter for letter in other if letter in one]
            else:
                shared = [letter for letter in one if letter in other]
            waiting += [(one[x], other[x], True, "", depth, x, x) for x in shared if x and x != barred]
            continue
        arcs = [(letter, to) for letter, to in one.items() if letter]
        for i, (x, to) in enumerate(arcs):
            waiting.append((to, to, False, "", depth, x, x))
            waiting.append((to, a, True, x, depth, x, ""))
            waiting += [(to, instead, True, "", depth, x, y) for y, instead in arcs[i + 1 :]]


def _near_in_state(shared: int, backwards: bool, half: str, words: dict[str, int]) -> Iterator[tuple[str, str]]:
    """Near words of one initial state that have exactly ``shared`` letters in common.

    Pairs that also share the beginning are left to its own state.
    """
    for left, right in near_pairs(Acceptor(sorted(words))):
        if max(len(left), len(right)) + len(half) != shared + 1:
            continue
        if not backwards:
            yield half + left, half + right
        elif (a := (half + left)[::-1])[: len(half)] != (b := (half + right)[::-1])[: len(half)]:
            yield a, b


_PAIRS = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])


def _paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words in both directions; the words of an initial state come together."""
    state, words = None, {}

    def pairs() -> Iterator[pa.RecordBatch]:
        if len(words) < 2:
            return
        shared, backwards, half = state
        found = []
        whole = (lambda w: (half + w)[::-1]) if backwards else (lambda w: half + w)
        counts = {whole(w): n for w, n in words.items()}
        for a, b in _near_in_state(shared, backwards, half, words):
            found += [{"word": a, "near": b, "near_n": counts[b]}, {"word": b, "near": a, "near_n": counts[a]}]
            if len(found) > 50_000:
                yield pa.RecordBatch.from_pylist(found, _PAIRS)
                found = []
        yield pa.RecordBatch.from_pylist(found, _PAIRS)

    for batch in batches:
        for *key, rest, n in zip(*(batch[c].to_pylist() for c in ("shared", "backwards", "half", "rest", "n"))):
            if key != state:
                yield from pairs()
                state, words = key, {}
            words[rest] = n
    yield from pairs()


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` of all distinct words ``word`` (with count ``n``) one edit apart, both ways."""
    length = F.length("word")
    spelled = F.explode(
        F.array(
            *[
                F.struct((length - less).alias("shared"), F.lit(backwards).alias("backwards"), text.alias("text"))
                for less in (0, 1)
                for backwards, text in ((False, F.col("word")), (True, F.reverse("word")))
            ]
        )
    )
    middle = F.expr("cast(ceil(s.shared / 2) as int)")
    states = words.select("n", spelled.alias("s")).select(
        "s.shared", "s.backwards", F.left("s.text", middle).alias("half"), F.expr("substring(s.text, ceil(s.shared / 2) + 1)").alias("rest"), "n"
    )
    key = ["shared", "backwards", "half"]
    return states.repartition(*key).sortWithinPartitions(*key).mapInArrow(_paired, "word string, near string, near_n long")


def spelling_variants(documents: DataFrame) -> DataFrame:
    """The words of the texts and the forms they vary.

    Returned are ``word``, its ``form`` (the most frequent near word, the first
    in code-point order among equals, if at least twice as frequent as the
    word), the ``root`` that the forms lead to, the word's count ``n``, its near
    words ``n_near`` and the form's count ``form_n``.
    """
    words = stored(count_words(documents), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    follows = -F.col("best.rank") >= DOMINANCE * F.col("n")
    table = stored(
        words.join(near, "word", "left").select(
            "word",
            F.when(follows, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(follows, -F.col("best.rank")).alias("form_n"),
        ),
        "forms",
    )
    # Counts at least double from form to form, so chains are short, and each round halves them.
    roots = table.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        roots = stored(roots, "roots")
        further = roots.toDF("root", "further")
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return table.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
