"""Score texts with a hidden Markov language model trained on the corpus.

Words are counted over all training texts. Frequent words (at most
``FREQUENT``, as each makes up that share of the corpus) are symbols of the
Markov model themselves; every other word is a class symbol, by its ending,
times the word's share of its class. The count table thus grows with the
corpus while the model that tasks carry does not, and the product is a proper
probability of the text.

Baum-Welch passes read all training texts: tasks add up expected counts, and
only their sums, one row per symbol, reach the driver. Training cuts texts
into passages of ``PASSAGE`` tokens; scoring runs the scaled forward recursion
over each whole text and is exact. The first parameters come from clustering a
bounded sample of ``START_TEXTS`` texts.

Null and empty texts consist of the end token. Each row is scored by itself,
so repeated rows and ids stay as they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petalwise.llm.components import stored
from petalwise.llm.language import held_out
from petalwise.llm.wordblocks import unpack_refs, word_blocks
from petalwise.sources.tables import read_table

STATES = 8
PASSES = 3
FREQUENT = 20_000
CLASSES = 4096
PASSAGE = 128
START_TEXTS = 1000
TOGETHER = 1024
BLOCK_CHARS = 8_000_000
END = ""

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words_of(text: str) -> list[str]:
    """Words with A-Z in lower case, then the end token."""
    return [*_WORD.findall(text.encode().lower().decode()), END]


@dataclass(frozen=True)
class Vocabulary:
    """Corpus totals, the frequent words and the totals of the word classes."""

    tokens: int
    distinct: int
    frequent: dict[str, int]
    class_tokens: np.ndarray
    class_distinct: np.ndarray

    @property
    def symbols(self) -> int:
        return len(self.frequent) + CLASSES


@dataclass(frozen=True)
class Markov:
    """Start, transition and emission probabilities; emissions are one row per symbol."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def count_words(blocks: DataFrame) -> tuple[DataFrame, Vocabulary]:
    """Corpus count, class and, if frequent, spelling of every block's words."""
    tokens = blocks.agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    everywhere = Window.partitionBy("word")
    counts = stored(
        blocks.select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "entry"))
        .select("block", "at", F.col("entry.words").alias("word"), F.col("entry.counts").alias("n"))
        .withColumn("total", F.sum("n").over(everywhere))
        .withColumn("first", F.min("block").over(everywhere) == F.col("block"))
        .select(
            "block",
            "at",
            "total",
            "first",
            (F.crc32(F.right("word", F.lit(3))) % CLASSES).cast("int").alias("class"),
            F.when((F.col("total") > 0) & (F.col("total") * FREQUENT >= tokens), F.col("word")).alias("frequent"),
        ),
        "word_counts",
    )
    once = counts.where("first")
    frequent = sorted(r[0] for r in once.where("frequent is not null").select("frequent").collect())
    class_tokens, class_distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in once.where("frequent is null").groupBy("class").agg(F.sum("total"), F.expr("count_if(total > 0)")).collect():
        class_tokens[row[0]], class_distinct[row[0]] = row[1], row[2]
    distinct = len(frequent) + int(class_distinct.sum())
    return counts, Vocabulary(tokens, distinct, {w: i for i, w in enumerate(frequent)}, class_tokens, class_distinct)


def _sequences(block: pa.Table, words: pa.Table, vocabulary: Vocabulary, schema: pa.Schema) -> pa.Table:
    """Symbols and fixed log-probabilities of every text of a block."""
    order = np.argsort(words["at"].to_numpy())
    total, kind = (words[c].to_numpy()[order] for c in ("total", "class"))
    base = np.log10((total + 0.5) / (vocabulary.tokens + 0.5 * (vocabulary.distinct + 1)))
    share = np.log10((total + 0.5) / (vocabulary.class_tokens[kind] + 0.5 * (vocabulary.class_distinct[kind] + 1)))
    symbol = len(vocabulary.frequent) + kind.astype(np.int64)
    for i, word in enumerate(words["frequent"].take(pa.array(order)).to_pylist()):
        if word is not None:
            symbol[i], share[i] = vocabulary.frequent[word], 0.0
    rows = []
    for text in block["texts"][0].as_py():
        refs = unpack_refs(text["refs"])
        rows.append(
            {
                "doc_id": text["doc_id"],
                "held_out": text["held_out"],
                "n_tokens": len(refs),
                "n_known": int((total[refs] > 0).sum()),
                "base_score": float(base[refs].sum()),
                "share_score": float(share[refs].sum()),
                "symbols": symbol[refs].astype("<u2").tobytes(),
            }
        )
    return pa.Table.from_pylist(rows, schema)


def _side_by_side(texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Groups of similarly long texts, longest first: which, symbols in a row, and where each starts."""
    lengths = np.array([len(t) for t in texts])
    order = np.argsort(-lengths, kind="stable")
    for at in range(0, len(order), TOGETHER):
        which = order[at : at + TOGETHER]
        yield which, np.concatenate([texts[i] for i in which]), np.cumsum(lengths[which]) - lengths[which]


def forward_scores(texts: list[np.ndarray], model: Markov) -> np.ndarray:
    """Log10 probability of each symbol sequence, by the scaled forward recursion."""
    scores = np.zeros(len(texts))
    for which, flat, starts in _side_by_side(texts):
        lengths = np.diff(np.append(starts, len(flat)))
        state, total = np.tile(model.start, (len(which), 1)), np.zeros(len(which))
        for t in range(lengths[0]):
            n = np.searchsorted(-lengths, -t)  # texts longer than t
            state = (state[:n] @ model.move if t else state[:n]) * model.emit[flat[starts[:n] + t]]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            total[:n] += np.log10(scale)
        scores[which] = total
    return scores


def expected_counts(passages: list[np.ndarray], model: Markov) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions of the states over passages (Baum-Welch)."""
    states = len(model.start)
    start, move, emit = np.zeros(states), np.zeros((states, states)), np.zeros_like(model.emit)
    for which, flat, starts in _side_by_side(passages):
        lengths = np.diff(np.append(starts, len(flat)))
        active = [int(np.searchsorted(-lengths, -t)) for t in range(lengths[0])]
        ahead, likely, scales = [], [], []
        for t, n in enumerate(active):
            seen = model.emit[flat[starts[:n] + t]]
            state = (ahead[-1][:n] @ model.move if t else model.start) * seen
            scale = state.sum(axis=1, keepdims=True)
            ahead.append(state / scale), likely.append(seen), scales.append(scale)
        back = np.ones((active[-1], states))
        posterior = np.empty((len(flat), states))
        for t in range(lengths[0] - 1, -1, -1):
            n = active[t]
            if len(back) < n:
                back = np.concatenate([back, np.ones((n - len(back), states))])
            posterior[starts[:n] + t] = ahead[t] * back
            if t:
                weighted = likely[t] * back / scales[t]
                move += ahead[t - 1][:n].T @ weighted
                back = weighted @ model.move.T
        start += posterior[starts].sum(axis=0)
        for k in range(states):
            emit[:, k] += np.bincount(flat, posterior[:, k], minlength=len(emit))
    return start, move * model.move, emit


def _passage_counts(batches: Iterator[pa.RecordBatch], model: Markov) -> Iterator[pa.RecordBatch]:
    """Expected counts of one task: a row per symbol, then one per state's moves and one of starts."""
    states = len(model.start)
    totals = np.zeros((len(model.emit) + states + 1, states))
    for batch in batches:
        passages = []
        for data in batch["symbols"].to_pylist():
            symbols = np.frombuffer(data, "<u2").astype(np.int64)
            passages += np.split(symbols, range(PASSAGE, len(symbols), PASSAGE))
        if passages:
            start, move, emit = expected_counts(passages, model)
            totals += np.concatenate([emit, move, start[None]])
    rows = np.flatnonzero(totals.any(axis=1))
    yield pa.RecordBatch.from_arrays(
        [pa.array(rows, pa.int32()), *(pa.array(totals[rows, k]) for k in range(states))],
        ["row", *(f"s{k}" for k in range(states))],
    )


def _estimate(start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> Markov:
    """Probabilities from expected counts, smoothed so that every symbol stays possible."""
    overall = emit.sum(axis=1) + 0.5
    emit = emit + 50 * (overall / overall.sum())[:, None]
    move, start = move + 0.1, start + 0.1
    return Markov(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def first_model(texts: list[np.ndarray], symbols: int, states: int = STATES) -> Markov:
    """Parameters to start from: states that stand for clusters of texts."""
    if not texts:
        return _estimate(np.zeros(states), np.zeros((states, states)), np.zeros((symbols, states)))
    counts = np.stack([np.bincount(t, minlength=symbols) for t in texts]).astype(np.float32)
    shares = np.sqrt(counts / counts.sum(axis=1, keepdims=True))
    centres = [shares.mean(axis=0)]
    for _ in range(states):  # texts far from all centres so far
        centres.append(shares[np.max([shares @ c for c in centres], axis=0).argmin()])
    nearest = np.stack([shares @ c for c in centres[1:]], axis=1).argmax(axis=1)
    for _ in range(15):
        emit = np.stack([counts[nearest == k].sum(axis=0) for k in range(states)], axis=1).astype(float)
        model = _estimate(np.bincount(nearest, minlength=states), np.eye(states), emit)
        nearest = (counts @ np.log(model.emit).astype(np.float32)).argmax(axis=1)
    return _estimate(np.bincount(nearest, minlength=states), 19 * states * np.eye(states) + 1, emit)


def train(sequences: DataFrame, vocabulary: Vocabulary, passes: int = PASSES) -> Markov:
    """Baum-Welch over all sequences."""
    share = min(1.0, START_TEXTS / max(sequences.count(), 1))
    sample = sequences.select("symbols").sample(share, seed=3).limit(2 * START_TEXTS).collect()
    model = first_model([np.frombuffer(r[0], "<u2").astype(np.int64) for r in sample], vocabulary.symbols)
    columns = [f"s{k}" for k in range(STATES)]
    schema = ", ".join(["row int", *(f"{c} double" for c in columns)])
    for _ in range(passes):

        def counted(batches: Iterator[pa.RecordBatch], model: Markov = model) -> Iterator[pa.RecordBatch]:
            return _passage_counts(batches, model)

        sums = sequences.select("symbols").mapInArrow(counted, schema).groupBy("row").agg(*[F.sum(c).alias(c) for c in columns]).toArrow()
        totals = np.zeros((vocabulary.symbols + STATES + 1, STATES))
        totals[sums["row"].to_numpy()] = np.stack([sums[c].to_numpy() for c in columns], axis=1)
        model = _estimate(totals[-1], totals[-1 - STATES : -1], totals[: vocabulary.symbols])
    return model


def sequence_score(symbols: str, model: Markov) -> Column:
    """Log10 probability of a column of symbol sequences."""

    def scored(column: pa.Array) -> pa.Array:
        return pa.array(forward_scores([np.frombuffer(v, "<u2").astype(np.int64) for v in column.to_pylist()], model))

    return F.arrow_udf(scored, "double")(symbols)


def score_texts(documents: DataFrame) -> DataFrame:
    """Train on the rows of ``doc_id``, ``text``, ``held_out`` that are not held out and score all.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (smoothed word frequencies
    alone) and ``score``; both scores are log10 probabilities.
    """
    blocks = stored(word_blocks(documents, words_of, BLOCK_CHARS), "word_blocks")
    counts, vocabulary = count_words(blocks)
    name = documents.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {name}, held_out boolean, n_tokens long, n_known long, base_score double, share_score double, symbols binary"
    )
    arrow_schema = documents.sparkSession.createDataFrame([], schema).toArrow().schema
    sequences = stored(
        blocks.select("block", "texts")
        .groupBy("block")
        .cogroup(counts.select("block", "at", "total", "class", "frequent").groupBy("block"))
        .applyInArrow(lambda block, words: _sequences(block, words, vocabulary, arrow_schema), schema),
        "sequences",
    )
    model = train(sequences.where("not held_out"), vocabulary)
    return sequences.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        (F.col("share_score") + sequence_score("symbols", model)).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from four fifths of them."""
    documents = read_table(spark, tables_dir, "documents")
    return score_texts(documents.select("doc_id", "text", held_out(1).alias("held_out")))
