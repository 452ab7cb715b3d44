"""Language identification with error-correcting output codes.

Every language owns a codeword of +1/-1 bits. One binary classifier per bit
reads a text's character n-gram profile; the language whose codeword has the
smallest total loss against the classifier outputs wins. Redundant bits let
the decoding survive single classifiers that err, and a small gap between the
two best codewords marks a text as ambiguous.

The classifiers are regularised least-squares fits on a bounded, random
sample of labelled texts (``sample_rows``, shared evenly by the languages);
prediction covers every whole text. Texts that are null or hold no letter are
``und`` with score 0. Rows are judged one by one, so repeated rows agree.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petalwise.sources.tables import read_table

UNDETERMINED = "und"
PROFILE_SIZE = 4096
SAMPLE_ROWS = 3000
CHUNK_BYTES = 2_000_000
AMBIGUOUS_MARGIN = 0.05

_NOT_LETTERS = re.compile(r"[\W\d_]+")
_LATIN = re.compile(r"[a-z]")


def _letters(text: str | None) -> bytes:
    """Lower-case words of letters with single spaces around them; empty without letters."""
    if not text:
        return b""
    clean = _NOT_LETTERS.sub(" ", text.lower()).strip()
    if not _LATIN.search(clean) and not any(map(str.isalpha, clean)):
        return b""
    return b" " + clean.encode("utf-8", "replace") + b" "


def _chunks(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Runs of texts small enough for one vectorised count."""
    chunk, size = [], 0
    for text in texts:
        if chunk and (size + len(text) > CHUNK_BYTES or len(chunk) == 256):
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield chunk


def _profile(chunk: list[bytes]) -> np.ndarray:
    """Square roots of hashed byte-trigram frequencies, one row per text."""
    counts = np.zeros((len(chunk), PROFILE_SIZE))
    joined = np.frombuffer(b"".join(chunk), np.uint8).astype(np.uint32)
    if len(joined) > 2:
        gram = (joined[:-2] << 16) | (joined[1:-1] << 8) | joined[2:]
        slot = ((gram * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int64)
        row = np.repeat(np.arange(len(chunk)), [len(t) for t in chunk])
        inside = row[:-2] == row[2:]  # no trigram may cross from one text into the next
        counts = np.bincount((row[:-2] * PROFILE_SIZE + slot)[inside], minlength=counts.size).reshape(counts.shape)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _profiles(texts: pa.Array) -> pa.Array:
    rows = [p for chunk in _chunks([_letters(t) for t in texts.to_pylist()]) for p in _profile(chunk)]
    return pa.array([r.astype(np.float16).tobytes() if r.any() else None for r in rows], pa.binary())


def codewords(n: int) -> np.ndarray:
    """One row of +1/-1 bits per class, rows far apart and columns all informative."""
    if n < 2:
        return np.ones((n, 1))
    if n <= 5:  # every split of the classes in two
        return np.array([[1 - 2 * (((bits << 1) >> c) & 1) for bits in range(1, 2 ** (n - 1))] for c in range(n)], float)
    rng = np.random.default_rng(7)
    draws = (rng.choice([-1.0, 1.0], size=(n, math.ceil(10 * math.log2(n)))) for _ in range(200))
    return max(draws, key=lambda code: -(code @ code.T - 2 * code.shape[1] * np.eye(n)).max())


@dataclass(frozen=True)
class LanguageModel:
    """Languages with their codewords, and one linear classifier per bit."""

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def decode(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best language index, its score between 0 and 1, and the ambiguity flag."""
        outputs = profiles @ self.weights + self.bias
        loss = np.exp(-outputs[:, None, :] * self.code[None]).mean(axis=2)
        share = np.exp(-5 * (loss - loss.min(axis=1, keepdims=True)))
        share /= share.sum(axis=1, keepdims=True)
        ordered = np.sort(share, axis=1)
        gap = ordered[:, -1] - ordered[:, -2] if len(self.languages) > 1 else np.ones(len(share))
        return share.argmax(axis=1), ordered[:, -1], gap < AMBIGUOUS_MARGIN


def train_language_model(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, ridge: float = 0.01) -> LanguageModel:
    """Fit one classifier per codeword bit on a sample of rows with ``text`` and ``lang``."""
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    share = {lang: min(1.0, sample_rows / len(counts) / n) for lang, n in counts.items()}
    sample = (
        rows.sampleBy("lang", share, seed=11).select("lang", F.arrow_udf(_profiles, "binary")("text").alias("profile")).dropna().toArrow()
        if counts
        else pa.table({"lang": pa.array([], pa.string())})
    )
    labels = sample["lang"].to_pylist()
    languages = tuple(sorted(set(labels)))
    code = codewords(len(languages))
    if not languages:
        return LanguageModel((), code, np.zeros((PROFILE_SIZE, 1)), np.zeros(1))
    x = np.empty((len(labels), PROFILE_SIZE), np.float32)
    for row, profile in zip(x, sample["profile"]):
        row[:] = np.frombuffer(profile.as_py(), np.float16)
    del sample
    which = np.array([languages.index(lang) for lang in labels])
    balance = np.sqrt(len(labels) / (len(languages) * np.bincount(which)))[which][:, None].astype(np.float32)
    centre = x.mean(axis=0, dtype=float).astype(np.float32)
    targets = code[which]
    bias = targets.mean(axis=0)
    x -= centre  # in place, as the profiles are the largest thing on the driver
    x *= balance
    products = x @ x.T
    products[np.diag_indices_from(products)] += ridge
    weights = (x.T @ np.linalg.solve(products, ((targets - bias) * balance).astype(np.float32))).astype(float)
    return LanguageModel(languages, code, weights, bias - centre @ weights)


def language_of(model: LanguageModel, text: str | Column) -> Column:
    """Struct column ``lang_pred``, ``score``, ``ambiguous`` for a text column."""

    @F.arrow_udf("struct<lang_pred:string,score:double,ambiguous:boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores, unclear = [], [], []
        for chunk in _chunks([_letters(t) for t in texts.to_pylist()]):
            if model.languages:
                best, score, flag = model.decode(_profile(chunk))
            else:
                best, score, flag = np.zeros(len(chunk), int), np.zeros(len(chunk)), np.zeros(len(chunk), bool)
            for text, b, s, f in zip(chunk, best, score, flag):
                known = bool(text) and bool(model.languages)
                names.append(model.languages[b] if known else UNDETERMINED)
                scores.append(float(s) if known else 0.0)
                unclear.append(bool(f) or not known)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(unclear, pa.bool_())],
            ["lang_pred", "score", "ambiguous"],
        )

    return predict(text)


def held_out(fold: int) -> Column:
    """Whether a row belongs to the fifth of the documents kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == fold, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = train_language_model(documents.where(~held_out(0)))
    return documents.select(
        "doc_id", held_out(0).alias("held_out"), language_of(model, "text").alias("language")
    ).select("doc_id", "held_out", "language.*")
