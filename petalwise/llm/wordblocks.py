"""Texts packed in blocks, each with a dictionary of its distinct words.

Looking up every word occurrence of a large corpus in a table that grows with
the corpus would shuffle the whole corpus. A block keeps its texts as lists of
positions in its own dictionary, so that only each block's distinct words
travel to the table and back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

BLOCK_CHARS = 12_000_000
SLICE_ROWS = 500
SCHEMA = (
    "block long, mark long, words array<string>, counts array<long>,"
    " texts array<struct<doc_id:{id},held_out:boolean,refs:binary>>"
)


def pack_refs(refs: np.ndarray) -> bytes:
    """Word positions as compressed bytes, all low bytes first and all high bytes last."""
    return zstandard.compress(refs.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def unpack_refs(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def pack_blocks(
    batches: Iterator[pa.RecordBatch], split: Callable[[str], Sequence[str]], schema: pa.Schema, block_chars: int = BLOCK_CHARS
) -> Iterator[pa.RecordBatch]:
    """The blocks of one task's ``doc_id``, ``text`` and ``held_out``, each closed at ``block_chars`` characters.

    Only the columns that ``schema`` names are built; ``size`` is the number of distinct words.
    """
    number = TaskContext.get().partitionId() << 32
    index: dict[str, int] = {}
    texts: list[dict] = []
    learned: list[np.ndarray] = []
    rows = chars = 0
    build = {
        "block": lambda: number,
        "mark": lambda: xxhash.xxh3_64_intdigest("\n".join(index)) >> 1,
        "size": lambda: len(index),
        "words": lambda: list(index),
        "counts": lambda: np.bincount(np.concatenate(learned), minlength=len(index)) if learned else np.zeros(len(index), int),
        "texts": lambda: texts,
    }

    def block() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{name: build[name]() for name in schema.names}], schema)

    slices = (batch.slice(at, SLICE_ROWS) for batch in batches for at in range(0, batch.num_rows, SLICE_ROWS))
    for part in slices:
        for doc_id, text, held_out in zip(*(column.to_pylist() for column in part.columns)):
            refs = np.array([index.setdefault(w, len(index)) for w in split(text or "")], np.int64)
            if "texts" in schema.names:
                texts.append({"doc_id": doc_id, "held_out": held_out, "refs": pack_refs(refs)})
            if "counts" in schema.names and not held_out:
                learned.append(refs)
            rows += 1
            chars += len(text or "")
            if chars >= block_chars:
                yield block()
                number, index, texts, learned, rows, chars = number + 1, {}, [], [], 0, 0
    if rows:
        yield block()


def block_schema(documents: DataFrame) -> tuple[str, pa.Schema]:
    """Schema of the blocks of these documents, for Spark and for Arrow."""
    schema = SCHEMA.format(id=documents.schema["doc_id"].dataType.simpleString())
    return schema, documents.sparkSession.createDataFrame([], schema).toArrow().schema


def word_blocks(documents: DataFrame, split: Callable[[str], Sequence[str]], block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Pack rows of ``doc_id``, ``text`` and ``held_out`` into blocks.

    ``counts`` holds how often each word occurs in the texts not held out.
    Blocks are numbered by partition. Who reads them twice without storing
    them joins on ``mark`` too, a digest of the dictionary, to notice if the
    documents came in another order.
    """
    schema, arrow_schema = block_schema(documents)
    rows = documents.select("doc_id", "text", "held_out")
    return rows.mapInArrow(lambda batches: pack_blocks(batches, split, arrow_schema, block_chars), schema)
