"""Byte-level BPE encoding and decoding with one encoding per distinct word.

Texts are cut into words by a split pattern, and equal words always encode to
the same ids. Distinct words are therefore shuffled to one place by their hash,
encoded once, and their ids joined back to the blocks of texts they came from,
where each text is put together again by position (see :mod:`.wordblocks`).
Words and ids travel in compressed lists, one per block and hash bucket.
Decoding looks ids up in the table of token bytes.

The rank file is a parameter; its table is of fixed size and travels with the
tasks. Null and empty texts have no ids. Every input row gives one output row,
so repeated rows and ids stay as they are.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalwise.llm.components import stored
from petalwise.llm.wordblocks import block_schema, pack_blocks, pack_refs, unpack_refs
from petalwise.sources.tables import read_table

# The published split pattern of the rank files, with white space as Unicode defines it.
SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"""
    r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Smaller blocks than the default keep a task's memory low while its words are encoded.
BLOCK_CHARS = 4_000_000

_NONE = np.empty(0, np.int64)
_WORD_LISTS = pa.schema(
    [
        ("block", pa.int64()),
        ("mark", pa.int64()),
        ("bucket", pa.int32()),
        ("steps", pa.binary()),
        ("sizes", pa.binary()),
        ("words", pa.binary()),
    ]
)


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=table, special_tokens={})


@lru_cache(maxsize=2)
def token_bytes(ranks: bytes) -> dict[int, bytes]:
    """Bytes of every token id."""
    return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines()) if token}


class _WordIds(dict):
    """Ids of the words seen so far, emptied when it grows large."""

    def __init__(self, encoding: tiktoken.Encoding):
        self.encoding = encoding

    def __missing__(self, word: str) -> np.ndarray:
        if len(self) > 200_000:
            self.clear()
        self[word] = ids = np.array(self.encoding.encode_ordinary(word), "<u4")
        return ids


def split_words(text: str) -> list[str]:
    return SPLIT.findall(text)


def _word_lists(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The words of every block, dealt into buckets by their hash; each list is packed in a few bytes a word."""
    for batch in batches:
        for block, mark, words in zip(*(batch[c].to_pylist() for c in ("block", "mark", "words"))):
            bucket = np.fromiter((xxhash.xxh32_intdigest(w) % buckets for w in words), np.int64, len(words))
            order = np.argsort(bucket, kind="stable")
            filled, starts = np.unique(bucket[order], return_index=True)
            rows = []
            for number, at in zip(filled.tolist(), np.split(order, starts[1:])):
                found = [words[i] for i in at]
                rows.append(
                    {
                        "block": block,
                        "mark": mark,
                        "bucket": number,
                        "steps": pack_refs(np.diff(at, prepend=0)),
                        "sizes": pack_refs(np.array([len(w) for w in found])),
                        "words": zstandard.compress("".join(found).encode()),
                    }
                )
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _WORD_LISTS)


def _encode_lists(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[pa.RecordBatch]:
    """Ids of the words of a bucket; a word that several blocks hold is encoded once."""
    known = _WordIds(_encoding(ranks))
    for batch in batches:
        sizes, ids = [], []
        for lengths, words in zip(batch["sizes"].to_pylist(), batch["words"].to_pylist()):
            ends = np.cumsum(unpack_refs(lengths), dtype=np.int64).tolist()
            text = zstandard.decompress(words).decode()
            encoded = [known[text[start:end]] for start, end in zip([0, *ends], ends)]
            sizes.append(pack_refs(np.array([len(e) for e in encoded])))
            ids.append(pack_refs(np.concatenate(encoded)))
        yield pa.RecordBatch.from_arrays(
            [batch["block"], batch["mark"], batch["steps"], pa.array(sizes, pa.binary()), pa.array(ids, pa.binary())],
            ["block", "mark", "steps", "sizes", "ids"],
        )


def _assemble(batches: Iterator[pa.RecordBatch], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Put the ids of every text of a block together by word position."""
    for batch in batches:
        for row in range(batch.num_rows):
            lists = batch["words"][row].as_py()
            at = np.concatenate([_NONE, *(np.cumsum(unpack_refs(part["steps"]), dtype=np.int64) for part in lists)])
            sizes = np.concatenate([_NONE, *(unpack_refs(part["sizes"]) for part in lists)]).astype(np.int64)
            ids = np.concatenate([_NONE, *(unpack_refs(part["ids"]) for part in lists)]).astype("<u4")
            order = np.argsort(at)
            starts, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
            doc_ids, encoded = [], []
            for text in batch["texts"][row].as_py():
                refs = unpack_refs(text["refs"])
                lengths = sizes[refs]
                first = np.cumsum(lengths) - lengths
                places = np.arange(lengths.sum()) + np.repeat(starts[refs] - first, lengths)
                doc_ids.append(text["doc_id"])
                encoded.append(ids[places].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids, id_type), pa.array(encoded, pa.binary())], ["doc_id", "ids"])


def _decoded(ids: pa.Array, ranks: bytes) -> pa.Array:
    table = token_bytes(ranks)
    return pa.array(
        [None if v is None else b"".join(map(table.__getitem__, np.frombuffer(v, "<u4").tolist())) for v in ids.to_pylist()],
        pa.binary(),
    )


def encode_documents(documents: DataFrame, ranks: bytes, decode: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) of every whole ``text``.

    With ``decode``, also ``decoded``, the bytes that these ids stand for.
    """
    buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select("doc_id", "text", F.lit(True).alias("held_out"))
    _, schema = block_schema(rows)
    words_only = pa.schema([schema.field(c) for c in ("block", "mark", "words")])
    texts_only = pa.schema([schema.field("block"), schema.field("mark"), ("size", pa.int64()), schema.field("texts")])

    def blocks_of(batches: Iterator[pa.RecordBatch], columns: pa.Schema) -> Iterator[pa.RecordBatch]:
        return pack_blocks(batches, split_words, columns, BLOCK_CHARS)

    def assembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _assemble(batches, id_type):
            yield batch.append_column("decoded", _decoded(batch["ids"], ranks)) if decode else batch

    words = (
        rows.mapInArrow(
            lambda batches: _word_lists(blocks_of(batches, words_only), buckets),
            "block long, mark long, bucket int, steps binary, sizes binary, words binary",
        )
        .repartitionById(buckets, "bucket")
        .mapInArrow(lambda batches: _encode_lists(batches, ranks), "block long, mark long, steps binary, sizes binary, ids binary")
    )
    # Stored, so that the texts are not read for both purposes at once, which would double a task's memory.
    words = stored(words, "encoded_words")
    dictionaries = words.groupBy("block", "mark").agg(F.collect_list(F.struct("steps", "sizes", "ids")).alias("words"))
    dictionary = "array<struct<steps:binary,sizes:binary,ids:binary>>"
    no_words = F.array().cast(dictionary)
    changed = F.raise_error(F.lit("the documents changed their order between two reads; store them first")).cast(dictionary)
    id_type = schema.field("texts").type.value_type.field("doc_id").type
    name = documents.schema["doc_id"].dataType.simpleString()
    texts = f"array<struct<doc_id:{name},held_out:boolean,refs:binary>>"
    return (
        rows.mapInArrow(lambda batches: blocks_of(batches, texts_only), f"block long, mark long, size long, texts {texts}")
        .join(dictionaries, ["block", "mark"], "left")
        .select("texts", F.coalesce("words", F.when(F.col("size") > 0, changed).otherwise(no_words)).alias("words"))
        .mapInArrow(assembled, f"doc_id {name}, ids binary" + (", decoded binary" if decode else ""))
    )


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """A rank file of the tokenizer folder (``TOKENIZER_DIR`` unless given)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_digests(documents: DataFrame, ranks: bytes) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    return encode_documents(documents, ranks, decode=True).select(
        "doc_id",
        F.expr("cast(length(ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token digests of the documents table."""
    return token_digests(read_table(spark, tables_dir, "documents"), read_ranks())
