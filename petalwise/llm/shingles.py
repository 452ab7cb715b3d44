"""Exact similarity join of documents on their sets of word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches
``percent``. Sets that similar differ in at most ``t`` shingles, with ``t``
given by their sizes. Hashing the shingles into segments therefore leaves at
least one segment equal in both sets whenever more than ``t`` segments are in
use, and only documents that share a segment are compared:

* The number of segments depends on the size band (sizes from ``2**k`` to
  below ``2**(k+1)``); a document is compared in its own band and, where
  sizes allow, with the band below.
* The larger document of a pair needs just ``t + 1`` of its segments. It takes
  those that the fewest documents share, mostly ones of its own, so passages
  that many documents share bring no comparisons.
* Sets that fill too few segments also use segments with one shingle removed,
  which find segments that differ by one, and failing that single shingles.

Candidates are checked exactly on the whole texts, but only if a few hundred
bits allow it: every shingle flips one bit of its document's bitmap, so two
bitmaps cannot differ in more bits than the sets differ in shingles. Equal sets are merged
first, every document is first compared with at most three others, and only
candidates that are still unconnected afterwards are compared with each other,
so large groups of copies cost a few comparisons per document.

Shingles are compared by 64-bit hashes. A null or empty text, or one of white
space only, has an empty set and links with nothing. Rows that share a
``doc_id`` count as one document with all their links; rows without an id
link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petalwise.llm.components import connected_components, stored
from petalwise.sources.tables import read_table

WORDS = 5
PERCENT = 75
MEMBERS_PER_TASK = 500
BITMAP_WORDS = 4  # of 64 bits

# How a document uses a key: to be found and to search in its own band, to search in the band below,
# and the same for the extra keys of sets that fill few segments.
OWN, BELOW, OWN_EXTRA, BELOW_EXTRA = 1, 2, 3, 4
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, hashes: dict[bytes, int], words: int = WORDS) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words; ASCII case and white space only."""
    found = text.encode().lower().split() if text else []
    if not found:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    n = min(words, len(each))
    joined = np.full(len(each) - n + 1, n, np.uint64)
    for i in range(n):
        joined = joined * _STEP + each[i : len(each) - n + 1 + i]
        joined ^= joined >> np.uint64(32)
    return np.unique(_mix(joined))


def most_different(size: int, other: int, percent: int) -> int:
    """Most shingles in which linked sets of these sizes can differ."""
    return (100 - percent) * (size + other) // (100 + percent)


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """Parity of the number of shingles that fall on each bit."""
    odd = np.bincount((shingles & np.uint64(64 * BITMAP_WORDS - 1)).astype(np.int64), minlength=64 * BITMAP_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _parts(shingles: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
    """Number and first position of every segment that sorted shingles fill in a band's partition."""
    parts = np.uint64(max(-(-3 * (1 << band) // 4), min(4 << band, 64)))
    segment = ((shingles >> np.uint64(32)) * parts) >> np.uint64(32)
    starts = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))
    return segment[starts], starts


def _bands(size: int, percent: int) -> list[tuple[int, int, int]]:
    """Bands a set takes part in, its use of the keys there, and the most differences to a smaller partner."""
    band = size.bit_length() - 1
    bands = [(band, OWN, most_different(size, size, percent))]
    largest_below = (1 << band) - 1
    if band and 100 * largest_below >= percent * size:
        bands.append((band - 1, BELOW, most_different(size, largest_below, percent)))
    return bands


def spare_keys(shingles: np.ndarray, percent: int = PERCENT) -> list[int]:
    """How many keys a set can leave out when it searches its own band and the band below."""
    spare = [0, 0]
    for band, use, most in _bands(len(shingles), percent) if len(shingles) else []:
        spare[use - 1] = max(0, len(_parts(shingles, band)[1]) - most - 1)
    return spare


def join_keys(shingles: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """All join keys of a set and its use of each."""
    size = len(shingles)
    keys, uses = [np.empty(0, np.uint64)], [np.empty(0, np.int32)]

    def add(found: np.ndarray, use: int) -> None:
        keys.append(found >> np.uint64(16))  # shorter keys are cheaper to shuffle, and candidates are checked anyway
        uses.append(np.full(len(found), use, np.int32))

    for band, use, most in _bands(size, percent) if size else []:
        segment, starts = _parts(shingles, band)
        salt = _mix(segment + np.uint64((band + 1) << 40))
        sums = np.add.reduceat(shingles, starts)
        whole = _mix(sums + salt)
        add(whole, use)
        if use == OWN:  # a larger partner can differ more
            most = most_different(size, 100 * size // percent, percent)
        if len(starts) > most:
            continue
        sizes = np.diff(np.append(starts, size))
        less_one = _mix(np.repeat(sums + salt, sizes) - shingles)[np.repeat(sizes > 1, sizes)]
        add(np.unique(np.concatenate([whole, less_one])) ^ np.uint64(1 << 62), use + 2)
        if np.minimum(sizes, 2).sum() <= most:
            add(_mix(shingles + np.uint64(band)), use + 2)
    return np.concatenate(keys), np.concatenate(uses)


def _summaries(texts: pa.Array) -> pa.Array:
    """Size, digest, spare keys and bitmap of every text's set; no more than one set is held at a time."""
    hashes = _WordHashes()
    sizes, contents, spare, bits = [], [], [], []
    for text in texts:
        shingles = shingle_set(text.as_py(), hashes)
        sizes.append(len(shingles))
        contents.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
        spare.append(spare_keys(shingles))
        bits.append(bitmap(shingles) if len(shingles) else None)
    return pa.StructArray.from_arrays(
        [
            pa.array(sizes, pa.int64()),
            pa.array(contents, pa.binary()),
            pa.array(spare, pa.list_(pa.int32())),
            pa.array(bits, pa.list_(pa.int64())),
        ],
        ["n_shingles", "content", "spare", "bits"],
    )


def _keyed(batches: Iterator[pa.RecordBatch], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    hashes, seen = _WordHashes(), set()
    for batch in batches:
        ids, keys, uses, waiting = [], [], [], 0
        for row, (doc_id, text) in enumerate(zip(batch["doc_id"], batch["text"]), 1):
            shingles = shingle_set(text.as_py(), hashes)
            content = xxhash.xxh3_64_intdigest(shingles.tobytes())
            if content not in seen:  # equal sets are merged anyway
                seen.add(content)
                k, u = join_keys(shingles)
                ids.append(doc_id.as_py()), keys.append(k), uses.append(u)
                waiting += len(k)
            if waiting > 200_000 or (row == batch.num_rows and waiting):
                of_row = pa.array(np.repeat(np.arange(len(ids)), [len(k) for k in keys]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(ids, id_type).take(of_row), pa.array(np.concatenate(uses))],
                    ["key", "doc", "use"],
                )
                ids, keys, uses, waiting = [], [], [], 0


def _compared(batches: Iterator[pa.RecordBatch], percent: int, id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Pairs that link; rows come sorted with each document ``a`` ahead of its partners ``b``."""
    hashes, current, heads = _WordHashes(), None, []
    for batch in batches:
        left, right = [], []
        for a, b, text in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), batch["text"]):
            shingles = shingle_set(text.as_py(), hashes)
            if a != current:
                current, heads = a, []
            if b is None:
                heads.append(shingles)
                continue
            for head in heads:
                common = len(np.intersect1d(head, shingles, assume_unique=True))
                if common and 100 * common >= percent * (len(head) + len(shingles) - common):
                    left.append(a), right.append(b)
                    break
        yield pa.RecordBatch.from_arrays([pa.array(left, id_type), pa.array(right, id_type)], ["a", "b"])


def _linked(pairs: DataFrame, texts: DataFrame, percent: int, id_type: pa.DataType) -> DataFrame:
    """The candidate pairs ``a``, ``b`` that link, checked on their texts.

    The partners of a document are dealt over several tasks when there are many.
    One join fetches the texts of both sides, as texts are the costliest thing to shuffle.
    """
    groups = pairs.groupBy("a").agg(F.expr(f"count(*) div {MEMBERS_PER_TASK}").alias("last"))
    heads = groups.select(
        "a",
        F.explode(F.sequence(F.lit(0), F.col("last"))).alias("part"),
        F.lit(None).cast(pairs.schema["b"].dataType).alias("b"),
        F.col("a").alias("doc_id"),
    )
    members = pairs.join(groups, "a").select("a", F.expr("pmod(xxhash64(b), last + 1)").alias("part"), "b", F.col("b").alias("doc_id"))
    rows = heads.union(members).join(texts, "doc_id").select("a", "part", "b", "text")
    name = pairs.schema["a"].dataType.simpleString()
    return (
        rows.repartition("a", "part")
        .sortWithinPartitions("a", "part", F.col("b").asc_nulls_first())
        .drop("part")
        .mapInArrow(lambda batches: _compared(batches, percent, id_type), f"a {name}, b {name}")
        .distinct()
    )


def link_documents(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``doc_id``, ``text``.

    Documents link when at least 75% of the distinct five-word shingles of the
    two are common to both; ``component_id`` is the smallest id reachable.
    """
    texts = documents.select("doc_id", "text")
    id_type = texts.select("doc_id").limit(0).toArrow().schema.field(0).type
    name = texts.schema["doc_id"].dataType.simpleString()
    summary = F.arrow_udf(_summaries, "struct<n_shingles:long,content:binary,spare:array<int>,bits:array<long>>")("text")
    sets = stored(texts.select("doc_id", summary.alias("set")).select("doc_id", "set.*"), "shingle_sets")
    texts = texts.where("doc_id is not null")
    filled = sets.where("content is not null and doc_id is not null")
    firsts = filled.groupBy("content").agg(F.min("doc_id").alias("first"))
    alike = stored(
        filled.join(firsts, "content").select("doc_id", "first", F.col("n_shingles").alias("size"), "bits").distinct(), "equal_sets"
    )

    # Keys that several documents have, and for each document all but the most common ones it can spare.
    keyed = texts.mapInArrow(lambda batches: _keyed(batches, id_type), f"key long, doc {name}, use int")
    shared = keyed.withColumn("rows", F.count("*").over(Window.partitionBy("key"))).where("rows > 1")
    limits = filled.groupBy("doc_id").agg(
        F.min("n_shingles").cast("int").alias("size"),
        F.min(F.get("spare", F.lit(0))).alias("spare"),
        F.min(F.get("spare", F.lit(1))).alias("spare_below"),
    )
    costliest = Window.partitionBy("doc", "use").orderBy(F.desc("rows"), "key")
    used = (
        shared.join(limits.withColumnRenamed("doc_id", "doc"), "doc")
        .withColumn("place", F.row_number().over(costliest))
        .withColumn("searches", F.expr(f"use > {BELOW} or place > if(use = {OWN}, spare, spare_below)"))
        .withColumn("found", F.col("use").isin(OWN, OWN_EXTRA))
        .where("searches or found")
    )
    same_key = Window.partitionBy("key")
    mixed = F.struct(F.xxhash64("doc").alias("order"), "doc")
    groups = stored(
        used.withColumn("useful", F.max("searches").over(same_key))
        .withColumn("heads", F.array(F.min("doc").over(same_key), F.max("doc").over(same_key), F.min(mixed).over(same_key)["doc"]))
        .where("useful")
        .select("key", "doc", "size", "searches", "found", "heads"),
        "candidate_groups",
    )

    differing = " + ".join(f"bit_count(x.bits[{i}] ^ y.bits[{i}])" for i in range(BITMAP_WORDS))
    most = f"({100 - PERCENT} * (x.size + y.size)) div {100 + PERCENT}"

    def distinct_sets(pairs: DataFrame) -> DataFrame:
        """The pairs as pairs of the first documents of their sets, without those whose sizes or bitmaps rule out a link."""
        of = F.struct("first", "size", "bits")
        return (
            pairs.join(alike.select(F.col("doc_id").alias("a"), of.alias("x")), "a")
            .join(alike.select(F.col("doc_id").alias("b"), of.alias("y")), "b")
            .where("x.first != y.first")
            .where(f"100 * least(x.size, y.size) >= {PERCENT} * greatest(x.size, y.size) and {differing} <= {most}")
            .select(F.least("x.first", "y.first").alias("a"), F.greatest("x.first", "y.first").alias("b"))
            .distinct()
        )

    # Compare each document with the first, the last and an arbitrary one of its candidates.
    third = F.struct(F.xxhash64(F.col("heads")[2]).alias("order"), F.col("heads")[2].alias("doc"))
    spokes = groups.groupBy("doc").agg(
        F.array(F.min(F.col("heads")[0]), F.max(F.col("heads")[1]), F.min(third)["doc"]).alias("heads")
    )
    tried = stored(distinct_sets(spokes.select(F.explode("heads").alias("a"), F.col("doc").alias("b"))), "pairs")
    lowest = alike.groupBy("doc_id").agg(F.min("first").alias("a"), F.max("first").alias("b")).where("a != b")
    same_id = alike.join(lowest.select("doc_id", "a"), "doc_id").select("a", F.col("first").alias("b"))
    links = stored(_linked(tried, texts, PERCENT, id_type).union(same_id), "linked")

    def components(links: DataFrame) -> DataFrame:
        found = connected_components(links).toDF("first", "component")
        return alike.select("doc_id", "first").join(found, "first", "left").select("doc_id", F.coalesce("component", "first").alias("component")).distinct()

    # Then compare candidates that are still apart.
    bits = alike.groupBy(F.col("doc_id").alias("doc")).agg(F.expr("if(count(*) = 1, min(bits), null)").alias("bits"))
    placed = groups.drop("heads").join(components(links).toDF("doc", "component"), "doc")
    apart = F.min("component").over(same_key) != F.max("component").over(same_key)
    still_open = stored(placed.withColumn("apart", apart).where("apart"), "open_groups").join(bits, "doc")
    member = F.struct("doc", "size", "component", "bits")
    rest = (
        still_open.where("searches").select("key", member.alias("x"))
        .join(still_open.where("found").select("key", member.alias("y")), "key")
        .where("x.component != y.component")
        .where(f"y.size <= x.size and 100 * y.size >= {PERCENT} * x.size and coalesce({differing} <= {most}, true)")
        .select(F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b"))
        .distinct()
    )
    rest = stored(distinct_sets(rest).join(tried, ["a", "b"], "left_anti"), "pairs")
    found = stored(components(links.union(_linked(rest, texts, PERCENT, id_type))), "components")
    return sets.join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("content").isNull(), F.col("doc_id")).otherwise(F.col("component")).alias("component_id")
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return link_documents(read_table(spark, tables_dir, "documents"))
