"""Similarity links and exact top-k search over embedding vectors.

:func:`link_vectors` is an exact metric range join. Vectors go to the cell of
their nearest pivot. By the triangle inequality a vector can only have a
neighbour in another cell if it lies within the search radius of the border
between the two pivots; it then visits that cell too. Cells are joined
independently, large ones in pairs of parts, and only report, per vector, how
many others it links with and one link to its local group.

:func:`top_matches` is an exact branch-and-bound search. A task holds a part
of the vectors column by column, adds up inner products one block of
dimensions at a time, and drops candidates whose score can no longer reach the
k-th best, as the norms of the remaining dimensions bound what is left.

Vectors that are null, empty, or hold null or non-finite components take no
part; vectors of different length never match. Equal vectors are compared
once. Extra columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petalwise.llm.components import connected_components, stored
from petalwise.sources.tables import read_table

SIMILARITY = 0.95
PART_ROWS = 16384
QUERY_ROWS = 4096
MAX_PIVOTS = 1024
ROW_BLOCK = 512
DIMENSION_BLOCK = 16


def usable(vector: str) -> Column:
    """Whether a vector has components and all of them are finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # avoids overflow of the squares
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cells(vectors: pa.Array, pivots: dict[int, np.ndarray], radius: float) -> pa.Array:
    """Cells of each vector: its home first, then lower-numbered cells it may have neighbours in."""
    found = []
    for vector in vectors:
        v = _unit(vector.values.to_numpy().astype(np.float64)[None])[0]
        p = pivots.get(len(v))
        if p is None:
            found.append([0])
            continue
        near = p @ v
        home = int(near.argmax())
        lower = p[:home]
        border = (near[home] - near[:home]) <= radius * np.linalg.norm(lower - p[home], axis=1) + 1e-9
        found.append([home, *np.flatnonzero(border).tolist()])
    return pa.array(found, pa.list_(pa.int32()))


def _join_parts(key: tuple, rows: pa.Table, similarity: float) -> pa.Table:
    """Links between two parts of a cell: counts per vector and one link to its group."""
    _, _, i, j = (k.as_py() for k in key)
    ids, copies, part = (rows[c].to_numpy() for c in ("vec_id", "copies", "part"))
    unit = _unit(_matrix(rows["vector"], len(ids)))
    left, right = np.flatnonzero(part == i), np.flatnonzero(part == j)
    counts, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for at in range(0, len(left), ROW_BLOCK):
        block = left[at : at + ROW_BLOCK]
        linked = unit[block] @ unit[right].T >= similarity
        if i == j:
            linked[np.arange(len(block)), np.arange(at, at + len(block))] = False
        counts[block] += linked @ copies[right]
        if i != j:
            counts[right] += copies[block] @ linked
        for row in np.flatnonzero(linked.any(axis=1)):
            groups = np.unique(np.append(group[right[linked[row]]], group[block[row]]))
            if len(groups) > 1:
                group[np.isin(group, groups)] = groups[0]
    some = np.flatnonzero(counts)
    return pa.table({"vec_id": ids[some], "links": counts[some], "other": ids[group[some]]})


def link_vectors(embeddings: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Vectors link at a cosine of at least ``similarity``. Zero vectors link
    with nothing. Rows sharing a ``vec_id`` and vector count as one vector.
    """
    rows = embeddings.select("vec_id", F.col("embedding").alias("vector"))
    nonzero = usable("vector") & F.exists("vector", lambda x: x != 0)
    distinct = stored(
        rows.where(nonzero & F.col("vec_id").isNotNull())
        .groupBy("vector")
        .agg(F.min("vec_id").alias("vec_id"), F.count_distinct("vec_id").alias("copies")),
        "vectors",
    )
    count = distinct.count()
    wanted = min(MAX_PIVOTS, count // PART_ROWS + 1)
    by_length: dict[int, list] = {}
    for row in distinct.select("vector").orderBy(F.xxhash64("vector")).limit(wanted).collect():
        by_length.setdefault(len(row["vector"]), []).append(row["vector"])
    pivots = {length: _unit(np.array(vectors, float)) for length, vectors in by_length.items()}
    radius = float(np.sqrt(2 - 2 * similarity))

    def assigned(vectors: pa.Array) -> pa.Array:
        return _cells(vectors, pivots, radius)

    # Deal the vectors at home in a cell, then its visitors, into parts; every pair of parts with a home part is a task.
    visits = stored(
        distinct.withColumn("cells", F.arrow_udf(assigned, "array<int>")("vector"))
        .select("vec_id", "copies", "vector", F.size("vector").alias("length"), F.posexplode("cells").alias("visit", "cell"))
        .withColumn("home", F.col("visit") == 0)
        .drop("visit"),
        "visits",
    )
    sizes = visits.groupBy("length", "cell").agg(
        F.expr(f"cast(ceil(count_if(home) / {PART_ROWS}) as int)").alias("homes"),
        F.expr(f"cast(ceil(count_if(not home) / {PART_ROWS}) as int)").alias("guests"),
    )
    tasks = (
        visits.join(F.broadcast(sizes), ["length", "cell"])
        .withColumn("part", F.expr("cast(if(home, pmod(xxhash64(vec_id), homes), homes + pmod(xxhash64(vec_id), guests)) as int)"))
        .withColumn("other", F.explode(F.expr("if(home, sequence(0, homes + guests - 1), sequence(0, homes - 1))")))
        .withColumn("i", F.least("part", "other"))
        .withColumn("j", F.greatest("part", "other"))
    )
    id_type = rows.schema["vec_id"].dataType.simpleString()

    def joined(key: tuple, table: pa.Table) -> pa.Table:
        return _join_parts(key, table, similarity)

    found = stored(
        tasks.select("length", "cell", "i", "j", "vec_id", "copies", "vector", "part")
        .groupBy("length", "cell", "i", "j")
        .applyInArrow(joined, f"vec_id {id_type}, links long, other {id_type}"),
        "vector_links",
    )
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    groups = (
        distinct.join(found.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left")
        .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    linked = F.when(nonzero & F.col("vec_id").isNotNull(), F.col("vector"))
    return (
        rows.select("vec_id", linked.alias("vector"))
        .join(groups, "vector", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def _best(query: np.ndarray, own: np.ndarray, columns: list[np.ndarray], left: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the k best candidates of one query, by score and then id.

    ``columns`` holds the candidates one block of dimensions at a time and
    ``left`` the norms of their dimensions from each block on.
    """
    alive = np.flatnonzero(ids != own)
    score = np.zeros(len(alive), columns[0].dtype)
    at = 0
    for number, block in enumerate(columns, 1):
        values = block if len(alive) == block.shape[1] else block[:, alive]
        score = score + query[at : at + len(block)] @ values
        at += len(block)
        if len(alive) <= k:
            continue
        margin = left[number, alive] * np.linalg.norm(query[at:].astype(float)) * (1 + 1e-9)
        floor = np.partition(score - margin, len(alive) - k)[len(alive) - k]
        keep = score + margin >= floor - 0.5
        alive, score = alive[keep], score[keep]
    order = np.lexsort((ids[alive], -score))[:k]
    return alive[order], score[order]


def _search(rows: pa.Table, k: int) -> pa.Table:
    is_query = rows["is_query"].to_numpy()
    ids = rows["vec_id"].to_numpy()
    values = rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    if float(np.abs(values.astype(float)).max()) ** 2 * values.shape[1] < 2**53:
        values = values.astype(np.float64)  # exact for these sizes, and faster
    queries, candidates = values[is_query], values[~is_query]
    if not len(queries) or not len(candidates):
        return pa.table({"query_id": ids[:0], "vec_id": ids[:0], "score": np.empty(0, np.int64)})
    order = np.argsort(-(candidates.astype(float) ** 2).mean(axis=0), kind="stable")  # heavy dimensions first
    queries, candidates = queries[:, order], np.ascontiguousarray(candidates[:, order].T)
    cuts = range(0, len(order), DIMENSION_BLOCK)
    columns = [candidates[c : c + DIMENSION_BLOCK] for c in cuts]
    left = np.sqrt(np.array([(candidates[c:].astype(float) ** 2).sum(axis=0) for c in [*cuts, len(order)]]))
    query_ids, candidate_ids = ids[is_query], ids[~is_query]
    found = [_best(q, own, columns, left, candidate_ids, k) for q, own in zip(queries, query_ids)]
    return pa.table(
        {
            "query_id": np.repeat(query_ids, [len(a) for a, _ in found]),
            "vec_id": np.concatenate([candidate_ids[a] for a, _ in found]),
            "score": np.concatenate([s for _, s in found]).astype(np.int64),
        }
    )


def top_matches(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The k candidates of highest integer inner product for every query.

    Both tables hold ``vec_id`` and an array of integers ``vector``. A query
    is not matched with its own id. Ties go to the smaller id. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    queries = queries.select("vec_id", "vector").dropDuplicates(["vec_id"])
    parts = {
        "i": max(1, -(-queries.count() // QUERY_ROWS)),
        "j": max(1, -(-candidates.count() // PART_ROWS)),
    }

    def dealt(table: DataFrame, own: str, other: str, is_query: bool) -> DataFrame:
        return table.select(
            F.size("vector").alias("length"),
            F.expr(f"cast(pmod(xxhash64(vec_id), {parts[own]}) as int)").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(parts[other] - 1))).alias(other),
            "vec_id",
            "vector",
            F.lit(is_query).alias("is_query"),
        )

    id_type = candidates.schema["vec_id"].dataType.simpleString()

    def searched(table: pa.Table) -> pa.Table:
        return _search(table, k)

    best = (
        dealt(queries, "i", "j", True)
        .unionByName(dealt(candidates.select("vec_id", "vector"), "j", "i", False))
        .groupBy("length", "i", "j")
        .applyInArrow(searched, f"query_id {id_type}, vec_id {id_type}, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link counts and near-duplicate groups of the embeddings table."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every 20th embedding among all embeddings."""
    quantised = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    rows = read_table(spark, tables_dir, "embeddings").where(usable("embedding")).select("vec_id", quantised.alias("vector"))
    return top_matches(rows.where("vec_id % 20 = 0"), rows.where("vec_id is not null"), 20)
