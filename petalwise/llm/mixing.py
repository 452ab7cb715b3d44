"""Interleave document sources so that every prefix keeps the target weights.

Documents of a source form blocks. The blocks of all sources share one output
line, one block per slot, scheduled as proportionate-fair tasks: a source's
next block is released when the source's fair share reaches the blocks it has
placed, is due when the share reaches one more, and each slot goes to the
released block that is due first. At every slot a source is then less than
one block away from its share. When a source runs out, the others split its
slots in proportion to their weights. No document is dropped or repeated.

Release and due slots follow from the weights over the whole line, in parts of
a billion, so no rounding adds up however long the line is. Slots are dealt in
stretches of ``resolution``, each taking over where the one before it ended.

Documents are ordered within their source by a hash of ``doc_id``. A null
source is a source of its own; rows that share an id are all placed; an empty
table gives an empty result. Everything is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petalwise.sources.tables import read_table

BLOCK_DOCS = 32
RESOLUTION = 1000
TEMPERATURE = 0.7
PARTS = 1_000_000_000
BUCKET_DOCS = 20_000

# Slots shared out when every source has had the time in which source a places k blocks, times the share of a.
_SHARED_OUT = "aggregate(sources, 0L, (n, b) -> n + least(b.share * ({k}), b.blocks * {a}.share))"
# The window of block k of source a; a source without blocks left is never released.
_WINDOW = f"""
named_struct(
  'due', ({_SHARED_OUT.replace("{k}", "{k} + 1")} + {{a}}.share - 1) div {{a}}.share,
  'i', {{i}},
  'released', if({{k}} < {{a}}.blocks, {_SHARED_OUT} div {{a}}.share, {2**63 - 1}L),
  'block', {{k}}, 'blocks', {{a}}.blocks, 'share', {{a}}.share)
"""
# Per stretch, the block of every slot as its number times the count of sources plus the index of its source.
_LINE = f"""
aggregate(
  sequence(0L, (slots - 1) div {{resolution}}),
  named_struct('next', transform(sources, (a, i) -> {_WINDOW.format(a="a", i="i", k="0L")}),
               'stretches', cast(array() as array<array<bigint>>)),
  (line, stretch) -> transform(
    array(aggregate(
      sequence(stretch * {{resolution}}, least((stretch + 1) * {{resolution}}, slots) - 1),
      named_struct('next', line.next, 'turns', cast(array() as array<bigint>)),
      (state, slot) -> transform(
        array(array_min(filter(state.next, w -> w.released <= slot))),
        pick -> named_struct(
          'next', transform(state.next, w -> if(w.i = pick.i, {_WINDOW.format(a="w", i="w.i", k="(w.block + 1)")}, w)),
          'turns', concat(state.turns, array(pick.block * size(sources) + pick.i)))
      )[0])),
    dealt -> named_struct('next', dealt.next, 'stretches', concat(line.stretches, array(dealt.turns)))
  )[0]
).stretches
"""


def _source_table(rows: DataFrame, weights: Mapping[str, float] | None, block_docs: int) -> DataFrame:
    """Documents, blocks and weight of every source."""
    counts = rows.groupBy("source").agg(F.count("*").alias("docs"))
    if weights is None:
        weight = F.pow("docs", F.lit(TEMPERATURE))
    else:
        if not weights or min(weights.values()) <= 0:
            raise ValueError("every source needs a weight above 0")
        table = F.create_map(*[F.lit(v) for name, w in weights.items() for v in ("=" + name, float(w))])
        weight = F.coalesce(table[F.col("source")], F.lit(float(min(weights.values()))))
    return counts.withColumn("blocks", F.ceil(F.col("docs") / block_docs)).withColumn("weight", weight)


def _schedule(sources: DataFrame, resolution: int) -> DataFrame:
    """The slot of every block of every source."""
    return (
        sources.agg(F.sort_array(F.collect_list(F.struct("source", "blocks", "weight"))).alias("all"))
        .where("size(all) > 0")
        .withColumn("weight", F.expr("aggregate(all, 0D, (n, s) -> n + s.weight)"))
        .select(
            F.expr("transform(all, s -> s.source)").alias("names"),
            F.expr("aggregate(all, 0L, (n, s) -> n + s.blocks)").alias("slots"),
            F.expr(
                f"""transform(all, s -> named_struct(
                    'blocks', s.blocks, 'share', greatest(1L, cast(round({PARTS} * s.weight / weight) as bigint))))"""
            ).alias("sources"),
        )
        .select("names", F.posexplode(F.expr(_LINE.format(resolution=f"{resolution}L"))).alias("stretch", "turns"))
        .select("names", "stretch", F.posexplode("turns").alias("at", "turn"))
        .select(
            F.expr("names[cast(turn % size(names) as int)]").alias("source"),
            F.expr("turn div size(names)").alias("block"),
            F.expr(f"stretch * {resolution}L + at").alias("slot"),
        )
    )


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str, float] | None = None,
    block_docs: int = BLOCK_DOCS,
    resolution: int = RESOLUTION,
) -> DataFrame:
    """Place every row of ``documents`` (``doc_id``, ``source``, any more) on the output line.

    ``weights`` gives the target weight by source; sources it leaves out get
    the smallest one. Without it the weight is the document count to the power
    0.7, which favours small sources. Returns ``row`` (the input row),
    ``block`` (number within the source), ``slot`` and ``place`` within the
    block; ordering by slot and place gives the mixture. There may be any number
    of sources; the time to schedule grows with blocks times sources.
    """
    rows = documents.select(
        F.struct("*").alias("row"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source"),
        F.xxhash64("doc_id").alias("order"),
    )
    sources = _source_table(rows, weights, block_docs)
    bucketed = rows.join(F.broadcast(sources.select("source", "docs")), "source").withColumn(
        "bucket", F.expr(f"pmod(order, docs div {BUCKET_DOCS} + 1)")
    )
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        bucketed.groupBy("source", "bucket")
        .agg(F.count("*").alias("n"))
        .select("source", "bucket", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    )
    slots = (
        offsets.withColumn("block", F.explode(F.expr(f"sequence(earlier div {block_docs}, (earlier + n - 1) div {block_docs})")))
        .join(_schedule(sources, resolution), ["source", "block"])
        .groupBy("source", "bucket", "earlier")
        .agg(F.sort_array(F.collect_list(F.struct("block", "slot"))).alias("slots"))
    )
    within = Window.partitionBy("source", "bucket").orderBy("order", "row.doc_id")
    return (
        bucketed.withColumn("number", F.row_number().over(within) - 1)
        .join(slots, ["source", "bucket"])
        .withColumn("number", F.col("number") + F.col("earlier"))
        .withColumn("block", F.expr(f"number div {block_docs}"))
        .select(
            "row",
            "block",
            F.expr("slots[cast(block - slots[0].block as int)].slot").alias("slot"),
            F.expr(f"cast(number % {block_docs} as int)").alias("place"),
        )
    )


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document lands when all sources are mixed to tempered weights."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "source")
    return mix_sources(documents).select("row.doc_id", "row.source", "block", "slot", "place")
