"""Format conversations that call tools as canonical JSON messages.

Tool calls and their results arrive as separate tables and are joined by
conversation and call id, as ids may start anew in every conversation. A call may use the result of an earlier call (``after``); calls are
ordered so that every call follows the one it depends on, and each result
follows its call. Arguments are checked against the tool's schema. Everything
is DataFrame expressions.

One row comes out per message, call and result, with the columns that order
it, so that a conversation of any length never has to fit in one task:
``conv_id``, ``turn``, ``depth``, ``call_id``, ``part`` (0 message, 1 call, 2
result). ``json`` has sorted keys and no spaces. ``problems`` lists what is
wrong with a call or result: ``unknown_tool``, ``invalid_json``,
``missing:<name>``, ``unexpected:<name>``, ``type:<name>``, ``unknown_call``,
``no_result``, ``unknown_dependency``, ``cycle``, ``duplicate_id``. Calls in a
cycle keep their own turn.

Identical rows of a call count once. Different calls with one id in one
conversation are all kept and marked ``duplicate_id``; results and dependencies
that name the id go with the smallest of them. Every message and result row is
kept. Null texts become JSON null. Rows without a call id are
reported as they are and join with nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petalwise.llm.components import stored

# JSON types as Spark names the type of a parsed value.
TYPE_PATTERNS = {
    "string": "^STRING$",
    "integer": "^(BIGINT|INT|SMALLINT|TINYINT)$",
    "number": "^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$",
    "boolean": "^BOOLEAN$",
    "array": "^ARRAY",
    "object": "^OBJECT",
}


def _key(call_id: str):
    """A call id within its conversation; rows without a conversation share one."""
    return F.when(F.col(call_id).isNotNull(), F.struct("conv_id", F.col(call_id).alias("id")))


def _ordered(calls: DataFrame) -> DataFrame:
    """Add ``depth`` and the turn from which each call can run.

    Every round doubles the distance a call looks back along its chain of
    dependencies, so chains of any length take a logarithmic number of rounds.
    """
    known = calls.select(F.col("key").alias("after_key"), F.lit(True).alias("known"))
    chains = stored(
        calls.join(known, "after_key", "left").select(
            "key",
            F.when(F.col("known"), F.col("after_key")).alias("up"),
            F.col("known").cast("long").alias("depth"),
            F.col("turn").alias("start"),
        ).fillna(0, ["depth"]),
        "call_chains",
    )
    rounds = max(chains.count(), 1).bit_length()
    for _ in range(rounds):
        if chains.where("up is not null").isEmpty():
            break
        above = chains.select(F.col("key").alias("up"), F.struct("up", "depth", "start").alias("above"))
        chains = stored(
            chains.join(above, "up", "left").select(
                "key",
                F.col("above.up").alias("up"),
                (F.col("depth") + F.coalesce("above.depth", F.lit(0))).alias("depth"),
                F.greatest("start", "above.start").alias("start"),
            ),
            "call_chains",
        )
    looping = F.col("up").isNotNull()
    return calls.join(chains, "key", "left").select(
        calls["*"],
        F.when(~looping, F.col("depth")).otherwise(0).alias("depth"),
        F.when(~looping, F.col("start")).otherwise(F.col("turn")).alias("start"),
        F.coalesce(looping, F.lit(False)).alias("cycle"),
    )


def _linked(calls: DataFrame) -> DataFrame:
    """Distinct calls in order; ``first`` marks the one that stands for its id."""
    fields = F.struct("turn", "tool", "arguments", "after")
    unnamed = calls.where("call_id is null").select("conv_id", "call_id", fields.alias("call"))
    named = stored(calls.where("call_id is not null").select(_key("call_id").alias("key"), fields.alias("call")).distinct(), "named_calls")
    heads = named.groupBy("key").agg(F.min("call").alias("head"), (F.count("*") > 1).alias("duplicate"))

    def row(call, first, duplicate):
        return ["conv_id", "call_id", f"{call}.*", F.lit(first).alias("first"), duplicate.alias("duplicate")]

    def keyed(rows):
        return rows.withColumn("key", _key("call_id")).withColumn("after_key", _key("after"))

    ids = {"conv_id": F.col("key.conv_id"), "call_id": F.col("key.id")}
    ordered = stored(_ordered(keyed(heads.withColumns(ids).select(row("head", True, F.col("duplicate"))))), "calls")
    others = named.join(heads.where("duplicate"), "key").where("call != head").withColumns(ids).select(row("call", False, F.lit(True)))
    above = ordered.select(F.col("key").alias("after_key"), F.struct("depth", "start", "cycle").alias("above"))
    looping = F.coalesce(F.col("above.cycle") | (F.col("after") == F.col("call_id")), F.lit(False))
    others = keyed(others).join(above, "after_key", "left").select(
        *[c for c in ordered.columns if c not in ("depth", "start", "cycle")],
        F.when(looping | F.col("above").isNull(), 0).otherwise(F.col("above.depth") + 1).alias("depth"),
        F.when(looping, F.col("turn")).otherwise(F.greatest("turn", "above.start")).alias("start"),
        looping.alias("cycle"),
    )
    alone = keyed(unnamed.select(row("call", False, F.lit(False)))).select(
        "*", F.lit(0).cast("long").alias("depth"), F.col("turn").alias("start"), F.lit(False).alias("cycle")
    )
    return stored(ordered.unionByName(others).unionByName(alone), "calls")


def _argument_problems(arguments: str, parameters: str):
    """Names of parameters that are missing, unexpected or of another type."""
    given, wanted = F.map_keys(arguments), F.col(parameters)
    names = F.transform(wanted, lambda p: p["name"])
    patterns = F.create_map(*[F.lit(x) for item in TYPE_PATTERNS.items() for x in item])

    def mistyped(p):
        found = F.schema_of_variant(F.element_at(arguments, p["name"]))
        return F.array_contains(given, p["name"]) & ~F.coalesce(F.rlike(found, patterns[p["type"]]), F.lit(False))

    def listed(label, values):
        return F.transform(values, lambda name: F.concat(F.lit(label + ":"), name))

    return F.concat(
        listed("missing", F.transform(F.filter(wanted, lambda p: p["required"] & ~F.array_contains(given, p["name"])), lambda p: p["name"])),
        listed("unexpected", F.array_sort(F.array_except(given, names))),
        listed("type", F.transform(F.filter(wanted, mistyped), lambda p: p["name"])),
    )


def format_chats(messages: DataFrame, calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """Link, order, check and serialise the turns of tool-using conversations.

    ``messages``: ``conv_id``, ``turn``, ``role``, ``text``. ``calls``:
    ``call_id``, ``conv_id``, ``turn``, ``tool``, ``arguments`` (JSON),
    ``after`` (a call id of the conversation or null). ``results``: ``conv_id``,
    ``call_id``, ``content``; without ``conv_id``, a result goes with the only
    conversation that has its call id, and is unknown if there are several.
    ``tools``: ``tool`` and ``parameters``, an array of ``name``, ``type``
    (a key of ``TYPE_PATTERNS``) and ``required``; one small row per tool.
    """
    said = messages.select(
        "conv_id",
        "turn",
        F.lit(0).cast("long").alias("depth"),
        F.lit(None).cast("string").alias("call_id"),
        F.lit(0).alias("part"),
        F.to_json(F.struct(F.col("text").alias("content"), "role"), {"ignoreNullFields": "false"}).alias("json"),
        F.array().cast("array<string>").alias("problems"),
    )

    linked = _linked(calls)
    firsts = linked.where("first")
    if "conv_id" in results.columns:
        results = results.withColumn("key", _key("call_id"))
    else:
        conversation = F.struct("conv_id")
        owners = firsts.groupBy("call_id").agg(F.min(conversation).alias("owner"), F.max(conversation).alias("last"))
        results = (
            results.join(owners.where("owner = last"), "call_id", "left")
            .withColumn("conv_id", F.col("owner.conv_id"))
            .withColumn("key", F.when(F.col("owner").isNotNull(), _key("call_id")))
        )
    answered = results.groupBy("key").count().select("key", F.lit(True).alias("answered"))
    existing = firsts.select(F.col("key").alias("after_key"), F.lit(True).alias("exists"))
    catalog = tools.groupBy("tool").agg(F.min("parameters").alias("parameters"))

    def problem(label, when):
        return F.when(F.coalesce(when, F.lit(False)), F.lit(label))

    parsed = F.try_parse_json("arguments")
    by_name = F.from_json("arguments", "map<string,variant>")
    is_object = F.coalesce(F.rlike(F.schema_of_variant(parsed), F.lit("^OBJECT")), F.lit(False))
    called = (
        linked.join(answered, "key", "left")
        .join(existing, "after_key", "left")
        .join(catalog, "tool", "left")
        .withColumn("valid", is_object)
        .withColumn("given", F.when(F.col("valid"), by_name))
        .select(
            "conv_id",
            F.col("start").alias("turn"),
            "depth",
            "call_id",
            F.lit(1).alias("part"),
            F.concat(
                F.lit('{"arguments":'),
                F.when(F.col("valid"), F.to_json(parsed)).otherwise(F.lit("null")),
                F.lit(","),
                F.substring(F.to_json(F.struct(F.col("call_id").alias("id"), F.col("tool").alias("name"), F.lit("assistant").alias("role")), {"ignoreNullFields": "false"}), 2, 2**31 - 1),
            ).alias("json"),
            F.array_compact(
                F.concat(
                    F.array(
                        problem("unknown_tool", F.col("parameters").isNull()),
                        problem("invalid_json", ~F.col("valid")),
                        problem("no_result", F.col("answered").isNull()),
                        problem("unknown_dependency", F.col("after").isNotNull() & F.col("exists").isNull()),
                        problem("cycle", F.col("cycle")),
                        problem("duplicate_id", F.col("duplicate")),
                    ),
                    F.coalesce(_argument_problems("given", "parameters"), F.array().cast("array<string>")),
                )
            ).alias("problems"),
        )
    )
    returned = results.join(firsts.select("key", "start", "depth", "duplicate"), "key", "left").select(
        "conv_id",
        F.col("start").alias("turn"),
        "depth",
        "call_id",
        F.lit(2).alias("part"),
        F.to_json(F.struct("content", F.col("call_id").alias("id"), F.lit("tool").alias("role")), {"ignoreNullFields": "false"}).alias("json"),
        F.array_compact(F.array(problem("unknown_call", F.col("depth").isNull()), problem("duplicate_id", F.col("duplicate")))).alias("problems"),
    )
    return said.unionByName(called).unionByName(returned)
