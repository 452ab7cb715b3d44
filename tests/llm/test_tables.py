"""Vector search, mixing, chats and the corpus pipeline on small tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from petalwise.llm.chat import format_chats
from petalwise.llm.mixing import mix_sources
from petalwise.llm.vectors import link_vectors, top_matches


def test_vector_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("petalwise.llm.vectors.PART_ROWS", 40)  # several cells and parts
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 8))
    vectors = np.concatenate([centres[rng.integers(0, 30, 200)] + rng.normal(size=(200, 8)) * 0.12, centres[:5], centres[:5]])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    group = np.arange(len(vectors))
    for _ in vectors:
        group = np.array([min(group[i], group[linked[i]].min(initial=group[i])) for i in range(len(group))])
    odd = [(900, None, "x"), (901, [0.0] * 8, "x"), (902, [float("nan")] * 8, "x"), (903, [None] * 8, "x"), (904, [], "x"), (905, [1.0], "x")]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + odd
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cell string")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in link_vectors(df).collect()}
    want = {i: (int(linked[i].sum()), int(group[i]), bool(group[i] == i)) for i in range(len(vectors))}
    assert got == want | {i: (0, i, True) for i, _, _ in odd}
    assert link_vectors(df.limit(0)).count() == 0


def test_top_matches_equal_a_full_sort(spark):
    rng = np.random.default_rng(2)
    values = rng.integers(-4, 5, size=(300, 20))  # small integers give many ties
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, vector array<long>")
    rows = top_matches(df.where("vec_id % 20 = 0"), df, 7).collect()
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in rows}
    want = {}
    for q in range(0, 300, 20):
        best = sorted((-int(values[i] @ values[q]), i) for i in range(300) if i != q)[:7]
        want |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert got == want and len(rows) == len(want)


def test_sources_stay_within_a_block_of_their_share(spark):
    names = ["a"] * 600 + ["b"] * 300 + [None] * 100
    df = spark.createDataFrame([(i, s, i) for i, s in enumerate(names)], "doc_id long, source string, slot long")
    rows = mix_sources(df, {"a": 3.0, "b": 1.0}, block_docs=1, resolution=50).select("row.*", F.col("slot").alias("at")).collect()
    assert sorted(r["at"] for r in rows) == list(range(1000)) and sorted(r["doc_id"] for r in rows) == list(range(1000))
    placed = [r["source"] for r in sorted(rows, key=lambda r: r["at"])]
    for n in range(1, 500):  # all sources last this long; weights are 3 : 1 : 1
        for source, share in (("a", 0.6), ("b", 0.2), (None, 0.2)):
            assert abs(placed[:n].count(source) - share * n) < 1
    assert mix_sources(df.limit(0)).count() == 0


def test_uneven_weights_hold_over_many_stretches(spark):
    names = ["a"] * 3000 + ["b"] * 1500 + ["c"] * 700 + ["d"] * 2
    weights = {"a": 0.5707, "b": 0.2929, "c": 0.136, "d": 0.0004}
    df = spark.createDataFrame(list(enumerate(names)), "doc_id long, source string")
    rows = mix_sources(df, weights, block_docs=1, resolution=20).select("row.source", "slot").collect()
    assert sorted(r["slot"] for r in rows) == list(range(len(names)))
    placed = np.array([r["source"] for r in sorted(rows, key=lambda r: r["slot"])])
    n = np.arange(1, 4900)  # all sources last this long
    for source, share in weights.items():
        assert np.abs((placed == source).cumsum()[: len(n)] - share * n).max() < 1


def test_many_sources_are_mixed(spark):
    df = spark.range(3000).selectExpr("id as doc_id", "concat('site', id % 1000) as source")
    rows = mix_sources(df, block_docs=1).select("row.source", "slot").collect()
    placed = [r["source"] for r in sorted(rows, key=lambda r: r["slot"])]
    assert sorted(r["slot"] for r in rows) == list(range(3000))
    assert all(len(set(placed[n : n + 1000])) == 1000 for n in (0, 1000, 2000))


def test_chats_are_linked_ordered_and_checked(spark):
    # Made-up conversation, calls and results.
    said = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", None)], "conv_id long, turn long, role string, text string")
    calls = spark.createDataFrame(
        [
            ("a", 1, 5, "t", '{"b": 1.50, "a":[2, {"z":1,"y":null}]}', None),
            ("b", 1, 2, "t", '{"b":"x"}', "a"),
            ("c", 1, 2, "u", "nope", "zz"),
            ("d", 1, 2, "t", '{"b":1}', "e"),
            ("e", 1, 3, "t", '{"q":1}', "d"),
        ],
        "call_id string, conv_id long, turn long, tool string, arguments string, after string",
    )
    results = spark.createDataFrame([("a", "r"), ("zz", "q"), ("b", None)], "call_id string, content string")
    tools = spark.createDataFrame(
        [("t", [("b", "number", True), ("a", "array", False)])], "tool string, parameters array<struct<name:string,type:string,required:boolean>>"
    )
    rows = format_chats(said, calls.union(calls.limit(1)), results, tools).orderBy("turn", "depth", "call_id", "part").collect()
    found = {(r["call_id"], r["part"]): r for r in rows}
    assert len(rows) == 10
    assert found["a", 1]["json"] == '{"arguments":{"a":[2,{"y":null,"z":1}],"b":1.5},"id":"a","name":"t","role":"assistant"}'
    assert found["b", 1]["turn"] == 5 and found["b", 1]["depth"] == 1 and found["b", 1]["problems"] == ["type:b"]
    assert found["c", 1]["problems"] == ["unknown_tool", "invalid_json", "no_result", "unknown_dependency"]
    assert found["e", 1]["problems"] == ["no_result", "cycle", "missing:b", "unexpected:q"]
    assert found["zz", 2]["problems"] == ["unknown_call"]


def test_call_ids_hold_within_their_conversation(spark):
    # Made-up calls and results.
    said = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    rows = [
        ("c0", 1, 1, "t", '{"q":1}', None),
        ("c1", 1, 3, "t", '{"q":2}', "c0"),
        ("c0", 2, 5, "t", '{"q":3}', None),
        ("c0", 2, 5, "t", '{"q":3}', None),
        ("c1", 2, 3, "t", '{"q":4}', "c0"),
        ("c0", None, 1, "t", '{"q":5}', None),
        ("c0", None, 1, "t", '{"q":6}', None),
        ("c0", None, 1, "t", '{"q":7}', "c9"),
    ]
    calls = spark.createDataFrame(rows, "call_id string, conv_id long, turn long, tool string, arguments string, after string")
    results = spark.createDataFrame(
        [(1, "c0", "r1"), (2, "c0", "r2"), (None, "c0", "r3"), (3, "c0", "r4"), (1, "c1", "r5")], "conv_id long, call_id string, content string"
    )
    tools = spark.createDataFrame([("t", [("q", "number", True)])], "tool string, parameters array<struct<name:string,type:string,required:boolean>>")
    found = format_chats(said, calls, results, tools).collect()
    got = sorted((r["conv_id"] or 0, r["call_id"], r["part"], r["turn"] or 0, r["depth"] or 0, r["problems"]) for r in found)
    assert got == [
        (0, "c0", 1, 1, 0, ["duplicate_id"]),
        (0, "c0", 1, 1, 0, ["duplicate_id"]),
        (0, "c0", 1, 1, 0, ["unknown_dependency", "duplicate_id"]),
        (0, "c0", 2, 1, 0, ["duplicate_id"]),
        (1, "c0", 1, 1, 0, []),
        (1, "c0", 2, 1, 0, []),
        (1, "c1", 1, 3, 1, []),
        (1, "c1", 2, 3, 1, []),
        (2, "c0", 1, 5, 0, []),
        (2, "c0", 2, 5, 0, []),
        (2, "c1", 1, 5, 1, ["no_result"]),
        (3, "c0", 2, 0, 0, ["unknown_call"]),
    ]
    by_id = [r for r in format_chats(said, calls, results.drop("conv_id"), tools).collect() if r["part"] == 2]
    assert len(by_id) == 5 and all(r["problems"] == ["unknown_call"] and r["conv_id"] is None for r in by_id)


def test_pipeline_keeps_one_of_each_group_and_removes_secrets(spark, tiny_dir):
    text = " ".join(f"word{i} and more" for i in range(60))
    rows = [(1, text, "en", "s", 0), (2, text + " end", None, "s", 0), (3, None, "en", "s", 0), (4, "!!", "en", None, 0), (5, "the password: abc12345 here", "en", None, 0)]
    docs = spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, tiny_dir), name)
        if name == "mixture":
            kept = {r["doc_id"]: r for r in docs.collect()}
            assert docs.count() == 2 and set(kept) == {1, 5} and docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            assert "abc12345" not in kept[5]["text"] and kept[5]["n_chars"] == len(kept[5]["text"])
    assert {r["doc_id"] for r in docs.collect()} == {1, 5}


def test_different_texts_under_one_id_all_survive(spark, tiny_dir):
    copied = " ".join(f"shared{i}" for i in range(50))
    rows = [(3, copied), (7, copied), (7, "an unrelated text that shares the id only"), (7, "and one more of them, also different"), (9, None)]
    docs = spark.createDataFrame(rows + rows[2:3], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, tiny_dir).collect()
    assert sorted((r["doc_id"], r["text"] or "") for r in kept) == sorted((i, t or "") for i, t in [rows[0], *rows[2:]])
