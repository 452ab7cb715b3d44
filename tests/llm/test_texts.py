"""Text operators against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import base64
import hashlib
import itertools
import json
import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from petalwise.llm import hmm, language, pages, secrets, shingles, tokens
from petalwise.llm.labelled_pages import labelled_pages

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD_TEXTS = [None, "", " \n\t ", "one", "it's  \n\n x\t", "a\x1cb \x1f c\x85d　e", "²½Ⅷ٣ 中文🙂​", "word " * 3000]
DOCS = "doc_id long, text string, key string, block string"


def _docs(spark, texts):
    """Rows with columns whose names the operators use themselves; the last row is repeated."""
    rows = [(i, t, "k", "b") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:], DOCS)


def test_language_is_learned_and_odd_texts_are_undetermined(spark, tiny_dir):
    found = language.document_languages(spark, tiny_dir)
    known = spark.read.parquet(os.path.join(tiny_dir, "documents.parquet")).select("doc_id", "lang")
    rows = found.join(known, "doc_id").where("held_out and lang is not null").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.95 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)
    nothing = spark.createDataFrame([], "text string, lang string")
    model = language.train_language_model(nothing)
    assert model.languages == ()
    got = _docs(spark, [None, "", "12 ½ !", "abc"]).select(language.language_of(model, "text").alias("l")).collect()
    assert {(r["l"]["lang_pred"], r["l"]["score"]) for r in got} == {("und", 0.0)}


@pytest.mark.parametrize("n", [2, 3, 5, 30])
def test_codewords_differ(n):
    code = language.codewords(n)
    assert min((a != b).sum() for a, b in itertools.combinations(code, 2)) >= max(1, code.shape[1] // 4)


def _near_copies(rng):
    """Word texts with small edits, so that many pairs lie close to the threshold."""
    texts = []
    for length in (3, 5, 6, 9, 14, 40, 90, 200):
        base = [f"w{rng.randrange(900)}" for _ in range(length)]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(length)] = f"x{rng.randrange(900)}"
            texts.append(" ".join(copy) if rng.random() < 0.5 else "\n".join(copy).upper())
    return texts


def test_shingle_groups_equal_all_pairs(spark):
    texts = _near_copies(random.Random(3)) + ODD_TEXTS
    hashes = shingles._WordHashes()
    sets = [set(shingles.shingle_set(t, hashes).tolist()) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingles.link_documents(_docs(spark, texts)).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in range(len(texts))}
    assert shingles.link_documents(_docs(spark, texts).limit(0)).count() == 0


def test_join_keys_never_miss_a_linked_pair():
    rng = random.Random(5)
    for _ in range(4000):
        base = [rng.getrandbits(64) for _ in range(rng.randint(1, rng.choice([6, 12, 40, 200])))]
        other = base[rng.randint(0, len(base) // 6) :] + [rng.getrandbits(64) for _ in range(rng.randint(0, len(base) // 6))]
        a, b = (np.unique(np.array(x, np.uint64)) for x in sorted((base, other), key=len))
        common = len(np.intersect1d(a, b))
        if 100 * common < 75 * (len(a) + len(b) - common):
            continue
        indexed = {k for k, use in zip(*(x.tolist() for x in shingles.join_keys(a))) if use in (shingles.OWN, shingles.OWN_EXTRA)}
        hits = Counter(use for k, use in zip(*(x.tolist() for x in shingles.join_keys(b))) if k in indexed)
        spare = shingles.spare_keys(b)
        assert hits[shingles.OWN] > spare[0] or hits[shingles.BELOW] > spare[1] or hits[shingles.OWN_EXTRA] or hits[shingles.BELOW_EXTRA]


# The credentials below are made up for these tests.
def _der_key() -> bytes:
    number = bytes([2, 16]) + bytes(range(1, 17))
    body = bytes([2, 1, 0]) + number * 8
    return bytes([0x30, 0x81, len(body)]) + body


def test_secrets_are_found_by_pattern_and_structure():
    def segment(value):
        return base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")

    token = segment({"alg": "HS256"}) + "." + segment({"sub": "x"}) + ".c2lnbmF0dXJl"
    key = base64.b64encode(_der_key()).decode()
    texts = {
        "é Password: 'abc123'": [("assign", 2, 19)],
        "token=ab1 secret = short1": [("assign", 10, 25)],
        "AKIA" + "A1" * 8 + " AKIASHORT": [("access", 0, 20)],
        "x " + "ab12" * 6: [("hex", 2, 26)],
        token: [("jwt", 0, len(token))],
        token.replace("eyJ", "eyK", 1): [],
        "k " + key: [("der", 2, 2 + len(key))],
        "k " + key[:-8]: [],
        base64.b64encode(b"password = hunter22 and more").decode(): [("encoded", 0, 40)],
    }
    for text, spans in texts.items():
        assert [tuple(s) for s in secrets.scan(text)] == spans, text
        assert not secrets.scan(secrets.redact(text)), text
    assert secrets.scan(None) == [] and secrets.redact(None) is None


@pytest.mark.parametrize("name", ["PRIVATE_KEY=", "export SIGNING_KEY_OF_THE_SERVICE=", "a=b="])
def test_encoded_keys_are_found_after_a_name(name):
    # Made-up keys.
    readable = base64.b64encode(b"password = hunter2").decode()
    for value in (base64.b64encode(_der_key()).decode(), _der_key().hex().upper()):
        assert ("der", len(name), len(name + value)) in secrets.scan(name + value)
        assert secrets.redact(name + value) == name + secrets.REDACTED
    assert secrets.redact(name + readable) == name + secrets.REDACTED


def test_armoured_keys_are_found_in_json_strings():
    # A made-up service account.
    key = base64.encodebytes(_der_key()).decode()
    armoured = f"-----BEGIN PRIVATE KEY-----\n{key}-----END PRIVATE KEY-----"
    once = json.dumps({"type": "account", "private_key": armoured + "\n"})
    for text in (once, json.dumps(once), once.replace("=", "\\u003d").replace("/", "\\/"), once.replace("\\n", "\\r\\n")):
        assert [s.kind for s in secrets.scan(text)] == ["pem"], text
        assert "PRIVATE KEY" not in secrets.redact(text)
    assert not secrets.scan(once.replace(key[:8], "AAAAAAAA"))


def _sequence(*fields: tuple[int, bytes]) -> bytes:
    body = b"".join(bytes([tag, 0x82]) + len(data).to_bytes(2, "big") + data for tag, data in fields)
    return bytes([0x30, 0x82]) + len(body).to_bytes(2, "big") + body


def test_every_form_of_private_key_and_no_public_one():
    # Made-up keys of the right structure only.
    plain, number = base64.b64encode(_der_key()).decode(), (2, bytes(range(1, 30)))
    encrypted = base64.b64encode(_sequence((0x30, bytes([6, 1, 5])), (4, bytes(range(96))))).decode()
    signature_key = base64.b64encode(_sequence(*[number] * 6)).decode()
    legacy = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00112233\n\n" + base64.b64encode(bytes(range(64))).decode()
    for name, body in (("ENCRYPTED ", encrypted), ("DSA ", signature_key), ("RSA ", legacy), ("", plain)):
        text = f"-----BEGIN {name}PRIVATE KEY-----\n{body}\n-----END {name}PRIVATE KEY-----"
        assert ("pem", 0, len(text)) in secrets.scan(text), name
    assert ("der", 2, 2 + 2 * len(_der_key())) in secrets.scan("0x" + _der_key().hex())
    assert ("der", 12, 12 + len(plain)) in secrets.scan("/etc/hidden/" + plain)
    public = base64.b64encode(_sequence((0x30, bytes([6, 1, 5])), (3, bytes(140)))).decode()
    assert not secrets.scan(public) and not secrets.scan(f"-----BEGIN PUBLIC KEY-----\n{public}\n-----END PUBLIC KEY-----")


def test_long_runs_are_scanned_once():
    for run in ("eyJ" + "a" * 1_000_000, "-----BEGIN PRIVATE KEY-----" * 40_000, "/MA" * 300_000, "eyJhbGci." * 100_000):
        started = time.monotonic()
        secrets.scan(run)
        assert time.monotonic() - started < 5, run[:20]


def test_report_equals_plain_patterns(spark, tmp_path):
    rng = random.Random(8)
    parts = ["password", "API_KEY", '"', "'", ":", "=", " ", "abc", "123456", "AKIA", "A1B2C3D4E5F6G7H8", "ab12" * 6, "é", "\n", "Token"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(25))) for _ in range(1200)] + [None, ""]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(5, texts[5], "x")]
    spark.createDataFrame(rows, "doc_id long, text string, spans string").write.parquet(str(tmp_path / "documents.parquet"))
    assign = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    plain = (("assign", assign, lambda m: len(m[1]) >= 6), ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 24))

    def expected(text):
        spans = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, p, ok) in enumerate(plain) for m in re.finditer(p, text or "") if ok(m)]
        digest = hashlib.sha256(",".join(span for _, _, span in sorted(spans)).encode()).hexdigest()
        return (*(sum(i == kind for _, i, _ in spans) for kind in range(3)), digest)

    found = [(r[0], tuple(r[1:5])) for r in secrets.secret_report(spark, str(tmp_path)).collect()]
    assert sorted(found) == sorted((i, expected(t)) for i, t, _ in rows)


def test_tokens_equal_the_library_and_decode_back(spark):
    ranks = tokens.read_ranks()
    table = {data: rank for rank, data in tokens.token_bytes(ranks).items()}
    reference = tiktoken.Encoding("reference", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    docs = _docs(spark, ODD_TEXTS)
    got = Counter((r["doc_id"], r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) for r in tokens.token_digests(docs, ranks).collect())
    want = Counter()
    for row in docs.collect():
        text = row["text"] or ""
        ids = reference.encode_ordinary(text)
        digest = hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        want[(row["doc_id"], len(ids), digest, hashlib.sha256(text.encode()).hexdigest())] += 1
    assert got == want
    assert tokens.token_digests(docs.limit(0), ranks).count() == 0


def test_markov_recursions_equal_sums_over_all_paths():
    rng = np.random.default_rng(0)
    start, move, emit = rng.random(3), rng.random((3, 3)), rng.random((5, 3))
    model = hmm.Markov(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
    texts = [rng.integers(0, 5, n) for n in (4, 1, 6, 3)]
    emissions = np.zeros((5, 3))
    for text, score in zip(texts, hmm.forward_scores(texts, model)):
        paths = list(itertools.product(range(3), repeat=len(text)))
        chances = [
            model.start[p[0]] * math.prod(model.emit[s, k] for s, k in zip(text, p)) * math.prod(model.move[a, b] for a, b in zip(p, p[1:]))
            for p in paths
        ]
        assert math.isclose(math.log10(sum(chances)), score)
        for path, chance in zip(paths, chances):
            for symbol, state in zip(text, path):
                emissions[symbol, state] += chance / sum(chances)
    assert np.allclose(hmm.expected_counts(texts, model)[2], emissions)


def test_markov_model_beats_word_frequencies_on_held_out_texts(spark, tiny_dir):
    rows = hmm.document_scores(spark, tiny_dir).where("held_out").collect()
    assert rows and sum(r["score"] for r in rows) > sum(r["base_score"] for r in rows)
    odd = _docs(spark, [None, "", "a b", "A  c"]).withColumn("held_out", F.col("doc_id") == 3)
    scored = {r["doc_id"]: r for r in hmm.score_texts(odd).collect()}
    assert scored[0]["n_tokens"] == 1 and scored[3]["n_tokens"] == 3 and scored[3]["n_known"] == 2
    # Tokens learned from: two ends alone, and a, b, end; distinct: end, a, b.
    assert math.isclose(scored[0]["base_score"], math.log10(3.5 / (5 + 0.5 * 4)))


def test_main_text_of_unseen_pages(spark):
    model = pages.train_main_text([pages.leaf_blocks(p) for p in labelled_pages()])
    unseen = [pages.leaf_blocks(p) for p in labelled_pages(5, seed=9)]
    right = [label == block.main for page in unseen for block, label in zip(page, model.label(page))]
    assert sum(right) >= 0.98 * len(right)
    html = "<nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two&nbsp;three.<p>Four <b>fi</b>ve.</article><footer>&copy; X</footer>"
    df = spark.createDataFrame([(html, "t"), (None, "t"), ("", "t"), ("<script>x</script>", "t")], "html string, text string")
    assert [r[0] for r in df.select(pages.extract_main_text("html", model)).collect()] == ["A & B\nOne two three.\nFour five.", "", "", ""]


def test_main_text_without_telling_tags_or_classes():
    # Made-up pages in layouts that the model is not trained on.
    model = pages.train_main_text([pages.leaf_blocks(p) for p in labelled_pages()])
    told = "The river rose for three days. Nobody had seen it so high. The town moved its market to the hill."
    article = f"<h1>A title</h1><p>{told}</p><p>{told}</p>"
    menu = "<div><ul><li><a href='/'>Home</a></li><li><a href='/x'>News</a></li></ul></div>"
    for html in (
        f'<div class="wrapper"><div class="text">{article}</div></div>',
        f"<section><div>{article}</div></section>",
        f"<div><div><div>{article}</div></div></div>",
        f'{menu}<div id="page"><section>{article}</section></div><div class="footer"><p>Contact us. All rights reserved.</p></div>',
    ):
        assert pages.main_text(f"<html><body>{html}</body></html>", model) == f"A title\n{told}\n{told}"


@pytest.mark.parametrize(
    "html",
    [
        "<html><head><title>T</title><meta charset=x><body><p>One.<p>Two.</body></html>",
        "<head><title>T</title><noscript><img src=x></noscript><style>s</style><div>One.</div><p>Two.",
        "<head><title>T</title>One.<p>Two.",
        "<head><template><p>x</template><title>T</title></head><body><p>One.</p><p>Two.</p>",
        "<body><div><button class=share>Share<p>One.</p><p>Two.</p></div>",
        "<body><select><option>a<option>b<p>One.</p><button>x</button><p>Two.</p>",
        "<body><object data=x><param name=y><div>One.</div><svg><path d=z><p>Two.</p>",
        "<body><p>One.</p><button><div>Share</div></button><object><p>No player</p></object><p>Two.</p>",
    ],
)
def test_text_survives_missing_end_tags(html):
    blocks = pages.leaf_blocks(html)
    assert [b.text for b in blocks] == ["One.", "Two."]
    assert not any("share" in f or "button" in f for b in blocks for f in b.features)


def test_language_does_not_depend_on_neighbouring_texts(spark, tiny_dir):
    documents = spark.read.parquet(os.path.join(tiny_dir, "documents.parquet"))
    model = language.train_language_model(documents)
    short = documents.select("doc_id", F.substring("text", 1, 6).alias("text")).coalesce(1)

    def found(order):
        rows = short.orderBy(order).select("doc_id", language.language_of(model, "text").alias("l")).collect()
        return {r["doc_id"]: (r["l"]["lang_pred"], round(r["l"]["score"], 9)) for r in rows}

    assert found("doc_id") == found(F.xxhash64("doc_id"))


def test_bitmaps_never_differ_more_than_their_sets():
    rng = np.random.default_rng(3)
    for size in (1, 5, 40, 700, 3000):
        sets = [np.unique(rng.integers(0, 2 * size, size).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) for _ in range(8)]
        for a, b in itertools.combinations(sets, 2):
            bits = sum(int(x).bit_count() for x in (shingles.bitmap(a) ^ shingles.bitmap(b)).view(np.uint64))
            assert bits <= len(np.setxor1d(a, b))
