"""Property tests of the exact split quotas."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from petalwise.operators.split import stratified_quotas, holdout_size


@settings(max_examples=300, deadline=None)
@given(
    counts=st.lists(st.integers(min_value=1, max_value=10_000), min_size=1, max_size=12),
    test_size=st.floats(min_value=0.01, max_value=0.99),
)
def test_quotas_are_exact_and_proportional(counts, test_size):
    classes = {code: n for code, n in enumerate(counts)}
    n = sum(counts)
    t = holdout_size(n, test_size)
    assert t == math.ceil(test_size * n)
    q = stratified_quotas(classes, test_size)
    assert sum(q.values()) == t
    for c, m in classes.items():
        assert m * t // n <= q[c] <= m * t // n + 1 and 0 <= q[c] <= m
    bumped = {c for c in classes if q[c] > classes[c] * t // n}
    remainders = sorted((-(m * t % n), c) for c, m in classes.items())
    assert bumped == {c for _, c in remainders[: len(bumped)]}


@settings(max_examples=12, deadline=None)
@given(pairs=st.lists(st.tuples(st.integers(0, 3), st.integers(0, 3)), min_size=1, max_size=40))
def test_metrics_match_brute_force(spark, pairs):
    from petalwise.operators import metrics as M

    df = spark.createDataFrame(pairs, "label long, prediction long")
    per = {r["label"]: r for r in M.per_class(M.count_table(df, []), []).collect()}
    summ = M.summary(M.per_class(M.count_table(df, []), []), []).first()
    classes = sorted({a for a, _ in pairs} | {b for _, b in pairs})
    f1s, precs, recs, support = {}, {}, {}, {}
    for c in classes:
        tp = sum(1 for a, b in pairs if a == c and b == c)
        true = sum(1 for a, _ in pairs if a == c)
        pred = sum(1 for _, b in pairs if b == c)
        precs[c] = tp / pred if pred else 0.0
        recs[c] = tp / true if true else 0.0
        f1s[c] = 2 * tp / (true + pred) if true + pred else 0.0
        support[c] = true
        assert per[c]["tp"] == tp and per[c]["support"] == true and per[c]["n_predicted"] == pred
    assert set(per) == set(classes)
    n = len(pairs)
    assert math.isclose(summ["accuracy"], sum(1 for a, b in pairs if a == b) / n)
    assert math.isclose(summ["macro_f1"], sum(f1s.values()) / len(classes))
    assert math.isclose(summ["macro_precision"], sum(precs.values()) / len(classes))
    assert math.isclose(summ["macro_recall"], sum(recs.values()) / len(classes))
    assert math.isclose(summ["weighted_f1"], sum(f1s[c] * support[c] for c in classes) / n)
