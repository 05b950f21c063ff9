import numpy as np
import pytest
from pyspark.sql import functions as F

from riftlens.functions.columns import FEATURES
from riftlens.operators import deciles, model
from riftlens.plans import inputs

FEATURE_SCHEMA = "match_id string, time_bin int, tier string, " + ", ".join(f"{c} double" for c in FEATURES) + \
    ", win int"


def _features(spark, rows):
    return spark.createDataFrame(rows, FEATURE_SCHEMA)


def _random_features(spark, n=400, seed=7):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, len(FEATURES))) * np.linspace(1, 3, len(FEATURES))
    x[:, 3] = 0.0  # a constant feature
    logit = 0.8 * x[:, 0] - 0.5 * x[:, 1] + 0.3
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(int)
    rows = [(f"m{i // 3}", 10 + 5 * (i % 3), "GOLD", *map(float, x[i]), int(y[i])) for i in range(n)]
    return _features(spark, rows), x, y


def test_class_weights(spark):
    rows = [(f"m{i}", 10, "GOLD", *([0.0] * len(FEATURES)), w) for i, w in enumerate([1, 1, 1, 0])]
    out = {r.win: (r.rows, r.weight) for r in model.class_weights(_features(spark, rows)).collect()}
    assert out[1][0] == 3 and out[1][1] == pytest.approx(2 / 3)
    assert out[0][0] == 1 and out[0][1] == pytest.approx(2.0)


def test_feature_scaling_uses_population_deviation(spark):
    feats, x, _ = _random_features(spark)
    out = {r.feature: (r.mean, r.scale) for r in model.feature_scaling(feats).collect()}
    for j, c in enumerate(FEATURES):
        assert out[c][0] == pytest.approx(x[:, j].mean())
        sd = x[:, j].std()
        assert out[c][1] == pytest.approx(sd if sd > 0 else 1.0)


def _newton(z, y, w):
    """Minimize 0.5 |beta|^2 + sum w log(1 + exp(-s (b + beta.z))) by Newton's method."""
    n, p = z.shape
    a = np.hstack([np.ones((n, 1)), z])
    theta = np.zeros(p + 1)
    reg = np.eye(p + 1)
    reg[0, 0] = 0.0
    for _ in range(100):
        prob = 1 / (1 + np.exp(-a @ theta))
        grad = a.T @ (w * (prob - y)) + reg @ theta
        hess = a.T @ (a * (w * prob * (1 - prob))[:, None]) + reg
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.abs(step).max() < 1e-12:
            break
    return theta


def test_fit_matches_newton_solution(spark):
    feats, x, y = _random_features(spark)
    scaling = model.feature_scaling(feats)
    weights = model.class_weights(feats)
    params = {r.parameter: r.value for r in model.fit_win_model(feats, scaling, weights).collect()}
    mean, sd = x.mean(axis=0), x.std(axis=0)
    sd[sd == 0] = 1.0
    z = (x - mean) / sd
    n1 = y.sum()
    w = np.where(y == 1, len(y) / (2 * n1), len(y) / (2 * (len(y) - n1)))
    theta = _newton(z, y, w)
    assert params["intercept"] == pytest.approx(theta[0], abs=1e-5)
    for j, c in enumerate(FEATURES):
        assert params[c] == pytest.approx(theta[j + 1], abs=1e-5), c


def test_predict_and_metrics(spark):
    feats, x, y = _random_features(spark, n=60)
    scaling = spark.createDataFrame([(c, 1.0, 2.0) for c in FEATURES], "feature string, mean double, scale double")
    params = spark.createDataFrame([("intercept", 0.1)] + [(c, 0.5 if c == "goldDiff" else 0.0) for c in FEATURES],
                                   "parameter string, value double")
    pred = model.predict_win(feats, scaling, params).orderBy("match_id", "time_bin").collect()
    order = sorted(range(len(y)), key=lambda i: (f"m{i // 3}", 10 + 5 * (i % 3)))
    for r, i in zip(pred, order):
        score = 0.1 + 0.5 * (x[i, 0] - 1.0) / 2.0
        assert r.objective_score == pytest.approx(score)
        assert r.predicted_winrate == pytest.approx(1 / (1 + np.exp(-score)))
        assert r.prediction == int(score > 0)
    # Hand-checked report: 3 true positives, 1 false positive, 2 false negatives, 4 true negatives.
    labels = [(1, 1)] * 3 + [(0, 1)] + [(1, 0)] * 2 + [(0, 0)] * 4
    rep = {r.label: r for r in model.classification_metrics(
        spark.createDataFrame(labels, "win int, prediction int")).collect()}
    assert rep["1"].precision == pytest.approx(0.75) and rep["1"].recall == pytest.approx(0.6)
    assert rep["1"].f1 == pytest.approx(2 * 0.75 * 0.6 / 1.35) and rep["1"].support == 5
    assert rep["0"].precision == pytest.approx(4 / 6) and rep["0"].recall == pytest.approx(0.8)
    assert rep["accuracy"].f1 == pytest.approx(0.7) and rep["accuracy"].precision is None
    assert rep["macro avg"].recall == pytest.approx(0.7) and rep["weighted avg"].support == 10


def test_feature_importance_ranks_by_magnitude_then_name(spark):
    params = spark.createDataFrame([("intercept", 9.0), ("b", -2.0), ("a", 2.0), ("c", 0.5)],
                                   "parameter string, value double")
    out = [(r.feature, r.rank) for r in model.feature_importance(params).orderBy("rank").collect()]
    assert out == [("a", 1), ("b", 2), ("c", 3)]


def test_stratified_split_is_exact_and_partition_independent(spark):
    rows = []
    for i in range(1000):
        win = 1 if i % 3 else 0
        rows += [(f"m{i}", b, "GOLD", *([0.0] * len(FEATURES)), win) for b in (10, 15)]
    feats = _features(spark, rows)
    a = model.stratified_split(feats).collect()
    b = model.stratified_split(feats.repartition(7)).collect()
    assert sorted(a) == sorted(b)
    per_class = {}
    for r in a:
        per_class.setdefault(r.win, []).append(r.split)
    for win, splits in per_class.items():
        assert abs(splits.count("test") - round(0.3 * len(splits))) <= 1
    rows_split = model.stratified_split(feats, unit="row").collect()
    assert len(rows_split) == 2000
    assert abs(sum(r.split == "test" for r in rows_split) - 600) <= 2
    assert model.stratified_split(feats, seed=1).collect() != a


def test_timebin_features_bins_and_padding(spark):
    minutes = []
    for minute in range(23):  # max_minute 22
        minutes.append(("GOLD_I", "m", 22, minute, 100 * minute, 1))
        minutes.append(("GOLD_II", "m", 22, minute, -5, 1))  # same match, second division: ignored
    cols = "cohort string, match_id string, max_minute int, minute int, goldDiff bigint, win int"
    df = spark.createDataFrame(minutes, cols)
    for c in FEATURES[1:]:
        df = df.withColumn(c, F.lit(None).cast("bigint") if c == "elderDiff" else F.lit(2).cast("bigint"))
    out = {r.time_bin: r for r in model.timebin_features(df).collect()}
    assert sorted(out) == [10, 15, 20]
    assert out[10].goldDiff == pytest.approx(1200.0) and out[20].goldDiff == pytest.approx(2100.0)
    assert out[10].outerTowerDiff == -2.0 and out[10].elderDiff == 0.0 and out[10].dragonDiff == 2.0
    padded = {r.time_bin: r for r in model.timebin_features(df, pad_finished=True).collect()}
    assert sorted(padded) == [10, 15, 20, 25, 30, 35] and padded[30].goldDiff == 0.0 and padded[30].win == 1


def test_score_deciles_example(spark):
    rows = [(f"m{i}", 10, "GOLD", 0, s) for i, s in enumerate([1.0, 2.0, 2.0, 2.0, 10.0])]
    scored = spark.createDataFrame(rows, "match_id string, time_bin int, tier string, win int, objective_score double")
    edges = deciles.exact_quantile_edges(scored, min_rows=1).collect()[0]["_e"]
    assert sorted(set(round(e, 9) for e in edges)) == [1.0, 1.4, 1.8, 2.0, 3.6, 6.8, 10.0]
    out = [r.decile for r in deciles.score_deciles(scored, min_rows=1).orderBy("match_id").collect()]
    assert out == [0, 2, 2, 2, 5]
    assert deciles.score_deciles(scored, min_rows=6).count() == 0
    constant = scored.withColumn("objective_score", F.lit(3.0))
    assert deciles.score_deciles(constant, min_rows=1).count() == 0


def test_exact_deciles_match_numpy_on_many_rows(spark):
    rng = np.random.default_rng(3)
    scores = np.round(rng.normal(size=30000), 3)  # rounded so that ties occur
    rows = [(f"m{i}", 10, "GOLD" if i % 4 else "IRON", 0, float(s)) for i, s in enumerate(scores)]
    scored = spark.createDataFrame(rows, "match_id string, time_bin int, tier string, win int, objective_score double")
    edges = {r.tier: r["_e"] for r in deciles.exact_quantile_edges(scored, min_rows=100).collect()}
    for tier, mask in (("GOLD", np.arange(len(scores)) % 4 != 0), ("IRON", np.arange(len(scores)) % 4 == 0)):
        want = np.quantile(scores[mask], np.linspace(0, 1, 11))
        assert np.allclose(edges[tier], want, atol=1e-9)
    exact = {r.match_id: r.decile for r in deciles.score_deciles(scored, min_rows=100).collect()}
    approx = {r.match_id: r.decile for r in deciles.score_deciles_approx(scored, min_rows=100).collect()}
    assert exact.keys() == approx.keys()
    assert max(abs(exact[k] - approx[k]) for k in exact) <= 1


def test_exact_deciles_with_heavy_ties_and_coarse_cuts(spark, monkeypatch):
    rng = np.random.default_rng(4)
    scores = np.where(rng.random(5000) < 0.7, 1.5, np.round(rng.normal(size=5000), 2))
    rows = [("GOLD", float(s)) for s in scores]
    scored = spark.createDataFrame(rows, "tier string, objective_score double")
    want = np.quantile(scores, np.linspace(0, 1, 11))
    for accuracy in (deciles.ACCURACY, 3):  # cuts far from the quantiles must not change the result
        monkeypatch.setattr(deciles, "ACCURACY", accuracy)
        assert np.allclose(deciles.exact_quantile_edges(scored, min_rows=1).collect()[0]["_e"], want, atol=1e-12)


def test_features_from_tables_have_one_row_per_key(spark, sf_small):
    feats = model.timebin_features(inputs.labelled_minutes(spark, sf_small))
    assert feats.count() == feats.select("match_id", "time_bin", "tier").distinct().count() > 0
    assert feats.where(~F.col("time_bin").isin(10, 15, 20, 25, 30, 35)).count() == 0
