"""Lane leads, gold swings and the tiers' win models against plain Python or separate fits."""

import brute
import numpy as np
import pytest

from riftlens.functions.columns import FEATURES
from riftlens.operators import lanes, model, tier_models
from riftlens.plans import inputs, reports


@pytest.mark.parametrize("tables", ["sf_small", "odd_dir"])
def test_lane_leads_match_brute_force(spark, request, tables):
    folder = request.getfixturevalue(tables)
    leads = lanes.lane_leads(inputs.state(spark, folder))
    want = brute.lane_leads(folder)
    assert {(r.cohort, r.match_id, r.minute, r.lane): (r.lead, r.win100, r.win200) for r in leads.collect()} == want
    groups = {}
    for (cohort, _, minute, lane), (lead, won, lost) in want.items():
        if lead:
            groups.setdefault((cohort.split("_")[0], lane, minute), []).append((abs(lead), won if lead > 0 else lost))
    got = {(r.tier, r.lane, r.minute): (r.games, r.mean_lead, r.win_rate) for r in reports.lane_lead_winrate(spark, folder).collect()}
    assert got == {k: (len(v), pytest.approx(np.mean([x for x, _ in v])), pytest.approx(np.mean([w for _, w in v]))) for k, v in groups.items()}


@pytest.mark.parametrize("tables", ["sf_small", "odd_dir"])
def test_gold_swings_match_brute_force(spark, request, tables):
    folder = request.getfixturevalue(tables)
    got = {(r.tier, r.objective): (r.takes, r.mean_gold_swing) for r in reports.objective_gold_swing(spark, folder).collect()}
    assert got == {k: (len(v), pytest.approx(np.mean(v))) for k, v in brute.gold_swings(folder).items()}


def test_tier_models_equal_separate_fits(spark):
    draw, rows = np.random.default_rng(8), []
    for tier, n, shift in (("GOLD", 400, 0.0), ("IRON", 150, 2.0), ("SILVER", 30, 0.0)):
        x = draw.normal(size=(n, len(FEATURES))) * [2000.0, *[3.0] * 10] + shift
        x[:, 5] = 1.0  # no deviation
        won = x[:, 0] / 1500 + x[:, 1] + draw.normal(size=n) > shift if tier != "SILVER" else np.ones(n)
        rows += [(f"M{i}", 10, tier, *map(float, v), int(w)) for i, (v, w) in enumerate(zip(x, won))]
    feats = spark.createDataFrame(rows, "match_id string, time_bin int, tier string, " + ", ".join(f"{c} double" for c in FEATURES) + ", win int").cache()
    models = tier_models.fit_tier_models(feats)
    assert set(models) == {"GOLD", "IRON"}  # all of SILVER's rows are wins
    results = {(r.train_tier, r.test_tier): r for r in tier_models.cross_tier_results(feats, models).collect()}
    assert set(results) == {(a, b) for a in models for b in ("GOLD", "IRON", "SILVER")}
    for tier in models:
        own = feats.where(f"tier = '{tier}'")
        scaling = model.feature_scaling(own)
        params = model.fit_win_model(own, scaling, model.class_weights(own))
        values = [r.value for r in params.collect()]
        assert models[tier]["weights"] == pytest.approx(values, abs=1e-4)
        for test in ("GOLD", "IRON", "SILVER"):
            scored = model.predict_win(feats.where(f"tier = '{test}'"), scaling, params).toPandas()
            r = results[tier, test]
            assert r.rows == len(scored) and r.accuracy == pytest.approx((scored.prediction == scored.win).mean(), abs=0.01)
            assert r.log_loss == pytest.approx(np.logaddexp(0, np.where(scored.win == 1, -1, 1) * scored.objective_score).mean(), rel=1e-3)
    assert tier_models.cross_tier_results(feats.limit(0), tier_models.fit_tier_models(feats.limit(0))).count() == 0
