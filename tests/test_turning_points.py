"""Turning points against a plain loop over each match's minutes."""

import pytest
from pyspark.sql import functions as F

from riftlens.functions.columns import OBJECTIVES, evaluated_once
from riftlens.operators import turning
from riftlens.operators.model import with_forecast
from riftlens.operators.winrates import oriented_features
from riftlens.plans import inputs, model


@pytest.mark.parametrize("tables", ["sf_small", "odd_dir"])
def test_turning_points_equal_a_plain_loop(spark, request, tables):
    folder = request.getfixturevalue(tables)
    scaling, params = model.feature_scaling(spark, folder), model.fit_win_model(spark, folder)
    minutes = inputs.labelled_minutes(spark, folder).cache()
    games = {}
    for r in with_forecast(oriented_features(minutes), scaling, params).collect():
        games.setdefault((r.cohort, r.match_id), []).append(r)
    want = {}
    for key, rows in games.items():
        rows.sort(key=lambda r: r.minute)
        pairs = list(zip(rows, rows[1:]))
        if pairs:
            a, b = max(pairs, key=lambda p: abs(p[1].predicted_winrate - p[0].predicted_winrate))
            took = sorted(o for o in OBJECTIVES if b[f"{o}100"] > a[f"{o}100"] or b[f"{o}200"] > a[f"{o}200"])
            want[key] = b.minute, a.predicted_winrate, b.predicted_winrate, b.goldDiff - a.goldDiff, took, b.win
    assert want and {(r.cohort, r.match_id): tuple(r)[2:] for r in turning.turning_points(minutes, scaling, params).collect()} == want
    got = model.turning_points(spark, folder)
    assert got.columns == ["cohort", "match_id", "minute", "winrate_before", "winrate_after", "gold_swing", "objectives", "win"]
    assert turning.turning_points(minutes.limit(0), scaling, params).count() == 0


def test_documents_are_parsed_once_for_model_and_forecast(spark, sf_small):
    files = model.turning_points(spark, sf_small).inputFiles()
    assert files and all("/turning-minutes-" in f for f in files)


def test_a_value_is_evaluated_once_for_all_elements(spark):
    steps = F.sequence(F.lit(1), F.lit(20))
    row = spark.range(1).select(evaluated_once(F.rand(), lambda value: F.transform(steps, lambda _: value)).alias("values")).first()
    assert len(row["values"]) == 20 and len(set(row["values"])) == 1
