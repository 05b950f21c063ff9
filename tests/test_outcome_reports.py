"""Outcome reports checked against plain-Python versions over the stored tables."""

import collections

import pytest

import brute
from riftlens.operators import timeline, winrates
from riftlens.plans import inputs


def _tier(cohort):
    return cohort.split("_")[0]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_first_objective_winrate_matches_brute_force(spark, request, folder):
    d = request.getfixturevalue(folder)
    firsts = timeline.first_objectives(inputs.state(spark, d))
    got_rows = sorted((r.cohort, r.match_id, r.objective, r.team, r.timestamp, r.winner) for r in firsts.collect())
    want_rows = sorted((r["cohort"], r["match_id"], r["objective"], r["team"], r["timestamp"], r["winner"])
                       for r in brute.first_objectives(d))
    assert got_rows == want_rows and want_rows

    cells = collections.defaultdict(lambda: [0, 0, 0])
    for cohort, _, objective, team, _, winner in want_rows:
        c = cells[(_tier(cohort), objective)]
        c[0] += 1
        c[1] += 1 if winner == team else 0
        c[2] += 1 if team == 100 else 0
    got = {(r.tier, r.objective): (r.matches, r.wins, r.win_rate, r.team100_first)
           for r in winrates.first_objective_winrate(firsts).collect()}
    assert set(got) == set(cells)
    for key, (n, wins, first100) in cells.items():
        assert got[key][:2] == (n, wins) and got[key][3] == first100
        assert got[key][2] == pytest.approx(wins / n)


def test_first_objective_ties_follow_document_order(spark):
    from docs import docs_df, frame, match_doc, monster, timeline_doc
    from riftlens.operators import matches

    # Made-up documents for the test: both teams kill a dragon at the same
    # millisecond; the one listed first in the timeline is the first taker.
    # Team 200 wins; a later herald goes to team 100.
    frames = [frame(0, events=[]),
              frame(60000, events=[monster(61000, "DRAGON", 200), monster(61000, "DRAGON", 100)]),
              frame(120000, events=[monster(90000, "RIFTHERALD", 100)])]
    m = [("GOLD_I", "M1", match_doc("M1", 600, winner=200))]
    t = [("GOLD_I", "M1", timeline_doc("M1", frames))]
    state = matches.match_state(docs_df(spark, m), docs_df(spark, t))
    rows = {r.objective: (r.team, r.timestamp, r.first_team_won)
            for r in timeline.first_objectives(state).collect()}
    assert rows == {"dragon": (200, 61000, 1), "herald": (100, 90000, 0)}


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_comeback_rate_matches_brute_force(spark, request, folder):
    d = request.getfixturevalue(folder)
    winner_of = brute.winners(d)
    cells = collections.defaultdict(lambda: [0, 0])
    for r in brute.minute_rows(d):
        lead = r["gold100"] - r["gold200"]
        winner = winner_of[(r["cohort"], r["match_id"])]
        if r["minute"] not in (15, 20) or lead == 0 or winner is None:
            continue
        trailing = 100 if lead < 0 else 200
        c = cells[(_tier(r["cohort"]), r["minute"], abs(lead) // 1000 * 1000)]
        c[0] += 1
        c[1] += 1 if winner == trailing else 0
    got = {(r.tier, r.minute, r.deficit_bin): (r.matches, r.comebacks, r.comeback_rate)
           for r in winrates.comeback_rate(timeline.labelled_minutes(inputs.state(spark, d))).collect()}
    assert set(got) == set(cells) and cells
    for key, (n, k) in cells.items():
        assert got[key][:2] == (n, k)
        assert got[key][2] == pytest.approx(k / n)


def test_objective_lead_by_outcome_matches_brute_force(spark, sf_small):
    towers = {"outerTowerDiff", "innerTowerDiff", "baseTowerDiff"}
    features = ["goldDiff", "totalKillDiff", "dragonDiff", "elderDiff", "heraldDiff", "baronDiff",
                "atakhanDiff", "grubDiff", "outerTowerDiff", "innerTowerDiff", "baseTowerDiff"]
    sums = collections.defaultdict(lambda: [0, 0])
    for r in brute.minute_rows(sf_small):
        if r["minute"] > 40:
            continue
        for f in features:
            c = sums[(_tier(r["cohort"]), r["minute"], r["win"], f)]
            c[0] += -r[f] if f in towers else r[f]
            c[1] += 1
    oriented = winrates.oriented_features(inputs.labelled_minutes(spark, sf_small))
    got = {(r.tier, r.minute, r.win, r.metric): (r.mean_diff, r.rows)
           for r in winrates.objective_lead_by_outcome(oriented).collect()}
    assert set(got) == set(sums)
    for key, (total, n) in sums.items():
        assert got[key][1] == n
        assert got[key][0] == pytest.approx(total / n)
    gold = {(r.tier, r.minute, r.win): r.mean_gold_diff for r in winrates.gold_lead_by_outcome(oriented).collect()}
    assert all(got[k + ("goldDiff",)][0] == pytest.approx(v) for k, v in gold.items())
