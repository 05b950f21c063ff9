"""Match documents against timelines, compared with plain Python; the small documents are made up."""

import json
from collections import Counter

import brute
import docs
import pytest

from riftlens.operators import reconcile
from riftlens.plans import documents


def plain_counts(folder):
    """(cohort, field) -> [compared, different], by looping over documents."""
    matches, timelines = (brute.current(brute.load(folder, t)) for t in ("match_docs", "timeline_docs"))
    out = {}
    for key, match in matches.items():
        if key not in timelines or set(brute.reasons(match, timelines[key])) - {"bad_interval"}:
            continue
        info = timelines[key]["info"]
        fights = [e for f in info["frames"] for e in f.get("events") or [] if e.get("type") == "CHAMPION_KILL"]
        killers, victims = (Counter(e.get(k) for e in fights) for k in ("killerId", "victimId"))
        helpers = Counter(i for e in fights for i in set(e.get("assistingParticipantIds") or []))
        ids = {p["participantId"]: p.get("puuid") for p in info.get("participants") or []}
        last = info["frames"][-1].get("participantFrames") or {}
        for p in match["info"]["participants"]:
            me = p["participantId"]
            for field, a, b in (("kills", p.get("kills"), killers[me]), ("deaths", p.get("deaths"), victims[me]), ("assists", p.get("assists"), helpers[me]),
                                ("gold", p.get("goldEarned"), last.get(str(me), {}).get("totalGold")), ("puuid", p.get("puuid") or None, ids.get(me) or None)):
                n = out.setdefault((key[0], field), [0, 0])
                n[0] += a is not None and b is not None
                n[1] += a is not None and b is not None and a != b
    return out


@pytest.mark.parametrize("tables", ["sf_small", "odd_dir"])
def test_counts_equal_plain_python(spark, request, tables):
    folder = request.getfixturevalue(tables)
    got = {(r.cohort, r.field): [r.compared, r.different] for r in documents.reconcile_documents(spark, folder).collect()}
    assert got and got == plain_counts(folder)


def test_differing_players_keep_both_values(spark):
    players = [docs.participant(i, 100 if i < 6 else 200, i < 6, kills=0, deaths=0, assists=0, goldEarned=500) for i in range(1, 11)]
    players[1].update(kills=2, puuid="")
    players[2].update(assists=1, goldEarned=None)
    fight = docs.kill(1000, 2) | {"victimId": 7, "assistingParticipantIds": [3, 3]}
    timeline = json.loads(docs.timeline_doc("M1", [docs.frame(0), docs.frame(60000, {4: 900}, [fight])], interval=None))
    timeline["info"]["participants"] = [{"participantId": i, "puuid": f"player-{i}" if i != 5 else "Player-5"} for i in range(1, 10)]
    stored = docs.docs_df(spark, [("GOLD_I", "M1", docs.match_doc("M1", 1200, participants=players))])
    lines = docs.docs_df(spark, [("GOLD_I", "M1", json.dumps(timeline)), ("GOLD_I", "M1", json.dumps(timeline)), ("GOLD_I", "M2", json.dumps(timeline))])
    checks = reconcile.player_checks(stored, lines).cache()
    assert {(r.field, r.participant_id, r.match_value, r.timeline_value) for r in reconcile.differing_players(checks).collect()} == {
        ("kills", 2, "2", "1"), ("deaths", 7, "0", "1"), ("gold", 4, "500", "900"), ("puuid", 5, "player-5", "Player-5")}
    assert {r.field: r.compared for r in reconcile.disagreement(checks).collect()} == {"kills": 10, "deaths": 10, "assists": 10, "gold": 9, "puuid": 8}
    assert reconcile.disagreement(reconcile.player_checks(stored.limit(0), lines)).count() == 0
