import pytest
from pyspark.sql import functions as F

import brute
from docs import building, docs_df, frame, kill, match_doc, monster, participant, timeline_doc
from riftlens.operators import matches, players, timeline
from riftlens.plans import inputs
from riftlens.sources import documents


def _rows(df, key):
    return sorted((r.asDict() for r in df.collect()), key=lambda r: tuple(r[k] for k in key))


def _state(spark, match_rows, timeline_rows):
    return matches.match_state(docs_df(spark, match_rows), docs_df(spark, timeline_rows))


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_minute_timeline_matches_brute_force(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = _rows(inputs.labelled_minutes(spark, d), ["cohort", "match_id", "minute"])
    want = sorted(brute.minute_rows(d), key=lambda r: (r["cohort"], r["match_id"], r["minute"]))
    assert len(got) == len(want) > 0
    for g, w in zip(got, want):
        for k, v in w.items():
            assert g[k] == v, (k, g["cohort"], g["match_id"], g["minute"])


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_player_rows_match_brute_force(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = _rows(players.player_rows(inputs.state(spark, d), with_stats=True),
                ["cohort", "match_id", "participant_id"])
    want = sorted(brute.player_rows(d), key=lambda r: (r["cohort"], r["match_id"], r["participant_id"]))
    assert len(got) == len(want) > 0
    for g, w in zip(got, want):
        for k, v in w.items():
            assert g[k] == v, (k, g)


def test_current_copy_prefers_latest_usable_then_smallest_body(spark):
    rows = [("GOLD_I", "M1", match_doc("M1", 600), 0),
            ("GOLD_I", "M1", match_doc("M1", 700), 10),        # later refetch wins
            ("GOLD_I", "M1", None, 20),                          # null body ignored
            ("GOLD_I", "M1", "{not json", 30),                   # unparsable ignored
            ("GOLD_I", "M2", match_doc("M2", 900), 5),
            ("GOLD_I", "M2", match_doc("M2", 800), 5),           # same time: smaller body text wins
            ("SILVER_I", "M1", match_doc("M1", 600), 0)]
    out = {(r.cohort, r.match_id): r.game_duration
           for r in documents.parse_match_docs(docs_df(spark, rows)).collect()}
    assert out == {("GOLD_I", "M1"): 700, ("GOLD_I", "M2"): min(900, 800, key=lambda d: match_doc("M2", d)),
                   ("SILVER_I", "M1"): 600}


def test_frame_interval_rules(spark):
    frames = [frame(0), frame(60000)]
    rows = [("GOLD_I", "A", timeline_doc("A", frames, interval="absent")),
            ("GOLD_I", "B", timeline_doc("B", frames, interval=None)),
            ("GOLD_I", "C", timeline_doc("C", frames, interval="0")),
            ("GOLD_I", "D", timeline_doc("D", frames, interval="30000")),
            ("GOLD_I", "E", timeline_doc("E", [], interval="60000"))]
    out = {r.match_id: (r.frame_interval, r.n_frames, r.valid)
           for r in documents.parse_timeline_docs(docs_df(spark, rows)).collect()}
    assert out == {"A": (60000, 2, True), "B": (None, 2, False), "C": (0, 2, False),
                   "D": (30000, 2, True), "E": (60000, 0, False)}


def test_rejections_and_player_rows_kept_for_bad_interval(spark):
    six = [participant(i, 100, True) for i in range(1, 7)] + [participant(i, 200, False) for i in range(7, 11)]
    third = [participant(i, 100 if i <= 5 else 300, i <= 5) for i in range(1, 11)]
    fr = [frame(0), frame(60000), frame(120000)]
    ms = [("G", "ok", match_doc("ok", 180)), ("G", "six", match_doc("six", 180, participants=six)),
          ("G", "third", match_doc("third", 180, participants=third)), ("G", "nullfi", match_doc("nullfi", 180)),
          ("G", "p11", match_doc("p11", 180)), ("G", "empty", match_doc("empty", 180)),
          ("G", "nodoc", match_doc("nodoc", 180))]
    ts = [("G", "ok", timeline_doc("ok", fr)), ("G", "six", timeline_doc("six", fr)),
          ("G", "third", timeline_doc("third", fr)), ("G", "nullfi", timeline_doc("nullfi", fr, interval=None)),
          ("G", "p11", timeline_doc("p11", [frame(0, n_players=11)])), ("G", "empty", timeline_doc("empty", []))]
    state = _state(spark, ms, ts)
    rejected = {(r.match_id, r.reason) for r in matches.rejected_matches(state).collect()}
    assert rejected == {("six", "team_size"), ("third", "unknown_team"), ("nullfi", "bad_interval"),
                        ("p11", "unknown_frame_participant"), ("empty", "no_frames")}
    with_players = {r.match_id for r in players.player_rows(state).collect()}
    assert with_players == {"ok", "nullfi"}
    with_minutes = {r.match_id for r in timeline.minute_timeline(state).collect()}
    assert with_minutes == {"ok"}


def test_kills_follow_frames_and_reused_last_frame_counts_again(spark):
    # 180 s game, two frames, one team-100 kill listed in frame 1.
    fr = [frame(0), frame(60000, events=[kill(50000, 2)])]
    state = _state(spark, [("G", "m", match_doc("m", 180))], [("G", "m", timeline_doc("m", fr))])
    rows = _rows(timeline.minute_timeline(state), ["minute"])
    assert [r["minute"] for r in rows] == [0, 1, 2, 3]
    assert [r["kill100"] for r in rows] == [0, 1, 1, 1]
    assert [r["totalKill100"] for r in rows] == [0, 1, 2, 3]


def test_short_game_minutes(spark):
    fr = [frame(0), frame(60000), frame(119000)]
    state = _state(spark, [("G", "m", match_doc("m", 119))], [("G", "m", timeline_doc("m", fr))])
    assert [r.minute for r in timeline.minute_frame_map(state).orderBy("minute").collect()] == [0, 1]


def test_objectives_count_by_event_time(spark):
    events = [monster(60000, "DRAGON", 100), monster(60001, "DRAGON", 100),
              monster(70000, "DRAGON", 200, sub="ELDER_DRAGON"),
              monster(80000, "BARON_NASHOR", 300), monster(90000, "RIFTHERALD", None),
              monster(None, "HORDE", 100),
              {"type": "KILL_PREDEFINED_TARGET", "timestamp": 1000, "killType": "",
               "predefinedTargetId": "VOID_GRUB", "killerTeamId": 0, "teamId": 100},
              building(100000, 200), building(100000, 100, tower=None, kind="INHIBITOR_BUILDING"),
              kill(110000, 0), kill(110000, 99), kill(110000, 7)]
    fr = [frame(0), frame(60000), frame(120000, events=events), frame(180000)]
    state = _state(spark, [("G", "m", match_doc("m", 180))], [("G", "m", timeline_doc("m", fr))])
    rows = {r["minute"]: r for r in _rows(timeline.minute_timeline(state), ["minute"])}
    assert [rows[m]["dragon100"] for m in range(4)] == [0, 1, 2, 2]
    assert rows[2]["elder200"] == 1 and rows[2]["dragon200"] == 0
    assert rows[2]["baron200"] == 1 and rows[2]["herald200"] == 1
    # A grub without timestamp counts from minute 0; the legacy one at 1 s from minute 1.
    assert rows[0]["grub100"] == 1 and rows[1]["grub100"] == 2
    assert rows[2]["outerTowerDiff"] == -1 and rows[2]["inhibitor100"] == 1
    # Only the kill by participant 7 (team 200) is attributed; it is listed in frame 2.
    assert [rows[m]["kill200"] for m in range(4)] == [0, 0, 1, 0]
    assert rows[3]["totalKill200"] == 1
    oriented = rows[2]["outerTowerDiff"] * -1
    assert oriented == 1


def test_swapping_teams_negates_diffs(spark):
    events = [monster(60000, "DRAGON", 100), kill(30000, 1), building(90000, 200)]
    gold = {1: 900, 2: 800, 6: 400}
    fr = [frame(0), frame(60000, gold=gold, events=events), frame(120000, gold=gold)]
    a = match_doc("m", 150, winner=100)
    swapped_parts = [participant(i, 200 if i <= 5 else 100, i > 5) for i in range(1, 11)]
    b = match_doc("m", 150, participants=swapped_parts)
    swapped_events = [monster(60000, "DRAGON", 200), kill(30000, 1), building(90000, 100)]
    fr_b = [frame(0), frame(60000, gold=gold, events=swapped_events), frame(120000, gold=gold)]
    sa = _rows(timeline.minute_timeline(_state(spark, [("G", "m", a)], [("G", "m", timeline_doc("m", fr))])),
               ["minute"])
    sb = _rows(timeline.minute_timeline(_state(spark, [("G", "m", b)], [("G", "m", timeline_doc("m", fr_b))])),
               ["minute"])
    for ra, rb in zip(sa, sb):
        for c in timeline.MINUTE_MEASURES:
            if c.endswith("Diff"):
                assert ra[c] == -rb[c], c


def test_total_kills_is_idempotent(spark, sf_small):
    mt = timeline.minute_timeline(inputs.state(spark, sf_small))
    once = timeline.total_kills(mt)
    twice = timeline.total_kills(once.withColumn("totalKill100", F.lit(999)))
    cols = ["cohort", "match_id", "minute", "totalKill100", "totalKill200", "totalKillDiff"]
    assert sorted(once.select(*cols).collect()) == sorted(twice.select(*cols).collect())
    assert sorted(mt.select(*cols).collect()) == sorted(once.select(*cols).collect())


def test_paired_matches_keep_keys_without_usable_copies(spark):
    # Made-up rows for the test: M1 has both documents, M2 only a failed
    # match fetch, M3 only a timeline with an explicit null interval.
    m = [("GOLD_I", "M1", match_doc("M1", 600)), ("GOLD_I", "M2", None)]
    t = [("GOLD_I", "M1", timeline_doc("M1", [frame(0)])),
         ("GOLD_I", "M3", timeline_doc("M3", [frame(0)], interval=None))]
    got = {r.match_id: (r.has_match, r.has_timeline, r.interval_ok, r.paired)
           for r in matches.paired_matches(docs_df(spark, m), docs_df(spark, t)).collect()}
    assert got == {"M1": (True, True, True, True), "M2": (False, False, False, False),
                   "M3": (False, True, False, False)}


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_pairing_state_agrees_with_pairing_and_rejections(spark, request, folder):
    d = request.getfixturevalue(folder)
    md, td = inputs.match_docs(spark, d), inputs.timeline_docs(spark, d)
    both = matches.pairing_state(md, td)
    flags = ["cohort", "match_id", "has_match", "has_timeline", "interval_ok", "paired"]
    assert sorted(map(tuple, both.select(*flags).collect())) == \
        sorted(map(tuple, matches.paired_matches(md, td).select(*flags).collect()))
    reasons = sorted((r.cohort, r.match_id, x) for r in both.where("reasons IS NOT NULL").collect() for x in r.reasons)
    assert reasons == sorted(map(tuple, matches.rejected_matches(matches.match_state(md, td)).collect()))
