"""Straightforward single-machine versions of the extraction rules, for comparison.

They loop over documents in plain Python, so they only suit the small test
tables; the library computes the same results as Spark jobs.
"""

from __future__ import annotations

import json
import math

import pyarrow.parquet as pq

OBJECTIVES = ["dragon", "elder", "herald", "baron", "atakhan", "grub",
              "outerTower", "innerTower", "baseTower", "nexusTower", "inhibitor"]
LANES = ["TOP", "JUNGLE", "MID", "ADC", "SUPPORT"]


def _parse(body):
    if body is None:
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def current(rows):
    """(cohort, match_id) -> parsed current copy, from rows of (cohort, match_id, fetched_at, body)."""
    best = {}
    for cohort, match_id, fetched_at, body in rows:
        doc = _parse(body)
        if doc is None:
            continue
        key = (cohort, match_id)
        rank = (-fetched_at.timestamp(), body)
        if key not in best or rank < best[key][0]:
            best[key] = (rank, doc)
    return {k: v[1] for k, v in best.items()}


def load(folder: str, name: str):
    t = pq.read_table(f"{folder}/{name}.parquet", columns=["cohort", "match_id", "fetched_at", "body"]).to_pylist()
    return [(r["cohort"], r["match_id"], r["fetched_at"], r["body"]) for r in t]


def interval_of(tl):
    info = tl.get("info") or {}
    if "frameInterval" not in info:
        return 60000
    return info["frameInterval"]


def reasons(match, tl):
    parts = (match.get("info") or {}).get("participants") or []
    frames = (tl.get("info") or {}).get("frames") or []
    out = []
    teams = {}
    for p in parts:
        teams.setdefault(p.get("teamId"), 0)
        teams[p.get("teamId")] += 1
    if any(n > 5 for n in teams.values()):
        out.append("team_size")
    if any(p.get("teamId") not in (100, 200) for p in parts):
        out.append("unknown_team")
    ids = {str(p.get("participantId")) for p in parts}
    if any(k not in ids for f in frames for k in (f.get("participantFrames") or {})):
        out.append("unknown_frame_participant")
    if not frames:
        out.append("no_frames")
    fi = interval_of(tl)
    if not (isinstance(fi, int) and fi > 0):
        out.append("bad_interval")
    return out


def classify(e):
    t = e.get("type")
    if t == "ELITE_MONSTER_KILL":
        if e.get("monsterSubType") == "ELDER_DRAGON":
            obj = "elder"
        else:
            obj = {"DRAGON": "dragon", "RIFTHERALD": "herald", "BARON_NASHOR": "baron",
                   "ATAKHAN": "atakhan", "HORDE": "grub"}.get(e.get("monsterType"))
        team = 100 if e.get("killerTeamId") == 100 else 200
        return (obj, team) if obj else None
    if t == "KILL_PREDEFINED_TARGET":
        kind = e.get("killType") or e.get("predefinedTargetId")
        if kind in ("VOID_GRUB", "VOID_LARVA"):
            team = e.get("killerTeamId")
            if team in (None, 0):
                team = e.get("teamId")
            return ("grub", 100 if team == 100 else 200)
        return None
    if t == "BUILDING_KILL":
        obj = None
        if e.get("buildingType") == "TOWER_BUILDING":
            obj = {"OUTER_TURRET": "outerTower", "INNER_TURRET": "innerTower",
                   "BASE_TURRET": "baseTower", "NEXUS_TURRET": "nexusTower"}.get(e.get("towerType"))
        elif e.get("buildingType") == "INHIBITOR_BUILDING":
            obj = "inhibitor"
        return (obj, 100 if e.get("teamId") == 100 else 200) if obj else None
    return None


def minute_rows(folder: str):
    """Minute-table rows as dicts keyed like the library's columns, plus ``win``."""
    matches = current(load(folder, "match_docs"))
    timelines = current(load(folder, "timeline_docs"))
    out = []
    for key in sorted(set(matches) & set(timelines)):
        m, tl = matches[key], timelines[key]
        if reasons(m, tl):
            continue
        parts = m["info"]["participants"]
        team_of = {p["participantId"]: p["teamId"] for p in parts}
        frames = tl["info"]["frames"]
        fi = interval_of(tl)
        duration = m["info"]["gameDuration"]
        max_minute = math.floor(duration / 60)
        winner = None
        for team in (100, 200):
            if any(p.get("teamId") == team and p.get("win") is True for p in parts):
                winner = team
                break
        objective_events = []
        for f in frames:
            for e in f.get("events") or []:
                c = classify(e)
                if c:
                    objective_events.append((c[0], c[1], e.get("timestamp") or 0))
        total = {100: 0, 200: 0}
        for minute in range(max_minute + 1):
            idx = min(minute * 60000 // fi, len(frames) - 1)
            f = frames[idx]
            gold = {100: 0, 200: 0}
            for k, v in (f.get("participantFrames") or {}).items():
                t = 100 if team_of.get(int(k)) == 100 else 200
                gold[t] += v.get("totalGold") or 0
            kills = {100: 0, 200: 0}
            for e in f.get("events") or []:
                if e.get("type") == "CHAMPION_KILL" and e.get("killerId") in team_of:
                    kills[team_of[e["killerId"]]] += 1
            total[100] += kills[100]
            total[200] += kills[200]
            row = {"cohort": key[0], "match_id": key[1], "game_duration": duration, "max_minute": max_minute,
                   "minute": minute, "gold100": gold[100], "gold200": gold[200], "kill100": kills[100],
                   "kill200": kills[200], "totalKill100": total[100], "totalKill200": total[200],
                   "win": 1 if winner == 100 else 0}
            for o in OBJECTIVES:
                for t in (100, 200):
                    row[f"{o}{t}"] = sum(1 for (oo, tt, ts) in objective_events
                                         if oo == o and tt == t and ts <= minute * 60000)
            for c in ["gold", "kill", "totalKill"] + OBJECTIVES:
                row[f"{c}Diff"] = row[f"{c}100"] - row[f"{c}200"]
            out.append(row)
    return out


def player_rows(folder: str):
    matches = current(load(folder, "match_docs"))
    timelines = current(load(folder, "timeline_docs"))
    out = []
    for key in sorted(set(matches) & set(timelines)):
        m, tl = matches[key], timelines[key]
        if [r for r in reasons(m, tl) if r != "bad_interval"]:
            continue
        parts = m["info"]["participants"]
        seen = {}
        laned = []
        for p in parts:
            t = p.get("teamId")
            i = seen.get(t, 0)
            seen[t] = i + 1
            laned.append((p, LANES[i] if i < 5 else None))
        for p, lane in laned:
            enemy = next((q.get("championName") for q, ql in laned
                          if q.get("teamId") != p.get("teamId") and ql == lane), None)
            pos = p.get("teamPosition")
            out.append({"cohort": key[0], "match_id": key[1], "participant_id": p.get("participantId"),
                        "player_puuid": p.get("puuid"), "team_id": p.get("teamId"),
                        "win": 1 if p.get("win") is True else 0, "lane": lane,
                        "champion": p.get("championName"), "enemy_lane_champion": enemy,
                        "kills": p.get("kills"), "deaths": p.get("deaths"), "assists": p.get("assists"),
                        "gold": p.get("goldEarned"), "damage": p.get("totalDamageDealtToChampions"),
                        "role": pos if pos else None})
    return out


def _winner(parts):
    for team in (100, 200):
        if any(p.get("teamId") == team and p.get("win") is True for p in parts):
            return team
    return None


def winners(folder: str):
    """(cohort, match_id) -> winning team (or None) of each match with minute rows."""
    matches = current(load(folder, "match_docs"))
    timelines = current(load(folder, "timeline_docs"))
    return {key: _winner(matches[key]["info"]["participants"])
            for key in set(matches) & set(timelines) if not reasons(matches[key], timelines[key])}


TOWERS = ("outerTower", "innerTower", "baseTower", "nexusTower")


def first_objectives(folder: str):
    """Rows of (cohort, match_id, objective, team, timestamp, winner) for the first taker."""
    matches = current(load(folder, "match_docs"))
    timelines = current(load(folder, "timeline_docs"))
    out = []
    for key in sorted(set(matches) & set(timelines)):
        m, tl = matches[key], timelines[key]
        if reasons(m, tl):
            continue
        winner = _winner(m["info"]["participants"])
        first = {}
        for frame_no, f in enumerate(tl["info"]["frames"]):
            for e in f.get("events") or []:
                c = classify(e)
                if not c:
                    continue
                ts = e.get("timestamp") or 0
                for group in {c[0], "tower" if c[0] in TOWERS else None} - {None}:
                    if group not in first or ts < first[group][1]:
                        first[group] = (c[1], ts)
        for group, (team, ts) in first.items():
            out.append({"cohort": key[0], "match_id": key[1], "objective": group, "team": team,
                        "timestamp": ts, "winner": winner})
    return out


def lane_leads(folder: str):
    """(cohort, match_id, minute, lane) -> gold lead of team 100's laner, and whether each of the two won."""
    matches, timelines = current(load(folder, "match_docs")), current(load(folder, "timeline_docs"))
    out = {}
    for key in set(matches) & set(timelines):
        m, tl = matches[key], timelines[key]
        if reasons(m, tl):
            continue
        frames = tl["info"]["frames"]
        teams = {t: [p for p in m["info"]["participants"] if p["teamId"] == t] for t in (100, 200)}
        for minute in range(15, m["info"]["gameDuration"] // 60 + 1, 5):
            players = frames[min(minute * 60000 // interval_of(tl), len(frames) - 1)].get("participantFrames") or {}
            for lane, a, b in zip(LANES, teams[100], teams[200]):
                gold = [(players.get(str(p["participantId"])) or {}).get("totalGold") for p in (a, b)]
                if None not in gold:
                    out[*key, minute, lane] = gold[0] - gold[1], int(a.get("win") is True), int(b.get("win") is True)
    return out


def gold_swings(folder: str, later: int = 5):
    """(tier, objective) -> changes of team 100's gold lead after each of its takes."""
    matches, timelines = current(load(folder, "match_docs")), current(load(folder, "timeline_docs"))
    lead = {(r["cohort"], r["match_id"], r["minute"]): r["gold100"] - r["gold200"] for r in minute_rows(folder)}
    out = {}
    for key in set(matches) & set(timelines):
        for f in (timelines[key].get("info") or {}).get("frames") or []:
            for e in f.get("events") or []:
                found = classify(e)
                if found and found[1] == (200 if e["type"] == "BUILDING_KILL" else 100):
                    minute = max(0, -(-(e.get("timestamp") or 0) // 60000))
                    if (*key, minute + later) in lead:
                        out.setdefault((key[0].split("_")[0], found[0]), []).append(lead[*key, minute + later] - lead[*key, minute])
    return out
