"""Builders for small match and timeline documents used by the tests.

All ids, names and documents here are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

T0 = datetime(2025, 4, 1)
DOC_SCHEMA = "cohort string, match_id string, fetched_at timestamp, body string"


def participant(pid: int, team: int, win: bool | None = None, champion: str | None = None, **extra) -> dict:
    p = {"participantId": pid, "puuid": f"player-{pid}", "teamId": team,
         "championName": champion or f"Champ{pid}", "kills": pid % 4, "deaths": pid % 3,
         "assists": pid % 5, "goldEarned": 1000 * pid, "totalDamageDealtToChampions": 500 * pid,
         "teamPosition": "TOP"}
    if win is not None:
        p["win"] = win
    p.update(extra)
    return p


def match_doc(match_id: str, duration: int, winner: int | None = 100, teams=(5, 5), participants=None) -> str:
    if participants is None:
        participants = []
        pid = 1
        for team, n in zip((100, 200), teams):
            for _ in range(n):
                participants.append(participant(pid, team, None if winner is None else team == winner))
                pid += 1
    return json.dumps({"metadata": {"matchId": match_id},
                       "info": {"gameDuration": duration, "gameCreation": 1740000000000, "queueId": 420,
                                "gameVersion": "15.1", "participants": participants}})


def frame(ts: int, gold: dict[int, int] | None = None, events: list[dict] | None = None, n_players: int = 10) -> dict:
    gold = gold or {}
    f = {"timestamp": ts, "participantFrames": {
        str(p): {"participantId": p, "totalGold": gold.get(p, 500)} for p in range(1, n_players + 1)}}
    if events is not None:
        f["events"] = events
    return f


def timeline_doc(match_id: str, frames: list[dict], interval="60000") -> str:
    info = {"frames": frames}
    if interval != "absent":
        info["frameInterval"] = None if interval is None else int(interval)
    return json.dumps({"metadata": {"matchId": match_id}, "info": info})


def kill(ts: int, killer: int) -> dict:
    return {"type": "CHAMPION_KILL", "timestamp": ts, "killerId": killer, "victimId": 1}


def monster(ts: int | None, monster_type: str, team, sub: str | None = None) -> dict:
    e = {"type": "ELITE_MONSTER_KILL", "monsterType": monster_type}
    if ts is not None:
        e["timestamp"] = ts
    if team is not None:
        e["killerTeamId"] = team
    if sub:
        e["monsterSubType"] = sub
    return e


def building(ts: int, lost_by: int, tower: str | None = "OUTER_TURRET", kind: str = "TOWER_BUILDING") -> dict:
    e = {"type": "BUILDING_KILL", "timestamp": ts, "teamId": lost_by, "buildingType": kind, "killerId": 1}
    if tower:
        e["towerType"] = tower
    return e


def docs_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (cohort, match_id, body) or (cohort, match_id, body, minutes after T0)."""
    out = []
    for r in rows:
        cohort, match_id, body = r[:3]
        offset = r[3] if len(r) > 3 else 0
        out.append((cohort, match_id, T0 + timedelta(minutes=offset), body))
    return spark.createDataFrame(out, DOC_SCHEMA)
