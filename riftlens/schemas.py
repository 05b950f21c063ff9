"""Declared schemas for the stored JSON documents.

Only the fields the analyses read are declared, so the JSON reader skips the
rest of each (large) document instead of materialising it.  ``_corrupt_record``
catches bodies that are not a JSON object.
"""

CORRUPT = "_corrupt_record"

# Options that make from_json record unparsable input instead of failing.
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}

# Minimal schema used only to decide whether a body parses as a JSON object.
PARSE_CHECK_SCHEMA = f"struct<{CORRUPT}: string>"

PARTICIPANT = (
    "struct<participantId: int, puuid: string, riotIdGameName: string, championName: string, "
    "teamId: int, teamPosition: string, role: string, kills: bigint, deaths: bigint, "
    "assists: bigint, goldEarned: bigint, totalDamageDealtToChampions: bigint, win: boolean>"
)

MATCH_DOC_SCHEMA = (
    "struct<metadata: struct<matchId: string>, "
    "info: struct<gameCreation: bigint, gameDuration: bigint, gameVersion: string, "
    f"queueId: int, participants: array<{PARTICIPANT}>>, {CORRUPT}: string>"
)

EVENT = (
    "struct<type: string, timestamp: bigint, killerId: int, killerTeamId: int, teamId: int, "
    "monsterType: string, monsterSubType: string, killType: string, predefinedTargetId: string, "
    "buildingType: string, towerType: string>"
)

FRAME = (
    "struct<timestamp: bigint, participantFrames: map<string, struct<totalGold: bigint>>, "
    f"events: array<{EVENT}>>"
)

# frameInterval is a variant so that an absent key (SQL NULL) can be told
# apart from an explicit JSON null (a variant null).
TIMELINE_DOC_SCHEMA = (
    "struct<metadata: struct<matchId: string>, "
    f"info: struct<frameInterval: variant, frames: array<{FRAME}>>, {CORRUPT}: string>"
)

# What a timeline says about single players.
TIMELINE_PLAYERS_SCHEMA = (
    "struct<info: struct<participants: array<struct<participantId: int, puuid: string>>, "
    "frames: array<struct<participantFrames: map<string, struct<totalGold: bigint>>, "
    "events: array<struct<type: string, killerId: int, victimId: int, assistingParticipantIds: array<int>>>>>>, "
    f"{CORRUPT}: string>"
)

LADDER_ENTRY = "struct<puuid: string, leaguePoints: int>"
LADDER_LIST_SCHEMA = f"array<{LADDER_ENTRY}>"
LADDER_OBJECT_SCHEMA = f"struct<entries: array<{LADDER_ENTRY}>>"
