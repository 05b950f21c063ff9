"""Scalar column expressions shared by the operators.

All are built-in Spark SQL expressions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Skill tiers from lowest to highest.
TIERS = [
    "IRON", "BRONZE", "SILVER", "GOLD", "PLATINUM", "EMERALD", "DIAMOND",
    "MASTER", "GRANDMASTER", "CHALLENGER",
]
# The three top tiers have no division.
TOP_TIERS = ["MASTER", "GRANDMASTER", "CHALLENGER"]
DIVISIONS = ["I", "II", "III", "IV"]
# Short codes accepted when selecting cohorts.
TIER_CODES = {
    "I": "IRON", "B": "BRONZE", "S": "SILVER", "G": "GOLD", "P": "PLATINUM",
    "E": "EMERALD", "D": "DIAMOND", "M": "MASTER", "GM": "GRANDMASTER", "C": "CHALLENGER",
}

# Lane names by position within a team's participant list.
LANES = ["TOP", "JUNGLE", "MID", "ADC", "SUPPORT"]

# Per-team counters of the minute table, in column order.
COUNTERS = [
    "gold", "kill", "dragon", "elder", "herald", "baron", "atakhan", "grub",
    "outerTower", "innerTower", "baseTower", "nexusTower", "inhibitor",
]
# Event-driven objective counters (cumulative over game time).
OBJECTIVES = COUNTERS[2:]
# Model and report features: team 100 minus team 200 leads.
FEATURES = [
    "goldDiff", "totalKillDiff", "dragonDiff", "elderDiff", "heraldDiff", "baronDiff",
    "atakhanDiff", "grubDiff", "outerTowerDiff", "innerTowerDiff", "baseTowerDiff",
]
# Building counters are kept under the side that lost the building; these
# features are negated so that a positive value favours team 100.
TOWER_FEATURES = ["outerTowerDiff", "innerTowerDiff", "baseTowerDiff"]

# Monster types of ELITE_MONSTER_KILL and the counter each feeds; an
# ELDER_DRAGON subtype takes precedence and counts as elder.
MONSTER_OBJECTIVES = {
    "DRAGON": "dragon", "RIFTHERALD": "herald", "BARON_NASHOR": "baron",
    "ATAKHAN": "atakhan", "HORDE": "grub",
}
# Legacy void grub kill types of KILL_PREDEFINED_TARGET.
GRUB_KILL_TYPES = ["VOID_GRUB", "VOID_LARVA"]
# Tower types of BUILDING_KILL and their counters.
TOWER_OBJECTIVES = {
    "OUTER_TURRET": "outerTower", "INNER_TURRET": "innerTower",
    "BASE_TURRET": "baseTower", "NEXUS_TURRET": "nexusTower",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def evaluated_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, where ``value`` is evaluated once per row, however many elements the lambdas in ``body`` visit.

    The optimizer may move a column's whole expression into a lambda that reads it, where it is evaluated anew for every element.
    """
    return F.transform(F.array(value), body)[0]


def major_tier(cohort) -> Column:
    """Tier part of a cohort name: text before the first underscore."""
    return F.substring_index(_col(cohort), "_", 1)


def cohort_name(tier, division) -> Column:
    """Cohort name from tier and optional division, e.g. GOLD_II or MASTER."""
    t, d = F.upper(_col(tier)), F.upper(_col(division))
    return F.when(d.isNull() | (d == ""), t).otherwise(F.concat_ws("_", t, d))


def tier_rank(tier) -> Column:
    """Ordinal of a tier by skill (1 = IRON); NULL for unknown text."""
    pos = F.array_position(F.array(*[F.lit(t) for t in TIERS]), _col(tier))
    return F.when(pos > 0, pos.cast("int"))


def kda(kills, deaths, assists) -> Column:
    """(kills + assists) / deaths with zero deaths read as one; NULL if any part is NULL."""
    d = _col(deaths)
    return (_col(kills) + _col(assists)) / F.when(d == 0, F.lit(1)).otherwise(d)


def floor_bin(value, size) -> Column:
    """Lower edge of the width-``size`` bin holding ``value``, rounding toward -inf."""
    v = _col(value)
    s = size if isinstance(size, Column) else F.lit(size)
    return (v - F.pmod(v, s)).cast("bigint")


def cut_bin(value, lo: int, hi: int, width: int) -> Column:
    """Index of the right-closed bin of ``width`` over [lo, hi], ``lo`` included.

    Values outside [lo, hi] give NULL.  With lo=-5000, width=200: -5000 and
    -4800 fall in bin 0, -4799 in bin 1, 0 in bin 24 and 5000 in bin 49.
    """
    v = _col(value)
    idx = F.greatest(F.ceil((v - F.lit(lo)) / F.lit(width)) - 1, F.lit(0)).cast("int")
    return F.when((v >= lo) & (v <= hi), idx)


def monster_objective(event) -> Column:
    """Counter fed by an ELITE_MONSTER_KILL event, or NULL."""
    e = _col(event)
    chain = F.when(e["monsterSubType"] == "ELDER_DRAGON", F.lit("elder"))
    for monster, objective in MONSTER_OBJECTIVES.items():
        chain = chain.when(e["monsterType"] == monster, F.lit(objective))
    return F.when(e["type"] == "ELITE_MONSTER_KILL", chain)


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def legacy_grub(event) -> Column:
    """True when a KILL_PREDEFINED_TARGET event is a void grub kill."""
    e = _col(event)
    kind = F.coalesce(_nonempty(e["killType"]), e["predefinedTargetId"])
    return (e["type"] == "KILL_PREDEFINED_TARGET") & F.coalesce(kind.isin(*GRUB_KILL_TYPES), F.lit(False))


def building_objective(event) -> Column:
    """Counter fed by a BUILDING_KILL event, or NULL."""
    e = _col(event)
    tower = None
    for tower_type, objective in TOWER_OBJECTIVES.items():
        cond = e["towerType"] == tower_type
        tower = F.when(cond, F.lit(objective)) if tower is None else tower.when(cond, F.lit(objective))
    chain = F.when(e["buildingType"] == "TOWER_BUILDING", tower).when(
        e["buildingType"] == "INHIBITOR_BUILDING", F.lit("inhibitor"))
    return F.when(e["type"] == "BUILDING_KILL", chain)


def classify_objective(event) -> Column:
    """Objective counter of a timeline event, or NULL for events no counter reads."""
    return F.coalesce(monster_objective(event), F.when(legacy_grub(event), F.lit("grub")),
                      building_objective(event))


def _side(team: Column) -> Column:
    """Team 100 stays 100; any other value, missing included, counts as 200."""
    return F.when(team == 100, F.lit(100)).otherwise(F.lit(200))


def objective_team(event) -> Column:
    """Team an objective event counts for.

    Monsters count for ``killerTeamId``; legacy grubs for ``killerTeamId``
    unless it is NULL or 0, then ``teamId``; buildings for ``teamId``, the
    side that lost the building.
    """
    e = _col(event)
    grub_team = F.when(e["killerTeamId"].isNull() | (e["killerTeamId"] == 0), e["teamId"]).otherwise(
        e["killerTeamId"])
    team = (F.when(e["type"] == "ELITE_MONSTER_KILL", e["killerTeamId"])
            .when(e["type"] == "KILL_PREDEFINED_TARGET", grub_team)
            .otherwise(e["teamId"]))
    return _side(team)


def expand_cohorts(selector: str = "") -> list[str]:
    """Cohort names chosen by a short selector.

    ``""`` selects all 31 cohorts, ``"G"`` the four GOLD divisions and
    ``"G II"`` only GOLD_II.  Codes are C, GM, M, D, E, P, G, S, B and I in any
    case; a top tier ignores a division.  Unknown codes and three or more
    tokens raise ``ValueError``.
    """
    tokens = (selector or "").split()
    if not tokens:
        return [t if t in TOP_TIERS else f"{t}_{d}" for t in TIERS
                for d in ([None] if t in TOP_TIERS else DIVISIONS)]
    if len(tokens) > 2:
        raise ValueError(f"selector takes a tier code and an optional division: {selector!r}")
    code = tokens[0].upper()
    if code not in TIER_CODES:
        raise ValueError(f"unknown tier code {tokens[0]!r}")
    tier = TIER_CODES[code]
    if tier in TOP_TIERS:
        return [tier]
    if len(tokens) == 1:
        return [f"{tier}_{d}" for d in DIVISIONS]
    division = tokens[1].upper()
    if division not in DIVISIONS:
        raise ValueError(f"unknown division {tokens[1]!r}")
    return [f"{tier}_{division}"]


def select_cohorts(df, selector: str = "", column: str = "cohort"):
    """Keep rows whose cohort matches ``selector`` exactly (see ``expand_cohorts``).

    On tables stored with ``partitionBy("cohort")`` the filter prunes partitions.
    """
    if not selector:
        return df
    return df.where(F.col(column).isin(*expand_cohorts(selector)))
