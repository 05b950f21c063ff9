"""Column-level building blocks: tiers and cohorts, bins, KDA and objective rules."""

from riftlens.functions.columns import (
    COUNTERS,
    FEATURES,
    LANES,
    OBJECTIVES,
    TIERS,
    TOP_TIERS,
    cohort_name,
    cut_bin,
    floor_bin,
    kda,
    major_tier,
    tier_rank,
)
