"""The minute that turned each match, by its forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riftlens.functions.columns import OBJECTIVES
from riftlens.operators import model, winrates
from riftlens.operators.matches import KEY


def turning_points(minutes: DataFrame, scaling: DataFrame, params: DataFrame) -> DataFrame:
    """Per match with two minutes or more: the minute with the largest change in forecast win rate, the earliest if equal.

    ``minutes`` is the minute table with its ``win`` label. Returns the win
    rate before and after, the change in gold lead and the objectives that either team took in that minute. The
    window and the group-by share the minute table's partitioning by match, so they add no shuffle.
    """
    counts = [f"{o}{team}" for o in OBJECTIVES for team in (100, 200)]
    rows = model.with_forecast(winrates.oriented_features(minutes), scaling, params)
    before = F.lag(F.struct("predicted_winrate", "goldDiff", *counts)).over(Window.partitionBy(*KEY).orderBy("minute"))
    rows = rows.select(*KEY, "minute", "win", "predicted_winrate", "goldDiff", *counts, before.alias("before")).where("before is not null")
    taken = F.array(*[F.when((F.col(f"{o}100") > F.col(f"before.{o}100")) | (F.col(f"{o}200") > F.col(f"before.{o}200")), F.lit(o)) for o in sorted(OBJECTIVES)])
    point = F.struct("minute", F.col("before.predicted_winrate").alias("winrate_before"), F.col("predicted_winrate").alias("winrate_after"),
                     (F.col("goldDiff") - F.col("before.goldDiff")).alias("gold_swing"), F.array_compact(taken).alias("objectives"), "win")
    size = F.struct(F.abs(F.col("predicted_winrate") - F.col("before.predicted_winrate")), -F.col("minute"))
    return rows.groupBy(*KEY).agg(F.max_by(point, size).alias("point")).select(*KEY, "point.*")
