"""One win model per tier, all fitted at once, and how well each does on the other tiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riftlens.functions.columns import FEATURES

SIZE = len(FEATURES) + 1  # the intercept comes first


def _signed(score: Column) -> Column:
    """Log loss of a score: ln(1 + exp(-y * score)) with y = 1 for a win and -1 otherwise, finite for any score."""
    wrong = F.when(F.col("win") == 1, -score).otherwise(score)
    return F.greatest(wrong, F.lit(0.0)) + F.log1p(F.exp(-F.abs(wrong)))


def _dot(values: list[Column], weights: Column) -> Column:
    out = weights[0]
    for i, value in enumerate(values, 1):
        out = out + weights[i] * value
    return out


def fit_tier_models(features: DataFrame, most_steps: int = 100, tolerance: float = 1e-10) -> dict[str, dict]:
    """Fit the win model of each tier on that tier's own rows: standardized features, balanced classes, L2 penalty 0.5 |w|^2.

    All tiers take Newton steps together. Each step is one group-by, whose sums (loss, gradient and
    curvature, about 90 numbers a tier) are all that reaches the driver; a step that
    doesn't lower a tier's loss is halved. Tiers whose rows have only one result are left out.

    Returns per tier its ``mean`` and ``scale`` of each feature and its ``weights``, the intercept first.
    """
    stats = features.groupBy("tier").agg(
        F.count("*").alias("n"), F.sum(F.col("win").cast("long")).alias("wins"),
        F.array(*[F.avg(c) for c in FEATURES]).alias("mean"), F.array(*[F.stddev_pop(c) for c in FEATURES]).alias("scale")).collect()
    models = {r.tier: {"mean": r["mean"], "scale": [s or 1.0 for s in r.scale], "n": r.n, "wins": r.wins} for r in stats if 0 < r.wins < r.n}
    if not models:
        return {}
    at = {tier: np.zeros(SIZE) for tier in models}
    best, step, settled = {}, {}, set()
    z = [(F.col(c) - F.col("mean")[i]) / F.col("scale")[i] for i, c in enumerate(FEATURES)]
    for _ in range(most_steps):
        tiers = [(tier, m["mean"], m["scale"], at[tier].tolist(), m["n"] / (2 * (m["n"] - m["wins"])), m["n"] / (2 * m["wins"]))
                 for tier, m in models.items() if tier not in settled]
        table = features.sparkSession.createDataFrame(tiers, "tier string, mean array<double>, scale array<double>, w array<double>, lost double, won double")
        rows = features.join(F.broadcast(table), "tier").select(  # one row a tier
            "tier", "win", F.when(F.col("win") == 1, F.col("won")).otherwise(F.col("lost")).alias("weight"),
            *[x.alias(f"z{i}") for i, x in enumerate(z, 1)], "w").withColumn("z0", F.lit(1.0))
        rows = rows.withColumn("score", _dot([F.col(f"z{i}") for i in range(1, SIZE)], F.col("w"))).withColumn("p", 1 / (1 + F.exp(-F.col("score"))))
        slope, bend = F.col("weight") * (F.col("p") - F.col("win")), F.col("weight") * F.col("p") * (1 - F.col("p"))
        sums = rows.groupBy("tier").agg(
            F.sum(F.col("weight") * _signed(F.col("score"))).alias("loss"), F.array(*[F.sum(slope * F.col(f"z{i}")) for i in range(SIZE)]).alias("slope"),
            F.array(*[F.sum(bend * F.col(f"z{i}") * F.col(f"z{j}")) for i in range(SIZE) for j in range(i, SIZE)]).alias("bend")).collect()
        for r in sums:
            w = at[r.tier]
            loss = r.loss + 0.5 * float(w[1:] @ w[1:])
            if r.tier in best and loss > best[r.tier][0]:  # too far: halve the step
                step[r.tier] = step[r.tier] / 2
            else:
                penalty = np.r_[0.0, np.ones(SIZE - 1)]
                curve = np.zeros((SIZE, SIZE))
                curve[np.triu_indices(SIZE)] = r.bend
                curve = curve + np.triu(curve, 1).T + np.diag(penalty)
                best[r.tier] = loss, w
                step[r.tier] = -np.linalg.lstsq(curve, np.array(r.slope) + penalty * w, rcond=None)[0]
            at[r.tier] = best[r.tier][1] + step[r.tier]
            if np.abs(step[r.tier]).max() < tolerance * (1 + np.abs(at[r.tier]).max()):
                settled.add(r.tier)
        if len(settled) == len(models):
            break
    return {tier: {"mean": m["mean"], "scale": m["scale"], "weights": best[tier][1].tolist()} for tier, m in models.items()}


def cross_tier_results(features: DataFrame, models: dict[str, dict]) -> DataFrame:
    """Accuracy and mean log loss of every tier's model on every tier's rows.

    Each row is scored by all models at once, so the rows are read once and only sums are shuffled.
    """
    schema = "train_tier string, test_tier string, rows bigint, accuracy double, log_loss double"
    if not models:
        return features.sparkSession.createDataFrame([], schema)
    results = []
    for tier, m in models.items():
        z = [(F.col(c) - m["mean"][i]) / m["scale"][i] for i, c in enumerate(FEATURES)]
        score = F.lit(m["weights"][0])
        for value, weight in zip(z, m["weights"][1:]):
            score = score + weight * value
        right = ((score > 0).cast("int") == F.col("win")).cast("int")
        results.append(F.struct(F.lit(tier).alias("train_tier"), F.avg(right).alias("accuracy"), F.avg(_signed(score)).alias("log_loss")))
    found = features.groupBy(F.col("tier").alias("test_tier")).agg(F.count("*").alias("rows"), F.array(*results).alias("results"))
    return found.select("test_tier", "rows", F.inline("results")).select("train_tier", "test_tier", "rows", "accuracy", "log_loss")
