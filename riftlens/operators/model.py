"""Win-probability model: features, split, scaling, weights, fit, scoring and evaluation.

Features are per-match means over 5-minute bins.  The split is exact and
stratified without a global sort: matches are hashed with a seed, a 65,536
bucket histogram per class locates the cut, and only the rows of the one
boundary bucket are ranked.  The fit is MLlib's weighted logistic regression,
whose gradient is aggregated on the executors; only the 12 parameters live on
the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riftlens.functions.columns import FEATURES, TOWER_FEATURES, floor_bin, major_tier

# Fixed weights of the published objective score, applied to raw oriented
# features (no standardization, no intercept).
OBJECTIVE_WEIGHTS = {
    "goldDiff": 1.966382,
    "totalKillDiff": -0.123464,
    "dragonDiff": 0.453609,
    "elderDiff": 0.007325,
    "heraldDiff": 0.007904,
    "baronDiff": -0.023188,
    "atakhanDiff": 0.269063,
    "grubDiff": 0.076683,
    "outerTowerDiff": 0.021663,
    "innerTowerDiff": 0.211389,
    "baseTowerDiff": -0.049228,
}

FEATURE_KEY = ["match_id", "time_bin", "tier"]
HASH_BUCKET_BITS = 16


def timebin_features(labelled: DataFrame, lo: int = 10, hi: int = 35, width: int = 5,
                     pad_finished: bool = False) -> DataFrame:
    """Mean oriented features per (match_id, time_bin, tier) over minutes lo..hi.

    ``labelled`` is the minute table with ``win``.  A match stored under several
    cohorts of one tier counts once, from its alphabetically smallest cohort.
    NULL means become 0.  With ``pad_finished``, bins after a match's last
    minute up to ``hi`` are added with all features 0.
    """
    rows = labelled.where(F.col("minute").between(lo, hi) & (F.col("minute") <= F.col("max_minute")))
    rows = rows.withColumns({"tier": major_tier("cohort"), "time_bin": floor_bin(F.col("minute"), width).cast("int")}
                            | {c: -F.col(c) for c in TOWER_FEATURES})
    # Aggregate first: grouping keys contain (cohort, match_id), which the
    # minute table is already partitioned by, so this needs no shuffle.
    per_cohort = rows.groupBy("tier", "match_id", "cohort", "time_bin").agg(
        F.first("win").alias("win"), *[F.avg(c).alias(c) for c in FEATURES])
    first_cohort = F.min("cohort").over(Window.partitionBy("tier", "match_id"))
    feats = (per_cohort.withColumn("_first", first_cohort).where(F.col("cohort") == F.col("_first"))
             .select("match_id", "time_bin", "tier",
                     *[F.coalesce(F.col(c), F.lit(0.0)).cast("double").alias(c) for c in FEATURES],
                     F.col("win").cast("int")))
    if not pad_finished:
        return feats
    matches = (labelled.where(F.col("minute") == 0)
               .select("match_id", major_tier("cohort").alias("tier"), "cohort", "max_minute", "win"))
    first = F.min("cohort").over(Window.partitionBy("tier", "match_id"))
    matches = matches.withColumn("_first", first).where(F.col("cohort") == F.col("_first"))
    bins = F.filter(F.sequence(F.lit(lo), F.lit(hi), F.lit(width)), lambda b: b > F.col("max_minute"))
    padded = matches.select("match_id", F.explode(bins).alias("time_bin"), "tier", "win")
    padded = padded.select("match_id", F.col("time_bin").cast("int"), "tier", *[F.lit(0.0).alias(c) for c in FEATURES],
                           F.col("win").cast("int"))
    return feats.unionByName(padded)


def _hash_key(cols: list[str], seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def stratified_split(features: DataFrame, test: float = 0.3, seed: int = 42, unit: str = "match") -> DataFrame:
    """Exact stratified train/test split, by match (default) or by row.

    Each class with n units puts round(test * n) of them in the test split,
    chosen by a seeded hash, so the choice does not depend on partitioning.
    """
    if unit == "match":
        key = ["match_id"]
        units = features.groupBy("match_id").agg(F.max("win").cast("int").alias("win"))
    elif unit == "row":
        key = FEATURE_KEY
        units = features.select(*FEATURE_KEY, F.col("win").cast("int"))
    else:
        raise ValueError(f"unit must be 'match' or 'row', not {unit!r}")
    h = _hash_key(key, seed)
    units = units.withColumns({"_h": h, "_b": F.shiftrightunsigned(h, 64 - HASH_BUCKET_BITS).cast("int")})
    # Histogram of hash buckets per class; its size is bounded by 2 x 65,536.
    hist = units.groupBy("win", "_b").agg(F.count(F.lit(1)).alias("_n"))
    ordered = Window.partitionBy("win").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("win")
    hist = hist.withColumns({"_cum": F.sum("_n").over(ordered), "_total": F.sum("_n").over(whole)})
    hist = hist.withColumn("_k", F.round(F.col("_total") * test).cast("bigint"))
    cut = (hist.where((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_n") < F.col("_k")))
           .select("win", F.col("_b").alias("_cut"), (F.col("_k") - (F.col("_cum") - F.col("_n"))).alias("_need")))
    # One row per class at most: a proven-small broadcast side.
    tagged = units.join(F.broadcast(cut), "win", "left")
    boundary = tagged.where(F.col("_b") == F.col("_cut"))
    rank = F.row_number().over(Window.partitionBy("win").orderBy("_h", *key))
    boundary = boundary.withColumn("_split", F.when(rank <= F.col("_need"), "test").otherwise("train"))
    rest = tagged.where(F.col("_cut").isNull() | (F.col("_b") != F.col("_cut"))).withColumn(
        "_split", F.when(F.col("_b") < F.col("_cut"), "test").otherwise("train"))
    out = boundary.unionByName(rest)
    return out.select(*key, "win", F.col("_split").alias("split"))


def feature_scaling(train: DataFrame) -> DataFrame:
    """Mean and population standard deviation of each feature; a zero deviation scales by 1."""
    agg = train.agg(*[F.avg(c).alias(f"m_{c}") for c in FEATURES],
                    *[F.stddev_pop(c).alias(f"s_{c}") for c in FEATURES])
    rows = agg.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"m_{c}").alias("mean"), F.col(f"s_{c}").alias("sd"))
        for c in FEATURES])))
    return rows.select("feature", "mean",
                       F.when(F.col("sd").isNull() | (F.col("sd") == 0), F.lit(1.0)).otherwise(F.col("sd"))
                       .alias("scale"))


def class_weights(train: DataFrame) -> DataFrame:
    """Balanced class weights: total rows / (2 * rows of the class)."""
    counts = train.groupBy(F.col("win").cast("int").alias("win")).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("win", "rows", (total / (2.0 * F.col("rows"))).alias("weight"))


def _params(df: DataFrame, key: str, *values: str) -> dict:
    # Parameter tables hold one row per feature (at most 12 rows).
    return {r[key]: tuple(r[v] for v in values) for r in df.collect()}


def standardized(features: DataFrame, scaling: DataFrame) -> DataFrame:
    """Replace each feature x by (x - mean) / scale."""
    p = _params(scaling, "feature", "mean", "scale")
    return features.withColumns({c: (F.col(c) - F.lit(p[c][0])) / F.lit(p[c][1]) for c in FEATURES})


def fit_win_model(train: DataFrame, scaling: DataFrame, weights: DataFrame,
                  max_iter: int = 1000, tol: float = 1e-10) -> DataFrame:
    """Weighted L2 logistic regression on standardized features; one row per parameter.

    Minimizes 0.5 * |w|^2 + sum(weight * log(1 + exp(-y (b + w.z)))) with an
    unpenalized intercept.  MLlib normalizes the loss by the weight total, so
    the same optimum is reached with regParam = 1 / sum(weight).
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    z = standardized(train, scaling)
    w = {r["win"]: r["weight"] for r in weights.collect()}
    weight = F.lit(0.0)
    for cls, value in w.items():
        weight = F.when(F.col("win") == cls, F.lit(value)).otherwise(weight)
    data = VectorAssembler(inputCols=FEATURES, outputCol="_x").transform(
        z.withColumns({"_w": weight, "_y": F.col("win").cast("double")}))
    total = data.agg(F.sum("_w")).collect()[0][0]
    lr = LogisticRegression(featuresCol="_x", labelCol="_y", weightCol="_w", regParam=1.0 / total,
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=max_iter, tol=tol)
    model = lr.fit(data.select("_x", "_y", "_w"))
    values = [("intercept", float(model.intercept))] + [
        (c, float(v)) for c, v in zip(FEATURES, model.coefficients.toArray())]
    return train.sparkSession.createDataFrame(values, "parameter string, value double")


def with_forecast(rows: DataFrame, scaling: DataFrame, params: DataFrame) -> DataFrame:
    """Add ``objective_score`` and ``predicted_winrate`` to rows that hold the eleven features."""
    s = _params(scaling, "feature", "mean", "scale")
    p = {k: v[0] for k, v in _params(params, "parameter", "value").items()}
    score = F.lit(p["intercept"])
    for c in FEATURES:
        score = score + F.lit(p[c]) * (F.col(c) - F.lit(s[c][0])) / F.lit(s[c][1])
    return rows.withColumn("objective_score", score).withColumn(
        "predicted_winrate", 1.0 / (1.0 + F.exp(-F.col("objective_score"))))


def predict_win(features: DataFrame, scaling: DataFrame, params: DataFrame) -> DataFrame:
    """Objective score, predicted win probability and class for each feature row."""
    return with_forecast(features, scaling, params).select(
        *FEATURE_KEY, F.col("win").cast("int"), "objective_score", "predicted_winrate",
        F.when(F.col("objective_score") > 0, 1).otherwise(0).alias("prediction"))


def classification_metrics(predictions: DataFrame, label: str = "win", prediction: str = "prediction") -> DataFrame:
    """Accuracy, per-class precision / recall / F1 / support, macro and weighted averages."""
    y, p = F.col(label).cast("int"), F.col(prediction).cast("int")

    def cnt(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    m = predictions.agg(cnt((y == 1) & (p == 1)).alias("tp"), cnt((y == 0) & (p == 1)).alias("fp"),
                        cnt((y == 1) & (p == 0)).alias("fn"), cnt((y == 0) & (p == 0)).alias("tn"))

    def safe(num: Column, den: Column) -> Column:
        return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)

    def cls(tp, fp, fn):
        prec, rec = safe(tp, tp + fp), safe(tp, tp + fn)
        return prec, rec, safe(2 * prec * rec, prec + rec), tp + fn

    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    p1, r1, f1, s1 = cls(tp, fp, fn)
    p0, r0, f0, s0 = cls(tn, fn, fp)
    n = tp + fp + fn + tn

    def row(name, prec, rec, f, sup):
        return F.struct(F.lit(name).alias("label"), prec.cast("double").alias("precision"),
                        rec.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        sup.cast("bigint").alias("support"))

    def wavg(a, b):
        return safe(a * s0 + b * s1, n)

    return m.select(F.inline(F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", F.lit(None), F.lit(None), safe(tp + tn, n), n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f0, f1), n))))


def feature_importance(params: DataFrame) -> DataFrame:
    """Features ranked by |coefficient|; ties ranked by feature name."""
    coefs = params.where(F.col("parameter") != "intercept").select(
        F.col("parameter").alias("feature"), F.col("value").alias("coef"), F.abs("value").alias("abs_coef"))
    rank = F.row_number().over(Window.orderBy(F.col("abs_coef").desc(), "feature"))
    return coefs.withColumn("rank", rank.cast("int"))


def objective_score(features: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Fixed-weight score: weighted sum of raw oriented features, no intercept."""
    weights = weights or OBJECTIVE_WEIGHTS
    score = F.lit(0.0)
    for c in FEATURES:
        score = score + F.lit(weights.get(c, 0.0)) * F.col(c)
    return features.select(*FEATURE_KEY, F.col("win").cast("int"), score.alias("objective_score"))
