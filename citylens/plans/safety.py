"""Road-safety jobs: severity labels, the safety star, risk labels, features,
zone profiles, score evaluation and request backfill.

Branches that depend on the data (which labelling rule applies, whether a
timeline must be invented) are decided from one small aggregate collected to
the driver; everything else stays distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylens.functions.cleaning import NUMBER_PATTERN
from citylens.functions.labels import severity_label, severity_score
from citylens.functions.payload import integer, is_missing, number, parse_object, text
from citylens.operators.quantiles import exact_quantiles, exact_quantiles_multi, fit_scales, running_totals, value_ranks
from citylens.operators.rows import once_per
from citylens.plans import views
from citylens.session import materialize
from citylens.sources.warehouse import read_table

SAMPLE_SIZE = 5000
MIN_ROWS = 50
MIN_LABELLED = 100
MIN_PER_CLASS = 10
RISK_NUMERIC = ["volume", "taux", "year", "month", "zone_id"]
RISK_CATEGORIES = ["accident_type", "categorie", "zone_nom"]


def severity_labels(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct severity text with its row count, binary label and 1-5 score."""
    a = read_table(spark, base, "dim_accidents")
    g = a.groupBy("gravite").agg(F.count(F.lit(1)).alias("n_rows"))
    return g.select("gravite", "n_rows", severity_label("gravite").alias("severity_label"),
                    severity_score("gravite").alias("severity_score"))


def safety_star(spark: SparkSession, base: str) -> DataFrame:
    """Safety facts joined to zone, accident and crime with cleaned keys, rates and dates."""
    return views.safety_star(spark, base)


def safety_sample(spark: SparkSession, base: str, n: int = SAMPLE_SIZE, seed: int = 42) -> DataFrame:
    """A repeatable uniform sample of ``n`` distinct safety facts without replacement.

    Rows are ordered by a seeded hash of their id and the first ``n`` kept: a
    per-task top-n followed by one merge of at most ``n`` rows per task.
    """
    f = once_per(read_table(spark, base, "fact_safetyroad"), "safety_id")
    return f.orderBy(F.xxhash64(F.col("safety_id"), F.lit(seed)), "safety_id").limit(n)


def safety_timeline(spark: SparkSession, base: str, start: str = "2023-01-01") -> DataFrame:
    """Safety facts with an event date; a daily timeline by id only when no row has a date.

    The invented timeline needs each row's rank by id: ranks come from
    range-partitioned running counts, not a single-partition window.
    """
    f = once_per(read_table(spark, base, "fact_safetyroad"), "safety_id").select("safety_id", "date")
    has_date = f.where(F.col("date").isNotNull()).limit(1).count() > 0
    if has_date:
        return f.select("safety_id", F.col("date").alias("event_date"), F.lit(False).alias("invented"))
    ranked = running_totals(f.withColumn("_one", F.lit(1)), "safety_id", ["_one"])
    return ranked.select("safety_id", F.date_add(F.lit(start).cast("date"), F.col("_before__one").cast("int")).alias("event_date"),
                         F.lit(True).alias("invented"))


# --- risk labels and features ----------------------------------------------------

def training_labels(star: DataFrame) -> DataFrame:
    """(safety_id, label, source) by the severity, threshold or rank rule."""
    stats = star.agg(F.count(F.lit(1)).alias("n"), F.count("severity_label").alias("nl"),
                     F.count_if(F.col("severity_label") == 1).alias("n1"),
                     F.count_if(F.col("severity_label") == 0).alias("n0")).first()
    if stats["n"] < MIN_ROWS:
        return star.sparkSession.createDataFrame([], "safety_id bigint, label int, source string")
    if stats["nl"] >= MIN_LABELLED and stats["n1"] >= MIN_PER_CLASS and stats["n0"] >= MIN_PER_CLASS:
        return star.where(F.col("severity_label").isNotNull()).select(
            "safety_id", F.col("severity_label").cast("int").alias("label"), F.lit("severity").alias("source"))
    cols = ["taux", "usager_vulnerable"]
    q = exact_quantiles_multi(star, cols, [0.75])
    j = star.crossJoin(F.broadcast(q))
    above = F.lit(False)
    for c in cols:
        above = above | F.coalesce(F.col(c) > F.col(f"{c}_q750"), F.lit(False))
    thr = j.select("safety_id", above.cast("int").alias("label"), F.lit("threshold").alias("source"))
    classes = thr.agg(F.count_distinct("label").alias("k")).first()["k"]
    if classes > 1:
        return thr
    return _rank_labels(star, cols)


def _rank_labels(star: DataFrame, cols: list[str]) -> DataFrame:
    """Average percentile rank of median-filled columns, labelled above its 75th percentile."""
    med = exact_quantiles_multi(star, cols, [0.5])
    filled = star.crossJoin(F.broadcast(med)).select(
        "safety_id", *[F.coalesce(F.col(c).cast("double"), F.col(f"{c}_q500")).alias(c) for c in cols])
    n = filled.count()
    scored = filled
    for c in cols:
        r = value_ranks(filled, c).select(F.col("_v").alias(c), ((F.col("_start") + (F.col("_c") + 1) / 2.0) / n).alias(f"{c}_r"))
        scored = scored.join(r, c, "left")
    avg = sum(F.col(f"{c}_r") for c in cols) / len(cols)
    scored = scored.withColumn("score", avg)
    cut = exact_quantiles(scored, "score", [0.75], names=["cut"]).drop("n")
    return scored.crossJoin(F.broadcast(cut)).select(
        "safety_id", (F.col("score") > F.col("cut")).cast("int").alias("label"), F.lit("rank").alias("source"))


def risk_training_labels(spark: SparkSession, base: str) -> DataFrame:
    """Severe-accident label per safety row, from severity text or rate thresholds."""
    return training_labels(materialize(views.safety_star(spark, base)))


def risk_features_wide(star: DataFrame, labels: DataFrame) -> tuple[DataFrame, list[str]]:
    """Fitted risk features, one column per feature, for the labelled rows.

    Numerics: median fill, clip to the 1st-99th percentiles of the filled
    values, robust scaling. Categories: most-frequent fill (ties: smallest),
    one indicator per distinct value. Feature columns are named ``f0``,
    ``f1`` ...; the second value returned holds their readable names
    (``column`` or ``column=value``).
    """
    rows = materialize(star.join(labels.select("safety_id", "label"), "safety_id"))
    modes = rows.agg(*[F.mode(c, True).alias(f"{c}_mode") for c in RISK_CATEGORIES])
    cols = []
    for i, (c, fit) in enumerate(fit_scales(rows, RISK_NUMERIC).items()):
        clipped = F.least(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(fit.fill)), F.lit(fit.low)), F.lit(fit.high))
        cols.append(((clipped - fit.q500) / ((fit.q750 - fit.q250) or 1.0)).alias(f"f{i}"))
    filled_cats = [F.coalesce(F.col(c), F.col(f"{c}_mode")).alias(c) for c in RISK_CATEGORIES]
    wide = materialize(rows.crossJoin(F.broadcast(modes)).select("safety_id", "label", *cols, *filled_cats))
    levels = wide.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in RISK_CATEGORIES]).first()
    names = list(RISK_NUMERIC)
    ind = []
    for c in RISK_CATEGORIES:
        for v in levels[c]:
            ind.append((F.col(c) == F.lit(v)).cast("double").alias(f"f{len(names)}"))
            names.append(f"{c}={v}")
    return wide.select("safety_id", "label", *[f"f{i}" for i in range(len(RISK_NUMERIC))], *ind), names


def risk_feature_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Fitted risk features per labelled safety row, in long form (safety_id, feature, value).

    The category levels are distinct values of bounded dimensions (accident
    types, crime categories, zone names) collected once to name the columns.
    """
    star = materialize(views.safety_star(spark, base))
    wide, names = risk_features_wide(star, training_labels(star))
    pairs = F.array(*[F.struct(F.lit(nm).alias("feature"), F.col(f"f{i}").cast("double").alias("value"))
                      for i, nm in enumerate(names)])
    return wide.select("safety_id", F.explode(pairs).alias("kv")).select("safety_id", "kv.feature", "kv.value")


def risk_logistic_model(spark: SparkSession, base: str, c: float = 1.0) -> DataFrame:
    """Class-weighted L2 logistic regression on the risk features; each row's probability.

    Solves min 0.5|w|^2 + C * sum(weight * logloss) with weights n/(2 n_y) and
    an unpenalized intercept: MLlib's objective (1/sum w) sum(w logloss) +
    (lambda/2)|w|^2 is the same problem scaled, with lambda = 1/(C sum w).
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    star = materialize(views.safety_star(spark, base))
    wide, names = risk_features_wide(star, training_labels(star))
    counts = {r["label"]: r["n"] for r in wide.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    weight = F.lit(0.0)
    for label, cnt in counts.items():
        weight = F.when(F.col("label") == label, F.lit(n / (2.0 * cnt))).otherwise(weight)
    renamed = wide.select("safety_id", F.col("label").cast("double").alias("label"), weight.alias("w"),
                          *[f"f{i}" for i in range(len(names))])
    data = VectorAssembler(inputCols=[f"f{i}" for i in range(len(names))], outputCol="features").transform(renamed)
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="w", regParam=1.0 / (c * n),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=500, tol=1e-12)
    model = lr.fit(data)
    from pyspark.ml.functions import vector_to_array
    scored = model.transform(data)
    p = vector_to_array("probability")[1]
    return scored.select("safety_id", p.alias("probability"), (p >= 0.5).cast("int").alias("predicted"))


# --- zone profiles ------------------------------------------------------------------

def zone_risk_profiles(star: DataFrame) -> DataFrame:
    """Per zone (level 'zone') and overall (level 'all'): mean volume and rate, modal labels."""
    def modal(c: str) -> F.Column:
        return F.coalesce(F.mode(c, True), F.lit("unknown")).alias(c)
    g = star.rollup("zone_id").agg(
        F.grouping_id("zone_id").alias("gid"), F.avg("volume").alias("volume_mean"),
        F.avg("taux").alias("taux_mean"), modal("zone_nom"), modal("accident_type"), modal("categorie"),
        F.mode("zone_id", True).alias("top_zone"))
    zone_rows = g.where((F.col("gid") == 0) & F.col("zone_id").isNotNull()).select(
        F.lit("zone").alias("level"), "zone_id", "volume_mean", "taux_mean", "zone_nom", "accident_type", "categorie")
    all_row = g.where(F.col("gid") == 1).select(
        F.lit("all").alias("level"), F.col("top_zone").alias("zone_id"), "volume_mean", "taux_mean",
        "zone_nom", "accident_type", "categorie")
    return zone_rows.unionByName(all_row).where(F.col("volume_mean").isNotNull() & F.col("taux_mean").isNotNull())


def zone_risk_features(spark: SparkSession, base: str) -> DataFrame:
    """Per zone and overall: mean safety volume and rate and modal labels, for backfilling requests."""
    return zone_risk_profiles(views.safety_star(spark, base))


def zone_risk_baseline(spark: SparkSession, base: str) -> DataFrame:
    """Per zone: median volume and rate, modal categories ('N/A' if none)."""
    star = views.safety_star(spark, base).where(F.col("zone_id").isNotNull())
    med = exact_quantiles_multi(star, ["volume", "taux"], [0.5], keys=["zone_id"])
    modes = star.groupBy("zone_id").agg(
        *[F.coalesce(F.mode(c, True), F.lit("N/A")).alias(c) for c in RISK_CATEGORIES])
    j = modes.join(med, "zone_id", "left")
    return j.select("zone_id", F.col("volume_q500").alias("volume_median"), F.col("taux_q500").alias("taux_median"),
                    "zone_nom", "accident_type", "categorie")


# --- score evaluation -----------------------------------------------------------------

def _scored_rows(spark: SparkSession, base: str) -> DataFrame:
    s = views.safety_star(spark, base).where(F.col("taux").isNotNull() & F.col("severity_label").isNotNull())
    return s.select(F.col("taux").alias("score"), F.col("severity_label").alias("actual"))


def _roc_points(scored: DataFrame) -> DataFrame:
    """Per distinct score (descending): positives and negatives at or above it, and before it."""
    per = scored.groupBy("score").agg(F.count_if(F.col("actual") == 1).alias("pos"),
                                      F.count_if(F.col("actual") == 0).alias("neg"))
    per = per.withColumn("neg_score", -F.col("score"))
    r = running_totals(per, "neg_score", ["pos", "neg"])
    return r.select("score", (F.col("_before_pos") + F.col("pos")).alias("tp"),
                    (F.col("_before_neg") + F.col("neg")).alias("fp"),
                    F.col("_before_pos").alias("tp0"), F.col("_before_neg").alias("fp0"),
                    F.col("_total_pos").alias("P"), F.col("_total_neg").alias("N"))


def risk_roc_curve(spark: SparkSession, base: str) -> DataFrame:
    """ROC curve of the cleaned accident rate as a score for severe accidents."""
    pts = _roc_points(_scored_rows(spark, base))
    return pts.select(F.col("score").alias("threshold"),
                      F.when(F.col("N") > 0, F.col("fp") / F.col("N")).alias("fpr"),
                      F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("tpr"))


def risk_score_evaluation(spark: SparkSession, base: str) -> DataFrame:
    """Confusion matrix, accuracy, precision, recall, F1 and AUC of the rate as a score.

    Predicts severe above the median rate; the AUC is the trapezoid area under
    the ROC curve, summed per distinct score from its running counts.
    """
    s = _scored_rows(spark, base)
    med = exact_quantiles(s, "score", [0.5], names=["med"]).drop("n")
    pred = s.crossJoin(F.broadcast(med)).withColumn("pred", (F.col("score") > F.col("med")).cast("int"))
    cm = pred.agg(F.count_if((F.col("pred") == 0) & (F.col("actual") == 0)).alias("tn"),
                  F.count_if((F.col("pred") == 1) & (F.col("actual") == 0)).alias("fp"),
                  F.count_if((F.col("pred") == 0) & (F.col("actual") == 1)).alias("fn"),
                  F.count_if((F.col("pred") == 1) & (F.col("actual") == 1)).alias("tp"))
    pts = _roc_points(s)
    area = pts.agg(F.sum(F.try_divide(F.col("fp") - F.col("fp0"), F.col("N")) * F.try_divide(F.col("tp") + F.col("tp0"), 2.0 * F.col("P"))).alias("a"),
                   F.max("P").alias("P"), F.max("N").alias("N"))
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("a"))
    j = cm.crossJoin(area)
    tp, fp, fn, tn = (F.col(c) for c in ["tp", "fp", "fn", "tn"])
    def ratio(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))
    precision, recall = ratio(tp, tp + fp), ratio(tp, tp + fn)
    return j.select("tn", "fp", "fn", "tp", ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"),
                    precision.alias("precision"), recall.alias("recall"),
                    ratio(2 * precision * recall, precision + recall).alias("f1"), auc.alias("auc"))


# --- requests --------------------------------------------------------------------------

def risk_requests(spark: SparkSession, base: str) -> DataFrame:
    """Logged risk requests once per request_id with their parsed payload ``v``."""
    log = once_per(read_table(spark, base, "api_log"), "request_id").where(F.col("objective") == "3")
    return log.select("request_id", "ts", parse_object(F.col("input_json")).alias("v"))


def backfill_risk_requests(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Complete risk requests from zone profiles where the request leaves a value missing.

    Profiles have one row per zone plus one overall row (bounded by the zone
    dimension), so they are broadcast.
    """
    v = F.col("v")
    r = requests.select("request_id", "v", integer(v, "zone_id").alias("zone_id"))
    zone_p = F.broadcast(profiles.where(F.col("level") == "zone").select(
        "zone_id", *[F.col(c).alias(f"z_{c}") for c in ["volume_mean", "taux_mean", *RISK_CATEGORIES]]))
    all_p = F.broadcast(profiles.where(F.col("level") == "all").select(
        *[F.col(c).alias(f"a_{c}") for c in ["volume_mean", "taux_mean", *RISK_CATEGORIES]]))
    j = r.join(zone_p, "zone_id", "left").join(all_p, F.lit(True), "left")
    found = F.col("z_volume_mean").isNotNull()
    pick = lambda c: F.when(found, F.col(f"z_{c}")).otherwise(F.col(f"a_{c}"))
    taux_text = F.translate(F.regexp_replace(F.coalesce(text(v, "taux_1000"), F.lit("")), r"\s", ""), ",", ".")
    taux_req = F.coalesce(number(v, "taux_1000"),
                          F.when(taux_text.rlike(NUMBER_PATTERN), taux_text.try_cast("double")))
    return j.select(
        "request_id", "zone_id", F.when(found, F.lit("zone")).otherwise(F.lit("all")).alias("profile_level"),
        F.coalesce(number(v, "volume"), pick("volume_mean")).alias("volume"),
        F.coalesce(taux_req, pick("taux_mean")).alias("taux"),
        pick("zone_nom").alias("zone_nom"), pick("accident_type").alias("accident_type"),
        pick("categorie").alias("categorie"))


def request_feature_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Logged risk requests completed with zone profile values where missing."""
    return backfill_risk_requests(risk_requests(spark, base), zone_risk_features(spark, base))
