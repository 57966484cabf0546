"""Route jobs: the route star, quality scores, network summaries, top groups,
segment profiles and the comparisons between segments.

The quality score needs four global statistics (clip bounds, means and
deviations, the raw range); each is a one-row aggregate joined back by
broadcast, and the means and deviations of the mean-filled columns come from
one pass (filled values equal the mean, so they add nothing to the squared
deviations).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylens.operators.quantiles import exact_quantiles_multi
from citylens.operators.rows import once_per
from citylens.operators.silhouette import silhouette_from_sums
from citylens.plans.views import route_rows, time_months
from citylens.session import materialize
from citylens.sources.warehouse import read_table

MEASURES = ["vitesse", "temps_trajet_min", "congestion_index"]
#: Weights of the standardized measures in the route-quality score.
QUALITY_WEIGHTS = {"vitesse": 0.5, "temps_trajet_min": -0.3, "congestion_index": -0.2}
NA = "N/A"


def _label(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t.isNull() | (t == "") | t.isin("nan", "NaN"), F.lit(NA)).otherwise(t)


def route_star(spark: SparkSession, base: str) -> DataFrame:
    """Traffic facts with origin and destination stop names, cities and a route label."""
    f = once_per(read_table(spark, base, "fact_circulation"), "circulation_id").select(
        "circulation_id", "segment_id", "line_id", "stop_from", "stop_to")
    stops = read_table(spark, base, "dim_arret")
    o = F.broadcast(stops.select(F.col("stop_id").alias("o_id"), F.col("stop_nom").alias("o_nom"),
                                 F.col("ville").alias("o_ville")))
    d = F.broadcast(stops.select(F.col("stop_id").alias("d_id"), F.col("stop_nom").alias("d_nom"),
                                 F.col("ville").alias("d_ville")))
    j = f.join(o, f["stop_from"] == o["o_id"], "left").join(d, f["stop_to"] == d["d_id"], "left")
    sd, vd, sa, va = _label(F.col("o_nom")), _label(F.col("o_ville")), _label(F.col("d_nom")), _label(F.col("d_ville"))
    trajet = F.concat(sd, F.lit(" ("), vd, F.lit(") → "), sa, F.lit(" ("), va, F.lit(")"))
    return j.select("circulation_id", "segment_id", "line_id", "stop_from", sd.alias("stop_depart"),
                    vd.alias("ville_depart"), "stop_to", sa.alias("stop_arrivee"), va.alias("ville_arrivee"),
                    trajet.alias("trajet"))


def scored_routes(spark: SparkSession, base: str) -> DataFrame:
    """Route rows with clipped, mean-filled measures and ``quality_score`` in [-1, 1]."""
    rows = route_rows(spark, base).select(
        "circulation_id", "fk_zone", "fk_time", "segment_id", "line_id", "stop_from", "stop_to",
        *[F.col(c).cast("double").alias(c) for c in MEASURES])
    rows = materialize(rows)
    q = exact_quantiles_multi(rows, MEASURES, [0.01, 0.99])
    clipped = rows.crossJoin(F.broadcast(q))
    for c in MEASURES:
        lo, hi, x = F.col(f"{c}_q010"), F.col(f"{c}_q990"), F.col(c)
        clipped = clipped.withColumn(c, F.when(hi > lo, F.when(x.isNotNull(), F.least(F.greatest(x, lo), hi))).otherwise(x))
    clipped = clipped.drop(*[f"{c}_{s}" for c in MEASURES for s in ("q010", "q990")])
    stats = clipped.agg(F.count(F.lit(1)).alias("_all"),
                        *[F.avg(c).alias(f"{c}_mu") for c in MEASURES],
                        *[F.var_pop(c).alias(f"{c}_var") for c in MEASURES],
                        *[F.count(c).alias(f"{c}_n") for c in MEASURES])
    j = clipped.crossJoin(F.broadcast(stats))
    raw = F.lit(0.0)
    for c in MEASURES:
        mu = F.col(f"{c}_mu")
        sd = F.sqrt(F.col(f"{c}_var") * F.col(f"{c}_n") / F.col("_all"))
        filled = F.coalesce(F.col(c), mu)
        z = F.when(sd.isNull() | (sd == 0), F.lit(0.0)).otherwise((filled - mu) / sd)
        j = j.withColumn(c, filled)
        raw = raw + F.lit(QUALITY_WEIGHTS[c]) * F.coalesce(z, F.lit(0.0))
    j = j.withColumn("_raw", raw).drop(*[f"{c}_{s}" for c in MEASURES for s in ("mu", "var", "n")], "_all")
    j = materialize(j)
    rng = j.agg(F.min("_raw").alias("_lo"), F.max("_raw").alias("_hi"))
    out = j.crossJoin(F.broadcast(rng))
    score = F.when(F.col("_hi") > F.col("_lo"),
                   2 * (F.col("_raw") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) - 1).otherwise(F.col("_raw"))
    return out.withColumn("quality_score", score).drop("_raw", "_lo", "_hi")


def route_quality_score(spark: SparkSession, base: str) -> DataFrame:
    """Route-quality score of every traffic measurement, in [-1, 1]."""
    return scored_routes(spark, base).select("circulation_id", "quality_score")


def _with_month(spark: SparkSession, base: str, df: DataFrame) -> DataFrame:
    tm = F.broadcast(time_months(spark, base))
    return df.join(tm, df["fk_time"] == tm["time_id"].cast("double"), "inner").drop("time_id")


def route_monthly_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per month: distinct routes, stops and segments, rows and mean quality."""
    s = _with_month(spark, base, scored_routes(spark, base))
    main = s.groupBy("month").agg(
        F.count_distinct(F.when(F.col("stop_from").isNotNull() & F.col("stop_to").isNotNull(),
                                F.struct("stop_from", "stop_to"))).alias("n_routes"),
        F.count_distinct("segment_id").alias("n_segments"), F.count(F.lit(1)).alias("n_rows"),
        F.avg("quality_score").alias("quality_mean"))
    stops = (s.select("month", F.explode(F.array("stop_from", "stop_to")).alias("stop"))
             .where(F.col("stop").isNotNull()).groupBy("month").agg(F.count_distinct("stop").alias("n_stops")))
    j = main.join(stops, "month", "left")
    return j.select("month", "n_routes", F.coalesce("n_stops", F.lit(0)).cast("long").alias("n_stops"),
                    "n_segments", "n_rows", "quality_mean")


def stop_frequency(spark: SparkSession, base: str, k: int = 8) -> DataFrame:
    """The k busiest stops as origin and as destination, with their names."""
    f = once_per(read_table(spark, base, "fact_circulation"), "circulation_id")
    roles = f.select(F.explode(F.array(F.struct(F.lit("origin").alias("role"), F.col("stop_from").alias("stop_id")),
                                       F.struct(F.lit("destination").alias("role"), F.col("stop_to").alias("stop_id")))).alias("r"))
    counts = roles.select("r.role", "r.stop_id").where(F.col("stop_id").isNotNull()).groupBy("role", "stop_id").agg(
        F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy("role").orderBy(F.col("n_rows").desc(), "stop_id")
    top = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    names = F.broadcast(read_table(spark, base, "dim_arret").select("stop_id", "stop_nom"))
    j = top.join(names, "stop_id", "left")
    return j.select("role", "rank", "stop_id", _label(F.col("stop_nom")).alias("stop_nom"), "n_rows")


#: Groupings of route_top_groups: kind, key expression builder, k, whether the key sorts as text.
TOP_GROUPS = [("line", 10), ("stop", 12), ("route", 15)]


def route_top_groups(spark: SparkSession, base: str) -> DataFrame:
    """Best lines (10), origin stops (12) and routes (15) by mean route quality."""
    s = scored_routes(spark, base)
    keys = {
        "line": (F.col("line_id").cast("string"), F.col("line_id").cast("double")),
        "stop": (F.col("stop_from").cast("string"), F.col("stop_from").cast("double")),
        "route": (F.when(F.col("stop_from").isNotNull() & F.col("stop_to").isNotNull(),
                         F.concat_ws(">", F.col("stop_from").cast("string"), F.col("stop_to").cast("string"))),
                  F.lit(None).cast("double")),
    }
    parts = []
    for kind, k in TOP_GROUPS:
        text, num = keys[kind]
        g = (s.select(text.alias("group_key"), num.alias("num_key"), "quality_score")
             .where(F.col("group_key").isNotNull())
             .groupBy("group_key").agg(F.first("num_key").alias("num_key"), F.avg("quality_score").alias("quality_mean"),
                                       F.count(F.lit(1)).alias("n_rows")))
        w = Window.orderBy(F.col("quality_mean").desc(), F.col("num_key"), F.col("group_key"))
        top = g.orderBy(F.col("quality_mean").desc(), F.col("num_key"), F.col("group_key")).limit(k)
        parts.append(top.select(F.lit(kind).alias("kind"), F.row_number().over(w).cast("int").alias("rank"),
                                "group_key", "quality_mean", "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def route_top_trends(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Monthly mean quality of the k best routes (stop pairs)."""
    s = materialize(scored_routes(spark, base).where(F.col("stop_from").isNotNull() & F.col("stop_to").isNotNull()))
    best = (s.groupBy("stop_from", "stop_to").agg(F.avg("quality_score").alias("q"))
            .orderBy(F.col("q").desc(), "stop_from", "stop_to").limit(k).select("stop_from", "stop_to"))
    m = _with_month(spark, base, s.join(F.broadcast(best), ["stop_from", "stop_to"], "left_semi"))
    return m.groupBy("stop_from", "stop_to", "month").agg(F.avg("quality_score").alias("quality_mean"),
                                                         F.count(F.lit(1)).alias("n_rows"))


# --- segments ------------------------------------------------------------------------------

def profiles(spark: SparkSession, base: str) -> DataFrame:
    """Per road segment: mean cleaned measures and quality, first non-null line and stops."""
    s = scored_routes(spark, base).where(F.col("segment_id").isNotNull())
    def first_non_null(c: str) -> Column:
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("circulation_id"))).alias(c)
    return s.groupBy("segment_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("vitesse").alias("vitesse_mean"),
        F.avg("temps_trajet_min").alias("temps_mean"), F.avg("congestion_index").alias("congestion_mean"),
        F.avg("quality_score").alias("quality_mean"), first_non_null("line_id"), first_non_null("stop_from"),
        first_non_null("stop_to"))


def segment_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Per road segment: cleaned mean speed, travel time, congestion and quality, line and stops."""
    return profiles(spark, base).select("segment_id", "n_rows", "vitesse_mean", "temps_mean", "congestion_mean",
                                        "quality_mean", "line_id", "stop_from", "stop_to")


PROFILE_FEATURES = ["vitesse_mean", "temps_mean", "congestion_mean", "quality_mean"]


def standardized_profiles(spark: SparkSession, base: str, features=PROFILE_FEATURES) -> DataFrame:
    """Segment profiles with each feature centred and divided by its population sd (0 if sd is 0)."""
    p = materialize(profiles(spark, base))
    stats = p.agg(*[F.avg(c).alias(f"{c}_mu") for c in features], *[F.stddev_pop(c).alias(f"{c}_sd") for c in features])
    j = p.crossJoin(F.broadcast(stats))
    for c in features:
        sd = F.col(f"{c}_sd")
        j = j.withColumn(f"z_{c}", F.when(sd == 0, F.lit(0.0)).otherwise((F.col(c) - F.col(f"{c}_mu")) / sd))
    return j.drop(*[f"{c}_{s}" for c in features for s in ("mu", "sd")])


def main_zones(spark: SparkSession, base: str) -> DataFrame:
    """Each segment's most frequent non-null zone among route rows (ties: smaller zone)."""
    r = route_rows(spark, base).where(F.col("segment_id").isNotNull() & F.col("fk_zone").isNotNull())
    c = r.groupBy("segment_id", "fk_zone").agg(F.count(F.lit(1)).alias("n"))
    return c.groupBy("segment_id").agg(
        F.min_by("fk_zone", F.struct((-F.col("n")).alias("n"), F.col("fk_zone"))).alias("cluster"))


def _clustered_segments(spark: SparkSession, base: str) -> DataFrame:
    z = standardized_profiles(spark, base)
    return materialize(z.join(main_zones(spark, base), "segment_id").select(
        "segment_id", "cluster", *[f"z_{c}" for c in PROFILE_FEATURES]))


def davies_bouldin(points: DataFrame, label_col: str, features: list[str]) -> DataFrame:
    """Davies-Bouldin index: mean over clusters of the worst (s_i + s_j) / d(c_i, c_j).

    Centroids (one per cluster, a bounded set) are broadcast back to the points.
    Two clusters with the same centroid cannot be told apart: the index is then infinite.
    """
    cent = points.groupBy(label_col).agg(*[F.avg(c).alias(f"c_{c}") for c in features])
    j = points.join(F.broadcast(cent), label_col)
    dist = F.sqrt(sum((F.col(c) - F.col(f"c_{c}")) ** 2 for c in features))
    spread = j.groupBy(label_col).agg(F.avg(dist).alias("s"))
    cs = cent.join(spread, label_col)
    a = cs.select(*[F.col(c).alias(f"a_{c}") for c in cs.columns])
    b = cs.select(*[F.col(c).alias(f"b_{c}") for c in cs.columns])
    pairs = a.join(F.broadcast(b), F.col(f"a_{label_col}") != F.col(f"b_{label_col}"))
    d = F.sqrt(sum((F.col(f"a_c_{c}") - F.col(f"b_c_{c}")) ** 2 for c in features))
    worst = pairs.groupBy(f"a_{label_col}").agg(F.max(F.when(d > 0, F.try_divide(F.col("a_s") + F.col("b_s"), d)).otherwise(F.lit(float("inf")))).alias("r"))
    return worst.agg(F.avg("r").alias("davies_bouldin"))


def segment_cluster_quality(spark: SparkSession, base: str) -> DataFrame:
    """Exact silhouette and Davies-Bouldin of segment profiles grouped by main zone.

    The silhouette needs every pairwise distance; they are computed block by
    block in NumPy and reduced at once to per-cluster sums. For very many
    segments use :func:`segment_silhouette_sampled`.
    """
    from citylens.operators.pairs import cluster_distance_sums
    pts = _clustered_segments(spark, base)
    feats = [f"z_{c}" for c in PROFILE_FEATURES]
    sil = silhouette_from_sums(cluster_distance_sums(pts, "segment_id", "cluster", feats), "segment_id", "cluster")
    db = davies_bouldin(pts, "cluster", feats)
    counts = pts.agg(F.count(F.lit(1)).alias("n_segments"), F.count_distinct("cluster").alias("n_clusters"))
    return counts.crossJoin(sil).crossJoin(db)


def segment_silhouette_sampled(spark: SparkSession, base: str, anchors: int = 1000, seed: int = 7) -> DataFrame:
    """Silhouette estimated from up to ``anchors`` hashed anchor segments against all segments.

    Work is anchors x segments instead of segments squared; with every
    segment as an anchor the value is exact.
    """
    from citylens.operators.pairs import cluster_distance_sums
    pts = _clustered_segments(spark, base)
    feats = [f"z_{c}" for c in PROFILE_FEATURES]
    n = pts.count()
    frac = min(1.0, anchors / max(n, 1))
    chosen = pts.where((F.pmod(F.xxhash64("segment_id", F.lit(seed)), F.lit(1_000_000)) < int(frac * 1_000_000)))
    sums = cluster_distance_sums_anchored(chosen, pts, feats)
    sil = silhouette_from_sums(sums, "segment_id", "cluster")
    counts = pts.agg(F.count(F.lit(1)).alias("n_segments"), F.count_distinct("cluster").alias("n_clusters"))
    return counts.crossJoin(sil)


def cluster_distance_sums_anchored(anchors: DataFrame, points: DataFrame, feats: list[str]) -> DataFrame:
    """Per anchor and cluster: sum and count of distances to all points of the cluster."""
    from citylens.operators.pairs import anchored_cluster_sums
    return anchored_cluster_sums(anchors, points, "segment_id", "cluster", feats)


def segment_pca_projection(spark: SparkSession, base: str) -> DataFrame:
    """Projection of standardized segment profiles on the first two principal components.

    The 4 x 4 covariance matrix is one aggregate; its eigenvectors (signs fixed
    so the largest-magnitude entry is positive) are applied as column
    arithmetic.
    """
    import numpy as np
    z = standardized_profiles(spark, base)
    feats = [f"z_{c}" for c in PROFILE_FEATURES]
    aggs = [F.avg(F.col(a) * F.col(b)).alias(f"{i}_{j}") for i, a in enumerate(feats) for j, b in enumerate(feats)]
    row = z.agg(*aggs, *[F.avg(c).alias(f"m{i}") for i, c in enumerate(feats)]).first()
    k = len(feats)
    mean = np.array([row[f"m{i}"] or 0.0 for i in range(k)])
    cov = np.array([[row[f"{i}_{j}"] or 0.0 for j in range(k)] for i in range(k)]) - np.outer(mean, mean)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:2]
    comps = []
    for idx in order:
        v = vecs[:, idx]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append(v)
    proj = [sum(F.lit(float(v[i])) * (F.col(c) - F.lit(float(mean[i]))) for i, c in enumerate(feats)) for v in comps]
    return z.select("segment_id", proj[0].alias("pc1"), proj[1].alias("pc2"))


def segment_knn_quality(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Each segment's mean quality predicted from its k most similar other segments.

    Neighbours are exact and found on a grid with an expanding search radius
    (:func:`citylens.operators.neighbours.grid_knn`), so the work follows the
    local density of segments rather than their number squared.
    """
    from citylens.operators.neighbours import grid_knn
    feats = ["vitesse_mean", "temps_mean", "congestion_mean"]
    z = materialize(standardized_profiles(spark, base, feats).select(
        "segment_id", "quality_mean", *[f"z_{c}" for c in feats]))
    nb = grid_knn(z, "segment_id", [f"z_{c}" for c in feats], k, "quality_mean")
    pred = nb.groupBy("segment_id").agg(F.avg("nb_value").alias("predicted"))
    return z.select("segment_id", F.col("quality_mean").alias("actual")).join(pred, "segment_id", "left").select(
        "segment_id", "predicted", "actual")
