"""Emission and energy reports over the energy facts.

All reports start from :func:`citylens.plans.views.energy_rows` (facts once
per conso_id, canonical mode and month). Aggregations combine partially in
each task before the shuffle, so the hot city-centre zone costs no more than
any other key; quantiles use the range-partitioned exact operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylens.functions.labels import mode_display_rank, canonical_mode
from citylens.operators.quantiles import exact_quantiles, exact_quantiles_multi
from citylens.operators.rows import once_per
from citylens.plans.views import energy_rows, zones, zone_label
from citylens.session import materialize
from citylens.sources.warehouse import read_table

PREDICTORS = ["activity_value", "emission_factor", "dechets_kg", "station_kwh"]


def energy_star(spark: SparkSession, base: str) -> DataFrame:
    """Energy facts with canonical mode, month and the zone's name."""
    e = energy_rows(spark, base)
    z = F.broadcast(zones(spark, base).select("zone_id", "zone_nom"))
    j = e.join(z, e["fk_zone"] == z["zone_id"], "left").drop("zone_id")
    return j.select("conso_id", F.col("fk_zone").alias("zone_id"), "zone_nom", "mode", "month",
                    "activity_value", "emission_factor", "co2_kg", "dechets_kg", "station_kwh",
                    "energie_kwh")


def emission_totals(spark: SparkSession, base: str) -> DataFrame:
    """Headline CO2 and energy totals and statistics of the monthly totals."""
    e = energy_rows(spark, base).select("month", "co2_kg", "energie_kwh")
    rows = e.agg(F.sum("co2_kg").alias("total_co2_kg"), F.min("co2_kg").alias("row_min"),
                 F.max("co2_kg").alias("row_max"), F.stddev_samp("co2_kg").alias("row_sd"),
                 (F.sum("energie_kwh") / 1000).alias("total_mwh"))
    monthly = (e.where(F.col("month").isNotNull()).groupBy("month").agg(F.sum("co2_kg").alias("t"))
               .agg(F.avg("t").alias("monthly_mean"), F.max("t").alias("monthly_peak"),
                    F.min("t").alias("monthly_low"), F.stddev_samp("t").alias("monthly_sd")))
    return rows.crossJoin(monthly).select(
        "total_co2_kg", "row_min", "row_max", "row_sd", "monthly_mean", "monthly_peak",
        "monthly_low", "monthly_sd", (F.col("total_co2_kg") / 1000).alias("total_tonnes"), "total_mwh")


def emission_calendar_profile(spark: SparkSession, base: str) -> DataFrame:
    """CO2 statistics by month, month of year and year, in one grouping-sets pass."""
    e = (energy_rows(spark, base).where(F.col("month").isNotNull() & F.col("co2_kg").isNotNull())
         .select(F.date_format("month", "yyyy-MM").alias("p_month"),
                 F.month("month").cast("string").alias("p_moy"),
                 F.year("month").cast("string").alias("p_year"), "co2_kg"))
    g = e.groupingSets([["p_month"], ["p_moy"], ["p_year"]], "p_month", "p_moy", "p_year").agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("n_rows"), F.sum("co2_kg").alias("sum"),
        F.avg("co2_kg").alias("mean"), F.stddev_samp("co2_kg").alias("sd"),
        F.min("co2_kg").alias("min"), F.max("co2_kg").alias("max"))
    # grouping_id sets a bit for each column rolled up, the first column highest
    grain = (F.when(F.col("gid") == 3, F.lit("month"))
             .when(F.col("gid") == 5, F.lit("month_of_year")).otherwise(F.lit("year")))
    return g.select(grain.alias("grain"), F.coalesce("p_month", "p_moy", "p_year").alias("period"),
                    "n_rows", "sum", "mean", "sd", "min", "max")


def emission_zone_month_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Zone x month CO2 totals in long form, empty cells as 0.

    The grid is built from the distinct zones and months (both bounded by the
    dimension and the calendar) as two small arrays exploded together; the
    facts are only aggregated and left-joined onto it.
    """
    e = energy_rows(spark, base).select(F.col("fk_zone").alias("zone_id"), "month", "co2_kg")
    sums = (e.where(F.col("zone_id").isNotNull() & F.col("month").isNotNull())
            .groupBy("zone_id", "month").agg(F.sum("co2_kg").alias("co2_sum")))
    axes = e.agg(F.collect_set("zone_id").alias("zs"), F.collect_set("month").alias("ms"))
    grid = (axes.select(F.explode("zs").alias("zone_id"), "ms")
            .select("zone_id", F.explode("ms").alias("month")))
    return (grid.join(sums, ["zone_id", "month"], "left")
            .select("zone_id", "month", F.coalesce("co2_sum", F.lit(0.0)).alias("co2_sum")))


def emission_box_stats(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot statistics of CO2 per transport mode (Tukey whiskers at 1.5 IQR)."""
    e = materialize(energy_rows(spark, base).where(F.col("mode").isNotNull() & F.col("co2_kg").isNotNull())
                    .select("mode", "co2_kg"))
    q = exact_quantiles(e, "co2_kg", [0.25, 0.5, 0.75], keys=["mode"], names=["q1", "median", "q3"])
    fences = q.select("mode", "n", "q1", "median", "q3",
                      (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lo_f"),
                      (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("hi_f"))
    j = e.join(F.broadcast(fences), "mode")
    x = F.col("co2_kg")
    agg = j.groupBy("mode").agg(
        F.first("n").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"), F.avg(x).alias("mean"),
        F.min(F.when(x >= F.col("lo_f"), x)).alias("whisker_low"),
        F.max(F.when(x <= F.col("hi_f"), x)).alias("whisker_high"),
        F.count_if((x < F.col("lo_f")) | (x > F.col("hi_f"))).alias("n_outliers"))
    return agg.select("mode", "n", "q1", "median", "q3", "mean", "whisker_low", "whisker_high",
                      "n_outliers")


def carbon_intensity_by_mode(spark: SparkSession, base: str) -> DataFrame:
    """Kilograms of CO2 per MWh for each mode; modes without energy are left out."""
    e = energy_rows(spark, base).where(F.col("mode").isNotNull())
    g = e.groupBy("mode").agg(F.sum("co2_kg").alias("co2_sum"), F.sum("energie_kwh").alias("kwh_sum"))
    g = g.where(F.col("kwh_sum").isNotNull() & (F.col("kwh_sum") != 0))
    return g.select("mode", "co2_sum", "kwh_sum", (F.col("co2_sum") / (F.col("kwh_sum") / 1000)).alias("intensity"))


def emission_top_zones(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k zones emitting most CO2, with shares of the top k and of the total."""
    e = energy_rows(spark, base).where(F.col("fk_zone").isNotNull())
    sums = e.groupBy(F.col("fk_zone").alias("zone_id")).agg(F.sum("co2_kg").alias("co2_sum"))
    total = sums.agg(F.sum("co2_sum").alias("all_sum"))
    top = sums.orderBy(F.col("co2_sum").desc_nulls_last(), F.col("zone_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("co2_sum").desc_nulls_last(), F.col("zone_id"))))
    ranked = ranked.withColumn("top_sum", F.sum("co2_sum").over(Window.partitionBy()))
    z = F.broadcast(zones(spark, base).select("zone_id", "zone_nom", "ville"))
    out = ranked.crossJoin(total).join(z, "zone_id", "left")
    return out.select(
        F.col("rank").cast("int").alias("rank"), "zone_id",
        zone_label(F.col("zone_nom"), F.col("ville"), F.col("zone_id")).alias("zone_label"),
        "co2_sum", (100 * F.col("co2_sum") / F.col("top_sum")).alias("share_top10_pct"),
        (100 * F.col("co2_sum") / F.col("all_sum")).alias("share_total_pct"))


def emission_top_trends(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Monthly CO2 of the k highest-emitting zones and the k highest-emitting modes."""
    e = energy_rows(spark, base).select(F.col("fk_zone").alias("zone_id"), "mode", "month", "co2_kg")
    top_z = (e.where(F.col("zone_id").isNotNull()).groupBy("zone_id").agg(F.sum("co2_kg").alias("s"))
             .orderBy(F.col("s").desc_nulls_last(), "zone_id").limit(k).select("zone_id"))
    top_m = (e.where(F.col("mode").isNotNull()).groupBy("mode").agg(F.sum("co2_kg").alias("s"))
             .orderBy(F.col("s").desc_nulls_last(), "mode").limit(k).select("mode"))
    zm = (e.where(F.col("month").isNotNull()).join(F.broadcast(top_z), "zone_id", "left_semi")
          .groupBy("zone_id", "month").agg(F.sum("co2_kg").alias("co2_sum"))
          .select(F.lit("zone").alias("kind"), F.col("zone_id").cast("string").alias("member"),
                  "month", "co2_sum"))
    mm = (e.where(F.col("month").isNotNull()).join(F.broadcast(top_m), "mode", "left_semi")
          .groupBy("mode", "month").agg(F.sum("co2_kg").alias("co2_sum"))
          .select(F.lit("mode").alias("kind"), F.col("mode").alias("member"), "month", "co2_sum"))
    return zm.unionByName(mm)


def transport_modes(spark: SparkSession, base: str) -> DataFrame:
    """Distinct canonical modes in display order: bus, métro, tram, voiture, then the rest."""
    m = (read_table(spark, base, "dim_energietransport").select(canonical_mode("mode").alias("mode"))
         .where(F.col("mode").isNotNull()).distinct())
    w = Window.orderBy(mode_display_rank("mode"), "mode")
    return m.select("mode", F.row_number().over(w).cast("int").alias("position"))


def zone_mode_baseline(spark: SparkSession, base: str) -> DataFrame:
    """Median predictors per zone and mode, falling back to global medians.

    The grid is every distinct zone times every distinct mode of the energy
    rows (two bounded sets exploded from arrays); pairs without values take the
    median over all energy rows.
    """
    e = materialize(energy_rows(spark, base).select(F.col("fk_zone").alias("zone_id"), "mode", *PREDICTORS))
    pair = e.where(F.col("zone_id").isNotNull() & F.col("mode").isNotNull())
    counts = pair.groupBy("zone_id", "mode").agg(F.count(F.lit(1)).alias("n_rows"))
    med = exact_quantiles_multi(pair, PREDICTORS, [0.5], keys=["zone_id", "mode"])
    glob = exact_quantiles_multi(e, PREDICTORS, [0.5])
    axes = e.agg(F.collect_set("zone_id").alias("zs"), F.collect_set("mode").alias("ms"))
    grid = (axes.select(F.explode("zs").alias("zone_id"), "ms")
            .select("zone_id", F.explode("ms").alias("mode")))
    j = (grid.join(counts, ["zone_id", "mode"], "left").join(med, ["zone_id", "mode"], "left")
         .crossJoin(F.broadcast(glob.select(*[F.col(f"{c}_q500").alias(f"g_{c}") for c in PREDICTORS]))))
    return j.select("zone_id", "mode", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                    *[F.coalesce(f"{c}_q500", f"g_{c}").alias(c) for c in PREDICTORS])


def energy_features(spark: SparkSession, base: str) -> DataFrame:
    """Mean predictors for every subset of (zone, mode, month of year): a cube.

    One cube aggregation computes the eight groupings in a single pass with
    partial aggregation; ``grouping_id`` tells a rolled-up null from a null key.
    """
    e = energy_rows(spark, base).select(F.col("fk_zone").alias("zone_id"), "mode",
                                        F.month("month").alias("m"), F.year("month").alias("yr"),
                                        *PREDICTORS)
    g = e.cube("zone_id", "mode", "m").agg(
        F.grouping_id("zone_id", "mode", "m").alias("gid"), F.count(F.lit(1)).alias("n_rows"),
        *[F.avg(c).alias(c) for c in PREDICTORS], F.max("yr").alias("latest_year"))
    parts = [F.when((F.col("gid").bitwiseAND(4)) == 0, F.lit("zone_id")),
             F.when((F.col("gid").bitwiseAND(2)) == 0, F.lit("mode")),
             F.when((F.col("gid").bitwiseAND(1)) == 0, F.lit("m"))]
    level = F.concat_ws("+", *parts)
    return g.select(level.alias("level"), "zone_id", "mode", F.col("m").cast("int").alias("m"),
                    "n_rows", *PREDICTORS, F.col("latest_year").cast("int").alias("latest_year"))


def energy_feature_scaling(spark: SparkSession, base: str) -> DataFrame:
    """Standard, robust and min-max scaled activity value per energy fact."""
    f = once_per(read_table(spark, base, "fact_energieconsomation"), "conso_id").select("conso_id", "activity_value")
    x = F.col("activity_value")
    stats = f.agg(F.avg(x).alias("mu"), F.stddev_pop(x).alias("sd"), F.min(x).alias("lo"), F.max(x).alias("hi"))
    q = exact_quantiles(f, "activity_value", [0.25, 0.5, 0.75], names=["p25", "p50", "p75"])
    j = f.crossJoin(F.broadcast(stats)).crossJoin(F.broadcast(q.drop("n")))
    rng = F.col("p75") - F.col("p25")
    return j.select(
        "conso_id",
        F.when(x.isNull(), None).when(F.col("sd") == 0, 0.0).otherwise((x - F.col("mu")) / F.col("sd")).alias("z"),
        F.when(x.isNull(), None).otherwise((x - F.col("p50")) / F.when(rng == 0, 1.0).otherwise(rng)).alias("robust"),
        F.when(x.isNull(), None).when(F.col("hi") == F.col("lo"), 0.0)
         .otherwise((x - F.col("lo")) / (F.col("hi") - F.col("lo"))).alias("minmax"))
