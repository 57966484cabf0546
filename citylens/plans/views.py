"""Cleaned views over the warehouse shared by several jobs.

Dimensions that never grow with the data (zones, time slots, stops) are
de-duplicated and broadcast; dimensions that grow with the facts (energy,
accidents, crimes) are left to the planner, which broadcasts them only when
its size estimate allows and otherwise shuffles both sides on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.functions.cleaning import finite, first_of_month, integral_key, parse_decimal_comma
from citylens.functions.labels import canonical_mode, severity_label, severity_score
from citylens.operators.rows import once_per
from citylens.sources.warehouse import read_table


# --- bounded dimensions -----------------------------------------------------

def time_slots(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """dim_time with one row per time_id: the first by ``periode`` (only ``columns`` if given)."""
    t = read_table(spark, base, "dim_time")
    cols = [c for c in (columns or t.columns) if c != "time_id"]
    picked = t.groupBy("time_id").agg(
        F.min_by(F.struct(*cols), F.struct(F.col("periode").isNull(), F.col("periode"))).alias("r"))
    return picked.select("time_id", *[F.col(f"r.{c}").alias(c) for c in cols])


def time_months(spark: SparkSession, base: str) -> DataFrame:
    """time_id and the first day of its year and month (repeated ids agree on them)."""
    t = read_table(spark, base, "dim_time")
    return (t.groupBy("time_id").agg(F.first("annee").alias("annee"), F.first("mois").alias("mois"))
            .select("time_id", first_of_month("annee", "mois").alias("month")))


def zones(spark: SparkSession, base: str) -> DataFrame:
    """dim_zone with one row per zone_id: the version with the largest zone_sk."""
    z = read_table(spark, base, "dim_zone")
    cols = ["zone_nom", "ville", "region", "pays", "zone_sk"]
    picked = z.groupBy("zone_id").agg(F.max_by(F.struct(*cols), F.col("zone_sk")).alias("r"))
    return picked.select("zone_id", *[F.col(f"r.{c}").alias(c) for c in cols])


def zone_label(name, city, zone_id) -> F.Column:
    """``name — city``, the name alone without a city, ``Zone <id>`` without a name."""
    n = F.trim(name)
    return (F.when(n.isNull(), F.concat(F.lit("Zone "), zone_id.cast("string")))
            .when(city.isNull(), n)
            .otherwise(F.concat(n, F.lit(" — "), city)))


# --- traffic ----------------------------------------------------------------

def traffic_rows(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """Traffic measurements usable for congestion series.

    Once per circulation_id, with a zone, a congestion index and a time key
    found in dim_time; ``month`` is the first day of that slot's month.
    """
    # rows sharing an id are exact copies, so filtering before de-duplication is
    # equivalent and lets the filter reach the scan and shrink the shuffle
    f = read_table(spark, base, "fact_circulation").where(
        F.col("fk_zone").isNotNull() & F.col("congestion_index").isNotNull())
    f = once_per(f, "circulation_id")
    slots = F.broadcast(time_months(spark, base))
    j = f.join(slots, f["fk_time"] == slots["time_id"].cast("double"), "inner").drop("time_id")
    if columns:
        j = j.select(*columns)
    return j


def route_rows(spark: SparkSession, base: str) -> DataFrame:
    """Traffic measurements usable for route scoring.

    Once per circulation_id; NaN or infinite speeds become null; rows with no
    speed, travel time or congestion are left out.
    """
    f = read_table(spark, base, "fact_circulation").withColumn("vitesse", finite("vitesse"))
    f = f.where(F.col("vitesse").isNotNull() | F.col("temps_trajet_min").isNotNull()
                | F.col("congestion_index").isNotNull())
    return once_per(f, "circulation_id")


# --- energy -----------------------------------------------------------------

ENERGY_MEASURES = ["activity_value", "emission_factor", "co2_kg", "dechets_kg",
                   "station_kwh", "energie_kwh"]


def energy_rows(spark: SparkSession, base: str) -> DataFrame:
    """Energy facts once per conso_id with canonical ``mode`` and ``month``.

    Left join to the energy dimension on fk_energie = energy_id (unique), so
    the row count is kept; month is the first day of the energy row's date,
    else of its annee and mois.
    """
    f = once_per(read_table(spark, base, "fact_energieconsomation"), "conso_id")
    e = read_table(spark, base, "dim_energietransport").select(
        F.col("energy_id"), canonical_mode("mode").alias("mode"),
        F.coalesce(F.trunc("date", "month"), first_of_month("annee", "mois")).alias("month"))
    return f.join(e, f["fk_energie"] == e["energy_id"], "left").drop("energy_id")


# --- road safety ------------------------------------------------------------

def accidents(spark: SparkSession, base: str) -> DataFrame:
    """dim_accidents with one row per accident_id: the smallest gravite, nulls last."""
    a = read_table(spark, base, "dim_accidents")
    picked = a.groupBy("accident_id").agg(
        F.min_by(F.struct("type", "gravite"),
                 F.struct(F.col("gravite").isNull(), F.col("gravite"))).alias("r"))
    return picked.select("accident_id", F.col("r.type").alias("accident_type"),
                         F.col("r.gravite").alias("gravite"))


def period_month(text) -> F.Column:
    """Read a crime period from its first six digits as yyyyMM (day 1)."""
    digits = F.regexp_replace(text, r"[^0-9]", "")
    six = F.when(F.length(digits) >= 6, F.substring(digits, 1, 6))
    from citylens.functions.cleaning import make_date_safe
    return make_date_safe(F.substring(six, 1, 4).try_cast("int"),
                          F.substring(six, 5, 2).try_cast("int"), F.lit(1))


def safety_star(spark: SparkSession, base: str) -> DataFrame:
    """Safety facts once per safety_id joined to zone, accident and crime.

    Keys and rates are cleaned (crime ids read as integral numbers, rates with
    a decimal comma), severities labelled and scored, and a missing date taken
    from the crime's period.
    """
    f = once_per(read_table(spark, base, "fact_safetyroad"), "safety_id")
    f = f.select("safety_id", "fk_zone", "fk_accident", integral_key("fk_crime").alias("crime_id"),
                 "volume", parse_decimal_comma("taux_1000").alias("taux"), "date",
                 "usager_vulnerable")
    z = F.broadcast(zones(spark, base).select("zone_id", "zone_nom"))
    crimes = read_table(spark, base, "dim_delinquence").select(
        F.col("crime_id").alias("c_id"), "categorie", period_month(F.col("periode_mois")).alias("c_month"))
    j = (f.join(z, f["fk_zone"] == z["zone_id"], "left").drop("zone_id")
         .join(accidents(spark, base), f["fk_accident"] == F.col("accident_id"), "left")
         .join(crimes, F.col("crime_id") == F.col("c_id"), "left"))
    event_date = F.coalesce(F.col("date"), F.col("c_month"))
    return j.select(
        "safety_id", F.col("fk_zone").alias("zone_id"), "zone_nom", "accident_type", "gravite",
        severity_label("gravite").alias("severity_label"),
        severity_score("gravite").alias("severity_score"),
        "crime_id", "categorie", "volume", "taux", "usager_vulnerable",
        event_date.alias("event_date"), F.year(event_date).alias("year"),
        F.month(event_date).alias("month"))
