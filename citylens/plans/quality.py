"""Data-quality checks on the warehouse: readiness, nulls, orphans, summaries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citylens.functions.cleaning import finite, make_date_safe
from citylens.operators.quantiles import exact_quantiles
from citylens.sources.warehouse import WAREHOUSE_TABLES, read_table, try_read_table

#: Tables the daily model runs cannot do without.
REQUIRED_TABLES = ["fact_circulation", "dim_trafic", "dim_zone", "dim_time", "fact_safetyroad"]
#: Tables some model runs use when present.
OPTIONAL_TABLES = ["dim_ligne", "dim_segment", "dim_arret", "dim_accidents", "dim_delinquence",
                   "dim_emission_co2", "dim_energietransport", "fact_pollution"]
#: The two historical spellings of the energy fact; one of them must have rows.
ENERGY_FACT_NAMES = ["fact_energieconsomation", "fact_energiecondomation"]

#: Columns whose nulls make a table unusable for zone-level reports.
CRITICAL_COLUMNS = ["zone_id", "fk_zone", "zone_nom"]

#: Measure columns summarised per fact table.
FACT_MEASURES = {
    "fact_circulation": ["vitesse", "temps_trajet_min", "congestion_index"],
    "fact_safetyroad": ["volume"],
    "fact_energieconsomation": ["activity_value", "emission_factor", "co2_kg", "dechets_kg",
                                "station_kwh", "energie_kwh"],
    "fact_pollution": ["pm_25", "no2", "aqi_index"],
}

#: Foreign keys of the facts: (fact, column, dimension, key).
RELATIONS = [
    ("fact_circulation", "fk_zone", "dim_zone", "zone_id"),
    ("fact_safetyroad", "fk_zone", "dim_zone", "zone_id"),
    ("fact_energieconsomation", "fk_zone", "dim_zone", "zone_id"),
    ("fact_pollution", "fk_zone", "dim_zone", "zone_id"),
    ("fact_circulation", "fk_time", "dim_time", "time_id"),
    ("fact_pollution", "fk_time", "dim_time", "time_id"),
    ("fact_circulation", "stop_from", "dim_arret", "stop_id"),
    ("fact_circulation", "stop_to", "dim_arret", "stop_id"),
    ("fact_energieconsomation", "fk_arret", "dim_arret", "stop_id"),
    ("fact_safetyroad", "fk_accident", "dim_accidents", "accident_id"),
    ("fact_energieconsomation", "fk_energie", "dim_energietransport", "energy_id"),
]


def table_readiness_check(spark: SparkSession, base: str) -> DataFrame:
    """Row count of every table the model runs read, and whether the data is ready.

    Counts are read from Parquet metadata where possible; all counts run as one
    union job. The ``'*'`` row carries the overall decision.
    """
    names = REQUIRED_TABLES + OPTIONAL_TABLES + ENERGY_FACT_NAMES
    parts, missing = [], []
    for name in names:
        df = try_read_table(spark, base, name)
        if df is None:
            missing.append(name)
        else:
            parts.append(df.groupBy().count().select(F.lit(name).alias("table_name"),
                                                       F.col("count").alias("n_rows")))
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("n_rows", T.LongType())])
    counts = reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)
    if missing:
        counts = counts.unionByName(spark.createDataFrame([(m, None) for m in missing], schema))
    required = F.col("table_name").isin(*REQUIRED_TABLES)
    problem = (F.when(required & F.col("n_rows").isNull(), F.lit("missing"))
               .when(required & (F.col("n_rows") == 0), F.lit("empty")))
    rows = counts.select("table_name", "n_rows", required.alias("required"), problem.alias("problem"),
                         F.lit(None).cast("boolean").alias("ready"))
    overall = rows.agg(
        (~F.max(F.col("problem").isNotNull())
         & F.max(F.col("table_name").isin(*ENERGY_FACT_NAMES) & (F.coalesce("n_rows", F.lit(0)) > 0))).alias("ready"))
    star = overall.select(F.lit("*").alias("table_name"), F.lit(None).cast("long").alias("n_rows"),
                          F.lit(True).alias("required"), F.lit(None).cast("string").alias("problem"), "ready")
    return rows.unionByName(star)


def assert_ready(readiness: DataFrame) -> None:
    """Raise when the readiness check says the data is not ready (stops downstream jobs)."""
    row = readiness.where(F.col("table_name") == "*").select("ready").first()
    if row is None or not row["ready"]:
        problems = [(r["table_name"], r["problem"]) for r in
                    readiness.where(F.col("problem").isNotNull()).collect()]
        raise RuntimeError(f"warehouse not ready: {problems or 'no energy fact rows'}")


def null_profile(spark: SparkSession, base: str, tables: list[str] | None = None) -> DataFrame:
    """Null (or NaN) count and share of every column of every table, one pass per table."""
    parts = []
    for name in tables or WAREHOUSE_TABLES:
        df = read_table(spark, base, name)
        aggs = [F.count(F.lit(1)).alias("_n")]
        for field in df.schema.fields:
            c = F.col(field.name)
            is_null = c.isNull()
            if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
                is_null = is_null | F.isnan(c)
            aggs.append(F.count_if(is_null).alias(field.name))
        wide = df.agg(*aggs)
        long = wide.unpivot("_n", [f.name for f in df.schema.fields], "column_name", "n_null")
        parts.append(long.select(F.lit(name).alias("table_name"), "column_name",
                                 F.col("_n").alias("n_rows"), F.col("n_null").cast("long").alias("n_null")))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table_name", "column_name", "n_rows", "n_null",
                      F.try_divide(100.0 * F.col("n_null"), F.col("n_rows")).alias("null_pct"),
                      F.col("column_name").isin(*CRITICAL_COLUMNS).alias("critical"))


def orphan_keys(spark: SparkSession, base: str) -> DataFrame:
    """Foreign-key values of the facts with no row in their dimension, with row counts.

    Each fact column is first reduced to its distinct values with counts (a
    partial aggregate), so the anti-join only sees distinct keys.
    """
    parts = []
    for fact, col, dim, key in RELATIONS:
        f = read_table(spark, base, fact)
        d = read_table(spark, base, dim).select(F.col(key).cast("double").alias("_k")).distinct()
        counts = (f.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("double").alias("_k"))
                  .agg(F.count(F.lit(1)).alias("n_rows")))
        orphans = counts.join(d, "_k", "left_anti")
        parts.append(orphans.select(F.lit(f"{fact}.{col}->{dim}.{key}").alias("relation"),
                                    F.col("_k").cast("long").alias("fk_value"), "n_rows"))
    return reduce(DataFrame.unionByName, parts)


def _stacked_measures(spark: SparkSession, base: str) -> DataFrame:
    parts = []
    for table, cols in FACT_MEASURES.items():
        df = read_table(spark, base, table)
        s = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                   finite(F.col(c).cast("double")).alias("v"))
                                          for c in cols])).alias("s"))
        parts.append(s.select(F.lit(table).alias("table_name"), "s.column_name", "s.v"))
    return reduce(DataFrame.unionByName, parts)


def _describe(spark: SparkSession, base: str, approx: bool) -> DataFrame:
    st = _stacked_measures(spark, base)
    keys = ["table_name", "column_name"]
    basic = st.groupBy(*keys).agg(F.count("v").alias("count"), F.avg("v").alias("mean"),
                                  F.stddev_samp("v").alias("sd"), F.min("v").alias("min"),
                                  F.max("v").alias("max"))
    if approx:
        q = st.groupBy(*keys).agg(*[F.percentile_approx("v", p, 10000).alias(n)
                                    for p, n in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]])
    else:
        q = exact_quantiles(st, "v", [0.25, 0.5, 0.75], keys=keys, names=["p25", "p50", "p75"]).drop("n")
    j = basic.join(q, keys, "left")
    return j.select(*keys, "count", "mean", "sd", "min", "p25", "p50", "p75", "max")


def describe_numeric(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, sample sd, min, exact quartiles and max of every fact measure."""
    return _describe(spark, base, approx=False)


def describe_numeric_approx(spark: SparkSession, base: str) -> DataFrame:
    """As :func:`describe_numeric` with approximate quartiles (rank error under 1e-4 n)."""
    return _describe(spark, base, approx=True)


def safety_duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Business keys (zone, accident, crime) found on more than one safety row.

    An audit: it reports, and never blocks a load.
    """
    f = read_table(spark, base, "fact_safetyroad")
    g = f.groupBy("fk_zone", "fk_accident", "fk_crime").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("safety_id").alias("n_ids"))
    return g.where(F.col("n_rows") > 1)


def distinct_places(spark: SparkSession, base: str) -> DataFrame:
    """The city list and the zone list offered for selection."""
    z = read_table(spark, base, "dim_zone")
    cities = z.where(F.col("ville").isNotNull()).select(
        F.lit("city").alias("kind"), F.lit(None).cast("long").alias("zone_id"),
        F.lit(None).cast("string").alias("zone_nom"), "ville").distinct()
    zone_list = z.where(F.col("zone_id").isNotNull()).select(
        F.lit("zone").alias("kind"), "zone_id", F.trim("zone_nom").alias("zone_nom"), "ville").distinct()
    return cities.unionByName(zone_list)


def time_dimension_repair(spark: SparkSession, base: str) -> DataFrame:
    """A usable timestamp for every time key, from year, month, day and time text.

    A time of day that is not ``HH:MM[:SS]`` with valid fields gives midnight.
    ``ts_clamped`` limits the day to 1..28; ``ts_strict`` is null for an
    impossible date. ``date_valid`` tells whether the stored date's year is
    plausible (1900..2100).
    """
    t = read_table(spark, base, "dim_time")
    g = t.groupBy("time_id").agg(F.first("annee").alias("annee"), F.first("mois").alias("mois"),
                                 F.first("jour").alias("jour"), F.first("heure").alias("heure"),
                                 F.min(F.year("date")).alias("ymin"), F.max(F.year("date")).alias("ymax"))
    m = F.regexp_extract(F.coalesce(F.trim("heure"), F.lit("")), r"^(\d{1,2}):(\d{2})(?::(\d{2}))?$", 0)
    hh = F.regexp_extract(F.trim("heure"), r"^(\d{1,2}):(\d{2})(?::(\d{2}))?$", 1).try_cast("int")
    mi = F.regexp_extract(F.trim("heure"), r"^(\d{1,2}):(\d{2})(?::(\d{2}))?$", 2).try_cast("int")
    ss_txt = F.regexp_extract(F.trim("heure"), r"^(\d{1,2}):(\d{2})(?::(\d{2}))?$", 3)
    ss = F.when(ss_txt == "", F.lit(0)).otherwise(ss_txt.try_cast("int"))
    ok = (m != "") & (hh < 24) & (mi < 60) & (ss < 60)
    h, mi_, s_ = (F.when(ok, hh).otherwise(0), F.when(ok, mi).otherwise(0), F.when(ok, ss).otherwise(0))
    day_clamped = F.least(F.greatest(F.col("jour"), F.lit(1)), F.lit(28))
    clamped = F.try_make_timestamp_ntz(F.col("annee"), F.col("mois"), day_clamped, h, mi_, s_)
    strict = F.try_make_timestamp_ntz(F.col("annee"), F.col("mois"), F.col("jour"), h, mi_, s_)
    valid = F.coalesce((F.col("ymin") >= 1900) & (F.col("ymax") <= 2100), F.lit(False))
    return g.select("time_id", clamped.alias("ts_clamped"), strict.alias("ts_strict"),
                    valid.alias("date_valid"))
