"""Declared schemas and readers for the warehouse tables.

Every table is read with its declared schema, so a missing or retyped column
fails at read time instead of silently changing a result, and Parquet gets
column pruning and filter pushdown from Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _D, _S, _I = T.LongType(), T.DoubleType(), T.StringType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TRACE_METRICS = _schema(("visualTitle", _S), ("visualType", _S), ("RowCount", _L),
                        ("QueryText", _S), ("initialLoad", T.BooleanType()))
TRACE_EVENT = _schema(("id", _S), ("parentId", _S), ("name", _S), ("component", _S),
                      ("start", _S), ("end", _S), ("metrics", TRACE_METRICS))

SCHEMAS: dict[str, T.StructType] = {
    "dim_zone": _schema(("zone_id", _L), ("zone_nom", _S), ("ville", _S), ("region", _S),
                        ("pays", _S), ("zone_sk", _L)),
    "dim_time": _schema(("time_id", _L), ("annee", _I), ("mois", _I), ("jour", _I),
                        ("heure", _S), ("periode", _S), ("date", T.DateType())),
    "dim_arret": _schema(("stop_id", _L), ("stop_nom", _S), ("ville", _S)),
    "fact_circulation": _schema(("circulation_id", _L), ("fk_trafic", _L), ("fk_zone", _L),
                                ("fk_time", _D), ("segment_id", _L), ("line_id", _L),
                                ("stop_from", _L), ("stop_to", _L), ("vitesse", _D),
                                ("temps_trajet_min", _D), ("congestion_index", _I),
                                ("loaded_at", T.TimestampNTZType())),
    "dim_accidents": _schema(("accident_id", _L), ("type", _S), ("gravite", _S)),
    "dim_delinquence": _schema(("crime_id", _L), ("categorie", _S), ("periode_mois", _S)),
    "fact_safetyroad": _schema(("safety_id", _L), ("fk_zone", _L), ("fk_accident", _L),
                               ("fk_crime", _S), ("volume", _D), ("taux_1000", _S),
                               ("date", T.DateType()), ("usager_vulnerable", _I)),
    "dim_energietransport": _schema(("energy_id", _L), ("date", T.DateType()), ("annee", _I),
                                    ("mois", _I), ("mode", _S), ("energie_sk", _L)),
    "fact_energieconsomation": _schema(("conso_id", _L), ("fk_emco2", _L), ("fk_zone", _L),
                                       ("fk_ligne", _L), ("fk_arret", _L),
                                       ("fk_station_metric", _L), ("fk_energie", _L),
                                       ("activity_value", _D), ("emission_factor", _D),
                                       ("co2_kg", _D), ("dechets_kg", _D), ("station_kwh", _D),
                                       ("energie_kwh", _D)),
    "fact_pollution": _schema(("pollution_id", _L), ("fk_zone", _L), ("fk_time", _L),
                              ("pm_25", _D), ("no2", _D), ("aqi_index", _D)),
    "api_log": _schema(("request_id", _L), ("ts", T.TimestampType()), ("method", _S),
                       ("endpoint", _S), ("status", _I), ("duration_ms", _D),
                       ("objective", _S), ("model_version", _S), ("input_json", _S),
                       ("output_json", _S)),
    "prediction_feedback": _schema(("feedback_id", _L), ("request_id", _L), ("observed_at", T.TimestampType()),
                                   ("correct", T.BooleanType())),
    "trace_exports": _schema(("export_id", _L), ("session_id", _S), ("file_name", _S),
                             ("exported_at", T.TimestampType()),
                             ("events", T.ArrayType(TRACE_EVENT))),
    "staging_zones": _schema(("zone_id", _L), ("zone_nom", _S)),
    "staging_incidents": _schema(("staging_id", _L), ("accident_id", _L), ("type", _S), ("gravite", _S),
                                 ("crime_id", _L), ("categorie", _S), ("periode_mois", _S)),
    "staging_trafic": _schema(("staging_id", _L), ("zone_id", _L), ("accident_id", _L), ("crime_id", _L),
                              ("volume", _D), ("taux_1000", _D), ("date", T.DateType())),
}

#: The warehouse tables the health checks look at.
WAREHOUSE_TABLES = ["api_log", "dim_accidents", "dim_arret", "dim_delinquence",
                    "dim_energietransport", "dim_time", "dim_zone", "fact_circulation",
                    "fact_energieconsomation", "fact_pollution", "fact_safetyroad",
                    "trace_exports"]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table below ``base`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def try_read_table(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    """Like :func:`read_table`, but ``None`` when the table does not exist."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(table_path(base, name))
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return None
    return read_table(spark, base, name)
