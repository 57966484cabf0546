"""Loading staging tables into the warehouse dimensions and the safety fact.

Each target has a key and a conflict policy: ``update`` sets the staged columns
of a target row whose key is staged again, ``ignore`` keeps the existing row.
Staged rows are first reduced to one per key (the first by a stated order),
then merged with joins and a union; nothing is collected. The summary reports
what each load did. :func:`staging_load` writes the merged tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.functions.cleaning import integral_key
from citylens.operators.rows import pick_one
from citylens.session import new_work_path
from citylens.sources.warehouse import read_table, table_path


@dataclass
class LoadSpec:
    """One staging load: target name, key columns, conflict policy and staged-row order.

    New rows get ``serial`` (a column of the target) from ``number``, a unique
    positive staged column, counted on from the largest value in the target.
    """
    target: str
    keys: Sequence[str]
    on_conflict: str = "update"
    order: Sequence[str] = ()
    serial: str = ""
    number: str = ""


#: The warehouse loads: zones, accidents and crimes by their ids (updated on
#: conflict) and safety facts by their business key (conflicts ignored).
DEFAULT_LOADS = [
    LoadSpec("dim_zone", ["zone_id"], "update", serial="zone_sk", number="zone_id"),
    LoadSpec("dim_accidents", ["accident_id"], "update", ["staging_id"]),
    LoadSpec("dim_delinquence", ["crime_id"], "update", ["staging_id"]),
    LoadSpec("fact_safetyroad", ["fk_zone", "fk_accident", "crime_id"], "ignore", ["staging_id"], "safety_id", "staging_id"),
]


def _matching(rows: DataFrame, others: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Rows whose key occurs among ``others`` (left_semi) or does not (left_anti); null equals null."""
    known = others.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return rows.join(known, same, how)


def _new_rows(target: DataFrame, staged_new: DataFrame, spec: LoadSpec) -> DataFrame:
    """Staged rows with the target's columns: numbered where the load says so, null where nothing is staged."""
    types = dict(target.dtypes)
    if spec.serial:
        last = target.agg(F.coalesce(F.max(spec.serial), F.lit(0)).alias("_last"))
        staged_new = staged_new.crossJoin(F.broadcast(last)).withColumn(spec.serial, F.col("_last") + F.col(spec.number))
    return staged_new.select(*[F.col(c) if c in staged_new.columns else F.lit(None).cast(types[c]).alias(c)
                               for c in target.columns])


def _updated(target: DataFrame, one: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``target`` with the staged columns of every row whose key is staged; its other columns stay."""
    values = [c for c in target.columns if c in one.columns and c not in keys]
    found = one.select(*[F.col(c).alias(f"_{c}") for c in [*keys, *values]], F.lit(True).alias("_staged"))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return target.join(found, same, "left").select(*[
        F.when(F.col("_staged"), F.col(f"_{c}")).otherwise(F.col(c)).alias(c) if c in values else F.col(c)
        for c in target.columns])


def merge_staged(target: DataFrame, staged: DataFrame, spec: LoadSpec) -> tuple[DataFrame, DataFrame]:
    """Merge staged rows into ``target``; return (new table, one-row summary)."""
    keys = list(spec.keys)
    order = [F.col(c) for c in (spec.order or staged.columns)]
    one = pick_one(staged, keys, [F.struct(*[o.isNull() for o in order], *order)], staged.columns)
    staged_new = _matching(one, target, keys, "left_anti")
    conflicts = _matching(one, target, keys, "left_semi")
    if spec.on_conflict == "update":
        merged = _updated(target, one, keys).unionByName(_new_rows(target, staged_new, spec))
    elif spec.on_conflict == "ignore":
        merged = target.unionByName(_new_rows(target, staged_new, spec))
    else:
        raise ValueError(f"unknown conflict policy {spec.on_conflict!r}")
    counts = (target.agg(F.count(F.lit(1)).alias("n_before"))
              .crossJoin(staged.agg(F.count(F.lit(1)).alias("n_staged")))
              .crossJoin(staged_new.agg(F.count(F.lit(1)).alias("inserted")))
              .crossJoin(conflicts.agg(F.count(F.lit(1)).alias("conflicts")))
              .crossJoin(merged.agg(F.count(F.lit(1)).alias("n_after"))))
    updated = F.col("conflicts") if spec.on_conflict == "update" else F.lit(0).cast("long")
    ignored = F.col("conflicts") if spec.on_conflict == "ignore" else F.lit(0).cast("long")
    summary = counts.select(F.lit(spec.target).alias("table_name"), F.lit(spec.on_conflict).alias("on_conflict"),
                            "n_before", "n_staged", "inserted", updated.alias("updated"), ignored.alias("ignored"),
                            "n_after")
    return merged, summary


def load_staging(targets: dict[str, DataFrame], staged: dict[str, DataFrame],
                 loads: Sequence[LoadSpec] = tuple(DEFAULT_LOADS)) -> tuple[dict[str, DataFrame], DataFrame]:
    """Run every load whose staging table is given; return the merged tables and one summary."""
    merged, summaries = {}, []
    for spec in loads:
        if spec.target not in staged:
            continue
        m, s = merge_staged(targets[spec.target], staged[spec.target], spec)
        merged[spec.target] = m
        summaries.append(s)
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return merged, out


def staging_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The rows staged for each target, under the target's column names.

    Zones need an id and a name; an incident is an accident, a crime or both, by its ids.
    """
    incidents = read_table(spark, base, "staging_incidents")
    facts = read_table(spark, base, "staging_trafic")
    return {
        "dim_zone": read_table(spark, base, "staging_zones").dropna(),
        "dim_accidents": incidents.where("accident_id is not null").select("staging_id", "accident_id", "type", "gravite"),
        "dim_delinquence": incidents.where("crime_id is not null").select("staging_id", "crime_id", "categorie", "periode_mois"),
        "fact_safetyroad": facts.select(
            "staging_id", F.col("zone_id").alias("fk_zone"), F.col("accident_id").alias("fk_accident"), "crime_id",
            F.col("crime_id").cast("string").alias("fk_crime"), "volume",
            F.translate(F.col("taux_1000").cast("string"), ".", ",").alias("taux_1000"), "date"),
    }


def staging_load(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Load the staging tables into the warehouse tables and report what each load did.

    The merged tables are written whole to ``target``, a new folder (by
    default one below the shared folder); the tables in ``base`` stay as they
    are. Rows after the load are counted in the written tables.
    """
    target = target or new_work_path(spark, "warehouse")
    tables = {spec.target: read_table(spark, base, spec.target) for spec in DEFAULT_LOADS}
    # crimes are stored as text in the facts: their keys are compared as numbers
    tables["fact_safetyroad"] = tables["fact_safetyroad"].withColumn("crime_id", integral_key("fk_crime"))
    merged, summary = load_staging(tables, staging_tables(spark, base))
    written = []
    for name, rows in merged.items():
        rows = rows.drop("crime_id") if name == "fact_safetyroad" else rows
        rows.write.parquet(table_path(target, name))
        written.append(read_table(spark, target, name).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_after")))
    return (summary.drop("n_after").join(reduce(DataFrame.unionByName, written), "table_name")
            .withColumn("inserted", F.col("n_after") - F.col("n_before")))
