from pyspark.sql import functions as F

from citylens.operators.rows import once_per


def test_larger_inputs_are_dealt_to_more_tasks(spark):
    """A null key stands for itself, and no task gets more rows when the input has more partitions."""
    for parts in (1, 20):
        rows = spark.range(0, 1000 * parts, 1, parts).select(F.nullif(F.floor(F.col("id") / 2), F.lit(0)).alias("key"), F.lit("a").alias("text"))
        sizes = [r["n"] for r in once_per(rows, "key").groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
        assert sum(sizes) == 500 * parts and max(sizes) < 250
