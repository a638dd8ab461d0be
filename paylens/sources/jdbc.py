"""Reading source tables from a relational database over JDBC.

Large tables are read in parallel slices of a numeric column; the driver for
the database must be on the Spark classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_source(
    spark: SparkSession,
    url: str,
    query: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A query's result as a DataFrame; with ``partition_column`` the read is
    split into ``num_partitions`` ranges between the bounds."""
    reader = spark.read.format("jdbc").option("url", url).option("query" if partition_column is None else "dbtable", query if partition_column is None else f"({query}) q")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or spark.sparkContext.defaultParallelism)
        )
    return reader.load()
