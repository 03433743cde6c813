"""Reading a parameterized query from an operational database over JDBC."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_query_scan(spark: SparkSession, url: str, query: str, params: dict | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int = 8,
                    properties: dict | None = None) -> DataFrame:
    """Read a query's result in parallel key ranges, then apply bound parameters.

    The query is wrapped as a derived table; with ``partition_column`` and
    bounds, Spark issues ``num_partitions`` range queries in parallel.
    ``params`` become column filters (``column = value``), which the JDBC
    source pushes down as bound predicates instead of splicing text into SQL.
    """
    reader = spark.read.format("jdbc").option("url", url) \
        .option("dbtable", f"({query}) AS q")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    df = reader.load()
    cond: Column | None = None
    for name, value in (params or {}).items():
        c = F.col(name) == F.lit(value)
        cond = c if cond is None else cond & c
    return df.filter(cond) if cond is not None else df
