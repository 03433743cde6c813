from pyspark.sql import functions as F

from tillwise.sources import api


def test_requests_are_spread_over_tasks(spark):
    requests = spark.range(1000).coalesce(1).select(
        F.col("id").alias("request_id"), F.lit("http://example.invalid/").alias("url"))
    answers = api.api_ingest(requests, lambda url, headers, timeout: (200, "{}"))
    tasks = answers.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 5 and sum(r["count"] for r in tasks) == 1000
