"""Erased customers leave no trace in the store, and sales figures stay."""

import glob

import pytest
from pyspark.sql import functions as F

from tillwise.operators import sales
from tillwise.plans import erasure, tables

from .compare import normalized


@pytest.fixture
def store(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(erasure, "PART_CUSTOMERS", 10)
    folder, path = f"{data_dir}/sf0.001", f"{tmp_path}/store"
    erasure.store_by_customer(tables.sales_lines(spark, folder), f"{path}/fact_sales")
    people = tables.latest_customers(spark, folder)
    for name in ("dim_customer", "fact_customer_behavior"):
        erasure.store_by_customer(people, f"{path}/{name}")
    return path


def _contents(spark, store):
    return {name: normalized(spark.read.parquet(f"{store}/{name}").collect())
            for name in [*erasure.ERASED_TABLES, "erasures"]}


def test_no_file_keeps_an_erased_customer(spark, store):
    # Every tenth customer, and all customers of one part.
    gone = spark.range(0, 100_000).where("id % 10 = 2 or id between 20 and 29").select(
        F.col("id").alias("customer_key"))
    facts = lambda: spark.read.parquet(f"{store}/fact_sales")
    before = sales.sales_kpis(facts()).first()
    report = {r.table_name: r for r in erasure.erase_customers(gone, store).collect()}
    assert sales.sales_kpis(facts()).first() == before
    assert report["dim_customer"].rows_deleted > 0 and report["fact_sales"].rows_anonymised > 0
    for r in report.values():
        assert r.rows_after == r.rows_before - r.rows_deleted
    for name in erasure.ERASED_TABLES:
        for file in glob.glob(f"{store}/{name}/**/*.parquet", recursive=True):
            assert spark.read.parquet(file).join(gone, "customer_key", "left_semi").isEmpty()
    once = _contents(spark, store)
    again = erasure.erase_customers(gone, store).collect()
    assert all(r.rows_deleted == r.rows_anonymised == 0 for r in again)
    assert _contents(spark, store) == once


def test_a_stopped_run_is_repeated(spark, store, monkeypatch):
    gone = spark.range(0, 100_000, 10).select(F.col("id").alias("customer_key"))
    write, calls = erasure.sinks.write_batch, []

    def stops(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return write(*args)

    monkeypatch.setattr(erasure.sinks, "write_batch", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        erasure.erase_customers(gone, store)
    erasure.erase_customers(gone, store)
    for name in erasure.ERASED_TABLES:
        assert spark.read.parquet(f"{store}/{name}").join(gone, "customer_key", "left_semi").isEmpty()
