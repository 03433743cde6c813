"""Sales by the places where customers lived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import geography as ops
from ..operators import history
from ..session import fixed, new_work_folder
from ..sources import sinks
from . import tables
from .history import CUSTOMER_VERSIONS_CTE
from .sql_fragments import LATEST_LINES_CTE


def locate_sales(lines: DataFrame, versions: DataFrame, store: str,
                 existing: DataFrame | None = None) -> DataFrame:
    """Store dim_geography and the sales facts with its keys, and return the sales of each place.

    ``existing`` is an earlier geography dimension, kept in another store,
    whose places keep their keys.
    """
    read = lines.sparkSession.read
    places = fixed(ops.address_places(versions))
    sinks.write_table(ops.dim_geography(places, existing), f"{store}/dim_geography", "replace")
    geography = read.parquet(f"{store}/dim_geography")
    sinks.write_table(ops.with_geography(lines, versions, places, geography),
                      f"{store}/fact_sales", "replace")
    return ops.sales_by_place(read.parquet(f"{store}/fact_sales"), geography, places)


def sales_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, lines and revenue of each place."""
    versions = fixed(history.scd2_versions(history.daily_customer_records(
        tables.read_table(spark, folder, "customer_feed"))))
    return locate_sales(tables.latest_sales_lines(spark, folder), versions,
                        new_work_folder(spark, "geography"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

def _shown(column: str) -> str:
    return f"""{column}_names AS (
  SELECT name, spelling FROM (
    SELECT {_name(column)} AS name, {column} AS spelling,
      row_number() OVER (PARTITION BY {_name(column)} ORDER BY count(*) DESC, {column}) AS rn
    FROM versions GROUP BY {column}) WHERE rn = 1 AND name IS NOT NULL)"""


def _name(column: str) -> str:
    return f"nullif(lower(regexp_replace(nfc_normalize({column}), '[^\\pL\\p{{Nd}}]', '', 'g')), '')"


#: All columns but geography_key, whose numbers are free.
SALES_BY_PLACE_SQL = CUSTOMER_VERSIONS_CTE + f""", {LATEST_LINES_CTE},
{_shown('city')}, {_shown('state')}, {_shown('country')},
located AS (
  SELECT l.customer_key AS buyer, total_amount, v.* FROM latest_lines l LEFT JOIN (
    SELECT *, min(effective_date) OVER (PARTITION BY customer_key) AS first_date FROM versions) v
  ON l.customer_key = v.customer_key AND order_dt < expiry_date
    AND (order_dt >= effective_date OR effective_date = first_date)),
rows_of_places AS (
  SELECT {_name('city')} AS c, {_name('state')} AS s, {_name('country')} AS n, buyer,
    total_amount, 1 AS line FROM located
  UNION ALL SELECT {_name('city')}, {_name('state')}, {_name('country')}, NULL, NULL, 0 FROM versions)
SELECT c.spelling AS city, s.spelling AS state, n.spelling AS country,
  count(DISTINCT buyer) AS customers, CAST(sum(line) AS BIGINT) AS lines,
  CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS revenue
FROM rows_of_places p LEFT JOIN city_names c ON p.c = c.name
LEFT JOIN state_names s ON p.s = s.name LEFT JOIN country_names n ON p.n = n.name
GROUP BY ALL"""
