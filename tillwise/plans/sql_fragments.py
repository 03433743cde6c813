"""Shared DuckDB SQL building blocks for the reference queries of the jobs.

They restate the parsing rules of :mod:`tillwise.functions` in SQL so that the
test suite can check the Spark jobs against an independent engine.
"""

#: First run of digits of an ID as a bigint (null when there is none).
def key_sql(col: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({col}, '[0-9]+'), '') AS BIGINT)"


#: Order-date text parsed by the accepted formats (null when none applies).
def order_date_sql(col: str) -> str:
    t = f"trim({col})"
    return (
        "COALESCE("
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END, "
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') "
        f"THEN CAST(try_strptime({t}, '%Y/%m/%d') AS DATE) END, "
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) END, "
        f"CASE WHEN regexp_full_match({t}, "
        f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,9}})?') "
        f"THEN CAST(try_strptime(substr({t}, 1, 19), '%Y-%m-%dT%H:%M:%S') AS DATE) END)")


#: Birth or registration date text: yyyy-MM-dd or dd/MM/yyyy.
def customer_date_sql(col: str) -> str:
    t = f"trim({col})"
    return (
        "COALESCE("
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END, "
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({t}, '%d/%m/%Y') AS DATE) END)")


#: Parsed sales lines: the fact columns plus order_dt and received_at.
SALES_LINES_CTE = f"""
sales_parsed AS (
  SELECT *, {key_sql('customer_id')} AS customer_key, {key_sql('product_id')} AS product_key,
         {key_sql('order_id')} AS order_key, {order_date_sql('order_date')} AS order_dt
  FROM order_lines
),
sales_lines AS (
  SELECT order_id, order_line_id, customer_key, product_key,
         CAST(year(order_dt) * 10000 + month(order_dt) * 100 + day(order_dt) AS INTEGER) AS date_key,
         1 AS geography_key, {key_sql('channel_id')} AS channel_key,
         quantity, unit_price, discount_amount, total_amount,
         CAST(round(unit_price * CAST(0.4 AS DECIMAL(2,1)), 2) AS DECIMAL(10,2)) AS profit_margin,
         order_dt, received_at
  FROM sales_parsed
  WHERE customer_key IS NOT NULL AND product_key IS NOT NULL AND order_key IS NOT NULL
    AND order_dt IS NOT NULL
)"""

#: The same lines, each in the version delivered last.
LATEST_LINES_CTE = "newest AS (SELECT DISTINCT ON (order_line_id) * FROM order_lines " \
    "ORDER BY order_line_id, received_at DESC),\n" + SALES_LINES_CTE.replace(
        "FROM order_lines", "FROM newest").replace("sales_lines AS", "latest_lines AS")

#: One row per customer key: the latest feed record (smallest email on ties).
LATEST_CUSTOMERS_CTE = f"""
latest_customers AS (
  SELECT customer_key, customer_id, first_name, last_name, email, phone, extracted_at FROM (
    SELECT *, row_number() OVER (
        PARTITION BY customer_key
        ORDER BY extracted_at DESC, email IS NULL, email, customer_id NULLS FIRST,
                 first_name NULLS FIRST, last_name NULLS FIRST, phone NULLS FIRST) AS rn
    FROM (SELECT *, {key_sql('customer_id')} AS customer_key FROM customer_feed
          WHERE regexp_matches(customer_id, '[0-9]')))
  WHERE rn = 1
)"""


def half_up_mean_sql(total: str, count: str, scale: int, input_scale: int) -> str:
    """Half-up rounded mean of a sum with ``input_scale`` places, in exact integers."""
    shift = scale - input_scale
    num = f"(CAST(abs({total}) * {10 ** input_scale} AS HUGEINT) * {2 * 10 ** max(shift, 0)})"
    half = f"({count} * {10 ** max(-shift, 0)})"
    den = f"(2 * {count} * {10 ** max(-shift, 0)})"
    unit = f"CAST('{10.0 ** -scale:.{scale}f}' AS DECIMAL({scale + 1},{scale}))" if scale else "1"
    return (f"(sign({total}) * CAST(({num} + {half}) // {den} AS DECIMAL(36,0)) * {unit})")
