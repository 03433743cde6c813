"""tillwise: retail warehouse and customer analytics on Spark.

The package turns raw sales, customer, product and web-analytics feeds into a
star schema and computes sales figures, data-quality profiles, RFM customer
segments, lifetime values and campaign lists as DataFrame operations.

Layout:

- ``functions``: column expressions (ID to key, date parsing, calendar parts).
- ``operators``: DataFrame to DataFrame building blocks.
- ``sources``: readers, writers and connectors.
- ``plans``: ready-made jobs that read a folder of tables and return a result.
- ``streaming``: Structured Streaming versions of the sales and web feeds.
"""

__version__ = "0.1.0"
