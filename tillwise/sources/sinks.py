"""Writing tables: save modes, the warehouse load and batch-keyed reloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

#: Save modes by the names the warehouse uses.
SAVE_MODES = {"fail": "errorifexists", "append": "append", "replace": "overwrite"}


def write_table(df: DataFrame, path: str, mode: str = "append", fmt: str = "parquet",
                partition_by: list[str] | None = None, options: dict | None = None) -> int:
    """Write ``df`` in 'fail', 'append' or 'replace' mode; return rows written.

    The count is observed during the write itself (``observe``), so the data
    is read once. Files become visible only when the job commits.
    """
    obs = Observation("rows_written")
    writer = df.observe(obs, F.count(F.lit(1)).alias("n")).write.format(fmt) \
        .mode(SAVE_MODES.get(mode, mode))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(path)
    return int(obs.get["n"])


def load_strategy(table_name: str) -> str:
    """Dimensions (``dim_*``) are replaced; facts and metrics are appended."""
    return "replace" if table_name.startswith("dim_") else "append"


def load_warehouse(tables: dict[str, DataFrame], store: str) -> list[tuple[str, int, str]]:
    """Write star-schema tables under ``store``: dimensions first, then the rest.

    Returns (table_name, records_loaded, load_strategy) per table.
    """
    ordered = sorted(tables, key=lambda n: (not n.startswith("dim_"), n))
    out = []
    for name in ordered:
        strategy = load_strategy(name)
        n = write_table(tables[name], f"{store.rstrip('/')}/{name}", strategy)
        out.append((name, n, strategy))
    return out


def write_batch(df: DataFrame, path: str, batch_col: str = "batch_id") -> int:
    """Store rows under their batch ID, replacing only the batches present.

    Dynamic partition overwrite stages the new files and swaps in whole
    partitions at commit, so a rerun replaces its own batch instead of
    appending it twice, and a stopped write leaves no partial batch visible.
    """
    return write_table(df, path, "replace", partition_by=[batch_col],
                       options={"partitionOverwriteMode": "dynamic"})
