"""Each job against its reference SQL, run by DuckDB over the same tables."""

import pytest

from tillwise.plans import baskets, customers, history, quality, returns, rfm, sales, sources, trends, web

from .compare import assert_same

CASES = []
for module in (rfm, sales, customers, web, quality, history, sources, trends, returns,
               baskets):
    for name in dir(module):
        if name.endswith("_SQL") and not name.startswith("_"):
            fn = name[:-4].lower()
            if hasattr(module, fn):
                CASES.append((module, fn, getattr(module, name)))

ORDERED = {"preview_rows"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,fn,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, module, fn, sql):
    folder = f"{data_dir}/{scale}"
    assert_same(getattr(module, fn)(spark, folder), folder, sql)


def test_every_reference_sql_is_checked():
    assert len(CASES) >= 40
