"""Jobs that store a table leave its rows under the table's name."""

from tillwise.plans import tables


def test_stored_rows_are_appended_and_read_back(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, None)], "id bigint, name string")
    assert tables.stored(rows, "some", str(tmp_path)).exceptAll(rows).count() == 0
    assert tables.stored(rows, "some", str(tmp_path)).count() == 4
    assert (tmp_path / "some").is_dir()
