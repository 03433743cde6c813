"""Source warnings on small made-up tables with known shares."""

from tillwise.operators import quality


def test_warnings_follow_from_the_shares_of_repeats_and_nulls(spark):
    schema = "a int, b string"
    rows = [(k, None if k < 2 else "x") for k in range(10)]
    warned = lambda data: [tuple(r) for r in quality.quality_warnings(
        spark.createDataFrame(data, schema), "s").collect()]
    assert warned(rows) == [("s", "nulls", "b", 0.2, 0.1)]
    assert warned(rows[1:] + [(10, "x")]) == []  # exactly the threshold
    assert warned(rows[2:] + [(9, "x")] * 2) == [("s", "duplicates", None, 0.2, 0.05)]
    assert warned([]) == [("s", "empty", None, None, None)]
