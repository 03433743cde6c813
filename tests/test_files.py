"""Readers of delimited files and JSON documents on small files made up for the test."""

import pytest
from pyspark.sql.types import StructType

from tillwise.sources.files import read_csv, read_json_documents

SCHEMA = "id string, place struct<city: string>"


def _documents(spark, tmp_path, text):
    (tmp_path / "some.json").write_text(text)
    rows = read_json_documents(spark, str(tmp_path / "some.json"), StructType.fromDDL(SCHEMA))
    return [(r.id, r.place and r.place.city) for r in rows.collect()]


@pytest.mark.parametrize("text,expected", [
    ('[{"id": "1", "place": {"city": "Bonn"}}, {"id": "2"}]', [("1", "Bonn"), ("2", None)]),
    ('{"data": [{"id": "1"}, {"id": "2"}]}', [("1", None), ("2", None)]),
    ('{"data": {"id": "1", "place": {"city": "Bonn"}}}', [("1", "Bonn")]),
    (' {"id": "1"}\n', [("1", None)]),
    ("[]", []),
    ("", []),
])
def test_documents_give_a_row_per_record(spark, tmp_path, text, expected):
    assert _documents(spark, tmp_path, text) == expected


@pytest.mark.parametrize("text", ['[{"id": "1"}, {"id": "2"', '{"data": [{"id": "1"}', '"text"'])
def test_a_broken_document_is_named(spark, tmp_path, text):
    with pytest.raises(Exception, match="some.json"):
        _documents(spark, tmp_path, text)


def test_csv_keeps_outer_spaces_and_checks_the_header(spark, tmp_path):
    schema = StructType.fromDDL("a string, b string")
    (tmp_path / "good.csv").write_text('a,b\n x ,"say ""hi""\nthere"\nNA,""\n')
    rows = read_csv(spark, str(tmp_path / "good.csv"), schema).collect()
    assert [tuple(r) for r in rows] == [(" x ", 'say "hi"\nthere'), (None, "")]
    (tmp_path / "turned.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception):
        read_csv(spark, str(tmp_path / "turned.csv"), schema).collect()
