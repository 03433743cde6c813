"""File sources: delimited text, JSON documents and the landing-folder manifest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _I, _TS = T.StringType(), T.IntegerType(), T.TimestampType()


def _fields(*pairs) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in pairs])


#: Schema of the sales feed (the delimited sales files).
ORDER_LINES_SCHEMA = _fields(
    ("order_id", _S), ("order_line_id", _S), ("customer_id", _S), ("product_id", _S),
    ("order_date", _S), ("quantity", _I), ("unit_price", T.DecimalType(10, 2)),
    ("discount_amount", T.DecimalType(10, 2)), ("total_amount", T.DecimalType(12, 2)),
    ("channel_id", _S), ("received_at", _TS))

#: Schema of the customer extracts (the JSON customer documents).
CUSTOMER_FEED_SCHEMA = _fields(
    ("customer_id", _S), ("first_name", _S), ("last_name", _S), ("email", _S), ("phone", _S),
    ("date_of_birth", _S), ("gender", _S),
    ("address", _fields(("line1", _S), ("line2", _S), ("city", _S), ("state", _S),
                        ("postal_code", _S), ("country", _S))),
    ("registration_date", _S), ("interests", T.ArrayType(_S)), ("extracted_at", _TS))

#: Timestamps in text files: ISO-8601 with fraction and offset.
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType,
             sep: str = ",", encoding: str = "utf-8", null_token: str = "NA",
             multi_line: bool = True) -> DataFrame:
    """Read delimited files with a header and a declared schema (nothing inferred).

    Quotes are doubled inside quoted text; an empty unquoted field and the
    unquoted ``null_token`` read as null, while ``""`` is empty text. With
    ``multi_line`` quoted newlines are allowed; each file is then read by one
    task, and many files read in parallel. A missing path raises an error
    naming it, and so does a header that differs from the schema. A quoted
    ``null_token`` also reads as null; the reader can't tell it apart.
    """
    return (spark.read.schema(schema)
            .option("header", True).option("sep", sep).option("encoding", encoding)
            .option("quote", '"').option("escape", '"').option("nullValue", null_token)
            .option("multiLine", multi_line).option("mode", "FAILFAST")
            .option("timestampFormat", ISO_TIMESTAMP).option("enforceSchema", False)
            .csv(path))


def read_json_documents(spark: SparkSession, path: str | list[str], schema: T.StructType,
                        record_path: str = "data") -> DataFrame:
    """Read whole JSON documents into one row per record.

    A root array gives a row per element; an object holding ``record_path``
    gives that member's records, or its one record if it is an object; any
    other object is one record. A document that is cut off, or whose root is a
    scalar, fails the job with an error naming its file; an empty file has no
    records. Each document is
    parsed by one task; documents are read in parallel.
    """
    docs = spark.read.option("wholetext", True).text(path).select(
        F.col("_metadata.file_path").alias("_file"), F.trim("value").alias("_doc"))
    opts = {"timestampFormat": ISO_TIMESTAMP}
    listed = lambda text: F.from_json(text, T.ArrayType(schema), opts)
    one = lambda text: F.array(F.from_json(text, schema, opts))
    wrapper = T.StructType([T.StructField(record_path, T.ArrayType(schema))])
    member = F.get_json_object("_doc", f"$.{record_path}")
    # Both functions read the document to its end and give null if it has none.
    is_array = F.json_array_length("_doc").isNotNull()
    is_object = F.json_object_keys("_doc").isNotNull()
    records = (F.when(is_array, listed(F.col("_doc")))
               .when(is_object & member.startswith("{"), one(member))
               .when(is_object & member.isNotNull(),
                     F.from_json("_doc", wrapper, opts)[record_path])
               .when(is_object, one(F.col("_doc"))))
    fault = F.raise_error(F.concat(
        F.lit("JSON document is not a whole object or array of records: "), F.col("_file")))
    return docs.select(F.explode(F.coalesce(records, fault)).alias("_r")).select("_r.*")


def json_flatten(df: DataFrame, separator: str = ".") -> DataFrame:
    """Turn nested objects into columns named ``parent.child``, however deep.

    Lists stay whole, whatever they hold. The members of a null object are null.
    An object without members gives no column.
    """
    def leaves(fields: list[T.StructField], path: Column | None, prefix: str) -> list[Column]:
        out = []
        for f in fields:
            at = F.col(f"`{f.name.replace('`', '``')}`") if path is None else path.getField(f.name)
            if isinstance(f.dataType, T.StructType):
                out += leaves(f.dataType.fields, at, f"{prefix}{f.name}{separator}")
            else:
                out.append(at.alias(prefix + f.name))
        return out

    return df.select(*leaves(df.schema.fields, None, ""))


def source_manifest(spark: SparkSession, folder: str, expected: list[str]) -> DataFrame:
    """Which expected files (or Spark-written folders) exist in a landing folder.

    Only file metadata (path and length) is listed; contents are not read.
    A name counts as present when its files hold at least one byte.
    """
    base = folder.rstrip("/")
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
               .load(base).select("path", "length"))
    names = spark.createDataFrame([(n,) for n in expected], "expected_name string")
    rel = F.regexp_replace(F.col("path"), r"^.*?" + _escape_tail(base) + "/", "")
    top = F.split(rel, "/")[0]
    sizes = listing.select(top.alias("expected_name"), "length").groupBy("expected_name") \
        .agg(F.sum("length").alias("_bytes"))
    joined = names.join(sizes, "expected_name", "left")
    present = F.coalesce(F.col("_bytes") > 0, F.lit(False))
    return joined.select("expected_name", present.alias("present"),
                         F.when(present, F.col("_bytes")).cast("bigint").alias("size_bytes"))


def _escape_tail(base: str) -> str:
    tail = base.split("://", 1)[-1]
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in tail)
