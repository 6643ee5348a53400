"""Readers for text files of records: JSON lines and headed CSV, with faulty lines set aside.

Each line is parsed under an explicit schema, which also keeps the text of a line that doesn't fit. Only those
lines are looked at again, to say what is wrong with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Times are read as UTC, with up to six digits of a second.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
LINE = "_line"
OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": LINE, "timestampFormat": TIME_FORMAT, "timeZone": "UTC"}
# The null value stands for an empty field without quotes; any text that no field holds keeps it apart from "".
CSV_OPTIONS = OPTIONS | {"quote": '"', "escape": '"', "nullValue": "\0"}


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).where(F.trim("value") != "")


def _with_line(schema: T.StructType) -> T.StructType:
    return T.StructType([*(T.StructField(f.name, f.dataType) for f in schema), T.StructField(LINE, T.StringType())])


def _with_reasons(lines: DataFrame, parsed: Column, schema: T.StructType, reason: Column) -> DataFrame:
    """The typed fields, all null in a faulty line, with its ``reason`` and text."""
    rows = lines.select("value", parsed.alias("_row"))
    faulty = F.col("_row").isNull() | F.col("_row")[LINE].isNotNull()
    fields = [F.when(~faulty, F.col("_row")[f.name]).alias(f.name) for f in schema]
    return rows.select(*fields, F.when(faulty, reason).alias("reason"), F.when(faulty, F.col("value")).alias("line"))


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The fields of ``schema``, reason and line, one row for each line that isn't blank.

    A sound line has a null reason and line. A faulty line has nulls for its fields, its text as line, and the
    reason 'not_json' if it is no complete JSON object, else 'bad_value': a field's value doesn't have its type.
    Fields that a line lacks are null, and those that the schema lacks are ignored.
    """
    parsed = F.from_json("value", _with_line(schema), OPTIONS)
    whole = F.schema_of_variant(F.try_parse_json("value")).startswith("OBJECT")
    return _with_reasons(_lines(spark, path), parsed, schema, F.when(whole, "bad_value").otherwise("not_json"))


def read_csv_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The fields of ``schema``, reason and line, one row for each line that isn't blank or a header.

    Every file may start with a header that names the fields of the schema in order. A record is one line. Fields may be quoted, with quotes inside doubled; an empty field without quotes is null. A faulty line has
    nulls for its fields, its text as line, and the reason 'bad_length' if it has too few or too many fields, else
    'bad_number': a field's value doesn't have its type.
    """
    lines = _lines(spark, path).where(F.replace("value", F.lit('"'), F.lit("")) != ",".join(schema.names))
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    parsed, again = (F.from_csv("value", _ddl(_with_line(x)), CSV_OPTIONS) for x in (schema, texts))
    return _with_reasons(lines, parsed, schema, F.when(again[LINE].isNotNull(), "bad_length").otherwise("bad_number"))


def split_faulty(rows: DataFrame, quarantine: str) -> DataFrame:
    """The sound rows of a reader above; faulty lines are written to the new table ``quarantine`` with their reason."""
    rows.where("reason is not null").select("line", "reason").write.mode("errorifexists").parquet(quarantine)
    return rows.where("reason is null").drop("reason", "line")
