"""Readers of headed comma-separated text whose columns are known only from the header.

Quoted fields may hold commas and doubled quotes. Labels are taken from the header
exactly as written, so labels that differ only in case stay apart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# What an unquoted blank field reads as; a quoted empty field stays empty text.
BLANK = "\x00"
FORMAT = {"quote": '"', "escape": '"', "nullValue": BLANK, "maxColumns": 1 << 20, "recursiveFileLookup": True}


def header_labels(spark: SparkSession, path: str) -> list[str]:
    """The labels in the first line of a headed text file or folder; a byte-order mark is dropped, a blank label is empty."""
    first = spark.read.options(**FORMAT).csv(path).first()
    if first is None:
        raise ValueError(f"{path}: no header line")
    return [(label or "").removeprefix("﻿").strip('"') if k == 0 else label or "" for k, label in enumerate(first)]


# One field of a record, as written: quoted up to the next comma or the end, or else plain.
QUOTED = r'^"[^"]*+(?:""[^"]*+)*+"\z'
FIELD = r'("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'
# Reads a line as one field: neither the separator nor the quote occurs in text.
WHOLE_LINE = {"sep": "\x00\x01\x00", "quote": "", "nullValue": BLANK, "recursiveFileLookup": True}


def _unquoted(field: Column) -> Column:
    """The text of a field; an unquoted blank one is null."""
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"') & field.rlike(QUOTED), inner).when(field != "", field)


def _split(record: Column) -> Column:
    """The fields of a comma-separated record."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",{FIELD}"), F.lit(1)), _unquoted)


@dataclass
class WideText:
    """A wide text table: the labels of its cell columns, and its rows as ``key`` and ``cells`` (texts in order of the labels)."""

    labels: list[str]
    rows: DataFrame

    def columns(self, name: str) -> DataFrame:
        """The labels as rows (``place``, from 0, and ``name``), to join with the places that ``posexplode`` gives the cells."""
        return self.rows.sparkSession.createDataFrame([*enumerate(self.labels)], f"place int, {name} string")


def read_wide(spark: SparkSession, path: str, missing: str = "NA") -> WideText:
    """Open a headed text file, or a folder of files with the same header, whose first column is the key of each row.

    A blank cell, or one that reads ``missing``, is null, as are those that a short
    line lacks. However many columns there are, a line is read as one text and split
    into one array, so plans stay small.
    """
    line = F.col("line")
    first = spark.read.schema("line string").options(**WHOLE_LINE).csv(path).select(_split(line)).first()
    if first is None:
        raise ValueError(f"{path}: no header line")
    labels = [label or "" for label in first[0][1:]]
    lines = spark.read.schema("line string").options(header=True, **WHOLE_LINE).csv(path)
    key = F.regexp_extract(line, f"^{FIELD}", 1)
    rest = F.substring(line, F.length(key) + 2, F.length(line))
    plain = F.transform(F.split(rest, ","), lambda x: F.when(~x.isin("", missing), x))
    cells = F.when(rest.contains('"'), F.transform(_split(rest), lambda x: F.nullif(x, F.lit(missing)))).otherwise(plain)
    lacking = F.array_repeat(F.lit(None).cast("string"), F.lit(len(labels)) - F.size("cells"))
    rows = lines.select(_unquoted(key).alias("key"), cells.alias("cells"))
    whole = F.when(F.size("cells") == len(labels), F.col("cells")).otherwise(F.slice(F.concat("cells", lacking), 1, len(labels)))
    return WideText(labels, rows.select("key", whole.alias("cells")))


def _quoted(fields: Column) -> Column:
    return F.array_join(F.transform(fields, lambda x: F.concat(F.lit('"'), F.replace(x, F.lit('"'), F.lit('""')), F.lit('"'))), ",", "")


def read_deliveries(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read text files that share column names, but not the order of their columns.

    A record belongs to the columns that the header of its own file names. It is
    broken if it has more or fewer fields than the header, or a value that doesn't
    fit its column's type; a blank field is null, not a fault. All records of a file
    whose header doesn't name exactly the columns of ``schema`` are broken.

    Returns the columns of ``schema``, file, and record: the whole text of a broken
    record, whose columns are null, and null for a good one. Text may hold line
    breaks, so a file is read by one task. Times without an offset are read in the
    session time zone.
    """
    names = schema.names
    fields = [f"c{k}" for k in range(len(names))]
    text = StructType([StructField(c, StringType()) for c in [*fields, "torn"]])
    raw = (
        spark.read.schema(text).options(multiLine=True, columnNameOfCorruptRecord="torn", **FORMAT).csv(path)
        .select(F.col("_metadata.file_path").alias("file"), F.array(*fields).alias("fields"), "torn")
        .withColumn("is_header", F.col("torn").isNull() & (F.array_sort("fields") == F.array_sort(F.lit(names))))
    )
    # One row for each file; a repeated header line inside a file is no record either.
    headers = raw.where("is_header").groupBy("file").agg(F.first("fields").alias("header"))
    records = raw.where("not is_header").join(headers, "file", "left")
    named = records.select("*", *(F.get("fields", F.array_position("header", n) - 1).alias(f"text_{k}") for k, n in enumerate(names)))
    typed = named.select("*", *(F.col(f"text_{k}").try_cast(f.dataType).alias(f"value_{k}") for k, f in enumerate(schema)))
    misfit = F.lit(False)
    for k in range(len(names)):
        misfit = misfit | (F.col(f"text_{k}").isNotNull() & F.col(f"value_{k}").isNull())
    broken = F.col("torn").isNotNull() | F.col("header").isNull() | misfit
    record = F.when(broken, F.coalesce(F.rtrim("torn", F.lit("\r\n")), _quoted(F.col("fields"))))
    marked = typed.withColumn("record", record)
    good = F.col("record").isNull()
    return marked.select(*(F.when(good, F.col(f"value_{k}")).alias(n) for k, n in enumerate(names)), "file", "record")
