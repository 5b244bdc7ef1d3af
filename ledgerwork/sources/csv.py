"""CSV feeds in, report CSV out.

Feeds are headed, delimited text. They are always read as text (no type
inference, so a currency code 036 keeps its zero and the text NA stays
text), with header names matched case-insensitively, fields never trimmed
and only an empty field read as NULL; typing is then done by schema.

Files may be UTF-8 or in a Windows code page (1251, or 1252 as older loads
assumed). The choice is made per file, by checking that every line of the file
is valid UTF-8 (a distributed scan of the raw lines, grouped by file). Files in
a code page are read as ISO-8859-1, which keeps each byte as one character, and
re-decoded with a fixed translation of the upper 128 characters, headers included.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, StructType

from ledgerwork.functions.text import CODE_PAGES, from_latin1, name_from_latin1
from ledgerwork.sources.records import SPLITTABLE, STITCHED, UNCLEAR, stitched_records, ways_to_read

UTF8, CP1251 = "utf-8", "cp1251"


# Fields are never trimmed, and only an empty one reads as NULL.
FIELDS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": "", "mode": "FAILFAST"}


def _reader(spark: SparkSession, sep: str, encoding: str, multiline: bool):
    return spark.read.options(**FIELDS).option("header", True).option("sep", sep).option("encoding", encoding).option("inferSchema", False).option("multiLine", multiline)


def _read_stitched(spark: SparkSession, path: str, sep: str, encoding: str) -> DataFrame:
    """One file whose quoted line breaks are found by section, so that many tasks read it."""
    names = _reader(spark, sep, encoding, True).csv(path).columns
    records = stitched_records(spark, [path], sep)
    text = F.col("record") if encoding == "ISO-8859-1" else F.decode(F.encode("record", "ISO-8859-1"), encoding)
    fields = F.from_csv(text, ", ".join(f"c{i} string" for i in range(len(names))), {**FIELDS, "sep": sep, "multiLine": "true"})
    return records.select(fields.alias("r")).select("r.*").toDF(*names)


def read_text_csv(spark: SparkSession, paths: str | Sequence[str], sep: str = ";", encoding: str = UTF8) -> DataFrame:
    """Rows of headed CSV files, every field as text, header names lower-cased.

    Quoted fields may hold line breaks. Large files are read by many tasks, unless
    they have quotes at odd places (see records.ways_to_read). Columns of several
    files are matched by name.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    charset = "ISO-8859-1" if encoding in CODE_PAGES else "UTF-8"
    ways = ways_to_read(spark, paths, sep)
    parts = [_reader(spark, sep, charset, way == UNCLEAR).csv(ways[way]) for way in (SPLITTABLE, UNCLEAR) if ways[way]]
    parts += [_read_stitched(spark, path, sep, charset) for path in ways[STITCHED]]
    named = []
    for df in parts or [_reader(spark, sep, charset, True).csv(paths)]:
        if encoding in CODE_PAGES:
            df = df.select(*[from_latin1(F.col(f"`{c}`"), encoding).alias(name_from_latin1(c, encoding)) for c in df.columns])
        named.append(df.toDF(*[c.strip().lower() for c in df.columns]))
    return reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), named)


def cast_by_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Text columns cast to the schema's types, in the schema's order.

    Columns are matched by lower-cased name; a text that does not fit its
    type fails the read (ANSI casts) rather than turning silently into NULL.
    """
    cols = []
    for f in schema.fields:
        c = F.col(f.name.lower())
        if isinstance(f.dataType, DateType):
            cols.append(F.to_date(c).alias(f.name))
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_feed_csv(spark: SparkSession, paths: str | Sequence[str], schema: StructType, sep: str = ";", encoding: str = UTF8) -> DataFrame:
    """A CSV feed typed by schema, without type inference."""
    return cast_by_schema(read_text_csv(spark, paths, sep, encoding), schema)


def detect_encodings(spark: SparkSession, paths: str | Sequence[str], fallback: str = CP1251) -> dict[str, str]:
    """File path -> 'utf-8' if every byte of the file is valid UTF-8, else the fallback.

    One distributed pass over the raw lines; only one row per file returns.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines = spark.read.text(paths).select("value", F.col("_metadata.file_path").alias("file_path"))
    verdict = lines.groupBy("file_path").agg(F.bool_and(F.is_valid_utf8("value")).alias("utf8"))
    # Spark gives a file's path as a URL.
    return {unquote(r["file_path"]): (UTF8 if r["utf8"] else fallback) for r in verdict.collect()}


def read_feed_any_encoding(spark: SparkSession, paths: str | Sequence[str], sep: str = ";", fallback: str = CP1251) -> DataFrame:
    """Rows of CSV files that are each UTF-8 or in the fallback code page (cp1251 or cp1252), as text.

    Adds ``file_encoding`` naming the choice made for each row's file.
    """
    if fallback not in CODE_PAGES:
        raise ValueError(f"the fallback is one of {CODE_PAGES}")
    by_file = detect_encodings(spark, paths, fallback)
    parts = []
    for enc in (UTF8, fallback):
        files = sorted(p for p, e in by_file.items() if e == enc)
        if files:
            parts.append(read_text_csv(spark, files, sep, enc).withColumn("file_encoding", F.lit(enc)))
    if not parts:
        raise ValueError("no feed files found")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def to_text(df: DataFrame) -> DataFrame:
    """Every column as text for export: ISO dates, plain decimals."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, DateType):
            cols.append(F.date_format(c, "yyyy-MM-dd").alias(f.name))
        elif isinstance(f.dataType, DecimalType):
            cols.append(c.cast("string").alias(f.name))
        else:
            cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)


def write_report_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write a small report as one headed CSV file in folder ``path``.

    ',' delimiter, '"' quotes doubled inside fields, NULL as an empty field,
    no trimming. One file, so use only for report-sized data.
    """
    (
        to_text(df)
        .coalesce(1)
        .write.mode("errorifexists")
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_report_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """A report CSV read back with every field as text, empty fields as NULL."""
    return _reader(spark, sep, "UTF-8", True).csv(path)
