"""Records of large CSV files whose quoted fields hold line breaks.

A line says by itself only what it does to an open quote, not whether one is
open. So the quotes of each section of a file (the part that one task reads) are
counted first; added up in the order of sections, they tell each section whether
it begins inside a quoted field, and with which record. Every section then finds
its own record ends, and only records of several lines are put together.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SPLITTABLE, STITCHED, UNCLEAR = "splittable", "stitched", "unclear"


def _patterns(sep: str) -> tuple[str, str]:
    """Lines that start outside quotes: those that end a record, and those that end inside a quoted field.

    Fields are quoted whole, with quotes doubled inside, or do not start with a quote.
    """
    s = re.escape(sep)
    inside = '"(?:[^"]++|"")*+'
    field = f'(?:{inside}"|[^"{s}\\r][^{s}\\r]*+|)'
    return f"^{field}(?:{s}{field})*+\\r?\\z", f"^(?:{field}{s})*+{inside}\\z"


def _sound(line: Column, sep: str) -> Column:
    """Whether a line that starts outside quotes can be read in one way only."""
    whole, opening = _patterns(sep)
    return F.when(_quotes(line) % 2 == 0, line.rlike(whole)).otherwise(line.rlike(opening))


def _quotes(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))


def _lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """All lines, each byte as one character, with their file, section and order; carriage returns stay."""
    return spark.read.text(list(paths), lineSep="\n").select(
        F.decode(F.col("value").cast("binary"), "ISO-8859-1").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("section"),
        F.monotonically_increasing_id().alias("at"),
    )


def _with_counts(lines: DataFrame, sep: str) -> DataFrame:
    """What each line does to quotes and records, and what its section did before it.

    before counts the quotes ahead of the line; begun0 and begun1 the records begun
    up to it if the section starts outside or inside quotes; sound0 and sound1 tell
    whether the line can be read if it does so itself.
    """
    line = F.col("line")
    in_order = Window.partitionBy("file", "section").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    counted = lines.select(
        "*",
        _quotes(line).alias("quotes"),
        line.isin("", "\r").alias("blank"),
        _sound(line, sep).alias("sound0"),
        _sound(F.concat(F.lit('"'), line), sep).alias("sound1"),
    ).withColumn("before", F.sum("quotes").over(in_order) - F.col("quotes"))
    begins = lambda state: (((F.col("before") + state) % 2 == 0) & ~F.col("blank")).cast("long")
    return counted.select("*", *(F.sum(begins(state)).over(in_order).alias(f"begun{state}") for state in (0, 1)))


def _sections(counted: DataFrame) -> DataFrame:
    """Per section: whether it starts inside quotes, the records begun before it, and whether its lines are sound."""
    even = F.col("before") % 2 == 0
    each = counted.groupBy("file", "section").agg(
        F.sum("quotes").alias("quotes"),
        *(F.max(f"begun{state}").alias(f"begun{state}") for state in (0, 1)),
        F.bool_and(F.when(even, F.col("sound0")).otherwise(F.col("sound1"))).alias("sound0"),
        F.bool_and(F.when(even, F.col("sound1")).otherwise(F.col("sound0"))).alias("sound1"),
    )
    earlier = Window.partitionBy("file").orderBy("section").rowsBetween(Window.unboundedPreceding, -1)
    placed = each.withColumn("inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
    chosen = lambda name: F.when(F.col("inside") == 0, F.col(f"{name}0")).otherwise(F.col(f"{name}1"))
    return placed.withColumn("begun", chosen("begun")).select(
        "file", "section", "inside", F.coalesce(F.sum("begun").over(earlier), F.lit(0)).alias("earlier"), chosen("sound").alias("sound")
    )


def ways_to_read(spark: SparkSession, paths: Sequence[str], sep: str) -> dict[str, list[str]]:
    """The files by the way their records can be found.

    splittable: every line is a record. stitched: records end where quotes are
    closed. unclear: there are quotes at odd places, such as one inside an
    unquoted field, or lines that end in different ways, and only a parser that
    reads from the start can tell.
    """
    line = F.col("line")
    returned = line.endswith("\r")
    ends_alike = F.bool_and(F.instr(line, "\r").isin(0, F.length(line))) & (
        ~F.bool_or(returned) | (F.count_if(~returned) == F.max_by((~returned).cast("long"), F.struct("section", "at")))
    )
    seen = _lines(spark, paths).groupBy("file").agg(F.bool_and(line.rlike(_patterns(sep)[0])).alias("whole"), ends_alike.alias("alike")).collect()
    ways = {SPLITTABLE: [], STITCHED: [], UNCLEAR: []}
    broken = []
    for r in seen:
        (broken if r["alike"] and not r["whole"] else ways[SPLITTABLE if r["alike"] else UNCLEAR]).append(unquote(r["file"]))
    if broken:
        for r in _sections(_with_counts(_lines(spark, broken), sep)).groupBy("file").agg(F.bool_and("sound").alias("sound")).collect():
            ways[STITCHED if r["sound"] else UNCLEAR].append(unquote(r["file"]))
    return {way: sorted(files) for way, files in ways.items()}


def stitched_records(spark: SparkSession, paths: Sequence[str], sep: str) -> DataFrame:
    """record: the text of every record after the header, each byte as one character.

    For files that ways_to_read() calls stitched. Line breaks inside it are single
    line feeds, as Spark's CSV reader gives them.
    """
    counted = _with_counts(_lines(spark, paths), sep)
    before = F.col("before") + F.col("inside")
    placed = counted.join(_sections(counted), ["file", "section"]).select(
        "file", "section", "at", "blank",
        F.rtrim("line", F.lit("\r")).alias("line"),
        ((before % 2 == 0) & (F.col("quotes") % 2 == 0)).alias("alone"),
        (F.col("earlier") + F.when(F.col("inside") == 0, F.col("begun0")).otherwise(F.col("begun1"))).alias("number"),
    )
    records = placed.where("number > 1")
    parts = records.where("not alone").groupBy("file", "number").agg(F.sort_array(F.collect_list(F.struct("section", "at", "line"))).alias("parts"))
    return records.where("alone and not blank").select(F.col("line").alias("record")).unionAll(parts.select(F.array_join("parts.line", "\n")))
