"""Cheap monitoring of the posting feed: activity, amount sizes and late days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwork.functions.dates import parse_date
from ledgerwork.plans.turnover import posting_legs
from ledgerwork.schemas import DAY_FIRST, MONEY

# Relative standard deviation of the distinct-count sketch. At 1% the 5%
# error bound is five standard deviations away.
ACTIVE_ACCOUNTS_RSD = 0.01
# Rank accuracy of the quantile sketch: relative rank error 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Rows per chunk of arrival order in the late-posting scan.
ARRIVAL_CHUNK = 1 << 14


def active_accounts_approx(postings: DataFrame, rsd: float = ACTIVE_ACCOUNTS_RSD) -> DataFrame:
    """Estimated distinct accounts (debit or credit) per posting day, from a HyperLogLog++ sketch."""
    legs = posting_legs(postings)
    return legs.groupBy("oper_date").agg(F.approx_count_distinct("account_rk", rsd).cast("double").alias("approx_accounts"))


def posting_amount_quantiles(postings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per month with postings: exact count of debit amounts and approximate 50th, 90th and 99th percentiles."""
    month = F.trunc("oper_date", "month").alias("month_start")
    amounts = postings.select(month, "debet_amount")
    q = F.percentile_approx("debet_amount", [0.5, 0.9, 0.99], accuracy)
    agg = amounts.groupBy("month_start").agg(F.count("debet_amount").alias("n"), q.alias("q"))
    return agg.select(
        "month_start",
        "n",
        F.col("q")[0].cast(MONEY).alias("p50"),
        F.col("q")[1].cast(MONEY).alias("p90"),
        F.col("q")[2].cast(MONEY).alias("p99"),
    )


def late_posting_days(positioned_feed: DataFrame, chunk: int = ARRIVAL_CHUNK) -> DataFrame:
    """Business days that received postings after a later day had already arrived.

    ``positioned_feed`` is the raw posting feed with its arrival order
    (file_path, row_index). A posting is late when some posting that arrived
    before it carries a later date; its day, and every day after it, must be
    restated. The running maximum date over arrival order is computed as a
    distributed prefix scan: a maximum per chunk of arrival order, then running maxima
    over the files and over the chunks of each file. Only where a chunk brings a later
    date than all before it is a running maximum needed inside it. That happens once
    for each date at most, so few postings are ever shuffled or sorted.

    One row per late day: late_rows (late postings dated that day),
    first_late_file / first_late_row (arrival position of the first of them)
    and latest_seen (the latest date that had arrived before it).
    """
    day = parse_date("oper_date", DAY_FIRST)
    rows = positioned_feed.where(
        F.col("debet_account_rk").isNotNull() & F.col("credit_account_rk").isNotNull()
    ).select(
        day.alias("oper_date"),
        "file_path",
        "row_index",
        F.floor(F.col("row_index") / chunk).alias("chunk"),
    ).where(F.col("oper_date").isNotNull())
    chunks = rows.groupBy("file_path", "chunk").agg(F.max("oper_date").alias("chunk_max"))
    # One row per file.
    earlier_files = Window.orderBy("file_path").rowsBetween(Window.unboundedPreceding, -1)
    files = chunks.groupBy("file_path").agg(F.max("chunk_max").alias("file_max")).select("file_path", F.max("file_max").over(earlier_files).alias("before_file"))
    earlier_chunks = Window.partitionBy("file_path").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = chunks.join(files, "file_path").select("file_path", "chunk", "chunk_max", F.greatest("before_file", F.max("chunk_max").over(earlier_chunks)).alias("before_chunk"))
    inside = Window.partitionBy("file_path", "chunk").orderBy("row_index").rowsBetween(Window.unboundedPreceding, -1)
    # One row per chunk.
    placed = rows.join(F.broadcast(prefix), ["file_path", "chunk"])
    rises = F.col("before_chunk").isNull() | (F.col("chunk_max") > F.col("before_chunk"))
    seen = lambda latest: ["oper_date", "file_path", "row_index", latest.alias("latest_seen")]
    level = placed.where(~rises).select(*seen(F.col("before_chunk")))
    scanned = level.unionByName(placed.where(rises).select(*seen(F.greatest("before_chunk", F.max("oper_date").over(inside)))))
    late = scanned.where(F.col("oper_date") < F.col("latest_seen"))
    return late.groupBy("oper_date").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.min_by(F.struct("file_path", "row_index"), F.struct("file_path", "row_index")).alias("_first"),
        F.max("latest_seen").alias("latest_seen"),
    ).select(
        "oper_date",
        "late_rows",
        F.col("_first.file_path").alias("first_late_file"),
        F.col("_first.row_index").alias("first_late_row"),
        "latest_seen",
    )
