"""The loan holiday mart and the checks on its raw sources.

Raw deal, holiday and product tables are appended file by file, so repeats
are expected. The mart deduplicates deals only (over their twelve columns,
after reading every text date as the ISO date in its first ten characters),
then joins holidays on (deal, effective-from date) and products on
(product, the deal's effective-from date): equal dates, not an as-of match.
Several holidays or product names for one deal version multiply its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwork.functions.dates import iso_prefix_date
from ledgerwork.functions.money import to_money
from ledgerwork.schemas import LOAN_HOLIDAY_INFO

DEAL_DATES = ("deal_start_date", "effective_from_date", "effective_to_date")
HOLIDAY_DATES = (
    "loan_holiday_start_date",
    "loan_holiday_finish_date",
    "loan_holiday_fact_finish_date",
    "loan_holiday_last_possible_date",
    "effective_from_date",
    "effective_to_date",
)


def _dated(df: DataFrame, date_cols) -> DataFrame:
    return df.select(*[iso_prefix_date(c).alias(c) if c in date_cols else F.col(c) for c in df.columns])


def distinct_deals(deal_info: DataFrame) -> DataFrame:
    """Deal versions without their exact repeats; sums are rounded only afterwards."""
    return _dated(deal_info, DEAL_DATES).distinct().withColumn("deal_sum", to_money("deal_sum"))


def _matched(deal_info: DataFrame, loan_holiday: DataFrame, product_info: DataFrame) -> DataFrame:
    """Distinct deal versions (d) with their holidays (h) and products (p), if any."""
    deals = distinct_deals(deal_info).alias("d")
    holidays = _dated(loan_holiday, HOLIDAY_DATES).alias("h")
    products = _dated(product_info, ("effective_from_date", "effective_to_date")).alias("p")
    return deals.join(
        holidays,
        (F.col("d.deal_rk") == F.col("h.deal_rk")) & (F.col("d.effective_from_date") == F.col("h.effective_from_date")),
        "left",
    ).join(
        products,
        (F.col("d.product_rk") == F.col("p.product_rk")) & (F.col("d.effective_from_date") == F.col("p.effective_from_date")),
        "left",
    )


def rows_by_period(deal_info: DataFrame, loan_holiday: DataFrame, product_info: DataFrame) -> DataFrame:
    """How many rows the mart has for the deals of each effective-from date, and how many of them name a product."""
    period = F.col("d.effective_from_date").alias("effective_from_date")
    return _matched(deal_info, loan_holiday, product_info).groupBy(period).agg(F.count(F.lit(1)).alias("rows"), F.count("p.product_name").alias("named"))


def loan_holiday_mart(deal_info: DataFrame, loan_holiday: DataFrame, product_info: DataFrame) -> DataFrame:
    """One row per distinct deal version x matching holiday x matching product."""
    out = _matched(deal_info, loan_holiday, product_info).select(
        F.col("d.deal_rk").alias("deal_rk"),
        F.col("h.effective_from_date").alias("effective_from_date"),
        F.col("h.effective_to_date").alias("effective_to_date"),
        F.col("d.agreement_rk").alias("agreement_rk"),
        F.col("d.client_rk").alias("client_rk"),
        F.col("d.department_rk").alias("department_rk"),
        F.col("d.product_rk").alias("product_rk"),
        F.col("p.product_name").alias("product_name"),
        F.col("d.deal_type_cd").alias("deal_type_cd"),
        F.col("d.deal_start_date").alias("deal_start_date"),
        F.col("d.deal_name").alias("deal_name"),
        F.col("d.deal_num").alias("deal_number"),
        F.col("d.deal_sum").alias("deal_sum"),
        F.col("h.loan_holiday_type_cd").alias("loan_holiday_type_cd"),
        F.col("h.loan_holiday_start_date").alias("loan_holiday_start_date"),
        F.col("h.loan_holiday_finish_date").alias("loan_holiday_finish_date"),
        F.col("h.loan_holiday_fact_finish_date").alias("loan_holiday_fact_finish_date"),
        F.col("h.loan_holiday_finish_flg").alias("loan_holiday_finish_flg"),
        F.col("h.loan_holiday_last_possible_date").alias("loan_holiday_last_possible_date"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in LOAN_HOLIDAY_INFO.fields])


def _first_days(year: int, first: str, last: str) -> Column:
    """The first days of the year's months from the date in one column to that in another, a row each."""
    months = F.sequence(F.lit(f"{year}-01-01").cast("date"), F.lit(f"{year}-12-01").cast("date"), F.expr("INTERVAL 1 MONTH"))
    return F.explode(F.filter(months, lambda m: m.between(F.col(first), F.col(last)))).alias("month_start")


def largest_borrowers(deal_info: DataFrame, clients: DataFrame, year: int = 2023, most: int = 20) -> DataFrame:
    """The clients with the largest deal sums on the first day of each month, and their share of the loan book.

    ``clients`` has one row per client and effective-from date. Ranks beyond
    ``most`` are dropped in each task before clients are compared across tasks.
    """
    deals = distinct_deals(deal_info).select("client_rk", "deal_rk", "deal_sum", _first_days(year, "effective_from_date", "effective_to_date"))
    # Per deal first, so that counting distinct deals needs no list of them per client.
    per_deal = deals.groupBy("month_start", "client_rk", "deal_rk").agg(F.sum("deal_sum").alias("deal_sum"))
    per_client = per_deal.groupBy("month_start", "client_rk").agg(F.count("deal_rk").alias("deal_count"), F.sum("deal_sum").alias("deal_sum"))
    book = per_client.groupBy("month_start").agg(F.sum("deal_sum").alias("book"))
    first = Window.partitionBy("month_start").orderBy(F.desc("deal_sum"), "client_rk")
    top = per_client.withColumn("rank_no", F.row_number().over(first)).where(F.col("rank_no") <= most).join(book, "month_start")
    versions = clients.select("client_rk", F.struct("effective_from_date", "client_name", "client_type_cd").alias("version"), "effective_to_date")
    in_force = F.col("month_start").between(F.col("version.effective_from_date"), F.col("effective_to_date"))
    named = top.join(versions, "client_rk", "left").groupBy("month_start", "rank_no", "client_rk", "deal_count", "deal_sum", "book").agg(F.max(F.when(in_force, F.col("version"))).alias("version"))
    share = F.when(F.col("book") != 0, F.col("deal_sum").cast("double") / F.col("book").cast("double"))
    return named.select("month_start", "rank_no", "client_rk", "version.client_name", "version.client_type_cd", "deal_count", to_money("deal_sum").alias("deal_sum"), share.alias("book_share"))


def loan_holiday_exposure(deal_info: DataFrame, loan_holiday: DataFrame, year: int = 2023) -> DataFrame:
    """Deals and sums in force per product on the first day of each month, in total and on payment holiday.

    A deal version is on holiday on a day that any holiday of its deal and
    effective-from date covers; the actual finish counts before the planned one.
    """
    deals = distinct_deals(deal_info).select("deal_rk", "product_rk", "deal_sum", "effective_from_date", _first_days(year, "effective_from_date", "effective_to_date"))
    ends = F.coalesce("loan_holiday_fact_finish_date", "loan_holiday_finish_date")
    holidays = (
        _dated(loan_holiday, HOLIDAY_DATES)
        .withColumn("holiday_end", ends)
        .select("deal_rk", "effective_from_date", _first_days(year, "loan_holiday_start_date", "holiday_end"))
        .distinct()
        .withColumn("on_holiday", F.lit(True))
    )
    resting = F.when(F.col("on_holiday"), F.col("deal_sum"))
    # Per deal first, so that counting distinct deals needs no list of them per product.
    per_deal = (
        deals.join(holidays, ["deal_rk", "effective_from_date", "month_start"], "left")
        .groupBy("month_start", "product_rk", "deal_rk")
        .agg(F.sum("deal_sum").alias("deal_sum"), F.sum(resting).alias("holiday_sum"), F.max("on_holiday").alias("on_holiday"))
    )
    return per_deal.groupBy("month_start", "product_rk").agg(
        F.count("deal_rk").alias("deal_count"),
        to_money(F.sum("deal_sum")).alias("deal_sum"),
        F.count("on_holiday").alias("holiday_count"),
        to_money(F.coalesce(F.sum("holiday_sum"), F.lit(0))).alias("holiday_sum"),
    )


def effective_date_coverage(deal_info: DataFrame, loan_holiday: DataFrame, product_info: DataFrame, mart: DataFrame) -> DataFrame:
    """Rows per effective period and source, side by side, to spot missing loads.

    One row per distinct (effective_from_date, effective_to_date) found in
    any source (a pair with NULLs is its own row); each count is 0 where the
    source lacks the period.
    """
    def periods(df: DataFrame, name: str, parse: bool = True) -> DataFrame:
        f, t = F.col("effective_from_date"), F.col("effective_to_date")
        if parse:
            f, t = iso_prefix_date(f), iso_prefix_date(t)
        return df.select(f.alias("effective_from_date"), t.alias("effective_to_date"), F.lit(name).alias("source"))

    names = ["deal_info", "loan_holiday", "product_info", "mart"]
    tagged = (
        periods(deal_info, names[0])
        .unionByName(periods(loan_holiday, names[1]))
        .unionByName(periods(product_info, names[2]))
        .unionByName(periods(mart, names[3], parse=False))
    )
    pivot = tagged.groupBy("effective_from_date", "effective_to_date").pivot("source", names).count()
    return pivot.select(
        "effective_from_date",
        "effective_to_date",
        *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(f"{n}_rows") for n in names],
    )


def raw_duplicate_summary(df: DataFrame, table_name: str, key: list[str]) -> DataFrame:
    """Repeated rows and conflicting keys of one raw table, compared exactly as stored.

    One row: total_rows, distinct_rows, repeated_rows and conflicting_keys
    (keys with two or more distinct whole rows). A chain of aggregations,
    each combining partially before its shuffle: whole rows with their
    multiplicity, then keys with their distinct rows, then the totals.
    """
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_mult"))
    keys = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_distinct"), F.sum("_mult").alias("_rows"))
    totals = keys.agg(
        F.sum("_rows").alias("total_rows"),
        F.sum("_distinct").alias("distinct_rows"),
        F.count_if(F.col("_distinct") > 1).alias("conflicting_keys"),
    )
    return totals.select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.col("distinct_rows"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.coalesce(F.col("total_rows") - F.col("distinct_rows"), F.lit(0)).cast("bigint").alias("repeated_rows"),
        F.coalesce(F.col("conflicting_keys"), F.lit(0)).cast("bigint").alias("conflicting_keys"),
    )
