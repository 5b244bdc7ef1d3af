"""Runnable jobs of the ledger warehouse.

A ``Ledger`` ties a folder of incoming feeds to a warehouse. Detail tables
are loaded on first use (typed, keyed, quarantined rows kept aside) and the
marts are built from the stored tables, so every job reads materialized
tables rather than recomputing its inputs. Each mart run is audited with its
real start and end time.

The module-level functions are the entry points: each takes a Spark session
and a feeds folder, runs one job and returns its result as a DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwork.operators.merge import assert_unique_key
from ledgerwork.operators.rates import RateLookup, rate_calendar
from ledgerwork.plans import balance as balance_plan
from ledgerwork.plans import continuity, loans, monitoring, quality, reconcile, statement
from ledgerwork.plans import form101 as report
from ledgerwork.plans import turnover as turnover_plan
from ledgerwork.plans.loads import ALL_LOADS, DETAIL_LOADS, LoadResult
from ledgerwork.schemas import LEDGER_FED, RELOAD_TABLES, TABLES, TableSpec
from ledgerwork.sources.csv import read_feed_any_encoding, read_report_csv, write_report_csv
from ledgerwork.sources.feeds import Feeds
from ledgerwork.warehouse import Warehouse

# The ledger span of the feeds: opening snapshot date and last business day.
SEED = dt.date(2017, 12, 31)
SPAN_START = dt.date(2018, 1, 1)
SPAN_END = dt.date(2018, 6, 30)
# Report arguments (first day after each month) for January to June.
REPORT_ARGS = tuple(dt.date(2018, m, 1) for m in range(2, 8))

DAY = dt.timedelta(days=1)


def days_between(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


class Ledger:
    """A feeds folder and the warehouse the jobs write to."""

    _shared: dict[tuple[str, str], tuple[tuple, "Ledger"]] = {}

    def __init__(self, spark: SparkSession, feeds_dir: str, warehouse: Warehouse | None = None, seed: dt.date = SEED, span_end: dt.date = SPAN_END):
        self.spark = spark
        self.feeds = Feeds(spark, feeds_dir)
        self.wh = warehouse or Warehouse.fresh(spark)
        self.seed = seed
        self.span_end = span_end
        self._memo: dict[str, object] = {}
        # Another ledger whose loaded detail tables this one reads instead of
        # loading its own (marts stay separate).
        self.detail: Ledger | None = None

    @classmethod
    def shared(cls, spark: SparkSession, feeds_dir: str) -> "Ledger":
        """One ledger per session and feeds folder, for jobs that only read.

        A folder whose files have changed since gets a new one, so no job
        returns results of earlier feeds.

        Its tables and marts are built once, on first use, and never
        rewritten, so a DataFrame one job returns stays readable while
        others run. Jobs that rewrite mart days use a ledger of their own.
        """
        key = (spark.sparkContext.applicationId, feeds_dir)
        state = Feeds(spark, feeds_dir).state()
        if key not in cls._shared or cls._shared[key][0] != state:
            cls._shared[key] = state, cls(spark, feeds_dir)
        return cls._shared[key][1]

    # ------------------------------------------------------------- loads
    def run_load(self, feed: str, source: DataFrame | None = None) -> LoadResult:
        """Load one detail feed into its table: typed rows merged, rejects quarantined."""
        prepare, table = ALL_LOADS[feed]
        res = prepare(source if source is not None else self.feeds.read(feed))
        spec = self.wh.spec(table)
        if spec.key:
            self.wh.merge(table, res.rows, [c for c in spec.fed_columns or res.rows.columns if c not in spec.key])
        else:
            self.wh.replace(table, res.rows)
        self.wh.quarantine(feed, res.rejected)
        self._memo.clear()
        return res

    def table(self, feed: str) -> DataFrame:
        """The loaded table of a detail feed, loading it on first use.

        The DataFrame is kept for the ledger's later jobs (its file listing
        is done once) until a load or rewrite of a detail table replaces it.
        """
        if self.detail is not None:
            return self.detail.table(feed)
        key = f"table:{feed}"
        if key not in self._memo:
            _, table = DETAIL_LOADS[feed]
            if not self.wh.exists(table):
                self.run_load(feed)
            self._memo[key] = self.wh.read(table)
        return self._memo[key]

    def replace_table(self, name: str, df: DataFrame) -> None:
        """Rewrite a detail table as a new version; later jobs see the new rows."""
        self.wh.replace(name, df)
        self._memo.clear()

    def postings(self) -> DataFrame:
        return self.table("postings")

    def balances(self) -> DataFrame:
        return self.table("balances")

    def accounts(self) -> DataFrame:
        return self.table("accounts")

    def rates(self) -> DataFrame:
        return self.table("rates")

    def ledger(self) -> DataFrame:
        return self.table("ledger_accounts")

    def rate_lookup(self) -> RateLookup:
        if self.detail is not None:
            return self.detail.rate_lookup()
        if "rates" not in self._memo:
            self._memo["rates"] = RateLookup(self.rates())
        return self._memo["rates"]

    def currency_ranges(self) -> DataFrame:
        if self.detail is not None:
            return self.detail.currency_ranges()
        if "ranges" not in self._memo:
            self._memo["ranges"] = turnover_plan.currency_ranges(self.accounts())
        return self._memo["ranges"]

    def land(self, feed: str, raw: DataFrame) -> LoadResult:
        """Replace a feed's stage table with the rows as they arrived, and load them from there."""
        stage = f"stage_{feed}"
        self.wh.register(TableSpec(stage, raw.schema, ()))
        self.wh.replace(stage, raw)
        return self.run_load(feed, self.wh.read(stage))

    def load_detail_layer(self) -> DataFrame:
        """Land the five detail feeds in stage tables, load them, log start and end."""
        start = self.wh.clock()
        self.wh.log_event(start, start, "load_detail_layer start")
        counts = []
        for feed, (_, table) in DETAIL_LOADS.items():
            res = self.land(feed, self.feeds.read(feed))
            counts.append((table, self.wh.read(table).count(), res.rejected.count()))
        self.wh.log_event(start, self.wh.clock(), "load_detail_layer end")
        return self.spark.createDataFrame(counts, "table_name string, loaded_rows bigint, quarantined_rows bigint")

    def load_csv_feeds(self, files: Mapping[str, str | Sequence[str]]) -> None:
        """Land and load feeds that arrive as CSV files, each UTF-8 or Windows-1251; log start and end.

        ``files`` maps feed names to their files; every field is read as text
        and typed by the load's own rules, as for any other delivery.
        """
        start = self.wh.clock()
        self.wh.log_event(start, start, "load_csv_feeds start")
        for feed, paths in files.items():
            self.land(feed, read_feed_any_encoding(self.spark, paths).drop("file_encoding"))
        self.wh.log_event(start, self.wh.clock(), "load_csv_feeds end")

    def detail_rows(self) -> DataFrame:
        """Every row of the six detail tables with its table's name; columns a table lacks are NULL."""
        parts = []
        for _, table in ALL_LOADS.values():
            spec = self.wh.spec(table)
            parts.append(self.wh.read(table).select(F.lit(table).alias("table_name"), *(spec.fed_columns or spec.columns)))
        return reduce(lambda rows, more: rows.unionByName(more, allowMissingColumns=True), parts)

    # ------------------------------------------------------------- turnover
    def posting_days(self) -> list[dt.date]:
        return sorted(r[0] for r in self.postings().select("oper_date").distinct().collect())

    def build_turnover(self, start: dt.date | None = None, end: dt.date | None = None) -> None:
        """Turnover for every posting day in [start, end], clearing covered days that have none."""
        days = [d for d in self.posting_days() if (start is None or d >= start) and (end is None or d <= end)]
        span = days_between(start or SPAN_START, end or self.span_end)
        label = f"turnover_backfill {start or (days[0] if days else SPAN_START)} {end or (days[-1] if days else self.span_end)}"
        with self.wh.audited(label):
            rows = turnover_plan.turnover(self.postings(), self.accounts(), self.rate_lookup(), start, end, ranges=self.currency_ranges(), by_day=True)
            self.wh.replace_slices("dm_account_turnover_f", rows, sorted(set(days) | set(span)), together=True)

    def daily_turnover(self, day: dt.date) -> None:
        """One day's turnover, from that day's postings alone; replaces that day only."""
        with self.wh.audited(f"log_dm_account_turnover_f {day.isoformat()}"):
            rows = turnover_plan.turnover(self.postings(), self.accounts(), self.rate_lookup(), day, day, ranges=self.currency_ranges())
            self.wh.replace_slices("dm_account_turnover_f", rows, [day])

    def restate_turnover_days(self, days: Sequence[dt.date]) -> None:
        """Recompute the turnover of the given days in one job; replaces exactly those days."""
        days = sorted(set(days))
        if not days:
            return
        with self.wh.audited(f"turnover_restate {days[0].isoformat()} {days[-1].isoformat()} {len(days)} days"):
            moved = self.postings().where(F.col("oper_date").isin(days))
            many = len(days) > 1
            rows = turnover_plan.turnover(moved, self.accounts(), self.rate_lookup(), ranges=self.currency_ranges(), by_day=many)
            self.wh.replace_slices("dm_account_turnover_f", rows, days, together=many)

    def turnover_mart(self) -> DataFrame:
        if not self.wh.exists("dm_account_turnover_f"):
            self.build_turnover()
        return self.wh.read("dm_account_turnover_f")

    def month_turnover(self, months: Sequence[dt.date]) -> DataFrame:
        """Stored turnover sums of the given months (their first days) per account.

        A month is added up only if its daily turnover was written since it last was.
        """
        days = {m: days_between(m, report.add_months(m, 1) - DAY) for m in months}
        known = self.wh.slices("account_turnover_month")
        last = self.wh.last_write
        stale = [m for m in months if m not in known or last("account_turnover_month", [m]) < last("dm_account_turnover_f", days[m])]
        if stale:
            mart = self.wh.read("dm_account_turnover_f").where(F.col("oper_date").isin([d for m in stale for d in days[m]]))
            self.wh.replace_slices("account_turnover_month", turnover_plan.month_sums(mart), stale)
        return self.wh.read("account_turnover_month")

    # ------------------------------------------------------------- balances
    def seed_balance(self, seed: dt.date | None = None) -> None:
        seed = seed or self.seed
        with self.wh.audited(f"log_dm_account_balance_f {seed.isoformat()}"):
            rows = balance_plan.opening_balance(self.balances(), self.rate_lookup(), seed)
            self.wh.replace_slices("dm_account_balance_f", rows, [seed])

    def build_balance(self, through: dt.date | None = None, turnover: DataFrame | None = None, mark: int | None = None) -> None:
        """The dense balance mart from the seed day through ``through``.

        ``turnover`` is used instead of the turnover mart; it may hold a day and account
        in several rows. ``mark`` is logged with the write (see ``Warehouse.last_mark``).
        """
        end = through or self.span_end
        turnover = self.turnover_mart() if turnover is None else turnover
        with self.wh.audited(f"balance_backfill {self.seed.isoformat()} {end.isoformat()}"):
            base = balance_plan.opening_balance(self.balances(), self.rate_lookup(), self.seed)
            rows = balance_plan.roll_forward(base, self.accounts(), turnover, self.seed, end, by_week=True)
            self.wh.replace_slices("dm_account_balance_f", rows, days_between(self.seed, end), mark, together=True)

    def restate_balance_from(self, day: dt.date, end: dt.date | None = None, label: str | None = None) -> None:
        """Recompute balance days [day, end] from the stored rows of day - 1."""
        end = end or self.span_end
        with self.wh.audited(label or f"log_dm_account_balance_f {day.isoformat()}"):
            base = self.wh.read_slice("dm_account_balance_f", day - DAY)
            moves = self.wh.read("dm_account_turnover_f").where(F.col("oper_date").between(F.lit(day), F.lit(end)))
            rows = balance_plan.roll_forward(base, self.accounts(), moves, day - DAY, end, include_base=False, by_week=True)
            self.wh.replace_slices("dm_account_balance_f", rows, days_between(day, end), together=True)

    def daily_balance(self, day: dt.date) -> None:
        """One day's balance rolled from the stored day before; replaces that day only."""
        with self.wh.audited(f"log_dm_account_balance_f {day.isoformat()}"):
            base = self.wh.read_slice("dm_account_balance_f", day - DAY)
            moves = self.wh.read_slice("dm_account_turnover_f", day)
            rows = balance_plan.roll_day(base, self.accounts(), moves, day)
            self.wh.replace_slices("dm_account_balance_f", rows, [day])

    def balance_mart(self) -> DataFrame:
        self.marts_through(self.span_end)
        return self.wh.read("dm_account_balance_f")

    def marts_through(self, day: dt.date) -> None:
        """Make both marts complete through ``day``, continuing from the first day they lack."""
        self.turnover_through(day)
        first = self.first_missing_day("dm_account_balance_f", self.seed, max(day, self.seed))
        if first == self.seed:
            self.seed_balance() if day <= self.seed else self.build_balance(day)
        elif first is not None:
            # Later days, if there are any, were rolled from a gap.
            end = max(day, *self.wh.slices("dm_account_balance_f"))
            self.restate_balance_from(first, end, f"balance_backfill {first.isoformat()} {end.isoformat()}")

    def turnover_through(self, day: dt.date) -> None:
        """Make the turnover mart complete through ``day``, continuing from the first day it lacks."""
        first = self.first_missing_day("dm_account_turnover_f", self.seed + DAY, day)
        if first is not None:
            self.build_turnover(first if self.wh.slices("dm_account_turnover_f") else None, day)

    def first_missing_day(self, mart: str, first: dt.date, last: dt.date) -> dt.date | None:
        """The first day of [first, last] that a daily mart was never run for."""
        done = self.wh.slices(mart)
        return next((d for d in days_between(first, last) if d not in done), None)

    def balance_as_written(self, days: Sequence[dt.date] | None = None) -> DataFrame:
        """Daily balances by the legacy rule, from the seed day through the span; of ``days`` alone if given."""
        base = balance_plan.opening_balance(self.balances(), self.rate_lookup(), self.seed)
        return balance_plan.roll_forward_as_written(base, self.accounts(), self.turnover_mart(), self.seed, self.span_end, days)

    def last_complete_balance_day(self, end: dt.date | None = None) -> dt.date | None:
        """The last day up to which every stored balance day holds all its accounts.

        Compares stored row counts per day with the number of accounts valid
        that day (the snapshot rows on the seed day); both lists are per day,
        so only day counts reach the driver.
        """
        end = end or self.span_end
        stored = {r[0]: r[1] for r in self.wh.read("dm_account_balance_f").groupBy("oper_date").count().collect()}
        expected = {r[0]: r[1] for r in balance_plan.expected_accounts_per_day(self.accounts(), self.seed + DAY, end).collect()}
        expected[self.seed] = self.balances().where(F.col("on_date") == F.lit(self.seed)).count()
        last = None
        for d in days_between(self.seed, end):
            if stored.get(d, 0) != expected.get(d, 0) or (d == self.seed and d not in stored):
                break
            last = d
        return last

    def resume_balance(self, end: dt.date | None = None) -> DataFrame:
        """Continue a stopped balance backfill from its last complete day."""
        end = end or self.span_end
        last = self.last_complete_balance_day(end)
        if last is None:
            self.seed_balance()
            last = self.seed
        if last < end:
            self.restate_balance_from(last + DAY, end, f"balance_backfill {(last + DAY).isoformat()} {end.isoformat()}")
        return self.wh.read("dm_account_balance_f")

    def restate_from(self, day: dt.date, end: dt.date | None = None) -> DataFrame:
        """A day's postings arrived late: replace its turnover, then balances from it on."""
        self.restate_days([day])
        self.marts_through(end or self.span_end)
        return self.wh.read("dm_account_balance_f")

    def restate_days(self, days: Sequence[dt.date]) -> None:
        """Postings of closed days changed: replace the turnover of those days, then correct the balances from the first one on.

        Balances are rolled again from the stored rows of the day before, which shuffles an
        account's turnover and not its rows of every later day.
        """
        if not days:
            return
        self.restate_turnover_days(days)
        first, end = max(min(days), self.seed + DAY), max(self.wh.slices("dm_account_balance_f"), default=self.seed)
        if first <= end:
            self.restate_balance_from(first, end, f"balance_restate {first.isoformat()} {end.isoformat()}")

    def carry_turnover(self, changes: DataFrame, first: dt.date, mark: int | None = None) -> None:
        """Add turnover that came in for closed days from ``first`` on to the stored balances of those and all later days.

        ``mark`` is logged with the write (see ``Warehouse.last_mark``).
        """
        first, end = max(first, self.seed + DAY), max(self.wh.slices("dm_account_balance_f"), default=self.seed)
        if first <= end:
            with self.wh.audited(f"balance_restate {first.isoformat()} {end.isoformat()}"):
                rows = balance_plan.carry_changes(self.wh.read("dm_account_balance_f"), self.accounts(), changes, first, end)
                self.wh.replace_slices("dm_account_balance_f", rows, days_between(first, end), mark)

    # ------------------------------------------------------------- report
    def build_form101(self, args: Sequence[dt.date]) -> DataFrame:
        """Report rows for each argument, from marts complete through its month; replaces exactly those periods."""
        self.marts_through(max(report.period_of(a)[1] for a in args))
        start = self.wh.clock()
        periods = [report.period_of(a)[0] for a in args]
        rows = report.form101(self.accounts(), self.ledger(), self.wh.read("dm_account_balance_f"), self.month_turnover(periods), args)
        self.wh.replace_slices("dm_f101_round_f", rows, periods)
        end = self.wh.clock()
        for a in args:
            self.wh.log_event(start, end, f"fill_f101_round_f {a.isoformat()}")
        return self.wh.read("dm_f101_round_f").where(F.col("from_date").isin(periods))

    def form101_as_written(self, args: Sequence[dt.date]) -> DataFrame:
        """The legacy report for each argument, from turnover complete through its month; computed but not stored."""
        self.turnover_through(max(report.period_of(a)[1] for a in args))
        return report.form101_as_written(self.accounts(), self.ledger(), self.balance_as_written(report.edge_days_of(args)), self.turnover_mart(), args)

    def close_month(self, arg: dt.date) -> DataFrame:
        """Marts through the month's end, its report, and an export of all reports; finished days stay as they are."""
        self.marts_through(arg - DAY)
        rows = self.build_form101([arg])
        self.export_report()
        return rows

    def export_report(self) -> str:
        """Write the whole report table as one headed CSV file; returns its folder."""
        path = f"{self.wh.root}/exports/dm_f101_round_f-{self.wh._new_version()}"
        with self.wh.audited("extract_dm.dm_f101_round_f"):
            write_report_csv(self.wh.read("dm_f101_round_f"), path)
        return path

    def import_report(self, path: str) -> DataFrame:
        """Reload the report copy table from an exported CSV."""
        typed = report.retype_copy(read_report_csv(self.spark, path))
        self.wh.truncate("dm_f101_round_f_v2")
        self.wh.replace("dm_f101_round_f_v2", typed)
        return self.wh.read("dm_f101_round_f_v2")

    # ------------------------------------------------------------- merges
    def merge_balances(self, batch: DataFrame) -> DataFrame:
        """Merge a re-sent snapshot batch into the balance table (an incoming NULL wins); rewrites the batch's dates only."""
        batch = assert_unique_key(batch.select("on_date", "account_rk", "currency_rk", "balance_out"), ["on_date", "account_rk"])
        self.balances()
        self.wh.merge("ft_balance_f", batch, ["currency_rk", "balance_out"])
        self._memo.clear()
        return self.wh.read("ft_balance_f")

    def merge_ledger(self, batch: DataFrame) -> DataFrame:
        """Merge a directory feed: the twelve fed columns only; the others keep their values."""
        spec = self.wh.spec("md_ledger_account_s")
        fed = [n for n, _ in LEDGER_FED]
        batch = assert_unique_key(batch.select(*fed), spec.key)
        self.ledger()
        update = [c for c in fed if c not in spec.key]
        self.wh.merge("md_ledger_account_s", batch, update)
        self._memo.clear()
        return self.wh.read("md_ledger_account_s")

    def truncate_for_reload(self, names: Iterable[str] = RELOAD_TABLES) -> DataFrame:
        """Empty the detail tables and the turnover mart, keeping their schemas."""
        rows = []
        for name in names:
            self.wh.truncate(name)
            t = self.wh.read(name)
            rows.append((name, t.count(), len(t.columns)))
        self._memo.clear()
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint, column_count int")


# ---------------------------------------------------------------- entry points
def _fresh(spark: SparkSession, feeds_dir: str) -> Ledger:
    return Ledger(spark, feeds_dir)


def _own_marts(spark: SparkSession, feeds_dir: str) -> Ledger:
    """A ledger with marts of its own over the session's shared detail tables.

    Loaded detail tables are versions that are never rewritten in place, so
    jobs can share them; mart days are rewritten in place, so each job that
    rewrites them keeps its own marts and no DataFrame returned earlier by
    another job loses its files.
    """
    led = Ledger(spark, feeds_dir)
    led.detail = Ledger.shared(spark, feeds_dir)
    return led


def load_postings(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Reload the posting table from the feed; unparseable dates go to quarantine."""
    led = _fresh(spark, feeds_dir)
    led.run_load("postings")
    return led.wh.read("ft_posting_f")


def load_balances(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Upsert balance snapshots; conflicting keys and bad dates go to quarantine."""
    led = _fresh(spark, feeds_dir)
    led.run_load("balances")
    return led.wh.read("ft_balance_f")


def load_accounts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Upsert account versions; format failures and conflicting keys go to quarantine."""
    led = _fresh(spark, feeds_dir)
    led.run_load("accounts")
    return led.wh.read("md_account_d")


def load_rates(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Upsert exchange-rate intervals; missing keys, bad dates and conflicts go to quarantine."""
    led = _fresh(spark, feeds_dir)
    led.run_load("rates")
    return led.wh.read("md_exchange_rate_d")


def load_ledger(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Upsert the twelve fed columns of the ledger directory."""
    led = _fresh(spark, feeds_dir)
    led.run_load("ledger_accounts")
    return led.wh.read("md_ledger_account_s").select(*[n for n, _ in LEDGER_FED])


def load_currencies(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Upsert the currency directory feed (rk, dates, code, ISO letters)."""
    led = _fresh(spark, feeds_dir)
    led.run_load("currencies")
    return led.wh.read("md_currency_d")


def take_delivery(spark: SparkSession, warehouse_dir: str, delivery_dir: str, feeds: Iterable[str], report_args: Sequence[dt.date]) -> None:
    """Merge a delivery into a lasting warehouse and continue its marts and reports.

    ``feeds`` names the feeds that the delivery brings; postings replace the
    stored ones, the others merge into their tables. Closed days whose postings the
    delivery changes are found and restated, with all later balances and the issued
    reports of those months. Then both marts go on to the end of the last reported
    month, and the reports of ``report_args`` are written. All else that earlier
    deliveries computed stays.
    """
    last = max(report_args) - DAY
    led = Ledger(spark, delivery_dir, Warehouse(spark, warehouse_dir), span_end=last)
    stored, closed = led.wh.read("ft_posting_f"), max(led.wh.slices("dm_account_turnover_f"), default=None)
    for feed in feeds:
        with led.wh.audited(f"load {feed}"):
            led.run_load(feed)
    changed = turnover_plan.changed_days(stored, led.postings(), closed) if closed else []
    led.restate_days(changed)
    issued = [report.add_months(month, 1) for month in led.wh.slices("dm_f101_round_f")]
    led.marts_through(last)
    led.build_form101(sorted({*report_args, *(arg for arg in issued if changed and arg > changed[0])}))


def load_detail_layer(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Daily load of the five detail feeds, with stage tables, quarantine and audit."""
    return _fresh(spark, feeds_dir).load_detail_layer()


def quarantine_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Input rows the detail loads send to quarantine, per feed and reason."""
    feeds = Feeds(spark, feeds_dir)
    parts = [prepare(feeds.read(feed)).rejected.select(F.lit(feed).alias("feed"), "reason") for feed, (prepare, _) in DETAIL_LOADS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("feed", "reason").agg(F.count(F.lit(1)).alias("rows"))


def account_turnover(spark: SparkSession, feeds_dir: str, day: dt.date = dt.date(2018, 1, 15)) -> DataFrame:
    """One day's turnover mart run: replaces that day and logs it."""
    led = _own_marts(spark, feeds_dir)
    led.daily_turnover(day)
    return led.wh.read("dm_account_turnover_f").where(F.col("oper_date") == F.lit(day))


def turnover_backfill(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Turnover for every posting day, replacing each covered day."""
    led = _own_marts(spark, feeds_dir)
    led.build_turnover()
    return led.wh.read("dm_account_turnover_f")


def ledger_turnover_daily(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Daily rouble turnover per ledger account and characteristic, from the turnover mart."""
    led = Ledger.shared(spark, feeds_dir)
    return turnover_plan.ledger_turnover_daily(led.turnover_mart(), led.accounts())


def opening_balance(spark: SparkSession, feeds_dir: str, seed: dt.date = SEED) -> DataFrame:
    """Seed the balance mart from the snapshot of the seed day."""
    led = _own_marts(spark, feeds_dir)
    led.seed_balance(seed)
    return led.wh.read("dm_account_balance_f").where(F.col("oper_date") == F.lit(seed))


def balance_backfill(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The dense daily balance mart over the whole span."""
    led = _own_marts(spark, feeds_dir)
    led.turnover_mart()
    led.build_balance()
    return led.wh.read("dm_account_balance_f")


def account_balance(spark: SparkSession, feeds_dir: str, day: dt.date = dt.date(2018, 1, 15)) -> DataFrame:
    """One day's balance run on marts complete through the day before."""
    led = _own_marts(spark, feeds_dir)
    led.marts_through(day - DAY)
    led.daily_turnover(day)
    led.daily_balance(day)
    return led.wh.read("dm_account_balance_f").where(F.col("oper_date") == F.lit(day))


def daily_ledger_close(spark: SparkSession, feeds_dir: str, day: dt.date = dt.date(2018, 3, 15)) -> DataFrame:
    """Daily close: load the feeds, then the day's turnover and balance, each audited."""
    led = _fresh(spark, feeds_dir)
    led.load_detail_layer()
    led.marts_through(day - DAY)
    led.daily_turnover(day)
    led.daily_balance(day)
    return led.wh.read("dm_account_balance_f").where(F.col("oper_date") == F.lit(day))


def form101(spark: SparkSession, feeds_dir: str, arg: dt.date = dt.date(2018, 2, 1)) -> DataFrame:
    """Form 101 for the month before ``arg``."""
    return _own_marts(spark, feeds_dir).build_form101([arg])


def form101_backfill(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Form 101 for every month of the span, in one run."""
    led = _own_marts(spark, feeds_dir)
    led.build_form101(list(REPORT_ARGS))
    return led.wh.read("dm_f101_round_f")


def form101_as_written(spark: SparkSession, feeds_dir: str, arg: dt.date = dt.date(2018, 2, 1)) -> DataFrame:
    """Form 101 with the legacy report's joins, for reconciliation."""
    return _own_marts(spark, feeds_dir).form101_as_written([arg])


def balance_backfill_as_written(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Daily balances by the legacy rule, which doesn't check whether accounts are still valid."""
    return Ledger.shared(spark, feeds_dir).balance_as_written()


def form101_reconciliation(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Form 101 minus the legacy report, per ledger account and month."""
    led = Ledger.shared(spark, feeds_dir)
    args = list(REPORT_ARGS)
    current = report.form101(led.accounts(), led.ledger(), led.balance_mart(), led.month_turnover([report.period_of(a)[0] for a in args]), args)
    return report.reconcile_as_written(current, led.form101_as_written(args))


def ledger_correspondence(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Monthly amounts between each pair of debited and credited ledger accounts."""
    led = Ledger.shared(spark, feeds_dir)
    return turnover_plan.ledger_correspondence(led.postings(), led.accounts(), led.rate_lookup())


def account_statement(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every account's postings in order with the balance after each, stored so that an account's lines lie together."""
    led = Ledger.shared(spark, feeds_dir)
    lines = statement.account_statement(led.postings(), led.accounts(), led.balance_mart(), SPAN_START, SPAN_END)
    led.wh.replace("account_statement", lines, in_order=True)
    return led.wh.read("account_statement")


def form101_continuity(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """How each month's opening balances in Form 101 follow from the month before."""
    led = Ledger.shared(spark, feeds_dir)
    return report.form101_continuity(led.accounts(), led.ledger(), led.balance_mart(), REPORT_ARGS)


def currency_revaluation(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Booked rouble balances in foreign currency against each day's rate."""
    led = Ledger.shared(spark, feeds_dir)
    return balance_plan.currency_revaluation(led.balance_mart(), led.accounts(), led.rate_lookup(), SPAN_START, SPAN_END)


def form101_export(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Export the report table (all months) as one CSV; returns the file read back as text."""
    led = _own_marts(spark, feeds_dir)
    led.build_form101(list(REPORT_ARGS))
    return read_report_csv(spark, led.export_report())


def month_end_close(spark: SparkSession, feeds_dir: str, arg: dt.date = dt.date(2018, 4, 1)) -> DataFrame:
    """Month-end close: marts through the month end, that month's report, export, audit."""
    return _own_marts(spark, feeds_dir).close_month(arg)


def replay_schedule(spark: SparkSession, feeds_dir: str, first: dt.date = SPAN_START, last: dt.date = SPAN_END, report_args: Sequence[dt.date] = REPORT_ARGS) -> DataFrame:
    """Run the daily and monthly marts as the scheduler would, and return the audit log.

    On a new warehouse: the turnover run of every day from ``first`` to
    ``last``, then the balance run of each of those days in order (each
    rolled from the day before, starting from the seed snapshot), then the
    report of every argument. Each run appends its own audit row with its
    wall-clock start and end.
    """
    # Audit rows keep each run's own start and end; they are appended to the
    # log together when the pass ends, not with one small write per run.
    led = Ledger(spark, feeds_dir, Warehouse.fresh(spark, buffer_audit=True))
    for day in days_between(first, last):
        led.daily_turnover(day)
    # The seed snapshot is the balance run's starting point, not a run of its own.
    rows = balance_plan.opening_balance(led.balances(), led.rate_lookup(), led.seed)
    led.wh.replace_slices("dm_account_balance_f", rows, [led.seed])
    for day in days_between(first, last):
        led.daily_balance(day)
    for arg in report_args:
        led.build_form101([arg])
    return led.wh.audit_log()


def audit_log(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The audit log after one scheduled pass over the ledger span."""
    return replay_schedule(spark, feeds_dir)


def create_tables(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Create every warehouse table with its schema if it does not exist yet."""
    wh = _fresh(spark, feeds_dir).wh
    rows = []
    for name, spec in TABLES.items():
        created = wh.create(name)
        rows.append((name, len(spec.columns), ",".join(spec.key), spec.kind, created, len(wh.read(name).columns)))
    return spark.createDataFrame(rows, "table_name string, column_count int, key string, kind string, created boolean, stored_columns int")


def truncate_tables(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Empty the six detail tables and the turnover mart before a full reload."""
    led = _fresh(spark, feeds_dir)
    led.load_detail_layer()
    led.build_turnover()
    led.wh.create("md_currency_d")
    return led.truncate_for_reload()


def daily_rate_calendar(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The rate in force per currency and day of the ledger span; fails on overlaps."""
    return rate_calendar(Ledger.shared(spark, feeds_dir).rates(), SEED, SPAN_END)


def accounts_valid_at(spark: SparkSession, feeds_dir: str, day: dt.date = dt.date(2018, 3, 15)) -> DataFrame:
    return quality.accounts_valid_at(Ledger.shared(spark, feeds_dir).accounts(), day)


def check_constraints(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.check_constraints(Feeds(spark, feeds_dir).read("accounts"))


def date_format_audit(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    return quality.date_format_audit({t: f.read(t) for t in ("postings", "balances", "accounts", "rates", "ledger_accounts")})


def rate_overlap_check(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.rate_overlap_check(Ledger.shared(spark, feeds_dir).rates())


def account_version_overlaps(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.account_version_overlaps(Ledger.shared(spark, feeds_dir).accounts())


def orphan_account_refs(spark: SparkSession, feeds_dir: str) -> DataFrame:
    led = Ledger.shared(spark, feeds_dir)
    return quality.orphan_account_refs(led.postings(), led.balances(), led.accounts())


def unmapped_ledger_accounts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    led = Ledger.shared(spark, feeds_dir)
    return quality.unmapped_ledger_accounts(led.accounts(), led.ledger())


def rate_coverage_check(spark: SparkSession, feeds_dir: str) -> DataFrame:
    led = Ledger.shared(spark, feeds_dir)
    return quality.rate_coverage_check(led.accounts(), led.rates(), SEED, SPAN_END)


def balance_roll_check(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Closing = opening +/- the month's turnover, per month and single-version account."""
    led = Ledger.shared(spark, feeds_dir)
    led.turnover_mart()
    return reconcile.balance_roll_check(led.accounts(), led.balance_mart(), led.turnover_mart(), list(REPORT_ARGS))


def snapshot_reconciliation(spark: SparkSession, feeds_dir: str, day: dt.date = dt.date(2018, 3, 31)) -> DataFrame:
    """Later snapshots against the balances the mart computed for the same day."""
    led = Ledger.shared(spark, feeds_dir)
    led.turnover_mart()
    return reconcile.snapshot_reconciliation(led.balances(), led.balance_mart(), day)


def active_accounts_approx(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return monitoring.active_accounts_approx(Ledger.shared(spark, feeds_dir).postings())


def posting_amount_quantiles(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return monitoring.posting_amount_quantiles(Ledger.shared(spark, feeds_dir).postings())


def late_posting_days(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return monitoring.late_posting_days(Feeds(spark, feeds_dir).read_with_position("postings"))


# ---------------------------------------------------------------- second database
def loan_holiday_mart(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rebuild the loan holiday mart (truncate and reload)."""
    led = _fresh(spark, feeds_dir)
    f = led.feeds
    led.wh.truncate("loan_holiday_info")
    led.wh.replace("loan_holiday_info", loans.loan_holiday_mart(f.read("deal_info"), f.read("loan_holiday"), f.read("product_info")))
    return led.wh.read("loan_holiday_info")


def loan_holiday_exposure(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Share of the loan book on payment holiday, per product and month of 2023."""
    f = Feeds(spark, feeds_dir)
    return loans.loan_holiday_exposure(f.read("deal_info"), f.read("loan_holiday"))


def largest_borrowers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The 20 clients with the largest deal sums on the first day of each month of 2023."""
    f = Feeds(spark, feeds_dir)
    return loans.largest_borrowers(f.read("deal_info"), quality.dedupe_keep_first(f.read_with_position("client_info")))


def recover_loan_periods(wh: Warehouse, deals: DataFrame, products: DataFrame) -> DataFrame:
    """Take re-sent deal and product files into the raw tables and rebuild the loan holiday mart.

    Afterwards each distinct row stands in the raw tables once, so a file that comes
    again changes nothing. Returns, per effective-from date of the delivered deals,
    the mart's rows and those with a product name, before and after.
    """
    before = loans.rows_by_period(*(wh.read(t) for t in LOAN_SOURCES)).toDF("period", "rows_before", "named_before")
    for name, delivered in (("rd_deal_info", deals), ("rd_product_info", products)):
        wh.replace(name, wh.read(name).unionByName(delivered).distinct())
    sources = [wh.read(t) for t in LOAN_SOURCES]
    wh.replace("loan_holiday_info", loans.loan_holiday_mart(*sources))
    after = loans.rows_by_period(*sources).toDF("period_after", "rows_after", "named_after")
    periods = loans.distinct_deals(deals).select("effective_from_date").distinct()
    found = periods.join(before, F.col("effective_from_date").eqNullSafe(F.col("period")), "left").join(after, F.col("effective_from_date").eqNullSafe(F.col("period_after")), "left")
    return found.drop("period", "period_after").fillna(0).select("effective_from_date", "rows_before", "named_before", "rows_after", "named_after")


def repair_misread_text(wh: Warehouse, names: Sequence[str]) -> DataFrame:
    """Mend the texts of stored tables that were read in the wrong code page.

    Rewrites each table as a new version; returns the changed texts, taken from the
    version before.
    """
    changes = reduce(DataFrame.unionByName, [quality.misread_texts(wh.read(name), name) for name in names])
    for name in names:
        wh.replace(name, quality.mended_table(wh.read(name)))
    return changes


def effective_date_coverage(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    mart = loans.loan_holiday_mart(f.read("deal_info"), f.read("loan_holiday"), f.read("product_info"))
    return loans.effective_date_coverage(f.read("deal_info"), f.read("loan_holiday"), f.read("product_info"), mart)


LOAN_SOURCES = ("rd_deal_info", "rd_loan_holiday", "rd_product_info")
RAW_KEYS = {
    "deal_info": ["deal_rk", "effective_from_date"],
    "product_info": ["product_rk", "effective_from_date"],
    "client_info": ["client_rk", "effective_from_date"],
    "rd_account_balance": ["account_rk", "effective_date"],
}


def raw_duplicate_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    parts = [loans.raw_duplicate_summary(f.read(t), t, k) for t, k in RAW_KEYS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def append_raw_sources(led: Ledger) -> None:
    """Append deal and product files to their raw tables; replace the currency dictionary."""
    for name, kind in (("deal_info", "append"), ("product_info", "append"), ("dict_currency", "replace")):
        src = led.feeds.read(name)
        raw = f"rd_{name}"
        led.wh.register(TableSpec(raw, src.schema, (), kind))
        if kind == "append":
            led.wh.append(raw, src)
        else:
            led.wh.replace(raw, src)


def load_raw_sources(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Two runs of the raw loads on the same files: appends double, the dictionary does not."""
    led = _fresh(spark, feeds_dir)
    append_raw_sources(led)
    append_raw_sources(led)
    rows = [(n, led.wh.read(f"rd_{n}").count()) for n in ("deal_info", "product_info", "dict_currency")]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def row_count_reconciliation(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Row counts of the raw tables and the loan mart before and after a repeated reload."""
    led = _fresh(spark, feeds_dir)
    holidays = led.feeds.read("loan_holiday")

    def state() -> dict[str, int]:
        mart = loans.loan_holiday_mart(led.wh.read("rd_deal_info"), holidays, led.wh.read("rd_product_info"))
        led.wh.replace("loan_holiday_info", mart)
        return {
            "deal_info": led.wh.read("rd_deal_info").count(),
            "product_info": led.wh.read("rd_product_info").count(),
            "loan_holiday_mart": led.wh.read("loan_holiday_info").count(),
        }

    append_raw_sources(led)
    before = state()
    append_raw_sources(led)
    after = state()
    rows = [(n, before[n], after[n]) for n in before]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


def balance_turnover_view(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    return continuity.balance_turnover(f.read("rd_account"), f.read("rd_account_balance"), f.read("dict_currency"))


def balance_turnover_mart(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The balance view with repaired openings, truncated and reloaded."""
    led = _fresh(spark, feeds_dir)
    f = led.feeds
    fixed = continuity.repaired(f.read("rd_account_balance"))
    led.wh.truncate("account_balance_turnover")
    led.wh.replace("account_balance_turnover", continuity.balance_turnover(f.read("rd_account"), fixed, f.read("dict_currency")))
    return led.wh.read("account_balance_turnover")


def continuity_next_day(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return continuity.continuity_next_day(Feeds(spark, feeds_dir).read("rd_account_balance"))


def continuity_previous_day(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return continuity.continuity_previous_day(Feeds(spark, feeds_dir).read("rd_account_balance"))


def repair_opening_sum(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Write repaired openings back to the balance table; returns the repaired table."""
    led = _fresh(spark, feeds_dir)
    source = led.feeds.read("rd_account_balance")
    led.wh.replace("account_balance", source)
    repaired, _ = repair_balances(led.wh)
    return repaired


def repair_balances(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Repair the stored balance table in place (as a new version).

    Returns the repaired table and the rows that changed, taken before the
    write so that they can be inspected.
    """
    current = wh.read("account_balance")
    changes = continuity.changed_rows(current).checkpoint()
    wh.replace("account_balance", continuity.repaired(current))
    return wh.read("account_balance"), changes


def balance_day_gaps(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return continuity.balance_day_gaps(Feeds(spark, feeds_dir).read("rd_account_balance"))


def duplicate_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.duplicate_keys(Feeds(spark, feeds_dir).read("client_info"))


def dedupe_keep_first(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rewrite the client table keeping the first stored row of each key."""
    led = _fresh(spark, feeds_dir)
    kept = quality.dedupe_keep_first(led.feeds.read_with_position("client_info"))
    led.wh.replace("client", kept)
    return led.wh.read("client")
