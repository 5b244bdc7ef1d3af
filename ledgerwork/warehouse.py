"""Table storage for the warehouse: Parquet folders under one root.

Every write goes to a new version folder, ``<table>/version=<v>``, and counts only
once its name stands in the table's ``_versions`` log. A write that stops half-way
leaves every row readable as it was, a job can read the table it rewrites, and a
DataFrame read earlier keeps its rows. Nothing is ever deleted: old versions stay
as history.

A whole-table write (reload, merge, repair, truncate) replaces the table. Sliced
tables (postings, balance snapshots, the daily marts and the monthly report) are
partitioned by their slice column; a version can also hold some slices only, which
the log names, and each slice is read from the latest version that names it. A
slice that comes out empty is named too, so no stale day survives.
Append tables (audit log, quarantine, raw sources) only ever gain rows.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerwork.operators.merge import upsert
from ledgerwork.schemas import AUDIT, QUARANTINE, TABLES, TableSpec
from ledgerwork.session import fresh_location

# Amounts and account numbers take about a quarter less room with it than with Spark's default.
COMPRESSION = "zstd"


class Warehouse:
    """A set of versioned Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, clock: Callable[[], dt.datetime] | None = None, buffer_audit: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.clock = clock or dt.datetime.now
        self.run_id = uuid.uuid4().hex[:12]
        self.buffer_audit = buffer_audit
        self._audit_rows: list[tuple[dt.datetime, dt.datetime, str]] = []
        self._current: dict[str, tuple[str | None, dict[dt.date, str]]] = {}
        self._ad_hoc: dict[str, TableSpec] = {}

    @classmethod
    def fresh(cls, spark: SparkSession, **kwargs) -> "Warehouse":
        """An empty warehouse in a new folder under the shared scratch root."""
        return cls(spark, fresh_location(spark, "warehouse"), **kwargs)

    # ------------------------------------------------------------------ specs
    def spec(self, name: str) -> TableSpec:
        if name in self._ad_hoc:
            return self._ad_hoc[name]
        return TABLES[name]

    def register(self, spec: TableSpec) -> None:
        """Declare a table that is not part of the standard layout."""
        self._ad_hoc[spec.name] = spec

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # --------------------------------------------------------------- versions
    def _state(self, name: str) -> tuple[str | None, dict[dt.date, str]]:
        """The latest whole version, and the later version of each slice that has one."""
        if name not in self._current:
            try:
                log = self.spark.read.schema("version string, slices array<date>").json(f"{self.path(name)}/_versions")
                # One row per slice reaches the driver; whole versions have none.
                latest = {r[0]: r[1] for r in log.select("version", F.explode_outer("slices").alias("slice")).groupBy("slice").agg(F.max("version")).collect()}
            except AnalysisException as missing:
                if missing.getCondition() != "PATH_NOT_FOUND":
                    raise
                latest = {}
            whole = latest.pop(None, None)
            self._current[name] = whole, {day: v for day, v in latest.items() if whole is None or v > whole}
        return self._current[name]

    def last_mark(self, name: str) -> int:
        """The highest mark that a write of some of the table's slices was given; -1 without any."""
        if not self.exists(name):
            return -1
        log = self.spark.read.schema("mark bigint").json(f"{self.path(name)}/_versions")
        last = log.agg(F.max("mark")).first()[0]
        return -1 if last is None else last

    def _commit(self, name: str, version: str, slices: list[dt.date] | None = None, mark: int | None = None) -> None:
        days = F.lit(None) if slices is None else F.array(*[F.lit(day) for day in slices])
        # A row of literals: rows handed over from Python would start Python workers for each commit.
        row = self.spark.range(0, 1, 1, 1).select(F.lit(version).alias("version"), days.cast("array<date>").alias("slices"), F.lit(mark).cast("bigint").alias("mark"))
        row.write.mode("append").json(f"{self.path(name)}/_versions")
        whole, latest = self._state(name)
        self._current[name] = (version, {}) if slices is None else (whole, latest | dict.fromkeys(slices, version))

    def exists(self, name: str) -> bool:
        return self._state(name)[0] is not None

    def slices(self, name: str) -> set[dt.date]:
        """The slices written since the table was last written whole, empty ones included."""
        return set(self._state(name)[1])

    def last_write(self, name: str, slices: Iterable[dt.date]) -> str:
        """The latest version that any of the slices was written with; later writes compare greater, "" is none."""
        whole, latest = self._state(name)
        return max((latest.get(day, whole) or "" for day in slices), default="")

    @staticmethod
    def _new_version() -> str:
        return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:6]}"

    def _folder(self, name: str, version: str) -> str:
        return f"{self.path(name)}/version={version}"

    # ------------------------------------------------------------------ reads
    def empty(self, name: str) -> DataFrame:
        return self.spark.createDataFrame([], self.spec(name).schema)

    def read(self, name: str) -> DataFrame:
        """The current content of a table; one that was never written reads as empty.

        A stored version whose files are gone is an error, never an empty table.
        """
        spec = self.spec(name)
        whole, latest = self._state(name)
        if whole is None:
            return self.empty(name)
        folders = [self._folder(name, v) for v in sorted({whole, *latest.values()})]
        schema = StructType([*spec.schema.fields, StructField("version", StringType())])
        rows = self.spark.read.schema(schema).option("basePath", self.path(name)).parquet(*folders)
        if latest:
            # Both columns are folder names, so only current slices are ever opened.
            current = F.create_map(*[F.lit(x) for pair in latest.items() for x in pair])
            rows = rows.where(F.coalesce(current[F.col(spec.slice_col)], F.lit(whole)) == F.col("version"))
        return rows.select(*spec.columns)

    def read_slice(self, name: str, day: dt.date) -> DataFrame:
        """One slice of a sliced table, listing that slice's files only; one never written reads as empty."""
        spec = self.spec(name)
        whole, latest = self._state(name)
        version = latest.get(day, whole)
        if version is None:
            return self.empty(name)
        try:
            folder = self._folder(name, version)
            found = self.spark.read.schema(spec.schema).option("basePath", folder).parquet(f"{folder}/{spec.slice_col}={day.isoformat()}")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.read(name).where(F.col(spec.slice_col) == F.lit(day))
        return found.select(*spec.columns)

    # ----------------------------------------------------------------- writes
    def create(self, name: str) -> bool:
        """Create an empty table with its schema if it does not exist yet."""
        if self.exists(name):
            return False
        self.truncate(name)
        return True

    def truncate(self, name: str) -> None:
        """Empty a table, keeping its schema, by committing an empty version."""
        self.replace(name, self.empty(name))

    def replace(self, name: str, df: DataFrame, in_order: bool = False) -> None:
        """Replace a whole table with df (a new version, committed after the write).

        With ``in_order``, df's rows already lie in the order that the table is stored in.
        """
        version = self._new_version()
        self._write(self.spec(name), df, self._folder(name, version), "errorifexists", in_order=in_order)
        self._commit(name, version)

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to a table that isn't sliced, creating it on first use."""
        spec = self.spec(name)
        if spec.kind == "sliced":
            raise ValueError(f"{name} is a sliced table")
        if not self.exists(name):
            self.truncate(name)
        self._write(spec, df, self._folder(name, self._state(name)[0]), "append")

    def replace_slices(self, name: str, df: DataFrame, slices: Iterable[dt.date], mark: int | None = None, together: bool = False) -> None:
        """Replace the given slices of a sliced table with df's rows of those slices.

        A slice that df has no rows for is emptied. All of them change at once, when
        the write has succeeded; other slices stay untouched. ``mark`` is logged with
        the write, so that a caller can tell whether it happened (``last_mark``). With
        ``together``, df's rows of a slice already lie in few partitions and stay there.
        """
        spec, wanted = self.spec(name), sorted(set(slices))
        if spec.kind != "sliced":
            raise ValueError(f"{name} is not a sliced table")
        if not self.exists(name):
            self.truncate(name)
        if wanted:
            version = self._new_version()
            self._write(spec, df.where(F.col(spec.slice_col).isin(wanted)), self._folder(name, version), "errorifexists", grouped=len(wanted) > 1 and not together)
            self._commit(name, version, wanted, mark)

    def merge(self, name: str, batch: DataFrame, update_columns: Sequence[str] | None = None) -> None:
        """Merge batch into a keyed table (see ``operators.merge.upsert``), creating it on first use.

        Of a table sliced by a key column, only the slices that the batch has are
        rewritten.
        """
        spec = self.spec(name)
        if not self.exists(name):
            self.replace(name, batch.select(*[F.col(f.name) if f.name in batch.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in spec.schema.fields]))
            return
        if spec.slice_col not in spec.key:
            self.replace(name, upsert(self.read(name), batch, spec.key, update_columns))
            return
        touched = [r[0] for r in batch.select(spec.slice_col).distinct().collect()]
        stored = self.read(name).where(F.col(spec.slice_col).isin(touched))
        self.replace_slices(name, upsert(stored, batch, spec.key, update_columns), touched)

    def _write(self, spec: TableSpec, df: DataFrame, folder: str, mode: str, grouped: bool = True, in_order: bool = False) -> None:
        rows = df.select(*spec.columns)
        if spec.kind == "sliced" and grouped:
            # Without it every task writes a small file into every slice it meets. The
            # hint lets adaptive execution size the write tasks: the rows of one slice go
            # to few files, a large slice is split over several tasks, and small ones share one.
            rows = rows.hint("rebalance", spec.slice_col)
        if spec.order and not in_order:
            order = [F.asc_nulls_last(c) for c in spec.order]
            rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
        writer = rows.write.mode(mode).option("compression", COMPRESSION)
        if spec.kind == "sliced":
            writer = writer.partitionBy(spec.slice_col)
        writer.parquet(folder)

    # ---------------------------------------------------------------- audit
    @contextlib.contextmanager
    def audited(self, event_name: str) -> Iterator[None]:
        """Record the wall-clock start and end of a run in the audit log."""
        start = self.clock()
        yield
        self.log_event(start, self.clock(), event_name)

    def log_event(self, start: dt.datetime, end: dt.datetime, event_name: str) -> None:
        if len(event_name) > 100:
            raise ValueError("audit event names are at most 100 characters")
        self._audit_rows.append((start, end, event_name))
        if not self.buffer_audit:
            self.flush_audit()

    def flush_audit(self) -> None:
        if self._audit_rows:
            rows, self._audit_rows = self._audit_rows, []
            self.append("logt", self.spark.createDataFrame(rows, AUDIT).coalesce(1))

    def audit_log(self) -> DataFrame:
        self.flush_audit()
        return self.read("logt")

    # ----------------------------------------------------------- quarantine
    def quarantine(self, feed: str, rejected: DataFrame) -> None:
        """Keep rejected input rows, with their reason, for inspection.

        ``rejected`` carries a ``reason`` column; the other columns are kept
        as one JSON text per row so that every feed fits one table.
        """
        cols = [c for c in rejected.columns if c != "reason"]
        out = rejected.select(
            F.lit(feed).alias("feed"),
            F.col("reason"),
            F.to_json(F.struct(*cols)).alias("row"),
            F.lit(self.run_id).alias("run_id"),
        )
        self.append("quarantine", out.select(*[f.name for f in QUARANTINE.fields]))
