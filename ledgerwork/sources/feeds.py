"""Access to the incoming feeds.

Feeds are named tables in one folder (``<folder>/<name>.parquet``), as the
landing step leaves them; CSV files are turned into such tables by
``ledgerwork.sources.csv``. Every reader here is lazy: nothing is read until
a job acts, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Feed names: the five detail-layer feeds and the sources of the second
# database.
DETAIL_FEEDS = ("postings", "balances", "accounts", "rates", "ledger_accounts")
RAW_FEEDS = ("deal_info", "loan_holiday", "product_info", "dict_currency", "rd_account", "rd_account_balance", "client_info")


class Feeds:
    """The feed tables found in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def state(self) -> tuple:
        """Number, sizes and times of the feed files in one row; differs as soon as a feed does."""
        names = ",".join((*DETAIL_FEEDS, *RAW_FEEDS, "currencies"))
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{self.folder}/{{{names}}}.parquet")
        each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
        return tuple(files.agg(F.count(F.lit(1)), F.sum("length"), F.max("modificationTime"), F.sum(each)).first())

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def read_with_position(self, name: str) -> DataFrame:
        """The feed with its stored order: file path and row index in the file."""
        return self.spark.read.parquet(self.path(name)).select(
            "*",
            "_metadata.file_path",
            "_metadata.row_index",
        )

    def __getattr__(self, name: str) -> DataFrame:
        if name in DETAIL_FEEDS or name in RAW_FEEDS:
            return self.read(name)
        raise AttributeError(name)
