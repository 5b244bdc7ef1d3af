"""Types, table schemas and keys of the warehouse."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Money in an account's own currency, a rate in roubles per unit, and an
# amount converted to roubles (money x rate keeps every digit exactly).
MONEY = DecimalType(21, 2)
RATE = DecimalType(16, 8)
ROUBLES = DecimalType(26, 10)
# Form 101 measures: whole roubles in the report, one decimal in its copy.
REPORT_AMOUNT = DecimalType(23, 0)
REPORT_COPY_AMOUNT = DecimalType(23, 1)

# Account characteristics: Cyrillic A (U+0410, active, debit-normal) and
# Cyrillic Pe (U+041F, passive, credit-normal).
ACTIVE = "А"
PASSIVE = "П"
# The two numeric currency codes of the rouble.
ROUBLE_CODES = ("810", "643")

# Date formats of the feeds: day-first for postings and balance snapshots,
# ISO for every other detail feed.
DAY_FIRST = "dd.MM.yyyy"
ISO = "yyyy-MM-dd"


def _schema(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: its schema, key and how it is written.

    kind is 'replace' (whole table rewritten as a new version), 'append'
    (rows only ever added) or 'sliced' (partitioned by slice_col; a rerun
    replaces whole slices). A table rewritten whole is stored in the order of
    the columns ``order``, if it has any.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    kind: str = "replace"
    slice_col: str | None = None
    fed_columns: tuple[str, ...] = field(default=())
    order: tuple[str, ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


POSTING = _schema(
    ("oper_date", DateType()),
    ("credit_account_rk", LongType()),
    ("debet_account_rk", LongType()),
    ("credit_amount", MONEY),
    ("debet_amount", MONEY),
)
BALANCE_SNAPSHOT = _schema(
    ("on_date", DateType()),
    ("account_rk", LongType()),
    ("currency_rk", LongType()),
    ("balance_out", MONEY),
)
ACCOUNT = _schema(
    ("data_actual_date", DateType()),
    ("data_actual_end_date", DateType()),
    ("account_rk", LongType()),
    ("account_number", StringType()),
    ("char_type", StringType()),
    ("currency_rk", LongType()),
    ("currency_code", StringType()),
)
CURRENCY = _schema(
    ("currency_rk", LongType()),
    ("data_actual_date", DateType()),
    ("data_actual_end_date", DateType()),
    ("currency_code", StringType()),
    ("code_iso_char", StringType()),
)
EXCHANGE_RATE = _schema(
    ("data_actual_date", DateType()),
    ("data_actual_end_date", DateType()),
    ("currency_rk", LongType()),
    ("reduced_cource", RATE),
    ("code_iso_num", StringType()),
)
LEDGER_FED = (
    ("chapter", StringType()),
    ("chapter_name", StringType()),
    ("section_number", IntegerType()),
    ("section_name", StringType()),
    ("subsection_name", StringType()),
    ("ledger1_account", IntegerType()),
    ("ledger1_account_name", StringType()),
    ("ledger_account", IntegerType()),
    ("ledger_account_name", StringType()),
    ("characteristic", StringType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
)
# Directory columns that no feed fills; they keep their values across loads.
LEDGER_UNFED = (
    ("is_resident", IntegerType()),
    ("is_reserve", IntegerType()),
    ("is_reserved", IntegerType()),
    ("is_loan", IntegerType()),
    ("is_reserved_assets", IntegerType()),
    ("is_overdue", IntegerType()),
    ("is_interest", IntegerType()),
    ("pair_account", StringType()),
    ("min_term", StringType()),
    ("min_term_measure", StringType()),
    ("max_term", StringType()),
    ("max_term_measure", StringType()),
    ("ledger_acc_full_name_translit", StringType()),
    ("is_revaluation", StringType()),
    ("is_correct", StringType()),
    ("is_rub_only", IntegerType()),
)
LEDGER_FED_SCHEMA = _schema(*LEDGER_FED)
LEDGER = _schema(*LEDGER_FED, *LEDGER_UNFED)

# Rouble turnover of a month's days added up, for reports.
MONTH_TURNOVER = _schema(("month_start", DateType()), ("account_rk", LongType()), ("turn_deb", ROUBLES), ("turn_cre", ROUBLES))

TURNOVER = _schema(
    ("oper_date", DateType()),
    ("account_rk", LongType()),
    ("debet_amount", MONEY),
    ("reduced_cource_debet", ROUBLES),
    ("credit_amount", MONEY),
    ("reduced_cource_credit", ROUBLES),
)
BALANCE = _schema(
    ("oper_date", DateType()),
    ("account_rk", LongType()),
    ("currency_rk", LongType()),
    ("balance_out", MONEY),
    ("balance_out_rub", ROUBLES),
)

F101_MEASURES = tuple(
    f"{m}_{part}"
    for m in ("balance_in", "turn_deb", "turn_cre", "balance_out")
    for part in ("rub", "val", "total")
)
F101_HEAD = (
    ("from_date", DateType()),
    ("to_date", DateType()),
    ("chapter", StringType()),
    ("ledger_account", StringType()),
    ("characteristic", StringType()),
)


def _f101(amount: DataType) -> StructType:
    cols = list(F101_HEAD)
    for m in F101_MEASURES:
        cols.append((m, amount))
        cols.append((f"r_{m}", amount))
    return _schema(*cols)


FORM101 = _f101(REPORT_AMOUNT)
FORM101_COPY = _f101(REPORT_COPY_AMOUNT)

LOAN_HOLIDAY_INFO = _schema(
    ("deal_rk", LongType()),
    ("effective_from_date", DateType()),
    ("effective_to_date", DateType()),
    ("agreement_rk", LongType()),
    ("client_rk", LongType()),
    ("department_rk", LongType()),
    ("product_rk", LongType()),
    ("product_name", StringType()),
    ("deal_type_cd", StringType()),
    ("deal_start_date", DateType()),
    ("deal_name", StringType()),
    ("deal_number", StringType()),
    ("deal_sum", MONEY),
    ("loan_holiday_type_cd", StringType()),
    ("loan_holiday_start_date", DateType()),
    ("loan_holiday_finish_date", DateType()),
    ("loan_holiday_fact_finish_date", DateType()),
    ("loan_holiday_finish_flg", BooleanType()),
    ("loan_holiday_last_possible_date", DateType()),
)
BALANCE_TURNOVER = _schema(
    ("account_rk", LongType()),
    ("currency_name", StringType()),
    ("department_rk", LongType()),
    ("effective_date", DateType()),
    ("account_in_sum", MONEY),
    ("account_out_sum", MONEY),
)
RD_ACCOUNT_BALANCE = _schema(
    ("account_rk", LongType()),
    ("effective_date", DateType()),
    ("account_in_sum", MONEY),
    ("account_out_sum", MONEY),
)
CLIENT = _schema(
    ("client_rk", LongType()),
    ("effective_from_date", DateType()),
    ("effective_to_date", DateType()),
    ("client_name", StringType()),
    ("client_type_cd", StringType()),
    ("inn", StringType()),
    ("department_rk", LongType()),
)
STATEMENT = _schema(
    ("account_rk", LongType()),
    ("oper_date", DateType()),
    ("line_no", LongType()),
    ("side", StringType()),
    ("counter_account_rk", LongType()),
    ("amount", MONEY),
    ("balance_after", MONEY),
)
AUDIT = StructType(
    [
        StructField("execution_datetime", TimestampNTZType(), False),
        StructField("event_datetime", TimestampNTZType(), False),
        StructField("event_name", StringType(), False),
    ]
)
QUARANTINE = _schema(
    ("feed", StringType()),
    ("reason", StringType()),
    ("row", StringType()),
    ("run_id", StringType()),
)

TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in (
        TableSpec("ft_posting_f", POSTING, (), "sliced", "oper_date"),
        TableSpec("ft_balance_f", BALANCE_SNAPSHOT, ("on_date", "account_rk"), "sliced", "on_date"),
        TableSpec("md_account_d", ACCOUNT, ("data_actual_date", "account_rk")),
        TableSpec("md_currency_d", CURRENCY, ("currency_rk", "data_actual_date")),
        TableSpec("md_exchange_rate_d", EXCHANGE_RATE, ("data_actual_date", "currency_rk")),
        TableSpec(
            "md_ledger_account_s",
            LEDGER,
            ("ledger_account", "start_date"),
            fed_columns=tuple(n for n, _ in LEDGER_FED),
        ),
        TableSpec("dm_account_turnover_f", TURNOVER, ("oper_date", "account_rk"), "sliced", "oper_date"),
        TableSpec("account_turnover_month", MONTH_TURNOVER, ("month_start", "account_rk"), "sliced", "month_start"),
        TableSpec("dm_account_balance_f", BALANCE, ("oper_date", "account_rk"), "sliced", "oper_date"),
        TableSpec(
            "dm_f101_round_f",
            FORM101,
            ("from_date", "to_date", "chapter", "ledger_account", "characteristic"),
            "sliced",
            "from_date",
        ),
        TableSpec("dm_f101_round_f_v2", FORM101_COPY, ()),
        TableSpec("account_statement", STATEMENT, ("account_rk", "oper_date", "line_no"), order=("account_rk", "oper_date", "line_no")),
        TableSpec("loan_holiday_info", LOAN_HOLIDAY_INFO, ()),
        TableSpec("account_balance_turnover", BALANCE_TURNOVER, ("account_rk", "effective_date")),
        TableSpec("account_balance", RD_ACCOUNT_BALANCE, ("account_rk", "effective_date")),
        TableSpec("client", CLIENT, ("client_rk", "effective_from_date")),
        TableSpec("logt", AUDIT, (), "append"),
        TableSpec("quarantine", QUARANTINE, (), "append"),
    )
}

# The six detail tables and the turnover mart, emptied before a full reload.
RELOAD_TABLES = (
    "ft_balance_f",
    "ft_posting_f",
    "md_account_d",
    "md_currency_d",
    "md_exchange_rate_d",
    "md_ledger_account_s",
    "dm_account_turnover_f",
)
