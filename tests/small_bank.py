"""The feeds of a bank with a handful of rows, made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

BANK = {
    # Stored in arrival order: the posting of 20 January comes after one of February.
    "postings": (
        "oper_date string, credit_account_rk long, debet_account_rk long, credit_amount double, debet_amount double",
        [
            ("10.01.2018", 2, 1, 5.0, 100.0),
            ("05.02.2018", 2, 1, 1.0, 7.0),
            ("20.01.2018", 1, 2, 50.0, 2.0),
            ("31.02.2018", 2, 1, 9.0, 9.0),
            (None, 2, 1, 9.0, 9.0),
            ("15.06.2018", 1, 99, 3.0, 4.0),
        ],
    ),
    "accounts": (
        "data_actual_date string, data_actual_end_date string, account_rk long, account_number string, char_type string, currency_rk long, currency_code string",
        [
            ("2017-01-01", "2999-12-31", 1, "40702810000000000001", "А", 101, "810"),
            ("2017-01-01", "2999-12-31", 1, "40702810000000000001", "А", 101, "810"),
            ("2017-01-01", "2018-03-20", 2, "42301840000000000002", "П", 102, "840"),
            ("2018-03-10", "2999-12-31", 2, "42302840000000000002", "П", 102, "840"),
            ("2017-01-01", "2999-12-31", 3, "123", "А", 101, "810"),
            ("2017-01-01", "2999-12-31", 4, "99999810000000000004", "А", 101, "810"),
        ],
    ),
    "balances": (
        "on_date string, account_rk long, currency_rk long, balance_out double",
        [("31.12.2017", 1, 101, 1000.0), ("31.12.2017", 2, 102, 10.0), ("31.03.2018", 1, 101, 1060.0)],
    ),
    "rates": (
        "data_actual_date string, data_actual_end_date string, currency_rk long, reduced_cource double, code_iso_num string",
        [("2017-12-01", "2018-01-15", 102, 60.0, "840"), ("2018-01-16", None, 102, 61.0, "840")],
    ),
    "currencies": (
        "currency_rk long, data_actual_date string, data_actual_end_date string, currency_code string, code_iso_char string",
        [(102, "2017-01-01", None, "840", "USD"), (102, "2017-01-01", None, "840", "USD"), (None, "2017-01-01", None, "978", "EUR")],
    ),
    "ledger_accounts": (
        "chapter string, chapter_name string, section_number int, section_name string, subsection_name string, ledger1_account int, ledger1_account_name string, "
        "ledger_account int, ledger_account_name string, characteristic string, start_date string, end_date string",
        [("А", "Balance", 4, "Clients", "", n // 100, "Accounts", n, "Accounts", c, "2017-01-01", None) for n, c in ((40702, "А"), (42301, "П"), (42302, "П"))],
    ),
    "deal_info": (
        "deal_rk long, deal_num string, deal_name string, deal_sum double, client_rk long, agreement_rk long, deal_start_date string, department_rk long, product_rk long, "
        "deal_type_cd string, effective_from_date string, effective_to_date string",
        [
            (1, "N1", "First", 100.0, 5, 1, "2022-12-01", 9, 7, None, "2023-01-01", "2023-02-28"),
            (1, "N1", "First", 100.0, 5, 1, "2022-12-01", 9, 7, None, "2023-01-01 00:00:00", "2023-02-28"),
            (2, "N2", "Second", 300.0, 6, 2, "2022-12-01", 9, 8, "T", "2023-02-01", "2023-12-31"),
        ],
    ),
    "loan_holiday": (
        "deal_rk long, loan_holiday_type_cd string, loan_holiday_start_date string, loan_holiday_finish_date string, loan_holiday_fact_finish_date string, "
        "loan_holiday_finish_flg boolean, loan_holiday_last_possible_date string, effective_from_date string, effective_to_date string",
        [(1, "K", "2023-01-01", "2023-01-31", None, None, "2023-06-30", "2023-01-01", "2023-02-28")],
    ),
    "product_info": (
        "product_rk long, product_name string, effective_from_date string, effective_to_date string",
        [(7, "Seven", "2023-01-01", "2023-03-31"), (7, "Siete", "2023-01-01", "2023-03-31"), (8, "Eight", "2023-01-01", "2023-12-31")],
    ),
    "client_info": (
        "client_rk long, effective_from_date date, effective_to_date date, client_name string, client_type_cd string, inn string, department_rk long",
        [
            (5, dt.date(2022, 1, 1), dt.date(2023, 1, 15), "Old", "FL", "1", 9),
            (5, dt.date(2022, 1, 1), dt.date(2023, 1, 15), "OLD ", "FL", "1", 9),
            (6, dt.date(2022, 6, 1), dt.date(2023, 12, 31), "Six", "UL", "2", 9),
        ],
    ),
    "dict_currency": ("currency_cd string, currency_name string, effective_from_date string, effective_to_date string", [("810", "Rouble", "1900-01-01", "2999-12-31")]),
    "rd_account": ("account_rk long, department_rk long, currency_cd string", [(1, 9, "810"), (2, None, "999")]),
    "rd_account_balance": (
        "account_rk long, effective_date date, account_in_sum decimal(21,2), account_out_sum decimal(21,2)",
        [(1, dt.date(2023, 1, 1), 1, 5), (1, dt.date(2023, 1, 2), 4, 6), (1, dt.date(2023, 1, 4), 9, 9), (2, dt.date(2023, 1, 1), None, 3)],
    ),
}


def write_feeds(spark: SparkSession, folder: str, **changed: list[tuple]) -> str:
    """The feeds as tables in ``folder``, each one file; ``changed`` gives other rows for some of them."""
    for name, (schema, rows) in BANK.items():
        rows = changed.get(name, rows)
        if schema.count("decimal"):
            frame = spark.createDataFrame([tuple(float(v) if isinstance(v, int) and i > 1 else v for i, v in enumerate(r)) for r in rows], schema.replace("decimal(21,2)", "double")).selectExpr(
                *[f"CAST({c} AS decimal(21,2)) AS {c}" if c.endswith("sum") else c for c in ("account_rk", "effective_date", "account_in_sum", "account_out_sum")]
            )
        else:
            frame = spark.createDataFrame(rows, schema)
        frame.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
