"""Late posting days against a scan of the postings in arrival order."""

from __future__ import annotations

import datetime as dt
import random
import re

from ledgerwork.plans.monitoring import late_posting_days


def test_only_chunks_with_a_new_latest_date_are_sorted(spark, capsys):
    # Made-up postings of three files, mostly in the order of their dates.
    random.seed(3)
    days = [dt.date(2018, 1, 1) + dt.timedelta(days=max(0, n // 9 - random.choice([0, 0, 0, 0, 5]))) for n in range(300)]
    rows = [(f"{d:%d.%m.%Y}", 1, 2, f"file-{n // 100}", n % 100) for n, d in enumerate(days)]
    feed = spark.createDataFrame(rows, "oper_date string, debet_account_rk long, credit_account_rk long, file_path string, row_index long")
    want, latest = {}, days[0]
    for d, (*_, file, index) in zip(days, rows):
        if d < latest:
            n, first, _ = want.get(d, (0, (file, index), None))
            want[d] = n + 1, first, latest
        latest = max(latest, d)
    found = late_posting_days(feed, chunk=4)
    assert {r[0]: (r[1], (r[2], r[3]), r[4]) for r in found.collect()} == want
    found.explain()
    # Chunks are chosen before their postings meet them.
    assert re.search(r"Filter .*chunk_max#\d+ > greatest\(", capsys.readouterr().out)
