"""ledgerwork: a bank ledger warehouse written as Spark DataFrame jobs.

Feeds (postings, balance snapshots, account versions, exchange rates, the
ledger directory and the loan and balance sources of the second database)
are loaded into typed, keyed tables; daily turnover, dense daily balances and
the monthly Form 101 trial balance are computed from them with exact decimal
arithmetic; data-quality jobs find and repair duplicate keys, missing
effective dates and broken day-to-day balances.

Layout:
  functions/  column expressions (strict date parsing, money casts, text)
  sources/    feed readers and CSV import/export
  operators/  reusable DataFrame operators (merge, version lookup, rates)
  plans/      the jobs: loads, marts, report, repairs and checks
  streaming/  Structured Streaming versions of the posting-driven jobs
"""

__version__ = "0.1.0"
