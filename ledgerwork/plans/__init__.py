"""The ledger jobs: loads, marts, the Form 101 report, repairs and checks."""
