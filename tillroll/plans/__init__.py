"""Jobs that persist their results: loads, layer builds, ledger corrections and cost audits.

Every job is idempotent: rerunning it after a successful or interrupted run produces the same rows.
"""
