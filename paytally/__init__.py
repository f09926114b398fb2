"""paytally: a Spark-native ledger of token payments to registered service providers.

The library reads a hierarchical name registry (entries and their notes), finds the
providers of one namespace and the accounts allowed to pay them, matches landed token
transfers against both, keeps a deduplicated ledger with exact decimal amounts and
maintains a per-provider leaderboard with activity, staleness and run-health reports.

Every operator is a function from DataFrames to a DataFrame; jobs in ``paytally.plans``
compose them into an incremental, restartable ledger cycle, and ``paytally.streaming``
runs the same cycle under Structured Streaming.
"""

__all__ = ["settings"]
