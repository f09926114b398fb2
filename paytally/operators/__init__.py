"""DataFrame-to-DataFrame operators of the ledger: registry lookups, transfer
matching, ledger rows, wallet statistics, the leaderboard and reports."""
