"""The command line runs a cycle and prints a report."""

from __future__ import annotations

from paytally.__main__ import main
from paytally.plans.store import LedgerStore, new_state_dir
from paytally.sources.tables import Tables


def test_cycle_then_report(spark, sf0001, capsys):
    state = new_state_dir(spark, "cli")
    assert main(["cycle", "--tables", sf0001, "--state", state]) == 0
    assert "committed=True" in capsys.readouterr().out
    assert LedgerStore(spark, state, Tables(spark, sf0001)).committed_batch() == 1
    assert main(["report", "leaderboard_ranked", "--tables", sf0001, "--rows", "3"]) == 0
    assert "provider_entry_namehash" in capsys.readouterr().out
    assert main(["report", "no_such_report", "--tables", sf0001]) == 2
