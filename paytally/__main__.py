"""Command line: run a ledger job or print a report.

    python -m paytally land     --tables DIR --landed DIR              # append new transfers
    python -m paytally cycle    --tables DIR --state DIR [--landed DIR]
    python -m paytally backfill --tables DIR --state DIR --from-block N --to-block M [--landed DIR]
    python -m paytally wallet-cycle --tables DIR --state DIR [--landed DIR]
    python -m paytally arrivals --tables DIR --state DIR --landed DIR  # land, then credit what is new
    python -m paytally answers  --tables DIR --state DIR               # credit payments from explorer answers
    python -m paytally compact  --tables DIR --state DIR               # merge the batches of many runs
    python -m paytally stream   --tables DIR --source DIR --state DIR [--every 600s] [--glob 'transfers*']
    python -m paytally repair   --tables DIR --out DIR
    python -m paytally reset    --tables DIR --out DIR
    python -m paytally report NAME --tables DIR [--rows 20]

With ``--landed``, a job reads only the blocks that it needs from the table that ``land`` fills.
The same works under ``spark-submit``; the session takes its settings (master,
``spark.checkpoint.dir``, adaptive execution) from the submit configuration.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from paytally.plans import catalog, cycle, feeds, maintenance
from paytally.plans.store import LedgerStore
from paytally.settings import RunSettings
from paytally.sources import landing
from paytally.sources.tables import Tables
from paytally.streaming.payment_stream import PaymentStream


def _settings(args: argparse.Namespace) -> RunSettings:
    s = RunSettings()
    changes = {k: v for k, v in {
        "namespace": args.namespace, "sender_prefix": args.sender_prefix, "contract": args.contract,
        "chain_id": args.chain_id, "buffer": args.buffer,
        "as_of": dt.datetime.fromisoformat(args.as_of) if args.as_of else None,
    }.items() if v is not None}
    return s.with_(**changes) if changes else s


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="paytally", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)

    def job(name: str, help_text: str) -> argparse.ArgumentParser:
        sp = sub.add_parser(name, help=help_text)
        sp.add_argument("--tables", required=True, help="folder of the input tables")
        for flag in ("--namespace", "--sender-prefix", "--contract", "--as-of"):
            sp.add_argument(flag)
        sp.add_argument("--chain-id", type=int)
        sp.add_argument("--buffer", type=int)
        return sp

    job("land", "append transfers that the landed table lacks").add_argument("--landed", required=True)
    job("compact", "merge the ledger batches of many runs").add_argument("--state", required=True)
    job("answers", "credit payments from explorer answers").add_argument("--state", required=True)
    a = job("arrivals", "land new transfers and credit all that are final")
    a.add_argument("--state", required=True)
    a.add_argument("--landed", required=True)
    c = job("cycle", "one incremental ledger cycle")
    b = job("backfill", "re-read an explicit block range")
    w = job("wallet-cycle", "the per-wallet cycle")
    for reader in (c, b, w):
        reader.add_argument("--state", required=True)
        reader.add_argument("--landed", help="landed transfer table to read instead of the raw transfers")
    b.add_argument("--from-block", type=int, required=True)
    b.add_argument("--to-block", type=int, required=True)
    st = job("stream", "the cycle under Structured Streaming")
    st.add_argument("--state", required=True)
    st.add_argument("--source", required=True, help="folder where transfer files land")
    st.add_argument("--glob", help="file name pattern of the transfer files")
    st.add_argument("--every", help="processing-time trigger, such as 600s; default: drain what is there")
    job("repair", "lower-case stored addresses and recompute statistics").add_argument("--out", required=True)
    job("reset", "empty ledger, zeroed leaderboard, cursor 0").add_argument("--out", required=True)
    r = job("report", "print one named report")
    r.add_argument("name")
    r.add_argument("--rows", type=int, default=20)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"paytally-{args.command}").getOrCreate()
    s = _settings(args)
    landed = landing.read_arrivals(spark, args.landed).drop(landing.LANDED_DAY) if getattr(args, "landed", None) \
        and args.command in ("cycle", "backfill", "wallet-cycle") else None
    if args.command == "land":
        landing.land_new(Tables(spark, args.tables).transfers, args.landed)
    elif args.command == "compact":
        print("merged" if LedgerStore(spark, args.state, Tables(spark, args.tables)).compact() else "nothing to merge")
    elif args.command in ("arrivals", "answers"):
        run = feeds.run_arrivals(spark, args.tables, args.state, s, landed_path=args.landed) if args.command == "arrivals" \
            else feeds.run_answers(spark, args.tables, args.state, s)
        print(f"batch {run.batch}: added {run.added().count()} rows, window {run.window}")
    elif args.command == "cycle":
        run = cycle.run_cycle(spark, args.tables, args.state, s, transfers=landed)
        print(f"batch {run.batch}: window {run.window}, committed={run.committed}")
    elif args.command == "backfill":
        run = cycle.run_backfill(spark, args.tables, args.state, args.from_block, args.to_block, s, landed)
        print(f"batch {run.batch}: added {run.added().count()} rows")
    elif args.command == "wallet-cycle":
        run = cycle.run_wallet_cycle(spark, args.tables, args.state, s, landed)
        print(f"batch {run.batch}: added {run.added().count()} rows")
    elif args.command == "stream":
        stream = PaymentStream(spark, args.tables, args.source, args.state, s, args.glob)
        query = stream.start(available_now=args.every is None, processing_time=args.every)
        query.awaitTermination()
        stream.finish()
    elif args.command == "repair":
        t = Tables(spark, args.tables)
        maintenance.repair_addresses(spark, t.stored_ledger, t.stored_leaderboard, args.out, s).active.show()
    elif args.command == "reset":
        t = Tables(spark, args.tables)
        maintenance.fresh_start(spark, t.stored_leaderboard, args.out, s).status.show()
    elif args.command == "report":
        fn = getattr(catalog, args.name, None)
        if fn is None or args.name.startswith("_"):
            print(f"no report named {args.name}", file=sys.stderr)
            return 2
        fn(spark, args.tables).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
