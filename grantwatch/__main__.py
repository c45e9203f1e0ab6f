"""Command line: run one job over a folder of extracts.

    python -m grantwatch <job> <tables_dir> [--out PATH] [--show N]
    python -m grantwatch run <tables_dir> --store PATH [--login PATTERN] [--database PATTERN]
    python -m grantwatch --list

``run`` processes every capture without a committed run into the store (the
weekly job) and prints the ledger rows it committed.

Without ``--out`` the first rows are printed; with it the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from grantwatch import jobs
from grantwatch.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="grantwatch", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--store")
    parser.add_argument("--login", default="%")
    parser.add_argument("--database", default="%")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.job == "run":
        if not args.tables_dir or not args.store:
            parser.error("run needs tables_dir and --store")
        from grantwatch.plans.run import run_audit
        from grantwatch.sources.tables import Tables
        spark = build_session(master=args.master)
        ledger = run_audit(spark, Tables(spark, args.tables_dir), args.store, args.login,
                           args.database)
        ledger.orderBy("instance", "run_id").show(args.show, truncate=False)
        return 0
    if args.list or not args.job:
        print("\n".join(sorted(known)))
        return 0
    if args.job not in known or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; see --list")
    spark = build_session(master=args.master)
    result = known[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
