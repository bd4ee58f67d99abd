"""Command line: run the analyses over a folder of Parquet tables.

    python -m tickerlens list
    python -m tickerlens run NAME --data DIR --out DIR      # one analysis, written as TSV
    python -m tickerlens run-all --data DIR --out DIR       # the three jobs, one folder each

The folder must hold ``quotes.parquet``, ``listings.parquet`` and, for the feed jobs,
``feed_lines.parquet``. ``--master`` sets the Spark master when not submitted to a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tickerlens.plans import jobs, queries
from tickerlens.session import build_session
from tickerlens.sources.sinks import write_tsv
from tickerlens.sources.tables import read_listings, read_quotes
from tickerlens.streaming import runs


def runners() -> dict:
    """Every named analysis taking (spark, data_dir)."""
    found = {}
    for module in (queries, runs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "data_dir"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tickerlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named analyses")
    run = sub.add_parser("run", help="run one analysis and write it as tab-separated text")
    run.add_argument("name")
    run_all = sub.add_parser("run-all", help="run the three jobs and write their reports")
    for p in (run, run_all):
        p.add_argument("--data", required=True, help="folder of Parquet tables")
        p.add_argument("--out", required=True, help="output folder")
        p.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    args = parser.parse_args(argv)

    named = runners()
    if args.command == "list":
        for name, fn in sorted(named.items()):
            print(f"{name}\t{(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    spark = build_session(args.master)
    if args.command == "run":
        if args.name not in named:
            parser.error(f"unknown analysis {args.name!r}; see 'list'")
        write_tsv(named[args.name](spark, args.data), args.out)
    else:
        for row in jobs.run_all_analyses(read_quotes(spark, args.data), read_listings(spark, args.data), args.out).collect():
            print(f"{row.report}\t{row.row_count}\t{row.path}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
