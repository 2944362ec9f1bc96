"""Run one job over a folder of landed tables from the command line.

    python -m ticketlake NAME TABLES_DIR [--out PATH] [--show N] [--master URL]
    python -m ticketlake --list
"""

from __future__ import annotations

import argparse
import inspect

from ticketlake.entrypoints import files, history, loads, models

MODULES = (models, files, loads, history)


def available() -> dict:
    """Runs of (spark, tables_dir) defined in the entry-point modules, by name."""
    runs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                runs[name] = fn
    return runs


def main(argv: list[str] | None = None) -> int:
    runs = available()
    parser = argparse.ArgumentParser(prog="python -m ticketlake", description=__doc__.splitlines()[0])
    parser.add_argument("name", nargs="?", help="job to run")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet to this path (overwrites)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", default=None, help="Spark master (default: local[*])")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)
    if args.list or not args.name:
        for name in sorted(runs):
            doc = (inspect.getdoc(runs[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.name not in runs or not args.tables_dir:
        parser.error(f"unknown job {args.name!r} or missing tables folder; see --list")
    from ticketlake.session import build_session

    spark = build_session(args.master or "local[*]")
    result = runs[args.name](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
