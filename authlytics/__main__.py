"""Command-line runner: ``python -m authlytics <query> --data DIR [--set name=value ...]``.

Runs one query from :mod:`authlytics.plans` and shows its rows, or writes them
as Parquet with ``--out``.  ``python -m authlytics --list`` names the queries.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from pyspark.sql import SparkSession

from authlytics.plans import compaction, curated, dashboard, events, history, ingest, monitoring, schedule, settlements, streams

MODULES = [dashboard, compaction, curated, monitoring, ingest, history, events, schedule, settlements, streams]


def available() -> dict:
    """Every public query function: first two parameters ``spark`` and ``data_dir``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def parse_value(text: str):
    """JSON when it parses (numbers, lists, null, booleans), otherwise the text itself."""
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m authlytics", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query name")
    parser.add_argument("--data", help="folder holding auth_raw, auth_messages and topic_routes")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="query parameter, e.g. --set as_of='2026-03-02 00:00:00' --set minutes=30")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=50, help="rows to show (default 50)")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)
    queries = available()
    if args.list or not args.query:
        for name in sorted(queries):
            doc = (queries[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.query not in queries:
        parser.error(f"unknown query {args.query!r}; see --list")
    if not args.data:
        parser.error("--data is required")
    params = dict(item.split("=", 1) for item in args.set)
    spark = SparkSession.builder.appName(f"authlytics-{args.query}").getOrCreate()
    df = queries[args.query](spark, args.data, **{k: parse_value(v) for k, v in params.items()})
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
