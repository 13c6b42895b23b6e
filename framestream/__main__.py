"""Run one job from the command line.

    python -m framestream JOB TABLES_FOLDER [--out PATH] [--format parquet] [--show N]
    python -m framestream --list

With ``--out`` the result is written (overwriting PATH); otherwise the first
rows are shown.  Spark settings come from ``spark-submit`` or the
environment; when no master is given the job runs locally, with the settings
in :data:`framestream.session.RECOMMENDED` wherever none are configured.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import os
import sys

if not __package__:
    # run as a file (spark-submit framestream/__main__.py): make the package importable
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

batch = importlib.import_module("framestream.plans.batch")
images = importlib.import_module("framestream.plans.images")
io = importlib.import_module("framestream.plans.io")
recordings = importlib.import_module("framestream.plans.recordings")
streams = importlib.import_module("framestream.plans.streams")
get_session = importlib.import_module("framestream.session").get_session

_MODULES = (batch, images, io, recordings, streams)
_SHARED = {"records", "valid", "stream_records"}


def jobs() -> dict:
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in _SHARED:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m framestream", description="Run a framestream job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding frame_messages.parquet and the other tables")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder; use --list")
    spark = get_session()
    df = available[args.job](spark, args.tables)
    if args.out:
        df.write.mode("overwrite").format(args.format).save(args.out)
    else:
        df.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
