"""Command line: run one job over a data folder and show or store its result.

    python -m citelake top_spenders /data/citations
    python -m citelake refresh_all /data/citations --output /lake/reports/spenders
    python -m citelake load_folder /landing --lake /lake/citations
    python -m citelake --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from citelake import jobs
from citelake.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    """Public job functions taking (spark, base_dir), by name."""
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="citelake", description="Run a citelake job over a data folder.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding the raw tables, or for load_folder the batch files")
    parser.add_argument("--output", help="write the result as Parquet to this path (replacing it)")
    parser.add_argument("--lake", help="where load_folder keeps its tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing (default 20)")
    parser.add_argument("--master", default=None, help="Spark master; default: the environment's")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    catalogue = available_jobs()
    if args.list:
        for name, fn in sorted(catalogue.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in catalogue or not args.data_dir:
        parser.error("give a job name from --list and a data folder")
    from citelake.session import build_session

    spark = build_session(args.master)
    options = {"lake": args.lake} if args.lake else {}
    result = catalogue[args.job](spark, args.data_dir, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
