"""Run one job from the command line.

    python -m callscore JOB TABLES_FOLDER [--out PATH] [--show N] [--master URL]

Under ``spark-submit``, submit a script that calls ``callscore.__main__.main()``
and ship the package with ``--py-files``.

Jobs are the public functions of ``callscore.plans`` and
``callscore.streaming.jobs`` that take ``(spark, base_dir)``.  With
``--out`` the result is written as Parquet to a new folder (an existing
one is an error); otherwise the first ``--show`` rows are printed.
``--list`` prints the job names.  Without ``--master`` the master comes
from ``spark-submit`` or the Spark defaults.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from callscore.plans import assembly, corpus, model_calls, modeling, review, scores
from callscore.session import build_session
from callscore.streaming import jobs as streams

MODULES = (assembly, corpus, model_calls, modeling, review, scores, streams)


def available_jobs() -> dict[str, Callable]:
    """Job name to function, for every public (spark, base_dir) function of the job modules."""
    found: dict[str, Callable] = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "base_dir"] and len(required) == 2:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m callscore", description="Run one callscore job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables", nargs="?", help="folder holding the <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing (default 20)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="print the job names and stop")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.list:
        print("\n".join(jobs))
        return 0
    if not args.job or not args.tables:
        parser.error("JOB and TABLES_FOLDER are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")

    spark = build_session(args.master, app_name=f"callscore-{args.job}")
    result = jobs[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
        print(f"wrote {args.job} to {args.out}")
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
