"""Command line: run one job over a folder of landed tables and save its result.

    python -m trackline list
    python -m trackline run weather_monthly_from_daily --source /data/landed --output /data/out/weather_monthly

The session comes from ``spark-submit`` settings (or local mode when run directly); the
checkpoint folder must be set for jobs that write intermediate tables.
"""

from __future__ import annotations

import argparse
import inspect

from trackline.plans import (
    analysis,
    fetch,
    geography,
    models,
    network,
    publish,
    punctuality,
    registry,
    revisions,
    stages,
    stations,
    weather,
)
from trackline.streaming import jobs as streaming_jobs

MODULES = [
    stations, geography, registry, weather, fetch, punctuality, revisions, analysis, network, stages, publish, models, streaming_jobs,
]


def available_jobs() -> dict:
    """Every public function of the job modules taking exactly (spark, source_dir)."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"] and all(
                p.default is not inspect.Parameter.empty for p in list(inspect.signature(fn).parameters.values())[2:]
            ):
                jobs[name] = fn
    return jobs


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="trackline")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("--source", required=True, help="folder holding one Parquet dataset per input table")
    run.add_argument("--output", required=True, help="folder to write the result to (overwritten)")
    run.add_argument("--checkpoint-dir", help="shared folder for checkpoints, if the session names none")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    from trackline.session import build_session

    spark = build_session()
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    jobs[args.job](spark, args.source).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()

