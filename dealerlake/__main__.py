"""Command line: land, normalise, deliver, report, or run any named job and save its result.

    python -m dealerlake land      --input /data/shop --target /warehouse/shop
    python -m dealerlake normalize --input /data/shop --target /warehouse/shop [--skip-loaded]
    python -m dealerlake deliver   --input /data/shop --target /warehouse/shop
    python -m dealerlake correct   --input /data/shop --target /warehouse/shop
    python -m dealerlake report    --target /warehouse/shop --output /reports/all
    python -m dealerlake job brand_year_price_norm --input /data/shop --output /reports/brand_year

``land`` and ``normalize`` write into the table store at ``--target``. ``deliver`` does both for what
is new in the input, ``correct`` brings stored sales up to date with it, and ``report`` answers all reports from
the stored tables alone. ``job``
answers from that store after adding what is new in the input, if one is given. It
runs one of the named jobs over the input folder and writes its rows as
Parquet to ``--output`` (or shows them when no output is given). Under
spark-submit the cluster's settings are kept; ``--master`` is only for runs
outside it.
"""

from __future__ import annotations

import argparse

from dealerlake.plans import analyses, approx, checks, corrections, deliveries, jobs, loads, pipeline, withdrawals
from dealerlake.session import build_session
from dealerlake.sources import readers
from dealerlake.sources.store import TableStore

MODULES = [jobs, checks, analyses, loads, approx, corrections, withdrawals]


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dealerlake")
    parser.add_argument("command", choices=["land", "normalize", "deliver", "correct", "report", "job"])
    parser.add_argument("name", nargs="?", help="job name for the 'job' command")
    parser.add_argument("--input", help="folder holding the input tables; not needed for 'report'")
    parser.add_argument("--target", help="table store root")
    parser.add_argument("--output", help="where the 'job' command writes its rows as Parquet")
    parser.add_argument("--skip-loaded", action="store_true", help="skip raw ids already loaded as sales")
    parser.add_argument("--master", help="Spark master; taken from the environment when omitted")
    args = parser.parse_args(argv)

    if not args.input and args.command != "report":
        parser.error("--input is required")
    if not args.target and args.command != "job":
        parser.error("--target is required")

    spark = build_session(args.master)
    spark.sparkContext.setLogLevel("ERROR")
    if args.command == "report":
        result = jobs.stored_reports(spark, args.target)
    elif args.command == "job":
        if args.target:
            jobs.use_store(spark, args.input, TableStore(spark, args.target))
        result = find_job(args.name)(spark, args.input)
    else:
        store, feed = TableStore(spark, args.target), readers.read_feed(spark, args.input)
        if args.command == "land":
            pipeline.land(store, feed)
        elif args.command == "correct":
            corrections.apply_corrections(store, feed)
        elif args.command == "deliver":
            deliveries.load_delivery(store, feed, readers.read_lists(spark, args.input))
        else:
            pipeline.normalize(store, readers.read_lists(spark, args.input), skip_loaded=args.skip_loaded)
        return
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
