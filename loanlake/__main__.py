"""Command line: ``python -m loanlake backfill ...`` or ``python -m loanlake job NAME ...``.

``backfill`` builds every layer of the mart for a month range (rerunnable and
resumable); ``job`` runs one named job and writes its result as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from loanlake.session import build_session
from loanlake.sources.tables import SOURCE_FORMAT_CONF


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="loanlake")
    sub = parser.add_subparsers(dest="command", required=True)
    bf = sub.add_parser("backfill", help="build bronze, silver and gold for a month range")
    bf.add_argument("--source", required=True, help="folder of the raw tables")
    bf.add_argument("--mart", required=True, help="folder of the data mart")
    bf.add_argument("--start", default="2023-01-01")
    bf.add_argument("--end", default="2025-12-01")
    bf.add_argument("--dpd", type=int, default=30)
    bf.add_argument("--mob", type=int, default=6)
    bf.add_argument("--no-resume", action="store_true", help="redo every step")
    bf.add_argument("--bronze-format", default="parquet", choices=["parquet", "csv"])
    jb = sub.add_parser("job", help="run one named job and write its result")
    jb.add_argument("name")
    jb.add_argument("--source", required=True)
    jb.add_argument("--output", required=True, help="folder to write the result to (Parquet)")
    jb.add_argument("--target", help="folder of the table that the job keeps current between runs")
    for command in (bf, jb):
        command.add_argument("--source-format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None, help="Spark master, when not given by spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    if args.command == "backfill":
        from loanlake.plans import backfill
        layout = backfill.run_backfill(spark, args.source, args.mart, args.start, args.end, args.dpd, args.mob,
                                       resume=not args.no_resume, bronze_format=args.bronze_format,
                                       source_format=args.source_format)
        backfill.layer_counts(spark, layout, args.start, args.end, args.dpd, args.mob).orderBy("snapshot_date").show(1000, False)
    else:
        from loanlake.plans import jobs
        job = getattr(jobs, args.name, None)
        if job is None or args.name.startswith("_"):
            parser.error(f"unknown job {args.name}")
        if args.target and "target" not in inspect.signature(job).parameters:
            parser.error(f"{args.name} keeps no table between runs")
        spark.conf.set(SOURCE_FORMAT_CONF, args.source_format)
        try:
            result = job(spark, args.source, **({"target": args.target} if args.target else {}))
            result.write.mode("overwrite").parquet(args.output)
        finally:
            spark.conf.unset(SOURCE_FORMAT_CONF)
    return 0


if __name__ == "__main__":
    sys.exit(main())
