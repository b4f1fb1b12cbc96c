"""Run one job from the command line.

    python -m immolens dept_price_summary /data/landing --output /data/immolens
    spark-submit --py-files immolens.zip -m immolens etl_full_refresh s3a://bucket/landing \\
        --output s3a://bucket/immolens --checkpoint s3a://bucket/checkpoints

Prints the first rows of the job's result and its row count.
"""

from __future__ import annotations

import argparse

from immolens.plans import (
    analytics,
    catalog,
    indicators,
    market,
    outlines,
    pages,
    regions,
    reviews,
    sales,
    storage,
    stored_sales,
    transactions,
    trends,
)
from immolens.session import OUTPUT_DIR_CONF, build_session
from immolens.streaming import listings_stream, transactions_stream


def _jobs() -> dict:
    modules = [transactions, indicators, regions, market, analytics, reviews, catalog, pages,
               outlines, sales, storage, stored_sales, trends, transactions_stream, listings_stream]
    jobs = {}
    for module in modules:
        for name in dir(module):
            if name.startswith("run_"):
                jobs[name[len("run_"):]] = getattr(module, name)
    return jobs


def main(argv: list[str] | None = None) -> int:
    jobs = _jobs()
    parser = argparse.ArgumentParser(prog="python -m immolens", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(jobs), help="job to run")
    parser.add_argument("landing_dir", help="folder holding the landed raw tables")
    parser.add_argument("--output", help="shared folder for stored tables and exports")
    parser.add_argument("--checkpoint", help="shared folder for streaming progress and lineage cuts")
    parser.add_argument("--master", help="Spark master, when not launched by spark-submit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    args = parser.parse_args(argv)
    extra = {"spark.checkpoint.dir": args.checkpoint} if args.checkpoint else None
    spark = build_session(args.master, app_name=f"immolens-{args.job}", extra=extra)
    if args.output:
        spark.conf.set(OUTPUT_DIR_CONF, args.output)
    result = jobs[args.job](spark, args.landing_dir)
    if args.show:
        result.show(args.show, truncate=False)
    print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
