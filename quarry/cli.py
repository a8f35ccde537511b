"""Command-line entry point for the jobs: ``spark-submit quarry/cli.py <job> [options]``.

Jobs:
  extract        page through recorded responses into the raw zone
  stage          stage the raw zone as Avro
  daily-run      extract, then stage the days that extracted
  backfill       daily-run in chunks of days, resumable
  stream-stage   stage responses arriving as Parquet files (Structured Streaming)
  refresh-stats  recompute driver_statistics in batch
  stream-stats   keep driver_statistics current from arriving ride files
  partition-payments  write the month-partitioned payment table

The service token is read from the environment variable ``SALES_API_TOKEN``.
"""

from __future__ import annotations

import argparse
import os
import sys


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="quarry")
    sub = p.add_subparsers(dest="job", required=True)
    for name in ("extract", "daily-run", "backfill"):
        s = sub.add_parser(name)
        s.add_argument("--responses", required=True, help="Parquet table of service responses")
        s.add_argument("--root", required=True, help="zone root")
        s.add_argument("--dates", nargs="*", help="only these sale dates")
        if name == "extract":
            s.add_argument("--on-error", default="stop", choices=["stop", "fail"])
        if name == "backfill":
            s.add_argument("--days-per-chunk", type=int, default=7)
            s.add_argument("--name", default="backfill")
    s = sub.add_parser("stage")
    s.add_argument("--raw-root", required=True)
    s.add_argument("--stg-root", required=True)
    s = sub.add_parser("stream-stage")
    s.add_argument("--source", required=True)
    s.add_argument("--root", required=True)
    s.add_argument("--checkpoint", required=True)
    s = sub.add_parser("refresh-stats")
    s.add_argument("--rides", required=True)
    s.add_argument("--warehouse", required=True)
    s = sub.add_parser("stream-stats")
    s.add_argument("--source", required=True)
    s.add_argument("--warehouse", required=True)
    s.add_argument("--checkpoint", required=True)
    s = sub.add_parser("partition-payments")
    s.add_argument("--payments", required=True)
    s.add_argument("--table", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from pyspark.sql import functions as F

    from quarry.plans import payments, sales
    from quarry.session import build_session
    from quarry.sources import sales_service
    from quarry.streaming import rides as ride_streams
    from quarry.streaming import sales as sales_streams

    spark = build_session(app_name=f"quarry-{args.job}")
    token = os.environ.get("SALES_API_TOKEN")
    if args.job in ("extract", "daily-run", "backfill"):
        responses = spark.read.parquet(args.responses)
        requests = sales_service.all_requests(responses)
        if args.dates:
            requests = requests.filter(F.col("sale_date").isin(args.dates))
        if args.job == "extract":
            result = sales.extract_sales(spark, responses, args.root, token, requests, on_error=args.on_error)
        elif args.job == "daily-run":
            result = sales.daily_run(spark, responses, args.root, token, requests)
        else:
            result = sales.backfill(spark, responses, args.root, token, requests,
                                    days_per_chunk=args.days_per_chunk, job_name=args.name)
        result.groupBy().agg(F.count(F.lit(1)).alias("days"), F.sum("pages_saved").alias("pages")).show()
    elif args.job == "stage":
        sales.stage_sales(spark, args.raw_root, args.stg_root).groupBy("success").count().show()
    elif args.job == "stream-stage":
        sales_streams.start_sales_staging_stream(spark, args.source, args.root, args.checkpoint,
                                                 token).awaitTermination()
    elif args.job == "refresh-stats":
        ride_streams.refresh_driver_statistics(spark, spark.read.parquet(args.rides), args.warehouse).count()
    elif args.job == "stream-stats":
        ride_streams.start_driver_statistics_stream(spark, args.source, args.warehouse,
                                                    args.checkpoint).awaitTermination()
    elif args.job == "partition-payments":
        payments.write_monthly_partitions(spark.read.parquet(args.payments), args.table)
        payments.partition_summary(spark, args.table).show()
    return 0


if __name__ == "__main__":
    sys.exit(main())
