"""Command line: ``python -m strata <command> ...`` (or through spark-submit).

Commands:
  run SOURCE_DIR [--folder F] [--now T]   whole medallion run; repeat with the
                                          same --folder to resume after a stop
  load-csv SOURCE_DIR FOLDER              headed CSV extracts to bronze, silver and gold
                                          below FOLDER; repeat to resume after a stop
  daily SOURCE_DIR OUT                    daily revenue per state, written to OUT
  refresh SOURCE_DIR GOLD RUN_FOLDER [--lookback-days N] [--strict-mark] [--plain-keys]
                                          one incremental refresh of stored gold
  refresh-silver GOLD RUN_FOLDER [--lookback-days N]
                                          the same from the stored silver tables
  repair SOURCE_DIR GOLD RUN_FOLDER --after T --until T
                                          recompute every date that rows landed
                                          in (after, until] touch, however old
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from strata.operators.revenue import daily_state_revenue
from strata.plans import gold
from strata.plans.run import build_from_csv, run_all
from strata.sources.readers import read_source
from strata.sources.workspace import fresh_folder
from strata.sources.writers import write_path


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="strata", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run")
    run.add_argument("source_dir")
    run.add_argument("--folder")
    run.add_argument("--now", default=None, help="listing time for file expiry, yyyy-MM-dd HH:mm:ss")
    daily = sub.add_parser("daily")
    daily.add_argument("source_dir")
    daily.add_argument("out")
    refresh = sub.add_parser("refresh")
    refresh.add_argument("source_dir")
    refresh.add_argument("gold")
    refresh.add_argument("run_folder")
    refresh.add_argument("--lookback-days", type=int, default=0)
    refresh.add_argument("--strict-mark", action="store_true",
                         help="recompute only orders placed after midnight of the start date")
    refresh.add_argument("--plain-keys", action="store_true",
                         help="match keys with plain equality, so NULL states are inserted again")
    load = sub.add_parser("load-csv")
    load.add_argument("source_dir")
    load.add_argument("folder")
    silver = sub.add_parser("refresh-silver")
    silver.add_argument("gold")
    silver.add_argument("run_folder")
    silver.add_argument("--lookback-days", type=int, default=0)
    repair = sub.add_parser("repair")
    repair.add_argument("source_dir")
    repair.add_argument("gold")
    repair.add_argument("run_folder")
    repair.add_argument("--after", required=True, help="previous landing cut, yyyy-MM-dd HH:mm:ss")
    repair.add_argument("--until", required=True, help="this landing cut, yyyy-MM-dd HH:mm:ss")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"strata-{args.command}").getOrCreate()
    # Run markers are probed by reading them; Spark warns about each one not written yet.
    spark.sparkContext.setLogLevel("ERROR")

    def raw(name: str):
        return read_source(spark, args.source_dir, name)

    if args.command == "run":
        now = dt.datetime.fromisoformat(args.now) if args.now else dt.datetime.now().replace(microsecond=0)
        folder = args.folder or fresh_folder(spark, "run")
        print(run_all(spark, args.source_dir, folder, now))
    elif args.command == "load-csv":
        print(build_from_csv(spark, args.source_dir, args.folder))
    elif args.command == "refresh-silver":
        gold.refresh_from_silver(spark, args.gold, args.run_folder, args.lookback_days)
    elif args.command == "daily":
        write_path(daily_state_revenue(raw("purchases"), raw("shoppers"), raw("payments")), args.out)
    elif args.command == "repair":
        gold.refresh_touched(spark, args.gold, raw("purchases"), raw("shoppers"), raw("payments"),
                             dt.datetime.fromisoformat(args.after), dt.datetime.fromisoformat(args.until),
                             args.run_folder)
    else:
        gold.refresh_gold(spark, args.gold, raw("purchases"), raw("shoppers"), raw("payments"),
                          args.run_folder, args.lookback_days, inclusive=not args.strict_mark,
                          null_safe=not args.plain_keys)


if __name__ == "__main__":
    main()
