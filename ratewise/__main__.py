"""Command-line jobs: ``spark-submit -m ratewise <job> ...`` or ``python -m ratewise <job> ...``.

Jobs:

* ``ingest``       batch ingest of landed payloads into a warehouse (``--mode``, ``--skip-marts``)
* ``refresh``      take in new payload files, rebuild and check the marts, write the report, print alerts
* ``stream-ingest`` ingest payload files as they land (checkpointed, processes what is there and stops)
* ``backfill``     merge history JSON rates into the warehouse's daily-rate table
* ``build-marts``  rebuild the staged series and marts from raw quote loads
* ``check``        run the nineteen data checks on stored marts and print the results
* ``export``       write the four report datasets as CSV folders

Paths may be on any Hadoop-compatible file system shared by the cluster.
"""

from __future__ import annotations

import argparse
from datetime import date

from ratewise import config
from ratewise.session import build_session


def _date(text: str) -> date:
    return date.fromisoformat(text)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="ratewise")
    sub = p.add_subparsers(dest="job", required=True)

    ingest = sub.add_parser("ingest", help="batch ingest of landed payloads")
    ingest.add_argument("--tables", required=True, help="folder holding payloads.parquet and cpi_readings.parquet")
    ingest.add_argument("--warehouse", required=True)
    ingest.add_argument("--mode", default="all", choices=["all", "bsp", "frankfurter"])
    ingest.add_argument("--skip-marts", action="store_true")
    ingest.add_argument("--as-of", type=_date, default=config.DEFAULT_AS_OF)

    again = sub.add_parser("refresh", help="from newly landed payload files to a published report")
    again.add_argument("--landing", required=True)
    again.add_argument("--tables", required=True, help="folder holding cpi_readings.parquet")
    again.add_argument("--warehouse", required=True)
    again.add_argument("--as-of", type=_date, default=config.DEFAULT_AS_OF)
    again.add_argument("--threshold", type=float, default=None, help="daily change, in percent, that calls for an alert")

    stream = sub.add_parser("stream-ingest", help="ingest payload files as they land")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--warehouse", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--mode", default="all", choices=["all", "bsp", "frankfurter"])
    stream.add_argument("--keep-running", action="store_true")

    backfill = sub.add_parser("backfill", help="merge history JSON rates")
    backfill.add_argument("--tables", required=True)
    backfill.add_argument("--warehouse", required=True)
    backfill.add_argument("--start", type=_date, default=config.HISTORY_START)
    backfill.add_argument("--end", type=_date, default=config.HISTORY_END)

    build = sub.add_parser("build-marts", help="rebuild the staged series and marts")
    build.add_argument("--tables", required=True, help="folder holding fx_quotes.parquet and cpi_readings.parquet")
    build.add_argument("--out", required=True)
    build.add_argument("--as-of", type=_date, default=config.DEFAULT_AS_OF)
    build.add_argument("--base-month", type=_date, default=None)

    check = sub.add_parser("check", help="data checks on stored marts")
    check.add_argument("--marts", required=True)

    export = sub.add_parser("export", help="write the report datasets")
    export.add_argument("--marts", required=True)
    export.add_argument("--cross-rates", required=True, help="keyed cross-rate table folder")
    export.add_argument("--out", required=True)
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session()
    from ratewise.sources import tables

    if args.job == "ingest":
        from ratewise.plans import ingest
        from ratewise.sinks import versioned

        counts = ingest.ingest_batch(
            spark, tables.payloads(spark, args.tables), args.warehouse, tables.cpi_readings(spark, args.tables),
            mode=args.mode, skip_marts=args.skip_marts, as_of=args.as_of,
        )
        path = versioned.write_version(counts, f"{args.warehouse.rstrip('/')}/run_counts")
        print(f"Rows of each run: {path}")
        spark.read.parquet(path).groupBy().sum("daily_rows", "monthly_rows", "cross_rows", "total_rows").show(truncate=False)
    elif args.job == "refresh":
        from ratewise.plans import refresh
        from ratewise.sinks import versioned

        figures = refresh.scheduled_refresh(
            spark, args.landing, args.warehouse, tables.cpi_readings(spark, args.tables), args.as_of, args.threshold
        )
        path = versioned.write_version(figures, f"{args.warehouse.rstrip('/')}/latest_figures")
        alerts = spark.read.parquet(path).where("triggered").count()
        print(f"Newest figures of each series: {path}; series with an alert: {alerts}")
    elif args.job == "stream-ingest":
        from ratewise.streaming import ingest as stream_ingest

        query = stream_ingest.start_incremental_ingest(
            spark, args.landing, args.warehouse, args.checkpoint, mode=args.mode,
            available_now=not args.keep_running,
        )
        query.awaitTermination()
    elif args.job == "backfill":
        from ratewise.plans import ingest

        ingest.backfill_history(
            spark, tables.payloads(spark, args.tables), args.warehouse, tables.cpi_readings(spark, args.tables),
            args.start, args.end,
        )
    elif args.job == "build-marts":
        from ratewise.plans import marts

        marts.build_marts(
            spark, tables.fx_quotes(spark, args.tables), tables.cpi_readings(spark, args.tables), args.out,
            args.as_of, args.base_month,
        ).show(truncate=False)
    elif args.job == "check":
        from ratewise.operators import quality
        from ratewise.plans import marts

        names = ("staged_rates", "trend_mart", "volatility_mart", "real_rate_mart")
        datasets = {n: marts.read_dataset(spark, args.marts, n) for n in names}
        quality.mart_quality_checks(datasets).show(50, truncate=False)
    elif args.job == "export":
        from ratewise.plans import export
        from ratewise.sinks import upserts

        cross = upserts.cross_rates_table(spark, args.cross_rates).read()
        export.report_export(spark, args.marts, cross, args.out).show(truncate=False)


if __name__ == "__main__":
    main()
