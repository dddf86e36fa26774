"""Command line: run the end-to-end job, an ingest job or one report.

    python -m tillroll etl --tables DIR --out DIR
    python -m tillroll ingest --file-type sales --file-path DIR --output-path DIR \
        [--date-column transaction_date] [--format csv|parquet]
    python -m tillroll report NAME --tables DIR --out DIR [--format parquet|csv]
    python -m tillroll reports

Master, memory and ``spark.checkpoint.dir`` come from spark-submit or the
environment, as for any Spark application.
"""

from __future__ import annotations

import argparse
import sys

from tillroll.plans import etl, ingest, reports
from tillroll.plans.tables import Tables
from tillroll.session import build_session
from tillroll.sources.files import write_table


def report_names() -> list[str]:
    """Reports runnable by name: public functions of ``plans.reports`` that
    take a session and a tables folder."""
    import inspect
    names = []
    for name, fn in inspect.getmembers(reports, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == reports.__name__ and params == ["spark", "folder"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    p_etl = sub.add_parser("etl", help="validate, clean, enrich and export everything")
    p_etl.add_argument("--tables", required=True, help="folder with txn_raw, product_raw, store_raw")
    p_etl.add_argument("--out", required=True, help="output folder")

    p_ing = sub.add_parser("ingest", help="ingest one landed CSV feed")
    p_ing.add_argument("--file-type", required=True, choices=sorted(ingest.FEEDS))
    p_ing.add_argument("--file-path", required=True)
    p_ing.add_argument("--output-path", required=True)
    p_ing.add_argument("--date-column")
    p_ing.add_argument("--format", default="csv", choices=["csv", "parquet"])

    p_rep = sub.add_parser("report", help="write one report")
    p_rep.add_argument("name", choices=report_names())
    p_rep.add_argument("--tables", required=True)
    p_rep.add_argument("--out", required=True)
    p_rep.add_argument("--format", default="parquet", choices=["parquet", "csv"])

    sub.add_parser("reports", help="list the reports")

    args = parser.parse_args(argv)
    if args.command == "reports":
        print("\n".join(report_names()))
        return 0
    spark = build_session()
    if args.command == "etl":
        t = Tables(spark, args.tables)
        paths = etl.run_etl(spark, t.txn_raw, t.product_raw, t.store_raw, args.out)
        for name, path in paths.items():
            print(f"{name}\t{path}")
    elif args.command == "ingest":
        ingest.ingest(spark, args.file_type, args.file_path, args.output_path,
                      date_column=args.date_column, format=args.format)
    else:
        df = getattr(reports, args.name)(spark, args.tables)
        write_table(df, args.out, args.format)
    return 0


if __name__ == "__main__":
    sys.exit(main())
