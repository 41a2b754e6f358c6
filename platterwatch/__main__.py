"""Load drive reports into a store, query it, or run one of the built-in jobs."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from platterwatch import LoadHalted, SchemaTooNew, Store, StoreBusy, build_session, load
from platterwatch.jobs import discover_jobs


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:30} {job.__doc__}")
        return 0
    try:
        result_df = _run_command(args)
    except (
        LoadHalted,
        SchemaTooNew,
        StoreBusy,
        FileNotFoundError,
        AnalysisException,
    ) as error:
        print(str(error).partition(";\n")[0], file=sys.stderr)
        return 1
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=60)
    return 0


def _run_command(args: argparse.Namespace) -> DataFrame:
    spark = build_session()
    if args.command == "run":
        return discover_jobs()[args.job](spark, args.data_dir)
    store = Store(spark, args.store, args.database)
    if args.command == "sql":
        store.publish_views()
        return store.sql(args.query)
    option_names = (
        "clean",
        "strict",
        "resume",
        "take_over",
        "installments",
        "row_limit",
    )
    report_df = load(
        args.roots, store, **{name: getattr(args, name) for name in option_names}
    )
    return spark.sql(
        "SELECT status, count(*) AS units, sum(rows_read) AS rows_read, sum(rows_inserted) AS rows_inserted "
        "FROM {report} GROUP BY status ORDER BY status",
        report=report_df,
    )


def _positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not a number above 0")
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    output_parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of the result to show"
    )
    store_parser = argparse.ArgumentParser(add_help=False)
    store_parser.add_argument("store", help="the store's folder")
    store_parser.add_argument(
        "--database", help="the catalog database for the store's views"
    )

    parser = argparse.ArgumentParser(prog="platterwatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    load_parser = subparsers.add_parser(
        "load",
        parents=[store_parser, output_parser],
        help="add CSV files and ZIP archives to a store",
    )
    load_parser.add_argument("roots", nargs="*", help="folders or files, in load order")
    load_parser.add_argument(
        "--clean", action="store_true", help="discard what the store holds"
    )
    load_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail at the first header that does not fit",
    )
    load_parser.add_argument(
        "--resume",
        action="store_true",
        help="skip files that an earlier run has loaded",
    )
    load_parser.add_argument(
        "--take-over",
        action="store_true",
        help="overrule a run that died with the store open",
    )
    load_parser.add_argument(
        "--row-limit",
        type=_positive_int,
        help="stop after the file that brings this many new rows",
    )
    load_parser.add_argument(
        "--installments",
        type=_positive_int,
        default=1,
        help="commit in this many steps",
    )

    sql_parser = subparsers.add_parser(
        "sql",
        parents=[store_parser, output_parser],
        help="query a store's table and views",
    )
    sql_parser.add_argument("query")

    run_parser = subparsers.add_parser(
        "run",
        parents=[output_parser],
        help="run a job over the tables of a data folder",
    )
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("data_dir")

    subparsers.add_parser("jobs", help="list the jobs and what each is for")
    return parser


if __name__ == "__main__":
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("platterwatch").setLevel(logging.INFO)
    sys.exit(main())
