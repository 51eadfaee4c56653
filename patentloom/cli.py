"""The command line: one subcommand per job, each printing what the job returns."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from patentloom import plans
from patentloom.jobs import audit, end_to_end, etl, releases, sanitize, titles
from patentloom.plans import companies, countries, dashboard, tables
from patentloom.session import build_session, configure_shuffle_partitions
from patentloom.sources.delimited import write_delimited
from patentloom.sources.extracts import open_extracts, read_year_events
from patentloom.sources.tables import DuplicateKeyError, OccupiedTableError
from patentloom.storage import files
from patentloom.streaming.follow import STREAMING_TABLES, follow
from patentloom.warehouse import open_warehouse

REFRESH_JOBS = {
    "citations": etl.refresh_citation_counts,
    "cpc": etl.refresh_cpc,
    "cpc-detail": etl.refresh_cpc_detail,
    "quality-indicators": etl.refresh_quality_indicators,
}


def analyses() -> dict[str, Callable[..., DataFrame]]:
    """Every public function of :mod:`patentloom.plans` that needs nothing but a session and a folder."""
    found = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            required = [
                p.name
                for p in inspect.signature(function).parameters.values()
                if p.default is p.empty
            ]
            is_public = function.__module__ == module_info.name and not name.startswith(
                "_"
            )
            if is_public and len(required) == 2 and required[0] == "spark":
                found[name] = function
    return found


def _analysis_keys(text: str) -> list[str]:
    try:
        return end_to_end.parse_analyses(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not (name and equals):
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parameter(text: str) -> tuple[str, object]:
    name, value = _assignment(text)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_competitors(args: argparse.Namespace) -> companies.Rivals:
    if not args.rivals:
        return companies.IBM_VS_SAMSUNG
    prefixes, names = zip(*args.rivals)
    return companies.Rivals(names, prefixes, "_vs_".join(prefixes))


def _build_report_options(args: argparse.Namespace) -> end_to_end.ReportOptions:
    return end_to_end.ReportOptions(
        _build_competitors(args), args.min_company_patents, args.min_country_patents
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean the raw extracts, load the warehouse and publish the reports."""
    options = _build_report_options(args)
    return end_to_end.run_end_to_end(
        spark, args.raw, args.workspace, args.analysis, args.skip_analysis, options
    )


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the records of a delivery that loading would drop or overrule, and count them."""
    findings = audit.audit_extracts(spark, args.raw, args.workspace)
    return audit.summarise_findings(findings).orderBy("extract_name", "problem")


def _clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean the raw extracts into staged CSV tables."""
    return etl.clean_extracts(spark, args.raw, args.workspace)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the staged tables and the citation counts into the warehouse."""
    release = args.release or open_extracts(spark, args.raw).name
    if args.direct:
        return etl.profile_warehouse(
            spark, etl.build_warehouse(spark, args.raw, args.workspace, release)
        )
    return etl.load_warehouse(spark, args.raw, args.workspace, release)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild one warehouse table from its extract."""
    return REFRESH_JOBS[args.table](spark, args.raw, args.workspace)


def _update(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge a release of further extract records into all warehouse tables."""
    return releases.update_warehouse(spark, args.raw, args.workspace, args.release)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the first of some releases and merge in the others, skipping those that are in already."""
    configure_shuffle_partitions(
        spark,
        sum(
            files.total_size(spark, raw)
            for raw in args.releases
            if files.exists(spark, raw)
        ),
    )
    return releases.ingest_releases(spark, args.releases, args.workspace).orderBy(
        "release_no", "table_name"
    )


def _merge_titles(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge deliveries of new and corrected titles into the patents table."""
    return (
        titles.merge_title_files(spark, args.deliveries, args.workspace)
        .groupBy("change")
        .count()
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish reports from a warehouse, or straight from raw extracts."""
    warehouse = open_warehouse(spark, args.source)
    if args.events:
        warehouse.year_events = read_year_events(spark, args.events)
    return end_to_end.publish_reports(
        spark, warehouse, args.reports, args.analysis, _build_report_options(args)
    )


def _analyze(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one analysis by name."""
    result = analyses()[args.name](spark, args.source, **dict(args.param))
    return result.orderBy(*result.columns[:3])


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run Spark SQL that names the warehouse tables."""
    return tables.run_sql(spark, args.source, args.statement)


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Assemble the dashboard's datasets from published reports."""
    points = dashboard.dashboard_datasets(
        spark, args.reports, args.start_year, args.end_year, _build_competitors(args)
    )
    return points.orderBy("dataset", "position", "series")


def _sanitize(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rewrite JSON reports as strict JSON."""
    if args.archive:
        return sanitize.sanitize_reports(
            spark, args.reports, args.target or args.reports
        ).drop("strict_json")
    return sanitize.sanitize_folder(spark, args.reports, args.target or args.reports)


def _follow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep a table current from extract files that keep arriving."""
    return follow(spark, args.table, args.inbox, args.raw, args.target, args.interval)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands. Each stores the function that runs it as ``job``."""
    parser = argparse.ArgumentParser(
        prog="patentloom", description="Patent analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    paths = {
        "raw": "folder of raw extracts",
        "workspace": "folder for staging/, warehouse/ and reports/",
        "source": "warehouse folder, or folder of raw extracts",
        "reports": "folder of published reports",
        "deliveries": "folder of <name>_<number>.tsv files",
        "inbox": "folder with a subfolder of arriving files per extract",
        "target": "folder to write to",
    }

    def command(
        job: Callable[..., DataFrame], *folders: str, **settings: object
    ) -> argparse.ArgumentParser:
        name = job.__name__.lstrip("_").replace("_", "-")
        sub = commands.add_parser(
            name, help=job.__doc__, description=job.__doc__, **settings
        )
        sub.set_defaults(job=job)
        for folder in folders:
            sub.add_argument(f"--{folder}", required=True, help=paths[folder])
        sub.add_argument(
            "--output", help="write the whole result as CSV parts to OUTPUT/result.csv"
        )
        sub.add_argument(
            "--rows",
            type=int,
            default=50,
            help="rows of the result to print (default: %(default)s)",
        )
        return sub

    run = command(_run, "raw", "workspace")
    report = command(_report, "source", "reports")
    run.add_argument(
        "--skip-analysis", action="store_true", help="stop once the warehouse is loaded"
    )
    report.add_argument(
        "--events",
        help="folder with the year_events lookup (default: the labels of the source)",
    )
    for sub in (run, report):
        keys = ",".join(end_to_end.report_jobs())
        sub.add_argument(
            "--analysis",
            type=_analysis_keys,
            help=f"reports to publish, in order, out of {keys}",
        )
        sub.add_argument(
            "--min-company-patents", type=int, default=companies.MIN_COMPANY_PATENTS
        )
        sub.add_argument(
            "--min-country-patents", type=int, default=countries.MIN_COUNTRY_PATENTS
        )

    command(_audit, "raw", "workspace")
    command(_clean, "raw", "workspace")
    load = command(_load, "raw", "workspace")
    load.add_argument("--direct", action="store_true", help="bypass the staged tables")
    load.add_argument(
        "--release",
        help="the name of the loaded release (default: that of the raw folder)",
    )
    command(_refresh, "raw", "workspace").add_argument("table", choices=REFRESH_JOBS)
    command(_update, "raw", "workspace").add_argument(
        "release", help="its name; each release counts once"
    )
    command(_ingest, "workspace").add_argument(
        "releases", nargs="+", help="folders of raw extracts, oldest first"
    )
    command(_merge_titles, "deliveries", "workspace")
    command(_sql, "source").add_argument("statement")

    listing = "\n".join(
        f"  {name}: {job.__doc__.splitlines()[0]}"
        for name, job in sorted(analyses().items())
    )
    analyze = command(
        _analyze,
        "source",
        epilog=f"analyses:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    analyze.add_argument("name", choices=analyses(), metavar="NAME")
    analyze.add_argument(
        "--param",
        type=_parameter,
        action="append",
        default=[],
        help="such as k=25 or 'years=[2000,2020]'",
    )

    datasets = command(_dashboard, "reports")
    datasets.add_argument("--start-year")
    datasets.add_argument("--end-year")
    for sub in (run, report, datasets):
        sub.add_argument(
            "--rivals",
            nargs=2,
            type=_assignment,
            metavar="PREFIX=NAME",
            help="two companies to compare",
        )

    strict = command(_sanitize, "reports")
    strict.add_argument(
        "--target", help="folder to write to (default: the reports folder)"
    )
    strict.add_argument(
        "--archive",
        action="store_true",
        help="the reports folder holds report_files.parquet",
    )

    live = command(_follow, "inbox", "target")
    live.add_argument("table", choices=STREAMING_TABLES)
    live.add_argument(
        "--raw", help="folder of the static extracts, for the tables that need one"
    )
    live.add_argument(
        "--interval",
        help="keep polling, such as every '10 minutes' (default: catch up and stop)",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("patentloom").setLevel(logging.INFO)
    spark = build_session()
    try:
        if inputs := getattr(args, "source", None) or getattr(args, "raw", None):
            configure_shuffle_partitions(spark, files.total_size(spark, inputs))
        result = args.job(spark, args)
    except (
        FileNotFoundError,
        DuplicateKeyError,
        OccupiedTableError,
        files.UnfinishedWriteError,
    ) as problem:
        raise SystemExit(f"patentloom: {problem}") from problem
    if args.output:
        write_delimited(result, f"{args.output}/result.csv")
    else:
        result.show(args.rows, truncate=80)
