"""Run the retail analytics jobs from the command line or through spark-submit."""

from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll import queries
from tillroll.plans import ingest
from tillroll.plans.analysis import STAGES, full_analysis
from tillroll.plans.stages import Options
from tillroll.schemas import FEED_LINES, RAW_LINES, conform_to_schema
from tillroll.session import local_session
from tillroll.sources.results import WRITE_MODES, ResultStore
from tillroll.streaming import totals
from tillroll.streaming.exports import ExportLoader
from tillroll.streaming.job import StreamJob
from tillroll.streaming.lines import CleanLines, CorrectedLines
from tillroll.streaming.words import WordFrequencies

LINE_JOBS = {
    "clean-lines": CleanLines,
    "corrected-lines": CorrectedLines,
    "customer-features": totals.CustomerFeatures,
    "daily-revenue": totals.DailyRevenue,
    "daypart-sales": totals.DaypartSales,
    "invoice-totals": totals.InvoiceTotals,
    "revenue-trend": totals.RevenueTrend,
}
STREAM_JOBS = {
    **LINE_JOBS,
    "word-frequencies": WordFrequencies,
    "exports": ExportLoader,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print the first rows of its result."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if getattr(arguments, "history", None) and arguments.job not in LINE_JOBS:
        parser.error(f"--history does not apply to {arguments.job}")
    spark = (
        local_session()
        if arguments.local
        else SparkSession.builder.appName("tillroll").getOrCreate()
    )
    arguments.run(spark, arguments).show(arguments.rows, truncate=60)


def _run_ingest(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Load a folder of CSV exports as the raw line table."""
    return ingest.ingest_exports(spark, arguments.input, arguments.output)


def _run_clean_exports(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Clean a folder of CSV exports and write the result as UTF-8 CSV."""
    return ingest.clean_exports(spark, arguments.input, arguments.output)


def _run_analysis(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run all or selected analysis stages; with no input, resume from the stored clean table."""
    raw = None
    if arguments.exports:
        raw = ingest.ingest_exports(spark, arguments.exports, arguments.output)
    elif arguments.lines:
        raw = spark.read.parquet(arguments.lines)
    options = Options(silhouette_sample=arguments.silhouette_sample)
    return full_analysis(
        spark,
        raw,
        arguments.output,
        arguments.stages,
        arguments.mode,
        arguments.format,
        options=options,
    )


def _run_stream(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Incrementally update a table from the files in a landing folder."""
    job = _open_job(spark, arguments)
    if arguments.every:
        job.start(arguments.landing, arguments.every).awaitTermination()
    else:
        job.catch_up(arguments.landing)
    return job.read()


def _merge(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Merge one numbered batch of feed rows into a stored table."""
    job = _open_job(spark, arguments)
    job.apply(
        conform_to_schema(
            spark.read.parquet(arguments.delivery), FEED_LINES, arguments.delivery
        ),
        arguments.batch,
    )
    return job.read()


def _run_query(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run one named query on a folder of input tables."""
    result = queries.catalogue()[arguments.name](spark, arguments.data_dir)
    return (
        ResultStore(spark, arguments.output).write(arguments.name, result)
        if arguments.output
        else result
    )


def _show_result(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Print a stored result, ordered by its columns."""
    result = ResultStore(spark, arguments.output, arguments.format).read(
        arguments.result
    )
    return result.orderBy(result.columns)


def _open_job(spark: SparkSession, arguments: Namespace) -> StreamJob:
    job = STREAM_JOBS[arguments.job](spark, arguments.output)
    if arguments.history:
        job.load_history(
            conform_to_schema(
                spark.read.parquet(arguments.history), RAW_LINES, arguments.history
            )
        )
    return job


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillroll", description=__doc__)
    parser.add_argument(
        "--local", action="store_true", help="use a session tuned for this one machine"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], DataFrame]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    for export_parser in (
        add_command("ingest", _run_ingest),
        add_command("clean-exports", _run_clean_exports),
    ):
        export_parser.add_argument("input", help="folder of Latin-1 CSV exports")
        export_parser.add_argument(
            "output", help="folder for the table and its quarantine"
        )

    analyse = add_command("analyse", _run_analysis)
    analyse.add_argument("output", help="folder for the results")
    source_group = analyse.add_mutually_exclusive_group()
    source_group.add_argument("--lines", help="Parquet table of raw invoice lines")
    source_group.add_argument(
        "--exports", help="one Latin-1 CSV export, or a folder of them"
    )
    analyse.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)
    analyse.add_argument("--mode", choices=WRITE_MODES, default="overwrite")
    analyse.add_argument(
        "--silhouette-sample",
        type=int,
        metavar="N",
        help="estimate it from N customers",
    )

    show = add_command("show", _show_result)
    show.add_argument("output", help="folder of the results")
    show.add_argument("result", help="for example top_customers or charts/histogram")
    for result_parser in (analyse, show):
        result_parser.add_argument(
            "--format", choices=["parquet", "orc", "json", "csv"], default="parquet"
        )

    stream = add_command("stream", _run_stream)
    merge = add_command("merge", _merge)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("landing", help="folder to watch")
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, for example with '1 hour'"
    )
    merge.add_argument("job", choices=LINE_JOBS)
    merge.add_argument("delivery", help="Parquet table of feed rows")
    merge.add_argument(
        "--batch", type=int, required=True, help="the delivery's number, rising from 0"
    )
    for job_parser in (stream, merge):
        job_parser.add_argument("output", help="the job's own folder")
        job_parser.add_argument(
            "--history", help="Parquet table of raw lines to start from"
        )

    query = add_command("query", _run_query)
    catalogue = queries.catalogue()
    query.formatter_class = RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {catalogue[name].__doc__.splitlines()[0]}"
        for name in sorted(catalogue)
    )
    query.add_argument(
        "name", choices=catalogue, metavar="NAME", help="one of the queries below"
    )
    query.add_argument("data_dir", help="folder of the Parquet input tables")
    query.add_argument("--output", help="folder in which to store the result")
    return parser
