"""Security log analytics on Spark. Each command runs one job and exits with status 1 on failure."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from vigilog.catalog import QUERIES, STREAM_JOBS
from vigilog.functions.times import HOUR
from vigilog.learning import hostile_sources, malicious_requests
from vigilog.learning import queries as learning
from vigilog.operators.investigation.queries import run_sql
from vigilog.plans import (
    ingest,
    publishing,
    reports,
    scheduled_load,
    stages,
    summaries,
    upkeep,
)
from vigilog.plans.audit import Audit, append_directory, load_directory
from vigilog.plans.cases import write_cases
from vigilog.plans.workspace import Workspace
from vigilog.schemas import (
    DEFAULT_YEAR,
    DIRECTORY_FIELDS,
    KINDS_BY_TABLE,
    LOG_KINDS,
    LogKind,
)
from vigilog.session import start_session
from vigilog.sources.batch_tables import BatchId
from vigilog.sources.csv_files import export_csv, read_records
from vigilog.sources.datasets import period, read_table, read_tables
from vigilog.streaming.audit import AuditJob
from vigilog.streaming.ingest import LineIngest
from vigilog.streaming.inputs import start_log_file_stream, stream_parquet

log = logging.getLogger("vigilog")

_PARSER = argparse.ArgumentParser(prog="vigilog", description=__doc__)
_PARSER.add_argument("--master", help="Spark master URL; leave out under spark-submit")
_PARSER.add_argument(
    "--spark-log", default="ERROR", help="Spark's own log level (default: %(default)s)"
)
_COMMANDS = _PARSER.add_subparsers(required=True, metavar="COMMAND")


def option(*flags: str, **kwargs) -> tuple[tuple[str, ...], dict]:
    return flags, kwargs


def command(*options: tuple[tuple[str, ...], dict]) -> Callable:
    """Register a function of (spark, args) as a subcommand, using its name and its docstring as help text."""

    def register(job: Callable[[SparkSession, Namespace], None]) -> Callable:
        parser = _COMMANDS.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        for flags, kwargs in options:
            parser.add_argument(*flags, **kwargs)
        parser.set_defaults(job=job)
        return job

    return register


WORKSPACE_ARG = option("workspace", help="the folder that holds tables and reports")
DATA_ARG = option("data", help="a folder of tables, such as WORKSPACE/tables")
TABLE_ARG = option("table", choices=KINDS_BY_TABLE)
ACCESS_LOGS_OPTION = option(
    "--access", nargs="+", default=(), help="web access log files, folders or patterns"
)
AUTH_LOGS_OPTION = option(
    "--auth", nargs="+", default=(), help="SSH log files, folders or patterns"
)
DIRECTORY_OPTION = option(
    "--directory", required=True, help="the employee directory CSV"
)
YEAR_OPTION = option(
    "--year",
    type=int,
    default=DEFAULT_YEAR,
    help="the year of syslog dates (default: %(default)s)",
)
SINCE_OPTION = option(
    "--since", type=datetime.fromisoformat, help="leave out the events before this time"
)
UNTIL_OPTION = option(
    "--until",
    type=datetime.fromisoformat,
    help="leave out the events from this time on",
)
ROWS_OPTION = option(
    "--rows", type=int, default=20, help="how many rows to print (default: %(default)s)"
)
OUT_OPTION = option(
    "--out", help="write the whole result to this folder as CSV instead of printing"
)


def _show_or_export(df: DataFrame, args: Namespace, name: str = "") -> None:
    if args.out:
        export_csv(df, f"{args.out}/{name}" if name else args.out)
    else:
        df.show(args.rows, truncate=100)


@command(
    WORKSPACE_ARG,
    ACCESS_LOGS_OPTION,
    AUTH_LOGS_OPTION,
    option("--stages", nargs="+", choices=stages.STAGES, default=stages.STAGES),
    option(
        "--single-file",
        action="store_true",
        help="write each dashboard CSV as the one file part-all.csv",
    ),
    YEAR_OPTION,
    ROWS_OPTION,
)
def run(spark: SparkSession, args: Namespace) -> None:
    """Parse logs, store them, run the detections and export the dashboards, or run only the selected stages."""
    workspace = Workspace(spark, args.workspace)
    manifest = stages.logs_to_reports(
        workspace, args.access, args.auth, args.stages, args.year, args.single_file
    )
    if "hunt" in args.stages:
        for name in reports.DETECTIONS:
            reports.read_detection_findings(workspace.detection_report(), name).show(
                args.rows, truncate=100
            )
    manifest.show(truncate=False)


@command(
    WORKSPACE_ARG,
    ACCESS_LOGS_OPTION,
    AUTH_LOGS_OPTION,
    YEAR_OPTION,
    ROWS_OPTION,
    OUT_OPTION,
)
def hunt(spark: SparkSession, args: Namespace) -> None:
    """Ingest access logs, auth logs or both, and output each detection's findings with all columns."""
    workspace = Workspace(spark, args.workspace)
    stages.run_detection_pipeline(workspace, args.access, args.auth, args.year)
    for name in reports.DETECTIONS:
        _show_or_export(
            reports.read_detection_findings(workspace.detection_report(), name),
            args,
            name,
        )


@command(
    WORKSPACE_ARG, option("folder", help="where the dashboard looks for its files")
)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Refresh the dashboard's three CSV files from the stored tables, using fixed file names."""
    row_counts = publishing.publish_dashboards(
        spark, Workspace(spark, args.workspace).events, args.folder
    )
    for path, row_count in row_counts.items():
        print(f"{path}: {row_count} rows")


@command(
    WORKSPACE_ARG,
    DIRECTORY_OPTION,
    option(
        "--gap",
        type=int,
        default=HOUR,
        help="the most seconds between linked findings (default: %(default)s)",
    ),
    SINCE_OPTION,
    UNTIL_OPTION,
    ROWS_OPTION,
    OUT_OPTION,
)
def cases(spark: SparkSession, args: Namespace) -> None:
    """Correlate findings from the stored tables into one case per IP and attack, account compromises first."""
    workspace = Workspace(spark, args.workspace)

    def read_events(kind: LogKind) -> DataFrame:
        return read_table(spark, workspace.tables_folder, kind.table)

    with period(args.since, args.until):
        cases_df = write_cases(
            workspace, read_events, load_directory(spark, args.directory), args.gap
        )
    _show_or_export(
        cases_df.orderBy(
            desc("accounts_entered"), desc("findings"), "ip", "case_start"
        ),
        args,
        "cases",
    )
    _show_or_export(
        workspace.case_findings().read().orderBy("ip", "finding_start", "event_id"),
        args,
        "findings",
    )


@command(
    WORKSPACE_ARG,
    option("--access", help="landing folder"),
    option("--auth", help="landing folder"),
    YEAR_OPTION,
)
def load(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load new log files from the landing folders. Idempotent, so safe to schedule and rerun."""
    landing_dirs = {
        kind: getattr(args, kind.name) for kind in LOG_KINDS if getattr(args, kind.name)
    }
    log.info(
        "Files loaded: %s",
        scheduled_load.load_new_files(
            Workspace(spark, args.workspace), landing_dirs, args.year
        ),
    )


@command(
    WORKSPACE_ARG,
    TABLE_ARG,
    option("csv", help="a cleaned CSV"),
    option("--batch", help="store only once by this name"),
)
def store(spark: SparkSession, args: Namespace) -> None:
    """Append the valid rows of a cleaned CSV to the given table."""
    batch_id = BatchId(f"named-{args.batch}") if args.batch else None
    ingest.store_logs(
        Workspace(spark, args.workspace), KINDS_BY_TABLE[args.table], args.csv, batch_id
    )


@command(WORKSPACE_ARG, TABLE_ARG, ROWS_OPTION, OUT_OPTION)
def refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table's dashboard summary with the rows stored since the last refresh."""
    workspace = Workspace(spark, args.workspace)
    kind = KINDS_BY_TABLE[args.table]
    _show_or_export(
        summaries.SUMMARIES[kind](spark, workspace.summary_folder(kind)).catch_up(
            workspace.table(kind)
        ),
        args,
    )


@command(WORKSPACE_ARG, ROWS_OPTION, OUT_OPTION)
def cluster(spark: SparkSession, args: Namespace) -> None:
    """Recluster both tables for fast lookups and compact their small files."""
    _show_or_export(
        upkeep.summarize_layout(upkeep.recluster(Workspace(spark, args.workspace))),
        args,
    )


@command(
    WORKSPACE_ARG,
    option("--days", type=int, default=14, help="days to keep (default: %(default)s)"),
)
def expire(spark: SparkSession, args: Namespace) -> None:
    """Archive days past the retention period, and print the folders that the tables no longer reference."""
    workspace = Workspace(spark, args.workspace)
    upkeep.expire_old_logs(workspace, args.days)
    for kind in LOG_KINDS:
        for folder in workspace.table(kind).unused_folders():
            print(folder)


@command(
    WORKSPACE_ARG,
    TABLE_ARG,
    option("--address"),
    option("--category", nargs="+", default=(), help="statuses or actions"),
    SINCE_OPTION,
    UNTIL_OPTION,
    ROWS_OPTION,
    OUT_OPTION,
)
def find(spark: SparkSession, args: Namespace) -> None:
    """Look up stored events by IP address, status or action, and time range."""
    table = Workspace(spark, args.workspace).table(KINDS_BY_TABLE[args.table])
    _show_or_export(
        table.find(args.address, args.category, args.since, args.until).orderBy(
            "timestamp", "id"
        ),
        args,
    )


@command(
    DATA_ARG,
    option("statement", help="Spark SQL over web_logs and auth_logs"),
    SINCE_OPTION,
    UNTIL_OPTION,
    ROWS_OPTION,
    OUT_OPTION,
)
def sql(spark: SparkSession, args: Namespace) -> None:
    """Run one SQL statement against the log tables. Filter on event_date to enable partition pruning."""
    with period(args.since, args.until):
        _show_or_export(run_sql(spark, args.data, args.statement), args)


@command(
    DATA_ARG,
    option("name", choices=QUERIES, metavar="name", help="see `catalog`"),
    SINCE_OPTION,
    UNTIL_OPTION,
    ROWS_OPTION,
    OUT_OPTION,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query from the catalog."""
    with period(args.since, args.until):
        _show_or_export(QUERIES[args.name](spark, args.data), args)


@command()
def catalog(spark: SparkSession, args: Namespace) -> None:
    """List the named queries and streaming jobs."""
    for subcommand, entries in (("query", QUERIES), ("stream", STREAM_JOBS)):
        for name, entry in entries.items():
            print(f"{subcommand:7}{name:34}{inspect.getdoc(entry).splitlines()[0]}")


@command(
    option("logs", nargs="+", help="system log files, folders or patterns"),
    DIRECTORY_OPTION,
    option("--ip", help="audit this address only"),
    ROWS_OPTION,
    OUT_OPTION,
)
def audit(spark: SparkSession, args: Namespace) -> None:
    """Audit the failed and successful logins in raw system logs against the employee directory."""
    login_audit = Audit(spark, args.logs, args.directory, args.ip)
    _show_or_export(login_audit.failed_logins(), args, "failed_logins")
    _show_or_export(login_audit.successful_logins(), args, "successful_logins")


@command(
    option("path", help="the employee directory CSV"),
    option("--add", nargs=4, metavar=DIRECTORY_FIELDS, help="append one entry"),
    option("--add-from", metavar="CSV", help="append the entries of another CSV"),
    ROWS_OPTION,
    OUT_OPTION,
)
def directory(spark: SparkSession, args: Namespace) -> None:
    """Append any new entries to the employee directory, then show its current state."""
    batches = (
        [read_records(spark, args.add_from, DIRECTORY_FIELDS)] if args.add_from else []
    )
    if args.add:
        batches.append(
            spark.range(1)
            .select(*map(lit, args.add), "id")
            .toDF(*DIRECTORY_FIELDS, "position")
        )
    for batch_df in batches:
        rejected_df = append_directory(batch_df, args.path).rejected
        if not rejected_df.isEmpty():
            rejected_df.drop("position").show(args.rows, truncate=100)
            raise ValueError("The entries shown lack a field and were not added")
    _show_or_export(load_directory(spark, args.path).orderBy("username"), args)


@command(
    option("subject", choices=("sources", "requests")),
    DATA_ARG,
    option("model", help="a new path"),
    ROWS_OPTION,
    OUT_OPTION,
)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train a classifier for hostile IPs or malicious requests on analyst labels, and save the model."""
    train_fn = (
        learning.hostile_source_classifier
        if args.subject == "sources"
        else learning.malicious_request_classifier
    )
    _show_or_export(train_fn(spark, args.data, args.model), args)


@command(
    option("subject", choices=("sources", "requests")),
    DATA_ARG,
    option("model", help="a saved model"),
    ROWS_OPTION,
    OUT_OPTION,
)
def score(spark: SparkSession, args: Namespace) -> None:
    """Score IP addresses or requests with a saved model."""
    if args.subject == "sources":
        scores_df = hostile_sources.score_sources(
            *read_tables(spark, args.data, "web_logs", "auth_logs"), args.model
        )
    else:
        scores_df = malicious_requests.score_requests(
            *read_tables(spark, args.data, "web_logs"), args.model
        )
    _show_or_export(scores_df, args)


@command(
    option(
        "name", choices=STREAM_JOBS, metavar="name", help="see the command `catalog`"
    ),
    option("folder", help="where the job keeps its checkpoint and tables"),
    option(
        "inputs",
        nargs="+",
        help="the folder to follow; web before SSH if the job takes both",
    ),
    option(
        "--parquet",
        action="store_true",
        help="follow Parquet files instead of raw logs",
    ),
    option(
        "--every",
        help="keep running, with a batch at this interval, such as '5 minutes'",
    ),
    option("--directory", help="the employee directory CSV, for the audits"),
    option(
        "--reclaim-after",
        type=float,
        metavar="SECONDS",
        help="delete this run's batches so long after merging",
    ),
    YEAR_OPTION,
    ROWS_OPTION,
    OUT_OPTION,
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job. Without --every, process the available data, show the result and exit."""
    job_cls, job_kwargs = STREAM_JOBS[args.name], {}
    if len(args.inputs) != len(job_cls.inputs):
        raise ValueError(
            f"{args.name} takes one folder each for {' and '.join(job_cls.inputs)}"
        )
    if issubclass(job_cls, LineIngest):
        job_kwargs["year"] = args.year
    if issubclass(job_cls, AuditJob):
        if not args.directory:
            raise ValueError(f"{args.name} needs --directory")
        job_kwargs["directory"] = load_directory(spark, args.directory)
    job = job_cls(spark, args.folder, **job_kwargs)
    job.reclaim_after = args.reclaim_after
    if args.parquet:
        streams = (
            stream_parquet(spark, folder, table)
            for folder, table in zip(args.inputs, job.inputs)
        )
        job.start(*streams, every=args.every).awaitTermination()
    else:
        start_log_file_stream(
            job, args.inputs, args.year, args.every
        ).awaitTermination()
    _show_or_export(job.read(), args)


def main(argv: Sequence[str] | None = None) -> int:
    args = _PARSER.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = start_session(args.master)
    spark.sparkContext.setLogLevel(args.spark_log)
    try:
        args.job(spark, args)
    except stages.StageFailed as stage_error:
        log.error(
            "%s: %s. Once that is put right, run again from that stage.",
            stage_error,
            stage_error.__cause__,
        )
        return 1
    except (
        OSError,
        ValueError,
        PySparkException,
        publishing.PublicationFailed,
    ) as error:
        log.error("%s", error)
        return 1
    return 0
