"""End-to-end pipeline from raw log files to reports, in stages that exchange data only through the workspace."""

import hashlib
import logging
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, explode, lit

from vigilog.plans.ingest import parse_in_order, store_logs, store_parsed
from vigilog.plans.reports import (
    DASHBOARDS,
    read_all_findings,
    export_dashboard,
    run_detections,
)
from vigilog.plans.workspace import Workspace
from vigilog.schemas import ACCESS, AUTH, DEFAULT_YEAR, LOG_KINDS, LogKind
from vigilog.session import map_concurrently
from vigilog.sources import files, scratch
from vigilog.sources.batch_tables import BatchId
from vigilog.sources.text_logs import empty_log_lines, scan_log_files

log = logging.getLogger(__name__)

STAGES = ("parse", "store", "hunt", "export")


class StageFailed(RuntimeError):
    """Raised when a stage fails. Later stages are skipped, and a new run can resume from `stage`."""

    def __init__(self, stage: str):
        super().__init__(f"Stage {stage} failed")
        self.stage = stage


def _store_cleaned_logs(
    workspace: Workspace, parsed_events: Mapping[LogKind, DataFrame]
) -> dict[str, int]:
    """Load both cleaned CSVs as one batch. If only one was committed, a rerun on the same files loads just the other.

    Events parsed in the current run are stored directly instead of being read back from their CSV.
    """
    spark = workspace.spark
    # Spark's part file names are unique, so they identify the output of a specific parse run.
    part_files = [
        name
        for kind in LOG_KINDS
        for name in files.list_names(spark, workspace.cleaned_csv(kind))
    ]
    source = f"cleaned-{hashlib.sha256(' '.join(part_files).encode()).hexdigest()[:16]}"
    completed_loads = min(
        workspace.table(kind).manifest().applied.get(source, 0) for kind in LOG_KINDS
    )

    def store(kind: LogKind) -> tuple[str, int]:
        batch = BatchId(source, completed_loads + 1)
        if kind in parsed_events:
            return kind.table, store_parsed(
                workspace.table(kind), parsed_events[kind], batch
            )
        return kind.table, store_logs(
            workspace, kind, files.escape_glob(workspace.cleaned_csv(kind)), batch
        )

    return dict(map_concurrently(spark, store, LOG_KINDS))


@scratch.scope()
def logs_to_reports(
    workspace: Workspace,
    access_paths: files.Paths = (),
    auth_paths: files.Paths = (),
    stages: Collection[str] = STAGES,
    year: int = DEFAULT_YEAR,
    single_file: bool = False,
) -> DataFrame:
    """Run the selected stages in pipeline order and return (dataset, row_count) for each output.

    Only the parse stage needs the log paths. Either log may be omitted and is then treated as empty, but any path
    provided must exist. Row ids are assigned in log line order.
    """
    if unknown := set(stages) - set(STAGES):
        raise ValueError(f"No such stage: {', '.join(sorted(unknown))}")
    spark = workspace.spark
    paths_by_kind = {ACCESS: access_paths, AUTH: auth_paths}
    parsed_events = {}

    def parse() -> dict[str, int]:
        if not any(paths_by_kind.values()):
            raise FileNotFoundError("No path was given to read from")
        for kind in (kind for kind, paths in paths_by_kind.items() if not paths):
            log.warning(
                "No %s log was given, so nothing is added to %s", kind.name, kind.table
            )
        lines = {
            kind: scan_log_files(spark, paths) if paths else empty_log_lines(spark)
            for kind, paths in paths_by_kind.items()
        }
        parsed = map_concurrently(
            spark,
            lambda kind: parse_in_order(workspace, kind, lines[kind], year),
            lines,
        )
        parsed_events.update(zip(lines, parsed))
        return {}

    def export(dataset: str) -> int:
        return export_dashboard(
            workspace.events, dataset, workspace.dashboard_csv(dataset), single_file
        )

    stage_runners = {
        "parse": parse,
        "store": lambda: _store_cleaned_logs(workspace, parsed_events),
        "hunt": lambda: run_detections(workspace.events, workspace.detection_report()),
        "export": lambda: dict(
            zip(DASHBOARDS, map_concurrently(spark, export, DASHBOARDS))
        ),
    }
    row_counts: dict[str, int] = {}
    for stage in (stage for stage in STAGES if stage in stages):
        log.info("Starting stage %s", stage)
        try:
            row_counts |= stage_runners[stage]()
        except Exception as error:
            raise StageFailed(stage) from error

    counts_map = create_map(
        *(lit(item) for entry in row_counts.items() for item in entry)
    ).cast("map<string, bigint>")
    return spark.range(0, 1, 1, 1).select(
        explode(counts_map).alias("dataset", "row_count")
    )


def run_detection_pipeline(
    workspace: Workspace,
    access_paths: files.Paths = (),
    auth_paths: files.Paths = (),
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Parse and store one or both logs, overwrite the detection report, and return its findings with all columns."""
    logs_to_reports(
        workspace, access_paths, auth_paths, ("parse", "store", "hunt"), year
    )
    return read_all_findings(workspace.detection_report())
