"""Reports built from the log tables: the detection report and the dashboard CSV exports."""

import logging
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, from_json, lit, struct, to_json

from vigilog.operators.frames import union_by_name
from vigilog.operators.ssh.activity import auth_activity
from vigilog.operators.ssh.brute_force import (
    brute_force_compromises,
    brute_force_sources,
)
from vigilog.operators.web.traffic import busiest_hours, traffic_timeline
from vigilog.operators.web.traversal import path_traversal_requests, web_attack_details
from vigilog.schemas import ACCESS, AUTH, LogKind
from vigilog.session import map_concurrently
from vigilog.sources import scratch
from vigilog.sources.batch_tables import BatchTable
from vigilog.sources.csv_files import export_csv

log = logging.getLogger(__name__)

# Returns the stored events for a log kind. Called per detection, so a missing table fails only those that read it.
EventSource = Callable[[LogKind], DataFrame]


class Detection(NamedTuple):
    """A detection function, its log kind, and SQL for the report's ip, event_time, detail and event_count columns."""

    find: Callable[[DataFrame], DataFrame]
    kind: LogKind
    finding: tuple[str, str, str, str]


DETECTIONS = {
    "brute_force_sources": Detection(
        brute_force_sources,
        AUTH,
        ("source_ip", "attack_start", "targeted_users", "failed_attempts"),
    ),
    "brute_force_compromises": Detection(
        brute_force_compromises,
        AUTH,
        ("source_ip", "success_time", "target_user", "failed_count"),
    ),
    "path_traversal_requests": Detection(
        path_traversal_requests, ACCESS, ("ip", "timestamp", "url", "1")
    ),
    "busiest_hours": Detection(
        busiest_hours, ACCESS, ("NULL", "hour_bucket", "NULL", "request_count")
    ),
}

# Maps each dashboard dataset to the operator that builds it and its input log kind.
DASHBOARDS = {
    "traffic_timeline": (traffic_timeline, ACCESS),
    "auth_activity": (auth_activity, AUTH),
    "web_attack_details": (web_attack_details, ACCESS),
}


class DetectionError(RuntimeError):
    """Raised when one or more detections fail. The report still contains the findings of the others."""


@scratch.scope()
def run_detections(
    events: EventSource,
    report: BatchTable,
    detections: Mapping[str, Detection] = DETECTIONS,
) -> dict[str, int]:
    """Run all detections, overwrite the report with their findings, and return the finding count per detection."""
    schemas = {}

    def stage_findings(name: str) -> str | None:
        detection = detections[name]
        try:
            findings = detection.find(events(detection.kind))
            schemas[name] = findings.schema.toDDL()
            columns = [lit(name), *map(expr, detection.finding), to_json(struct("*"))]
            return report.stage(findings.select(*columns).toDF(*report.fields))
        except Exception:
            log.exception("Detection %s failed", name)
            return None

    folders = dict(
        zip(detections, map_concurrently(report.spark, stage_findings, detections))
    )
    failed = [name for name, folder in folders.items() if folder is None]
    report.commit(
        [folder for folder in folders.values() if folder],
        overwrite=True,
        failed=failed,
        schemas=schemas,
    )

    report_counts = dict(report.read().groupBy("detection").count().collect())
    counts = {
        name: report_counts.get(name, 0) for name in detections if name not in failed
    }
    for name, count in counts.items():
        log.info("%s: %s", name, f"{count} findings" if count else "nothing found")
    if failed:
        raise DetectionError(f"The report lacks {', '.join(failed)}")
    return counts


def _unpack_findings(report: BatchTable, report_df: DataFrame, name: str) -> DataFrame:
    # With the default options, a list of names longer than 20 million characters would silently parse as null.
    options = {"maxStringLen": str(2**31 - 1), "mode": "FAILFAST"}
    parsed = from_json(
        "finding", report.manifest().notes["schemas"][name], options
    ).alias("whole")
    return (
        report_df.filter(col("detection") == name)
        .select("detection", parsed)
        .select("detection", "whole.*")
    )


def read_detection_findings(report: BatchTable, name: str) -> DataFrame:
    """Return one detection's latest findings with all columns, ordered by event count descending, then event time."""
    return _unpack_findings(
        report,
        report.required().read().orderBy(desc("event_count"), "event_time"),
        name,
    )


def read_all_findings(report: BatchTable) -> DataFrame:
    """Return all findings in the latest report, unioned by name, with nulls in other detections' columns."""
    report_df = report.required().read()
    return union_by_name(
        _unpack_findings(report, report_df, name) for name in DETECTIONS
    )


def export_dashboard(
    events: EventSource, dataset: str, path: str, single_file: bool = False
) -> int:
    """Overwrite the CSV export of one of the `DASHBOARDS` datasets and return its row count."""
    build, kind = DASHBOARDS[dataset]
    return export_csv(build(events(kind)), path, single_file)
