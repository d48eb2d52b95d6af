"""Publish dashboard CSVs to stable paths so that saved connections keep working after each refresh."""

import logging

from pyspark.sql import DataFrame, SparkSession

from vigilog.operators.frames import union_with_label
from vigilog.plans.reports import DASHBOARDS, EventSource
from vigilog.session import map_concurrently
from vigilog.sources import scratch
from vigilog.sources.csv_files import export_csv_file, read_numbered_records

log = logging.getLogger(__name__)

# Maps each file name that saved dashboards connect to onto its dataset.
DASHBOARD_FILES = {
    "tableau_traffic_timeline.csv": "traffic_timeline",
    "tableau_ssh_attacks.csv": "auth_activity",
    "tableau_web_attacks.csv": "web_attack_details",
}


class PublicationFailed(RuntimeError):
    """Raised when some files fail to refresh. Those files are unchanged, and the rest are updated."""


def _get_dashboard_paths(folder: str) -> dict[str, str]:
    return {name: f"{folder.rstrip('/')}/{name}" for name in DASHBOARD_FILES}


@scratch.scope()
def publish_dashboards(
    spark: SparkSession, events: EventSource, folder: str
) -> dict[str, int]:
    """Overwrite each of the `DASHBOARD_FILES` in `folder`, and return the data row counts by path.

    A failed export leaves its last good file in place. `PublicationFailed` is raised after the other exports finish.
    """
    paths = _get_dashboard_paths(folder)

    def publish_file(name: str) -> int | None:
        build_dataset, kind = DASHBOARDS[DASHBOARD_FILES[name]]
        try:
            return export_csv_file(build_dataset(events(kind)), paths[name])
        except Exception:
            log.exception("Could not publish %s", paths[name])
            return None

    row_counts = dict(zip(paths.values(), map_concurrently(spark, publish_file, paths)))
    if failed_paths := [path for path, count in row_counts.items() if count is None]:
        raise PublicationFailed(f"Not refreshed: {', '.join(failed_paths)}")
    return row_counts


def read_published_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the published files as (file_name, record_no, field_1, ...), with each header as record 0."""
    paths = _get_dashboard_paths(folder)
    records = map_concurrently(
        spark, lambda name: read_numbered_records(spark, paths[name]), paths
    )
    return union_with_label("file_name", dict(zip(paths, records)))
