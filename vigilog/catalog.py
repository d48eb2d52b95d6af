"""Registry of the queries and streaming jobs that can be run by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vigilog.learning import queries as learning
from vigilog.operators.audit import queries as audit
from vigilog.operators.graphs import queries as graphs
from vigilog.operators.ingest import queries as ingest
from vigilog.operators.investigation import queries as investigation
from vigilog.operators.sketches import queries as sketches
from vigilog.operators.ssh import queries as ssh
from vigilog.operators.web import queries as web
from vigilog.plans import queries as plans
from vigilog.streaming.audit import FailureAudit, LoginAudit
from vigilog.streaming.break_ins import CompromiseAlerts, ProbeLoginCorrelation
from vigilog.streaming.failures import AttackEpisodes, BruteForceAlerts, FailureWindows
from vigilog.streaming.ingest import AccessIngest, AuthIngest, LiveTrafficTimeline
from vigilog.streaming.job import StreamJob

# Register every public function that is defined in a `queries` module and takes (spark, data_dir).
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        ingest,
        ssh,
        web,
        audit,
        investigation,
        plans,
        sketches,
        graphs,
        learning,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if inspect.getmodule(function) is module
    and not name.startswith("_")
    and "data_dir" in inspect.signature(function).parameters
}

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "access_ingest": AccessIngest,
    "auth_ingest": AuthIngest,
    "traffic_timeline": LiveTrafficTimeline,
    "brute_force_alerts": BruteForceAlerts,
    "failure_windows": FailureWindows,
    "attack_episodes": AttackEpisodes,
    "compromise_alerts": CompromiseAlerts,
    "probe_then_login": ProbeLoginCorrelation,
    "login_audit": LoginAudit,
    "failure_audit": FailureAudit,
}
