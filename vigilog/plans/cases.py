"""Job that writes incident cases and their supporting findings for analyst triage."""

import logging

from pyspark.sql import DataFrame

from vigilog.functions.times import HOUR
from vigilog.operators.investigation.cases import (
    assign_cases,
    combine_findings,
    summarize_cases,
)
from vigilog.plans.reports import EventSource
from vigilog.plans.workspace import Workspace
from vigilog.schemas import ACCESS, AUTH
from vigilog.session import run_concurrently
from vigilog.sources import scratch

log = logging.getLogger(__name__)


@scratch.scope()
def write_cases(
    workspace: Workspace, events: EventSource, directory: DataFrame, gap: int = HOUR
) -> DataFrame:
    """Overwrite the workspace's cases and findings tables, which join on (ip, case_start), and return the cases.

    Both tables are staged before either is committed, and the findings are committed first.
    """
    cases_table = workspace.cases()
    findings_table = workspace.case_findings()
    assigned_findings = assign_cases(
        combine_findings(events(ACCESS), events(AUTH)), gap
    )
    staged_findings, staged_cases = run_concurrently(
        workspace.spark,
        lambda: findings_table.stage(assigned_findings.select(*findings_table.fields)),
        lambda: cases_table.stage(summarize_cases(assigned_findings, directory)),
    )
    findings_table.commit([staged_findings], overwrite=True)
    cases_table.commit([staged_cases], overwrite=True)
    log.info(
        "Merged %d findings into %d cases",
        findings_table.read().count(),
        cases_table.read().count(),
    )
    return cases_table.read()
