"""Check that each query with a SQL equivalent matches its reference SQL run in DuckDB."""

import pytest

from vigilog.learning import queries as learning
from vigilog.operators.audit import queries as audit
from vigilog.operators.graphs import queries as graphs
from vigilog.operators.ingest import queries as ingest
from vigilog.operators.investigation import queries as investigation
from vigilog.operators.ssh import queries as ssh
from vigilog.operators.web import queries as web
from vigilog.plans import queries as plans

SQL_BY_QUERY = {
    audit.approved_ip_history: audit.APPROVED_IP_HISTORY_SQL,
    audit.audit_verdict_changes: audit.VERDICT_CHANGES_SQL,
    audit.compromised_employee_accounts: audit.COMPROMISED_ACCOUNTS_SQL,
    audit.department_exposure: audit.DEPARTMENT_EXPOSURE_SQL,
    audit.directory_in_effect: audit.CURRENT_DIRECTORY_SQL,
    audit.extract_login_attempts: audit.LOGIN_ATTEMPTS_SQL,
    audit.stale_directory_entries: audit.STALE_ENTRIES_SQL,
    graphs.attack_campaigns: graphs.ATTACK_CAMPAIGNS_SQL,
    graphs.compromise_spread: graphs.COMPROMISE_SPREAD_SQL,
    graphs.risk_propagation: graphs.RISK_PROPAGATION_SQL,
    graphs.similar_wordlist_sources: graphs.SIMILAR_WORDLISTS_SQL,
    ingest.classify_auth_events: ingest.CLASSIFIED_EVENTS_SQL,
    ingest.clean_auth_logs: ingest.CLEANED_SSH_EVENTS_SQL,
    ingest.clean_web_logs: ingest.CLEANED_REQUESTS_SQL,
    ingest.ingest_blind_spots: ingest.INGEST_BLIND_SPOTS_SQL,
    ingest.late_arrivals: ingest.LATE_ARRIVALS_SQL,
    ingest.log_silences: ingest.LOG_GAPS_SQL,
    ingest.parse_access_log: ingest.ACCESS_FIELDS_SQL,
    ingest.parse_access_log_utc: ingest.UTC_REQUESTS_SQL,
    ingest.parse_coverage_by_file: ingest.PARSE_COVERAGE_SQL,
    ingest.parse_sshd_envelope: ingest.SSHD_ENVELOPES_SQL,
    ingest.read_log_lines_lenient: ingest.DECODED_LINES_SQL,
    ingest.repeated_load_impact: ingest.DUPLICATE_LOAD_IMPACT_SQL,
    ingest.table_counts: ingest.TABLE_COUNTS_SQL,
    investigation.cross_source_timeline: investigation.CROSS_SOURCE_TIMELINE_SQL,
    investigation.run_sql: investigation.DAILY_OVERLAP_SQL,
    investigation.source_profiles: investigation.SOURCE_PROFILES_SQL,
    learning.login_anomaly_scores: learning.LOGIN_ANOMALY_SQL,
    plans.check_required_fields: plans.REQUIRED_FIELDS_SQL,
    plans.cluster_logs: plans.LAYOUT_SUMMARY_SQL,
    plans.detection_report: plans.DETECTION_REPORT_SQL,
    plans.export_auth_activity: ssh.AUTH_ACTIVITY_SQL,
    plans.export_traffic_timeline: web.TRAFFIC_TIMELINE_SQL,
    plans.export_web_attack_details: web.WEB_ATTACK_DETAILS_SQL,
    plans.incident_cases: plans.INCIDENT_CASES_SQL,
    plans.merge_auth_activity: plans.MERGED_AUTH_ACTIVITY_SQL,
    plans.refresh_traffic_timeline: plans.REFRESHED_TIMELINE_SQL,
    ssh.admin_account_attacks: ssh.ADMIN_ACCOUNT_ATTACKS_SQL,
    ssh.auth_activity: ssh.AUTH_ACTIVITY_SQL,
    ssh.break_in_evidence: ssh.COMPROMISE_EVIDENCE_SQL,
    ssh.brute_force_bursts: ssh.BRUTE_FORCE_BURSTS_SQL,
    ssh.brute_force_compromises: ssh.BRUTE_FORCE_COMPROMISES_SQL,
    ssh.brute_force_sources: ssh.BRUTE_FORCE_SOURCES_SQL,
    ssh.concurrent_sessions: ssh.CONCURRENT_SESSIONS_SQL,
    ssh.distributed_account_attacks: ssh.DISTRIBUTED_ATTACKS_SQL,
    ssh.new_login_addresses: ssh.NEW_LOGIN_ADDRESSES_SQL,
    ssh.password_spraying: ssh.PASSWORD_SPRAYING_SQL,
    ssh.proposed_blocks: ssh.PROPOSED_BLOCKS_SQL,
    ssh.session_source_attribution: ssh.SESSION_SOURCES_SQL,
    ssh.ssh_sessions: ssh.SSH_SESSIONS_SQL,
    ssh.subnet_failure_rollup: ssh.SUBNET_FAILURES_SQL,
    ssh.success_after_failure_streak: ssh.STREAK_ENDING_LOGINS_SQL,
    ssh.threshold_tradeoffs: ssh.THRESHOLD_TRADEOFFS_SQL,
    web.beaconing_clients: web.BEACONING_CLIENTS_SQL,
    web.busiest_hours: web.BUSIEST_HOURS_SQL,
    web.encoded_traversal_requests: web.ENCODED_TRAVERSAL_SQL,
    web.path_traversal_requests: web.PATH_TRAVERSAL_SQL,
    web.server_error_incidents: web.SERVER_ERROR_INCIDENTS_SQL,
    web.top_talkers_daily: web.TOP_TALKERS_SQL,
    web.traffic_spikes: web.TRAFFIC_SPIKES_SQL,
    web.traffic_timeline: web.TRAFFIC_TIMELINE_SQL,
    web.traversal_targets: web.TRAVERSAL_TARGETS_SQL,
    web.user_agent_profiles: web.USER_AGENT_PROFILES_SQL,
    web.web_attack_details: web.WEB_ATTACK_DETAILS_SQL,
    web.web_login_guessing: web.WEB_LOGIN_GUESSING_SQL,
    web.web_scanners: web.WEB_SCANNERS_SQL,
    web.web_visits: web.WEB_VISITS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(assert_matches_everywhere, query):
    assert_matches_everywhere(query, SQL_BY_QUERY[query])
