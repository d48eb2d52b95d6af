"""General SSH activity: event totals, sessions and login source IPs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    create_map,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from vigilog.functions.sshd import is_failure, is_success, session_account
from vigilog.functions.times import MINUTE, epoch_seconds, seconds_between
from vigilog.operators.frames import union_by_name
from vigilog.operators.ingest.parsing import parse_events
from vigilog.operators.ingest.validation import filter_valid_rows
from vigilog.operators.joins import lookup_join
from vigilog.operators.sequences import (
    running_min,
    total,
    with_cumulative_event_count,
    with_running_aggregates,
    with_trailing_aggregates,
)
from vigilog.schemas import AUTH, DEFAULT_YEAR, SESSION_CLOSED, SESSION_OPENED
from vigilog.sources.scratch import materialize


def auth_totals(auth: DataFrame) -> DataFrame:
    """Return the event count and time range per source IP and action. Session events use the loopback address."""
    return auth.groupBy("source_ip", col("action").alias("auth_result")).agg(
        count("*").alias("event_count"),
        F.min("timestamp").alias("first_attempt"),
        F.max("timestamp").alias("last_attempt"),
    )


def auth_activity(auth: DataFrame) -> DataFrame:
    """Return `auth_totals` sorted by descending event count, for the dashboard's attacker chart."""
    return auth_totals(auth).orderBy(desc("event_count"), "source_ip", "auth_result")


def build_ssh_sessions(auth_lines: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Return one row per opened session, with a close time if the next event for its host, pid and account is a close.

    PIDs are reused, so two consecutive open events mean the first session's close event is missing. This reads
    raw lines because stored events do not include the host or pid.
    """
    session_keys = ["host", "pid", "account"]
    is_close_event = (col("action") == SESSION_CLOSED).alias("closing")
    events = (
        filter_valid_rows(
            parse_events(
                auth_lines.filter(col("line").contains("sshd:session")), AUTH, year
            )
        )
        .filter(col("action").isin(SESSION_OPENED, SESSION_CLOSED))
        .select(
            "host",
            "pid",
            session_account().alias("account"),
            "timestamp",
            is_close_event,
        )
        .distinct()
    )
    order_cols = ["timestamp", "closing"]
    with_next_event = with_running_aggregates(
        events,
        session_keys,
        order_cols,
        after={"next": running_min(struct(*order_cols))},
    )
    closed_at = when(col("next.closing"), col("next.timestamp"))
    return with_next_event.filter(~col("closing")).select(
        *session_keys,
        col("timestamp").alias("opened_at"),
        closed_at.alias("closed_at"),
        seconds_between("timestamp", closed_at).alias("duration_seconds"),
    )


def concurrent_sessions(sessions: DataFrame, group_col: str = "account") -> DataFrame:
    """Return the peak number of concurrent sessions per `group_col`, an indicator of shared or stolen credentials.

    `sessions` is the output of `build_ssh_sessions`. Only peaks above one are reported. Each session covers the
    half-open interval [opened_at, closed_at). Sessions without a close event are excluded, since a missing log line
    would otherwise leave them open indefinitely.
    """
    deltas = create_map("opened_at", lit(1), "closed_at", lit(-1))
    net_deltas = (
        sessions.filter(col("duration_seconds") > 0)
        .select(group_col, explode(deltas).alias("time", "change"))
        .groupBy(group_col, "time")
        .agg(F.sum("change").alias("change"))
    )
    concurrency = col("open_before") + col("change")
    return (
        with_running_aggregates(
            net_deltas, [group_col], ["time"], before={"open_before": total("change")}
        )
        .groupBy(group_col)
        .agg(
            F.max(concurrency).alias("peak_sessions"),
            min_by("time", struct(-concurrency, "time")).alias("peak_time"),
        )
        .filter(col("peak_sessions") > 1)
    )


def attribute_session_sources(
    auth: DataFrame, lookback_seconds: int = MINUTE
) -> DataFrame:
    """Attribute each opened session to the source IP of its account's latest login within `lookback_seconds`."""
    second = epoch_seconds("timestamp").alias("second")
    open_events = auth.filter(col("action") == SESSION_OPENED).select(
        "id",
        session_account().alias("account"),
        col("timestamp").alias("opened_at"),
        second,
    )
    logins = auth.filter(is_success()).select(
        col("target_user").alias("account"),
        second,
        struct(second, "id", "source_ip").alias("login"),
    )
    events_per_second = (
        union_by_name([logins, open_events.select("account", "second")])
        .filter(isnotnull("account"))
        .groupBy("account", "second")
        .agg(F.max("login").alias("login"), bool_or(isnull("login")).alias("opens"))
    )
    latest_logins = (
        with_trailing_aggregates(
            events_per_second, ["account"], lookback_seconds, latest=F.max("login")
        )
        .filter(col("opens") & isnotnull("latest"))
        .select(
            "account",
            "second",
            col("latest.id").alias("login_id"),
            col("latest.source_ip").alias("client_ip"),
            (col("second") - col("latest.second")).alias("lag_seconds"),
        )
    )
    attributed = lookup_join(open_events, latest_logins, ["account", "second"], "left")
    return attributed.select(
        "id", "account", "opened_at", "login_id", "client_ip", "lag_seconds"
    )


def find_new_login_addresses(auth: DataFrame) -> DataFrame:
    """Return each account's first login from every additional IP, with that IP's failure count up to that time."""
    first_logins = materialize(
        auth.filter(is_success() & isnotnull("target_user"))
        .groupBy("target_user", "source_ip")
        .agg(F.min("timestamp").alias("timestamp"), count("*").alias("logins"))
    )
    ranked = with_cumulative_event_count(
        first_logins,
        first_logins,
        "target_user",
        "timestamp",
        "known_addresses",
        same_time_counts=False,
    )
    new_ip_logins = materialize(ranked.filter(col("known_addresses") > 0))
    failures = auth.filter(is_failure()).select("source_ip", "timestamp")
    failures = lookup_join(
        failures,
        new_ip_logins.select("source_ip").distinct(),
        ["source_ip"],
        "left_semi",
    )
    with_prior_failures = with_cumulative_event_count(
        new_ip_logins,
        failures,
        "source_ip",
        "timestamp",
        "prior_failures",
        same_time_counts=True,
    )
    return with_prior_failures.withColumnRenamed("timestamp", "first_login")
