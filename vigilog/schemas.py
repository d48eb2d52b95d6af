"""Dataset schemas, and the constants and defaults shared across jobs."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The values of the `action` column.
FAILED_LOGIN = "Failed Login"
SUCCESSFUL_LOGIN = "Successful Login"
SESSION_OPENED = "Session Opened"
SESSION_CLOSED = "Session Closed"

# Default values for SSH events with no source IP or no user.
LOOPBACK_ADDRESS = "127.0.0.1"
UNKNOWN_USER = "Unknown"

# An IP is flagged as a brute-force source when it has strictly more failed logins than this.
FAILURE_THRESHOLD = 5

# Syslog headers have no year; this one is assumed unless the caller specifies another.
DEFAULT_YEAR = 2026

STRING = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
INT, BIGINT = IntegerType(), LongType()
DATE = DateType()
CLOCK_TIME = TimestampNTZType()
CLOCK_TIMES = ArrayType(CLOCK_TIME)


def build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


@dataclass(frozen=True, eq=False)
class LogKind:
    """One of the two log formats: its table name, event schema, and the two columns used for lookups."""

    name: str
    table: str
    fields: dict[str, DataType]
    address: str
    category: str


ACCESS = LogKind(
    name="access",
    table="web_logs",
    fields=dict(
        ip=STRING,
        timestamp=CLOCK_TIME,
        method=STRING,
        url=STRING,
        status=INT,
        bytes=BIGINT,
    ),
    address="ip",
    category="status",
)
AUTH = LogKind(
    name="auth",
    table="auth_logs",
    fields=dict(
        timestamp=CLOCK_TIME,
        source_ip=STRING,
        action=STRING,
        target_user=STRING,
        message=STRING,
    ),
    address="source_ip",
    category="action",
)
LOG_KINDS = (ACCESS, AUTH)
KINDS_BY_TABLE = {kind.table: kind for kind in LOG_KINDS}

DIRECTORY_FIELDS = ("username", "approved_ip", "employee_name", "department")

TABLE_SCHEMAS = {
    "access_lines": build_schema(line_id=BIGINT, log_file=STRING, line=STRING),
    "auth_lines": build_schema(line_id=BIGINT, log_file=STRING, line=STRING),
    "system_log_lines": build_schema(
        line_id=BIGINT, log_file=STRING, line_bytes=BINARY
    ),
    "staged_web_rows": build_schema(
        row_id=BIGINT, **dict.fromkeys(ACCESS.fields, STRING)
    ),
    "staged_auth_rows": build_schema(
        row_id=BIGINT, **dict.fromkeys(AUTH.fields, STRING)
    ),
    "web_logs": build_schema(id=BIGINT, **ACCESS.fields),
    "auth_logs": build_schema(id=BIGINT, **AUTH.fields),
    "employee_directory": build_schema(
        row_id=BIGINT, **dict.fromkeys(DIRECTORY_FIELDS, STRING)
    ),
    "directory_additions": build_schema(
        row_id=BIGINT, **dict.fromkeys(DIRECTORY_FIELDS, STRING)
    ),
    "source_labels": build_schema(ip=STRING, hostile=BOOLEAN, holdout=BOOLEAN),
    "request_labels": build_schema(
        web_log_id=BIGINT, malicious=BOOLEAN, holdout=BOOLEAN
    ),
}
