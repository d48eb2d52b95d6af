"""Storage layout for job outputs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType

from vigilog.schemas import BIGINT, CLOCK_TIME, STRING, LogKind, build_schema
from vigilog.sources.batch_tables import BatchTable, KeyedTable
from vigilog.sources.log_tables import LogTable


@dataclass(frozen=True)
class Workspace:
    """Root folder for the log tables and all derived datasets, on any file system that Spark can write to."""

    spark: SparkSession
    root: str

    @property
    def tables_folder(self) -> str:
        return f"{self.root}/tables"

    def table(self, kind: LogKind) -> LogTable:
        return LogTable(self.spark, self.tables_folder, kind)

    def events(self, kind: LogKind) -> DataFrame:
        return self.table(kind).events()

    def archive(self, kind: LogKind) -> LogTable:
        return LogTable(self.spark, f"{self.root}/archive", kind)

    def cleaned_csv(self, kind: LogKind) -> str:
        return f"{self.root}/cleaned/{kind.table}.csv"

    def dashboard_csv(self, dataset: str) -> str:
        return f"{self.root}/dashboards/{dataset}.csv"

    def summary_folder(self, kind: LogKind) -> str:
        return f"{self.root}/summaries/{kind.table}"

    def rejected_lines(self, kind: LogKind) -> BatchTable:
        """Return the quarantine table for raw lines that match the log format but have an invalid timestamp or size."""
        fields = dict(log_file=STRING, line=STRING, reject_reason=STRING)
        return BatchTable(
            self.spark, f"{self.root}/quarantine/{kind.name}_lines", fields
        )

    def rejected_records(self, kind: LogKind) -> BatchTable:
        """Return the quarantine table for cleaned CSV records that could not be loaded, kept as raw strings."""
        fields = dict(
            record=build_schema(**dict.fromkeys(kind.fields, STRING)),
            reject_reason=STRING,
        )
        return BatchTable(
            self.spark, f"{self.root}/quarantine/{kind.name}_records", fields
        )

    def loaded_files(self, kind: LogKind) -> KeyedTable:
        """Return the ledger of files recorded by scheduled loads, with their original and last known paths."""
        arrival_fields = dict(
            load_no=BIGINT, first_path=STRING, log_file=STRING, checksum=STRING
        )
        fields = dict(arrival_fields, path=STRING, size=BIGINT, modified=BIGINT)
        return KeyedTable(
            self.spark,
            f"{self.root}/loaded_files/{kind.name}",
            fields,
            ["first_path", "load_no"],
        )

    def detection_report(self) -> BatchTable:
        """Return the report table: the columns common to all detections, plus the full `finding` as JSON."""
        common_fields = dict(
            detection=STRING,
            ip=STRING,
            event_time=CLOCK_TIME,
            detail=STRING,
            event_count=BIGINT,
        )
        return BatchTable(
            self.spark,
            f"{self.root}/reports/detections",
            dict(common_fields, finding=STRING),
        )

    def cases(self) -> BatchTable:
        case_fields = dict(ip=STRING, case_start=CLOCK_TIME, case_end=CLOCK_TIME)
        fields = dict(
            case_fields,
            findings=BIGINT,
            detections=STRING,
            accounts_entered=BIGINT,
            staff_address=BooleanType(),
        )
        return BatchTable(self.spark, f"{self.root}/reports/cases", fields)

    def case_findings(self) -> BatchTable:
        """Return the table of all findings, each linked to its case by `ip` and `case_start`."""
        finding_fields = dict(
            detection=STRING, finding_start=CLOCK_TIME, finding_end=CLOCK_TIME
        )
        fields = dict(
            ip=STRING,
            case_start=CLOCK_TIME,
            **finding_fields,
            event_id=BIGINT,
            subject=STRING,
        )
        return BatchTable(self.spark, f"{self.root}/reports/case_findings", fields)
