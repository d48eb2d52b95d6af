"""Streaming jobs that parse and store log lines and incrementally update the traffic dashboard."""

from pyspark.sql import DataFrame, SparkSession

from vigilog.operators.ingest.parsing import validate_lines
from vigilog.operators.ingest.validation import filter_valid_rows, rejected
from vigilog.plans.summaries import TrafficTimeline
from vigilog.schemas import ACCESS, AUTH, BIGINT, DEFAULT_YEAR, STRING, LogKind
from vigilog.sources.batch_tables import BatchId, BatchTable, append_in_order
from vigilog.sources.scratch import materialize
from vigilog.streaming.job import StreamJob


class LineIngest(StreamJob):
    """Append parsed log lines to `events`, and lines with an invalid timestamp or size to `quarantine`."""

    kind: LogKind
    cites_rows = True

    def __init__(self, spark: SparkSession, folder: str, year: int = DEFAULT_YEAR):
        super().__init__(spark, folder)
        lineage = dict(line_id=BIGINT, log_file=STRING)
        self.events = BatchTable(
            spark, f"{folder}/events", lineage | self.kind.fields, dated_by="timestamp"
        )
        self.quarantine = BatchTable(
            spark,
            f"{folder}/quarantine",
            dict(lineage, line=STRING, reject_reason=STRING),
        )
        self.year = year

    def prepare(self, lines: DataFrame) -> DataFrame:
        return validate_lines(lines, self.kind, self.year)

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        parsed_df = materialize(batch_df)
        append_in_order(
            batch_id,
            {
                self.quarantine: rejected(parsed_df),
                self.events: filter_valid_rows(parsed_df),
            },
        )

    def read(self) -> DataFrame:
        return self.events.read().drop("event_date")


class AccessIngest(LineIngest):
    """Parse and store web access log lines."""

    kind, inputs = ACCESS, ("access_lines",)


class AuthIngest(LineIngest):
    """Parse, classify and store SSH log lines."""

    kind, inputs = AUTH, ("auth_lines",)


class LiveTrafficTimeline(StreamJob):
    """Upsert the hours affected by each batch of requests into the hourly traffic table."""

    inputs = ("web_logs",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.timeline = TrafficTimeline(spark, folder)

    def tables(self) -> list[BatchTable]:
        return list(self.timeline.tables)

    def prepare(self, web_df: DataFrame) -> DataFrame:
        return web_df.select("ip", "timestamp", "status")

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.timeline.apply(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.timeline.read()
