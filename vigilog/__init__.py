"""Security log analytics on Spark: ingest, detections, audits and dashboards for SSH and web logs."""

__version__ = "0.1.0"
