"""Structured Streaming versions of the ingest, detection and audit jobs.

Log lines can arrive days late and still complete the evidence for an alert, so no job sets a watermark.
Results are independent of arrival order and micro-batch boundaries.
"""
