"""Traffic volume, probe detection and client behavior analysis for web requests."""
