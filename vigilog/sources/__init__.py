"""Readers and writers for log files, CSV, the employee directory, stored tables and scratch space."""
