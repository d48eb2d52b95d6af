"""Analyses that correlate the web and auth logs."""
