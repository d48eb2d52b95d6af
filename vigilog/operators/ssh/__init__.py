"""Brute-force detection, compromise detection and session analysis for SSH events."""
