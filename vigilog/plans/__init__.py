"""End-to-end jobs that read input paths, apply operators, and write tables and files to a workspace."""
