"""End-to-end jobs that read tables, run operators and write results to a folder."""
