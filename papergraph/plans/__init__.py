"""Jobs that read tables, run operators and write their results."""
