"""DataFrame -> DataFrame operators: stitching, reports, reply parsing, scoring,
evaluation and gating, data-quality checks, incremental layers, inference, offline
rules, judges, redaction, lookup and search."""
