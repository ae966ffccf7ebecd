"""Where the test tables are, and DuckDB views over them."""

from __future__ import annotations

import os

import duckdb

TABLES = ["utterances", "interactions", "rubric_criteria", "recordings", "bronze_calls",
          "speech_transcripts", "enriched_calls", "scorecards", "model_replies",
          "reviewer_scores", "gate_runs", "embedding_cache"]


def data_root(name: str) -> str:
    """Folder of one test-data scale (``sf0.001``, ``sf0.01``, ``sf0.1``) or ``odd``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every table of ``root`` as a view named after it."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con
