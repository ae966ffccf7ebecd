"""Reading and writing: declared-schema table readers, recording folder listings and
WAV headers, and table writers (replace, append, backfill, append-only layers)."""
