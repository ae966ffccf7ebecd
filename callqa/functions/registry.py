"""SQL access to the library's operators.

``register_sql_functions`` defines session-scoped SQL functions (``CREATE TEMPORARY
FUNCTION ... RETURN``) so analysts can apply the operators to any table from SQL.
The bodies are SQL expressions, so they run in the JVM like built-ins; only a model
that is to be asked from SQL runs in Python. Table functions read the layer tables through temporary views.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callqa.operators.redaction import PII_PATTERNS
from callqa.sources.tables import read_table, schema_of

PREFIX = "callqa_"


def _le(head: str, offset: str, size: int) -> str:
    """SQL for an unsigned little-endian integer of ``size`` bytes at 0-based
    ``offset`` (an SQL expression) of binary ``head``."""
    h = f"hex(substring({head}, ({offset}) + 1, {size}))"
    parts = ", ".join(f"substring({h}, {2 * i + 1}, 2)" for i in reversed(range(size)))
    return f"CAST(conv(concat({parts}), 16, 10) AS BIGINT)"


_FMT = _le("head", "16", 4)
_WAV_DURATION = f"""
CASE WHEN head IS NOT NULL AND length(head) >= 44
      AND substring(head, 1, 4) = X'52494646' AND substring(head, 9, 4) = X'57415645'
      AND substring(head, 13, 4) = X'666D7420' AND {_FMT} >= 16 AND {_le('head', '20', 2)} = 1
      AND length(head) >= 28 + {_FMT}
      AND substring(head, CAST(21 + {_FMT} AS INT), 4) = X'64617461'
      AND {_le('head', '24', 4)} > 0 AND {_le('head', '32', 2)} > 0
 THEN CAST(floor(floor({_le('head', f'24 + {_FMT}', 4)} / {_le('head', '32', 2)})
                 / {_le('head', '24', 4)}) AS INT) END"""

_SPEAKER = "try_cast(nullif(regexp_extract(lower(regexp_extract(path, '([^/]*)$', 1)), " \
           "'speaker[_\\\\s]*([0-9]+)', 1), '') AS BIGINT)"

def _masked(text: str) -> str:
    """SQL that applies the masks of the table operator, in their order."""
    for _, pattern, mask in PII_PATTERNS:
        quoted = pattern.replace("\\", "\\\\").replace("'", "\\'")
        text = f"regexp_replace({text}, '{quoted}', '{mask}')"
    return text


_JUDGE_OBJECT = ("CASE WHEN startswith(schema_of_variant(try_parse_json(nullif(regexp_extract("
                 "trim(reply), '(?s)\\\\{.*\\\\}', 0), ''))), 'OBJECT') THEN try_parse_json("
                 "regexp_extract(trim(reply), '(?s)\\\\{.*\\\\}', 0)) END")

SCALAR_FUNCTIONS = {
    "normal_path": ("path STRING", "STRING", "regexp_replace(path, '^(dbfs:|file:)', '')",
                    "Recording path without a dbfs: or file: scheme."),
    "file_name": ("path STRING", "STRING", "regexp_extract(path, '([^/]*)$', 1)",
                  "Text after the last '/'."),
    "agent_id": ("path STRING", "STRING",
                 f"CASE WHEN {_SPEAKER} IS NULL THEN 'unknown' "
                 f"WHEN length(CAST({_SPEAKER} AS STRING)) < 3 "
                 f"THEN concat('agent_', lpad(CAST({_SPEAKER} AS STRING), 3, '0')) "
                 f"ELSE concat('agent_', CAST({_SPEAKER} AS STRING)) END",
                 "Agent id from the speaker number in a recording's file name."),
    "wav_duration": ("head BINARY", "INT", _WAV_DURATION,
                     "Whole seconds described by a PCM WAV header, NULL when unreadable."),
    "word_count": ("text STRING", "INT", "CAST(coalesce(regexp_count(text, '\\\\S+'), 0) AS INT)",
                   "Runs of non-white-space characters."),
    "duration_hint": ("text STRING", "STRING",
                      "CASE WHEN coalesce(regexp_count(text, '\\\\S+'), 0) < 100 THEN 'short' "
                      "WHEN regexp_count(text, '\\\\S+') < 500 THEN 'medium' ELSE 'long' END",
                      "short / medium / long by word count."),
    "usable_transcript": ("text STRING, min_chars INT", "BOOLEAN",
                          "coalesce(length(regexp_replace(text, '^\\\\s+|\\\\s+$', '')) > min_chars, false)",
                          "Trimmed text longer than min_chars (5 for silver, 10 for gold)."),
    "judge_score": ("reply STRING", "INT",
                    f"CAST(nullif(CASE WHEN ({_JUDGE_OBJECT}) IS NOT NULL THEN regexp_extract("
                    f"coalesce(CAST(coalesce(variant_get({_JUDGE_OBJECT}, '$.score', 'string'), "
                    f"variant_get({_JUDGE_OBJECT}, '$.Score', 'string'), "
                    f"variant_get({_JUDGE_OBJECT}, '$.overall_score', 'string')) AS STRING), ''), "
                    f"'([1-5])', 1) WHEN regexp_extract(trim(reply), '\"score\"\\\\s*:\\\\s*([1-5])', 1) <> '' "
                    f"THEN regexp_extract(trim(reply), '\"score\"\\\\s*:\\\\s*([1-5])', 1) "
                    f"ELSE regexp_extract(trim(reply), '\\\\b([1-5])\\\\b', 1) END, '') AS INT)",
                    "Integer 1-5 read from a free-form judge reply."),
    "mask_pii": ("text STRING", "STRING",
                 _masked("text"),
                 "Masks identity, phone and account numbers, birth dates, addresses and introduced names."),
    "script_similarity": ("line STRING, script STRING", "DOUBLE",
                          "CASE WHEN line IS NULL THEN NULL ELSE round(CASE WHEN size(array_union("
                          "array_distinct(filter(split(lower(line), '[^\\\\p{L}\\\\p{N}'']+'), w -> w <> '')), "
                          "array_distinct(filter(split(lower(script), '[^\\\\p{L}\\\\p{N}'']+'), w -> w <> '')))) = 0 "
                          "THEN 0.0 ELSE size(array_intersect("
                          "array_distinct(filter(split(lower(line), '[^\\\\p{L}\\\\p{N}'']+'), w -> w <> '')), "
                          "array_distinct(filter(split(lower(script), '[^\\\\p{L}\\\\p{N}'']+'), w -> w <> '')))) / "
                          "size(array_union("
                          "array_distinct(filter(split(lower(line), '[^\\\\p{L}\\\\p{N}'']+'), w -> w <> '')), "
                          "array_distinct(filter(split(lower(script), '[^\\\\p{L}\\\\p{N}'']+'), w -> w <> '')))) "
                          "END, 3) END",
                          "Token Jaccard similarity of a line with a scripted line."),
}

TABLE_FUNCTIONS = {
    "transcription_status": (
        "", "total_files BIGINT, transcribed BIGINT, pending BIGINT",
        """SELECT (SELECT count(DISTINCT regexp_replace(path, '^(dbfs:|file:)', ''))
                   FROM {v}recordings WHERE lower(regexp_extract(path, '([^/]*)$', 1)) LIKE '%.wav'),
                  (SELECT count(*) FROM {v}speech_transcripts),
                  (SELECT count(DISTINCT regexp_replace(r.path, '^(dbfs:|file:)', ''))
                   FROM {v}recordings r LEFT ANTI JOIN {v}speech_transcripts s
                   ON regexp_replace(r.path, '^(dbfs:|file:)', '') = regexp_replace(s.file_path, '^(dbfs:|file:)', '')
                   WHERE lower(regexp_extract(r.path, '([^/]*)$', 1)) LIKE '%.wav')""",
        "Recording files, transcribed rows and pending files."),
    "enrichment_status": (
        "", "silver_count BIGINT, gold_count BIGINT, pending_count BIGINT",
        """SELECT (SELECT count(*) FROM {v}speech_transcripts),
                  (SELECT count(*) FROM {v}enriched_calls),
                  (SELECT count(DISTINCT s.file_path) FROM {v}speech_transcripts s
                   LEFT ANTI JOIN {v}enriched_calls g ON s.file_path = g.file_path
                   WHERE length(regexp_replace(s.transcription, '^\\\\s+|\\\\s+$', '')) > 10)""",
        "Silver and gold rows and usable transcripts awaiting enrichment."),
    "find_recording": (
        "request STRING", "file_path STRING, filename STRING, file_size_bytes BIGINT",
        """SELECT path, regexp_extract(path, '([^/]*)$', 1), length FROM {v}recordings
           WHERE lower(regexp_extract(path, '([^/]*)$', 1)) LIKE '%.wav'
             AND regexp_like(lower(regexp_extract(path, '([^/]*)$', 1)),
                 concat('speaker[_\\\\s]*0*', CAST(try_cast(coalesce(
                   nullif(regexp_extract(lower(request), 'speaker[_\\\\s]*([0-9]+)', 1), ''),
                   nullif(regexp_extract(lower(request), '\\\\b([0-9]+)\\\\b', 1), '')) AS BIGINT) AS STRING),
                   '[_.]'))
           ORDER BY path LIMIT 1""",
        "The WAV recording a free-text speaker request names."),
}

VIEW_TABLES = ["recordings", "speech_transcripts", "enriched_calls"]


def _rubric_function(spark: SparkSession, root: str, prefix: str) -> tuple[str, str, str, str]:
    """rubric_prompt(rubric_set): the prompt block of a rubric set, looked up in a view."""
    from callqa.operators.scoring import rubric_text

    (rubric_text(read_table(spark, root, "rubric_criteria"))
     .select(F.col("rubric_set").alias("set_name"), "prompt_block")
     .createOrReplaceTempView(f"{prefix}rubric_blocks"))
    return ("rubric_set STRING", "STRING",
            f"(SELECT max(prompt_block) FROM {prefix}rubric_blocks WHERE set_name = rubric_set)",
            "Prompt block of a rubric set.")


def _scalar_functions(spark: SparkSession, root: str, prefix: str) -> dict[str, tuple[str, str, str, str]]:
    # Imported here, as the operators use this package's column functions.
    from callqa.functions.call_rules import rule_functions
    from callqa.operators.scoring import rubric_weights

    weights = rubric_weights(read_table(spark, root, "rubric_criteria"), "audio",
                             spark.createDataFrame([], schema_of("enriched_calls")))
    return SCALAR_FUNCTIONS | rule_functions(weights, prefix)


def register_model(spark: SparkSession, model, prefix: str = PREFIX) -> str:
    """Make a model callable from SQL as ``callqa_ask(task, transcript)``; returns the name.

    The function is vectorised, opens one client per task of the job and keeps the model's limits.
    It takes the tasks of ``operators.answers.PROMPTS`` and gives NULL for a failed request. It
    has no reply store: write its result before reading it more than once."""
    from callqa.operators.answers import PROMPTS
    from callqa.operators.inference import Sender

    factory, limits = model.factory, model.limits

    def ask(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        sender = Sender(factory, **limits)
        for tasks, transcripts in batches:
            requests = [f"{PROMPTS[task]}\n\nTranscript:\n{text or ''}" for task, text in zip(tasks, transcripts)]
            yield pd.Series([reply for reply, _ in sender.send(tasks, requests)], dtype=object)

    spark.udf.register(f"{prefix}ask", F.pandas_udf(ask, "string").asNondeterministic())
    return f"{prefix}ask"


def register_sql_functions(spark: SparkSession, root: str, prefix: str = PREFIX, model=None) -> list[str]:
    """Register the SQL functions (and the views their table functions read) and
    return their names. A ``model`` (see ``operators.answers``) can then be asked from SQL."""
    for t in VIEW_TABLES:
        read_table(spark, root, t).createOrReplaceTempView(f"{prefix}{t}")
    scalars = _scalar_functions(spark, root, prefix)
    scalars["rubric_prompt"] = _rubric_function(spark, root, prefix)
    names = [register_model(spark, model, prefix)] if model is not None else []
    for name, (params, returns, body, _) in scalars.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {prefix}{name}({params}) "
                  f"RETURNS {returns} RETURN {body}")
        names.append(f"{prefix}{name}")
    for name, (params, columns, body, _) in TABLE_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {prefix}{name}({params}) "
                  f"RETURNS TABLE ({columns}) RETURN {body.format(v=prefix)}")
        names.append(f"{prefix}{name}")
    return names


def registered_functions(spark: SparkSession, root: str, prefix: str = PREFIX) -> DataFrame:
    """Register the functions and list them: name, kind and description."""
    names = set(register_sql_functions(spark, root, prefix))
    described = [(f"{prefix}{n}", "scalar", d) for n, (_, _, _, d) in _scalar_functions(spark, root, prefix).items()]
    described.append((f"{prefix}rubric_prompt", "scalar", "Prompt block of a rubric set."))
    described += [(f"{prefix}{n}", "table", d) for n, (_, _, _, d) in TABLE_FUNCTIONS.items()]
    listed = spark.sql("SHOW USER FUNCTIONS").select(F.col("function").alias("function_name"))
    info = spark.createDataFrame([d for d in described if d[0] in names],
                                 "function_name STRING, kind STRING, description STRING")
    return listed.join(info, "function_name", "inner").orderBy("function_name")
