"""Free-text recording requests -> one recording each.

Requests such as 'speaker 12' or 'file 7 please' name a speaker number. Both sides
are reduced to that number (leading zeros dropped) and joined on it: the listing is
scanned once for all requests, and each number keeps only its smallest path before
the join, so the join input is one row per speaker, however many files a busy
speaker has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callqa.functions.text import file_name, is_wav

# A speaker number inside a file name: 'speaker', optional underscores or white
# space, optional zeros, the number, then '_' or '.'.
FILE_SPEAKER_PATTERN = r"speaker[_\s]*0*([0-9]+)[_.]"


def _strip_zeros(digits: Column) -> Column:
    stripped = F.regexp_replace(digits, r"^0+", "")
    return F.when(digits == "", F.lit(None)).when(stripped == "", F.lit("0")).otherwise(stripped)


def request_number(request: Column) -> Column:
    """Number named by a request: digits after 'speaker', else the first standalone
    number; leading zeros dropped; NULL when there is none."""
    r = F.lower(request)
    after = F.regexp_extract(r, r"speaker[_\s]*([0-9]+)", 1)
    alone = F.regexp_extract(r, r"\b([0-9]+)\b", 1)
    return _strip_zeros(F.when(after != "", after).otherwise(alone))


def find_recordings(recordings: DataFrame, requests: DataFrame) -> DataFrame:
    """Resolve each request (column ``request``) to the smallest matching WAV path,
    with status found, not_found or error."""
    wav = recordings.where(is_wav(F.col("path"))).select("path", "length")
    names = wav.select("path", "length", file_name(F.col("path")).alias("filename"))
    numbers = names.select(
        "path", "length", "filename",
        F.explode(F.array_distinct(F.regexp_extract_all(
            F.lower(F.col("filename")), F.lit(FILE_SPEAKER_PATTERN), 1))).alias("num"))
    best = numbers.groupBy("num").agg(F.min(F.struct("path", "filename", "length")).alias("m"))
    req = requests.select("request", request_number(F.col("request")).alias("num"))
    joined = req.join(best, "num", "left")
    status = (F.when(F.col("num").isNull(), "error")
              .when(F.col("m").isNull(), "not_found").otherwise("found"))
    return joined.select(
        "request", F.col("num").alias("speaker_id"), status.alias("status"),
        F.col("m.path").alias("file_path"), F.col("m.filename").alias("filename"),
        F.col("m.length").alias("file_size_bytes"))
