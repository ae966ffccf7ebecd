"""Column expressions over paths, transcripts and times."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Storage schemes that may prefix a recording path; the same file listed under two
# schemes is one file.
PATH_SCHEME_PATTERN = r"^(dbfs:|file:)"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out a single time, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def normal_path(path: Column) -> Column:
    """The path without a leading ``dbfs:`` or ``file:`` scheme."""
    return F.regexp_replace(path, PATH_SCHEME_PATTERN, "")


def file_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def is_wav(path: Column) -> Column:
    """True when the file name ends in '.wav' in any case."""
    return F.lower(file_name(path)).endswith(".wav")


def word_count(text: Column) -> Column:
    """Number of maximal runs of non-white-space characters; 0 for NULL or blank."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("int")


def length_class(words: Column) -> Column:
    """'short' below 100 words, 'medium' below 500, else 'long'."""
    return (F.when(words < 100, "short").when(words < 500, "medium").otherwise("long"))


def trimmed_length(text: Column) -> Column:
    """Characters after removing white space at both ends (NULL stays NULL)."""
    return F.length(F.regexp_replace(text, r"^\s+|\s+$", "")).cast("int")


def strip_ws(text: Column) -> Column:
    """Remove white space (not only spaces) at both ends."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


_TS_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)$"


def parse_utc_time(text: Column) -> Column:
    """Read 'yyyy-MM-dd HH:mm:ss' text as a UTC timestamp, independent of the
    session time zone; NULL for NULL, empty, invalid or other formats."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, _TS_PATTERN, i).cast("int")

    made = F.try_make_timestamp(part(1), part(2), part(3), part(4), part(5),
                                part(6).cast("decimal(8,6)"), F.lit("UTC"))
    return F.when(text.rlike(_TS_PATTERN), made)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def whole_number(text: Column) -> Column:
    """Text holding an optionally signed whole number, as BIGINT; else NULL."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?\d{1,18}$"), t.cast("bigint"))


def preview(text: Column, n: int) -> Column:
    """First ``n`` characters (NULL stays NULL)."""
    return F.substring(text, 1, n)


def _top_level_split(pattern: str, sep: str = "|") -> list[str]:
    """Split a regex on ``sep`` outside parentheses and character classes."""
    parts, depth, cls, cur, i = [], 0, False, "", 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            cur += pattern[i:i + 2]
            i += 2
            continue
        if cls:
            cls = ch != "]"
        elif ch == "[":
            cls = True
        elif ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        elif ch == sep and depth == 0:
            parts.append(cur)
            cur = ""
            i += 1
            continue
        cur += ch
        i += 1
    parts.append(cur)
    return parts


def required_literal(pattern: str) -> str | None:
    """The longest plain-text run that every match of ``pattern`` contains, or None.

    Only text outside groups, classes, escapes and quantified atoms counts, so the
    run is present in every match. Used to skip a regex scan when a cheap substring
    test already rules a match out.
    """
    runs, cur, depth, cls, i = [], "", 0, False, 0
    specials = set(".^$*+?{}[]()|")
    while i < len(pattern):
        ch = pattern[i]
        nxt = pattern[i + 1] if i + 1 < len(pattern) else ""
        if cls:
            cls = ch != "]"
            i += 1
            continue
        if ch == "\\":
            runs.append(cur)
            cur = ""
            i += 2
            continue
        if ch == "[":
            runs.append(cur)
            cur, cls = "", True
        elif ch == "(":
            runs.append(cur)
            cur, depth = "", depth + 1
        elif ch == ")":
            depth -= 1
        elif depth == 0 and ch not in specials:
            if nxt and nxt in "?*{":
                runs.append(cur)
                cur = ""
            else:
                cur += ch
        elif depth == 0:
            runs.append(cur)
            cur = ""
        i += 1
    runs.append(cur)
    best = max(runs, key=len) if runs else ""
    return best if len(best) >= 3 else None


def literal_first(pattern: str, literal: str) -> str:
    """``pattern`` rewritten to begin with a literal that each of its matches contains, so that Java
    leaps from one place of the literal to the next; what stands before it is looked at afterwards.
    It occurs in the same texts. Patterns with an unlimited part before the literal stay as they are."""
    before, _, after = pattern.partition(literal)
    if not before or pattern.count(literal) > 1 or set("*+{") & set(before):
        return pattern
    return f"{literal}(?<={before}{literal}){after}"


def matches(text: Column, pattern: str) -> Column:
    """``text rlike pattern``, skipped when a required literal is absent.

    Java regular expressions test every position of a long transcript; a substring
    test for a literal every match must contain (per top-level alternative) is far
    cheaper and settles most rows before the regex runs, and all rows if the alternative
    is just that literal. The result is identical.
    """
    if "(?" in pattern:
        return text.rlike(pattern)
    alternatives = _top_level_split(pattern)
    literals = [required_literal(a) for a in alternatives]
    if any(lit is None for lit in literals):
        return text.rlike(pattern)
    return reduce(or_, [text.contains(lit) if a == lit else text.contains(lit) & text.rlike(literal_first(a, lit))
                        for a, lit in zip(alternatives, literals)])
