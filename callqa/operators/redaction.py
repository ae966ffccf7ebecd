"""PII masking of transcripts.

Structured identifiers are masked by patterns; person names are masked from the
call's own participant list (agent names from the export) and from self
introductions ('my name is ...', 'this is ...'), wherever the call mentions them again. Pattern masking reduces exposure; it is not a
compliance guarantee, and the raw transcript can be dropped after masking.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from callqa.functions.text import once

# Capitalised words that follow 'this is' or 'I am' without being names.
NOT_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday", "January", "February", "March",
             "April", "May", "June", "July", "August", "September", "October", "November", "December",
             "The", "A", "An", "Not", "Just", "What", "Why", "How", "Where", "Because", "Sorry", "Very"]
_NAME = r"(?!(?:" + "|".join(NOT_NAMES) + r")\b)\p{Lu}[\p{L}'’-]+(?: \p{Lu}[\p{L}'’-]+)?"
_INTRODUCES = r"\b(?i:my name is|my name's|this is|i'm|i’m|i am|speaking with)"

# (entity, pattern, mask), applied in this order.
PII_PATTERNS = [
    ("ssn", r"\b\d{3}-\d{2}-\d{4}\b", "[SSN]"),
    ("phone", r"(\+\d{1,2}[-. ]?)?\(?\b\d{3}\)?[-. ]\d{3}[-. ]\d{4}\b|\+\d{1,2}-\d{3}-\d{4}\b",
     "[PHONE]"),
    ("birth_date", r"\b\d{1,2}/\d{1,2}/\d{2,4}\b", "[DOB]"),
    ("account_number", r"\b[A-Z]{2,3}-?\d{6,}\b", "[ACCOUNT]"),
    ("address", r"\b\d{1,6} [A-Z][\p{L}]+ (Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Dr|Way|"
                r"Court|Ct|Boulevard|Blvd)\b(, [A-Z][\p{L}]+)?", "[ADDRESS]"),
    ("self_introduction", rf"({_INTRODUCES}) {_NAME}", "$1 [PERSON]"),
]


def introduced_names(text: Column) -> Column:
    """The names with which people introduce themselves in a call, so that later mentions of them
    can be masked too."""
    return F.array_distinct(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(rf"{_INTRODUCES} ({_NAME})"), F.lit(1)))


def mask_pii(text: Column, names: Column | None = None,
             entities: list[str] | None = None) -> Column:
    """``text`` with PII replaced by placeholders. ``names`` is an array of known
    person names to mask as [PERSON]; ``entities`` limits the patterns applied."""
    out = text
    for entity, pattern, mask in PII_PATTERNS:
        if entities is None or entity in entities:
            out = F.regexp_replace(out, pattern, mask)
    if names is not None:
        # Whole names go first. Most names are masked by then, and a text without one skips its pattern.
        known = F.filter(names, lambda n: F.length(F.trim(n)) >= 2)
        every = once(known, lambda k: F.concat(k, F.transform(k, lambda n: F.split(n, " ")[0])))
        out = F.aggregate(every, out, lambda acc, n: F.when(acc.contains(n), F.regexp_replace(
            acc, F.concat(F.lit(r"\b\Q"), n, F.lit(r"\E\b")), F.lit("[PERSON]"))).otherwise(acc))
    return out


def script_similarity(line: Column, script: str) -> Column:
    """Token Jaccard similarity (0-1, 3 dp) of a line with a scripted line; NULL
    when the line is NULL."""
    def tokens(c: Column) -> Column:
        return F.array_distinct(F.filter(F.split(F.lower(c), r"[^\p{L}\p{N}']+"),
                                         lambda w: w != ""))
    a, b = tokens(line), tokens(F.lit(script))
    union = F.size(F.array_union(a, b))
    return F.when(line.isNotNull(), F.round(
        F.when(union > 0, F.size(F.array_intersect(a, b)) / union).otherwise(0.0), 3))
