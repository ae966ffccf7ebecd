"""The offline rules about calls as SQL functions, built from the same word lists and patterns."""

from __future__ import annotations

from callqa.operators import offline as off


def _hits(text: str, words: list[str]) -> str:
    return f'regexp_count(lower(coalesce({text}, "")), r"{off.words_pattern(words)}")'


def _has(pattern: str) -> str:
    return f'lower(coalesce(transcript, "")) RLIKE r"{pattern}"'


def _category(keywords: dict[str, list[str]], default: str) -> str:
    scored = ", ".join(f"struct({_hits('transcript', words)} AS n, {-i} AS o, '{label}' AS label)"
                       for i, (label, words) in enumerate(keywords.items()))
    return (f"coalesce(array_max(filter(array({scored}), c -> c.n > 0)).label, '{default}')")


def _topics() -> str:
    found = ", ".join(f"CASE WHEN {_hits('said', words)} > 0 THEN '{name.lower()}' END"
                      for name, words in off.TEXT_CATEGORY_KEYWORDS.items())
    found = f"filter(array({found}), t -> t IS NOT NULL)"
    return (f"slice(array_distinct(concat({found}, array('general inquiry', 'phone call'))), 1, "
            f"greatest(2, least(5, size({found}))))")


def _assessment(weights: dict[str, int]) -> str:
    empathy = " + ".join(f"CAST({_has(r'\b' + p + r'\b')} AS INT)" for p in off.EMPATHY_PATTERNS)
    rules = {"greeting": f"IF({_has('thank(s| you) for calling')}, 5, 3)",
             "empathy": f"CASE WHEN {empathy} >= 3 THEN 5 WHEN {empathy} >= 1 THEN 4 ELSE 2 END",
             "accuracy": f"IF({_has(off.RESOLUTION)}, 4, 3)", "escalation": f"IF({_has(off.ESCALATION)}, 4, 3)",
             "compliance": f"IF({_has(off.IDENTITY_CHECK)}, 4, 2)"}
    return "map(" + ", ".join(f"'{c}', {rules.get(c, '3')}" for c in weights or rules) + ")"


def rule_functions(weights: dict[str, int], prefix: str) -> dict[str, tuple[str, str, str, str]]:
    """Parameters, type, body and description of each function; later ones call earlier ones.
    ``weights`` are those of the audio rubric."""
    weighted = " + ".join(f"scores['{c}'] * {w}" for c, w in weights.items()) or "0"
    both = r"(?s)Customer:\s*(.*?)(?=\s*Agent:|$)"
    stitched = 'regexp_extract_all(transcript, r"(?m)EXTERNAL: (.*)$", 1)'
    return {
        "tone": ("good INT, bad INT", "STRING",
                 "CASE WHEN good = 0 AND bad = 0 THEN 'neutral' "
                 "WHEN least(good, bad) > 0 AND least(good, bad) * 2 >= greatest(good, bad) THEN 'mixed' "
                 "WHEN good > bad THEN 'positive' ELSE 'negative' END", "Sentiment label of counts of good and bad words."),
        "sentiment": ("transcript STRING", "STRING",
                      f"{prefix}tone({_hits('transcript', off.POSITIVE_WORDS)}, {_hits('transcript', off.NEGATIVE_WORDS)})",
                      "Overall sentiment of a call."),
        "text_category": ("transcript STRING", "STRING", _category(off.TEXT_CATEGORY_KEYWORDS, "General Inquiry"),
                          "Category of an exported call."),
        "audio_category": ("transcript STRING", "STRING", _category(off.AUDIO_CATEGORY_KEYWORDS, "Other"),
                           "Category of a recorded call."),
        "customer_words": ("transcript STRING", "STRING",
                           f'array_join(IF(size({stitched}) > 0, {stitched}, regexp_extract_all(transcript, r"{both}", 1)), " ")',
                           "All that the customer says in a call."),
        "topics_of": ("said STRING", "ARRAY<STRING>", _topics(), "Topics of what a customer says."),
        "topics": ("transcript STRING", "ARRAY<STRING>", f"{prefix}topics_of({prefix}customer_words(transcript))",
                   "Two to five topics of a call."),
        "criterion_scores": ("transcript STRING", "MAP<STRING, INT>", _assessment(weights), "Score of each rubric criterion, 1 to 5."),
        "weighted_score": ("scores MAP<STRING, INT>", "DOUBLE", f"({weighted}) / {max(sum(weights.values()), 1)}D",
                           "Mean of criterion scores by the weights of the audio rubric."),
        "assess_rubric": ("transcript STRING", "INT",
                          f"CAST(round({prefix}weighted_score({prefix}criterion_scores(transcript)), 0) AS INT)",
                          "Overall score of a call by the audio rubric, 1 to 5."),
    }
