"""Offline model backend: keyword and lexicon rules as Column expressions.

Where no model endpoint is configured, these rules produce replies in the same
formats a model is asked for (bare labels, JSON objects), so the real reply
parsers, weighted scoring and reports run unchanged. They run inside the JVM (no
Python stage) and are a heuristic, not a quality claim: they exist to exercise the
data flow at scale and to give a deterministic baseline.
"""

from __future__ import annotations

from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from callqa.functions.text import matches, once
from callqa.operators.evaluation import EMPATHY_PATTERNS, FRUSTRATION_PATTERNS

POSITIVE_WORDS = ["thank", "thanks", "great", "perfect", "appreciate", "helpful", "wonderful",
                  "excellent", "glad", "happy", "resolved", "awesome"]
NEGATIVE_WORDS = ["frustrated", "ridiculous", "unacceptable", "angry", "upset", "complaint",
                  "cancel", "waiting", "wrong", "denied", "denial", "terrible", "problem", "never"]

# Keyword roots per label, tested in list order; ties go to the earlier label.
TEXT_CATEGORY_KEYWORDS = {
    "Billing Dispute": ["bill", "charge", "refund", "invoice", "payment", "balance"],
    "Appointment Scheduling": ["appointment", "schedul", "reschedul", "book"],
    "Clinical Triage": ["pain", "symptom", "fever", "cough", "urgent", "nurse"],
    "Complaint": ["complaint", "unacceptable", "ridiculous", "supervisor", "manager"],
    "General Inquiry": ["question", "information", "hours", "wondering"],
    "Insurance Question": ["insurance", "coverage", "deductible", "copay", "claim", "plan"],
    "Prescription Refill": ["refill", "prescription", "pharmacy", "medication"],
}
AUDIO_CATEGORY_KEYWORDS = {
    "Sales": ["buy", "purchase", "upgrade", "price", "quote"],
    "Support": ["help", "issue", "fix", "broken", "not working"],
    "Billing": ["bill", "charge", "payment", "refund", "invoice", "balance"],
    "Technical": ["error", "login", "password", "app", "website", "portal"],
    "Complaints": ["complaint", "unacceptable", "ridiculous", "manager", "supervisor"],
    "Retention": ["cancel", "leave", "switch", "close my account"],
    "Account Management": ["account", "address", "update", "email", "record"],
}

IDENTITY_CHECK = r"date of birth|member number|verify|confirm your"
FURTHER_ASSISTANCE = r"anything else"
CLOSING = r"have a (great|wonderful|nice|good) day|thank you for calling|thanks for calling"
COMMITMENT = r"\bi will\b|\bi'll\b|\bi've (updated|sent|scheduled)|within \w+ (business )?days"
RESOLUTION = r"\b(approved|processed|resolved|updated|sent|scheduled|fixed)\b"
BRANDING = r"(thank you|thanks) for calling \w+"
ESCALATION = r"(speak to|transfer you to|transfer to) (a |your |the )?(manager|supervisor)"


def _low(text: Column) -> Column:
    return F.lower(F.coalesce(text, F.lit("")))


#: Endings that a keyword may take; anything else makes it another word.
_ENDING = r"(?:e|s|es|d|ed|ing|led|ling|lation)?\b"


def words_pattern(words: list[str]) -> str:
    """Finds any of ``words`` in lower-cased text, with the endings they may take."""
    return r"\b(" + "|".join(words) + ")" + _ENDING


def _count_words(text: Column, words: list[str]) -> Column:
    """How often any of ``words`` occurs."""
    return _count_in(_low(text), words)


def _count_in(low: Column, words: list[str]) -> Column:
    """The same for lower-cased text. Texts that hold none of the words skip the slower pattern."""
    return F.when(reduce(or_, [low.contains(w) for w in words]), F.regexp_count(low, F.lit(words_pattern(words)))).otherwise(0)


def known_words(low: Column) -> Column:
    """The words of lower-cased text that a mood or a text category looks for, in their order. They
    are found in one pass, and counts over them are those over the text."""
    words = sorted({*POSITIVE_WORDS, *NEGATIVE_WORDS, *sum(TEXT_CATEGORY_KEYWORDS.values(), [])})
    # One branch for each first letter, as most words of a text are told apart by it.
    by_letter = [f"{letter}(?:{'|'.join(w[1:] for w in group)})" for letter, group in groupby(words, lambda w: w[0])]
    return F.array_join(F.regexp_extract_all(low, F.lit(words_pattern(by_letter)), F.lit(0)), " ")


def signal_count(text: Column, patterns: list[str]) -> Column:
    """How many of ``patterns`` occur (between word edges) in lower-cased text."""
    low = _low(text)
    total = F.lit(0)
    for p in patterns:
        total = total + F.when(matches(low, r"\b" + p + r"\b"), 1).otherwise(0)
    return total


def _has(text: Column, pattern: str) -> Column:
    return matches(_low(text), pattern)


# Phrase flags every offline rule may read, as (name, pattern over lower-cased text).
FLAG_PATTERNS = {
    "ident": IDENTITY_CHECK,
    "further": FURTHER_ASSISTANCE,
    "closing": CLOSING,
    "commit": COMMITMENT,
    "resol": RESOLUTION,
    "brand": BRANDING,
    "escal": ESCALATION,
    "ssn": r"\b\d{3}-\d{2}-\d{4}\b",
}


class Signals:
    """Lexicon counts, phrase counts and phrase flags of one transcript, shared by
    every offline rule.

    ``Signals.of(text)`` computes them inline; after ``with_signals`` has added them
    to a plan, ``Signals.columns()`` reads them, so the transcript is scanned once
    per signal however many rules use it.
    """

    COUNTS = ("pos", "neg", "emp", "fru")

    def __init__(self, values: dict[str, Column]):
        self.values = values
        self.pos, self.neg = values["pos"], values["neg"]
        self.emp, self.fru = values["emp"], values["fru"]

    def flag(self, name: str) -> Column:
        return self.values[name]

    @classmethod
    def of(cls, text: Column, words: Column | None = None) -> "Signals":
        """``words`` may be the ``known_words`` of the text."""
        words = text if words is None else words
        values = {"pos": _count_words(words, POSITIVE_WORDS),
                  "neg": _count_words(words, NEGATIVE_WORDS),
                  "emp": signal_count(text, EMPATHY_PATTERNS),
                  "fru": signal_count(text, FRUSTRATION_PATTERNS)}
        values.update({name: _has(text, p) for name, p in FLAG_PATTERNS.items()})
        return cls(values)

    @classmethod
    def columns(cls) -> "Signals":
        return cls({n: F.col(f"_{n}") for n in (*cls.COUNTS, *FLAG_PATTERNS)})


def with_signals(df, text_col: str):
    """``df`` with every signal of ``text_col`` added as a ``_name`` column, and its
    ``known_words`` as ``_words``. The text is lower-cased once, in its own projection,
    before the signals read it."""
    low = df.select("*", _low(F.col(text_col)).alias("_lowtext"))
    low = low.select("*", known_words(F.col("_lowtext")).alias("_words"))
    sig = Signals.of(F.col("_lowtext"), F.col("_words"))
    return low.select("*", *[v.alias(f"_{k}") for k, v in sig.values.items()]).drop("_lowtext")


def sentiment(text: Column, sig: Signals | None = None) -> tuple[Column, Column]:
    """(label, confidence): lexicon counts of positive and negative words."""
    sig = sig or Signals.of(text)
    p, n = sig.pos, sig.neg
    label = (F.when((p == 0) & (n == 0), "neutral")
             .when((p > 0) & (n > 0) & (F.least(p, n) * 2 >= F.greatest(p, n)), "mixed")
             .when(p > n, "positive").when(n > p, "negative").otherwise("mixed"))
    conf = F.when((p + n) == 0, F.lit(0.5)).otherwise(
        F.round(F.lit(0.5) + F.abs(p - n) / ((p + n) * F.lit(2.0)), 2))
    return label, conf


def sentiment_reply(text: Column, sig: Signals | None = None) -> Column:
    """Text pipeline sentiment reply: a bare lower-case label."""
    return sentiment(text, sig)[0]


def sentiment_detail_reply(text: Column, sig: Signals | None = None) -> Column:
    """Audio pipeline sentiment reply: {"sentiment": "Positive", "confidence": 0.8}."""
    label, conf = sentiment(text, sig)
    return F.to_json(F.struct(F.initcap(label).alias("sentiment"), conf.alias("confidence")))


def category_reply(low: Column, keywords: dict[str, list[str]], default: str) -> Column:
    """The label with the most keyword hits in lower-cased text (ties: earlier label);
    ``default`` when nothing matches."""
    def best(low: Column) -> Column:
        return F.array_max(F.array(*[
            F.struct(_count_in(low, words).alias("n"), F.lit(-i).alias("o"), F.lit(label).alias("label"))
            for i, (label, words) in enumerate(keywords.items())]))
    return once(once(low, best), lambda b: F.when(b["n"] > 0, b["label"]).otherwise(F.lit(default)))


def text_category_reply(text: Column) -> Column:
    return category_reply(known_words(_low(text)), TEXT_CATEGORY_KEYWORDS, "General Inquiry")


def audio_category_reply(text: Column) -> Column:
    return category_reply(_low(text), AUDIO_CATEGORY_KEYWORDS, "Other")


def disposition_reply(text: Column, sig: Signals | None = None) -> Column:
    sig = sig or Signals.of(text)
    frustration, empathy = sig.fru, sig.emp
    return (F.when(sig.flag("escal") | (frustration >= 3), "escalate_to_supervisor")
            .when((frustration >= 1) & (empathy == 0), "coaching_opportunity")
            .otherwise("routine"))


def protocol_reply(text: Column, sig: Signals | None = None) -> Column:
    sig = sig or Signals.of(text)
    ident = sig.flag("ident")
    closing = sig.flag("further") | sig.flag("closing")
    return (F.when(ident & closing, "compliant").when(ident | closing, "partially_compliant")
            .otherwise("non_compliant"))


def criterion_scores(text: Column, greeting: Column, closing: Column,
                     sig: Signals | None = None) -> dict[str, Column]:
    """Offline 1-5 score per text rubric criterion."""
    sig = sig or Signals.of(text)
    empathy, frustration = sig.emp, sig.fru
    return {
        "greeting": F.when(_has(greeting, r"thank(s| you) for calling"), 5)
        .when(_has(greeting, r"\b(hello|hi|good (morning|afternoon|evening))\b"), 3).otherwise(1),
        "identity_verification": F.when(sig.flag("ident"), 5).otherwise(2),
        "empathy": F.when(empathy >= 3, 5).when(empathy >= 1, 4).otherwise(2),
        "commitment": F.when(sig.flag("commit"), 4).otherwise(2),
        "branding": F.when(sig.flag("brand"), 5).otherwise(2),
        "compliance": F.when(sig.flag("ident") & ~sig.flag("ssn"), 4).otherwise(2),
        "resolution": F.when(sig.flag("resol"), 4).otherwise(2),
        "further_assistance": F.when(sig.flag("further"), 5).otherwise(1),
        "closing": F.when(_has(closing, CLOSING), 5).otherwise(2),
        "customer_service": F.when(frustration >= 2, 2).when(frustration == 1, 3).otherwise(4),
    }


def _weighted_mean(scores: dict[str, Column], weights: dict[str, int]) -> Column:
    """Mean of the scores by the rubric's weights; plain if it weighs none of them."""
    weights = {k: weights.get(k, 0) for k in scores}
    if not sum(weights.values()):
        weights = dict.fromkeys(scores, 1)
    return sum((v * weights[k] for k, v in scores.items()), F.lit(0)) / F.lit(float(max(sum(weights.values()), 1)))


def scorecard_reply(scores: dict[str, Column], weights: dict[str, int]) -> Column:
    """Ten-criterion scorecard reply as JSON, in the format the parser expects, from the
    columns of ``criterion_scores`` and the weights of the rubric."""
    overall = F.round(_weighted_mean(scores, weights), 1)
    worst = F.array_min(F.array(*[F.struct(v.alias("s"), F.lit(k).alias("c"))
                                  for k, v in scores.items()]))["c"]
    notes = F.concat(F.lit("Focus coaching on "), F.regexp_replace(worst, "_", " "), F.lit("."))
    return F.to_json(F.struct(*[v.alias(f"{k}_score") for k, v in scores.items()],
                              overall.alias("overall_score"), notes.alias("coaching_notes"),
                              (overall < 3.0).alias("requires_human_review")))


def judge_reply(text: Column, sig: Signals | None = None) -> Column:
    """Independent 1-5 judge reply {"score": n, "summary": "..."}. It hears only the customer:
    their good and bad words, which no criterion of the scorecard reads."""
    said = customer_words(text)
    good, bad = _count_words(said, POSITIVE_WORDS), _count_words(said, NEGATIVE_WORDS)
    score = F.greatest(F.lit(1), F.least(F.lit(5), F.lit(3) + good - bad))
    summary = F.concat(F.lit("The customer used "), good.cast("string"), F.lit(" good and "),
                       bad.cast("string"), F.lit(" bad words."))
    return F.to_json(F.struct(score.alias("score"), summary.alias("summary")))


def customer_words(transcript: Column) -> Column:
    """All that the customer says: the EXTERNAL lines of a stitched transcript, or the
    'Customer:' turns of a speech transcript."""
    stitched = F.regexp_extract_all(transcript, F.lit(r"(?m)EXTERNAL: (.*)$"), F.lit(1))
    spoken = F.regexp_extract_all(transcript, F.lit(r"(?s)Customer:\s*(.*?)(?=\s*Agent:|$)"), F.lit(1))
    return F.array_join(F.when(F.size(stitched) > 0, stitched).otherwise(spoken), " ")


#: Turns the mood of a word that follows it within three words.
_NEGATION = r"(?:not|no|never|without|\w+n't)"


def emotion_phrases(said: Column, words: list[str]) -> Column:
    """Each place where one of ``words`` stands in ``said``, as it is written there, with a negation
    before it if there is one."""
    pattern = rf"(?i)\b(?:{_NEGATION}\s+(?:[\w']+\s+){{0,2}}?)?" + words_pattern(words).removeprefix(r"\b")
    return F.regexp_extract_all(F.coalesce(said, F.lit("")), F.lit(pattern), F.lit(0))


def explained_sentiment(said: Column) -> tuple[Column, Column, Column]:
    """(label, confidence, phrases) of what a customer says. A negated good word counts as a bad
    one and the other way round; the phrases are those that speak for the label."""
    negated = lambda phrase: phrase.rlike(rf"(?i)^{_NEGATION}\s")
    good, bad = emotion_phrases(said, POSITIVE_WORDS), emotion_phrases(said, NEGATIVE_WORDS)
    for_it = F.concat(F.filter(good, lambda p: ~negated(p)), F.filter(bad, negated))
    against = F.concat(F.filter(bad, lambda p: ~negated(p)), F.filter(good, negated))
    p, n = F.size(for_it), F.size(against)
    label = (F.when((p == 0) & (n == 0), "neutral").when(F.least(p, n) * 2 >= F.greatest(p, n), "mixed")
             .when(p > n, "positive").otherwise("negative"))
    confidence = F.when(p + n == 0, 0.5).otherwise(F.round(0.5 + F.abs(p - n) / ((p + n) * 2.0), 2))
    shown = (F.when(label == "positive", for_it).when(label == "negative", against).otherwise(F.concat(for_it, against)))
    return label, confidence, F.array_distinct(shown)


def customer_topics(transcript: Column) -> Column:
    """Names of the topics the customer speaks of, in a fixed order."""
    return topics_in(customer_words(transcript))


def topics_in(said: Column) -> Column:
    """Names of the topics in what a customer says, in a fixed order."""
    return once(known_words(_low(said)), lambda found: F.filter(F.array(*[
        F.when(_count_in(found, words) > 0, F.lit(name.lower()))
        for name, words in TEXT_CATEGORY_KEYWORDS.items()]), lambda t: t.isNotNull()))


def topics_reply(text: Column, sig: Signals | None = None) -> Column:
    """{"topics": [...2-5...], "intent": "...", "improvement_areas": [...0-3...]} from what
    the customer says."""
    sig = sig or Signals.of(text)
    found = customer_topics(text)
    topics = F.slice(F.array_distinct(F.concat(found, F.array(F.lit("general inquiry"), F.lit("phone call")))),
                     F.lit(1), F.greatest(F.lit(2), F.least(F.lit(5), F.size(found))))
    intent = F.concat(topics[0], F.lit(" request"))
    areas = F.filter(F.array(
        F.when(sig.emp == 0, F.lit("empathy")),
        F.when(~sig.flag("ident"), F.lit("identity verification")),
        F.when(~sig.flag("further"), F.lit("closing"))), lambda x: x.isNotNull())
    return F.to_json(F.struct(topics.alias("topics"), intent.alias("intent"),
                              areas.alias("improvement_areas")))


def rubric_assessment_reply(text: Column, weights: dict[str, int],
                            sig: Signals | None = None) -> Column:
    """Audio rubric reply: overall score by the rubric's ``weights``, criterion map keyed by
    category, flags, notes and review flag."""
    sig = sig or Signals.of(text)
    empathy = sig.emp
    base = {
        "greeting": F.when(_has(text, r"thank(s| you) for calling"), 5).otherwise(3),
        "empathy": F.when(empathy >= 3, 5).when(empathy >= 1, 4).otherwise(2),
        "accuracy": F.when(sig.flag("resol"), 4).otherwise(3),
        "escalation": F.when(sig.flag("escal"), 4).otherwise(3),
        "compliance": F.when(sig.flag("ident"), 4).otherwise(2),
    }
    scores = {c: base.get(c, F.lit(3)) for c in weights} or base
    overall = F.round(_weighted_mean(scores, weights), 0).cast("int")
    flags = F.filter(F.array(F.when(~sig.flag("ident"), F.lit("missing_identity_check"))),
                     lambda x: x.isNotNull())
    return F.to_json(F.struct(
        overall.alias("overall_score"),
        F.lit("Offline rule assessment.").alias("assessment"),
        F.create_map(*[x for c, v in scores.items() for x in (F.lit(c), v)]).alias("criterion_scores"),
        flags.alias("compliance_flags"),
        F.lit("Acknowledge the caller's concern and confirm identity early.").alias("coaching_notes"),
        ((overall <= 2) | (F.size(flags) > 0)).alias("requires_human_review")))


def summary_reply(transcript: Column, sig: Signals | None = None, topics: Column | None = None) -> Column:
    """A summary of at most 20 words, from the whole call: topics, outcome and mood. Give the
    ``customer_topics`` if they are known already."""
    sig = sig or Signals.of(transcript)
    topics = F.array_join(F.slice(customer_topics(transcript) if topics is None else topics, 1, 3), ", ")
    return F.concat(F.lit("Customer called about "), F.when(topics != "", topics).otherwise("a general question"),
                    F.when(sig.flag("resol"), ". The agent settled it.").otherwise(". It was left open."),
                    F.when(sig.fru > 0, " The customer was frustrated.").otherwise(""))
