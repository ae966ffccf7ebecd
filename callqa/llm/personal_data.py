"""Personal data in text: rules, wide candidate generators and boosted trees.

Four rules find what is surely an email address, an IP address, a card number or a phone
number. Wider patterns propose further spans, which may overlap. Gradient-boosted trees
judge each proposal by its format and context. They learn from made-up personal data in the
many formats that people write it in, most of which the rules don't know, against numbers and
phrases that look alike. A proposal is added if it scores above the line of its kind, at which
nearly all that the trees accept among examples held out from training is personal data.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callqa.llm.batches import id_and_text, write_out

KINDS = ("email", "ip", "card", "phone")
# Runs that don't belong to a match are taken whole, so that long ones are read only once.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?+")
_IP = re.compile(r"[0-9]++((?:\.[0-9]+){3})?+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_WIDE_EMAIL = re.compile(r"[\w.%+-]{1,64}\x20?(?:@|[(\[]at[)\]])\x20?[\w-]{1,64}"
                         r"(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[\w-]{1,64}){1,8}")
_WIDE_NUMBER = re.compile(r"(?<![0-9])\+?\(?[0-9][0-9\x20().:/-]{5,40}[0-9](?![0-9])")
_CONTEXT = {"email": ("mail", "contact", "write"), "ip": ("ip", "server", "host", "address"),
            "card": ("card", "visa", "pay", "credit"), "phone": ("phone", "tel", "call", "mobile")}


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def find_certain(text: str) -> list[tuple[str, int, int]]:
    """What the rules find: (kind, start, end), by kind, then start."""
    found = []
    if "@" in text:
        found += [("email", *m.span()) for m in _EMAIL.finditer(text) if m[1]]
    if not _DIGIT.search(text):
        return found
    for match in _IP.finditer(text) if "." in text else ():
        parts = [p.lstrip("0") for p in match[0].split(".")] if match[1] else []
        if parts and all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *match.span()))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(map(str.isdigit, match[0])) <= 15:
            found.append(("phone", *match.span()))
    return found


def propose(text: str) -> list[tuple[str, int, int]]:
    """Spans that may hold personal data; one span may be proposed for several kinds."""
    spans = []
    if "@" in text or "at)" in text or "at]" in text:
        spans += [("email", *m.span()) for m in _WIDE_EMAIL.finditer(text)]
    for match in _WIDE_NUMBER.finditer(text) if _DIGIT.search(text) else ():
        digits = sum(map(str.isdigit, match[0]))
        spans += [(kind, *match.span()) for kind, fits in (
            ("ip", match[0].count(".") == 3), ("card", 13 <= digits <= 19), ("phone", 7 <= digits <= 15)) if fits]
    return spans


def describe(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format and context of a span, as numbers for the trees."""
    span, before = text[start:end], text[max(0, start - 40):start].lower()
    digits = [c for c in span if "0" <= c <= "9"]
    groups = [len(g) for g in re.findall("[0-9]+", span)] or [0]
    return [float(v) for v in (
        *(kind == k for k in KINDS), len(span), len(digits), len(groups), max(groups), min(groups),
        span.count("."), span.count("-"), span.count(" "), span.count("("), span.count("@"), span[0] == "+",
        kind == "card" and passes_luhn("".join(digits)), max(map(int, re.findall("[0-9]{1,4}", span)), default=0) <= 255,
        text[start - 1:start].isalnum(), text[end:end + 1].isalnum(), any(w in before for w in _CONTEXT[kind]))]


def _made_up(rng: random.Random) -> tuple[str, str, str, str]:
    """Personal data in some format: (kind, text before, data, text after)."""
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 9)))
    kind = rng.choice(KINDS)
    if kind == "email":
        at, dot = rng.choice([("@", "."), (" (at) ", " (dot) "), ("(at)", "(dot)"), (" [at] ", " [dot] "), (" [at] ", "."), (" @ ", ".")])
        data = word() + rng.choice(["", "." + word(), digits(2)]) + at + word() + dot + rng.choice(["org", "com", "net", "de"])
    elif kind == "ip":
        data = ".".join(str(rng.randint(0, 255)) for _ in range(4))
    elif kind == "card":
        body = rng.choice("3456") + digits(14)
        body += next(d for d in "0123456789" if passes_luhn(body + d))
        data = rng.choice([" ", "-", ".", "/", ""]).join(body[i:i + 4] for i in range(0, 16, 4))
    else:
        a, b, c = str(rng.randint(200, 999)), digits(3), digits(4)
        data = rng.choice([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"{a} {b} {c}", f"0{a} {b}{c}", f"00{digits(2)} {a} {b} {c}",
                           f"+{rng.randint(1, 99)} {a} {b} {c}", f"1-{a}-{b}-{c}", f"0{a}/{b}{c}"])
    cue = rng.choice(_CONTEXT[kind]) if rng.random() < 0.7 else word()
    return kind, f"{word()} {cue}{rng.choice([' ', ': ', ' at ', ' is '])}", data, rng.choice([" ", ". ", ", "]) + word()


def _look_alike(rng: random.Random) -> str:
    """A text with numbers or phrases that are no personal data but may be proposed as such."""
    n = lambda low, high: rng.randint(low, high)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n(3, 9)))
    data = rng.choice([
        f"{n(1900, 2040)}-{n(1, 12):02}-{n(1, 28):02}", f"{n(1, 28):02}.{n(1, 12):02}.{n(1900, 2040)}", f"{n(1, 12)}/{n(1, 28)}/{n(1900, 2040)}",
        f"{n(1900, 2040)}-{n(1, 12):02}-{n(1, 28):02} {n(0, 23):02}:{n(0, 59):02}:{n(0, 59):02}", f"{n(1900, 2040)}-{n(1900, 2040)}",
        str(n(10**6, 10**n(7, 18))), f"{n(1, 999)} {n(1, 999)} {n(1, 999)}", f"{n(0, 99)}.{n(10**5, 10**9)}", f"{n(1, 99)}-{n(1, 99)}-{n(1, 9999)}",
        f"{n(256, 999)}.{n(0, 999)}.{n(0, 999)}.{n(0, 999)}", f"97{n(8, 9)}-{n(0, 9)}-{n(10, 9999)}-{n(1000, 9999)}-{n(0, 9)}",
        f"{n(1000, 9999)} {n(1000, 9999)} {n(1000, 9999)} {n(1000, 9999)}", f"{word()} @ {n(1, 99)}.{n(10, 99)}", f"{n(1, 9)} @ {n(1, 99)}.{n(0, 99)}"])
    cue = rng.choice(["order", "number", "version", "on", "from", "isbn", "total", "id", word(), word()])
    return f"{word()} {cue}{rng.choice([' ', ': ', ' is '])}{data}{rng.choice([' ', '. ', ', '])}{word()}"


def examples(count: int, seed: int) -> list[tuple[str, float, list[float]]]:
    """Labelled proposals from made-up texts: (kind, 1 for personal data, features)."""
    rng, found = random.Random(seed), []
    while len(found) < count:
        kind, before, data, after = _made_up(rng)
        span = kind, len(before), len(before) + len(data)
        for text, truth in ((before + data + after, span), (_look_alike(rng), None)):
            found += [(p[0], float(p == truth), describe(text, *p)) for p in propose(text)]
    return found


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    spans = pa.list_(pa.struct(span))
    proposals = pa.list_(pa.struct([*span, ("certain", pa.bool_()), ("features", pa.list_(pa.float64()))]))
    for batch in batches:
        sure, maybe = [], []
        for text in batch.column("text").to_pylist():
            certain = find_certain(text)
            sure.append([dict(zip(("kind", "start", "end"), s)) for s in certain])
            maybe.append([{"kind": k, "start": a, "end": b, "certain": (k, a, b) in certain,
                           "features": describe(text, k, a, b)} for k, a, b in sorted({*certain, *propose(text)})])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sure, spans), pa.array(maybe, proposals)],
            ["doc_id", "certain", "proposals"])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       train_rows: int = 20_000, precision: float = 0.995) -> DataFrame:
    """Find personal data in every text.

    Returns one row per document: doc_id, certain (spans found by the rules) and spans (those
    and the accepted proposals), as arrays of kind, start and end in characters, end
    exclusive, sorted by kind and start. The trees learn from ``train_rows`` made-up examples.
    Of each kind they accept from the lowest score at which a share of ``precision`` of all
    better examples held out from training is personal data. A proposal that overlaps a
    certain span is left out. Null and empty texts hold nothing; an empty table gives an empty
    result. Rows with repeated or null ids each get the spans of their own text.
    """
    span = "kind:string,start:long,end:long"
    found = write_out(id_and_text(docs, id_col, text_col).mapInArrow(
        _find, f"doc_id long, certain array<struct<{span}>>, "
               f"proposals array<struct<{span},certain:boolean,features:array<double>>>")
        .withColumn("row", F.monotonically_increasing_id()), "personal-data")
    proposals = found.select("row", F.explode("proposals").alias("p")).select("row", "p.*")
    spark, features = docs.sparkSession, array_to_vector("features").alias("features")
    sample, held_out = (spark.createDataFrame(examples(train_rows, seed), "kind string, label double, features array<double>")
                        .coalesce(1).select("kind", "label", features) for seed in (1, 2))
    trees = GBTClassifier(maxIter=20, maxDepth=5, seed=1).fit(sample)
    score = vector_to_array("probability")[1].alias("score")
    tried = trees.transform(held_out).select("kind", "label", score).toPandas().sort_values("score", ascending=False)
    line = F.lit(2.0)
    for kind, rows in tried.groupby("kind"):
        share = rows.label.expanding().mean()[~rows.score.duplicated(keep="last")]
        accepted = rows.score[share.index][share >= precision]
        if len(accepted):
            line = F.when(F.col("kind") == kind, max(float(accepted.min()), 0.5)).otherwise(line)
    extra = (trees.transform(proposals.where("not certain").withColumn("features", features))
             .select("row", "kind", "start", "end", score).where(F.col("score") >= line)
             .groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("extra")))
    new = F.expr("filter(extra, e -> not exists(certain, c -> c.start < e.end and e.start < c.end))")
    rank = F.array(*map(F.lit, KINDS))
    ordered = F.transform(F.array_sort(F.transform(
        F.concat("certain", F.coalesce(new, F.expr(f"cast(array() as array<struct<{span}>>)"))),
        lambda s: F.struct(F.array_position(rank, s.kind).alias("rank"), s.start.alias("start"), s.end.alias("end"),
                           s.kind.alias("kind")))), lambda s: F.struct(s.kind, s.start, s.end))
    return found.join(extra, "row", "left").select("doc_id", "certain", ordered.cast(f"array<struct<{span}>>").alias("spans"))
