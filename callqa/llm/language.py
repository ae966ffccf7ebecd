"""Language identification with a string kernel.

The kernel of two texts is the share of byte groups (one to three bytes) that both hold,
whatever their counts. A few labelled texts serve as Nyström landmarks. One ridge
regression per language, against all others, is solved in the space that the landmarks
span. Its solution folds into one weight per byte group and language, so a batch of
texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callqa.llm.batches import id_and_text, text_bytes

GROUPS = 1 << 14
_BLOCK = 128


def mark_groups(text: bytes, row: np.ndarray) -> None:
    """Set ``row`` to 1 at the slot of every byte group of the text, A-Z in lower case."""
    raw = np.frombuffer(b" " + text.lower() + b" ", np.uint8).astype(np.uint32)
    spread, shift = np.uint32(0x9E3779B1), np.uint32(18)
    pairs = raw[:-1] | (raw[1:] << np.uint32(8))
    row[raw] = 1
    row[((pairs + np.uint32(0x1000000)) * spread) >> shift] = 1
    row[((pairs[:-1] | (raw[2:] << np.uint32(16))) * spread) >> shift] = 1


def _presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = []
        for text in text_bytes(batch):
            row = np.zeros(GROUPS, np.uint8)
            mark_groups(text, row)
            packed.append(np.packbits(row).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), pa.array(packed, pa.binary())],
                                         ["doc_id", "lang", "groups"])


def fit(presence: np.ndarray, langs: np.ndarray, landmarks: int, ridge: float) -> tuple[list[str], np.ndarray]:
    """Learned languages and their weights for each byte group.

    ``presence`` holds the packed groups of the labelled texts, ``landmarks`` counts the
    landmark texts per language.
    """
    names = sorted(set(langs))
    rows = np.concatenate([np.nonzero(langs == name)[0][:landmarks] for name in names])
    unit = lambda part: (bits := np.unpackbits(part, axis=1).astype(np.float32)) / np.sqrt(bits.sum(1, keepdims=True))
    marks = unit(presence[rows])
    kernel = np.concatenate([unit(presence[i:i + 512]) @ marks.T for i in range(0, len(langs), 512)]).astype(float)
    goal = np.where(langs[:, None] == np.array(names)[None], 1.0, -1.0)
    among = kernel[rows]
    solved = np.linalg.solve(kernel.T @ kernel + ridge * among + 1e-6 * np.eye(len(rows)), kernel.T @ goal)
    return names, (marks.T @ solved).astype(np.float32)


def _predict(names: list[str], weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = [], []
            texts = text_bytes(batch)
            for begin in range(0, len(texts), _BLOCK):
                part = texts[begin:begin + _BLOCK]
                block = np.zeros((len(part), GROUPS), np.float32)
                for row, text in zip(block, part):
                    mark_groups(text, row)
                margin = (block @ weights) / np.sqrt(block.sum(1, keepdims=True))
                best += [names[i] for i in margin.argmax(1)]
                score += np.clip((margin.max(1) + 1) / 2, 0, 1).tolist()
            letters = batch.column("has_letter").to_pylist()
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array([b if ok else "und" for b, ok in zip(best, letters)], pa.string()),
                pa.array([s if ok else 0.0 for s, ok in zip(score, letters)], pa.float64()),
            ], ["doc_id", "lang_pred", "score"])
    return run


def identify_languages(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", rows_per_lang: int = 500, landmarks: int = 64,
                       ridge: float = 0.1) -> DataFrame:
    """Predict the language of every text in ``docs`` from the texts of ``labelled``.

    Learns from at most ``rows_per_lang`` labelled texts of each language, spread by a hash
    of the id. Returns doc_id, lang_pred and score (0 to 1; 1 is certain). Null texts and
    texts without a letter get ``und`` and 0, as does every text if nothing is labelled.
    Rows without a language don't train. An empty table gives an empty result.
    """
    letter = F.col("text").rlike(r"\p{L}")
    cell = F.pmod(F.xxhash64(id_col), F.lit(rows_per_lang))
    sample = (labelled.where(F.col(lang_col).isNotNull()).groupBy(F.col(lang_col).alias("lang"), cell)
              .agg(F.min(F.col(id_col).cast("long")).alias("doc_id")).select("doc_id", "lang"))
    known = (id_and_text(labelled, id_col, text_col).join(F.broadcast(sample), "doc_id").where(letter)
             .mapInArrow(_presence, "doc_id long, lang string, groups binary").toPandas()
             .sort_values(["lang", "doc_id"]))
    docs = id_and_text(docs, id_col, text_col)
    if known.empty:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    presence = np.frombuffer(b"".join(known.groups), np.uint8).reshape(len(known), -1)
    names, weights = fit(presence, known.lang.to_numpy(), landmarks, ridge)
    return (docs.withColumn("has_letter", letter)
            .mapInArrow(_predict(names, weights), "doc_id long, lang_pred string, score double"))
