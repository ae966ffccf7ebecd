"""SentencePiece encoding that keeps the source position of every piece, and decoding.

Text is normalised here, by the model's compiled character map: at each place the longest
prefix that the map knows is replaced, and every byte of the result remembers the source
byte it came from. The normalised text is cut before white space, which no piece of a
model with split white space crosses, and each distinct stretch is segmented once.
Summed piece lengths then project every piece to a byte span of the source.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from callqa.llm.batches import id_and_text, small_batches, text_bytes

SPACE = "▁"


class CharMap:
    """The compiled character map of a model: a double-array trie from source prefixes to
    replacements, followed by the replacement texts, each ended by a zero byte."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.texts = compiled[4 + size:]

    def longest(self, source: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest known prefix of ``source`` from ``at``."""
        if not self.units:
            return None
        found, node = None, self._child(0)
        for i in range(at, len(source)):
            node ^= source[i]
            unit = self.units[node]
            if unit & 0x800000FF != source[i]:
                break
            node ^= self._child(node)
            if unit >> 8 & 1:
                found = i + 1 - at, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.texts[found[1]:self.texts.index(b"\0", found[1])]

    def _child(self, node: int) -> int:
        unit = self.units[node]
        return (unit >> 10) << ((unit & 0x200) >> 6)


class Encoder:
    """One model, loaded in a task."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec = proto.normalizer_spec
        self.map = CharMap(spec.precompiled_charsmap)
        self.prefix, self.trim, self.escape = (
            spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces)
        self.space = SPACE.encode() if self.escape else b" "
        spec.precompiled_charsmap = b""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
        self.segmenter = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.lengths = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in proto.pieces])

    def normalise(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Normalised text, and the source byte of each of its bytes, with the end added."""
        if not source:
            return b"", np.zeros(1, np.int32)
        if not self.map.units and not self.trim:
            text = source.replace(b" ", self.space)
            raw = np.frombuffer(source, np.uint8)
            origin = np.repeat(np.arange(len(raw), dtype=np.int32), np.where(raw == 32, len(self.space), 1))
            if self.prefix:
                text, origin = self.space + text, np.append(np.zeros(len(self.space), np.int32), origin)
            return text, np.append(origin, np.int32(len(raw)))
        parts: list[tuple[int, int, bytes]] = []
        at = 0
        while at < len(source):
            size, new = self.map.longest(source, at) or (0, b"")
            if not size:
                size = 1
                while at + size < len(source) and source[at + size] & 0xC0 == 0x80:
                    size += 1
                new = source[at:at + size]
            if self.trim and new.startswith(b" ") and (not parts or parts[-1][2].endswith(b" ")):
                new = new.lstrip(b" ")
            if new:
                parts.append((at, at + size, new))
            at += size
        while self.trim and parts and parts[-1][2].endswith(b" "):
            begin, end, new = parts.pop()
            if new.rstrip(b" "):
                parts.append((begin, end, new.rstrip(b" ")))
        if not parts:
            return b"", np.zeros(1, np.int32)
        if self.prefix:
            parts.insert(0, (parts[0][0], parts[0][0], b" "))
        parts = [(b, e, new.replace(b" ", self.space)) for b, e, new in parts]
        origin = np.repeat([b for b, _, _ in parts], [len(new) for _, _, new in parts])
        return b"".join(new for _, _, new in parts), np.append(origin, parts[-1][1]).astype(np.int32)

    def encode(self, source: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of a text and the first and last source byte (exclusive) of every piece."""
        normal, origin = self.normalise(source)
        text = normal.decode()
        ids = np.array(self.segmenter.encode(text), np.int32)
        sizes = self.lengths[ids]
        if (ids == self.segmenter.unk_id()).any():
            # What the vocabulary lacks has no length of its own: take that of the text.
            sizes = np.array([len(p.encode()) for p in self.segmenter.encode(text, out_type=str)])
        ends = np.cumsum(sizes)
        return ids, origin[ends - sizes], origin[ends]


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *(len(v) for v in values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values).astype(np.int32)))


def _encode(model: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(SparkFiles.get(model), "rb") as file:
            encoder = Encoder(file.read())
        for batch in small_batches(batches):
            ids, starts, ends = zip(*map(encoder.encode, text_bytes(batch)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _lists(ids), _lists(starts), _lists(ends)],
                                             ["doc_id", "ids", "starts", "ends"])
    return run


def _decode(model: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = sentencepiece.SentencePieceProcessor(model_file=SparkFiles.get(model))
        for batch in small_batches(batches):
            texts = [decoder.decode(ids.values.to_numpy().tolist()) if ids.is_valid else None for ids in batch.column("ids")]
            columns = {name: batch.column(name) for name in batch.schema.names}
            yield pa.RecordBatch.from_pydict(columns | {"decoded": pa.array(texts, pa.string())})
    return run


def share_model(docs: DataFrame, path: str) -> str:
    """Send a model file to every executor; returns its name there."""
    docs.sparkSession.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts with a SentencePiece model, without begin or end ids.

    Returns doc_id, ids, and starts and ends: the byte span of each piece in the UTF-8 text.
    The bytes of a character that the vocabulary lacks are pieces of one byte each. Null
    and empty texts have no pieces; an empty table gives an empty result.
    """
    return id_and_text(docs, id_col, text_col).mapInArrow(
        _encode(share_model(docs, model_path)), "doc_id long, ids array<int>, starts array<int>, ends array<int>")


def decode_texts(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add the column decoded, the text of the column ids; null ids give null."""
    schema = ", ".join(f"`{name}` {kind}" for name, kind in encoded.dtypes)
    return encoded.mapInArrow(_decode(share_model(encoded, model_path)), f"{schema}, decoded string")
