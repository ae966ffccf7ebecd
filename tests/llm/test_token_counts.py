"""Token counts against the tokenizer libraries, and what the cache saves."""

from __future__ import annotations

import os

import pytest
import sentencepiece
from tokenizers import Tokenizer

from callqa.llm import token_counts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
TEXTS = [None, "", " ", "two words", "two▁words", "  two words\n", "two words", "<s> </s> <|endoftext|>",
         "naïve 中文 \U0001f600 \x00  ", "word " * 30_000, "ab" * 3_000]
ROWS = [*enumerate(TEXTS), (3, "another text under a used id"), (None, "no id"), (None, "two words"), (None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 0, "x") for i, t in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, digest string").repartition(3)


def stored(spark, cache):
    return spark.read.option("recursiveFileLookup", "true").parquet(cache)


def check(found, count):
    wanted = [(str(i), len((t or "").encode()), count(t or ""), count(t or "") > 4096) for i, t in ROWS]
    assert sorted((str(r.doc_id), *r[1:]) for r in found.collect()) == sorted(wanted)


@pytest.mark.parametrize("broadcast", [0, 1000])
def test_sentencepiece_counts(spark, docs, tmp_path, monkeypatch, broadcast):
    monkeypatch.setattr(token_counts, "BROADCAST_TEXTS", broadcast)
    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    check(token_counts.count_tokens(docs, path, str(tmp_path)), lambda t: len(model.encode(t)))
    assert stored(spark, str(tmp_path)).select("digest").distinct().count() == 10  # three texts are one, null is empty


def test_byte_level_counts(docs, tmp_path):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    model = Tokenizer.from_file(path)
    check(token_counts.count_tokens(docs, path, str(tmp_path)),
          lambda t: len(model.encode(t, add_special_tokens=False).ids))


def test_only_new_texts_are_encoded(spark, docs, tmp_path):
    path, cache = os.path.join(FOLDER, "piece_bpe_32k.model"), str(tmp_path)
    first = docs.where("doc_id < 6")
    token_counts.count_tokens(first, path, cache)
    before = stored(spark, cache).count()
    token_counts.count_tokens(first, path, cache)
    assert stored(spark, cache).count() == before
    both = token_counts.count_tokens(docs, path, cache)
    assert both.count() == len(ROWS)
    new = stored(spark, cache)
    assert new.count() == new.select("digest").distinct().count() > before
    # A count that is stored is taken as it is; another tokenizer has a part of its own.
    folder = f"{cache}/tokenizer={token_counts.tokenizer_version(path)}"
    assert spark.read.parquet(folder).count() == new.count()


def test_no_documents(docs, tmp_path):
    assert token_counts.count_tokens(docs.limit(0), os.path.join(FOLDER, "piece_bpe_32k.model"), str(tmp_path)).count() == 0


def test_unknown_kind_of_tokenizer(docs, tmp_path):
    with pytest.raises(ValueError, match="No tokenizer library"):
        token_counts.count_tokens(docs, "words.txt", str(tmp_path))
