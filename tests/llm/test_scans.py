"""Scans of single texts: leaks, licences, secrets, personal data and token ids."""

from __future__ import annotations

import base64
import gzip
import os

import numpy as np
import random

import pytest
import sentencepiece

from callqa.llm import decontamination, encoding, licenses, personal_data, secrets
from callqa.llm.queries import document_personal_data

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = [None, "", " ", "  two  spaces ", "tab\tand\nline", "ünï▁code 🎉 ́", "x" * 50_000, "same", "same"]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(rows)], "doc_id long, text string, ids string")


def test_leaks_are_found_in_place(spark):
    items = ["Which river runs through the old town of Basel? The Rhine does.", "Name the largest moon of Saturn: Titan."]
    filler = " ".join(f"word{i}" for i in range(300))
    docs = [*ODD, f"{filler} {items[0].upper()} {filler}", "The river runs through the town.", items[1]]
    bench = spark.createDataFrame([(7, items[0]), (8, items[1]), (9, None), (10, "")], "item_id long, text string")
    found = decontamination.find_leaks(frame(spark, docs), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(9, 7), (11, 8)}
    assert decontamination.find_leaks(frame(spark, docs), bench.limit(0)).count() == 0


def test_items_of_any_script_are_found(spark):
    """Made-up items, quoted within other text, and rows whose ids are missing or used twice."""
    items = ["Какая река протекает через Базель и впадает в море?", "哪条河流经巴塞尔？答案是莱茵河。", "?!", "スイスの首都はどこですか"]
    bench = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    rows = [(1, f"Вопрос дня: {items[0]} Ответ ниже."), (1, f"今天的问题是{items[1]}请回答"), (None, f"質問：{items[3]}。はい"), (None, None),
            (4, "Другая река течёт через другой город."), (5, "这是完全不同的一句话，没有重复。")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.find_leaks(docs, bench).collect()
    assert sorted((r.doc_id or 0, r.item_id) for r in found) == [(0, 3), (1, 0), (1, 1)]
    assert decontamination.find_leaks(docs.limit(0), bench).count() == 0


def test_leaks_equal_a_plain_search(spark):
    """Made-up prose with whole, partial and shuffled quotes, against scores of every item for every passage."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdef", k=rng.randint(2, 5)))
    items = [[word() for _ in range(rng.randint(8, 30))] for _ in range(40)]
    docs = []
    for _ in range(120):
        item = rng.choice(items)
        part = rng.choice([item, item[:len(item) // 2], item[: len(item) * 4 // 5], rng.sample(item, len(item))])
        docs.append([word() for _ in range(rng.randint(0, 200))] + part + [word() for _ in range(rng.randint(0, 50))])
    phrases = lambda words: {tuple(words[i:i + 3]) for i in range(len(words) - 2)}
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(docs)], "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(table, bench).collect()}
    share = {(d, i): len(phrases(item) & phrases(doc)) / len(phrases(item)) for d, doc in enumerate(docs) for i, item in enumerate(items)}
    assert {p for p in share if share[p] >= 0.75} <= found <= {p for p in share if share[p] >= 0.6}


def test_short_items_are_found_in_longer_texts():
    index = decontamination.build_index([1, 2, 3], [b"Mount Kenya", b"Titan", b"Which river runs through Basel?"])
    found = lambda text: [hit[0] for hit in decontamination.search(index, text, 0.5, 0.6)]
    assert found(b"They climbed Mount Kenya in the spring.") == [1] and found(b"The moon Titan is cold.") == [2]
    assert found(b"Kenya has more than one mount.") == []


def test_licenses(spark):
    docs = [*ODD, "Intro.\nLicensed under the apache license version 2.0\nMore text.", "the license of a poet"]
    found = licenses.find_licenses(frame(spark, docs)).collect()
    assert [(r.doc_id, r.license, r.first_word, r.last_word) for r in found] == [(9, "Apache-2.0", 1, 8)]


def licences_in(text: str) -> list[str]:
    return [hit[0] for hit in licenses.scan_text(text.encode(), licenses.Templates(licenses.all_notices()), 0.8)]


def test_common_licenses_are_known():
    gpl = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
           "Public License as published by the Free Software Foundation; either version {} of the License, or (at your "
           "option) any later version.")
    assert licences_in("A poem. Licensed under CC BY-NC 4.0. The end.") == ["CC-BY-NC-4.0"]
    assert licences_in("Text: CC BY 4.0, pictures: CC BY-SA 3.0") == ["CC-BY-4.0", "CC-BY-SA-3.0"]
    assert licences_in(gpl.format(2)) == ["GPL-2.0"] and licences_in(gpl.format(3)) == ["GPL-3.0"]
    for name, text in licenses.all_notices():
        assert {n.removesuffix("-named") for n in licences_in(f"Some words before. {text} Some words after.")} == {name.removesuffix("-named")}


@pytest.mark.parametrize("name", ["Apache-2.0", "MIT"])
@pytest.mark.parametrize("between", [0, 1, 3, 5, 9, 40, 80, 200])
def test_each_copy_of_a_notice_is_found(name, between):
    filler = " ".join(f"word{i}" for i in range(between))
    text = f"Start {licenses.NOTICES[name]} {filler} {licenses.NOTICES[name]} {filler} {licenses.NOTICES[name]} end"
    assert licences_in(text) == [name] * 3


def test_wrapped_secrets():
    # Credentials made up for the test.
    plain = "password=hunter22"
    packed = base64.b64encode(gzip.compress(plain.encode())).decode()
    twice = base64.b64encode(f"see {packed} there".encode()).decode()
    for wrapped in (packed, twice, "p%61ssword=hunter22", "\\u0070assword=hunter22"):
        text = f"Ünder: {wrapped} end"
        open_, spans, unread = secrets.find_secrets(text)
        assert (open_, unread) == ([], 0)
        assert [s[0] for s in spans] == ["assign"] and text[spans[0][1]:spans[0][2]] == wrapped
    assert secrets.find_secrets("nothing %zz \\u12 AKIA")[1] == []


@pytest.mark.parametrize("width,end", [(64, "\n"), (76, "\r\n"), (76, "\n  ")])
def test_secrets_in_wrapped_lines(width, end):
    # Credentials made up for the test.
    noise = " ".join(f"{i * 7919 % 1000}" for i in range(200))
    for data in (f"{'x' * 40} password=hunter22hunter22 {noise}".encode(), gzip.compress(f"{noise} password=hunter22".encode()),
                 gzip.compress(b"first member ") + gzip.compress(f"password=hunter22 {noise}".encode())):
        packed = base64.b64encode(data).decode()
        block = end.join(packed[i:i + width] for i in range(0, len(packed), width))
        text = f"-----BEGIN DATA-----\n{block}\n-----END DATA-----"
        _, spans, unread = secrets.find_secrets(text)
        assert ("assign", text.index(block), text.index(block) + len(block)) in spans and not unread


def test_joined_gzip_members():
    # Credentials made up for the test.
    packed = base64.b64encode(gzip.compress(b"nothing here") + gzip.compress(b" password=hunter22")).decode()
    assert secrets.find_secrets(packed)[1] == [("assign", 0, len(packed))]


def test_secret_rows(spark):
    rows = secrets.scan_secrets(frame(spark, [*ODD, "token: abcdef0123456789abcdef012345"])).collect()
    assert [len(r.spans) for r in sorted(rows)] == [0] * 9 + [2]


def test_personal_data_rules():
    # Contact data made up for the test.
    text = "Mail a.b@mail.example.com, 10.0.0.256, 10.0.0.25, 4111 1111 1111 1111, 4111111111111112, +1 (555) 010-9999."
    found = [(k, text[a:b]) for k, a, b in personal_data.find_certain(text)]
    assert found == [("email", "a.b@mail.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+1 (555) 010-9999")]
    assert personal_data.find_certain("9" * 100_000 + "@") == []


def test_personal_data_keeps_certain_spans(spark, tmp_path):
    rows = [*ODD, *[f"call +1 555 010 {i:04d} or 12-34-{i}" for i in range(60)]]
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    out = {r.doc_id: r for r in document_personal_data(spark, str(tmp_path)).collect()}
    assert len(out) == len(rows) and sum(r.n_phone for r in out.values()) == 60
    assert all("phone:5:20" in out[i].spans for i in range(9, 69))
    assert personal_data.find_personal_data(frame(spark, rows).limit(0)).count() == 0


def test_personal_data_of_rows_that_share_an_id(spark):
    # Contact data made up for the test.
    texts = ["call (555) 010-9999 today", "nothing here at all", "phone 555-010-9999 please", "call (555) 010-9999 today"]
    rows = spark.createDataFrame(list(zip((1, 1, None, 1), texts)), "doc_id long, text string")
    out = personal_data.find_personal_data(rows).collect()
    assert sorted((r.doc_id or 0, len(r.spans)) for r in out) == [(0, 1), (1, 0), (1, 1), (1, 1)]


def test_personal_data_in_other_formats(spark):
    # Contact data made up for the test.
    data = ["jane.roe (at) mailhost (dot) org", "(555) 010-9999", "555-010-9999"]
    plain = ["on 2024-03-15 we met", "order 1234567 came", "version 3.14159265 is out", "from 1999-2004 on"]
    rows = [*(f"Please contact or call {d} today" for d in data), *plain]
    out = sorted(personal_data.find_personal_data(frame(spark, rows)).collect())
    assert [[rows[r.doc_id][s.start:s.end] for s in r.spans] for r in out] == [*([d] for d in data), *[[]] * len(plain)]


def test_encoding_equals_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    encoded = encoding.decode_texts(encoding.encode_texts(frame(spark, ODD), MODEL), MODEL)
    for row in encoded.collect():
        text = ODD[row.doc_id] or ""
        assert row.ids == library.encode(text) and row.decoded == library.decode(row.ids)
        source = text.encode()
        assert b"".join(source[a:b] for a, b in zip(row.starts, row.ends)) == source


@pytest.mark.parametrize("rule", ["nfkc", "nmt_nfkc_cf"])
def test_character_maps(rule):
    normalizer = sentencepiece.SentencePieceNormalizer(rule_name=rule)
    spec = encoding.sentencepiece_model_pb2.ModelProto.FromString(normalizer.serialized_model_proto()).normalizer_spec
    chars = encoding.CharMap(spec.precompiled_charsmap)
    for source, wanted in (("ﬁ", "fi"), ("Ⅷ", "VIII"), ("㍿", "株式会社"), ("é", "é")):
        size, new = chars.longest(source.encode(), 0)
        assert size == len(source.encode()) and new.decode().lower() == wanted.lower()
    assert chars.longest("z".encode(), 0) is None


def test_positions_hold_for_long_texts():
    with open(MODEL, "rb") as file:
        encoder = encoding.Encoder(file.read())
    ids, starts, ends = encoder.encode("naïve 🎉 text".encode() * 1000)
    assert len(ids) == len(starts) == len(ends) and np.array_equal(starts[1:], ends[:-1])
