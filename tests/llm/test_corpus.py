"""Corpus operators against brute force, on small invented texts with odd rows."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ablift.llm import coder, digests, language, licences, mixing, near_copies, packing, repeats, token_files, vector_links
from ablift.llm.storage import new_folder
from ablift.llm.tokens import TextEncoder, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id long, size string"


@pytest.fixture(scope="module")
def rows():
    """Made-up word salad with copies, shared passages, nulls and blanks."""
    chance = random.Random(4)
    words = {"en": "the house stands over there with old windows and seven green doors".split(), "de": "das haus steht dort drüben mit alten fenstern und sieben grünen türen".split()}
    shared = " ".join(chance.choices(words["en"], k=40))
    texts = []
    for i in range(60):
        lang = "de" if i % 3 == 0 else "en"
        text = " ".join(chance.choices(words[lang], k=chance.randint(5, 300)))
        texts.append((f"{text}\n{shared} {i}" if i % 7 == 0 else text, lang))
    base = texts[1][0].split()
    texts += [(" ".join(base[:-1]), "en"), (texts[2][0], "en"), (texts[2][0], None), (None, "en"), ("", "en"), ("   \n  ", None), ("12 34 !", None), ("a", "en"),
              ("x" * 5000, None), ("  two   gaps \n\n and é ΑΣ 日本語  ", "en"), (" ".join(chance.choices(words["en"], k=20_000)), "en")]
    return [(i, t, lang, None if i % 5 == 0 else f"s{i % 4}", None if t is None else len(t), 7, "x") for i, (t, lang) in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def encoded(name, rows, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return {r[0]: np.array(tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [end_id], "<u4") for r in rows}


def test_languages(docs, empty):
    model = language.train_languages(docs.where("doc_id < 50"), tokenizer_file("piece_bpe_32k.model"))
    got = {r.doc_id: r for r in language.predict_languages(docs, model).collect()}
    truth = {r.doc_id: r.lang for r in docs.where("doc_id >= 50 AND doc_id < 60").collect()}
    assert all(got[i].lang_pred == lang for i, lang in truth.items())
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (63, 64, 65, 66))
    assert language.predict_languages(empty, model).count() == 0
    assert {r.lang_pred for r in language.predict_languages(docs, language.train_languages(empty, tokenizer_file("piece_bpe_32k.model"))).collect()} == {"und"}


def test_word_probability_sums_all_segmentations():
    pieces = {"▁": 0, "a": 1, "b": 2, "ab": 3, "▁a": 4}
    model = language.LanguageModel(["x"], pieces, np.array([[.1], [.2], [.3], [.15], [.05], [.2], [0]]))
    assert np.isclose(np.exp(model.word_scores(["ab"])[0, 0]), .1 * .2 * .3 + .1 * .15 + .05 * .3)


def test_licences(spark, docs, empty):
    notice = spark.createDataFrame([(900, "some words\nReleased under the MIT License.\nmore"), (901, "the mit of the license there"), (902, None)], "doc_id long, text string")
    model = licences.train_licences(docs)
    got = {r.doc_id: [x.family for x in r.licences] for r in licences.find_licences(notice, model).collect()}
    assert got == {900: ["mit"], 901: [], 902: []}
    assert not any(r.licences for r in licences.find_licences(docs, model).collect())
    assert licences.find_licences(empty, licences.train_licences(empty)).count() == 0


def test_short_notices_and_other_licences(spark, docs):
    notices = {
        "Licensed under the MIT license.": ["mit"], "MIT License": ["mit"], "SPDX-License-Identifier: MIT": ["mit"],
        "# SPDX-License-Identifier: Apache-2.0": ["apache"], "Mozilla Public License": ["mpl"], "GNU General Public License": ["gpl"],
        "Distributed under the Eclipse Public License 2.0.": [], "European Union Public Licence": [],
        "Licensed under the European Union Public Licence, version 1.2.": [], "Licensed under the Open Software License version 3.0.": [],
        "Released under the Nethack General Licence of the public.": [], "Get your driving license from the public office.": [],
    }
    texts = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    got = {r.doc_id: [x.family for x in r.licences] for r in licences.find_licences(texts, licences.train_licences(docs)).collect()}
    assert {text: got[i] for i, text in enumerate(notices)} == notices


def test_special_tokens_in_texts():
    texts = ["a <|endoftext|> b", "<|startoftext|>", "plain text", "  two<|endoftext|>", None, "<|ENDOFTEXT|>"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        for marks in (True, False):
            library = Tokenizer.from_file(tokenizer_file(name))
            library.encode_special_tokens = not marks
            ids, starts = TextEncoder(tokenizer_file(name), marks).encode(pa.array(texts), 7)
            for text, a, b in zip(texts, starts, starts[1:], strict=False):
                assert ids[a:b].tolist() == library.encode(text or "", add_special_tokens=False).ids + [7]


def test_wrapped_licence_notices(spark, docs):
    """Standard notices as they stand in source files: wrapped, and behind comment marks."""
    mit = """Copyright (c) 2020 Somebody

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""
    bsd = """/*
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 * are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 */"""
    plain = "the house stands over there\nwith old windows and seven green doors\n\nand the use of it is free to any person"
    texts = spark.createDataFrame(list(enumerate([mit, gpl, bsd, plain, f"{plain}\n{gpl}\n{plain}"])), "doc_id long, text string")
    got = {r.doc_id: [x.family for x in r.licences] for r in licences.find_licences(texts, licences.train_licences(docs)).collect()}
    assert got == {0: ["mit"], 1: ["gpl"], 2: ["bsd"], 3: [], 4: ["gpl"]}


def test_coded_blocks_round_trip():
    chance = np.random.default_rng(1)
    for ids in (chance.integers(0, 65536, (5, 700)), np.full((3, 900), 65535), chance.zipf(1.3, (300, 500)) % 50_000, np.tile(np.arange(30), (4, 40))):
        blocks = coder.encode_blocks(ids)
        assert (coder.decode_blocks(blocks, ids.shape[1]) == ids).all()
        assert (coder.decode_blocks(blocks[1:2], ids.shape[1]) == ids[1]).all()  # each block stands alone


def test_damaged_blocks_are_reported():
    ids = np.random.default_rng(3).zipf(1.3, 5000) % 50_000
    data = bytearray(b"".join(token_files.pack_file(np.array([1, 2]), np.array([2000, 3000]), ids)))
    assert (token_files.unpack_file(bytes(data))[2] == ids).all()
    data[len(data) // 2] ^= 255
    with pytest.raises(ValueError, match="damaged"):
        token_files.unpack_file(bytes(data))


def test_token_files(spark, docs, rows, empty):
    want, at = encoded("byte_bpe_50k.json", rows, 0), 0
    files = token_files.write_token_files(docs, new_folder(spark, "t"), tokenizer_file("byte_bpe_50k.json"), 0)
    got = {r.doc_id: r for r in token_files.read_token_files(files).collect()}
    for i, ids in sorted(want.items()):
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert token_files.read_token_files(token_files.write_token_files(empty, new_folder(spark, "t"), tokenizer_file("byte_bpe_50k.json"), 0)).count() == 0
    data = b"".join(token_files.pack_file(np.array([1]), np.array([9]), np.arange(9)))
    at = data.index(b"}") + 14
    with pytest.raises(ValueError):
        token_files.unpack_file(data[:at] + bytes([data[at] ^ 255]) + data[at + 1:])


def test_flat_files_are_searched_in_blocks(spark, docs, rows):
    files = token_files.write_flat_files(docs, new_folder(spark, "f"), tokenizer_file("byte_bpe_50k.json"), 50256)
    got = token_files.scan_flat_files(files, 50256, block_bytes=256).collect()
    assert sorted(r.n_tokens for r in got) == sorted(map(len, encoded("byte_bpe_50k.json", rows, 50256).values())) and all(r.ended for r in got)


def test_near_copies(docs, rows, empty):
    sets = {}
    for i, text, *_ in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and len(sets[a] & sets[b]) >= .8 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    got = near_copies.group_near_copies(docs).collect()
    assert {r.doc_id: r.class_id for r in got} == group and all(r.kept == (r.doc_id == r.class_id) for r in got)
    assert near_copies.group_near_copies(empty).count() == 0


def test_near_copies_that_repeat_different_lines(spark):
    """Made-up pairs that share 90 of 100 shingles; each text repeats a line of its own 30 times."""
    texts = []
    for pair in range(20):
        shared = [f"p{pair}w{k}" for k in range(94)]
        texts += [" ".join(shared + [f"p{pair}{side}{k}" for k in range(6)] * 30) for side in "ab"]
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    assert all(len(a & b) >= .8 * len(a | b) for a, b in zip(sets[::2], sets[1::2], strict=True))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_copies.group_near_copies(docs).collect()}
    assert got == {i: i - i % 2 for i in range(40)}
    assert all(r.kept for r in near_copies.group_near_copies(docs, counted=True).collect())


@pytest.mark.parametrize("square", [near_copies.SQUARE, 3])
def test_near_copies_that_no_typical_text_links(spark, monkeypatch, square):
    """One large group of a template's made-up fillings: every similar pair is found without comparing all."""
    monkeypatch.setattr(near_copies, "SQUARE", square)
    chance = random.Random(7)
    template = [f"t{i}" for i in range(60)]
    texts = []
    for i in range(30):
        own = template + [f"u{i}x{k}" for k in range(chance.choice([5, 30]))]
        texts += [own, [*own, "more"], own[1:]][:chance.randint(1, 3)]
    sets = [{tuple(words[k:k + 5]) for k in range(len(words) - 4)} for words in texts]
    want = {(a, b) for a in range(len(sets)) for b in range(a + 1, len(sets)) if len(sets[a] & sets[b]) >= .8 * len(sets[a] | sets[b])}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    members = docs.select("doc_id", F.lit(0).alias("band"), F.lit(0).alias("key"), F.lit(len(texts)).alias("count"))
    held, apart = near_copies.shingle_sets(docs, 5), spark.createDataFrame([], "id long, component long")
    pairs = near_copies.remaining_pairs(members, apart, held, .8)
    assert {tuple(r) for r in near_copies.similar_pairs(pairs, held, .8).collect()} == want
    joined = spark.createDataFrame([(i, 0) for i in range(len(texts))], "id long, component long")
    assert near_copies.remaining_pairs(members, joined, held, .8).count() == 0


def test_texts_with_much_in_common_do_not_meet(spark):
    """Made-up pages of one template, just too different: no pair needs a comparison."""
    docs = spark.createDataFrame([(i, " ".join([f"t{k}" for k in range(300)] + [f"u{i}x{k}" for k in range(70)])) for i in range(60)], "doc_id long, text string")
    members = docs.select("doc_id", F.lit(0).alias("band"), F.lit(0).alias("key"), F.lit(60).alias("count"))
    apart = spark.createDataFrame([], "id long, component long")
    assert near_copies.remaining_pairs(members, apart, near_copies.shingle_sets(docs, 5), .8).count() == 0


def test_language_of_unknown_letters():
    """Forty letters that no piece covers, after training on very much text."""
    model = language.LanguageModel(["a", "b"], {"▁": 0, "x": 1}, np.array([[.5, .5], [.5, .5], [1e-11, 3e-11], [0, 0]]))
    scores = model.word_scores(["ж" * 40, "x" * 40])
    assert scores[0] == pytest.approx([np.log(.5) + 40 * np.log(1e-11), np.log(.5) + 40 * np.log(3e-11)])
    assert scores[1] == pytest.approx([41 * np.log(.5)] * 2)


def test_repeats_keep_columns_of_any_name(spark):
    rows = [(i, "a" * 150 + str(i), f"r{i}", i) for i in range(3)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, ranges string, _twin long")).orderBy("doc_id").collect()
    assert [(r.ranges, r._twin) for r in got] == [(f"r{i}", i) for i in range(3)] and got[1].text == "1"


def test_vector_links(spark):
    chance = np.random.default_rng(2)
    base = chance.normal(size=(12, 16))
    vectors = [(base[i % 12] + chance.normal(size=16) * .12 * (i % 5)).tolist() for i in range(200)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], [2.0, 4.0]]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<float>, size string")
    x = np.array(vectors, np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= .9
    reach = near.copy()
    for _ in range(8):
        reach = reach @ reach
    got = {r.vec_id: r for r in vector_links.link_vectors(table).collect()}
    assert [got[i].n_links for i in range(200)] == (near.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(200)] == reach.argmax(axis=1).tolist()
    assert [(got[i].n_links, got[i].component_id) for i in range(200, 207)] == [(0, 200), (0, 201), (0, 202), (0, 203), (0, 204), (1, 205), (1, 205)]
    assert vector_links.link_vectors(table.where("false")).count() == 0


def test_fingerprints(docs, rows, empty):
    got = {r.doc_id: r for r in digests.fingerprint_documents(docs).collect()}
    texts = [r[1] or "" for r in rows]
    for i, text in enumerate(texts):
        half = len(text) // 2
        edited = text[:len(text) - half] + texts[(i + 1) % len(texts)][:half]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= got[i].near_next <= 1
    assert got[2].fingerprint == got[61].fingerprint and got[61].near_next == 1
    assert digests.fingerprint_documents(empty).count() == 0


def without_later_passages(texts):
    """What is left of each text when every string of 100 bytes that was there before goes."""
    seen, want = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        want.append(bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return want


def test_repeated_passages(docs, rows, empty):
    want = dict(enumerate(without_later_passages([r[1] for r in rows])))
    got = {r.doc_id: repeats.without_ranges(r.text, r.ranges and [x.asDict() for x in r.ranges])[0] for r in repeats.repeated_ranges(docs).collect()}
    assert got == want
    assert repeats.remove_repeats(empty).count() == 0


def test_row_given_twice_keeps_one_text(spark, docs):
    """Made-up rows: one comes twice, and two different texts share an id."""
    chance = random.Random(3)
    texts = ["".join(chance.choices("abcdefgh ", k=150)) for _ in range(4)]
    given = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (2, texts[2]), (3, texts[0] + texts[3])]
    twice = spark.createDataFrame([(i, t, "en", "s", len(t), 7, "x") for i, t in given], docs.schema).repartition(3)
    got = corpus_pipeline.without_repeats(spark, twice, "").collect()
    assert sorted((r.doc_id, r.text) for r in got) == sorted([(1, texts[0]), (2, texts[1]), (2, texts[2]), (3, texts[3])])
    assert all(r.n_chars == len(r.text) for r in got)


def test_line_that_many_texts_share_is_not_searched_at_once(spark, monkeypatch):
    """Made-up texts around one line; some share more than the line."""
    chance, limit, search = random.Random(9), 4000, repeats.repeated_starts

    def bounded(pieces, length):
        assert sum(map(len, pieces)) <= 2 * limit
        return search(pieces, length)

    monkeypatch.setattr(repeats, "BLOCK_BYTES", limit)
    monkeypatch.setattr(repeats, "repeated_starts", bounded)
    line = "this line of ninety signs or so stands in each of the texts and is followed by other words"
    texts = ["".join(chance.choices("abcdefgh ", k=80)) + line + chance.choice(["", " shared end of some"]) + "".join(chance.choices("abcdefgh ", k=80)) for _ in range(150)]
    shared = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text.encode() for r in repeats.remove_repeats(shared).collect()}
    assert got == dict(enumerate(without_later_passages(texts)))


def test_packing(docs, rows, empty):
    want, got = encoded("word_bpe_49k.json", rows, 1), packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), capacity=512).collect()
    for r in got:
        piece = want[r.doc_id][r.start:r.start + r.length]
        assert r.start == 512 * r.piece and r.ids == piece.tolist()
    assert sum(r.length for r in got) == sum(map(len, want.values()))
    filled = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert filled.get(r.sequence_id, 0) == r.offset
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 512 and len(filled) <= 1.05 * sum(filled.values()) / 512 + 1
    assert packing.pack_documents(empty, tokenizer_file("word_bpe_49k.json")).count() == 0


def test_packed_sequences_have_checksums(spark, docs, rows, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    want = encoded("word_bpe_49k.json", rows, 1)
    for r in packing.packed_sequences(spark, str(tmp_path)).collect():
        assert r.ids_crc32 == zlib.crc32(want[r.doc_id][r.start:r.start + r.length].tobytes())


def test_mixing(spark, docs, empty):
    got = mixing.mix_sources(docs, block_words=1).collect()
    by_source = {}
    for r in got:
        assert 0 <= r.taken <= 3 * r.size
        entry = by_source.setdefault(r.source, [0, r.source_size, r.target])
        entry[0] += r.taken
    order = sorted(by_source, key=lambda s: (s is None, s or ""))
    caps, weights = [3 * by_source[s][1] for s in order], [1 + i % 3 for i in range(len(order))]
    low, high = 0, sum(caps)
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if sum(min(c, middle * w) for c, w in zip(caps, weights, strict=True)) < sum(caps) / 3 else (low, middle)
    for s, c, w in zip(order, caps, weights, strict=True):
        assert by_source[s][2] == pytest.approx(min(c, high * w)) and abs(by_source[s][0] - by_source[s][2]) <= 1
    assert got == mixing.mix_sources(docs, block_words=1).collect() or sorted(got, key=str) == sorted(mixing.mix_sources(docs, block_words=1).collect(), key=str)
    assert mixing.mix_sources(empty).count() == 0 and mixing.mixed_documents(empty).columns == docs.columns


def test_pipeline_stages_keep_columns(spark, docs):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, "")
        assert out.columns == docs.columns and out.count() > 0
    result = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert result.where(F.col("offset") + F.col("length") > 4096).count() == 0 and result.count() > 50
    assert result.where(F.size("ids") != F.col("length")).count() == 0
