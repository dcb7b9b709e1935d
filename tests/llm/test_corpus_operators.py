"""Corpus operators against brute force, round trips and held-out labels."""

import hashlib
import random
import re
import tracemalloc
from itertools import product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roomscope.llm import (
    chat_format, decontaminate, graph, license_scan, merkle, repeated_passages, secret_scan, simhash, source_mixing,
    suffixes, token_files, toxicity,
)


@pytest.fixture(scope="module")
def documents(spark, tables):
    return [(r["doc_id"], r["text"] or "") for r in spark.read.parquet(f"{tables}/documents.parquet").orderBy("doc_id").collect()]


def test_secrets_equal_a_plain_search(spark):
    # Made-up credentials for this test.
    texts = [
        "password = hunter22 and token: abc", 'API_KEY="0123456789abcdef01234567" é secret=aa token=token:abcdefgh',
        "AKIA" + "Z" * 16 + " AKIAB " + "f" * 30, "K passWord\x20:'x.y/z=1'", "nothing here", "",
    ]
    assign = re.compile(secret_scan.SECRET_RULES[0].pattern, re.ASCII)
    rows = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in rows:
        text = texts[row["doc_id"]]
        want = [(m.start(), m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 6]
        want += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [tuple(s) for s in row["secrets"]] == sorted(want)


def test_secrets_of_a_text_with_very_many(spark):
    """Positions stay right across blocks of matches; the credentials are made up for the test."""
    text = "é token=abcdefg secret: short " * 50_000
    row = secret_scan.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    pattern = re.compile(secret_scan.SECRET_RULES[0].pattern, re.ASCII)
    assert [(s.start, s.end) for s in row.secrets] == [m.span() for m in pattern.finditer(text) if len(m[2]) >= 6]


def test_trigram_queries():
    assert secret_scan.trigram_query("[0-9a-f]{24,}") == []
    assert secret_scan.trigram_query("AKIA[A-Z]+") == [[frozenset({"aki", "kia"})]]
    assert secret_scan.trigram_query("(abc|xyz)1*") == [[frozenset({"abc"}), frozenset({"xyz"})]]


def test_licences_in_order(spark):
    bsd = ["bsd_grant", "bsd_source", "bsd_binary", "bsd_endorse"]
    sentences = [license_scan.LICENSE_SENTENCES[i][0] for i in bsd]
    texts = {
        1: "/* " + sentences[0].replace(" are ", "\n * are ") + "\n\n" + "\n\n".join(sentences[1:]) + " */",
        2: "\n\n".join(sentences[:3]), 3: "some words\nReleased under the MIT License.", 4: sentences[1], 5: "no licence",
    }
    found = {r["doc_id"]: r for r in license_scan.scan_licenses(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert [found[i]["licenses"] for i in range(1, 6)] == [["BSD-3-Clause"], ["BSD-2-Clause"], ["MIT"], [], []]
    assert found[4]["leftover"] == ["bsd_source"]


def test_licence_tags_and_reserved_rights(spark):
    # Made-up file heads for this test.
    bsd = "\n\n".join(license_scan.LICENSE_SENTENCES[i][0] for i in ["bsd_grant", "bsd_source", "bsd_binary"])
    texts = {
        1: "#!/bin/sh\n# SPDX-License-Identifier: Apache-2.0\nset -e; ls",
        2: "Copyright 2020 Ann. All rights reserved.\n\n" + bsd, 3: "Prose.\nAll Rights Reserved.\n",
        4: "MIT\nis a school with a software laboratory", 5: "SPDX-License-Identifier: Made-Up-1.0",
    }
    found = {r["doc_id"]: (r["licenses"], r["leftover"]) for r in license_scan.scan_licenses(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert found == {1: (["Apache-2.0"], []), 2: (["BSD-2-Clause"], []), 3: ([license_scan.RESERVED], []),
                     4: ([], []), 5: ([], ["spdx_tag"])}


def test_every_known_licence_wording_is_recognised(spark):
    wordings = [(name, w) for name, ws in license_scan.LICENSE_SENTENCES.items() for w in ws]
    texts = [(n, f"A line about software.\n{w}\n\nMore.") for n, (_, w) in enumerate(wordings)]
    found = {r["doc_id"]: r["sentences"] for r in license_scan.scan_licenses(
        spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found == {n: [name] for n, (name, _) in enumerate(wordings)}


def test_notices_with_colons_and_version_marks(spark):
    gpl = ("This program is free software{} you can redistribute it and/or modify\nit under the terms of the GNU General Public "
           "License as published by\nthe Free Software Foundation{} either version {} of the License, or\n(at your option) any later version.")
    texts = [gpl.format(":", ",", 3), gpl.format(";", ";", 2), gpl.format(";", ";", 3),
             "// This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0. If a copy of the MPL was not"]
    found = {r["doc_id"]: (r["licenses"], r["leftover"]) for r in license_scan.scan_licenses(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == {0: (["GPL-3.0-or-later"], []), 1: (["GPL-2.0-or-later"], []), 2: (["GPL-3.0-or-later"], []), 3: (["MPL-2.0"], [])}


def test_usual_licence_notices(spark):
    # Made-up file heads and readme lines for this test.
    known = license_scan.LICENSE_SENTENCES
    bsd = [known[i][0] for i in ["bsd_grant", "bsd_source", "bsd_binary", "bsd_endorse"]]
    mit = "\n\n".join(known[i][0] for i in ["mit_grant", "mit_notice", "as_is"])
    gnu = ("This library is free software{0} you can redistribute it and/or modify it under the terms of the GNU {1} General "
           "Public License as published by the Free Software Foundation{2} either version {3} of the License, or (at your option) any later version.")
    cases = [
        ("This project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details", ["MIT"]),
        ("This project is not licensed under the MIT License.", []),
        ("\n".join(bsd).replace("the copyright holder", "Google LLC"), ["BSD-3-Clause"]),
        ("\n".join(bsd).replace("the copyright holder", "Google Inc."), ["BSD-3-Clause"]),
        ("# Copyright (c) 2020 Ann\n#\n" + re.sub("(?m)^", "# ", mit), ["MIT"]),
        ("// Copyright (c) 2020 Ann\n" + re.sub("(?m)^", "// ", mit), ["MIT"]),
        (gnu.format(";", "Lesser", ";", "2.1"), ["LGPL-2.1-or-later"]), (gnu.format(":", "Lesser", ",", "3"), ["LGPL-3.0-or-later"]),
        (gnu.format(":", "Affero", ",", "3"), ["AGPL-3.0-or-later"]),
        ("GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\nPreamble", ["GPL-3.0-only"]),
        ("Released under GPLv3+.", ["GPL-3.0-or-later"]),
        *[(f"The code is released under the {name} licence.", [name]) for name in license_scan.SPDX_NAMES],
    ]
    found = {r["doc_id"]: r["licenses"] for r in license_scan.scan_licenses(
        spark.createDataFrame([(n, text) for n, (text, _) in enumerate(cases)], "doc_id long, text string")).collect()}
    assert [(text, found[n]) for n, (text, _) in enumerate(cases)] == cases


def test_suffixes_are_sorted():
    rng = random.Random(1)
    for _ in range(300):
        base = bytes(rng.choice(b"ab") for _ in range(40))
        texts = [base[:rng.randint(0, 30)] + bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 30))) for _ in range(rng.randint(1, 12))]
        order, shared = suffixes.sort_suffixes(texts)
        assert [texts[i] for i in order] == sorted(texts)
        assert shared == [suffixes.common_prefix(texts[a], texts[b]) for a, b in zip(order, order[1:])]


@pytest.mark.parametrize("at_once", [5000, 3])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(repeated_passages, "STRETCHES_AT_ONCE", at_once)
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    passage, period = text(120), "again and again. "
    texts = [text(30) + passage[rng.randint(0, 60):len(passage) - rng.randint(0, 60)] + text(30) for _ in range(12)]
    texts += [passage[:399], passage[:400], period * 60, text(5) + period * 30, texts[0], text(300), ""]
    data = [t.encode() for t in texts]
    places: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - 399):
            places[d[i:i + 400]] = places.get(d[i:i + 400], 0) + 1
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in repeated_passages.remove_repeated_passages(docs).collect():
        d = data[row["doc_id"]]
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 399):
            if places[d[i:i + 400]] > 1:
                gone[i:i + 400] = True
        assert bytes(row["kept"]) == np.frombuffer(d, np.uint8)[~gone].tobytes()
        assert sum(s["end"] - s["start"] for s in row["spans"]) == gone.sum()


def test_repeated_passages_are_sought_in_little_memory():
    # Random letters made up for the test, in one batch of 16 MB.
    text = random.Random(4).choices("abcdefgh ", k=4000)
    batch = pa.RecordBatch.from_pydict({"row": list(range(4000)), "text": ["".join(text[n % 97:] + text[:n % 97]) for n in range(4000)]})
    tracemalloc.start()
    try:
        n_windows = sum(sum(found["n"].to_pylist()) for found in repeated_passages._find_stretches(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n_windows == 4000 * 3601 and peak < 32e6


def test_mixing_weights_and_passes(spark):
    tokens = {"big": 900, "mid": 90, "small": 10}
    w = source_mixing.mixing_weights(tokens, max_repeats=3)
    repeats = [w[s] / tokens[s] for s in tokens]
    assert sum(w.values()) == pytest.approx(1) and max(repeats) / min(repeats) == pytest.approx(3, rel=1e-6)
    w = source_mixing.mixing_weights(tokens, entropy=0.8)
    assert -sum(x * np.log(x) for x in w.values()) == pytest.approx(0.8, abs=1e-6)
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("four").alias("text"),
                                    F.when(F.col("id") < 5000, "big").otherwise("small").alias("source"))
    uses = {r["source"]: r["count"] for r in source_mixing.mix_sources(docs, max_repeats=2).groupBy("source").count().collect()}
    assert uses["big"] == 5000 and abs(uses["small"] - 2000) < 20
    half = source_mixing.mix_sources(docs, max_repeats=1, budget=3000).groupBy("source").count().collect()
    assert {r["source"]: round(r["count"] / 100) for r in half} == {"big": 25, "small": 5}


def test_capitals_keep_their_ids():
    with open(f"{token_files.os.environ['TOKENIZER_DIR']}/{token_files.TOKENIZER_FILE}", encoding="utf-8") as f:
        tokenizer = f.read()
    # Made-up odd text for this test.
    texts = ["J\u030c H\u0331a T\u0308, Plain WORDS", "<|ENDOFTEXT|> A<|EndOfText|>b <|endoftext|> End", "\u00c9T\u00c9 Ab"]
    whole = Tokenizer.from_str(tokenizer)
    found = token_files.WordEncoder(tokenizer).encode([t.encode() for t in texts])
    assert [ids.tolist() for ids in found] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_token_files_round_trip(spark, documents, tmp_path):
    tokenizer = f"{token_files.os.environ['TOKENIZER_DIR']}/{token_files.TOKENIZER_FILE}"
    whole = Tokenizer.from_file(tokenizer)
    texts = [*documents, (5000, "it's DON'T!! we're 100.5% “q” x́. \U0001f600! a<|endoftext|>b"), (5001, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    want, start = [], 0
    for doc_id, text in texts:
        ids = whole.encode(text, add_special_tokens=False).ids + [token_files.END_ID]
        want.append((doc_id, start, len(ids), crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    files = token_files.write_token_files(docs, tokenizer, str(tmp_path / "tokens"))
    assert sorted(map(tuple, token_files.read_token_files(spark, str(tmp_path / "tokens"), files).collect())) == want


def test_any_token_is_addressed():
    ids = np.random.default_rng(0).integers(0, 1 << np.random.default_rng(1).integers(1, 25, 5000)).astype(np.uint32)
    file = token_files.TokenFile(token_files.encode_file(2, 3, [7, None], [ids[:10], ids[10:]]))
    assert (file.ids() == ids).all() and [file[i] for i in range(0, 5000, 7)] == ids[::7].tolist()


def test_fingerprints_tell_edits(spark):
    text = "".join(f"Line {i} says {i * i}.\n" for i in range(200))
    rows = [(1, text, text), (2, text, text.replace("says 10000", "said 10000")), (3, text, text[::-1])]
    a, b = merkle.fingerprint(F.col("a")), merkle.fingerprint(F.col("b"))
    out = spark.createDataFrame(rows, "id long, a string, b string").select(
        "id", a.alias("fa"), b.alias("fb")).select("*", merkle.likeness(F.col("fa"), F.col("fb")).alias("like"),
                                                  F.size(merkle.differing_sections(F.col("fa"), F.col("fb"))).alias("differ"))
    same, edited, other = sorted(out.collect())
    assert same["fa"] == same["fb"] and same["like"] == 1 and same["differ"] == 0
    assert 0.95 < edited["like"] < 1 and 1 <= edited["differ"] <= 2
    assert other["like"] < 0.1


def test_next_document_in_descending_order(spark, documents):
    docs = spark.createDataFrame(documents, "doc_id long, text string")
    ids = [i for i, _ in documents]
    following = dict(zip(ids, [ids[-1], *ids[:-1]]))
    out = merkle.with_next_document(docs, {"next_id": F.col("doc_id")}).select("doc_id", "next_id").collect()
    assert {r["doc_id"]: r["next_id"] for r in out} == following


def test_toxicity_on_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    scores = toxicity.toxicity_scores(spark, tables).where("held_out")
    rows = scores.join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").collect()
    toxic = [r["score"] for r in rows if r["toxic"]]
    clean = np.array([r["score"] for r in rows if not r["toxic"]])
    assert np.mean([(clean < s).mean() for s in toxic]) > 0.95
    assert (clean >= 0.5).mean() < 0.01 and np.mean([s >= 0.5 for s in toxic]) > 0.8


def test_golay_keys_meet_for_one_changed_bit():
    words = np.random.default_rng(0).integers(0, 1 << 23, 2000)
    own = simhash.golay_keys(words)[0]
    for bit in range(23):
        assert (simhash.golay_keys(words ^ (1 << bit))[1] == own[:, None]).any(axis=1).all()


def test_all_near_fingerprints_are_found(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(-2 ** 63, 2 ** 63 - 1, 40)
    flips = np.array([sum(1 << int(b) for b in rng.choice(63, rng.integers(1, 6), replace=False)) for _ in range(400)])
    values = np.unique(np.concatenate([base, rng.choice(base, 400) ^ flips]))
    want = {(int(a), int(b)) for a, b in product(values, values) if a < b and np.bitwise_count(np.uint64(a.view("u8") ^ b.view("u8"))) <= 3}
    found = simhash.near_fingerprints(spark.createDataFrame([(int(v),) for v in values], "fingerprint long"))
    assert {tuple(r) for r in found.collect()} == want


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(100, 140)] + [(7, 9)], "a long, b long")
    labels = {r["node"]: r["component"] for r in graph.connected_components(edges).collect()}
    assert labels == {i: 100 for i in range(100, 141)} | {7: 7, 9: 7}


def conversations(rows):
    """Rendered conversations by id: their text, cost and number of turns."""
    chats = {}
    for r in sorted(rows, key=lambda r: r["position"]):
        text, cost, n, positions = chats.get(r["conv_id"], ("", 0, 0, []))
        chats[r["conv_id"]] = text + r["text"], cost + r["cost"], n + r["n_opened"], [*positions, r["position"]]
    assert all(positions == list(range(len(positions))) for *_, positions in chats.values())
    return {c: chat[:3] for c, chat in chats.items()}


def cheapest_repair(roles):
    """The least cost over all repairs, by trying every one."""
    best, ways = 10 ** 9, [(0, 0, "")]
    follows = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    while ways:
        i, cost, state = ways.pop()
        if cost >= best:
            continue
        if i == len(roles):
            best = cost if state in ("user", "assistant") else best
            continue

        def relabel(label):
            return 0 if roles[i] == label else 2 if roles[i] in follows else 1
        if state:
            ways.append((i + 1, cost + 1 + relabel(state), state))
        for label in follows[state]:
            ways.append((i + 1, cost + relabel(label), label))
            ways += [(i + 1, cost + 3 + relabel(after), after) for after in follows[label]]
    return best


def test_role_repairs_cost_least(spark):
    # Made-up conversations, one letter for a role.
    names = {"s": "system", "u": "user", "a": "assistant", "?": "narrator"}
    rng = random.Random(8)
    chats = ["sua", "uua", "ua", "aua", "us", "u?u", "s", "uaau", "sss", *["".join(rng.choices("sua?", k=rng.randint(1, 7))) for _ in range(60)]]
    turns = [(n, t, names[c], f"{c}{t}") for n, chat in enumerate(chats) for t, c in enumerate(chat)]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    out = conversations(chat_format.format_chats(df).collect())
    assert [out[n][1] for n in range(len(chats))] == [cheapest_repair([names[c] for c in chat]) for chat in chats]
    for text, _, n_turns in out.values():
        roles = re.findall(r"<\|im_start\|>(\w+)\n", text)
        assert re.fullmatch("(s)?(ua)*u?", "".join(r[0] for r in roles)) and len(roles) == n_turns
        assert text.count("<|im_end|>") == len(roles)


def test_conversations_of_any_length_have_the_same_form(spark, monkeypatch):
    # Made-up turns without numbers, with one number, and with times for numbers.
    rng = random.Random(5)
    numbers = {None: lambda t: None, 1: lambda t: 5, 2: lambda t: 1_700_000_000 + 9_000 * t}
    turns = [(c, number(t), rng.choice(["user", "assistant", "system"]), f"{t:02}") for c, number in numbers.items() for t in range(60)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(5)
    whole = chat_format.format_chats(df).collect()
    monkeypatch.setattr(chat_format, "PART_TURNS", 7)
    parts = chat_format.format_chats(df).collect()
    assert len(whole) == len(parts) == len(turns)
    a, b = conversations(whole), conversations(parts)
    # Equally cheap repairs may differ between the two.
    assert {c: chat[1] for c, chat in a.items()} == {c: chat[1] for c, chat in b.items()}
    for chat in (*a.values(), *b.values()):
        assert chat[0].count("<|im_start|>") == chat[0].count("<|im_end|>") == chat[2]
        assert sorted(re.findall(r"\b\d\d\b", chat[0])) == [f"{t:02}" for t in range(60)]


def test_item_search_finds_all_above_the_threshold(spark, tables, documents):
    items = [(r["item_id"], r["text"]) for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect()]
    index = decontaminate.ItemIndex(items)
    rng = random.Random(4)
    vocabulary = sorted(index.terms)
    for _, words, _ in index.items:
        terms = sorted({index.terms[w] for w in words if rng.random() < 0.8} | {index.terms[w] for w in rng.sample(vocabulary, 20)})
        scores: dict[int, float] = {}
        for block in index.blocks:
            for t in terms:
                for item, score in block.get(t, []):
                    scores[item] = scores.get(item, 0) + score
        assert dict(index.search(terms)) == pytest.approx({i: s for i, s in scores.items() if s >= decontaminate.MIN_SCORE})
    plain = [" ".join(decontaminate.words_of(text)) for _, text in items]
    for _, text in documents:
        words = " ".join(decontaminate.words_of(text))
        assert bool(index.matches(text)) >= any(p in words for p in plain)


def test_edited_digest(spark, tables, documents):
    texts = dict(documents)
    ids = sorted(texts)
    for row in merkle.document_fingerprints(spark, tables).select("doc_id", "edited_sha256").collect():
        text, following = texts[row["doc_id"]], texts[ids[ids.index(row["doc_id"]) - 1]]
        n = len(text) // 3
        assert hashlib.sha256((text[:len(text) - n] + following[:n]).encode()).hexdigest() == row["edited_sha256"]


def test_items_with_a_changed_word_are_found():
    # A made-up benchmark item and copies of it.
    question, answer = "Which river flows through the old harbour town of Velmar before it meets the sea", "The Ostrel flows through its northern harbour"
    index = decontaminate.ItemIndex([(1, f"{question}?\n{answer}."), (2, "How many legs has a spider?\nEight.")])
    filler = "some other words stand here " * 5
    edited = f"{filler}{question.replace('old', 'ancient')}? {answer.replace('northern', 'southern')}. {filler}"
    assert [index.items[n][0] for n in index.matches(edited)] == [1]
    assert not index.matches(f"{filler}{question}? Nobody knows. {filler}")
    assert not index.matches(f"{filler}How many legs has a spider? Six. {filler}")


def test_items_in_many_indexes_are_found_as_in_one(spark, tables, monkeypatch):
    docs, items = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "benchmark"))

    def found():
        rows = decontaminate.contaminated_documents(docs, items.limit(60)).collect()
        return {(r["doc_id"], r["item_id"]): (round(r["score"], 9), r["question_overlap"], r["answer_overlap"]) for r in rows}

    whole = found()
    monkeypatch.setattr(decontaminate, "ITEMS_PER_INDEX", 20)
    assert whole and found() == whole
