"""Every operator on small made-up tables with odd rows, against plain versions."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from weftgraph.llm import chat_windows, decontamination, licenses, line_rules, mixing, near_duplicates, quality, token_files, toxicity, warc
from weftgraph.llm.words import shingle_hashes, word_hashes

DOCS = "doc_id bigint, text string, source string, size string"


def words(seed: int, n: int) -> list[str]:
    chosen = random.Random(seed)
    return ["".join(chosen.choices("abcdefghij", k=chosen.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near-copies, nulls, blanks, repeated rows; ``size`` clashes with a working column."""
    base = words(1, 120)
    near = base[:60] + ["changed"] + base[61:]
    rows = [
        (1, " ".join(base), "a", "x"), (2, " ".join(near), "a", "x"), (3, " ".join(base), "b", "x"), (3, " ".join(base), "b", "x"),
        (4, " ".join(words(2, 90)), "b", "x"), (5, " ".join(base[:70] + words(3, 70)), None, "x"), (6, None, "a", "x"), (7, "", "b", "x"),
        (8, " \n ", None, "x"), (9, "one two", "a", "x"), (10, "one two", "a", "x"), (None, " ".join(words(4, 50)), "c", "x"),
        (11, "lang " * 50_000, "c", "x"),
    ]
    return spark.createDataFrame(rows, DOCS)


def test_word_hashes_match_split_words():
    texts = ["a", "b", None, "", "  x\ty\n", "é à ", "ab", "z" * 3_000_000, "a b"]
    hashes, bounds = word_hashes(pa.array(texts))
    plain = [(t or "").encode().split() for t in texts]
    assert np.diff(bounds).tolist() == [len(w) for w in plain]
    flat = [w for t in plain for w in t]
    assert len(set(flat)) == len(set(hashes.tolist())) == len(set(zip(flat, hashes.tolist(), strict=True)))
    assert np.diff(shingle_hashes(hashes, bounds, 2)[1]).tolist() == [1, 1, 0, 0, 1, 1, 1, 1, 1]


def test_near_duplicates(docs):
    got = {(r.doc_id, r.group_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6), (7, 7), (8, 8), (9, 9), (10, 9), (11, 11), (None, None)}
    left = near_duplicates.without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in left.collect()) == [0, 1, 4, 5, 6, 7, 8, 9, 11]
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_a_chain_of_near_copies_in_large_buckets_is_one_group(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 8)
    base, rows = words(5, 150), []
    for k in range(40):  # each text differs from the next in two words
        rows.append((k, " ".join([f"new{i}" if i < 2 * k else w for i, w in enumerate(base)])))
    chain = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.group_id for r in near_duplicates.near_duplicate_groups(chain).collect()} == {0}


def test_a_stranger_among_many_near_copies_costs_one_pass_over_them(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 10)
    rows = [(1, f"n{k:03}".encode(), b"copies", 50) for k in range(200)] + [(1, b"x", b"x", 50)]
    rows += [(2, f"m{k:03}".encode(), f"m{k:03}".encode(), 50) for k in range(25)] + [(3, b"y", b"y", 50), (3, b"z", b"z", 50)]
    met = near_duplicates.meeting_blocks(spark.createDataFrame(rows, "band long, node binary, component binary, size int")).collect()
    together = {}
    for r in met:
        together.setdefault((r.band, r.i, r.j), set()).add(bytes(r.node))
    assert sum(r.band == 1 for r in met) == 200 + 20
    assert set().union(*(t for (band, _, _), t in together.items() if band == 1 and b"x" in t)) == {r[1] for r in rows if r[0] == 1}
    for band in (2, 3):
        mine = [r[1] for r in rows if r[0] == band]
        assert all(any({a, b} <= t for t in together.values()) for a, b in itertools.combinations(mine, 2))


def test_groups_equal_those_of_all_pairs(spark):
    chosen, texts = random.Random(11), []
    for family in range(12):
        base = words(300 + family, 90)
        for _ in range(12):
            copy = list(base)
            for _ in range(chosen.choice((0, 1, 2, 3, 8))):
                copy[chosen.randrange(len(copy))] = f"new{chosen.randrange(10**6)}"
            texts.append(copy[chosen.choice((0, 0, 5, 30)) :])
    sets = [{tuple(t[k : k + 5]) for k in range(len(t) - 4)} for t in texts]
    label = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = [low if k == high else k for k in label]
    table = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(table).collect()} == dict(enumerate(label))


def test_signatures_estimate_the_probability_jaccard():
    rng = np.random.default_rng(3)
    ids = rng.integers(1, 2**44, 300, dtype=np.uint64)
    x, y = rng.integers(1, 5, 200), rng.integers(1, 5, 200)
    a, b = dict(zip(ids[:200].tolist(), x, strict=True)), dict(zip(ids[100:].tolist(), y, strict=True))
    every = a.keys() | b.keys()
    exact = sum(1 / sum(max(a.get(j, 0) / a[i], b.get(j, 0) / b[i]) for j in every) for i in a.keys() & b.keys())
    signed = near_duplicates.signatures(np.concatenate([ids[:200], ids[100:]]), np.concatenate([x, y]), np.repeat([0, 1], 200), 2, 4000)
    assert abs((signed[0] == signed[1]).mean() - exact) < 0.03


def test_texts_that_repeat_a_line_more_or_less_often_share_a_band():
    missed = 0
    for seed in range(40):
        line, rest = " ".join(words(2 * seed, 10)), " ".join(words(2 * seed + 1, 204))
        pair = pa.array([" ".join([rest] + [line] * times) for times in (50, 2)])
        often, seldom = near_duplicates.band_keys(pair, 5, 24, 5).to_pylist()
        missed += not set(often) & set(seldom)
    assert missed == 0


def test_benchmark_passages_with_changed_words_are_found(spark, docs):
    item, other = words(7, 40), words(8, 30)
    changed = [f"{w}x" if i % 7 == 3 else w for i, w in enumerate(item)]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, None), (4, "too short"), (1, " ".join(item))], "item_id bigint, text string")
    leaks = spark.createDataFrame(
        [(20, " ".join(words(9, 50) + changed)), (21, " ".join(other).upper() + "."), (22, " ".join(item[:8] + words(10, 60))), (23, None)], "doc_id bigint, text string"
    )
    rows = docs.select("doc_id", "text").unionByName(leaks)
    assert {(r.doc_id, r.item_id) for r in decontamination.contaminated_documents(rows, benchmark).collect()} == {(20, 1), (21, 2)}
    assert decontamination.clean_documents(rows, benchmark).count() == rows.count() - 2
    assert decontamination.clean_documents(rows, benchmark.limit(0)).count() == rows.count()


def test_passages_are_found_wherever_up_to_three_words_differ(spark):
    items = {n: words(100 + n, n) for n in range(12, 21)}
    rows, expected = [], set()
    for n, item in items.items():
        for changed in (c for k in range(4) for c in itertools.combinations(range(n), k)):
            # Every other passage fills its text, the rest stand between other words.
            around = ["before", "after"] if len(rows) % 2 else ["", ""]
            expected.add((len(rows), n))
            rows.append((len(rows), " ".join([around[0], *("CHANGED" if i in changed else w for i, w in enumerate(item)), around[1]])))
        for cut in (item[:9], item[-9:]):
            expected.add((len(rows), n))
            rows.append((len(rows), " ".join(cut)))
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    found = decontamination.contaminated_documents(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected


def test_short_items_are_found_word_for_word(spark):
    benchmark = spark.createDataFrame([(1, "Who wrote Emma?"), (2, "Name the largest moon of the planet Saturn."), (3, "Why?"), (4, "?")], "item_id long, text string")
    texts = ["who wrote emma", "They asked: who wrote Emma, and why", "So name the largest moon of the planet Saturn now", "name the largest moon of the planet Jupiter", "who wrote", "", None, "A quiz.\nWho wrote Emma?\nWhy?"]
    found = decontamination.contaminated_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), benchmark)
    assert {(r.doc_id, r.item_id, r.matched) for r in found.collect()} == {(0, 1, 3), (2, 2, 8), (7, 1, 3), (7, 3, 1)}


def test_a_short_item_inside_a_sentence_is_no_leak(spark):
    benchmark = spark.createDataFrame([(1, "Paris"), (2, "the answer is no")], "item_id long, text string")
    texts = ["A trip to Paris in spring", "Perhaps the answer is no longer known", "Paris", "He said:\nThe answer is no."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in decontamination.clean_documents(rows, benchmark).collect()} == {0, 1}


def test_mixing_meets_targets_and_reruns_agree(spark, docs):
    rows = [(k, " ".join(["word"] * (5 + k % 11)), "abc"[k % 7 % 3], "x") for k in range(3000)]
    table = spark.createDataFrame(rows, DOCS).unionByName(docs.limit(0))
    got = mixing.mixed_documents(table).collect()
    assert got and {(r.doc_id, r.copies) for r in got} == {(r.doc_id, r.copies) for r in mixing.mixed_documents(table.repartition(5)).collect()}
    for source in "abc":
        mine = [r for r in got if r.source == source]
        assert abs(sum(r["size"] * r.copies for r in mine) - mine[0].target) <= 16
        assert mine[0].target <= 2 * mine[0].source_size and max(r.copies for r in mine) <= 2
    assert abs(sum({r.source: r.target for r in got}.values()) - 1.5 * sum(r["size"] for r in got)) < 1e-6
    whole = mixing.mixture(docs)
    assert whole.columns == docs.columns
    assert max(r.copies for r in mixing.mixed_documents(docs).collect()) <= 2
    assert whole.count() == sum(r.copies for r in mixing.mixed_documents(docs).collect())
    assert mixing.mixture(docs.limit(0)).count() == 0


def test_token_files_return_what_the_tokenizer_gives(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = ["a  b", " a", "a \n b", "\n a\n\nb  c \t e", "it's  '  s", "x 　 y", "a\x1c b", "12 3 4.5 !? ?", "a.\nb c\n", "x. \ny", "a\nб b", "é.ñ!!\nA"]
    encode = token_files.encoder(open(path, encoding="utf-8").read())
    for text in odd:
        assert encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text
    files = token_files.write_token_files(docs, path)
    got = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted(-(1 << 63) if r.doc_id is None else r.doc_id for r in docs.collect())
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]
    assert next(r for r in got if r.doc_id == 6).n_tokens == 1
    assert token_files.read_token_files(token_files.write_token_files(docs.limit(0), path)).count() == 0


def test_archives_store_a_payload_once(spark):
    rows = [(3, "u3", "<p>é</p>"), (1, "u1\r\nX: y", "<p>é</p>"), (2, None, None), (4, "u4", ""), (None, "u", "<p>é</p>"), (5, "u5", "WARC/1.1\r\n\r\n"), (5, "u5", "WARC/1.1\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_archives(warc.write_archives(pages)).collect())
    assert got == [
        (0, 9, "revisit", 1), (1, 9, "response", None), (2, 0, "response", None), (3, 9, "revisit", 1), (4, 0, "revisit", 2),
        (5, 12, "response", None), (5, 12, "response", None),
    ]
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0


def test_no_control_string_is_left_in_escaped_texts(spark):
    texts = ["#### assistant", "#" * 9, r"#\###", "</turn></turn>", r"<\/turn>\\", "\\\n### x", "plain # text ##"]  # made-up control strings
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", chat_windows.escaped(F.col("text")).alias("body"))
    for row in rows.select("*", chat_windows.unescaped(F.col("body")).alias("back")).collect():
        assert row.back == row.text and "###" not in row.body and "</turn>" not in row.body


def test_chat_windows_read_back_every_turn(spark):
    control = r"\### Assistant: </turn> ok <\/turn> #\## ####"  # made-up control strings
    rows = [(1, 0, "system", "be kind")] + [(1, k, "assistant" if k % 2 == 0 else "user", f"{control} {k} " + "w " * (k * 7 % 40)) for k in range(1, 60)]
    rows += [(2, None, None, None), (2, 1, "assistant", ""), (2, 1, "assistant", ""), (None, 0, "a: b\n", "x")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv_id: r for r in chat_windows.conversation_digests(turns, budget=120, history=30).collect()}
    for conv, row in got.items():
        mine = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        loss = "".join(t for r, t in mine if r == "assistant")
        assert row.n_turns == len(mine) and row.loss_chars == len(loss)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in mine).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    windows = chat_windows.chat_windows(turns.where("conv_id = 1"), budget=120, history=30).collect()
    assert len(windows) > 5 and all(w.text.startswith("### system\nbe kind</turn>\n") for w in windows)
    assert any(w.new_from > len("### system\nbe kind</turn>\n") for w in windows)


def test_licences_are_matched_and_inherited(spark):
    rows = [
        (1, "/r/LICENSE", "Released under the MIT License."), (2, "/r/a/b/x.py", "plain text"), (3, "/r/a/LICENSE", "Licensed under the Apache License, Version 2.0."),
        (4, "/r/a/y.py", "Some words.\nThis work is licensed under the GNU General Public License, version 3.\nMore."), (5, "/q/z.py", None), (6, None, ""), (7, "/r/w.py", "A licence to thrill and nothing more."),
    ]
    files = spark.createDataFrame(rows, "doc_id bigint, path string, text string")
    got = {r.doc_id: (r.license, r.inherited_from) for r in licenses.file_licenses(files).collect()}
    assert got == {1: ("MIT", None), 2: ("Apache-2.0", "/r/a"), 3: ("Apache-2.0", None), 4: ("GPL-3.0-only", None), 5: (None, None), 6: (None, None), 7: ("MIT", "/r")}
    assert licenses.file_licenses(files.limit(0)).count() == 0


def test_standard_notices_in_files_are_recognised(spark):
    """Notices as they stand in files: wrapped, behind comment signs, with a holder, and next to code."""
    gpl = """# frobnicate - turns input into output
# Copyright (C) 2019  A. Writer
#
# This program is free software; you can redistribute it and/or
# modify it under the terms of the GNU General Public License
# as published by the Free Software Foundation; either version 2
# of the License, or (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details.

import sys
"""
    mpl = "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */\nint main() { return 0; }\n"
    apache = "// Copyright 2020 The Authors\n//\n// Licensed under the Apache License, Version 2.0 (the \"License\");\n// you may not use this file except in compliance with the License.\n// You may obtain a copy of the License at\n//\n//     https://www.apache.org/licenses/LICENSE-2.0\n\npackage main\n"
    bsd = """Copyright 2011 Some Company. All rights reserved.

Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

   * Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

   * Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY SOME COMPANY "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED. IN NO EVENT SHALL SOME COMPANY BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES HOWEVER CAUSED.
"""
    permission = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the 'Software'), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    essay = " ".join(["The people who came to the town in that year were free to use any of the houses, and the public had a copy of every work."] * 40)
    rows = [
        ("gpl/a.py", gpl, "GPL-2.0-or-later"), ("mpl/a.c", mpl, "MPL-2.0"), ("apache/a.go", apache, "Apache-2.0"), ("bsd/LICENSE", bsd, "BSD-2-Clause"), ("bsd/src/a.c", "int a;", "BSD-2-Clause"),
        ("mit/a.js", permission, "MIT"), ("title/LICENSE", "The MIT License (MIT)\n\nCopyright (c) 2001 A. Writer\n", "MIT"), ("title/a.js", "let a", "MIT"),
        ("tag/a.rs", "// SPDX-License-Identifier: MIT OR Apache-2.0\nfn main() {}", "MIT OR Apache-2.0"), ("tag/b.c", "/* SPDX-License-Identifier: MIT */", "MIT"),
        ("none/a.txt", f"{essay}\nNo license was needed. {essay}", None),
    ]
    rows += [(f"full/{name}/COPYING", Path(licenses.__file__).with_name("license_texts").joinpath(f"{name}.txt").read_text(), name) for name in ("GPL-3.0-only", "LGPL-2.1-only", "Apache-2.0", "ISC")]
    files = spark.createDataFrame([(k, path, text) for k, (path, text, _) in enumerate(rows)], "doc_id long, path string, text string")
    got = {r.path: r.license for r in licenses.file_licenses(files).collect()}
    assert got == {path: license for path, _, license in rows}


def test_ordinary_short_lines_stay():
    text = "They praised the design in the hall.\nShe kept a blog in her spare time.\nI want to read more books this year.\nThe mill was powered by the river."
    assert line_rules.cleaned(text) == (text, 0)
    assert line_rules.cleaned("Sign in\nPowered by Acme\nRead more...\nSee our privacy policy")[0] == ""


def test_line_rules_count_and_clean(docs, spark):
    page = "Home | About | News | Contact\nA real sentence that says enough to stay, with some more words in it.\nAll rights reserved.\nA real sentence that says enough to stay, with some more words in it."
    assert line_rules.cleaned(page)[0] == page.split("\n")[1]
    for row in line_rules.judged_documents(docs.unionByName(spark.createDataFrame([(99, page, "a", "x")], DOCS))).collect():
        if row.doc_id == 99:
            assert (row.n_words, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (38, 3, 1, 28, True)
        if row.doc_id in (6, 7, 8):
            assert (row.n_words, row.kept) == (0, False)
        if row.doc_id in (1, 4):
            assert row.kept


def test_classifiers_learn_and_take_any_text(spark, docs):
    good = [(k, " ".join(words(k, 40)).capitalize() + ".") for k in range(100, 400)]
    bad = [(k, " ".join(f"{w}***" for w in words(k, 40))) for k in range(400, 500)]
    rude = [(k, " ".join(words(k, 20)) + " you idiot " + " ".join(words(k, 9))) for k in range(500, 600)]  # made-up insults
    table = spark.createDataFrame(good + bad + rude, "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, int(not 400 <= k < 500), int(k >= 500)) for k in range(100, 600)], "doc_id bigint, quality int, toxic int")
    model = quality.train_quality(table, labels)
    scored = {r.doc_id: r.score for r in quality.with_quality(table, model).collect()}
    assert min(scored[k] for k in range(100, 400)) > 0.5 > max(scored[k] for k in range(400, 500))
    assert quality.with_quality(docs, model).where("score is null").count() == 0
    judge = toxicity.train_toxicity(table, labels)
    rated = {r.doc_id: r.score for r in toxicity.toxicity_scores(table, judge).collect()}
    assert min(rated[k] for k in range(500, 600)) > 0.5 > max(rated[k] for k in range(100, 500))
    assert toxicity.toxicity_scores(docs, judge).where("score between 0 and 1").count() == docs.count()
    untaught = toxicity.train_toxicity(table, labels.limit(0))
    assert toxicity.toxicity_scores(docs, untaught).agg(F.max("score")).first()[0] == 0.0
    assert quality.with_quality(docs, quality.train_quality(table, labels.limit(0))).count() == docs.count()
