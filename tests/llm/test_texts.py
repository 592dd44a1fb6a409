"""URL rules, token counts, licences, mixing and languages on small rows."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from mobilake.llm import language, licenses, mixing, tokens, urls


def test_url_rules(spark):
    pages = {
        1: "http://a.ORG/", 2: "https://example.org/es/1", 3: "https://m.example.org/en/12?q", 4: "https://example.org/en/2",
        5: "http://x.com/fr/a", 6: "http://x.com/de/a#t", 7: None, 8: "no scheme", 9: "http://org", 10: "http://notexample.org/es/",
        11: "", 12: "ftp://h?x/de/", 13: "http://x.com:80/de/", 14: "http://x.com/DE/",
    }
    df = spark.createDataFrame([(k, v, "x") for k, v in pages.items()], "page_id bigint, url string, host string")
    rules = spark.createDataFrame(urls.DEFAULT_RULES, "host string, path string, verdict string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in urls.judge_urls(df, rules).collect()}
    assert got == {
        1: ("a.org", "/", "org/", "allow"), 2: ("example.org", "/es/1", "example.org/es/", "block"),
        3: ("m.example.org", "/en/12", "example.org/en/1", "block"), 4: ("example.org", "/en/2", "org/", "allow"),
        5: ("x.com", "/fr/a", "com/fr/", "allow"), 6: ("x.com", "/de/a", "com/de/", "block"), 7: ("", "", None, "allow"),
        8: ("", "", None, "allow"), 9: ("org", "", None, "allow"), 10: ("notexample.org", "/es/", "org/", "allow"),
        11: ("", "", None, "allow"), 12: ("h", "", None, "allow"), 13: ("x.com:80", "/de/", None, "allow"),
        14: ("x.com", "/DE/", None, "allow"),
    }
    assert {r["verdict"] for r in urls.judge_urls(df, rules.where("false"), default="block").collect()} == {"block"}


def test_token_counts_equal_the_encoder(spark):
    from tokenizers import Tokenizer

    path, r = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), random.Random(3)
    signs = [*"abcSTré ß'  \t\n\r\x0b\x1c\x85\xa0²½012.,!?中ж🙂", "<|endoftext|>", "'ll", " the"]
    texts = ["".join(r.choices(signs, k=r.randint(0, 60))) for _ in range(2000)] + [None, "word " * 300_000]
    df = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    got = {x["doc_id"]: (x["n_bytes"], x["n_tokens"]) for x in tokens.count_tokens(df, path).collect()}
    own = Tokenizer.from_file(path)
    assert got == {i: (len((t or "").encode()), len(own.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}


def test_licenses(spark):
    filler = " ".join(f"w{i}" for i in range(400))
    long = next(t for name, t in licenses.NOTICES if name == "BSD")
    texts = {1: f"{filler}\nReleased under the MIT License.", 2: filler, 3: None, 4: "", 5: f"{long.upper()} {filler}",
             6: "Licensed under the Apache License, Version 2.0. Licensed under CC BY-NC 4.0.", 7: "the MIT License"}
    df = spark.createDataFrame([*texts.items()], "doc_id bigint, text string")
    got = {(r["doc_id"], r["license"], r["first_word"]) for r in licenses.find_licenses(df, licenses.notices(spark)).collect()}
    assert got == {(1, "MIT", 400), (5, "BSD", 0), (6, "Apache-2.0", 0), (6, "CC-BY-NC-4.0", 8)}


def test_every_notice_finds_itself_at_any_place(spark):
    rows = [(i * 50 + k, name, " ".join(["x"] * k) + " " + text) for i, (name, text) in enumerate(licenses.NOTICES) for k in range(9)]
    df = spark.createDataFrame(rows, "doc_id bigint, license string, text string")
    found = {(r["doc_id"], r["license"]) for r in licenses.find_licenses(df, licenses.notices(spark)).where("containment = 1").collect()}
    assert {(i, name) for i, name, _ in rows} <= found


def test_related_licenses_are_told_apart(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} License as "
           "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    bsd = {name: text for name, text in licenses.NOTICES if name.startswith("BSD-") and len(text) > 500}
    texts = [
        (gnu.format("General Public", 2), {"GPL-2.0"}), (gnu.format("General Public", 3), {"GPL-3.0"}),
        (gnu.format("Lesser General Public", "2.1"), {"LGPL-2.1"}), (gnu.format("Lesser General Public", 3), {"LGPL-3.0"}),
        (gnu.format("Affero General Public", 3), {"AGPL-3.0"}),
        ("This work is licensed under the GNU General Public License, version 2", {"GPL-2.0"}),
        (gnu.format("General Public", 2) + " " + gnu.format("General Public", 3), {"GPL-2.0", "GPL-3.0"}),
        ("Text is available under the Creative Commons Attribution-ShareAlike 3.0 Unported License", {"CC-BY-SA-3.0"}),
        ("Released under the ISC License. Released under the MIT License.", {"ISC", "MIT"}),
        ("made available under the terms of the Eclipse Public License v2.0", {"EPL-2.0"}),
        ("Licensed under CC0 1.0 by https://creativecommons.org/publicdomain/zero/1.0/", {"CC0-1.0"}),
        (bsd["BSD-2-Clause"], {"BSD-2-Clause"}),
        (bsd["BSD-3-Clause"].replace("the copyright holder nor", "the University nor"), {"BSD-3-Clause"}),
    ]
    filler = " ".join(f"w{i}" for i in range(60))
    df = spark.createDataFrame([(i, f"{filler} {t} {filler}") for i, (t, _) in enumerate(texts)], "doc_id bigint, text string")
    got = {i: set() for i in range(len(texts))}
    for r in licenses.find_licenses(df, licenses.notices(spark)).collect():
        got[r["doc_id"]].add(r["license"])
    assert got == {i: names for i, (_, names) in enumerate(texts)}


def test_short_references(spark):
    texts = [  # made up for the test
        ("SPDX-License-Identifier: MIT", {"MIT"}), ("License: BSD-3-Clause", {"BSD-3-Clause"}), ("is licensed under GPLv3.", {"GPL-3.0"}),
        ("under the terms of the GPLv2 or later", {"GPL-2.0"}), ('{"license": "ISC"}', {"ISC"}), ("LICENSE = 'zlib'", {"Zlib"}),
        ("Licensed under either of Apache License, Version 2.0 or MIT license", {"Apache-2.0", "MIT"}),
        ("SPDX-License-Identifier: (GPL-2.0-or-later OR LGPL-2.1-only) AND MIT-0", {"GPL-2.0", "LGPL-2.1", "MIT-0"}),
        ("released under the GNU Lesser General Public License v3", {"LGPL-3.0"}), ("published under CC BY-SA 4.0", {"CC-BY-SA-4.0"}),
        ("licensed under an MIT-style license", set()), ("License: none. MIT is a university", set()), ("Licensed under GPLv35", set()),
        ("studied at MIT", set()), ("", set()), (None, set()),
    ]
    df = spark.createDataFrame([(i, None if t is None else f"Read, this:\n{t}", "x") for i, (t, _) in enumerate(texts)] * 2,
                               "doc_id bigint, text string, license string")
    rows = licenses.scan_licenses(df, licenses.notices(spark)).collect()
    got = {i: {r["license"] for r in rows if r["doc_id"] == i} for i in range(len(texts))}
    assert got == {i: names for i, (_, names) in enumerate(texts)}
    assert len(rows) == sum(len(names) for _, names in texts)
    assert {r["first_word"] for r in rows if r["doc_id"] in (0, 1, 6)} == {2}


def test_mix_meets_its_targets(spark):
    r = random.Random(5)
    rows = [(i, r.choice(["b", "a", "a", "c", None]), "w " * r.randint(0, 60)) for i in range(3000)]
    rows += [(5000, "tiny", "x y"), (5001, "none", None), (5002, "none", " ")]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    first, again = ({x["doc_id"]: x for x in mixing.mix(d).collect()} for d in (df, df.repartition(7)))
    size, taken, target = Counter(), Counter(), {}
    for i, source, text in rows:
        x = first[i]
        assert x["size"] == len((text or "").split()) and x["taken"] == x["copies"] * x["size"] <= 3 * x["size"]
        assert again[i]["taken"] == x["taken"]
        size[source] += x["size"]
        taken[source] += x["taken"]
        target[source] = x["target"]
    names = sorted(s for s in size if s) + [None]
    weight = {s: (5, 2, 1)[n % 3] for n, s in enumerate(names)}
    full: set = set()
    while True:  # what exceeds a limit is shared again
        rest, open_ = sum(size.values()) - 3 * sum(size[s] for s in full), sum(weight[s] for s in names if s not in full)
        want = {s: 3 * size[s] if s in full else rest * weight[s] / open_ for s in names}
        over = {s for s in names if s not in full and want[s] > 3 * size[s]}
        if not over:
            break
        full |= over
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= max(60, 0.002 * want[s]) for s in names)


def test_languages(spark):
    r = random.Random(6)
    words = {"xx": ["alto", "mela", "vino", "ora"], "yy": ["þorn", "kalt", "gegn", "ást"]}  # made-up languages
    rows = [(i, " ".join(r.choices(words[x], k=12)), x) for i, x in enumerate(["xx", "yy"] * 100)]
    rows += [(900, None, "xx"), (901, "123 !", "xx"), (902, "", None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.train(df.where("doc_id % 5 <> 0"))
    got = {x["doc_id"]: (x["lang_pred"], x["score"]) for x in language.identify(df, model).collect()}
    assert all(got[i][0] == lang for i, _, lang in rows if i < 900) and all(0 <= s <= 1 for _, s in got.values())
    assert [got[i] for i in (900, 901, 902)] == [("und", 0.0)] * 3
    assert {x["lang_pred"] for x in language.identify(df, language.train(df.where("false"))).collect()} == {"und"}


def test_code_lengths_are_a_probability():
    import numpy as np

    model_counts = np.zeros(language.SYMBOLS ** (language.ORDER + 1))
    model_counts[language.contexts([b"banana bandana"], language.with_frequent_bytes(np.zeros(256)))[0]] += 1
    share = np.exp2(-language.code_lengths(model_counts)).reshape(-1, language.SYMBOLS).sum(axis=1)
    assert share.max() <= 1 + 1e-9 and share.min() > 0.5


def test_a_text_costs_the_same_in_any_batch(spark):
    rows = [(i, "alto mela vino " * (i + 1), "xx") for i in range(6)]
    model = language.train(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    texts = [t for _, t, _ in rows]
    assert model.predict(texts)[0] == [model.predict([t])[0][0] for t in texts]
