"""Licences are recognised whatever their layout and spelling."""

import textwrap
from importlib import resources

from chargeflow.llm.licences import ISC_DISCLAIMER, MIT, find_licences, known_licences


def test_whole_texts_and_notices(spark):
    changed = "The MIT LICENCE\n".replace("The ", "") + "Copyright (c) 2020 Somebody\n\n" + MIT.upper().replace(" ", "\n  ", 40)
    rows = [(1, changed), (2, "Prose.\nreleased under the mit licence\nMore prose."), (3, "Released under the MIT License, or not."),
            (4, None), (5, ""), (6, "Licensed under CC BY-NC 4.0."), (6, "Licensed under CC BY-NC 4.0.")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, digest string")
    found = sorted((r.doc_id, r.whole_text, r.notices) for r in find_licences(docs, known_licences(spark)).collect())
    assert found == [(1, "MIT", ["MIT"]), (2, None, ["MIT"]), (3, None, []), (4, None, []), (5, None, []),
                     (6, "CC-BY-NC-4.0", ["CC-BY-NC-4.0"]), (6, "CC-BY-NC-4.0", ["CC-BY-NC-4.0"])]
    assert find_licences(docs.limit(0), known_licences(spark)).count() == 0


def test_published_layouts(spark):
    grant = ("Permission to use, copy, modify, and/or distribute this software for any\n"
             "purpose with or without fee is hereby granted")
    isc = grant + ", provided that the above\ncopyright notice and this permission notice appear in all copies.\n\n" + ISC_DISCLAIMER
    wrapped = MIT.replace("OR COPYRIGHT HOLDERS", "OR\nCOPYRIGHT HOLDERS").replace("The above copyright", "The above\ncopyright")
    texts = [("ISC", "ISC License\n\nCopyright (c) 2020, Somebody\n\n" + isc), ("ISC", "Copyright <YEAR> <OWNER>\n" + isc),
             ("0BSD", "BSD Zero Clause License\n\nCopyright (C) 2020 by Somebody\n\n" + grant + ".\n\n" + ISC_DISCLAIMER),
             ("MIT", "The MIT License (MIT)\n\n© 2020 Somebody\nAll rights reserved.\n\n" + wrapped), (None, "The MIT License\n" + MIT[:-30])]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.whole_text for r in find_licences(docs, known_licences(spark)).collect()}
    assert found == {i: name for i, (name, _) in enumerate(texts)}


def test_long_licences_as_whole_documents(spark):
    files = {f.name: f.read_text("utf-8") for f in resources.files("chargeflow.llm").joinpath("licence_texts").iterdir()}
    names = {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0"}
    assert names <= {n.removesuffix(".txt") for n in files}
    bsd = files["BSD-2-Clause.txt"].partition("Redistribution")
    changed = [("BSD-2-Clause", "BSD 2-Clause License\n\nCopyright (c) 2020, Somebody\n\n" + textwrap.fill("".join(bsd[1:]), 60)),
               ("Apache-2.0", files["Apache-2.0.txt"].partition("   APPENDIX")[0]), (None, files["GPL-3.0-only.txt"][:9000])]
    texts = [(n.removesuffix(".txt").partition("_")[0], t) for n, t in files.items()] + changed
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.whole_text for r in find_licences(docs, known_licences(spark)).collect()}
    assert found == {i: name for i, (name, _) in enumerate(texts)}


def test_long_runs_of_title_words(spark):
    """Made-up text that repeats the words of licence titles; it must not exhaust a task's stack."""
    title = "the free license " * 40_000
    docs = spark.createDataFrame([(1, title), (2, title + MIT)], "doc_id long, text string")
    assert sorted((r.doc_id, r.whole_text) for r in find_licences(docs, known_licences(spark)).collect()) == [(1, None), (2, "MIT")]


def test_documents_are_judged_where_they_are_read(spark, capsys):
    docs = spark.createDataFrame([(1, MIT)], "doc_id long, text string")
    find_licences(docs, known_licences(spark)).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan.partition("BroadcastExchange")[0]
