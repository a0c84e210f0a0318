from __future__ import annotations

import textwrap

from odd_rows import ODD_TEXTS, documents
from tallystream.llm.licences import SENTENCES, find_licences


def _found(spark, texts):
    return [r.licences for r in find_licences(documents(spark, texts)).orderBy("doc_id").collect()]


def test_sentences_and_rules(spark):
    s = SENTENCES
    mit = s["mit-grant"] + "\n\n" + s["mit-condition"]
    bsd = " ".join(s[k] for k in ("bsd-grant", "bsd-source", "bsd-binary"))
    texts = [
        "Some words.\nLicensed under the Apache License, Version 2.0.\nMore words",
        "no stop at the end\nReleased under the MIT License.",
        "We were told\nreleased   under THE mit license",
        textwrap.fill(mit, 60),
        mit.replace("\n\n", " "),
        bsd,
        bsd + " " + s["bsd-names"],
        s["bsd-source"] + " " + s["bsd-grant"],
        "This is licensed under the Apache License, Version 2.0. Maybe.",
        s["cc-by-nc-4-notice"] + " " + s["gpl-3-notice"] + "\n" + s["cc-by-nc-4-notice"],
        s["mpl-2-notice"],
    ]
    expected = [["Apache-2.0"], ["MIT"], ["MIT"], ["MIT"], ["MIT"], ["BSD-2-Clause"], ["BSD-3-Clause"], [], [], ["GPL-3.0-only", "CC-BY-NC-4.0"], ["MPL-2.0"]]
    assert _found(spark, texts) == expected


def test_notices_name_their_licence(spark):
    gnu = "This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} as published by the Free Software Foundation; either version {2} of the License, or (at your option) any later version."
    notices = {
        "This project is licensed under the MIT License.": "MIT",
        "This file is licensed under the Apache License 2.0": "Apache-2.0",
        "This software is released under the BSD 3-Clause License.": "BSD-3-Clause",
        "SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0-only",
        "License: GPLv3+": "GPL-3.0-or-later",
        "License: All rights reserved.": "all rights reserved",
        "This work is licensed under CC BY-SA 3.0.": "CC-BY-SA-3.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0": "EPL-2.0",
        textwrap.fill(gnu.format("program", "General Public License", "2"), 70): "GPL-2.0-or-later",
        textwrap.fill(gnu.format("library", "Lesser General Public License", "2.1"), 70): "LGPL-2.1-or-later",
        "This project is licensed under the terms of our contract.": None,
    }
    assert _found(spark, list(notices)) == [[x] if x else [] for x in notices.values()]


def test_licence_texts(spark):
    isc = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"""
    unlicense = """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or
distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means."""
    gpl = """                    GNU GENERAL PUBLIC LICENSE
                       Version 2, June 1991

    This program is free software; you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation; either version 2 of the License, or
    (at your option) any later version."""
    s = SENTENCES
    names = s["bsd-names"].replace("the copyright holder", "the University")
    bsd = "\n".join(textwrap.fill(x, 70) for x in (s["bsd-grant"], "1. " + s["bsd-source"], "2. " + s["bsd-binary"], "3. " + names))
    assert _found(spark, [isc, unlicense, gpl, bsd]) == [["ISC"], ["Unlicense"], ["GPL-2.0-only"], ["BSD-3-Clause"]]


def test_licences_in_comments(spark):
    """The same notices in plain text and behind the comment marks of source code."""
    s = SENTENCES
    notices = {
        "MIT": s["mit-grant"] + "\n\n" + s["mit-condition"],
        "Apache-2.0": s["apache-2-header"] + "\n" + s["apache-copy"],
        "GPL-3.0-or-later": s["gpl-grant"],
        "BSD-3-Clause": "\n".join(s[k] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    }
    wrapped = {name: "\n".join(line for part in text.split("\n") for line in (textwrap.wrap(part, 66) or [""])) for name, text in notices.items()}
    marked = [(name, "\n".join((mark + line).rstrip() for line in text.split("\n"))) for mark in ("", " * ", "// ", "# ", "-- ", ";; ") for name, text in wrapped.items()]
    marked += [(name, "/*\n" + "\n".join(f" * {line}" for line in text.split("\n")) + "\n */\nint main() {}") for name, text in wrapped.items()]
    assert _found(spark, [text for _, text in marked]) == [[name] for name, _ in marked]


def test_expressions_name_every_licence(spark):
    expressions = {
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
        'license = "MIT OR Apache-2.0"': ["Apache-2.0", "MIT"],
        "This project is dual-licensed under the MIT License and the Apache License, Version 2.0.": ["Apache-2.0", "MIT"],
        "SPDX-License-Identifier: GPL-2.0-or-later AND BSD-3-Clause": ["BSD-3-Clause", "GPL-2.0-or-later"],
        "Licensed under the MIT License and the rules of our house.": [],
    }
    assert [sorted(found) for found in _found(spark, list(expressions))] == list(expressions.values())
    text = """By exercising the Licensed Rights (defined below), You accept and agree to be bound by
the terms and conditions of this Creative Commons Attribution-ShareAlike 4.0 International Public
License ("Public License"). To the extent this Public License may be interpreted as a contract, You"""
    assert _found(spark, [text, text.replace("-ShareAlike", "")]) == [["CC-BY-SA-4.0"], ["CC-BY-4.0"]]


def test_odd_rows(spark):
    assert _found(spark, ODD_TEXTS) == [[] for _ in ODD_TEXTS]
    assert _found(spark, []) == []
