"""Licence recognition by known sentences, notices and rules over their order.

Each sentence of a text is normalised and looked up among known licence
sentences. Any other sentence that states a licence, such as "This project is
licensed under the MIT License", is cut down to the licence's name and looked up
by that; its identifier is the licence itself. An expression such as "MIT OR
Apache-2.0" gives one identifier for each licence. What is left of a text is a short sequence of identifiers, and
ordered rules say which licences a sequence means. A rule uses up the
identifiers it matches, so a licence is not also reported as a more general one
that it contains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentences of widely used licences and notices: identifier and wording.
SENTENCES = {
    "apache-2-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-2-header": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "mit-notice": "Released under the MIT License.",
    "mit-notice-2": "Licensed under the MIT License.",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "gpl-3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "mpl-2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc-by-nc-4-notice": "Licensed under CC BY-NC 4.0.",
    "cc-by-4-notice": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa-4-notice": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "rights-reserved": "All rights reserved.",
    "gpl-2-text": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "lgpl-2-text": "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991",
    "lgpl-2.1-text": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "gpl-3-text": "The GNU General Public License is a free, copyleft license for software and other kinds of works.",
    "agpl-3-text": "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, specifically designed to ensure cooperation with the community in the case of network server software.",
    "lgpl-3-text": "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License, supplemented by the additional permissions listed below.",
    "epl-1-text": "Eclipse Public License - v 1.0",
    "epl-2-text": "Eclipse Public License - v 2.0",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant-2": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "unlicense-text": "This is free and unencumbered software released into the public domain.",
    "cc0-text": 'The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights (defined below) upon the creator and subsequent owner(s) (each and all, an "owner") of an original work of authorship and/or a database (each, a "Work").',
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "bsl-grant": 'Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:',
    "artistic-2-text": "This license establishes the terms under which a given free software Package may be copied, modified, distributed, and/or redistributed.",
    "mpl-1.1-notice": 'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file except in compliance with the License.',
    "gfdl-1.3-text": "GNU Free Documentation License Version 1.3, 3 November 2008",
}
# Names of licences in notices, without the words that _NAME_FILLER takes out.
_GNU = {"gpl": "GPL", "general public": "GPL", "lgpl": "LGPL", "lesser general public": "LGPL", "library general public": "LGPL", "agpl": "AGPL", "affero general public": "AGPL"}
_GNU_VERSIONS = {"GPL": ("1.0", "2.0", "3.0"), "LGPL": ("2.0", "2.1", "3.0"), "AGPL": ("3.0",)}
_CC = {"by": "attribution", "by sa": "attribution sharealike", "by nd": "attribution noderivatives", "by nc": "attribution noncommercial", "by nc sa": "attribution noncommercial sharealike", "by nc nd": "attribution noncommercial noderivatives"}
NAMES = {
    "Apache-2.0": ("apache 2", "apache software 2", "apache2", "asl 2"),
    "MIT": ("mit", "expat", "mit expat"),
    "BSD-2-Clause": ("bsd 2 clause", "2 clause bsd", "simplified bsd", "freebsd"),
    "BSD-3-Clause": ("bsd 3 clause", "3 clause bsd", "new bsd", "modified bsd", "revised bsd"),
    "0BSD": ("0bsd", "bsd zero clause", "zero clause bsd"),
    "ISC": ("isc",),
    "MPL-1.1": ("mozilla public 1 1", "mpl 1 1"),
    "MPL-2.0": ("mozilla public 2", "mpl 2", "mpl2"),
    "EPL-1.0": ("eclipse public 1", "epl 1"),
    "EPL-2.0": ("eclipse public 2", "epl 2"),
    "BSL-1.0": ("boost software 1", "bsl 1"),
    "Artistic-2.0": ("artistic 2",),
    "Zlib": ("zlib",),
    "Unlicense": ("unlicense",),
    "CC0-1.0": ("cc0", "cc0 1", "cc0 1 universal", "creative commons zero 1", "creative commons zero 1 universal", "creative commons cc0 1 universal"),
} | {
    f"{kind}-{version}-{suffix}": tuple(
        f"{name}{space}{number}{tail}" for name, of in _GNU.items() if of == kind for space in (" ", "") for tail in tails
    )
    for kind, versions in _GNU_VERSIONS.items()
    for version in versions
    for number in [version.removesuffix(".0").replace(".", " ")]
    for suffix, tails in (("only", ("", " only")), ("or-later", (" or later",)))
} | {
    f"CC-{short.upper().replace(' ', '-')}-{version}": tuple(f"{name} {version.removesuffix('.0').replace('.', ' ')}" for name in (f"cc {short}", f"creative commons {short}", f"creative commons {long}"))
    for short, long in _CC.items()
    for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
}
# How the texts of the Creative Commons 4.0 licences begin, by licence.
CC_TEXTS = {
    f"CC-{short.upper().replace(' ', '-')}-4.0": "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions"
    f' of this Creative Commons {long} 4.0 International Public License ("Public License").'
    for short, long in _CC.items()
}
# Rules in the order in which they apply: licence (SPDX name) and the
# identifiers that must follow each other.
RULES = (
    ("Apache-2.0", ("apache-2-header", "apache-copy")),
    ("Apache-2.0", ("apache-2-header",)),
    ("Apache-2.0", ("apache-2-notice",)),
    ("MIT", ("mit-grant", "mit-condition")),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-notice-2",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("GPL-3.0-only", ("gpl-3-text", "gpl-grant")),
    ("GPL-3.0-or-later", ("gpl-grant",)),
    ("GPL-3.0-only", ("gpl-3-notice",)),
    ("MPL-2.0", ("mpl-2-notice",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4-notice",)),
    ("CC-BY-4.0", ("cc-by-4-notice",)),
    # The texts of the GNU licences end with a sample notice.
    ("GPL-2.0-only", ("gpl-2-text", "GPL-2.0-or-later")),
    ("GPL-2.0-only", ("gpl-2-text",)),
    ("LGPL-2.0-only", ("lgpl-2-text", "LGPL-2.0-or-later")),
    ("LGPL-2.0-only", ("lgpl-2-text",)),
    ("LGPL-2.1-only", ("lgpl-2.1-text", "LGPL-2.1-or-later")),
    ("LGPL-2.1-only", ("lgpl-2.1-text",)),
    ("AGPL-3.0-only", ("agpl-3-text", "AGPL-3.0-or-later")),
    ("AGPL-3.0-only", ("agpl-3-text",)),
    ("LGPL-3.0-only", ("lgpl-3-text",)),
    ("GPL-3.0-only", ("gpl-3-text",)),
    ("EPL-1.0", ("epl-1-text",)),
    ("EPL-2.0", ("epl-2-text",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-2",)),
    ("0BSD", ("0bsd-grant",)),
    ("Unlicense", ("unlicense-text",)),
    ("CC0-1.0", ("cc0-text",)),
    ("Zlib", ("zlib-grant",)),
    ("BSL-1.0", ("bsl-grant",)),
    ("Artistic-2.0", ("artistic-2-text",)),
    ("MPL-1.1", ("mpl-1.1-notice",)),
    ("GFDL-1.3-only", ("gfdl-1.3-text",)),
    *((name, (name,)) for name in NAMES),
    ("all rights reserved", ("rights-reserved",)),
)
# Not after a tag such as "License: MIT", which belongs to the name behind it.
_SENTENCE_END = r"(?<=[.:!?])(?<!(?:^|\n)[ \t#*]{0,8}(?i:licen[cs]e):)(?<!(?i:licen[cs]e-identifier):)[ \t]+(?=\p{Lu})"
# How a notice begins, in normal form, up to the name of the licence.
_NOTICE = (
    r"^(?:(?:(?:this|the) (?:\w+ ){1,6}?(?:is|are) |all (?:\w+ ){1,4}?(?:is|are) )?(?:made )?(?:free software )?"
    r"(?:(?:dual|multi|triple)? ?licen[cs]ed|released|distributed|available|published|provided|you can redistribute it and or modify it)"
    r" under (?:the )?(?:terms of )?(?:the )?|spdx licen[cs]e identifier |licen[cs]e (?=\w))"
)
# The clause of the BSD-3-Clause licence names the holder in its own way each time.
_BSD_NAMES = r"^neither the names? of .* may be used to endorse or promote products derived from this software without specific prior written permission$"
_NAME_FILLER = (
    r"\b(?:the|gnu|licen[cs]e|version|v|either|of|at your option|any|as published by the free software foundation|international|unported|generic)\b"
    r"|v(?=\d)|(?<=\d) 0\b"
)

_JOINED = r"\b(?:or|and)\b(?! +later\b)"  # between the names of an expression
_COMMENT_MARK = r"(?m)^[ \t]*(?:/\*+|\*+/?|//+|#+|--+|;+|<!--)[ \t]?"


def _normal(text: Column) -> Column:
    """Lower-case letters and digits, one space between words."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " "))


def _identifiers(text: Column, sentences: dict[str, str]) -> Column:
    """Identifiers of the known sentences of a text, in order.

    A sentence ends at a line end, or at a stop or colon before a capital; so
    "v. 2.0" does not end one. Unknown sentences are left out, and so are
    expressions in which a name is unknown."""
    wordings = [(_normal(F.lit(wording)), F.array(F.lit(name))) for name, wording in (sentences | CC_TEXTS).items()]
    known = F.create_map(*[x for pair in wordings for x in pair])
    names = F.create_map(*[F.lit(x) for name, forms in NAMES.items() for form in forms for x in (form, name)])
    text = F.replace(text, F.lit("+"), F.lit(" or later"))
    lines = F.split(_normal(F.regexp_replace(text, _SENTENCE_END, "\n")), r" ?\n ?")
    plain = F.filter(lines, lambda s: s.isin(*[wording for wording, _ in wordings]) | s.rlike(_NOTICE) | s.rlike(_BSD_NAMES))
    bare = lambda s: F.regexp_replace(F.regexp_replace(s, _NOTICE, ""), _NAME_FILLER, " ")
    name = lambda s: F.try_element_at(names, F.trim(F.regexp_replace(s, " +", " ")))
    expression = lambda s: F.transform(F.split(bare(s), _JOINED), name)
    found = F.transform(
        plain,
        lambda s: F.coalesce(
            F.try_element_at(known, s),
            F.try_element_at(known, F.regexp_replace(s, "^licen[cs]e ", "")),
            F.when(s.rlike(_BSD_NAMES), F.array(F.lit("bsd-names"))),
            expression(s),
        ),
    )
    return F.flatten(F.filter(found, lambda ids: ~F.exists(ids, lambda i: i.isNull())))


def _licences(identifiers: Column, rules) -> Column:
    """Apply the rules in turn to ``,a,b,c,`` and collect what they name."""
    known = F.array(*[F.struct(F.lit(name).alias("name"), F.lit("," + ",".join(ids) + ",").alias("ids")) for name, ids in rules])
    start = F.struct(identifiers.alias("rest"), F.array().cast("array<string>").alias("found"))

    def apply(state: Column, rule: Column) -> Column:
        hit = F.contains(state["rest"], rule["ids"])
        return F.struct(
            F.when(hit, F.replace(state["rest"], rule["ids"], F.lit(",,"))).otherwise(state["rest"]).alias("rest"),
            F.when(hit, F.array_union(state["found"], F.array(rule["name"]))).otherwise(state["found"]).alias("found"),
        )

    return F.aggregate(known, start, apply, lambda state: state["found"])


def find_licences(docs: DataFrame, sentences: dict[str, str] = SENTENCES, rules=RULES) -> DataFrame:
    """One row per document: ``doc_id, sentence_ids, licences``.

    A text is read twice, once with its line breaks as sentence ends and once
    with single line breaks as spaces, so that wrapped licence texts and
    notices on a line of their own are both found. List items stay apart. Where
    lines begin with comment marks, as in source code, it is also read without
    them. ``sentence_ids`` are those of the reading that recognises most. Both
    lists are empty for a null text and for one without a known sentence. Repeated
    rows give repeated results.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    joined = lambda t: F.regexp_replace(t, r"(?<!\n)\r?\n(?!\r?\n|[ \t]*(?:\d+\.|[*-])[ \t])", " ")
    bare = joined(F.regexp_replace(text, _COMMENT_MARK, ""))
    readings = {
        "_lines": _identifiers(text, sentences),
        "_flow": _identifiers(joined(text), sentences),
        "_bare": F.when(text.rlike(_COMMENT_MARK), _identifiers(bare, sentences)).otherwise(F.array().cast("array<string>")),
    }
    read = docs.select("doc_id", *[ids.alias(name) for name, ids in readings.items()])
    most = F.greatest(*[F.size(name) for name in readings])
    read = read.select("doc_id", F.coalesce(*[F.when(F.size(name) == most, F.col(name)) for name in readings]).alias("sentence_ids"))
    commas = F.concat(F.lit(","), F.array_join("sentence_ids", ",,"), F.lit(","))
    joined = [(name, (",,".join(ids),)) for name, ids in rules]
    found = F.when(F.size("sentence_ids") > 0, _licences(commas, joined)).otherwise(F.array().cast("array<string>"))
    return read.select("doc_id", "sentence_ids", found.alias("licences"))
