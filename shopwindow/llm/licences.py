"""Licences named in texts, recognised sentence by sentence.

Every sentence is normalised and looked up among sentences of known licences.
The identifiers found, in the order of the text, are then matched against the
licence rules, the most specific first; a rule takes the sentences it matched.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Sentences of licence texts and notices by identifier. White space, case and punctuation don't matter;
#: "..." stands for a name of any words, such as the holder's.
SENTENCES = {
    "MitNamed": ["Released under the MIT License.", "Licensed under the MIT License.", "This project is licensed under the MIT License.", "SPDX-License-Identifier: MIT"],
    "MitGrant": ['Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'],
    "MitNotice": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "IscGrant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "ApacheNamed": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0"],
    "ApacheGrant": ['Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'],
    "GplNamed3": ["This work is licensed under the GNU General Public License, version 3.", "Licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0-only"],
    "GplNamed2": ["Licensed under the GNU General Public License, version 2.", "SPDX-License-Identifier: GPL-2.0-only"],
    "GplLater3": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "GplLater2": ["This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."],
    "LgplLater3": [f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version." for work in ("program", "library")],
    "LgplLater21": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."],
    "LgplNamed3": ["Licensed under the GNU Lesser General Public License, version 3.", "SPDX-License-Identifier: LGPL-3.0-only"],
    "AgplLater3": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "AgplNamed3": ["Licensed under the GNU Affero General Public License, version 3.", "SPDX-License-Identifier: AGPL-3.0-only"],
    "LgplHope": ["This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."],
    "GplHope": ["This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."],
    "BsdGrant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    "BsdSource": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."],
    "BsdBinary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."],
    "BsdNames": ["Neither the name of ... nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."],
    "MplForm": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CcByNc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CcBy": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CcBySa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "SPDX-License-Identifier: CC-BY-SA-4.0"],
    "Cc0": ["Licensed under CC0 1.0.", "To the extent possible under law, ... waived all copyright and related or neighboring rights to this work.", "SPDX-License-Identifier: CC0-1.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain.", "SPDX-License-Identifier: Unlicense"],
    "Reserved": ["All rights reserved."],
}
#: Licences by sequence of identifiers (";" ends each), in the order in which they are tried.
RULES = [
    ("MIT", r"MitGrant;MitNotice;"),
    ("BSD-3-Clause", r"BsdGrant;BsdSource;BsdBinary;BsdNames;"),
    ("BSD-2-Clause", r"BsdGrant;BsdSource;BsdBinary;"),
    ("GPL-3.0-or-later", r"GplLater3;(GplHope;)?"),
    ("GPL-2.0-or-later", r"GplLater2;(GplHope;)?"),
    ("LGPL-3.0-or-later", r"LgplLater3;((GplHope|LgplHope);)?"),
    ("LGPL-2.1-or-later", r"LgplLater21;(LgplHope;)?"),
    ("AGPL-3.0-or-later", r"AgplLater3;(GplHope;)?"),
    ("ISC", r"IscGrant;"),
    ("Apache-2.0", r"ApacheGrant;|ApacheNamed;"),
    ("MIT", r"MitNamed;"),
    ("GPL-3.0-only", r"GplNamed3;"),
    ("GPL-2.0-only", r"GplNamed2;"),
    ("LGPL-3.0-only", r"LgplNamed3;"),
    ("AGPL-3.0-only", r"AgplNamed3;"),
    ("MPL-2.0", r"MplForm;"),
    ("CC-BY-NC-4.0", r"CcByNc;"),
    ("CC-BY-SA-4.0", r"CcBySa;"),
    ("CC-BY-4.0", r"CcBy;"),
    ("CC0-1.0", r"Cc0;"),
    ("Unlicense", r"Unlicense;"),
    ("all-rights-reserved", r"Reserved;"),
]

WORDS = re.compile(r"[^\W_]+").findall
#: A sentence ends at a mark before white space, unless a single letter ("v. 2.0") stands before it, or at an empty line.
SENTENCE = re.compile(r"\S(?:(?!(?<!\b[A-Za-z])[.!?;:]\s|\n\s*\n).)*.?", re.DOTALL)
LINE = re.compile(r"[^\n]+")
#: What starts a line of comment in source files: "#", "//", "/*", " *", "--", ";;" and the like.
COMMENT = re.compile(r"^[ \t]*(?:/\*+|\*+/|//+|#+|\*+|--+|;+|%+)", re.MULTILINE)


def normalised(sentence: str) -> str:
    return " ".join(WORDS(sentence.lower()))


def _known() -> dict[str, list[str]]:
    """Identifier by normalised sentence; a text of several sentences is known by the first, with all to follow."""
    known = {}
    for name, texts in SENTENCES.items():
        for text in texts:
            if "..." in text:
                continue
            first, *others = [normalised(m[0]) for m in SENTENCE.finditer(text)]
            known.setdefault(first, []).append((others, name))
    return {first: sorted(ends, key=lambda e: -len(e[0])) for first, ends in known.items()}


KNOWN = _known()
#: Start, end and identifier of the sentences with a name in them.
NAMING = [(*[normalised(part) for part in text.split("...")], name) for name, texts in SENTENCES.items() for text in texts if "..." in text]
#: Marks in a name ("Example Inc. and others") may part its sentence into so many.
PARTS = 4


def naming_sentence(words: str, text: str, units: list[tuple[int, int]], i: int) -> tuple[int, str] | None:
    """End and identifier of the known sentence with a name that starts at unit ``i``, whose ``words`` are normalised."""
    start = units[i][0]
    for first, last, name in NAMING:
        if words.startswith(f"{first} "):
            for _, end in units[i : i + PARTS]:
                # The end is looked for in the rest, which holds at least one word of the name.
                if normalised(text[start:end])[len(first) :].endswith(f" {last}"):
                    return end, name
    return None


def licence_sentences(text: str) -> list[tuple[int, int, str]]:
    """Start, end and identifier of the known sentences of ``text``, in order.

    Sentences may run over line ends, but a line also counts alone, since
    notices often follow text without a closing mark. Marks that make a line a
    comment are read as white space, so licences are found in source files too.
    """
    text = COMMENT.sub(lambda mark: " " * len(mark[0]), text)
    found = {}
    spans = [m.span() for m in SENTENCE.finditer(text)]
    lines = [(line.start() + m.start(), line.start() + m.end()) for line in LINE.finditer(text) for m in SENTENCE.finditer(line[0])]
    for units in (spans, lines):
        for i, (start, end) in enumerate(units):
            words = normalised(text[start:end])
            for others, name in KNOWN.get(words, ()):
                if others == [normalised(text[a:b]) for a, b in units[i + 1 : i + 1 + len(others)]]:
                    found.setdefault(start, (start, units[i + len(others)][1], name))
                    break
            else:
                if naming := naming_sentence(words, text, units, i):
                    found.setdefault(start, (start, *naming))
    return [found[start] for start in sorted(found)]


def licences_of(names: list[str]) -> list[str]:
    """Licences that the rules find in a sequence of identifiers, in the order of the text."""
    rest, found = "".join(f"{name};" for name in names), []
    for licence, rule in RULES:
        pattern = re.compile(rf"(?<![^; ])(?:{rule})")
        found += [(m.start(), licence) for m in pattern.finditer(rest)]
        rest = pattern.sub(lambda m: " " * len(m[0]), rest)
    return list(dict.fromkeys(licence for _, licence in sorted(found)))


def scanned_licences(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, ``licences`` and ``sentences`` (start, end and identifier of each known one).

    Every document has a row; null texts and texts without a known sentence have
    empty lists. Places count characters. Other columns are not read.
    """
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("name", pa.string())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [licence_sentences(text.as_py() or "") for text in batch.column("text")]
            licences = [licences_of([name for *_, name in found]) for found in spans]
            places = [[dict(zip(("start", "end", "name"), s)) for s in found] for found in spans]
            yield pa.record_batch([batch.column("doc_id"), pa.array(licences, pa.list_(pa.string())), pa.array(places, pa.list_(span))], ["doc_id", "licences", "sentences"])

    schema = "doc_id long, licences array<string>, sentences array<struct<start: long, end: long, name: string>>"
    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(scan, schema)
