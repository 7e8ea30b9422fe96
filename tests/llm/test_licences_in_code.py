"""Licences in the comments of source files."""

import pytest

from shopwindow.llm.licences import SENTENCES, licence_sentences, licences_of


@pytest.mark.parametrize("first, mark, last", [("", "# ", ""), ("", "// ", ""), ("/*\n", " * ", "\n */"), ("", "-- ", ""), ("", ";; ", ""), ("", "", "")])
def test_a_licence_behind_comment_marks(first, mark, last):
    grant = SENTENCES["MitGrant"][0].split()
    lines = ["Example Tool", "", *[" ".join(grant[i : i + 9]) for i in range(0, len(grant), 9)], "", *SENTENCES["MitNotice"]]
    text = first + "\n".join((mark + line).rstrip() for line in lines) + last + "\n\nx = 1  # code\n"
    found = licence_sentences(text)
    assert licences_of([name for *_, name in found]) == ["MIT"]
    assert text[found[0][0] :].startswith("Permission is hereby granted")


def test_an_identifier_line():
    assert licences_of([name for *_, name in licence_sentences("#!/bin/sh\n# SPDX-License-Identifier: GPL-2.0-only\nset -e\n")]) == ["GPL-2.0-only"]
