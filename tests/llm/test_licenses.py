"""License statements in short texts."""

from __future__ import annotations

from re import _parser

from txnwatch.llm import licenses


def test_labels_places_and_suppression(spark):
    cases = {
        None: (0, 0, None, None, "", ""),
        "": (0, 0, None, None, "", ""),
        "Licensed under the Apache License, Version 2.0.": (8, 0, None, None, "", "apache-2.0"),
        "the Apache\nLicense": (3, 0, None, None, "", "apache"),
        "All rights reserved. ALL RIGHTS RESERVED": (6, 2, 0, 3, "reserved", "reserved"),
        "see CC-BY and cc_by, not cc: nor by": (10, 2, 1, 4, "cc-by", "cc-by"),
        "GNU General Public License v3 or the MIT license": (9, 1, 1, 1, "gpl", "gpl,gpl-3.0,mit"),
        "a commit to mitigate licensed éclairs": (6, 0, None, None, "", ""),
    }
    docs = spark.createDataFrame([(i, t, "?") for i, t in enumerate(cases)], "doc_id long, text string, labels string")
    for row in licenses.license_scan(docs).collect():
        text, want = list(cases.items())[row.doc_id]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels, row.labels) == want, text
        assert (row.score > 0) == bool(row.labels) and 0 <= row.score <= 1
    assert licenses.license_scan(docs.limit(0)).count() == 0


def test_every_rule_holds_its_keyword():
    assert len(licenses.RULES) > 200
    for rule in licenses.RULES:
        assert rule.keyword in rule.pattern.pattern.replace("licen[cs]e", "license licence").replace("s?", "s"), rule


def _forms(parsed) -> list[str]:
    """Texts a parsed pattern accepts: every branch and letter choice, each repeat at its least and once or twice more."""
    texts = [""]
    for kind, value in parsed:
        match str(kind):
            case "LITERAL":
                parts = [chr(value)]
            case "ANY":
                parts = [" "]
            case "IN":
                parts = [chr(letter if isinstance(letter, int) else letter[0]) for _, letter in value]
            case "BRANCH":
                parts = [form for branch in value[1] for form in _forms(branch)]
            case "SUBPATTERN":
                parts = _forms(value[3])
            case "MAX_REPEAT":
                least, most, inner = value
                parts = [form * n for form in _forms(inner) for n in range(least, min(most, least + 2) + 1)]
            case "ASSERT_NOT":
                parts = [""]
            case _:
                raise ValueError(kind)
        texts = [text + part for text in texts for part in parts]
    return texts


def test_every_accepted_form_holds_the_keyword():
    for rule in licenses.RULES:
        for form in _forms(_parser.parse(rule.pattern.pattern)):
            assert rule.keyword in form.split(), (rule, form)


def test_names_joined_to_their_version():
    cases = {"GPL3": "gpl-3.0", "GPL2": "gpl-2.0", "LGPL3": "lgpl-3.0", "LGPL2.1": "lgpl-2.1", "AGPL3": "agpl-3.0", "GPLv 3": "gpl-3.0"}
    for text, label in cases.items():
        assert licenses._scan_text(text.lower())[5] == label, text
