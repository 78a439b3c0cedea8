"""Personal data found by form and by context.  All identifiers are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from txnwatch.llm import personal_data

NOTE = "write to jo.doe+x@mail.example.com or 10.20.30.40, card 4111 1111 1111 1111, call +1 (555) 010-2030."


def found(text: str) -> list[tuple[str, str]]:
    return [(personal_data.KINDS[kind], text[start:end]) for start, kind, end in personal_data.spans_by_form(text)]


def test_forms():
    assert found(NOTE) == [
        ("email", "jo.doe+x@mail.example.com"), ("ip", "10.20.30.40"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-2030"),
    ]
    assert found("a@b 300.1.1.1 4111 1111 1111 1112 +12 @x.y é@b.c x@@b.c") == []
    assert found("a@b.c_d@e.f") == [("email", "a@b.c"), ("email", "_d@e.f")]
    assert found("é" * 5 + "1.2.3.4.5.6.7.8") == [("ip", "1.2.3.4"), ("ip", "5.6.7.8")]
    assert found("9" * 100_000 + "a" * 100_000) == []


def test_a_seeded_label_finds_values_of_unknown_form(spark):
    seeds = [f'token = "{"0123456789abcdef"[i:]}{"fedcba9876543210"}{i:016d}"' for i in range(6)]
    texts = [*seeds, 'token = "Zebra-77-Walks"', "later Zebra-77-Walks again", "room = B2-1234567", None, "", NOTE, NOTE]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    rows = {r.doc_id: r for r in personal_data.personal_data_spans(docs).collect()}
    assert len(rows) == len(texts)
    assert [(s.start, s.end) for s in rows[6].all_spans] == [(9, 23)]
    assert [(s.start, s.end) for s in rows[7].all_spans] == [(6, 20)]
    assert rows[8].all_spans == [] == rows[9].all_spans
    assert len(rows[11].spans) == len(rows[12].spans) == 4
    clean = {r.doc_id: r for r in personal_data.with_redacted_text(docs).collect()}
    assert clean[7].text == "later [IDENTIFIER] again" and clean[8].text == texts[8] and clean[9].text is None
    assert clean[12].text == "write to [EMAIL] or [IP], card [CARD], call [PHONE]." and clean[12].spans == 1
    assert personal_data.personal_data_spans(docs.limit(0)).count() == 0


def test_forms_teach_the_labels_before_them(spark):
    texts = [f"phone: +1 555 010 {i:04d}" for i in range(6)] + ["phone: 5550173322", "room: 5550173399"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.all_spans for r in personal_data.personal_data_spans(docs).collect()}
    assert [[(personal_data.KINDS[s.kind], s.start, s.end) for s in rows[i]] for i in (0, 6, 7)] == [
        [("phone", 7, 22)], [("identifier", 7, 17)], [],
    ]


def test_a_labelled_value_is_taken_whole(spark):
    long = "aB+/" * 75 + "x1=="
    cases = {
        f"secret = {long} end": long, "password: hunter.": "hunter", 'passwd="correct horse" x': "correct horse",
        "db?user=jo&password=abc&x=1": "abc", "api_key = a1b2c3d4e5.f6g7h8i9j0": "a1b2c3d4e5.f6g7h8i9j0",
        "note: hunter came": None, "time 12:30 and a: b": None,
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    for row in personal_data.personal_data_spans(docs).collect():
        text, want = list(cases.items())[row.doc_id]
        assert [text[s.start : s.end] for s in row.all_spans] == ([want] if want else []), text


def test_trust_reaches_the_end_of_a_chain_of_labels(spark):
    texts = [f"password: value-{i:04d}" for i in range(14)]
    for step, name in enumerate("abcdefgh"):  # each label adds five values to those of the labels before
        texts += [f"{name}: value-{i:04d}" for i in range(5 * step, 5 * step + 19)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert personal_data.personal_data_spans(docs).filter("size(all_spans) = 0").count() == 0


def plain_spans(text: str) -> list[str]:
    """All matches of the four forms by one plain pattern each, in order."""

    def luhn(digits: str) -> bool:
        twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
        return (sum(twice) + sum(map(int, digits[-1::-2]))) % 10 == 0

    digits = lambda found: re.sub("[^0-9]", "", found)
    forms = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    found = [(m.start(), at, f"{kind}:{m.start()}:{m.end()}") for at, (kind, (form, good)) in enumerate(forms.items())
             for m in re.finditer(form, text) if good(m[0])]
    return [span for _, _, span in sorted(found)]


def test_stored_documents_have_the_spans_of_plain_patterns(spark, scratch_dir):
    rng = random.Random(4)
    parts = ["a@b.c", "x.y%z@mail-1.org", "@", ".", " ", "-", "+", "+49 (30) 1234567", "10.0.0.1", "256.1.2.3", "4111111111111111", "7", "é", "🙂"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(25))) for _ in range(300)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    rows = personal_data.document_personal_data(spark, scratch_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = plain_spans(texts[row.doc_id] or "")
        assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), texts[row.doc_id]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s.startswith(k) for s in want) for k in ("email", "ip", "card", "phone")]
        assert set(want) <= set(row.spans.split(",")) | {""}


def test_redaction_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, NOTE, "a", 2, "b"), (2, None, "c", 3, "d")], "doc_id long, text string, text_key string, found_spans int, row string")
    clean = sorted(personal_data.with_redacted_text(docs).collect())
    assert [tuple(r)[2:] for r in clean] == [("a", 2, "b"), ("c", 3, "d")] and "[EMAIL]" in clean[0].text
