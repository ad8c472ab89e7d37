"""Test base PII spans against a reference implementation, and additional spans on injected PII.

All names, addresses, numbers and credentials in this module are synthetic.
"""

import hashlib
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import reports
from footfall.llm.pii import find_personal_data, redact
from footfall.llm.pii_candidates import BASE_KINDS, find_candidates
from tests.llm.corpora import (
    TextGenerator,
    documents,
    read_sample_table,
    with_edge_case_rows,
)

FRAGMENTS = [
    *"@..-_ +()a1é",
    "@b.c",
    "255",
    "256",
    "007",
    "1.2.3",
    "+1 ",
    "4111 1111 1111 1111",
]
REDACTION_CASES = {
    "write to jo.doe@example.org now": "write to [email] now",
    "paid with 4111-1111-1111-1111 from 10.0.0.7": "paid with [card] from [ip]",
    "call +1 (202) 555-0143 or (202) 555-0178": "call [phone] or [phone]",
    "contact jo [at] example [dot] org": "contact [email]",
    'with password = "k3Jx9Qw77aB" set': 'with password = "[secret]" set',
    "ssn 123-45-6789": "ssn [national_id]",
    "iban DE89 3704 0044 0532 0130 00": "iban [iban]",
    "asked Mary Smith who lives at 12 Maple Street": "asked [name] who lives at [address]",
    "born on 1984-02-29": "born on [birth_date]",
}
NON_PII_TEXTS = [
    "order 4111111111111112",
    "version 300.1.2.3",
    "published 2021-03-04 at 12:30:45",
    "flew to New York on Bafo Cedi",
    "password: required",
]


def passes_luhn_check(digits):
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0


def find_reference_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, _: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 14 <= len(digits) <= 19 and passes_luhn_check(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda _, digits: 10 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1_000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_base_spans_match_reference(text):
    actual = [span[:3] for span in find_candidates(pa.array([text]))[0] if span.base]
    assert sorted(actual) == sorted(find_reference_spans(text))


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "Ab ", "a@", "+1", "a:"])
def test_scans_long_repetitive_text_in_linear_time(unit):
    text = unit * 300_000 + " x jo@example.org 10.0.0.7 Mary Smith jo[at]example.org"
    spans = find_candidates(pa.array([text]))[0]
    assert [span.value for span in spans if span.base] == ["jo@example.org", "10.0.0.7"]


def test_redacts_injected_pii_without_false_positives(spark):
    generator = TextGenerator(9)
    cases = [*REDACTION_CASES.items(), *zip(NON_PII_TEXTS, NON_PII_TEXTS)] * 8
    templates = [f"🙂 {generator.words(12)} {{}} {generator.words(12)}" for _ in cases]
    rows = with_edge_case_rows(
        template.format(text) for template, (text, _) in zip(templates, cases)
    )
    docs_df = documents(spark, rows)
    pii_df = find_personal_data(docs_df)
    assert Counter(row.doc_id for row in pii_df.collect()) == Counter(
        doc_id for doc_id, _ in rows
    )
    joined_df = docs_df.join(pii_df, "doc_id")
    redacted = dict(
        joined_df.select("doc_id", redact(joined_df.text, joined_df.spans)).collect()
    )
    expected = [template.format(text) for template, (_, text) in zip(templates, cases)]
    assert [redacted[doc_id] for doc_id in range(len(cases))] == expected
    assert (
        pii_df.filter("doc_id IS NULL OR doc_id < 0")
        .filter("size(spans) > 0")
        .isEmpty()
    )


@pytest.mark.parametrize("rows", [[], [(1, "nothing to find")]])
def test_handles_corpus_without_candidates(spark, rows):
    assert find_personal_data(documents(spark, rows)).collect() == [
        (i, []) for i, _ in rows
    ]


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_sample_table(sample_dir, "documents")
    }
    rows = reports.personal_data(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        base_spans = find_reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in base_spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in base_spans) for kind in BASE_KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        secrets = re.finditer(
            r'(?<=token = ")\w+|(?<=password=)\w+|AKIA\w{16}', texts[row.doc_id]
        )
        serialized_spans += [
            f"secret:{match.start()}:{match.end()}" for match in secrets
        ]
        assert sorted(filter(None, row.spans.split(","))) == sorted(serialized_spans)


def test_detects_rare_pii_types_when_candidates_far_exceed_training_sample(spark):
    texts = [
        "ssn 123-45-6789",
        "iban DE89 3704 0044 0532 0130 00",
        *["on Bafo Cedi"] * 5_000,
    ]
    pii_df = find_personal_data(documents(spark, enumerate(texts)), sample_spans=20)
    kinds = pii_df.filter("size(spans) > 0").select("doc_id", "spans.kind").collect()
    assert dict(kinds) == {0: ["national_id"], 1: ["iban"]}
