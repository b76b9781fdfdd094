"""Tests for PII detection and redaction. All addresses and numbers in this file are synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import col

from tests.llm.conftest import EDGE_CASE_TEXTS
from tickertone.llm import pii


def luhn(match):
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", match))]
    return (
        12 <= len(digits) <= 19
        and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(re.findall("[0-9]", match)) <= 15,
    ),
}


def reference_report(text):
    spans = sorted(
        (match.start(), priority, kind, match.end())
        for priority, (kind, (pattern, validate)) in enumerate(REFERENCE_RULES.items())
        if text and (kind != "email" or "@" in text)
        for match in re.finditer(pattern, text)
        if validate(match[0])
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = [sum(span[2] == kind for span in spans) for kind in REFERENCE_RULES]
    return (*counts, hashlib.sha256(serialized_spans.encode()).hexdigest())


def run_pii_detection(spark, texts):
    df = spark.createDataFrame(
        [(text, "x", "y") for text in texts],
        "text string, pii_spans string, `a.b` string",
    )
    result = pii.with_pii_redaction(df.coalesce(1))
    assert result.columns == ["text", "pii_spans", "a.b", "redacted_text"]
    return result.collect()


def test_report_matches_regex_reference(spark, corpus_folder, given_documents):
    rng = random.Random(0)
    parts = [*"@@...-- +_(a9🙂\n", "x.y", "0", "255", "256", "0007", "1.2", "10.0.0"]
    parts += ["4111", "4111111111111111", "+49 30"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(3_000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "+123456789012345",
        "+1234567890123456",
        "1.2.3.4 , " * 700,
    ]
    rows = [*given_documents, *enumerate(texts, 10_000)]
    report = pii.report_personal_data(spark, corpus_folder(rows))
    assert {row[0]: row[1:6] for row in report.collect()} == {
        doc_id: reference_report(text) for doc_id, text in rows
    }


def test_redaction_uses_checksums_and_context(spark):
    cases = {
        "🙂 mail a.b@example.org.": "🙂 mail <EMAIL>.",
        "﻿10.0.0.1﻿ and 10.0.0.256": "﻿<IP>﻿ and 10.0.0.256",
        "4111 1111 1111 1111, not 4111 1111 1111 1112": "<CARD>, not 4111 1111 1111 1112",
        "4111111111111111 5500005555555559": "<PAN> <PAN>",
        "order 4111111111111111 5500005555555559": "order 4111111111111111 <PAN>",
        "GB82 WEST 1234 5698 7654 32; GB82WEST12345698765433": "<IBAN>; GB82WEST12345698765433",
        "SSN: 078-05-1120, or 666-05-1120": "SSN: <SSN>, or 666-05-1120",
        "part 078-05-1120": "part 078-05-1120",
        "(202) 555-0143 is my phone": "<LOCALPHONE> is my phone",
        "(202) 555-0143": "(202) 555-0143",
        "+1 (202) 555-0143 or 10.0.0.1@example.org": "<PHONE> or <EMAIL>",
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    assert {
        row.text: row.redacted_text for row in run_pii_detection(spark, cases)
    } == cases


def test_context_words_adjust_score(spark):
    rows = run_pii_detection(
        spark,
        [
            "1.2.3.4",
            "server 1.2.3.4",
            "version 1.2.3.4",
            "server" + " far" * 20 + " 1.2.3.4",
        ]
        * 2,
    )
    assert [row.pii_spans[0].score for row in rows] == [0.7, 1.0, 0.5, 0.7] * 2


def test_long_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [
        "7" * 300_000,
        "1-" * 200_000,
        "a" * 500_000 + " @",
        "x@" + "a." * 100_000 + "b",
        "é 1.2.3.4 " * 20_000,
    ]
    assert [row.redacted_text for row in run_pii_detection(spark, texts)] == [
        *texts[:3],
        "<EMAIL>",
        "é <IP> " * 20_000,
    ]


def test_query_plan_has_no_python_udf_or_shuffle(spark, corpus_folder, capsys):
    report = pii.report_personal_data(spark, corpus_folder())
    report.filter(col("doc_id") > 0).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    assert report.collect() == []


def test_iban_span_excludes_trailing_uppercase_words_and_amounts(spark):
    # Example account numbers in synthetic texts.
    ibans = [
        "BE68 5390 0754 7034",
        "AT61 1904 3002 3457 3201",
        "PL61 1090 1014 0000 0712 1981 2874",
    ]
    ibans += [
        "ES91 2100 0418 4502 0005 1332",
        "DE89 3704 0044 0532 0130 00",
        "BE68539007547034",
    ]
    cases = {
        f"pay {iban}{suffix}": f"pay <IBAN>{suffix}"
        for iban in ibans
        for suffix in (" BIC X", " ASAP", " EUR 5", ".")
    }
    documents = spark.createDataFrame(
        [(text,) for text in [*cases, f"{ibans[0]} 2500 euros"]], "text string"
    )
    *rows, amount_row = pii.with_pii_redaction(documents.coalesce(1)).collect()
    assert {row.text: row.redacted_text for row in rows} == cases
    assert [
        (span.start, span.end) for span in amount_row.pii_spans if span.kind == "iban"
    ] == [(0, len(ibans[0]))]
