"""All credentials in these tests are fake."""

import random
import re
from hashlib import sha256

from foliomart.llm.queries import secret_spans
from foliomart.llm.secrets import find_secrets, redact_secrets
from tests.llm.texts import index_by_id, documents, generate_text

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
HIGH_ENTROPY_TOKEN = "mAdE7uP/x9QzT2kLw8RbV4nY"


def find_high_confidence_spans(text: str) -> list[str]:
    keywords = "password|passwd|secret|token|api_?key"
    rules = (
        (
            "assign",
            f"""(?ai)({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    )
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, regex, group, min_length) in enumerate(rules)
        for match in re.finditer(regex, text)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_high_confidence_spans_match_reference_regexes(spark, sample_texts, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        " ",
        "=",
        ":",
        '"',
        "abc",
        "0a1b" * 3,
        FAKE_ACCESS_KEY,
        "😀",
        "\n",
    ]
    texts = [
        None,
        "",
        generate_text(1, 100_000) + " passwd=abcdef",
        *sample_texts.values(),
    ]
    texts += ["".join(rng.choices(fragments, k=20)) for _ in range(2000)]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    result = index_by_id(secret_spans(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        row = result[doc_id]
        spans = find_high_confidence_spans(text or "")
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(spans) <= set(row.spans.split(","))


def test_low_confidence_matches_require_complementary_match_in_scope(spark):
    expected = {
        f"see {HIGH_ENTROPY_TOKEN}": [],
        "user = sam and host = db.example.org": [],
        f"{FAKE_ACCESS_KEY} {HIGH_ENTROPY_TOKEN}": ["access", "random"],
        f"{FAKE_ACCESS_KEY}\n\n{HIGH_ENTROPY_TOKEN}": ["access"],
        f"{HIGH_ENTROPY_TOKEN}\n[other]\n{FAKE_ACCESS_KEY}": ["access"],
        f"{FAKE_ACCESS_KEY} {generate_text(1, 80)} {HIGH_ENTROPY_TOKEN}": ["access"],
        "login: sam\npwd: abc": ["user", "pass"],
        "password=abcdefg server=db:5432": ["assign", "endpoint"],
        "postgres://sam:abc@db.example.org/x": ["endpoint", "userinfo"],
        f"https://example.org/watch {HIGH_ENTROPY_TOKEN}": [],
    }
    result = index_by_id(
        find_secrets(documents(spark, enumerate(expected)).selectExpr("*", "1 secrets"))
    )
    assert {
        row.text: [span.kind for span in row.secrets] for row in result.values()
    } == expected


def test_scans_long_minified_text_in_one_pass(spark):
    minified = (
        '{"host":"db"},' * 100_000 + '{"token":"abcdefg","mail":"sam@example.org"}'
    )
    (row,) = find_secrets(documents(spark, [(1, minified)]), reach=10).collect()
    matches = [(span.kind, minified[span.start : span.end]) for span in row.secrets]
    assert matches == [("endpoint", 'host":"db'), ("assign", 'token":"abcdefg')]


def test_redaction_removes_all_detected_secrets(spark):
    expected = {
        f"é token = {'ab12' * 10} end": "é [REDACTED] end",
        f"{FAKE_ACCESS_KEY} and {HIGH_ENTROPY_TOKEN}": "[REDACTED] and [REDACTED]",
        "clean": "clean",
        "": "",
        None: None,
    }
    docs = documents(spark, [(None, text) for text in expected] * 2).selectExpr(
        "text old", "text"
    )
    redacted = redact_secrets(docs)
    assert redacted.count() == 2 * len(expected)
    assert dict(redacted.collect()) == expected
    assert find_secrets(redacted).filter("size(secrets) > 0").isEmpty()
    assert redact_secrets(documents(spark, [])).isEmpty()
