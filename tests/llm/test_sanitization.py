"""Test PII detection against reference regexes, and disclosure risk against brute-force counts.

All addresses, numbers and diagnoses are synthetic.
"""

import hashlib
import math
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    assert_conflicting_columns_unchanged,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import records, settings
from tillhouse.llm import queries, stages
from tillhouse.llm.identifiers import find_identifiers
from tillhouse.llm.sanitization import SanitizationPolicy, find_risky_terms, sanitize
from tillhouse.llm.words import word_hashes
from tillhouse.sources.tables import read_table

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.+- (_é٣",
    "a",
    "b.c",
    "0",
    "25",
    "256",
    "1.2.",
    "0000000",
    "4111 1111 1111 1111",
]


def reference_find_identifiers(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = [int(c) for c in reversed(candidate) if c.isdigit()]
        luhn_sum = sum(
            sum(divmod(digit * (1 + n % 2), 10)) for n, digit in enumerate(digits)
        )
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    matches = [
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    ]
    return sorted(
        ((k, *m.span()) for k, m in matches if is_valid(k, m[0])), key=lambda s: s[1]
    )


@hypothesis_settings(max_examples=1_500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_identifiers_match_reference_regexes(text):
    assert find_identifiers(text) == reference_find_identifiers(text)


def test_detects_adjacent_email_addresses():
    for text in ("a@b.c_d@e.f", "a@b.c@d.e@f.g", "@b.c@d.e", "a@b@c.d"):
        assert find_identifiers(text) == reference_find_identifiers(text)


def test_long_partial_matches_do_not_cause_excessive_backtracking():
    text = "a" * 10**6 + "@ " + "1" * 10**6 + ".1.1.1 +1" + " " * 10**6 + "x@y.example"
    assert find_identifiers(text) == [("email", len(text) - 11, len(text))]


def test_term_risk_is_fraction_of_entity_information_disclosed(spark):
    rng = random.Random(1)
    terms = [f"w{chr(97 + n)}" for n in range(20)]
    entities = ["ague", "gout"]
    rows = [rng.sample(terms[: 6 + n % 15] + entities[: n % 3], 5) for n in range(150)]
    expected = {}
    for entity in entities:
        windows = [
            frozenset(row[max(row.index(entity) - 2, 0) : row.index(entity) + 3])
            - {*entities}
            for row in rows
            if entity in row
        ]
        information_content = math.log(len(rows) / len(windows))
        for term in terms:
            cooccurrences = [window for window in windows if term in window]
            if cooccurrences:
                risk = (
                    1
                    + math.log(len(cooccurrences) / sum(term in row for row in rows))
                    / information_content
                )
                expected[term] = max(expected.get(term, -math.inf), risk)
    texts = [" ".join(row) for row in rows]
    policy = SanitizationPolicy(generalize_at=-9, window=2, protected_words=entities)
    actual = dict(find_risky_terms(documents(spark, texts), policy).collect())
    hashes = word_hashes(list(expected)).view(np.int64).tolist()
    assert actual == pytest.approx(dict(zip(hashes, expected.values())))


def make_disclosure_corpus() -> list[str | None]:
    """Build a corpus whose terms have different disclosure risks.

    "Zorblax" always co-occurs with the email address and "Quellton" usually does. "Fluke" appears
    only in duplicates of one document.
    """
    prefixes = "so to by on at up".split()
    texts = [f"{word} Zorblax of Quellton: zq@mail.example." for word in prefixes]
    texts += ["Quellton is far.", *["Fluke 10.1.2.3"] * 5, None, ""]
    return texts + [f"So to by on at up of {generate_text(n, 12)}" for n in range(150)]


def test_removes_or_generalizes_risky_terms_and_preserves_clean_documents(spark):
    texts = make_disclosure_corpus()
    rows = records(
        sanitize(with_conflicting_columns(documents(spark, texts))).orderBy("doc_id")
    )
    masked = [row["sanitized"]["text"] for row in rows]
    assert masked[0] == "so  of [term]: [email]."
    assert [tuple(span.values())[:3] for span in rows[0]["sanitized"]["spans"]] == [
        ("term", 3, 10),
        ("term", 14, 22),
        ("email", 24, 39),
    ]
    assert masked[6:8] == ["Quellton is far.", " [ip]"]
    assert masked[12:] == texts[12:]
    assert_conflicting_columns_unchanged(rows)


@pytest.mark.parametrize("copies", [1, 2, 40])
def test_removes_name_occurring_only_with_email_regardless_of_frequency(spark, copies):
    # The name and email address are synthetic.
    texts = ["Write to Vexmoor at vx@mail.example"] * copies
    clean_texts = [f"Write to us at {generate_text(n, 12)}" for n in range(60)]
    rows = records(sanitize(documents(spark, texts + clean_texts)).orderBy("doc_id"))
    assert [row["sanitized"]["text"] for row in rows] == [
        "Write to  at [email]"
    ] * copies + clean_texts


def test_generalizes_to_nearest_safe_ancestor_in_all_documents_without_broadcast(spark):
    policy = SanitizationPolicy(
        taxonomy={"quellton": "zorblax", "zorblax": "town"}, everywhere=True
    )
    texts = make_disclosure_corpus()
    with settings(spark, NO_BROADCAST_CONF):
        rows = records(sanitize(documents(spark, texts, [None] * len(texts)), policy))
    masked = [row["sanitized"]["text"] for row in rows]
    assert len(masked) == len(texts)
    assert {"so  of town: [email].", "town is far."} < set(masked)


@pytest.mark.parametrize("everywhere", [False, True])
def test_masking_matches_with_and_without_broadcast(spark, everywhere):
    docs = documents(spark, make_disclosure_corpus())
    policy = SanitizationPolicy(everywhere=everywhere)
    broadcast_rows = records(sanitize(docs, policy).orderBy("doc_id"))
    with settings(spark, NO_BROADCAST_CONF):
        assert records(sanitize(docs, policy).orderBy("doc_id")) == broadcast_rows


def test_reports_overlapping_spans_and_masks_end_of_long_text(spark):
    long_text = generate_text(0, 200_000)
    texts = ["1.2.3.4@h.example +1 (555) 010-9999", f"{long_text} 4111-1111-1111-1111"]
    result_df = (
        sanitize(documents(spark, texts)).orderBy("doc_id").select("sanitized.*")
    )
    first, second = records(result_df)
    assert [span["kind"] for span in first["spans"]] == ["email", "ip", "phone"]
    # The ten words before the card number occur in no other document, so they fully disclose it.
    expected_prefix = re.sub(
        rf"(?i)\b({'|'.join(split_words(long_text)[-10:])})\b", "", long_text
    )
    assert (first["text"], second["text"]) == (
        "[email] [phone]",
        f"{expected_prefix} [card]",
    )
    assert sanitize(documents(spark, [])).isEmpty()


def test_query_hashes_identifier_spans_for_each_sample_document(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    rows = records(queries.personal_data(spark, data_dir).join(docs, "doc_id"))
    assert len(rows) == docs.count()
    for row in rows:
        spans = [
            ":".join(map(str, span))
            for span in reference_find_identifiers(row["text"] or "")
        ]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert [
            s for s in row["spans"].split(",") if s and not s.startswith("term")
        ] == spans
        assert all(
            row[f"n_{k}"] == sum(s.startswith(k) for s in spans) for k in PATTERNS
        )


def test_builtin_jobs_mask_risky_terms_in_text_without_identifiers(spark, tmp_path):
    docs = documents(spark, make_disclosure_corpus())
    work_dir = str(tmp_path)
    docs.write.parquet(f"{work_dir}/documents.parquet")
    query_rows = records(queries.personal_data(spark, work_dir).orderBy("doc_id"))
    assert (query_rows[6]["spans"], query_rows[6]["masked_text"]) == (
        "term:0:8",
        "[term] is far.",
    )
    assert not any(row["spans"] for row in query_rows[12:])
    stage_rows = records(
        stages.mask_personal_data(spark, docs, work_dir).orderBy("doc_id")
    )
    assert stage_rows[6]["text"] == "[term] is far."
