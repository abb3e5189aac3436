"""Tests for PII detection against reference regexes and term redaction against worked examples.

All addresses, numbers and names are synthetic test data.
"""

import random
import re
from hashlib import sha256
from math import log

import pytest

from feira.llm import queries
from feira.llm.sanitisation import (
    PATTERNS,
    compute_disclosure_risk,
    find_cooccurrences,
    find_mentions,
    sanitise,
    find_matching_texts,
)
from feira.operators import joins
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    read,
    table,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BACKGROUND_TEXTS = [
    f"write to or ask at room number {n % 3}{'.' * (n // 3)}" for n in range(2000)
]


def is_valid(kind, value):
    digits = [int(digit) for digit in re.sub("[^0-9]", "", value)]
    luhn = sum(sum(divmod(digit << i % 2, 10)) for i, digit in enumerate(digits[::-1]))
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def entities(content):
    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, content or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_cooccurrences(texts_df):
    matching_df = find_matching_texts(texts_df, PATTERNS)
    return find_cooccurrences(matching_df, find_mentions(matching_df, PATTERNS, 40))


def test_detected_entities_match_reference_patterns(spark):
    rng = random.Random(0)
    parts = [
        *"..@+-  _(a0😀\n",
        "a@b.c",
        "1.2.3.4",
        "255",
        "256",
        "007",
        "+1 555 010 0199",
    ]
    parts += ["4111 1111 1111 1111", "41111111111114", "0.0.0.", "x.y"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(4000)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4@a.b",
        "300.1.2.3.4",
        "1.2.3.4.5.6.7.8",
        "0" * 19,
        "0" * 20,
    ]
    rows = collect_sorted_by_id(sanitise(make_documents(spark, texts)))
    spans = [[span for span in row.spans if span.kind != "term"] for row in rows]
    assert spans == list(map(entities, texts))


@pytest.mark.parametrize("broadcast", [True, False])
def test_redacts_terms_by_disclosure_risk(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    cases = {
        "😀 write to Quillfeather at q@example.org or ask quillfeather": (
            "😀 write to  at [EMAIL] or ask "
        ),
        "ask Brindlé at 10.0.0.7, room 4417": "ask [PROPER_NOUN] at [IP], room [NUMBER]",
        "brindlé 4417": "brindlé 4417",
        "Oxmoor at o@example.org": "[PROPER_NOUN] at [EMAIL]",
        "ask oxmoor O@example.org": "ask [WORD] [EMAIL]",
        "o@example.org or Oxmoor": "[EMAIL] or [PROPER_NOUN]",
        "write to Oxmoor": "write to Oxmoor",
        "+4111 1111 1111 14 or": "[PHONE] or",
    }
    cases |= {f"{'at ' * (n % 2)}{n}: Vexley v@example.org": None for n in range(30)}
    cases["ask Vexley"] = "ask "
    docs = support.with_conflicting_columns(
        make_documents(spark, [*cases, *BACKGROUND_TEXTS])
    )
    rows = collect_sorted_by_id(sanitise(docs))
    for row, expected in zip(rows, [*cases.values(), *BACKGROUND_TEXTS], strict=True):
        assert expected in (None, row.sanitised)
    assert rows[0].spans == [("term", 11, 23), ("email", 27, 40), ("term", 48, 60)]
    assert rows[7].spans == [("phone", 0, 18), ("card", 1, 18)]
    support.assert_input_columns_preserved(rows, {"spans"})


def test_disclosure_risk_is_mutual_information_over_information_content(spark):
    other_texts = [f"other {n}" for n in range(98)]
    texts_df = make_documents(
        spark, [*["rare a@b.c"] * 50, *["rare"] * 3, *other_texts * 2]
    ).select("text")
    rows = compute_disclosure_risk(
        texts_df, compute_cooccurrences(texts_df), 3
    ).collect()
    assert rows == [
        ("email:a@b.c", "rare", 1, pytest.approx(log(0.5 / 0.01) / -log(0.01)))
    ]


def test_counts_overlapping_texts_separately_and_exact_duplicates_once(spark):
    filler = " write to or ask at room number" * 2
    emails = [
        f"{BACKGROUND_TEXTS[n]}{filler} Quillfeather q@example.org{filler}"
        for n in range(50)
    ]
    rows = collect_sorted_by_id(
        sanitise(
            make_documents(
                spark, [*emails, *["ask Quillfeather"] * 300, *BACKGROUND_TEXTS]
            )
        )
    )
    masked = [
        email.replace("Quillfeather q@example.org", " [EMAIL]") for email in emails
    ]
    assert [row.sanitised for row in rows] == [
        *masked,
        *["ask "] * 300,
        *BACKGROUND_TEXTS,
    ]


def test_disclosure_risk_matches_brute_force_over_distinct_texts(spark):
    rng = random.Random(0)
    word_lists = [[f"w{rng.randrange(150)}" for _ in range(30)] for _ in range(60)]
    ips = [f"10.0.0.{n % 7}" if n < 30 else "" for n in range(60)]
    contents = [
        " ".join([*words, ip]) for words, ip in zip(word_lists, ips, strict=True)
    ]
    duplicated = [content for content in contents for _ in range(rng.randint(1, 7))]
    texts_df = make_documents(spark, duplicated).select("text")
    term_sets = [set(re.findall(r"\w+", content)) for content in contents]
    expected = {}
    for ip, terms in zip(ips[:30], term_sets):
        for term in terms:
            cooccurring_ips = [
                doc_ip for doc_ip, doc_terms in zip(ips, term_sets) if term in doc_terms
            ]
            posterior = cooccurring_ips.count(ip) / len(cooccurring_ips)
            prior = ips.count(ip) / 60
            expected[f"ip:{ip}", term] = log(posterior / prior) / -log(prior)
    rows = compute_disclosure_risk(
        texts_df, compute_cooccurrences(texts_df), 1
    ).collect()
    assert {row[:2]: row.disclosure for row in rows} == pytest.approx(expected)


def test_disclosure_risk_is_zero_for_entity_in_every_text(spark):
    texts_df = make_documents(spark, ["ask a@b.c", "or a@b.c"]).select("text")
    assert {
        row.disclosure
        for row in compute_disclosure_risk(
            texts_df, compute_cooccurrences(texts_df), 3
        ).collect()
    } == {0}


def test_counts_cooccurring_terms_at_any_distance_from_entity(spark):
    filler = " write to or ask at room number" * 3
    cases = {}
    for n in range(3):
        cases[f"{n} Quillfeather{filler} jq@example.org"] = f"{n} {filler} [EMAIL]"
    for n in range(2):
        cases[f"{n} Chanceword{filler} jq@example.org"] = (
            f"{n} Chanceword{filler} [EMAIL]"
        )
    cases["Oxmoor o@example.org"] = " [EMAIL]"
    cases[f"Oxmoor{filler} o@example.org"] = f"{filler} [EMAIL]"
    rows = collect_sorted_by_id(
        sanitise(make_documents(spark, [*cases, *BACKGROUND_TEXTS]))
    )
    assert [row.sanitised for row in rows[: len(cases)]] == list(cases.values())
    assert not any(row.spans for row in rows[len(cases) :])


def test_address_list_does_not_produce_entity_term_cross_product(spark):
    addresses = " ".join(f"name{n}@example.org" for n in range(300))
    texts_df = make_documents(
        spark, [f"edition{n} {addresses}" for n in range(3)]
    ).select("text")
    assert compute_cooccurrences(texts_df).count() == 3 * 303


def test_redacts_protected_named_entities(spark):
    docs = make_documents(spark, ["ask ADA PELL-VOSS or Tinwhistle", *BACKGROUND_TEXTS])
    rows = collect_sorted_by_id(
        sanitise(docs, protected=["Ada Pell-Voss", "Ada", "umber"])
    )
    assert [row.sanitised for row in rows[:2]] == [
        "ask [NAME] or ",
        BACKGROUND_TEXTS[0],
    ]


def test_handles_edge_case_and_very_long_texts(spark):
    unchanged = [*EDGE_CASE_TEXTS, "7" * 200_000, "1 " * 100_000, "+1" + " " * 200_000]
    input_rows = [*enumerate([*unchanged, "a@b" + ".c" * 100_000, "a@b.c, " * 20_000])]
    rows = collect_sorted_by_id(
        sanitise(table(spark, [*input_rows, *[(None, "1.1.1.1")] * 2]))
    )
    masked = ["[EMAIL]", "[EMAIL], " * 20_000, "[IP]", "[IP]"]
    assert [row.sanitised for row in rows] == [*unchanged, *masked]
    assert all(row.spans == [] for row in rows[: len(unchanged)])


def test_handles_empty_table(spark):
    assert sanitise(make_documents(spark, [])).collect() == []


def test_report_matches_reference_patterns(spark, corpus):
    rows = collect_sorted_by_id(queries.personal_data(spark, corpus))
    for row, doc in zip(rows, read(corpus, "documents"), strict=True):
        entity_spans = entities(doc["text"])
        formatted_spans = [":".join(map(str, span)) for span in entity_spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in entity_spans) for kind in REFERENCE_PATTERNS
        )
        assert row.base_sha256 == sha256(",".join(formatted_spans).encode()).hexdigest()
        assert [
            span for span in row.spans.split(",") if span[:4] not in ("term", "")
        ] == formatted_spans
        assert entity_spans or not row.spans
    assert sum(row.n_terms for row in rows) > 0
