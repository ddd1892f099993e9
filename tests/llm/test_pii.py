"""All addresses, numbers, names and credentials in these tests are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rekindle.llm.identifiers import DETECTORS, build_phrase_detector
from rekindle.llm.pii import RedactionPolicy, find_revealing_terms, sanitise
from rekindle.llm.queries import personal_data_report, read_table
from tests.llm.support import (
    assert_no_python_udfs,
    add_conflicting_columns,
    generate_text,
    collect_sorted_tuples,
)


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def is_card(match):
    luhn_sum = sum(
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(extract_digits(match)))
    )
    return 13 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    "😀é a@b.example_c@d.example.+e@f a@@b.example x@y@z.example",
    "1.2.3.4.5.6.7.8 256.1.1.1.1 0000000000255.0.0.01 99999999999999.1.1.1 1.2.3",
    "4111 1111-1111 1111, 4111111111111112, 1 4111111111111111, 4111  1111 1111 1111",
    "+1 (202) 555-0100. +1 555 +4111111111111111 +10.20.30.40.50",
    "4111111111111111 5500-0000-0000-0004 9-4111111111111111 +1 202 555 0143 1 22 333.4 +44 20 7946 0958. 10.20.30.40",
    "1 " * 50_000,
    "é a@b.example 192.0.2.1, " * 5000,
]


def reference_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def reference_embedded_spans(text):
    """Yield the spans of card and phone numbers embedded in longer numeric sequences."""
    for run in re.finditer(REFERENCE_PATTERNS["card"][0], text):
        for part in re.finditer("[^ ]+", run[0]):
            if part[0] != run[0] and is_card(part[0]):
                yield f"joined_card:{run.start() + part.start()}:{run.start() + part.end()}"
    for run in re.finditer(REFERENCE_PATTERNS["phone"][0], text):
        ends = [number.end() for number in re.finditer("[0-9]([.-]?[0-9])*", run[0])]
        valid_ends = [
            end for end in ends if 9 <= len(extract_digits(run[0][:end])) <= 15
        ]
        if valid_ends and len(extract_digits(run[0])) > 15:
            yield f"joined_phone:{run.start()}:{run.start() + max(valid_ends)}"


@pytest.fixture(scope="module")
def corpus():
    """Texts where 'Quillon' mostly co-occurs with one email, 'write' is common and 'copied' is only in duplicates."""
    mentions = [
        f"{generate_text(seed, 12)} Quillon write zq@mail.example {generate_text(-seed, 12)}"
        for seed in range(1, 7)
    ]
    background = [f"write {generate_text(seed, 60)} quite" for seed in range(10, 60)]
    return [
        *mentions,
        "Ask QUILLON about it.",
        *["a copied line by zz@post.test"] * 20,
        *background,
    ]


def test_report_matches_reference_patterns(spark, docs, sample_documents, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *(row["text"] for row in sample_documents)]
    docs(*texts).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = personal_data_report(spark, str(tmp_path))
    assert_no_python_udfs(report_df)
    for row, text in zip(sorted(report_df.collect()), texts, strict=True):
        spans, embedded_spans = reference_spans(text), list(
            reference_embedded_spans(text or "")
        )
        secret_spans = [
            f"secret:{m.start(1)}:{m.end(1)}"
            for m in re.finditer('"([0-9a-fA-F]{40})"', text or "")
        ]
        actual = [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("term")
        ]
        assert actual == spans + embedded_spans + secret_spans
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_PATTERNS
        ]


def test_disclosure_is_pmi_divided_by_entity_information_content(docs, corpus):
    terms = {row.term: row for row in find_revealing_terms(docs(*corpus)).collect()}
    prior = 6 * 16 / sum("@" not in word for text in corpus for word in text.split())
    assert terms["quillon"].disclosure == pytest.approx(
        math.log(6 / 7 / prior) / -math.log(prior)
    )
    assert set(terms) == {"quillon"}


def reference_disclosures(texts, policy):
    """Return each term's maximum disclosure, assuming single-spaced words and no identifiers other than emails."""
    term_counts = Counter()
    context_counts = Counter()
    max_disclosures = {}
    for words in map(str.split, texts):
        term_counts.update(
            form for word in words if "@" not in word for form in (word, f"{word[0]}*")
        )
        boundaries = [
            -1,
            *(index for index, word in enumerate(words) if "@" in word),
            len(words),
        ]
        for prev_index, index, next_index in zip(
            boundaries, boundaries[1:], boundaries[2:]
        ):
            before, after = (
                words[prev_index + 1 : index][-policy.reach :],
                words[index + 1 : next_index][: policy.reach],
            )
            context_counts[words[index], tuple(before), tuple(after)] += 1
    for entity, num_contexts in Counter(
        entity for entity, *_ in context_counts
    ).items():
        prior = min(0.5, num_contexts * 2 * policy.reach / (term_counts.total() / 2))
        contexts = [
            (before + after, count)
            for (email, before, after), count in context_counts.items()
            if email == entity
        ]
        for term, total in term_counts.items():
            cooccurrences = [
                count
                for words, count in contexts
                if any(term in (word, f"{word[0]}*") for word in words)
            ]
            prior_weight = policy.coincidence ** max(0, len(cooccurrences) - 1)
            posterior = (1 - prior_weight) * len(cooccurrences) / (
                len(cooccurrences) + max(0, total - sum(cooccurrences))
            ) + prior_weight * prior
            max_disclosures[term] = max(
                max_disclosures.get(term, 0),
                math.log(posterior / prior) / -math.log(prior),
            )
    return max_disclosures


@pytest.mark.parametrize("coincidence", [0.0, 0.3])
def test_disclosures_match_reference(docs, coincidence):
    rng = random.Random(0)
    vocabulary = generate_text(0, 150).split()
    emails = [f"user{i}@mail.example" for i in range(5)]
    texts = [
        " ".join(rng.choices(vocabulary + emails * (i < 40), k=30)) for i in range(120)
    ]
    policy = RedactionPolicy(reach=3, max_disclosure=0.01, coincidence=coincidence)
    expected = {
        term: value
        for term, value in reference_disclosures(texts + texts[:9], policy).items()
        if value >= 0.01
    }
    actual = dict(
        find_revealing_terms(docs(*texts, *texts[:9]), policy)
        .select("term", "disclosure")
        .collect()
    )
    assert len(expected) > 20 and actual == pytest.approx(expected)


def test_masks_name_seen_twice_but_not_identifier_fragments(docs):
    ip_texts = [
        f"{generate_text(seed, 9)} 10.240.7.9 {generate_text(-seed, 9)}"
        for seed in range(1, 5)
    ]
    name_texts = [
        f"{generate_text(seed, 9)} Ysolde Varnhagen varnhagen@mail.example {generate_text(seed + 9, 9)}"
        for seed in (5, 6)
    ]
    clean_texts = [
        "The trip is 240 km long.",
        "Mail an example.",
        generate_text(20, 500),
    ]
    texts = [
        row.text
        for row in sorted(
            sanitise(docs(*ip_texts, *name_texts, *clean_texts)).collect()
        )
    ]
    assert (
        texts[:4] == [text.replace("10.240.7.9", "[IP]") for text in ip_texts]
        and texts[6:] == clean_texts
    )
    assert texts[4:6] == [
        f"{generate_text(seed, 9)} y* v* [EMAIL] {generate_text(seed + 9, 9)}"
        for seed in (5, 6)
    ]


def test_redacts_secrets_without_false_positives(docs):
    secret_by_template = {
        'token = "{}" and more': "0123456789abcdef" * 2,
        "export DB_PASSWORD={}; run": "hunter2-hunter2",
        '{{"apiKey": "{}", "page": 12345678}}': "made-up-and-long-enough",
        "a digest of '{}'": "F" * 40,
        "sign in as {} today": "AKIA" + "X" * 16,
        "Bearer {}": "eyJ" + ".".join(["madeupmadeup"] * 3),
        "my key:\n{}\nthanks": "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
    }
    clean_texts = [
        "password: required",
        "a token of 12345678 thanks",
        "total = 123456789",
        "token=" + " " * 100_000,
    ]
    texts = [
        row.text
        for row in sorted(
            sanitise(
                docs(*map(str.format, *zip(*secret_by_template.items())), *clean_texts)
            ).collect()
        )
    ]
    assert (
        texts
        == [template.format("[SECRET]") for template in secret_by_template]
        + clean_texts
    )


def test_redacts_all_sample_secrets_with_low_false_positive_rate(spark, data_root):
    documents_df = read_table(spark, f"{data_root}/sf0.01", "documents")
    before, after = (
        dict(df.select("doc_id", "text").collect())
        for df in (documents_df, sanitise(documents_df))
    )
    secret_pattern = re.compile("[0-9a-fA-F]{40}")
    assert any(map(secret_pattern.search, before.values())) and not any(
        map(secret_pattern.search, after.values())
    )
    changed = [
        after[doc_id] != text
        for doc_id, text in before.items()
        if not re.search("[0-9]", text)
    ]
    assert sum(changed) < 0.005 * len(changed)


def test_generalises_every_occurrence_of_revealing_term(docs, corpus, no_broadcasts):
    texts = [row.text for row in sorted(sanitise(docs(*corpus)).collect())]
    assert texts[0] == corpus[0].replace("Quillon", "q*").replace(
        "zq@mail.example", "[EMAIL]"
    )
    assert (
        texts[6:8] == ["Ask q* about it.", "a copied line by [EMAIL]"]
        and texts[27:] == corpus[27:]
    )


def test_redacts_term_when_generalisation_is_equally_revealing(docs):
    medical_texts = [
        f"{generate_text(seed, 5)} Grey Pox: {'zorbex' if seed % 2 else 'zorbin'}"
        for seed in range(6)
    ]
    policy = RedactionPolicy(
        [*DETECTORS, build_phrase_detector("illness", ["grey", "grey pox"])],
        broaden=lambda term: F.when(term.startswith("zorb"), "pox remedy"),
    )
    texts = [
        row.text
        for row in sorted(
            sanitise(docs(*medical_texts, generate_text(9, 2000)), policy).collect()
        )
    ]
    assert texts[:6] == [
        f"{generate_text(seed, 5)} [ILLNESS]: [REDACTED]" for seed in range(6)
    ]


def test_preserves_columns_for_edge_case_rows(docs):
    long_word = "a" * 1_000_000
    cases = [
        (None, "\ufeff😀 192.0.2.1\ufeffé", "\ufeff😀 [IP]\ufeffé"),
        (1, "+10.20.30.40.50 or a@b.example", "[PHONE] or [EMAIL]"),
        (1, "+10.20.30.40.50 or a@b.example", "[PHONE] or [EMAIL]"),
        (2, None, None),
        (3, "", ""),
        (4, f"{long_word} @ 4111111111111111", f"{long_word} @ [CARD]"),
    ]
    df = add_conflicting_columns(
        docs(*(row[:2] for row in cases)),
        "spans",
        "hits",
        "row_key",
        "term",
        "word",
        "before",
    )
    df = df.withColumn("n_chars", F.lit(-1))
    sanitised_df = sanitise(df)
    assert sanitised_df.dtypes == df.dtypes
    expected = [
        (doc_id, new, -1 if new == old else len(new), "mine")
        for doc_id, old, new in cases
    ]
    assert collect_sorted_tuples(
        sanitised_df.select("doc_id", "text", "n_chars", "spans")
    ) == sorted(expected, key=repr)


def test_empty_input_returns_no_rows(docs):
    assert sanitise(docs()).collect() == []


def test_redacts_adjacent_identifiers(docs):
    expected = {
        "a 4111111111111111 5500000000000004 b": "a [CARD] [CARD] b",
        "room 12 4111-1111-1111-1111.": "room 12 [CARD].",
        "10.0.0.17 4111111111111111": "[IP] [CARD]",
        "+1 (202) 555-0143 192.168.10.204 c": "[PHONE] [IP] c",
        "+1 (202) 555-0144 5500000000000004": "[PHONE] [CARD]",
    }
    clean_texts = [
        "1990 1991 1992 1993 1994 1995",
        "7 4111111111111112 7777",
        "+12345678901234567890",
        "1 " * 50_000,
    ]
    expected |= {text: text for text in clean_texts}
    assert [
        row.text for row in sanitise(docs(*expected)).orderBy("doc_id").collect()
    ] == list(expected.values())
