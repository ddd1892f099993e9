import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rekindle.llm.license_rules import RULES, LicenseRule
from rekindle.llm.licenses import scan_licenses
from rekindle.llm.queries import license_report
from tests.llm.support import (
    assert_no_python_udfs,
    add_conflicting_columns,
    collect_sorted_tuples,
)

BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "Licensed under the Apache License, Version 2.0.\nAll Rights Reserved": [
        "apache-2.0",
        "reserved",
    ],
    "// SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "Tous droits réservés.": ["reserved"],
    "This is not released under the GPL": ["denied"],
    "licensed under the Frobnitz terms": ["unrecognised"],
    "Er kam mit dem Zug; an Apache helicopter; acc by noon; small rights reserved": [],
}


def reference_base_report(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in BASE_PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_most_specific_rule_determines_license(docs):
    scanned_df = scan_licenses(docs(*NOTICES))
    assert_no_python_udfs(scanned_df)
    rows = scanned_df.collect()
    assert {row.text: row.licenses for row in rows} == NOTICES
    assert all((0 < row.score <= 1) == bool(row.licenses) for row in rows)


def test_resolves_overlaps_by_priority_then_containment_then_order(docs):
    rules = [
        LicenseRule("first", ("a",), "a b"),
        LicenseRule("twin", ("b",), "a b"),
        LicenseRule("inner", ("b",), "b"),
        LicenseRule("neighbour", ("c",), "b c"),
        LicenseRule("long but weak", ("d",), "c d e f", priority=1),
        LicenseRule("never gated", ("absent",), "f"),
    ]
    (row,) = scan_licenses(docs("x A, b c d e f b"), rules).collect()
    assert len(row.matches) == 6
    detections = [
        (detection.label, detection.start, detection.end)
        for detection in row.detections
    ]
    assert detections == [("first", 1, 3), ("neighbour", 2, 4), ("inner", 7, 8)]


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.tuples(*(st.from_regex(rule.pattern, fullmatch=True) for rule in RULES)))
def test_keyword_prefilter_has_no_false_negatives(matches):
    for rule, match in zip(RULES, matches, strict=True):
        assert set(rule.keywords) & set(match.split(" ")), rule


def test_report_matches_reference_scan(spark, docs, sample_documents, tmp_path):
    edge_cases = [None, "", "...", "CC cc_BY by", "cc\u00a0by", "😀 cc by"]
    edge_cases += ["ALL RİGHTS RESERVED", "all\trights\x00reserved’"]
    repeated_notices = "x, cc by-nc. All rights reserved! " * 5000
    texts = [
        *edge_cases,
        *NOTICES,
        repeated_notices,
        *(row["text"] for row in sample_documents),
    ]
    docs(*texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(license_report(spark, str(tmp_path)).collect())
    assert [tuple(row[1:6]) for row in rows] == [
        reference_base_report(text) for text in texts
    ]
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )


def test_handles_edge_case_ids_conflicting_columns_and_empty_input(docs):
    df = add_conflicting_columns(
        docs((None, "CC0"), (1, "CC0"), (1, "CC0")),
        "score",
        "matches",
        "start",
        "label",
    )
    actual = collect_sorted_tuples(
        scan_licenses(df).select("doc_id", "licenses", "label", "score")
    )
    assert actual == [
        (1, ["cc0"], "mine", 0.85),
        (1, ["cc0"], "mine", 0.85),
        (None, ["cc0"], "mine", 0.85),
    ]
    assert scan_licenses(docs()).collect() == []
