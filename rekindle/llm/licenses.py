"""Detect licence statements with an ordered list of signature rules, using only DataFrame operations.

A keyword prefilter selects the candidate rules for each text, so most texts are never matched against a rule pattern.
Overlapping matches are then resolved by priority and containment. No shuffle is required.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.llm.documents import text_or_empty, with_struct_fields
from rekindle.llm.license_rules import RULES, LicenseRule
from rekindle.llm.spans import let, find_match_spans, group_overlapping_spans

# Applied to lower-cased text. Matches runs of digits, a-z and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_KELVIN_SIGN = "\N{KELVIN SIGN}"


def _nested_literal(value: Any, schema: str) -> Column:
    """Build a nested literal as a single `from_json` expression."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _words(text: Column) -> Column:
    # Replace the Kelvin sign, the only non-ASCII character that would otherwise lower-case to a plain ASCII letter.
    return F.regexp_extract_all(
        F.lower(F.replace(text, F.lit(_KELVIN_SIGN), F.lit("κ"))),
        F.lit(_WORD_PATTERN),
        0,
    )


def _word_count(normalized_text: Column) -> Column:
    return F.octet_length(normalized_text) - F.octet_length(
        F.replace(normalized_text, F.lit(" "))
    )


def _candidate_rule_indices(words: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the indices of the rules with at least one keyword in `words`."""
    indices_by_keyword = defaultdict(list)
    for index, rule in enumerate(rules):
        for keyword in rule.keywords:
            indices_by_keyword[keyword].append(index)
    keyword_lookup = _nested_literal(indices_by_keyword, "map<string, array<int>>")
    matched_keywords = F.array_intersect(words, F.map_keys(keyword_lookup))
    return F.array_distinct(
        F.flatten(
            F.transform(matched_keywords, lambda keyword: keyword_lookup[keyword])
        )
    )


def _find_matches(words: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return all matches of the candidate rules, sorted by position."""
    # Each word has one trailing space, which the match includes, so counting spaces gives the word count.
    whole_word_rules = [
        rule._asdict() | {"pattern": f"(?<![^ ])(?:{rule.pattern}) "} for rule in rules
    ]
    rule_table = _nested_literal(
        whole_word_rules,
        "array<struct<label: string, pattern: string, priority: int, confidence: double>>",
    )

    def match_rule(index: Column, normalized_text: Column) -> Column:
        rule = F.get(rule_table, index)
        rule_fields = [
            index.alias("rule"),
            *(rule[name].alias(name) for name in ("label", "priority", "confidence")),
        ]
        spans = find_match_spans(normalized_text, rule.pattern, _word_count)
        return F.transform(
            spans,
            lambda span: F.struct(
                span.start.alias("start"), span.end.alias("end"), *rule_fields
            ),
        )

    def match_candidate_rules(indices: Column) -> Column:
        normalized_text = F.when(
            F.size(indices) > 0, F.concat(F.array_join(words, " "), F.lit(" "))
        )
        return let(
            normalized_text,
            lambda text: F.flatten(
                F.transform(indices, lambda index: match_rule(index, text))
            ),
        )

    return F.sort_array(
        let(_candidate_rule_indices(words, rules), match_candidate_rules)
    )


def _suppresses(other: Column, match: Column) -> Column:
    overlaps = (other.start < match.end) & (match.start < other.end)
    contains = (other.start <= match.start) & (match.end <= other.end)
    longer_or_earlier = (other.end - other.start > match.end - match.start) | (
        other.rule < match.rule
    )
    same_priority = other.priority == match.priority
    return (overlaps & (other.priority > match.priority)) | (
        contains & same_priority & longer_or_earlier
    )


def _resolve_overlaps(matches: Column) -> Column:
    def drop_suppressed(group: Column) -> Column:
        return F.filter(
            group,
            lambda match: ~F.exists(group, lambda other: _suppresses(other, match)),
        )

    return F.flatten(F.transform(group_overlapping_spans(matches), drop_suppressed))


def scan_licenses(
    documents: DataFrame, rules: Sequence[LicenseRule] = RULES
) -> DataFrame:
    """Scan each document for licences and add `n_words`, `matches`, `detections`, `licenses` and `score` columns.

    Each match has zero-based `start` and exclusive `end` word offsets, its `rule` index, and that rule's `label`,
    `priority` and `confidence`. A match is a detection unless a higher-priority match overlaps it or an equal-priority
    match contains it; ties on identical spans go to the earlier rule. `licenses` holds the sorted distinct labels of
    the detections, and `score` is their highest confidence.

    Texts are never truncated. A null or empty text has no words, no matches and a score of 0. Rows are scanned
    independently, so ids may be null or duplicated. Existing columns with the output names are overwritten, and empty
    input produces empty output.
    """

    def build_result(words: Column, matches: Column, detections: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            matches.alias("matches"),
            detections.alias("detections"),
            F.sort_array(F.array_distinct(detections.label)).alias("licenses"),
            F.coalesce(F.array_max(detections.confidence), F.lit(0.0)).alias("score"),
        )

    def scan(words: Column) -> Column:
        matches_expr = _find_matches(words, rules)
        return let(
            matches_expr,
            lambda matches: let(
                _resolve_overlaps(matches),
                lambda detections: build_result(words, matches, detections),
            ),
        )

    return with_struct_fields(documents, let(_words(text_or_empty()), scan))
