"""Regex patterns and validators for PII and secrets that can be detected by format alone.

The patterns use possessive quantifiers and only start matching at the beginning of a character run. They find the same
matches as the naive patterns, but in linear time and without recursion, even on very long runs of letters or digits.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from rekindle.errors import ConfigError
from rekindle.llm.spans import let, find_match_spans
from rekindle.operators.rows import any_of

WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"

_LOCAL_PART_CHARACTER = "[A-Za-z0-9._%+-]"
_EMAIL_PATTERN = rf"(?:\G|(?<!{_LOCAL_PART_CHARACTER})){_LOCAL_PART_CHARACTER}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"

# A card number separated from an adjacent number by one space. These subpatterns apply after its first digit.
_REMAINING_CARD_DIGITS = "(?:-?[0-9]){12,18}+(?!-?[0-9])"
_AFTER_NUMBER = "(?<=[0-9] [0-9])"
_UNSPACED_CARD_DIGITS = (
    f"{_AFTER_NUMBER}{_REMAINING_CARD_DIGITS}|{_REMAINING_CARD_DIGITS}(?= [0-9])"
)
# Card digits are grouped 4-4-4-4 or 4-6-5. Adjacent four-digit numbers look like groups, so they are matched too.
_BEFORE_NUMBER = "(?=[0-9]{3}(?:(?: [0-9]{4}){3}| [0-9]{6} [0-9]{5}) [0-9])"
_REMAINING_CARD_GROUPS = (
    "[0-9]{3}(?:(?: [0-9]{4}(?!-?[0-9])){3,}+| [0-9]{6} [0-9]{5}(?!-?[0-9]))"
)
_JOINED_CARD_PATTERN = f"[0-9](?<![0-9]-?[0-9])(?:{_UNSPACED_CARD_DIGITS}|(?:{_AFTER_NUMBER}|{_BEFORE_NUMBER}){_REMAINING_CARD_GROUPS})"
# Issuer prefixes, which distinguish payment card numbers from years.
_CARD_ISSUER_PATTERN = "^(?:2[2-7]|[3-6])"
# Four card groups plus two adjacent numbers. Longer sequences of four-digit numbers are treated as tabular data.
_MAX_CARD_GROUPS = 6
# In a run with too many digits for a phone number, match the longest plausible prefix that ends at a number boundary.
_NEXT_PHONE_DIGIT = "(?:[ ().-]*+[0-9])"
_JOINED_PHONE_PATTERN = (
    rf"\+[0-9](?={_NEXT_PHONE_DIGIT}{{15}}){_NEXT_PHONE_DIGIT}{{8,14}}(?![.-]?[0-9])"
)

# The value assigned to a name such as 'password', or a long quoted hexadecimal string. Cheap checks run first.
_SECRET_NAME = "(?i:token|secret|password|passwd|(?:api|access|private|secret)[_-]?key)"
_ASSIGNMENT = "[=:] {0,2}[\"']?"
_ASSIGNED_SECRET_PATTERN = rf"""(?<={_ASSIGNMENT})(?<={_SECRET_NAME}["']? {{0,2}}{_ASSIGNMENT})[^\s"',;]{{8,}}+"""
_SECRET_PATTERN = f"""(?<=[=: "'])(?:{_ASSIGNED_SECRET_PATTERN}|(?<=["'])[0-9A-Fa-f]{{32,}}+(?=["']))"""
# Well-known credential formats, keyed by their identifying prefix.
_API_KEY_FORMATS = {
    "AKIA": "[0-9A-Z]{16}",
    "ghp_": "[0-9A-Za-z]{36,}+",
    "xox": "[abprs]-[0-9A-Za-z-]{10,}+",
    "eyJ": r"[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+",
    "-----BEGIN ": r"[A-Z ]{0,20}PRIVATE KEY-----[0-9A-Za-z+/=\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----",
}
_API_KEY_PATTERN = rf"(?<![\w-])(?:{'|'.join(prefix + body for prefix, body in _API_KEY_FORMATS.items())})"


class Detector(NamedTuple):
    """A detection rule for one `kind` of PII.

    `pattern` is only applied to texts that contain one of the substrings in `needs`. `entity` normalises a match to a
    canonical form shared by all mentions of the same entity, or returns null to reject it. `mark` is the redaction
    placeholder, which defaults to the upper-case kind in brackets.
    """

    kind: str
    pattern: str
    entity: Callable[[Column], Column] = F.lower
    needs: tuple[str, ...] = ("",)
    mark: str | None = None


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _parse_ip_address(match: Column) -> Column:
    return F.when(
        F.forall(F.split(match, "[.]"), lambda octet: octet.try_cast("int") <= 255),
        match,
    )


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(character: Column, index: Column) -> Column:
        digit = character.cast("int")
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return (
        F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), weight_digit),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def _parse_card_number(match: Column) -> Column:
    return let(
        _extract_digits(match),
        lambda digits: F.when(
            F.length(digits).between(13, 19) & _passes_luhn(digits), digits
        ),
    )


def _parse_joined_card_number(match: Column) -> Column:
    """Parse an unspaced match as a card number, or return the first valid one in a sliding window over its groups."""

    def find_card_number(groups: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(groups) - 3, F.lit(1)))
        candidates = F.transform(
            starts,
            lambda start: _parse_card_number(
                F.array_join(F.slice(groups, start, 4), "")
            ),
        )
        valid_numbers = F.filter(
            candidates,
            lambda number: (F.size(groups) == 1) | number.rlike(_CARD_ISSUER_PATTERN),
        )
        return F.when(F.size(groups) <= _MAX_CARD_GROUPS, F.get(valid_numbers, 0))

    return let(F.split(match, " "), find_card_number)


def _parse_phone_number(match: Column) -> Column:
    return let(
        _extract_digits(match),
        lambda digits: F.when(F.length(digits).between(9, 15), digits),
    )


def _parse_secret(match: Column) -> Column:
    """Leaves out plain words, as in 'password: required'."""
    return F.when(match.rlike("[0-9]|.{20}"), match)


BASE_DETECTORS = (
    Detector("email", _EMAIL_PATTERN, needs=("@",)),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _parse_ip_address),
    Detector("card", "[0-9](?:[ -]?[0-9])++", _parse_card_number),
    Detector("phone", r"\+[0-9][ ().0-9-]+[0-9]", _parse_phone_number, needs=("+",)),
)

# The base detectors match a card or phone number together with any adjacent number, and so reject it as too long.
DETECTORS = (
    *BASE_DETECTORS,
    Detector(
        "joined_card", _JOINED_CARD_PATTERN, _parse_joined_card_number, mark="[CARD]"
    ),
    Detector(
        "joined_phone",
        _JOINED_PHONE_PATTERN,
        _parse_phone_number,
        needs=("+",),
        mark="[PHONE]",
    ),
    Detector("secret", _SECRET_PATTERN, _parse_secret, needs=tuple("=:\"'")),
    Detector("key", _API_KEY_PATTERN, needs=tuple(_API_KEY_FORMATS), mark="[SECRET]"),
)


def build_phrase_detector(kind: str, phrases: Iterable[str]) -> Detector:
    """Build a case-insensitive, whole-word detector for the given phrases, such as names or diagnoses."""
    alternation = "|".join(
        re.escape(phrase) for phrase in sorted(phrases, key=len, reverse=True) if phrase
    )
    if not alternation:
        raise ConfigError(f"no phrases are given for {kind}")
    return Detector(
        kind, f"(?iu)(?<!{WORD_CHARACTER})(?:{alternation})(?!{WORD_CHARACTER})"
    )


def find_mentions(text: Column, detectors: Sequence[Detector] = DETECTORS) -> Column:
    """Return the valid matches, ordered by detector and then by position.

    Each is a span from `find_match_spans` with added `kind`, `entity` and `mark` fields. A rejected match is not
    rescanned for a shorter one. Matches of different kinds may overlap.
    """

    def apply_detector(detector: Detector) -> Column:
        def annotate_span(span: Column) -> Column:
            marked_span = span.withField(
                "mark", F.lit(detector.mark or f"[{detector.kind.upper()}]")
            )
            return marked_span.withField("kind", F.lit(detector.kind)).withField(
                "entity", detector.entity(span.text)
            )

        prefiltered_text = F.when(
            any_of(map(text.contains, detector.needs)), text
        ).otherwise("")
        mentions = F.transform(
            find_match_spans(prefiltered_text, F.lit(detector.pattern)), annotate_span
        )
        return F.filter(mentions, lambda mention: mention.entity.isNotNull())

    return F.concat(*map(apply_detector, detectors))
