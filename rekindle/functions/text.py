"""Column expressions for parsing flags, alerts and labels from manually entered text."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def parse_yes_flag(flag: Column, true_values: Sequence[str]) -> Column:
    """Return 1 if the flag exactly matches one of `true_values`, otherwise 0."""
    return indicator(flag.isin(*true_values))


def starts_with_indicator(text: Column, prefix: str) -> Column:
    """Return 1 if the text starts with `prefix`, ignoring case and leading whitespace, otherwise 0."""
    return indicator(text.rlike(rf"(?iu)\A\p{{IsWhite_Space}}*+{re.escape(prefix)}"))


def extract_numbered_label(text: Column) -> Column:
    """Extract the second dot-separated field, trimmed, e.g. 'High' from '3. High'. Return null if there is no dot."""
    return F.btrim(F.get(F.split(text, r"\.", 3), 1), F.lit(WHITE_SPACE))
