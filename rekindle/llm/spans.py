"""Column expressions that find, locate and group text spans within a single row.

A span is a struct with a `start` and an exclusive `end`. The cost is nearly linear in the number of spans, so a long
text with many matches costs about as much as many short ones.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}".encode("utf-32-be")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for each element."""
    return F.get(F.transform(F.array(value), lambda x: body(x)), 0)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in O(log n) passes."""

    def apply_pass(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda x, i: F.when(
                i >= stride, combine(F.get(acc, i - stride), x)
            ).otherwise(x),
        )

    def get_exponents(array: Column) -> Column:
        return F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )

    return let(
        values, lambda array: F.aggregate(get_exponents(array), array, apply_pass)
    )


def find_match_spans(
    text: Column, pattern: Column, length_fn: Callable[[Column], Column] = F.length
) -> Column:
    """Return the leftmost non-overlapping regex matches as spans, with offsets measured by `length_fn`.

    Each span also includes the matched `text`. The pattern must not produce zero-length matches.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            match = F.get(matches, i)
            return F.struct(
                (end - length_fn(match)).alias("start"),
                end.alias("end"),
                match.alias("text"),
            )

        offset_deltas = F.transform(
            matches, lambda match, i: length_fn(F.get(gaps, i)) + length_fn(match)
        )
        return F.transform(prefix_scan(offset_deltas, operator.add), build_span)

    def locate_matches(matches: Column) -> Column:
        return let(
            F.when(F.size(matches) > 0, F.split(text, pattern)),
            lambda gaps: build_spans(matches, gaps),
        )

    return let(F.regexp_extract_all(text, pattern, 0), locate_matches)


def group_overlapping_spans(spans: Column) -> Column:
    """Group spans already sorted by `start` into arrays, such that spans in different arrays never overlap."""

    def build_groups(sorted_spans: Column) -> Column:
        def find_group_starts(max_ends: Column) -> Column:
            starts = F.transform(
                sorted_spans,
                lambda span, i: F.when(
                    (i == 0) | (span.start >= F.get(max_ends, i - 1)), i
                ),
            )
            return F.filter(starts, lambda index: index.isNotNull())

        def split_groups(starts: Column) -> Column:
            def slice_group(start: Column, i: Column) -> Column:
                return F.slice(
                    sorted_spans,
                    start + 1,
                    F.coalesce(F.get(starts, i + 1), F.size(sorted_spans)) - start,
                )

            return F.transform(starts, slice_group)

        return let(
            let(prefix_scan(sorted_spans.end, F.greatest), find_group_starts),
            split_groups,
        )

    return let(spans, build_groups)


def split_at_span_groups(text: Column, groups: Column) -> Column:
    """Split text into segments alternately outside and inside the groups from `group_overlapping_spans`.

    The first segment is the text before the first group. Offsets are in code points. The text is sliced in a
    fixed-width encoding, so seeking to an offset needs no scan.
    """

    def split_text(offsets: Column, encoded: Column) -> Column:
        def extract_segment(start: Column, i: Column) -> Column:
            end = F.coalesce(F.get(offsets, i + 1), F.shiftright(F.length(encoded), 2))
            # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
            with_bom = F.concat(
                F.lit(_BYTE_ORDER_MARK),
                F.substring(encoded, 4 * start + 1, 4 * (end - start)),
            )
            return F.decode(with_bom, "UTF-32")

        return F.transform(offsets, extract_segment)

    bounds = F.flatten(
        F.transform(
            groups, lambda group: F.array(F.get(group, 0).start, F.array_max(group.end))
        )
    )
    split_points = F.concat(F.array(F.lit(0)), bounds)
    return let(
        split_points,
        lambda offsets: let(
            F.encode(text, "UTF-32"), lambda encoded: split_text(offsets, encoded)
        ),
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its `replacement`.

    Overlapping spans are replaced as one, using the replacement of the earliest span (the longest on a tie).
    """

    def to_sortable(span: Column) -> Column:
        fields = {
            "start": span.start,
            "shortness": -span.end,
            "end": span.end,
            "replacement": span.replacement,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def apply_replacements(groups: Column) -> Column:
        def replace_segment(segment: Column, i: Column) -> Column:
            return F.when(i % 2 == 0, segment).otherwise(
                F.get(F.get(groups, F.shiftright(i, 1)), 0).replacement
            )

        return F.array_join(
            F.transform(split_at_span_groups(text, groups), replace_segment), ""
        )

    replaced_text = let(
        group_overlapping_spans(F.sort_array(F.transform(spans, to_sortable))),
        apply_replacements,
    )
    return F.when(F.size(spans) > 0, replaced_text).otherwise(text)
