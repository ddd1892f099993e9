"""Information-theoretic sanitisation of personal data (PII), using only DataFrame operations.

Redacting an address is not enough if the name next to it identifies the same person, so corpus statistics are used to
estimate how much each term reveals about a protected entity. Let `p(c)` be the probability that a random word occurs
near a mention of entity `c`. That event has information content `-log p(c)`, and its pointwise mutual information
(PMI) with term `t` is `log(p(c|t) / p(c))`. The term's *disclosure* is the PMI divided by the information content,
which approaches 1 for a term that occurs nowhere else.

A term whose disclosure is too high is replaced everywhere: by a broader term if that is safe by the same measure, and
otherwise by a placeholder. Passages are deduplicated before counting, so duplicate documents do not make ordinary
words look revealing. Words inside an identifier are not counted as terms, as they are redacted with the identifier.

The texts are scanned three times: to count words and detect identifiers, to locate revealing terms, and to add spans.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.errors import ConfigError
from rekindle.llm.documents import (
    row_key,
    temp_column_name,
    text_or_empty,
    with_struct_fields,
    join_results,
    with_text,
)
from rekindle.llm.identifiers import DETECTORS, WORD_CHARACTER, Detector, find_mentions
from rekindle.llm.spans import (
    split_at_span_groups,
    let,
    find_match_spans,
    group_overlapping_spans,
    replace_spans,
)
from rekindle.operators.rows import union_by_name
from rekindle.operators.skew import join_lookup
from rekindle.session import checkpoint

_WORD_PATTERN = f"{WORD_CHARACTER}+"
_REDACTION_PLACEHOLDER = "[REDACTED]"
# The Bloom filter is a table of at most this many pairs of longs, regardless of the number of terms.
_BLOOM_FILTER_ROWS = 1 << 18


def initial(term: Column) -> Column:
    """Generalise a term to its initial, for use when no taxonomy is available: 'kowalski' becomes 'k*'."""
    return F.concat(F.substring(term, 1, 1), F.lit("*"))


@dataclass(frozen=True)
class RedactionPolicy:
    """Settings for which identifiers to protect and how much disclosure to allow.

    A mention's context extends `reach` spaces in each direction, stopping at the next identifier. A term is revealing
    if its disclosure is at least `max_disclosure`. `broaden` maps a lower-case term to a broader one, or to null if
    there is none.

    Every identifier has some rare word next to it, so a single co-occurrence is not evidence, and each additional one
    is assumed to be chance with probability `coincidence`. `p(c|t)` is smoothed towards `p(c)`, weighted by the
    probability that all co-occurrences are chance.
    """

    detectors: Sequence[Detector] = DETECTORS
    reach: int = 8
    max_disclosure: float = 0.95
    coincidence: float = 0.05
    broaden: Callable[[Column], Column] = initial

    def __post_init__(self) -> None:
        if not (
            self.detectors
            and self.reach >= 1
            and 0 < self.max_disclosure <= 1
            and 0 <= self.coincidence <= 1
        ):
            raise ConfigError(
                "a policy needs a detector, a positive reach, and a disclosure and a coincidence up to 1"
            )


DEFAULT_POLICY = RedactionPolicy()


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _with_broader_terms(terms: Column, policy: RedactionPolicy) -> Column:
    expanded = F.flatten(
        F.transform(
            terms,
            lambda word: let(F.lower(word), lambda t: F.array(t, policy.broaden(t))),
        )
    )
    return F.array_distinct(F.array_compact(expanded))


def _build_span(kind: Column, bounds: Column, replacement: Column) -> Column:
    fields = {
        "kind": kind,
        "start": bounds.start,
        "end": bounds.end,
        "replacement": replacement,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _annotate_identifiers(text: Column, policy: RedactionPolicy) -> Column:
    """Return a struct of identifier `spans`, matched text (`cover`) and context `passages`, or null if none match."""

    def to_entity_span(mention: Column) -> Column:
        entity = F.xxhash64(mention.mark, mention.entity)
        return F.struct(
            mention.start.alias("start"),
            mention.end.alias("end"),
            entity.alias("entity"),
        )

    def build_annotation(mentions: Column, groups: Column, segments: Column) -> Column:
        def extract_context(group: Column, i: Column) -> Column:
            before = F.substring_index(F.get(segments, 2 * i), " ", -policy.reach - 1)
            after = F.substring_index(F.get(segments, 2 * i + 2), " ", policy.reach + 1)
            passage = F.concat_ws(" ", before, after)
            return F.struct(
                F.array_distinct(group.entity).alias("entities"),
                passage.alias("passage"),
            )

        return F.struct(
            row_key(),
            F.transform(
                mentions,
                lambda mention: _build_span(mention.kind, mention, mention.mark),
            ).alias("spans"),
            F.array_join(F.filter(segments, lambda _, i: i % 2 == 1), " ").alias(
                "cover"
            ),
            F.transform(groups, extract_context).alias("passages"),
        )

    def annotate_mentions(mentions: Column) -> Column:
        def annotate_groups(groups: Column) -> Column:
            return let(
                split_at_span_groups(text, groups),
                lambda segments: build_annotation(mentions, groups, segments),
            )

        return F.when(
            F.size(mentions) > 0,
            let(
                group_overlapping_spans(
                    F.sort_array(F.transform(mentions, to_entity_span))
                ),
                annotate_groups,
            ),
        )

    return let(find_mentions(text, policy.detectors), annotate_mentions)


class _CorpusStats(NamedTuple):
    """Term counts and identifier annotations for a corpus.

    `counts` holds partial counts, so `total` must be summed per `term`. `notes` holds each distinct result of
    `_annotate_identifiers` with its number of `copies`.
    """

    counts: DataFrame
    notes: DataFrame


def _compute_corpus_stats(
    documents: DataFrame, policy: RedactionPolicy
) -> _CorpusStats:
    """Compute term counts and annotations in one pass by attaching each annotation to a null sentinel word."""
    annotated = documents.select(
        "text",
        F.explode(F.array(_annotate_identifiers(text_or_empty(), policy))).alias(
            "note"
        ),
    )
    words = F.concat(_words(text_or_empty()), F.array(F.lit(None).cast("string")))
    exploded = annotated.select("note", F.explode(words).alias("word"))
    grouped = exploded.groupBy(
        F.lower("word").alias("term"),
        F.when(F.isnull("word"), F.col("note")).alias("note"),
    )
    counts = checkpoint(grouped.agg(F.count("*").alias("total")))
    annotations = checkpoint(
        counts.filter("note IS NOT NULL").select(
            "note.*", F.col("total").alias("copies")
        )
    )
    identifier_words = annotations.select(
        F.explode(_words(F.col("cover"))).alias("word"), "copies"
    )
    count_corrections = identifier_words.selectExpr(
        "lower(word) AS term", "-copies AS total"
    )
    return _CorpusStats(
        union_by_name(
            [counts.filter("term IS NOT NULL").drop("note"), count_corrections]
        ),
        annotations,
    )


def _extract_entity_contexts(
    annotations: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return one row per `entity` and distinct context passage, with its `terms` and its number of `copies`."""
    passages = annotations.select("copies", F.inline("passages")).withColumn(
        "entity", F.explode("entities")
    )
    distinct_passages = passages.groupBy("entity", "passage").agg(
        F.sum("copies").alias("copies")
    )
    terms = _with_broader_terms(_words(F.col("passage")), policy)
    return checkpoint(
        distinct_passages.select("entity", terms.alias("terms"), "copies")
    )


def _prefilter_by_terms(df: DataFrame, terms: DataFrame) -> DataFrame:
    """Keep rows whose `term` is in `terms` using a bounded, broadcast Bloom filter. False positives are possible."""
    slot = F.pmod(F.shiftright(F.xxhash64("term"), 6), F.lit(_BLOOM_FILTER_ROWS)).alias(
        "slot"
    )
    bit = F.expr("shiftleft(1L, int(xxhash64(term) & 63))")
    bloom_filter = F.broadcast(terms.groupBy(slot).agg(F.bit_or(bit).alias("bits")))
    return (
        df.select("*", slot)
        .join(bloom_filter, "slot")
        .filter(bit.bitwiseAND(F.col("bits")) != 0)
        .select(*df.columns)
    )


def find_revealing_terms(
    documents: DataFrame, policy: RedactionPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each lower-case `term` that reveals an entity, with its maximum `disclosure` and a safe `broader` term.

    `broader` is null if no broader term exists or if that term is also revealing.
    """
    return _score_revealing_terms(_compute_corpus_stats(documents, policy), policy)


def _score_revealing_terms(stats: _CorpusStats, policy: RedactionPolicy) -> DataFrame:
    contexts = _extract_entity_contexts(stats.notes, policy)
    counts = stats.counts
    corpus_words = max(1, counts.agg(F.sum("total")).first()[0] or 0)
    by_entity_term = contexts.select(
        "entity", "copies", F.explode("terms").alias("term")
    ).groupBy("entity", "term")
    cooccurrences = by_entity_term.agg(
        F.count("*").alias("joint"), F.sum("copies").alias("with_copies")
    )
    cooccurrences = checkpoint(cooccurrences.filter("joint > 1"))
    expanded_counts = counts.select(
        F.explode(_with_broader_terms(F.array("term"), policy)).alias("term"), "total"
    )
    totals = checkpoint(
        _prefilter_by_terms(expanded_counts, cooccurrences)
        .groupBy("term")
        .agg(F.sum("total").alias("total"))
    )
    entities = (
        contexts.groupBy("entity")
        .agg(F.count("*").alias("contexts"))
        .filter("contexts > 1")
    )
    pairs = join_lookup(
        join_lookup(cooccurrences, totals, ["term"], ["entity"]),
        entities,
        ["entity"],
        ["term"],
    )

    joint_count = F.col("joint")
    outside_count = F.greatest(F.col("total") - F.col("with_copies"), F.lit(0))
    # Cap the prior so that an entity near most words of a tiny corpus still carries one bit of information.
    prior = F.least(F.col("contexts") * 2 * policy.reach / corpus_words, F.lit(0.5))
    prior_weight = F.pow(F.lit(policy.coincidence), joint_count - 1)
    posterior = (1 - prior_weight) * joint_count / (
        joint_count + outside_count
    ) + prior_weight * prior
    scored = pairs.groupBy("term").agg(
        F.max(1 - F.log(posterior) / F.log(prior)).alias("disclosure")
    )
    revealing = checkpoint(scored.filter(F.col("disclosure") >= policy.max_disclosure))

    unsafe = revealing.select(
        F.col("term").alias("broader"), F.lit(True).alias("unsafe")
    )
    broadened = revealing.withColumn("broader", policy.broaden(F.col("term")))
    flagged = join_lookup(broadened, unsafe, ["broader"], ["term"], "left")
    return checkpoint(
        flagged.selectExpr("term", "disclosure", "if(unsafe, NULL, broader) AS broader")
    )


def _find_term_hits(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the row count (`rows`) and `hits` (`word` index, `broader` term) per `row_key` with revealing terms."""
    words = documents.select(row_key(), text_or_empty().alias("text")).filter(
        F.lit(not terms.isEmpty())
    )
    words = words.select(
        "row_key", F.posexplode(_words(F.col("text"))).alias("word", "term")
    )
    candidates = checkpoint(
        _prefilter_by_terms(words.withColumn("term", F.lower("term")), terms)
    )
    hits = join_lookup(candidates, terms, ["term"], ["row_key"]).groupBy("row_key")
    distinct_hits = F.sort_array(F.collect_set(F.struct("word", "broader")))
    return checkpoint(
        hits.agg(
            distinct_hits.alias("hits"),
            (F.count("*") / F.size(distinct_hits)).cast("long").alias("rows"),
        )
    )


def _term_spans(text: Column, hits: Column) -> Column:
    def build_spans(word_spans: Column) -> Column:
        def hit_to_span(hit: Column) -> Column:
            return _build_span(
                F.lit("term"),
                F.get(word_spans, hit.word),
                F.coalesce(hit.broader, F.lit(_REDACTION_PLACEHOLDER)),
            )

        return F.transform(hits, hit_to_span)

    return F.when(
        hits.isNotNull(), let(find_match_spans(text, F.lit(_WORD_PATTERN)), build_spans)
    ).otherwise(F.array())


def _with_spans(
    documents: DataFrame, policy: RedactionPolicy, output_col: str
) -> DataFrame:
    """Add redaction spans. The few term hits are resolved first, so the larger identifier join needs no text."""
    stats = _compute_corpus_stats(documents, policy)
    temp_col = temp_column_name()
    hits = _find_term_hits(
        documents, _score_revealing_terms(stats, policy)
    ).withColumnRenamed("hits", temp_col)
    term_spans = F.struct(
        _term_spans(text_or_empty(), F.col(temp_col)).alias(output_col)
    )
    with_term_spans = with_struct_fields(
        join_results(documents, row_key(), hits, "left"), term_spans
    )
    identifiers = stats.notes.select(
        "row_key", F.col("copies").alias("rows"), F.col("spans").alias(temp_col)
    )
    joined = join_results(with_term_spans, row_key(), identifiers, "left")
    return joined.withColumn(
        output_col, F.concat(F.coalesce(temp_col, F.array()), output_col)
    ).drop(temp_col)


def find_personal_data(
    documents: DataFrame, policy: RedactionPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add `spans`, each with a `kind`, a `start` and exclusive `end` in code points, and a `replacement`.

    Spans are ordered by detector, then by position; revealing terms come last, with kind 'term'. Spans of different
    kinds may overlap. Texts are searched in full regardless of length, and null or empty texts have no spans. Ids may
    be null or duplicated, and every duplicate row gets its spans. An existing `spans` column is overwritten, and empty
    input produces empty output.
    """
    return _with_spans(documents, policy, "spans")


def sanitise(
    documents: DataFrame, policy: RedactionPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Redact every span that `find_personal_data` detects in `text`, keeping the same rows and columns.

    Overlapping spans are merged into one replacement. `n_chars`, if present, is updated when the text changes. Rows
    with nothing to redact, including those with a null text, are unchanged.
    """
    temp_col = temp_column_name()
    redacted = F.struct(replace_spans(F.col("text"), F.col(temp_col)).alias(temp_col))
    return with_text(
        with_struct_fields(_with_spans(documents, policy, temp_col), redacted),
        F.col(temp_col),
    ).drop(temp_col)
