"""Grade toxicity with a cumulative-link ordinal model over words and word stems.

Spark counts features in a bounded sample of labelled documents and selects those associated with toxicity. The model
is fitted on the resulting small sparse matrix, and scoring is a single pass over the full texts with no shuffle. Sliding
windows with 50% overlap prevent text length from inflating the score and non-toxic text from diluting a toxic passage.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.errors import ConfigError
from rekindle.llm.arrays import (
    column,
    iter_text_batches,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from rekindle.llm.documents import (
    document_id,
    hash_sample,
    text_or_empty,
    with_struct_fields,
)
from rekindle.llm.ordinal import SparseRows, exceedance_probabilities, fit_ordinal
from rekindle.session import checkpoint

_STEM_LENGTHS = (4, 5, 6)
_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_TYPOGRAPHIC_MARKS = "‘’‚“”„«»‹›…–—¡¿"
# Feature selection thresholds: minimum toxic example count and minimum z-score (standard errors above chance).
_MIN_EXAMPLES = 3
_MIN_SIGNIFICANCE = 3.0
_STRIDE = 128


@dataclass(frozen=True)
class SeverityModel:
    """Feature `weights` (stems end in '*') and ascending `thresholds`, one per grade above 0.

    Windows start every `stride` words and span `2 * stride` words. All fields are built-in types, so the model can
    be serialized to JSON via `dataclasses.asdict`.
    """

    weights: dict[str, float]
    thresholds: list[float]
    stride: int = _STRIDE


class _FeatureOccurrences(NamedTuple):
    """Parallel arrays: `vocabulary` feature `features[i]` occurs at word position `places[i]` in text `texts[i]`."""

    texts: np.ndarray
    places: np.ndarray
    features: np.ndarray
    words_per_text: np.ndarray
    vocabulary: pa.Array


def _find_occurrences(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> _FeatureOccurrences:
    """Find occurrences of the features in `vocabulary`, or of all features if it is None."""
    cleaned_texts = [
        text.as_py().translate(_PUNCTUATION_TO_SPACES).decode(errors="replace")
        for text in texts
    ]
    words = split_words(pa.array(cleaned_texts, pa.string()))
    normalized_words = pc.utf8_lower(pc.utf8_trim(words.distinct, _TYPOGRAPHIC_MARKS))
    terms = [pc.if_else(pc.equal(normalized_words, ""), None, normalized_words)]
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(normalized_words, 0, length), "*", ""
        )
        terms.append(
            pc.if_else(
                pc.greater_equal(pc.utf8_length(normalized_words), length), stems, None
            )
        )
    terms = pa.concat_arrays(terms)
    if vocabulary is None:
        vocabulary = terms.unique().drop_null()
    features = (
        pc.index_in(terms, vocabulary)
        .fill_null(-1)
        .to_numpy()
        .reshape(1 + len(_STEM_LENGTHS), -1)
        .T
    )
    in_vocabulary = (features >= 0).any(axis=1)[words.index]
    word_features = features[words.index[in_vocabulary]]
    word_counts = np.bincount(words.owner, minlength=len(texts))
    word_indices = np.flatnonzero(in_vocabulary)[np.nonzero(word_features >= 0)[0]]
    return _FeatureOccurrences(
        words.owner[word_indices],
        concat_ranges(0, word_counts)[word_indices],
        word_features[word_features >= 0],
        word_counts,
        vocabulary,
    )


def _count_row_feature_pairs(
    rows: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, feature) pairs and their counts."""
    n_features = features.max(initial=0) + 1
    flat_indices, counts = np.unique(rows * n_features + features, return_counts=True)
    return *np.divmod(flat_indices, n_features), counts


def _build_feature_matrix(
    texts: pa.Array, vocabulary: pa.Array, stride: int
) -> SparseRows:
    """Compute sublinear term frequencies, `1 + log(count)`, per window and feature. An empty text has one window."""
    occurrences = _find_occurrences(texts, vocabulary)
    window_counts = np.maximum(1, (occurrences.words_per_text - 1) // stride)
    window_indices = occurrences.places // stride - np.array([[0], [1]])
    in_bounds = (window_indices >= 0) & (
        window_indices < window_counts[occurrences.texts]
    )
    rows = lengths_to_offsets(window_counts)[occurrences.texts] + window_indices
    rows, features, counts = _count_row_feature_pairs(
        rows[in_bounds], np.broadcast_to(occurrences.features, rows.shape)[in_bounds]
    )
    return SparseRows(
        rows, features, 1 + np.log(counts), window_counts, len(vocabulary)
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start = 0
        for texts in iter_text_batches(batch["text"]):
            yield batch.slice(start, len(texts))
            start += len(texts)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        occurrences = _find_occurrences(batch["text"])
        text_indices, features, _ = _count_row_feature_pairs(
            occurrences.texts, occurrences.features
        )
        toxic_features = features[column(batch, "grade")[text_indices] > 0]
        counts = (
            np.bincount(feature_ids, minlength=len(occurrences.vocabulary))
            for feature_ids in (features, toxic_features)
        )
        yield pa.record_batch(
            [occurrences.vocabulary, *counts], ["feature", "examples", "toxic"]
        )


def _sample_examples(
    documents: DataFrame, labels: DataFrame, grade_col: str, max_examples: int
) -> DataFrame:
    valid_labels = labels.select(
        document_id(), F.col(grade_col).cast("long").alias("grade")
    ).filter("grade >= 0")
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    valid_labels = checkpoint(
        valid_labels.join(documents.select(document_id()), "doc_id", "left_semi")
    )
    sampled_labels = F.broadcast(
        hash_sample(valid_labels, "doc_id", max_examples, valid_labels.count())
    )
    examples = documents.select(
        document_id(), text_or_empty().cast("binary").alias("text")
    ).join(sampled_labels, "doc_id")
    return checkpoint(
        examples.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))
    )


def _select_significant_features(sample: DataFrame, toxic_rate: float) -> pa.Array:
    counts = sample.mapInArrow(
        _count_features, "feature string, examples long, toxic long"
    ).groupBy("feature")
    expected = F.sum("examples") * toxic_rate
    z_score = (F.sum("toxic") - expected) / F.sqrt(expected * (1 - toxic_rate))
    feature_stats = counts.agg(
        F.sum("toxic").alias("toxic"), z_score.alias("significance")
    )
    significant_features = feature_stats.filter(
        (F.col("toxic") >= _MIN_EXAMPLES) & (F.col("significance") >= _MIN_SIGNIFICANCE)
    )
    return (
        significant_features.select("feature")
        .toArrow()["feature"]
        .combine_chunks()
        .sort()
    )


def _build_sample_matrix(
    sample: DataFrame, doc_ids: np.ndarray, vocabulary: pa.Array, stride: int
) -> SparseRows:
    column_names = ["doc_id", "windows", "window", "feature", "value"]

    def extract_sparse_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            rows, features, values, window_counts, _ = _build_feature_matrix(
                batch["text"], vocabulary, stride
            )
            text_indices, window_indices = (
                np.repeat(np.arange(len(window_counts)), window_counts)[rows],
                concat_ranges(0, window_counts)[rows],
            )
            int_columns = (
                array.astype(np.int32)
                for array in (window_counts[text_indices], window_indices, features)
            )
            yield pa.record_batch(
                [batch["doc_id"].take(text_indices), *int_columns, values], column_names
            )

    entries = sample.mapInArrow(
        extract_sparse_entries,
        "doc_id long, windows int, window int, feature int, value double",
    ).toArrow()
    entries = entries.sort_by(
        [(name, "ascending") for name in ("doc_id", "window", "feature")]
    )
    # Default to one window: an example with no features has the same score regardless of its window count.
    example_indices = np.searchsorted(doc_ids, column(entries, "doc_id"))
    window_counts = np.ones(len(doc_ids), np.int64)
    window_counts[example_indices] = column(entries, "windows")
    rows = lengths_to_offsets(window_counts)[example_indices] + column(
        entries, "window"
    )
    return SparseRows(
        rows,
        column(entries, "feature").astype(np.int64),
        column(entries, "value"),
        window_counts,
        len(vocabulary),
    )


def fit_severity(
    documents: DataFrame,
    labels: DataFrame,
    grade_col: str = "toxic",
    *,
    split_top_grade: bool = False,
    max_examples: int = 20_000,
    stride: int = _STRIDE,
    penalty: float = 1.0,
) -> SeverityModel:
    """Fit a severity model to `grade_col` in `labels`, where 0 is non-toxic and higher integers are more severe.

    Training uses at most `max_examples` labelled documents, sampled by a hash of `doc_id`, and every feature associated
    with toxicity in that sample. Binary labels cannot distinguish levels of severity. In that case, `split_top_grade`
    fits once, moves the higher-scoring half of the top grade into a new grade, and refits.

    Labels with a null id, a null or negative grade, or no matching document are ignored. Ids are deduplicated, keeping
    the highest grade. Null text is treated as empty. If the sample lacks either toxic or non-toxic examples, the
    returned model classifies every text as non-toxic.
    """
    if min(max_examples, stride) < 1:
        raise ConfigError("max_examples and stride must be at least 1")
    sample = _sample_examples(documents, labels, grade_col, max_examples)
    sampled_labels = sample.select("doc_id", "grade").toArrow().sort_by("doc_id")
    doc_ids = column(sampled_labels, "doc_id")
    grades = column(sampled_labels, "grade")
    if grades.all() or not grades.any():
        return SeverityModel({}, [])
    vocabulary = _select_significant_features(sample, float(np.mean(grades > 0)))
    feature_matrix = _build_sample_matrix(sample, doc_ids, vocabulary, stride)
    weights, thresholds = fit_ordinal(feature_matrix, grades, penalty)
    if split_top_grade:
        scores = feature_matrix.scores(weights)
        is_top_grade = grades == grades.max()
        weights, thresholds = fit_ordinal(
            feature_matrix,
            grades + (is_top_grade & (scores > np.median(scores[is_top_grade]))),
            penalty,
        )
    nonzero_indices = np.flatnonzero(weights)
    feature_weights = dict(
        zip(
            vocabulary.take(nonzero_indices).to_pylist(),
            weights[nonzero_indices].tolist(),
            strict=True,
        )
    )
    return SeverityModel(feature_weights, thresholds.tolist(), stride)


def _predict_severity(model: SeverityModel) -> Column:
    vocabulary = pa.array(model.weights, pa.string())
    weights = np.array(list(model.weights.values()), float)
    thresholds = np.array(model.thresholds, float)

    @F.arrow_udf("severity double, toxic_probability double, grade int")
    def predict(texts: pa.Array) -> pa.Array:
        scores = [
            _build_feature_matrix(batch, vocabulary, model.stride).scores(weights)
            for batch in iter_text_batches(texts)
        ]
        exceedance_probs = exceedance_probabilities(np.concatenate(scores), thresholds)
        fields = [
            exceedance_probs.sum(axis=1),
            exceedance_probs.max(axis=1, initial=0),
            (exceedance_probs > 0.5).sum(axis=1, dtype=np.int32),
        ]
        return pa.StructArray.from_arrays(
            fields, ["severity", "toxic_probability", "grade"]
        )

    return predict(text_or_empty().cast("binary"))


def score_toxicity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Add the expected grade as `severity`, the `toxic_probability` of any grade above 0, and the median `grade`.

    Texts are never truncated; null or empty texts get the minimum possible score. A probability of exactly 0.5 resolves
    to the lower grade. Rows are scored independently, so ids may be null or duplicated. Existing output columns are
    overwritten, and empty input returns an empty DataFrame.
    """
    return with_struct_fields(documents, _predict_severity(model))


def drop_toxic(
    documents: DataFrame, model: SeverityModel, max_probability: float = 0.5
) -> DataFrame:
    """Keep rows whose `toxic_probability` (see `score_toxicity`) is at most `max_probability`, adding no columns."""
    return documents.filter(
        _predict_severity(model).toxic_probability <= max_probability
    )
