import math
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rekindle.llm.ordinal import (
    SparseRows,
    exceedance_probabilities,
    fit_ordinal,
    loss_gradient,
)
from rekindle.llm.queries import read_table, toxicity_severity
from rekindle.llm.toxicity import (
    SeverityModel,
    drop_toxic,
    fit_severity,
    score_toxicity,
)
from rekindle.session import create_local_df
from tests.llm.support import (
    add_conflicting_columns,
    generate_text,
    collect_sorted_tuples,
)

# "blarg" and "snork" are synthetic toxic terms used in these tests.
MODEL = SeverityModel({"blarg": 12.0, "snor*": 16.0}, [2.0, 14.0])


def to_sparse_rows(matrix, window_counts):
    rows, columns = np.nonzero(matrix)
    return SparseRows(
        rows,
        columns,
        matrix[rows, columns].astype(float),
        window_counts,
        matrix.shape[1],
    )


@pytest.fixture(scope="module")
def simulated():
    rng = np.random.default_rng(0)
    window_counts = np.tile([1, 1, 1, 2, 1, 3], 1000)
    examples = to_sparse_rows(rng.random((window_counts.sum(), 4)) < 0.3, window_counts)
    latent = examples.scores(np.array([0.0, 1.0, 2.0, 3.0])) + rng.logistic(size=6000)
    return examples, np.searchsorted([1.0, 2.5, 4.0], latent)


def test_loss_gradient_matches_finite_differences(simulated):
    examples, grades = simulated

    def loss(params):
        exceedance = np.pad(
            exceedance_probabilities(examples.scores(params[:4]), params[4:]),
            ((0, 0), (1, 1)),
            constant_values=(1, 0),
        )
        return -np.log(-np.diff(exceedance)[np.arange(len(grades)), grades]).sum()

    params = np.array([0.3, 0.1, 1.0, 2.0, -0.5, 1.0, 1.5])
    numerical_gradient = [
        (loss(params + step) - loss(params - step)) / 2e-5 for step in 1e-5 * np.eye(7)
    ]
    assert loss_gradient(examples, grades, params[:4], params[4:]) == pytest.approx(
        numerical_gradient, rel=1e-5
    )


def test_fit_recovers_shared_weights_and_ordered_thresholds(simulated):
    weights, thresholds = fit_ordinal(*simulated, penalty=1.0)
    assert weights == pytest.approx(
        [0, 1, 2, 3], abs=0.15
    ) and thresholds == pytest.approx([1, 2.5, 4], abs=0.15)


def test_learns_severity_grades_from_ordinal_labels(spark, docs):
    suffixes = ["", " Blarg!", " blarg, “SNORK”"]
    rows = [
        (doc_id, generate_text(doc_id, 12) + suffixes[max(0, doc_id % 6 - 3)])
        for doc_id in range(300)
    ]
    grades = [(doc_id, max(0, doc_id % 6 - 3)) for doc_id in range(300)]
    edge_case_rows = [(None, "x"), (300, None), rows[4]]
    edge_case_grades = [(None, 2), (300, 0), (0, None), (4, 1), (1, -1), (999, 2)]
    labels_df = create_local_df(
        spark, grades + edge_case_grades, "doc_id long, level int"
    )
    model = fit_severity(
        add_conflicting_columns(docs(*rows, *edge_case_rows), "grade"),
        add_conflicting_columns(labels_df, "text"),
        "level",
    )
    predictions = sorted(
        score_toxicity(
            docs(*(generate_text(999, 30) + suffix for suffix in suffixes)), model
        ).collect()
    )
    assert [row.grade for row in predictions] == [0, 1, 2]
    assert [row.severity for row in predictions] == pytest.approx([0, 1, 2], abs=0.15)


@pytest.fixture(scope="module")
def fitted(spark, data_root):
    """Return a model trained on 75% of the labels, and the held-out 25% of labelled documents."""
    documents_df, labels_df = (
        read_table(spark, f"{data_root}/sf0.1", name)
        for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 4 == 0
    model = fit_severity(
        documents_df, labels_df.filter(~is_held_out), split_top_grade=True
    )
    return model, documents_df.join(labels_df.filter(is_held_out), "doc_id")


def reference_severity(text, model):
    words = (
        text.lower().translate(dict.fromkeys(map(ord, string.punctuation), " ")).split()
    )
    odds = []
    for start in range(0, max(1, len(words) - model.stride), model.stride):
        window = words[start : start + 2 * model.stride]
        counts = Counter(
            window
            + [f"{word[:n]}*" for word in window for n in (4, 5, 6) if len(word) >= n]
        )
        odds.append(
            math.exp(
                sum(
                    model.weights.get(feature, 0) * (1 + math.log(n))
                    for feature, n in counts.items()
                )
            )
        )
    return sum(
        1 / (1 + math.exp(threshold) * len(odds) / sum(odds))
        for threshold in model.thresholds
    )


def test_scores_match_reference(fitted):
    model, held_out_df = fitted
    predictions = score_toxicity(held_out_df, model).collect()
    assert [row.severity for row in predictions] == pytest.approx(
        [reference_severity(row.text, model) for row in predictions]
    )


def test_flags_long_text_only_when_it_contains_toxic_passage(docs, fitted):
    model, held_out_df = fitted
    predictions = sorted(score_toxicity(held_out_df, model).collect())
    clean_text = "\n".join(
        row.text for row in predictions if not row.toxic and not row.grade
    )
    toxic_passage = next(
        row.text for row in predictions if row.toxic and row.grade == 2
    )
    mixed_text = f"{clean_text[:500_000]} {toxic_passage} {clean_text[-500_000:]}"
    texts = [clean_text[:100_000], clean_text[:1_000_000], clean_text, mixed_text]
    assert len(clean_text) > 1_000_000
    assert [
        row.grade > 0 for row in sorted(score_toxicity(docs(*texts), model).collect())
    ] == [False] * 3 + [True]


def test_retains_all_predictive_features(spark, docs):
    toxic_text = generate_text(1, 2000)
    texts = [toxic_text] * 4 + [generate_text(seed, 3) for seed in range(2, 40)]
    labels_df = create_local_df(
        spark,
        [(doc_id, int(text == toxic_text)) for doc_id, text in enumerate(texts)],
        "doc_id long, toxic int",
    )
    model = fit_severity(docs(*texts), labels_df, penalty=0.0)
    assert set(toxic_text.split()) <= set(model.weights) and len(model.weights) > 6000


def test_held_out_recall_and_precision_exceed_90_percent(fitted):
    model, held_out_df = fitted
    predictions = score_toxicity(held_out_df, model).select("toxic", "grade").collect()
    true_positives = sum(row.toxic and row.grade > 0 for row in predictions)
    assert len(model.thresholds) == 2 and {row.grade for row in predictions} == {
        0,
        1,
        2,
    }
    assert (
        true_positives / sum(row.toxic for row in predictions) > 0.9
        and true_positives / sum(row.grade > 0 for row in predictions) > 0.9
    )


def test_scores_edge_case_rows_without_truncation(docs):
    rows = [
        (None, "snorkish"),
        (1, None),
        (1, None),
        (2, ""),
        (3, "calm " * 300_000 + "blarg"),
        (4, "blargs"),
    ]
    df = add_conflicting_columns(docs(*rows), "severity", "grade")
    expected = [(1, 0), (1, 0), (2, 0), (3, 1), (4, 0), (None, 2)]
    assert (
        collect_sorted_tuples(score_toxicity(df, MODEL).select("doc_id", "grade"))
        == expected
    )
    assert collect_sorted_tuples(drop_toxic(df, MODEL)) == collect_sorted_tuples(
        df.filter("doc_id IN (1, 2, 4)")
    )
    assert score_toxicity(docs(), MODEL).collect() == []


@pytest.mark.parametrize(
    "grades", [[], [(0, 0)], [(0, 1)], [(0, 0), (1, 0), (2, 0), (3, 1)]]
)
def test_model_trained_on_too_few_labels_drops_no_rows(spark, docs, grades):
    df = docs("one", "two", None, "blarg")
    model = fit_severity(
        df,
        create_local_df(spark, grades, "doc_id long, toxic int"),
        split_top_grade=True,
    )
    assert drop_toxic(df, model).count() == 4


def test_report_includes_every_document(spark, sample_dir, sample_documents):
    rows = toxicity_severity(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        row["doc_id"] for row in sample_documents
    )
    assert all(
        0 <= row.severity <= 2 and row.toxic == (row.toxic_probability > 0.5)
        for row in rows
    )
