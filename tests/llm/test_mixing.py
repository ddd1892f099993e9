import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from rekindle.llm.documents import row_key
from rekindle.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from rekindle.llm.queries import read_table, source_mix
from rekindle.session import create_local_df
from tests.llm.support import assert_no_python_udfs, add_conflicting_columns

SCHEMA = "doc_id long, text string, source string"


def assert_within_one_document(plan, get_source):
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[get_source(row)].append(row)
    for rows in rows_by_source.values():
        target = rows[0].target
        rate = rows[0].target / rows[0].source_size
        assert rows[0].source_size == sum(row.size for row in rows)
        assert abs(sum(row.size * row.copies for row in rows) - target) < max(
            row.size for row in rows
        )
        assert {row.copies for row in rows} <= {math.floor(rate), math.ceil(rate)}


def test_weights_cycle_by_code_point_with_null_last(spark):
    sources = ["B", "a", "é", "\uffee", "😀", None]
    df = create_local_df(
        spark, [(0, "", source) for source in sources[::-1] * 2], SCHEMA
    )
    assert dict(assign_cyclic_weights(df, (5, 2, 1)).collect()) == dict(
        zip(sources, [5, 2, 1, 5, 2, 1])
    )


def test_redistributes_shortfall_from_capped_sources(spark):
    sizes = {"tiny": 10, "small": 100, "large": 500, None: 390, "wordless": 0}
    df = create_local_df(
        spark,
        [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())],
        SCHEMA,
    )
    plan_df = plan_mix(df, {"tiny": 10, "small": 3, "large": 3, None: 1, "wordless": 3})
    assert_no_python_udfs(plan_df)
    targets = {"tiny": 30, "small": 300, "large": 502.5, None: 167.5, "wordless": 0}
    assert dict(plan_df.select("source", "target").collect()) == pytest.approx(targets)


def test_deep_sampling_tree_preserves_totals_and_inclusion_probabilities(
    spark, no_broadcasts
):
    rows = [
        (doc_id, "w " * (2 if doc_id % 2 else 40), "ab"[doc_id % 3 == 0])
        for doc_id in range(3000)
    ]
    df = create_local_df(spark, rows, SCHEMA)
    weights = {"a": 1, "b": 4}
    plan = sorted(plan_mix(df, weights, fan_in=7).collect())
    assert_within_one_document(plan, lambda row: row.source)
    for source, rate in (("a", 0.3), ("b", 2.4)):
        for size in (2, 40):
            copies = [
                row.copies for row in plan if (row.source, row.size) == (source, size)
            ]
            assert sum(copies) / len(copies) == pytest.approx(rate, abs=0.06)
    assert sorted(plan_mix(df.repartition(5), weights, fan_in=7).collect()) == plan


def reference_pivotal_sample(sizes, fraction, draws, final_draws):
    """Return the sampled document IDs, updating all probabilities after each pivotal step in exact arithmetic."""
    probs, sorted_ids = dict.fromkeys(sizes, fraction), sorted(
        sizes, key=sizes.get, reverse=True
    )
    for i, pivot in enumerate(sorted_ids):
        remaining_ids, size = sorted_ids[i + 1 :], sizes[pivot]
        mass, headroom = (
            sum(sizes[other] * abs(bound - probs[other]) for other in remaining_ids)
            for bound in (0, 1)
        )
        gain, loss = min(size * (1 - probs[pivot]), mass), min(
            size * probs[pivot], headroom
        )
        if gain and draws[pivot] * (gain + loss) < loss:
            probs |= {
                other: probs[other] * (1 - gain / mass) for other in remaining_ids
            }
            probs[pivot] += gain / size
        elif gain and loss:
            probs |= {
                other: 1 - (1 - probs[other]) * (1 - loss / headroom)
                for other in remaining_ids
            }
            probs[pivot] -= loss / size
    assert sum(0 < prob < 1 for prob in probs.values()) <= 1
    return {doc_id for doc_id, prob in probs.items() if final_draws[doc_id] < prob}


@pytest.mark.parametrize("fraction", [Fraction(1, 16), Fraction(5, 8)])
def test_pivotal_sampling_matches_reference(spark, fraction):
    sizes = {doc_id: 1 + doc_id**2 for doc_id in range(30)}
    df = create_local_df(
        spark, [(doc_id, "w " * size, "x") for doc_id, size in sizes.items()], SCHEMA
    )
    hashes = (F.xxhash64(F.lit(7), F.lit(level), row_key("source")) for level in (0, 1))
    draws = (
        dict(df.select("doc_id", F.shiftrightunsigned(hash_col, 11) / 2**53).collect())
        for hash_col in hashes
    )
    mixed_df = mix_sources(df, {"x": 1}, share=float(fraction), seed=7)
    assert {row.doc_id for row in mixed_df.collect()} == reference_pivotal_sample(
        sizes, fraction, *draws
    )


def test_oversized_document_keeps_its_inclusion_probability(spark):
    sizes = (300, 40, 30, 5, 1)
    rows = [
        (doc_id, "w " * sizes[doc_id % 5], f"s{doc_id // 5}")
        for doc_id in range(10_000)
    ]
    df = create_local_df(spark, rows, SCHEMA)
    rates_df = (
        plan_mix(df, assign_cyclic_weights(df, (1,)), share=0.3)
        .groupBy("size")
        .avg("copies")
    )
    assert dict(rates_df.collect()) == pytest.approx(
        dict.fromkeys(sizes, 0.3), abs=0.035
    )


def test_copies_are_distributed_across_duplicate_rows(spark):
    df = add_conflicting_columns(
        create_local_df(
            spark, [(1, "w " * 10, "x")] * 1000 + [(2, "w " * 10, "y")], SCHEMA
        ),
        "rows",
        "turn",
    )
    weights = {"x": 571.4, "y": 1}
    plan = plan_mix(df, weights, share=572.4 / 1001).filter("source = 'x'").collect()
    assert plan[0].target == pytest.approx(5714) and {row.copies for row in plan} == {
        0,
        1,
    }
    assert sum(row.size * row.copies for row in plan) in (5710, 5720)
    mixed_df = mix_sources(df, weights, share=572.4 / 1001)
    assert mixed_df.columns == df.columns and mixed_df.filter(
        "source = 'x'"
    ).count() == sum(row.copies for row in plan)


def test_each_source_is_within_tolerance_of_target(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    plan_df = source_mix(spark, data_dir).join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    for _, sampled_size, target in (
        plan_df.groupBy("source").agg(F.sum("taken"), F.max("target")).collect()
    ):
        assert sampled_size == pytest.approx(target, rel=0.05)


def test_edge_case_rows_are_upsampled_unchanged(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (1, "c", "x"),
        (None, "d", "x"),
        (2, None, "x"),
        (3, "e " * 99_994, "x"),
    ]
    unweighted_row = (1, "a " * 100_000, "y")
    df = add_conflicting_columns(
        create_local_df(spark, [*rows, unweighted_row], SCHEMA),
        "copies",
        "row_key",
        "size",
    )
    mixed_df = mix_sources(df, {"x": 1, "absent": 5})
    assert mixed_df.columns == df.columns
    assert Counter(map(tuple, mixed_df.collect())) == Counter(
        row + ("mine",) * 4 for row in rows * 2
    )


def test_empty_input_returns_no_rows(spark):
    df = create_local_df(spark, [], SCHEMA)
    assert mix_sources(df, assign_cyclic_weights(df, (1,))).collect() == []


def test_report_meets_source_targets(spark, sample_dir, sample_documents):
    documents = {row["doc_id"]: row for row in sample_documents}
    plan = source_mix(spark, sample_dir).collect()
    sizes = {
        doc_id: len(row["text"].encode().split()) for doc_id, row in documents.items()
    }
    assert {row.doc_id: row.size for row in plan} == sizes
    assert_within_one_document(plan, lambda row: documents[row.doc_id]["source"])
    assert all(row.taken == row.size * row.copies <= 3 * row.size for row in plan)
    targets = {documents[row.doc_id]["source"]: row.target for row in plan}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in plan))
