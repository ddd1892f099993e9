import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from rekindle.errors import ConfigError
from rekindle.llm.filter_audit import audit_filter_orders, write_filter_failures
from rekindle.llm.queries import quality_filters
from rekindle.session import create_local_df
from tests.llm.support import (
    add_conflicting_columns,
    generate_text,
    collect_sorted_tuples,
)


def reference_audit(
    documents: list[tuple], filter_names: str, good_ids: set
) -> list[tuple]:
    """Audit every filter order by brute force, given (doc_id, partition, failed filters) tuples."""
    steps, total_removed = [], Counter()
    for partition in {partition or "" for _, partition, _ in documents}:
        partition_docs = [
            (doc_id, failures or "")
            for doc_id, doc_partition, failures in documents
            if (doc_partition or "") == partition
        ]
        for order in permutations(filter_names):
            remaining, already_removed = partition_docs, []
            for step, name in enumerate(order, 1):
                removed = [doc for doc in remaining if name in doc[1]]
                remaining = [doc for doc in remaining if name not in doc[1]]
                redundant = sum(name in failures for _, failures in already_removed)
                unique = sum(f == name for _, f in partition_docs)
                good_removed = sum(doc_id in good_ids for doc_id, _ in removed)
                steps.append(
                    (
                        partition,
                        list(order),
                        step,
                        name,
                        len(remaining),
                        len(removed),
                        redundant,
                        good_removed,
                        unique,
                    )
                )
                already_removed, total_removed[partition, name] = (
                    already_removed + removed,
                    total_removed[partition, name] + len(removed),
                )
    return sorted(
        ((*step, total_removed[step[0], step[3]]) for step in steps), key=repr
    )


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_counts_match_brute_force_for_every_filter_order(
    spark, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rng, filter_names = random.Random(0), "wxyz"
    documents = [
        (
            rng.choice([n, n, 7, None]),
            rng.choice(["en", "", None]),
            "".join(rng.sample(filter_names, n % 5)),
        )
        for n in range(300)
    ]
    documents += [
        (900, "clean", None),
        (901, "doomed", filter_names),
        (901, "doomed", filter_names),
    ]
    df = add_conflicting_columns(
        create_local_df(spark, documents, "doc_id long, lang string, text string"),
        "id",
        "part",
        "verdict_0",
    )
    failures = write_filter_failures(
        df, {name: F.col("text").contains(name) for name in filter_names}, F.col("lang")
    )
    good_ids_df = create_local_df(
        spark,
        [(n,) for n in [*range(1, 200, 3), 7, 901, 901, 5000, None]],
        "doc_id long",
    )
    assert collect_sorted_tuples(
        audit_filter_orders(failures, {"lost": good_ids_df})
    ) == reference_audit(documents, filter_names, {*range(1, 200, 3), 901})


def test_each_filter_writes_failing_ids_at_threshold_boundaries(spark, docs, tmp_path):
    hundred_words = generate_text(1, 100)
    texts = {
        1: generate_text(2, 200).replace(" ", "\x0b"),
        2: generate_text(3, 199) + "\N{NO-BREAK SPACE}more ",
        3: f"{hundred_words} {hundred_words}",
        4: f"{hundred_words} {hundred_words} {hundred_words.split()[0]}",
        5: "ABC" + "É" * 96 + "\N{GRINNING FACE}",
        6: "ABC" + "É" * 96,
        7: generate_text(4, 300_000) + " a|b",
        8: None,
        9: "",
    }
    df = docs(*texts.items(), (10, texts[1]), (1, texts[1]), (None, texts[1]))
    write_filter_failures(df, quality_filters(), folder=f"{tmp_path}/audit")
    rows_by_filter = {
        name: spark.read.parquet(f"{tmp_path}/audit/failing/{name}").collect()
        for name in "ABCDE"
    }
    failing_ids = {
        name: sorted(row.doc_id for row in rows)
        for name, rows in rows_by_filter.items()
    }
    assert failing_ids == {
        "A": [2, 5, 6, 8, 9],
        "B": [4],
        "C": [6],
        "D": [7],
        "E": [9, 10],
    }


def test_ids_are_exploded_by_prefix_only_after_shuffle(docs, no_broadcasts):
    audit_df = audit_filter_orders(
        write_filter_failures(docs("a", "a"), quality_filters()), {"lost": docs("a")}
    )
    plan = audit_df._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan and "LeftSemi" in plan
    assert not any(
        "Generate" in stage.splitlines()[1]
        for stage in plan.split("Exchange hashpartitioning(id")[1:]
    )


def test_empty_input_returns_no_rows_and_empty_filters_raise(docs):
    assert audit_filter_orders(
        write_filter_failures(docs(), quality_filters()), {"lost": docs()}
    ).isEmpty()
    with pytest.raises(ConfigError):
        audit_filter_orders(write_filter_failures(docs("a"), {}))
