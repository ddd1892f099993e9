import random
import re
from itertools import combinations

import pytest
import xxhash

from rekindle.llm.queries import simhash_groups
from rekindle.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from rekindle.session import create_local_df
from tests.llm.support import (
    add_conflicting_columns,
    generate_text,
    reference_connected_components,
    collect_sorted_tuples,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(1, len(words) - 3))
        if words
    ]
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * bit_column.count("1") > len(hashes)] for bit_column in zip(*hashes)
        ),
        2,
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize(
    ("distance", "block_size"), [(4, 1024), (4, 3), (1, 1024), (7, 20)]
)
def test_connected_components_match_brute_force(spark, distance, block_size):
    rng, fingerprints = random.Random(distance), set()

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    for _ in range(300):
        base_fingerprint = rng.getrandbits(64)
        fingerprints |= {
            base_fingerprint,
            flip_random_bits(base_fingerprint, rng.choice([distance, distance + 1])),
        }
    fingerprints |= {flip_random_bits(2**64 - 1, rng.randint(0, 5)) for _ in range(200)}
    reference_edges = [
        (to_signed_int64(a), to_signed_int64(b))
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    ]
    nodes = [to_signed_int64(value) for value in fingerprints]
    fingerprints_df = create_local_df(
        spark, [(node,) for node in nodes * 2], "fingerprint long"
    )
    edges = link_fingerprints(fingerprints_df, distance, block_size).collect()
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, reference_edges)


def test_report_matches_brute_force(spark, docs, sample_documents, tmp_path):
    long_text = generate_text(1, 70_000)
    edge_case_texts = [
        None,
        "",
        " \n",
        "One",
        "one  TWO\tthree",
        "É a\u00a0b\x1cc d e",
        "a b c d e",
        long_text,
        long_text + " more",
    ]
    texts = [*edge_case_texts, *(row["text"] for row in sample_documents)]
    docs(*texts).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = [reference_simhash(text) for text in texts]
    doc_ids = range(len(texts))
    reference_edges = [
        (a, b)
        for a, b in combinations(doc_ids, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    components = reference_connected_components(doc_ids, reference_edges)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in doc_ids
    ]
    assert (
        sorted(map(tuple, simhash_groups(spark, str(tmp_path)).collect())) == expected
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(docs, no_broadcasts):
    common_text = generate_text(1, 900)
    other_text = generate_text(2, 50)
    null_id_text = generate_text(3, 50)
    near_duplicates = [
        (doc_id, common_text if doc_id % 2 else f"{common_text} {doc_id}")
        for doc_id in range(10, 200)
    ]
    rows = [
        *near_duplicates,
        (None, common_text),
        (5, other_text),
        (5, other_text),
        (5, "short"),
        (None, null_id_text),
        (None, null_id_text),
    ]
    df = add_conflicting_columns(
        docs(*rows), "node", "rank", "leader", "fingerprint", "row_key"
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    expected = [near_duplicates[0], (5, other_text), (5, "short"), (None, null_id_text)]
    assert collect_sorted_tuples(deduplicated_df.select("doc_id", "text")) == sorted(
        expected, key=repr
    )
    assert collect_sorted_tuples(
        find_near_duplicate_groups(df).groupBy("component_id").count()
    ) == [(10, 191), (5, 3), (None, 2)]


def test_empty_input_returns_no_rows(docs):
    assert drop_near_duplicates(docs()).collect() == []
