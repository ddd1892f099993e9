import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rekindle.llm.grid_cells import GridCellCache
from rekindle.llm.queries import vector_code_report
from rekindle.llm.vector_codes import decode_vector, encode_vectors, fit_codebooks
from rekindle.session import create_local_df
from tests.llm.support import add_conflicting_columns, collect_sorted_tuples

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_nearest(
    points: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distances = np.square(points[:, None] - entries).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def reference_product_quantization(
    vectors: list[list[float]], parts: int, entries: int
) -> tuple[list, list[bytes], list[int]]:
    """Return codebooks, codes and errors after two brute-force k-means iterations on equal-length vectors in id order."""
    codebooks, codes, errors = [], [], 0
    for points in np.split(
        np.floor(256 * np.array(vectors, float)).astype(int), parts, axis=1
    ):
        codebook = points[:entries].copy()
        for _ in range(2):
            assignments, _ = brute_force_nearest(points, codebook)
            for entry in set(assignments):
                codebook[entry] = points[assignments == entry].sum(axis=0) // np.sum(
                    assignments == entry
                )
        assignments, distances = brute_force_nearest(points, codebook)
        codebooks, codes, errors = (
            [*codebooks, codebook.tolist()],
            [*codes, assignments.tolist()],
            errors + distances,
        )
    return codebooks, [bytes(code) for code in zip(*codes)], errors.tolist()


@pytest.mark.parametrize("side", [None, 1, 3, 1000])
@pytest.mark.parametrize(("spread", "width"), [(2, 1), (3, 4), (200, 4), (50, 9)])
def test_grid_cache_matches_brute_force_including_ties(side, spread, width):
    rng = np.random.default_rng(spread)
    cache = GridCellCache(
        rng.integers(-spread, spread, (37, width)), side, max_cells=300
    )
    for points in rng.integers(-2 * spread, 2 * spread, (4, 250, width)):
        assert np.array_equal(
            cache.nearest(points), brute_force_nearest(points, cache.entries)
        )
        assert len(cache.known) <= 300 + 250


def test_grid_cache_computes_each_cell_once_and_prunes_most_entries(monkeypatch):
    rng = np.random.default_rng(0)
    cache = GridCellCache(rng.normal(0, 32, (64, 4)).astype(int))
    points = rng.normal(0, 32, (5000, 4)).astype(int)
    candidate_mask = cache.contenders(points)
    assert candidate_mask.mean() < 0.2
    monkeypatch.delattr(GridCellCache, "undominated")
    assert np.array_equal(
        cache.contenders(points // cache.side * cache.side), candidate_mask
    )


def test_report_matches_brute_force_reference(spark, data_root, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "120")
    rows = (
        pq.read_table(f"{data_root}/sf0.01/embeddings.parquet")
        .sort_by("vec_id")
        .to_pylist()
    )
    codebooks, codes, errors = reference_product_quantization(
        [row["embedding"] for row in rows], parts=16, entries=64
    )
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row["label"]] += error
    encoded = zip(rows, codes, errors)
    expected = [
        (row["vec_id"], code.hex(), error, error_by_label[row["label"]], digest)
        for row, code, error in encoded
    ]
    assert (
        sorted(collect_sorted_tuples(vector_code_report(spark, f"{data_root}/sf0.01")))
        == expected
    )


def test_drops_invalid_vectors_pads_short_ones_and_keeps_duplicates(spark):
    valid_rows = [
        (1, [-0.5, 0.1, 0.3]),
        (1, [0.2]),
        (2, []),
        (2, []),
        (3, [0.9, -0.9, 1e3]),
        (None, [-0.001, 0.0, 0.7]),
    ]
    invalid_rows = [(0, None), (0, [0.1, None]), (0, [math.nan] * 9), (0, [-math.inf])]
    df = create_local_df(
        spark,
        [*invalid_rows, *reversed(valid_rows)],
        "vec_id long, embedding array<double>",
    ).repartition(3)
    codebooks = fit_codebooks(
        add_conflicting_columns(df, "component", "count"), parts=2, entries=4
    )
    expected, codes, errors = reference_product_quantization(
        [(vector + [0] * 4)[:4] for _, vector in valid_rows], parts=2, entries=4
    )
    assert codebooks.entries.tolist() == expected
    encoded_df = encode_vectors(
        add_conflicting_columns(df, "code", "error"), codebooks
    ).select("vec_id", "code", "error")
    assert collect_sorted_tuples(encoded_df) == sorted(
        zip([vec_id for vec_id, _ in valid_rows], codes, errors), key=repr
    )


def test_reconstruction_error_matches_reported_error(spark):
    vectors = np.random.default_rng(1).normal(0, 0.2, (80, 6))
    df = create_local_df(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())], SCHEMA
    )
    codebooks = fit_codebooks(df, parts=3, entries=16)
    for row in (
        encode_vectors(df, codebooks)
        .withColumn("meant", decode_vector(F.col("code"), codebooks))
        .collect()
    ):
        assert (
            np.square(
                np.floor(256 * np.array(row.meant))
                - np.floor(256 * vectors[row.vec_id])
            ).sum()
            == row.error
        )
    assert (
        df.select(decode_vector(F.lit(None).cast("binary"), codebooks)).first()[0]
        is None
    )


@pytest.mark.parametrize("count", [0, 70])
def test_report_groups_null_labels_and_handles_empty_input(
    spark, tmp_path, no_broadcasts, count
):
    rows = [
        (n, [math.sin(n * dim) for dim in range(32)], n % 2 or None)
        for n in range(count)
    ]
    create_local_df(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    report = vector_code_report(spark, str(tmp_path)).collect()
    totals = [
        sum(row.error for row in report if row.vec_id % 2 == parity)
        for parity in (0, 1)
    ]
    assert sorted((row.vec_id, row.label_error) for row in report) == [
        (n, totals[n % 2]) for n in range(count)
    ]


def test_rejects_overflowing_values_and_extra_dimensions(spark):
    with pytest.raises(OverflowError):
        fit_codebooks(create_local_df(spark, [(0, [1e30], 0)], SCHEMA))
    codebooks = fit_codebooks(create_local_df(spark, [(0, [1.0], 0)], SCHEMA), parts=1)
    with pytest.raises(Exception, match="cover only 1"):
        encode_vectors(
            create_local_df(spark, [(0, [1.0, 2.0], 0)], SCHEMA), codebooks
        ).collect()
