from collections import Counter

import corpus_pipeline
from rekindle.session import create_local_df
from tests.llm.support import add_conflicting_columns, generate_text

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_folder(spark, data_dir, texts, labels):
    rows = [
        (doc_id, text, None, [None, "a", "b"][i % 3], len(text or ""))
        for i, (doc_id, text) in enumerate(texts)
    ]
    documents_df = add_conflicting_columns(
        create_local_df(spark, rows, DOCUMENT_SCHEMA),
        "severity",
        "spans",
        "copies",
        "rank",
    )
    documents_df.write.parquet(f"{data_dir}/documents.parquet")
    create_local_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return documents_df


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The toxic term and the email address are synthetic.
    clean_rows = [(doc_id, generate_text(doc_id, 40)) for doc_id in range(60)]
    toxic_rows = [
        (doc_id, f"{generate_text(doc_id, 40)} blarg") for doc_id in range(60, 80)
    ]
    long_text = generate_text(100, 3000)
    edge_case_rows = [
        (100, long_text),
        (101, f"{generate_text(101, 40)} zq@mail.example"),
        (102, None),
        (None, generate_text(103, 40)),
    ]
    duplicate_rows = [
        (200, f"{long_text} again"),
        (201, clean_rows[0][1]),
        (202, ""),
        clean_rows[1],
    ]
    labels = [(doc_id, int(doc_id >= 60)) for doc_id in range(10, 75)]
    documents_df = write_folder(
        spark,
        tmp_path,
        clean_rows + toxic_rows + edge_case_rows + duplicate_rows,
        labels,
    )

    packed_rows = corpus_pipeline.run_pipeline(
        spark, str(tmp_path), f"{tmp_path}/out"
    ).collect()
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == documents_df.dtypes for df in stage_dfs)
    non_toxic, deduplicated, sanitised, mixed = (
        Counter(tuple(row[:2]) for row in df.collect()) for df in stage_dfs
    )
    assert non_toxic == Counter(clean_rows + edge_case_rows + duplicate_rows)
    assert deduplicated == Counter(clean_rows + edge_case_rows)
    assert (
        sanitised - deduplicated == {(101, f"{generate_text(101, 40)} [EMAIL]"): 1}
        and sanitised.total() == deduplicated.total()
    )
    assert set(mixed) < set(sanitised) and 1 < max(mixed.values()) <= 3
    assert Counter(row.doc_id for row in packed_rows if row.start == 0) == Counter(
        doc_id for doc_id, _ in mixed.elements()
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    write_folder(spark, tmp_path, [], [])
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
