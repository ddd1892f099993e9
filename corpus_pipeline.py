"""Preprocess raw documents into packed training sequences.

The pipeline filters toxic documents, removes near duplicates, sanitises PII, resamples the sources to their target
weights, then tokenises and packs the result. Each stage's output is written as Parquet to the session's shared folder
and read back, so losing an executor never recomputes an earlier stage.

All stages but the last preserve their input columns, including extra ones, and empty input produces empty output. Texts
are not truncated, and null text is treated as empty: it is non-toxic, duplicates any other empty text, and is packed as
a single end token. Rows with a null id or source are processed normally. Identical rows are deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rekindle.llm import queries
from rekindle.llm.mixing import assign_cyclic_weights, mix_sources
from rekindle.llm.packing import pack_sequences
from rekindle.llm.pii import sanitise
from rekindle.llm.simhash import drop_near_duplicates
from rekindle.llm.toxicity import drop_toxic
from rekindle.session import create_scratch_folder
from rekindle.sources.files import write_parquet
from rekindle.sources.location import Location


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a model on the labelled documents in `sf_dir` and drop documents with a toxicity probability above 0.5."""
    return drop_toxic(docs, queries.train_severity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal identifiers, and terms that reveal them, in the text. No documents are dropped."""
    return sanitise(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their id."""
    return mix_sources(
        docs,
        assign_cyclic_weights(docs, queries.SOURCE_WEIGHT_CYCLE),
        share=1.0,
        max_repeats=3,
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packed sequence segments with their token ids. `example_id` distinguishes copies of a document."""
    return queries.with_checksums(
        pack_sequences(docs, queries.tokenizer_path(queries.PACKING_TOKENIZER))
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", remove_personal_data),
    ("mixing", mix),
    ("packing", pack),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Stage outputs are written under `output_dir` and must not already exist. If it is omitted, they are written to a
    scratch folder that is deleted when the application ends.
    """
    folder = Location(spark, output_dir or create_scratch_folder(spark))
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), folder / name)
    return docs
