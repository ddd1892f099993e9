"""Queries that run each corpus operator with its production settings over the full tables in a folder.

The folder contains `documents.parquet`, `labels.parquet` and `embeddings.parquet`. The results are compact reports
with counts and digests; the operators themselves return the texts, spans and token ids. Tokenizer files are loaded
from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rekindle.errors import ConfigError
from rekindle.llm.documents import text_or_empty
from rekindle.llm.embedding_dedup import find_near_duplicate_vectors
from rekindle.llm.filter_audit import (
    Filter,
    DuplicateFilter,
    audit_filter_orders,
    write_filter_failures,
)
from rekindle.llm.identifiers import BASE_DETECTORS
from rekindle.llm.license_rules import RULES
from rekindle.llm.licenses import scan_licenses
from rekindle.llm.mixing import assign_cyclic_weights, plan_mix
from rekindle.llm.packing import pack_sequences
from rekindle.llm.pii import find_personal_data
from rekindle.llm.search import is_finite_vector, top_inner_products
from rekindle.llm.sharding import assign_shards, write_shards
from rekindle.llm.simhash import find_near_duplicate_groups
from rekindle.llm.substrings import remove_repeated_substrings
from rekindle.llm.token_counts import UnigramVocabulary, count_tokens
from rekindle.llm.toxicity import SeverityModel, fit_severity, score_toxicity
from rekindle.llm.vector_codes import encode_vectors, fit_codebooks
from rekindle.operators.skew import join_lookup
from rekindle.session import checkpoint, create_scratch_folder

SOURCE_WEIGHT_CYCLE = (5, 2, 1)
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"

# Phrases that the licence report always lists, even when a more specific rule suppresses them.
_BASE_PHRASES = ("cc by", "general public license", "all rights reserved")
# Storage overhead per document, for its id and length.
_RECORD_HEADER_BYTES = 16


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def train_severity_model(spark: SparkSession, folder: str) -> SeverityModel:
    """Train a three-grade severity model (harmless, toxic, severe) on the folder's binary labels."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    return fit_severity(documents, labels, "toxic", split_top_grade=True)


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's licences, with the match count and first and last position of three common phrases."""
    base_rules = [
        index for index, rule in enumerate(RULES) if rule.pattern in _BASE_PHRASES
    ]
    base_matches = F.filter("matches", lambda match: match.rule.isin(base_rules))

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches.start).cast("long").alias("first_word"),
        F.array_max(base_matches.start).cast("long").alias("last_word"),
        format_labels(base_matches.label).alias("base_labels"),
        format_labels(F.concat(base_matches.label, "licenses")).alias("labels"),
        "score",
        format_labels(F.col("licenses")).alias("resolved_labels"),
    )


def unigram_token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's pre-token count, and its most likely segmentation's token count and log-probability."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    )
    token_counts = count_tokens(read_table(spark, folder, "documents"), vocabulary)
    return token_counts.select("doc_id", "n_pretokens", "n_tokens", "log_probability")


def toxicity_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's expected severity (0 to 2), its grade, and whether it is `toxic`."""
    scored = score_toxicity(
        read_table(spark, folder, "documents"), train_severity_model(spark, folder)
    )
    return scored.select(
        "doc_id",
        "severity",
        "toxic_probability",
        "grade",
        (F.col("grade") > 0).alias("toxic"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SimHash of 4-word shingles and its near-duplicate group (links differ by up to 4 bits)."""
    groups = find_near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def best_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five other vectors by inner product for each `vec_id` divisible by 50.

    Components are quantised in steps of 1/256 so that scores are exact.
    """
    finite = read_table(spark, folder, "embeddings").filter(
        is_finite_vector(F.col("embedding"))
    )
    quantised = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    vectors = finite.select("vec_id", quantised.alias("embedding"))
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def with_checksums(pieces: DataFrame) -> DataFrame:
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences, and report each piece's position and token id checksum."""
    pieces = pack_sequences(
        read_table(spark, folder, "documents"),
        tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
    )
    report_columns = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    return with_checksums(pieces).select(*report_columns)


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Report each vector's near-duplicate links and group within its label, at cosine similarity 0.98 or higher."""
    return find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), threshold=0.98
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the word count `taken` from each document for a corpus-sized mix, with at most three copies of each."""
    documents = read_table(spark, folder, "documents")
    plan = plan_mix(
        documents,
        assign_cyclic_weights(documents, SOURCE_WEIGHT_CYCLE),
        share=1.0,
        max_repeats=3,
    )
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's identifier counts per base detector, a digest of their spans, and all spans to redact."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kinds = [detector.kind for detector in BASE_DETECTORS]
    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_substring_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's bytes covered by 50-byte substrings of earlier documents, and a digest of the rest."""
    return remove_repeated_substrings(
        read_table(spark, folder, "documents"), window=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def shard_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle and write the documents into 40 shards, and list each stored document's position, size and checksum."""
    sharded = assign_shards(
        read_table(spark, folder, "documents"), shards=40, as_stored=True
    )
    return write_shards(sharded, f"{create_scratch_folder(spark)}/shards").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + _RECORD_HEADER_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def vector_code_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each vector's 16-byte code and quantisation error, its label's total error, and a codebook digest."""
    embeddings = read_table(spark, folder, "embeddings")
    codebooks = fit_codebooks(embeddings, parts=16, entries=64, rounds=2, scale=256)
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.flat)).encode()
    ).hexdigest()
    # Wrap the label in a struct to make the join null-safe.
    label_key = F.struct("label").alias("label")
    encoded = checkpoint(
        encode_vectors(embeddings, codebooks).select(
            "vec_id", "code", "error", label_key
        )
    )
    label_errors = checkpoint(
        encoded.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    return join_lookup(encoded, label_errors, ["label"], ["vec_id"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def quality_filters() -> dict[str, Filter]:
    """Return filters that reject short (A), repetitive (B), uppercase-heavy (C), markup (D) or duplicate (E) text."""
    text = text_or_empty()
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    n_words = F.size(words).cast("long")
    return {
        "A": n_words < 200,
        "B": 100 * F.size(F.array_distinct(words)).cast("long") < 50 * n_words,
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long")
        > 3 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
        "E": DuplicateFilter(text),
    }


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report total, good and toxic documents removed at each step of each `quality_filters` ordering, by language."""
    labels = read_table(spark, folder, "labels")
    failures = write_filter_failures(
        read_table(spark, folder, "documents"), quality_filters(), part=F.col("lang")
    )
    audit = audit_filter_orders(
        failures,
        {
            "good_lost": labels.filter("quality = 1"),
            "toxic_lost": labels.filter("toxic = 1"),
        },
    )
    metric_columns = [
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        "good_lost",
        "toxic_lost",
        "shapley",
    ]
    return audit.select(
        "part",
        F.array_join("filter_order", "").alias("filter_order"),
        "step",
        *metric_columns,
    )
