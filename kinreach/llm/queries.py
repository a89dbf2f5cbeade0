"""Predefined queries over a corpus directory containing ``documents.parquet`` and ``benchmark.parquet``.

Each query applies one operator to all documents and returns its results, with digests in place of texts and tokens.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    col,
    crc32,
    lit,
    nvl,
    octet_length,
    regexp_replace,
    sha2,
    sort_array,
    trim,
    zeroifnull,
)

from kinreach.llm.batches import text_bytes
from kinreach.llm.decontamination import find_contamination
from kinreach.llm.frames import stored
from kinreach.llm.jaccard_join import JaccardJoin
from kinreach.llm.language_id import identify_languages, fit_language_profiles
from kinreach.llm.masked_lm import score_pseudo_likelihood, train_masked_model
from kinreach.llm.packing import pack
from kinreach.llm.quality import (
    calibrate_bands,
    apply_quality_rules,
    compute_quality_metrics,
)
from kinreach.llm.secret_examples import generate_synthetic_findings
from kinreach.llm.secret_scan import redact_secrets, train_secret_forest
from kinreach.llm.sharding import (
    assign_shards,
    build_uniform_topology,
    compute_placement,
)
from kinreach.llm.substring_dedup import remove_repeated_passages
from kinreach.llm.tokens import tokenize_into_pieces

TOKENIZER_FILE = "word_bpe_49k.json"
SHARDS = 24


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/benchmark.parquet")


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the default tokenizer's path in ``tokenizer_dir``, falling back to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and Jaccard similarity of at least 0.8."""
    return (
        JaccardJoin()
        .components(read_documents(spark, sf_dir))
        .select("doc_id", "n_shingles", "component_id")
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's count of words removed in repeated 35-word windows, and a digest of the remaining words."""
    deduplicated_df = remove_repeated_passages(
        read_documents(spark, sf_dir).select("doc_id", "text")
    )
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    digest = sha2(nvl(normalized_text, lit("")), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. Profiles are fit on two thirds of the corpus; the rest is held out for evaluation."""
    fold = crc32(col("doc_id").cast("string")) % 3
    docs = read_documents(spark, sf_dir)
    profiles = fit_language_profiles(docs.filter(fold != 1))
    predictions_df = identify_languages(docs.select("doc_id", "text"), profiles)
    return predictions_df.select(
        "doc_id", fold.eqNullSafe(1).alias("held_out"), "lang_pred", "score"
    )


def pseudo_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the whole corpus."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    return score_pseudo_likelihood(docs, train_masked_model(docs)).drop("text")


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the placement of each document piece in training sequences of at most 2,048 tokens."""
    pieces = tokenize_into_pieces(
        read_documents(spark, sf_dir), tokenizer_path(tokenizer_dir)
    )
    return pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")).pieces


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, the matched items and its longest verbatim match in words."""
    contamination_df = find_contamination(
        read_documents(spark, sf_dir).select("doc_id", "text"),
        read_benchmark(spark, sf_dir),
    )
    item_ids = array_distinct(array_compact("matches.item_id"))
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(sort_array(item_ids), ","), 256).alias("items_sha256"),
        "contaminated",
        zeroifnull(array_max("matches.length")).alias("longest_match"),
    )


def redacted_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's candidate and secret counts and a digest of its redacted text, using ``source`` as its path."""
    forest = train_secret_forest(generate_synthetic_findings(spark))
    return redact_secrets(read_documents(spark, sf_dir), forest, path="source").select(
        "doc_id",
        "n_candidates",
        "n_secrets",
        array_max("secrets.probability").alias("top_probability"),
        sha2("text", 256).alias("redacted_sha256"),
    )


def compression_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, with compression bands calibrated on the whole corpus."""
    metrics_df = stored(
        compute_quality_metrics(
            read_documents(spark, sf_dir).select("doc_id", "text")
        ).drop("text")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    flagged_df = apply_quality_rules(metrics_df, calibrate_bands(metrics_df))
    return flagged_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "ratio", "flaw"
    )


def hash_tree_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's placement among 24 shards in two regions, and its shard after adding a 25th in a third region."""
    size = octet_length(text_bytes()).cast("long") + 8
    checksum = crc32(text_bytes())
    docs = stored(
        read_documents(spark, sf_dir).select(
            "doc_id", size.alias("size"), checksum.alias("text_crc32")
        )
    )
    scaled_out_shard = compute_placement(
        col("doc_id"), build_uniform_topology(SHARDS + 1)
    )["shard"].alias("grown_shard")
    assigned_df = assign_shards(
        docs, build_uniform_topology(SHARDS), content="text_crc32"
    )
    return assigned_df.select(
        *docs.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        scaled_out_shard,
        "region",
        "rack",
    )
