"""Pipeline from raw documents to packed training sequences, in five stages that each read a materialized table.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All but the last stage
preserve the input columns, including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from kinreach.llm.decontamination import decontaminate
from kinreach.llm.frames import stored
from kinreach.llm.jaccard_join import JaccardJoin
from kinreach.llm.language_id import filter_known_languages, fit_language_profiles
from kinreach.llm.packing import pack
from kinreach.llm.queries import read_benchmark, read_documents, tokenizer_path
from kinreach.llm.secret_examples import generate_synthetic_findings
from kinreach.llm.secret_scan import redact_secrets, train_secret_forest
from kinreach.llm.tokens import tokenize_into_pieces
from kinreach.session import settings

# Executor memory usage has grown by the last stage, so use small Arrow batches to leave room for the tokenizer's
# word cache.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language profiles on the labelled rows, then drop texts that are null, have no letters or match none."""
    return filter_known_languages(docs, fit_language_profiles(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate texts, keeping the row with the lowest doc_id in each group."""
    return JaccardJoin().deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark text. Null and empty texts are kept."""
    return decontaminate(docs, read_benchmark(spark, sf_dir))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. No rows are dropped, and rows without secrets are unchanged."""
    forest = train_secret_forest(generate_synthetic_findings(spark))
    scanned = redact_secrets(
        docs.select(struct("*").alias("row"), "text", "source"), forest, path="source"
    )
    n_chars = when(col("n_secrets") > 0, length("text")).otherwise(col("row.n_chars"))
    redacted = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return scanned.select(redacted.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their pieces into sequences of at most 2,048 tokens.

    A null text yields only the end token. Each piece carries its token ``ids`` and their checksum; use
    ``assemble_sequences`` to concatenate the pieces.
    """
    with settings(spark, SMALL_ARROW_BATCH_CONF):
        packed = pack(tokenize_into_pieces(docs, tokenizer_path())).pieces.withColumn(
            "ids_crc32", crc32("ids")
        )
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", filter_languages),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, writing each stage's output to the shared checkpoint directory as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
