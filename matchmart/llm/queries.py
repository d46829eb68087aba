"""Queries that run each corpus operator with its production parameters on a full table from an input directory."""

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm import mtree
from matchmart.llm.bpe import decode_documents, encode_documents
from matchmart.llm.bpe_vocabulary import Vocabulary
from matchmart.llm.chat import format_conversations, parse, extract_loss_text
from matchmart.llm.embedding_dedup import LshConfig, cluster_embeddings
from matchmart.llm.packing import pack_documents
from matchmart.llm.passages import remove_repeated_passages
from matchmart.llm.secrets import SecretForest, fit_secret_forest, scan_secrets
from matchmart.llm.simhash import cluster_by_simhash, with_clusters
from matchmart.llm.starter_findings import generate_starter_findings
from matchmart.llm.surrogates import replace_personal_data
from matchmart.llm.tables import read_table
from matchmart.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

SURROGATE_SECRET_CONF = "spark.matchmart.surrogateSecret"
TOXICITY_THRESHOLD = 0.7
SEQUENCE_TOKENS = 1024
RANK_FILE = "byte_bpe_50k.tiktoken"

_log = logging.getLogger(__name__)


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogate values."""
    key = spark.conf.get(SURROGATE_SECRET_CONF, "")
    if not key:
        _log.warning(
            "%s is not set, so anyone can recompute the surrogate of a guessed value",
            SURROGATE_SECRET_CONF,
        )
    replaced = replace_personal_data(
        _read_documents(spark, data_dir).select("doc_id", "text"), key
    )
    return replaced.select(
        "doc_id", "text", F.size("surrogates").alias("n_replaced"), "surrogates"
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation in `turns`, parse it back, and return digests of its turns and loss text.

    Hashing collects each conversation into one row, so unlike formatting it does not scale to unbounded conversations.
    """
    text = F.col("text")
    lines = F.transform(
        parse(text),
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_text = extract_loss_text(text, F.col("loss_spans"))
    parsed = F.struct("part", lines.alias("lines"), loss_text.alias("learned"))
    parts = format_conversations(turns).select(
        "conv_id", parsed.alias("read"), F.length(text).alias("chars")
    )
    conversations = parts.groupBy("conv_id").agg(
        F.array_sort(F.collect_list("read")).alias("parts"),
        F.sum("chars").alias("formatted_chars"),
    )
    all_lines = F.flatten("parts.lines")
    all_loss_text = F.array_join("parts.learned", "")
    return conversations.select(
        "conv_id",
        F.size(all_lines).cast("long").alias("n_turns"),
        F.sha2(F.array_join(all_lines, ""), 256).alias("turns_sha256"),
        F.length(all_loss_text).cast("long").alias("loss_chars"),
        F.sha2(all_loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on `documents` using the labels in `data_dir`, excluding the one-third holdout set."""
    return fit_toxicity(
        documents,
        read_table(documents.sparkSession, data_dir, "labels").filter(~_is_held_out()),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag the third whose labels were held out from training."""
    documents = _read_documents(spark, data_dir)
    scored = score_toxicity(documents, toxicity_model(documents, data_dir))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = cluster_by_simhash(
        _read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return clusters.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def secret_forest(spark: SparkSession) -> SecretForest:
    return fit_secret_forest(generate_starter_findings(spark))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact the credentials in each document and report their original offsets."""
    scanned = scan_secrets(
        _read_documents(spark, data_dir).select("doc_id", "text", "source"),
        secret_forest(spark),
    )
    secrets = F.filter("findings", lambda finding: finding["is_secret"])
    return scanned.select(
        "doc_id", "text", F.size(secrets).alias("n_secrets"), secrets.alias("secrets")
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, return the top 5 other embeddings by inner product after 8-bit quantization."""
    vectors = mtree.quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    return mtree.top_k(
        mtree.build_index(vectors), vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary.from_rank_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
    decoded = decode_documents(
        encode_documents(_read_documents(spark, data_dir), vocabulary), vocabulary
    )
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    documents = _read_documents(spark, data_dir).select(
        "doc_id", "text", F.length("text").alias("chars")
    )
    removed_chars = F.coalesce(F.col("chars") - F.length("text"), F.lit(0)).alias(
        "removed_chars"
    )
    return remove_repeated_passages(documents).select(
        "doc_id", "text", removed_chars, "removed_spans"
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence, keeping near-duplicates in separate sequences."""
    documents = _read_documents(spark, data_dir).select("doc_id", "text", "source")
    return pack_documents(
        with_clusters(documents, shingle_words=4, max_distance=4),
        SEQUENCE_TOKENS,
        F.col("cluster"),
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label and flag the representative to keep from each cluster."""
    clusters = cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), LshConfig(threshold=0.93)
    )
    return clusters.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
