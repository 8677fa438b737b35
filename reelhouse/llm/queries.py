"""Queries that run the operators with production settings on ``<table>.parquet`` tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.embedding_dedup import near_duplicate_vectors
from reelhouse.llm.html_extraction import extract_main_text
from reelhouse.llm.jaccard_join import jaccard_join
from reelhouse.llm.license_scan import scan_licenses
from reelhouse.llm.mixing import assign_cyclic_weights, plan_mix, word_count
from reelhouse.llm.packing import bucket_sequences, tokenize_into_chunks
from reelhouse.llm.top_k import exact_top_k, quantize_vector
from reelhouse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from reelhouse.operators.skew import broadcast_if_few_rows
from reelhouse.scratch import materialize

TOXICITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

# The checksum breaks sort ties and avoids skew when different texts have a null or duplicate id.
CHUNK_KEY = ("doc_id", "start", "ids_crc32")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return pages.select("page_id", "url", "text", n_chars, "n_blocks", "n_kept_blocks")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label and identify the vector to keep."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return near_duplicate_vectors(embeddings, group_column="label", threshold=0.93)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    documents = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan = plan_default_mix(doc_sizes, F.col("size"))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a 0.8 Jaccard threshold on five-word shingles."""
    clusters = jaccard_join(read_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each license statement and its span, or one row of nulls for a document with none."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", F.inline_outer("licenses"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training sequences from all documents, each with a checksum of its token ids."""
    chunks = build_default_chunks(read_table(spark, data_dir, "documents"))
    return bucket_sequences(chunks.drop("ids"), key=CHUNK_KEY)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    documents = read_table(spark, data_dir, "documents")
    model = train_default_toxicity_model(
        documents, read_table(spark, data_dir, "labels")
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted,
        "n_windows",
        "n_hits",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding by quantized inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_vector(F.col("embedding"), 256).alias("embedding")
    )
    neighbours = exact_top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)
    return neighbours.withColumnRenamed("candidate_id", "vec_id")


def train_default_toxicity_model(
    documents: DataFrame, labels: DataFrame
) -> ToxicityModel:
    """Train on the labelled documents, excluding the held-out third."""
    train_labels = labels.filter(~_is_held_out()).select("doc_id", "toxic")
    texts = documents.select("doc_id", "text")
    return train_toxicity_model(
        texts.join(broadcast_if_few_rows(train_labels, train_labels.count()), "doc_id")
    )


def plan_default_mix(documents: DataFrame, size: Column) -> DataFrame:
    """Plan a mix 1.5 times the size of the corpus, sampling each document at most twice."""
    weights = assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    return plan_mix(documents, weights, size, volume=MIX_VOLUME, max_epochs=2)


def build_default_chunks(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks of at most 4,096 tokens, each with an ``ids_crc32`` checksum.

    ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_into_chunks(
        documents, tokenizer_path, EOS_TOKEN_ID, max_length=4096
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1
