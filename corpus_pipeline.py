"""Build training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output and the source table directory.
All stages except the last preserve the document schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import queries
from reelhouse.llm.jaccard_join import jaccard_join
from reelhouse.llm.mixing import apply_mix, word_count
from reelhouse.llm.packing import bucket_sequences
from reelhouse.llm.toxicity import score_toxicity
from reelhouse.operators.skew import broadcast_if_few_rows
from reelhouse.scratch import materialize, materialize_counted, releases_scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in ``sf_dir``.

    Documents with null or empty text are kept.
    """
    training_tables = (
        queries.read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    scored = score_toxicity(
        _with_document_struct(docs, "text"),
        queries.train_default_toxicity_model(*training_tables),
    )
    return scored.filter(F.col("score") < queries.TOXICITY_THRESHOLD).select(
        "document.*"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each connected component of near-duplicates.

    Rows are also deduplicated on id and text. Otherwise, rows with a null id or no words belong
    to no component, and rows that share an id are kept or dropped together.
    """
    near_duplicate_ids = (
        jaccard_join(docs, count_links=False)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    near_duplicate_ids = broadcast_if_few_rows(
        near_duplicate_ids, near_duplicate_ids.count()
    )
    retained_docs = _with_document_struct(docs, "doc_id", "text").join(
        near_duplicate_ids, "doc_id", "left_anti"
    )

    # Only rows with duplicate ids are shuffled. Hashing the join key makes the join null-safe.
    key_counts = docs.groupBy(F.xxhash64("doc_id").alias("key")).count()
    duplicate_keys, num_duplicate_keys = materialize_counted(
        key_counts.filter("count > 1")
    )
    if num_duplicate_keys:
        keyed = retained_docs.withColumn("key", F.xxhash64("doc_id"))
        duplicate_keys = broadcast_if_few_rows(duplicate_keys, num_duplicate_keys)
        deduplicated = keyed.join(duplicate_keys, "key", "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
        retained_docs = keyed.join(duplicate_keys, "key", "left_anti").unionByName(
            deduplicated
        )
    return retained_docs.select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the default source mix, returning each zero, one or two times."""
    plan = queries.plan_default_mix(
        _with_document_struct(docs, "doc_id", "source"), word_count("document.text")
    )
    return apply_mix(plan).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into token id sequences. A document sampled twice is chunked twice."""
    return bucket_sequences(queries.build_default_chunks(docs), key=queries.CHUNK_KEY)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


@releases_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the documents in ``sf_dir``, materializing between stages."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    for _, stage in intermediate_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _with_document_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and nest the full row in ``document`` to avoid column name collisions."""
    return docs.select(*columns, F.struct("*").alias("document"))
