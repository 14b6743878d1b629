"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables.
Every stage except the last preserves the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulewatch.llm import jobs, toxicity
from rulewatch.llm.batches import configure_arrow_batch_size
from rulewatch.llm.joins import deduplicate_by_id, exclude_documents
from rulewatch.llm.line_dedup import drop_boilerplate
from rulewatch.llm.minhash import find_near_duplicate_documents
from rulewatch.llm.packing import pack_documents
from rulewatch.llm.quality import evaluate_quality
from rulewatch.llm.tokenization import get_vocabulary_path
from rulewatch.sources.inputs import read_stored
from rulewatch.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on ``labels``. Null and empty texts are kept."""
    configure_arrow_batch_size(spark)
    model = jobs.train_toxicity_model(
        spark, sf_dir, read_stored(spark, sf_dir, "documents")
    )
    return docs.filter(
        toxicity.score_toxicity(spark, model)["score"] < toxicity.TOXICITY_THRESHOLD
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source.

    If a row is rejected, all rows with the same ``doc_id`` are dropped. Rows with a null id are also dropped.
    """
    return exclude_documents(docs, evaluate_quality(docs).filter(~F.col("kept")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip each source's boilerplate lines from its texts and recompute ``n_chars``. No rows are dropped."""
    return drop_boilerplate(docs, "doc_id", "source").withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each near-duplicate cluster, ordered by ``doc_id`` and then by text.

    Rows with the same id count as one document. Texts with no words are kept, and rows with a null id are dropped.
    """
    configure_arrow_batch_size(spark)
    canonical_docs = exclude_documents(
        docs, find_near_duplicate_documents(docs).filter(~F.col("kept"))
    )
    return deduplicate_by_id(
        canonical_docs, docs.groupBy("doc_id").count().filter(F.col("count") > 1)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and sequence position. A null text yields only the end token."""
    configure_arrow_batch_size(spark)
    chunks = pack_documents(
        docs,
        get_vocabulary_path(jobs.WORD_VOCABULARY),
        jobs.SEQUENCE_LENGTH,
        jobs.END_ID,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each so that executor loss recomputes at most one stage."""
    docs = read_stored(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
