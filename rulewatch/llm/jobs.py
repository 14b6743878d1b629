"""Job entry points that run the corpus operators on stored tables: ``job(spark, source, ...)``.

``source`` is an ``Inputs`` or the directory containing ``documents``, ``labels``, ``embeddings`` and ``pages``.
If no vocabulary is specified, it is loaded from the directory set in ``TOKENIZER_DIR``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulewatch.llm import packing, toxicity
from rulewatch.llm.embedding_dedup import SearchConfig, find_near_duplicate_vectors
from rulewatch.llm.line_dedup import drop_boilerplate
from rulewatch.llm.minhash import MinHashConfig, find_near_duplicate_documents
from rulewatch.llm.quality import evaluate_quality
from rulewatch.llm.sentence_pieces import encode_pieces
from rulewatch.llm.token_counts import count_tokens
from rulewatch.llm.token_files import read_token_files, write_token_files
from rulewatch.llm.tokenization import get_vocabulary_path
from rulewatch.llm.url_filter import filter_urls, build_rule_table
from rulewatch.llm.web import extract_host, extract_visible_text
from rulewatch.sources.inputs import Source, read_stored
from rulewatch.sources.scratch import materialize, output_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2
SEQUENCE_LENGTH = 4096
URL_RULES = (
    "block net/",
    "allow example.net/en/",
    "block example.com/de/",
    "allow org/fr/",
)


def is_held_out() -> Column:
    """Flag the third of the documents whose labels are held out for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def train_toxicity_model(
    spark: SparkSession, source: Source, documents: DataFrame
) -> toxicity.ToxicityModel:
    """Train a toxicity model on the documents whose labels are not held out."""
    return toxicity.train(
        documents, read_stored(spark, source, "labels").filter(~is_held_out())
    )


def toxicity_scores(
    spark: SparkSession,
    source: Source,
    *,
    threshold: float = toxicity.TOXICITY_THRESHOLD
) -> DataFrame:
    """Train on two thirds of the labels, then return each document's toxicity score and toxic spans."""
    documents = read_stored(spark, source, "documents")
    prediction = toxicity.score_toxicity(
        spark, train_toxicity_model(spark, source, documents)
    )
    return documents.select("doc_id", prediction.alias("verdict")).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "verdict.score",
        (F.col("verdict.score") >= threshold).cast("int").alias("predicted"),
        "verdict.spans",
    )


def quality_verdicts(
    spark: SparkSession, source: Source, *, reach: float = 3.0
) -> DataFrame:
    """Mark each document as kept or rejected using outlier thresholds for its language and source."""
    return evaluate_quality(read_stored(spark, source, "documents"), reach=reach)


def embedding_duplicates(
    spark: SparkSession, source: Source, *, threshold: float = 0.95
) -> DataFrame:
    """Cluster vectors with cosine similarity of at least ``threshold`` and mark the first in each cluster as kept."""
    return find_near_duplicate_vectors(
        read_stored(spark, source, "embeddings"), SearchConfig(threshold)
    )


def token_counts(
    spark: SparkSession,
    source: Source,
    *,
    tokenizer: str | None = None,
    limit: int = 1024
) -> DataFrame:
    """Count every document's bytes and tokens, and flag those with more than ``limit`` tokens."""
    counts = count_tokens(
        read_stored(spark, source, "documents"),
        tokenizer or get_vocabulary_path(BYTE_VOCABULARY),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def text_duplicates(
    spark: SparkSession, source: Source, *, shingle_words: int = 2, percent: int = 80
) -> DataFrame:
    """Cluster documents with shingle similarity of at least ``percent`` and mark the first in each cluster as kept."""
    return find_near_duplicate_documents(
        read_stored(spark, source, "documents"), MinHashConfig(shingle_words, percent)
    )


def sentence_piece_ids(
    spark: SparkSession, source: Source, *, model: str | None = None
) -> DataFrame:
    """Encode every document with a SentencePiece model, and check that the ids decode to the same text."""
    encoded = encode_pieces(
        read_stored(spark, source, "documents"),
        model or get_vocabulary_path(PIECE_MODEL),
    )
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "round_trips", "ids"
    )


def pages_without_boilerplate(
    spark: SparkSession, source: Source, *, max_ratio: float = 0.05
) -> DataFrame:
    """Extract each page's text and remove lines that appear on more than ``max_ratio`` of its host's pages."""
    pages = read_stored(spark, source, "pages")
    texts = pages.select(
        "page_id",
        extract_host(F.col("url")).alias("host"),
        extract_visible_text(F.col("html")).alias("text"),
    )
    return drop_boilerplate(
        materialize(texts), "page_id", "host", max_ratio, count_as="n_dropped_lines"
    )


def packed_pieces(
    spark: SparkSession,
    source: Source,
    *,
    tokenizer: str | None = None,
    length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Pack documents into training sequences of ``length`` tokens and return each chunk's position and checksum."""
    documents = read_stored(spark, source, "documents")
    chunks = packing.chunk_documents(
        documents, tokenizer or get_vocabulary_path(WORD_VOCABULARY), length, END_ID
    )
    chunk_metadata = chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_pieces(
        chunk_metadata, length, packing.estimate_shard_count(documents, length)
    )


def export_token_files(
    spark: SparkSession,
    source: Source,
    *,
    tokenizer: str | None = None,
    output: str | None = None
) -> DataFrame:
    """Write token ids to seekable files in ``token_files``, then read them back and summarize each document."""
    output_dir = output_folder(spark, output, "token_files")
    documents = read_stored(spark, source, "documents")
    write_token_files(
        documents, output_dir, tokenizer or get_vocabulary_path(BYTE_VOCABULARY), END_ID
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def url_verdicts(
    spark: SparkSession, source: Source, *, rules: Sequence[str] = URL_RULES
) -> DataFrame:
    """Allow or block each page using the rules that match its URL, falling back to its aliases."""
    return filter_urls(
        read_stored(spark, source, "pages"), build_rule_table(spark, rules)
    )
