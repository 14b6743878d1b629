"""Toxic span detection and document scoring with a token-level conditional random field (CRF).

``fit_model`` trains directly on token-level annotations. When only document-level labels are
available, ``train`` first derives weak token labels from them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulewatch.llm.batches import (
    Words,
    to_binary_array,
    flatten_bytes,
    select_id_and_text,
    to_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    broadcast_per_worker,
    segment_sums,
    slice_text_batches,
    sanitize_text,
)
from rulewatch.llm.crf import Tagger, fit_tagger, minimise_rprop
from rulewatch.llm.shingles import build_shingle_sets, compute_minhash_signatures
from rulewatch.operators.joins import lookup_join
from rulewatch.sources.scratch import materialize

TOXICITY_THRESHOLD = 0.7
SPAN_THRESHOLD = 0.5
PREDICTION_SCHEMA = "struct<score: double, spans: array<struct<start: long, end: long, probability: double>>>"

# Priors for offending words: their share of all words, and the probability that a document
# containing one is labelled toxic.
OFFENDING_SHARE, OFFENDING_PRECISION = 0.001, 0.9


@dataclass(frozen=True)
class SampleLimits:
    """Upper limits on the ``documents`` sampled per label and the ``tokens`` used to fit the CRF."""

    documents: int = 10_000
    tokens: int = 600_000


@dataclass(frozen=True)
class ToxicityModel:
    """A token tagger and the logistic calibration weights that map its marginals to a document score."""

    tagger: Tagger
    calibration: np.ndarray

    def judge(self, texts: pa.Array) -> pa.Array:
        words, starts, ends = tokenize(texts)
        marginals = self.tagger.marginals(words)
        text_ids = offsets_to_segment_ids(words.offsets)
        scores = _sigmoid(
            _calibration_features(marginals, words.offsets) @ self.calibration
        ) * (np.diff(words.offsets) > 0)

        flagged = np.flatnonzero(marginals >= SPAN_THRESHOLD)
        span_bounds = np.flatnonzero(
            np.diff(flagged + text_ids[flagged], prepend=-2, append=-2) != 1
        )
        first = flagged[span_bounds[:-1]]
        last = flagged[span_bounds[1:] - 1]
        max_probs = np.maximum.reduceat(marginals[flagged], span_bounds[:-1])
        spans = pa.record_batch(
            {"start": starts[first], "end": ends[last], "probability": max_probs}
        ).to_struct_array()
        spans_by_text = to_list_array(
            spans, np.searchsorted(text_ids[first], np.arange(len(texts) + 1))
        )
        return pa.record_batch(
            {"score": scores, "spans": spans_by_text}
        ).to_struct_array()


def score_toxicity(
    spark: SparkSession, model: ToxicityModel, text_col: str = "text"
) -> Column:
    """Return a struct of the text's toxicity ``score`` (0 to 1) and toxic ``spans``, without a shuffle.

    A span is the half-open code point range [``start``, ``end``) of consecutive tokens whose toxic
    probability is at least ``SPAN_THRESHOLD``. A text that is null or has no tokens scores 0.
    """
    broadcast_model = broadcast_per_worker(
        spark, ToxicityModel, model.tagger, model.calibration
    )

    @F.arrow_udf(PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        batches = slice_text_batches([pa.record_batch({"text": texts})], 2 << 20)
        return pa.concat_arrays(
            [broadcast_model.value.judge(batch["text"]) for batch in batches]
        )

    return predict(sanitize_text(text_col))


def tokenize(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Split non-null texts into alphanumeric tokens, returned with their start and end code point offsets."""
    data, offsets = flatten_bytes(texts)
    is_alphanumeric = np.char.isalnum(
        np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<U1")
    )
    char_byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    text_starts = np.searchsorted(char_byte_offsets, offsets)
    continues_token = np.zeros(len(char_byte_offsets), bool)
    continues_token[1:-1] = is_alphanumeric[:-1] & is_alphanumeric[1:]
    continues_token[text_starts] = False
    starts = np.flatnonzero(is_alphanumeric & ~continues_token[:-1])
    ends = np.flatnonzero(is_alphanumeric & ~continues_token[1:]) + 1

    segments = to_binary_array(
        data,
        np.append(
            char_byte_offsets[np.column_stack([starts, ends]).ravel()], len(data)
        ),
    )
    words = Words.of(
        segments.take(2 * np.arange(len(starts))), np.searchsorted(starts, text_starts)
    )
    base_offsets = text_starts[offsets_to_segment_ids(words.offsets)]
    return words, starts - base_offsets, ends - base_offsets


def train(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> ToxicityModel:
    """Train a model from document-level labels (``doc_id``, ``toxic`` as 1 or 0), using only text features.

    Null labels are ignored, and a document with conflicting labels counts as toxic. Unless both
    classes are present, the model finds no spans and gives all texts the same score.
    """
    doc_labels = labels.filter(F.col("toxic").isin(0, 1)).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = materialize(
        doc_labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    )
    n_toxic, n_labelled = doc_labels.agg(
        F.count_if(F.col("toxic") == 1), F.count("*")
    ).first()
    toxic_share = (n_toxic + 0.5) / (n_labelled + 1)
    sample = materialize(_sample_documents(documents, doc_labels, limits))
    return fit_model(
        label_tokens(sample, toxic_share, limits.tokens), toxic_share, limits.tokens
    )


def _sample_documents(
    documents: DataFrame, doc_labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Tokenize a bounded sample of documents per label and drop near-duplicates using MinHash.

    Duplicates are not independent evidence: every rare word in a heavily duplicated toxic text would look offending.
    """
    label_dfs = (
        doc_labels.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"))
        for label in (0, 1)
    )
    sampled_labels = reduce(
        DataFrame.union, (df.limit(limits.documents) for df in label_dfs)
    )

    def tokenize_and_hash(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, 2 << 20):
            words, _, _ = tokenize(batch["text"])
            signatures = compute_minhash_signatures(
                build_shingle_sets(batch["text"], 5), 3
            ).tolist()
            tokens = to_list_array(words.distinct.take(words.codes), words.offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "toxic": batch["toxic"],
                    "tokens": tokens,
                    "marks": signatures,
                }
            )

    texts = select_id_and_text(documents).join(F.broadcast(sampled_labels), "doc_id")
    tokenized = materialize(
        texts.mapInArrow(
            tokenize_and_hash,
            "doc_id long, toxic int, tokens array<string>, marks array<long>",
        )
    )
    minhashes = tokenized.select("doc_id", F.explode("marks").alias("mark"))
    min_doc_ids = minhashes.groupBy("mark").agg(F.min("doc_id").alias("first"))
    duplicates = (
        lookup_join(minhashes, min_doc_ids, "mark")
        .filter(F.col("doc_id") != F.col("first"))
        .select("doc_id")
        .distinct()
    )
    return (
        tokenized.join(F.broadcast(duplicates), "doc_id", "left_anti")
        .drop("marks")
        .dropDuplicates(["doc_id"])
    )


def label_tokens(sample: DataFrame, toxic_share: float, max_tokens: int) -> DataFrame:
    """Return sampled documents, up to ``max_tokens`` in total, with weak labels (``tags``) for their ``tokens``.

    Tokens in clean documents are tagged 0. In toxic documents, the tag depends on the word's
    log-likelihood ratio of being offending versus occurring by chance: 1 if it outweighs the prior,
    0 if it is not positive, and null in between, which leaves the tag for the CRF to infer.
    """
    n_toxic, n_clean = sample.agg(
        *[F.count_if(F.col("toxic") == label) + 0.5 for label in (1, 0)]
    ).first()
    base_rate = n_toxic / (n_toxic + n_clean)
    # The sample over-represents the minority class, which scales all odds by the same factor.
    odds = (
        OFFENDING_PRECISION
        / (1 - OFFENDING_PRECISION)
        * n_toxic
        / n_clean
        * max(1, (1 - toxic_share) / toxic_share)
    )
    sample_precision = odds / (1 + odds)
    toxic_llr = log(sample_precision / base_rate)
    clean_llr = log((1 - sample_precision) / (1 - base_rate))
    llr = F.when(F.col("toxic") == 1, toxic_llr).otherwise(clean_llr)
    doc_words = sample.select(
        "toxic",
        F.explode(F.array_distinct(F.transform("tokens", F.lower))).alias("word"),
    )
    candidate_words = (
        doc_words.groupBy("word")
        .agg(F.sum(llr).alias("support"))
        .filter(F.col("support") > 0)
    )

    selected_docs = materialize(_limit_to_token_budget(sample, max_tokens))
    token_positions = selected_docs.filter(F.col("toxic") == 1).select(
        "doc_id", F.posexplode(F.transform("tokens", F.lower)).alias("at", "word")
    )
    is_offending = F.col("support") + log(OFFENDING_SHARE) > 0
    flagged_positions = (
        lookup_join(token_positions, candidate_words, "word")
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.when(is_offending, F.col("at"))).alias("offending"),
            F.collect_list(F.when(~is_offending, F.col("at"))).alias("doubtful"),
        )
    )

    def tag_token(_: Column, pos: Column) -> Column:
        return (
            F.when(F.array_contains("offending", pos), 1)
            .when(F.array_contains("doubtful", pos), None)
            .otherwise(0)
        )

    return selected_docs.join(flagged_positions, "doc_id", "left").select(
        "doc_id", "toxic", "tokens", F.transform("tokens", tag_token).alias("tags")
    )


def _limit_to_token_budget(examples: DataFrame, max_tokens: int) -> DataFrame:
    """Select whole documents in hash order, using at most half of ``max_tokens`` per label."""
    sizes = examples.select(
        "doc_id",
        "toxic",
        F.size("tokens").alias("size"),
        F.xxhash64("doc_id").alias("rank"),
    )
    sizes = (
        sizes.filter(F.col("size").between(1, max_tokens // 10))
        .orderBy("rank")
        .limit(max_tokens)
    )
    running_total = F.sum("size").over(Window.partitionBy("toxic").orderBy("rank"))
    selected_ids = (
        sizes.withColumn("spent", running_total)
        .filter(F.col("spent") <= max_tokens // 2)
        .select("doc_id")
    )
    return examples.join(F.broadcast(selected_ids), "doc_id", "left_semi")


def fit_model(
    examples: DataFrame, toxic_share: float, max_tokens: int = SampleLimits.tokens
) -> ToxicityModel:
    """Fit the CRF and its score calibration on at most ``max_tokens`` tokens from the examples.

    Each example has a ``doc_id``, a ``toxic`` label, ``tokens``, and per-token ``tags`` of 1, 0 or
    null. Scores are calibrated for a corpus in which ``toxic_share`` of the documents are toxic.
    """
    table = (
        _limit_to_token_budget(examples, max_tokens)
        .select("doc_id", "toxic", "tokens", "tags")
        .toArrow()
        .sort_by("doc_id")
    )
    tokens = table["tokens"].combine_chunks()
    labels = table["toxic"].to_numpy()
    words = Words.of(tokens.flatten(), sizes_to_offsets(tokens.value_lengths()))
    tagger = fit_tagger(
        words, table["tags"].combine_chunks().flatten().fill_null(-1).to_numpy()
    )

    features = _calibration_features(tagger.marginals(words), words.offsets)
    n_toxic = max(labels.sum(), 1)
    sample_weights = np.where(
        labels == 1,
        1,
        n_toxic / max(len(labels) - n_toxic, 1) * (1 - toxic_share) / toxic_share,
    )

    def gradient(calibration: np.ndarray) -> np.ndarray:
        return (
            features.T @ (sample_weights * (_sigmoid(features @ calibration) - labels))
            + 0.1 * calibration
        )

    return ToxicityModel(
        tagger, minimise_rprop(gradient, np.zeros(features.shape[1]), 500)
    )


def _calibration_features(marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build per-text features: an intercept, the probability of any toxic token, and the log toxic token count.

    Marginals are squared first so that many small probabilities do not accumulate in long texts.
    """
    squared_marginals = marginals**2
    any_toxic = -np.expm1(
        segment_sums(np.log1p(-squared_marginals.clip(max=1 - 1e-9)), offsets)
    )
    return np.column_stack(
        [
            np.ones(len(any_toxic)),
            any_toxic,
            np.log1p(segment_sums(squared_marginals, offsets)),
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
