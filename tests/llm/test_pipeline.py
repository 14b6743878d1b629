"""End-to-end tests of the corpus pipeline, from filtering through sequence packing."""

import random

from tokenizers import Tokenizer

import corpus_pipeline
from rulewatch.llm import jobs
from rulewatch.llm.tokenization import get_vocabulary_path
from rulewatch.sources.scratch import materialize
from tests.compare import assert_rows
from tests.llm.corpus import documents, random_prose, random_words
from tests.llm.test_toxicity import make_toxic_words


def write_inputs(spark, input_dir, rows, labels) -> str:
    docs_df = documents(spark, rows).selectExpr(
        "*", "cast(length(text) as long) as n_chars"
    )
    docs_df.write.parquet(f"{input_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    return str(input_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    rng = random.Random(10)
    footer = "\nMade up footer of the site"
    clean = {
        doc_id: random_prose(rng, 5000 if doc_id == 0 else 150) for doc_id in range(150)
    }
    toxic = {doc_id: " ".join(make_toxic_words(rng, 150)) for doc_id in range(200, 260)}
    low_quality = {
        300: None,
        301: "",
        302: "too short",
        303: "again " * 100,
        304: "### ".join(random_words(rng, 100)),
        None: clean[1],
    }
    duplicates = {400: clean[3], 401: clean[4] + " more", 402: clean[5] + footer * 3}
    corpus = (
        {doc_id: text + footer * (doc_id % 2) for doc_id, text in clean.items()}
        | toxic
        | low_quality
        | duplicates
    )
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in (*clean, *toxic)]
    input_dir = write_inputs(spark, tmp_path, corpus.items(), labels)

    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    remaining_ids, expected_dtypes = set(corpus), docs_df.dtypes
    for (_, stage), removed in zip(
        corpus_pipeline.STAGES, (toxic, low_quality, {}, duplicates)
    ):
        docs_df, remaining_ids = materialize(
            stage(spark, docs_df, input_dir)
        ), remaining_ids - set(removed)
        assert docs_df.dtypes == expected_dtypes
        assert_rows(docs_df.select("doc_id"), [(doc_id,) for doc_id in remaining_ids])
    assert_rows(
        docs_df.select("doc_id", "text", "n_chars"),
        [(doc_id, text, len(text)) for doc_id, text in clean.items()],
    )

    tokenizer = Tokenizer.from_file(get_vocabulary_path(jobs.WORD_VOCABULARY))
    token_counts = [
        (doc_id, len(tokenizer.encode(text, add_special_tokens=False)) + 1)
        for doc_id, text in clean.items()
    ]
    assert_rows(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, input_dir)
        .groupBy("doc_id")
        .sum("length"),
        token_counts,
    )


def test_drop_near_duplicates_removes_duplicate_rows(spark):
    rng = random.Random(11)
    first, second, third = sorted(random_prose(rng, 80) for _ in range(3))
    rows = [
        *[(1, first)] * 40,
        *[(2, first)] * 2,
        (3, third),
        (3, second),
        (4, None),
        (4, None),
        (5, ""),
        (None, "x"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = corpus_pipeline.drop_near_duplicates(spark, docs_df, "")
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(1, first), (3, second), (4, None), (5, "")],
    )


def test_empty_corpus(spark, tmp_path):
    assert_rows(
        corpus_pipeline.run_pipeline(spark, write_inputs(spark, tmp_path, [], [])), []
    )
