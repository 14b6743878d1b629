"""Check quality counts against a reference implementation and verify per-group thresholds."""

import random
import re
from collections import Counter

from rulewatch.llm import jobs
from rulewatch.llm.quality import BUCKET_GROWTH, Rule, fit_thresholds, evaluate_quality
from rulewatch.sources.inputs import read_stored
from tests.compare import assert_rows
from tests.llm.corpus import documents, make_mixed_texts, random_prose, random_words


def reference_quality_counts(text: str | None) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            start + k
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_counts_and_base_rules_match_reference(spark):
    unique_words = [f"w{i}" for i in range(50)]
    boundary_cases = [
        unique_words[:49],
        unique_words,
        unique_words[:25] + ["x"] * 25,
        unique_words[:25] + ["x"] * 26,
    ]
    texts = [
        *make_mixed_texts(),
        "a a a",
        "a a a a",
        "a b c\na b c\n\n \n \na b c ",
        "<#> $%&|* @",
        *map(" ".join, boundary_cases),
    ]
    rows = [
        (doc_id, text, None, None)
        for doc_id, text in [*enumerate(texts), (20, texts[20]), (None, "no id")]
    ]
    verdicts_df = evaluate_quality(documents(spark, rows))
    assert_rows(
        verdicts_df.drop("kept", "broken_rules"),
        [(row[0], *reference_quality_counts(row[1])) for row in rows],
    )
    assert verdicts_df.filter("base_failed and kept or kept is null").isEmpty()


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many distinct trigrams, about ten pairs collide on a 32-bit hash.
    unique_text = " ".join(map(str, range(300_000)))
    verdicts_df = evaluate_quality(
        documents(spark, [(1, unique_text), (2, f"{unique_text} 7 8 9")])
    )
    assert_rows(verdicts_df.select("doc_id", "n_repeat_words"), [(1, 0), (2, 6)])


def test_outlier_thresholds_depend_on_source_and_language(spark):
    rng = random.Random(2)
    table_text = " | ".join(f"column{i}" for i in range(100))
    baseline_rows = [(random_prose(rng, 100), "en", "news") for _ in range(400)] + [
        (table_text, "en", "tables"),
        (table_text, "de", "tables"),
    ] * 40
    cases = {
        -1: (table_text, "en", "news", "symbols"),
        -2: (table_text, "en", "tables", ""),
        -3: (table_text, "de", "small source", ""),
        -4: (table_text, "en", "small source", "symbols"),
        -5: (table_text, "small language", None, "symbols"),
        -6: (
            " ".join(word * 5 for word in random_words(rng, 100)),
            "en",
            "news",
            "word_length",
        ),
        -7: (random_prose(rng, 100) + " 5% & more", "en", "news", ""),
    }
    rows = [
        (doc_id, *row[:3])
        for doc_id, row in [*enumerate(baseline_rows), *cases.items()]
    ]
    rejected = (
        evaluate_quality(documents(spark, rows))
        .filter("not kept")
        .select("doc_id", "broken_rules")
        .collect()
    )
    actual = {doc_id: rules.split(",")[-1] for doc_id, rules in rejected}
    assert actual == {doc_id: case[3] for doc_id, case in cases.items() if case[3]}


def test_approximate_quartiles_bound_exact_values_regardless_of_partitioning(spark):
    rng = random.Random(3)
    values_by_group = {
        1: [rng.randrange(5000) for _ in range(3000)],
        2: [0] * 500 + [70] * 496,
        3: [9000] * 4,
    }
    rows = [
        (group, 9, value, 100, False)
        for group, values in values_by_group.items()
        for value in values
    ]
    counts_df = spark.createDataFrame(
        rows, "group long, language long, n long, per long, base_failed boolean"
    )
    rules = {"ratio": Rule("n", "per", 0, two_sided=True)}
    limits, repartitioned_limits = (
        {
            row.group: row.limits.ratio
            for row in fit_thresholds(counts_df.repartition(n), rules, 0, 30).collect()
        }
        for n in (1, 7)
    )
    assert limits == repartitioned_limits
    for group, values in (values_by_group | {3: [row[2] for row in rows]}).items():
        q1, q3 = (
            sorted(values)[len(values) * quartile // 4 - 1] / 100 for quartile in (1, 3)
        )
        assert q1 / BUCKET_GROWTH <= limits[group].low <= q1
        assert q3 <= limits[group].high <= q3 * BUCKET_GROWTH


def test_empty_input_and_no_valid_rows(spark):
    assert_rows(evaluate_quality(documents(spark, [])), [])
    assert_rows(
        evaluate_quality(documents(spark, [(1, None)])),
        [(1, 0, 0, 0, 0, 0, True, False, "")],
    )


def test_verdicts_match_sample_labels(spark, larger_sample_data):
    labels_df = read_stored(spark, larger_sample_data, "labels")
    rows = (
        jobs.quality_verdicts(spark, larger_sample_data)
        .filter("not base_failed")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert sum(row.kept == row.quality for row in rows) > 0.99 * len(rows)
