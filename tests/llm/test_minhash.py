"""Check near-duplicate text clusters against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest

from rulewatch.llm import minhash, overlap
from rulewatch.llm.linking import min_collision_count
from rulewatch.llm.minhash import MinHashConfig, find_near_duplicate_documents
from rulewatch.llm.shingles import build_shingle_sets, compute_minhash_signatures
from tests.compare import assert_rows
from tests.llm.corpus import (
    documents,
    make_mixed_texts,
    reference_connected_components,
    random_words,
)


def reference_shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_duplicate_clusters(texts: list[str | None], width: int) -> list[tuple]:
    shingle_sets = [reference_shingles(text, width) for text in texts]
    pairs = (
        (i, j, len(a & b), len(a) + len(b))
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
    )
    clusters = reference_connected_components(
        range(len(shingle_sets)),
        [
            (i, j)
            for i, j, n_shared, size_sum in pairs
            if n_shared and 5 * n_shared >= 4 * (size_sum - n_shared)
        ],
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in clusters.items()
    ]


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    replacements = dict(
        zip(rng.sample(range(len(original)), n_edits), random_words(rng, n_edits))
    )
    return [replacements.get(i, word) for i, word in enumerate(original)]


def make_near_duplicate_texts(width: int) -> list[str | None]:
    """Generate a shuffled corpus of near-duplicate texts.

    Includes one large group near the Jaccard threshold, many small groups, a transitive chain,
    exact duplicates, and pairs at and just below the threshold.
    """
    rng = random.Random(5)
    base_words = random_words(rng, 120)
    chain_words = random_words(rng, 400)
    texts = [
        apply_random_edits(rng, base_words, rng.randint(0, 32 // width))
        for _ in range(150)
    ]
    for _ in range(60):
        original = random_words(rng, rng.randint(30, 90))
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 12 // width))
            for _ in range(3)
        ]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 9)]
    for prefix, subset_size in (("at", 40), ("under", 39)):
        texts += [
            [f"{prefix}{i}" for i in range(size + width - 1)]
            for size in (subset_size, 50)
        ]
    texts = [
        *map(" ".join, texts),
        *make_mixed_texts(),
        None,
        "",
        "ONE",
        "One  Two",
        "one\ttwo",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("width", [1, 2, 5])
def test_shingle_set_sizes_match_reference(width):
    texts = [text or "" for text in make_mixed_texts()]
    assert list(map(len, build_shingle_sets(pa.array(texts), width))) == [
        len(reference_shingles(text, width)) for text in texts
    ]


def test_signature_collisions_follow_binomial_distribution():
    texts = [
        " ".join(f"{pair}-{i}" for i in range(size))
        for pair in range(3000)
        for size in (40, 50)
    ]
    signatures = compute_minhash_signatures(build_shingle_sets(pa.array(texts), 1), 80)
    matches = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert matches.mean() == pytest.approx(80 * 0.8, abs=0.3)
    assert matches.var() == pytest.approx(80 * 0.8 * 0.2, rel=0.15)
    assert matches.min() >= MinHashConfig().least_matches


def test_min_collision_count():
    assert [
        min_collision_count(4, 0.5, miss_rate) for miss_rate in (1 / 16, 0.3, 5 / 16)
    ] == [1, 1, 2]
    assert min_collision_count(10, 1.0, 1e-6) == 10
    with pytest.raises(ValueError, match="too few"):
        min_collision_count(4, 0.5, 0.01)


def test_clusters_match_brute_force(spark):
    rows = list(enumerate(make_near_duplicate_texts(2)))
    clusters_df = find_near_duplicate_documents(
        documents(spark, [*rows, *rows[:20], (None, "one")]), MinHashConfig(2)
    )
    assert_rows(
        clusters_df, reference_duplicate_clusters(make_near_duplicate_texts(2), 2)
    )


@pytest.mark.parametrize("seed_heads", [0, minhash.SEED_HEADS])
def test_small_chunk_and_block_sizes_preserve_clusters(spark, monkeypatch, seed_heads):
    monkeypatch.setattr(overlap, "BLOCK_SHINGLES", 1000)
    monkeypatch.setattr(minhash, "SEED_HEADS", seed_heads)
    clusters_df = find_near_duplicate_documents(
        documents(spark, enumerate(make_near_duplicate_texts(5))), chunk_documents=7
    )
    assert_rows(
        clusters_df, reference_duplicate_clusters(make_near_duplicate_texts(5), 5)
    )


def test_empty_input(spark):
    assert_rows(find_near_duplicate_documents(documents(spark, [])), [])
