"""Convert texts to sets of 64-bit word shingle hashes and compute their MinHash signatures."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rulewatch.llm.batches import sizes_to_offsets, offsets_to_segment_ids

# Approximate number of products per block when computing signatures, sized to fit in the CPU cache.
BLOCK_PRODUCTS = 1 << 17


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of the ``shingle_size``-word shingles in each non-null text.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_size``
    words produces a single shingle of all its words, and a text without words produces none.
    """
    split_texts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(split_texts.flatten()).to_numpy() > 0
    offsets = sizes_to_offsets(is_word)[split_texts.offsets.to_numpy()]
    words = (
        split_texts.flatten()
        .filter(is_word)
        .cast(pa.large_binary())
        .dictionary_encode()
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_pylist()), np.uint64
    )

    # Zero-pad each text so that shingles never span two texts and short texts still fill one shingle.
    padded_hashes = np.zeros(len(words) + (len(texts) + 1) * shingle_size, np.uint64)
    padded_hashes[
        np.arange(len(words)) + offsets_to_segment_ids(offsets) * shingle_size
    ] = word_hashes[words.indices.to_numpy()]
    shingle_hashes = np.zeros(len(padded_hashes) - shingle_size, np.uint64)
    for shift in range(shingle_size):
        shingle_hashes = mix64(
            shingle_hashes + padded_hashes[shift : shift - shingle_size]
        )

    n_words = np.diff(offsets)
    starts = offsets[:-1] + np.arange(len(texts)) * shingle_size
    ends = starts + np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
    return [
        _deduplicate_sorted(shingle_hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def compute_minhash_signatures(
    shingle_sets: list[np.ndarray], n_permutations: int
) -> np.ndarray:
    """Return one signature per set. Two signatures match at a coordinate with probability equal to the Jaccard similarity.

    Each coordinate uses its own permutation. Its value is a hash of the set's minimum shingle under
    that permutation, with the coordinate index in the lowest byte. All empty sets share one signature.
    """
    if n_permutations > 256:
        raise ValueError("a signature has at most 256 coordinates")
    salts = mix64(np.arange(1, n_permutations + 1, dtype=np.uint64))
    multipliers = (salts.astype(np.uint32) | 1)[:, None]
    signatures = np.zeros((len(shingle_sets), n_permutations), np.uint64)
    for signature, shingles in zip(signatures, shingle_sets):
        if len(shingles):
            low_bits, block_size = shingles.astype(np.uint32), max(
                1, BLOCK_PRODUCTS // len(shingles)
            )
            min_indices = [
                (multipliers[start : start + block_size] * low_bits).argmin(axis=1)
                for start in range(0, n_permutations, block_size)
            ]
            signature[:] = shingles[np.concatenate(min_indices)] + salts
    return mix64(signatures).view(np.int64) << 8 | np.arange(n_permutations)
