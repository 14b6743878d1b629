"""Small test corpora and reference implementations of shared steps. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = [
    "an",
    "be",
    "ch",
    "do",
    "el",
    "fü",
    "gé",
    "ing",
    "ka",
    "lo",
    "mi",
    "ñu",
    "or",
    "pre",
    "st",
    "tion",
    "ur",
]

# Synthetic texts designed to exercise edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "one",
    "  two   spaces  \n\n\nand lines \n x\ny\n",
    "It's don't we'll 'S 'tis l'été 3.14 1,000 a1b2 x×y İ. İstanbul!",
    "a<|endoftext|>b <|endoftext|> <|startoftext|>.<|endoftext| <s></s><unk> <0x0A>",
    "日本語のテキスト。한국어 문장, हिन्दी पाठ. Привет, мир! 🙂👩\u200d👩\u200d👧",
    "no\u00a0 break\u2003 em\u3000 wide\u0085 next\x1c sep\x00nul e\u0301. =\u0338a",
    "a" * 3000 + " " * 70 + "ab" * 500,
]

# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMN_NAMES = [
    "count",
    "kept",
    "score",
    "ids",
    "start",
    "length",
    "group",
    "page",
    "line",
    "node",
    "rule",
    "host",
    "_tag",
    "a.b",
]


def random_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def random_prose(rng: random.Random, n_words: int) -> str:
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [20, 2, 1])[0]
        for word in random_words(rng, n_words)
    ).strip()


def make_mixed_texts() -> list[str | None]:
    """Return the edge-case texts, typical texts, an exact duplicate and one very long text."""
    rng = random.Random(1)
    typical_texts = [random_prose(rng, rng.randint(1, 300)) for _ in range(40)]
    return [
        *EDGE_CASE_TEXTS,
        *typical_texts,
        typical_texts[0],
        random_prose(rng, 60_000),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)``, adding the conflicting columns."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(
            padded_rows, "doc_id long, text string, lang string, source string"
        ).coalesce(3)
    )


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
