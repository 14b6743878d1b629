"""Quality rules with thresholds fitted per language and source instead of fixed cutoffs."""

from collections.abc import Callable, Mapping
from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulewatch.llm.batches import sanitize_text
from rulewatch.llm.joins import skew_aware_join, hash_key
from rulewatch.operators.joins import lookup_join
from rulewatch.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Growth factor between sketch bucket bounds. All ratios of 32-bit counts fit in fewer than 9,000 buckets.
BUCKET_GROWTH = 1.005
GLOBAL_GROUP = 0
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Rule(NamedTuple):
    """An outlier rule that rejects ``count / per`` ratios far above (or below, if ``two_sided``) the group's quartiles.

    In most groups, most documents have no symbols or repeats. ``least_spread`` sets a floor on the
    interquartile range so that a single symbol does not make a document an outlier.
    """

    count: str
    per: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        return F.try_divide(self.count, self.per)


RULES = {
    "word_length": Rule("word_chars", "n_words", 0.5, two_sided=True),
    "symbols": Rule("n_symbols", "n_words", 0.03),
    "duplicate_lines": Rule("n_dup_lines", "n_lines", 0.15),
    "repeated_words": Rule("n_repeat_words", "n_words", 0.15),
}


def evaluate_quality(
    documents: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    reach: float = 3.0,
    min_documents: int = 30,
) -> DataFrame:
    """Return each row's ``doc_id``, text counts, ``base_failed``, ``kept`` and ``broken_rules``.

    A document fails the base checks if it has fewer than 50 words or more than half of them are in
    repeated trigrams. Other documents are kept unless a ratio is more than ``reach`` interquartile
    ranges outside the quartiles for their ``lang`` and ``source``, so only outliers are rejected.
    Thresholds are inclusive. Null text has no words, a null language or source forms its own group,
    and duplicate rows are counted and evaluated separately.
    """
    group_keys = [
        hash_key("lang", "source").alias("group"),
        hash_key("lang").alias("language"),
    ]
    counts = materialize(
        documents.select(
            "doc_id", *group_keys, text_counts(sanitize_text()).alias("counts")
        )
    )
    counts = counts.select("doc_id", "group", "language", "counts.*").withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
    )
    thresholds = materialize(fit_thresholds(counts, rules, reach, min_documents))
    violations = [
        F.when(
            ~rule.value().between(
                F.col("limits")[name]["low"], F.col("limits")[name]["high"]
            ),
            F.lit(name),
        )
        for name, rule in rules.items()
    ]
    evaluated = skew_aware_join(counts, thresholds, "group", "n_rows").withColumn(
        "broken_rules", F.concat_ws(",", *violations)
    )
    passes_checks = ~F.col("base_failed") & (F.col("broken_rules") == "")
    return evaluated.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        passes_checks.alias("kept"),
        "broken_rules"
    )


def sketch_ratios(counts: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Build a quantile sketch per ``group`` and ``rule``, with the ``count`` of ratios that round up to each ``bucket``.

    This is DDSketch (Masson, Rim and Lee, 2019). Sketches merge by adding counts, so a hot source is
    aggregated per bucket across many tasks, and the result is independent of partitioning and retries.
    """
    ratio_map = F.create_map(
        *[part for name, rule in rules.items() for part in (F.lit(name), rule.value())]
    )
    ratios = counts.select(
        "group", "language", F.explode(ratio_map).alias("rule", "ratio")
    ).dropna(subset="ratio")
    upper_bound = F.pow(BUCKET_GROWTH, F.ceil(F.log("ratio") / log(BUCKET_GROWTH)))
    bucket = F.when(F.col("ratio") > 0, upper_bound).otherwise(0.0).alias("bucket")
    return ratios.groupBy("group", "language", "rule", bucket).count()


def fit_thresholds(
    counts: DataFrame, rules: Mapping[str, Rule], reach: float, min_documents: int
) -> DataFrame:
    """Return each ``group`` with its ``n_rows`` and the fitted ``limits`` for every rule.

    Documents that pass the base checks are sketched per group, and the sketches are merged per language
    and globally. A group with fewer than ``min_documents`` such documents falls back to its language's
    limits, then to the global ones. Quartiles are rounded outward so sketch error never causes a rejection.
    """

    def estimate_quantile(rule_name: str, probability: float) -> Column:
        return F.min(
            F.when(
                (F.col("rule") == rule_name)
                & (F.col("reached") >= probability * F.col("total")),
                F.col("bucket"),
            )
        )

    scopes = F.array("group", "language", F.lit(GLOBAL_GROUP))
    sketches = sketch_ratios(counts.filter(~F.col("base_failed")), rules).withColumn(
        "scope", F.explode(scopes)
    )
    sketch_window = Window.partitionBy("scope", "rule")
    count_sum = F.sum("count")
    quartiles = [
        F.array(
            estimate_quantile(name, 0.25) / BUCKET_GROWTH, estimate_quantile(name, 0.75)
        ).alias(name)
        for name in rules
    ]
    scope_quartiles = (
        sketches.groupBy("scope", "rule", "bucket")
        .agg(count_sum.alias("count"))
        .withColumns(
            {
                "reached": count_sum.over(sketch_window.orderBy("bucket")),
                "total": count_sum.over(sketch_window),
            }
        )
        .groupBy("scope")
        .agg(F.max("total").alias("n_sound"), F.struct(*quartiles).alias("quartiles"))
        .filter((F.col("n_sound") >= min_documents) | (F.col("scope") == GLOBAL_GROUP))
    )
    bounds = [
        _outlier_bounds(F.col("quartiles")[name], rule, reach).alias(name)
        for name, rule in rules.items()
    ]
    group_sizes = counts.groupBy("group", "language").agg(F.count("*").alias("n_rows"))
    group_scopes = group_sizes.select(
        "group", "n_rows", F.posexplode(scopes).alias("width", "scope")
    )
    candidate_limits = lookup_join(
        group_scopes,
        scope_quartiles.select("scope", F.struct(*bounds).alias("limits")),
        "scope",
        "left",
    )
    most_specific_limits = F.min_by(
        "limits", F.when(F.col("limits").isNotNull(), F.col("width"))
    )
    return candidate_limits.groupBy("group", "n_rows").agg(
        most_specific_limits.alias("limits")
    )


def _outlier_bounds(quartiles: Column, rule: Rule, reach: float) -> Column:
    margin = reach * F.greatest(quartiles[1] - quartiles[0], F.lit(rule.least_spread))
    lower_bound = quartiles[0] - margin if rule.two_sided else F.lit(0.0)
    return F.struct(lower_bound.alias("low"), (quartiles[1] + margin).alias("high"))


def text_counts(text: Column) -> Column:
    """Return a struct of the counts used by the rules, computed over the full text. ``text`` must not be null."""

    def build_counts(text: Column, words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > 3, _count_repeated_trigram_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in metrics.items()]
        )

    def split_and_count(text: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
        return _evaluate_once(
            words,
            lambda words: _evaluate_once(
                lines, lambda lines: build_counts(text, words, lines)
            ),
        )

    return _evaluate_once(text, split_and_count)


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once. Sorting makes equal trigrams adjacent."""

    def count_covered_words(trigrams: Column) -> Column:
        duplicate_indices = F.filter(
            F.sequence(F.lit(1), F.size(trigrams) - 1),
            lambda i: trigrams[i].text == trigrams[i - 1].text,
        )
        spans = F.transform(
            duplicate_indices,
            lambda i: F.array(
                *[trigrams[j].at + k for j in (i - 1, i) for k in range(3)]
            ),
        )
        return F.when(
            F.size(trigrams) > 1, F.size(F.array_distinct(F.flatten(spans)))
        ).otherwise(0)

    def build_trigram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", words[start], words[start + 1], words[start + 2]).alias(
                "text"
            ),
            start.alias("at"),
        )

    return _evaluate_once(
        F.sort_array(F.transform(_find_candidate_repeats(words), build_trigram)),
        count_covered_words,
    )


def _find_candidate_repeats(words: Column) -> Column:
    """Return the start positions of trigrams with colliding hashes, which include all repeated trigrams.

    The hash and position are packed into the two halves of a long, since longs sort much faster than strings.
    """

    def build_sort_key(start: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(words[start], words[start + 1], words[start + 2]), 32
        ).bitwiseOR(start)

    def find_collision_starts(keys: Column) -> Column:
        indices = F.sequence(F.lit(1), F.size(keys) - 1)
        collision_indices = F.filter(
            indices, lambda i: F.shiftright(keys[i].bitwiseXOR(keys[i - 1]), 32) == 0
        )
        pairs = F.transform(
            collision_indices,
            lambda i: F.array(
                *[keys[j].bitwiseAND(0xFFFFFFFF).cast("int") for j in (i - 1, i)]
            ),
        )
        return F.array_distinct(F.flatten(pairs))

    return _evaluate_once(
        F.sort_array(
            F.transform(F.sequence(F.lit(0), F.size(words) - 3), build_sort_key)
        ),
        find_collision_starts,
    )


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once. Inside a lambda, Spark would otherwise recompute it per element."""
    return F.transform(F.array(expr), func)[0]
