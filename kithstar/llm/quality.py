"""Quality rules with thresholds calibrated to bound the false rejection rate of good documents.

Each rule has a few candidate thresholds. In every stratum, an exact binomial test on a labelled
holdout checks whether each combination's false rejection rate is below the accepted risk. The
significance level is Bonferroni-corrected, so the guarantee holds for all passing combinations
simultaneously, and the best can be picked freely (Angelopoulos et al., Learn then Test, 2021).
The test assumes independent trials, so texts are deduplicated. A fraction of the labels is held
out of calibration to evaluate the thresholds. Only built-in Spark functions are used.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithstar.functions.numbers import hash_uniform
from kithstar.llm.columns import WORD_PATTERN, let, null_to_empty, pack_row
from kithstar.llm.distributions import binomial_quantile
from kithstar.operators.skew import skew_join
from kithstar.sources.scratch import save

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
EVALUATION_SHARE = 0.2

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
]


@dataclass(frozen=True)
class QualityRule:
    """Rejects rows where the SQL expression `value` is above a threshold, or below if `rejects_low`.

    `candidates` lists the possible thresholds from the most lenient to the strictest.
    """

    name: str
    value: str
    candidates: tuple[float, ...]
    rejects_low: bool = False

    def fails(self, value: Column, threshold: Column | float) -> Column:
        """Return whether the value violates the threshold, or false if either is null."""
        return F.coalesce(
            value < threshold if self.rejects_low else value > threshold, F.lit(False)
        )


RULES = (
    QualityRule("symbols_per_word", "try_divide(n_symbols, n_words)", (1.0, 0.3, 0.1)),
    QualityRule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", (0.7, 0.5, 0.3)),
    QualityRule("repeated_words", "try_divide(n_repeat_words, n_words)", (0.15, 0.1)),
    QualityRule("long_words", "try_divide(word_chars, n_words)", (15.0, 10.0)),
    QualityRule(
        "short_words", "try_divide(word_chars, n_words)", (2.0, 3.0), rejects_low=True
    ),
)


def add_quality_metrics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add or replace `METRIC_COLUMNS`, `base_failed` and `text_hash`, computed on the full text.

    Words are delimited by ASCII whitespace. `n_lines` counts lines containing a word, `n_dup_lines`
    those that duplicate an earlier one, and `n_repeat_words` the words covered by repeated 5-grams.
    A text fails the base rules if it has under ten words, as null and empty ones do, or if over 20%
    of its words are repeated. Needs no shuffle and takes O(n log n) time per text.
    """
    full_text = null_to_empty(text)

    def compute_metrics(words: Column, lines: Column) -> Column:
        repeated = let(_word_ngrams(words), _count_repeated_words)
        values = [
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(full_text, F.lit(SYMBOL_PATTERN)),
            F.size(lines) - F.size(F.array_distinct(lines)),
            F.when(F.size(words) > WINDOW_WORDS, repeated).otherwise(0),
            F.size(lines),
        ]
        return F.struct(
            *(
                v.cast("long").alias(n)
                for n, v in zip(METRIC_COLUMNS, values, strict=True)
            )
        )

    all_words = F.regexp_extract_all(full_text, F.lit(WORD_PATTERN), 0)
    nonblank_lines = F.filter(
        F.split(full_text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    metrics = let(
        all_words,
        lambda words: let(nonblank_lines, lambda lines: compute_metrics(words, lines)),
    )
    row = pack_row(docs, *METRIC_COLUMNS, "base_failed", "text_hash")
    doc_metrics = docs.select(
        row, metrics.alias("measures"), F.xxhash64(full_text).alias("text_hash")
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    failed = (n_words < MIN_WORDS) | is_repetitive
    return doc_metrics.select("row.*", "text_hash", "measures.*").withColumn(
        "base_failed", failed
    )


def build_labelled_holdout(doc_metrics: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner-join document metrics with (doc_id, quality) labels, adding the boolean `good`.

    A document with conflicting labels counts as good, which errs towards lenient thresholds.
    """
    valid_labels = labels.filter(F.isnotnull("doc_id"))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("good")
    )
    return skew_join(doc_metrics.drop("good"), doc_labels, "doc_id")


def split_holdout(
    holdout: DataFrame, evaluation_share: float = EVALUATION_SHARE
) -> tuple[DataFrame, DataFrame]:
    """Split the holdout into calibration and evaluation sets, with no text appearing in both."""
    is_evaluation = hash_uniform("text_hash") < evaluation_share
    return holdout.filter(~is_evaluation), holdout.filter(is_evaluation)


def calibrate_thresholds(
    holdout: DataFrame,
    label: str,
    stratum: str = "lang",
    max_risk: float = 0.05,
    significance: float = 0.05,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return each stratum's selected `cutoffs` (null for a disabled rule) and supporting counts.

    `holdout` is a random sample of documents with metrics and the boolean column named by `label`,
    true for good documents; rows that are unlabelled or fail the base rules are ignored. With
    probability 1 - `significance` (the error chance), the rules reject at most `max_risk` of the good
    documents that pass the base rules, in all strata simultaneously. Of the combinations that pass
    the test, the one with the fewest misclassifications is selected, and on a tie the most lenient.
    A stratum with too few labels for any to pass gets no row. Null is treated as its own stratum.

    Rows with the same stratum and `text_hash` count as one trial, which is good if any of them is,
    so duplicates do not affect the thresholds.
    """
    if not (0 < max_risk < 1 and 0 < significance < 0.5):
        raise ValueError(
            "max_risk must lie between 0 and 1, and error_chance between 0 and 1/2"
        )
    # Group documents by the candidate thresholds they pass, so the holdout is scanned only once.
    pass_counts = [
        sum(
            (~rule.fails(F.expr(rule.value), threshold)).cast("int")
            for threshold in rule.candidates
        )
        for rule in rules
    ]
    outcome_counts = save(
        _distinct_labeled_outcomes(
            holdout, label, stratum, F.array(*pass_counts).alias("passed")
        )
        .groupBy("stratum", "passed")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    ).frame
    totals = outcome_counts.groupBy("stratum").agg(
        F.sum("good").alias("n_good"), F.sum("bad").alias("n_bad")
    )
    strata = save(totals.filter(F.col("n_good") > 0))
    num_tests = max(1, strata.rows) * math.prod(
        len(rule.candidates) + 1 for rule in rules
    )
    max_rejections = (
        binomial_quantile(F.lit(significance / num_tests), F.col("n_good"), max_risk)
        - 1
    )
    limits = save(
        strata.frame.withColumn("most_allowed", max_rejections), replacing=strata
    )

    passing = skew_join(
        _count_rejections(outcome_counts, rules), limits.frame, "stratum"
    ).filter(F.col("good_rejected") <= F.col("most_allowed"))
    strictness = F.aggregate("levels", F.lit(0), lambda total, level: total + level)
    sort_key = F.struct(
        F.col("good_rejected") - F.col("bad_rejected"), strictness, "levels"
    )
    thresholds = [
        F.get(F.lit(list(map(float, rule.candidates))), F.col("levels")[i] - 1).alias(
            rule.name
        )
        for i, rule in enumerate(rules)
    ]
    count_columns = ["n_good", "good_rejected", "most_allowed", "n_bad", "bad_rejected"]
    best = F.min_by(
        F.struct(F.struct(*thresholds).alias("cutoffs"), *count_columns), sort_key
    )
    return (
        passing.groupBy("stratum")
        .agg(best.alias("choice"))
        .select("stratum", "choice.*")
    )


def apply_thresholds(
    doc_metrics: DataFrame,
    thresholds: DataFrame,
    stratum: str = "lang",
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Add or replace the `kept` flag and `failed_rules`, the names of the rules that failed.

    All rows are returned, including duplicates. Strata without thresholds use only the base rules.
    """
    # Hash the join key to a fixed width, so the lookup table's row count bounds its size.
    lookup = save(thresholds.select(F.xxhash64("stratum").alias("stratum"), "cutoffs"))
    values = F.struct(*(F.expr(rule.value).alias(rule.name) for rule in rules)).alias(
        "values"
    )
    keyed_docs = doc_metrics.select(
        pack_row(doc_metrics, "kept", "failed_rules"),
        F.xxhash64(stratum).alias("stratum"),
        "base_failed",
        values,
    )
    rule_failures = []
    for rule in rules:
        value = F.col("values")[rule.name]
        threshold = F.col("cutoffs")[rule.name]
        rule_failures.append(F.when(rule.fails(value, threshold), rule.name))
    failed_rules = F.array_compact(F.array(*rule_failures))
    passes_all = ~F.col("base_failed") & (F.size(failed_rules) == 0)
    joined = skew_join(keyed_docs, lookup.join_side, "stratum", "left")
    return joined.select(
        "row.*", passes_all.alias("kept"), failed_rules.alias("failed_rules")
    )


def evaluate_thresholds(
    evaluation_set: DataFrame,
    thresholds: DataFrame,
    label: str,
    stratum: str = "lang",
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return (stratum, n_good, good_rejected, n_bad, bad_rejected) on rows not used in calibration.

    Rows are filtered and deduplicated as in `calibrate_thresholds`.
    """
    predictions = apply_thresholds(evaluation_set, thresholds, stratum, rules)
    trials = _distinct_labeled_outcomes(
        predictions, label, stratum, (~F.col("kept")).alias("rejected")
    )
    is_good = F.col("good")
    is_rejected = F.col("rejected")
    return trials.groupBy("stratum").agg(
        F.count_if(is_good).alias("n_good"),
        F.count_if(is_good & is_rejected).alias("good_rejected"),
        F.count_if(~is_good).alias("n_bad"),
        F.count_if(~is_good & is_rejected).alias("bad_rejected"),
    )


def _distinct_labeled_outcomes(
    holdout: DataFrame, label: str, stratum: str, outcome: Column
) -> DataFrame:
    """Return the outcome and `good` label per stratum and distinct text that passes the base rules."""
    passing = holdout.filter(~F.col("base_failed"))
    by_text = passing.groupBy(F.col(stratum).alias("stratum"), "text_hash", outcome)
    return by_text.agg(F.bool_or(label).alias("good"))


def _count_rejections(
    outcome_counts: DataFrame, rules: Sequence[QualityRule]
) -> DataFrame:
    """Count the good and bad documents each combination of `levels` rejects; 0 disables a rule."""
    levels = [f"level_{i}" for i in range(len(rules))]
    for level, rule in zip(levels, rules, strict=True):
        choices = F.sequence(F.lit(0), F.lit(len(rule.candidates)))
        outcome_counts = outcome_counts.withColumn(level, F.explode(choices))
    is_rejected = reduce(
        or_, (F.col(level) > F.col("passed")[i] for i, level in enumerate(levels))
    )
    return outcome_counts.groupBy("stratum", F.array(*levels).alias("levels")).agg(
        F.sum(F.col("good") * is_rejected.cast("long")).alias("good_rejected"),
        F.sum(F.col("bad") * is_rejected.cast("long")).alias("bad_rejected"),
    )


def _word_ngrams(words: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1)
    return F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, WINDOW_WORDS))
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting them to make duplicates adjacent."""

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            before, after = (
                F.get(sorted_ngrams, i + step)["window"] for step in (-1, 1)
            )
            return (entry["window"] == before) | (entry["window"] == after)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        # The last n-gram has no next start, and `least` ignores that null.
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(
            new_word_counts, F.lit(0), lambda total, count: total + count
        )

    indexed = F.transform(
        windows, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        let(let(F.sort_array(indexed), find_repeat_starts), count_covered)
    )
