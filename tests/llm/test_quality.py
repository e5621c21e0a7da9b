"""Tests for quality metrics (against brute force) and the risk bound of calibrated thresholds."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, product

from pyspark.sql import functions as F

from kithstar.llm import quality, queries
from kithstar.llm.distributions import binomial_quantile
from kithstar.llm.tables import read_corpus_table
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    generate_text,
    uses_python_udf,
    spark_hash,
    table,
    with_placeholder_columns,
    split_words,
)

NOISE_RULES = (
    quality.QualityRule("noise", "noise", (0.99, 0.97, 0.95, 0.93, 0.9, 0.85)),
)
HOLDOUT_SCHEMA = (
    "lang string, noise double, good boolean, base_failed boolean, text_hash bigint"
)


def brute_force_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def exact_quantile(level, trials):
    terms = (math.comb(trials, k) * 19 ** (trials - k) for k in range(trials + 1))
    limit = Fraction(level) * 20**trials
    return next(k for k, total in enumerate(accumulate(terms)) if total > limit)


def brute_force_quality_filter(docs, labels):
    """Grid-search thresholds on distinct calibration texts and return each document's keep flag."""
    metrics, calibration_sets = {}, {}
    for doc_id, text, lang in docs:
        n_words, n_chars, n_symbols, n_dup_lines, n_repeated, base_failed = (
            brute_force_quality_metrics(text)
        )
        if not base_failed:
            n_lines = sum(bool(split_words(line)) for line in text.split("\n"))
            ratios = n_symbols / n_words, n_dup_lines / n_lines, n_repeated / n_words
            metrics[text] = *ratios, n_chars / n_words, -n_chars / n_words
            if doc_id in labels and spark_hash(spark_hash(text)) % 2**64 >= 0.2 * 2**64:
                text_labels = calibration_sets.setdefault(lang, {})
                text_labels[text] = text_labels.get(text) or labels[doc_id] == 1
    threshold_grid = [
        [
            math.inf,
            *(
                -threshold if rule.rejects_low else threshold
                for threshold in rule.candidates
            ),
        ]
        for rule in quality.RULES
    ]
    combinations = list(
        product(*(range(len(thresholds)) for thresholds in threshold_grid))
    )

    def is_rejected(indices, text):
        return any(
            value > thresholds[i]
            for value, thresholds, i in zip(metrics[text], threshold_grid, indices)
        )

    best_indices = {}
    for lang, text_labels in calibration_sets.items():
        critical_value = exact_quantile(
            0.05 / len(calibration_sets) / len(combinations), sum(text_labels.values())
        )
        rejections = [
            (Counter(text_labels[t] for t in text_labels if is_rejected(c, t)), c)
            for c in combinations
        ]
        feasible = [
            (n[True] - n[False], sum(c), c)
            for n, c in rejections
            if n[True] < critical_value
        ]
        best_indices[lang] = min(feasible, default=[()])[-1]
    return {
        n: text in metrics and not is_rejected(best_indices.get(lang, ()), text)
        for n, text, lang in docs
    }


def make_labelled_corpus():
    """Generate texts with random symbol counts, labelled by a noisy per-language tolerance."""
    rng, docs, labels = random.Random(5), [], {}
    for n in range(2400):
        lang, tolerance = [("aa", 9), ("bb", 12), (None, 40), ("rare", 3)][
            n % 3 if n > 60 else 3
        ]
        n_symbols = round(rng.expovariate(0.1))
        docs.append((n, f"{generate_text(n, 30)} {'#' * n_symbols}", lang))
        if n % 5:
            labels[n] = int(n_symbols <= tolerance * rng.uniform(0.5, 1.05))
    return docs, labels


def test_metrics_match_brute_force_on_edge_case_texts(spark):
    rng = random.Random(4)
    texts = [
        None,
        "",
        " \n\n ",
        "a " * 5,
        "a " * 6,
        "x\n x\nx\r\n\n\nx",
        "😀 é <#>",
        "a",
        "a",
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "b\n", "$\t"], k=size)) for size in range(80)
    ]
    texts += [
        f"{generate_text(1, 5)} {generate_text(2, 40)} {generate_text(1, 5)}",
        f"{generate_text(3, 150_000)} {generate_text(3, 9)}",
    ]
    docs_df = spark.createDataFrame([(text,) for text in texts], "text string")
    metrics_df = quality.add_quality_metrics(
        with_placeholder_columns(docs_df, "measures", "n_words")
    )
    metrics_df = metrics_df.drop("n_lines", "text_hash")
    assert [row[1:] for row in metrics_df.collect()] == [
        ("measures", *brute_force_quality_metrics(t)) for t in texts
    ]


def test_binomial_quantiles_are_exact(spark):
    cases = [
        (level, trials)
        for level in (1e-7, 0.01, 0.4)
        for trials in (1, 58, 90, 400, 20_000)
    ]
    cases_df = spark.createDataFrame(cases, "level double, trials bigint")
    actual = cases_df.select(
        binomial_quantile(F.col("level"), F.col("trials"), 0.05)
    ).collect()
    assert [row[0] for row in actual] == [exact_quantile(*case) for case in cases]


def test_risk_bound_holds_across_many_strata(spark):
    # Good documents have uniform noise, so threshold c has a false rejection rate of 1 - c. The
    # many bad documents push calibration towards the strictest threshold.
    uniform = "pmod(xxhash64(id), 1000000) / 1e6"
    holdout_df = spark.range(200_000).selectExpr(
        "CAST(id % 100 AS string) AS lang",
        "id < 100000 AS good",
        f"if(id < 100000, {uniform}, 0.8 + 0.2 * {uniform}) AS noise",
        "false AS base_failed",
        "id AS text_hash",
    )
    rows = quality.calibrate_thresholds(
        holdout_df, "good", max_risk=0.06, rules=NOISE_RULES
    ).collect()
    assert len(rows) == 100 and all(1 - row.cutoffs.noise <= 0.06 for row in rows)
    # At significance 0.05 / (100 strata x 7 candidates), 1000 labels allow 33 rejections, not 47.
    assert {row.most_allowed for row in rows} == {33}


def test_calibrates_thresholds_per_stratum(spark):
    rows = [
        (lang, 0.96, False, False) for lang in ("clean", None, "noisy", "scarce")
    ] * 50
    rows += [(lang, 0.1, True, False) for lang in ("clean", None, "noisy")] * 300
    rows += [("noisy", 0.96, True, False), ("scarce", 0.1, True, False)] * 30
    rows += [("clean", 0.96, None, False), ("clean", 0.96, True, True)]
    rows += [("clean", None, True, False)]
    holdout_df = spark.createDataFrame(
        [(*row, n) for n, row in enumerate(rows)], HOLDOUT_SCHEMA
    )
    holdout_df = with_placeholder_columns(
        holdout_df, "stratum", "cutoffs", "values", "kept", "passed"
    )
    thresholds_df = quality.calibrate_thresholds(holdout_df, "good", rules=NOISE_RULES)
    thresholds = {row.stratum: row.cutoffs.noise for row in thresholds_df.collect()}
    assert thresholds == {"clean": 0.95, None: 0.95, "noisy": None}

    actual = quality.apply_thresholds(
        holdout_df, thresholds_df, rules=NOISE_RULES
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        rejected = row.lang in ("clean", None) and row.noise == 0.96
        assert row.failed_rules == ["noise"] * rejected and row.cutoffs == "cutoffs"
        assert row.kept is not (rejected or row.base_failed)


def test_empty_input_returns_no_rows(spark):
    metrics_df = quality.add_quality_metrics(
        spark.createDataFrame([], f"{DOCUMENTS_SCHEMA}, good boolean")
    )
    thresholds_df = quality.calibrate_thresholds(metrics_df, "good")
    assert quality.apply_thresholds(metrics_df, thresholds_df).collect() == []


def test_document_quality_matches_brute_force(spark, medium_data):
    metrics_df = quality.add_quality_metrics(
        read_corpus_table(spark, medium_data, "documents")
    )
    result_df = queries.document_quality(spark, medium_data)
    assert not uses_python_udf(metrics_df) and not uses_python_udf(result_df)
    rows = result_df.collect()
    docs = table(medium_data, "documents")
    expected = [
        (doc["doc_id"], *brute_force_quality_metrics(doc["text"])) for doc in docs
    ]
    assert sorted(row[:7] for row in rows) == sorted(expected)
    assert not any(row.kept and row.base_failed for row in rows)

    good_ids = {
        label["doc_id"] for label in table(medium_data, "labels") if label["quality"]
    }
    keep_flags = [
        row.kept for row in rows if row.doc_id in good_ids and not row.base_failed
    ]
    assert sum(keep_flags) >= 0.95 * len(keep_flags)


def test_filter_matches_brute_force_and_calibration_ignores_duplicates(spark, tmp_path):
    docs, labels = make_labelled_corpus()
    expected = brute_force_quality_filter(docs, labels)
    rejected = Counter(lang for n, _, lang in docs if not expected[n])
    assert rejected["aa"] > 200 > rejected[None] > 0 and not rejected["rare"]

    good_id, text, _ = next(
        doc for doc in docs if doc[2] == "rare" and labels.get(doc[0])
    )
    duplicates = [(good_id, text, "rare")] * 300 + [
        (n, text, "rare") for n in range(5000, 5300)
    ]
    label_rows = [*labels.items(), *((n, 1) for n, *_ in duplicates)]
    labels_df = spark.createDataFrame(label_rows, ["doc_id", "quality"])
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = spark.createDataFrame(docs + duplicates, ["doc_id", "text", "lang"])
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    actual = (
        queries.document_quality(spark, str(tmp_path)).filter("doc_id < 5000").collect()
    )
    assert {row.doc_id: row.kept for row in actual} == expected


def test_risk_bound_holds_on_held_out_labels(spark):
    docs, labels = make_labelled_corpus()
    metrics_df = quality.add_quality_metrics(
        spark.createDataFrame(docs * 2, ["doc_id", "text", "lang"])
    )
    labels_df = spark.createDataFrame(labels.items(), ["doc_id", "quality"])
    calibration_df, test_df = quality.split_holdout(
        quality.build_labelled_holdout(metrics_df, labels_df)
    )
    assert calibration_df.join(test_df, "text_hash").isEmpty()
    thresholds_df = quality.calibrate_thresholds(calibration_df, "good")
    evaluation_df = quality.evaluate_thresholds(test_df, thresholds_df, "good")
    report = {row.stratum: row for row in evaluation_df.collect()}
    assert 2 * sum(row.n_good + row.n_bad for row in report.values()) == test_df.count()
    assert all(row.good_rejected <= 0.05 * row.n_good for row in report.values())
    assert report["aa"].bad_rejected > 0.6 * report["aa"].n_bad > 0
