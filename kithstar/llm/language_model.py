"""Train, save and load the character n-gram model used for language identification."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kithstar.llm.batches import map_texts
from kithstar.llm.scripts import (
    NUM_BUCKETS,
    MAX_NGRAM_LENGTH,
    ngram_buckets,
    split_words,
)
from kithstar.operators.ranking import top_k_per_group
from kithstar.operators.skew import skew_join
from kithstar.sources.scratch import materialize, save

EXAMPLES_PER_LANGUAGE = 1000
MAX_MODEL_BYTES = 64 << 20
# Weights are logarithms quantized to one byte, in steps of 1 / STEPS_PER_NAT.
STEPS_PER_NAT = 16
UNSEEN_SHARE = 1e-6
# A script must exceed this fraction of a language's letters to be modelled for that language.
MIN_SCRIPT_SHARE = 0.02

# Sentinel bucket for per-script letter counts; no n-gram hashes to it.
_LETTER_COUNT_BUCKET = NUM_BUCKETS
_MODEL_SCHEMA = "lang string, script int, weights binary"


class ScriptModel(NamedTuple):
    """One script's candidate language ids and its (n-gram buckets x candidates) weight matrix.

    Each weight is a log-likelihood ratio against unseen n-grams. The last row is all zeros.
    """

    candidates: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """The sorted `languages` and a `ScriptModel` for each script they use."""

    languages: list[str]
    scripts: dict[int, ScriptModel]


def sample_training_texts(
    labelled: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
) -> DataFrame:
    """Sample up to `examples_per_language` distinct (lang, text) rows per language by lowest hash.

    Rows with a null label or text are dropped. Duplicate rows or texts do not affect the sample.
    """
    valid_df = (
        labelled.select(F.col(lang_col).cast("string"), text_col)
        .toDF("lang", "text")
        .dropna()
    )
    hashed = valid_df.withColumn("draw", F.xxhash64("text"))
    sample_keys = save(
        _bottom_k_per_language(
            hashed.select("lang", "draw").distinct(), examples_per_language
        )
    )
    examples = skew_join(hashed, sample_keys.join_side, ["lang", "draw"], "left_semi")
    return examples.select("lang", "text").distinct()


def train_language_model(
    labelled: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    max_model_bytes: int = MAX_MODEL_BYTES,
) -> LanguageModel:
    """Train on full texts from `sample_training_texts`, for each language whose sample has letters.

    The model is collected to the driver and sent to every executor, so its size is bounded up
    front. Each (language, script) pair takes 128 KB. If the total exceeds `max_model_bytes`, the
    n-grams are hashed into fewer buckets; no language is dropped. With no training examples, the
    model has no languages.
    """
    schema = "array<struct<script: bigint, bucket: bigint, count: double>>"
    features = map_texts(labelled.sparkSession, "text", schema, _count_features)
    counts = materialize(
        sample_training_texts(labelled, lang_col, text_col, examples_per_language)
        .select("lang", F.inline(features))
        .groupBy("lang", "script", "bucket")
        .agg(F.sum("count").alias("count"))
    )
    lang_scripts = save(_find_language_scripts(counts))
    num_buckets = NUM_BUCKETS
    while lang_scripts.rows * num_buckets > max_model_bytes:
        num_buckets //= 2
    if not num_buckets:
        raise ValueError(
            f"max_model_bytes must be at least {lang_scripts.rows} for these languages"
        )

    def compute_weights(group: pa.Table) -> pa.Table:
        bucket_counts = np.bincount(
            group["bucket"].to_numpy() * num_buckets // NUM_BUCKETS,
            group["count"],
            num_buckets,
        )
        log_ratios = np.log1p(bucket_counts / group["ngrams"][0].as_py() / UNSEEN_SHARE)
        weights = np.rint(STEPS_PER_NAT * log_ratios).astype(np.uint8).tobytes()
        script = group["script"][:1].cast("int32")
        return pa.table(
            {"lang": group["lang"][:1], "script": script, "weights": [weights]}
        )

    ngrams = counts.filter(F.col("bucket") != _LETTER_COUNT_BUCKET)
    model_ngrams = skew_join(ngrams, lang_scripts.join_side, ["lang", "script"])
    return _collect_model(
        model_ngrams.groupBy("lang", "script").applyInArrow(
            compute_weights, _MODEL_SCHEMA
        )
    )


def write_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Write the model to a new Parquet table with one row per language and script."""
    rows = [
        (model.languages[lang_id], script, weights[:-1].tobytes())
        for script, script_model in model.scripts.items()
        for lang_id, weights in zip(
            script_model.candidates, script_model.weights.T, strict=True
        )
    ]
    spark.createDataFrame(rows, _MODEL_SCHEMA).write.parquet(path)


def read_model(
    spark: SparkSession, path: str, max_model_bytes: int = MAX_MODEL_BYTES
) -> LanguageModel:
    """Load a model saved by `write_model`, raising ValueError if it exceeds `max_model_bytes`."""
    model_df = spark.read.parquet(path)
    size = model_df.agg(F.sum(F.length("weights"))).first()[0] or 0
    if size > max_model_bytes:
        raise ValueError(
            f"The model in {path} takes {size} bytes, more than max_model_bytes"
        )
    return _collect_model(model_df)


def _bottom_k_per_language(hashes: DataFrame, k: int) -> DataFrame:
    """Return the k smallest hashes per language, ranking only about 2 * k of them in one task.

    Hashes are counted in bands of doubling width, and only the bands needed to reach k are ranked.
    """
    band = F.floor(F.log2(F.col("draw") + 2.0**63 + 1))
    banded = materialize(hashes.withColumn("band", band))
    preceding_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy("band")
    ) - F.col("count")
    band_counts = (
        banded.groupBy("lang", "band").count().withColumn("before", preceding_count)
    )
    required_bands = save(band_counts.filter(F.col("before") < k))
    candidates = skew_join(
        banded, required_bands.join_side, ["lang", "band"], "left_semi"
    )
    return top_k_per_group(candidates, ["lang"], ["draw"], k).select("lang", "draw")


def _find_language_scripts(counts: DataFrame) -> DataFrame:
    """Return (lang, script) pairs above `MIN_SCRIPT_SHARE`, with the language's total `ngrams`."""
    is_letter_count = F.col("bucket") == _LETTER_COUNT_BUCKET
    lang_window = Window.partitionBy("lang")
    totals = counts.groupBy("lang", "script").agg(
        F.sum(F.when(is_letter_count, F.col("count"))).alias("letters"),
        F.sum(F.when(~is_letter_count, F.col("count"))).alias("ngrams"),
    )
    share = F.col("letters") / F.sum("letters").over(lang_window)
    shares = totals.withColumns(
        {"share": share, "ngrams": F.sum("ngrams").over(lang_window)}
    )
    return shares.filter(F.col("share") > MIN_SCRIPT_SHARE).select(
        "lang", "script", "ngrams"
    )


def _collect_model(model_df: DataFrame) -> LanguageModel:
    rows = sorted(model_df.collect(), key=lambda row: (row.script, row.lang))
    lang_ids = {
        lang: lang_id for lang_id, lang in enumerate(sorted({row.lang for row in rows}))
    }
    scripts = {}
    for script, group in groupby(rows, lambda row: row.script):
        script_rows = list(group)
        weights = [np.frombuffer(row.weights + b"\0", np.uint8) for row in script_rows]
        candidates = np.array([lang_ids[row.lang] for row in script_rows])
        scripts[script] = ScriptModel(candidates, np.stack(weights, axis=1))
    return LanguageModel(list(lang_ids), scripts)


def _count_features(slices: Iterator[list[bytes]]) -> Iterator[pa.Array]:
    def count_text_features(text: bytes) -> pa.Array:
        words = split_words([text])
        form_counts = np.bincount(words.form)
        num_positions = words.form_length + 1
        buckets = np.concatenate(list(ngram_buckets(words)))
        is_valid = buckets < NUM_BUCKETS
        form_indices = np.tile(
            np.repeat(np.arange(len(form_counts)), num_positions), MAX_NGRAM_LENGTH
        )[is_valid]
        script_offsets = words.form_script.astype(np.int64) * (_LETTER_COUNT_BUCKET + 1)
        keys = np.r_[
            script_offsets[form_indices] + buckets[is_valid],
            script_offsets + _LETTER_COUNT_BUCKET,
        ]
        features, inverse = np.unique(keys, return_inverse=True)
        totals = np.bincount(
            inverse, np.r_[form_counts[form_indices], form_counts * words.form_length]
        ).astype(float)
        fields = [*np.divmod(features, _LETTER_COUNT_BUCKET + 1), totals]
        return pa.StructArray.from_arrays(fields, ["script", "bucket", "count"])

    for texts in slices:
        feature_counts = [count_text_features(text) for text in texts]
        offsets = np.cumsum([0, *map(len, feature_counts)])
        yield pa.ListArray.from_arrays(offsets, pa.concat_arrays(feature_counts))
