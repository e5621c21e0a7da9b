"""Span-level language identification for mixed-language text.

Each word is scored by its character n-grams, against only the languages written in its script.
Viterbi decoding then picks the best label sequence for the whole text, with a penalty for every
language switch. Scores are computed in bounded batches, so memory scales with text length rather
than with text length times the number of languages.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithstar.llm.batches import map_texts
from kithstar.llm.columns import pack_row
from kithstar.llm.language_model import STEPS_PER_NAT, LanguageModel, ScriptModel
from kithstar.llm.scripts import (
    NUM_BUCKETS,
    MAX_NGRAM_LENGTH,
    Words,
    ngram_buckets,
    split_words,
)
from kithstar.llm.viterbi import ScoreTable, decode_labels, score_margins

UNDETERMINED = "und"
SWITCH_PENALTY = 10.0
MIN_SCORE = 0.3
# Caps each word's penalty against a candidate, so an isolated name cannot force a language switch.
MAX_EVIDENCE = 6
TABLE_CELLS = 1 << 19

# A word's n-grams overlap, so its score counts each letter once per n-gram length.
_SCORE_PER_NAT = STEPS_PER_NAT * MAX_NGRAM_LENGTH
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    switch_penalty: float = SWITCH_PENALTY,
) -> DataFrame:
    """Add or replace the `lang_pred`, `score` and `spans` columns, computed from each full text.

    Spans are (start, end, lang), with half-open code point offsets. Spans in a script the model
    does not cover are `und`. `lang_pred` is the language whose spans have the most letters, with
    ties broken by name. `score`, from 0 to 1, is the fraction of all letters in those spans, each
    weighted by its word's likelihood in that language relative to the word's best-scoring language.
    Closely related languages therefore do not dilute the score, however many the model has.

    Null texts and texts without letters get `und`, score 0 and no spans. If the model has no
    languages, every text gets `und` and score 0, but may still have spans. Preserves all rows and
    does not shuffle.
    """
    result = _language_id_column(
        docs.sparkSession, model, text_col, switch_penalty
    ).alias("result")
    predictions = docs.select(pack_row(docs, "lang_pred", "score", "spans"), result)
    return predictions.select("row.*", "result.*")


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows whose text has letters and scores at least `min_score`, adding `lang_pred`.

    If the model has no languages, `min_score` is ignored and only texts without letters are dropped.
    """

    def passes_filter(result: Column) -> Column:
        meets_threshold = result["score"] >= (min_score if model.languages else 0)
        return meets_threshold & (F.size(result["spans"]) > 0)

    # With `where`, Spark would run the Python UDF twice: for the filter and for the projection.
    results = F.array(
        _language_id_column(docs.sparkSession, model, text_col, SWITCH_PENALTY)
    )
    filtered = F.explode(F.filter(results, passes_filter)).alias("result")
    return docs.select(pack_row(docs, "lang_pred"), filtered).select(
        "row.*", "result.lang_pred"
    )


def split_by_language(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    switch_penalty: float = SWITCH_PENALTY,
) -> DataFrame:
    """Return one row per language span, with its `segment` index, `start`, `lang_pred` and text.

    These columns replace any with the same names; all others are copied to each segment. Texts are
    split after the last whitespace between two spans, so an opening quote stays with the quoted
    text. Concatenating the segments in order reproduces the original text. A null text or one
    without letters is returned unchanged as a single `und` segment. Duplicate rows are split
    independently, empty input gives empty output, and there is no shuffle.
    """
    field_types = {"start": pa.int32(), "lang_pred": pa.string(), "text": pa.string()}

    def segment_batches(batches: Iterator[list[bytes]]) -> Iterator[pa.Array]:
        for texts in batches:
            spans = label_texts(texts, model, switch_penalty).field("spans").to_pylist()
            yield pa.array(
                map(_split_into_segments, texts, spans),
                pa.list_(pa.struct(field_types)),
            )

    schema = "array<struct<start: int, lang_pred: string, text: string>>"
    segments = map_texts(docs.sparkSession, text_col, schema, segment_batches).alias(
        "segments"
    )
    passthrough = pack_row(docs, "segment", "start", "lang_pred", text_col)
    segmented = docs.select(
        passthrough, F.isnotnull(text_col).alias("has_text"), segments
    )
    exploded = segmented.select("row", "has_text", F.posexplode("segments"))
    segment_text = F.when(F.col("has_text"), F.col("col.text")).alias(text_col)
    return exploded.select(
        "row.*",
        F.col("pos").alias("segment"),
        "col.start",
        "col.lang_pred",
        segment_text,
    )


def label_texts(
    texts: list[bytes],
    model: LanguageModel,
    switch_penalty: float = SWITCH_PENALTY,
    table_cells: int = TABLE_CELLS,
) -> pa.Array:
    """Identify the languages in one batch of texts. Results do not depend on `table_cells`."""
    words = split_words(texts)
    scorer = _WordFormScorer(words, model, table_cells)
    top_labels, margins = np.empty((2, len(words.form_length)), np.int64)
    for rows, candidates, scores in scorer(np.arange(len(top_labels))):
        top_labels[rows], margins[rows] = candidates[
            scores.argmax(axis=1)
        ], score_margins(scores)

    is_first_word = np.diff(words.text, prepend=-1) > 0
    penalty = round(switch_penalty * _SCORE_PER_NAT)
    batch_size = max(1, table_cells // (len(model.languages) + 1))
    labels = decode_labels(
        scorer, words.form, top_labels, margins, is_first_word, penalty, batch_size
    )

    confidence = np.ones(len(labels))
    relabelled = np.flatnonzero(labels != top_labels[words.form])
    for rows, candidates, scores in scorer(words.form[relabelled]):
        label_idx = np.searchsorted(candidates, labels[relabelled[rows]])
        confidence[relabelled[rows]] = np.exp(
            scores[np.arange(len(rows)), label_idx] / _SCORE_PER_NAT
        )
    return _aggregate_word_labels(
        words, labels, confidence, len(texts), model.languages
    )


def _language_id_column(
    spark: SparkSession, model: LanguageModel, text_col: str, penalty: float
) -> Column:
    def label_batches(batches: Iterator[list[bytes]]) -> Iterator[pa.Array]:
        for texts in batches:
            yield label_texts(texts, model, penalty)

    return map_texts(spark, text_col, _RESULT_SCHEMA, label_batches)


def _split_into_segments(
    encoded: bytes, spans: list[dict]
) -> list[tuple[int, str, str]]:
    text = encoded.decode(errors="replace")
    starts = [0]
    for prev_span, span in pairwise(spans):
        gap = range(span["start"], prev_span["end"], -1)
        starts.append(
            next((pos for pos in gap if text[pos - 1].isspace()), span["start"])
        )
    langs = [span["lang"] for span in spans] or [UNDETERMINED]
    segments = (text[start:end] for start, end in pairwise([*starts, len(text)]))
    return list(zip(starts, langs, segments, strict=True))


class _WordFormScorer:
    """Scores word forms on demand, each relative to the best candidate language for its script."""

    def __init__(self, words: Words, model: LanguageModel, table_cells: int) -> None:
        self._scripts = model.scripts
        self._cells = table_cells
        self._unknown = ScriptModel(
            np.array([len(model.languages)]), np.zeros((2, 1), np.uint8)
        )
        self._form_script = words.form_script
        self._places = words.form_length + 1
        self._first_place = np.cumsum(self._places) - self._places
        self._buckets = list(ngram_buckets(words))

    def __call__(self, forms: np.ndarray) -> Iterator[ScoreTable]:
        scripts = self._form_script[forms]
        for script in np.flatnonzero(np.bincount(scripts)).tolist():
            candidates, weights = self._scripts.get(script, self._unknown)
            rows = np.flatnonzero(scripts == script)
            batch_size = self._rows_at_once(weights)
            for batch in np.split(rows, range(batch_size, len(rows), batch_size)):
                totals = self._likelihoods(forms[batch], weights)
                relative_scores = totals - totals.max(axis=1, keepdims=True)
                yield batch, candidates, np.maximum(
                    relative_scores, -MAX_EVIDENCE * _SCORE_PER_NAT
                )

    def _likelihoods(self, forms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Sum each form's n-gram weights in batches, splitting even a single very long word."""
        totals = np.zeros((len(forms), weights.shape[1]), np.int64)
        if weights.shape[1] == 1:
            return totals
        sizes = self._places[forms]
        batch_size = self._rows_at_once(weights)
        form_indices = np.repeat(np.arange(len(forms)), sizes)
        offsets = self._first_place[forms] - (np.cumsum(sizes) - sizes)
        bucket_shift = (NUM_BUCKETS // (len(weights) - 1)).bit_length() - 1
        for batch_start in range(0, len(form_indices), batch_size):
            batch = form_indices[batch_start : batch_start + batch_size]
            positions = batch_start + np.arange(len(batch)) + offsets[batch]
            position_scores = np.zeros((len(batch), weights.shape[1]), np.int32)
            for buckets in self._buckets:
                position_scores += weights.take(
                    buckets.take(positions) >> bucket_shift, axis=0
                )
            starts = np.flatnonzero(np.diff(batch, prepend=-1))
            totals[batch[0] : batch[-1] + 1] += np.add.reduceat(
                position_scores, starts, dtype=np.int32
            )
        return totals

    def _rows_at_once(self, weights: np.ndarray) -> int:
        return max(1, self._cells // weights.shape[1])


def _aggregate_word_labels(
    words: Words,
    labels: np.ndarray,
    confidence: np.ndarray,
    num_texts: int,
    languages: list[str],
) -> pa.Array:
    """Aggregate word labels into one (lang_pred, score, spans) result per text."""
    lang_names = pa.array([*languages, UNDETERMINED])
    lengths = words.form_length[words.form]
    group_keys = words.text * len(lang_names) + labels
    first = np.flatnonzero(np.diff(group_keys, prepend=-1))
    last = np.flatnonzero(np.diff(group_keys, append=-1))
    bounds = np.array([words.start[first], words.start[last] + lengths[last]], np.int32)
    fields = [*bounds, lang_names.take(labels[first])]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    spans_by_text = pa.ListArray.from_arrays(
        np.searchsorted(words.text[first], range(num_texts + 1)), spans
    )

    unique_keys, span_groups = np.unique(group_keys[first], return_inverse=True)
    word_groups = np.repeat(span_groups, last + 1 - first)
    letter_counts, weighted_counts = (
        np.bincount(word_groups, weights) for weights in (lengths, lengths * confidence)
    )
    text_idx, label = np.divmod(unique_keys, len(lang_names))
    total_letters = np.bincount(text_idx, letter_counts, num_texts)
    ranked = np.lexsort((label, -letter_counts, text_idx))
    ranked = ranked[label[ranked] < len(languages)]
    best = ranked[np.diff(text_idx[ranked], prepend=-1) > 0]

    predicted = np.where(total_letters > 0, 0, len(languages))
    score = np.zeros(num_texts)
    predicted[text_idx[best]] = label[best]
    score[text_idx[best]] = np.minimum(
        weighted_counts[best] / total_letters[text_idx[best]], 1.0
    )
    columns = [lang_names.take(predicted), score, spans_by_text]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "spans"])
