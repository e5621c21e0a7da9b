"""Token alignment between two tokenizers, for cross-tokenizer distillation or label transfer.

Both tokenizers encode the same bytes, so each yields a sorted list of token end offsets. Offsets
from the shorter list are located in the longer one by galloping search: starting at the previous
match, the step doubles until it passes the target, then a binary search finds the exact position.
Shared offsets split the tokens into groups that cover the same bytes, and the ranks of the
remaining offsets determine which tokens overlap.
"""

import hashlib
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithstar.llm.batches import limit_arrow_batches, map_texts
from kithstar.llm.columns import let, pack_row
from kithstar.llm.tokens import RankTokenizer
from kithstar.llm.vocabularies import (
    ByteLevelTokenizer,
    PieceTokenizer,
    vocabulary_path,
)
from kithstar.llm.words import pretokenize
from kithstar.operators.skew import skew_join
from kithstar.sources.scratch import materialize, save

DEFAULT_VOCABULARY_A = "byte_bpe_50k.json"
DEFAULT_VOCABULARY_B = "piece_bpe_32k.model"
MAX_CACHED_WORDS = 1 << 20

_ALIGNMENT_FIELDS = [
    "a_ids",
    "b_ids",
    "a_cuts",
    "b_cuts",
    "overlap_starts",
    "overlap_ends",
]
_SUMMARY_FIELD_TYPES = {
    "n_a": "bigint",
    "n_b": "bigint",
    "n_groups": "bigint",
    "groups_sha256": "string",
    "links": "array<struct<a_id: int, b_id: int, times: int>>",
}
_TOKEN_PAIR_COLUMNS = ["a_id", "b_id"]
# Separator after a serialised id: within a side, after side A, after a group, after the last group.
_SEPARATORS = [",", "|", ";", ""]
_PROBES_PER_LANE = 64
_ID_BITS = 22
_MAX_CACHED_BYTES = 16 << 20

Tokenizer = ByteLevelTokenizer | RankTokenizer | PieceTokenizer


def load_tokenizer(path: Path) -> Tokenizer:
    """Load a tokenizer from a `.json`, `.tiktoken` or SentencePiece file on the submitting host."""
    class_by_suffix = {".json": ByteLevelTokenizer, ".tiktoken": RankTokenizer}
    return class_by_suffix.get(path.suffix, PieceTokenizer)(path)


def align_tokens(
    docs: DataFrame,
    vocabulary_a: str | None = None,
    vocabulary_b: str | None = None,
    text: str = "text",
    remembered_words: int = MAX_CACHED_WORDS,
) -> DataFrame:
    """Add an `alignment` struct for each full text, replacing any existing column of that name.

    `a_ids` and `b_ids` encode the text with a leading space and no special tokens. Group g ends
    after `a_cuts[g]` tokens of A and `b_cuts[g]` tokens of B. Token i of A overlaps the tokens of B
    from `overlap_starts[i]` (inclusive) to `overlap_ends[i]` (exclusive).

    The vocabularies are files for `load_tokenizer` and default to those in TOKENIZER_DIR. A text
    that is null, empty or fails to round-trip through either tokenizer has no tokens. All rows are
    preserved, including duplicates, and no shuffle is needed.
    """
    paths = [
        vocabulary_path(vocabulary_a, DEFAULT_VOCABULARY_A),
        vocabulary_path(vocabulary_b, DEFAULT_VOCABULARY_B),
    ]
    tokenizers = [load_tokenizer(path) for path in paths]

    def align_slices(slices: Iterator[list[bytes]]) -> Iterator[pa.Array]:
        encoder = _PairEncoder(tokenizers, remembered_words)
        token_lengths = [
            pc.binary_length(tokenizer.spellings).to_numpy() for tokenizer in tokenizers
        ]
        for texts in slices:
            yield _align_batch(*encoder.encode(texts), *token_lengths)

    schema = ", ".join(f"{name} array<int>" for name in _ALIGNMENT_FIELDS)
    alignment = map_texts(docs.sparkSession, text, schema, align_slices).alias(
        "alignment"
    )
    return docs.select(pack_row(docs, "alignment"), alignment).select(
        "row.*", "alignment"
    )


def project_token_values(
    b_values: str, combine: Callable[[Column], Column] = F.array_max
) -> Column:
    """Project an array of per-token values from B onto A, for rows from `align_tokens`.

    `combine` receives the values of the B tokens that overlap each A token. The default transfers a
    loss mask: a token is set if any of its bytes was set. To project from A to B, swap the
    vocabularies. Returns null if the array is null or its length differs from B's token count.
    """

    def combine_overlapping(values: Column, index: Column) -> Column:
        start, end = (
            F.col(f"alignment.overlap_{suffix}")[index] for suffix in ("starts", "ends")
        )
        return combine(_slice_array(values, start, end))

    return _map_alignment_field("a_ids", b_values, "b", combine_overlapping)


def group_sums(values: str, side: Literal["a", "b"]) -> Column:
    """Sum an array of per-token values within each group, for rows from `align_tokens`.

    Both sides of a group cover the same bytes, so two models' log-probabilities summed this way can
    be compared element-wise. A null value makes its group's sum null. The whole result is null if
    the array is null or its length differs from that side's token count.
    """
    cuts = F.col(f"alignment.{side}_cuts")

    def sum_group(token_values: Column, index: Column) -> Column:
        group_values = _slice_array(
            token_values, F.zeroifnull(F.get(cuts, index - 1)), cuts[index]
        )
        return F.aggregate(group_values, F.lit(0.0), lambda acc, x: acc + x)

    return _map_alignment_field(f"{side}_cuts", values, side, sum_group)


def _map_alignment_field(
    field: str, values: str, side: str, func: Callable[[Column, Column], Column]
) -> Column:
    def map_elements(token_values: Column) -> Column:
        results = F.transform(
            f"alignment.{field}", lambda _, index: func(token_values, index)
        )
        return F.when(
            F.array_size(token_values) == F.array_size(f"alignment.{side}_ids"), results
        )

    return let(F.col(values), map_elements)


def _slice_array(values: Column, start: Column, end: Column) -> Column:
    # Inside a lambda, `slice` would copy the whole array for every token.
    return F.transform(F.sequence(start, end - 1), lambda index: values[index])


def summarise_alignments(aligned_df: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Return (doc_id, n_a, n_b, n_groups, groups_sha256, links) for each row from `align_tokens`.

    The digest covers the groups' decimal ids, serialised as `a1,a2|b1;a3|b2,b3`, and is empty if
    there are no tokens. A link pairs the last A token and last B token of a group; `links` holds
    the count of each (a_id, b_id) pair.
    """
    limit_arrow_batches(aligned_df.sparkSession)

    @F.arrow_udf(
        ", ".join(
            f"{name} {data_type}" for name, data_type in _SUMMARY_FIELD_TYPES.items()
        )
    )
    def summarise(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_summarise_batch, batches)

    summaries = aligned_df.select(doc_id, summarise("alignment")).toDF(
        "doc_id", "summary"
    )
    return summaries.select("doc_id", "summary.*")


def link_counts(summaries: DataFrame) -> DataFrame:
    """Return corpus-wide link counts as (a_id, b_id, count, best), mapping B's ids to A's.

    A pair is `best` if it has the highest count for its B id, including ties. One token of a linked
    pair is always a suffix of the other, so the table's size is bounded by the vocabularies
    regardless of corpus size.
    """
    counts = (
        summaries.select(F.inline("links"))
        .groupBy(*_TOKEN_PAIR_COLUMNS)
        .agg(F.sum("times").alias("count"))
    )
    max_count = F.max("count").over(Window.partitionBy("b_id"))
    return counts.withColumn("best", F.col("count") == max_count)


def alignment_report(aligned_df: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Return (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for each row.

    `n_best` and `count_sum` measure how common a text's links are, based on `link_counts` over all
    rows. Ids may be null or duplicated. A text without tokens gets zero counts, and empty input
    produces empty output.
    """
    row_id = F.monotonically_increasing_id()
    summaries = materialize(
        summarise_alignments(aligned_df, doc_id).withColumn("serial", row_id)
    )
    counts = save(link_counts(summaries))
    occurrences = F.col("times").cast("long")
    link_metrics = {
        "n_links": occurrences,
        "n_best": occurrences * F.col("best").cast("long"),
        "count_sum": occurrences * F.col("count"),
    }
    scores = (
        skew_join(
            summaries.select("serial", F.inline("links")),
            counts.join_side,
            _TOKEN_PAIR_COLUMNS,
        )
        .groupBy("serial")
        .agg(*(F.sum(value).alias(name) for name, value in link_metrics.items()))
    )
    metric_cols = [
        "n_a",
        "n_b",
        "n_groups",
        *(F.zeroifnull(name).alias(name) for name in link_metrics),
    ]
    return summaries.join(scores, "serial", "left").select(
        "doc_id", *metric_cols, "groups_sha256"
    )


def gallop(probes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Count the values in `ends` that are less than each probe, using galloping search.

    Both arrays must be strictly increasing, and no probe may exceed the last value of `ends`.
    Probes are split into vectorised lanes, each of which resumes from its own previous match.
    """
    last_index = len(ends) - 1
    padding = np.repeat(ends[-1:], -len(probes) % _PROBES_PER_LANE)
    probes_by_step = (
        np.concatenate([probes, padding]).reshape(-1, _PROBES_PER_LANE).T.copy()
    )
    ranks = np.empty(probes_by_step.shape, np.int64)
    low = np.zeros(probes_by_step.shape[1], np.int64)
    for targets, high in zip(probes_by_step, ranks, strict=True):
        high[:], stride = low, 1
        lanes = np.flatnonzero(ends[high] < targets)
        while lanes.size:
            low[lanes] = high[lanes] + 1
            high[lanes], stride = (
                np.minimum(high[lanes] + stride, last_index),
                2 * stride,
            )
            lanes = lanes[ends[high[lanes]] < targets[lanes]]
        lanes = np.flatnonzero(low < high)
        while lanes.size:
            mid = (low[lanes] + high[lanes]) // 2
            is_below = ends[mid] < targets[lanes]
            low[lanes[is_below]], high[lanes[~is_below]] = (
                mid[is_below] + 1,
                mid[~is_below],
            )
            lanes = lanes[low[lanes] < high[lanes]]
        low = np.minimum(high + (ends[high] == targets), last_index)
    return ranks.T.ravel()[: len(probes)]


class _PairEncoder:
    """Encodes one task's texts with two tokenizers, using a bounded word cache."""

    def __init__(self, tokenizers: list[Tokenizer], remembered_words: int) -> None:
        self._pair = tokenizers
        self._room = remembered_words
        self._known = self._encode_words(pa.array([], pa.large_binary()))

    def encode(self, texts: list[bytes]) -> list[pa.ListArray]:
        """Return each tokenizer's ids per text; both are empty if either fails to round-trip it."""
        split_words = all(tokenizer.keeps_words_apart for tokenizer in self._pair)
        words, offsets = pretokenize(
            [text and b" " + text for text in texts], split_words
        )
        entries, word_indices = (
            self._look_up(words.dictionary),
            words.indices.to_numpy(),
        )

        lossy_positions = np.flatnonzero(
            ~entries["faithful"].to_numpy(zero_copy_only=False)[word_indices]
        )
        is_lossless = np.diff(np.searchsorted(lossy_positions, offsets)) == 0
        word_indices = word_indices[np.repeat(is_lossless, np.diff(offsets))]
        offsets = np.cumsum(np.r_[0, np.diff(offsets) * is_lossless])
        ids_by_word = (entries[side].take(word_indices) for side in "ab")
        return [
            pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)
            for ids in ids_by_word
        ]

    def _look_up(self, words: pa.Array) -> pa.RecordBatch:
        if (
            len(self._known) > self._room
            or self._known["word"].nbytes > _MAX_CACHED_BYTES
        ):
            self._known = self._known[:0]
        word_indices = pc.index_in(self._known["word"], words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        self._known = pa.concat_batches(
            [self._known, self._encode_words(words.take(cache_misses))]
        )
        return self._known.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.RecordBatch:
        decoded = [word.decode(errors="replace") for word in words.to_pylist()]
        ids = [tokenizer.encode(decoded) for tokenizer in self._pair]
        lossless_masks = []
        for tokenizer, token_ids in zip(self._pair, ids, strict=True):
            pieces = pa.ListArray.from_arrays(
                token_ids.offsets, tokenizer.spellings.take(token_ids.values)
            )
            lossless_masks.append(
                pc.equal(pc.binary_join(pieces, pa.scalar(b"", words.type)), words)
            )
        return pa.record_batch(
            [words, *ids, pc.and_(*lossless_masks)], ["word", "a", "b", "faithful"]
        )


def _align_batch(
    a: pa.Array, b: pa.Array, a_token_lengths: np.ndarray, b_token_lengths: np.ndarray
) -> pa.Array:
    """Align a batch of texts. Offsets and indices are batch-relative until the final step."""
    a_offsets = a.offsets.to_numpy()
    b_offsets = b.offsets.to_numpy()
    a_counts = np.diff(a_offsets)
    b_counts = np.diff(b_offsets)
    a_ends = np.cumsum(a_token_lengths.take(a.values))
    b_ends = np.cumsum(b_token_lengths.take(b.values))

    # For each A token, the index of the B token that contains its last byte.
    last_overlaps = np.empty(len(a_ends), np.int64)
    for probe_with_a in (True, False):
        text_mask = (a_counts <= b_counts) == probe_with_a
        a_indices, b_indices = (
            np.flatnonzero(np.repeat(text_mask, counts))
            for counts in (a_counts, b_counts)
        )
        search = gallop if probe_with_a else _reverse_galloping_search
        last_overlaps[a_indices] = b_indices[
            search(a_ends[a_indices], b_ends[b_indices])
        ]
    is_shared_end = b_ends[last_overlaps] == a_ends
    shared_indices = np.flatnonzero(is_shared_end)

    a_base, b_base = (
        np.repeat(offsets[:-1], a_counts) for offsets in (a_offsets, b_offsets)
    )
    overlap_ends = last_overlaps + 1 - b_base
    overlap_starts = np.r_[0, last_overlaps + is_shared_end][:-1] - b_base
    group_offsets = np.searchsorted(shared_indices, a_offsets)
    columns = [
        _lists(group_offsets, shared_indices + 1 - a_base[shared_indices]),
        _lists(group_offsets, overlap_ends[shared_indices]),
        _lists(a_offsets, overlap_starts),
        _lists(a_offsets, overlap_ends),
    ]
    return pa.StructArray.from_arrays([a, b, *columns], _ALIGNMENT_FIELDS)


def _reverse_galloping_search(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Return the rank of each value of `longer` in `shorter`, using `shorter` as the probe side."""
    ranks = gallop(shorter, longer)
    upper_bounds = ranks + (longer[ranks] == shorter)
    return np.cumsum(np.bincount(upper_bounds, minlength=len(longer) + 1))[:-1]


def _summarise_batch(alignments: pa.StructArray) -> pa.Array:
    fields = [alignments.field(name) for name in _ALIGNMENT_FIELDS[:4]]
    a_ids, b_ids, a_cuts, b_cuts = (field.flatten().to_numpy() for field in fields)
    n_a, n_b, n_groups = (
        field.value_lengths().to_numpy().astype(np.int64) for field in fields[:3]
    )
    text_indices = np.repeat(np.arange(len(alignments)), n_groups)
    a_cuts = a_cuts + (np.cumsum(n_a) - n_a)[text_indices]
    b_cuts = b_cuts + (np.cumsum(n_b) - n_b)[text_indices]

    digests = _compute_group_digests(
        a_ids, b_ids, a_cuts, b_cuts, np.cumsum(np.r_[0, n_a + n_b])
    )
    packed_keys = ((text_indices << _ID_BITS) + a_ids[a_cuts - 1] << _ID_BITS) + b_ids[
        b_cuts - 1
    ]
    packed_keys, counts = np.unique(packed_keys, return_counts=True)
    id_mask = (1 << _ID_BITS) - 1
    fields = np.array(
        [packed_keys >> _ID_BITS & id_mask, packed_keys & id_mask, counts], np.int32
    )
    offsets = np.searchsorted(
        packed_keys >> 2 * _ID_BITS, np.arange(len(alignments) + 1)
    )
    links = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, [*_TOKEN_PAIR_COLUMNS, "times"])
    )
    return pa.StructArray.from_arrays(
        [n_a, n_b, n_groups, digests, links], list(_SUMMARY_FIELD_TYPES)
    )


def _compute_group_digests(
    a_ids: np.ndarray,
    b_ids: np.ndarray,
    a_cuts: np.ndarray,
    b_cuts: np.ndarray,
    text_offsets: np.ndarray,
) -> pa.Array:
    """Serialise all groups into one buffer and hash each range delimited by `text_offsets`."""
    group_ends = a_cuts + b_cuts
    a_side_ends = group_ends - np.diff(b_cuts, prepend=0)
    is_side_boundary = np.zeros(len(a_ids) + len(b_ids) + 1, bool)
    is_side_boundary[a_side_ends] = is_side_boundary[group_ends] = True
    is_b = np.logical_xor.accumulate(is_side_boundary[:-1])

    n_separators = len(_SEPARATORS)
    codes = np.empty(len(is_b), np.int32)
    codes[np.flatnonzero(~is_b)], codes[np.flatnonzero(is_b)] = (
        a_ids * n_separators,
        b_ids * n_separators,
    )
    codes[a_side_ends - 1] += 1
    codes[group_ends - 1] += 2
    codes[text_offsets[1:][np.diff(text_offsets) > 0] - 1] += 1

    is_used = np.bincount(codes) > 0
    token_ids, separator_indices = np.divmod(np.flatnonzero(is_used), n_separators)
    code_strings = pc.binary_join_element_wise(
        pa.array(token_ids).cast("string"),
        pa.array(_SEPARATORS).take(separator_indices),
        "",
    )
    serialised = code_strings.cast("large_string").take(
        (np.cumsum(is_used) - 1).take(codes)
    )
    byte_offsets = np.frombuffer(serialised.buffers()[1], np.int64)
    data = serialised.buffers()[2]
    spans = pairwise(byte_offsets[text_offsets].tolist())
    return pa.array(
        [
            hashlib.sha256(data[start:end]).hexdigest() if start < end else ""
            for start, end in spans
        ]
    )


def _lists(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets, values.astype(np.int32))
