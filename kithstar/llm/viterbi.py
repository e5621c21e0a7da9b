"""Batched Viterbi decoding with a constant penalty for each label transition.

Scores are integers, so ties are exact: they are broken by keeping the current label, then by taking
the smallest. The full steps x labels matrix is never materialised. Steps are processed in chunks,
each over its own candidate labels only, with one row of totals carried between chunks.
"""

from collections.abc import Callable, Iterable

import numpy as np

# For a group of items: their indices, ascending candidate labels, and items x labels scores.
ScoreTable = tuple[np.ndarray, np.ndarray, np.ndarray]
Scorer = Callable[[np.ndarray], Iterable[ScoreTable]]

_DISALLOWED_SCORE = -(1 << 30)


def score_margins(scores: np.ndarray) -> np.ndarray:
    """Return the margin between each row's top two scores, or a large sentinel if it has one."""
    if scores.shape[1] == 1:
        return np.full(len(scores), -_DISALLOWED_SCORE)
    return np.diff(np.partition(scores, -2, axis=1)[:, -2:], axis=1)[:, 0]


def decode_labels(
    scorer: Scorer,
    items: np.ndarray,
    top_labels: np.ndarray,
    margins: np.ndarray,
    is_start: np.ndarray,
    penalty: int,
    chunk_size: int,
) -> np.ndarray:
    """Return the labels that maximise total score minus `penalty` per transition in a sequence.

    Step i is scored as `items[i]`, and starts a new sequence where `is_start[i]` is true.
    `top_labels` holds each item's best label, and `margins` its margin over the second best.

    If a run of steps with the same top label has a total margin above twice the penalty, the
    optimal path assigns that label regardless of context. The Viterbi recursion is needed only
    between such runs, so a long text splits into many short segments that are decoded as a batch.
    """
    labels = top_labels[items]
    margins = margins[items]
    breaks = (
        is_start
        | (labels != np.roll(labels, 1))
        | (margins == 0)
        | np.roll(margins == 0, 1)
    )
    run_ids = np.cumsum(breaks) - 1
    is_fixed = (np.bincount(run_ids, margins) > 2 * penalty)[run_ids]

    # Each unresolved segment includes the fixed step on either side, constrained to its label.
    needs_decoding = ~(is_fixed & np.roll(is_fixed, 1) & np.roll(is_fixed, -1))
    steps = np.flatnonzero(needs_decoding)
    starts = (is_start | ~np.roll(needs_decoding, 1))[steps]
    fixed_labels = np.where(is_fixed[steps], labels[steps], -1)

    trellis = _Trellis(starts, penalty)
    for offset in range(0, len(steps), chunk_size):
        chunk = slice(offset, offset + chunk_size)
        trellis.advance(
            offset, *_chunk_scores(scorer, items[steps[chunk]], fixed_labels[chunk])
        )
    labels[steps] = trellis.trace_back()
    return labels


def _chunk_scores(
    scorer: Scorer, items: np.ndarray, fixed_labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the union of the chunk's candidate labels and its steps x labels score matrix."""
    distinct, inverse = np.unique(items, return_inverse=True)
    tables = list(scorer(distinct))
    labels = np.unique(np.concatenate([candidates for _, candidates, _ in tables]))
    merged = np.full((len(distinct), len(labels)), _DISALLOWED_SCORE, np.int32)
    for rows, candidates, scores in tables:
        merged[np.ix_(rows, np.searchsorted(labels, candidates))] = scores
    allowed = (fixed_labels[:, None] < 0) | (fixed_labels[:, None] == labels)
    return labels, np.where(allowed, merged[inverse], _DISALLOWED_SCORE)


class _Trellis:
    """Viterbi state per step: the best path's last label and the step where that label began.

    A transition always comes from the best path so far, so these two values replace a full row of
    backpointers.
    """

    def __init__(self, starts: np.ndarray, penalty: int) -> None:
        self._starts, self._penalty = starts, penalty
        self._best, self._began = np.empty((2, len(starts)), np.int64)
        self._carried: tuple[np.ndarray, ...] = ()

    def advance(self, offset: int, labels: np.ndarray, scores: np.ndarray) -> None:
        """Run the forward pass on the chunk at `offset`, batching its sequences longest first."""
        seq_starts = np.flatnonzero(
            np.r_[True, self._starts[offset + 1 : offset + len(scores)]]
        )
        lengths = np.diff(seq_starts, append=len(scores))
        row_starts = seq_starts[np.argsort(-lengths)]
        path_scores = np.zeros((len(row_starts), len(labels)), np.int64)
        run_starts = path_scores + offset + row_starts[:, None]
        if not self._starts[offset]:
            row, (prev_labels, prev_scores, prev_starts) = (
                row_starts.argmin(),
                self._carried,
            )
            _, idx, prev_idx = np.intersect1d(labels, prev_labels, return_indices=True)
            path_scores[row] = -self._penalty
            path_scores[row, idx], run_starts[row, idx] = (
                prev_scores[prev_idx],
                prev_starts[prev_idx],
            )

        for t, n_active in enumerate(
            len(seq_starts) - np.cumsum(np.bincount(lengths))[:-1]
        ):
            rows = np.arange(n_active)
            steps = row_starts[:n_active] + t
            totals = path_scores[:n_active] + scores[steps]
            top = totals.argmax(axis=1)
            self._best[offset + steps], self._began[offset + steps] = (
                labels[top],
                run_starts[rows, top],
            )
            totals -= totals[rows, top][:, None]
            np.copyto(
                run_starts[:n_active],
                offset + steps[:, None] + 1,
                where=totals < -self._penalty,
            )
            np.maximum(totals, -self._penalty, out=path_scores[:n_active])
        self._carried = (
            labels,
            path_scores[row_starts.argmax()],
            run_starts[row_starts.argmax()],
        )

    def trace_back(self) -> np.ndarray:
        """Return each step's label by backtracking run by run from the end of each sequence."""
        run_labels = np.full(len(self._starts), -1)
        ends = np.flatnonzero(np.roll(self._starts, -1))
        while ends.size:
            run_starts = self._began[ends]
            run_labels[run_starts] = self._best[ends]
            ends = run_starts[~self._starts[run_starts]] - 1
        run_starts = np.flatnonzero(run_labels >= 0)
        return np.repeat(
            run_labels[run_starts], np.diff(run_starts, append=len(run_labels))
        )
