"""Batched Viterbi decoding with a constant penalty for switching labels."""

import numpy as np

_LANE_LENGTH = 128


def decode_spans(
    scores: np.ndarray, offsets: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and label of each same-label span on the best paths, sorted by start.

    ``scores`` is an integer array indexed by label and position, and ``offsets`` splits the
    positions into sequences. Ties go to the path that keeps its label, then to the lower label.
    """
    length = scores.shape[1]
    if not length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    bounds = np.unique(offsets)
    first, last = bounds[:-1], bounds[1:] - 1
    relative_scores = _compute_relative_scores(scores, first, penalty)

    # Backtrack, keeping each label until its score trails the best by more than the switch penalty.
    switch_points = np.append(-1, np.flatnonzero(relative_scores < -penalty))
    starts, labels = [], []
    while len(last):
        label = relative_scores[:, last].argmax(axis=0)
        row_offset = label * length
        start = np.maximum(
            switch_points[np.searchsorted(switch_points, row_offset + last) - 1]
            - row_offset
            + 1,
            first,
        )
        starts.append(start)
        labels.append(label)
        first, last = first[start > first], start[start > first] - 1
    order = np.argsort(np.concatenate(starts))
    return np.concatenate(starts)[order], np.concatenate(labels)[order]


def _compute_relative_scores(
    scores: np.ndarray, sequence_starts: np.ndarray, penalty: int
) -> np.ndarray:
    """Return the best path score for each label and position, minus the maximum at that position.

    Positions are split into fixed-length lanes that are processed in lockstep. A lane is recomputed
    until its initial state matches the previous lane's final state. Carried-over scores are clipped
    at the penalty, so the initial state's effect fades quickly and two passes are usually exact.
    """
    n_labels, length = scores.shape
    padded = np.pad(scores, ((0, 0), (0, -length % _LANE_LENGTH)))
    continuation_mask = np.ones(padded.shape[1], scores.dtype)
    continuation_mask[sequence_starts] = 0
    lane_scores = padded.reshape(n_labels, -1, _LANE_LENGTH)
    continuation_mask = continuation_mask.reshape(-1, _LANE_LENGTH)

    relative_scores = np.empty_like(lane_scores)
    initial_states = np.zeros_like(lane_scores[:, :, 0])
    stale_lanes = np.arange(len(continuation_mask))
    while len(stale_lanes):
        prev_scores = initial_states[:, stale_lanes]
        block = lane_scores[:, stale_lanes].transpose(2, 0, 1).copy()
        for step_scores, is_continuation in zip(
            block, continuation_mask[stale_lanes].T
        ):
            step_scores += np.maximum(prev_scores, -penalty) * is_continuation
            step_scores -= step_scores.max(axis=0)
            prev_scores = step_scores
        relative_scores[:, stale_lanes] = block.transpose(1, 2, 0)
        final_states = np.maximum(relative_scores[:, :-1, -1], -penalty)
        stale_lanes = 1 + np.flatnonzero(
            (final_states != initial_states[:, 1:]).any(axis=0)
        )
        initial_states[:, 1:] = final_states
    return relative_scores.reshape(n_labels, -1)[:, :length]
