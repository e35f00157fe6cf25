"""Linear-chain conditional random field (CRF) over per-position tag scores.

``transitions[a, b]`` is the score for a transition from tag ``a`` to tag ``b``. A sequence may
start and end with any tag, since a window boundary can fall inside a span. Tag 0 is the outside
(O) tag.
"""

import numpy as np

from tierforge.llm.arrays import lengths_to_offsets


def loss_and_gradients(scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray):
    """Compute the negative log-likelihood of ``tags`` and the score and transition gradients.

    ``scores`` has shape (positions, tags, sequences) and ``tags`` has shape (positions, sequences).
    """
    n_steps, n_tags, _ = scores.shape
    max_scores = scores.max(axis=1, keepdims=True)
    emissions = np.exp(scores - max_scores)
    exp_transitions = np.exp(transitions)
    forward = np.empty_like(scores)
    backward = np.ones_like(scores)
    scale = np.empty_like(max_scores)
    for step in range(n_steps):
        unnormalized = emissions[step] * (
            exp_transitions.T @ forward[step - 1] if step else 1
        )
        scale[step] = unnormalized.sum(axis=0)
        forward[step] = unnormalized / scale[step]
    emissions /= scale
    for step in range(n_steps - 1, 0, -1):
        backward[step - 1] = exp_transitions @ (emissions[step] * backward[step])

    one_hot_tags = (tags[:, None, :] == np.arange(n_tags)[:, None]).astype(scores.dtype)
    sum_axes = ([0, 2], [0, 2])
    gold_counts = np.tensordot(one_hot_tags[:-1], one_hot_tags[1:], sum_axes)
    expected_counts = exp_transitions * np.tensordot(
        forward[:-1], (emissions * backward)[1:], sum_axes
    )
    gold_score = (scores * one_hot_tags).sum() + (transitions * gold_counts).sum()
    loss = float((np.log(scale) + max_scores).sum() - gold_score)
    return loss, forward * backward - one_hot_tags, expected_counts - gold_counts


def may_contain_entity(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a per-sequence mask that is false where the best path provably uses only tag 0.

    ``scores`` has shape (positions, tags, sequences). The check tracks an upper bound on the gain
    of a path through entity tags over the all-outside path. Its cost is linear in the number of
    tags, whereas Viterbi decoding is quadratic.
    """
    relative_transitions = transitions - transitions[0, 0]
    entry_scores = relative_transitions[0, 1:, None]
    exit_scores = relative_transitions[1:, :1]
    self_loop_scores = np.diag(relative_transitions)[1:, None]
    off_diagonal = np.where(
        np.eye(len(relative_transitions), dtype=bool), -np.inf, relative_transitions
    )[1:, 1:]
    switch_scores = off_diagonal.max(axis=0, initial=-np.inf)[:, None]
    gain = scores[0, 1:] - scores[0, 0]
    max_previous_gain = np.full_like(gain, -np.inf)
    for step_scores in scores[1:]:
        np.maximum(max_previous_gain, gain, out=max_previous_gain)
        extended_gain = np.maximum(
            gain + self_loop_scores, gain.max(axis=0, initial=-np.inf) + switch_scores
        )
        gain = np.maximum(extended_gain, entry_scores) + (
            step_scores[1:] - step_scores[0]
        )
    return (np.maximum(gain, max_previous_gain + exit_scores) >= 0).any(axis=0)


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the best tags for non-empty sequences concatenated in a (positions, tags) array."""
    longest_first = np.argsort(-lengths)
    starts = lengths_to_offsets(lengths)[longest_first]
    lengths = lengths[longest_first]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    best_scores = scores[starts].astype(np.float64)
    backpointers = np.zeros(scores.shape, np.uint8)
    for step, n_active in enumerate(active_counts[1:], 1):
        positions = starts[:n_active] + step
        path_scores = best_scores[:n_active, None, :] + transitions.T
        backpointers[positions] = path_scores.argmax(axis=2)
        best_scores[:n_active] = path_scores.max(axis=2) + scores[positions]
    tags = np.empty(len(scores), np.int64)
    current_tags = best_scores.argmax(axis=1)
    for step in reversed(range(len(active_counts))):
        positions = starts[: active_counts[step]] + step
        tags[positions] = current_tags[: len(positions)]
        current_tags[: len(positions)] = backpointers[positions, tags[positions]]
    return tags
