"""Span tagging for texts of any length using fixed-size sliding windows.

Overlapping windows cover every character, and each window is decoded. Predictions can conflict in
the overlaps, and a span can extend beyond one window. Each region containing a candidate span is
therefore decoded again as a whole, using the weighted average of the scores from all windows that
cover it. This produces one consistent tag sequence for the text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tierforge.llm import crf
from tierforge.llm.arrays import merge_intervals, lengths_to_offsets, concat_ranges
from tierforge.llm.bilstm import PADDING, Network, encode_symbols, train

_WINDOW_BATCH_SIZE = 768

# Number of context characters on each side of a candidate span to include when re-decoding it.
_MARGIN = 8


class Span(NamedTuple):
    """A labelled range of code points, ``[start, end)``, in a text."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SpanTagger:
    """A trained BIO tagger. For kind ``k``, tag ``2k + 1`` begins a span; ``2k + 2`` extends it."""

    kinds: tuple[str, ...]
    network: Network
    window: int = 256
    overlap: int = 32

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[str, Sequence[Span]]],
        hidden_size: int,
        steps: int,
        seed: int,
    ) -> "SpanTagger":
        """Train on short texts and their spans, which may extend past either end of the text."""
        kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
        padded_length = max((len(text) for text, _ in examples), default=0) + 2
        symbols = np.full((padded_length, len(examples)), PADDING, np.uint8)
        tags = np.zeros(symbols.shape, np.int64)
        for example_idx, (text, spans) in enumerate(examples):
            symbols[1 : len(text) + 1, example_idx] = encode_symbols(text)
            for kind, start, end in spans:
                begin_tag = 2 * kinds.index(kind) + 1
                first = max(start, 0) + 1
                last = min(end, len(text))
                tags[first : last + 1, example_idx] = begin_tag + 1
                tags[first, example_idx] = begin_tag
        steps = steps if kinds else 0
        return cls(
            kinds, train(symbols, tags, 2 * len(kinds) + 1, hidden_size, steps, seed)
        )

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """Tag each text independently and return its spans in order, trimmed of whitespace."""
        # Pack the texts into one sequence, each with a leading pad symbol and room for its windows.
        stride = self.window - self.overlap
        lengths = np.array([len(text) for text in texts], np.int64)
        window_counts = np.maximum(-((self.overlap - lengths - 2) // stride), 1)
        offsets = (
            lengths_to_offsets(
                window_counts + 1 + (self.overlap + 2 * _MARGIN) // stride
            )
            * stride
        )
        symbols = np.full(offsets[-1], PADDING, np.uint8)
        for text, offset in zip(texts, offsets):
            symbols[offset + 1 : offset + 1 + len(text)] = encode_symbols(text)
        window_starts = concat_ranges(offsets[:-1] // stride, window_counts) * stride

        candidates = np.concatenate(
            [np.empty(0, np.int64), *self._proposals(symbols, window_starts)]
        )
        candidates = candidates[symbols[candidates] != PADDING]
        text_indices = np.searchsorted(offsets, candidates, "right") - 1
        starts, ends = merge_intervals(
            np.maximum(candidates - _MARGIN, offsets[text_indices]),
            np.minimum(
                candidates + _MARGIN, offsets[text_indices] + lengths[text_indices] + 2
            ),
        )
        positions = concat_ranges(starts, ends - starts)
        scores = self._blended_scores(symbols, window_starts, positions)
        tags = crf.viterbi_decode(scores, ends - starts, self.network.transitions)
        tags[symbols[positions] == PADDING] = 0

        spans_by_text = [[] for _ in texts]
        for kind_idx, start, end in _decode_spans(positions, tags):
            text_idx = np.searchsorted(offsets, start, "right") - 1
            text_start = int(offsets[text_idx]) + 1
            span_text = texts[text_idx][start - text_start : end - text_start].lstrip()
            if span_text:
                span_start = end - text_start - len(span_text)
                spans_by_text[text_idx].append(
                    Span(
                        self.kinds[kind_idx],
                        span_start,
                        span_start + len(span_text.rstrip()),
                    )
                )
        return spans_by_text

    def _scored(
        self, symbols: np.ndarray, window_starts: np.ndarray
    ) -> Iterator[tuple]:
        """Yield positions, shaped (window size, batch size), and emission scores for each batch."""
        for start in range(0, len(window_starts), _WINDOW_BATCH_SIZE):
            positions = (
                window_starts[start : start + _WINDOW_BATCH_SIZE]
                + np.arange(self.window)[:, None]
            )
            yield positions, self.network.scores(symbols[positions])

    def _proposals(
        self, symbols: np.ndarray, window_starts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the positions that any window's Viterbi path tags as part of a span."""
        transitions = self.network.transitions
        for positions, scores in self._scored(symbols, window_starts):
            candidate_windows = np.flatnonzero(
                crf.may_contain_entity(scores, transitions)
            )
            flat_scores = (
                scores[:, :, candidate_windows]
                .transpose(2, 0, 1)
                .reshape(-1, len(transitions))
            )
            tags = crf.viterbi_decode(
                flat_scores, np.full(len(candidate_windows), self.window), transitions
            )
            yield positions[:, candidate_windows].T.ravel()[tags > 0]

    def _blended_scores(
        self, symbols: np.ndarray, window_starts: np.ndarray, targets: np.ndarray
    ):
        """Return the weighted average of the window scores at the sorted positions in ``targets``.

        Windows with more context around a position get a higher weight.
        """
        offsets = np.arange(self.window)
        context_weights = (
            np.minimum(offsets + 1, self.window - offsets).astype(np.float64) ** 2
        )
        covers_target = np.searchsorted(
            targets, window_starts + self.window
        ) > np.searchsorted(targets, window_starts)
        score_sums = np.zeros((len(targets), len(self.network.bias)))
        weight_sums = np.zeros(len(targets))
        for positions, scores in self._scored(symbols, window_starts[covers_target]):
            indices = np.searchsorted(targets, positions).clip(max=len(targets) - 1)
            pos_idx, window_idx = np.nonzero(targets[indices] == positions)
            np.add.at(
                score_sums,
                indices[pos_idx, window_idx],
                context_weights[pos_idx, None] * scores[pos_idx, :, window_idx],
            )
            np.add.at(
                weight_sums, indices[pos_idx, window_idx], context_weights[pos_idx]
            )
        return score_sums / weight_sums[:, None]


def _decode_spans(
    positions: np.ndarray, tags: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Convert BIO tags to (kind index, start, end) spans over consecutive positions of one kind."""
    positions = positions[tags > 0]
    tags = tags[tags > 0]
    kinds = (tags - 1) // 2
    is_start = tags % 2 == 1
    is_start[:1] = True
    is_start[1:] |= (kinds[1:] != kinds[:-1]) | (np.diff(positions) != 1)
    ends = positions[np.roll(is_start, -1)] + 1
    return zip(kinds[is_start].tolist(), positions[is_start].tolist(), ends.tolist())
