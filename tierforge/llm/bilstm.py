"""A character-level BiLSTM-CRF and its training loop, implemented in NumPy.

The batch dimension is the last axis of every array, so one time step for a whole batch, in both
directions, is a single matrix product.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np

from tierforge.llm import crf

# ASCII characters use their code as the symbol ID. Other characters map to their character class.
OTHER_LETTER, OTHER_DIGIT, OTHER_SPACE, OTHER_SIGN, PADDING = range(128, 133)


@cache
def _build_symbol_table() -> np.ndarray:
    characters = np.arange(0x110000, dtype=np.uint32).view("U1")
    class_masks = [
        predicate(characters)
        for predicate in (np.char.isalpha, np.char.isdigit, np.char.isspace)
    ]
    classes = np.array([OTHER_LETTER, OTHER_DIGIT, OTHER_SPACE], np.uint8)
    table = np.select(class_masks, list(classes), np.uint8(OTHER_SIGN))
    table[:128] = np.arange(128)
    table[ord("0") : ord("9") + 1] = ord("0")
    return table


def encode_symbols(text: str) -> np.ndarray:
    """Map each code point to its input symbol ID. All ASCII digits share one symbol."""
    return _build_symbol_table()[np.frombuffer(text.encode("utf-32-le"), np.uint32)]


@cache
def _build_symbol_features() -> np.ndarray:
    """Build the matrix that blends symbol and class embeddings, so rare symbols generalize."""
    features = np.eye(PADDING + 1, dtype=np.float32)
    for code, character in enumerate(map(chr, range(128))):
        if character.isalpha():
            features[code, [code, OTHER_LETTER]] = 0.2, 1
        elif character.isspace():
            features[code, [code, OTHER_SPACE]] = 0.2, 1
        else:
            features[code, OTHER_DIGIT if character.isdigit() else OTHER_SIGN] = 1
    features[PADDING, [PADDING, OTHER_SPACE]] = 0.2, 1
    return features


@dataclass
class Network:
    """BiLSTM-CRF weights. ``cells`` and ``output`` stack the forward, then the backward direction.

    A cell's rows are the input, forget and output gates and the candidate. Its columns are the
    embedding, the previous hidden state and a bias.
    """

    embedding: np.ndarray
    cells: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def initial(
        cls, num_tags: int, embed_dim: int, hidden_dim: int, rng: np.random.Generator
    ) -> "Network":
        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        cells = sample_normal(
            (embed_dim + hidden_dim) ** -0.5,
            2,
            4 * hidden_dim,
            embed_dim + hidden_dim + 1,
        )
        cells[:, hidden_dim : 2 * hidden_dim, -1] = 1
        embedding = sample_normal(0.7, PADDING + 1, embed_dim)
        output = sample_normal(0.3, 2, num_tags, hidden_dim)
        return cls(
            embedding,
            cells,
            output,
            sample_normal(0, num_tags),
            sample_normal(0, num_tags, num_tags),
        )

    def scores(self, symbols: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Compute tag scores (positions, tags, sequences) for symbols (positions, sequences).

        If ``tape`` is given, each step's activations are appended to it for backpropagation.
        """
        seq_len, batch_size = symbols.shape
        embed_dim = self.embedding.shape[1]
        hidden_dim = self.output.shape[2]
        dtype = self.cells.dtype
        embeddings = np.ascontiguousarray((_build_symbol_features() @ self.embedding).T)
        # sigmoid(x) = (1 + tanh(x / 2)) / 2, so one tanh covers all three gates and the candidate.
        cells = self.cells.copy()
        cells[:, : 3 * hidden_dim] /= 2
        inputs = np.zeros((2, embed_dim + hidden_dim + 1, batch_size), dtype)
        cell_state = 0
        inputs[:, -1] = 1
        scores = np.empty((seq_len, len(self.bias), batch_size), dtype)
        scores[:] = self.bias[:, None]
        for step, reverse_step in zip(range(seq_len), reversed(range(seq_len))):
            embeddings.take(
                symbols[step], axis=1, out=inputs[0, :embed_dim], mode="clip"
            )
            embeddings.take(
                symbols[reverse_step], axis=1, out=inputs[1, :embed_dim], mode="clip"
            )
            gates = cells @ inputs
            np.tanh(gates, out=gates)
            gates = gates.reshape(2, 4, hidden_dim, batch_size).swapaxes(0, 1)
            gates[:3] *= 0.5
            gates[:3] += 0.5
            retained_state = gates[1] * cell_state
            cell_state = retained_state + gates[0] * gates[3]
            cell_tanh = np.tanh(cell_state)
            if tape is not None:
                tape.append((inputs.copy(), gates, retained_state, cell_tanh))
            emissions = self.output @ np.multiply(
                gates[2], cell_tanh, out=inputs[:, embed_dim:-1]
            )
            scores[step] += emissions[0]
            scores[reverse_step] += emissions[1]
        return scores

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, "Network"]:
        """Compute a batch's CRF loss and its gradients by backpropagation through time."""
        tape, embed_dim = [], self.embedding.shape[1]
        scores = self.scores(symbols, tape)
        loss, d_scores, d_transitions = crf.loss_and_gradients(
            scores, self.transitions, tags
        )
        inputs, gates, retained_state, cell_tanh = map(np.stack, zip(*tape))
        input_gate, forget_gate, output_gate, candidate = gates.swapaxes(0, 1)

        # Precompute the terms that do not depend on the recurrence for all steps at once.
        d_emissions = np.stack((d_scores, d_scores[::-1]), axis=1)
        d_hidden = self.output.swapaxes(1, 2) @ d_emissions
        dh_dc = output_gate * (1 - cell_tanh**2)
        gate_derivatives = (
            candidate * input_gate * (1 - input_gate),
            retained_state * (1 - forget_gate),
            cell_tanh * output_gate * (1 - output_gate),
            input_gate * (1 - candidate**2),
        )
        d_gates = np.concatenate(gate_derivatives, axis=2)
        d_inputs = np.empty_like(inputs)
        d_cell = 0
        d_hidden_next = 0
        cells_transposed = self.cells.swapaxes(1, 2)
        for step in reversed(range(len(tape))):
            d_hidden_total = d_hidden[step] + d_hidden_next
            d_cell = d_cell + d_hidden_total * dh_dc[step]
            d_gates[step] *= np.concatenate(
                (d_cell, d_cell, d_hidden_total, d_cell), axis=1
            )
            d_inputs[step] = cells_transposed @ d_gates[step]
            d_cell = d_cell * forget_gate[step]
            d_hidden_next = d_inputs[step, :, embed_dim:-1]

        d_vectors = d_inputs[:, 0, :embed_dim] + d_inputs[::-1, 1, :embed_dim]
        d_embeddings = [
            np.bincount(symbols.ravel(), d_vectors[:, column].ravel(), PADDING + 1)
            for column in range(embed_dim)
        ]
        return loss, Network(
            embedding=(
                _build_symbol_features().T @ np.stack(d_embeddings, axis=1)
            ).astype(scores.dtype),
            cells=(d_gates @ inputs.swapaxes(2, 3)).sum(axis=0),
            output=(d_emissions @ (output_gate * cell_tanh).swapaxes(2, 3)).sum(axis=0),
            bias=d_scores.sum(axis=(0, 2)),
            transitions=d_transitions,
        )


def train(
    symbols: np.ndarray,
    tags: np.ndarray,
    num_tags: int,
    hidden_dim: int,
    num_steps: int,
    seed: int,
    embed_dim: int = 8,
    batch_size: int = 32,
    learning_rate: float = 0.04,
) -> Network:
    """Fit a network to (positions, sequences) examples using Adam with learning rate decay."""
    rng = np.random.default_rng(seed)
    network = Network.initial(num_tags, embed_dim, hidden_dim, rng)
    params = list(vars(network).values())
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        batch_indices = rng.integers(symbols.shape[1], size=batch_size)
        _, gradients = network.loss_and_gradients(
            symbols[:, batch_indices], tags[:, batch_indices]
        )
        gradients = list(vars(gradients).values())
        grad_norm = np.sqrt(sum(float((grad**2).sum()) for grad in gradients))
        step_size = (
            learning_rate
            * min(1, 2 * (1.02 - step / num_steps))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            params, gradients, first_moments, second_moments
        ):
            gradient = gradient / max(grad_norm, batch_size)
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return network
