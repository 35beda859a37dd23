"""A small neural network that predicts a masked word's class from its context window."""

import math
from collections.abc import Sequence

import numpy as np

SYMBOL_TYPE = np.dtype("<u2")
# Padding for positions beyond either end of a text.
PAD_SYMBOL = 0

CONTEXT_RADIUS = 2
EMBEDDING_SIZE = 8
HIDDEN_SIZE = 24

_CONTEXT_OFFSETS = np.array(
    [offset for offset in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1) if offset]
)
_BATCH_SIZE = 2048
# Adam's decay rates for its running mean and variance of the gradient.
_MEAN_DECAY, _VARIANCE_DECAY = 0.9, 0.99


class WindowNetwork:
    """A feed-forward network with context embeddings, one ReLU hidden layer and a softmax over classes.

    A text is a byte string of symbols, and ``symbol_to_class`` maps each symbol to its class. All parameters are
    views of the flat ``weights`` array, so independently trained networks can be averaged.
    """

    def __init__(self, symbol_to_class: np.ndarray, weights: np.ndarray | None = None):
        n_classes = int(symbol_to_class.max()) + 1
        self._class_of = symbol_to_class
        self._shapes = [
            (len(symbol_to_class), EMBEDDING_SIZE),
            (HIDDEN_SIZE, len(_CONTEXT_OFFSETS) * EMBEDDING_SIZE),
            (HIDDEN_SIZE, 1),
            (n_classes, HIDDEN_SIZE),
            (n_classes, 1),
        ]
        self._ends = np.cumsum([math.prod(shape) for shape in self._shapes])
        self.weights = (
            np.zeros(self._ends[-1], np.float32)
            if weights is None
            else weights.astype(np.float32)
        )
        (
            self._embedding,
            self._hidden,
            self._hidden_bias,
            self._output,
            self._output_bias,
        ) = self._layers(self.weights)

    @classmethod
    def untrained(
        cls, symbol_to_class: np.ndarray, class_counts: np.ndarray, seed: int
    ) -> "WindowNetwork":
        """Create a network with random embedding and hidden weights that initially predicts the class priors."""
        network = cls(symbol_to_class)
        rng = np.random.default_rng(seed)
        for layer in (network._embedding, network._hidden):
            layer[:] = rng.normal(scale=layer.shape[1] ** -0.5, size=layer.shape)
        network._output_bias[:, 0] = np.log(
            (class_counts + 1) / (class_counts + 1).sum()
        )
        return network

    def log_chances(self, texts: Sequence[bytes]) -> np.ndarray:
        """Mask each word of ``texts`` in order and return the log-probability of its true class."""
        symbols, positions = _concat_with_padding(texts)
        log_probs = np.empty(len(positions))
        for start in range(0, len(positions), _BATCH_SIZE):
            masked = positions[start : start + _BATCH_SIZE]
            *_, logits = self._forward(symbols.take(masked[:, None] + _CONTEXT_OFFSETS))
            target_logits = logits[
                self._class_of[symbols[masked]], np.arange(len(masked))
            ]
            log_probs[start : start + _BATCH_SIZE] = target_logits - np.log(
                np.exp(logits, out=logits).sum(axis=0)
            )
        return log_probs

    def train(self, texts: Sequence[bytes], rate: float, seed: int) -> int:
        """Train for one epoch, masking each word of ``texts`` once in random order, and return the word count.

        Uses Adam, with a learning rate that decays linearly from ``rate`` to zero so the weights converge.
        """
        symbols, positions = _concat_with_padding(texts)
        np.random.default_rng(seed).shuffle(positions)
        mean = np.zeros_like(self.weights)
        variance = np.zeros_like(self.weights)
        for step, start in enumerate(range(0, len(positions), _BATCH_SIZE), 1):
            masked = positions[start : start + _BATCH_SIZE]
            gradient = self.gradient(
                symbols.take(masked[:, None] + _CONTEXT_OFFSETS),
                self._class_of[symbols[masked]],
            )
            mean += (1 - _MEAN_DECAY) * (gradient - mean)
            variance += (1 - _VARIANCE_DECAY) * (gradient * gradient - variance)
            bias_correction = math.sqrt(1 - _VARIANCE_DECAY**step) / (
                1 - _MEAN_DECAY**step
            )
            self.weights -= (
                rate
                * (1 - start / len(positions))
                * bias_correction
                * mean
                / (np.sqrt(variance) + 1e-8)
            )
        return len(positions)

    def gradient(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean cross-entropy loss for ``targets`` given their context ``windows``."""
        inputs, hidden, logits = self._forward(windows)
        grad_logits = np.exp(logits, out=logits)
        grad_logits *= 1 / (grad_logits.sum(axis=0) * len(targets))
        grad_logits[targets, np.arange(len(targets))] -= 1 / len(targets)
        grad_hidden = self._output.T @ grad_logits
        grad_hidden *= hidden > 0
        grad_inputs = (grad_hidden.T @ self._hidden).reshape(-1, EMBEDDING_SIZE)
        symbols = windows.ravel().astype(np.intp)
        layer_grads = (
            np.stack(
                [
                    np.bincount(symbols, grad, len(self._embedding))
                    for grad in grad_inputs.T
                ],
                axis=1,
            ),
            grad_hidden @ inputs,
            grad_hidden.sum(axis=1),
            grad_logits @ hidden.T,
            grad_logits.sum(axis=1),
        )
        return np.concatenate([grad.ravel() for grad in layer_grads], dtype=np.float32)

    def _forward(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the embedded inputs (one row per window), hidden activations and logits (one column per window)."""
        inputs = self._embedding.take(windows, axis=0).reshape(len(windows), -1)
        hidden = self._hidden @ inputs.T
        hidden += self._hidden_bias
        logits = self._output @ np.maximum(hidden, 0, out=hidden)
        logits += self._output_bias
        logits -= logits.max(axis=0)
        return inputs, hidden, logits

    def _layers(self, flat_weights: np.ndarray) -> list[np.ndarray]:
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(flat_weights, self._ends), self._shapes)
        ]


def _concat_with_padding(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``texts`` with padding so no window spans two texts. Return the symbols and word positions."""
    padding = np.full(CONTEXT_RADIUS, PAD_SYMBOL, SYMBOL_TYPE).tobytes()
    symbols = np.frombuffer(padding.join([b"", *texts, b""]), SYMBOL_TYPE)
    return symbols, np.flatnonzero(symbols != PAD_SYMBOL)
