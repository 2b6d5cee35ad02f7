"""A log-bilinear model that predicts the next symbol from the previous two.

Each context symbol's embedding is projected by a position-specific matrix, and the two projections
are summed into a predicted embedding. A symbol's score is the dot product of that prediction with
its output embedding, plus a bias and its log frequency. Training uses noise-contrastive estimation
(NCE), as in Mnih and Teh, "A Fast and Simple Algorithm for Training Neural Probabilistic Language
Models" (2012).
"""

import numpy as np

CONTEXT_SIZE = 2

_BATCH_SIZE = 2048
_NOISE_GROUP_SIZE = 64
_NOISE_SAMPLES = 8
_LEARNING_RATE = 0.2
_INITIAL_ACCUMULATOR = 1.0


class LogBilinear:
    """Model parameters, stored as views of one flat ``state`` that can be averaged across tasks.

    The second half of the state holds AdaGrad's accumulated squared gradients. ``frequencies`` are
    the symbols' relative frequencies in the corpus, which is what an untrained model predicts.
    """

    def __init__(
        self, frequencies: np.ndarray, width: int, state: np.ndarray | None = None
    ):
        self.frequencies, self.width = frequencies, width
        n_symbols = len(frequencies)
        splits = np.cumsum(
            [
                n_symbols * width,
                CONTEXT_SIZE * width * width,
                n_symbols * width,
                n_symbols,
            ]
        )
        self.state = (np.zeros(2 * splits[-1]) if state is None else state).astype(
            np.float32
        )
        self._parameters, self._squares = self.state.reshape(2, -1)
        inputs, projections, outputs, self._biases = np.split(
            self._parameters, splits[:-1]
        )
        self._inputs = inputs.reshape(n_symbols, width)
        self._outputs = outputs.reshape(n_symbols, width)
        self._mixers = projections.reshape(CONTEXT_SIZE, width, width)
        if state is None:
            self._inputs[:] = np.random.default_rng(0).normal(
                0, 0.1, self._inputs.shape
            )
            self._mixers[:] = np.eye(width)

    def __reduce__(self):
        return type(self), (self.frequencies, self.width, self.state)

    def learn(self, ngrams: np.ndarray, rng: np.random.Generator) -> None:
        """Run one epoch of mini-batch AdaGrad on rows of context symbols followed by a target."""
        # Rows share noise samples in fixed-size groups; wrap around to pad the last group.
        padded_size = len(ngrams) + -len(ngrams) % _NOISE_GROUP_SIZE
        ngrams = ngrams[np.resize(rng.permutation(len(ngrams)), padded_size)]
        noise_shape = (padded_size // _NOISE_GROUP_SIZE, _NOISE_SAMPLES)
        noise = rng.choice(len(self.frequencies), noise_shape, p=self.frequencies)
        for start in range(0, padded_size, _BATCH_SIZE):
            groups = slice(
                start // _NOISE_GROUP_SIZE, (start + _BATCH_SIZE) // _NOISE_GROUP_SIZE
            )
            gradient = self.gradient(ngrams[start : start + _BATCH_SIZE], noise[groups])
            self._squares += gradient**2
            self._parameters += (
                _LEARNING_RATE
                * gradient
                / np.sqrt(self._squares + _INITIAL_ACCUMULATOR)
            )

    def gradient(self, ngrams: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """Return the NCE log-likelihood gradient. Each group of n-grams shares a row of ``noise``.

        Noise is sampled by frequency, so a score's log-frequency term cancels out of the log odds.
        """
        *contexts, targets = ngrams.T
        predicted = self._predict(contexts)
        grouped = predicted.reshape(len(noise), -1, self.width)
        target_emb = self._outputs.take(targets, axis=0)
        noise_emb = self._outputs.take(noise, axis=0)
        biases = self._biases - np.float32(np.log(noise.shape[1]))
        target_err = _sigmoid(
            -np.einsum("ij,ij->i", predicted, target_emb) - biases[targets]
        )[:, None]
        noise_err = _sigmoid(
            noise_emb @ grouped.transpose(0, 2, 1) + biases[noise][:, :, None]
        )

        predicted_grad = target_err * target_emb - (
            noise_err.transpose(0, 2, 1) @ noise_emb
        ).reshape(predicted.shape)
        context_grads = np.stack(
            [self._by_symbol(symbols, predicted_grad) for symbols in contexts]
        )
        param_grads = [
            (context_grads @ self._mixers.transpose(0, 2, 1)).sum(axis=0),
            self._inputs.T @ context_grads,
            self._by_symbol(targets, target_err * predicted)
            - self._by_symbol(noise, noise_err @ grouped),
            self._by_symbol(targets, target_err)
            - self._by_symbol(noise, noise_err.sum(2, keepdims=True)),
        ]
        return np.concatenate([grad.ravel() for grad in param_grads])

    def scores(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the unnormalised natural log-probability of each row's last symbol."""
        *contexts, targets = ngrams.T
        predicted = self._predict(contexts)
        target_emb = self._outputs.take(targets, axis=0)
        return np.einsum("ij,ij->i", predicted, target_emb) + self._offsets()[targets]

    def log_normalisers(self, first_symbol: int) -> np.ndarray:
        """Return the log-sum-exp of the scores for each context starting with ``first_symbol``."""
        second_symbols = np.arange(len(self.frequencies))
        scores = (
            self._predict([np.full_like(second_symbols, first_symbol), second_symbols])
            @ self._outputs.T
        )
        scores += self._offsets()
        max_scores = scores.max(axis=1)
        return max_scores + np.log(np.exp(scores - max_scores[:, None]).sum(axis=1))

    def _offsets(self) -> np.ndarray:
        return self._biases + np.log(self.frequencies).astype(np.float32)

    def _predict(self, contexts: list[np.ndarray]) -> np.ndarray:
        projected = self._inputs @ self._mixers
        return projected[0].take(contexts[0], axis=0) + projected[1].take(
            contexts[1], axis=0
        )

    def _by_symbol(self, symbols: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        width = vectors.shape[-1]
        sums = np.zeros(len(self.frequencies) * width, dtype=np.float32)
        flat_indices = symbols.reshape(-1, 1) * width + np.arange(width)
        np.add.at(sums, flat_indices.ravel(), vectors.ravel())
        return sums.reshape(-1, width)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(values, -30)))
