"""A log-bilinear language model (Mnih and Hinton, 2007), trained by noise-contrastive estimation (NCE).

The predicted vector is the position-weighted sum of the context token embeddings, and a token's score is the
dot product of that vector with its output embedding. Tokens are grouped into classes by frequency, and the
probability factorises as P(class) * P(token | class). Both factors are trained against unigram noise (Mnih and
Teh, 2012) and normalised exactly, which takes two small matrix products instead of one over the full vocabulary.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from ebbline.llm.batches import lengths_to_offsets

TOKENS_PER_STEP = 4096
TOKENS_PER_MATMUL = 32_768
NOISE_TABLE_SIZE = 4096
LEARNING_RATE = 0.1


@dataclass(frozen=True)
class LogBilinear:
    """A log-bilinear model over zero-based token IDs. One extra ID is the beginning-of-sequence (BOS) token.

    Attributes:
        class_of: The class ID of each token.
        log_unigram: Unigram log probabilities of each class, followed by those of each token within its class.
            They are both a fixed score offset and the noise distribution, so an untrained model is a unigram model.
        context: The context window size, in tokens.
        weights: Stacked rows of input embeddings, position weights, and class and token output embeddings.
            The last component of a predicted vector is always 1, so that of an output embedding acts as its bias.
    """

    class_of: np.ndarray
    log_unigram: np.ndarray
    context: int
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, context: int, dimensions: int, seed: int
    ) -> LogBilinear:
        """Initialise a model from positive token counts, balancing classes by the sum of square-root counts."""
        order = np.argsort(-counts, kind="stable")
        sqrt_counts = np.sqrt(counts[order])
        bins = (
            (np.cumsum(sqrt_counts) - sqrt_counts)
            / sqrt_counts.sum()
            * math.isqrt(len(counts) // 2 + 1)
        ).astype(int)
        class_of = np.unique(bins, return_inverse=True)[1][np.argsort(order)]
        class_counts = np.bincount(class_of, counts)
        log_unigram = np.log(
            np.concatenate(
                [class_counts / counts.sum(), counts / class_counts[class_of]]
            )
        )
        input_embeddings = np.random.default_rng(seed).normal(
            0, 0.1, (len(counts) + 1, dimensions)
        )
        weights = np.vstack(
            [
                input_embeddings,
                np.ones((context, dimensions)),
                np.zeros((len(log_unigram), dimensions)),
            ]
        )
        return cls(
            class_of,
            log_unigram.astype(np.float32),
            context,
            weights.astype(np.float32),
        )

    @property
    def classes(self) -> int:
        return len(self.log_unigram) - len(self.class_of)

    def members(self) -> list[np.ndarray]:
        """Return the token IDs in each class."""
        return [
            np.flatnonzero(self.class_of == class_id)
            for class_id in range(self.classes)
        ]

    def parts(self, matrix: np.ndarray) -> list[np.ndarray]:
        """Split a matrix with the layout of ``weights`` into views of its input, position and output rows."""
        num_inputs = len(self.class_of) + 1
        return np.split(matrix, [num_inputs, num_inputs + self.context])

    def histories(self, token_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return BOS-padded context token IDs, one row per lag, for concatenated texts of the given lengths."""
        positions = np.arange(len(token_ids)) - np.repeat(
            lengths_to_offsets(lengths)[:-1], lengths
        )
        lags = range(1, self.context + 1)
        return np.stack(
            [
                np.where(positions >= lag, np.roll(token_ids, lag), len(self.class_of))
                for lag in lags
            ]
        )

    def predictions(self, histories: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted vector and the context embeddings for each history."""
        input_embeddings, position_weights, _ = self.parts(self.weights)
        context_embeddings = input_embeddings.take(histories, axis=0)
        predicted = np.einsum("ctd,cd->td", context_embeddings, position_weights)
        predicted[:, -1] = 1
        return predicted, context_embeddings

    def log_probabilities(
        self, token_ids: np.ndarray, histories: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of each token's normalised probability given its history."""
        tokens_by_class = self.members()
        log_probs = np.empty(len(token_ids))
        for start in range(0, len(token_ids), TOKENS_PER_MATMUL):
            batch = slice(start, start + TOKENS_PER_MATMUL)
            predicted, _ = self.predictions(histories[:, batch])
            class_ids = self.class_of[token_ids[batch]]
            log_probs[batch] = self._log_softmax(
                predicted, np.arange(self.classes), class_ids
            )
            for class_id, class_tokens in enumerate(tokens_by_class):
                rows = np.flatnonzero(class_ids == class_id)
                targets = np.searchsorted(class_tokens, token_ids[start + rows])
                log_probs[start + rows] += self._log_softmax(
                    predicted.take(rows, axis=0), self.classes + class_tokens, targets
                )
        return log_probs

    def _log_softmax(
        self, predicted: np.ndarray, output_ids: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        output_embeddings = self.parts(self.weights)[2][output_ids]
        output_embeddings[:, -1] += self.log_unigram[output_ids]
        logits = output_embeddings @ predicted.T
        logits -= logits.max(axis=0)
        target_logits = logits[targets, np.arange(len(targets))]
        return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))


class Trainer:
    """Trains a copy of a model with AdaGrad on the NCE objective for classes and tokens."""

    def __init__(self, model: LogBilinear, rng: np.random.Generator) -> None:
        self.model = replace(model, weights=model.weights.copy())
        self.tokens = 0
        self._random = rng
        self._squares = np.ones_like(model.weights)
        output_groups = [
            *(model.classes + class_tokens for class_tokens in model.members()),
            np.arange(model.classes),
        ]
        self._noise = np.stack(
            [
                _build_noise_table(output_ids, model.log_unigram)
                for output_ids in output_groups
            ]
        )

    def learn(self, token_ids: np.ndarray, lengths: np.ndarray) -> None:
        """Train for one pass over concatenated texts of the given lengths, using shuffled mini-batches."""
        histories = self.model.histories(token_ids, lengths)
        num_steps = math.ceil(len(token_ids) / TOKENS_PER_STEP)
        for offset in self._random.permutation(num_steps):
            grad = self.gradient(
                token_ids[offset::num_steps],
                np.ascontiguousarray(histories[:, offset::num_steps]),
            )
            self._squares += grad**2
            self.model.weights[:] += LEARNING_RATE * grad / np.sqrt(self._squares)
        self.tokens += len(token_ids)

    def gradient(self, token_ids: np.ndarray, histories: np.ndarray) -> np.ndarray:
        """Compute the gradient of the NCE objective, sampling one noise class and one noise token per token."""
        model = self.model
        grad = np.zeros_like(self.model.weights)
        (_, position_weights, output_embeddings), (
            grad_inputs,
            grad_positions,
            grad_outputs,
        ) = map(model.parts, (model.weights, grad))
        predicted, context_embeddings = model.predictions(histories)
        class_ids = model.class_of[token_ids]
        noise_indices = self._random.integers(
            NOISE_TABLE_SIZE, size=(2, len(token_ids))
        )
        noise_samples = (
            self._noise[-1, noise_indices[0]],
            self._noise[class_ids, noise_indices[1]],
        )

        targets = np.stack([class_ids, model.classes + token_ids, *noise_samples])
        target_embeddings = output_embeddings.take(targets, axis=0)
        errors = np.array([[1], [1], [0], [0]], np.float32) - _sigmoid(
            np.einsum("ktd,td->kt", target_embeddings, predicted)
        )
        grad_predicted = np.einsum("kt,ktd->td", errors, target_embeddings)
        grad_predicted[:, -1] = 0
        grad_positions += np.einsum("ctd,td->cd", context_embeddings, grad_predicted)
        for dim, (predicted_col, grad_col) in enumerate(
            zip(predicted.T.copy(), grad_predicted.T.copy())
        ):
            grad_outputs[:, dim] = np.bincount(
                targets.ravel(), (errors * predicted_col).ravel(), len(grad_outputs)
            )
            grad_inputs[:, dim] = np.bincount(
                histories.ravel(),
                (position_weights[:, [dim]] * grad_col).ravel(),
                len(grad_inputs),
            )
        return grad


def _build_noise_table(output_ids: np.ndarray, log_unigram: np.ndarray) -> np.ndarray:
    """Repeat output IDs in proportion to their probability, so uniform sampling follows the unigram distribution."""
    cdf = np.cumsum(np.exp(log_unigram[output_ids].astype(float)))[:-1]
    return output_ids[
        np.searchsorted(cdf, (np.arange(NOISE_TABLE_SIZE) + 0.5) / NOISE_TABLE_SIZE)
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
