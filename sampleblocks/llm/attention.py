"""Gated attention pooling for multiple-instance learning (Ilse, Tomczak and Welling, 2018)."""

from typing import NamedTuple

import numpy as np

from sampleblocks.llm.arrays import lengths_to_run_ids
from sampleblocks.llm.passages import Bags

_HIDDEN_UNITS = 32
_ATTENTION_UNITS = 16
_BAGS_PER_STEP = 64
_LEARNING_RATE = 0.02
_MOMENT_DECAYS = 0.9, 0.999
# Precision of the Gaussian prior on the weights, and a lower bound on weight decay regardless of the number of bags.
_PRIOR_PRECISION = 0.1
_MIN_WEIGHT_DECAY = 1e-4


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Activations(NamedTuple):
    """Forward pass activations. ``pooled`` and ``scores`` are per bag; the other fields are per passage."""

    inputs: np.ndarray
    encoded: np.ndarray
    relevance: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class AttentionNetwork:
    """Encodes each passage, weights the passages of a bag by gated attention, and scores their weighted mean.

    An untrained network scores every bag 0.5.
    """

    def __init__(self, n_features: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        self.centre = np.zeros(n_features)
        self.weights = {
            "encoder": rng.normal(0, n_features**-0.5, (n_features, _HIDDEN_UNITS)),
            "encoder_bias": np.zeros(_HIDDEN_UNITS),
            "relevance": rng.normal(
                0, _HIDDEN_UNITS**-0.5, (_HIDDEN_UNITS, _ATTENTION_UNITS)
            ),
            "gate": rng.normal(
                0, _HIDDEN_UNITS**-0.5, (_HIDDEN_UNITS, _ATTENTION_UNITS)
            ),
            "attention": rng.normal(0, _ATTENTION_UNITS**-0.5, _ATTENTION_UNITS),
            "output": np.zeros(_HIDDEN_UNITS),
            "output_bias": np.zeros(1),
        }

    def forward(self, bags: Bags) -> Activations:
        """Run the forward pass to score each bag. Bags must be non-empty."""
        weights = self.weights
        starts = bags.offsets[:-1]
        bag_ids = lengths_to_run_ids(np.diff(bags.offsets))
        inputs = bags.features - self.centre
        encoded = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
        relevance = np.tanh(encoded @ weights["relevance"])
        gates = _sigmoid(encoded @ weights["gate"])
        logits = (relevance * gates) @ weights["attention"]
        attention = np.exp(logits - np.maximum.reduceat(logits, starts)[bag_ids])
        attention /= np.add.reduceat(attention, starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return Activations(inputs, encoded, relevance, gates, attention, pooled, scores)

    def gradients(self, bags: Bags, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each weight."""
        weights = self.weights
        bag_ids = lengths_to_run_ids(np.diff(bags.offsets))
        inputs, encoded, relevance, gates, attention, pooled, scores = self.forward(
            bags
        )
        errors = (scores - labels) / len(labels)
        weighted_errors = errors[bag_ids] * attention
        d_logits = weighted_errors * ((encoded - pooled[bag_ids]) @ weights["output"])
        d_gated = np.outer(d_logits, weights["attention"]) * gates
        d_relevance = d_gated * (1 - relevance**2)
        d_gates = d_gated * relevance * (1 - gates)
        d_encoded = np.outer(weighted_errors, weights["output"])
        d_encoded += d_relevance @ weights["relevance"].T + d_gates @ weights["gate"].T
        d_encoded *= 1 - encoded**2
        return {
            "encoder": inputs.T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "relevance": encoded.T @ d_relevance,
            "gate": encoded.T @ d_gates,
            "attention": d_logits @ (relevance * gates),
            "output": errors @ pooled,
            "output_bias": errors.sum(keepdims=True),
        }

    def train(self, bags: Bags, labels: np.ndarray, n_steps: int, seed: int) -> None:
        """Train on bag-level labels using Adam, with a learning rate that decays linearly towards zero."""
        rng, (beta1, beta2) = np.random.default_rng(seed), _MOMENT_DECAYS
        self.centre = bags.features.mean(axis=0, dtype=np.float64)
        weight_decay = max(_PRIOR_PRECISION / len(labels), _MIN_WEIGHT_DECAY)
        first_moments = dict.fromkeys(self.weights, 0.0)
        second_moments = dict.fromkeys(self.weights, 0.0)
        for step in range(1, n_steps + 1):
            batch_indices = rng.choice(
                len(labels), min(_BAGS_PER_STEP, len(labels)), replace=False
            )
            step_size = (
                _LEARNING_RATE
                * (1 - step / (n_steps + 1))
                * np.sqrt(1 - beta2**step)
                / (1 - beta1**step)
            )
            for name, gradient in self.gradients(
                bags.take(batch_indices), labels[batch_indices]
            ).items():
                gradient += weight_decay * self.weights[name]
                first_moments[name] = (
                    beta1 * first_moments[name] + (1 - beta1) * gradient
                )
                second_moments[name] = (
                    beta2 * second_moments[name] + (1 - beta2) * gradient**2
                )
                self.weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-8)
                )
