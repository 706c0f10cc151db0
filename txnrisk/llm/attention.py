"""Gated attention over the instances of a bag (Ilse, Tomczak and Welling, "Attention-based Deep MIL", 2018).

Bags are passed as one stacked instance matrix plus the row count of each bag. Bags must not be empty.
"""

from typing import NamedTuple

import numpy as np

from txnrisk.llm.arrays import lengths_to_offsets, concat_ranges

BAGS_PER_STEP = 48
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.02


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Activations(NamedTuple):
    """Forward pass outputs. The first four fields are per instance and the last two are per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


class GatedAttention(NamedTuple):
    """Weights of the instance encoder, the attention pooling layer and the logistic output layer."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    relevance: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(
        cls, num_features: int, hidden_dim: int, rng: np.random.Generator
    ) -> "GatedAttention":
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(scale=shape[0] ** -0.5, size=shape)

        attention_params = (
            init_weights(hidden_dim, hidden_dim),
            init_weights(hidden_dim, hidden_dim),
            np.zeros(hidden_dim),
        )
        return cls(
            init_weights(num_features, hidden_dim),
            np.zeros(hidden_dim),
            *attention_params,
            init_weights(hidden_dim),
            np.zeros(1)
        )

    def forward(self, instances: np.ndarray, bag_sizes: np.ndarray) -> Activations:
        starts = lengths_to_offsets(bag_sizes)[:-1]
        encoded = np.tanh(instances @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = _sigmoid(encoded @ self.gate)
        scores = (content * gate) @ self.relevance
        exp_scores = np.exp(
            scores - np.repeat(np.maximum.reduceat(scores, starts), bag_sizes)
        )
        attention = exp_scores / np.repeat(
            np.add.reduceat(exp_scores, starts), bag_sizes
        )
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        return Activations(
            encoded,
            content,
            gate,
            attention,
            pooled,
            _sigmoid(pooled @ self.output + self.output_bias),
        )

    def gradient(
        self, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> "GatedAttention":
        """Return the gradient of the mean bag-level log loss with respect to every weight."""
        encoded, content, gate, attention, pooled, probability = self.forward(
            instances, bag_sizes
        )
        grad_logit = (probability - labels) / len(labels)
        weighted_grad = np.repeat(grad_logit, bag_sizes) * attention
        grad_scores = weighted_grad * (
            encoded @ self.output - np.repeat(pooled @ self.output, bag_sizes)
        )
        grad_product = np.outer(grad_scores, self.relevance)
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_encoded = (
            np.outer(weighted_grad, self.output)
            + grad_content @ self.content.T
            + grad_gate @ self.gate.T
        )
        grad_preactivation = grad_encoded * (1 - encoded**2)
        return GatedAttention(
            encoder=instances.T @ grad_preactivation,
            encoder_bias=grad_preactivation.sum(axis=0),
            content=encoded.T @ grad_content,
            gate=encoded.T @ grad_gate,
            relevance=grad_scores @ (content * gate),
            output=grad_logit @ pooled,
            output_bias=grad_logit.sum(keepdims=True),
        )


def train(
    instances: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
    hidden_dim: int = 16,
    steps: int = 800,
    seed: int = 0,
) -> GatedAttention:
    """Train on 0/1 bag labels using AdamW, with a learning rate that decays linearly to zero."""
    rng = np.random.default_rng(seed)
    starts = lengths_to_offsets(bag_sizes)
    feature_means = instances.mean(axis=0, dtype=np.float64)
    model = GatedAttention.initial(instances.shape[1], hidden_dim, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    for step in range(1, steps + 1):
        bag_indices = rng.integers(len(bag_sizes), size=BAGS_PER_STEP)
        grads = model.gradient(
            instances[concat_ranges(starts[bag_indices], bag_sizes[bag_indices])]
            - feature_means,
            bag_sizes[bag_indices],
            labels[bag_indices],
        )
        learning_rate = LEARNING_RATE * (1 - (step - 1) / steps)
        for weights, grad, first_moment, second_moment in zip(
            model, grads, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-4)
            )
            weights -= learning_rate * (update + WEIGHT_DECAY * weights)
    return model._replace(
        encoder_bias=model.encoder_bias - feature_means @ model.encoder
    )
