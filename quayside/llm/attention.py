"""Gated attention network that learns instance importance from bag-level labels.

Based on Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning", 2018.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from quayside.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

_BAGS_PER_BATCH = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4


class ForwardOutput(NamedTuple):
    """Forward pass outputs. ``pooled`` and ``scores`` are per bag; the rest are per instance."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    """Gated attention classifier. Bag ``i`` holds the next ``bag_sizes[i]`` instance rows."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(
        cls, input_dim: int, hidden: int = 32, heads: int = 16, seed: int = 0
    ) -> Self:
        rng = np.random.default_rng(seed)
        shapes = {
            "encoder": (input_dim, hidden),
            "content": (hidden, heads),
            "gate": (hidden, heads),
            "attention": (heads,),
            "output": (hidden,),
        }
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        return cls(
            weights | {"encoder_bias": np.zeros(hidden), "output_bias": np.zeros(1)}
        )

    def forward(self, instances: np.ndarray, bag_sizes: np.ndarray) -> ForwardOutput:
        weights = self.weights
        bag_ids = lengths_to_parent_indices(bag_sizes)
        starts = lengths_to_offsets(bag_sizes)[:-1]
        encoded = np.tanh(instances @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(encoded @ weights["content"])
        gate = _sigmoid(encoded @ weights["gate"])
        logits = (content * gate) @ weights["attention"]
        attention = np.exp(logits - np.maximum.reduceat(logits, starts)[bag_ids])
        attention /= np.add.reduceat(attention, starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return ForwardOutput(encoded, content, gate, attention, pooled, scores)

    def gradients(
        self, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean bag-level cross-entropy for each weight array."""
        weights = self.weights
        bag_ids = lengths_to_parent_indices(bag_sizes)
        encoded, content, gate, attention, pooled, scores = self.forward(
            instances, bag_sizes
        )
        d_output = (scores - labels) / len(labels)
        d_pooled = attention[:, None] * np.outer(d_output[bag_ids], weights["output"])
        d_logits = (d_pooled * (encoded - pooled[bag_ids])).sum(axis=1)
        d_product = np.outer(d_logits, weights["attention"])
        d_content = d_product * gate * (1 - content**2)
        d_gate = d_product * content * gate * (1 - gate)
        d_encoded = (
            d_pooled + d_content @ weights["content"].T + d_gate @ weights["gate"].T
        )
        d_preactivation = d_encoded * (1 - encoded**2)
        return {
            "encoder": instances.T @ d_preactivation,
            "encoder_bias": d_preactivation.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attention": (content * gate).T @ d_logits,
            "output": pooled.T @ d_output,
            "output_bias": d_output.sum(keepdims=True),
        }

    def fit(
        self,
        instances: np.ndarray,
        bag_sizes: np.ndarray,
        labels: np.ndarray,
        steps: int,
    ) -> Self:
        """Train with Adam on mini-batches of bags, decaying the learning rate linearly to zero."""
        rng = np.random.default_rng(0)
        offsets = lengths_to_offsets(bag_sizes)
        moment1 = dict.fromkeys(self.weights, 0.0)
        moment2 = dict.fromkeys(self.weights, 0.0)
        for step in range(1, steps + 1):
            bags = rng.choice(
                len(bag_sizes), min(_BAGS_PER_BATCH, len(bag_sizes)), replace=False
            )
            batch = instances[concat_ranges(offsets[bags], bag_sizes[bags])].astype(
                np.float64
            )
            lr = _LEARNING_RATE * (1 - step / (steps + 1))
            lr *= np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for name, grad in self.gradients(
                batch, bag_sizes[bags], labels[bags]
            ).items():
                grad += _WEIGHT_DECAY * self.weights[name]
                moment1[name] = 0.9 * moment1[name] + 0.1 * grad
                moment2[name] = 0.999 * moment2[name] + 0.001 * grad**2
                self.weights[name] -= (
                    lr * moment1[name] / (np.sqrt(moment2[name]) + 1e-8)
                )
        return self


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
