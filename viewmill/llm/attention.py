"""Multiple-instance classifier with gated attention (Ilse, Tomczak and Welling, ICML 2018)."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from viewmill.llm.arrays import lengths_to_offsets, concat_ranges

Weights = dict[str, np.ndarray]

_BAGS_PER_STEP = 64
_LEARNING_RATE = 0.005
_WEIGHT_DECAY = 1e-3
_MOMENTUM, _SQUARES_MOMENTUM = 0.9, 0.999
# Floor the standard deviation so features that barely vary in training do not dominate when present.
_MIN_SPREAD = 0.1


@dataclass(frozen=True)
class GatedAttention:
    """Binary classifier that embeds instances, pools each bag by attention, and scores the result.

    Methods take all instances as one matrix, plus the number of rows in each bag (at least 1).
    """

    center: np.ndarray
    spread: np.ndarray
    weights: Weights

    @classmethod
    def fit(
        cls,
        instances: np.ndarray,
        bag_sizes: np.ndarray,
        labels: np.ndarray,
        steps: int = 1500,
        hidden: int = 32,
        seed: int = 0,
    ) -> Self:
        """Minimize bag-level log loss with Adam. With no training bags, all scores are 0.5."""
        rng = np.random.default_rng(seed)
        num_features = instances.shape[1]
        shapes = {
            "encoder": (num_features, hidden),
            "content": (hidden, hidden // 2),
            "gate": (hidden, hidden // 2),
            "attention": (hidden // 2,),
        }
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        weights |= {
            "shift": np.zeros(hidden),
            "output": np.zeros(hidden),
            "bias": np.zeros(1),
        }
        if not len(bag_sizes):
            return cls(np.zeros(num_features), np.ones(num_features), weights)

        model = cls(
            instances.mean(0), np.maximum(instances.std(0), _MIN_SPREAD), weights
        )
        offsets = lengths_to_offsets(bag_sizes)
        exp_avg, exp_avg_sq = ({name: 0.0 for name in weights} for _ in range(2))
        for step in range(1, steps + 1):
            bag_ids = rng.integers(len(bag_sizes), size=_BAGS_PER_STEP)
            batch = instances[concat_ranges(offsets[bag_ids], bag_sizes[bag_ids])]
            step_size = _LEARNING_RATE * (1 - (step - 1) / steps)
            step_size *= (1 - _SQUARES_MOMENTUM**step) ** 0.5 / (1 - _MOMENTUM**step)
            for name, grad in model.gradients(
                batch, bag_sizes[bag_ids], labels[bag_ids]
            ).items():
                grad = grad + _WEIGHT_DECAY * weights[name]
                exp_avg[name] += (1 - _MOMENTUM) * (grad - exp_avg[name])
                exp_avg_sq[name] += (1 - _SQUARES_MOMENTUM) * (
                    grad**2 - exp_avg_sq[name]
                )
                weights[name] -= (
                    step_size * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-8)
                )
        return model

    def predict(
        self, instances: np.ndarray, bag_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's positive-class probability and each instance's attention weight."""
        *_, attn_weights, _, scores = self._forward(instances, bag_sizes)
        return scores, attn_weights

    def gradients(
        self, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute the gradient of the mean log loss with respect to each weight."""
        weights = self.weights
        inputs, embeddings, content, gate, attn_weights, pooled, scores = self._forward(
            instances, bag_sizes
        )
        grad_logits = (scores - labels) / len(labels)
        weighted_grad = attn_weights * np.repeat(grad_logits, bag_sizes)
        grad_attn_logits = weighted_grad * (
            (embeddings - np.repeat(pooled, bag_sizes, axis=0)) @ weights["output"]
        )
        grad_gated = np.outer(grad_attn_logits, weights["attention"])
        grad_content = grad_gated * gate * (1 - content**2)
        grad_gate = grad_gated * content * gate * (1 - gate)
        grad_embeddings = np.outer(weighted_grad, weights["output"])
        grad_embeddings += (
            grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
        )
        grad_embeddings *= embeddings > 0
        return {
            "encoder": inputs.T @ grad_embeddings,
            "shift": grad_embeddings.sum(0),
            "content": embeddings.T @ grad_content,
            "gate": embeddings.T @ grad_gate,
            "attention": grad_attn_logits @ (content * gate),
            "output": grad_logits @ pooled,
            "bias": grad_logits.sum(keepdims=True),
        }

    def _forward(
        self, instances: np.ndarray, bag_sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        weights = self.weights
        starts = lengths_to_offsets(bag_sizes)[:-1]
        inputs = (instances - self.center) / self.spread
        embeddings = np.maximum(inputs @ weights["encoder"] + weights["shift"], 0)
        content = np.tanh(embeddings @ weights["content"])
        gate = _sigmoid(embeddings @ weights["gate"])
        attn_logits = (content * gate) @ weights["attention"]
        attn_weights = np.exp(
            attn_logits - np.repeat(np.maximum.reduceat(attn_logits, starts), bag_sizes)
        )
        attn_weights /= np.repeat(np.add.reduceat(attn_weights, starts), bag_sizes)
        pooled = np.add.reduceat(attn_weights[:, None] * embeddings, starts)
        scores = _sigmoid(pooled @ weights["output"] + weights["bias"])
        return inputs, embeddings, content, gate, attn_weights, pooled, scores


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
