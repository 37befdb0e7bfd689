"""Gated attention pooling, from Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning" (2018).

A bag is a document and its instances are its passages. Bags are passed as a ragged array of feature rows
and must be non-empty.
"""

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets, get_segment_ids, concat_ranges

Parameters = dict[str, np.ndarray]

# Prior document score, weighted as one pseudo-observation.
PRIOR_SCORE = 0.9


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and Adam optimizer hyperparameters."""

    encoding_size: int = 32
    attention_size: int = 16
    steps: int = 600
    bags_per_step: int = 64
    learning_rate: float = 0.01
    weight_decay: float = 0.001
    seed: int = 0


@dataclass(frozen=True)
class Activations:
    """Forward pass outputs. ``pooled`` and ``scores`` are per bag; the other fields are per instance."""

    encodings: np.ndarray
    signals: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def forward(
    parameters: Parameters, features: np.ndarray, offsets: np.ndarray
) -> Activations:
    """Encode the instances, pool each bag with a softmax over gated attention, and score the pooled encodings."""
    bag_ids = get_segment_ids(np.diff(offsets))
    bag_starts = offsets[:-1]
    encodings = np.tanh(features @ parameters["encoder"] + parameters["encoder_bias"])
    signals = np.tanh(encodings @ parameters["signal"])
    gates = _sigmoid(encodings @ parameters["gate"])
    logits = (signals * gates) @ parameters["attention"]
    attention = np.exp(logits - np.maximum.reduceat(logits, bag_starts)[bag_ids])
    attention /= np.add.reduceat(attention, bag_starts)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * encodings, bag_starts)
    scores = _sigmoid(pooled @ parameters["output"] + parameters["output_bias"])
    return Activations(encodings, signals, gates, attention, pooled, scores)


def compute_gradients(
    parameters: Parameters,
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
) -> Parameters:
    """Compute the gradients of the mean cross-entropy loss over the bags."""
    activations = forward(parameters, features, offsets)
    bag_ids = get_segment_ids(np.diff(offsets))
    grad_output = (activations.scores - labels) / len(labels)
    weighted_grad = grad_output[bag_ids] * activations.attention
    grad_logit = weighted_grad * (
        (activations.encodings - activations.pooled[bag_ids]) @ parameters["output"]
    )
    grad_product = np.outer(grad_logit, parameters["attention"])
    grad_signal = grad_product * activations.gates * (1 - activations.signals**2)
    grad_gate = (
        grad_product * activations.signals * activations.gates * (1 - activations.gates)
    )
    grad_encoding = np.outer(weighted_grad, parameters["output"])
    grad_encoding += (
        grad_signal @ parameters["signal"].T + grad_gate @ parameters["gate"].T
    )
    grad_preactivation = grad_encoding * (1 - activations.encodings**2)
    return {
        "encoder": features.T @ grad_preactivation,
        "encoder_bias": grad_preactivation.sum(axis=0),
        "signal": activations.encodings.T @ grad_signal,
        "gate": activations.encodings.T @ grad_gate,
        "attention": (activations.signals * activations.gates).T @ grad_logit,
        "output": activations.pooled.T @ grad_output,
        "output_bias": grad_output.sum(keepdims=True),
    }


def train(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig,
) -> Parameters:
    """Jointly train the encoder, attention and output layers on bag-level labels."""
    rng = np.random.default_rng(config.seed)
    encoding_size = config.encoding_size
    attention_size = config.attention_size
    prior = (labels.sum() + PRIOR_SCORE) / (len(labels) + 1)
    parameters = {
        "encoder": rng.normal(0, 0.1, (features.shape[1], encoding_size)),
        "encoder_bias": np.zeros(encoding_size),
        "signal": rng.normal(0, encoding_size**-0.5, (encoding_size, attention_size)),
        "gate": rng.normal(0, encoding_size**-0.5, (encoding_size, attention_size)),
        "attention": rng.normal(0, attention_size**-0.5, attention_size),
        "output": np.zeros(encoding_size),
        "output_bias": np.log([prior / (1 - prior)]),
    }
    first_moments = dict.fromkeys(parameters, 0.0)
    second_moments = dict.fromkeys(parameters, 0.0)
    lengths = np.diff(offsets)
    for step in range(1, config.steps + 1 if len(labels) else 0):
        bag_ids = rng.integers(len(labels), size=config.bags_per_step)
        batch = features[concat_ranges(offsets[bag_ids], lengths[bag_ids])]
        learning_rate = config.learning_rate * (1 - step / (config.steps + 1))
        for name, grad in compute_gradients(
            parameters, batch, lengths_to_offsets(lengths[bag_ids]), labels[bag_ids]
        ).items():
            if not name.endswith("_bias"):
                grad += config.weight_decay * parameters[name]
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * grad
            second_moments[name] = 0.999 * second_moments[name] + 0.001 * grad**2
            denominator = np.sqrt(second_moments[name] / (1 - 0.999**step)) + 1e-8
            parameters[name] -= (
                learning_rate * first_moments[name] / (1 - 0.9**step) / denominator
            )
    return parameters


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
