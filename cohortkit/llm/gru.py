"""A small bidirectional GRU for per-byte classification (Cho et al., 2014).

Sequences are batched as time-major matrices of token ids, with shape (steps, batch). The gate and
candidate activations use clipping, which is many times cheaper in NumPy than tanh.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Padding token id. Its update gate is always 0, so it leaves the hidden state unchanged.
PADDING = 256

_BATCH_SEQUENCES = 128
_TRAINING_STEPS_PER_SEQUENCE = 48
_LEARNING_RATE = 0.03


class GruWeights(NamedTuple):
    """GRU weight tensors. The gate axis is ordered update, reset, candidate."""

    inputs: np.ndarray  # (direction, gate, token, unit)
    recurrent: np.ndarray  # (direction, gate, unit, unit)
    outputs: np.ndarray  # (direction, class, unit)


def init_network(units: int, num_classes: int, rng: np.random.Generator) -> GruWeights:
    shapes = ((2, 3, PADDING + 1, units), (2, 3, units, units), (2, num_classes, units))
    network = GruWeights(
        *(0.1 * rng.standard_normal(shape, np.float32) for shape in shapes)
    )
    network.inputs[:, 0] += np.linspace(0.1, 0.8, units)
    network.inputs[:, 1] += 0.5
    network.inputs[:, 0, PADDING] = -1e6
    return network


def pad_sequences(sequences: Sequence[bytes], seq_len: int) -> np.ndarray:
    """Pad sequences of at most `seq_len` bytes into a (seq_len, batch) matrix of token ids."""
    padded = np.array(sequences, f"S{seq_len}").view(np.uint8).reshape(-1, seq_len)
    tokens = padded.T.astype(np.int16, order="C")
    tokens[np.arange(seq_len)[:, None] >= np.fromiter(map(len, sequences), int)] = (
        PADDING
    )
    return tokens


def probabilities(network: GruWeights, tokens: np.ndarray) -> np.ndarray:
    """Return class probabilities of shape (classes, steps, batch), with 0 at padded positions."""
    shape = (len(tokens), network.outputs.shape[1], tokens.shape[1])
    logits = np.zeros(shape, network.outputs.dtype)
    for direction, stride in enumerate((1, -1)):
        steps = _forward_steps(network, direction, tokens[::stride])
        for step_logits, (state, _, _) in zip(logits[::stride], steps):
            step_logits += network.outputs[direction] @ state.T
    return _softmax(logits, tokens).transpose(1, 0, 2)


def compute_gradients(
    network: GruWeights, tokens: np.ndarray, labels: np.ndarray
) -> GruWeights:
    """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
    caches = [
        [
            np.stack(values)
            for values in zip(*_forward_steps(network, direction, tokens[::stride]))
        ]
        for direction, stride in enumerate((1, -1))
    ]
    logits = (
        network.outputs[0] @ caches[0][0].mT
        + network.outputs[1] @ caches[1][0][::-1].mT
    )
    is_byte = tokens != PADDING
    d_logits = _softmax(logits, tokens)
    d_logits[:, labels, np.arange(len(labels))] -= is_byte
    d_logits /= is_byte.sum()
    grads_by_direction = [
        _backpropagate(
            network, direction, tokens[::stride], d_logits[::stride], *caches[direction]
        )
        for direction, stride in enumerate((1, -1))
    ]
    return GruWeights(*map(np.stack, zip(*grads_by_direction)))


def train(
    excerpts: Sequence[bytes],
    labels: np.ndarray,
    units: int,
    num_updates: int,
    seed: int,
) -> GruWeights:
    """Train a GRU with Adam on class-balanced batches of random crops from the excerpts."""
    rng = np.random.default_rng(seed)
    class_sizes = np.bincount(labels)
    network = init_network(units, len(class_sizes), rng)
    sampling_probs = 1 / (class_sizes[labels] * len(class_sizes))
    lengths = np.fromiter(map(len, excerpts), int)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    seq_len = _TRAINING_STEPS_PER_SEQUENCE
    for step in range(1, num_updates + 1):
        batch_indices = rng.choice(len(excerpts), _BATCH_SEQUENCES, p=sampling_probs)
        starts = rng.integers(np.maximum(lengths[batch_indices] - seq_len, 0) + 1)
        crops = [
            excerpts[i][start : start + seq_len]
            for i, start in zip(batch_indices, starts)
        ]
        grads = compute_gradients(
            network, pad_sequences(crops, seq_len), labels[batch_indices]
        )
        clip_divisor = max(
            1.0, sum(float(np.square(grad).sum()) for grad in grads) ** 0.5
        )
        bias_correction = (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        step_size = _LEARNING_RATE * (1 - step / (num_updates + 1)) * bias_correction
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad / clip_divisor - m)
            v += 0.01 * (np.square(grad / clip_divisor) - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
    return network


def _forward_steps(
    network: GruWeights, direction: int, tokens: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the hidden state, gate activations and candidate's recurrent term for each step."""
    inputs = network.inputs[direction]
    recurrent = network.recurrent[direction]
    state = np.zeros((tokens.shape[1], recurrent.shape[-1]), recurrent.dtype)
    low, zero, high = (np.full_like(state, bound) for bound in (-1, 0, 1))
    for step_tokens in tokens:
        gates = inputs.take(step_tokens, axis=1)
        hidden_proj = state @ recurrent
        update_reset, (update, reset, candidate) = gates[:2], gates
        update_reset += hidden_proj[:2]
        np.minimum(
            np.maximum(update_reset, zero, out=update_reset), high, out=update_reset
        )
        candidate += reset * hidden_proj[2]
        np.minimum(np.maximum(candidate, low, out=candidate), high, out=candidate)
        delta = candidate - state
        delta *= update
        state = np.add(state, delta, out=delta)
        yield state, gates, hidden_proj[2]


def _backpropagate(
    network: GruWeights,
    direction: int,
    tokens: np.ndarray,
    d_logits: np.ndarray,
    states: np.ndarray,
    gates: np.ndarray,
    candidate_proj: np.ndarray,
) -> GruWeights:
    """Compute weight gradients for one direction from the gradients of each step's logits."""
    update, reset, candidate = gates.swapaxes(0, 1)
    prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
    # Partial derivatives of each hidden state with respect to its three gate pre-activations.
    candidate_deriv = update * (np.abs(candidate) < 1)
    update_deriv = (candidate - prev_states) * ((update > 0) & (update < 1))
    reset_deriv = candidate_deriv * candidate_proj * ((reset > 0) & (reset < 1))

    d_states = d_logits.mT @ network.outputs[direction]
    d_hidden_proj = np.stack(
        [update_deriv, reset_deriv, candidate_deriv * reset], axis=1
    )
    recurrent_t = np.ascontiguousarray(network.recurrent[direction].mT)
    for step in reversed(range(len(tokens))):
        d_hidden_proj[step] *= d_states[step]
        if step:
            d_carry = d_states[step] * (1 - update[step])
            d_states[step - 1] += d_carry + (d_hidden_proj[step] @ recurrent_t).sum(
                axis=0
            )

    units = states.shape[-1]
    flat_idx = (tokens.astype(np.intp)[..., None] * units + np.arange(units)).ravel()
    d_inputs = (d_hidden_proj[:, 0], d_hidden_proj[:, 1], candidate_deriv * d_states)
    input_grads = [
        np.bincount(flat_idx, grad.ravel(), (PADDING + 1) * units) for grad in d_inputs
    ]
    return GruWeights(
        np.reshape(input_grads, (3, PADDING + 1, units)).astype(states.dtype),
        (prev_states.mT[:, None] @ d_hidden_proj).sum(axis=0),
        (d_logits @ states).sum(axis=0),
    )


def _softmax(logits: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Apply softmax in place to logits of shape (steps, classes, batch), masking out padding."""
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits *= (tokens != PADDING)[:, None] / logits.sum(axis=1, keepdims=True)
    return logits
