"""A bidirectional gated recurrent unit (GRU) network (Cho et al., 2014) that labels every byte of a window.

Both directions are computed in the same array operations. Axes, where present, are ordered: time, gate (update, reset,
candidate), direction, window, unit. The byte embeddings, input weights and biases are fused into one lookup table.
"""

import numpy as np

from quotemill.llm.adam import Weights


def init_weights(units: int, n_labels: int, rng: np.random.Generator) -> Weights:
    shapes = {
        "inputs": (3, 2 * 256, units),
        "recurrent": (3, 2, units, units),
        "output": (2, n_labels, units),
        "bias": (n_labels, 1),
    }
    scales = {
        "inputs": 0.1,
        "recurrent": units**-0.5,
        "output": units**-0.5,
        "bias": 0.0,
    }
    weights = {
        name: rng.normal(0, scales[name], shape).astype(np.float32)
        for name, shape in shapes.items()
    }
    # Spread the update gate biases from nearly closed to open, so units learn both spelling and long-range context.
    weights["inputs"][0] += np.linspace(-2, 4, units, dtype=np.float32)
    return weights


def predict_position_probabilities(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return probabilities of shape (time, label, window) for input bytes of shape (window, time)."""
    return _output_probabilities(
        weights, _forward_pass(weights, _embedding_indices(windows))[1:]
    )


def compute_loss_and_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray, mask: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean cross-entropy where ``mask`` is true, and its gradients by backpropagation through time."""
    indices, cache = _embedding_indices(windows), []
    states = _forward_pass(weights, indices, cache)
    probabilities = _output_probabilities(weights, states[1:])
    one_hot = labels.T[:, None, :] == np.arange(probabilities.shape[1])[:, None]
    loss_weights = (mask.T[:, None, :] / mask.sum()).astype(states.dtype)
    loss = -float((np.log(probabilities + 1e-30) * one_hot * loss_weights).sum())

    d_logits = (probabilities - one_hot) * loss_weights
    d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
    d_states = d_direction_logits.swapaxes(2, 3) @ weights["output"]
    d_inputs = np.empty((len(indices), 3, *states.shape[1:]), states.dtype)
    d_hidden_proj = np.empty_like(d_inputs)
    d_state = np.zeros_like(states[0])
    recurrent_transposed = weights["recurrent"].swapaxes(2, 3).copy()
    for step in reversed(range(len(indices))):
        (update, reset, candidate), candidate_proj = cache[step]
        d_state += d_states[step]
        d_inputs[step, 2] = d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_inputs[step, 1] = d_candidate * candidate_proj * reset * (1 - reset)
        d_inputs[step, 0] = d_state * (states[step] - candidate) * update * (1 - update)
        d_hidden_proj[step] = d_inputs[step]
        d_hidden_proj[step, 2] *= reset
        d_state = d_state * update + (d_hidden_proj[step] @ recurrent_transposed).sum(
            axis=0
        )

    d_embeddings = np.zeros_like(weights["inputs"])
    for gate, unit in np.ndindex(3, states.shape[-1]):
        d_embeddings[gate, :, unit] = np.bincount(
            indices.ravel(), d_inputs[:, gate, ..., unit].ravel(), 2 * 256
        )
    return loss, {
        "inputs": d_embeddings,
        "recurrent": (states[:-1, None].swapaxes(3, 4) @ d_hidden_proj).sum(axis=0),
        "output": (d_direction_logits @ states[1:]).sum(axis=0),
        "bias": d_logits.sum(axis=(0, 2))[:, None],
    }


def _embedding_indices(windows: np.ndarray) -> np.ndarray:
    """Return the embedding indices for each time step and direction.

    The backward direction reads the window in reverse and uses the second half of the table.
    """
    forward = windows.T.astype(np.intp)
    return np.stack([forward, forward[::-1] + 256], axis=1)


def _forward_pass(
    weights: Weights, indices: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return the initial zero state and the hidden state after every step.

    If given, ``cache`` collects the activations needed by the backward pass.
    """
    embeddings = weights["inputs"]
    recurrent = weights["recurrent"]
    states = np.zeros(
        (len(indices) + 1, *indices.shape[1:], embeddings.shape[-1]), embeddings.dtype
    )
    for step, step_indices in enumerate(indices):
        gates = embeddings.take(step_indices, axis=1)
        hidden_proj = states[step] @ recurrent
        sigmoid_gates, (update, reset, candidate) = gates[:2], gates
        # Compute the sigmoid via tanh, which is faster and cannot overflow.
        sigmoid_gates += hidden_proj[:2]
        sigmoid_gates *= 0.5
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        candidate += reset * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        state = np.subtract(states[step], candidate, out=states[step + 1])
        state *= update
        state += candidate
        if cache is not None:
            cache.append((gates, hidden_proj[2]))
    return states


def _output_probabilities(weights: Weights, states: np.ndarray) -> np.ndarray:
    direction_logits = weights["output"] @ states.swapaxes(2, 3)
    logits = direction_logits[:, 0] + direction_logits[::-1, 1]
    logits += weights["bias"]
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits
