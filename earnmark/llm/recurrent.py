"""A bidirectional GRU with attention pooling, with forward and backward passes in NumPy.

Inputs have the shape (steps, windows, features). The three gates (update, reset, candidate) are
stacked on the first axis of their weights.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]

# Used as Adam's epsilon. Large enough that an input seen only once or twice does not get full-sized updates.
WEIGHT_DECAY = 1e-4
_DIRECTIONS = {"ahead": slice(None), "back": slice(None, None, -1)}


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = np.tanh(values * 0.5)
    result *= 0.5
    result += 0.5
    return result


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights for `hidden_size` units in each direction."""

    def sample_normal(*shape: int, fan_in: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, shape).astype(np.float32)

    weights = {"bias": np.zeros(1, np.float32)}
    for direction in _DIRECTIONS:
        output_weights = sample_normal(hidden_size, fan_in=hidden_size)
        weights |= {
            f"{direction}_input": sample_normal(
                3, input_size, hidden_size, fan_in=input_size
            ),
            f"{direction}_state": sample_normal(
                3, hidden_size, hidden_size, fan_in=4 * hidden_size
            ),
            f"{direction}_bias": np.zeros((3, 1, hidden_size), np.float32),
            f"{direction}_output": output_weights,
            # Copy the output weights so attention initially favours the steps that most strongly predict label 1.
            f"{direction}_attention": output_weights.copy(),
        }
    return weights


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, learning: bool = False
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Weights, np.ndarray]]]:
    """Return each window's logit and a backward function, attending only to the steps where `mask` is true.

    The backward function requires `learning=True`. It maps the gradient of the logits to the gradients
    of the weights and the inputs.
    """
    tapes = {direction: [] if learning else None for direction in _DIRECTIONS}
    states = {
        direction: _forward_direction(
            weights, direction, inputs[order], tapes[direction]
        )[order]
        for direction, order in _DIRECTIONS.items()
    }
    attention_scores, step_logits = (
        sum(
            np.tensordot(states[direction], weights[f"{direction}_{head}"], 1)
            for direction in _DIRECTIONS
        )
        for head in ("attention", "output")
    )
    attention_scores[~mask] = -np.inf
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = (attention * step_logits).sum(axis=0)

    def backward(grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        grad_heads = {
            "output": attention * grad_logits,
            "attention": attention * (step_logits - pooled) * grad_logits,
        }
        gradients = {"bias": grad_logits.sum(keepdims=True)}
        grad_inputs = np.zeros_like(inputs)
        for direction, order in _DIRECTIONS.items():
            for head, grad_head in grad_heads.items():
                gradients[f"{direction}_{head}"] = np.tensordot(
                    grad_head, states[direction], 2
                )
            grad_states = sum(
                grad_head[..., None] * weights[f"{direction}_{head}"]
                for head, grad_head in grad_heads.items()
            )
            grad_inputs += _backward_direction(
                weights,
                direction,
                inputs[order],
                tapes[direction],
                grad_states[order],
                gradients,
            )[order]
        return gradients, grad_inputs

    return pooled + weights["bias"], backward


def _forward_direction(
    weights: Weights, direction: str, inputs: np.ndarray, tape: list | None
) -> np.ndarray:
    """Run the GRU in one direction and return the hidden state after each step."""
    input_weights, state_weights, bias = (
        weights[f"{direction}_{name}"] for name in ("input", "state", "bias")
    )
    states = np.zeros((len(inputs) + 1, inputs.shape[1], bias.shape[-1]), inputs.dtype)
    for step, features in enumerate(inputs):
        input_proj = features @ input_weights + bias
        state_proj = states[step] @ state_weights
        update, reset = sigmoid(input_proj[:2] + state_proj[:2])
        candidate = np.tanh(input_proj[2] + reset * state_proj[2])
        states[step + 1] = candidate + update * (states[step] - candidate)
        if tape is not None:
            tape.append((states[step], update, reset, candidate, state_proj[2]))
    return states[1:]


def _backward_direction(
    weights: Weights,
    direction: str,
    inputs: np.ndarray,
    tape: list,
    grad_states: np.ndarray,
    gradients: Weights,
) -> np.ndarray:
    """Backpropagate through time in one direction; store weight gradients in `gradients` and return the input gradient."""
    state_weights = weights[f"{direction}_state"].transpose(0, 2, 1)
    grad_input_proj = np.empty((len(tape), 3, *grad_states.shape[1:]), inputs.dtype)
    grad_state_weights = np.zeros_like(state_weights)
    grad_recurrent = 0
    for step in reversed(range(len(tape))):
        prev_state, update, reset, candidate, candidate_state_proj = tape[step]
        grad_state = grad_states[step] + grad_recurrent
        grad_candidate = grad_state * (1 - update) * (1 - candidate * candidate)
        grad_update = grad_state * (prev_state - candidate) * update * (1 - update)
        grad_reset = grad_candidate * candidate_state_proj * reset * (1 - reset)
        grad_input_proj[step] = grad_update, grad_reset, grad_candidate
        grad_state_proj = np.stack([grad_update, grad_reset, grad_candidate * reset])
        grad_state_weights += prev_state.T @ grad_state_proj
        grad_recurrent = grad_state * update + (grad_state_proj @ state_weights).sum(
            axis=0
        )
    gradients[f"{direction}_state"] = grad_state_weights
    gradients[f"{direction}_input"] = (
        inputs.transpose(0, 2, 1)[:, None] @ grad_input_proj
    ).sum(axis=0)
    gradients[f"{direction}_bias"] = grad_input_proj.sum(axis=0).sum(
        axis=1, keepdims=True
    )
    return (grad_input_proj @ weights[f"{direction}_input"].transpose(0, 2, 1)).sum(
        axis=1
    )


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the given weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *value.shape), value.dtype)
            for name, value in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimization step to the weights."""
        self._steps += 1
        corrected_rate = (
            learning_rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            self._weights[name] -= (
                corrected_rate * first_moment / (np.sqrt(second_moment) + WEIGHT_DECAY)
            )
