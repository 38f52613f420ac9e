"""Training utilities shared by the two small neural networks."""

import numpy as np

Weights = dict[str, np.ndarray]


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }
        self._steps = 0

    def step(
        self,
        gradients: Weights,
        learning_rate: float,
        row_indices: dict[str, np.ndarray] | None = None,
    ) -> None:
        """Apply one update. For sparse embedding gradients, ``row_indices`` gives each table's unique rows to update."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            index = (row_indices or {}).get(name, ...)
            self._means[name][index] = first_moment = (
                0.9 * self._means[name][index] + 0.1 * gradient
            )
            self._squares[name][index] = second_moment = (
                0.99 * self._squares[name][index] + 0.01 * gradient**2
            )
            self._weights[name][index] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-7)
            )


def random_weights(rng: np.random.Generator, scale: float, *shape: int) -> np.ndarray:
    return rng.normal(0, scale, shape).astype(np.float32)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def sum_gradients_by_row(
    row_indices: np.ndarray, gradients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique embedding row indices and the summed gradient for each."""
    lookup_counts = np.bincount(row_indices)
    sums = np.zeros((len(lookup_counts), gradients.shape[1]), gradients.dtype)
    # View column pairs as complex numbers to accumulate two columns per pass.
    view_dtype = (
        gradients.dtype
        if gradients.shape[1] % 2
        else np.result_type(gradients, np.complex64)
    )
    for totals, column in zip(
        sums.view(view_dtype).T, np.ascontiguousarray(gradients).view(view_dtype).T
    ):
        np.add.at(totals, row_indices, column)
    unique_rows = np.flatnonzero(lookup_counts)
    return unique_rows, sums.take(unique_rows, axis=0)
