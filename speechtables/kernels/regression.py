"""Batched logistic regression, in which multiple models share each pass over the data.

Softmax is invariant to adding a constant to all class scores, so each model has ``n_classes - 1`` rows of
coefficients. The last coefficient in each row is the intercept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

# Gradient norm at which a fit has converged. The L2 penalty has curvature 1, so this also bounds coefficient error.
TOLERANCE = 0.001
MAX_ITERATIONS = 1000

# Coefficient rows per block of the block-diagonal Hessian, which keeps its size linear in the number of classes.
ROWS_PER_HESSIAN_BLOCK = 4

_LBFGS_HISTORY_SIZE = 5
_LOSS_NOISE = 1e-6
# Small enough for the scores of many models to fit in the CPU cache.
_EXAMPLES_PER_STEP = 1024


def contrast_matrix(n_classes: int) -> np.ndarray:
    """Return the orthonormal matrix that maps a model's scores to class scores that sum to 0."""
    return (
        np.linalg.qr(np.ones((n_classes, 1)), mode="complete")
        .Q[:, 1:]
        .astype(np.float32)
    )


def log_loss(
    scores: np.ndarray, known: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each model's weighted log loss and its gradient with respect to ``scores``.

    The axes of ``scores`` are (model, row, example). Classes outside a model's ``known`` mask get zero
    probability, and their examples must have zero weight.
    """
    basis = contrast_matrix(scores.shape[1] + 1)
    one_hot = np.arange(len(basis))[:, None] == labels
    logits = basis @ scores
    logits[~known] = -1e30
    logits -= logits.max(axis=1, keepdims=True)
    true_logits = np.einsum("mce,ce->me", logits, one_hot.astype(np.float32))
    exp_logits = np.exp(logits, out=logits)
    normalizer = exp_logits.sum(axis=1)
    gradient = basis.T @ exp_logits
    gradient /= normalizer[:, None]
    gradient -= basis.T @ one_hot
    gradient *= weights[:, None]
    return ((np.log(normalizer) - true_logits) * weights).sum(
        axis=1, dtype=np.float64
    ), gradient


def total_loss_and_gradient(
    models: np.ndarray,
    known: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Return one row per model: its loss on the shared examples, followed by its flattened gradient."""
    flat_models = models.reshape(-1, models.shape[-1])
    loss = 0
    gradient = 0
    for start in range(0, len(labels), _EXAMPLES_PER_STEP):
        batch = slice(start, start + _EXAMPLES_PER_STEP)
        scores = (flat_models @ features[batch].T).reshape(
            *models.shape[:2], len(labels[batch])
        )
        batch_loss, score_grad = log_loss(
            scores, known, labels[batch], weights[:, batch]
        )
        loss = loss + batch_loss
        gradient = gradient + score_grad.reshape(-1, scores.shape[-1]) @ features[batch]
    return np.column_stack([loss, gradient.reshape(len(models), -1)])


def predict(models: np.ndarray, known: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Predict the most likely class per example and model, restricted to the shared ``known`` mask."""
    class_coefs = (contrast_matrix(len(known)) @ models).reshape(-1, models.shape[-1])
    logits = (features @ class_coefs.T).reshape(len(features), len(models), len(known))
    return np.where(known, logits, -np.inf).argmax(axis=-1)


def compute_hessian_blocks(
    model: np.ndarray, features: np.ndarray, weights: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the diagonal Hessian blocks of a model's weighted loss, one per group of coefficient rows."""
    basis = contrast_matrix(len(model) + 1).astype(np.float64)
    logits = features @ (basis @ model).T
    probs = np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
    for start in range(0, len(model), ROWS_PER_HESSIAN_BLOCK):
        block_basis = basis[:, start : start + ROWS_PER_HESSIAN_BLOCK]
        deviations = block_basis - (probs @ block_basis)[:, None]
        covariances = np.einsum(
            "ec,ecr,ecs->rse", probs * weights[:, None], deviations, deviations
        )
        yield np.block(
            [[(features.T * scale) @ features for scale in row] for row in covariances]
        )


def apply_block_matrices(
    vectors: np.ndarray, matrices: Sequence[np.ndarray]
) -> np.ndarray:
    """Multiply each block of rows in ``vectors`` by its matrix. ``vectors`` has the same shape as the models."""
    result = np.empty_like(vectors)
    for block_idx, matrix in enumerate(matrices):
        rows = slice(
            block_idx * ROWS_PER_HESSIAN_BLOCK, (block_idx + 1) * ROWS_PER_HESSIAN_BLOCK
        )
        result[:, rows] = (vectors[:, rows].reshape(len(vectors), -1) @ matrix).reshape(
            result[:, rows].shape
        )
    return result


def add_l2_penalty(
    models: np.ndarray, loss: np.ndarray, gradient: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add half the squared L2 norm of the non-intercept coefficients to the loss. Updates ``gradient`` in place."""
    coefs = models[..., :-1]
    gradient[..., :-1] += coefs
    return loss + np.einsum("mrf,mrf->m", coefs, coefs) / 2, gradient


@dataclass
class BatchedLBFGS:
    """L-BFGS optimizer for a batch of convex problems. The caller evaluates the ``active`` ones at ``points``."""

    solutions: np.ndarray
    active: np.ndarray
    loss: np.ndarray
    gradient: np.ndarray
    step: np.ndarray
    scale: np.ndarray
    stride: np.ndarray
    history: list[tuple[np.ndarray, ...]]
    n_steps: int = 0

    @classmethod
    def from_origin(cls, shape: tuple[int, ...]) -> BatchedLBFGS:
        (solutions, gradient, step), n_problems = (
            np.zeros((3, *shape), np.float32),
            shape[0],
        )
        scale, step_size = np.ones((2, n_problems, 1, 1), np.float32)
        return cls(
            solutions,
            np.arange(n_problems),
            np.full(n_problems, np.inf),
            gradient,
            step,
            scale,
            step_size,
            [],
        )

    @property
    def points(self) -> np.ndarray:
        return self.solutions[self.active] + self.step

    @property
    def has_ended(self) -> bool:
        return not len(self.active) or self.n_steps >= MAX_ITERATIONS

    @property
    def converged(self) -> np.ndarray:
        return ~np.isin(np.arange(len(self.solutions)), self.active)

    def advance(self, loss: np.ndarray, gradient: np.ndarray, tolerance: float) -> None:
        """Update from the losses and gradients at ``points``, drop converged problems, and compute the next step."""
        # If a step increases the loss, reject it and halve the step size. A non-positive directional derivative at
        # the new point means a convex loss has decreased, even if the change is too small to detect in float32.
        accepted = (loss <= self.loss * (1 + _LOSS_NOISE)) | (
            _dot(self.step, gradient).ravel() <= 0
        )
        self.stride = np.where(
            accepted[:, None, None], np.minimum(1, 2 * self.stride), self.stride / 2
        )
        if self.n_steps:
            grad_diff = gradient - self.gradient
            curvature = _dot(self.step, grad_diff)
            is_valid_update = accepted[:, None, None] & (curvature > 1e-20)
            rho = np.divide(
                1, curvature, out=np.zeros_like(curvature), where=is_valid_update
            )
            self.history = [*self.history, (self.step, grad_diff, rho)][
                -_LBFGS_HISTORY_SIZE:
            ]
            np.divide(
                curvature,
                _dot(grad_diff, grad_diff),
                out=self.scale,
                where=is_valid_update,
            )
        else:
            self.scale = 1 / np.abs(gradient).max(axis=(1, 2), keepdims=True, initial=1)
        self.solutions[self.active[accepted]] += self.step[accepted]
        self.loss[accepted], self.gradient[accepted] = (
            loss[accepted],
            gradient[accepted],
        )
        self.n_steps += 1

        is_active = _dot(self.gradient, self.gradient).ravel() > tolerance**2
        if not is_active.all():
            self.active, self.loss, self.gradient = (
                self.active[is_active],
                self.loss[is_active],
                self.gradient[is_active],
            )
            self.scale, self.stride = self.scale[is_active], self.stride[is_active]
            self.history = [
                tuple(item[is_active] for item in entry) for entry in self.history
            ]
        self.aim(lambda direction: direction * self.scale)

    def aim(self, precondition: Callable[[np.ndarray], np.ndarray]) -> None:
        """Compute the next step by two-loop recursion. ``precondition`` applies the initial inverse Hessian estimate."""
        direction, alphas = -self.gradient, []
        for step, grad_diff, rho in reversed(self.history):
            alphas.append(rho * _dot(step, direction))
            direction -= alphas[-1] * grad_diff
        direction = precondition(direction)
        for step, grad_diff, rho in self.history:
            direction += (alphas.pop() - rho * _dot(grad_diff, direction)) * step
        self.step = direction * self.stride


def fit_samples(
    features: np.ndarray, known: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one model per sample on its ``known`` classes, and return the models and their convergence flags.

    The axes of ``features`` are (sample, class, example, feature).
    """
    n_samples, n_classes, k, n_features = features.shape
    labels = np.repeat(np.arange(n_classes), k)
    # Centering speeds up convergence and affects only the intercepts, since they are not regularized.
    means = features.mean(axis=(1, 2))
    means[:, -1] = 0
    examples = centered = features.reshape(n_samples, -1, n_features) - means[:, None]

    optimizer = BatchedLBFGS.from_origin((n_samples, n_classes - 1, n_features))
    while not optimizer.has_ended:
        if len(examples) > len(optimizer.active):
            examples = centered[optimizer.active]
        models = optimizer.points
        class_mask = known[optimizer.active]
        loss, score_grad = log_loss(
            models @ examples.mT,
            class_mask,
            labels,
            class_mask[:, labels].astype(np.float32),
        )
        optimizer.advance(
            *add_l2_penalty(models, loss, score_grad @ examples), TOLERANCE
        )
    optimizer.solutions[..., -1] -= np.einsum("mrf,mf->mr", optimizer.solutions, means)
    return optimizer.solutions, optimizer.converged


def _dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("mrf,mrf->m", left, right)[:, None, None]
