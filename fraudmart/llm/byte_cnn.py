"""A small convolutional classifier for byte windows, with multiple kernel widths, max pooling and softmax.

Bytes are one-hot encoded, so the convolution at each position is a sum of table lookups, one per byte in the
receptive field.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class ByteCnn:
    def __init__(
        self, classes: int, widths: Sequence[int], filters: int, seed: int = 0
    ):
        self._random = np.random.default_rng(seed)
        self.kernels = [self._normal(0.1, width, 256, filters) for width in widths]
        self.weights = self._normal(0.1, len(widths) * filters, classes)
        self.bias = np.zeros(classes, np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.kernels, self.weights, self.bias]

    def probabilities(self, windows: np.ndarray, batch_size: int = 64) -> np.ndarray:
        """Return class probabilities for each byte window. Small batches keep the feature maps in the CPU cache."""
        pooled = np.empty((len(windows), len(self.weights)), np.float32)
        for start in range(0, len(windows), batch_size):
            batch = slice(start, start + batch_size)
            pooled[batch] = np.hstack(
                [
                    feature_map.max(axis=0)
                    for feature_map in self._convolve(windows[batch])
                ]
            )
        return self._classify(np.maximum(pooled, 0).astype(np.float64))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each of ``parameters``."""
        feature_maps = self._convolve(windows)
        features = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )
        logit_grads = self._classify(features)
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)

        kernel_grads = [np.zeros_like(kernel) for kernel in self.kernels]
        feature_grads = np.hsplit(
            logit_grads @ self.weights.T * (features > 0), len(self.kernels)
        )
        for kernel_grad, feature_map, feature_grad in zip(
            kernel_grads, feature_maps, feature_grads
        ):
            # With max pooling, only the bytes that produced a filter's highest activation receive a gradient.
            max_indices = feature_map.argmax(axis=0)
            filters = np.arange(feature_grad.shape[1])
            for offset, table in enumerate(kernel_grad):
                np.add.at(
                    table,
                    (
                        np.take_along_axis(windows, max_indices + offset, axis=1),
                        filters,
                    ),
                    feature_grad,
                )
        return [*kernel_grads, features.T @ logit_grads, logit_grads.sum(axis=0)]

    def fit(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        steps: int,
        batch_size: int = 64,
        learning_rate: float = 0.02,
    ) -> None:
        """Train with Adam using class-balanced sampling and a learning rate that decays linearly to zero."""
        sample_weights = 1 / np.bincount(labels)[labels]
        batches = self._random.choice(
            len(labels), (steps, batch_size), p=sample_weights / sample_weights.sum()
        )
        first_moments, second_moments = (
            [np.zeros_like(parameter) for parameter in self.parameters]
            for _ in range(2)
        )
        for step, batch in enumerate(batches, 1):
            step_size = (
                learning_rate
                * (1 - (step - 1) / steps)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            gradients = self.gradients(windows[batch], labels[batch])
            for parameter, gradient, m, v in zip(
                self.parameters, gradients, first_moments, second_moments
            ):
                m += 0.1 * (gradient - m)
                v += 0.001 * (gradient**2 - v)
                parameter -= step_size * m / (np.sqrt(v) + 1e-8)

    def _convolve(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return one feature map of shape (positions, windows, filters) per kernel width."""
        bytes_by_position = np.ascontiguousarray(windows.T, np.intp)
        feature_maps = []
        for kernel in self.kernels:
            num_positions = len(bytes_by_position) - len(kernel) + 1
            feature_map = kernel[0].take(bytes_by_position[:num_positions], axis=0)
            for offset in range(1, len(kernel)):
                feature_map += kernel[offset].take(
                    bytes_by_position[offset : offset + num_positions], axis=0
                )
            feature_maps.append(feature_map)
        return feature_maps

    def _classify(self, features: np.ndarray) -> np.ndarray:
        logits = features @ self.weights + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def _normal(self, std: float, *shape: int) -> np.ndarray:
        return self._random.normal(0, std, shape).astype(np.float32)
