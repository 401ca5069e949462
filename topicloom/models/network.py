"""Forward and backward passes of the topic classifier on one batch of vectors.

The network treats a document vector as a single-channel signal and applies two blocks of
convolution, ReLU and max-pooling, then dropout and one linear layer. Spark partitions the rows
and aggregates the results; see ``operators.classification`` and ``operators.training``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np

from topicloom.models.arrays import distinct_rows

TENSOR_NAMES = (
    "conv1.weight",
    "conv1.bias",
    "conv2.weight",
    "conv2.bias",
    "fc.weight",
    "fc.bias",
)

_ROWS_PER_PRODUCT = 64

# The last layer's gradient needs a whole chunk's features, which use over ten times the memory of its input vectors.
_ROWS_PER_GRADIENT = 512


def pooled_length(width: int, kernel: int) -> int:
    """Return the output length after both convolution blocks for an input of length ``width``."""
    return ((width - kernel + 1) // kernel - kernel + 1) // kernel


def cross_entropy(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the cross-entropy loss for each row."""
    return -log_softmax(logits)[np.arange(len(labels)), labels]


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Return the class log-probabilities for each row."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def _slices(length: int, step: int) -> list[slice]:
    return [slice(start, min(start + step, length)) for start in range(0, length, step)]


@dataclass(frozen=True)
class Layout:
    """Network dimensions that determine every tensor's shape. The pool size equals the kernel size."""

    channels: int
    kernel: int
    positions: int
    classes: int

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        return {
            "conv1.weight": (self.channels, 1, self.kernel),
            "conv1.bias": (self.channels,),
            "conv2.weight": (self.channels, self.channels, self.kernel),
            "conv2.bias": (self.channels,),
            "fc.weight": (self.classes, self.channels * self.positions),
            "fc.bias": (self.classes,),
        }


class _ConvBlock:
    """Convolution, ReLU and max-pooling over concatenated signals of shape (position, channel).

    Windows that start at the same offset within their pool do not overlap, so each offset is
    one matrix product over a reshaped view. Input and output end in ``kernel - 1`` padding rows.
    """

    def __init__(
        self, signal: np.ndarray, filters: np.ndarray, bias: np.ndarray, kernel: int
    ):
        self.signal, self.filters = signal, filters
        self.span = len(signal) - kernel + 1
        self.pools = self.span // kernel
        self.responses = [
            self._windows(signal, offset) @ filters for offset in range(kernel)
        ]
        self.peak = reduce(np.maximum, self.responses)
        self.padded = np.zeros((self.pools + kernel - 1, len(bias)), signal.dtype)
        self.output = self.padded[: self.pools]
        np.maximum(self.peak + bias, self.output, out=self.output)

    def _windows(self, signal: np.ndarray, offset: int) -> np.ndarray:
        return signal[offset : offset + self.span].reshape(self.pools, -1)

    def route(self, output_grad: np.ndarray) -> list[np.ndarray]:
        """Backpropagate through ReLU and max-pooling, routing each gradient to the pool's first argmax offset."""
        remaining_grad = output_grad * (self.output > 0)
        offset_grads = []
        for response in self.responses[:-1]:
            offset_grads.append(remaining_grad * (response == self.peak))
            remaining_grad -= offset_grads[-1]
        return [*offset_grads, remaining_grad]

    def add_slopes(
        self,
        offset_grads: list[np.ndarray],
        filter_grad: np.ndarray,
        bias_grad: np.ndarray,
    ) -> None:
        """Accumulate this block's parameter gradients into ``filter_grad`` and ``bias_grad``."""
        ones = np.ones(self.pools, bias_grad.dtype)
        for offset, grad in enumerate(offset_grads):
            filter_grad += self._windows(self.signal, offset).T @ grad
            bias_grad += ones @ grad

    def input_slope(self, offset_grads: list[np.ndarray]) -> np.ndarray:
        input_grad = np.zeros_like(self.signal)
        for offset, grad in enumerate(offset_grads):
            self._windows(input_grad, offset)[:] += grad @ self.filters.T
        return input_grad[: self.span]


@dataclass(frozen=True, eq=False)
class Network:
    """A classifier with its weights stored in one flat vector, whose dtype sets the compute precision."""

    layout: Layout
    weights: np.ndarray

    @classmethod
    def random(
        cls, width: int, n_classes: int, seed: int, channels: int = 64, kernel: int = 3
    ) -> Network:
        """Initialize a network with random single-precision weights for ``width``-dimensional vectors.

        Filters use He initialization (He et al., 2015) to suit the ReLU that follows, so training
        converges quickly even when each shard takes only a few steps per epoch.
        """
        layout = Layout(channels, kernel, pooled_length(width, kernel), n_classes)
        if layout.positions < 1:
            raise ValueError(
                f"vectors of {width} numbers are too short for kernels of {kernel}"
            )
        rng = np.random.default_rng(seed)
        params = []
        for layer, gain in (
            ("conv1", math.sqrt(6)),
            ("conv2", math.sqrt(6)),
            ("fc", 1.0),
        ):
            n_outputs, *input_dims = layout.shapes[f"{layer}.weight"]
            bound = 1 / math.sqrt(math.prod(input_dims))
            params.append(
                gain * rng.uniform(-bound, bound, n_outputs * math.prod(input_dims))
            )
            params.append(rng.uniform(-bound, bound, n_outputs))
        return cls(layout, np.concatenate(params).astype(np.float32))

    @classmethod
    def from_tensors(cls, tensors: Mapping[str, np.ndarray]) -> Network:
        """Build a double-precision network from named tensors, which must have compatible shapes."""
        missing = [name for name in TENSOR_NAMES if name not in tensors]
        if missing:
            raise ValueError(f"the model lacks the tensors {missing}")
        shapes = {name: tensors[name].shape for name in TENSOR_NAMES}
        conv_shape = shapes["conv1.weight"]
        fc_shape = shapes["fc.weight"]
        layout = Layout(
            conv_shape[0], conv_shape[-1], fc_shape[-1] // conv_shape[0], fc_shape[0]
        )
        if shapes != layout.shapes:
            raise ValueError(
                f"the classifier's tensors do not fit each other: {shapes}"
            )
        return cls(
            layout,
            np.concatenate(
                [tensors[name].ravel() for name in TENSOR_NAMES], dtype=np.float64
            ),
        )

    @property
    def tensors(self) -> dict[str, np.ndarray]:
        """Views of the weights, keyed by tensor name."""
        shapes = self.layout.shapes
        chunks = np.split(
            self.weights, np.cumsum([math.prod(shape) for shape in shapes.values()])
        )
        return {
            name: chunk.reshape(shape)
            for (name, shape), chunk in zip(shapes.items(), chunks)
        }

    def with_weights(self, weights: np.ndarray) -> Network:
        """Return a network with the given weights and the same layout and dtype."""
        return Network(self.layout, weights.astype(self.weights.dtype, copy=False))

    def check_fits(self, width: int, n_classes: int) -> None:
        """Validate that the network accepts ``width``-dimensional vectors and has ``n_classes`` outputs."""
        if pooled_length(width, self.layout.kernel) != self.layout.positions:
            raise ValueError(f"the classifier does not read vectors of {width} numbers")
        if n_classes != self.layout.classes:
            raise ValueError(
                f"the classifier knows {self.layout.classes} topics, the catalog {n_classes}"
            )

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the logits for each row, with dropout disabled."""
        return self._logits(vectors, convolver=self)

    def predict(self, vectors: np.ndarray) -> np.ndarray:
        """Return the argmax of ``logits`` at about half the cost. Ties go to the lowest class index.

        The convolutions run in single precision first. Only rows whose margin is within the
        worst-case rounding error are recomputed. Duplicate rows are computed once.
        """
        unique_indices, inverse_indices = distinct_rows(vectors)
        vectors = vectors[unique_indices]
        with np.errstate(over="ignore", invalid="ignore"):
            approx_logits = self._logits(
                vectors, convolver=Network(self.layout, self.weights.astype(np.float32))
            )
            ruled_out = (
                approx_logits
                < (approx_logits.max(axis=1) - 2 * self._rounding_bound(vectors))[
                    :, None
                ]
            )
        predictions = approx_logits.argmax(axis=1)
        needs_recompute = (
            ruled_out.sum(axis=1) < self.layout.classes - 1
        ) | ~np.isfinite(approx_logits).all(axis=1)
        predictions[needs_recompute] = self.logits(vectors[needs_recompute]).argmax(
            axis=1
        )
        return predictions[inverse_indices]

    def gradient(
        self, vectors: np.ndarray, labels: np.ndarray, mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the summed cross-entropy, flattened like ``weights``, and the logits.

        ``mask`` is the dropout mask, which scales each row's features before the last layer.
        """
        total_grad = np.zeros_like(self.weights)
        logits = np.empty((len(vectors), self.layout.classes), self.weights.dtype)
        for rows in _slices(len(vectors), _ROWS_PER_GRADIENT):
            grad, logits[rows] = self._gradient(
                vectors[rows], labels[rows], None if mask is None else mask[rows]
            )
            total_grad += grad
        return total_grad, logits

    def _gradient(
        self, vectors: np.ndarray, labels: np.ndarray, mask: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        fc_weight, bias = self._layers[-1]
        conv_grads = [
            [np.zeros_like(param) for param in layer] for layer in self._layers[:2]
        ]
        features = np.empty((len(vectors), fc_weight.shape[1]), fc_weight.dtype)
        logits = np.empty((len(vectors), len(bias)), fc_weight.dtype)
        logit_grads = -np.eye(len(bias), dtype=fc_weight.dtype)[labels]
        for rows in _slices(len(vectors), self._rows_per_pass):
            scale = 1 if mask is None else mask[rows]
            conv1, conv2 = self._convolve(vectors[rows], features[rows])
            features[rows] *= scale
            logits[rows] = features[rows] @ fc_weight.T + bias
            logit_grads[rows] += np.exp(log_softmax(logits[rows]))

            output_grad = np.zeros_like(conv2.output)
            by_channel = self._by_channel(output_grad)
            by_channel[:] = (logit_grads[rows] @ fc_weight * scale).reshape(
                by_channel.shape
            )
            offset_grads = conv2.route(output_grad)
            conv2.add_slopes(offset_grads, *conv_grads[1])
            conv1.add_slopes(
                conv1.route(conv2.input_slope(offset_grads)), *conv_grads[0]
            )

        grads = []
        for filter_grad, bias_grad in conv_grads:
            grads += [
                filter_grad.reshape(self.layout.kernel, -1, self.layout.channels).T,
                bias_grad,
            ]
        grads += [logit_grads.T @ features, logit_grads.sum(axis=0)]
        return np.concatenate([grad.ravel() for grad in grads]), logits

    @cached_property
    def _layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """(weight, bias) per layer, with convolution filters reshaped to (kernel * in_channels, out_channels)."""
        tensors = self.tensors
        conv_layers = [
            (
                tensors[f"{name}.weight"].T.reshape(-1, self.layout.channels).copy(),
                tensors[f"{name}.bias"],
            )
            for name in ("conv1", "conv2")
        ]
        return [*conv_layers, (tensors["fc.weight"], tensors["fc.bias"])]

    def _logits(self, vectors: np.ndarray, convolver: Network) -> np.ndarray:
        fc_weight, bias = self._layers[-1]
        logits = np.empty((len(vectors), len(bias)), fc_weight.dtype)
        feature_buffer = np.empty(
            (_ROWS_PER_PRODUCT, fc_weight.shape[1]), fc_weight.dtype
        )
        for chunk in _slices(len(vectors), _ROWS_PER_PRODUCT):
            features = feature_buffer[: chunk.stop - chunk.start]
            for rows in _slices(len(features), convolver._rows_per_pass):
                convolver._convolve(vectors[chunk][rows], features[rows])
            logits[chunk] = features @ fc_weight.T + bias
        return logits

    def _rounding_bound(self, vectors: np.ndarray) -> np.ndarray:
        """Return a per-row upper bound on the logit error caused by single-precision convolutions.

        A sum of n products is off by at most n roundings of the sum of their magnitudes, and neither
        ReLU nor pooling amplifies an error. The magnitudes are derived from the row's largest absolute value.
        """
        channels = self.layout.channels
        kernel = self.layout.kernel
        tensors = self.tensors
        magnitude = np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
        for layer in ("conv1", "conv2", "fc"):
            weight = np.abs(tensors[f"{layer}.weight"])
            bias = np.abs(tensors[f"{layer}.bias"])
            magnitude = (
                magnitude
                @ weight.reshape(len(bias), magnitude.shape[1], -1).sum(axis=2).T
                + bias
            )
        n_roundings = (kernel + 3) + (kernel * channels + 3)
        return magnitude.max(axis=1) * math.expm1(n_roundings * 2.0**-24)

    @property
    def _rows_per_pass(self) -> int:
        """Number of rows to convolve at once so that their activations fit in the CPU cache."""
        return 64 // self.weights.itemsize

    def _convolve(
        self, vectors: np.ndarray, features: np.ndarray
    ) -> tuple[_ConvBlock, _ConvBlock]:
        """Run both blocks and write their output to ``features`` in channel-major order.

        Each vector is padded to produce one extra pool. Only that pool can overlap the next
        vector, and it is excluded from the features.
        """
        kernel = self.layout.kernel
        padded_len = (self.layout.positions + 1) * kernel * kernel
        signal = np.zeros(
            (len(vectors) * padded_len + kernel - 1, 1), self.weights.dtype
        )
        signal[: len(vectors) * padded_len].reshape(-1, padded_len)[
            :, : padded_len - 1
        ] = vectors[:, : padded_len - 1]
        conv1 = _ConvBlock(signal, *self._layers[0], kernel)
        conv2 = _ConvBlock(conv1.padded, *self._layers[1], kernel)
        by_channel = self._by_channel(conv2.output)
        features.reshape(by_channel.shape)[:] = by_channel
        return conv1, conv2

    def _by_channel(self, pooled: np.ndarray) -> np.ndarray:
        """View the second block's output as (row, channel, position), excluding the padding position."""
        return pooled.reshape(-1, self.layout.positions + 1, self.layout.channels)[
            :, :-1
        ].transpose(0, 2, 1)
