"""A small character-level CNN that classifies a string using its surrounding context.

Characters are embedded and convolved. The feature maps are max-pooled before, within and after the
string, mean-pooled within it, and fed to one hidden layer. Long strings are split into segments
rather than truncated.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from clickflow.llm.optimize import sigmoid

CONTEXT_CHARS = 24
SEGMENT_CHARS = 48
EMBEDDING_SIZE = 12
KERNEL_CHARS = 5
FILTERS = 32
HIDDEN_UNITS = 32

# Code 0 is padding and 127 is any non-ASCII character. Codes within the string are offset by 128.
N_CODES = 256
SEGMENT_SLICE = slice(CONTEXT_CHARS, CONTEXT_CHARS + SEGMENT_CHARS)
REGIONS = (
    slice(0, SEGMENT_SLICE.start),
    SEGMENT_SLICE,
    slice(SEGMENT_SLICE.stop, None),
)

TRAINING_BATCH = 64
SCORING_BATCH = 512
LEARNING_RATE = 0.01


class Snippet(NamedTuple):
    """A string with its left and right context."""

    before: str
    value: str
    after: str


def encode(snippets: Sequence[Snippet]) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of character codes per segment, and the snippet index of each row."""
    rows, snippet_indices = [], []
    for index, (before, value, after) in enumerate(snippets):
        before = before[-CONTEXT_CHARS:].rjust(CONTEXT_CHARS, "\0")
        after = after[:CONTEXT_CHARS].ljust(CONTEXT_CHARS, "\0")
        last_start = max(0, len(value) - SEGMENT_CHARS)
        for start in [*range(0, last_start, SEGMENT_CHARS), last_start]:
            segment = value[start : start + SEGMENT_CHARS]
            rows.append(before + segment.ljust(SEGMENT_CHARS, "\0") + after)
            snippet_indices.append(index)
    ordinals = np.frombuffer("".join(rows).encode("utf-32-le", "replace"), "<u4")
    codes = (
        ordinals.clip(max=127)
        .astype(np.uint8)
        .reshape(-1, SEGMENT_SLICE.stop + CONTEXT_CHARS)
    )
    codes[:, SEGMENT_SLICE] += (codes[:, SEGMENT_SLICE] > 0) * np.uint8(128)
    return codes, np.array(snippet_indices, int)


@dataclass(frozen=True)
class CharCnn:
    """A character-level CNN, stored as a dict of named parameters."""

    parameters: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "CharCnn":
        """Create a model with randomly initialized weights."""

        def init_weights(fan_in: int, fan_out: int) -> np.ndarray:
            return rng.normal(0, (2 / fan_in) ** 0.5, (fan_in, fan_out))

        parameters = {
            "embedding": rng.normal(0, 0.3, (N_CODES, EMBEDDING_SIZE)),
            "kernel": init_weights(KERNEL_CHARS * EMBEDDING_SIZE, FILTERS),
            "kernel_bias": np.zeros(FILTERS),
            "hidden": init_weights(4 * FILTERS, HIDDEN_UNITS),
            "hidden_bias": np.zeros(HIDDEN_UNITS),
            "output": init_weights(HIDDEN_UNITS, 1).ravel(),
            "output_bias": np.zeros(1),
        }
        return cls(
            {name: values.astype(np.float32) for name, values in parameters.items()}
        )

    @classmethod
    def fit(
        cls, snippets: Sequence[Snippet], labels: np.ndarray, epochs: int, seed: int
    ) -> "CharCnn":
        """Minimize log loss with Adam, decaying the learning rate linearly to zero."""
        rng = np.random.default_rng(seed)
        model = cls.untrained(rng)
        codes, snippet_indices = encode(snippets)
        targets = labels[snippet_indices].astype(np.float32)
        order = np.concatenate([rng.permutation(len(codes)) for _ in range(epochs)])
        moment1, moment2 = ({name: 0.0 for name in model.parameters} for _ in range(2))
        for step, start in enumerate(range(0, len(order), TRAINING_BATCH), 1):
            rows = order[start : start + TRAINING_BATCH]
            lr = LEARNING_RATE * (1 - start / len(order))
            lr *= (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            for name, gradient in model.gradients(codes[rows], targets[rows]).items():
                moment1[name] = 0.9 * moment1[name] + 0.1 * gradient
                moment2[name] = 0.999 * moment2[name] + 0.001 * gradient**2
                model.parameters[name] -= (
                    lr * moment1[name] / (np.sqrt(moment2[name]) + 1e-8)
                )
        return model

    def log_odds(self, snippets: Sequence[Snippet]) -> np.ndarray:
        """Return the logit of each snippet, averaged over its segments."""
        codes, snippet_indices = encode(snippets)
        logits = np.zeros(len(codes))
        for start in range(0, len(codes), SCORING_BATCH):
            rows = slice(start, start + SCORING_BATCH)
            logits[rows] = self.forward(codes[rows])[-1]
        return np.bincount(snippet_indices, logits) / np.bincount(snippet_indices)

    def forward(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run the forward pass and return each layer's activations, ending with the logits."""
        p = self.parameters
        embedded = p["embedding"][_pad_codes(codes)].reshape(len(codes), -1)
        width = KERNEL_CHARS * EMBEDDING_SIZE
        patches = sliding_window_view(embedded, width, 1)[:, ::EMBEDDING_SIZE].reshape(
            -1, width
        )
        maps = np.maximum(patches @ p["kernel"] + p["kernel_bias"], 0).reshape(
            *codes.shape, -1
        )
        means = (_mean_pooling_weights(codes) * maps[:, SEGMENT_SLICE]).sum(axis=1)
        pooled = np.hstack(
            [*(maps[:, region].max(axis=1) for region in REGIONS), means]
        )
        hidden = np.maximum(pooled @ p["hidden"] + p["hidden_bias"], 0)
        return patches, maps, pooled, hidden, hidden @ p["output"] + p["output_bias"]

    def gradients(
        self, codes: np.ndarray, targets: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the batch's mean log loss with respect to each parameter."""
        p = self.parameters
        patches, maps, pooled, hidden, logits = self.forward(codes)
        grad_logits = (sigmoid(logits) - targets) / len(codes)
        grad_hidden = np.outer(grad_logits, p["output"]) * (hidden > 0)
        *grad_maxima, grad_means = np.split(grad_hidden @ p["hidden"].T, 4, axis=1)

        grad_maps = np.zeros_like(maps)
        for region, grad_max in zip(REGIONS, grad_maxima):
            max_idx = maps[:, region].argmax(axis=1, keepdims=True)
            np.put_along_axis(grad_maps[:, region], max_idx, grad_max[:, None], axis=1)
        grad_maps[:, SEGMENT_SLICE] += (
            _mean_pooling_weights(codes) * grad_means[:, None]
        )
        grad_maps = (grad_maps * (maps > 0)).reshape(-1, FILTERS)

        grad_patches = (p["kernel"] @ grad_maps.T).reshape(
            KERNEL_CHARS, -1, *codes.shape
        )
        grad_embedded = np.zeros((EMBEDDING_SIZE, *_pad_codes(codes).shape), maps.dtype)
        for shift, part in enumerate(grad_patches):
            grad_embedded[:, :, shift : shift + codes.shape[1]] += part
        flat_codes = _pad_codes(codes).ravel()
        grad_per_code = [
            np.bincount(flat_codes, grad.ravel(), N_CODES) for grad in grad_embedded
        ]
        return {
            "embedding": np.column_stack(grad_per_code),
            "kernel": patches.T @ grad_maps,
            "kernel_bias": grad_maps.sum(axis=0),
            "hidden": pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": hidden.T @ grad_logits,
            "output_bias": grad_logits.sum(keepdims=True),
        }


def _pad_codes(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, ((0, 0), (KERNEL_CHARS // 2, KERNEL_CHARS // 2)))


def _mean_pooling_weights(codes: np.ndarray) -> np.ndarray:
    mask = (codes[:, SEGMENT_SLICE, None] > 0).astype(np.float32)
    return mask / np.maximum(mask.sum(axis=1, keepdims=True), 1)
