"""A small causal self-attention language model over subword ids, implemented in NumPy.

Each document is split into blocks of `stride` tokens. A block is scored in a window that also includes the previous
block, so windows overlap by half and every token is scored exactly once. The model has a single head with a learned
relative position bias; the key and value projections are folded into the query and output projections.

The output layer is a class-factored softmax (Goodman, 2001): the context reweights token classes, and tokens within a
class keep their relative unigram probabilities. With one class per token, this reduces to the standard softmax.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import prod
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np

from vigilog.llm.tasks import lengths_to_offsets, segment_sums

# Bounds on the attention scores and output logits, so neither softmax needs max subtraction for numerical stability.
MAX_SCORE = 30.0
MAX_LOGIT = 60.0


@dataclass(frozen=True)
class ModelConfig:
    """Hyperparameters, sized for full-corpus training on CPUs. `width` must be even; rare tokens share embeddings."""

    width: int = 8
    stride: int = 16
    classes: int = 64
    embedded: int = 2048
    batch_windows: int = 120
    learning_rate: float = 0.02

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        square = (self.width, self.width)
        return {
            "embedding": (self.embedded, self.width),
            "query": square,
            "distance": (2 * self.stride,),
            "value": square,
            "output": (self.classes, self.width),
        }

    def split(self, flat: np.ndarray) -> SimpleNamespace:
        """Split a flat parameter vector into named views, one per weight array."""
        parts = np.split(
            flat, np.cumsum([prod(shape) for shape in self.shapes.values()])
        )
        return SimpleNamespace(
            **{
                name: part.reshape(shape)
                for (name, shape), part in zip(self.shapes.items(), parts)
            }
        )

    def initial_parameters(self, seed: int) -> np.ndarray:
        """Initialize the parameters. Output weights are zero, so the model starts as a unigram model."""
        flat = (
            np.random.default_rng(seed)
            .normal(0, 0.2, sum(map(prod, self.shapes.values())))
            .astype(np.float32)
        )
        weights = self.split(flat)
        weights.output[:], weights.distance[:] = 0, -0.5 * np.log1p(
            np.arange(2 * self.stride)
        )
        return flat


class Lexicon(NamedTuple):
    """Tables derived from corpus counts: per-token embedding row, class and unigram log probability; class priors."""

    rows: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    class_shares: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, config: ModelConfig) -> "Lexicon":
        """Bin tokens into classes by frequency rank, giving each class an equal share of the remaining probability."""
        unigram_probs = (counts + 0.5) / (counts + 0.5).sum()
        by_frequency = np.argsort(-counts, kind="stable")
        ranks = np.argsort(by_frequency)
        cumulative_probs = np.append(0, np.cumsum(unigram_probs[by_frequency]))
        boundaries = [0]
        for remaining_classes in range(config.classes, 1, -1):
            target = (
                cumulative_probs[boundaries[-1]]
                + (1 - cumulative_probs[boundaries[-1]]) / remaining_classes
            )
            boundaries.append(
                min(
                    max(
                        np.searchsorted(cumulative_probs, target, "right") - 1,
                        boundaries[-1] + 1,
                    ),
                    len(counts),
                )
            )
        classes = np.searchsorted(boundaries, ranks, "right") - 1

        dedicated_rows = config.embedded * 3 // 4
        rows = np.where(
            ranks < dedicated_rows,
            ranks,
            dedicated_rows + ranks % (config.embedded - dedicated_rows),
        )
        class_priors = np.bincount(classes, unigram_probs, config.classes)
        return cls(
            rows.astype(np.int32),
            classes.astype(np.int32),
            np.log(unigram_probs),
            class_priors,
        )


class Blocks(NamedTuple):
    """Documents padded to whole blocks. `inputs` has one extra leading block as context for the first."""

    inputs: np.ndarray
    targets: np.ndarray
    real: np.ndarray
    opens_document: np.ndarray

    def batches(self, size: int) -> Iterator["Blocks"]:
        for start in range(0, len(self.targets), size):
            yield Blocks(
                self.inputs[start : start + size + 1],
                *(part[start : start + size] for part in self[1:])
            )


class AttentionModel:
    """Attention model over documents given as flat token ids plus offsets. Each must end with the same EOS id."""

    def __init__(self, config: ModelConfig, lexicon: Lexicon, parameters: np.ndarray):
        self.architecture = config
        self.lexicon = lexicon
        self.parameters = parameters.copy()
        self._weights = config.split(self.parameters)
        self._class_shares = lexicon.class_shares.astype(parameters.dtype)
        stride = config.stride
        distances = stride + np.arange(stride) - np.arange(2 * stride)[:, None]
        self._causal = distances >= 0
        self._distances = np.maximum(distances, 0)
        self._gradient = np.zeros_like(parameters)
        self._slopes = config.split(self._gradient)
        # Scatter-add embedding gradients in pairs, as complex numbers, to halve the cost of the slowest step.
        self._pair_type = np.result_type(parameters.dtype, np.complex64)
        self._pairs = np.arange(self._weights.embedding.size // 2).reshape(
            config.embedded, -1
        )

    def in_blocks(self, ids: np.ndarray, offsets: np.ndarray) -> Blocks:
        """Pad documents into blocks. Inputs are shifted right by one token, so a document's first input is EOS."""
        stride = self.architecture.stride
        lengths = np.diff(offsets)
        block_offsets = lengths_to_offsets(-(-lengths // stride))
        mask = np.ones((block_offsets[-1], stride), bool)
        mask[block_offsets[1:] - 1] = (
            np.arange(stride) <= (lengths[:, None] - 1) % stride
        )
        inputs = np.zeros((len(mask) + 1, stride), np.int32)
        targets = np.zeros(mask.shape, np.int32)
        inputs[1:][mask], targets[mask] = np.roll(
            self.lexicon.rows.take(ids), 1
        ), self.lexicon.classes.take(ids)
        is_document_start = np.zeros(len(mask), bool)
        is_document_start[block_offsets[:-1]] = True
        return Blocks(inputs, targets, mask, is_document_start)

    def _forward(self, batch: Blocks) -> SimpleNamespace:
        """Run the forward pass. `lift` is the log ratio of each token's conditional to its unigram probability.

        Activations have one column per token, so per-token operations are vectorized along whole rows.
        """
        weights, (num_blocks, stride), width = (
            self._weights,
            batch.targets.shape,
            self.architecture.width,
        )
        embeddings = weights.embedding.take(batch.inputs, axis=0)
        windows = np.ndarray(
            (num_blocks, 2 * stride, width),
            embeddings.dtype,
            embeddings,
            strides=embeddings.strides,
        )
        inputs = np.ascontiguousarray(embeddings[1:].reshape(-1, width).T)
        queries = weights.query @ inputs

        attention = windows @ self._by_block(queries)
        np.exp(attention.clip(-MAX_SCORE, MAX_SCORE, out=attention), out=attention)
        attention *= np.exp(weights.distance)[self._distances] * self._causal
        attention[batch.opens_document, :stride] = 0
        scale = 1 / (np.ones(2 * stride, attention.dtype) @ attention).ravel()
        context = self._mix(windows, attention)
        context *= scale

        hidden = weights.value @ context
        np.tanh(np.add(hidden, inputs, out=hidden), out=hidden)
        class_scores = weights.output @ hidden
        target_indices = batch.targets.ravel() * np.int64(
            num_blocks * stride
        ) + np.arange(num_blocks * stride)
        target_logits = class_scores.take(target_indices)
        normalizers = self._class_shares @ np.exp(class_scores, out=class_scores)
        return SimpleNamespace(
            lift=target_logits - np.log(normalizers),
            attending=(inputs, windows, queries, attention, scale, context),
            predicting=(hidden, class_scores, target_indices, normalizers),
        )

    def _by_block(self, activations: np.ndarray) -> np.ndarray:
        """Return a view of the activations with one matrix per block."""
        return activations.reshape(
            len(activations), -1, self.architecture.stride
        ).swapaxes(0, 1)

    def _mix(self, windows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Sum the embeddings in each token's window, weighted by that token's column of `weights`."""
        weighted_sums = np.empty(
            (self.architecture.width, len(windows) * self.architecture.stride),
            windows.dtype,
        )
        np.matmul(windows.mT, weights, out=self._by_block(weighted_sums))
        return weighted_sums

    def gradient(self, batch: Blocks) -> np.ndarray:
        """Return the gradient of the batch's negative log likelihood in a flat buffer that the next call overwrites."""
        weights = self._weights
        grads = self._slopes
        stride = self.architecture.stride
        cache = self._forward(batch)
        inputs, windows, queries, attention, scale, context = cache.attending
        hidden, class_scores, target_indices, normalizers = cache.predicting

        # The logit gradient is class prior * class score / normalizer; apply both factors to the smaller matrices.
        class_scores.ravel()[target_indices] -= normalizers / self._class_shares.take(
            batch.targets.ravel()
        )
        token_scale = batch.real.ravel() / normalizers
        class_scale = self._class_shares[:, None]
        scaled = hidden * token_scale
        grads.output[:] = class_scale * (class_scores @ scaled.T)
        d_inputs = (class_scale * weights.output).T @ class_scores
        d_inputs *= np.subtract(
            token_scale, np.multiply(scaled, hidden, out=scaled), out=scaled
        )
        grads.value[:] = d_inputs @ context.T

        d_context = weights.value.T @ d_inputs
        d_context *= scale
        d_scores = windows @ self._by_block(d_context)
        d_scores -= np.einsum("ij,ij->j", d_context, context).reshape(-1, 1, stride)
        d_scores *= attention
        grads.distance[:] = np.bincount(
            self._distances.ravel(), d_scores.sum(axis=0).ravel()
        )
        d_queries = self._mix(windows, d_scores)
        grads.query[:] = d_queries @ inputs.T
        d_inputs += weights.query.T @ d_queries

        d_windows = attention @ self._by_block(d_context).mT
        d_windows += d_scores @ self._by_block(queries).mT
        d_embeddings = d_windows[:, stride:] + self._by_block(d_inputs).mT
        d_embeddings[:-1] += d_windows[1:, :stride]
        grads.embedding[:] = 0
        for rows, d_rows in (
            (batch.inputs[0], d_windows[0, :stride]),
            (batch.inputs[1:], d_embeddings),
        ):
            totals, updates = (
                part.ravel().view(self._pair_type) for part in (grads.embedding, d_rows)
            )
            np.add.at(totals, self._pairs.take(rows, axis=0).ravel(), updates)
        return self._gradient

    def train(self, corpus: Iterable[tuple[np.ndarray, np.ndarray]]) -> int:
        """Train for one epoch using Adam with learning rate decay, and return the number of tokens processed."""
        config, step, num_tokens = self.architecture, 0, 0
        first_moment = np.zeros_like(self.parameters)
        second_moment = np.zeros_like(self.parameters)
        max_output_weight = MAX_LOGIT / config.width
        for ids, offsets in corpus:
            num_tokens += len(ids)
            for batch in self.in_blocks(ids, offsets).batches(config.batch_windows):
                # The epsilon keeps the moving averages of unused rows from decaying into slow subnormal floats.
                grad = self.gradient(batch) + 1e-15
                step = step + 1
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.01 * (grad * grad - second_moment)
                step_size = (
                    config.learning_rate
                    * ((1 - 0.99**step) / (1 + step / 100)) ** 0.5
                    / (1 - 0.9**step)
                )
                self.parameters -= (
                    step_size * first_moment / (np.sqrt(second_moment) + 1e-3)
                )
                np.clip(
                    self._weights.output,
                    -max_output_weight,
                    max_output_weight,
                    out=self._weights.output,
                )
        return num_tokens

    def token_log_probabilities(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each token's natural log probability given the preceding same-document tokens in its window."""
        blocks = self.in_blocks(ids, offsets)
        log_ratios = [
            self._forward(batch).lift
            for batch in blocks.batches(self.architecture.batch_windows)
        ]
        return np.concatenate(log_ratios)[
            blocks.real.ravel()
        ] + self.lexicon.log_shares.take(ids)

    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return segment_sums(
            self.token_log_probabilities(ids, offsets), offsets
        ) / np.log(10)
