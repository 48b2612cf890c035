"""A byte-level CNN classifier (Kim, 2014): embedding, filters of several widths, max pooling and softmax."""

from dataclasses import dataclass

import numpy as np

from wickline.llm.batches import Ragged, split_sequences

PADDING_ID = 256
_INFERENCE_BATCH_SIZE = 64


@dataclass(frozen=True)
class CnnConfig:
    """Model architecture and training hyperparameters."""

    window: int = 128
    widths: tuple[int, ...] = (2, 3, 5)
    filters_per_width: int = 16
    embedding_size: int = 8
    steps: int = 600
    batch_size: int = 96
    learning_rate: float = 0.02
    seed: int = 0

    @property
    def span(self) -> int:
        """The window length in bytes, including the widest filter's overlap with the next window."""
        return self.window + max(self.widths) - 1

    def windows(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Split texts into rows of ``span`` symbols, padding each text's end. Also return each row's text index."""
        chunks, text_indices = split_sequences(texts, self.window)
        starts = chunks.offsets[:-1]
        data = np.concatenate([texts.values, np.zeros(self.span, np.uint16)])
        rows = np.lib.stride_tricks.sliding_window_view(data, self.span)[starts]
        rows[
            np.arange(self.span) >= (texts.offsets[text_indices + 1] - starts)[:, None]
        ] = PADDING_ID
        return rows, text_indices


class ByteCnn:
    """A byte-level CNN. All filters are columns of one kernel matrix, with narrower filters zero-padded."""

    def __init__(self, config: CnnConfig, n_classes: int) -> None:
        self.design = config
        rng = np.random.default_rng(config.seed)
        fan_in = (
            np.repeat(config.widths, config.filters_per_width) * config.embedding_size
        )
        self._in_reach = np.arange(fan_in.max())[:, None] < fan_in
        self.embedding = rng.normal(
            size=(PADDING_ID + 1, config.embedding_size)
        ).astype(np.float32)
        self.embedding[PADDING_ID] = 0
        self.kernel = (
            rng.normal(size=self._in_reach.shape) * self._in_reach / np.sqrt(fan_in)
        ).astype(np.float32)
        self.kernel_bias = np.zeros(len(fan_in), np.float32)
        self.output = np.zeros((len(fan_in), n_classes), np.float32)
        self.output_bias = np.zeros(n_classes, np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        """The trainable parameters."""
        return [
            self.embedding,
            self.kernel,
            self.kernel_bias,
            self.output,
            self.output_bias,
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict the class probabilities of each window."""
        pooled = np.empty((len(windows), len(self.kernel_bias)), self.kernel.dtype)
        for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
            batch = slice(start, start + _INFERENCE_BATCH_SIZE)
            self._convolve(windows[batch])[1].max(axis=0, out=pooled[batch])
        return self._classify(pooled)[1]

    def fit(self, windows: np.ndarray, labels: np.ndarray) -> "ByteCnn":
        """Minimize cross-entropy with Adam, using class-balanced sampling."""
        config = self.design
        rng = np.random.default_rng(config.seed)
        sample_weights = 1 / np.bincount(labels)[labels]
        batches = rng.choice(
            len(labels),
            (config.steps, config.batch_size),
            p=sample_weights / sample_weights.sum(),
        )
        moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in self.parameters
        ]
        for step, batch in enumerate(batches, start=1):
            lr = config.learning_rate * (1 - (step - 1) / config.steps)
            gradients = self.gradients(windows[batch], labels[batch])
            for param, gradient, (exp_avg, exp_avg_sq) in zip(
                self.parameters, gradients, moments, strict=True
            ):
                exp_avg += 0.1 * (gradient - exp_avg)
                exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
                param -= (
                    lr
                    * exp_avg
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq / (1 - 0.999**step)) + 1e-8)
                )
        return self

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the mean cross-entropy gradients. They flow only through each filter's maximum activation."""
        patches, activations = self._convolve(windows)
        features, grad_logits = self._classify(activations.max(axis=0))
        rows = np.arange(len(labels))
        grad_logits[rows, labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = grad_logits @ self.output.T * (features > 0)

        max_indices = activations.argmax(axis=0)
        grad_kernel = (
            np.einsum("wfp,wf->pf", patches[max_indices, rows[:, None]], grad_pooled)
            * self._in_reach
        )
        symbols = windows[
            rows[:, None, None],
            max_indices[:, :, None] + np.arange(max(self.design.widths)),
        ].ravel()
        grad_symbols = (grad_pooled[:, :, None] * self.kernel.T).reshape(
            len(symbols), -1
        )
        grad_embedding = np.column_stack(
            [np.bincount(symbols, column, PADDING_ID + 1) for column in grad_symbols.T]
        )
        grad_embedding[PADDING_ID] = 0
        return [
            grad_embedding,
            grad_kernel,
            grad_pooled.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded input patches and the filter activations, both indexed by position and window."""
        patch_symbols = np.lib.stride_tricks.sliding_window_view(
            windows.T, max(self.design.widths), axis=0
        )
        patches = self.embedding.take(patch_symbols, axis=0).reshape(
            -1, len(self.kernel)
        )
        shape = (self.design.window, len(windows), -1)
        return patches.reshape(shape), (patches @ self.kernel).reshape(shape)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.kernel_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)
