"""Skip-gram with negative sampling (Mikolov et al., 2013) on one shard of sentences."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np

from topicloom.models.arrays import squared_lengths

CONTEXT_WINDOW = 5

_NEGATIVES_PER_PAIR = 5
_NOISE_WORDS_PER_BATCH = 64
_POSITIONS_PER_BATCH = 512
_LEARNING_RATE = 0.05

# Prior log odds of a positive pair. Added to every score so the embeddings do not have to learn it.
_PRIOR = np.float32(-np.log(_NEGATIVES_PER_PAIR))

# A frequent word occurs many times per batch, so its summed update is clipped to this norm.
_MAX_UPDATE_NORM = 1.0


def init_vectors(words: Sequence[str], width: int, seed: int) -> np.ndarray:
    """Derive small random vectors from word and seed, so all shards initialize identically without communicating."""
    random_bytes = b"".join(
        hashlib.shake_128(f"{seed} {word}".encode()).digest(2 * width) for word in words
    )
    return np.frombuffer(random_bytes, "<i2").reshape(len(words), width).astype(
        np.float32
    ) / (2**14 * width)


def _sigmoid(scores: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(scores / 2)) / 2


def _apply_clipped_updates(
    embeddings: np.ndarray, word_ids: np.ndarray, updates: np.ndarray
) -> None:
    order = np.argsort(word_ids)
    group_starts = np.flatnonzero(np.diff(word_ids[order], prepend=-1))
    summed_updates = np.add.reduceat(updates[order], group_starts)
    norms = np.sqrt(np.einsum("ij,ij->i", summed_updates, summed_updates))
    embeddings[word_ids[order[group_starts]]] += (
        summed_updates / np.maximum(norms / _MAX_UPDATE_NORM, 1)[:, None]
    )


def train(
    vectors: np.ndarray,
    contexts: np.ndarray,
    word_ids: np.ndarray,
    sentence_ids: np.ndarray,
    rng: np.random.Generator,
    progress: tuple[float, float] = (0.0, 1.0),
) -> None:
    """Train the word and context embeddings in place, given a word ID and a sentence ID per token.

    Context words are down-weighted by distance, matching their expected weight under a random window size.
    The learning rate decays to zero over a pass; ``progress`` gives this text's start and end as fractions of it.
    """
    batch_starts = rng.permutation(np.arange(0, len(word_ids), _POSITIONS_PER_BATCH))
    freqs = np.bincount(word_ids) ** 0.75
    noise_words = rng.choice(
        len(freqs), (len(batch_starts), _NOISE_WORDS_PER_BATCH), p=freqs / freqs.sum()
    )

    for step, (start, noise) in enumerate(zip(batch_starts, noise_words)):
        # A pair belongs to the batch of its left word, so read one context window past the end of the batch.
        batch = slice(start, start + _POSITIONS_PER_BATCH + CONTEXT_WINDOW)
        words = word_ids[batch]
        sentences = sentence_ids[batch]
        centers = vectors[words]
        context_vectors = contexts[words]
        center_grad = np.zeros_like(centers)
        context_grad = np.zeros_like(context_vectors)
        n_pairs = np.zeros(len(words), np.float32)
        for distance in range(1, min(CONTEXT_WINDOW + 1, len(words))):
            count = min(_POSITIONS_PER_BATCH, len(words) - distance)
            left = slice(0, count)
            right = slice(distance, distance + count)
            weight = (sentences[left] == sentences[right]) * np.float32(
                1 - (distance - 1) / CONTEXT_WINDOW
            )
            for center, context in ((left, right), (right, left)):
                scores = (
                    np.einsum("ij,ij->i", centers[center], context_vectors[context])
                    + _PRIOR
                )
                pos_grad = (weight * _sigmoid(-scores))[:, None]
                center_grad[center] += pos_grad * context_vectors[context]
                context_grad[context] += pos_grad * centers[center]
                n_pairs[center] += weight

        neg_grad = (
            _sigmoid(centers @ contexts[noise].T + _PRIOR)
            * (n_pairs * (_NEGATIVES_PER_PAIR / len(noise)))[:, None]
        )
        lr = _LEARNING_RATE * (
            1 - progress[0] - (progress[1] - progress[0]) * step / len(batch_starts)
        )
        _apply_clipped_updates(
            vectors, words, lr * (center_grad - neg_grad @ contexts[noise])
        )
        _apply_clipped_updates(
            contexts,
            np.concatenate([words, noise]),
            lr * np.vstack([context_grad, -neg_grad.T @ centers]),
        )


def merge_shard_updates(
    updates: np.ndarray, word_ids: np.ndarray, weights: np.ndarray, rescale: bool
) -> np.ndarray:
    """Return the weighted mean of each word's per-shard updates. Inputs must be sorted by ascending word ID.

    When shards disagree, the mean is much smaller than the individual updates, which stalls training with many shards.
    ``rescale`` scales it toward their RMS norm, correcting at most the shrinkage expected from random directions.
    """
    group_starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
    means = np.add.reduceat(updates * weights[:, None], group_starts)
    if not rescale:
        return means
    mean_squared_norms = np.add.reduceat(
        squared_lengths(updates) * weights, group_starts
    )
    squared_scales = np.minimum(
        mean_squared_norms / np.maximum(squared_lengths(means), 1e-30),
        np.bincount(word_ids),
    )
    return means * np.sqrt(squared_scales)[:, None]
