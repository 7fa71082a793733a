"""Map documents onto a Hilbert curve so that documents with similar tokens get nearby keys."""

import numpy as np

from clickflow.llm.arrays import parent_indices

BUCKET_BITS = 10
KEY_BITS = 62

# Knuth's multiplicative hash constant for 32-bit integers.
BUCKET_MULTIPLIER = np.uint32(2654435761)

# Weights are quantized to multiples of 1 / WEIGHT_STEPS so that their sums are exact. This keeps a
# document's key independent of the batch it is computed in.
WEIGHT_STEPS = 16


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``coords``, given ``bits`` bits per coordinate.

    Uses the algorithm from Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = coords.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit) & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(coords), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((axis >> bit) & 1)
    # The interleaved bits are the Gray code of the index, so decode them.
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys


def project_documents(
    token_ids: np.ndarray, offsets: np.ndarray, dims: int, seed: int
) -> np.ndarray:
    """Project each document to a point in ``dims`` dimensions. Documents must be non-empty.

    Token IDs are feature-hashed into buckets, each weighted by the square root of its count. The
    L2-normalized vector is projected onto random directions with equal numbers of +1 and -1 entries.
    """
    n_docs = len(offsets) - 1
    n_buckets = 1 << BUCKET_BITS
    buckets = (token_ids * BUCKET_MULTIPLIER) >> np.uint32(32 - BUCKET_BITS)
    counts = np.bincount(
        parent_indices(offsets) * n_buckets + buckets, minlength=n_docs * n_buckets
    )
    vectors = np.sqrt(counts.reshape(n_docs, n_buckets))
    vectors *= WEIGHT_STEPS
    np.rint(vectors, out=vectors)
    signs = np.tile([1.0, -1.0], (dims, n_buckets // 2))
    directions = np.random.default_rng(seed).permuted(signs, axis=1)
    return (
        vectors
        @ directions.T
        / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    )


def compute_document_keys(
    token_ids: np.ndarray, offsets: np.ndarray, dims: int, seed: int
) -> np.ndarray:
    """Return the Hilbert key of each document."""
    bits = min(KEY_BITS // dims, 31)
    # Coordinates are roughly standard normal, so this logistic approximation of the normal CDF
    # makes them roughly uniform.
    uniform_coords = 1 / (
        1 + np.exp(-1.7 * project_documents(token_ids, offsets, dims, seed))
    )
    return hilbert_keys(np.rint(uniform_coords * ((1 << bits) - 1)), bits)
