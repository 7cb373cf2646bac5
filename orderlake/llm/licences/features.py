"""Paragraph splitting and word n-gram feature extraction."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderlake.llm.linear import SparseRows
from orderlake.llm.words import (
    HashIndex,
    Words,
    is_ascii_alphanumeric,
    text_bytes,
    window_hashes,
    within_text_mask,
)

NGRAM_SIZES = (1, 2, 3)


def split_paragraphs(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly into paragraphs, and return the paragraphs with the index of each one's source text.

    Every line break ends a paragraph, except a mid-sentence wrap: one directly after an ASCII letter, digit or comma.
    """
    data, offsets = text_bytes(texts)
    newlines = np.flatnonzero(data == ord("\n"))
    prev_bytes = data[newlines - 1 - (data[newlines - 1] == ord("\r"))]
    bounds = np.union1d(
        offsets,
        newlines[~(is_ascii_alphanumeric(prev_bytes) | (prev_bytes == ord(",")))] + 1,
    )
    paragraphs = pa.Array.from_buffers(
        pa.large_string(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )
    return paragraphs, np.searchsorted(offsets, bounds[:-1], side="right") - 1


def code_point_spans(
    paragraphs: pa.Array, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop code point offsets of each paragraph within its source text."""
    lengths = pc.utf8_length(paragraphs).to_numpy()
    starts = np.cumsum(lengths) - lengths
    starts = starts - starts[np.searchsorted(text_indices, text_indices)]
    return starts, starts + lengths


def hash_ngrams(
    paragraphs: pa.Array, widths: tuple[int, ...] = NGRAM_SIZES
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and paragraph index of every lower-cased word n-gram."""
    words = Words.lower_case(pc.replace_substring(paragraphs, "icence", "icense"))
    hashes = words.hashes()
    paragraph_indices = words.owners()
    masks = [within_text_mask(paragraph_indices, width) for width in widths]
    return (
        np.concatenate(
            [window_hashes(hashes, width)[mask] for width, mask in zip(widths, masks)]
        ),
        np.concatenate([paragraph_indices[: len(mask)][mask] for mask in masks]),
    )


def vectorize_ngrams(paragraphs: pa.Array, vocabulary: HashIndex) -> SparseRows:
    """Encode paragraphs as binary features over the n-gram vocabulary, so surrounding text does not dilute a notice."""
    hashes, paragraph_indices = hash_ngrams(paragraphs)
    positions, feature_indices = vocabulary.find(hashes)
    return SparseRows.of(len(paragraphs), paragraph_indices[positions], feature_indices)
