"""Language-agnostic, document-level features for separating prose from low-quality text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from beamledger.llm.batches import (
    Ragged,
    dictionary_encode_parts,
    dictionary_encode_words,
    utf8_bytes,
)

# ASCII character classes. Each yields a feature based on its fraction of the text's bytes.
_CHARACTER_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_breaks": "\n",
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@\\^_`{|}~[]",
}

FEATURES = (
    *_CHARACTER_CLASSES,
    "log_words",
    "brevity",
    "log_word_length",
    "short_words",
    "repeated_words",
    "repeated_word_pairs",
    "repeated_lines",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text. Null texts are treated as empty."""
    text_bytes = utf8_bytes(texts)
    class_lookup = np.full(256, len(_CHARACTER_CLASSES), np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values()):
        class_lookup[list(characters.encode())] = class_id
    byte_classes = class_lookup[text_bytes.values]
    class_ratios = [
        _mean_per_row(byte_classes == class_id, text_bytes)
        for class_id in range(len(_CHARACTER_CLASSES))
    ]
    words, vocabulary = dictionary_encode_words(texts)
    word_lengths = pc.utf8_length(vocabulary).to_numpy()[words.values]
    next_word_ids = np.append(words.values[1:], 0).astype(np.int64)[: len(words.values)]
    next_word_ids[words.offsets[1:][words.sizes > 0] - 1] = len(vocabulary)
    bigrams = Ragged(next_word_ids << 32 | words.values, words.offsets)
    lines, _ = dictionary_encode_parts(pc.split_pattern(texts, "\n"))
    return np.column_stack(
        [
            *np.sqrt(class_ratios),
            np.log1p(words.sizes),
            1 / np.sqrt(1 + words.sizes),
            np.log1p(_mean_per_row(word_lengths, words)),
            _mean_per_row((word_lengths > 1) & (word_lengths < 4), words),
            *(
                (rows.sizes - rows.as_sets().sizes) / np.maximum(rows.sizes, 1)
                for rows in (words, bigrams, lines)
            ),
        ]
    )


def _mean_per_row(values: np.ndarray, rows: Ragged) -> np.ndarray:
    """Return the per-row mean of ``values``, using the offsets of ``rows``. Empty rows get 0."""
    means = np.zeros(len(rows))
    is_nonempty = rows.sizes > 0
    means[is_nonempty] = (
        np.add.reduceat(values, rows.offsets[:-1][is_nonempty], dtype=np.int32)
        / rows.sizes[is_nonempty]
    )
    return means
