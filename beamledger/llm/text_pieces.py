"""Pre-tokenization: split texts into the pieces that byte-level BPE encodes independently."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from beamledger.functions.text import WHITE_SPACE
from beamledger.llm.batches import utf8_bytes

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_LETTER, _NUMBER, _WHITE = 1, 2, 3


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all ``SPLIT_PATTERN`` matches as a flat binary array, along with each text's offset into that array.

    The pattern depends only on the classes of adjacent characters, so splitting is vectorized over the whole batch.
    """
    data = utf8_bytes(texts)
    char_offsets = np.append(
        np.flatnonzero(data.values & 0xC0 != 0x80), len(data.values)
    )
    lead_bytes = data.values[char_offsets[:-1]]
    classes = _classify_characters(pa.array(map(chr, range(256))))[lead_bytes]
    multibyte = np.flatnonzero(lead_bytes >= 0x80)
    classes[multibyte] = _classify_characters(
        _array_from_offsets(pa.large_string(), data.values, char_offsets).take(
            multibyte
        )
    )
    text_starts = np.searchsorted(char_offsets, data.offsets)
    is_text_start = np.zeros(len(char_offsets), bool)
    is_text_start[text_starts] = True

    is_piece_start = is_text_start.copy()
    is_piece_start[1:-1] |= classes[1:] != classes[:-1]
    # Split off the last whitespace character before a word, and attach it to the word if it is a plain space.
    before_word = np.flatnonzero(
        (classes[:-1] == _WHITE) & (classes[1:] != _WHITE) & ~is_text_start[1:-1]
    )
    is_piece_start[before_word] = True
    is_piece_start[before_word + 1] = lead_bytes[before_word] != ord(" ")
    apostrophes = np.flatnonzero(is_piece_start[:-1] & (lead_bytes == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for shift, letter in enumerate(contraction, 1):
            matches = matches[~is_text_start[matches + shift]]
            matches = matches[lead_bytes[matches + shift] == letter]
        is_piece_start[matches + 1], is_piece_start[matches + 1 + len(contraction)] = (
            False,
            True,
        )

    starts = np.flatnonzero(is_piece_start)
    return _array_from_offsets(
        pa.large_binary(), data.values, char_offsets[starts]
    ), np.searchsorted(starts, text_starts)


def _classify_characters(characters: pa.Array) -> np.ndarray:
    is_whitespace = pc.is_in(characters, pa.array(list(WHITE_SPACE), characters.type))
    masks = [
        np.asarray(mask)
        for mask in (
            pc.utf8_is_alpha(characters),
            pc.utf8_is_numeric(characters),
            is_whitespace,
        )
    ]
    return np.select(masks, [_LETTER, _NUMBER, _WHITE]).astype(np.uint8)


def _array_from_offsets(
    data_type: pa.DataType, data: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
