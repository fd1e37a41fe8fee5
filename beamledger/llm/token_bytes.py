"""Encode texts with a byte-level tokenizer file into packed token ids that training data loaders can memory-map."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from beamledger.llm.batches import Ragged, slice_by_bytes, utf8_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# A token id is a little-endian unsigned 32-bit integer.
TOKEN_DTYPE = np.dtype("<u4")

_BATCH_BYTES = 4 * 1024 * 1024
_BATCH_WORDS = 1_000
_MAX_CACHE_BYTES = 16 * 1024 * 1024

# Lookup table of bytes that can start a whitespace character in UTF-8.
_MAYBE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def tokenize_documents(
    documents: DataFrame, path: str | None = None, eos_id: int = 0
) -> DataFrame:
    """Return ``doc_id`` and ``ids``, the token ids of the full ``text`` followed by ``eos_id``, at four bytes per id.

    ``path`` is a ``tokenizers`` JSON file and defaults to the byte-level tokenizer in TOKENIZER_DIR. The tokenizer adds
    no special tokens, and special token strings in a text are encoded as plain text. A null or empty text yields only
    ``eos_id``. There is no shuffle, each input row produces one output row, and other columns are dropped.
    """
    definition = Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = {"use_regex": True, **(config["pre_tokenizer"] or {})}
    required_options = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }
    has_unsupported_features = config["normalizer"] or not all(
        token["special"] for token in config["added_tokens"]
    )
    if has_unsupported_features or any(
        pre_tokenizer.get(name) != value for name, value in required_options.items()
    ):
        raise ValueError(
            "Only byte-level tokenizers without a normalizer, a prefix space or added words will do."
        )
    # Workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = WordEncoder(
                broadcast_state.value["definition"]
            )
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _BATCH_BYTES):
                ids = broadcast_state.value["encoder"].encode_all(
                    batch["text"][row_slice]
                )
                ids_with_eos = Ragged.from_sizes(
                    np.insert(ids.values, ids.offsets[1:], eos_id), ids.sizes + 1
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "ids": pack_token_ids(ids_with_eos),
                    }
                )

    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(string(text)) AS text"
    )
    return texts.mapInArrow(encode_batches, "doc_id long, ids binary")


def pack_token_ids(ids: Ragged) -> pa.Array:
    """Pack each row of token ids into a binary value."""
    offsets = (ids.offsets * TOKEN_DTYPE.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(ids.values.astype(TOKEN_DTYPE, copy=False)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(ids), buffers)


class WordEncoder:
    """Tokenizer wrapper with a size-limited cache that avoids re-encoding repeated words.

    Texts are split only where the byte-level split pattern always splits, regardless of context: before a space that
    is not followed by whitespace, and between an ASCII letter and a following ASCII non-letter.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        # The vocabulary represents each byte as one character.
        self._token_sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode_all(self, texts: pa.Array) -> Ragged:
        """Return one row of token ids per text."""
        words, text_starts = _words(utf8_bytes(texts))
        dict_encoded = words.dictionary_encode()
        # Look up cached words in the batch dictionary to avoid building a hash table of the whole cache per batch.
        batch_indices = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        cache_misses = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._ids = pa.concat_arrays([self._ids, self._encode(cache_misses).to_arrow()])
        batch_token_ids = self._ids.take(cache_indices)
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._words, self._ids = dict_encoded.dictionary, batch_token_ids
        ids = Ragged.from_arrow(batch_token_ids.take(dict_encoded.indices))
        return Ragged(ids.values, ids.offsets[text_starts])

    def _encode(self, words: pa.Array) -> Ragged:
        word_list, ids = words.to_pylist(), []
        for start in range(0, len(word_list), _BATCH_WORDS):
            batch = [word_list[start : start + _BATCH_WORDS]]
            ids += self._tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(ids, np.uint32)
        return Ragged(
            ids,
            np.searchsorted(
                np.cumsum(self._token_sizes[ids]), utf8_bytes(words).offsets, "right"
            ),
        )


def _words(texts: Ragged) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words and return it along with each text's offset into that array."""
    data = texts.values
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[texts.offsets] = True
    spaces = np.flatnonzero((data == ord(" ")) & ~is_word_start[1:])
    is_word_start[spaces[~_MAYBE_SPACE[data[spaces + 1]]]] = True
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_word_start[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    starts = np.flatnonzero(is_word_start)
    words = pa.Array.from_buffers(
        pa.large_string(),
        len(starts) - 1,
        [None, pa.py_buffer(starts), pa.py_buffer(data)],
    )
    return words, np.searchsorted(starts, texts.offsets)
