"""Byte-level BPE encoding and decoding of whole texts with a given vocabulary."""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline

from beamledger.llm.batches import (
    Ragged,
    slice_by_bytes,
    limit_arrow_batches,
    utf8_bytes,
)
from beamledger.llm.bpe_machines import MergeTransducer, IncrementalUtf8Decoder
from beamledger.llm.text_pieces import pretokenize

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

_BYTES_PER_BATCH = 512 * 1024
_PIECES_PER_BATCH = 65_536
_TOKENS_PER_CHUNK = 4_096


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a file with a base64 token and its rank per line; defaults to the multilingual one in TOKENIZER_DIR."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY), "rb"
    ) as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }


class ByteBpe:
    """Column functions for BPE encoding and decoding with one vocabulary, piece by piece and without special tokens.

    They run per row with no shuffle, so duplicate rows, extra columns and empty tables need no special handling.
    Runtime is linear in text length, even for a single very long word. Merges of equal rank apply leftmost first.
    """

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        limit_arrow_batches(spark)
        # Workers reuse broadcast values across tasks, so the encoder and decoder cached in this dict are reused too.
        self._shared = spark.sparkContext.broadcast({"ranks": dict(ranks)})

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids. Null or empty text gives an empty array."""

        @arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return self._kept(TextEncoder).encode_all(texts).to_arrow()

        return encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids. A null array gives empty text; null or unknown ids and invalid UTF-8 give U+FFFD."""

        @arrow_udf("string")
        def decode(rows: pa.Array) -> pa.Array:
            ids = Ragged.from_sizes(
                rows.flatten().fill_null(-1).to_numpy(),
                rows.value_lengths().fill_null(0),
            )
            return self._kept(TokenDecoder).decode_all(ids)

        return decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in a single UDF call, producing ``ids``, ``ids_sha256`` and ``decoded`` columns.

        ``ids_sha256`` is the hex digest of the ids serialized as little-endian unsigned 32-bit integers.
        """

        @arrow_udf("ids array<int>, ids_sha256 string, decoded string")
        def round_trip(texts: pa.Array) -> pa.Array:
            ids = self._kept(TextEncoder).encode_all(texts)
            digests = [
                hashlib.sha256(ids[row].astype("<u4")).hexdigest()
                for row in range(len(ids))
            ]
            fields = [
                ids.to_arrow(),
                pa.array(digests, pa.string()),
                self._kept(TokenDecoder).decode_all(ids),
            ]
            return pa.StructArray.from_arrays(fields, ["ids", "ids_sha256", "decoded"])

        return inline(array(round_trip(text)))

    def _kept(self, codec_cls: type) -> TextEncoder | TokenDecoder:
        # Release unused Arrow buffers from the previous batch to leave worker memory for the encoder and decoder.
        pa.default_memory_pool().release_unused()
        cache = self._shared.value
        if codec_cls.__name__ not in cache:
            cache[codec_cls.__name__] = codec_cls(cache["ranks"])
        return cache[codec_cls.__name__]


class TextEncoder:
    """Pre-tokenizes texts and encodes each piece by exact vocabulary match, falling back to the transducer's output."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._transducer = MergeTransducer(ranks)
        self._tokens = pa.array(ranks, pa.large_binary())
        self._ids = pa.array([[rank] for rank in ranks.values()], pa.list_(pa.int32()))

    def encode_all(self, texts: pa.Array) -> Ragged:
        """Encode each text as a row of ids, in small batches because pre-tokenization needs 30x the text's memory."""
        encoded = [
            self._encode(texts[batch]).to_arrow()
            for batch in slice_by_bytes(texts, _BYTES_PER_BATCH)
        ]
        return Ragged.from_arrow(pa.chunked_array(encoded, pa.list_(pa.int32())))

    def _encode(self, texts: pa.Array) -> Ragged:
        """Encode a batch of texts, deduplicating pieces so that each is encoded only once."""
        pieces, text_starts = pretokenize(texts)
        dict_array = pieces.dictionary_encode()
        merged_ids = [
            self._transducer.encode_all(
                utf8_bytes(dict_array.dictionary[start : start + _PIECES_PER_BATCH])
            ).to_arrow()
            for start in range(0, len(dict_array.dictionary) + 1, _PIECES_PER_BATCH)
        ]
        exact_ids = self._ids.take(pc.index_in(dict_array.dictionary, self._tokens))
        ids = Ragged.from_arrow(
            pc.coalesce(exact_ids, pa.concat_arrays(merged_ids)).take(
                dict_array.indices
            )
        )
        return Ragged(ids.values, ids.offsets[text_starts])


class TokenDecoder:
    """Decodes token ids to text."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._unknown = max(ranks.values()) + 1
        token_bytes = ["\N{REPLACEMENT CHARACTER}".encode()] * (self._unknown + 1)
        for token, rank in ranks.items():
            token_bytes[rank] = token
        self._spellings = pa.array(token_bytes, pa.large_binary())

    def stream(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Yield the text for each chunk of ids. A character split across chunks is emitted once complete."""
        utf8_decoder = IncrementalUtf8Decoder()
        for ids in chunks:
            lookup_ids = np.where(
                (ids >= 0) & (ids < self._unknown), ids, self._unknown
            )
            yield utf8_decoder.feed(
                utf8_bytes(self._spellings.take(lookup_ids)).values.tobytes()
            )
        yield utf8_decoder.finish()

    def decode(self, ids: np.ndarray) -> str:
        """Decode a single row of ids to a string."""
        return "".join(
            self.stream(
                ids[i : i + _TOKENS_PER_CHUNK]
                for i in range(0, len(ids), _TOKENS_PER_CHUNK)
            )
        )

    def decode_all(self, ids: Ragged) -> pa.Array:
        """Decode each row of ids to a string."""
        return pa.array([self.decode(ids[row]) for row in range(len(ids))], pa.string())
