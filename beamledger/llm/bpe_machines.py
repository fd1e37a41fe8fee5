"""State machines for byte-level BPE: a bytes-to-tokens transducer and an incremental UTF-8 decoder."""

from __future__ import annotations

import marshal
import math
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from beamledger.llm.batches import Ragged, utf8_bytes

Tokens = tuple[int, ...]

# A candidate tokenization of the bytes not yet emitted: complete tokens, plus a prefix of the next token.
TransducerState = tuple[Tokens, bytes]

# End-of-piece symbol, numbered after the 256 byte values. It flushes any pending tokens.
END = 256

_NUM_SYMBOLS = END + 1

# With fewer active pieces than this, vectorization costs more than it saves.
_MIN_LOCKSTEP_BATCH = 64

_MAX_RECENT_TRANSITIONS = 4_096
_MAX_RECENT_PAIRS = 8_192


class _TransitionTable:
    """Transition cache keyed by integer. Older entries live in sorted arrays, using a sixth of a dict's memory."""

    def __init__(self, compute_transition: Callable[[int], bytes]) -> None:
        self._work_out = compute_transition
        self.clear()

    def __len__(self) -> int:
        return len(self._keys) - 1 + len(self._recent)

    def clear(self) -> None:
        self._keys, self._packed = np.array([np.iinfo(np.int64).max]), pa.array([b""])
        self._recent: dict[int, bytes] = {}

    def one(self, key: int) -> bytes:
        index = self._keys.searchsorted(key)
        return (
            self._packed[index].as_py()
            if self._keys[index] == key
            else self._unsorted(key)
        )

    def many(self, keys: np.ndarray) -> pa.Array:
        if len(self._recent) >= _MAX_RECENT_TRANSITIONS:
            merged_keys = np.append(self._keys, list(self._recent))
            order = np.argsort(merged_keys, kind="stable")
            self._packed = pa.concat_arrays(
                [self._packed, pa.array(self._recent.values())]
            ).take(order)
            self._keys, self._recent = merged_keys[order], {}
        indices = self._keys.searchsorted(keys)
        missing = self._keys[indices] != keys
        replacements = pa.array(
            map(self._unsorted, keys[missing].tolist()), pa.binary()
        )
        return pc.replace_with_mask(self._packed.take(indices), missing, replacements)

    def _unsorted(self, key: int) -> bytes:
        return self._recent.get(key) or self._recent.setdefault(
            key, self._work_out(key)
        )


class MergeTransducer:
    """A lazily built deterministic transducer that applies BPE merges to turn bytes into tokens.

    A token sequence is the BPE encoding of its bytes if and only if every adjacent pair re-encodes to the same two
    tokens. This defines a nondeterministic transducer over token boundaries, and each deterministic state is the
    set of candidate tokenizations that are still viable. A token is emitted as soon as all candidates agree on it,
    so lookahead is bounded by the vocabulary regardless of input length, and each byte costs one table lookup.

    Ranks serve as both token ids and merge priorities. The tables are reset at ``max_moves`` cached transitions.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_moves: int = 340_000) -> None:
        self._ranks = ranks
        self._spellings = {rank: token for token, rank in ranks.items()}
        self._in_order = sorted(ranks)
        self._max_moves = max_moves
        # Each transition is packed as 32-bit integers: the target state followed by the emitted tokens.
        self._moves = _TransitionTable(self._work_out)
        self._states: list[bytes] = []
        self._numbers: dict[bytes, int] = {}
        self._stand_apart = lru_cache(_MAX_RECENT_PAIRS)(self._stand_apart)
        self._start_afresh()

    def encode_all(self, pieces: Ragged) -> Ragged:
        """Tokenize each row of bytes. Rows advance in lockstep, so a shared transition is looked up once."""
        rows, states, position = (
            np.arange(len(pieces)),
            np.zeros(len(pieces), np.int64),
            0,
        )
        sizes, row_ids, tokens = pieces.sizes, [], []
        while len(rows) >= _MIN_LOCKSTEP_BATCH:
            active = sizes[rows] > position
            symbols = np.full(len(rows), END)
            symbols[active] = pieces.values[pieces.offsets[rows[active]] + position]
            if len(self._moves) >= self._max_moves:
                states = np.array(self._start_afresh(*states))
            unique_keys, inverse = np.unique(
                states * _NUM_SYMBOLS + symbols, return_inverse=True
            )
            packed = utf8_bytes(self._moves.many(unique_keys))
            transitions = Ragged(packed.values.view(np.int32), packed.offsets // 4)
            output = Ragged.from_arrow(
                pc.list_slice(transitions.to_arrow(), 1).take(inverse)
            )
            next_states = transitions.values[transitions.offsets[inverse]].astype(
                np.int64
            )
            row_ids.append(np.repeat(rows, output.sizes))
            tokens.append(output.values)
            rows, states, position = rows[active], next_states[active], position + 1
        unfinished = [
            (self._states[state], pieces[row][position:].tobytes())
            for row, state in zip(rows, states)
        ]
        tails = [
            list(chain.from_iterable(self.stream(rest, self._number(packed_state))))
            for packed_state, rest in unfinished
        ]
        output = Ragged.from_arrow(pa.array(tails, pa.list_(pa.int32())))
        row_ids = np.concatenate([*row_ids, np.repeat(rows, output.sizes)])
        tokens = np.hstack([*tokens, output.values])
        return Ragged.from_sizes(
            tokens[np.argsort(row_ids, kind="stable")],
            np.bincount(row_ids, minlength=len(pieces)),
        )

    def stream(self, piece: Iterable[int], state: int = 0) -> Iterator[list[int]]:
        """Yield the tokens emitted after each byte of a piece, then those flushed at its end."""
        for symbol in chain(piece, [END]):
            if len(self._moves) >= self._max_moves:
                (state,) = self._start_afresh(state)
            state, *emitted = array("i", self._moves.one(state * _NUM_SYMBOLS + symbol))
            yield emitted

    def _work_out(self, key: int) -> bytes:
        """Compute the next state and emitted tokens for a (state, symbol) key."""
        state, byte = divmod(key, _NUM_SYMBOLS)
        candidates = marshal.loads(self._states[state])
        if byte == END:
            return array("i", [0, *candidates[-1][0]]).tobytes()
        extended = [(tokens, prefix + bytes([byte])) for tokens, prefix in candidates]
        viable = [
            candidate for candidate in extended if self._begins_token(candidate[1])
        ]
        tokens, last_token = next(
            candidate for candidate in viable if self._may_end(*candidate)
        )
        viable.append(((*tokens, self._ranks[last_token]), b""))
        num_emitted = 0
        for choices in zip(*(tokens for tokens, _ in viable)):
            if len(set(choices)) > 1:
                break
            num_emitted += 1
        next_state = self._number(
            _packed([(tokens[num_emitted:], prefix) for tokens, prefix in viable])
        )
        return array("i", [next_state, *viable[0][0][:num_emitted]]).tobytes()

    def _start_afresh(self, *active_states: int) -> list[int]:
        """Reset the tables to the initial and active states, and return the active states' new ids."""
        retained = [self._states[state] for state in active_states]
        for table in (self._moves, self._states, self._numbers):
            table.clear()
        self._number(_packed([((), b"")]))
        return list(map(self._number, retained))

    def _number(self, packed_state: bytes) -> int:
        state_id = self._numbers.setdefault(packed_state, len(self._states))
        if state_id == len(self._states):
            self._states.append(packed_state)
        return state_id

    def _begins_token(self, prefix: bytes) -> bool:
        return self._in_order[
            bisect_left(self._in_order, prefix, hi=len(self._in_order) - 1)
        ].startswith(prefix)

    def _may_end(self, tokens: Tokens, prefix: bytes) -> bool:
        """Return whether ``prefix`` is a complete token that can follow the previous token in a BPE encoding."""
        return prefix in self._ranks and self._stand_apart(
            *tokens[-1:], self._ranks[prefix]
        )

    def _stand_apart(self, *tokens: int) -> bool:
        token_bytes = [self._spellings[token] for token in tokens]
        return self._merged(b"".join(token_bytes)) == token_bytes

    def _merged(self, data: bytes) -> list[bytes]:
        parts = [bytes([byte]) for byte in data]
        while len(parts) > 1:
            ranks = [
                self._ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            if (min_rank := min(ranks)) == math.inf:
                break
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts


def _packed(candidates: list[TransducerState]) -> bytes:
    """Serialize a state to save memory. Marshal format 2 has no back references, so equal states give equal bytes."""
    return marshal.dumps(candidates, 2)


# Valid continuation byte ranges for each UTF-8 lead byte. The narrower ranges exclude overlong encodings,
# surrogates and code points above U+10FFFF.
_CONTINUATION_BYTES = range(0x80, 0xC0)
_CONTINUATIONS_BY_LEAD = {
    **{lead: (_CONTINUATION_BYTES,) for lead in range(0xC2, 0xE0)},
    **{lead: (_CONTINUATION_BYTES, _CONTINUATION_BYTES) for lead in range(0xE1, 0xF0)},
    **{
        lead: (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES)
        for lead in range(0xF1, 0xF4)
    },
    0xE0: (range(0xA0, 0xC0), _CONTINUATION_BYTES),
    0xED: (range(0x80, 0xA0), _CONTINUATION_BYTES),
    0xF0: (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    0xF4: (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
}


class IncrementalUtf8Decoder:
    """Decodes a UTF-8 byte stream, buffering an incomplete trailing character until the next chunk.

    Invalid bytes are replaced with U+FFFD. The decoded text does not depend on chunk boundaries.
    """

    def __init__(self) -> None:
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Consume a chunk of bytes and return the characters it completes."""
        data = self._held + data
        expected_ranges, num_pending = (), 0
        # A character is at most four bytes long, so the last three determine the state.
        for byte in data[-3:]:
            if expected_ranges and byte in expected_ranges[0]:
                expected_ranges = expected_ranges[1:]
                num_pending = num_pending + 1
            else:
                expected_ranges = _CONTINUATIONS_BY_LEAD.get(byte, ())
                num_pending = 1
        boundary = len(data) - num_pending if expected_ranges else len(data)
        self._held = data[boundary:]
        return data[:boundary].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer, returning U+FFFD if the stream ends mid-character."""
        pending, self._held = self._held, b""
        return pending.decode(errors="replace")
