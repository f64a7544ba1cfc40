"""Static range asymmetric numeral system (rANS) codec for token id blocks (Duda, 2013; interleaving: Giesen, 2014).

Token ``i`` of a block belongs to lane ``i % n_lanes``. Each lane is a 64-bit coder, and all lanes share one stream of
32-bit words, so a *step* codes one token per lane in a few vectorized operations. A checkpoint records the stream
position and all lane states before a step. The chunks between checkpoints are decoded in parallel.

Decoding a block requires only the frequency table. Block layout (little-endian):

    "RANS" | CRC-32 of the rest | CRC-32 of the table | CRC-32 of the ids | token count | lane count | steps per chunk
    per checkpoint: stream position, then one state per lane (64 bits each)
    encoded stream

Each field on the first line is 32 bits wide.
"""

import struct
import zlib

import numpy as np

from plazaflow.errors import JobError

MAGIC = b"RANS"
SEAL, HEADER = "<4sI", "<5I"
SEAL_BYTES = struct.calcsize(SEAL)
HEADER_BYTES = struct.calcsize(HEADER)
# Frequencies sum to 2 ** PRECISION. Between steps, each state is in [STATE_LOWER_BOUND, STATE_LOWER_BOUND * 2 ** 32).
PRECISION = 20
STATE_LOWER_BOUND = 1 << 31
MAX_LANES = 512
STEPS_PER_CHUNK = 1_024


class CorruptBlockError(JobError):
    """Raised when a block does not match its checksums or the frequency table."""


def compute_crc32(values: np.ndarray) -> int:
    """Return the CRC-32 of ``values`` serialized as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(values, "<u4"))


def quantize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to integer frequencies that sum to ``2 ** PRECISION``. Every observed id gets at least 1."""
    is_observed = counts > 0
    remaining_slots = (1 << PRECISION) - int(is_observed.sum())
    if remaining_slots < 0:
        raise JobError(f"a frequency table holds at most {1 << PRECISION} ids")
    cumulative_slots = np.rint(
        np.cumsum(counts) / max(counts.sum(), 1) * remaining_slots
    ).astype(np.int64)
    return is_observed + np.diff(cumulative_slots, prepend=0)


class BlockCodec:
    """Encodes and decodes blocks using a fixed frequency table."""

    def __init__(self, frequencies: np.ndarray):
        self._frequencies = frequencies.astype(np.int64)
        self._starts = np.cumsum(self._frequencies) - self._frequencies
        self._slot_ids = np.repeat(
            np.arange(len(frequencies), dtype=np.min_scalar_type(len(frequencies))),
            frequencies,
        )
        self._table_crc = compute_crc32(frequencies)

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode ``ids`` as one block. The array must be non-empty, and every id must have a nonzero frequency."""
        n_lanes = min(MAX_LANES, -(-len(ids) // STEPS_PER_CHUNK))
        n_chunks = -(-len(ids) // (n_lanes * STEPS_PER_CHUNK))
        n_steps = -(-len(ids) // (n_lanes * n_chunks))
        padded_ids = np.full(n_chunks * n_steps * n_lanes, self._frequencies.argmax())
        padded_ids[: len(ids)] = ids
        padded_ids = padded_ids.reshape(n_chunks, n_steps, n_lanes)

        state = np.full(n_lanes, STATE_LOWER_BOUND)
        words = []
        n_written = 0
        checkpoints = np.empty((n_chunks, 1 + n_lanes), "<i8")
        for chunk in reversed(range(n_chunks)):
            frequencies = self._frequencies[padded_ids[chunk]]
            starts = self._starts[padded_ids[chunk]]
            if not frequencies.all():
                raise JobError("an id is missing from the frequency table")
            for frequency, start in zip(frequencies[::-1], starts[::-1], strict=True):
                renorm_lanes = np.flatnonzero(state >> (63 - PRECISION) >= frequency)
                words.append(state[renorm_lanes])
                n_written += len(renorm_lanes)
                state[renorm_lanes] >>= 32
                quotient, remainder = np.divmod(state, frequency)
                state = (quotient << PRECISION) + remainder + start
            checkpoints[chunk, 0], checkpoints[chunk, 1:] = n_written, state
        checkpoints[:, 0] = n_written - checkpoints[:, 0]

        header = struct.pack(
            HEADER, self._table_crc, compute_crc32(ids), len(ids), n_lanes, n_steps
        )
        body = (
            header
            + checkpoints.tobytes()
            + np.concatenate(words[::-1]).astype("<u4").tobytes()
        )
        return struct.pack(SEAL, MAGIC, zlib.crc32(body)) + body

    def decode(self, block: bytes) -> np.ndarray:
        """Decode a block into token ids, verifying the checksums of both the encoded bytes and the decoded ids."""
        body = memoryview(block)[SEAL_BYTES:]
        if len(body) < HEADER_BYTES or struct.unpack_from(SEAL, block) != (
            MAGIC,
            zlib.crc32(body),
        ):
            raise CorruptBlockError("a block's bytes do not match its checksum")
        table_crc, ids_crc, n_tokens, n_lanes, n_steps = struct.unpack_from(
            HEADER, body
        )
        if table_crc != self._table_crc:
            raise CorruptBlockError("a block was written with another frequency table")
        n_chunks = -(-n_tokens // (n_lanes * n_steps))
        checkpoints = np.frombuffer(
            body, "<i8", n_chunks * (1 + n_lanes), HEADER_BYTES
        ).reshape(n_chunks, -1)
        stream = np.frombuffer(body, "<u4", offset=HEADER_BYTES + checkpoints.nbytes)

        position = checkpoints[:, 0].copy()
        state = checkpoints[:, 1:].flatten()
        padded_ids = np.empty((n_steps, n_chunks * n_lanes), np.int32)
        lane_offsets = np.arange(n_chunks + 1) * n_lanes
        for step in range(n_steps):
            slot = state & ((1 << PRECISION) - 1)
            padded_ids[step] = step_ids = self._slot_ids[slot].astype(np.intp)
            state = (
                self._frequencies[step_ids] * (state >> PRECISION)
                + slot
                - self._starts[step_ids]
            )
            renorm_lanes = np.flatnonzero(state < STATE_LOWER_BOUND)
            renorm_offsets = renorm_lanes.searchsorted(lane_offsets)
            read_positions = (position - renorm_offsets[:-1])[
                renorm_lanes // n_lanes
            ] + np.arange(len(renorm_lanes))
            state[renorm_lanes] = (state[renorm_lanes] << 32) | stream[read_positions]
            position += renorm_offsets[1:] - renorm_offsets[:-1]

        ids = (
            padded_ids.reshape(n_steps, n_chunks, n_lanes)
            .swapaxes(0, 1)
            .reshape(-1)[:n_tokens]
        )
        if compute_crc32(ids) != ids_crc:
            raise CorruptBlockError("a block's ids do not match their checksum")
        return ids
