"""Keccak-256 for hashing the few event signatures in a manifest. ``hashlib.sha3_256`` uses different padding."""

from functools import reduce
from operator import xor

_RATE_BYTES = 136
_LANE_MASK = 2**64 - 1


def keccak256(message: bytes) -> bytes:
    """Return the Keccak-256 digest of ``message``, as used by Ethereum."""
    padded = bytearray(message + b"\x01" + bytes(-(len(message) + 1) % _RATE_BYTES))
    padded[-1] |= 0x80
    lanes = [0] * 25
    for start in range(0, len(padded), _RATE_BYTES):
        for lane_index, offset in enumerate(range(start, start + _RATE_BYTES, 8)):
            lanes[lane_index] ^= int.from_bytes(padded[offset : offset + 8], "little")
        lanes = _permute(lanes)
    return b"".join(lane.to_bytes(8, "little") for lane in lanes[:4])


def _rotate(lane: int, bits: int) -> int:
    return (lane << bits % 64 | lane >> -bits % 64) & _LANE_MASK


def _permute(lanes: list[int]) -> list[int]:
    """Apply Keccak-f[1600] (FIPS 202), with lane (x, y) at index x + 5y and all constants computed on the fly."""
    lfsr = 1
    for _ in range(24):
        parity = [reduce(xor, lanes[x::5]) for x in range(5)]
        lanes = [
            lane ^ parity[(i - 1) % 5] ^ _rotate(parity[(i + 1) % 5], 1)
            for i, lane in enumerate(lanes)
        ]

        permuted, x, y = list(lanes), 1, 0
        for step in range(1, 25):
            lane, x, y = lanes[x + 5 * y], y, (2 * x + 3 * y) % 5
            permuted[x + 5 * y] = _rotate(lane, step * (step + 1) // 2)

        rows = [permuted[start : start + 5] for start in range(0, 25, 5)]
        lanes = [
            row[x] ^ (~row[(x + 1) % 5] & row[(x + 2) % 5])
            for row in rows
            for x in range(5)
        ]

        for bit in range(7):
            lanes[0] ^= (lfsr & 1) << (2**bit - 1)
            lfsr = (lfsr << 1) ^ (0x171 if lfsr & 0x80 else 0)
    return lanes
