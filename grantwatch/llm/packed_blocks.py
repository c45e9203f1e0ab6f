"""Patched frame-of-reference coding of token ids.

Ids are cut into blocks of up to 1,024. A block stores its smallest id, then each
id's distance from it in as many bits as 90 % of the distances need. Larger
distances are exceptions: their places and values follow the block's header.

Block layout, little-endian: smallest id (4 bytes), number of ids (2), bits (1),
number of exceptions (2), exception places (2 each), exception distances (4 each),
packed distances.
"""

from __future__ import annotations

import struct

import numpy as np

BLOCK = 1024
FITTING_SHARE = 0.9
_HEADER = struct.Struct("<IHBH")


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Pack each row's numbers at ``width`` bits; whole-byte widths are plain arrays."""
    whole = 8 if width <= 8 else 16 if width <= 16 else 32
    data = np.ascontiguousarray(values.astype(f"<u{whole // 8}")).view(np.uint8)
    if width == whole:
        return data
    bits = np.unpackbits(data, axis=1, bitorder="little").reshape(*values.shape, whole)
    return np.packbits(bits[:, :, :width].reshape(len(values), -1), axis=1, bitorder="little")


def _unpack(data: np.ndarray, size: int, width: int) -> np.ndarray:
    whole = 8 if width <= 8 else 16 if width <= 16 else 32
    if width != whole:
        bits = np.zeros((size, whole), np.uint8)
        bits[:, :width] = np.unpackbits(data, count=size * width, bitorder="little").reshape(size, width)
        data = np.packbits(bits, bitorder="little")
    return data.view(f"<u{whole // 8}")[:size].astype(np.uint32)


def pack_documents(documents: list[np.ndarray]) -> list[tuple[bytes, list[int]]]:
    """Code the ids of each document; returns its blocks and the byte at which each one starts."""
    sizes = [min(BLOCK, len(ids) - at) for ids in documents for at in range(0, len(ids), BLOCK)]
    table = np.zeros((len(sizes), BLOCK), np.uint32)
    row = 0
    for ids in documents:
        for at in range(0, len(ids), BLOCK):
            part = ids[at:at + BLOCK]
            table[row, :len(part)] = part
            table[row, len(part):] = part.min()
            row += 1
    count = np.array(sizes, np.int64)
    lowest = table.min(axis=1, initial=np.iinfo(np.uint32).max)
    table -= lowest[:, None]
    fitting = BLOCK - count + np.ceil(count * FITTING_SHARE).astype(np.int64) - 1
    largest = np.empty(len(table), np.uint32)
    for place in np.unique(fitting).tolist():
        rows = fitting == place
        largest[rows] = np.partition(table[rows], place, axis=1)[:, place]
    widths = np.ceil(np.log2(largest + 1.0)).astype(int)
    outside = table >> np.minimum(widths, 31)[:, None].astype(np.uint32) > 0
    outside[widths >= 32] = False
    packed: list[bytes] = [b""] * len(sizes)
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        coded = _pack(np.where(outside[rows], 0, table[rows]), width)
        for at, line in zip(rows.tolist(), coded):
            places = np.flatnonzero(outside[at]).astype("<u2")
            packed[at] = b"".join((
                _HEADER.pack(lowest[at], sizes[at], width, len(places)), places.tobytes(),
                table[at, places].astype("<u4").tobytes(),
                line[:(sizes[at] * width + 7) // 8].tobytes()))
    result, row = [], 0
    for ids in documents:
        blocks = packed[row:row + -(-len(ids) // BLOCK)]
        row += len(blocks)
        result.append((b"".join(blocks), np.cumsum([0, *map(len, blocks)])[:-1].tolist()))
    return result


def unpack_block(blocks: bytes, start: int) -> np.ndarray:
    """Read the block that starts at a byte; any block can be read by itself."""
    lowest, size, width, exceptions = _HEADER.unpack_from(blocks, start)
    start += _HEADER.size
    places = np.frombuffer(blocks, "<u2", exceptions, start)
    values = np.frombuffer(blocks, "<u4", exceptions, start + 2 * exceptions)
    data = np.frombuffer(blocks, np.uint8, (size * width + 7) // 8, start + 6 * exceptions)
    ids = _unpack(data, size, width)
    ids[places] = values
    return ids + np.uint32(lowest)


def unpack_document(blocks: bytes, starts: list[int]) -> np.ndarray:
    """All ids of a document."""
    return np.concatenate([np.empty(0, np.uint32), *[unpack_block(blocks, at) for at in starts]])
