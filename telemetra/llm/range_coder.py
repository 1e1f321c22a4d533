"""Context-mixing range coder for token ids.

Ids are cut into blocks that are coded independently. Within a block three
predictions compete for the next id: the id that last followed the two ids
before it (order 2), the id that most often follows the one before it
(order 1), and how often each id occurs (order 0). The range coder codes which
of them is used, by how often that was so wherever the order-2 prediction had
been as reliable and the order-1 follower is as common. An id that neither
context predicts is then coded by its frequency among such ids. All these
frequencies and the order-1 followers are counted once over all ids coded
together and stored beside the blocks; what follows two ids is learnt within a
block, so it needs no others to be read.

Blocks share no state, so many blocks advance together, one id of each at a
time, as NumPy vectors.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

BLOCK_IDS = 2048
MAX_ID = (1 << 16) - 1

# Symbols: the order-2 id; the order-1 id; any id by its frequency.
ORDER_2, ORDER_1, PLAIN = range(3)
CONTEXTS = 16  # how common the order-1 follower is (0 to 3) times four, plus how reliable the order-2 one (0 to 3)
SCALE_BITS = 14  # symbols have shares of 2^14
SHARE_BITS = 18  # ids have shares of 2^18
SLOTS = 11  # bits of a block's table of order-2 followers

_WORD, _LOW_WORD = np.uint64(32), np.uint64((1 << 32) - 1)
_SCALE, _SHARE = np.uint64(SCALE_BITS), np.uint64(SHARE_BITS)

#: By kind (context times four, plus symbol), how reliable the order-2 follower is from then on, above 16 bits: one that was right gains a point, up to 3.
LEARNT = np.array([min(c % 4 + 1, 3) if s == ORDER_2 else 1 for c in range(CONTEXTS) for s in range(4)]) << 16


def frequencies(counts: np.ndarray, bits: int) -> np.ndarray:
    """Each count as a share of 2^bits along the last axis: at least 1 if it is not zero, all together at most 2^bits."""
    present = counts > 0
    room = (1 << bits) - np.count_nonzero(present, axis=-1, keepdims=True)
    return present + counts * room // np.maximum(counts.sum(axis=-1, keepdims=True), 1)


def starts_of(shares: np.ndarray) -> np.ndarray:
    """Where each share begins, along the last axis."""
    return np.cumsum(shares, axis=-1) - shares


def followers(ids: np.ndarray) -> np.ndarray:
    """For each id up to the largest its most frequent follower, and above 16 bits four times how common that is (0 to 3 quarters)."""
    wide = ids.astype(np.uint32)
    pairs = np.sort(wide[:-1] << 16 | wide[1:])
    first = np.flatnonzero(np.r_[len(pairs) > 0, pairs[1:] != pairs[:-1]])
    counts = np.diff(first, append=len(pairs))
    pairs = pairs[first].astype(np.int64)
    before, after = pairs >> 16, pairs & MAX_ID
    found = np.zeros(ids.max() + 1, np.int64)
    starts = np.flatnonzero(np.diff(before, prepend=-1))
    if len(starts):
        best = np.maximum.reduceat(counts << 16 | after, starts)
        quarters = np.minimum(4 * (best >> 16) // np.add.reduceat(counts, starts), 3)
        found[before[starts]] = quarters << 18 | best & MAX_ID
    return found


def slots(before: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The slot of two ids in a block's table of order-2 followers."""
    at = last * 40503
    at += before * 30011
    at >>= 4
    at &= (1 << SLOTS) - 1
    return at


def order_2_followers(table: np.ndarray) -> np.ndarray:
    """For each id of each row what :func:`decode` finds in its slot: the last follower, above 16 bits its reliability (0: none yet)."""
    width = table.shape[1]
    ids = np.zeros((len(table), width + 2), np.uint32)
    ids[:, 2:] = table
    # Sorted by slot, then place, an id stands beside the one that its slot held before.
    order = slots(ids[:, :width], ids[:, 1:-1])
    order *= width
    order += np.arange(width, dtype=np.uint32)
    order.sort(axis=1)
    slot = order // np.uint32(width)
    order -= slot * np.uint32(width)
    came = np.take_along_axis(table, order, axis=1)
    known = slot[:, 1:] == slot[:, :-1]
    right = np.zeros(table.shape, bool)
    right[:, 1:] = known & (came[:, 1:] == came[:, :-1])
    points = 1 + right.astype(np.uint32)
    points[:, 1:] += right[:, 1:] & right[:, :-1]
    found = np.zeros(table.shape, np.uint32)
    found[:, 1:] = (points[:, :-1] << 16 | came[:, :-1]) * known
    seen = np.empty_like(found)
    np.put_along_axis(seen, order, found, axis=1)
    return seen


@dataclass
class Coded:
    """Coded ids: per block its number of ids, of 32-bit words and the CRC-32 of its ids (as uint32).

    ``shares`` holds the frequencies of symbols and ids and all ids' followers, compressed.
    """

    counts: np.ndarray
    words: np.ndarray
    checks: np.ndarray
    payload: bytes
    shares: bytes


def _checks(table: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The CRC-32 of each row's first ids; ``table`` holds 32-bit ids."""
    return np.array([zlib.crc32(row[:n]) for row, n in zip(table, counts)], np.int64)


def encode(ids: np.ndarray, block: int = BLOCK_IDS) -> Coded:
    """Code an array of ids from 0 to 65,535; no ids give no blocks."""
    if len(ids) and (ids.min() < 0 or ids.max() > MAX_ID):
        raise ValueError("token ids must lie between 0 and 65535")
    if not len(ids):
        return Coded(*(np.zeros(0, np.int64) for _ in range(3)), b"", b"")
    width = min(block, len(ids))
    blocks = -(-len(ids) // width)
    table = np.zeros(blocks * width, "<u4")
    table[: len(ids)] = ids
    table = table.reshape(blocks, width)
    counts = np.full(blocks, width)
    counts[-1] = len(ids) - (blocks - 1) * width

    follows = followers(ids)
    kinds = np.empty((width, blocks), np.uint8)
    for first in range(0, blocks, 64):  # few at a time, to take little memory
        part = table[first : first + 64]
        seen_1, seen_2 = follows.take(np.pad(part, ((0, 0), (1, 0)))[:, :-1]), order_2_followers(part)
        missed_1, missed_2 = (seen_1 & MAX_ID) != part, (seen_2 & MAX_ID) != part
        kinds[:, first : first + 64] = (((seen_1 >> 16) + (seen_2 >> 16) << 2) + missed_2 + (missed_1 & missed_2)).T
    symbols = frequencies(np.bincount(kinds.ravel(), minlength=4 * CONTEXTS).reshape(-1, 4), SCALE_BITS)
    steps, plain = table.T.astype(np.int32, order="C"), (kinds & 3) == PLAIN
    shares = frequencies(np.bincount(steps[plain], minlength=len(follows)), SHARE_BITS)
    # A predicted id takes the whole range that is left to it, as the last entry does.
    steps[~plain] = len(shares)
    begins, widths = starts_of(symbols).ravel().astype(np.uint64), symbols.ravel().astype(np.uint64)
    starts, sizes = np.append(starts_of(shares), 0).astype(np.uint64), np.append(shares, 1 << SHARE_BITS).astype(np.uint64)

    low, span = np.zeros(blocks, np.uint64), np.full(blocks, (1 << 64) - 1, np.uint64)
    out, used = np.zeros((blocks, width + 2), np.uint64), np.zeros(blocks, np.int64)
    for kind, now in zip(kinds, steps):
        kind, now = kind.astype(np.int64), now.astype(np.int64)
        span >>= _SCALE
        shift = span * begins.take(kind)
        span *= widths.take(kind)
        span >>= _SHARE
        shift += span * starts.take(now)
        span *= sizes.take(now)
        low += shift
        carry = np.flatnonzero(low < shift)
        if len(carry):
            out[carry, used[carry] - 1] += 1
        full = np.flatnonzero(span <= _LOW_WORD)
        words = low[full]
        out[full, used[full]] = words >> _WORD
        used[full] += 1
        low[full] = words << _WORD
        span[full] <<= _WORD
    for word in (low >> _WORD, low & _LOW_WORD):
        out[np.arange(blocks), used] = word
        used += 1
    out = np.ascontiguousarray(out[:, : used.max()])
    for place in range(out.shape[1] - 1, 0, -1):  # carries ripple towards the first word
        out[:, place - 1] += out[:, place] >> _WORD
    inside = np.arange(out.shape[1]) < used[:, None]
    counted = np.concatenate([symbols.ravel(), shares, follows]).astype("<u4")
    return Coded(counts, used, _checks(table, counts), (out[inside] & _LOW_WORD).astype("<u4").tobytes(), zlib.compress(counted.tobytes()))


def decode(coded: Coded) -> np.ndarray:
    """The ids; raises ``ValueError`` if the frequencies are damaged or a block does not match its checksum."""
    blocks = len(coded.counts)
    if not blocks:
        return np.zeros(0, np.int64)
    width = int(coded.counts.max())
    words = np.zeros((blocks, int(coded.words.max()) + 2), np.uint64)
    words[np.arange(words.shape[1]) < coded.words[:, None]] = np.frombuffer(coded.payload, "<u4")
    try:
        counted = np.frombuffer(zlib.decompress(coded.shares), "<u4").astype(np.int64)
    except zlib.error as error:
        raise ValueError("the frequencies of token ids are damaged") from error
    symbols = counted[: 4 * CONTEXTS].reshape(-1, 4)
    shares, follows = counted[4 * CONTEXTS :].reshape(2, -1)
    begins, widths = starts_of(symbols).ravel().astype(np.uint64), symbols.ravel().astype(np.uint64)
    starts, sizes = starts_of(shares).astype(np.uint64), shares.astype(np.uint64)
    # Kind and id at each place of their ranges. Only damaged blocks lead to places without a share.
    places = np.arange(1 << SCALE_BITS)
    kind_at = np.concatenate([4 * c + np.minimum(np.searchsorted(np.cumsum(row), places, "right"), PLAIN) for c, row in enumerate(symbols)]).astype(np.uint8)
    id_at = np.zeros(1 << SHARE_BITS, np.uint16)
    id_at[: shares.sum()] = np.repeat(np.arange(len(shares)), shares)
    top, last = np.uint64((1 << SCALE_BITS) - 1), np.uint64((1 << SHARE_BITS) - 1)

    value, following = words[:, 0] << _WORD | words[:, 1], np.arange(blocks) * words.shape[1] + 2
    words = words.ravel()
    # What last followed two ids in each block, above 16 bits how reliable it is (1 to 3; 0: none yet).
    learnt, base = np.zeros(blocks << SLOTS, np.int32), np.arange(blocks) << SLOTS
    before, last_id = np.zeros(blocks, np.int64), np.zeros(blocks, np.int64)
    span = np.full(blocks, (1 << 64) - 1, np.uint64)
    table = np.zeros((width, blocks), "<u4")
    for step in range(width):
        at = slots(before, last_id)
        at += base
        seen_1, seen_2 = follows.take(last_id), learnt.take(at).astype(np.int64)
        context = (seen_1 >> 16) + (seen_2 >> 16)
        context <<= SCALE_BITS
        span >>= _SCALE
        context += np.minimum(value // span, top).view(np.int64)
        kind = kind_at.take(context).astype(np.int64)
        value -= span * begins.take(kind)
        span *= widths.take(kind)
        span >>= _SHARE
        symbol = kind & 3
        plain = np.flatnonzero(symbol == PLAIN)
        now = seen_1
        np.copyto(now, seen_2, where=symbol == ORDER_2)
        now &= MAX_ID
        part, rest = span[plain], value[plain]
        found = id_at.take(np.minimum(rest // part, last).view(np.int64)).astype(np.int64)
        now[plain] = found
        value[plain] = rest - part * starts.take(found)
        span <<= _SHARE
        span[plain] = part * sizes.take(found)
        table[step] = now
        full = np.flatnonzero(span <= _LOW_WORD)
        place = following[full]
        value[full] = value[full] << _WORD | words.take(place, mode="clip")
        following[full] = place + 1
        span[full] <<= _WORD
        learnt[at] = LEARNT.take(kind) | now
        before, last_id = last_id, now
    rows = np.ascontiguousarray(table.T)
    if not np.array_equal(_checks(rows, coded.counts), coded.checks):
        raise ValueError("a block of token ids does not match its checksum")
    return rows[np.arange(width) < coded.counts[:, None]]
