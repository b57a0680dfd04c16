"""PartEnum signatures: similar sets of one size band share at least one signature.

Two sets of sizes s and t whose Jaccard similarity is at least p percent differ in at most
``(100 - p) * (s + t) / (100 + p)`` features.  Sizes are cut into bands so wide that similar
sets lie in the same or in neighbouring bands; each set is signed for its own band and the next.
For a band that allows k differences, the feature domain is hashed into groups of partitions.
Some group holds at most ``spare`` of the differences, so at least two of its ``spare + 2``
partitions agree, and one signature per pair of partitions finds the sets.  With ``spare`` 0 a
group is one partition.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

from tickloom.llm.shingles import mix


def bands(percent: int, largest: int = 1 << 40) -> np.ndarray:
    """The greatest size of each band; a set's similar partners are at most one band away."""
    tops = [0]
    while tops[-1] < largest:
        tops.append((tops[-1] + 1) * 100 // percent)
    return np.array(tops[1:])


def signatures(features: np.ndarray, sizes: np.ndarray, percent: int, tops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every signature of many sets, and the number of the set that each belongs to.

    ``features`` holds the sets' distinct feature hashes one set after the other, ``sizes`` how
    many each has.  Where no difference is allowed, only equal sets are similar and nothing is
    signed.
    """
    signs, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    own = np.searchsorted(tops, sizes)
    for band in (own, own + 1):
        allowed = np.where(sizes > 0, (100 - percent) * 2 * tops[band] // (100 + percent), 0)
        one, two = _sign(features, sizes, band, allowed)
        signs += one
        owners += two
    return np.concatenate(signs), np.concatenate(owners)


def _sign(features: np.ndarray, sizes: np.ndarray, band: np.ndarray, allowed: np.ndarray):
    spare = np.select([allowed <= 3, allowed <= 12, allowed <= 24], [allowed, 2, 1], 0)
    parts = np.where(spare > 0, spare + 2, 1)
    # Similar sets agree in more than ``over`` groups, so as many groups that have an empty
    # signature, which many sets would share, may go unsigned.
    over = np.select([allowed <= 12, allowed <= 24], [0, 1], 2 + allowed // 150)
    groups = np.where(allowed > 0, -(-(allowed + 1) // (spare + 1)) + over, 0)
    slots = groups * parts
    base = np.cumsum(slots) - slots
    owner = np.repeat(np.arange(len(sizes)), sizes)
    used = slots[owner] > 0
    owner = owner[used]
    spread = mix(features[used] + band.astype(np.uint64)[owner])
    low, high = spread & np.uint64(0xFFFFFFFF), spread >> np.uint64(32)
    slot = base[owner] + (high * slots.astype(np.uint64)[owner] >> np.uint64(32)).astype(np.int64)
    total = int(slots.sum())
    content = np.bincount(slot, low.astype(np.float64), total).astype(np.uint64)
    content = mix(content + mix(np.bincount(slot, high.astype(np.float64), total).astype(np.uint64)))
    filled = np.bincount(slot, minlength=total) > 0
    place = np.arange(total) - np.repeat(base, slots)
    content = mix(content + place.astype(np.uint64))
    signs, owners = [], []
    for kind in np.unique(parts[groups > 0]):
        sets = np.flatnonzero((parts == kind) & (groups > 0))
        inside = np.repeat((parts == kind) & (groups > 0), slots)
        value, full = content[inside].reshape(-1, kind), filled[inside].reshape(-1, kind)
        subsets = list(combinations(range(kind), 2)) or [(0,)]
        signed = np.stack([value[:, list(s)].sum(axis=1) + np.uint64(k) for k, s in enumerate(subsets)], axis=1)
        empty = np.stack([~full[:, list(s)].any(axis=1) for s in subsets], axis=1).any(axis=1)
        whose = np.repeat(sets, groups[sets])
        weak = np.bincount(whose, empty, len(sizes))
        kept = ~(empty & (weak <= over)[whose])
        signs.append(mix(signed + band.astype(np.uint64)[whose][:, None])[kept].ravel())
        owners.append(np.repeat(whose[kept], len(subsets)))
    return signs, owners
