"""Plain answers to compare the corpus operators with; they look at every pair, place or rule."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def exact_groups(docs: dict[int, str | None]) -> dict[int, tuple]:
    """doc -> keep_id, group_size, kept, sha256."""
    groups: dict[str, list[int]] = {}
    for doc, text in docs.items():
        groups.setdefault(lower(text), []).append(doc)
    return {doc: (max(own), len(own), doc == max(own), hashlib.sha256(text.encode()).hexdigest())
            for text, own in groups.items() for doc in own}


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    if 0 < len(words) < width:
        return frozenset([tuple(words)])
    return frozenset(tuple(words[k:k + width]) for k in range(len(words) - width + 1))


def similar_groups(docs: dict[int, str | None], width: int, percent: int) -> dict[int, tuple]:
    """doc -> n_shingles, component_id."""
    sets = {doc: shingles(text, width) for doc, text in docs.items()}
    holders: dict[tuple, list[int]] = {}
    root = {doc: doc for doc in docs}

    def find(doc: int) -> int:
        while root[doc] != doc:
            doc = root[doc]
        return doc

    for doc in sorted(docs):
        shared: dict[int, int] = {}
        for one in sets[doc]:
            for other in holders.setdefault(one, []):
                shared[other] = shared.get(other, 0) + 1
            holders[one].append(doc)
        for other, both in shared.items():
            if 100 * both >= percent * (len(sets[doc]) + len(sets[other]) - both):
                a, b = sorted((find(doc), find(other)))
                root[b] = a
    return {doc: (len(sets[doc]), find(doc)) for doc in docs}


def contamination(docs: dict[int, str | None], items: dict[int, str | None], window: int = 10) -> dict[int, tuple]:
    """doc -> n_words, n_hit, sorted item ids as text."""
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    grams: dict[tuple, set[str]] = {}
    for item, text in items.items():
        own = words(text)
        span = min(len(own), window)
        for k in range(len(own) - span + 1 if own else 0):
            grams.setdefault(tuple(own[k:k + span]), set()).add(str(item))
    spans = {len(gram) for gram in grams}
    out = {}
    for doc, text in docs.items():
        own, hit, found = words(text), set(), set()
        for span in spans:
            for k in range(len(own) - span + 1):
                if (gram := tuple(own[k:k + span])) in grams:
                    hit.update(range(k, k + span))
                    found |= grams[gram]
        out[doc] = (len(own), len(hit), sorted(found))
    return out


def collocations(docs: list[tuple[str | None, str | None]], least: int, best: int) -> list[tuple]:
    """(lang, text) -> lang, rank, phrase, a, l, r, n, score."""
    counts: dict[str, Counter] = {}
    for lang, text in docs:
        own = counts.setdefault("und" if lang is None else lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[k:k + n]) for n in range(1, 5) for k in range(len(words) - n + 1))
    out = []
    for lang, own in counts.items():
        found = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in found.items():
            around = [b for q, b in found.items() if len(q) > len(p) and any(q[k:k + len(p)] == p for k in range(len(q)))]
            if all(100 * b < 80 * a for b in around):
                score, _, left, right = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        n = sum(a for p, a in own.items() if len(p) == 1)
        out += [(lang, k, p.decode(), -a, left, right, n, -score) for k, (score, a, p, left, right) in enumerate(sorted(rows)[:best], 1)]
    return sorted(out)


def source_divergence(docs: list[tuple[str | None, str | None, str | None]], best: int) -> list[tuple]:
    """(lang, source, text) -> lang, source, part, item, value, rank."""
    counts: dict[tuple[str, str], Counter] = {}
    holders: dict[str, Counter] = {}
    for lang, source, text in docs:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        counts.setdefault((lang or "", source or ""), Counter()).update(terms)
        holders.setdefault(lang or "", Counter()).update(set(terms))
    out = []
    for lang, held in holders.items():
        kept = [t for t, n in held.items() if n >= 3]
        groups = {source: own for (one, source), own in counts.items() if one == lang}
        groups[None] = sum(groups.values(), Counter())
        words = {source: sum(own[t] for t in kept) for source, own in groups.items()}
        share = {source: {t: 1 + 10 ** 9 * (own[t] + 1) // (words[source] + len(kept)) for t in kept} for source, own in groups.items()}
        price = lambda p, q: (p - q) ** 2 // q
        for source in groups.keys() - {None}:
            own = share[source]
            pairs = [(-sum(price(own[t], share[other][t]) for t in kept), other.encode()) for other in groups.keys() - {None, source}]
            terms = [(-price(own[t], share[None][t]), t.encode()) for t in kept if groups[source][t] and own[t] > share[None][t]]
            for part, rows in (("pair", sorted(pairs)), ("term", sorted(terms)[:best])):
                out += [(lang, source, part, item.decode(), -value, k) for k, (value, item) in enumerate(rows, 1)]
    return sorted(out)
