"""Plain single-machine versions of the corpus operators, to compare results with."""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np
import xxhash
from tokenizers import Tokenizer


def token_ids(path: str, texts: list[str | None], end_id: int) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_file(path)
    encoded = tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [np.array([*e.ids, end_id], dtype="<u4") for e in encoded]


def crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def clear_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end of assignments, access keys and hexadecimal strings that are long enough, in order."""
    assigned = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    kinds = [("assign", assigned, re.I | re.A, 2, 12), ("access", r"AKIA[A-Z0-9]+", 0, 0, 18), ("hex", r"[0-9a-f]+", 0, 0, 16)]
    found = [
        (m.start(), place, kind, m.end())
        for place, (kind, pattern, flags, group, least) in enumerate(kinds)
        for m in re.finditer(pattern, text or "", flags)
        if len(m[group]) >= least
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def source_targets(sizes: dict[str | None, int], weights: list[float], share: float, most: float) -> dict[str | None, float]:
    """Words that each source should supply: by weight, with what is above ``most`` times its size left to the others."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, targets, below = share * sum(sizes.values()), {}, set(order)
    while below:
        portion = {s: left * weight[s] / sum(weight[o] for o in below) for s in below}
        full = {s for s in below if portion[s] > most * sizes[s]}
        if not full:
            return targets | portion
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)
        below -= full
    return targets


def simhash(text: str | None) -> int:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(points: list[tuple[int, int]], bits: int = 2) -> dict[int, int]:
    """Smallest id reachable over fingerprints at most ``bits`` apart, for each (id, fingerprint)."""
    ids = np.array([p[0] for p in points])
    prints = np.array([p[1] for p in points], dtype=np.uint64)
    label = np.arange(len(points))

    def root(i: int) -> int:
        while label[i] != i:
            i = label[i]
        return i

    for i in range(len(points)):
        for j in np.flatnonzero(np.bitwise_count(prints[: i + 1] ^ prints[i]) <= bits):
            a, b = sorted((root(i), root(int(j))), key=lambda k: ids[k])
            label[b] = a
    return {int(ids[i]): int(ids[root(i)]) for i in range(len(points))}


def repeats(texts: list[tuple[int, bytes]], length: int = 100) -> dict[int, tuple[int, int, int, str]]:
    """n_bytes, n_removed, n_spans and the digest of the rest for texts in corpus order."""
    seen: set[bytes] = set()
    out = {}
    for doc_id, text in texts:
        hit = np.zeros(len(text) + 1, dtype=bool)
        for i in range(len(text) - length + 1):
            part = text[i : i + length]
            if part in seen:
                hit[i : i + length] = True
            seen.add(part)
        spans = int((hit[1:] < hit[:-1]).sum())
        rest = bytes(b for b, h in zip(text, hit) if not h)
        out[doc_id] = (len(text), int(hit.sum()), spans, hashlib.sha256(rest).hexdigest())
    return out
