"""Allow and block rules for page addresses, matched all at once.

Rules are globs over ``host/path``.  All of them are packed into one row of bits,
a bit for each state "so many characters matched", spread over as many machine
words as needed.  A character of the address moves every rule on by one shift and
one mask; a ``*`` is a state that stays set.  Many addresses move together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """What to do with pages of ``host`` and its subdomains whose path begins with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def read_globs(file) -> list[str]:
    """The globs in ``file``, a path object: one a line, without blank lines and those that begin with ``#``."""
    lines = (line.strip() for line in file.read_text(encoding="utf-8").splitlines())
    return [line for line in lines if line and not line.startswith("#")]


#: Stands between host and path, so that a ``*`` for subdomains can't reach into the path; no UTF-8 text has this byte.
BORDER = b"\xff"


class GlobSet:
    """Shift-And automaton of several globs, in which ``*`` stands for any bytes."""

    def __init__(self, globs: Sequence[bytes]):
        # A glob has a state for "nothing matched" and one for each literal byte.
        states = sum(1 + len(g.replace(b"*", b"")) for g in globs)
        bits = lambda: np.zeros(-(-states // 64) * 64, dtype=bool)
        start, stay, steps = bits(), bits(), np.stack([bits()] * 256)
        self.accept = []
        state = 0
        for glob in globs:
            start[state] = True
            for byte in glob:
                if byte == ord("*"):
                    stay[state] = True
                else:
                    state += 1
                    steps[byte, state] = True
            self.accept.append((state // 64, np.uint64(state % 64)))
            state += 1
        pack = lambda x: np.packbits(x, axis=-1, bitorder="little").view("<u8")
        self.start, self.stay, self.steps = pack(start), pack(stay), pack(steps)

    def match(self, texts: Sequence[bytes]) -> np.ndarray:
        """A row per text and a column per glob: whether it matches the whole text."""
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        order = np.argsort(-sizes, kind="stable")
        sizes = sizes[order]
        begins = np.cumsum(np.r_[0, sizes])
        letters = np.frombuffer(b"".join(texts[i] for i in order), np.uint8)
        state = np.tile(self.start, (len(texts), 1))
        running = len(texts)
        for at in range(int(sizes[0]) if len(texts) else 0):
            while sizes[running - 1] <= at:  # the shortest texts, at the end, are over
                running -= 1
            now = state[:running]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            now &= self.stay
            now |= moved & self.steps[letters[begins[:running] + at]]
        found = np.empty((len(texts), len(self.accept)), dtype=bool)
        for column, (word, bit) in enumerate(self.accept):
            found[order, column] = state[:, word] >> bit & np.uint64(1)
        return found


def judge_urls(pages: DataFrame, rules: Sequence[Rule], spam: Sequence[str] | None = None) -> DataFrame:
    """page_id, host, path, rule and verdict for every row of ``pages`` (page_id, url).

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the
    end, with A-Z lower-cased; the path goes on up to ``?``, ``#`` or the end.
    Both are empty for a null url or one without ``://``.  The longest rule that
    fits decides, the first of equally long ones.  Without one, ``rule`` is null
    and the page is blocked if its address matches a glob of ``spam``, else allowed.
    Those in ``spam_urls.txt`` are used if none are given.
    """
    if spam is None:
        spam = read_globs(files("velocore.llm") / "spam_urls.txt")
    ranked = sorted(rules, key=lambda r: -len(r.name))
    if any("*" in r.name for r in ranked):
        raise ValueError("a rule's host and path are literal")
    literal = [r.host.encode() + BORDER + r.path.encode() + b"*" for r in ranked]
    # A host's own pages, those of its subdomains, and the spam globs.
    globs = GlobSet([*literal, *(b"*." + glob for glob in literal), *(glob.encode() for glob in spam)])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, paths = batch["host"].to_pylist(), batch["path"].to_pylist()
            found = globs.match([h.encode() + BORDER + p.encode() for h, p in zip(hosts, paths)])
            n = len(ranked)
            fits = found[:, :n] | found[:, n : 2 * n]
            first = np.where(fits.any(axis=1), fits.argmax(axis=1) if n else 0, n).tolist()
            blocked = found[:, 2 * n :].any(axis=1).tolist()
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns,
                    pa.array([ranked[i].name if i < n else None for i in first], pa.string()),
                    pa.array([ranked[i].verdict if i < n else "block" if b else "allow" for i, b in zip(first, blocked)]),
                ],
                names=["page_id", "host", "path", "rule", "verdict"],
            )

    address = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(address, r"^[^/?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.translate(host, upper, lower).alias("host"),
        F.regexp_extract(address, r"^[^/?#]*([^?#]*)", 1).alias("path"),
    ).mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string")
