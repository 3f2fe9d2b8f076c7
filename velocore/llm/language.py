"""Language identification by a small convolutional network over bytes.

A text is read in windows of a fixed number of bytes.  Filters of several widths
slide over a window, each keeps its strongest response, and a softmax turns the
responses into probabilities.  The text's probabilities are the mean over all of
its windows.  The network is trained in numpy on windows of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import as_strided
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocore.llm.common import chunks, whole_text

WINDOW = 256
#: Filters of each width in bytes, and the numbers that stand for a byte.
FILTERS = {2: 8, 3: 12, 4: 12, 5: 16}
CODE = 8
WIDEST = max(FILTERS)
#: Labelled documents of each language that training looks at, and windows of each.
DOCUMENTS, WINDOWS = 800, 3
UNKNOWN = "und"


def windows_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of all texts, the text that each belongs to, and its number of bytes."""
    sizes = np.array([len(t) for t in texts])
    each = -(-sizes // WINDOW)
    joined = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, each.tolist()))
    owner = np.repeat(np.arange(len(texts)), each)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(each) - each, each)
    return np.frombuffer(joined, np.uint8).reshape(-1, WINDOW), owner, np.minimum(WINDOW, sizes[owner] - place * WINDOW)


@dataclass
class Network:
    languages: list[str]
    codes: np.ndarray  # a row for each byte value
    filters: np.ndarray  # WIDEST * CODE by number of filters; narrow ones have zeros below
    out: np.ndarray  # number of filters + 1 by number of languages

    @classmethod
    def train(cls, windows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 600, batch: int = 64) -> Network:
        """Fit a network by Adam on windows (rows of bytes) and their languages' positions."""
        random = np.random.default_rng(0)
        n = sum(FILTERS.values())
        codes = random.normal(size=(256, CODE)).astype(np.float32)
        used = np.zeros((WIDEST, CODE, n), np.float32)
        at = 0
        for width, count in FILTERS.items():
            used[:width, :, at : at + count] = 1
            at += count
        used = used.reshape(-1, n)
        net = cls(languages, codes, used * random.normal(scale=0.15, size=used.shape).astype(np.float32), np.zeros((n + 1, len(languages)), np.float32))
        weights = [net.filters, net.out]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        by_language = [np.flatnonzero(labels == i) for i in range(len(languages))]
        for step in range(1, steps + 1):
            picked = random.integers(len(languages), size=batch)
            rows = np.array([random.choice(by_language[i]) for i in picked])
            patches = net._patches(windows[rows])
            responses = patches @ net.filters
            strongest = responses.argmax(axis=1)
            pooled = np.take_along_axis(responses, strongest[:, None], axis=1)[:, 0]
            active = np.c_[np.maximum(pooled, 0), np.ones(batch, np.float32)]
            error = net._softmax(active @ net.out)
            error[np.arange(batch), picked] -= 1
            error /= batch
            back = (error @ net.out[:-1].T) * (pooled > 0)
            hit = patches[np.arange(batch)[:, None], strongest]  # the patch each filter answered to
            gradients = [np.einsum("bf,bfk->kf", back, hit) * used, active.T @ error]
            for w, g, (mean, square) in zip(weights, gradients, moments):
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                w -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        return net

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """For each place in each window, the codes of the bytes under the widest filter."""
        coded = self.codes[windows]
        count, length = windows.shape[0], windows.shape[1] - WIDEST + 1
        a, b, c = coded.strides
        return as_strided(coded, (count, length, WIDEST * CODE), (a, b, c)).copy()

    @staticmethod
    def _softmax(x: np.ndarray) -> np.ndarray:
        x = np.exp(x - x.max(axis=1, keepdims=True))
        return x / x.sum(axis=1, keepdims=True)

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """A row per text and a column per language; texts must not be empty."""
        windows, owner, sizes = windows_of(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for i in range(0, len(windows), 64):
            pooled = (self._patches(windows[i : i + 64]) @ self.filters).max(axis=1)
            found = self._softmax(np.maximum(pooled, 0) @ self.out[:-1] + self.out[-1])
            np.add.at(total, owner[i : i + 64], found * sizes[i : i + 64, None])
        return total / total.sum(axis=1, keepdims=True)


def train_network(labelled: DataFrame) -> Network | None:
    """Fit a network to ``labelled`` (doc_id, text, lang); None if no row has a language and text.

    Training looks at windows from anywhere in up to ``DOCUMENTS`` documents of
    each language, chosen by a hash of their ids.
    """
    content = F.col("text").cast("binary")
    labelled = labelled.where("lang IS NOT NULL AND length(text) > 0").select(
        "doc_id", "lang", "text", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)).alias("draw")
    )
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # one row per language
    if not sizes:
        return None
    # Twice as many as needed pass the first choice, however many there are; the second is exact.
    few = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, int(min(1.0, 2 * DOCUMENTS / n) * (1 << 40)))))
    chosen = Window.partitionBy("lang").orderBy("draw", "doc_id")
    rows = (
        labelled.where(F.col("draw") < few[F.col("lang")])
        .withColumn("place", F.row_number().over(chosen))
        .where(F.col("place") <= DOCUMENTS)
        .withColumn("i", F.explode(F.array(*map(F.lit, range(WINDOWS)))))
        .withColumn("start", F.pmod(F.xxhash64("doc_id", "i"), F.greatest(F.lit(1), F.octet_length("text") - WINDOW + 1)).cast("int"))
        .select("lang", "draw", "i", F.substr(content, F.col("start") + 1, F.lit(WINDOW)).alias("window"))
        .toPandas()
        .sort_values(["lang", "draw", "i"])
    )
    languages = sorted(rows["lang"].unique())
    windows = windows_of([bytes(w) for w in rows["window"]])[0]
    return Network.train(windows, np.searchsorted(languages, rows["lang"]), languages)


def _predict(network: Network | None, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        texts = batch["text"].to_pylist()
        lettered = [i for i, t in enumerate(texts) if network and t and any(map(str.isalpha, t))]
        languages, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        if lettered:
            found = network.probabilities([texts[i].encode() for i in lettered])
            for i, best, score in zip(lettered, found.argmax(axis=1), found.max(axis=1)):
                languages[i], scores[i] = network.languages[best], min(1.0, float(score))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(languages, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])


def identify(docs: DataFrame, network: Network | None) -> DataFrame:
    """doc_id, lang_pred and score (the probability of lang_pred) for every row of ``docs`` (doc_id, text).

    A null text, one without any letter, and every text if there is no network
    are ``und`` with score 0.  Repeated rows get equal results; other columns are
    ignored.
    """

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(lambda batches: _predict(network, batches), "doc_id long, lang_pred string, score double")


def drop_unknown(docs: DataFrame, least: float = 0.4) -> DataFrame:
    """``docs`` (doc_id, text, lang) without texts in no known language.

    The network is trained on the labelled ones among them.  A document goes if
    its text has no letter or no language reaches a probability of ``least``;
    mixed and repetitive texts stay.  If there is nothing to train on, all stay.
    """
    network = train_network(docs)
    if network is None:
        return docs

    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in texts:
            batch = pa.RecordBatch.from_pydict({"doc_id": np.arange(len(series)), "text": pa.array(series, pa.string())})
            yield pd.Series([s for part in _predict(network, [batch]) for s in part["score"].to_pylist()])

    return docs.where(F.pandas_udf(judge, "double")("text") >= least)
