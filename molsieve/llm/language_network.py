"""Language identification by a small bidirectional gated recurrent network over bytes, in numpy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from molsieve.llm.word_hashes import release_memory, row_blocks, text_bytes
from molsieve.session import ship_package

UNDETERMINED = "und"
UNITS = 8
# A text is read in stretches of this many bytes, each from a fresh state in both directions.
STRETCH = 64
BLOCK_BYTES = 1 << 20
# The training sample: documents per language, and stretches taken from each.
DOCUMENTS_PER_LANGUAGE = 400
STRETCHES_PER_DOCUMENT = 4
STEPS = 400
BATCH = 256


def _folded() -> np.ndarray:
    """Bytes with A-Z read as a-z and all characters of ASCII other than letters as a blank."""
    out = np.arange(256, dtype=np.uint8)
    out[:128] = 0x20
    out[0x61:0x7B] = np.arange(0x61, 0x7B)
    out[0x41:0x5B] = np.arange(0x61, 0x7B)
    return out


_FOLDED = _folded()


class LanguageNetwork:
    """Gated recurrent units in both directions, and a linear layer that labels every position.

    All arrays put the sequences last: states are (units, sequences). For a unit
    h with update gate z, reset gate r and candidate c:
    ``z, r = sigmoid(x + U h)``, ``c = tanh(x + V (r h))``, ``h' = h + z (c - h)``.
    """

    def __init__(self, languages: list[str], units: int = UNITS, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.languages, self.units = languages, units
        self.weights = {"W": rng.normal(0, 0.1, (len(languages), 2 * units)), "c": np.zeros((len(languages), 1))}
        for d in "fb":
            self.weights |= {f"X{d}": rng.normal(0, 0.5, (3 * units, 256)), f"U{d}": rng.normal(0, 0.3, (2 * units, units)),
                             f"V{d}": rng.normal(0, 0.3, (units, units))}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _states(self, steps: np.ndarray, d: str, keep: list | None = None) -> np.ndarray:
        """States of one direction, (time, units, sequences), for folded bytes (time, sequences)."""
        n, u = self.units, steps.shape[1]
        inputs, gates, inner = self.weights[f"X{d}"], self.weights[f"U{d}"], self.weights[f"V{d}"]
        # sigmoid(a) = (1 + tanh(a / 2)) / 2, with the halving moved into the weights
        scale = np.array([0.5] * (2 * n) + [1.0] * n, dtype=np.float32)[:, None]
        inputs, gates = inputs * scale, gates * np.float32(0.5)
        h = np.zeros((n, u), dtype=np.float32)
        out = np.empty((len(steps), n, u), dtype=np.float32)
        order = range(len(steps)) if d == "f" else range(len(steps) - 1, -1, -1)
        steps, x = steps.astype(np.intp), np.empty((3 * n, u), dtype=inputs.dtype)
        for t in order:
            np.take(inputs, steps[t], axis=1, out=x, mode="clip")
            g = gates @ h
            g += x[:2 * n]
            np.tanh(g, out=g)
            g += 1
            g *= np.float32(0.5)
            c = inner @ (g[n:] * h)
            c += x[2 * n:]
            np.tanh(c, out=c)
            if keep is not None:
                keep.append((t, h, g, c))
            h = h + g[:n] * (c - h)
            out[t] = h
        return out

    def label(self, steps: np.ndarray) -> np.ndarray:
        """Probabilities of the languages at every position, (time, languages, sequences)."""
        both = np.concatenate([self._states(steps, "f"), self._states(steps, "b")], axis=1)
        scores = self.weights["W"] @ both
        scores += self.weights["c"]
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def gradients(self, steps: np.ndarray, target: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy over positions and its gradients, by backpropagation through time."""
        n, length, size = self.units, *steps.shape
        grads = {k: np.zeros_like(v) for k, v in self.weights.items()}
        kept = {d: [] for d in "fb"}
        both = np.concatenate([self._states(steps, d, kept[d]) for d in "fb"], axis=1)
        scores = self.weights["W"] @ both + self.weights["c"]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        scores /= scores.sum(axis=1, keepdims=True)
        loss = -np.log(scores[:, target, np.arange(size)] + 1e-9).mean()
        scores[:, target, np.arange(size)] -= 1
        scores /= length * size
        grads["W"] = np.einsum("tks,tus->ku", scores, both, optimize=True)
        grads["c"] = scores.sum(axis=(0, 2))[:, None]
        above = self.weights["W"].T @ scores
        one_hot = np.eye(256, dtype=np.float32)
        for k, d in enumerate("fb"):
            gates, inner = self.weights[f"U{d}"], self.weights[f"V{d}"]
            back = np.zeros((n, size), dtype=np.float32)
            for t, h, g, c in reversed(kept[d]):
                back = back + above[t, k * n:(k + 1) * n]
                z, r = g[:n], g[n:]
                into_c = back * z * (1 - c * c)
                into_rh = inner.T @ into_c
                into_g = np.concatenate([back * (c - h) * z * (1 - z), into_rh * h * r * (1 - r)])
                grads[f"V{d}"] += into_c @ (r * h).T
                grads[f"U{d}"] += into_g @ h.T
                grads[f"X{d}"] += np.concatenate([into_g, into_c]) @ one_hot.take(steps[t], axis=0)
                back = back * (1 - z) + into_rh * r + gates.T @ into_g
        return float(loss), grads

    def train(self, stretches: np.ndarray, target: np.ndarray, steps: int = STEPS, rate: float = 0.02, seed: int = 5) -> float:
        """Fit to folded stretches (sequences, time) and their language numbers by Adam; returns the last loss."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        loss = 0.0
        by_language = [np.flatnonzero(target == k) for k in range(len(self.languages))]
        for step in range(1, steps + 1):
            own = rng.integers(0, len(by_language), BATCH)
            chosen = np.array([by_language[k][rng.integers(len(by_language[k]))] for k in own])
            loss, grads = self.gradients(np.ascontiguousarray(stretches[chosen].T), target[chosen])
            now = rate * (1 - step / (steps + 1))
            for k, g in grads.items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                self.weights[k] = (self.weights[k] - now * (first[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
        return loss

    def pooled(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean probabilities of each text over the positions of its letters, (texts, languages)."""
        folded = _FOLDED[data]
        sizes = np.diff(offsets)
        counts = -(-sizes // STRETCH)
        owner = np.repeat(np.arange(len(sizes)), counts)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        start = offsets[:-1][owner] + place * STRETCH
        left = np.minimum(offsets[1:][owner] - start, STRETCH)
        padded = np.concatenate([folded, np.full(STRETCH, 0x20, np.uint8)])
        steps = padded[start + np.arange(STRETCH)[:, None]]
        steps[np.arange(STRETCH)[:, None] >= left] = 0x20
        totals = np.zeros((len(sizes), len(self.languages)))
        weight = np.zeros(len(sizes))
        for a in range(0, len(owner), 2048):
            part = np.ascontiguousarray(steps[:, a:a + 2048])
            letters = (part != 0x20).astype(np.float32)
            found = np.einsum("tks,ts->sk", self.label(part), letters)
            np.add.at(totals, owner[a:a + 2048], found)
            np.add.at(weight, owner[a:a + 2048], letters.sum(axis=0))
        return totals / np.maximum(weight, 1)[:, None]


def train_network(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                  documents_per_language: int = DOCUMENTS_PER_LANGUAGE, steps: int = STEPS) -> LanguageNetwork | None:
    """Fit a network to a bounded sample of labelled documents; None if there is none.

    The sample holds up to ``documents_per_language`` documents of each language
    in the order of a hash of their ids, and four stretches of 64 characters
    from each, spread over the text. Only this sample reaches the driver.
    """
    size = F.length(text_col)
    parts = F.array(*[F.substring(F.col(text_col), 1 + (F.greatest(size - STRETCH, F.lit(0)) * k / STRETCHES_PER_DOCUMENT)
                                  .cast("int"), F.lit(STRETCH)) for k in range(STRETCHES_PER_DOCUMENT)])
    turn = F.row_number().over(W.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    sample = (labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
              .select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"), parts.alias("parts"))
              .withColumn("turn", turn).filter(F.col("turn") <= documents_per_language)
              .select("lang", "parts").orderBy("lang", "turn").collect())
    if not sample:
        return None
    languages = sorted({row.lang for row in sample})
    stretches, target = [], []
    for row in sample:
        for part in row.parts:
            encoded = part.encode("utf-8")[:STRETCH].ljust(STRETCH)
            stretches.append(_FOLDED[np.frombuffer(encoded, dtype=np.uint8)])
            target.append(languages.index(row.lang))
    network = LanguageNetwork(languages)
    network.train(np.stack(stretches), np.array(target), steps)
    return network


def _predicted(batches: Iterator[pa.RecordBatch], network: LanguageNetwork) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column("_text"))
        lettered = batch.column("_lettered").to_numpy(zero_copy_only=False)
        kept = batch.drop_columns(["_text", "_lettered"])
        for i, j in row_blocks(offsets, BLOCK_BYTES):
            shares = network.pooled(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
            best = shares.argmax(axis=1)
            known = lettered[i:j].astype(bool) & (shares.max(axis=1) > 0)
            names = np.where(known, np.array(network.languages, dtype=object)[best], UNDETERMINED)
            scores = np.where(known, np.clip(shares.max(axis=1), 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays([*kept.slice(i, j - i).columns, pa.array(names, pa.string()), pa.array(scores)],
                                             [*kept.schema.names, "lang_pred", "score"])
    release_memory()


def predict_languages(documents: DataFrame, network: LanguageNetwork | None, text_col: str = "text",
                      keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Label every byte of each whole text and pool the labels: the columns ``keep``, ``lang_pred`` and ``score`` (0 to 1).

    A null text, one without letters, or any text without a network is ``und``
    with score 0. Only the text is used to predict; other columns just pass by.
    """
    ship_package(documents.sparkSession)
    if network is None:
        return documents.select(*keep, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    text = F.col(text_col).cast("string")
    own = documents.select(*keep, text.alias("_text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("_lettered"))
    schema = StructType([*own.drop("_text", "_lettered").schema, StructField("lang_pred", StringType()),
                         StructField("score", DoubleType())])
    return own.mapInArrow(partial(_predicted, network=network), schema)


def held_out(document_id: Column) -> Column:
    """Whether a document is set aside for testing: one in three, by the CRC-32 of its id as text."""
    return F.crc32(document_id.cast("string").cast("binary")) % 3 == 1
