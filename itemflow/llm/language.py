"""Language identification with a string kernel and kernel ridge regression.

Two texts are alike when they hold the same short byte strings: the blended
kernel counts the one- to four-byte strings present in both, scaled by the
size of each text's own set. The kernel is approximated from a few landmark
texts (the Nyström method), one ridge regression per language separates that
language from the rest, and whole batches are scored by matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.llm.storage import extended, own_columns
from itemflow.llm.text import Texts, chunks

MAX_GRAM = 4
# Strings are told apart by this many bits of their hash.
GRAM_BITS = 15
# Labelled texts that the regression is fitted on, and landmarks among them, at most.
MAX_LABELLED = 6_000
LANDMARKS = 192
RIDGE = 1e-2
ROWS = 256
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Presence vectors of the landmarks, and each language's weight for each landmark."""

    languages: tuple[str, ...]
    landmarks: np.ndarray
    weights: np.ndarray

    def decide(self, kernel: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best language of each row of kernel values, and its share of the softmax."""
        values = kernel @ self.weights
        odds = np.exp(6 * (values - values.max(axis=1, keepdims=True)))
        return values.argmax(axis=1), odds.max(axis=1) / odds.sum(axis=1)


def presence(texts: Texts) -> Iterator[tuple[int, np.ndarray]]:
    """Unit-length vectors of the strings present in each text, in blocks of rows."""
    data = texts.lower().data.astype(np.uint32)
    bins = np.uint32(1 << GRAM_BITS)
    for row in range(0, len(texts), ROWS):
        stop = min(row + ROWS, len(texts))
        offsets = texts.offsets[row : stop + 1]
        part = data[offsets[0] : offsets[-1]]
        base = np.repeat(np.arange(stop - row, dtype=np.int64) * int(bins), np.diff(offsets))
        found = np.zeros((stop - row) * int(bins), np.float32)
        gram = np.zeros(len(part), np.uint32)
        for n in range(1, MAX_GRAM + 1):
            # A string that runs on into the next text is no string of this one.
            gram = gram[: len(part) - n + 1] * np.uint32(0x01000193) + part[n - 1 :] + np.uint32(n)
            if not len(gram):
                break
            whole = base[: len(gram)] == base[n - 1 :]
            slot = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)
            found[(base[: len(gram)] + slot)[whole]] = 1
        found = found.reshape(stop - row, -1)
        found /= np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))
        yield row, found


def has_letter(texts: Texts) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    lower = texts.lower().data
    letters = texts.per_text((lower >= 97) & (lower <= 122)) > 0
    for i in np.flatnonzero(~letters & (texts.per_text(texts.data >= 128) > 0)):
        text = texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes().decode("utf-8", "replace")
        letters[i] = any(map(str.isalpha, text))
    return letters


def _kernels(rows: DataFrame, landmarks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Kernel values of each labelled row against the landmarks, with its language."""

    def kernels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, _, texts in chunks(batch.column("text")):
                for row, found in presence(texts):
                    values = (found @ landmarks.T).astype(np.float32)
                    lists = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1])
                    lang = batch.column("lang").slice(start + row, len(found))
                    yield pa.record_batch([lang, lists.cast(pa.list_(pa.float32()))], ["lang", "k"])

    table = rows.mapInArrow(kernels, "lang string, k array<float>").toArrow()
    values = table["k"].combine_chunks().flatten().to_numpy()
    return values.reshape(table.num_rows, -1), np.array(table["lang"].to_pylist(), dtype=object)


def fit_language(labelled: DataFrame, max_labelled: int = MAX_LABELLED, landmarks: int = LANDMARKS) -> LanguageModel | None:
    """Fit on at most ``max_labelled`` rows of ``doc_id, text, lang``, drawn by a hash of the id.

    Rows without a text or a language are left out. Landmarks are dealt out
    evenly over the languages drawn. Returns None when no row is left.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    drawn = (
        usable.select("doc_id", "lang").orderBy(F.xxhash64("doc_id"), "doc_id", "lang").limit(max_labelled).toPandas()
    )
    if not len(drawn):
        return None
    drawn["turn"] = drawn.groupby("lang").cumcount()
    chosen = drawn.sort_values(["turn", "lang"]).head(landmarks)
    spark = labelled.sparkSession
    texts = usable.join(F.broadcast(spark.createDataFrame(chosen[["doc_id"]].drop_duplicates())), "doc_id")
    column = texts.select("text").toArrow()["text"].combine_chunks()
    points = np.concatenate([found for _, _, part in chunks(column) for _, found in presence(part)])

    sample = usable.join(F.broadcast(spark.createDataFrame(drawn[["doc_id"]].drop_duplicates())), "doc_id")
    kernel, languages = _kernels(sample.select("text", "lang"), points)
    names = tuple(sorted(set(languages)))
    values, vectors = np.linalg.eigh((points @ points.T).astype(float))
    good = values > 1e-6 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    mapped = kernel @ root
    targets = np.where(languages[:, None] == np.array(names, dtype=object)[None, :], 1.0, -1.0)
    inner = mapped.T @ mapped + RIDGE * np.eye(mapped.shape[1])
    weights = root @ np.linalg.solve(inner, mapped.T @ targets)
    return LanguageModel(names, points, weights.astype(np.float32))


@own_columns("doc_id", "text")
def predict_language(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to each document, judged by its text alone.

    A null text, a text without a letter, or a missing model gives ``und`` and
    score 0. Columns of these names that the input already has are replaced.
    """
    inputs = documents.drop("lang_pred", "score")
    names = inputs.columns
    shared = inputs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            for start, stop, texts in chunks(batch.column("text")):
                best, score = np.zeros(len(texts), int), np.zeros(len(texts))
                known = has_letter(texts) & (fitted is not None)
                if fitted is not None:
                    for row, found in presence(texts):
                        part = slice(row, row + len(found))
                        best[part], score[part] = fitted.decide(found @ fitted.landmarks.T)
                languages = [fitted.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
                columns = [batch.column(i).slice(start, stop - start) for i in range(len(names))]
                columns += [pa.array(languages, pa.string()), pa.array(np.where(known, score, 0.0))]
                yield pa.record_batch(columns, [*names, "lang_pred", "score"])

    return inputs.mapInArrow(predict, extended(inputs, "lang_pred string, score double"))
