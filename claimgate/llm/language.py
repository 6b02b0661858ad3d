"""Language identification with string kernels.

Two texts are as alike as the character n-grams that both contain: the
blended-spectrum presence kernel over n-grams of one to three letters. A set of
landmark texts turns the kernel into features (Nystroem), and kernel ridge
regression fits one function per language, that language against the rest.

The kernel is linear in n-gram presence, so the fitted functions fold into one
weight per n-gram and language, and texts are scored in batches by one matrix
product. Every text is read whole; only the number of training texts is bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimgate.llm.tables import free_name, slices
from claimgate.llm.words import utf8

#: Labelled texts taken for training, and landmarks among them, per language at most.
TRAINING_TEXTS = 400
LANDMARKS = 50
RIDGE = 1e-3
UNDETERMINED = "und"
_GRAMS_LOG2 = 15
_GRAMS = 1 << _GRAMS_LOG2
_ROWS = 256


def _letters() -> np.ndarray:
    """Lower-case ASCII letters and the bytes of non-ASCII characters; all else becomes a space."""
    table = np.full(256, 0x20, dtype=np.uint32)
    table[0x61:0x7B] = table[0x41:0x5B] = np.arange(0x61, 0x7B)
    table[0x80:] = np.arange(0x80, 0x100)
    return table


_LETTERS = _letters()


def presence(texts: pa.Array) -> np.ndarray:
    """A row per text with 1 for each n-gram that it contains, scaled to length 1."""
    data, offsets = utf8(texts)
    letters = _LETTERS[data]
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    found = np.zeros((len(texts), _GRAMS), dtype=np.float32)
    code = np.zeros(len(letters), dtype=np.uint32)
    for n in range(1, 4):
        size = max(0, len(letters) - n + 1)
        code = (code[:size] << np.uint32(8)) | letters[n - 1 :]
        inside = owner[:size] == owner[n - 1 :]
        slot = (code * np.uint32(0x9E3779B1) + np.uint32(n * 0x85EBCA6B % (1 << 32))) >> np.uint32(32 - _GRAMS_LOG2)
        found.reshape(-1)[owner[:size][inside] * _GRAMS + slot[inside]] = 1
    return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))


def fit(texts: pa.Array, languages: list[str]) -> tuple[list[str], np.ndarray]:
    """The languages in order, and the weight of each n-gram for each of them."""
    names = sorted(set(languages))
    if not names:
        return names, np.zeros((_GRAMS, 0), dtype=np.float32)
    seen = presence(texts)
    marks = np.concatenate([[i for i, lang in enumerate(languages) if lang == name][:LANDMARKS] for name in names])
    landmarks = seen[marks]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    sound = values > 1e-6 * values.max()
    whiten = vectors[:, sound] / np.sqrt(values[sound])
    features = (seen @ landmarks.T) @ whiten
    wanted = (np.array(languages)[:, None] == np.array(names)).astype(np.float64)
    gram = features.T @ features + RIDGE * len(languages) * np.eye(features.shape[1])
    weights = landmarks.T @ (whiten @ np.linalg.solve(gram, features.T @ wanted))
    return names, weights.astype(np.float32)


def _score(names: list[str], weights: np.ndarray) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1 << 20):
            scores = np.concatenate(
                [presence(part.column("text").slice(at, _ROWS)) @ weights for at in range(0, len(part), _ROWS)]
            )
            best = scores.argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    *(part.column(name) for name in part.schema.names if name != "text"),
                    pa.array(names, pa.string()).take(pa.array(best)),
                    pa.array(np.clip(scores[np.arange(len(best)), best], 0, 1).astype(np.float64)),
                ],
                names=[*(name for name in part.schema.names if name != "text"), "lang_pred", "score"],
            )

    return scan


def identify_language(docs: DataFrame, training: DataFrame) -> DataFrame:
    """docs' columns but text, with lang_pred and score.

    training has text and lang, and is used up to TRAINING_TEXTS different texts
    per language, picked by hash; null texts and languages are left out. Columns of
    docs other than text take no part in the prediction. A text without any
    letter, or null, is `und` with score 0, and so is every text if nothing was
    learned. Any name is allowed for docs' other columns but lang_pred and score.
    """
    labelled = training.filter("text is not null and lang is not null").select("lang", "text", F.xxhash64("text").alias("place"))
    order = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    picked = labelled.select("lang", "place").distinct().withColumn("number", order).filter(F.col("number") <= TRAINING_TEXTS)
    sample = (
        labelled.join(F.broadcast(picked.drop("number")), ["lang", "place"], "left_semi")
        .dropDuplicates(["lang", "place"])
        .orderBy("lang", "place")
        .select("lang", "text")
        .toArrow()
    )
    names, weights = fit(sample["text"].combine_chunks(), sample["lang"].to_pylist())
    others = [field for field in docs.schema if field.name != "text"]
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not names:
        return docs.drop("text").withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in others)
    lettered = free_name(docs, "has_letter")
    scored = docs.withColumn(lettered, has_letter).select(*[field.name for field in others], lettered, "text")
    return (
        scored.mapInArrow(_score(names, weights), f"{columns}, {lettered} boolean, lang_pred string, score double")
        .withColumn("lang_pred", F.when(F.col(lettered), F.col("lang_pred")).otherwise(UNDETERMINED))
        .withColumn("score", F.when(F.col(lettered), F.col("score")).otherwise(0.0))
        .drop(lettered)
    )
