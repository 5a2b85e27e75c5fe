"""Language identification with a string kernel.

Two texts are as similar as the number of distinct n-grams they share, blended over lengths
one to three and normalised by the number that each has. Kernel values against a fixed set of
landmark texts (the Nystroem approximation) feed one ridge regression per language. n-grams
are hashed into a fixed number of cells, so the kernel of a batch of texts with all landmarks
is one matrix product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlbase.llm.text import fit_in_one_task, sample_per_class, slices, texts_of

CELLS = 1 << 14
LENGTHS = (1, 2, 3)
LANDMARKS_PER_LANGUAGE = 40
SAMPLE_PER_LANGUAGE = 600
RIDGE = 1e-2
BATCH = 64
UNDETERMINED = "und"


def presence(texts: list[str]) -> np.ndarray:
    """One row per text, with 1 in the cell of each n-gram of bytes that occurs in it."""
    table = np.zeros((len(texts), CELLS), np.float32)
    for row, text in zip(table, texts):
        data = np.frombuffer(f" {text} ".lower().encode("utf-8", "replace"), np.uint8).astype(np.uint32)
        code = np.zeros(len(data), np.uint32)
        for n in range(1, max(LENGTHS) + 1):
            code = (code[:len(data) - n + 1] << np.uint32(8)) | data[n - 1:]
            if n in LENGTHS:
                row[((code + np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(18)] = 1
    return table


def _normalised(kernel: np.ndarray, own: np.ndarray, others: np.ndarray) -> np.ndarray:
    return kernel / np.sqrt(np.maximum(own, 1)[:, None] * np.maximum(others, 1)[None])


def _features(texts: list[str], landmarks: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Normalised kernel values of each text with each landmark."""
    table = presence(texts)
    return _normalised(table @ landmarks.T, table.sum(1), sizes)


def _fit(rows: list[tuple]) -> dict:
    """Landmarks, and the weights that turn kernel values into one score per language."""
    languages = sorted({lang for _, _, lang in rows})
    if not languages:
        return {"languages": []}
    by_language = {name: [text for _, text, lang in rows if lang == name] for name in languages}
    marks = [text for name in languages for text in by_language[name][:LANDMARKS_PER_LANGUAGE]]
    landmarks = presence(marks)
    sizes = landmarks.sum(1)
    among = _normalised(landmarks @ landmarks.T, sizes, sizes).astype(float)
    values, vectors = np.linalg.eigh(among)
    good = values > 1e-6 * values.max()
    whiten = vectors[:, good] / np.sqrt(values[good])
    texts = [text for _, text, _ in rows]
    features = np.vstack([_features(texts[i:i + BATCH], landmarks, sizes) for i in range(0, len(texts), BATCH)]) @ whiten
    features = np.c_[features, np.ones(len(features))]
    target = np.array([[lang == name for name in languages] for _, _, lang in rows], float)
    weight = 1 / target.sum(0)[target.argmax(1)]
    gram = (features.T * weight) @ features + RIDGE * np.eye(features.shape[1]) * weight.sum() / len(rows)
    solved = np.linalg.solve(gram, (features.T * weight) @ target)
    return {"languages": languages, "landmarks": landmarks.astype(bool), "sizes": sizes,
            "weights": (whiten @ solved[:-1]).astype(np.float32), "bias": solved[-1].astype(np.float32)}


def fit(docs: DataFrame) -> dict:
    """Learn from ``(doc_id, text, lang)``, using up to ``SAMPLE_PER_LANGUAGE`` rows of each language.

    Rows with a null in any of the three columns, or with an empty text, are not used. The rows
    are chosen by id and language alone, so texts are read only once.
    """
    chosen = sample_per_class(docs, "lang", SAMPLE_PER_LANGUAGE).select("doc_id")
    known = docs.select("doc_id", "text", "lang").where("lang is not null and length(text) > 0")
    return fit_in_one_task(known.join(F.broadcast(chosen), "doc_id", "left_semi"), _fit)


def _predict(texts: list[str], model: dict, landmarks: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its share of all positive scores."""
    names, shares = [], np.zeros(len(texts))
    for start in range(0, len(texts), BATCH):
        part = texts[start:start + BATCH]
        found = np.clip(_features(part, landmarks, model["sizes"]) @ model["weights"] + model["bias"], 1e-6, None)
        best = found.argmax(1)
        names += [model["languages"][k] for k in best]
        shares[start:start + len(part)] = found[np.arange(len(part)), best] / found.sum(1)
    for k, text in enumerate(texts):
        if not model["languages"] or not any(map(str.isalpha, text)):
            names[k], shares[k] = UNDETERMINED, 0.0
    return names, shares


def _judge(docs: DataFrame, model: dict):
    """A function from an Arrow batch to the languages and scores of its texts."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    ready = {}

    def judge(batch: pa.RecordBatch) -> tuple[list[str], np.ndarray]:
        if not shared.value["languages"]:
            return [UNDETERMINED] * batch.num_rows, np.zeros(batch.num_rows)
        if "landmarks" not in ready:
            ready["landmarks"] = shared.value["landmarks"].astype(np.float32)
        return _predict(texts_of(batch), shared.value, ready["landmarks"])

    return judge


def identify(docs: DataFrame, model: dict) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row, from its whole text.

    A text that is null, empty or without a letter is ``und`` with score 0.
    """
    judge = _judge(docs, model)

    def run(batches):
        for batch in slices(batches):
            names, shares = judge(batch)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(shares)],
                                             ["doc_id", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, lang_pred string, score double"))


def keep_identified(docs: DataFrame, model: dict, least_score: float) -> DataFrame:
    """The rows, unchanged, whose language is determined with at least this score.

    A model that has learnt no language can't reject any; then all texts with a letter are kept.
    """
    if not model["languages"]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judge = _judge(docs, model)

    def run(batches):
        for batch in slices(batches):
            names, shares = judge(batch)
            yield batch.filter(pa.array([name != UNDETERMINED and share >= least_score
                                         for name, share in zip(names, shares)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
