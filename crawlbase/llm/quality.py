"""Quality rules: counts that disqualify a text outright, then a trained classifier.

The classifier is a logistic regression on hashed words and hashed n-grams of characters,
learnt from rows that people labelled good or bad. Its probabilities are calibrated on rows
kept out of training and held against one fixed threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlbase.llm.text import fit_in_one_task, sample_per_class, slices, texts_of, window_hashes, word_hashes

SYMBOLS = "#*$%&|<>"
WINDOW = 3
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
CELLS = 1 << 12
SAMPLE_PER_LABEL = 1_500
THRESHOLD = 0.5
BATCH = 256


def base_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words in repeated windows of three.

    Words are separated by ASCII white space. A line counts as repeated when it has a word
    and equals an earlier line. A text without words gives zeros, but for its symbols.
    """
    data = text.encode("utf-8", "replace")
    words = data.split()
    blanks = sum(map(text.count, " \t\n\v\f\r"))
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) >= WINDOW:
        windows = window_hashes(word_hashes(words), WINDOW)
        ordered = np.sort(windows)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if len(twice):
            at = np.flatnonzero(np.isin(windows, twice))
            covered = np.zeros(len(words), bool)
            for k in range(WINDOW):
                covered[at + k] = True
            repeated = int(covered.sum())
    return len(words), len(text) - blanks, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated


def features(texts: list[str]) -> np.ndarray:
    """Square roots of the shares of hashed words, then of hashed runs of two and of four bytes."""
    table = np.zeros((len(texts), 3 * CELLS), np.float32)
    for row, text in zip(table, texts):
        data = text.encode("utf-8", "replace")
        words = data.split()
        if not words:
            continue
        cells = (word_hashes(words) >> np.uint64(52)).astype(np.int64)
        row[:CELLS] = np.bincount(cells, minlength=CELLS) / len(cells)
        code = np.frombuffer(data, np.uint8).astype(np.uint32)
        for k, length in enumerate((1, 2), 1):
            if len(code) <= length:
                break
            code = (code[:-length] << np.uint32(8 * length)) | code[length:]
            cells = ((code * np.uint32(0x9E3779B1)) >> np.uint32(20)).astype(np.int64)
            row[k * CELLS:(k + 1) * CELLS] = np.bincount(cells, minlength=CELLS) / len(cells)
    return np.sqrt(table, out=table)


def _fit(rows: list[tuple]) -> dict | None:
    """Weights by accelerated gradient descent on four fifths of the rows, calibration on the rest."""
    if len({label for _, _, label in rows}) < 2:
        return None
    x, y = features([text for _, text, _ in rows]), np.array([label for _, _, label in rows], np.float32)
    apart = np.arange(len(rows)) % 5 == 0
    if len(set(y[apart])) < 2 or len(set(y[~apart])) < 2:
        apart = np.zeros(len(rows), bool)
    train, target = x[~apart], y[~apart]
    weights, bias = np.zeros(x.shape[1], np.float32), 0.0
    ahead, ahead_bias, momentum = weights, bias, 1.0
    for _ in range(200):
        error = (1 / (1 + np.exp(-(train @ ahead + np.float32(ahead_bias)))) - target) / np.float32(len(train))
        new, new_bias = ahead - error @ train - np.float32(1e-6) * ahead, ahead_bias - float(error.sum())
        following = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        pull = float((momentum - 1) / following)
        ahead, ahead_bias = new + np.float32(pull) * (new - weights), new_bias + pull * (new_bias - bias)
        weights, bias, momentum = new, new_bias, following
    judged = apart if apart.any() else ~apart
    raw, truth = x[judged] @ weights + bias, y[judged]
    slope = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope[0] * raw + slope[1], -30, 30)))
        both = np.c_[raw, np.ones(len(raw))]
        hessian = (both.T * (p * (1 - p))) @ both + 0.05 * np.eye(2)
        slope = slope - np.linalg.solve(hessian, both.T @ (p - truth) + 0.05 * (slope - [1.0, 0.0]))
    return {"weights": weights, "bias": float(bias), "slope": slope}


def fit(labelled: DataFrame, docs: DataFrame) -> dict | None:
    """Learn from ``(doc_id, quality)`` and ``(doc_id, text)``; quality 1 is good, 0 is bad.

    Up to ``SAMPLE_PER_LABEL`` rows of each label are used. Without rows of both labels there
    is no model, and the fixed rules decide alone.
    """
    labels = labelled.select("doc_id", F.col("quality").cast("int").alias("quality")).where("quality in (0, 1)")
    chosen = sample_per_class(labels, "quality", SAMPLE_PER_LABEL)
    rows = docs.select("doc_id", "text").where("length(text) > 0").join(F.broadcast(chosen), "doc_id")
    return fit_in_one_task(rows, _fit)


def _probabilities(texts: list[str], model: dict | None) -> np.ndarray:
    """How likely each text is good; 1 without a model."""
    if model is None:
        return np.ones(len(texts))
    raw = np.concatenate([features(texts[i:i + BATCH]) @ model["weights"] for i in range(0, len(texts), BATCH)])
    return 1 / (1 + np.exp(-np.clip(model["slope"][0] * (raw + model["bias"]) + model["slope"][1], -30, 30)))


def _failed(counts: tuple[int, ...]) -> bool:
    return counts[0] < LEAST_WORDS or 100 * counts[4] > MOST_REPEATED_PERCENT * counts[0]


COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def judge(docs: DataFrame, model: dict | None) -> DataFrame:
    """The counts, the verdict of the fixed rules, the probability of being good, and ``kept``, per row.

    A null text is one without words. A text is kept when the fixed rules pass and its
    probability reaches ``THRESHOLD``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in slices(batches):
            texts = texts_of(batch)
            counts = list(map(base_counts, texts))
            failed = np.array(list(map(_failed, counts)))
            good = _probabilities(texts, shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(column, pa.int64()) for column in zip(*counts)),
                 pa.array(failed), pa.array(good), pa.array(~failed & (good >= THRESHOLD))],
                ["doc_id", *COLUMNS, "base_failed", "probability", "kept"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, f"doc_id long, {', '.join(f'{name} long' for name in COLUMNS)}, "
             "base_failed boolean, probability double, kept boolean"))


def keep_good(docs: DataFrame, model: dict | None) -> DataFrame:
    """The rows, unchanged, that ``judge`` keeps."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in slices(batches):
            texts = texts_of(batch)
            good = _probabilities(texts, shared.value) >= THRESHOLD
            yield batch.filter(pa.array([bool(ok) and not _failed(base_counts(text))
                                         for ok, text in zip(good, texts)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
