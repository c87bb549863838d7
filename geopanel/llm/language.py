"""Language identification: sparse multinomial logistic regression on TF-IDF weights of character n-grams.

Document frequencies are counted over every training document. The weights are then learnt on a bounded sample by
follow-the-regularised-leader steps with elastic-net penalties, and a temperature fitted on held-back sample rows
turns the scores into honest probabilities. Scoring reads whole texts and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geopanel.llm.textbytes import LETTERS, blocks, mix
from geopanel.sources.tables import read_table

GRAM_SLOTS = 1 << 16
ORDERS = (1, 2, 3)
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # (GRAM_SLOTS + 1, languages): inverse document frequency times coefficient
    bias: np.ndarray
    temperature: float


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the 1- to 3-grams of characters, one row per order, and each text's first character.

    A gram that would run into the next text gets the spare last slot.
    """
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    padded = np.concatenate([LETTERS[data], np.zeros(4, dtype=np.uint8)]).astype(np.uint64)
    width = np.diff(np.append(lead, len(data)))
    code = padded[lead]
    for k in (1, 2, 3):
        code = code | np.where(width > k, padded[lead + k] << np.uint64(8 * k), np.uint64(0))
    first = np.searchsorted(lead, offsets)
    slots = np.full((len(ORDERS), len(code)), GRAM_SLOTS, dtype=np.int64)
    key = np.zeros(len(code), dtype=np.uint64)
    for row, order in enumerate(ORDERS):
        n = max(len(code) - order + 1, 0)
        key = mix(key[:n] * np.uint64(0x9E3779B97F4A7C15) + code[order - 1 :] + np.uint64(order))
        slots[row, :n] = key & np.uint64(GRAM_SLOTS - 1)
        for back in range(1, order):
            ends = first[1:] - back
            slots[row, ends[ends >= first[:-1]]] = GRAM_SLOTS
    return slots, first


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of this task each gram occurs."""
    counts, seen, texts = np.zeros(GRAM_SLOTS + 1, dtype=np.int64), np.zeros(GRAM_SLOTS + 1, dtype=bool), 0
    for batch in batches:
        texts += len(batch)
        for _, _, data, offsets in blocks(batch.column("text")):
            slots, first = _grams(data, offsets)
            for a, b in zip(first[:-1], first[1:], strict=True):
                seen[slots[:, a:b]] = True
                present = np.flatnonzero(seen)
                counts[present] += 1
                seen[present] = False
    counts[GRAM_SLOTS] = texts
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])


def _sample_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Relative frequencies of each text's grams."""
    for batch in batches:
        for start, end, data, offsets in blocks(batch.column("text")):
            slots, first = _grams(data, offsets)
            found = [np.unique(slots[:, a:b], return_counts=True) for a, b in zip(first[:-1], first[1:], strict=True)]
            found = [(s[s < GRAM_SLOTS], n[s < GRAM_SLOTS]) for s, n in found]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([s.astype(np.int32) for s, _ in found], pa.list_(pa.int32())),
                    pa.array([(n / max(n.sum(), 1)).astype(np.float32) for _, n in found], pa.list_(pa.float32())),
                    batch.column("lang")[start:end],
                ],
                ["slots", "shares", "lang"],
            )


def follow_the_leader(
    vectors: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray, n_classes: int, slots: int,
    rounds: int = 4, rate: float = 1.0, lasso: float = 0.002, ridge: float = 0.001,
) -> np.ndarray:
    """Coefficients ``(slots, n_classes)`` learnt online; the absolute penalty keeps most of them at zero."""
    pull, spread = np.zeros((slots, n_classes)), np.zeros((slots, n_classes))

    def current(at: np.ndarray | slice) -> np.ndarray:
        z = pull[at]
        return -np.sign(z) * np.maximum(np.abs(z) - lasso, 0) / ((1.0 + np.sqrt(spread[at])) / rate + ridge)

    order = np.random.default_rng(1)
    for _ in range(rounds):
        for i in order.permutation(len(vectors)):
            at, values = vectors[i]
            weights = current(at)
            scores = values @ weights
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[classes[i]] -= 1
            slope = values[:, None] * error
            spread_now = spread[at]
            step = (np.sqrt(spread_now + slope**2) - np.sqrt(spread_now)) / rate
            pull[at] += slope - step * weights
            spread[at] = spread_now + slope**2
    return current(slice(None))


def fit_language_model(labelled: DataFrame, max_documents: int = 2000) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows without a language are left out.

    All rows count towards document frequencies. ``max_documents`` bounds the sample that the driver learns the
    coefficients from; it is the rows with the lowest text hash. Without any row the model knows no language.
    """
    labelled = labelled.select("text", "lang").where(F.col("lang").isNotNull())
    counts = np.zeros(GRAM_SLOTS + 1)
    for r in labelled.select("text").mapInArrow(_frequencies, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect():
        counts[r.slot] = r.n
    sample = labelled.withColumn("order", F.xxhash64("text")).orderBy("order").limit(max_documents).drop("order")
    rows = sample.mapInArrow(_sample_vectors, "slots array<int>, shares array<float>, lang string").toArrow()
    languages = sorted(set(rows.column("lang").to_pylist()))
    if not languages:
        return LanguageModel([], np.zeros((GRAM_SLOTS + 1, 0)), np.zeros(0), 1.0)
    rarity = np.log((1 + counts[GRAM_SLOTS]) / (1 + counts)) + 1
    rarity[GRAM_SLOTS] = 1  # the last slot serves as the constant input
    vectors = []
    for slots, shares in zip(rows.column("slots"), rows.column("shares"), strict=True):
        at, values = slots.values.to_numpy(), shares.values.to_numpy()
        vectors.append((np.append(at, GRAM_SLOTS), np.append(_SCALE * values * rarity[at], 1.0)))
    classes = np.searchsorted(languages, rows.column("lang").to_pylist())
    held = np.arange(len(vectors)) % 5 == 4
    fitted = [v for v, h in zip(vectors, held, strict=True) if not h]
    weights = follow_the_leader(fitted, classes[~held], len(languages), GRAM_SLOTS + 1)
    scores = np.array([values @ weights[at] for (at, values), h in zip(vectors, held, strict=True) if h]).reshape(-1, len(languages))
    bias = weights[GRAM_SLOTS].copy()
    weights *= _SCALE * rarity[:, None]
    weights[GRAM_SLOTS] = 0
    return LanguageModel(languages, weights.astype(np.float32), bias, fit_temperature(scores, classes[held]))


_SCALE = 30.0  # brings shares of a text to the size of the constant input


def fit_temperature(scores: np.ndarray, classes: np.ndarray) -> float:
    """The divisor of the scores that makes held-back rows likeliest; 1 without such rows."""
    if not len(scores):
        return 1.0
    choices = np.geomspace(0.05, 20, 121)
    losses = []
    for t in choices:
        scaled = scores / t
        top = scaled.max(axis=1)
        losses.append((np.log(np.exp(scaled - top[:, None]).sum(axis=1)) + top - scaled[np.arange(len(scaled)), classes]).mean())
    return float(choices[int(np.argmin(losses))])


def predict_languages(documents: DataFrame, model: LanguageModel, *keep: Column | str) -> DataFrame:
    """The likeliest language of every text and its probability, beside the columns ``keep``.

    A text that is null or has no letter is ``und`` with probability 1; so is every text if the model knows no
    language. Ties take the first language by name. There is one row per input row.
    """
    known = documents.select(*keep, F.col("text"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    schema = T.StructType(known.schema.fields[:-2]).add("lang_pred", "string").add("score", "double")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            best, score = np.full(len(batch), len(names) - 1), np.ones(len(batch))
            for start, end, data, offsets in blocks(batch.column(batch.num_columns - 2)) if model.languages else ():
                slots, first = _grams(data, offsets)
                full = np.flatnonzero(np.diff(first))
                if not len(full):
                    continue
                total = sum(np.add.reduceat(model.weights[row], first[full]) for row in slots)
                n = np.add.reduceat((slots < GRAM_SLOTS).sum(axis=0), first[full])
                scores = (total / n[:, None] + model.bias) / model.temperature
                chance = np.exp(scores - scores.max(axis=1, keepdims=True))
                chance /= chance.sum(axis=1, keepdims=True)
                best[start + full], score[start + full] = chance.argmax(axis=1), chance.max(axis=1)
            letters = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False)
            best, score = np.where(letters, best, len(names) - 1), np.where(letters, score, 1.0)
            kept = batch.columns[:-2]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(names[best], pa.string()), pa.array(score)], [*batch.schema.names[:-2], "lang_pred", "score"])

    return known.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document; a fifth of the ids, by checksum, is never learnt from."""
    documents = read_table(spark, root, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")
    model = fit_language_model(documents.where(~held_out))
    return predict_languages(documents, model, F.col("doc_id").cast("long"), held_out)
