"""Language of words and documents by a linear-chain conditional random field.

Every word gets a score per language from its character trigrams (with word ends,
so they include short prefixes and suffixes), its first and last four letters and
its place in a hashed lexicon.  Learned transitions between neighbouring words
join these scores, and forward-backward gives each word's probabilities, also
where a text changes language midway.  Batches of texts run side by side in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from eventkeel.llm import words
from eventkeel.llm.quality_classifier import is_held_out
from eventkeel.llm.tables import read

UNDETERMINED = "und"
# Bounds of the training sample: documents per language, and words of each that are read.
EXAMPLES_PER_LANGUAGE, EXAMPLE_WORDS = 300, 400
TABLE_BITS = 15
SEQUENCES, SEQUENCE_WORDS, STEPS, RATE = 4000, 40, 60, 0.3
GROUP_WORDS = 200_000

_LETTER = np.zeros(256, bool)
_LETTER[128:] = True
_LETTER[list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = True
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[words.IS_SPACE] = 0


def _slot(code: np.ndarray) -> np.ndarray:
    return ((code * np.uint32(2654435761)) >> np.uint32(32 - TABLE_BITS)).astype(np.int64)


def _features(data: np.ndarray, at: words.Words) -> tuple[np.ndarray, np.ndarray]:
    """(slots of all trigrams, slots of each word: prefix, suffix and the word itself)."""
    padded = np.zeros(len(data) + 8, np.uint32)
    padded[4:-4] = _FOLD[data]
    near = [padded[4 + k:4 + k + len(data)] for k in (-3, -2, -1, 0, 1, 2, 3)]
    trigram = _slot((near[2] << np.uint32(16)) | (near[3] << np.uint32(8)) | near[4])

    def affix(place: np.ndarray, parts: list[np.ndarray], salt: int) -> np.ndarray:
        code, alive = np.full(len(place), salt, np.uint32), np.ones(len(place), bool)
        for part in parts:  # stops at the end of the word
            byte = part[place]
            alive &= byte > 0
            code = np.where(alive, code * np.uint32(769) + byte, code)
        return _slot(code)

    whole = _slot(at.code.astype(np.uint32) ^ np.uint32(0x5BD1E995))
    return trigram, np.stack([affix(at.start, near[3:], 3), affix(at.end - 1, near[3::-1], 5), whole], axis=1)


class Model(NamedTuple):
    """Languages, weights per feature slot (trigrams, prefixes, suffixes, words) and transitions."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, data: np.ndarray, at: words.Words) -> np.ndarray:
        """Score of every word for every language."""
        if not len(at.start):
            return np.zeros((0, len(self.languages)))
        trigram, own = _features(data, at)
        places = np.stack([at.start, at.end], axis=1).ravel()
        total = np.add.reduceat(np.concatenate((self.weights[0][trigram], np.zeros((1, len(self.languages))))), places)[::2]
        return total + sum(self.weights[k + 1][own[:, k]] for k in range(3))


def forward_backward(scores: np.ndarray, transitions: np.ndarray, with_pairs: bool = False):
    """Probability of every label at every place of some sequences, and expected counts of neighbouring labels.

    ``scores``: (places, sequences, labels).  Where a sequence ends early, equal
    scores after its end tell nothing about the places before.
    """
    step = np.exp(transitions)
    step /= step.sum(axis=1, keepdims=True)
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    labels = np.empty_like(local)
    state = np.full(local.shape[1:], 1.0 / local.shape[2])
    for k in range(len(local)):
        state = (state @ step if k else state) * local[k]
        state /= state.sum(axis=1, keepdims=True)
        labels[k] = state
    pairs = np.zeros_like(step)
    state = np.ones(local.shape[1:])
    for k in range(len(local) - 2, -1, -1):
        state = state * local[k + 1]
        if with_pairs:
            both = labels[k][:, :, None] * step * state[:, None, :]
            pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        state = state @ step.T
        state /= state.max(axis=1, keepdims=True)
        labels[k] *= state
    labels /= labels.sum(axis=2, keepdims=True)
    return labels, pairs


def label_texts(scores: np.ndarray, length: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Probabilities of the labels of each word of texts that follow one another; ``length``: words of each text.

    Texts of similar length run side by side.
    """
    result = np.zeros_like(scores)
    first = np.cumsum(length) - length
    order = np.argsort(length, kind="stable")
    order = order[length[order] > 0]
    while len(order):
        longest = int(length[order[-1]])
        group = order[-max(1, GROUP_WORDS // longest):]
        group = group[2 * length[group] > longest]
        order = order[:len(order) - len(group)]
        place = np.arange(longest)[:, None]
        inside = place < length[group]
        index = np.where(inside, first[group] + place, 0)
        labels, _ = forward_backward(np.where(inside[:, :, None], scores[index], 0), transitions)
        result[index[inside]] = labels[inside]
    return result


def fit(examples: list[tuple[str, str]], seed: int = 3) -> Model:
    """Learn from (text, language) pairs.

    The training sequences join runs of words of several texts, so that the
    transitions learn how often a text keeps or changes its language.
    """
    random = np.random.Generator(np.random.PCG64(seed))
    languages = sorted({language for _, language in examples})
    if not languages:
        raise ValueError("no text with a language to learn from")
    column = pa.array([" ".join(text.split()[:EXAMPLE_WORDS]) for text, _ in examples])
    trigrams, own, spans, starts, labels = [], [], [], [0], []
    for row, data, offsets in words.chunks(column):
        at = words.find(data, offsets)
        letters = np.concatenate(([0], np.cumsum(_LETTER[data])))
        trigram, rest = _features(data, at)
        for k in range(len(offsets) - 1):
            for w in range(at.first[k], at.first[k + 1]):
                if letters[at.end[w]] > letters[at.start[w]]:
                    trigrams.append(trigram[at.start[w]:at.end[w]])
                    own.append(rest[w])
                    labels.append(languages.index(examples[row + k][1]))
            spans.append((starts[-1], len(labels)))
            starts.append(len(labels))
    spans = [span for span in spans if span[1] - span[0] >= 1]
    by_language = {k: [s for s in spans if labels[s[0]] == k] for k in range(len(languages))}
    by_language = {k: v for k, v in by_language.items() if v}
    labels, own = np.array(labels), np.array(own)
    sizes = np.array([len(t) for t in trigrams])

    sequences = np.zeros((SEQUENCE_WORDS, SEQUENCES), np.int64)
    for column_ in range(SEQUENCES):
        filled = 0
        while filled < SEQUENCE_WORDS:
            choice = by_language[list(by_language)[random.integers(len(by_language))]]
            begin, end = choice[random.integers(len(choice))]
            run = min(int(random.integers(5, SEQUENCE_WORDS + 1)), end - begin, SEQUENCE_WORDS - filled)
            first = int(random.integers(begin, end - run + 1))
            sequences[filled:filled + run, column_] = np.arange(first, first + run)
            filled += run

    count, slots = len(languages), 1 << TABLE_BITS
    weights, transitions = np.zeros((4, slots, count)), np.zeros((count, count))
    seen_w, seen_t = np.full_like(weights, 1e-2), np.full_like(transitions, 1.0)
    part = SEQUENCES // 10
    for update in range(STEPS):
        batch = sequences[:, (update % 10) * part:(update % 10 + 1) * part]
        used, inverse = np.unique(batch, return_inverse=True)
        flat = np.concatenate([trigrams[w] for w in used])
        word = np.repeat(np.arange(len(used)), sizes[used])
        edge = np.concatenate(([0], np.cumsum(sizes[used])[:-1]))
        score = np.add.reduceat(weights[0][flat], edge) + sum(weights[k + 1][own[used, k]] for k in range(3))
        truth = labels[batch]
        found, pairs = forward_backward(score[inverse.reshape(batch.shape)], transitions, with_pairs=True)
        error = np.eye(count)[truth] - found
        per_word = np.stack([np.bincount(inverse.ravel(), error[:, :, k].ravel(), len(used)) for k in range(count)], axis=1)
        slope = np.zeros_like(weights)
        for k in range(count):
            slope[0, :, k] = np.bincount(flat, per_word[word, k], slots)
            for j in range(3):
                slope[j + 1, :, k] = np.bincount(own[used, j], per_word[:, k], slots)
        slope -= 1e-3 * weights
        observed = np.bincount((truth[:-1] * count + truth[1:]).ravel(), minlength=count * count).reshape(count, count)
        change = (observed - pairs) / part
        seen_w += slope ** 2
        seen_t += change ** 2
        weights += RATE * slope / np.sqrt(seen_w)
        transitions += RATE * change / np.sqrt(seen_t)
    return Model(languages, weights, transitions)


def examples(docs: DataFrame) -> list[tuple[str, str]]:
    """A bounded sample of ``docs`` (doc_id, text, lang): EXAMPLES_PER_LANGUAGE documents of each language."""
    known = docs.filter("lang is not null and text is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (known.select("doc_id", "lang").withColumn("rank", F.row_number().over(order))
              .filter(F.col("rank") <= EXAMPLES_PER_LANGUAGE).select("doc_id").distinct())
    start = F.substring("text", 1, 16 * EXAMPLE_WORDS)
    # At most EXAMPLES_PER_LANGUAGE ids of each language.
    return [(r.text, r.lang) for r in known.join(F.broadcast(chosen), "doc_id").select("doc_id", start.alias("text"), "lang")
            .orderBy("doc_id", "lang").collect()]


def tag_documents(docs: DataFrame, model: Model) -> DataFrame:
    """Language of every whole text: (doc_id, lang_pred, score, shares).

    ``shares`` maps each language to its part of the words with letters, by
    their probabilities; ``score`` is the largest part.  Null texts and texts
    without a letter are ``und`` with score 0.  Repeated rows count each time.
    """
    names = np.array([*model.languages, UNDETERMINED], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, counted, length = [np.zeros((0, len(model.languages)), np.float32)], [], []
            for row, data, offsets in words.chunks(batch.column(1)):
                at = words.find(data, offsets)
                letters = np.concatenate(([0], np.cumsum(_LETTER[data])))
                plain = np.concatenate(([0], np.cumsum(_LETTER[data] & (data < 128))))
                wordy = (letters[at.end] > letters[at.start]).astype(float)
                for k in np.flatnonzero(plain[offsets[1:]] == plain[offsets[:-1]]):  # perhaps only signs beyond ASCII
                    if not any(c.isalpha() for c in batch.column(1)[row + int(k)].as_py() or ""):
                        wordy[at.first[k]:at.first[k + 1]] = 0
                scores.append(model.scores(data, at).astype(np.float32))
                counted.append(wordy)
                length.append(np.diff(at.first))
            length = np.concatenate(length) if length else np.zeros(0, np.int64)
            found = label_texts(np.concatenate(scores), length, model.transitions)
            owner = np.repeat(np.arange(len(length)), length)
            counted = np.concatenate(counted) if counted else np.zeros(0)
            shares = np.stack([np.bincount(owner, found[:, k] * counted, len(length))
                               for k in range(found.shape[1])], axis=1)
            total = shares.sum(axis=1)
            shares /= np.where(total > 0, total, 1)[:, None]
            best = np.where(total > 0, shares.argmax(axis=1), len(model.languages))
            keys = pa.array(np.tile(names[:-1], len(shares)), pa.string())
            starts = pa.array(np.arange(len(shares) + 1, dtype=np.int32) * len(model.languages))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[best], pa.string()), pa.array(np.minimum(shares.max(axis=1), 1.0)),
                 pa.MapArray.from_arrays(starts, keys, pa.array(shares.ravel()))],
                ["doc_id", "lang_pred", "score", "shares"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, shares map<string,double>")


def tagged_documents(spark, folder: str) -> DataFrame:
    """Languages of the ``documents`` table, learned from three quarters of its ``lang`` values."""
    docs = read(spark, folder, "documents")
    model = fit(examples(docs.filter(~is_held_out(F.col("doc_id")))))
    return tag_documents(docs, model).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
