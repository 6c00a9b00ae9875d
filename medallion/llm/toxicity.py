"""Toxicity of documents, learnt from document labels and traced to sentences.

A document is toxic if at least one of its sentences is (multiple-instance
learning).  Each sentence gets a probability from the words in it, and noisy-or
joins them: 1 minus the chance that no sentence is toxic.  Only documents are
labelled; training finds out which sentences must have caused the labels.  The
beginnings of words count as well, so that a word is known by any of its endings.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medallion.llm.rows import map_texts
from medallion.llm.word_hashes import hash_spans, separators, word_spans

#: Words and their beginnings fall into so many features by their hash.
FEATURES = 1 << 18

#: Bytes of the beginnings of longer words that are features too.
BEGINNINGS = (4, 5, 6)

#: Labelled documents that a model is fitted on, at most; scoring covers all.
SAMPLE = 12_000

#: A feature counts only if this share of the sample's documents have it, and so many at least.
LEAST_SHARE, LEAST_DOCUMENTS = 0.001, 3

#: Words of sentences that a training step looks at in one go.
BLOCK = 1 << 20

ENDS = ".!?\n"
_WORDS = separators("".join(chr(i) for i in range(128) if not chr(i).isalnum() and chr(i) not in ENDS))
_ENDS = tuple(map(ord, ENDS))


def sentence_words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all words of a text and of their beginnings, the sentence each is in, and the bytes where sentences end."""
    data = text.encode().translate(_WORDS)
    codes = np.frombuffer(data, np.uint8)
    ends = np.flatnonzero(np.isin(codes, _ENDS))
    starts, stops = word_spans(data.translate(bytes(0 if i in _ENDS else i for i in range(256))))
    longer = [starts[stops - starts > size] for size in BEGINNINGS]
    stops = np.concatenate([stops, *(own + size for own, size in zip(longer, BEGINNINGS, strict=True))])
    starts = np.concatenate([starts, *longer])
    words = (hash_spans(data, starts, stops) % np.uint64(FEATURES)).astype(np.int32)
    return words, np.searchsorted(ends, starts).astype(np.int32), ends


def distinct_words(words: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word of each sentence once: its feature, its sentence (from 0, without gaps), and the sentences' old numbers."""
    sentences, inverse = np.unique(groups, return_inverse=True)
    cells = np.unique(inverse.astype(np.int64) * FEATURES + words)
    return (cells % FEATURES).astype(np.int32), (cells // FEATURES).astype(np.int32), sentences


@dataclass(frozen=True)
class SentenceModel:
    """Log-odds of a sentence: a base, and what each word adds once."""

    weights: np.ndarray
    base: float

    def sentences(self, words: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each sentence that has words, and its number."""
        words, rows, sentences = distinct_words(words, groups)
        odds = self.base + np.bincount(rows, self.weights[words], len(sentences))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30))), sentences

    def score(self, text: str) -> tuple[float, int, int]:
        """Score of a text, and the characters between which its most toxic sentence lies."""
        words, groups, ends = sentence_words(text)
        if not len(words):
            return 0.0, 0, 0
        chance, sentences = self.sentences(words, groups)
        worst = int(sentences[chance.argmax()])
        data = text.encode()
        start = int(ends[worst - 1]) + 1 if worst else 0
        stop = int(ends[worst]) + 1 if worst < len(ends) else len(data)
        begin = len(data[:start].decode())
        return float(-np.expm1(np.log1p(-chance).sum())), begin, begin + len(data[start:stop].decode())


def train(words: list[np.ndarray], sizes: list[np.ndarray], labels: np.ndarray, steps: int = 150) -> SentenceModel:
    """Fit the sentence model to document labels by gradient steps on the noisy-or likelihood.

    ``words`` holds the distinct words of each document's sentences, one sentence after
    the other, and ``sizes`` how many each sentence has.
    """
    if not len(labels) or labels.min() == labels.max():
        share = float(labels.mean()) if len(labels) else 0.0
        return SentenceModel(np.zeros(FEATURES), 30.0 if share == 1 else -30.0)
    documents = np.zeros(FEATURES, np.int32)
    for own in words:
        documents[np.unique(own)] += 1
    least = max(LEAST_DOCUMENTS, int(np.ceil(LEAST_SHARE * len(labels))))
    columns, codes = np.flatnonzero(documents >= least), np.full(FEATURES, -1, np.int32)
    codes[columns] = np.arange(len(columns))
    owner = np.repeat(np.arange(len(words)), [len(own) for own in sizes])
    column = codes[np.concatenate(words)]
    row = np.repeat(np.arange(len(owner), dtype=np.int32), np.concatenate(sizes))[column >= 0]
    column = column[column >= 0]
    blocks = [(row[i : i + BLOCK], column[i : i + BLOCK]) for i in range(0, len(row), BLOCK)]

    weights, base = np.zeros(len(columns)), -4.0
    mean, spread = np.zeros(len(columns) + 1), np.zeros(len(columns) + 1)
    toxic = labels.astype(bool)
    for step in range(1, steps + 1):
        odds = np.full(len(owner), base)
        for rows, features in blocks:
            odds[rows[0] : rows[-1] + 1] += np.bincount(rows - rows[0], weights[features])
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        clean = np.exp(np.bincount(owner, np.log1p(-np.minimum(chance, 1 - 1e-12)), len(labels)))
        pull = np.where(toxic, -clean / np.maximum(1 - clean, 1e-9), 1.0)
        slope = pull[owner] * chance
        pulls = np.zeros(len(columns))
        for rows, features in blocks:
            pulls += np.bincount(features, slope[rows], len(columns))
        gradient = np.append(pulls, slope.sum()) / len(labels)
        gradient[:-1] += 1e-4 * weights
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
        weights, base = weights - move[:-1], base - move[-1]
    full = np.zeros(FEATURES)
    full[columns] = weights
    return SentenceModel(full, float(base))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> SentenceModel:
    """Train on at most ``sample`` labelled documents, the same ones each time.

    ``labels`` has doc_id and toxic (0 or 1); rows with nulls are left out.
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def setup():
        def work(texts: list[str]) -> dict:
            words, rows, _ = zip(*(distinct_words(*sentence_words(text)[:2]) for text in texts), strict=True)
            return {"words": [x.tobytes() for x in words], "sizes": [np.bincount(x).astype(np.int32).tobytes() for x in rows]}

        return work

    rows = map_texts(texts, {"words": "binary", "sizes": "binary"}, setup, keep=("doc_id", "toxic")).collect()
    rows.sort(key=lambda row: (row["doc_id"], row["words"]))
    return train(
        [np.frombuffer(row["words"], np.int32) for row in rows],
        [np.frombuffer(row["sizes"], np.int32) for row in rows],
        np.array([row["toxic"] for row in rows], float),
    )


def score(docs: DataFrame, model: SentenceModel, keep: tuple[str | Column, ...] = ("doc_id",)) -> DataFrame:
    """Score each whole text and find the sentence that speaks most for its being toxic.

    Adds score (0 to 1), sentence_start and sentence_end (characters) to the
    columns in ``keep``, a row for each input row.  A text without words, or a
    null one, scores 0 and has an empty sentence at 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights.astype(np.float32), model.base))

    def setup():
        own = SentenceModel(*shared.value)

        def work(texts: list[str]) -> dict:
            scores, starts, ends = zip(*map(own.score, texts), strict=True)
            return {"score": scores, "sentence_start": starts, "sentence_end": ends}

        return work

    return map_texts(docs, {"score": "double", "sentence_start": "long", "sentence_end": "long"}, setup, keep)
