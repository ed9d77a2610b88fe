"""Languages of words in texts that may switch between them.

A linear-chain conditional random field labels every word.  Its features are
the character trigrams of a word, its affixes, and the word itself as a lexicon
entry; learned transitions say how likely the language changes between two words.
Forward-backward turns both into a probability per word and language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landwise.llm.words import SPACED_FOLDED, slices, span_codes, text_bytes, word_spans

GRAM_BITS, AFFIX_BITS, WORD_BITS = 16, 16, 18
CHAIN_WORDS = 32
# Longer runs without white space, as in Chinese or Thai, count as several words.
MAX_WORD_BYTES = 48
# Bounds of the training sample: documents per language, pieces of half a chain per document.
DOCUMENTS, PIECES = 1000, 8
STEPS = 40
UNDETERMINED = "und"


class Features(NamedTuple):
    """Feature numbers of all words of some texts."""

    grams: np.ndarray
    gram_starts: np.ndarray
    affixes: np.ndarray
    words: np.ndarray
    at: np.ndarray


def _bucket(codes: np.ndarray, bits: int) -> np.ndarray:
    return ((codes * np.uint32(2654435761)) >> np.uint32(32 - bits)).astype(np.int32)


def _words(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``word_spans`` with words of up to MAX_WORD_BYTES, cut between characters."""
    starts, ends, at = word_spans(raw, offsets, SPACED_FOLDED)
    # A cut moves back by up to three bytes to the start of its character.
    step = MAX_WORD_BYTES - 3
    parts = np.where(ends - starts > MAX_WORD_BYTES, -(-(ends - starts) // step), 1)
    if (parts == 1).all():
        return starts, ends, at
    first = np.concatenate([[0], np.cumsum(parts)])
    nth = np.arange(first[-1]) - np.repeat(first[:-1], parts)
    cuts = np.repeat(starts, parts) + nth * step
    for _ in range(3):
        cuts -= (nth > 0) & (raw[cuts] & 0xC0 == 0x80)
    stops = np.append(cuts[1:], 0)
    stops[first[1:] - 1] = ends
    return cuts, stops, first[at]


def features(texts: pa.Array) -> Features:
    raw, offsets = text_bytes(texts)
    starts, ends, at = _words(raw, offsets)
    folded = (SPACED_FOLDED.value[raw] - np.uint64(1)).astype(np.uint32)
    # Words are seen between blanks, so trigrams and affixes know where a word starts and ends.
    before, after = np.roll(folded, 1), np.roll(folded, -1)
    before[starts], after[ends - 1] = 32, 32
    inside = np.repeat(starts - np.concatenate([[0], np.cumsum(ends - starts)[:-1]]), ends - starts) if len(starts) else starts
    inside = inside + np.arange(len(inside))
    grams = _bucket(((before << np.uint32(16)) | (folded << np.uint32(8)) | after)[inside], GRAM_BITS)
    reach = np.arange(3)
    head, tail = np.minimum(starts[:, None] + reach, ends[:, None] - 1), np.maximum(ends[:, None] - 1 - reach, starts[:, None])
    weights = np.array([1 << 16, 1 << 8, 1], dtype=np.uint32)
    affixes = np.stack([_bucket((folded[x] * weights).sum(axis=1, dtype=np.uint32) + np.uint32(k << 24), AFFIX_BITS)
                        for k, x in enumerate((head, tail))], axis=1)
    words = (span_codes(raw, starts, ends, SPACED_FOLDED) >> np.uint64(64 - WORD_BITS)).astype(np.int32)
    sizes = ends - starts
    return Features(grams, np.cumsum(sizes) - sizes, affixes, words, at)


def _chains(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of every word in chains, and which places (chains x positions) hold a word.

    Every text starts a new chain; chains end in padding, which says nothing."""
    sizes = np.diff(at)
    chains = -(-sizes // CHAIN_WORDS)
    slot = np.arange(at[-1]) + np.repeat((np.cumsum(chains) - chains) * CHAIN_WORDS - at[:-1], sizes)
    real = np.zeros((int(chains.sum()), CHAIN_WORDS), dtype=bool)
    real.ravel()[slot] = True
    return slot, real


class Model(NamedTuple):
    """Weights per feature and language, and per change of language."""

    labels: list[str]
    grams: np.ndarray
    affixes: np.ndarray
    words: np.ndarray
    moves: np.ndarray

    def scores(self, f: Features) -> np.ndarray:
        if not len(f.words):
            return np.zeros((0, len(self.labels)), dtype=np.float32)
        return (np.add.reduceat(self.grams[f.grams], f.gram_starts, axis=0) + self.affixes[f.affixes].sum(axis=1)
                + self.words[f.words])

    def word_probabilities(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each language for every word, and the n + 1 offsets of the texts in the words."""
        f = features(texts)
        slot, real = _chains(f.at)
        return self.in_chains(f, slot, real)[0], f.at

    def in_chains(self, f: Features, slot: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``forward_backward`` of words at these places, with the probabilities by word."""
        scores = np.zeros((real.size, len(self.labels)), dtype=np.float32)
        scores[slot] = self.scores(f)
        nodes, expected = forward_backward(scores.reshape(*real.shape, len(self.labels)), real, self.moves)
        return nodes.reshape(scores.shape)[slot], expected


def forward_backward(scores: np.ndarray, real: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every position of many chains, and the expected number of moves between labels.

    ``scores`` is chains x positions x labels; ``real`` is false for padding at the end of a chain."""
    emit, step = np.exp(scores - scores.max(axis=2, keepdims=True)), np.exp(moves)
    forward, backward = np.ones_like(emit), np.ones_like(emit)
    last = emit.shape[1] - 1
    for t in range(last + 1):
        seen = emit[:, t] if t == 0 else (forward[:, t - 1] @ step) * emit[:, t]
        forward[:, t] = seen / seen.sum(axis=1, keepdims=True)
    expected = np.zeros_like(step)
    for t in range(last - 1, -1, -1):
        ahead = emit[:, t + 1] * backward[:, t + 1]
        back = ahead @ step.T
        both = real[:, t + 1, None]
        backward[:, t] = np.where(both, back / back.sum(axis=1, keepdims=True), 1)
        weight = (forward[:, t] * back).sum(axis=1, keepdims=True)
        expected += step * ((forward[:, t] * both / weight).T @ ahead)
    nodes = forward * backward
    return nodes / nodes.sum(axis=2, keepdims=True), expected


def fit(texts: list[str], languages: list[str], steps: int = STEPS) -> Model:
    """Train on pieces of text of up to CHAIN_WORDS / 2 words and one language each.

    Two random pieces make a chain, so the model sees texts that change their
    language as well as texts that keep it."""
    labels = sorted(set(languages))
    order = np.random.default_rng(0).permutation(len(texts))
    f = features(pa.array([texts[i] for i in order], pa.string()))
    sizes = np.diff(f.at)
    if not len(order) or sizes.min() < 1 or sizes.max() > CHAIN_WORDS // 2:
        raise ValueError(f"training needs pieces of 1 to {CHAIN_WORDS // 2} words")
    truth = np.repeat([labels.index(languages[i]) for i in order], sizes)
    target = np.eye(len(labels), dtype=np.float32)[truth]
    slot, real = _chains(np.append(f.at[:-1:2], f.at[-1]))
    chains = np.zeros(real.shape, dtype=np.int64)
    chains.ravel()[slot] = truth
    moved = np.zeros((len(labels), len(labels)))
    np.add.at(moved, (chains[:, :-1][real[:, 1:]], chains[:, 1:][real[:, 1:]]), 1)

    model = Model(labels, *(np.zeros((1 << bits, len(labels)), dtype=np.float32) for bits in (GRAM_BITS, AFFIX_BITS, WORD_BITS)),
                  np.zeros_like(moved))
    squares = [np.full_like(w, 1e-6) for w in model[1:]]
    word_of_gram = np.repeat(np.arange(len(f.words)), np.diff(f.gram_starts, append=len(f.grams)))
    for _ in range(steps):
        nodes, expected = model.in_chains(f, slot, real)
        error = target - nodes

        def summed(index: np.ndarray, rows: np.ndarray, n: int, error: np.ndarray = error) -> np.ndarray:
            return np.stack([np.bincount(index, error[rows, k], n) for k in range(len(labels))], axis=1)

        every = np.arange(len(truth))
        slopes = [summed(f.grams, word_of_gram, 1 << GRAM_BITS),
                  summed(f.affixes[:, 0], every, 1 << AFFIX_BITS) + summed(f.affixes[:, 1], every, 1 << AFFIX_BITS),
                  summed(f.words, every, 1 << WORD_BITS), moved - expected]
        for weights, square, slope in zip(model[1:], squares, slopes, strict=True):
            slope = slope / len(truth) - 1e-6 * weights
            square += slope ** 2
            weights += (0.2 * slope / np.sqrt(square)).astype(weights.dtype)
    return model


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Up to PIECES pieces of every text, evenly spread over it; a short text is one piece."""
    size = CHAIN_WORDS // 2
    for batch in slices(batches):
        raw, offsets = text_bytes(batch.column("text"))
        starts, ends, at = _words(raw, offsets)
        texts, languages = [], []
        for a, b, language in zip(at[:-1], at[1:], batch.column("lang").to_pylist(), strict=True):
            for i in np.unique(np.linspace(a, max(a, b - size), PIECES).astype(int)) if b > a else ():
                words = slice(i, min(i + size, b))
                texts.append(b" ".join(raw[s:e].tobytes() for s, e in zip(starts[words], ends[words], strict=True)).decode())
                languages.append(language)
        yield pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string()), "lang": pa.array(languages, pa.string())})


def train(labelled: DataFrame, text_column: str = "text", language_column: str = "lang", documents: int = DOCUMENTS) -> Model:
    """Train on about ``documents`` different texts of each language (all where there are fewer).

    Texts are picked by their hash.  Rows without a text or a language are
    ignored, and so are texts without words."""
    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).dropna()
    counts = (rows.select("lang", F.xxhash64("text").alias("code")).distinct()
              .groupBy("lang").agg((documents / F.count("*")).alias("share")))
    luck = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    # One row per language.
    sample = (rows.join(F.broadcast(counts), "lang").where(luck < F.col("share")).select("text", "lang").distinct()
              .mapInArrow(_pieces, "text string, lang string").toPandas().sort_values(["text", "lang"]))
    return fit(sample["text"].tolist(), sample["lang"].tolist())


def _label(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, at = model.word_probabilities(batch.column("text"))
            sums = np.concatenate([np.zeros((1, len(model.labels))), np.cumsum(words, axis=0, dtype=np.float64)])
            share = (sums[at[1:]] - sums[at[:-1]]) / np.maximum(np.diff(at), 1)[:, None]
            known = batch.column("has_letter").to_numpy(zero_copy_only=False)
            best = share.argmax(axis=1)
            names = np.where(known, np.array(model.labels, dtype=object)[best], UNDETERMINED)
            score = np.where(known, np.clip(share[np.arange(len(best)), best], 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(names, pa.string()), pa.array(score),
                 pa.FixedSizeListArray.from_arrays(pa.array(share.ravel()), len(model.labels)).cast(pa.list_(pa.float64()))],
                ["id", "language", "score", "shares"])

    return run


def identify(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The main language of every text, judged from all its words.

    Returns one row per input row: the id, ``language``, ``score`` (the share of
    the text in that language, 0 to 1) and ``shares`` (of all ``model.labels``).
    A text that is null or has no letter is ``und`` with a score of 0.  Other
    columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_label(model), f"id {id_type}, language string, score double, shares array<double>"
                           ).withColumnRenamed("id", id_column)
