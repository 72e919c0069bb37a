"""Toxic passages by a linear-chain conditional random field.

Labels mark whole documents.  Words, and beginnings of words, that stand in
toxic documents far more often than chance allows label the tokens on which
the chain is trained.  Each sentence, or 48 words of a longer one, is one chain of clean and toxic tokens;
the forward-backward pass gives every token's chance of being toxic.  A
document's score follows from its expected number of toxic tokens and its
likeliest one, and runs of likely tokens are returned as offsets.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.llm.words import NOT_ALPHANUMERIC, Words, beginnings, blocks, byte_set, mix, runs_of, words_of
from fieldtally.session import ship_package

#: Labelled documents that the model is fitted on, at most.
SAMPLE_ROWS = 3000
#: Bytes of the word beginnings that are features besides the word itself.
BEGINNINGS = (4, 5, 6)
#: Words of one chain; a longer sentence becomes several chains.
CHAIN_WORDS = 48
PASSES = 15
_SENTENCE_ENDS = sum(byte_set((b, b)) for b in b".!?\n").astype(bool)


def features_of(words: Words) -> np.ndarray:
    """One row of feature hashes for each kind of feature, a column per word."""
    return np.stack([words.hashes, *[beginnings(words, n) for n in BEGINNINGS]])


def sentence_bounds(words: Words) -> np.ndarray:
    """Index of each chain's first word, with the number of words at the end."""
    n = len(words.hashes)
    ended = np.append(0, np.cumsum(_SENTENCE_ENDS[words.data]))[words.starts]
    first = np.ones(n, bool)
    first[1:] = ended[1:] != ended[:-1]
    first[words.first[:-1][words.counts() > 0]] = True
    begins = np.flatnonzero(first)
    place = np.arange(n) - np.repeat(begins, np.diff(np.append(begins, n)))
    return np.append(np.flatnonzero(place % CHAIN_WORDS == 0), n)


def marginals(scores: np.ndarray, bounds: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all chains at once: each token's chance of being
    toxic, and the expected number of moves between the two labels.

    ``scores``: log potential of the toxic label per token (clean: 0);
    ``moves``: log potentials from label to label.
    """
    factor = np.stack([np.ones(len(scores)), np.exp(np.clip(scores, -30, 30))])
    step, lengths = np.exp(moves), np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = bounds[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), "left")
    forward, backward = factor / factor.sum(axis=0), np.ones_like(factor)
    for t in range(1, len(active)):
        at = starts[: active[t]] + t
        message = (step.T @ forward[:, at - 1]) * factor[:, at]
        forward[:, at] = message / message.sum(axis=0)
    expected = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = starts[: active[t]] + t
        ahead = factor[:, at] * backward[:, at]
        message = step @ ahead
        before = forward[:, at - 1]
        expected += step * ((before / (before * message).sum(axis=0)) @ ahead.T)
        backward[:, at - 1] = message / message.sum(axis=0)
    joint = forward * backward
    return joint[1] / np.maximum(joint.sum(axis=0), 1e-300), expected


@dataclass
class Tagger:
    """A fitted chain: feature weights, the weight of every token, the moves
    between labels, and the weights that turn its marginals into a score."""

    names: np.ndarray
    weights: np.ndarray
    bias: float
    moves: np.ndarray
    scale: np.ndarray

    def columns(self, features: np.ndarray) -> np.ndarray:
        """Index of each feature's weight; the last one is for unknown ones."""
        if not len(self.names):
            return np.zeros(features.shape, np.int32)
        at = np.minimum(np.searchsorted(self.names, features), len(self.names) - 1)
        return np.where(self.names[at] == features, at, len(self.names)).astype(np.int32)

    def tag(self, words: Words) -> np.ndarray:
        scores = np.full(len(words.hashes), self.bias)
        for row in features_of(words):
            scores += self.weights[self.columns(row)]
        return marginals(scores, sentence_bounds(words), self.moves)[0]

    def score(self, chances: np.ndarray, first: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-_evidence(chances, first) @ self.scale))


def _evidence(chances: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A document's inputs to its score: a constant, the logarithm of the
    expected number of toxic tokens, and the largest chance."""
    full = np.diff(first) > 0
    total, most = np.zeros(len(full)), np.zeros(len(full))
    if full.any():
        total[full] = np.add.reduceat(chances, first[:-1][full])
        most[full] = np.maximum.reduceat(chances, first[:-1][full])
    return np.stack([np.ones(len(full)), np.log10(total + 1e-3), most], axis=1)


def _offending(features: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features found in three documents or more, and which of them stand in
    toxic documents so often that not one should by chance."""
    names, seen, bad = [], [], []
    for row in features:
        _, once = np.unique(row * np.uint64(len(toxic) + 1) + text.astype(np.uint64), return_index=True)
        found, place, counts = np.unique(row[once], return_inverse=True, return_counts=True)
        names.append(found[counts > 2])
        seen.append(counts[counts > 2])
        bad.append(np.bincount(place, toxic[text[once]], minlength=len(found))[counts > 2])
    names, seen, bad = np.concatenate(names), np.concatenate(seen), np.concatenate(bad)
    order = np.argsort(names)
    names, seen, bad = names[order], seen[order], bad[order]
    usual = (toxic.sum() + 0.5) / (len(toxic) + 1)
    share = np.clip(bad / np.maximum(seen, 1), 1e-9, 1 - 1e-9)
    ratio = bad * np.log(share / usual) + (seen - bad) * np.log((1 - share) / (1 - usual))
    return names, (ratio > np.log(max(1, len(names)))) & (share > 0.5)


def _without_copies(texts: pa.Array) -> np.ndarray:
    """Rows that share none of three MinHash values with an earlier row, so
    copies of one toxic text don't make all of its words look toxic."""
    words = words_of(texts, NOT_ALPHANUMERIC)
    runs = np.append(runs_of(words.hashes, 5), np.zeros(4, np.uint64))[: len(words.hashes)]
    kept, full = np.ones(len(texts), bool), np.flatnonzero(words.counts() > 4)
    for seed in range(1, 4) if len(full) else ():
        lowest = np.minimum.reduceat(mix(runs ^ np.uint64(seed)), words.first[full])
        later = np.ones(len(full), bool)
        later[np.unique(lowest, return_index=True)[1]] = False
        kept[full[later]] = False
    return np.flatnonzero(kept)


def fit(texts: pa.Array, toxic: np.ndarray) -> Tagger:
    """Fit the chain and the score on labelled documents."""
    kept = _without_copies(texts)
    texts, toxic = texts.take(pa.array(kept)), toxic[kept]
    words = words_of(texts, NOT_ALPHANUMERIC)
    features, text = features_of(words), words.text_of_word()
    names, offending = _offending(features, text, toxic.astype(float))
    tagger = Tagger(names, np.zeros(len(names) + 1), -4.0, np.zeros((2, 2)), np.zeros(3))
    columns = tagger.columns(features)
    marked = np.append(offending, False)[columns].any(axis=0) & (toxic[text] > 0)
    bounds = sentence_bounds(words)
    inner = np.ones(len(marked), bool)
    inner[bounds[:-1][bounds[:-1] < len(marked)]] = False
    at = np.flatnonzero(inner)
    seen_moves = np.bincount(2 * marked[at - 1] + marked[at], minlength=4).reshape(2, 2)
    past, past_bias, past_moves = np.full(len(names) + 1, 1e-6), 1e-6, np.full((2, 2), 1e-6)
    for _ in range(PASSES if marked.any() else 0):
        scores = tagger.bias + sum(tagger.weights[row] for row in columns)
        chances, expected = marginals(scores, bounds, tagger.moves)
        missing = marked - chances
        slope = sum(np.bincount(row, missing, minlength=len(names) + 1) for row in columns) - 0.01 * tagger.weights
        slope[-1] = 0
        past += slope**2
        tagger.weights += slope / np.sqrt(past)
        past_bias += missing.sum() ** 2
        tagger.bias += 0.3 * missing.sum() / np.sqrt(past_bias)
        slope_moves = seen_moves - expected
        past_moves += slope_moves**2
        tagger.moves += 0.1 * slope_moves / np.sqrt(past_moves)
    tagger.scale = _logistic(_evidence(tagger.tag(words), words.first), toxic)
    return tagger


def _logistic(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method with a small ridge."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-inputs @ weights))
        slope = inputs.T @ (labels - chance) - 0.1 * weights
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(len(weights))
        weights += np.clip(np.linalg.solve(bend, slope), -2, 2)
    return weights


def _fit_sample(sample: pa.Table) -> pa.Table:
    """The model fitted on a labelled sample, as one pickled value."""
    sample = sample.sort_by([("place", "ascending"), ("text", "ascending")]).combine_chunks()
    tagger = fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy())
    return pa.table({"tagger": [pickle.dumps(tagger)]})


def _scorer(tagger: Tagger):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", 1 << 20):
            words = words_of(batch["text"], NOT_ALPHANUMERIC)
            chances = tagger.tag(words)
            hit = np.flatnonzero(chances >= 0.5)
            text = words.text_of_word()[hit]
            new = np.ones(len(hit), bool)
            new[1:] = (hit[1:] != hit[:-1] + 1) | (text[1:] != text[:-1])
            chars = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))
            base = chars[words.text_starts[text]]
            begins = (chars[words.starts[hit]] - base)[new]
            ends = (chars[words.ends[hit]] - base)[np.append(new[1:], True)[: len(hit)]]
            spans = pa.StructArray.from_arrays([pa.array(begins, pa.int32()), pa.array(ends, pa.int32())], ["start", "end"])
            cuts = np.searchsorted(text[new], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(tagger.score(chances, words.first)), pa.ListArray.from_arrays(pa.array(cuts), spans)],
                names=["doc_id", "score", "spans"],
            )

    return score


def toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Rows (doc_id, score, spans), one per document.

    ``labels`` has rows (doc_id, toxic) that mark documents as toxic (1) or not
    (0).  The model is fitted on up to ``sample_rows`` of them, chosen by a hash
    of doc_id; one task fits it and only the model reaches the driver.
    ``score`` is the chance that the document is toxic, ``spans``
    the character offsets of its toxic passages.  A null text counts as an
    empty one, which has no spans and a low score.  Without labels of both
    kinds no token is toxic and all scores are the share of toxic labels.
    """
    ship_package(documents.sparkSession)
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"))
    chosen = (
        known.join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("place", F.xxhash64("doc_id"))
        .orderBy("place", "doc_id")
        .limit(sample_rows)
    )
    sample = docs.join(F.broadcast(chosen), "doc_id").select("place", "text", "toxic")
    fitted = sample.groupBy().applyInArrow(_fit_sample, "tagger binary").first()
    tagger = pickle.loads(fitted["tagger"]) if fitted else fit(pa.array([], pa.string()), np.zeros(0))
    return docs.mapInArrow(_scorer(tagger), "doc_id long, score double, spans array<struct<start: int, end: int>>")


def toxicity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score ``documents``, learning from three quarters of ``labels`` and
    holding out the rest, chosen by a checksum of doc_id."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(~held_out)
    return toxicity(documents, labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "spans"
    )
