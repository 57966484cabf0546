"""Tag toxic words with a linear-chain conditional random field and score whole texts by its marginals."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.llm.text import Words, bare_word_hashes, beginnings, raw_bytes, slices, split_words

#: Labelled texts that the model is fitted on, at most, by label (clean, toxic).
SAMPLE = (3000, 1000)
#: Features of less weight than this are left out of the fitted model.
LEAST_WEIGHT = 0.1
#: Words in a chain. Longer texts are tagged in several.
CHAIN = 64
#: Chains that advance together, so that fitting holds little more than the words themselves.
TOGETHER = 4096
#: Bytes of text that a task scores at a time.
SCORED = 1 << 20
STEPS, RATE, DECAY = 40, 0.5, 1e-7
TOXIC = 0.7
#: What makes a feature toxic: its share of places in toxic texts, and how often chance may find one.
SHARE, CHANCE = 0.8, 0.05

SPANS = "array<struct<start: long, end: long>>"


def features(words: Words) -> np.ndarray:
    """Hashes of three features a word: the word itself and its first 4 and 5 bytes; 0 for what is missing."""
    parts = np.stack([bare_word_hashes(words), beginnings(words, 4), beginnings(words, 5)], axis=1)
    return np.where(parts == 0, parts, parts ^ np.arange(3, dtype=np.uint64))


def chains(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(places, inside): the words of each chain, padded to ``CHAIN``, and which of them exist."""
    per_text = -(-words.counts() // CHAIN)
    text = np.repeat(np.arange(len(per_text)), per_text)
    start = words.first[text] + (np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)) * CHAIN
    places = start[:, None] + np.arange(CHAIN)
    inside = places < words.first[text + 1][:, None]
    return np.minimum(places, max(0, len(words.start) - 1)), inside


def forward_backward(lean: np.ndarray, inside: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each word is toxic, and expected moves between states (clean 0, toxic 1).

    ``lean`` is a word's evidence for toxic (log odds), ``moves`` the score of each
    change of state. All chains advance together, one word at a time.
    """
    count, length = lean.shape
    step, odds = np.exp(moves), np.exp(np.clip(lean, -30, 30))
    ahead = np.empty((length, count, 2))
    behind = np.ones((length, count, 2))
    now = np.ones((count, 2))
    for t in range(length):
        now = now @ step if t else now.copy()
        now[:, 1] *= odds[:, t]
        now /= now.sum(1, keepdims=True)
        ahead[t] = now
    expected = np.zeros((2, 2))
    now = np.ones((count, 2))
    for t in range(length - 1, 0, -1):
        into = now.copy()
        into[:, 1] *= odds[:, t]
        pair = ahead[t - 1][:, :, None] * step * into[:, None, :]
        there = inside[:, t]
        expected += (pair[there] / pair[there].sum((1, 2), keepdims=True)).sum(0)
        now = np.where(there[:, None], into @ step.T, 1.0)
        now /= now.sum(1, keepdims=True)
        behind[t - 1] = now
    both = ahead * behind
    return (both[:, :, 1] / both.sum(2)).T, expected


def label_words(codes: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which words of the labelled texts are toxic, as far as the texts' labels tell.

    ``codes`` numbers the features of each word, ``text`` is each word's text. A
    feature marks toxic words if at least ``SHARE`` of its places are in toxic texts and chance
    would bring one such feature about in no more than ``CHANCE`` fits. A few wrong labels change neither.
    Copies of a text repeat the words before, so they count once.
    """
    count, bad = int(codes.max()) + 1, toxic[text]
    before = np.roll(codes[:, 0], 1).astype(np.int64)
    hits, clean = (np.bincount(np.unique(before[side, None] * count + codes[side]) % count, minlength=count) for side in (bad, ~bad))
    places = np.maximum(hits + clean, 1)
    share, usual = hits / places, max(hits.sum(), 1) / max(places.sum(), 2)
    with np.errstate(divide="ignore", invalid="ignore"):
        # how far the share is from the usual one, so that chance is below exp(-places * surprise)
        surprise = share * np.log(share / usual) + np.where(share < 1, (1 - share) * np.log((1 - share) / (1 - usual)), 0)
    telling = (share >= SHARE) & (places * surprise > np.log(count / CHANCE))
    return telling[codes].any(1) & bad


def fit_tagger(words: Words, codes: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, float, np.ndarray]:
    """(features, weights, bias, moves) that make the labelled words most likely, by gradient steps on the chains."""
    at, used = pd.factorize(codes.ravel())
    order = np.argsort(used)
    rank = np.empty(len(used), np.int32)
    rank[order] = np.arange(len(used), dtype=np.int32)
    used, at = used[order], rank[at].reshape(codes.shape)
    truth = label_words(at, words.text_of(), toxic)
    places, inside = chains(words)
    marks, follows = truth[places], inside[:, 1:]
    observed = np.array([[((marks[:, :-1] == a) & (marks[:, 1:] == b) & follows).sum() for b in (0, 1)] for a in (0, 1)])
    value = np.zeros(len(used) + 5)
    value[-5] = -3.0
    mean, square, chance = np.zeros_like(value), np.zeros_like(value), np.zeros(len(codes))
    for n in range(1, STEPS + 1):
        lean = sum(value[column] for column in at.T) + value[-5]
        expected = np.zeros((2, 2))
        for low in range(0, len(places), TOGETHER):
            here, real = places[low:low + TOGETHER], inside[low:low + TOGETHER]
            found, moved = forward_backward(np.where(real, lean[here], 0.0), real, value[-4:].reshape(2, 2))
            chance[here[real]] = found[real]
            expected += moved
        miss = truth - chance
        slope = np.concatenate([sum(np.bincount(column, miss, len(used)) for column in at.T), [miss.sum()], (observed - expected).ravel()])
        slope = slope / len(codes) - DECAY * value
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        value += RATE * mean / (1 - 0.9 ** n) / (np.sqrt(square / (1 - 0.99 ** n)) + 1e-6)
    strong = np.flatnonzero((np.abs(value[:-5]) >= LEAST_WEIGHT) & (used > 0))
    return used[strong], value[strong], float(value[-5]), value[-4:].reshape(2, 2)


def tag(words: Words, codes: np.ndarray, known: np.ndarray, weights: np.ndarray, bias: float, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probability of being toxic, and each text's expected number of toxic words."""
    chance = np.zeros(len(codes))
    if len(codes) and len(known):
        at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
        lean = np.where(known[at] == codes, weights[at], 0.0).sum(1) + bias
        places, inside = chains(words)
        found, _ = forward_backward(np.where(inside, lean[places], 0.0), inside, moves)
        chance[places[inside]] = found[inside]
    return chance, np.bincount(words.text_of(), chance, len(words.first) - 1)


def log_odds(total: np.ndarray, level: float, slope: float) -> np.ndarray:
    return np.clip(level + slope * np.log(total + 0.01), -30, 30)


def fit_scale(total: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the texts' labels on their expected toxic words, by Newton steps with a small ridge."""
    rows = np.stack([np.ones(len(total)), np.log(total + 0.01)], axis=1)
    value = np.zeros(2)
    for _ in range(30):
        guess = 1 / (1 + np.exp(-np.clip(rows @ value, -30, 30)))
        bend = (rows * (guess * (1 - guess))[:, None]).T @ rows + 0.05 * np.eye(2)
        value += np.linalg.solve(bend, rows.T @ (toxic - guess) - 0.05 * value)
    return float(value[0]), float(value[1])


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, chosen by id, whose labels are never used for fitting."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: tuple[int, int] = SAMPLE) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_spans`` (character ranges, end excluded) to every row of ``docs``.

    ``labels`` (``doc_id``, ``toxic``) marks whole texts. The tagger is fitted on
    the labelled documents outside the held-out third: at most ``sample`` clean and
    toxic ones, chosen by a hash of the id. Words that only toxic texts use are
    labelled as toxic there, and the random field learns them with their
    beginnings and the order of states. Each text is then tagged in full; its score
    rises with the number of toxic words that the marginals expect, and runs of
    words with a marginal of one half or more are its spans.

    Only texts count: ids and other columns are no inputs of a score. Null and
    empty texts are scored as texts without toxic words. Without labelled texts of both
    kinds every score is the same low one. Columns with the added names are replaced.
    """
    docs = docs.drop("toxicity", "toxic_spans")
    marks = labels.where("toxic is not null").where(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [marks.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for kind, most in enumerate(sample)]
    table = (docs.select("doc_id", F.col("text").cast("string").alias("text"))
             .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").orderBy("doc_id").select("text", "toxic").toArrow())
    toxic = table.column("toxic").to_numpy() == 1
    if toxic.any() and not toxic.all():
        words = split_words(table.column("text"))
        codes = features(words)
        tagger = fit_tagger(words, codes, toxic)
        scale = fit_scale(tag(words, codes, *tagger)[1], toxic)
    else:
        tagger, scale = (np.empty(0, np.uint64), np.empty(0), 0.0, np.zeros((2, 2))), (-3.0, 0.0)
    model = docs.sparkSession.sparkContext.broadcast((tagger, scale))

    def spans(words: Words, chance: np.ndarray) -> list[list[dict]]:
        out: list[list[dict]] = [[] for _ in words.counts()]
        text, bad = words.text_of(), np.flatnonzero(chance >= 0.5)
        if len(bad):
            breaks = np.flatnonzero((np.diff(bad) > 1) | (np.diff(text[bad]) > 0)) + 1
            for run in np.split(bad, breaks):
                out[text[run[0]]].append((int(words.start[run[0]]), int(words.end[run[-1]])))
        return out

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger, scale = model.value
        for batch in slices(batches, limit=SCORED):
            words = split_words(batch.column("text"))
            chance, total = tag(words, features(words), *tagger)
            value = 1 / (1 + np.exp(-log_odds(total, *scale)))
            found = []
            for ranges, begin in zip(spans(words, chance), raw_bytes(batch.column("text"))[1].tolist()):
                place = lambda byte, begin=begin: len(words.data[begin:byte].tobytes().decode())
                found.append([{"start": place(a), "end": place(b)} for a, b in ranges])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(value), pa.array(found, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                                             names=[*batch.schema.names, "toxicity", "toxic_spans"])

    schema = docs.withColumns({"toxicity": F.lit(0.0), "toxic_spans": F.lit(None).cast(SPANS)}).schema
    return docs.mapInArrow(score, schema)


def scored_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's toxicity, whether it was held out from fitting, and the decision at 0.7."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(docs, spark.read.parquet(f"{base}/labels.parquet"))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"), F.col("toxic_spans").alias("spans"))
