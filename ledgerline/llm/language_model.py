"""Scores of texts by a bigram model with deleted interpolation.

The probability of a word mixes its share after the previous word with its share overall. How much each counts depends
on how often the previous word was seen; expectation-maximisation learns these weights from counts that were held out
of the shares. The model is then counted again over all training documents. Words never seen share the probability
that new words have in the held-out documents.

Documents are grouped into chunks of some megabytes. A chunk asks for the counts of its distinct words and pairs of
words, and scores its texts with the answers. It sends one packed list of keys to each of many ranges of keys; a range
adds up what all chunks sent and answers each list with one of counts. So a frequent word costs a chunk one entry, no
task holds more than a chunk or a range, and no table of words or pairs is ever broadcast.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.hashing import hashed_words, mixed
from ledgerline.llm.tables import SharedTables

#: UTF-8 bytes of text in a chunk, on average, and for each range of keys.
CHUNK_BYTES = 8_000_000
RANGE_BYTES = 16_000_000
#: The token that ends every document, and precedes its first word.
END = np.uint64(0x9E3779B97F4A7C15)
ROUNDS = 30
#: What a chunk's documents are for: shares, weights of the shares, or neither.
FITTED, HELD, OTHER = range(3)


def remainder(key: Column, divisor: int, salt: str = "") -> Column:
    return F.crc32(F.concat(F.coalesce(key.cast("string"), F.lit("")), F.lit(salt)).cast("binary")) % divisor


class Tokens(NamedTuple):
    """Sorted distinct keys of words (even) and pairs (odd) with their counts, and for each token where its keys are."""

    keys: np.ndarray
    times: np.ndarray
    text: np.ndarray
    word: np.ndarray
    before: np.ndarray
    pair: np.ndarray


def tokens_of(texts: pa.ChunkedArray) -> Tokens:
    distinct, places, ends = hashed_words([(x or "").encode().lower() for x in texts.to_pylist()])
    text = np.insert(np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0)), ends, range(len(ends)))
    places = np.insert(places, ends, len(distinct))
    words = np.append(distinct, END)
    # An end token precedes the first word of each text, also of the chunk's first.
    before = np.concatenate([places[-1:], places[:-1]])
    one = np.uint64(1)
    pairs, pair = np.unique((mixed(words[before]) + words[places]) | one, return_inverse=True)
    keys, at = np.unique(np.concatenate([words & ~one, pairs]), return_inverse=True)
    word_at, pair_at = at[: len(words)], at[len(words) :]
    word, pair = word_at[places], pair_at[pair]
    times = np.bincount(word, minlength=len(keys)) + np.bincount(pair, minlength=len(keys))
    return Tokens(keys, times, text, word, word_at[before], pair)


def packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers, first the lowest byte of each, then the next: small ones leave runs of zeros to compress."""
    return numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()


def asker(ranges: int):
    """A function for applyInArrow: a chunk's documents to its keys and their counts, one row per range of keys."""

    def ask(docs: pa.Table) -> pa.Table:
        chunk, tokens = docs["chunk"][0].as_py(), tokens_of(docs["text"])
        range_of = ((tokens.keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
        cuts = [0, *np.flatnonzero(np.diff(range_of)) + 1, len(range_of)]
        slices = [slice(*x) for x in zip(cuts, cuts[1:])]
        counted = chunk % 3 != OTHER
        return pa.table({
            "chunk": pa.array([chunk] * len(slices), pa.int64()),
            "range": pa.array(range_of[cuts[:-1]].astype(np.int64)),
            "keys": pa.array([packed(np.diff(tokens.keys[x], prepend=np.uint64(0))) for x in slices], pa.binary()),
            "times": pa.array([packed(tokens.times[x]) if counted else None for x in slices], pa.binary())})

    return ask


def answer(asked: pa.Table) -> pa.Table:
    """For applyInArrow: the counts of a range's keys in fitted and in all training documents, for each chunk's list.

    The first row also has sums over the range's words: tokens, words, tokens in fitted documents, and those in held-out
    ones of all words and of words that no fitted document has.
    """
    chunks = asked["chunk"].to_numpy()
    lists = [np.cumsum(unpacked(x.as_py()).view(np.uint64), dtype=np.uint64) for x in asked["keys"]]
    keys, at = np.unique(np.concatenate(lists), return_inverse=True)
    cuts = np.cumsum([0, *map(len, lists)])
    fitted, held = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    slices = [at[a:b] for a, b in zip(cuts, cuts[1:])]
    for chunk, places, times in zip(chunks, slices, asked["times"]):
        if times.is_valid:  # the keys of one list are distinct
            (fitted if chunk % 3 == FITTED else held)[places] += unpacked(times.as_py())
    count, word = fitted + held, keys & np.uint64(1) == 0
    sums = [count[word].sum(), (count[word] > 0).sum(), fitted[word].sum(), held[word].sum(),
            held[word & (fitted == 0)].sum()]
    return pa.table({
        "chunk": asked["chunk"], "range": asked["range"],
        "fitted": pa.array([packed(fitted[x]) if c % 3 == HELD else None for c, x in zip(chunks, slices)], pa.binary()),
        "count": pa.array([packed(count[x]) for x in slices], pa.binary()),
        "sums": pa.array([list(map(int, sums))] + [None] * (len(slices) - 1), pa.list_(pa.int64()))})


def answered(answers: pa.Table, name: str) -> np.ndarray:
    """Counts of all keys of a chunk, in the order of the keys."""
    return np.concatenate([unpacked(x.as_py()) for x in answers.sort_by("range")[name]])


def bucket(count: np.ndarray) -> np.ndarray:
    """Whole doublings of a count, from 0 for none."""
    return np.log2(count + 1.5).astype(int)


def held_out_cells(total: int, new: float):
    """A function for applyInArrow: how often held-out words have which ratio of shares, by bucket.

    The ratio is that of a word's share after the previous word to its share overall. The weights depend on it alone;
    steps of an eighth of a doubling keep the table small.
    """

    def cells(docs: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, fitted = tokens_of(docs["text"]), answered(answers, "fitted")
        pair, before, word = fitted[tokens.pair], fitted[tokens.before], fitted[tokens.word]
        seen = pair > 0
        step = np.full(len(pair), -(1 << 20))
        step[seen] = np.round(8 * np.log2(pair[seen] / before[seen] * (total / (1 - new)) / word[seen]))
        found, held = np.unique(np.stack([bucket(before), step]), axis=1, return_counts=True)
        return pa.table({"bucket": found[0], "step": found[1], "held": held})

    return cells


def pair_weights(cells: pd.DataFrame) -> np.ndarray:
    """Weight of the share after the previous word, for each bucket of that word's count.

    A word never seen has no shares after it, so the first weight is 0.
    """
    at, held = cells["bucket"].to_numpy(np.int64), cells["held"].to_numpy(np.int64)
    ratio = np.exp2(cells["step"].to_numpy(float) / 8)
    weights = np.full(64, 0.5)
    for _ in range(ROUNDS):
        part = weights[at] * ratio
        # A count of one for each part settles buckets that held-out documents hardly reach.
        weights = ((np.bincount(at, held * part / (part + 1 - weights[at]), 64) + 1) / (np.bincount(at, held, 64) + 2))
    weights[0] = 0
    return weights


def scorer(weights: np.ndarray, total: int, distinct: int, new: float):
    """A function for applyInArrow: the scores of a chunk's documents."""

    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, count = tokens_of(docs["text"]), answered(answers, "count")
        pair, before, word = count[tokens.pair], count[tokens.before], count[tokens.word]
        weight = weights[bucket(before)]
        overall = np.where(word > 0, (1 - new) * word / max(total, 1), new)
        share = weight * pair / np.maximum(before, 1) + (1 - weight) * overall
        base = np.log10((word + 0.1) / (total + 0.1 * (distinct + 1)))
        sums = lambda x: np.bincount(tokens.text, x, docs.num_rows)
        whole = lambda x: pa.array(sums(x).astype(np.int64))
        return pa.table({
            "doc_id": docs["doc_id"], "n_tokens": whole(None), "n_known": whole(word > 0),
            "train_tokens": pa.array(np.full(docs.num_rows, total)), "base_score": sums(base),
            "score": sums(np.log10(share))})

    return score


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    ``training`` tells from a row's columns whether the model may learn from it. Words are what ASCII white space
    separates, with A-Z in lower case; one end token follows them, also in null and empty texts. n_known counts the
    tokens seen in training, train_tokens all tokens there. base_score is the log10 probability of the text by
    smoothed word shares, (count + 0.1) / (train_tokens + 0.1 * (words + 1)); score is that of the interpolated
    model. Without training documents all words are unknown. Rows that repeat a doc_id are scored each.
    """
    shared = SharedTables(docs.sparkSession, "language-model")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    use = (F.when(~F.coalesce(training, F.lit(False)), OTHER)
           .when(remainder(F.col("doc_id"), 8, " weights") == 0, HELD).otherwise(FITTED))
    chunk = F.expr(f"pmod(xxhash64(doc_id, text), {size // CHUNK_BYTES + 1})") * 3 + use
    texts = docs.select(F.col("doc_id").cast("long"), "text", chunk.alias("chunk"))
    answers = shared.write(
        texts.groupBy("chunk").applyInArrow(asker(size // RANGE_BYTES + 1), "chunk long, range long, keys binary, times binary")
        .groupBy("range").applyInArrow(answer, "chunk long, range long, fitted binary, count binary, sums array<long>"),
        "answers")
    total, distinct, fitted, held, unseen = answers.agg(
        *[F.coalesce(F.sum(F.col("sums")[i]), F.lit(0)) for i in range(5)]).first()
    new = (unseen + 1) / (held + 2)
    of_chunks = lambda a, b: a.groupBy("chunk").cogroup(b.groupBy("chunk"))
    is_held = F.col("chunk") % 3 == HELD
    cells = (of_chunks(texts.where(is_held), answers.where(is_held).select("chunk", "range", "fitted"))
             .applyInArrow(held_out_cells(fitted, new), "bucket long, step long, held long")
             .groupBy("bucket", "step").agg(F.sum("held").alias("held")).toPandas())
    return of_chunks(texts, answers.select("chunk", "range", "count")).applyInArrow(
        scorer(pair_weights(cells), total, distinct, new),
        "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
