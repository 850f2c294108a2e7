"""Near vectors, vector codes and importance resampling against brute force, on rows built here."""

import collections
import hashlib
import math
import re
import zlib

import numpy as np
import pytest

from ledgerline.llm import importance_sampling, vector_codes, vector_graph

SCHEMA = "vec_id long, embedding array<double>, label int, row long, ball long, shard string"


def vector_rows():
    """Scattered vectors, close and wide groups, equal and opposite ones, and rows that don't count."""
    rng = np.random.default_rng(11)
    scattered = rng.normal(size=(400, 32))
    close = scattered[0] + 0.1 * rng.normal(size=(300, 32))
    wide = scattered[1] + 0.33 * rng.normal(size=(200, 32))
    equal = np.repeat(scattered[2:3], 150, axis=0) * rng.integers(1, 9, (150, 1))
    rows = [x.tolist() for x in np.concatenate([scattered, close, wide, equal, -equal[:3]])]
    odd = [None, [], [None] * 32, [float("nan")] + [1.0] * 31, [float("inf")] + [1.0] * 31, [0.0] * 32, [1.0] * 31]
    return [(i * 7 % 2003, x, i % 3 or None, 0, 0, "clash") for i, x in enumerate(rows + odd)]


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(vector_rows(), SCHEMA).repartition(5).cache()


def brute_links(rows):
    usable = {i: np.array(x, float) for i, x, *_ in rows
              if x and len(x) == 32 and None not in x and np.isfinite(x).all() and any(x)}
    ids = sorted(usable)
    units = np.array([usable[i] / np.linalg.norm(usable[i]) for i in ids])
    linked = units @ units.T >= 0.9
    component = np.arange(len(ids))
    while True:
        least = np.where(linked, component, len(ids)).min(1)
        if (least == component).all():
            break
        component = least
    found = {i: (int(linked[at].sum()) - 1, ids[component[at]]) for at, i in enumerate(ids)}
    return {i: found.get(i, (0, i)) for i, *_ in rows}


@pytest.mark.parametrize(("shard", "most", "block"), [(1000, 3000, 256), (100, 150, 16)])
def test_near_vectors(monkeypatch, vectors, shard, most, block):
    """In one shard, and in many that are split."""
    monkeypatch.setattr(vector_graph, "SHARD_ROWS", shard)
    monkeypatch.setattr(vector_graph, "MOST_ROWS", most)
    monkeypatch.setattr(vector_graph, "BLOCK_ROWS", block)
    want = brute_links(vector_rows())
    found = {r.vec_id: r for r in vector_graph.find_near_vectors(vectors).collect()}
    assert found.keys() == want.keys()
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())
    assert all(found[i].n_links <= links for i, (links, _) in want.items())
    assert sum(r.n_links for r in found.values()) >= 0.98 * sum(links for links, _ in want.values())
    assert sum(found[i].component_id == component for i, (_, component) in want.items()) >= 0.98 * len(want)


def test_near_vectors_of_nothing_and_of_repeated_rows(spark, vectors):
    assert vector_graph.find_near_vectors(vectors.where("false")).isEmpty()
    assert vector_graph.find_near_vectors(vectors.where("embedding is null")).first().asDict() == {
        "vec_id": vectors.where("embedding is null").first().vec_id, "n_links": 0,
        "component_id": vectors.where("embedding is null").first().vec_id, "kept": True}
    same = spark.createDataFrame([(5, [1.0, 2.0]), (5, [1.0, 2.0]), (None, [2.0, 4.0])], "vec_id long, embedding array<float>")
    found = vector_graph.find_near_vectors(same).collect()
    assert sorted((str(r.vec_id), r.n_links, r.component_id) for r in found) == [("5", 2, 5), ("5", 2, 5), ("None", 2, 5)]


def test_a_search_finds_all_that_is_near():
    """The beam widens until it holds a whole neighbourhood."""
    rng = np.random.default_rng(2)
    x = np.concatenate([rng.normal(size=(600, 16)), rng.normal(size=16) + 0.1 * rng.normal(size=(150, 16))])
    x = (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)
    found = np.zeros((len(x), len(x)), bool)
    edges = vector_graph.pruned_lists(x @ x.T)
    for query, near, _ in vector_graph.search(x, edges, x, lambda q, at, cosine: cosine >= 0.9, 8):
        found[query, near] = True
    want = x @ x.T >= 0.9
    assert (found & want).sum() >= 0.98 * want.sum()


def test_vector_codes(vectors):
    """Equal to assigning every part by its distances to all entries."""
    rows = sorted((i, x, label) for i, x, label, *_ in vector_rows()
                  if x and len(x) == 32 and None not in x and np.isfinite(x).all())
    parts = np.floor(256 * np.array([x for _, x, _ in rows])).astype(int).reshape(len(rows), 4, 8)
    books = parts[:10].swapaxes(0, 1).copy()
    for turn in range(3):
        away = ((parts[:, :, None] - books) ** 2).sum(3)
        codes = away.argmin(2)
        for part, entry in np.ndindex(4, 10) if turn < 2 else ():
            members = parts[codes[:, part] == entry, part]
            if len(members):
                books[part, entry] = members.sum(0) // len(members)
    errors, by_label = away.min(2).sum(1), collections.Counter()
    for (_, _, label), error in zip(rows, errors):
        by_label[label] += int(error)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    want = [(i, bytes(code.tolist()).hex(), int(error), by_label[label], digest)
            for (i, _, label), code, error in zip(rows, codes, errors)]
    assert sorted(map(tuple, vector_codes.compress(vectors, n_parts=4, n_entries=10).collect())) == want


def test_vector_codes_of_few_rows(spark, vectors):
    assert vector_codes.compress(vectors.where("false")).isEmpty()
    few = spark.createDataFrame([(1, [0.5, -0.001]), (1, [0.5, -0.001]), (None, [9e9, 0.0])], "vec_id long, embedding array<float>")
    assert [(r.vec_id, r.code, r.error, r.label_error) for r in vector_codes.compress(few, n_parts=2).collect()] == [
        (1, "0000", 0, 0)] * 2
    with pytest.raises(ValueError):
        vector_codes.compress(few, n_parts=16)


def brute_draw(docs, target, percent, least_words, longest):
    low = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(low))
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return [zlib.crc32(x.encode()) % 10_000 for x in runs], len(words)

    of = [features(text) for _, text in docs]
    s, t = (collections.Counter(b for buckets in x for b in buckets)
            for x in ([b for b, _ in of], [features(text)[0] for text in target]))
    scale = (s.total() + 10_000, t.total() + 10_000)
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * scale[0] / ((s[b] + 1) * scale[1])))
    rows = []
    for (doc_id, _), (buckets, n_words) in zip(docs, of):
        uniform = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16) + 0.5
        weight = sum(map(gain, buckets))
        rows.append([doc_id, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log(uniform / 2**32))), n_words])
    able = sorted((r for r in rows if r[4] >= least_words), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    for rank, r in enumerate(able[: len(able) * percent // 100]):
        r[4] = rank + 1
    for r in able[len(able) * percent // 100 :]:
        r[4] = None
    return sorted(([*r[:4], r[4] if r in able else None] for r in rows), key=str)


@pytest.mark.parametrize(("percent", "longest"), [(10, 1), (55, 2), (100, 1), (0, 1)])
def test_draw_like_a_target(spark, percent, longest):
    rng = np.random.default_rng(4)
    texts = [" ".join(f"{'Wort' if i % 3 else 'word'}{x}é" for x in rng.integers(0, 50, rng.integers(0, 9))) for i in range(300)]
    docs = [*enumerate(texts), (7, texts[7]), (7, texts[7]), (None, "word1 word2 word3"), (900, None), (901, ""),
            (902, "same " * 60_000), (903, "-_`{Ünï"), (904, "a-b_c D9\x00e\tf")]
    target = ["word1é WORD2é", None, "", "word3é"]
    table = spark.createDataFrame([(*r, "clash", 0) for r in docs], "doc_id long, text string, score string, rank long")
    found = importance_sampling.draw_like(
        table, spark.createDataFrame([(x,) for x in target], "text string"), percent, 3, longest).collect()
    assert sorted((list(r) for r in found), key=str) == brute_draw(docs, target, percent, 3, longest)


def test_draw_from_or_like_nothing(spark):
    docs = spark.createDataFrame([(i, f"one two three {i}") for i in range(20)], "doc_id long, text string")
    assert importance_sampling.draw_like(docs.where("false"), docs).isEmpty()
    assert importance_sampling.draw_like(docs, docs.where("false"), 10, 1).where("rank is not null").count() == 2
