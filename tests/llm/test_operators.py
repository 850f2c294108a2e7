"""Text operators against brute force, exact round trips and held-out labels, on small tables with odd rows."""

import collections
import hashlib
import math
import os
import re
import zlib
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import (decontamination, exact_dedup, jaccard_join, jobs, language_id, language_model, packing,
                            quality, secret_scan, sharding, toxicity)

SCHEMA = "doc_id long, text string, source string, digest string, row long, node long"
WORDS = [f"w{i}" for i in range(60)]


def odd_rows():
    """Nulls, empty and long texts, equal rows, repeated ids and near copies."""
    base = " ".join(WORDS)
    rows = [(1, base, "a"), (2, base.replace("w30", "other"), "a"), (3, base.replace(" ", " \n", 3), "b"),
            (4, None, None), (5, "", "b"), (6, "two words", "b"), (7, "Two  Words", None), (8, "x " * 30_000, "a"),
            (9, " ".join(reversed(WORDS)), "a"), (9, " ".join(reversed(WORDS)), "a"), (None, "no id here", "a"),
            (10, base.replace("w5 ", "y ").replace("w50", "z"), "a"), (11, "  tabs\t\tand  spaces  é ", "c")]
    return [(*r, "clash", 0, 0) for r in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_exact_copies(docs, empty):
    groups = collections.defaultdict(list)
    for doc_id, text, *_ in odd_rows():
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    want = sorted((str(i), str(min((x for x in ids if x is not None), default=None)), len(ids),
                   hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids)
    found = exact_dedup.find_copies(docs, fan_in=2).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in found) == want
    assert sum(r.kept for r in found) == len(groups)
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_dedup.find_copies(empty).isEmpty()


def brute_components(rows, width, percent):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    of = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                of = [of[j] if x == of[i] else x for x in of]
    least = {c: min((rows[i][0] for i, x in enumerate(of) if x == c and rows[i][0] is not None), default=None)
             for c in of}
    return sorted(((rows[i][0], len(sets[i]), least[c]) for i, c in enumerate(of)), key=str)


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_near_copies_of_odd_rows(docs, width, percent):
    found = [tuple(r)[:3] for r in jaccard_join.find_near_copies(docs, width, percent).collect()]
    assert sorted(found, key=str) == brute_components([r[:2] for r in odd_rows()], width, percent)


def test_a_large_group_of_near_copies(spark):
    """Members link through one another, often without being close to any common text."""
    random = np.random.default_rng(3)
    rows = []
    for i in range(250):
        words = [f"w{j}" for j in range(150)]
        for at in random.choice(150, random.integers(0, 7), False):
            words[at] = f"v{random.integers(4)}"
        rows.append((i, " ".join(words)))
    found = jaccard_join.find_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90)
    assert sorted((tuple(r)[:3] for r in found.collect()), key=str) == brute_components(rows, 3, 90)


def test_near_copies_of_nothing(empty):
    assert jaccard_join.find_near_copies(empty).isEmpty()


def test_benchmark_passages(spark, docs, empty):
    items = spark.createDataFrame([(1, " ".join(WORDS[10:25]).upper()), (2, "two words"), (3, None), (4, "..."),
                                   (5, " ".join(WORDS[:10] + ["q"] * 10))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in decontamination.find_passages(docs, items).collect()}
    assert found == {(1, 1): 1, (2, 1): 1, (3, 1): 1, (10, 1): 1, (6, 2): 1, (7, 2): 1}
    left = decontamination.drop_contaminated(docs, items)
    assert left.columns == docs.columns and left.count() == docs.count() - 6
    assert decontamination.find_passages(docs, items.where("false")).isEmpty()
    assert decontamination.find_passages(empty, items).isEmpty()


def test_passages_of_items_without_an_id(spark, docs):
    """Each text is an item of its own, so the long one can't hide the others."""
    items = spark.createDataFrame([(None, " ".join(WORDS[10:25])), (None, " ".join(f"v{i}" for i in range(99))),
                                   (None, "two words"), (None, "Two words!")], "item_id long, text string")
    for limit in ("10m", "-1"):  # joins by broadcast and by sorting
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        found = decontamination.find_passages(docs, items).collect()
        assert sorted((r.doc_id, r.item_id) for r in found) == [(i, None) for i in (1, 2, 3, 6, 7, 10)]
        assert decontamination.drop_contaminated(docs, items).count() == docs.count() - 6
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_packing_round_trip(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    wanted = collections.Counter()
    for doc_id, text, *_ in odd_rows():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        wanted[doc_id, len(ids)] += len(ids)
        if doc_id == 11:
            eleven = ids
    found, lengths = collections.Counter(), collections.defaultdict(list)
    for r in packing.pack_documents(docs, path, size=256).collect():
        found[r.doc_id, r.doc_tokens] += r.length
        lengths[r.sequence_id].append((r.offset, r.length))
        if r.doc_id == 11:
            assert zlib.crc32(eleven[r.start:r.start + r.length].tobytes()) == r.ids_crc32
    assert found == wanted
    for pieces in lengths.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 256 and ends[-1].bit_count() == 1
    assert packing.pack_documents(empty, path).isEmpty()


def test_added_tokens_have_one_id():
    """The texts are made up; the ids are those of the tokenizers library."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ours, theirs = packing.WordIds(path), Tokenizer.from_file(path)
    for text in ("<|endoftext|>", "one <|endoftext|> two", "one<|endoftext|>two  <|endoftext|>\n", "<|endoftext", "a b  c "):
        assert np.frombuffer(ours.of_text(text), "<u4").tolist() == theirs.encode(text, add_special_tokens=False).ids


def test_text_of_new_words_is_encoded_in_one_call(monkeypatch):
    """The words are made up; calls of their own for words not seen before took most of the time."""
    ours, calls = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), []
    encode = ours.encoding.encode_to_numpy
    monkeypatch.setattr(ours.encoding, "encode_to_numpy", lambda text, **kw: calls.append(text) or encode(text, **kw))
    text = " ".join(f"word{i}" for i in range(100))
    assert ours.encoding.decode(np.frombuffer(ours.of_text(text), "<u4").tolist()) == text
    assert calls == [text]


def test_small_sources_spread_over_all_shards(spark):
    """300 rows of one source and 300 sources of one row; sizes and checksums are those of the texts."""
    rows = [(i, f"text {i} é", "big" if i < 300 else f"small {i}") for i in range(600)]
    placed = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string, source string"), 4).collect()
    big = collections.Counter(r.shard for r in placed if r.source == "big")
    assert collections.Counter(r.shard for r in placed) == {i: 150 for i in range(4)}
    assert all(50 <= big[i] <= 100 for i in range(4))
    for r in placed:
        text = rows[r.doc_id][1].encode()
        assert (r.size, r.text_crc32, r.source) == (len(text) + 1, zlib.crc32(text), rows[r.doc_id][2])


def test_shards_hold_the_same_mixture(docs, empty):
    rows = sharding.assign_shards(docs, n_shards=4).collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert sorted(map(len, slots.values())) == [3, 3, 3, 4]
    assert sharding.assign_shards(empty).isEmpty()


def test_secrets(spark):
    body = "a" * 30  # the credentials here are made up for the test
    check, value = "", zlib.crc32(body.encode())
    for _ in range(6):
        value, digit = divmod(value, 62)
        check = secret_scan.BASE_62[digit] + check
    leading = len(re.match("[0-9a-f]*", check)[0])
    texts = ['é PassWord: "abcdefghijkl"', "token: password: abcdefghijklm", "AKIA" + "X" * 14, "0123456789abcdef!",
             f"ghp_{body}{check}", f"ghp_{body}{'0' * 6}", None, "", "secret=short"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.spans for r in secret_scan.find_secrets(table).orderBy("doc_id").collect()] == [
        "assign:2:25", "", "access:0:18", "hex:0:16", f"checked:0:40,hex:4:{34 + leading}",
        "hex:4:40", "", "", ""]


def test_language_model_base_and_gain(spark, sf001):
    docs = documents(spark, sf001)
    rows = {r.doc_id: (r.text or "").encode().lower().split() + [None] for r in docs.collect()}
    held = {i for i in rows if zlib.crc32(str(i).encode()) % 10 == 0}
    counts = collections.Counter(w for i, words in rows.items() if i not in held for w in words)
    n, below = counts.total(), math.log10(counts.total() + 0.1 * (len(counts) + 1))
    found = jobs.language_model_scores(spark, sf001).collect()
    for r in found:
        words = rows[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id in held, len(words), n)
        assert r.n_known == sum(w in counts for w in words)
        assert r.base_score == pytest.approx(sum(math.log10(counts[w] + 0.1) - below for w in words), abs=1e-6)
    assert sum(r.score - r.base_score for r in found if r.held_out) > 0


@pytest.mark.parametrize("size", [8_000_000, 20_000])
def test_language_model_knows_the_pairs_of_rare_words(spark, monkeypatch, size):
    """Each word is a small share of the corpus; the texts form few chunks and ranges, or many."""
    monkeypatch.setattr(language_model, "CHUNK_BYTES", size)
    monkeypatch.setattr(language_model, "RANGE_BYTES", size)
    texts = [f"x{i % 3000} y{i % 3000}" for i in range(12_000)] + ["x5 y5", "x5 y6", "x5 unseen"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") < 12_000).collect()}
    assert len(found) == len(texts)
    usual, other, unseen = (found[12_000 + i] for i in range(3))
    assert usual.base_score == pytest.approx(other.base_score)
    assert usual.score > other.score + 2
    assert [r.n_known for r in (usual, other, unseen)] == [3, 3, 2]
    # These texts are some of all possible ones, whose probabilities add up to 1.
    assert sum(10 ** found[i].score for i in range(3000)) < 1
    assert found[5].score == pytest.approx(usual.score)


def plain_scores(rows, training):
    """The interpolated model in plain Python: log10 probability of each (doc_id, text)."""
    tokens = [[None, *(text or "").encode().lower().split(), None] for _, text in rows]
    held = [zlib.crc32(f"{'' if i is None else i} weights".encode()) % 8 == 0 for i, _ in rows]

    def counted(used):
        words, pairs = collections.Counter(), collections.Counter()
        for words_of, use in zip(tokens, used):
            words.update(words_of[1:] if use else [])
            pairs.update(zip(words_of, words_of[1:]) if use else [])
        return words, pairs

    bucket = lambda count: int(math.log2(count + 1.5))
    words, pairs = counted([t and not h for t, h in zip(training, held)])
    held_pairs = [x for w, t, h in zip(tokens, training, held) if t and h for x in zip(w, w[1:])]
    new = (sum(w not in words for _, w in held_pairs) + 1) / (len(held_pairs) + 2)
    share = lambda b, w: pairs[b, w] / words[b] if words[b] else 0
    weights = [0.5] * 64
    for _ in range(language_model.ROUNDS):
        part, seen = [1] * 64, [2] * 64
        for b, w in held_pairs:
            at = bucket(words[b])
            after = weights[at] * share(b, w)
            overall = (1 - weights[at]) * (1 - new) * words[w] / words.total()
            part[at] += after / (after + overall) if after else 0
            seen[at] += 1
        weights = [p / s for p, s in zip(part, seen)]
    weights[0] = 0
    words, pairs = counted(training)
    scores = []
    for words_of in tokens:
        scores.append(0)
        for b, w in zip(words_of, words_of[1:]):
            weight = weights[bucket(words[b])]
            overall = (1 - new) * words[w] / words.total() if words[w] else new
            scores[-1] += math.log10(weight * share(b, w) + (1 - weight) * overall)
    return scores


def test_language_model_equals_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 3_000)
    rows = [(i, " ".join(f"w{(i * i + j * (1 + i % 3)) % 41}" for j in range(i % 30))) for i in range(400)]
    rows += [(r[0], r[1]) for r in odd_rows()]
    found = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 != 0)
    expected = plain_scores(rows, [i is not None and i % 5 != 0 for i, _ in rows])
    key = lambda x: (x[0] is None, x[0] or 0, x[1])
    for (i, score), (j, plain) in zip(sorted(((r.doc_id, r.score) for r in found.collect()), key=key),
                                      sorted(((i, s) for (i, _), s in zip(rows, expected)), key=key), strict=True):
        assert i == j and score == pytest.approx(plain, rel=2e-3, abs=1e-6)


def test_language_model_of_nothing(docs, empty):
    assert language_model.score_texts(docs, F.lit(False)).count() == len(odd_rows())
    assert language_model.score_texts(empty, F.lit(True)).isEmpty()


@pytest.mark.parametrize(("job", "label", "recall"), [
    (jobs.toxicity_scores, "toxic", 0.7), (jobs.quality_scores, "quality", 0.95)])
def test_held_out_labels(spark, sf001, job, label, recall):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = job(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    found = [r for r in rows if r.predicted]
    right = sum(r[label] for r in found)
    assert right >= 0.95 * len(found) and right >= recall * sum(r[label] for r in rows)


def test_toxic_rows_go_by_their_own_texts(spark):
    """Also where ids are null or repeat; all other columns stay. The insults are made-up words."""
    texts = [f"{'vilk' if i % 4 == 0 else 'nice'} {'drom' if i % 4 == 0 else 'day'} word{i % 50}" for i in range(200)]
    rows = [(i, x, "clash") for i, x in enumerate(texts)] + [
        (None, "vilk drom", "a"), (None, "a nice day", "b"), (300, "vilk drom", "c"), (300, "a nice day", "d"), (301, None, "e")]
    table = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    left = toxicity.drop_toxic(table, table, labels)
    assert left.columns == table.columns
    assert sorted(r.score for r in left.where("doc_id is null or doc_id >= 200").collect()) == ["b", "d", "e"]
    assert left.where("doc_id < 200").count() == 150
    assert toxicity.drop_toxic(table.where("false"), table, labels).isEmpty()


def test_classifiers_without_labels(spark, docs, empty):
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for score in (toxicity.score_toxicity, quality.score_quality):
        assert {r.score for r in score(docs, docs, labels).collect()} == {0.5}
        assert score(empty, docs, labels).isEmpty()


def test_page_languages(spark, sf001):
    pages = spark.createDataFrame([(1, None, None), (2, "http://x.example/", "<html lang='fr'></html>")],
                                  "page_id long, url string, html string")
    assert language_id.identify_languages(pages, documents(spark, sf001)).count() == 2
    found = jobs.page_languages(spark, sf001)
    assert found.where("lang = declared").count() >= 0.95 * found.count()


@pytest.mark.parametrize("share", [0, 0.5, 1])
def test_similar_sets_share_a_signature(share):
    """Whatever share of the differences the segments with one-deletion neighbours absorb."""
    rng = np.random.default_rng(5)
    for scheme in islice(jaccard_join.schemes(80), 3, 14):
        differ = 2 * (scheme.high - 1) // 9
        scheme.wide = int(share * ((differ + 2) // 2))
        scheme.indexed = max(0, differ + 1 - 2 * scheme.wide)
        scheme.segments = scheme.wide + scheme.indexed + 3
        for _ in range(50):
            size = int(rng.integers(scheme.low, scheme.high))
            hashes = rng.integers(0, 2**64, size + size // 9, dtype=np.uint64)
            one, other = np.sort(hashes[:size]), np.sort(hashes[size // 9 :])
            assert np.intersect1d(*(jaccard_join.signatures(x, scheme) for x in (one, other))).size


def test_similar_sets_share_a_rare_signature(spark):
    """Each set drops its most frequent signatures, whichever these are, and similar ones still meet."""
    rng, rows, taken = np.random.default_rng(6), [], {}
    for scheme in islice(jaccard_join.schemes(80), 9, 15):
        for _ in range(20):
            size, node = int(rng.integers(scheme.low, scheme.high)), len(taken)
            hashes = rng.integers(0, 2**64, size + size // 9, dtype=np.uint64)
            for i, x in enumerate((np.sort(hashes[:size]), np.sort(hashes[size // 9 :]))):
                found = jaccard_join.signatures(x, scheme).view(np.int64).tolist()
                rows += [(s, node + i, 2 + s // 64 % 1000) for s in found]
                taken[node + i] = len(found) - scheme.extra
                assert scheme.extra > 0
    kept = {}
    members = spark.createDataFrame(rows, "signature long, node long, size long")
    for signature, node in jaccard_join.without_frequent(members, 80).collect():
        kept.setdefault(node, set()).add(signature)
    assert {node: len(x) for node, x in kept.items()} == taken
    assert all(kept[node] & kept[node + 1] for node in range(0, len(taken), 2))
