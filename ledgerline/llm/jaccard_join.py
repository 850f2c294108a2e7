"""Near duplicates: an exact self-join of documents on the Jaccard similarity of their word shingles.

Two sets that are similar enough differ in few shingles. The universe of shingle hashes is cut into segments, more
of them than two sets of a size band may differ in, so at least one segment of a similar pair is equal (pigeonhole).
With segments to spare, the emptiest of each set need no index. A segment may also be indexed with all its one-deletion
neighbours; it then absorbs two differences, and fewer, more telling segments do. Per size band, the cheapest
allocation is taken. Documents meet where such signatures agree. Each set has some signatures more than it needs and
drops as many again, those that most other sets have, so unlike texts with common passages seldom meet.

Large groups of near copies share most signatures, so pairs inside a group are never listed. Each group is compared
with one leader. Two of its members can only be similar without both being similar to the leader if they deviate
from it alike; those pairs are found by a join on their first deviations, unless links to leaders connect them already.
All this is done on parities, a few hundredths of a set's size: the shingles are hashed to buckets, of which each set
keeps whether they hold an odd number. Two sets differ in at least as many shingles as parities, so no similar pair is
lost. Whole sets are read and compared only for the pairs that remain, so components are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.hashing import chunks, hashed_words, mixed, shingle_hashes
from ledgerline.llm.tables import SharedTables

#: Share of a text's shingles that many other texts have too, in the estimate of chance matches.
SHARED_SHINGLES = 0.1

#: Bits of the filter that keeps texts which meet no other out of a shuffle; 2**26 bits are 8 MB to broadcast.
FILTER_BITS = 2**26

#: A signature's last bits tell its size band, so that a set's signatures of one band can be ranked.
BANDS = 2**6


class Scheme:
    """The segments of a size band.

    The first ``wide`` are indexed with their one-deletion neighbours and absorb two differences each. Of the others,
    a similar pair that does not meet there differs in at most ``indexed`` - 1 and shares the rest. So both have a
    common one among the first ``indexed`` in any order that depends on a segment's content alone. Taking the
    fullest first leaves out empty segments and those of few shingles, in which unlike texts agree.
    With ``extra`` more of them a similar pair has ``extra`` + 1 in common, so each set can do without its ``extra`` most
    frequent ones: the rarest that the two share is not among these.
    """

    def __init__(self, number: int, low: int, high: int, percent: int):
        self.number, self.low, self.high = number, low, high
        differ = 2 * (high - 1) * (100 - percent) // (100 + percent)
        most = (differ + 2) // 2
        options = [(wide, -(-max(0, differ + 1 - 2 * wide) * spare // 4))
                   for wide in sorted({most * i // 8 for i in range(9)}) for spare in range(4, 10)]

        def cost(option: tuple[int, int]) -> float:
            """Signatures to store, and shingles to compare because of chance matches."""
            wide, plain = option
            mean = low / (wide + plain)
            sizes = np.arange(int(mean + 10 * mean**0.5) + 10)
            odds = np.exp(sizes * np.log(mean) - mean - np.cumsum(np.log(np.maximum(sizes, 1))))
            indexed = max(0, differ + 1 - 2 * wide)
            fuller = plain * (np.cumsum(odds[::-1])[::-1] - odds)
            taken = np.clip(indexed - fuller, 0, plain * odds)
            near = np.minimum(1, sizes * SHARED_SHINGLES ** np.maximum(sizes - 1.0, 0) + (sizes == 0))
            chance = (taken * SHARED_SHINGLES**sizes).sum() + wide * (odds * near).sum()
            return indexed + wide * (mean + 1) + low * chance

        self.wide, plain = min(options, key=cost)
        self.segments, self.indexed = self.wide + plain, max(0, differ + 1 - 2 * self.wide)
        # A pair may meet in a wide segment only, and the last band stands for all larger sets.
        self.extra = 0 if self.wide or number >= BANDS - 1 else min(plain - self.indexed, -(-self.indexed // 4))


def schemes(percent: int) -> Iterator[Scheme]:
    """Bands so wide that similar sets lie in the same or in neighbouring ones."""
    low = 1
    for number in count():
        high = max(low + 1, -(-low * 100 // min(70, percent)))
        yield Scheme(number, low, high, percent)
        low = high


def signatures(hashes: np.ndarray, scheme: Scheme) -> np.ndarray:
    """Signatures of a set, given as sorted distinct ``hashes``, in the segments of ``scheme``."""
    segment = ((hashes >> np.uint64(32)) * np.uint64(scheme.segments)) >> np.uint64(32)
    ends = np.searchsorted(segment, np.arange(scheme.segments + 1, dtype=np.uint64))
    values = mixed(hashes + np.uint64(1))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
    sums = sums[ends[1:]] - sums[ends[:-1]]
    salts = mixed(np.arange(scheme.segments, dtype=np.uint64) + np.uint64(scheme.number << 32) + np.uint64(7))
    whole = mixed(sums ^ salts)
    fullest = np.lexsort((whole[scheme.wide :], -np.diff(ends)[scheme.wide :]))[: scheme.indexed + scheme.extra]
    found = whole[scheme.wide :][fullest]
    if scheme.wide:
        owner = segment[: ends[scheme.wide]].astype(np.int64)
        found = np.concatenate([found, whole[: scheme.wide], mixed((sums[owner] - values[: len(owner)]) ^ salts[owner])])
    return found & ~np.uint64(BANDS - 1) | np.uint64(min(scheme.number, BANDS - 1))


def shingle_sets(texts: list[str | None], width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer than ``width`` words is one shingle."""
    for part in chunks(texts):
        words, places, ends = hashed_words(part)
        words = words[places]
        runs = shingle_hashes(words, width) if len(words) >= width else words[:0]
        start = 0
        for end in ends:
            n = end - start
            yield np.unique(runs[start : end - width + 1]) if n >= width else \
                shingle_hashes(words[start:end], n) if n else words[:0]
            start = end


def signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def identity(hashes: np.ndarray) -> tuple[np.uint64, np.uint64]:
    """Two hashes that equal sets, and only they, have in common."""
    return mixed(hashes).sum(dtype=np.uint64), mixed(hashes ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)


def size_steps(percent: int) -> int:
    """By how many doublings, rounded up, the sizes of two sets that meet in a signature may differ."""
    return int(np.ceil(np.log2(100 / min(70, percent) * 100 / percent)))


def parity(hashes: np.ndarray, steps: int) -> np.ndarray:
    """Which buckets hold an odd number of ``hashes``, as bits; there are over 2**``steps`` buckets a hash."""
    buckets = 2 << steps + max(5, len(hashes).bit_length() - 1)
    held = np.bincount((hashes & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets)
    return np.packbits((held & 1).astype(np.uint8), bitorder="little")


def folded(bits: np.ndarray, size: int) -> np.ndarray:
    """The same parities for fewer buckets, of ``size`` bytes."""
    while len(bits) > size:
        bits = bits[: len(bits) // 2] ^ bits[len(bits) // 2 :]
    return bits


def profiler(width: int, percent: int):
    """A function for mapInArrow: documents to their set sizes, identities, parities and signatures."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, more, steps = [], schemes(percent), size_steps(percent)
        for batch in batches:
            sizes, ids, parities, found = [], [], [], []
            for hashes in shingle_sets(batch["text"].to_pylist(), width):
                n = len(hashes)
                while not bands or bands[-1].low * percent <= 100 * n:
                    bands.append(next(more))
                own = [signatures(hashes, s) for s in bands
                       if n and (s.low <= n < s.high or n < s.low and 100 * n >= percent * s.low)]
                sizes.append(n)
                ids.append(identity(hashes))
                parities.append(parity(hashes, steps).tobytes())
                found.append(np.concatenate(own) if own else np.empty(0, np.uint64))
            ends = np.cumsum([0, *map(len, found)])
            ids = np.array(ids, np.uint64).reshape(-1, 2)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                             signed(np.concatenate(found or [np.empty(0, np.uint64)])))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], pa.array(sizes, pa.int64()), signed(ids[:, 0]), signed(ids[:, 1]),
                 pa.array(parities, pa.binary()), lists],
                ["row", "doc_id", "n_shingles", "set_a", "set_b", "parity", "signatures"])

    return profile


def shared_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by signature, those whose signature a neighbour has too.

    The first and last signature of a task stay as well, since the next task may go on with them.
    """
    last, matched = None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        if last is not None:
            batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
        values = batch["signature"].to_numpy()
        same = values[1:] == values[:-1]
        keep = np.append(same, False)
        keep[1:] |= same
        keep[0] |= matched
        yield batch.slice(0, len(keep) - 1).filter(pa.array(keep[:-1]))
        last, matched = batch.slice(len(keep) - 1), keep[-1]
    if last is not None:
        yield last


def with_sizes(members: DataFrame) -> DataFrame:
    """``members`` (signature, node) of groups of two or more, with the group's size."""
    return members.join(members.groupBy("signature").agg(F.count("*").alias("size")).where("size > 1"), "signature")


def without_frequent(members: DataFrame, percent: int) -> DataFrame:
    """``members`` (signature, node, size) without each node's ``extra`` most frequent signatures of every band."""
    band = F.col("signature").bitwiseAND(F.lit(BANDS - 1))
    extra = F.array(*[F.lit(scheme.extra) for scheme in islice(schemes(percent), BANDS)])
    order = Window.partitionBy("node", band).orderBy(F.desc("size"), F.desc("signature"))
    return (members.withColumn("place", F.row_number().over(order)).where(F.col("place") > extra[band])
            .select("signature", "node"))


def set_reader(width: int):
    """A function for mapInArrow: documents to their sets, where these have the identity that the row names."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                sets = list(shingle_sets(batch["text"].to_pylist(), width))
                ids = np.array([identity(s) for s in sets], np.uint64).reshape(-1, 2).view(np.int64)
                same = (ids[:, 0] == batch["set_a"].to_numpy()) & (ids[:, 1] == batch["set_b"].to_numpy())
                yield pa.RecordBatch.from_arrays(
                    [batch["node"], pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "shingles"]
                ).filter(pa.array(same))

    return read


#: Longs of parities that two members' distance is estimated by before they are compared.
PARITY_LONGS = 4

COMPARED = "leader long, node long, alone boolean, n long, n_leader long, away long, apart array<int>, parity array<long>"


def comparer(percent: int):
    """A function for mapInArrow: in which parities each member deviates from its leader, counted and the first listed.

    Buckets that the leader has even come before odd ones: what a member adds is mostly its own, whereas copies of one
    text tend to share gaps. The list holds one more than two similar sets of the member's size may differ in, which is
    all that ``likely_pairs`` looks at; it is empty for members that are ``alone`` with their leader.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away, apart, parities = [], [], []
            for ours, theirs, n, alone in zip(*(batch[x].to_pylist() for x in ("parity", "leader_parity", "n", "alone"))):
                theirs = np.frombuffer(theirs, np.uint8)
                theirs = folded(theirs, len(theirs) >> size_steps(percent))
                ours = folded(np.frombuffer(ours, np.uint8), len(theirs))
                added = np.flatnonzero(np.unpackbits(ours & ~theirs, bitorder="little"))
                lacking = np.flatnonzero(np.unpackbits(theirs & ~ours, bitorder="little"))
                away.append(len(added) + len(lacking))
                most = 0 if alone else most_differences(n, percent) + 1
                apart.append(np.concatenate([added, lacking])[:most].astype(np.int32))
                few = folded(ours, 8 * PARITY_LONGS)
                parities.append(np.pad(few, (0, 8 * PARITY_LONGS - len(few))).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [*(batch[x] for x in ("leader", "node", "alone", "n", "n_leader")), pa.array(away, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, apart)]), pa.int32()),
                                          pa.array(np.concatenate(apart or [np.empty(0, np.int32)]))),
                 pa.array(parities, pa.list_(pa.int64()))],
                ["leader", "node", "alone", "n", "n_leader", "away", "apart", "parity"])

    return compare


def compared(pairs: DataFrame, parities: DataFrame, percent: int) -> DataFrame:
    """COMPARED for ``pairs`` (leader, node, alone), whose sizes and parities are in ``parities`` (row, n, parity)."""
    return (pairs.join(parities.withColumnRenamed("row", "node"), "node")
            .join(parities.toDF("leader", "n_leader", "leader_parity"), "leader")
            .select("leader", "node", "alone", "n", "n_leader", "parity", "leader_parity")
            .mapInArrow(comparer(percent), COMPARED))


def verifier(percent: int):
    """A function for mapInArrow: those pairs (a, b) whose sets are similar."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for i in range(batch.num_rows):
                one, other = (np.frombuffer(batch[x][i].as_py(), np.uint64) for x in ("shingles", "other_shingles"))
                common = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(100 * common >= percent * (len(one) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return verify


def most_differences(n, percent: int):
    """In how many shingles a set of ``n`` may differ from a similar one; the larger that is, the more."""
    return (n * 100 + n * percent) * (100 - percent) // (percent * (100 + percent)) + 1


def similar_pairs(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, width: int, percent: int,
                  shared: SharedTables, name: str) -> DataFrame:
    """Those of ``pairs`` (a, b) whose documents' whole sets are similar."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("wanted")).distinct()
    met = shared.write(nodes.where("row = node").join(wanted, F.col("node") == F.col("wanted"))
                       .select(F.col("doc_id").alias("met_id"), "node", "set_a", "set_b"), f"{name}-met")
    sets = shared.write(
        likely_in(docs.select(F.col("doc_id").cast("long"), "text"), met)
        .join(met, F.col("doc_id").eqNullSafe(F.col("met_id"))).select("text", "node", "set_a", "set_b")
        .mapInArrow(set_reader(width), "node long, shingles binary").dropDuplicates(["node"]), f"{name}-sets")
    linked = shared.write(
        pairs.join(sets.withColumnRenamed("node", "a"), "a").join(sets.toDF("b", "other_shingles"), "b")
        .select("a", "b", "shingles", "other_shingles").mapInArrow(verifier(percent), "a long, b long"), f"{name}-links")
    shared.drop(f"{name}-met", f"{name}-sets")
    return linked


def likely_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` whose doc_id is in ``ids`` (met_id), and a few others.

    The ids are hashed to the bits of a map of fixed size. The more there are, the more others pass.
    """
    bit = lambda column: F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
    maps = (ids.select(bit("met_id").alias("bit")).groupBy(F.shiftright("bit", 15).alias("part"))
            .agg(F.bitmap_construct_agg(F.col("bit") % 2**15).alias("map")))
    byte = F.conv(F.hex(F.expr("substring(map, int(bit % 32768 div 8) + 1, 1)")), 16, 10).cast("int")
    return (docs.withColumn("bit", bit("doc_id")).join(F.broadcast(maps), F.shiftright("bit", 15) == F.col("part"))
            .where(byte.bitwiseAND(F.expr("shiftleft(1, int(bit % 8))")) != 0).select(docs.columns))


def likely_pairs(star: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of members of one leader that may be similar and lie in different components of ``star``.

    Let a <= b be the numbers of two members' deviations. The members are similar only when a + b - 2 * (common ones) is
    at most ``most``, the number of differences that their sizes allow. So they have ``common`` deviations at least,
    and one of those is among the first b - common + 1 of the one and the first a - common + 1 of the other. Only if
    a + b is within ``most`` they need none in common; the token -1 joins such members.
    One of the two is outside the leader's own component, so the many members of that are never paired with one another.
    """
    divided = (star.groupBy(F.col("leader").alias("of_leader"))
               .agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most"))
    star = star.join(divided, F.col("leader") == F.col("of_leader"), "left_semi").withColumn("most", F.expr(
        f"(n * 100 + n * {percent}) * {100 - percent} div {percent * (100 + percent)} + 1"))
    prefix = lambda common: F.concat(
        F.slice("apart", F.lit(1), F.greatest(F.lit(0), F.col("away") - F.greatest(F.lit(1), common) + 1).cast("int")),
        F.when(F.col("away") <= F.col("most"), F.array(F.lit(-1))).otherwise(F.array().cast("array<int>")))
    columns = ["leader", "node", "n", "away", "component", "own", "parity"]
    short = star.select(*[F.col(c).alias(f"{c}_a") for c in columns],
                        F.explode(prefix(F.ceil(F.col("away") - F.col("most") / 2))).alias("token_a"))
    long = star.select(*[F.col(c).alias(f"{c}_b") for c in columns],
                       F.explode(prefix(F.col("away") - F.col("most"))).alias("token_b"))
    differ = " + ".join(f"bit_count(parity_a[{i}] ^ parity_b[{i}])" for i in range(PARITY_LONGS))
    near = F.expr(f"""
        leader_a = leader_b and token_a = token_b and component_a != component_b
        and (away_a < away_b or away_a = away_b and node_a < node_b)
        and 100 * n_a >= {percent} * n_b and 100 * n_b >= {percent} * n_a
        and (token_a >= 0 or (away_a + away_b) * {100 + percent} <= (n_a + n_b) * {100 - percent})
        and ({differ}) * {100 + percent} <= (n_a + n_b) * {100 - percent}""")
    found = short.where("not own_a").join(long, near).unionByName(short.where("own_a").join(long.where("not own_b"), near))
    return found.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def similar(sizes, differ, percent: int):
    """Whether 100 * intersection >= percent * union, given the sum of two sets' sizes and their differences."""
    return 100 * (sizes - differ) >= percent * (sizes + differ)


def find_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id and first.

    Words are what ASCII white space separates, with A-Z in lower case. A document is the set of its distinct
    ``width``-word shingles; with fewer words, all of them are one shingle. Documents link when 100 * intersection >=
    ``percent`` * union (``percent`` from 50 to 99), and component_id is the smallest doc_id that links lead to, the
    document's own included. Null and empty texts have no shingles and link with nothing. ``first`` marks one row per
    component, which has its component_id. Rows that repeat a doc_id are rows of their own; null doc_ids are null in
    component_id unless a linked row has one. Only doc_id and text are read.
    """
    spark = docs.sparkSession
    shared = SharedTables(spark, "jaccard-join")
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    profiles = shared.write(texts.mapInArrow(
        profiler(width, percent),
        "row long, doc_id long, n_shingles long, set_a long, set_b long, parity binary, signatures array<long>"), "profiles")
    rows = profiles.drop("signatures", "parity")
    sets = shared.write(rows.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("row").alias("node")),
                        "distinct-sets")
    nodes = shared.write(rows.join(sets, ["set_a", "set_b"], "left"), "nodes")

    by_signature = profiles.select(F.explode("signatures").alias("signature"), "row")
    shared_rows = (by_signature.repartitionByRange("signature", "row").sortWithinPartitions("signature")
                   .mapInArrow(shared_only, "signature long, row long"))
    members = shared.write(shared_rows.join(nodes.select("row", "node"), "row")
                           .select("signature", "node").distinct(), "members")
    telling = shared.write(without_frequent(with_sizes(members), percent), "telling-members")
    members = shared.write(with_sizes(telling), "groups")
    shared.drop("members", "telling-members")
    # The member that meets most others deviates least from them.
    central = members.groupBy("node").agg(F.sum("size").alias("meets")).withColumnRenamed("node", "central")
    leaders = (members.join(central, F.col("node") == F.col("central")).groupBy("signature")
               .agg(F.max(F.struct("meets", "node")).alias("best")).select("signature", F.col("best.node").alias("leader")))
    # A member that meets its leader in groups of two only has nobody else to be compared with there.
    pairs = shared.write(members.join(leaders, "signature").where("node != leader").groupBy("leader", "node")
                         .agg((F.max("size") == 2).alias("alone")), "pairs")

    met = pairs.select(F.explode(F.array("leader", "node")).alias("node")).distinct()
    parities = shared.write(profiles.join(met, F.col("row") == F.col("node"), "left_semi").select(
        "row", F.col("n_shingles").alias("n"), "parity"), "parities")
    shared.drop("profiles", "groups")
    near = similar(F.col("n") + F.col("n_leader"), F.col("away"), percent)
    star = shared.write(compared(pairs, parities, percent).where(near | ~F.col("alone")), "star")
    shared.drop("pairs")
    likely = star.where(near)
    links = similar_pairs(likely.select(F.col("leader").alias("a"), F.col("node").alias("b")), docs, nodes, width, percent,
                          shared, "leaders")
    first = connected_components(links, SharedTables(spark, "links-to-leaders")).withColumnRenamed("node", "of")
    of_leader = first.toDF("led", "leader_component")
    star = (star.join(first, F.col("node") == F.col("of"), "left").join(of_leader, F.col("leader") == F.col("led"), "left")
            .withColumn("component", F.coalesce("component", "node"))
            .withColumn("own", F.col("component") == F.coalesce("leader_component", "leader")).drop("of", "led"))
    star = shared.write(star, "star-components")
    shared.drop("star")
    apart = likely_pairs(star.where("not alone"), percent).select(F.col("a").alias("leader"), F.col("b").alias("node"))
    apart = shared.write(compared(apart.withColumn("alone", F.lit(True)), parities, percent).where(near)
                         .select(F.col("leader").alias("a"), F.col("node").alias("b")), "likely-pairs")
    shared.drop("parities", "star-components")
    if not apart.isEmpty():
        apart = similar_pairs(apart, docs, nodes, width, percent, shared, "members")
    for side in "ab":
        apart = (apart.join(first.withColumnRenamed("component", "whole"), F.col(side) == F.col("of"), "left")
                 .withColumn(side, F.coalesce("whole", side)).select("a", "b"))
    merged = connected_components(apart, shared).select(F.col("node").alias("part"), F.col("component").alias("whole"))
    joined = shared.write(
        nodes.join(first, F.col("node") == F.col("of"), "left")
        .withColumn("part_of", F.coalesce("component", "node"))
        .join(merged, F.col("part_of") == F.col("part"), "left")
        .select("row", "doc_id", "n_shingles", F.coalesce("whole", "part_of", "row").alias("component")), "joined")
    first = (joined.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
             .withColumnRenamed("component", "of"))
    return joined.join(first, F.col("component") == F.col("of")).select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"),
        (F.col("row") == F.col("first.row")).alias("first"))


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component, all columns unchanged. Rows that share a doc_id share its fate."""
    found = SharedTables(docs.sparkSession, "near-copies").write(find_near_copies(docs, width, percent), "found")
    kept = found.where("first").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
