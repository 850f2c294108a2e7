"""Near duplicates among vectors, by searching a flat neighbour graph.

Vectors are dealt to shards by their nearest centres, each to several, so that shards overlap. Every shard links its
vectors to near ones in various directions (robust pruning), and the lists that a vector got in its shards are united.
A greedy search then starts at each shard's medoid and follows the lists to every vector's neighbourhood, with a beam
that widens as long as it is full of near ones. A sample of vectors is compared with all others to audit how many links
the search found; if too few, it is repeated with more overlap and wider beams.

Copies of one thing can be a large share of all vectors. So vectors so close together that all of them link are first
joined to balls, block by block. The graph holds the balls' centres, and for most pairs of balls their radii tell
whether all members link, or none. Only the members of other pairs are compared, in blocks and in double precision.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.tables import SharedTables
from ledgerline.llm.vectors import is_vector, lists, matrix, usual_length

#: Vectors that a shard holds on average, and at most; fuller shards are split at random.
SHARD_ROWS, MOST_ROWS = 1000, 3000
#: Centres at most, and vectors sampled for each.
CENTRES, SAMPLED = 8192, 8
#: Neighbours listed for a vector by a shard, and those considered: the nearest ones and random ones.
DEGREE, NEAREST, RANDOM = 20, 48, 32
#: A listed neighbour hides others that are this many times as close to it as to the vector.
PRUNING = 1.2
#: Found balls that a search keeps at least.
BEAM = 24
#: Vectors compared with all others to estimate the share of links found, and the share that is enough.
AUDITED, ENOUGH = 1000, 0.98
#: Members of a ball that are compared at a time.
BLOCK_ROWS = 256
#: Angles in the graph are taken for exact up to this error, since it holds single precision.
ERROR = 1e-3

BALLS = "ball long, centre array<float>, radius double, n long"


def units(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors scaled to length 1, in double precision."""
    x = matrix(column)
    x = x / np.maximum(np.abs(x).max(1, initial=0, keepdims=True), np.finfo(float).tiny)
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), np.finfo(float).tiny)


def angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


def centres_of(sample: np.ndarray, number: int) -> np.ndarray:
    """Up to ``number`` centres of the sampled unit vectors, by three rounds of k-means."""
    sample = np.unique(sample.astype(np.float32), axis=0)
    centres = np.random.default_rng(0).permutation(sample)[:number]
    for _ in range(3):
        nearest = np.concatenate([(x @ centres.T).argmax(1) for x in np.array_split(sample, len(sample) // 4096 + 1)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.maximum(size, 1e-9), centres)
    return centres


def dealer(centres: np.ndarray, overlap: int):
    """A function for mapInArrow: balls with the ``overlap`` shards of the nearest centres, nearest first."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = [np.argsort(-(x @ centres.T), axis=1)[:, :overlap].astype(np.int32)
                      for x in np.array_split(matrix(batch["centre"]), batch.num_rows // 1000 + 1) if len(x)]
            if shards:
                yield batch.append_column("shards", lists(np.concatenate(shards)))

    return deal


def parts_of(dealt: DataFrame, n_shards: int, most: int) -> list[int]:
    """Into how many parts each shard is to be split, so that these hold about ``most`` rows."""
    counts = dealt.groupBy("shard").agg(F.count("*").alias("n")).collect()  # one row per centre
    parts = [1] * n_shards
    for shard, n in counts:
        parts[shard] = -(-n // most)
    return parts


def in_part(parts: list[int], salt: str):
    """The part of a row's shard that it falls into."""
    return F.pmod(F.xxhash64("ball", F.lit(salt)), F.element_at(F.lit(parts), F.col("shard") + 1)).cast("int")


def ball_maker(widest: float):
    """A function for applyInArrow: balls of a block joined to larger ones, no wider than ``widest`` in radius.

    Each ball gets a row with the one it belongs to (``into``), and the new balls' rows have their centres.
    """

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("ball")
        ball, radius, n = (table[x].to_numpy() for x in ("ball", "radius", "n"))
        centre = matrix(table["centre"])
        into, new_centre, new_radius, new_n = np.arange(len(ball)), centre.copy(), radius.copy(), n.copy()
        apart = angle((centre @ centre.T).astype(np.float32)) + radius
        near = (apart <= widest - ERROR) | np.eye(len(ball), dtype=bool)
        others, free = near.sum(1), np.ones(len(ball), bool)
        for first in np.argsort(-others, kind="stable")[: (others > 1).sum()]:
            members = np.flatnonzero(near[first] & free)
            if not free[first] or len(members) == 1:
                continue
            mean = n[members] @ centre[members]
            mean /= max(np.linalg.norm(mean), 1e-9)
            reach = (angle(centre[members] @ mean) + radius[members]).max()
            if reach > widest - ERROR:
                mean, reach = centre[first], apart[first, members].max()
            free[members], into[members] = False, first
            new_centre[first], new_radius[first], new_n[first] = mean, reach + ERROR, n[members].sum()
        kept = into == np.arange(len(ball))
        new_centre = lists(new_centre.astype(np.float32))
        return pa.table({"ball": ball, "into": ball[into], "n": pa.array(new_n, mask=~kept),
                         "centre": new_centre.take(pa.array(np.arange(len(ball)), mask=~kept)),
                         "radius": pa.array(new_radius, mask=~kept)})

    return join


def pruned_lists(near: np.ndarray) -> np.ndarray:
    """For each vector DEGREE others, by their cosines ``near``; -1 fills up short lists.

    The nearest comes first. It hides all that are much closer to it than to the vector; of the others the nearest is
    next, and so on. So the lists lead to near vectors and also in all directions.
    """
    n = len(near)
    near = near - 3 * np.eye(n, dtype=near.dtype)
    nearest = np.argpartition(-near, min(NEAREST, n - 1), axis=1)[:, :NEAREST]
    able = np.concatenate([nearest, np.random.default_rng(n).integers(0, n, (n, RANDOM))], axis=1)
    rows = np.arange(n)[:, None]
    able = np.take_along_axis(able, np.argsort(-near[rows, able], axis=1), axis=1)
    away, free = 1 - near[rows, able], able != rows
    found = np.full((n, DEGREE), -1)
    for place in range(DEGREE):
        left = np.flatnonzero(free.any(1))
        if not len(left):
            break
        at = free[left].argmax(1)
        chosen = able[left, at]
        found[left, place] = chosen
        hidden = PRUNING**2 * (1 - near[chosen[:, None], able[left]]) <= away[left]
        free[left] &= ~hidden & (able[left] != chosen[:, None])
    return found


def list_neighbours(table: pa.Table) -> pa.Table:
    """Neighbour lists of one shard's balls."""
    table = table.sort_by("ball")
    ball, centre = table["ball"].to_numpy(), matrix(table["centre"]).astype(np.float32)
    found = pruned_lists(centre @ centre.T)
    kept = found >= 0
    return pa.table({"ball": ball, "neighbours": pa.ListArray.from_arrays(
        pa.array(np.cumsum([0, *kept.sum(1)]), pa.int32()), pa.array(ball[found[kept]]))})


def search(centre: np.ndarray, edges: np.ndarray, wanted: np.ndarray, reach, beam: int):
    """Indices of vectors within ``reach`` of each wanted one, found by following ``edges`` from the medoid.

    ``edges`` are indices of neighbours, -1 for none. ``reach(queries, found, cosines)`` tells what is near enough.
    Yields arrays of queries, found vectors and cosines. A query whose beam is half full of near ones is searched
    again with a beam twice as wide.
    """
    medoid = int((centre @ centre.mean(0)).argmax())
    left = np.arange(len(wanted))
    while len(left):
        again = []
        for queries in np.array_split(left, len(left) * beam // 20_000 + 1):
            x, q = wanted[queries], np.arange(len(queries))
            seen = np.zeros((len(q), len(centre) + 1), bool)  # the last column is for missing neighbours
            seen[:, medoid] = seen[:, -1] = True
            found = np.full((len(q), 1), medoid)
            cosine, fresh = (x @ centre[medoid])[:, None], np.ones((len(q), 1), bool)
            going = q
            while len(going):
                at = np.where(fresh[going], cosine[going], -9).argmax(1)
                fresh[going, at] = False
                next_to = edges[found[going, at]]
                new = ~seen[going[:, None], next_to]
                seen[going[:, None], next_to] = True
                near = np.full((len(q), next_to.shape[1]), -9.0, np.float32)
                near[going] = np.where(new, np.einsum("qnd,qd->qn", centre[next_to], x[going]), -9)
                added = np.full(near.shape, -1)
                added[going] = next_to
                found, cosine = np.concatenate([found, added], axis=1), np.concatenate([cosine, near], axis=1)
                fresh = np.concatenate([fresh, near > -9], axis=1)
                if found.shape[1] > beam:
                    best = np.argpartition(-cosine, beam - 1, axis=1)[:, :beam]
                    found, cosine, fresh = (np.take_along_axis(a, best, axis=1) for a in (found, cosine, fresh))
                going = np.flatnonzero(fresh.any(1))
            near = (cosine > -9) & reach(queries[:, None], found, cosine)
            full = (2 * near.sum(1) > beam) & (beam < len(centre))
            again.append(queries[full])
            row, column = np.nonzero(near & ~full[:, None])
            yield queries[row], found[row, column], cosine[row, column]
        left, beam = np.concatenate(again), 2 * beam


def searcher(widest: float, beam: int):
    """A function for applyInArrow on cogroups: pairs of balls whose members may link, from one shard's graph."""

    def pairs(nodes: pa.Table, queries: pa.Table) -> pa.Table:
        nodes, queries = nodes.sort_by("ball"), queries.sort_by("ball")
        found = [np.empty((5, 0), np.int64)]
        if nodes.num_rows and queries.num_rows:
            ball, centre = nodes["ball"].to_numpy(), matrix(nodes["centre"]).astype(np.float32)
            lengths = nodes["neighbours"].combine_chunks().value_lengths().to_numpy()
            flat = nodes["neighbours"].combine_chunks().flatten().to_numpy()
            at = np.minimum(np.searchsorted(ball, flat), len(ball) - 1)
            edges = np.full((len(ball), max(1, lengths.max())), -1)
            edges[np.arange(edges.shape[1]) < lengths[:, None]] = np.where(ball[at] == flat, at, -1)
            of, radius, n = queries["ball"].to_numpy(), nodes["radius"].to_numpy(), nodes["n"].to_numpy()
            of_radius, of_n = queries["radius"].to_numpy(), queries["n"].to_numpy()
            reach = lambda q, x, cosine: angle(cosine) <= widest + ERROR + radius[x] + of_radius[q]
            for q, x, cosine in search(centre, edges, matrix(queries["centre"]).astype(np.float32), reach, beam):
                sure = angle(cosine) + radius[x] + of_radius[q] <= widest - ERROR
                pair = np.stack([of[q], ball[x], of_n[q], n[x], sure])
                found.append(np.where(pair[0] < pair[1], pair, pair[[1, 0, 3, 2, 4]])[:, pair[0] != pair[1]])
        found = np.concatenate(found, axis=1)
        return pa.table(dict(zip(("a", "b", "n_a", "n_b"), found)) | {"sure": found[4].astype(bool)})

    return pairs


def block_comparer(least_cosine: float):
    """A function for mapInArrow: how many vectors of the other block each vector of two blocks links to."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, links, balls = [], [], []
            for i in range(batch.num_rows):
                one, other = batch["members"][i].values, batch["other_members"][i].values
                linked = units(one.field("embedding")) @ units(other.field("embedding")).T >= least_cosine
                if linked.any():
                    rows += [one.field("row").to_numpy(), other.field("row").to_numpy()]
                    links += [linked.sum(1), linked.sum(0)]
                    balls += [np.repeat([[batch["a"][i].as_py()], [batch["b"][i].as_py()]], sum(linked.shape), axis=1)]
            if rows:
                a, b = np.concatenate(balls, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(rows)), pa.array(np.concatenate(links).astype(np.int64)), pa.array(a),
                     pa.array(b)], ["row", "links", "a", "b"])

    return compare


def auditor(sample: np.ndarray, least_cosine: float):
    """A function for mapInArrow: how many of a task's vectors each sampled one links to, itself included."""

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = np.zeros(len(sample), np.int64)
        for batch in batches:
            if batch.num_rows:
                links += (sample @ units(batch["embedding"]).T >= least_cosine).sum(1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sample))), pa.array(links)], ["at", "links"])

    return audit


def _make_balls(rows: DataFrame, centres: np.ndarray, widest: float, shared: SharedTables) -> tuple[DataFrame, DataFrame]:
    """Balls (BALLS), and the ball of each of ``rows`` (row, ball).

    Shards are cut into blocks, and balls of different blocks of a shard are joined again until few are left to join.
    """
    balls = rows.select(F.col("row").alias("ball"), F.col("embedding").cast("array<float>").alias("centre"),
                        F.lit(0.0).alias("radius"), F.lit(1).cast("long").alias("n"))
    balls = balls.mapInArrow(_scaled, BALLS)
    belongs, before = None, 0
    for turn in range(20):
        dealt = shared.write(balls.mapInArrow(dealer(centres, 1), BALLS + ", shards array<int>").select(
            "*", F.col("shards")[0].alias("shard")).drop("shards"), f"dealt-{turn}")
        parts = parts_of(dealt, len(centres), MOST_ROWS)
        joined = shared.write(
            dealt.withColumn("part", in_part(parts, str(turn))).groupBy("shard", "part")
            .applyInArrow(ball_maker(widest), "ball long, into long, n long, centre array<float>, radius double"),
            f"joined-{turn}")
        shared.drop(f"dealt-{turn}")
        moved = joined.select(F.col("ball").alias("old"), "into")
        belongs = shared.write(moved.toDF("row", "ball") if belongs is None else belongs.join(
            moved, F.col("ball") == F.col("old")).select("row", F.col("into").alias("ball")), f"belongs-{turn}")
        balls = joined.where("n is not null").select("ball", "centre", "radius", "n")
        left = balls.count()
        if max(parts) == 1 or before and left > 0.9 * before:
            return balls, belongs
        before = left
    return balls, belongs


def _scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield batch.set_column(1, "centre", lists(units(batch["centre"]).astype(np.float32)))


def _near_balls(balls: DataFrame, centres: np.ndarray, widest: float, effort: int, shared: SharedTables) -> DataFrame:
    """Pairs (a, b) of balls that may have links, with their sizes and whether all their members surely link."""
    overlap = min(len(centres), 2 + effort)
    dealt = shared.write(balls.mapInArrow(dealer(centres, overlap), BALLS + ", shards array<int>"), f"dealt-{effort}")
    spread = dealt.withColumn("shard", F.explode("shards"))
    parts = parts_of(spread, len(centres), MOST_ROWS)
    built = (spread.select("ball", "centre", "shard", in_part(parts, "").alias("part")).groupBy("shard", "part")
             .applyInArrow(list_neighbours, "ball long, neighbours array<long>"))
    united = built.groupBy("ball").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))
    graph = shared.write(dealt.join(united, "ball"), f"graph-{effort}")
    # A split shard is searched in all its parts, by its own balls in as many parts.
    each = F.explode(F.sequence(F.lit(0), F.element_at(F.lit(parts), F.col("shard") + 1) - 1))
    nodes = graph.withColumn("shard", F.explode("shards")).select(
        "ball", "centre", "radius", "n", "neighbours", "shard", in_part(parts, "").alias("part"), each.alias("query_part"))
    queries = dealt.withColumn("shard", F.col("shards")[0]).select(
        "ball", "centre", "radius", "n", "shard", in_part(parts, "").alias("query_part"), each.alias("part"))
    keys = ["shard", "part", "query_part"]
    return (nodes.groupBy(*keys).cogroup(queries.groupBy(*keys))
            .applyInArrow(searcher(widest, BEAM * effort), "a long, b long, n_a long, n_b long, sure boolean")
            .groupBy("a", "b").agg(F.first("n_a").alias("n_a"), F.first("n_b").alias("n_b"), F.min("sure").alias("sure")))


def find_near_vectors(vectors: DataFrame, least_cosine: float = 0.9) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding): vec_id, n_links, component_id and kept.

    Vectors link when their cosine, in double precision, is ``least_cosine`` (above 0) or more; n_links counts the other
    rows linked directly. component_id is the smallest vec_id that links lead to, the vector's own included, and kept
    tells whether that is the row's own. Null vectors and those that are all zero, hold null or non-finite numbers or
    have another length than most link with nothing. Rows that repeat a vec_id are rows of their own. A link found is
    always right; the share found is audited and ENOUGH at least, or else a warning tells it. Only the two columns are
    read.
    """
    spark = vectors.sparkSession
    shared = SharedTables(spark, "vector-graph")
    length = usual_length(vectors, "embedding")
    usable = is_vector("embedding", length) & F.exists("embedding", lambda x: x != 0)
    everything = shared.write(vectors.select(F.monotonically_increasing_id().alias("row"), "vec_id", F.when(
        usable, F.col("embedding")).alias("embedding")), "rows")
    rows = everything.where("embedding is not null")
    n = rows.count()
    nothing = everything.where("embedding is null").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not n:
        return nothing
    widest = float(np.arccos(least_cosine))
    number = min(CENTRES, -(-n // SHARD_ROWS))
    by_chance = rows.orderBy(F.xxhash64("row"), "row")
    centres = centres_of(units(by_chance.limit(number * SAMPLED).select("embedding").toArrow()["embedding"]), number)
    balls, belongs = _make_balls(rows, centres, widest / 2 - ERROR, shared)
    balls, members = shared.write(balls, "balls"), shared.write(rows.join(belongs, "row"), "members")

    sample = by_chance.limit(AUDITED).select("row", "embedding").toArrow()
    true_links = rows.select("embedding").mapInArrow(
        auditor(units(sample["embedding"]), least_cosine), "at long, links long").groupBy("at").agg(F.sum("links"))
    wanted = sum(links for _, links in true_links.collect()) - sample.num_rows  # one row per sampled vector
    for effort in (1, 2, 4, 8):
        pairs = shared.write(_near_balls(balls, centres, widest, effort, shared), f"pairs-{effort}")
        found, linked = _count_links(members, balls, pairs, least_cosine, shared, effort)
        share = found.where(F.col("row").isin(sample["row"].to_pylist())).agg(F.sum("n_links")).first()[0] / max(wanted, 1)
        if share >= ENOUGH or not wanted:
            break
    else:
        warnings.warn(f"the search found {share:.1%} of the links of {sample.num_rows} sampled vectors")
    belongs = connected_components(linked, SharedTables(spark, "vector-links")).withColumnRenamed("node", "of")
    least = members.groupBy("ball").agg(F.min("vec_id").alias("least")).join(belongs, F.col("ball") == F.col("of"), "left")
    least = shared.write(least.select("ball", "least", F.coalesce("component", "ball").alias("component")), "least")
    smallest = least.groupBy("component").agg(F.min("least").alias("component_id"))
    of_ball = least.join(smallest, "component").select("ball", "component_id")
    return found.join(of_ball, "ball").select(
        "vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")
    ).unionByName(nothing)


def _count_links(members: DataFrame, balls: DataFrame, pairs: DataFrame, least_cosine: float, shared: SharedTables,
                 effort: int) -> tuple[DataFrame, DataFrame]:
    """Rows with their number of links, and the pairs of balls (a, b) between which there are any."""
    unsure = pairs.where("not sure").select("a", "b")
    tried = unsure.select(F.explode(F.array("a", "b")).alias("tried")).distinct()
    block = F.floor(F.pmod(F.xxhash64("row"), F.col("n")) / BLOCK_ROWS)
    blocks = shared.write(
        members.join(tried, F.col("ball") == F.col("tried"), "left_semi").join(balls.select("ball", "n"), "ball")
        .groupBy("ball", block.alias("block")).agg(F.collect_list(F.struct("row", "embedding")).alias("members"))
        .drop("block"), f"blocks-{effort}")
    others = blocks.toDF("b", "other_members")
    compared = shared.write(
        unsure.join(blocks.withColumnRenamed("ball", "a"), "a").join(others, "b")
        .select("a", "b", "members", "other_members")
        .mapInArrow(block_comparer(least_cosine), "row long, links long, a long, b long"), f"compared-{effort}")
    sure = pairs.where("sure")
    whole = (sure.select("a", F.col("n_b").alias("links")).union(sure.select("b", "n_a"))
             .groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "of"))
    of_ball = balls.join(whole, F.col("ball") == F.col("of"), "left").select(
        "ball", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("in_balls"))
    single = compared.groupBy(F.col("row").alias("of_row")).agg(F.sum("links").alias("links"))
    found = members.drop("embedding").join(of_ball, "ball").join(single, F.col("row") == F.col("of_row"), "left").select(
        "row", "vec_id", "ball", (F.col("in_balls") + F.coalesce("links", F.lit(0))).alias("n_links"))
    linked = sure.select("a", "b").union(compared.select("a", "b")).distinct()
    return shared.write(found, f"found-{effort}"), linked
