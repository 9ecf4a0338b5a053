"""Near-duplicate vectors: a cosine join through spherical-cap filters.

A filter is a direction; a vector passes it if the two point nearly the same way, that is, if the vector lies
in a cap around the direction. Two similar vectors are likely to share a cap, two others are not. The
directions are the products of ``PARTS`` small random codes, one for each part of the (rotated) vector. So all
caps that a vector lies in, among millions, are listed from its few best code words in each part.

1. *Balls.* Vectors close to each other are gathered around one of them, so closely that all of them are
   similar to each other. A ball then stands for its vectors, and a large group of copies for a few balls.
2. *Join on filters.* Each ball's centre passes filters. Balls that share a cap are first compared by short
   sketches of their centres, block by block, so that most of them needn't send the vectors themselves.
3. *Verify.* The balls left in a cap are compared by their vectors. From the angle between two centres and the balls' radii it mostly follows that all of their vectors
   are similar, or none. Where it doesn't, the vectors are compared one by one.

A pair that shares several caps counts in the first of them only, so no pair has to leave its task. The
filters are set by simulated pairs at exactly the wanted similarity: of those, ``MISSED`` share none. Closer
pairs are missed less often.

Rows: vectors that are null, zero, or hold a null or a number that isn't finite link with nothing, nor do
those of another length than most; rows that repeat an id are vectors of their own; a null id is smaller than
none; columns other than the id and the vector are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.llm.near_duplicates import components, first_connected
from gristmill.llm.staging import staged
from gristmill.sources.tables import table_path

SIMILARITY = 0.9
#: Share of pairs at exactly the similarity that pass no common filter.
MISSED = 0.1
#: Codes that the filters are products of.
PARTS = 2
#: Filters for each vector of the table, so that caps hold a few vectors each, however many there are.
FILTERS_EACH = 2
#: Bits of a sketch, one for the side of a random plane that a vector lies on.
SKETCH = 128
#: Standard deviations by which two sketches may differ more than the angle lets expect.
TOLERANCE = 3.5
#: Vectors in one ball, and balls compared with each other in one task, at most.
BALL = 1024
BLOCK = 1024
#: Vectors in a task that forms balls, on average.
SHARD = 8192
#: Angles are told apart only beyond this.
MARGIN = 1e-6


class Filters(NamedTuple):
    """A rotation, the words of each part's code, and how well a vector must fit a product of them."""
    rotation: np.ndarray
    codes: list[np.ndarray]
    threshold: float


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that the squares of very large or small numbers stay within range.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def passed(units: np.ndarray, filters: Filters) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All filters that each vector passes, its best one included: (row, filter) pairs, and the best of each.

    Code words are taken part by part, and only while the best words of the later parts could still lift
    the sum over the threshold.
    """
    rows, keys, best = [], [], []
    size = len(filters.codes[0])
    step = max(1, (1 << 21) // size)
    for start in range(0, len(units), step):
        turned = units[start:start + step] @ filters.rotation
        n = len(turned)
        edges = np.cumsum([0, *(c.shape[1] for c in filters.codes)])
        fits = [turned[:, a:b] @ c.T for a, b, c in zip(edges, edges[1:], filters.codes)]
        orders = [np.argsort(f, axis=1) for f in fits]
        fits = [np.take_along_axis(f, o, axis=1) for f, o in zip(fits, orders)]
        most = [f[:, -1] for f in fits]
        limit = np.minimum(filters.threshold, sum(most) - 1e-9)
        row, fit, key = np.arange(n), np.zeros(n), np.zeros(n, dtype=np.int64)
        for part, (values, order) in enumerate(zip(fits, orders)):
            needed = np.clip(limit[row] - fit - sum((m[row] for m in most[part + 1:]), np.zeros(len(row))), -1.5, 1.5)
            # Each row's values are sorted and lie apart from those of other rows.
            flat = (values + 4.0 * np.arange(n)[:, None]).ravel()
            first = np.searchsorted(flat, needed + 4.0 * row)
            times = (row + 1) * size - first
            at = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
            row, fit, key = (np.repeat(x, times) for x in (row, fit, key))
            fit, key = fit + values.ravel()[at], key * size + order.ravel()[at]
        rows.append(row + start)
        keys.append(key)
        top = np.zeros(n, dtype=np.int64)
        for order in orders:
            top = top * size + order[:, -1]
        best.append(top)
    return tuple(np.concatenate([np.zeros(0, dtype=np.int64), *x]) for x in (rows, keys, best))


def choose_filters(n: int, dims: int, similarity: float = SIMILARITY, missed: float = MISSED) -> Filters:
    """Filters for ``n`` vectors, with a threshold that pairs at the similarity rarely fail together."""
    random = np.random.default_rng(20240817)
    rotation = np.linalg.qr(random.standard_normal((dims, dims)))[0]
    parts = [p for p in np.array_split(np.arange(dims), PARTS) if len(p)]
    size = max(2, math.ceil((FILTERS_EACH * max(n, 1)) ** (1 / len(parts))))
    codes = []
    for part in parts:
        words = random.standard_normal((size, len(part)))
        codes.append(words / np.linalg.norm(words, axis=1, keepdims=True) / math.sqrt(len(parts)))
    one = _unit(random.standard_normal((500, dims)))
    other = random.standard_normal(one.shape)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    norms = np.linalg.norm(other, axis=1, keepdims=True)
    other = similarity * one + math.sqrt(1 - similarity ** 2) * other / np.maximum(norms, 1e-300)
    threshold, shared = 0.7, 0
    # From above, for a low threshold lets nearly all filters through.
    while shared < (1 - missed) * len(one) and threshold > 0:
        threshold -= 0.01
        found = []
        for side in (one, other):
            row, key, _ = passed(side, Filters(rotation, codes, threshold))
            found.append(row * size ** len(parts) + key)
        shared = len(np.unique(np.intersect1d(*found) // size ** len(parts)))
    return Filters(rotation, codes, threshold)


def sketches(units: np.ndarray) -> np.ndarray:
    """``SKETCH`` bits of each vector, as rows of 64-bit numbers."""
    planes = np.random.default_rng(77).standard_normal((units.shape[1], SKETCH))
    return np.packbits(units @ planes > 0, axis=1).view(np.int64)


def _matrix(column: pa.ChunkedArray | pa.Array, dims: int, kind: str) -> np.ndarray:
    """Vectors stored as bytes, one below the other."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(-1, dims).astype(np.float64)


def _gather(units: np.ndarray, groups: np.ndarray, radius: float) -> list[np.ndarray]:
    """Cut each group of rows into balls: the rows of each, its centre first."""
    cuts = np.flatnonzero(np.diff(groups)) + 1
    balls = []
    for left in np.split(np.arange(len(groups)), cuts):
        while len(left):
            near = np.flatnonzero(units[left] @ units[left[0]] >= math.cos(radius))[:BALL]
            near = near if len(near) and near[0] == 0 else np.zeros(1, dtype=np.int64)
            balls.append(left[near])
            left = np.delete(left, near)
    return balls


def form_balls(vectors: DataFrame, filters: Filters, dims: int, kind: str, n: int, similarity: float) -> DataFrame:
    """Balls of vectors: (ball, ids, data, centre, size, radius, sketch, filters), the centre null if it is
    the only vector. ``vectors`` has (id, data, best)."""
    # A filter that is the best of very many vectors is dealt over several tasks.
    crowded = vectors.groupBy("best").agg(F.ceil(F.count("*") / SHARD).alias("cuts")).where("cuts > 1")
    shards = max(1, -(-n // SHARD))
    cut = F.pmod(F.xxhash64("data", "id"), F.coalesce("cuts", F.lit(1)))
    dealt = vectors.join(crowded, "best", "left").withColumn("cut", cut).withColumn(
        "shard", F.pmod(F.xxhash64("best", "cut"), F.lit(shards)))
    id_kind = vectors.schema["id"].dataType.simpleString()
    shared = vectors.sparkSession.sparkContext.broadcast(tuple(filters))
    reach = math.acos(similarity) / 2 - MARGIN

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("best", "cut", "id", "data")]).combine_chunks()
        units = _unit(_matrix(table["data"], dims, kind))
        groups = np.unique(np.stack([table["best"].to_numpy(), table["cut"].to_numpy()], axis=1),
                           axis=0, return_inverse=True)[1].ravel()
        balls = _gather(units, groups, reach)
        centres = np.array([b[0] for b in balls])
        row, key, _ = passed(units[centres], Filters(*shared.value))
        ends = np.searchsorted(row, np.arange(len(balls) + 1)).astype(np.int32)
        order = np.lexsort((key, row))
        radii = [float(np.arccos(min(1.0, (units[b] @ units[b[0]]).min()))) if len(b) > 1 else 0.0 for b in balls]
        rows = np.concatenate(balls)
        starts = np.cumsum([0, *map(len, balls)]).astype(np.int32)
        data = table["data"].combine_chunks() if isinstance(table["data"], pa.ChunkedArray) else table["data"]
        ids = table["id"].take(pa.array(rows)).combine_chunks()
        first = int(table["shard"][0].as_py()) << 32
        return pa.table({"ball": pa.array(first + np.arange(len(balls))),
                         "ids": pa.ListArray.from_arrays(starts, ids),
                         "data": pa.array([b"".join(data.take(pa.array(b)).to_pylist()) for b in balls], pa.binary()),
                         "centre": data.take(pa.array(centres, mask=np.diff(starts) == 1)),
                         "size": pa.array(np.diff(starts).astype(np.int64)), "radius": pa.array(radii),
                         "sketch": pa.FixedSizeListArray.from_arrays(
                             pa.array(sketches(units[centres]).ravel()), SKETCH // 64).cast(pa.list_(pa.int64())),
                         "filters": pa.ListArray.from_arrays(ends, pa.array(key[order]))})

    return dealt.select("shard", "best", "cut", "id", "data").groupBy("shard").applyInArrow(
        run, f"ball long, ids array<{id_kind}>, data binary, centre binary, size long, radius double, "
             "sketch array<long>, filters array<long>")


def _new_here(filters: list[list[int]], own: int) -> np.ndarray:
    """Which two balls share no filter before ``own``, so that they meet in it for the first time."""
    earlier = [[f for f in x if f < own] for x in filters]
    codes = np.unique(np.array([f for x in earlier for f in x], dtype=np.int64), return_inverse=True)[1]
    held = np.zeros((len(filters), int(codes.max()) + 1 if len(codes) else 1), dtype=np.float32)
    held[np.repeat(np.arange(len(filters)), [len(x) for x in earlier]), codes] = 1
    return held @ held.T == 0


def promising(balls: DataFrame, similarity: float) -> DataFrame:
    """Where balls share a filter and have similar sketches: (task, filter, low, high, block, ball).

    A filter that many balls pass is cut into blocks, with a task for each two of them.
    """
    entries = balls.select("ball", "radius", "sketch", F.explode("filters").alias("filter"))
    crowded = (entries.groupBy("filter").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("cuts"))
               .where("cuts > 1"))
    tasks = int(balls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = (entries.join(crowded, "filter", "left").withColumn("cuts", F.coalesce("cuts", F.lit(1)))
           .withColumn("block", F.pmod(F.xxhash64("ball"), F.col("cuts")).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
           .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
           .withColumn("task", F.when(F.col("cuts") == 1, F.pmod(F.xxhash64("filter"), F.lit(tasks)))
                       .otherwise(F.xxhash64("filter", "low", "high"))))
    limit = math.acos(similarity)

    def run(table: pa.Table) -> pa.Table:
        place = [table[c].to_numpy() for c in ("filter", "low", "high")]
        order = np.lexsort(place[::-1])
        place, radius = np.stack(place, axis=1)[order], table["radius"].to_numpy()[order]
        sketch = table["sketch"].combine_chunks().flatten().to_numpy().reshape(-1, SKETCH // 64)[order]
        near, step = np.zeros(len(order), dtype=bool), 1
        # Rows of one place lie together, so each is compared with the next, the one after that, and so on.
        at = np.arange(len(order))
        while len(at):
            at = at[at + step < len(order)]
            at = at[(place[at] == place[at + step]).all(axis=1)]
            share = np.minimum(0.5, (limit + radius[at] + radius[at + step]) / math.pi)
            unlike = np.bitwise_count(sketch[at] ^ sketch[at + step]).sum(axis=1)
            hit = at[unlike <= SKETCH * share + TOLERANCE * np.sqrt(SKETCH * share * (1 - share))]
            near[hit] = near[hit + step] = True
            step += 1
        names = ["task", "filter", "low", "high", "block", "ball"]
        return table.select(names).take(pa.array(order[near]))

    return met.select("task", "filter", "low", "high", "block", "ball", "radius", "sketch").groupBy("task").applyInArrow(
        run, "task long, filter long, low int, high int, block int, ball long")


def compare_balls(met: DataFrame, balls: DataFrame, dims: int, kind: str, similarity: float) -> DataFrame:
    """Compare the balls that :func:`promising` found together: rows (ball, other, links).

    With ``links``, all vectors of ``ball`` link with that many others, and ``other`` hangs together with it.
    Without, the vectors of the two balls have to be compared.
    """
    limit = math.acos(similarity)

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("filter", "low", "high", "ball")]).combine_chunks()
        units = _unit(_matrix(table["centre"], dims, kind))
        ball, size, radius, block = (table[c].to_numpy() for c in ("ball", "size", "radius", "block"))
        places = np.stack([table[c].to_numpy() for c in ("filter", "low", "high")], axis=1)
        heads = np.flatnonzero(np.concatenate([[True], (places[1:] != places[:-1]).any(axis=1), [True]]))
        filters = table["filters"]
        out: list[tuple] = []
        for a, b in zip(heads, heads[1:]):
            alike = units[a:b] @ units[a:b].T
            reach = radius[a:b, None] + radius[None, a:b]
            angle = np.arccos(np.clip(alike, -1, 1))
            near = np.triu(angle <= limit + reach + MARGIN, 1)
            if places[a, 1] != places[a, 2]:
                # Pairs within one block are compared in that block's own task.
                near &= block[a:b, None] != block[None, a:b]
            if not near.any():
                continue
            kept = np.flatnonzero(near.any(axis=0) | near.any(axis=1))
            at = np.ix_(kept, kept)
            near, alike, angle, reach = near[at], alike[at], angle[at], reach[at]
            kept = kept + a
            near &= _new_here(filters.take(pa.array(kept)).to_pylist(), int(places[a, 0]))
            # Two single vectors are compared here and now.
            sure = near & np.where(reach == 0, alike >= similarity, angle + reach <= limit - MARGIN)
            open_ = near & ~sure & (reach > 0)
            both = sure | sure.T
            links, roots = both @ size[kept], first_connected(both)
            out += [(int(ball[kept[i]]), int(ball[kept[roots[i]]]), int(links[i])) for i in np.flatnonzero(links)]
            out += [(int(ball[kept[i]]), int(ball[kept[j]]), None) for i, j in zip(*np.nonzero(open_))]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * 3)],
                        names=["ball", "other", "links"])

    centres = balls.select("ball", F.coalesce("centre", "data").alias("centre"), "size", "radius", "filters")
    return (met.join(centres, "ball")
            .groupBy("task").applyInArrow(run, "ball long, other long, links long"))


def compare_vectors(pairs: DataFrame, balls: DataFrame, dims: int, kind: str, similarity: float) -> DataFrame:
    """Compare the vectors of pairs of balls (ball, other): (ball, place, other, links) for those with links."""
    sides = F.explode(F.array("ball", "other")).alias("member")
    held = pairs.select(F.col("ball").alias("a"), F.col("other").alias("b"), sides)

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("member").combine_chunks()
        (a, one), (b, other) = zip(table["member"].to_pylist(), [
            _unit(_matrix(table["data"].slice(i, 1), dims, kind)) for i in (0, 1)])
        linked = one @ other.T >= similarity
        out = [(own, int(i), far, int(n)) for own, far, counts in ((a, b, linked.sum(axis=1)), (b, a, linked.sum(axis=0)))
               for i, n in enumerate(counts) if n]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * 4)],
                        names=["ball", "place", "other", "links"])

    return (held.join(balls.select(F.col("ball").alias("member"), "data"), "member").groupBy("a", "b")
            .applyInArrow(run, "ball long, place long, other long, links long"))


def link_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 similarity: float = SIMILARITY, missed: float = MISSED) -> DataFrame:
    """Each vector's number of similar others and its component: (id, n_links, component_id)."""
    kind = "<f4" if table.schema[vector_col].dataType.elementType.simpleString() == "float" else "<f8"
    element = "float" if kind == "<f4" else "double"
    vector = F.col(vector_col).cast(f"array<{element}>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    source = table.select(F.col(id_col).alias("id"), vector.alias("vector")).withColumn("usable", usable)
    # One row for each length.
    lengths = source.where("usable").groupBy(F.size("vector").alias("dims")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("dims")).first()
    alone = lambda rows: rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                                     F.col("id").alias("component_id"))
    if most is None:
        return alone(source)
    dims, n = most["dims"], most["count"]
    taken = F.col("usable") & (F.size("vector") == dims)
    filters = choose_filters(n, dims, similarity, missed)
    shared = table.sparkSession.sparkContext.broadcast(tuple(filters))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("vector").flatten().to_numpy().astype(kind).reshape(-1, dims)
            best = passed(_unit(values.astype(np.float64)), Filters(*shared.value)._replace(threshold=2.0))[2]
            yield pa.record_batch([batch.column("id"), pa.array([v.tobytes() for v in values], pa.binary()),
                                   pa.array(best)], names=["id", "data", "best"])

    id_kind = source.schema["id"].dataType.simpleString()
    packed = staged(source.where(taken).select("id", "vector").mapInArrow(
        pack, f"id {id_kind}, data binary, best long"), "vectors")
    balls = staged(form_balls(packed, filters, dims, kind, n, similarity), "balls")
    together = staged(promising(balls, similarity), "balls-together")
    met = staged(compare_balls(together, balls, dims, kind, similarity), "ball-links")
    single = staged(compare_vectors(met.where("links is null"), balls, dims, kind, similarity), "vector-links")
    edges = met.where("links is not null and ball != other").select(F.col("ball").alias("a"), F.col("other").alias("b"))
    roots = components(edges.union(single.select("ball", "other")))
    sums = met.groupBy("ball").agg(F.sum("links").alias("links"))
    graded = (balls.select("ball", "ids", "size").join(sums, "ball", "left")
              .join(roots.withColumnRenamed("node", "ball"), "ball", "left")
              .withColumn("root", F.coalesce("root", "ball")))
    # A null id comes last, so that it names a component only where no other id can.
    least = F.array_min(F.filter("ids", lambda x: x.isNotNull()))
    names = graded.groupBy("root").agg(F.min(least).alias("component_id"))
    own = (graded.join(names, "root")
           .select("ball", "size", "links", "component_id", F.posexplode("ids").alias("place", "id")))
    extra = single.groupBy("ball", "place").agg(F.sum("links").alias("more"))
    links = F.col("size") - 1 + F.coalesce("links", F.lit(0)) + F.coalesce("more", F.lit(0))
    return (own.join(extra, ["ball", "place"], "left")
            .select(F.col("id").alias(id_col), links.alias("n_links"), "component_id")
            .union(alone(source.where(~taken))))


def embedding_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of every embedding, and which one of each is kept."""
    found = link_vectors(spark.read.parquet(table_path(root, "embeddings")))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
