"""Near-duplicate vectors, found by descent through a neighbour graph.

Equal vectors are folded into one.  Every vector keeps a list of near neighbours.
The first lists come from sorting the vectors by random hyperplanes and comparing
them within stretches.  Then neighbours of neighbours are compared, turn by turn.
A list that holds nothing but links is enlarged by neighbours beyond the linking
angle, so that the search can leave a dense group.  The lists only guide the
search: every comparison also reports which of its vectors links connect, so no
link found is lost to a full list.

Recall is audited with planted partners.  Some vectors get a made-up partner at
the linking angle, the hardest one to find.  Partners search for neighbours like
all others but are nobody's neighbour, and turns are added until nearly all of
them have found a link.  The number of turns so follows the table's size, and
rare links need no larger sample.  Any link ties a partner to its group.  Large
groups of loose copies, where many partners have a single link, need many turns.

Links themselves are counted exactly within the groups that the graph connects.
Vectors near their group's centre are all linked with each other and need no
comparison; only the others are compared, in bands that bound every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from callmeter.llm.components import connected_components, stored

STRETCH = 1024
BAND = 8192
EDGE = "label int, a long, planted boolean, b long, cosine double, kind int"
NEIGHBOURS, CONNECTED, MET = range(3)


@dataclass(frozen=True)
class DescentSettings:
    """Neighbours further than ``near`` cannot lead to a link and are not followed.

    Turns are added until the share ``recall`` of the planted partners has found a link.
    """

    cosine: float = 0.93
    near: float = 0.7
    neighbours: int = 10
    orders: int = 4
    planes: int = 62
    partners: int = 1000
    recall: float = 0.99
    seed: int = 20260401


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Unit vectors of one length, in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    x = flat.reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _by_length(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Rows whose vectors have one length; vectors of different lengths are never compared."""
    sizes = pc.list_value_length(batch.column(column)).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        yield batch if (sizes == size).all() else batch.filter(pa.array(sizes == size))


def _partner_rows(batches: Iterator[pa.RecordBatch], s: DescentSettings) -> Iterator[pa.RecordBatch]:
    """A made-up partner of each vector, in a random direction at the linking angle."""
    for whole in batches:
        for batch in _by_length(whole, 2) if whole.num_rows else ():
            x = _matrix(batch.column(2))
            aside = np.random.default_rng(s.seed).normal(size=x.shape)
            aside -= (aside * x).sum(axis=1, keepdims=True) * x
            aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
            # Just inside the linking angle, so that rounding to single precision breaks no link.
            cosine = min(s.cosine + 1e-5, 1.0)
            partner = (cosine * x + np.sqrt(1 - cosine ** 2) * aside).astype(np.float32)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(list(partner), pa.list_(pa.float32()))],
                                             ["vec_id", "label", "vector"])


def _order_rows(batches: Iterator[pa.RecordBatch], orders: range, s: DescentSettings) -> Iterator[pa.RecordBatch]:
    """The side of each hyperplane that a vector lies on, as one number per order."""
    for whole in batches:
        for batch in _by_length(whole, 2) if whole.num_rows else ():
            x = _matrix(batch.column(2))
            codes = [(x @ np.random.default_rng([s.seed, order]).normal(size=(x.shape[1], s.planes)) > 0) @ (1 << np.arange(s.planes))
                     for order in orders]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(np.stack(codes, axis=1)), pa.list_(pa.int64()))],
                                             ["vec_id", "label", "vector", "planted", "codes"])


def _first_reached(linked: np.ndarray) -> np.ndarray:
    """The first row that each row reaches through links."""
    rows, columns = np.nonzero(linked)
    first = np.arange(len(linked))
    while True:
        lower = first.copy()
        np.minimum.at(lower, rows, first[columns])
        lower = lower[lower]
        if (lower == first).all():
            return first
        first = lower


def _best(cosine: np.ndarray, rows: np.ndarray, s: DescentSettings) -> tuple[np.ndarray, np.ndarray]:
    """The nearest columns of each of these rows that are near enough to follow."""
    keep = min(s.neighbours, cosine.shape[1])
    best = np.argpartition(-cosine, keep - 1, axis=1)[:, :keep]
    at, k = np.nonzero(np.take_along_axis(cosine, best, axis=1) >= s.near)
    return rows[at], best[at, k]


def _edges(label: np.ndarray, ids: np.ndarray, planted: np.ndarray, x: np.ndarray, s: DescentSettings) -> list[tuple[np.ndarray, ...]]:
    """The nearest neighbours of each vector among these, all that links connect, and planted partners with a link."""
    cosine = x @ x.T
    cosine[(label[:, None] != label[None, :]) | planted[None, :]] = -2
    np.fill_diagonal(cosine, -2)
    linked = cosine >= s.cosine
    n_links = linked.sum(axis=1)
    met = np.flatnonzero(planted & (n_links > 0))
    linked[planted] = False
    first = _first_reached(linked)
    tied = np.flatnonzero(first != np.arange(len(ids)))
    rows, best = _best(cosine, np.arange(len(ids)), s)
    full = np.flatnonzero(n_links >= s.neighbours)
    if len(full):
        beyond = _best(np.where(cosine[full] < s.cosine, cosine[full], -2), full, s)
        rows, best = np.append(rows, beyond[0]), np.append(best, beyond[1])
    return [(label[rows], ids[rows], planted[rows], ids[best], cosine[rows, best], np.full(len(rows), NEIGHBOURS)),
            (label[tied], ids[tied], planted[tied], ids[first[tied]], np.ones(len(tied)), np.full(len(tied), CONNECTED)),
            (label[met], ids[met], planted[met], ids[met], np.ones(len(met)), np.full(len(met), MET))]


def _edge_batch(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    types = [pa.int32(), pa.int64(), pa.bool_(), pa.int64(), pa.float64(), pa.int32()]
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), kind) for x, kind in zip(zip(*parts), types)],
                                      ["label", "a", "planted", "b", "cosine", "kind"])


def _stretch_rows(batches: Iterator[pa.RecordBatch], s: DescentSettings) -> Iterator[pa.RecordBatch]:
    """Compare sorted vectors within stretches."""
    for whole in batches:
        parts = []
        for batch in _by_length(whole, 2) if whole.num_rows else ():
            for start in range(0, batch.num_rows, STRETCH):
                part = batch.slice(start, STRETCH)
                parts += _edges(part.column(1).to_numpy(), part.column(0).to_numpy(), part.column(3).to_numpy(zero_copy_only=False),
                                _matrix(part.column(2)), s)
        if parts:
            yield _edge_batch(parts)


def _first_edges(vectors: DataFrame, orders: range, s: DescentSettings) -> DataFrame:
    coded = vectors.mapInArrow(partial(_order_rows, orders=orders, s=s),
                               "vec_id long, label int, vector array<float>, planted boolean, codes array<long>")
    listed = coded.select("vec_id", "label", "vector", "planted", F.posexplode("codes").alias("order", "code"))
    # Equal codes are shuffled anew in every order, so that all pairs can meet.
    listed = listed.withColumn("tie", F.xxhash64("vec_id", "planted", F.col("order") + orders.start))
    by = ["order", "label", "code", "tie"]
    return (listed.repartitionByRange(*by).sortWithinPartitions(*by).select("vec_id", "label", "vector", "planted")
            .mapInArrow(partial(_stretch_rows, s=s), EDGE))


def _nearest(edges: DataFrame, s: DescentSettings) -> DataFrame:
    """Cut each list to its nearest neighbours; lists full of links keep as many beyond them."""
    key = ["label", "a", "planted"]
    once = edges.repartition(*key).groupBy(*key, "b").agg(F.max("cosine").alias("cosine"))
    link = F.col("cosine") >= s.cosine
    order = (F.col("cosine").desc(), "b")
    part = once.withColumn("link", link).withColumn("place", F.row_number().over(Window.partitionBy(*key, "link").orderBy(*order)))
    short = part.filter(F.col("place") <= s.neighbours)
    links = F.sum(F.col("link").cast("int")).over(Window.partitionBy(*key))
    return (short.withColumn("links", links)
            .filter(F.col("link") | (F.col("links") == s.neighbours) | (F.col("place") + F.col("links") <= s.neighbours))
            .select(*key, "b", "cosine", F.lit(NEIGHBOURS).alias("kind")))


def _group_rows(batches: Iterator[pa.RecordBatch], s: DescentSettings) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = []
        for label, members in zip(batch.column(0).to_numpy(), batch.column(1)):
            ids, planted, vectors = members.values.flatten()
            if len(ids) > 1:
                parts += _edges(np.full(len(ids), label), ids.to_numpy(), planted.to_numpy(zero_copy_only=False), _matrix(vectors), s)
        if parts:
            yield _edge_batch(parts)


def _descend(lists: DataFrame, vectors: DataFrame, s: DescentSettings) -> DataFrame:
    """Compare the vectors that share a neighbour, in groups of bounded size."""
    listed = lists.filter("not planted").select("label", F.col("a").alias("centre"), F.col("b").alias("vec_id"), "planted")
    listing = lists.select("label", F.col("b").alias("centre"), F.col("a").alias("vec_id"), "planted")
    both = listed.union(listing).distinct()
    moved = both.join(vectors.select("vec_id", "planted", "vector", F.size("vector").alias("size")), ["vec_id", "planted"])
    # A vector that is everyone's neighbour has many groups, split by hash.
    crowd = both.groupBy("centre").agg(F.ceil(F.count("*") / (4 * s.neighbours)).alias("groups"))
    groups = (moved.join(crowd, "centre").groupBy("label", "centre", "size", F.pmod(F.xxhash64("vec_id"), F.col("groups")).alias("part"))
              .agg(F.collect_list(F.struct("vec_id", "planted", "vector")).alias("members")))
    return groups.select("label", "members").mapInArrow(partial(_group_rows, s=s), EDGE)


def _connections(vectors: DataFrame, s: DescentSettings) -> DataFrame:
    """Pairs ``a, b`` that links connect, from as many turns as the planted partners need to find a link."""
    partners = stored(vectors.select("vec_id", "label", "vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(s.partners)
                      .mapInArrow(partial(_partner_rows, s=s), "vec_id long, label int, vector array<float>"))
    planted = partners.count()
    both = vectors.select("vec_id", "label", "vector", F.lit(False).alias("planted")).union(partners.withColumn("planted", F.lit(True)))
    met: set[int] = set()
    lists = connected = None
    for turn in count():
        fresh = stored(_first_edges(both, range(turn * s.orders, (turn + 1) * s.orders), s))
        near = fresh.filter(F.col("kind") == NEIGHBOURS)
        lists = stored(_nearest(near if lists is None else lists.union(near), s))
        found = stored(_descend(lists, both, s))
        lists = lists.union(found.filter(F.col("kind") == NEIGHBOURS))
        seen = fresh.union(found)
        tied = seen.filter(F.col("kind") == CONNECTED).select("a", "b")
        connected = tied if connected is None else connected.union(tied)
        met |= {r.a for r in seen.filter(F.col("kind") == MET).select("a").distinct().collect()}
        if len(met) >= s.recall * planted:
            return connected


def _band_counts(rows: pa.Table, cosine: float) -> pa.Table:
    """Links between two bands: for the first band's vectors, and for the second's that lie in the core."""
    left = rows.column("left").combine_chunks()
    one, two = rows.filter(left).combine_chunks(), rows.filter(pc.invert(left)).combine_chunks()
    ids, weights = two.column("vec_id").to_numpy(), two.column("weight").to_numpy()
    core = two.column("core").to_numpy()
    found, counts, cored = [], [], np.zeros(core.sum(), np.int64)
    if one.num_rows and two.num_rows:
        y = _matrix(two.column("vector").combine_chunks()).T
        for start in range(0, one.num_rows, STRETCH):
            part = one.slice(start, STRETCH)
            own = part.column("vec_id").to_numpy()
            linked = (_matrix(part.column("vector").combine_chunks()) @ y >= cosine) & (own[:, None] != ids[None, :])
            found.append(own)
            counts.append(linked @ weights)
            cored += part.column("weight").to_numpy() @ linked[:, core]
    return pa.table({"vec_id": pa.array(np.concatenate([*found, ids[core]]), pa.int64()),
                     "n": pa.array(np.concatenate([*counts, cored]), pa.int64())})


def _link_counts(vectors: DataFrame, groups: DataFrame, s: DescentSettings) -> DataFrame:
    """Exact number of links of every grouped vector to different ones; each counts by its ``weight``."""
    members = stored(vectors.join(groups, F.col("vec_id") == F.col("node")).select("vec_id", "weight", "vector", "component"))
    unit = "transform(vector, x -> double(x) / sqrt(aggregate(vector, 0D, (t, y) -> t + double(y) * double(y))))"
    units = members.select("vec_id", "weight", "vector", "component", F.expr(unit).alias("unit"))
    centres = (units.select("component", F.posexplode("unit").alias("at", "x")).groupBy("component", "at").agg(F.sum("x").alias("x"))
               .groupBy(F.col("component").alias("of")).agg(F.sort_array(F.collect_list(F.struct("at", "x"))).alias("c")).select("of", F.col("c.x").alias("centre")))
    dot = "aggregate(zip_with(unit, centre, (x, y) -> x * y), 0D, (t, x) -> t + x)"
    norm = "sqrt(aggregate(centre, 0D, (t, x) -> t + x * x))"
    # Two vectors within half the linking angle of the centre are linked.
    half = float(np.cos(np.arccos(s.cosine) / 2)) + 1e-9
    placed = stored(units.join(centres, F.col("component") == F.col("of")).select(
        "component", "vec_id", "weight", "vector", F.coalesce(F.expr(f"{dot} >= {half} * {norm}"), F.lit(False)).alias("core")))
    outside = F.sum((~F.col("core")).cast("long"))
    sizes = placed.groupBy(F.col("component").alias("of")).agg(
        F.ceil(outside / BAND).alias("lefts"), F.ceil(F.count("*") / BAND).alias("rights"),
        F.sum(F.when(F.col("core"), F.col("weight")).otherwise(0)).alias("n_core"))
    sized = placed.join(sizes, F.col("component") == F.col("of"))

    def bands(rows: DataFrame, left: bool) -> DataFrame:
        """Each vector in its own band, once for every band that it meets."""
        own, met = ("lefts", "rights") if left else ("rights", "lefts")
        mine, other = ("one", "two") if left else ("two", "one")
        spread = rows.select("component", "vec_id", "weight", "vector", "core", F.lit(left).alias("left"),
                             F.pmod(F.xxhash64("vec_id"), F.col(own)).alias(mine), F.explode(F.sequence(F.lit(0), F.col(met) - 1)).alias(other))
        return spread.select("component", "one", "two", "left", "vec_id", "weight", "core", "vector")

    compared = (bands(sized.filter("not core"), True).union(bands(sized.filter("lefts > 0"), False))
                .groupBy("component", "one", "two").applyInArrow(lambda rows: _band_counts(rows, s.cosine), "vec_id long, n long"))
    return sized.filter("core").select("vec_id", (F.col("n_core") - F.col("weight")).alias("n")).union(compared).groupBy("vec_id").agg(F.sum("n").alias("n"))


def link_vectors(embeddings: DataFrame, settings: DescentSettings = DescentSettings()) -> DataFrame:
    """Link the vectors of ``embeddings(vec_id, embedding, label)`` that have one label and nearly one direction.

    Returns one row per input row: ``vec_id, n_links, component_id, kept``, with
    the number of other vectors linked directly, the smallest ``vec_id`` that
    links reach, and whether that is the vector itself.  Vectors that are null,
    empty or zero, or that hold a null or non-finite number, and those with a
    null label link with nothing, nor do vectors of different lengths.  Rows
    that repeat a ``vec_id`` count as one vector, the first by value; a row
    without ``vec_id`` is kept, alone.  Other columns are ignored; an empty
    table gives an empty result.
    """
    s = settings
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("vector"),
                             F.col("label").cast("int").alias("label"))
    sound = F.expr("size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < float('infinity')) and exists(vector, x -> x != 0)")
    vectors = stored(rows.filter("vec_id is not null and label is not null").filter(F.coalesce(sound, F.lit(False)))
                     .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("v")).select("vec_id", "v.label", "v.vector"))
    folded = stored(vectors.groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("weight")))
    groups = connected_components(_connections(folded, s))
    counted = groups.join(_link_counts(folded, groups, s), F.col("node") == F.col("vec_id"), "left").select("node", "component", "n")
    copies = folded.filter("weight > 1").select("label", "vector", F.col("vec_id").alias("first"), "weight")
    member = vectors.join(copies, ["label", "vector"], "left").select(
        F.col("vec_id").alias("member"), F.coalesce("first", "vec_id").alias("first"), (F.coalesce("weight", F.lit(1)) - 1).alias("copies"))
    found = member.join(counted, F.col("first") == F.col("node"), "left").select(
        "member", F.coalesce("component", "first").alias("component"), (F.coalesce("n", F.lit(0)) + F.col("copies")).alias("n"))
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id").join(found, F.col("vec_id") == F.col("member"), "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
