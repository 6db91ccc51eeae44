"""Exact k-nearest-neighbour join and majority vote, distributed on Spark.

Ranking: squared Euclidean distance multiplied by 1e9 and rounded to the
nearest integer, then the training identity ascending, so float noise cannot
reorder near-equal distances and ties are broken the same way everywhere.

Three exact strategies, chosen by the size and width of the training side:

* ``broadcast`` - when the (de-duplicated) training side holds at most
  ``BROADCAST_ROWS`` vectors and ``BROADCAST_NUMBERS`` coordinates, it is
  shipped once to every executor and each query partition finds its top k there.
* ``voronoi`` - otherwise training vectors are assigned to their nearest pivot
  (pivots are chosen by a seeded hash, so dense regions get more of them),
  giving cells of bounded expected size.  The first round compares each query
  with the nearest cells that together hold k vectors, and keeps only an upper
  bound on its k-th distance.  The second visits every cell that may hold a
  vector within that bound: neither ``d(q, pivot) - radius`` nor the query's
  distance to the plane halfway between its own pivot and the cell's may exceed
  it, nor may its distance to the box around the cell's vectors.  No neighbour
  can be missed, and only vectors within the bound leave a cell.  The box spares
  queries beside a dense flood, whose vectors lie in lines and sheets, from
  visiting all of its cells, which grow in number with the training side.
  Work is done per (cell, query block, training block) group, with hot cells
  split into blocks of bounded size on both sides.
* ``blocks`` - in more than ``CELL_DIMENSIONS`` dimensions nearly every cell is
  in reach of every query, so cells only add copies.  Both sides are cut into
  blocks of bounded size and every pair of blocks is compared.

Each comparison of two groups is one matrix product, which rules out all but a
few pairs; only those get their distance summed term by term and are ranked.
A query's neighbours travel as one row.

Before any strategy, identical training vectors are cut to the ``k``
lowest identities (they are equally distant from every query, so no other copy
can ever rank), which keeps a repeated flood vector from forming a hot group.

One search can serve many training sets: with ``within``, a query is compared
with the training rows of its own set only.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from flowlens.runtime import cut_lineage, reuse, ship_by_value

ship_by_value(sys.modules[__name__])

RANK_SCALE = 1e9
BROADCAST_ROWS = 20_000
BROADCAST_NUMBERS = 4_000_000
CELL_ROWS = 1024
BLOCK_ROWS = 4096
BLOCK_NUMBERS = 2_000_000
CELL_DIMENSIONS = 16
MAX_PIVOTS = 16384
PAIRS_PER_CHUNK = 500_000
PAIRS_PER_TASK = 200_000_000
MAX_TASKS = 50_000


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors as the rows of a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _sq_dist(qc: np.ndarray, t: np.ndarray) -> np.ndarray:
    """Squared distances, summed dimension by dimension in order, as the
    unrolled SQL expression ``(a0-b0)^2 + (a1-b1)^2 + ...`` does."""
    d = np.zeros((qc.shape[0], t.shape[0]))
    diff = np.empty_like(d)
    for j in range(qc.shape[1]):
        np.subtract(qc[:, j, None], t[None, :, j], out=diff)
        np.multiply(diff, diff, out=diff)
        d += diff
    return d


def _kth_at_most(d2: np.ndarray, k: int) -> np.ndarray:
    """Per row, a number that at least ``k`` of its elements do not exceed.

    The smallest elements of separate groups stand for the row, so few of a
    long row's elements are put in order.
    """
    width = min(d2.shape[1], 32 * k)
    groups = d2.shape[1] // width
    least = d2[:, :width * groups].reshape(len(d2), groups, width).min(axis=1)
    return np.partition(least, k - 1, axis=1)[:, k - 1]


def _local_topk(q: np.ndarray, t: np.ndarray, k: int, within2: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Top k training rows per query by (rounded squared distance, position).

    Returns arrays (query position, training position, squared distance) in
    that order, with min(k, n_train) rows per query; with ``within2``, rows
    beyond a query's squared distance may be missing.
    """
    k = min(k, len(t))
    centre = t.mean(axis=0)
    near_t = t - centre
    t_norm = np.einsum("ij,ij->i", near_t, near_t)
    # half the digits take half the time, and leave enough distances apart if vectors are long
    kind = np.float32 if t.shape[1] > CELL_DIMENSIONS and max(t_norm.max(), np.square(q - centre).sum(axis=1).max()) < 1e30 else np.float64
    right = np.column_stack([near_t, t_norm, np.ones(len(t))]).T.astype(kind, order="C")
    columns, chunk = t.T.copy(), max(64, PAIRS_PER_CHUNK // len(t))
    found = []
    for s in range(0, len(q), chunk):
        part = q[s:s + chunk]
        near_q = part - centre
        q_norm = np.einsum("ij,ij->i", near_q, near_q)
        d2 = np.column_stack([-2 * near_q, np.ones(len(part)), q_norm]).astype(kind) @ right
        limit = _kth_at_most(d2, k)
        if within2 is not None:
            limit = np.minimum(limit, within2[s:s + chunk])
        # the product may differ this much from the sum below, and rounding makes close distances equal
        slack = 4 * (q.shape[1] + 8) * np.finfo(kind).eps * (q_norm + t_norm.max()) + 4 / RANK_SCALE
        rows, cols = np.divmod(np.flatnonzero(d2 <= (limit + slack).astype(kind)[:, None]), len(t))
        exact = np.zeros(len(rows))
        for own, other in zip(part.T, columns):
            diff = own[rows] - other[cols]
            exact += diff * diff
        order = np.lexsort((cols, np.rint(exact * RANK_SCALE), rows))
        first = np.searchsorted(rows, np.arange(len(part)))  # rows are in order already
        order = order[np.arange(len(rows)) - first[rows] < k]
        found.append((rows[order] + s, cols[order], exact[order]))
    return tuple(np.concatenate(arrays) for arrays in zip(*found))


def _lists(owners: np.ndarray, n: int, *values) -> list[pa.Array]:
    """Arrow lists of each of ``n`` owners' values, which are sorted by owner."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=n))]), pa.int32())
    return [pa.ListArray.from_arrays(offsets, v if isinstance(v, pa.Array) else pa.array(v)) for v in values]


def _found(queries, train, k: int, schema: T.StructType, within2: np.ndarray | None = None) -> pa.Table:
    """Each query's top k of ``train``, which is sorted by ``_num``, as one row of lists; none for a query without any."""
    rows, cols, d2 = _local_topk(_matrix(queries["_vec"]), _matrix(train["_vec"]), k, within2)
    some, owners = np.unique(rows, return_inverse=True)
    taken = [train[name].take(pa.array(cols)) for name in schema.names[2:]]
    taken = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in taken]
    return pa.table([queries["_qid"].take(pa.array(some)), *_lists(owners, len(some), d2, *taken)], names=schema.names)


def _dedup_identical(train: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("_set", "_vec").orderBy("_tid")
    return train.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= k).drop("_n")


def _merge_topk(found: DataFrame, k: int) -> DataFrame:
    """One row per neighbour, ranked, from the lists that separate groups found."""
    pairs = found.repartition("_qid").select("_qid", F.inline(F.arrays_zip(*found.columns[1:])))
    key = F.rint(F.col("_d2") * F.lit(RANK_SCALE))
    w = Window.partitionBy("_qid").orderBy(key, F.col("_num"))
    return pairs.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)


def _set_apart(q: DataFrame, t: DataFrame) -> tuple[DataFrame, DataFrame, float]:
    """Both sides with one more coordinate that keeps sets further apart than any two rows of one set.

    Rows of other sets then rank behind all of a query's own; the third result
    is a squared distance between the two kinds.
    """
    widest = F.max(F.sqrt(F.aggregate("_vec", F.lit(0.0), lambda total, x: total + x * x)))
    reach = max(side.agg(widest).first()[0] or 0.0 for side in (q, t))
    apart = 4.0 * (reach + 1.0)
    q, t = (side.withColumn("_vec", F.concat("_vec", F.array(F.col("_set") * F.lit(apart)))) for side in (q, t))
    return q, t, apart * apart / 2


def _task_count(spark, pairs: int) -> int:
    """Tasks for ``pairs`` distance evaluations: at least one per core, and
    about ``PAIRS_PER_TASK`` pairs each.  The rows are small but the work per
    row is large, so the partitioning that size-based coalescing would pick
    (one task for a few megabytes) would leave most cores idle."""
    cores = spark.sparkContext.defaultParallelism
    return int(min(MAX_TASKS, max(cores, math.ceil(pairs / PAIRS_PER_TASK))))


def _broadcast_join(q: DataFrame, t: DataFrame, k: int, n_train: int, schema: T.StructType) -> DataFrame:
    q = q.repartition(_task_count(q.sparkSession, q.count() * n_train), "_qid")
    rows = t.toArrow().sort_by("_num")
    sets = {s: rows.filter(pc.equal(rows["_set"], s)).combine_chunks() for s in rows["_set"].unique().to_pylist()}
    shipped = q.sparkSession.sparkContext.broadcast(sets)

    def run(batches):
        for b in batches:
            for s in b["_set"].unique().to_pylist():
                if s in shipped.value:
                    own = b.filter(pc.equal(b["_set"], s))
                    yield from _found(own, shipped.value[s], k, schema).to_batches()

    return q.mapInArrow(run, schema)


PIVOT_CELLS_PER_CHUNK = 500_000


def _nearest_cells(d: np.ndarray, counts: np.ndarray, k: int) -> list[list[int]]:
    """Per row of pivot distances ``d``: the nearest cells, nearest first,
    that together hold at least ``k`` training rows (all cells if fewer).

    Usually the nearest cell alone is enough, found with one ``argmin``; only
    the other rows pay for a full sort of their pivots.
    """
    first = d.argmin(axis=1)
    out = [[int(c)] for c in first]
    rest = np.nonzero(counts[first] < k)[0]
    if len(rest):
        order = np.argsort(d[rest], axis=1, kind="stable")
        cum = np.cumsum(counts[order], axis=1)
        need = np.where(cum[:, -1] >= k, (cum >= k).argmax(axis=1) + 1, d.shape[1])
        for j, i in enumerate(rest):
            out[i] = order[j, :need[j]].tolist()
    return out


def _pivot_distances(vecs: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(_sq_dist(vecs, pivots))


def _cells_in_reach(d: np.ndarray, pivots: np.ndarray, radius: np.ndarray, tau2: np.ndarray) -> np.ndarray:
    """Which cells may hold a vector whose squared distance is at most ``tau2``.

    ``d`` are the queries' distances to the pivots.  A vector of another cell is
    nearer to that cell's pivot ``p`` than to the query's own pivot ``o``, so it
    lies beyond the plane between them, which is ``(d(q, p)^2 - d(q, o)^2) /
    (2 d(o, p))`` away.  All bounds give way a little to rounding.
    """
    own = d.argmin(axis=1)
    lower = d * (1 - 1e-9) - radius[None, :] * (1 + 1e-9)
    apart = _pivot_distances(pivots[own], pivots)
    nearest = d[np.arange(len(d)), own][:, None]
    plane = (d - nearest) * ((d + nearest) / np.maximum(2 * apart, 1e-300)) * (1 - 1e-9) - 1e-12 * (d + nearest)
    lower = np.maximum(np.maximum(lower, np.where(apart > 0, plane, 0.0)), 0.0)
    return lower * lower <= tau2[:, None] * (1 + 1e-9) + 1e-6


def _boxes_in_reach(vecs: np.ndarray, low: np.ndarray, high: np.ndarray, tau2: np.ndarray) -> np.ndarray:
    """Which boxes, given by their ``low`` and ``high`` corners, come as near as the squared distance ``tau2``."""
    # a vector's nearest point in a box takes each coordinate by itself
    d2 = np.zeros((len(vecs), len(low)))
    for j in range(vecs.shape[1]):
        x = vecs[:, j, None]
        outside = np.maximum(np.maximum(low[None, :, j] - x, x - high[None, :, j]), 0.0)
        d2 += outside * outside
    return d2 <= (tau2 * (1 + 1e-9) + 4 / RANK_SCALE)[:, None]


def _pick_pivots(t: DataFrame, n_train: int, seed: int) -> np.ndarray:
    n_pivots = int(min(MAX_PIVOTS, max(1, math.ceil(n_train / CELL_ROWS))))
    picked = (t.select("_vec", F.md5(F.concat(F.lit(f"pivot|{seed}|"), F.col("_tid").cast("string"))).alias("_h"))
              .orderBy("_h").limit(n_pivots).collect())
    return np.array(list(dict.fromkeys(tuple(r["_vec"]) for r in picked)), dtype=np.float64)


def _with_columns(rows: DataFrame, added: str, compute, pivots: np.ndarray) -> DataFrame:
    """Rows with the columns ``added``, which ``compute`` makes of their distances to the pivots and the rows.

    Rows are taken a few at a time, so the matrix of distances stays small.
    """
    shipped = rows.sparkSession.sparkContext.broadcast(pivots)
    size = max(1, PIVOT_CELLS_PER_CHUNK // len(pivots))
    schema = T.StructType(rows.schema.fields + T.StructType.fromDDL(added).fields)

    def run(batches):
        for b in batches:
            parts = [b.slice(s, size) for s in range(0, b.num_rows, size)]
            new = [compute(_pivot_distances(_matrix(part["_vec"]), shipped.value), part) for part in parts]
            if new:
                yield pa.RecordBatch.from_arrays([*b.columns, *(pa.concat_arrays(c) for c in zip(*new))], names=schema.names)

    return rows.mapInArrow(run, schema)


def _voronoi_join(q: DataFrame, t: DataFrame, k: int, n_train: int, schema: T.StructType,
                  seed: int, exact: bool = True) -> DataFrame:
    pivots = _pick_pivots(t, n_train, seed)

    def own_cell(d, part):
        pid = d.argmin(axis=1)
        return pa.array(pid, pa.int32()), pa.array(d[np.arange(len(pid)), pid])

    cells = reuse(_with_columns(t.select("_vec", *schema.names[2:]), "_pid int, _pd double", own_cell, pivots))
    coordinates = [F.col("_vec")[j] for j in range(pivots.shape[1])]
    counts, radius = np.zeros(len(pivots), dtype=np.int64), np.zeros(len(pivots))
    low, high = np.full(pivots.shape, np.inf), np.full(pivots.shape, -np.inf)
    for r in cells.groupBy("_pid").agg(F.count(F.lit(1)).alias("n"), F.max("_pd").alias("radius"),
                                       F.array(*[F.min(x) for x in coordinates]).alias("low"),
                                       F.array(*[F.max(x) for x in coordinates]).alias("high")).collect():
        counts[r["_pid"]], radius[r["_pid"]], low[r["_pid"]], high[r["_pid"]] = r["n"], r["radius"], r["low"], r["high"]

    def first_cells(d, part):
        return (pa.array(_nearest_cells(d, counts, k), pa.list_(pa.int32())),)

    visits = _with_columns(q, "_pids array<int>", first_cells, pivots)
    if not exact:
        return _compare(visits, cells, counts, lambda own, train: _found(own, train, k, schema), schema)

    def bound(own, train):
        rows, _, d2 = _local_topk(_matrix(own["_vec"]), _matrix(train["_vec"]), k)
        farthest = pa.array(np.maximum.reduceat(d2, np.searchsorted(rows, np.arange(own.num_rows))))
        enough = pa.array(np.full(own.num_rows, train.num_rows >= k))
        return own.select(["_qid", "_q", "_vec"]).append_column("_far2", farthest).append_column("_enough", enough)

    bounds = T.StructType(q.schema.fields + T.StructType.fromDDL("_far2 double, _enough boolean").fields)
    # one group with k rows bounds the k-th distance; else all of them together do
    tau2 = F.coalesce(F.min(F.when(F.col("_enough"), F.col("_far2"))), F.max("_far2")).alias("_tau2")
    bounded = _compare(visits, cells, counts, bound, bounds).groupBy("_qid", "_q", "_vec").agg(tau2)

    def cells_in_reach(d, part):
        tau2 = part["_tau2"].to_numpy()
        near = _cells_in_reach(d, pivots, radius, tau2) & _boxes_in_reach(_matrix(part["_vec"]), low, high, tau2) & (counts[None, :] > 0)
        rows, pids = np.nonzero(near)
        return _lists(rows, len(d), pids.astype(np.int32))

    visits = _with_columns(bounded, "_pids array<int>", cells_in_reach, pivots)
    return _compare(visits, cells, counts, lambda own, train: _found(own, train, k, schema, own["_tau2"].to_numpy()), schema)


def _block_join(q: DataFrame, t: DataFrame, k: int, n_train: int, dimensions: int, schema: T.StructType) -> DataFrame:
    """Compare all queries with all training rows, as one cell in large blocks."""
    t_rows = max(1, BLOCK_NUMBERS // dimensions)
    q_rows = max(1, min(t_rows, math.ceil(q.count() * math.ceil(n_train / t_rows) / (2 * q.sparkSession.sparkContext.defaultParallelism))))
    cells = t.select("_vec", *schema.names[2:], F.lit(0).alias("_pid"))
    return _compare(q.withColumn("_pids", F.array(F.lit(0))), cells, np.array([n_train]),
                    lambda own, train: _found(own, train, k, schema), schema, q_rows, t_rows)


def _compare(visits: DataFrame, cells: DataFrame, counts: np.ndarray, kernel, schema: T.StructType,
             q_rows: int | None = None, t_rows: int | None = None) -> DataFrame:
    """``kernel`` of the queries and the training rows of each (cell, query block, training block) group.

    ``visits`` are queries with the cells ``_pids`` that they visit; training rows come sorted by ``_num``.
    """
    q_rows, t_rows = q_rows or BLOCK_ROWS, t_rows or BLOCK_ROWS
    visits = reuse(visits)  # one row per query; it is copied for its cells only on the way to them
    exploded = visits.withColumn("_pid", F.explode("_pids")).drop("_pids")
    q_counts = {r["_pid"]: r["n"] for r in exploded.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}

    # one row per visited cell (at most MAX_PIVOTS), so broadcasting it is bounded
    blocks = F.broadcast(visits.sparkSession.createDataFrame(
        [(i, math.ceil(n / q_rows), math.ceil(int(counts[i]) / t_rows)) for i, n in q_counts.items() if counts[i]],
        "_pid int, _nqb int, _ntb int"))
    qs = (exploded.join(blocks, "_pid")
          .withColumn("_qb", F.pmod(F.xxhash64("_q"), F.col("_nqb")).cast("int"))
          .withColumn("_tb", F.explode(F.sequence(F.lit(0), F.col("_ntb") - 1))))
    ts = (cells.join(blocks, "_pid")
          .withColumn("_tb", F.pmod(F.xxhash64("_num"), F.col("_ntb")).cast("int"))
          .withColumn("_qb", F.explode(F.sequence(F.lit(0), F.col("_nqb") - 1))))
    nothing = pa.table([pa.array([], field.type) for field in to_arrow_schema(schema)], names=schema.names)

    def run(own: pa.Table, train: pa.Table) -> pa.Table:
        return kernel(own, train.sort_by("_num")) if own.num_rows and train.num_rows else nothing

    keys = ["_pid", "_qb", "_tb"]
    n_tasks = _task_count(visits.sparkSession, sum(n * int(counts[i]) for i, n in q_counts.items()))
    return (qs.drop("_nqb", "_ntb").repartition(n_tasks, *keys).groupBy(*keys)
            .cogroup(ts.drop("_nqb", "_ntb", "_pd").repartition(n_tasks, *keys).groupBy(*keys))
            .applyInArrow(run, schema))


def knn_join(queries: DataFrame, train: DataFrame, k: int, *, query_id: str, train_id: str,
             train_label: str = "label", features: str = "features", strategy: str = "auto",
             seed: int = 42, within: str | None = None, labels_only: bool = False) -> DataFrame:
    """Each query row's exact ``k`` nearest training rows.

    ``queries`` holds ``query_id`` and ``features``; ``train`` holds
    ``train_id``, ``train_label`` and ``features`` (arrays of equal length,
    finite).  Returns ``(query_id, neighbor_id, neighbor_label, distance,
    rank)``; identical training vectors are distinct neighbours.

    ``strategy``: ``"auto"`` (broadcast when the training side is small, else
    Voronoi cells, or blocks in many dimensions), ``"broadcast"``,
    ``"voronoi"``, ``"blocks"``, or ``"approx"`` (the nearest cells only:
    faster, may miss neighbours across a cell boundary).

    ``within`` names a column of whole numbers on both sides: only rows with
    equal numbers are compared.  Query ids must then be unique over all sets.

    ``labels_only`` leaves out ``neighbor_id``, which a vote does not need:
    long identifiers would be most of what is moved.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    own_set = F.lit(0) if within is None else F.col(within).cast("int")
    q = queries.select(F.col(query_id).alias("_qid"), own_set.alias("_set"), F.col(features).cast("array<double>").alias("_vec"))
    t = train.select(F.col(train_id).alias("_tid"), own_set.alias("_set"), F.col(train_label).alias("_label"),
                     F.col(features).cast("array<double>").alias("_vec"))
    # numbers in the order of the identifiers break ties in their place
    t = cut_lineage(_dedup_identical(t, k).orderBy("_tid").withColumn("_num", F.monotonically_increasing_id()))
    size = t.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(F.size("_vec")), F.lit(0)).alias("numbers"),
                 F.coalesce(F.max(F.size("_vec")), F.lit(0)).alias("dimensions")).first()
    if strategy == "auto":
        small = size["rows"] <= BROADCAST_ROWS and size["numbers"] <= BROADCAST_NUMBERS
        strategy = "broadcast" if small else "blocks" if size["dimensions"] > CELL_DIMENSIONS and within is None else "voronoi"
    carried = ["_num", "_label"] if labels_only else ["_num", "_label", "_tid"]
    schema = T.StructType([q.schema["_qid"], T.StructField("_d2", T.ArrayType(T.DoubleType())),
                           *[T.StructField(name, T.ArrayType(t.schema[name].dataType)) for name in carried]])
    limit2 = None
    if size["rows"] == 0:
        found = q.sparkSession.createDataFrame([], schema)
    elif strategy == "broadcast":
        found = _broadcast_join(q, t, k, size["rows"], schema)
    elif strategy in ("voronoi", "approx", "blocks"):
        if within is not None:
            q, t, limit2 = _set_apart(q, t)
        q = q.select("_qid", F.monotonically_increasing_id().alias("_q"), "_vec")
        found = (_block_join(q, t, k, size["rows"], size["dimensions"], schema) if strategy == "blocks"
                 else _voronoi_join(q, t, k, size["rows"], schema, seed, exact=strategy == "voronoi"))
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    ranked = _merge_topk(found, k)
    ranked = ranked if limit2 is None else ranked.where(F.col("_d2") < limit2)
    ids = [] if labels_only else [F.col("_tid").alias("neighbor_id")]
    return ranked.select(F.col("_qid").alias(query_id), *ids, F.col("_label").alias("neighbor_label"),
                         F.sqrt("_d2").alias("distance"), F.col("_rank").cast("int").alias("rank"))


def knn_vote(neighbors: DataFrame, query_id: str, k: int | None = None) -> DataFrame:
    """Unweighted majority vote per query; a tie goes to the lowest label."""
    nb = neighbors if k is None else neighbors.where(F.col("rank") <= k)
    return nb.groupBy(query_id).agg(F.mode("neighbor_label", True).alias("prediction"))


def weighted_vote(neighbors: DataFrame, query_id: str) -> DataFrame:
    """Vote per query in which a neighbour weighs 1 / distance.

    If any neighbour equals the query, only such neighbours vote.  Totals within
    a millionth of the largest count as tied, and the lowest label wins.
    """
    weight = F.when(F.col("distance") == 0, 1.0).otherwise(1 / F.nullif("distance", F.lit(0.0)))
    same = F.col("distance") == 0
    totals = neighbors.groupBy(query_id, "neighbor_label").agg(F.sum(weight).alias("total"), F.count_if(same).alias("same"))
    totals = totals.groupBy(query_id).agg(F.max("same").alias("_same"), F.collect_list(F.struct("neighbor_label", "total", "same")).alias("_votes"))
    votes = F.transform("_votes", lambda v: F.struct(v["neighbor_label"].alias("label"),
                                                     F.when(F.col("_same") > 0, v["same"].cast("double")).otherwise(v["total"]).alias("total")))
    totals = totals.select(query_id, votes.alias("_votes"))
    top = F.array_max(F.transform("_votes", lambda v: v["total"]))
    best = F.filter("_votes", lambda v: v["total"] >= top * (1 - 1e-6))
    return totals.select(query_id, F.array_min(F.transform(best, lambda v: v["label"])).alias("weighted_prediction"))


def vote_ties(neighbors: DataFrame, query_id: str) -> DataFrame:
    """Queries whose vote is tied: top count, tied labels (ascending), winner."""
    counts = neighbors.groupBy(query_id, "neighbor_label").agg(F.count(F.lit(1)).alias("votes"))
    top = counts.groupBy(query_id).agg(F.max("votes").alias("top_votes"))
    tied = (counts.join(top, query_id).where(F.col("votes") == F.col("top_votes"))
            .groupBy(query_id, "top_votes")
            .agg(F.array_sort(F.collect_list("neighbor_label")).alias("tied_labels")))
    return (tied.where(F.size("tied_labels") >= 2)
            .select(query_id, "top_votes", "tied_labels", F.col("tied_labels")[0].alias("prediction")))
