"""Hard negatives: rows of another label that score close below an anchor's positives.

Anchors are clustered. For every cluster the candidates are sorted once by an upper bound of their
score with any of its members: a candidate at angle ``c`` to the cluster's centre is at least
``c - r`` away from every member, ``r`` being the angle of the farthest one. All members walk that one
list from the top, and each stops once the bound shows that no later candidate can enter its result.
The result is therefore exact, however the clusters turn out; they are fitted on at most
``FIT_ANCHORS`` anchors.

Two searches follow each other: an anchor's best rows of its own label are its positives, and their
scores then limit its negatives. Each search compares groups of anchors with shards of candidates,
every pair of them in one task of bounded size, and merges the shards' best rows. Clusters are dealt to
groups by their size, so one that holds most of the anchors takes up several groups.

Components are scaled and rounded down to whole numbers, and scores are their exact inner products.
Rows with a null id, label or vector take no part, nor do those with a null or non-finite component, or
vectors of a length of 2**28 or more, whose scores might not fit 64 bits. Missing components at the end of
shorter vectors count as zero. Of several rows with one id, the least by label, then vector, counts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.session import stage_table

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
LEAST_PERCENT = 50
MOST_PERCENT = 95

FIT_ANCHORS = 16_384
CLUSTER_ANCHORS = 64
MOST_CLUSTERS = 1_024
GROUP_ANCHORS = 16_384
SHARD_ROWS = 8_192
WALK = 1_024

_NO_LIMIT = 2**62


def whole_vectors(rows: DataFrame, anchor: Column, scale: int = SCALE) -> DataFrame:
    """``(id, label, vector, anchor)`` of the rows that take part, one per id."""
    x = F.col("embedding")
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale))
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull()
              & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v)
                         & (F.abs(v.cast("double")) * scale < 2**28)))
    norm = F.aggregate("row.vector", F.lit(0.0), lambda total, v: total + v.cast("double") * v)
    return (rows.where(usable)
            .select(F.col("vec_id").cast("long").alias("id"), anchor.alias("anchor"), F.struct(
                F.col("label").cast("long").alias("label"),
                whole.cast("array<int>").alias("vector")).alias("row"))
            .where(norm < 2.0**56)
            .groupBy("id").agg(F.min("row").alias("row"), F.bool_or("anchor").alias("anchor"))
            .select("id", "row.label", "row.vector", F.coalesce("anchor", F.lit(False)).alias(
                "anchor")))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows of whole numbers, filled up with zeros to ``width``."""
    sizes = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    if len(sizes) and (sizes == width).all():
        return values.reshape(len(sizes), width).astype(np.float64)
    out = np.zeros((len(sizes), width))
    out[np.repeat(np.arange(len(sizes)), sizes),
        np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


def _directions(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows scaled to length 1, and their lengths."""
    lengths = np.sqrt((matrix**2).sum(axis=1))
    return matrix / np.maximum(lengths, 1.0)[:, None], lengths


def fit_centres(anchors: DataFrame, count: int) -> np.ndarray:
    """Cluster centres from at most ``FIT_ANCHORS`` anchors, those with the least hashes of their id."""
    sample = anchors.orderBy(F.xxhash64("id"), "id").limit(FIT_ANCHORS).select("vector").toArrow()
    vectors = sample.column("vector")
    width = pc.max(pc.list_value_length(vectors)).as_py() or 0
    if not len(vectors):
        return np.zeros((1, 0))
    points, _ = _directions(_matrix(vectors, width))
    centres = points[:max(1, min(MOST_CLUSTERS, count // CLUSTER_ANCHORS))]
    for _ in range(5):
        nearest = np.argmax(points @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        length = np.linalg.norm(sums, axis=1)
        centres = np.where(length[:, None] > 0, sums / np.maximum(length, 1e-12)[:, None], centres)
    return centres


def _fitted(centres: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros((len(centres), max(width, centres.shape[1])))
    out[:, :centres.shape[1]] = centres
    return out


def with_clusters(anchors: DataFrame, centres: np.ndarray) -> DataFrame:
    """``anchors`` with the number of the nearest centre as ``cluster``."""
    def nearest(batches):
        for batch in batches:
            vectors = batch.column("vector")
            fitted = _fitted(centres, pc.max(pc.list_value_length(vectors)).as_py() or 0)
            points = _matrix(pa.chunked_array([vectors]), fitted.shape[1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.argmax(points @ fitted.T, axis=1), pa.int32())],
                names=[*batch.schema.names, "cluster"])

    return anchors.select("id", "label", "vector").mapInArrow(
        nearest, "id long, label long, vector array<int>, cluster int")


def dealt_to_groups(anchors: DataFrame) -> DataFrame:
    """``anchors`` with a ``part``: clusters follow each other over parts of ``GROUP_ANCHORS`` rows."""
    sizes = anchors.groupBy("cluster").count().orderBy("cluster").collect()  # MOST_CLUSTERS at most
    start, places = 0, []
    for cluster, size in sizes:
        places.append((cluster, start, size))
        start += size
    table = anchors.sparkSession.createDataFrame(places, "cluster int, start long, size long")
    place = F.col("start") + F.pmod(F.xxhash64("id"), F.col("size"))
    return anchors.join(F.broadcast(table), "cluster").withColumn(
        "part", F.floor(place / GROUP_ANCHORS).cast("int")).drop("start", "size")


def _merged(slots: np.ndarray, scores: np.ndarray, ids: np.ndarray,
            most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first ``most`` rows of every slot by falling score, then id."""
    order = np.lexsort((ids, -scores, slots))
    slots, scores, ids = slots[order], scores[order], ids[order]
    first = np.flatnonzero(np.concatenate(([True], slots[1:] != slots[:-1]))) if len(slots) else slots
    place = np.arange(len(slots)) - np.repeat(first, np.diff(np.append(first, len(slots))))
    keep = place < most
    return slots[keep], scores[keep], ids[keep]


def _walk(members: dict[str, np.ndarray], rows: dict[str, np.ndarray], bounds: np.ndarray,
          same_label: bool, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each member's best rows for each of its score ranges; ``rows`` fall by ``bounds``.

    Returns slots (member times ranges, plus range), scores and ids.
    """
    low, high = members["low"], members["high"]
    ranges = low.shape[1]
    kind = rows["matrix"].dtype
    least = low.copy()  # what a row must score to enter a slot
    slots = scores = ids = np.zeros(0, np.int64)
    active = np.arange(len(low))
    for start in range(0, len(bounds), WALK):
        wanted = np.where(high[active] >= low[active], least[active], _NO_LIMIT).min(axis=1)
        active = active[members["length"][active] * bounds[start] >= wanted]
        if not len(active):
            break
        part = slice(start, start + WALK)
        product = members["matrix"][active] @ rows["matrix"][part].T
        fits = product >= least[active].min(axis=1).astype(kind)[:, None]
        fits &= (members["label"][active][:, None] == rows["label"][part]) == same_label
        who, which = np.nonzero(fits)
        score, found = product[who, which].astype(np.int64), rows["id"][part][which]
        who = active[who]
        other = found != members["id"][who]
        for k in range(ranges):
            stay = other & (score >= least[who, k]) & (score <= high[who, k])
            slots = np.append(slots, who[stay] * ranges + k)
            scores, ids = np.append(scores, score[stay]), np.append(ids, found[stay])
        slots, scores, ids = _merged(slots, scores, ids, most)
        last = np.flatnonzero(np.bincount(slots, minlength=1)[slots] == most)[most - 1::most]
        least.reshape(-1)[slots[last]] = np.maximum(low.reshape(-1)[slots[last]], scores[last])
    return slots, scores, ids


def _best_of_shard(centres: np.ndarray, same_label: bool,
                   most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Search one shard of rows for one group of anchors, cluster by cluster."""
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = {"anchor_id": [], "place": [], "id": [], "score": []}
        if anchors.num_rows and rows.num_rows:
            width = max(pc.max(pc.list_value_length(t.column("vector"))).as_py()
                        for t in (anchors, rows))
            fitted = _fitted(centres, width)
            column = lambda table, name: table.column(name).to_numpy()
            points, candidates = (_matrix(t.column("vector"), fitted.shape[1])
                                  for t in (anchors, rows))
            (toward, lengths), (directions, sizes) = map(_directions, (points, candidates))
            # Products and all their partial sums are exact below 2**24 or 2**53.
            largest = lengths.max() * sizes.max()
            kind = (np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64)
            points, candidates = points.astype(kind), candidates.astype(kind)
            limits = lambda name: np.array(anchors.column(name).to_pylist(), np.int64)
            low, high = limits("low"), limits("high")
            ids, labels = column(rows, "id"), column(rows, "label")
            cluster = column(anchors, "cluster")
            for number in np.unique(cluster):
                own = np.flatnonzero(cluster == number)
                centre = fitted[number]
                radius = np.arccos(np.clip(toward[own] @ centre, -1, 1)).max()
                angle = np.arccos(np.clip(directions @ centre, -1, 1))
                # The margin covers the rounding of angles.
                bounds = sizes * (np.cos(np.maximum(angle - radius, 0)) + 1e-6)
                order = np.argsort(-bounds, kind="stable")
                members = {"id": column(anchors, "id")[own], "label": column(anchors, "label")[own],
                           "matrix": points[own], "length": lengths[own], "low": low[own],
                           "high": high[own]}
                slots, scores, found = _walk(members, {
                    "id": ids[order], "label": labels[order], "matrix": candidates[order]},
                    bounds[order], same_label, most)
                out["anchor_id"].append(members["id"][slots // low.shape[1]])
                out["place"].append(slots % low.shape[1])
                out["id"].append(found)
                out["score"].append(scores)
        return pa.table({name: np.concatenate([np.zeros(0, np.int64), *parts])
                         for name, parts in out.items()})

    return search


def best_rows(anchors: DataFrame, rows: DataFrame, centres: np.ndarray, shards: int, groups: int,
              same_label: bool, most: int) -> DataFrame:
    """``(anchor_id, place, id, score, rank)``: for every anchor and each of its score ranges the
    ``most`` best rows with its own label or with another one.

    ``low`` and ``high`` of ``anchors`` are equally long lists of the ranges' limits, ends included.
    """
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    keys = ["part", "shard"]
    tasks = min(2 * groups * shards, 10_000)
    left = anchors.select("*", each(shards).alias("shard")).repartition(tasks, *keys)
    right = rows.select("id", "label", "vector", F.pmod(F.xxhash64("id"), F.lit(shards)).cast(
        "int").alias("shard"), each(groups).alias("part")).repartition(tasks, *keys)
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        _best_of_shard(centres, same_label, most), "anchor_id long, place long, id long, score long")
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(rows: DataFrame, anchor: Column, positives: int = POSITIVES,
                   negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT,
                   most_percent: int = MOST_PERCENT) -> DataFrame:
    """For each row of ``rows`` that is an ``anchor`` and each of its best ``positives``, the best
    ``negatives`` whose score lies within the given percentages of the positive's.

    ``rows`` holds ``vec_id``, ``label`` and ``embedding``; ``anchor`` is a condition on it. Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. Equal scores rank by
    ascending id. Positives without any such negative give no row.
    """
    vectors = stage_table(whole_vectors(rows, anchor), "vectors")
    count, wanted = vectors.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
    shards = count // SHARD_ROWS + 1
    chosen = vectors.where("anchor")
    centres = fit_centres(chosen, wanted)
    anchors = stage_table(dealt_to_groups(with_clusters(chosen, centres)), "anchors")
    groups = wanted // GROUP_ANCHORS + 1
    limit = lambda value: F.array(F.lit(value).cast("long"))
    nearest = best_rows(anchors.withColumns({"low": limit(-_NO_LIMIT), "high": limit(_NO_LIMIT)}),
                        vectors, centres, shards, groups, True, positives)
    # An empty range (low above high) stands in for missing positives.
    known = stage_table(nearest.where(F.col("score") >= 0).groupBy("anchor_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("positives")),
        "positives").withColumnRenamed("anchor_id", "id")
    bound = lambda value, missing: F.transform(
        F.sequence(F.lit(0), F.lit(positives - 1)),
        lambda i: F.coalesce(value(F.get("positives", i)["score"]), F.lit(missing)).cast("long"))
    ranged = anchors.join(known, "id").withColumns({
        "low": bound(lambda s: F.ceil((s * least_percent).cast("decimal(38,0)") / 100), 1),
        "high": bound(lambda s: F.floor((s * most_percent).cast("decimal(38,0)") / 100), 0)})
    found = best_rows(ranged.drop("positives"), vectors, centres, shards, groups, False, negatives)
    positive = F.get("positives", F.col("place").cast("int"))
    return found.withColumnRenamed("id", "negative_id").join(
        known.withColumnRenamed("id", "anchor_id"), "anchor_id").select(
            "anchor_id", positive["id"].alias("positive_id"), "rank", "negative_id",
            positive["score"].alias("positive_score"), F.col("score").alias("negative_score"))
