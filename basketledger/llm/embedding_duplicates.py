"""Vectors that point the same way, found with randomised rotations.

Every vector is turned by random rotations. The largest coordinate after a turn, with its sign, tells
where the vector points; vectors that agree in several turns are candidates. The signs of the turned
coordinates are a binary code. With a stored correction factor it gives an unbiased estimate of the
inner product with any other vector, and bounds on that estimate decide which pairs are worth
computing exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketledger.llm.components import connected_components
from basketledger.llm.groups import by_cell, cells, search_components, whole_groups
from basketledger.llm.scratch import Scratch

MISS = 0.005
DEVIATIONS = 5.0
VECTORS_IN_A_BLOCK = 2048
CODE_BITS = 128


def rotations(size: int, count: int, seed: int = 5) -> np.ndarray:
    """Random orthogonal matrices, ``count`` of them."""
    draws = np.random.default_rng([seed, size]).standard_normal((count, size, size))
    return np.stack([np.linalg.qr(m)[0] for m in draws])


def directions(turned: np.ndarray) -> np.ndarray:
    """Number and sign of the largest coordinate of each row."""
    top = np.abs(turned).argmax(-1)
    return 2 * top + (np.take_along_axis(turned, top[..., None], -1)[..., 0] > 0)


def banding(size: int, rows: int, cosine: float) -> tuple[int, int]:
    """How many turns make a band, and how many bands find all but ``MISS`` of the pairs at ``cosine``.

    A band has about as many values as there are rows, so buckets of unrelated vectors stay small at
    any scale. The chance that two vectors agree in a turn comes from drawing pairs at ``cosine``.
    """
    draw = np.random.default_rng(3)
    a, b = draw.standard_normal((2, 20_000, size))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b /= np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-300)
    agree = (directions(a) == directions(cosine * a + math.sqrt(1 - cosine**2) * b)).mean()
    turns = max(1, round(math.log(max(rows, 2)) / math.log(2 * size)))
    if agree >= 1:
        return turns, 1
    return turns, math.ceil(math.log(MISS) / math.log1p(-(agree**turns)))


def _unit(vectors: pa.Array, size: int) -> np.ndarray:
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _band(plans: dict[int, tuple[int, int]]):
    def band(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = {size: rotations(size, k * bands) for size, (k, bands) in plans.items()}
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                k, bands = plans[size]
                found = np.stack([directions(_unit(own.column("vector"), size) @ t) for t in turns[size]], 1)
                value = np.zeros((own.num_rows, bands), np.int64)
                for i in range(k):
                    value = value * 2 * size + found[:, i::k]
                flat = pa.array(value.ravel())
                offsets = pa.array(np.arange(own.num_rows + 1) * bands, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [own.column(c) for c in ("id", "copies", "size", "vector")]
                    + [pa.ListArray.from_arrays(offsets, flat)],
                    names=["id", "copies", "size", "vector", "bands"],
                )

    return band


def estimate(vectors: np.ndarray, turned: np.ndarray, signs: np.ndarray, factors: np.ndarray):
    """Estimated inner products of ``turned`` vectors with coded ones, and the deviation to expect.

    ``signs`` and ``factors`` hold, for each random turn, the code and the inner product of a vector
    with its own code. Each turn gives an unbiased estimate; their mean is taken.
    """
    turns, size = len(turned), vectors.shape[1]
    found = sum((t @ s.T) / (math.sqrt(size) * f) for t, s, f in zip(turned, signs, factors)) / turns
    spread = np.sqrt(np.maximum((1 / factors**2 - 1).mean(0), 0) / (turns * max(size - 1, 1)))
    return found, spread * np.sqrt(np.maximum(1 - np.minimum(np.abs(found), 1) ** 2, 0.02))


def _links(cosine: float):
    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, np.ndarray] = {}
        for group in whole_groups(batches):
            size = group.column("size")[0].as_py()
            unit = _unit(group.column("vector").combine_chunks(), size)
            ids, copies = group.column("id").to_numpy(), group.column("copies").to_numpy()
            bands = group.column("bands").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            side = group.column("side").to_numpy(zero_copy_only=False)
            if size not in known:
                known[size] = rotations(size, max(1, CODE_BITS // size), seed=9).astype(np.float32)
            turned = unit.astype(np.float32) @ known[size]
            signs = np.where(turned > 0, np.float32(1), np.float32(-1))
            factors = np.abs(turned).sum(2) / math.sqrt(size)
            near = np.zeros((len(ids), len(ids)), bool)
            found, spread = estimate(unit, turned, signs, factors)
            a, b = np.nonzero(np.triu(found + DEVIATIONS * spread >= cosine, 1))
            if side[0] is not None:
                across = side[a] != side[b]
                a, b = a[across], b[across]
            for i in range(0, len(a), 1 << 16):
                x, y = a[i : i + (1 << 16)], b[i : i + (1 << 16)]
                near[x, y] = np.einsum("ij,ij->i", unit[x], unit[y]) >= cosine
            a, b = np.nonzero(near)
            band = group.column("band")[0].as_py()
            first = (bands[a, :band] != bands[b, :band]).all(1)
            a, b = a[first], b[first]
            links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
            near[:] = False
            near[a, b] = near[b, a] = True
            parts = search_components(len(ids), lambda i, others: near[i, others])
            lowest = ids.copy()
            for part in parts:
                lowest[part] = ids[part].min()
            linked = np.flatnonzero(links)
            if len(linked):
                yield pa.RecordBatch.from_pydict(
                    {
                        "a": pa.array(ids[linked]),
                        "b": pa.array(lowest[linked]),
                        "links": pa.array(links[linked].astype(np.int64)),
                    }
                )

    return link


def near_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Count the links of every vector and name the group that links hold together.

    ``vectors`` has ``vec_id`` (long) and ``embedding``, an array of numbers; other columns are not
    read. Two vectors of equal length link if their cosine, in double precision, is at least
    ``cosine``. Returns ``(vec_id, n_links, component_id, kept)`` per row: ``component_id`` is the
    smallest ``vec_id`` reachable, ``kept`` marks that vector. Vectors that are null, empty, zero, or
    hold a null or non-finite component have no links. Equal vectors are compared as one and counted
    as many. Rows without a ``vec_id`` are kept and link with nothing.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "embedding-duplicates")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.col("vec_id").isNotNull() & sound & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("vector", F.when(sound, F.transform("vector", lambda x: x + F.lit(0.0))))
    rows = rows.select("vec_id", "vector", F.sha2(F.to_json(F.struct("vector")), 256).alias("same"))
    classes = rows.where("vector is not null").groupBy("same", "vector")
    classes = scratch.land(classes.agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))

    sizes = classes.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).collect()
    plans = {r["size"]: banding(r["size"], r["n"], cosine) for r in sizes}
    coded = classes.select("id", "copies", F.size("vector").alias("size"), "vector").mapInArrow(
        _band(plans), "id long, copies long, size int, vector array<double>, bands array<long>"
    )
    coded = scratch.land(coded)
    banded = coded.select("id", "size", F.posexplode("bands").alias("band", "value"))
    banded = banded.select("id", "band", F.xxhash64("size", "band", "value").alias("key"))
    dealt = cells(banded, "key", "id", VECTORS_IN_A_BLOCK, scratch).drop("key").join(coded, "id")
    links = scratch.land(by_cell(dealt).mapInArrow(_links(cosine), "a long, b long, links long"))
    groups = connected_components(links, scratch).withColumnRenamed("id", "member")
    counts = links.groupBy(F.col("a").alias("linked")).agg(F.sum("links").alias("links"))
    found = classes.select("same", "id", "copies").join(counts, F.expr("id = linked"), "left")
    found = scratch.land(found.join(groups, F.expr("id = member"), "left").select("same", "id", "copies", "links", "component"))
    result = rows.select("vec_id", "same").join(found, "same", "left")
    component = F.coalesce("component", "id", "vec_id")
    return result.select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
