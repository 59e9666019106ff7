"""Approximate nearest neighbours by an adaptive scan over dimensions.

Vectors are dealt to lists around trained centres, and a query looks into the
lists nearest to it.  All vectors are rotated at random and read in blocks of
columns: after each block a hypothesis test compares the distance so far with
that of the worst neighbour kept, and candidates that are most unlikely to get
closer are left.  Inner products become distances by one more dimension, which
gives every vector the same length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakemart.session import cut_lineage, read_input

#: Pairs of a query and a vector that are compared at once; each takes a few dozen bytes.
_TILE = 1 << 18


@dataclass
class ListIndex:
    """The centres of the lists, a rotation, the largest length of a vector and the fewest lists to look into.

    ``spread`` is the mean squared distance of a list's vectors from its centre.
    """

    centres: np.ndarray
    rotation: np.ndarray
    longest: float
    probes: int = 1
    spread: np.ndarray | None = None

    def lift(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """Rotated vectors with the dimension that turns inner products into distances.

        Vectors are filled up to one length; queries get a zero and length one.
        """
        size = np.linalg.norm(vectors, axis=1)
        if query:
            extra, vectors = np.zeros(len(vectors)), vectors / size[:, None] * self.longest
        else:
            extra = np.sqrt(np.maximum(self.longest**2 - size**2, 0.0))
        return np.column_stack([vectors, extra]) @ self.rotation

    def lists_for(self, queries: np.ndarray, held: np.ndarray, count: int) -> list[np.ndarray]:
        """The lists that each lifted query looks into, given how many vectors each list holds.

        The nearest lists are taken until they hold four times ``count`` vectors,
        and ``probes`` at least.  Their usual distance from the query is the bar:
        every other list that is likely to hold a closer vector is taken as well.
        """
        order = _nearest(queries, self.centres, len(self.centres))
        distance = (queries**2).sum(axis=1)[:, None] + (self.centres**2).sum(axis=1) - 2 * queries @ self.centres.T
        distance = np.take_along_axis(np.maximum(distance, 0.0), order, axis=1)
        spread = self.spread[order]
        enough = np.minimum((np.cumsum(held[order], axis=1) < 4 * count).sum(axis=1), len(self.centres) - 1)[:, None]
        usual = distance + spread
        bar = np.take_along_axis(np.maximum.accumulate(usual, axis=1), enough, axis=1)
        # squared distances within a list vary with the direction and with the distance from its centre
        closest = usual - 3 * np.sqrt((4 * distance * spread + 2 * spread**2) / queries.shape[1])
        taken = (np.arange(len(self.centres)) < np.maximum(enough + 1, self.probes)) | (closest < bar)
        return [lists[own].astype(np.int32) for lists, own in zip(order, taken, strict=True)]


def train_index(sample: np.ndarray, longest: float, lists: int, count: int, reach: float, rounds: int = 12) -> ListIndex:
    """Find the centres by k-means on a sample, and how many lists a query needs at least.

    Queries from the sample are compared with all of it.  The nearest lists that
    hold a share ``reach`` of their ``count`` neighbours are enough; among more
    vectors the neighbours are closer, and so in fewer lists.
    """
    rng = np.random.default_rng(0)
    width = sample.shape[1] + 1
    rotation = np.linalg.qr(rng.normal(size=(width, width)))[0]
    index = ListIndex(np.zeros((0, width)), rotation, longest)
    points = np.unique(index.lift(sample, query=False), axis=0)
    centres = points[rng.permutation(len(points))[:lists]]
    for _ in range(rounds):
        near = _nearest(points, centres, 1)[:, 0]
        counts = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    index.centres = centres
    vectors = np.unique(sample, axis=0)
    asked = vectors[rng.permutation(len(vectors))[:300]]
    neighbours = np.argsort(-(asked @ vectors.T), axis=1)[:, 1 : count + 1]
    lifted = index.lift(vectors, query=False)
    home = _nearest(lifted, centres, 1)[:, 0]
    off = ((lifted - centres[home]) ** 2).sum(axis=1)
    index.spread = np.bincount(home, off, minlength=len(centres)) / np.maximum(np.bincount(home, minlength=len(centres)), 1)
    order = np.argsort(_nearest(index.lift(asked, query=True), centres, len(centres)), axis=1)
    places = np.take_along_axis(order, home[neighbours], axis=1)
    index.probes = int(np.quantile(places, reach)) + 1 if places.size else len(centres)
    return index


def _nearest(points: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    distance = (centres**2).sum(axis=1) - 2 * points @ centres.T
    return np.argsort(distance, axis=1, kind="stable")[:, :count]


def _slices(count: int, rows: int) -> list[slice]:
    """Slices over ``count`` items of which each takes part in ``rows`` comparisons; a slice makes about ``_TILE``."""
    step = max(_TILE // max(rows, 1), 1)
    return [slice(at, at + step) for at in range(0, count, step)]


def scan(queries: np.ndarray, vectors: np.ndarray, others: np.ndarray, count: int, columns: int, doubt: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query's row and a vector's row that may be among the query's ``count`` nearest.

    ``others`` has a flag per pair: whether the vector is a candidate at all.  The
    whole distance of the first vectors sets a query's bar.  After d of D columns,
    a random rotation leaves about d/D of the squared distance, give or take; a
    candidate is abandoned when its part is over the bar's by more than ``doubt``
    allows, and a vector that all queries abandoned is read no further.
    """
    if len(vectors) <= count + 1:
        return np.nonzero(others)
    size = (queries**2).sum(axis=1)
    first = vectors[: 4 * (count + 1)]
    whole = size[:, None] + (first**2).sum(axis=1) - 2 * queries @ first.T
    bar = np.partition(whole, count, axis=1)[:, count] + 1e-9 * size
    rows, alive, partial = np.arange(len(vectors)), others, np.zeros(others.shape)
    for at in range(0, queries.shape[1], columns):
        part, block = queries[:, at : at + columns], vectors[:, at : at + columns]
        partial += (block**2).sum(axis=1) - 2 * part @ block.T
        seen = min(at + columns, queries.shape[1])
        share = seen / queries.shape[1]
        slack = (1 + doubt / np.sqrt(seen)) ** 2 if share < 1 else 1.0
        # the query's own part of the squared distance is the same for all vectors
        alive = alive & (partial <= (bar * share * slack - (queries[:, :seen] ** 2).sum(axis=1))[:, None])
        used = alive.any(axis=0)
        if 2 * used.sum() < len(rows):
            rows, vectors, alive, partial = rows[used], vectors[used], alive[:, used], partial[:, used]
    if len(rows) > count:
        partial[~alive] = np.inf
        alive &= partial <= (np.partition(partial, count - 1, axis=1)[:, count - 1] + 1e-9 * size)[:, None]
    query, found = np.nonzero(alive)
    return query, rows[found]


def _usable(vector: Column) -> Column:
    """Not null or zero, and with finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 20,
    sample: int = 20_000,
    lists: int = 64,
    reach: float = 0.97,
    per_task: int = 20_000,
    columns: int = 16,
    doubt: float = 2.1,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``count`` vectors with the largest inner product with each query.

    Both inputs hold vec_id (long) and embedding (array of numbers).  A query's
    own id is no candidate.  ``score`` is the inner product of the original
    vectors in double precision; ties go to the smaller id, and a query with
    fewer candidates gets them all.

    Vectors that are null, zero, of another length than most, or that hold null or
    non-finite components take no part.  If an id is repeated, each of its rows
    is a candidate; repeated query rows with one vector count once.  No rows give
    no rows.

    Centres are trained on about ``sample`` vectors; every vector is indexed.  A
    query looks into as many lists as hold a share ``reach`` of the neighbours
    in that sample, and into more if these hold few vectors or others may hold
    closer ones.
    Lists are cut into parts of about ``per_task`` vectors, however large they
    are, and so are the queries that look into them.
    """

    def clean(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(
            _usable(F.col("embedding"))
        )

    base = clean(vectors)
    shape = base.groupBy(F.size("embedding").alias("width")).agg(
        F.count("*").alias("n"), F.max(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x)).alias("longest")
    )
    common = shape.orderBy(F.desc("n"), "width").first()
    found = "query_id long, vec_id long, score double"
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    base, asked = (rows.where(F.size("embedding") == common["width"]) for rows in (base, clean(queries).distinct()))
    share = min(1.0, sample / common["n"])
    drawn = base.where(F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(1 << 20)) <= F.lit(int(share * (1 << 20)))).select("embedding").toPandas()
    if drawn.empty:
        drawn = base.select("embedding").limit(lists).toPandas()
    index = train_index(np.stack(drawn["embedding"].to_numpy()), float(np.sqrt(common["longest"])), lists, count, reach)

    @F.pandas_udf("int")
    def own_list(embedding: pd.Series) -> pd.Series:
        return pd.Series(_nearest(index.lift(np.stack(embedding.to_numpy()), query=False), index.centres, 1)[:, 0].astype(np.int32))

    placed = cut_lineage(base.withColumn("list", own_list("embedding")))
    held_by = np.zeros(len(index.centres), np.int64)
    for row in placed.groupBy("list").count().collect():
        held_by[row["list"]] = row["count"]

    @F.pandas_udf("array<int>")
    def lists_to_search(embedding: pd.Series) -> pd.Series:
        return pd.Series(index.lists_for(index.lift(np.stack(embedding.to_numpy()), query=True), held_by, count))

    seekers = cut_lineage(asked.withColumn("lists", lists_to_search("embedding")))
    seekers = seekers.select("vec_id", "embedding", F.explode("lists").alias("list"))
    parts = cut_lineage(
        placed.groupBy("list").agg(F.ceil(F.count("*") / per_task).cast("int").alias("parts"))
        .join(seekers.groupBy("list").agg(F.ceil(F.count("*") / per_task).cast("int").alias("query_parts")), "list")
    )
    # both sides name a part by integers of one type, as they are dealt by its hash
    def own_part(parts: str) -> Column:
        return F.pmod(F.xxhash64("vec_id", "embedding"), parts).cast("int")

    def every_part(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))

    parts = F.broadcast(parts)  # a row per list, so that no vector is shuffled to learn its part
    held = placed.join(parts, "list").withColumn("part", own_part("parts")).withColumn("query_part", every_part("query_parts"))
    looking = seekers.join(parts, "list").withColumn("query_part", own_part("query_parts")).withColumn("part", every_part("parts"))

    def search(candidates: pd.DataFrame, seeking: pd.DataFrame) -> pd.DataFrame:
        if candidates.empty or seeking.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        own, asking = np.stack(candidates["embedding"].to_numpy()), np.stack(seeking["embedding"].to_numpy())
        ids, query_ids = candidates["vec_id"].to_numpy(), seeking["vec_id"].to_numpy()
        lifted, turned = index.lift(own, query=False), index.lift(asking, query=True)
        results = []
        for some in _slices(len(asking), len(own)):
            query, row = scan(turned[some], lifted, ids != query_ids[some, None], count, columns, doubt)
            query += some.start
            # equal vectors get equal scores, whatever their row
            scores = np.concatenate([(own[row[pairs]] * asking[query[pairs]]).sum(axis=1) for pairs in _slices(len(row), own.shape[1])] or [[]])
            order = np.lexsort([ids[row], -scores, query])
            place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
            best = order[place < count]
            results.append(pd.DataFrame({"query_id": query_ids[query[best]], "vec_id": ids[row[best]], "score": scores[best]}))
        return pd.concat(results)

    keys = ["list", "part", "query_part"]
    columns_used = [*keys, "vec_id", "embedding"]
    near = held.select(columns_used).groupBy(*keys).cogroup(looking.select(columns_used).groupBy(*keys)).applyInPandas(search, found)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector (ids divisible by 20), among all others."""
    vectors = read_input(spark, source_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
