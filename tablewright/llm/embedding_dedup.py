"""Near-duplicate vectors by randomised binary codes.

Vectors are scaled to length one and rotated at random. The signs of a rotated vector are its
code: the corner of a cube, close to the vector itself. How close is stored with it, as the
inner product of the two. From another vector's inner product with the corner, divided by
that factor, follows an unbiased estimate of the cosine with a known spread (after Gao and
Long, "RaBitQ", SIGMOD 2024); only pairs whose confidence bound reaches the threshold are
computed exactly. Bands of code bits decide which vectors meet at all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tablewright.llm.grouping import by_group, group_runs
from tablewright.operators.components import connected_components
from tablewright.session import ensure_checkpoint_dir

COSINE = 0.98
#: A pair at the threshold shares no band once in so many times.
MISSES = 1e-6
#: Standard errors of an estimate within which a pair is computed exactly.
CONFIDENCE = 6.0
BLOCK = 1024


@lru_cache(maxsize=4)
def rotations(dims: int, bits: int) -> np.ndarray:
    """Enough random rotations for so many code bits, one below the other; the same in every run."""
    random = np.random.default_rng(dims)
    turned = [np.linalg.qr(random.standard_normal((dims, dims)))[0] for _ in range(math.ceil(bits / dims))]
    return np.concatenate(turned)


def band_plan(vectors: int, cosine: float) -> tuple[int, int]:
    """Bits a band, so that few unlike vectors share one, and bands, so that no like ones miss."""
    bits = max(10, math.ceil(math.log2(max(vectors, 2))) - 3)
    same_bit = 1 - math.acos(cosine) / math.pi
    return bits, math.ceil(math.log(MISSES) / math.log(1 - same_bit ** bits))


def _unit(vectors: pd.Series) -> np.ndarray:
    stacked = np.stack(vectors.to_numpy()).astype(np.float64)
    stacked /= np.abs(stacked).max(axis=1, keepdims=True)  # keeps squares of huge or tiny values in range
    return stacked / np.linalg.norm(stacked, axis=1, keepdims=True)


def _local_groups(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix the first row that it reaches."""
    root = np.full(len(linked), -1)
    for start in range(len(linked)):
        if root[start] < 0:
            frontier = np.array([start])
            while len(frontier):
                root[frontier] = start
                frontier = np.flatnonzero(linked[frontier].any(axis=0) & (root < 0))
    return root


def likely_pairs(x: np.ndarray, cosine: float) -> np.ndarray:
    """Which pairs of unit vectors may reach ``cosine``, judged by codes and correction factors."""
    dims = x.shape[1]
    turned = x @ rotations(dims, dims).T
    corner = np.where(turned > 0, 1.0, -1.0) / math.sqrt(dims)
    factor = (corner * turned).sum(axis=1)
    spread = np.sqrt((1 - np.minimum(factor, 1) ** 2) / max(dims - 1, 1)) / factor
    estimate = corner @ turned.T / factor[:, None]
    return estimate + CONFIDENCE * spread[:, None] >= cosine


def _compare(cosine: float):
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in group_runs(batches, "task"):
            x, size = _unit(pdf["embedding"]), len(pdf)
            bands, band = np.stack(pdf["bands"].to_numpy()), int(pdf["band"].iloc[0])
            copies, own = pdf["copies"].to_numpy(), pdf["own"].to_numpy()
            # Two blocks of one large band are compared with each other; each one also by itself.
            pairs = own[:, None] != own if own.min() != own.max() else ~np.eye(size, dtype=bool)
            likely = likely_pairs(x, cosine)
            pairs &= likely & likely.T
            for a in range(0, size, 256):
                rows = pairs[a:a + 256]
                columns = np.flatnonzero(rows.any(axis=0))
                rows[:, columns] &= x[a:a + 256] @ x[columns].T >= cosine
            if not pairs.any():
                continue
            pairs &= pairs.T
            # A pair counts in the first band that it shares, and joins its vectors in any.
            root = _local_groups(pairs)
            first = pairs.copy()
            for k in range(band):
                first &= bands[:, k][:, None] != bands[:, k]
            counts = first @ copies
            told = (root != np.arange(size)) | (counts > 0)
            ids = pdf["class"].to_numpy()
            yield pd.DataFrame({"src": ids[told], "dst": ids[root[told]], "links": counts[told]})
    return links


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link vectors with equal labels and a cosine of at least ``cosine``, computed in double precision.

    ``vectors`` has ``vec_id, embedding, label``. Returns for each row ``vec_id``, ``n_links``
    (other rows linked directly), ``component_id`` (the smallest ``vec_id`` reachable) and
    ``kept`` (whether that is its own). Null, empty and zero vectors, vectors with a null or
    non-finite component and those with a null label are linked with nothing; vectors of
    different lengths never with each other. A row without a ``vec_id`` is linked as others are.

    Equal vectors are one row until the end. A band that many unlike copies share is cut into
    blocks, and each pair of blocks is compared in a task of its own; what leaves a task is a
    row for each vector, never one for each pair.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    sound = F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists("embedding", lambda v: v != 0)
    usable = F.coalesce(F.col("label").isNotNull() & sound, F.lit(False))
    digits = [F.lpad(F.hex(F.xxhash64(F.lit(k), "label", "embedding")), 16, "0") for k in (0, 1)]
    named = vectors.select("vec_id", "embedding", "label", F.when(usable, F.unhex(F.concat(*digits))).alias("class"))
    classes = (named.where("class is not null").groupBy("class", "label", "embedding")
               .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")))
    bits, n_bands = band_plan(classes.count(), cosine)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for _, same in pdf.groupby(pdf["embedding"].str.len()):
                x = _unit(same["embedding"])
                signs = x @ rotations(x.shape[1], bits * n_bands)[:bits * n_bands].T > 0
                codes = signs.reshape(len(x), n_bands, bits) @ (1 << np.arange(bits, dtype=np.int64))
                yield same.assign(bands=list(codes))

    encoded = classes.mapInPandas(encode, StructType([*classes.schema.fields, StructField("bands", ArrayType(LongType()))])).checkpoint()
    keys = encoded.select("class", F.size("embedding").alias("dims"), "label", F.posexplode("bands").alias("band", "code"))
    same = ["dims", "label", "band", "code"]
    crowds = keys.groupBy(*same).count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / BLOCK))
    block = F.pmod(F.xxhash64("class"), F.col("blocks"))
    meetings = (keys.join(crowds, same).withColumn("own", block)
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .select("class", "band", "own", F.xxhash64(*same, F.least("own", "other"), F.greatest("own", "other")).alias("task")))
    met = meetings.join(encoded.select("class", "embedding", "bands", "copies"), "class")
    found = by_group(met, "task").mapInPandas(_compare(cosine), "src binary, dst binary, links long").checkpoint()

    edges = found.select("src", "dst").where("src != dst").distinct()
    groups = connected_components(encoded.select(F.col("class").alias("node")), edges)
    links = found.groupBy(F.col("src").alias("class")).agg(F.sum("links").alias("links"))
    members = (encoded.select("class", "first_id", "copies").join(groups.withColumnRenamed("node", "class"), "class")
               .join(links, "class", "left"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    told = members.join(smallest, "component").select(
        "class", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.when(F.col("class").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return named.select("vec_id", "class").join(told, "class", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
