"""Hospitals that treat the same mix of diagnoses."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepay.functions import exact_sum
from carepay.operators import stored, top_k_per_group
from carepay.operators.ranking import asc, desc

#: Diagnoses that are multiplied at a time, which bounds the memory of a task.
SLICE = 1000


def _slices(ours: pd.DataFrame, others: pd.DataFrame):
    """Both sides as matrices of hospitals by diagnoses, every row of length 1, some diagnoses at a time."""
    sides = []
    for frame in (ours, others):
        row = np.repeat(np.arange(len(frame)), frame["codes"].map(len))
        share = np.concatenate([d / np.linalg.norm(d) for d in frame["discharges"]])
        sides.append((len(frame), row, np.concatenate(frame["codes"].to_list()), share))
    codes, number = np.unique(np.concatenate([side[2] for side in sides]).astype(str), return_inverse=True)
    numbers = np.split(number, [len(sides[0][2])])
    for first in range(0, len(codes), SLICE):
        out = []
        for (n, row, _, share), column in zip(sides, numbers, strict=True):
            here = (column >= first) & (column < first + SLICE)
            matrix = np.zeros((n, min(SLICE, len(codes) - first)))
            matrix[row[here], column[here] - first] = share[here]
            out.append(matrix)
        yield out


def hospital_peers(charges: DataFrame, k: int = 10, block: int = 1000) -> DataFrame:
    """For each hospital the ``k`` others with the most similar mix of diagnoses, ranked from 1.

    ``similarity`` is the cosine of their discharges per DRG, so size doesn't matter, only
    the mix; it is rounded to 12 decimals, which makes equal mixes tie, and ties go by
    ``peer_id``. Hospitals without a diagnosis in common are no peers.

    Hospitals are compared in blocks of about ``block``. A task multiplies two blocks and
    passes on the best ``k`` of each hospital, not all pairs.
    """
    cells = charges.where("total_discharges > 0").groupBy("provider_id", "drg_code").agg(exact_sum("total_discharges").alias("discharges"))
    mixes = cells.groupBy("provider_id").agg(F.collect_list(F.struct("drg_code", "discharges")).alias("mix"))
    mixes = stored(mixes.select("provider_id", F.col("mix.drg_code").alias("codes"), F.col("mix.discharges").alias("discharges")))
    blocks = -(-mixes.count() // block) or 1
    own = F.pmod(F.xxhash64("provider_id"), F.lit(blocks))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    ours, others = mixes.select("*", own.alias("a"), every.alias("b")), mixes.select("*", own.alias("b"), every.alias("a"))

    def best(ours: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if ours.empty or others.empty:
            return pd.DataFrame({"provider_id": [], "peer_id": [], "similarity": []})
        others = others.sort_values("provider_id")
        scores = sum(a @ b.T for a, b in _slices(ours, others)).round(12)
        ids, peers = ours["provider_id"].to_numpy(), others["provider_id"].to_numpy()
        scores[ids[:, None] == peers] = 0
        first = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        found = pd.DataFrame({
            "provider_id": np.repeat(ids, first.shape[1]),
            "peer_id": peers[first.ravel()],
            "similarity": np.take_along_axis(scores, first, 1).ravel(),
        })
        return found[found["similarity"] > 0]

    found = ours.groupBy("a", "b").cogroup(others.groupBy("a", "b")).applyInPandas(best, "provider_id string, peer_id string, similarity double")
    ranked = top_k_per_group(found, ["provider_id"], [desc("similarity"), asc("peer_id")], k)
    return ranked.select("provider_id", "rank", "peer_id", "similarity")
