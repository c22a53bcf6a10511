"""Per-host traffic profiles, clustering and anomaly scores.

A profile summarises each source address by volume, fan-out, ports,
protocols and denied share.  Profiles are built by staged aggregations (one
partial aggregation per stage, so busy hosts never land whole in one task),
clustered with MLlib's distributed k-means, and scored against robust
statistics of all hosts.  Profiles are checkpointed once, because fitting
and scoring read them several times.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root

PROFILE_FEATURES = ("records", "endpoints", "hosts", "ports", "protocols", "deny_share")


def source_profiles(records: DataFrame, denied: str = "denied") -> DataFrame:
    """One row per ``sourceip`` with the traffic features of :data:`PROFILE_FEATURES`.

    ``records`` holds valid records with a boolean ``denied`` column.
    """
    per_flow = records.groupBy("sourceip", "destip", "destport", "protocol").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(denied)).alias("d"))
    return per_flow.groupBy("sourceip").agg(
        F.sum("n").alias("records"),
        F.countDistinct("destip", "destport").alias("endpoints"),
        F.countDistinct("destip").alias("hosts"),
        F.countDistinct("destport").alias("ports"),
        F.countDistinct("protocol").alias("protocols"),
        (F.sum("d") / F.sum("n")).alias("deny_share"),
    )


def _log_features(profiles: DataFrame) -> DataFrame:
    cols = {f"_l_{c}": (F.log1p(F.col(c)) if c != "deny_share" else F.col(c)) for c in PROFILE_FEATURES}
    return profiles.withColumns(cols)


def cluster_profiles(profiles: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Assign each profile to one of ``k`` k-means clusters of standardised log features.

    Returns the profile columns plus ``cluster`` (INT).  k is lowered when
    there are fewer distinct profiles than clusters.
    """
    checkpoint_root(profiles.sparkSession)
    profiles = profiles.checkpoint(eager=True)
    n = profiles.count()
    if n == 0:
        return profiles.withColumn("cluster", F.lit(None).cast("int"))
    logged = _log_features(profiles)
    assembled = VectorAssembler(
        inputCols=[f"_l_{c}" for c in PROFILE_FEATURES], outputCol="_raw").transform(logged)
    scaled = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True) \
        .fit(assembled).transform(assembled)
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="_features",
                   predictionCol="cluster").fit(scaled)
    out = model.transform(scaled)
    return out.select(*profiles.columns, F.col("cluster").cast("int"))


def anomaly_scores(profiles: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Score each profile by how far its log features lie from the typical host.

    Each feature is turned into a robust z-score, (x - median) / (1.4826 *
    MAD), using approximate medians over all hosts; the score is the root mean
    square of the z-scores.  Where over half the hosts agree, so that the MAD
    is 0, the standard deviation takes its place.  Features on which all hosts
    agree are skipped.
    Returns the profile columns plus ``score``; larger is more unusual.
    """
    checkpoint_root(profiles.sparkSession)
    profiles = profiles.checkpoint(eager=True)
    logged = _log_features(profiles)
    names = [f"_l_{c}" for c in PROFILE_FEATURES]
    med_row = logged.agg(*[F.percentile_approx(c, 0.5, accuracy).alias(c) for c in names]).first()
    dev = logged.select(*[F.abs(F.col(c) - F.lit(med_row[c] or 0.0)).alias(c) for c in names])
    mad_row = dev.agg(*[F.percentile_approx(c, 0.5, accuracy).alias(c) for c in names]).first()
    spread_row = logged.agg(*[F.stddev_pop(c).alias(c) for c in names]).first()
    zs = []
    for c in names:
        scale = 1.4826 * (mad_row[c] or 0.0) or spread_row[c] or 0.0
        if scale > 0 and not math.isnan(scale):
            zs.append(((F.col(c) - F.lit(med_row[c])) / F.lit(scale)) ** 2)
    if zs:
        total = zs[0]
        for z in zs[1:]:
            total = total + z
        score = F.sqrt(total / F.lit(float(len(zs))))
    else:
        score = F.lit(0.0)
    return logged.select(*profiles.columns, score.alias("score"))
