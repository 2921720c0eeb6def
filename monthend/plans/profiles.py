"""Profile analyses: cleaned text, shared mobile numbers and identity clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthend.functions.text import mobile_key, strip_control_chars
from monthend.session import ensure_checkpoint_dir


def cleaned_profiles(profiles: DataFrame) -> DataFrame:
    """Every profile's name and mobile with control characters deleted."""
    return profiles.select("id", strip_control_chars(F.col("name")).alias("name"),
                           strip_control_chars(F.col("mobile")).alias("mobile"))


def shared_mobile_profiles(profiles: DataFrame) -> DataFrame:
    """Mobile keys (last 11 digits) held by two or more profiles, with the lowest profile id."""
    keyed = profiles.select("id", mobile_key(F.col("mobile")).alias("mobile_key")).where(
        F.col("mobile_key").isNotNull())
    return (
        keyed.groupBy("mobile_key")
        .agg(F.countDistinct("id").alias("profiles"), F.min("id").alias("first_profile_id"))
        .where(F.col("profiles") >= 2)
    )


def _star_edges(keyed: DataFrame) -> DataFrame:
    """Edges from every profile to the lowest profile id sharing its key: no all-pairs expansion."""
    lowest = keyed.groupBy("key").agg(F.min("id").alias("hub"))
    return keyed.join(lowest, "key", "inner").where(F.col("id") != F.col("hub")).select(
        F.col("id").alias("src"), F.col("hub").alias("dst"))


def identity_links(profiles: DataFrame) -> DataFrame:
    """Undirected links between profiles sharing a mobile key or a trimmed, case-folded email."""
    by_mobile = profiles.select("id", F.concat(F.lit("m:"), mobile_key(F.col("mobile"))).alias("key"))
    email = F.lower(F.regexp_replace(F.col("email"), r"^\s+|\s+$", ""))
    by_email = profiles.select("id", F.when(email != F.lit(""), F.concat(F.lit("e:"), email)).alias("key"))
    keyed = by_mobile.unionByName(by_email).where(F.col("key").isNotNull())
    edges = _star_edges(keyed)
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def profile_identity_clusters(profiles: DataFrame) -> DataFrame:
    """Connected components of profiles linked through shared mobiles or emails.

    Labels start as the profile's own id and repeatedly take the lowest label
    among neighbours, then jump to their label's label.  Each round is
    checkpointed to the shared checkpoint folder to cut lineage; rounds stop
    when no label changes, which always happens because labels only decrease.  ``cluster_id`` is the lowest id of the component.
    """
    spark = profiles.sparkSession
    ensure_checkpoint_dir(spark)
    edges = identity_links(profiles).checkpoint()
    labels = profiles.select("id", F.col("id").alias("label")).distinct().checkpoint()
    while True:
        via_edges = edges.join(labels.select(F.col("id").alias("dst"), F.col("label").alias("nlabel")), "dst") \
            .groupBy("src").agg(F.min("nlabel").alias("nlabel"))
        step = labels.join(via_edges, labels["id"] == via_edges["src"], "left").select(
            "id", F.least(F.col("label"), F.coalesce(F.col("nlabel"), F.col("label"))).alias("label"))
        jumped = step.join(step.select(F.col("id").alias("_l"), F.col("label").alias("_ll")),
                           F.col("label") == F.col("_l"), "left").select(
            "id", F.least(F.col("label"), F.coalesce(F.col("_ll"), F.col("label"))).alias("label")).checkpoint()
        settled = jumped.join(labels.select("id", F.col("label").alias("_old")), "id").where(
            F.col("label") != F.col("_old")).isEmpty()
        labels = jumped
        if settled:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("cluster_id"), "cluster_size")
