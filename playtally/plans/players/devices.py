"""Device reuse and account clustering. Null, empty and masked device keys are treated as unknown."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.times import date_of
from playtally.operators.calendar import DATE
from playtally.operators.combine import union_by_name
from playtally.operators.components import connected_components
from playtally.operators.skew import salted_join
from playtally.plans.events import ACCOUNT, get_account_events, is_known_device
from playtally.session import materialize
from playtally.sources.logs import Source, read_table, read_tables
from playtally.sources.schemas import LOGIN_LOG, SIGNUP_LOG


def signup_device_reuse(spark: SparkSession, source: Source) -> DataFrame:
    """Break down the daily difference between signup counts by account and by device.

    `new_devices` have no earlier signup. `extra_accounts` signed up on a device first used by another
    account. Ties for a device's first signup are broken by the lowest account ID.
    """
    signups = get_account_events(read_table(spark, source, SIGNUP_LOG)).filter(
        is_known_device()
    )
    first_signup = F.min(F.struct("log_time", ACCOUNT))
    device_owners = signups.groupBy("device_key").agg(
        first_signup[ACCOUNT].alias(ACCOUNT),
        date_of(first_signup["log_time"]).alias("owned_since"),
    )
    # Including the account in the join key avoids skew from devices with many accounts.
    device_signups = (
        signups.select("device_key", ACCOUNT, DATE)
        .distinct()
        .join(device_owners, ["device_key", ACCOUNT], "left")
    )
    return device_signups.groupBy(DATE).agg(
        F.count_distinct("device_key").alias("devices"),
        F.count_if(F.col("owned_since") == F.col(DATE)).alias("new_devices"),
        F.count_distinct(ACCOUNT).alias("accounts"),
        F.count_distinct(F.when(F.col("owned_since").isNull(), F.col(ACCOUNT))).alias(
            "extra_accounts"
        ),
    )


def account_device_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster accounts transitively connected by shared devices, to count unique users and detect account farms.

    Returns one row per account with a signup or login. `cluster_id` is the cluster's lowest account ID.
    Each account is linked only to the device's lowest account ID (its anchor), so the number of edges
    per device grows linearly rather than quadratically.
    """
    account_devices = materialize(
        get_account_devices(
            *read_tables(spark, source, [SIGNUP_LOG, LOGIN_LOG]).values()
        )
    )
    device_edges = account_devices.filter(F.col("device_key").isNotNull())
    anchors = device_edges.groupBy("device_key").agg(F.min(ACCOUNT).alias("anchor"))
    components = connected_components(
        salted_join(device_edges, anchors, "device_key").select(ACCOUNT, "anchor")
    )

    # Attribute each device to its anchor account so it is counted once per cluster.
    accounts = (
        union_by_name(
            [
                account_devices.select(ACCOUNT),
                anchors.select(
                    F.col("anchor").alias(ACCOUNT), F.lit(1).alias("device")
                ),
            ]
        )
        .groupBy(ACCOUNT)
        .agg(F.count("device").alias("devices"))
    )
    account_components = accounts.join(
        components.withColumnRenamed("node", ACCOUNT), ACCOUNT, "left"
    )
    cluster_members = materialize(
        account_components.withColumn("component", F.coalesce("component", ACCOUNT))
    )
    clusters = cluster_members.groupBy("component").agg(
        F.min(ACCOUNT).alias("cluster_id"),
        F.count("*").alias("cluster_accounts"),
        F.sum("devices").alias("cluster_devices"),
    )
    return salted_join(cluster_members, clusters, "component").drop(
        "component", "devices"
    )


def get_account_devices(signups: DataFrame, logins: DataFrame) -> DataFrame:
    """Return distinct (account, `device_key`) pairs, ignoring timestamps. Unknown device keys become null."""
    device_key = F.when(is_known_device(), F.col("device_key")).alias("device_key")
    account_devices = union_by_name(
        df.select(ACCOUNT, device_key) for df in (signups, logins)
    )
    return account_devices.filter(F.col(ACCOUNT).isNotNull()).distinct()
