"""Customer history (SCD Type 2) and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lower, struct

from tillstream.entities import EVENT_ORDER
from tillstream.functions.text import trim_whitespace
from tillstream.operators.components import connected_components
from tillstream.operators.joins import lookup_join
from tillstream.operators.sequences import (
    last_non_null_before,
    with_preceding_aggregates,
    slice_hot_keys,
    sum_before,
)

TRACKED_COLUMNS = ("first_name", "last_name", "email", "country_name")


def customer_versions(staged_customers: DataFrame) -> DataFrame:
    """Build the SCD Type 2 customer dimension, with one row per version of the tracked columns.

    `valid_to` is exclusive and marks when the next version began or the customer was deleted.
    """
    attributes_expr = (
        f"if(is_deleted, NULL, struct({', '.join(TRACKED_COLUMNS)})) AS attributes"
    )
    events = staged_customers.selectExpr("customer_id", attributes_expr, *EVENT_ORDER)
    events = slice_hot_keys(events, "customer_id", EVENT_ORDER)

    events_with_previous = with_preceding_aggregates(
        events,
        ["customer_id"],
        EVENT_ORDER,
        before=last_non_null_before(struct("attributes")),
    )
    boundaries = with_preceding_aggregates(
        events_with_previous.where("NOT (attributes <=> before.attributes)"),
        ["customer_id"],
        EVENT_ORDER,
        versions=sum_before(expr("int(attributes IS NOT NULL)")),
    )
    # Each boundary closes the previous version and opens the next, where those exist.
    validity_bounds_expr = """
        stack(2,
              before.attributes IS NOT NULL, versions, NULL, NULL, source_event_at,
              attributes IS NOT NULL, coalesce(versions, 0) + 1, attributes, source_event_at, NULL
        ) AS (applies, version_no, attributes, valid_from, valid_to)"""
    return (
        boundaries.selectExpr("customer_id", validity_bounds_expr)
        .where("applies")
        .groupBy("customer_id", "version_no")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("attributes", "valid_from", "valid_to")
            )
        )
        .selectExpr(
            "customer_id",
            "version_no",
            "attributes.*",
            "valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
        )
    )


def customer_identity_clusters(customers_log: DataFrame) -> DataFrame:
    """Return each account with its cluster ID (the lowest customer ID) and cluster size.

    Accounts are linked if they ever shared an email, ignoring case and surrounding whitespace.
    Edges go only to the lowest ID per email, which avoids a quadratic join on common addresses.
    """
    customer_emails = (
        customers_log.select(
            "customer_id", lower(trim_whitespace("email")).alias("address")
        )
        .where("address != ''")
        .distinct()
    )
    min_ids = customer_emails.groupBy("address").agg(
        F.min("customer_id").alias("first_user")
    )
    edges = lookup_join(customer_emails, min_ids, "address", "inner").select(
        "customer_id", "first_user"
    )
    members = connected_components(edges).toDF("customer_id", "cluster_id")

    accounts = (
        customers_log.select("customer_id")
        .distinct()
        .join(members, "customer_id", "left")
    )
    clustered = accounts.withColumn("cluster_id", coalesce("cluster_id", "customer_id"))
    return lookup_join(
        clustered, members.groupBy("cluster_id").count(), "cluster_id"
    ).selectExpr("customer_id", "cluster_id", "coalesce(count, 0) + 1 AS cluster_size")
