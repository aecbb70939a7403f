"""Kafka topic names, configurable per deployment through two Spark settings."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillstream.entities import HEARTBEAT_TOPIC, SOURCE_NAME, SOURCE_SCHEMA, Entity

PREFIX_SETTING = "spark.tillstream.topicPrefix"
HEARTBEAT_SETTING = "spark.tillstream.heartbeatTopic"


def get_change_topic(spark: SparkSession, entity: Entity) -> str:
    """Return the name of the entity's change topic: `<prefix>.<schema>.<table>`."""
    return (
        f"{spark.conf.get(PREFIX_SETTING, SOURCE_NAME)}.{SOURCE_SCHEMA}.{entity.name}"
    )


def heartbeat_topic(spark: SparkSession) -> str:
    return spark.conf.get(HEARTBEAT_SETTING, HEARTBEAT_TOPIC)
