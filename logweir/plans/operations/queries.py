"""Queries for topic capacity and completeness, consumer health and utilisation alerts."""

from pyspark.sql import DataFrame, SparkSession

from logweir.operators.routing import PARTITIONS
from logweir.plans.snapshot import Snapshot
from logweir.reports import consumers, delivery, topic, utilisation
from logweir.reports.forecast import forecast_lag


def partition_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return each partition's skew and peak utilisation."""
    return topic.partition_load(Snapshot(spark, folder)["topic_messages"])


def partition_capacity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the number of partitions and throughput units required for each hour's peak load."""
    return topic.partition_capacity(Snapshot(spark, folder)["topic_messages"])


def hot_partition_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five keys by load in each partition."""
    return topic.hot_partition_keys(Snapshot(spark, folder)["topic_messages"])


def sequence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find sequence numbers missing from the topic snapshot."""
    return topic.sequence_gaps(Snapshot(spark, folder)["topic_messages"])


def delivery_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile deliveries against the store and return their outcomes per partition."""
    snapshot = Snapshot(spark, folder)
    messages_df = snapshot["topic_messages"]
    batches_df = snapshot["consumer_batches"]
    return delivery.delivery_reconciliation(
        messages_df, batches_df, snapshot["event_logs"]
    )


def correlation_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each producer flush has been stored."""
    snapshot = Snapshot(spark, folder)
    return delivery.correlation_trace(
        snapshot["topic_messages"], snapshot["event_logs"]
    )


def batch_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return actual counts and duration per completed batch of the consumer that writes to the store."""
    snapshot = Snapshot(spark, folder)
    return delivery.batch_metrics(
        snapshot["topic_messages"], snapshot["consumer_batches"]
    )


def redelivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure reprocessing caused by failed batches in each consumer group."""
    snapshot = Snapshot(spark, folder)
    return delivery.redelivery_audit(
        snapshot["topic_messages"], snapshot["consumer_batches"]
    )


def consumer_group_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lag by consumer group and partition."""
    snapshot = Snapshot(spark, folder)
    return consumers.consumer_group_lag(
        snapshot["topic_messages"], snapshot["consumer_batches"], snapshot.now
    )


def consumer_scaling_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return each consumer group's worker count, partition reassignments and progress by minute."""
    return consumers.consumer_scaling_timeline(
        Snapshot(spark, folder)["consumer_batches"]
    )


def batch_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each consumer group's per-batch overhead and per-message processing time."""
    return consumers.batch_duration_model(Snapshot(spark, folder)["consumer_batches"])


def consumer_lag_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each consumer group's backlog, lag and drain time over the next hour."""
    snapshot = Snapshot(spark, folder)
    tables = (
        snapshot["event_logs"],
        snapshot["consumer_batches"],
        snapshot["metric_samples"],
    )
    return forecast_lag(*tables, snapshot.now, topic_partitions=PARTITIONS)


def sustained_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each resource's trailing mean utilisation by minute and flag sustained high or low values."""
    return utilisation.sustained_threshold(Snapshot(spark, folder)["metric_samples"])


def threshold_alerts_with_cooldown(spark: SparkSession, folder: str) -> DataFrame:
    """Return scale-out and scale-in alerts triggered by sustained high or low CPU utilisation."""
    return utilisation.scaling_alerts(Snapshot(spark, folder)["metric_samples"])
