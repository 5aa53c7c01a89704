"""Tests for transformations that partition versions by contact. All contact data is synthetic."""

import random

import pytest
from pyspark.sql.functions import col, create_map, lit, spark_partition_id, when

from leadmart.contacts.health import COPY_COUNT, FIRST_LOADED, without_copies
from leadmart.marketing.attribution import touch_attribution
from leadmart.operators.gathering import partition_non_hot_keys
from leadmart.sources.declared import Sources
from tests.support import (
    at,
    frame,
    write_sources,
    collect_task_metrics,
    collect_tuples,
    version,
)


def make_version_log(spark, source_dir):
    """Write and return six monthly versions for each of 3,000 contacts, in load order."""
    rng = random.Random(0)
    text_columns = ("firstname", "lastname", "email", "gclid", "message")
    contacts = [
        {name: rng.randbytes(8).hex() for name in text_columns}
        | {"utm_campaign": f"campaign {n % 20}"}
        for n in range(3000)
    ]
    versions = [
        version(str(n), f"2024-{month:02d}-01", month * len(contacts) + n, **values)
        for month in range(1, 7)
        for n, values in enumerate(contacts)
    ]
    write_sources(source_dir, contact_versions=versions)
    return Sources(spark, source_dir).read("contact_versions")


def collect_shuffle_write_metrics(spark, transform, df):
    return [
        task.shuffleWriteMetrics()
        for task in collect_task_metrics(spark, lambda: transform(df).toArrow())
    ]


def measure_shuffle_bytes(spark, transform, df):
    return sum(
        metric.bytesWritten()
        for metric in collect_shuffle_write_metrics(spark, transform, df)
    )


def test_separates_hot_and_null_keys_and_colocates_other_keys(spark):
    key_expr = "CASE id % 5 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id % 1000 END AS key"
    df = spark.range(20_000).selectExpr("id", key_expr)
    non_hot_df, hot_df = partition_non_hot_keys(df, "key", "id")
    assert collect_tuples(non_hot_df.union(hot_df)) == collect_tuples(df)
    assert collect_tuples(hot_df.select("key").distinct()) == [(None,), (-1,)]
    assert non_hot_df.select("key", spark_partition_id()).distinct().count() == 600


def test_compaction_shuffles_fewer_bytes_than_distinct(spark, source_dir):
    raw_df = make_version_log(spark, source_dir)
    distinct_bytes = measure_shuffle_bytes(spark, lambda df: df.distinct(), raw_df)
    assert measure_shuffle_bytes(spark, without_copies, raw_df) < distinct_bytes / 2


def test_hot_key_duplicates_are_aggregated_before_shuffle(spark):
    raw_df = frame(
        spark, "contact_versions", (version("busy", None, n) for n in range(5000))
    )
    assert collect_tuples(without_copies(raw_df), "load_seq", COPY_COUNT) == [
        (4999, 5000)
    ]
    assert (
        sum(
            metric.recordsWritten()
            for metric in collect_shuffle_write_metrics(spark, without_copies, raw_df)
        )
        < 500
    )


def test_deduplication_is_consistent_for_non_hot_hot_and_null_ids(spark):
    early = at("2024-06-01")
    late = at("2025-01-01")
    contact_ids = [None, "", "a", "busy"]
    versions = [version("busy", "2023-01-01", 100 + n, fax=str(n)) for n in range(200)]
    for contact_id in contact_ids:
        versions += [
            version(contact_id, None, 1, loaded_at=early),
            *[version(contact_id, None, 2)] * 2,
            version(contact_id, None, 3, email=""),
            version(contact_id, None, 4, phone=""),
            version(contact_id, "2024-02-01", 5, createdat=None),
            version(contact_id, "2024-02-01", 6, createdat=None, loaded_at=early),
            version(contact_id, "2024-03-01", None),
        ]
    raw_df = frame(spark, "contact_versions", versions).select(
        "*",
        when(col("load_seq").isin(1, 6), 9).alias("page_id"),
        create_map(lit("fax"), "fax").alias(
            "gained.later", metadata={"property": "Gained"}
        ),
    )
    deduped_df = without_copies(raw_df)
    assert deduped_df.columns == [*raw_df.columns, COPY_COUNT, FIRST_LOADED]
    assert deduped_df.schema["gained.later"].metadata == {"property": "Gained"}
    assert deduped_df.where("fax IS NOT NULL").count() == 200
    columns = "id", "load_seq", "loaded_at", "page_id", COPY_COUNT, FIRST_LOADED
    assert collect_tuples(deduped_df.where("fax IS NULL"), *columns) == [
        (contact_id, *row)
        for contact_id in contact_ids
        for row in [
            (None, None, None, 1, late),
            (2, late, None, 3, early),
            (3, late, None, 1, late),
            (4, late, None, 1, late),
            (6, early, 9, 2, early),
        ]
    ]


def test_attribution_shuffles_each_version_once(spark, source_dir):
    raw_df = make_version_log(spark, source_dir)
    metrics = collect_shuffle_write_metrics(spark, touch_attribution, raw_df)
    assert sum(metric.recordsWritten() for metric in metrics) < 1.05 * raw_df.count()


@pytest.mark.parametrize("replays", [1, 100])
def test_attribution_is_unaffected_by_skew_and_does_not_credit_null_ids(spark, replays):
    def make_touch(contact_id, day, load_seq, campaign, stage=None, **values):
        values |= {"utm_campaign": campaign, "lifecyclestage": stage}
        return version(contact_id, day and f"2024-01-{day:02d}", load_seq, **values)

    history = [
        make_touch("a", 1, 1, "withdrawn"),
        make_touch("a", 1, 2, None),
        make_touch("a", 2, 3, "spring"),
        make_touch("a", 2, 4, "incomplete", createdat=None),
        make_touch("a", 3, 5, ""),
        make_touch("a", 4, 6, "spring", "lead"),
        make_touch("a", 5, 7, None, "customer"),
        make_touch("a", None, 8, "undated"),
    ]
    other_touches = [
        make_touch("", 2, 9, "summer"),
        make_touch("", 1, 10, "spring", "customer"),
        make_touch("untouched", 1, 11, None, "customer"),
        make_touch(None, 1, 12, "spring", "customer"),
        make_touch(None, 2, 13, "winter", "customer"),
    ]
    raw_df = frame(spark, "contact_versions", history * replays + other_touches)
    assert collect_tuples(touch_attribution(raw_df)) == [
        ("", 0, 0, 0, 0, 0.5),
        ("spring", 2, 1, 1, 1, 0.5),
        ("summer", 0, 1, 0, 0, 0.0),
        ("winter", 0, 0, 0, 0, None),
    ]
