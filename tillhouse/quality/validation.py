"""Validate raw rows against their feed's data contract.

A contract has two rule types. ``missing`` fails on a null in a non-optional field; blank strings
never count as missing. ``unreadable`` fails on any string, including a blank one, that cannot be
parsed as the field's type. This is stricter than silver, which converts unparseable values to null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    inline,
    lit,
    struct,
    when,
)

from tillhouse.feeds import FEEDS, LANDED_AT, Feed, Nullability
from tillhouse.functions.columns import safe_divide
from tillhouse.functions.parsing import parse_field
from tillhouse.operators.frames import union_all
from tillhouse.session import run_in_parallel
from tillhouse.sources.archive import read_deliveries
from tillhouse.sources.lake import Lake


@dataclass(frozen=True)
class ValidationRule:
    """A data quality check on a single field."""

    name: str
    field: str
    fails: Column


def build_contract_rules(feed: Feed) -> list[ValidationRule]:
    """Build validation rules from the feed's declared schema, sorted by rule name and field."""
    rules = []
    for field in feed.fields:
        raw_value = col(field.name)
        if field.need is not Nullability.OPTIONAL:
            rules.append(ValidationRule("missing", field.name, raw_value.isNull()))
        if field.kind.is_typed:
            is_unparseable = raw_value.isNotNull() & parse_field(field).isNull()
            rules.append(ValidationRule("unreadable", field.name, is_unparseable))
    return sorted(rules, key=lambda rule: (rule.name, rule.field))


def validate(deliveries_df: DataFrame, feed: Feed) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and rejected; rejected rows list every failed rule in ``reasons``."""
    errors = [
        when(rule.fails, f"{rule.name}:{rule.field}")
        for rule in build_contract_rules(feed)
    ]
    checked_df = deliveries_df.withColumn("reasons", concat_ws(",", *errors))
    is_valid = col("reasons") == ""
    return checked_df.filter(is_valid).drop("reasons"), checked_df.filter(~is_valid)


def quarantine(lake: Lake, feed: Feed, deliveries_df: DataFrame) -> DataFrame:
    """Overwrite the feed's valid and quarantine tables and return the quarantined rows."""
    valid_df, rejected_df = validate(deliveries_df, feed)
    lake.table("valid", feed.table).replace(valid_df)
    return lake.publish(lake.table("quarantine", feed.table), rejected_df)


def build_rule_report(deliveries_df: DataFrame, feed: Feed) -> DataFrame:
    """Compute failure metrics per rule in a single pass, including rules with no failures."""
    rules = build_contract_rules(feed)
    failures_df = deliveries_df.select(
        *(
            when(rule.fails, col(LANDED_AT)).alias(f"{rule.name}_{rule.field}")
            for rule in rules
        )
    )
    rule_metrics = [
        struct(
            lit(rule.field).alias("field"),
            lit(rule.name).alias("rule"),
            count(failed_at).alias("failed_rows"),
            F.max(failed_at).alias("last_failed_at"),
        )
        for rule, failed_at in zip(rules, failures_df.columns, strict=True)
    ]
    return (
        failures_df.agg(
            count("*").alias("checked_rows"), array(*rule_metrics).alias("tallies")
        )
        .select("checked_rows", inline("tallies"))
        .select(
            lit(feed.name).alias("feed"),
            "field",
            "rule",
            "checked_rows",
            "failed_rows",
            safe_divide("failed_rows", "checked_rows").alias("failure_rate"),
            "last_failed_at",
        )
    )


def quarantine_contract_violations(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Validate all nine raw feeds, write them to a lake and return rejected rows with reasons."""
    lake = Lake(spark, lake_root)

    def quarantine_feed(feed: Feed) -> DataFrame:
        return quarantine(lake, feed, read_deliveries(spark, data_dir, feed)).select(
            lit(feed.name).alias("feed"),
            col(feed.key[0]).alias("record_id"),
            LANDED_AT,
            "reasons",
        )

    return union_all(run_in_parallel(spark, quarantine_feed, FEEDS))


def contract_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed raw row counts, duplicates included, and the last failure per feed and rule."""
    return union_all(
        build_rule_report(read_deliveries(spark, data_dir, feed), feed)
        for feed in FEEDS
    )
