"""Team reports that need the version history, because later updates overwrite earlier states."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from leadmart.contacts.history import deduplicate_versions, build_state_timeline
from leadmart.functions.text import struct_of
from leadmart.functions.times import elapsed_days, utc_date
from leadmart.leads.staging import is_lost, is_open, is_retained
from leadmart.operators.quantiles import quantile_columns
from leadmart.operators.timeline import previous


def time_to_retention(raw_df: DataFrame) -> DataFrame:
    """Summarize the whole days from lead creation to first retention for each team.

    The median and 90th percentile are exact, computed from a histogram with one row per team and
    number of days. `later_lost` counts retained leads that were lost afterwards.
    """
    retention = struct(
        "updatedat", "crm_team_id", elapsed_days("createdat", "updatedat").alias("days")
    )
    contacts = (
        deduplicate_versions(raw_df)
        .where(~is_open("hs_lead_status"))
        .groupBy("id")
        .agg(
            F.min(when(is_retained("hs_lead_status"), retention)).alias("first"),
            F.max(when(is_lost("hs_lead_status"), col("updatedat"))).alias(
                "last_lost_at"
            ),
        )
    )
    histogram = (
        contacts.where(col("first").isNotNull())
        .groupBy(
            col("first.crm_team_id").alias("team_id"), col("first.days").alias("days")
        )
        .agg(
            count("*").alias("leads"),
            count_if(col("last_lost_at") > col("first.updatedat")).alias("later_lost"),
        )
    )
    team_window = Window.partitionBy("team_id")
    percentiles = {"median_days": 50, "p90_days": 90}
    return (
        histogram.withColumn("so_far", F.sum("leads").over(team_window.orderBy("days")))
        .withColumn("total", F.sum("leads").over(team_window))
        .groupBy("team_id")
        .agg(
            F.sum("leads").alias("retained"),
            (F.sum(col("days") * col("leads")) / F.sum("leads")).alias("avg_days"),
            *quantile_columns("days", col("so_far"), col("total"), percentiles),
            F.sum("later_lost").alias("later_lost"),
        )
    )


def compute_daily_backlog(
    raw_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count each team's open leads at the end of every UTC day in the inclusive date range.

    Each version removes its contact from the previous backlog and adds it to the current one.
    These deltas are summed per team and day and then accumulated into a running total, so the
    cost scales with the number of versions rather than contacts times days.
    """
    backlog_state = struct_of(
        team="crm_team_id", open=is_open("hs_lead_status").cast("int")
    )
    versions = (
        build_state_timeline(raw_df, backlog_state)
        .scan(before=previous("state"))
        .rows()
    )

    def build_delta(state_col: str, sign: int) -> Column:
        return struct_of(
            team_id=f"{state_col}.team", change=col(f"{state_col}.open") * sign
        )

    # Clamp earlier deltas to the day before the range and later ones to the day after. Later deltas
    # do not affect the counts, but a team that has only those still appears in the output.
    day_before = lit(start_date - timedelta(days=1))
    day_after = lit(end_date + timedelta(days=1))
    day = least(greatest(utc_date("updatedat"), day_before), day_after).alias("day")
    deltas = (
        versions.select(
            day, inline(array(build_delta("before", -1), build_delta("state", 1)))
        )
        .where(col("team_id").isNotNull())
        .groupBy("team_id", "day")
        .agg(F.sum("change").alias("change"))
    )

    # Forward-fill the running total until the next delta; zero-fill the days before a team's first.
    window = Window.partitionBy("team_id").orderBy("day")
    start = when(row_number().over(window) == 1, day_before).otherwise(col("day"))
    end = coalesce(date_sub(lead("day").over(window), 1), day_after)
    days_since_change = datediff("report_date", "day")
    return (
        deltas.withColumns(
            {"level": F.sum("change").over(window), "start": start, "end": end}
        )
        .withColumn("offset", explode(sequence(lit(0), datediff("end", "start"))))
        .withColumn("report_date", date_add("start", "offset"))
        .where(col("report_date").between(start_date, end_date))
        .select(
            "team_id",
            "report_date",
            when(days_since_change >= 0, col("level")).otherwise(0).alias("open_leads"),
            when(days_since_change == 0, col("change"))
            .otherwise(0)
            .alias("net_change"),
        )
    )
