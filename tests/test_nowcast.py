"""Nowcasts come closer to the settled figures than the counts they start from, and never look ahead."""

import datetime as dt
import random

from conftest import data_dir
from epiframe.plans.nowcast import nowcast_new_cases
from epiframe.sources import read_inputs
from pyspark.sql import functions as F


def test_estimates_beat_counts_where_reports_trickle_in(make_cases):
    # Each place reports up to 9 days late, half of them within 2.
    rng = random.Random(4)
    start = dt.datetime(2021, 1, 1, 12)
    raw = make_cases([
        {"date": (start + dt.timedelta(days=day)).strftime("%Y-%m-%d"), "province_state": f"P{place}", "new_cases": str(50 + place + day),
         "ingested_at": start + dt.timedelta(days=day + rng.choice([0, 1, 1, 2, 3, 4, 6, 9]))}
        for day in range(90) for place in range(30)])
    misses = nowcast_new_cases(raw).where("settled_cases is not null and nowcast_cases is not null").groupBy("days_since").agg(
        F.avg(F.abs(F.col("nowcast_cases") - F.col("settled_cases"))).alias("estimate"),
        F.avg(F.col("settled_cases") - F.col("reported_cases")).alias("count")).collect()
    assert len(misses) == 7 and all(m.estimate < m["count"] / 2 for m in misses)


def test_later_rows_change_nothing(spark):
    raw = read_inputs(spark, data_dir("odd"))["case_reports"]
    day = "2022-03-01"
    then = nowcast_new_cases(raw.where(F.col("ingested_at") < F.lit(day).cast("timestamp")))
    now = nowcast_new_cases(raw).where(F.date_add("report_date", F.col("days_since")) < F.lit(day).cast("date"))
    key = ["report_date", "days_since", "reported_cases", "nowcast_cases"]
    # Dates without any report by then are missing from the earlier result.
    assert then.select(key).exceptAll(now.select(key)).count() == 0
    assert now.select(key).exceptAll(then.select(key)).where("reported_cases <> 0").count() == 0
