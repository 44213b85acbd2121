"""Silence alerts on streams that stop, restart and bring late rows."""

from conftest import data_dir
from epiframe import streaming
from epiframe.sources import read_inputs
from epiframe.streaming.silence import merge_batch, stored_alert_events, stored_silence_alerts, stream_silence


def events(spark, store):
    return [(r.batch, r.country, r.event) for r in stored_alert_events(spark, store).orderBy("batch", "country").collect()]


def test_alerts_are_raised_once_and_withdrawn(spark, make_cases, tmp_path):
    source, store = str(tmp_path / "in"), str(tmp_path / "store")

    def arrive(*rows):
        make_cases([{"country": c, "date": d} for c, d in rows]).coalesce(1).write.mode("append").parquet(source)
        streaming.run_to_end(stream_silence(spark, source, store))

    arrive(("A", "2021-01-01"), ("B", "2021-01-01"), ("C", "2021-01-10"))
    assert events(spark, store) == []
    arrive(("C", "2021-01-16"))  # 15 days after A and B
    raised = [(1, "A", "raised"), (1, "B", "raised")]
    assert events(spark, store) == raised
    streaming.run_to_end(stream_silence(spark, source, store))  # nothing new
    arrive(("A", "2020-12-01"), ("B", "2021-01-02"), (None, "2021-01-15"), ("D", "not a date"))
    assert events(spark, store) == [*raised, (2, "B", "withdrawn")]
    merge_batch(make_cases([{"country": "A", "date": "2020-12-01"}, {"country": "B", "date": "2021-01-02"}]), store, 2)  # the batch runs again
    assert events(spark, store) == [*raised, (2, "B", "withdrawn")]
    assert [(r.country, str(r.last_report_date), r.silent_days) for r in stored_silence_alerts(spark, store).collect()] == [("A", "2021-01-01", 15)]


def test_result_depends_on_the_rows_only(spark, tmp_path):
    raw = read_inputs(spark, data_dir("odd"))["case_reports"]
    results = []
    for parts, order in ((1, "ingested_at"), (5, "deaths")):
        source, store = str(tmp_path / f"in{parts}"), str(tmp_path / f"store{parts}")
        raw.repartitionByRange(parts, order).write.parquet(source)
        streaming.run_to_end(stream_silence(spark, source, store, max_files_per_trigger=1))
        results.append({tuple(r) for r in stored_silence_alerts(spark, store).collect()})
    assert results[0] == results[1] and results[0]
