"""Incremental and streaming maintenance equals a full rebuild, exactly once."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from epiframe.plans import reports
from epiframe.plans.analytics import vaccination_coverage
from epiframe.plans.cleaning import clean_cases, clean_vaccinations
from epiframe.plans.current import latest_country_state
from epiframe.streaming import cases as sc
from epiframe.streaming import daily, run_to_end, store
from epiframe.streaming import vaccinations as sv


def _feed(make_cases):
    """Made-up daily deliveries: new days, a late row for an old month, a
    revision of an earlier key, a duplicate copy and a row with a bad date."""
    t0 = dt.datetime(2021, 2, 1, 8)
    rows = [
        {"date": "2021-01-30", "confirmed": "10", "ingested_at": t0},
        {"date": "2021-01-31", "confirmed": "12", "ingested_at": t0},
        {"date": "2021-01-31", "province_state": "P", "confirmed": "5", "ingested_at": t0},
        {"date": "2021-02-01", "confirmed": "15", "ingested_at": t0 + dt.timedelta(days=1)},
        {"date": "2021-01-31", "confirmed": "9", "ingested_at": t0 + dt.timedelta(days=1)},
        {"date": "2021-01-31", "confirmed": "9", "ingested_at": t0 + dt.timedelta(days=1)},
        {"date": "2020-12-15", "country": "Y", "confirmed": "3", "ingested_at": t0 + dt.timedelta(days=2)},
        {"date": "15/12/2020", "country": "Y", "confirmed": "4", "ingested_at": t0 + dt.timedelta(days=2)},
        {"date": "2021-02-02", "country": "Y", "confirmed": "x", "ingested_at": t0 + dt.timedelta(days=2)},
    ]
    return make_cases(rows)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_daily_upserts_equal_full_cleaning_and_rerun_is_a_no_op(spark, make_cases, tmp_path):
    raw = _feed(make_cases)
    store = str(tmp_path / "store")
    assert daily.upsert_case_batches(spark, raw, store) == ["2021-02-01", "2021-02-02", "2021-02-03"]
    assert _sorted(daily.stored_clean_cases(spark, store)) == _sorted(clean_cases(raw))
    assert daily.upsert_case_batches(spark, raw, store) == []
    reasons = sorted(r.reason for r in daily.stored_rejected_cases(spark, store).collect())
    assert reasons == ["bad_count", "bad_date"]


@pytest.mark.parametrize("feed", ["cases", "vaccinations"])
def test_parts_of_a_day_and_stops_before_logging(spark, make_cases, make_vax, tmp_path, monkeypatch, feed):
    """A day that arrives in two parts, and a run that stops before its log entry, lose and repeat nothing."""
    if feed == "cases":
        raw, upsert, stored, clean = (_feed(make_cases), daily.upsert_case_batches, daily.stored_clean_cases, clean_cases)
    else:
        day = dt.datetime(2021, 3, 1)
        raw = make_vax([{"country": c, "date": f"2021-02-0{i + 1}", "ingested_at": day + dt.timedelta(hours=11 * i)}
                        for i, c in enumerate(["A", "A", "B", "B", "C"])] + [{"date": "bad", "ingested_at": day}])
        upsert, stored, clean = (daily.upsert_vaccination_batches, daily.stored_clean_vaccinations, clean_vaccinations)
    store = str(tmp_path / "store")
    cut = raw.agg(F.percentile_approx("ingested_at", 0.3)).first()[0]
    upsert(spark, raw.filter(F.col("ingested_at") <= cut).limit(1), store)
    with monkeypatch.context() as stopped:
        stopped.setattr(daily, "_log_days", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            upsert(spark, raw.filter(F.col("ingested_at") <= cut), store)
    upsert(spark, raw, store)
    assert _sorted(stored(spark, store)) == _sorted(clean(raw))


def _deliver(df, folder, number):
    df.coalesce(1).write.parquet(str(folder / f"delivery-{number}"))


def test_stopped_case_stream_resumes_without_loss_or_repeats(spark, make_cases, tmp_path, monkeypatch):
    """A stream that stops inside a batch, and one that finds new files, end where full cleaning does."""
    raw = _feed(make_cases)
    source, store = tmp_path / "source", str(tmp_path / "store")
    day = F.to_date("ingested_at")
    _deliver(raw.where(day == "2021-02-01"), source, 0)
    _deliver(raw.where(day == "2021-02-02"), source, 1)

    def run():
        run_to_end(sc.stream_cases(spark, str(source / "delivery-*"), store, ["global_daily", "country_day", "peaks_day"],
                                   max_files_per_trigger=1))

    def stop(clean):
        raise RuntimeError("stopped")
    with monkeypatch.context() as stopped:
        stopped.setitem(sc.SUMMARIES, "country_day", stop)
        with pytest.raises(StreamingQueryException):
            run()
    run()
    _deliver(raw.where(day == "2021-02-03"), source, 2)
    run()
    run()
    clean = clean_cases(raw)
    assert _sorted(sc.stored_clean_cases(spark, store)) == _sorted(clean)
    assert _sorted(sc.stored_global_timeseries(spark, store)) == _sorted(reports.global_timeseries(clean))
    assert _sorted(sc.stored_latest_country_state(spark, store)) == _sorted(latest_country_state(clean))
    assert sorted(r.reason for r in sc.stored_rejected_rows(spark, store).collect()) == ["bad_count", "bad_date"]


def test_batch_without_valid_dates_touches_no_period(spark, make_cases, tmp_path):
    store = str(tmp_path / "store")
    assert sc.merge_case_batch(spark, make_cases([{"date": "soon"}]), store, "0") == []
    assert sc.merge_case_batch(spark, make_cases([{"date": "2021-03-01"}]), store, "1") == ["2021-03"]
    assert sc.stored_clean_cases(spark, store).count() == 1


def test_vaccination_streams_resume_without_loss_or_repeats(spark, make_vax, tmp_path):
    """Repeated rows stay, a late row changes no coverage, and a batch may be merged twice."""
    parts = [make_vax([{"country": "A", "date": "2021-02-02"}, {"country": "A", "date": "2021-02-02"},
                       {"country": "B", "date": "2021-02-01"}, {"date": "bad"}]),
             make_vax([{"country": "A", "date": "2021-01-05"}, {"country": "B", "date": "2021-02-03"}])]
    source, store = tmp_path / "source", str(tmp_path / "store")
    countries = spark.createDataFrame([("A", 100), ("B", 100)], "country string, population_2020 long")
    for number, part in enumerate(parts):
        _deliver(part, source, number)
        for _ in range(2):
            run_to_end(*sv.stream_vaccinations(spark, str(source / "delivery-*"), store),
                       sv.stream_latest_vaccinations(spark, str(source / "delivery-*"), store))
    clean = clean_vaccinations(parts[0].unionByName(parts[1]))
    want = _sorted(vaccination_coverage(clean, countries))
    assert _sorted(sv.stored_clean_vaccinations(spark, store)) == _sorted(clean)
    assert [r.date for r in sv.stored_rejected_rows(spark, store).collect()] == ["bad"]
    assert len(want) == 3 and _sorted(sv.stored_vaccination_coverage(spark, store, countries)) == want
    sv.merge_latest(spark, parts[1], store, 1)
    assert _sorted(sv.stored_vaccination_coverage(spark, store, countries)) == want


def test_upserts_take_rows_without_an_arrival_time(spark, make_cases, tmp_path):
    from pyspark.sql import functions as F

    raw = make_cases([{"country": "A"}, {"country": "B"}, {"country": "C", "date": "2021-01-02"}])
    raw = raw.withColumn("ingested_at", F.when(F.col("country") != "B", F.col("ingested_at")))
    store = str(tmp_path / "store")
    assert len(daily.upsert_case_batches(spark, raw, store)) == 2
    assert daily.upsert_case_batches(spark, raw, store) == []
    more = raw.unionByName(raw.where("country = 'B'").withColumn("country", F.lit("D")))
    assert daily.upsert_case_batches(spark, more, store) == ["unknown"]
    assert sorted(r.country for r in daily.stored_clean_cases(spark, store).collect()) == ["A", "B", "C", "D"]


def test_texts_survive_being_stored_by_partition(spark, tmp_path):
    """Made-up texts: NULL, empty, spaces and control characters come back as they were."""
    texts = [None, "", " ", "-", "+", "a\x00b", "\x01", "\x01\x02"]
    rows = [(str(i % 2), i, a, b) for i, (a, b) in enumerate((a, b) for a in texts for b in texts)]
    df = spark.createDataFrame(rows, "part string, n int, a string, b string")
    store.replace_partitions(df, str(tmp_path), "texts", "part")
    assert _sorted(store.read_table(spark, f"{tmp_path}/texts", df.schema).select(*df.columns)) == sorted(rows, key=repr)


def test_large_batches_are_cleaned_in_small_tasks(spark, make_cases, tmp_path, monkeypatch):
    """Each task writes a file of its own, with whole report dates."""
    monkeypatch.setattr(store, "ROWS_PER_TASK", 2)
    raw = make_cases([{"country": c, "date": f"2021-01-{d:02}"} for d in range(1, 31) for c in "AB"])
    sc.merge_case_batch(spark, raw, str(tmp_path), "0")
    stored = sc.stored_clean_cases(spark, str(tmp_path))
    files = stored.select("report_date", F.input_file_name().alias("file")).distinct().collect()
    assert len(files) == 30 and len({r.file for r in files}) > 8
    assert _sorted(stored) == _sorted(clean_cases(raw))


def test_upserts_search_the_feed_once(spark, make_cases, tmp_path, monkeypatch):
    """One look at the feed finds the new days; report dates and rows to clean come from what is stored."""
    _deliver(_feed(make_cases), tmp_path, 0)
    raw = spark.read.parquet(str(tmp_path / "delivery-0"))
    bad = make_cases([{"date": "soon", "ingested_at": dt.datetime(2021, 2, 4)}])
    searched = []
    for name in ("collect", "count"):
        def noted(df, call=getattr(type(raw), name)):
            searched.extend(f for f in df.inputFiles() if "/delivery-" in f)
            return call(df)
        monkeypatch.setattr(type(raw), name, noted)
    folder, day = str(tmp_path / "store"), F.to_date("ingested_at")
    for known in (raw.where(day == "2021-02-01"), raw.where(day < "2021-02-03"), raw, raw.unionByName(bad)):
        searched.clear()
        assert len(daily.upsert_case_batches(spark, known, folder)) == 1 and len(searched) == 1
        assert _sorted(daily.stored_clean_cases(spark, folder)) == _sorted(clean_cases(known))


def test_stream_batches_count_only_earlier_rows_again(spark, make_cases, tmp_path, monkeypatch):
    """Rows of the batch are counted when its periods are found; a batch that is merged twice counts once."""
    raw = make_cases([{"date": "2021-01-01"}, {"date": "2021-01-02"}, {"date": "2021-02-01"}, {"date": "soon"}, {"date": None}])
    late = make_cases([{"date": "2021-01-02", "confirmed": "9"}, {"date": "2021-01-03"}])
    counted, sized = [], []
    monkeypatch.setattr(type(raw), "count", lambda df, call=type(raw).count: counted.append(call(df)) or counted[-1])
    monkeypatch.setattr(store, "partitions_for", lambda spark, rows: sized.append(rows))
    for batch, rows in (("0", raw), ("1", late), ("1", late)):
        sc.merge_case_batch(spark, rows, str(tmp_path), batch)
    assert counted == [0, 2, 2] and sized == [3, 4, 4]
    assert _sorted(sc.stored_clean_cases(spark, str(tmp_path))) == _sorted(clean_cases(raw.unionByName(late)))
