"""Uploads, CSV reads, report merges and restartable publishing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from bidwright import schemas
from bidwright.functions.columns import plain_decimal
from bidwright.operators import coded, daily
from bidwright.plans import load, merge, pricing, upload
from bidwright.sources import publish
from bidwright.sources.csv import read_input_csv

from example import example_inputs


def test_plain_decimal_round_trips(spark):
    values = [0.0004, -0.00035, 1e-20, 12.0, 1.5e7, 123456789.125, 1e22, -3.3e-9, 0.1 + 0.2]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    texts = [r[0] for r in df.select(plain_decimal("x")).collect()]
    for v, t in zip(values, texts):
        assert "e" not in t.lower()
        assert float(t) == v


def test_upload_header_numbers_and_nulls(spark, scratch):
    bids = spark.createDataFrame([(1, 0.0004), (2, 12.0), (3, -0.099), (4, None)], "keyword_id long, bid double")
    with pytest.raises(Exception):
        upload.write_bid_upload(spark, bids, f"{scratch}/refused")
    with pytest.raises(FileNotFoundError):
        upload.read_bid_upload(spark, f"{scratch}/refused")
    upload.write_bid_upload(spark, bids, f"{scratch}/up", single_file=True, drop_null=True)
    lines = [r[0] for r in upload.upload_text(spark, f"{scratch}/up").collect()]
    assert lines[0] == "keyword_id,bid"
    assert sorted(lines[1:]) == ["1,0.00040", "2,12.0", "3,-0.099"]
    back = sorted(tuple(r) for r in upload.read_bid_upload(spark, f"{scratch}/up").collect())
    assert back == [(1, 0.0004), (2, 12.0), (3, -0.099)]


def test_upload_rounds_only_on_request(spark, scratch):
    bids = spark.createDataFrame([(1, 0.125), (2, 1.0049)], "keyword_id long, bid double")
    upload.write_bid_upload(spark, bids, f"{scratch}/cents", decimals=2)
    assert sorted(tuple(r) for r in upload.read_bid_upload(spark, f"{scratch}/cents").collect()) == [(1, 0.13), (2, 1.0)]


def test_second_upload_replaces_the_first(spark, scratch):
    first = spark.createDataFrame([(1, 1.0), (2, 2.0)], "keyword_id long, bid double")
    second = spark.createDataFrame([(1, 3.0)], "keyword_id long, bid double")
    upload.write_bid_upload(spark, first, f"{scratch}/up")
    upload.write_bid_upload(spark, second, f"{scratch}/up")
    assert [tuple(r) for r in upload.read_bid_upload(spark, f"{scratch}/up").collect()] == [(1, 3.0)]


def _write(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_csv_keeps_quotes_commas_and_binds_by_position(spark, scratch):
    # Made up for the test: a keyword with an apostrophe, a comma and a quote.
    path = _write(
        os.path.join(scratch, "kw.csv"),
        'a,b,c,d,e,f,g,h\n"C-X-DAL","C-X-DAL-MK_A-MO_B-YR_13","it\'s, a ""deal"" ",7,"Exact",5,1.5,\n',
    )
    row = read_input_csv(spark, path, schemas.KW_ATTRIBUTES).first()
    assert row["keyword"] == 'it\'s, a "deal" '
    assert row["kw_id"] == 7 and row["est_top_page_bid"] is None


@pytest.mark.parametrize("bad", ['"$2.50"', "7.5"])
def test_csv_fails_on_any_bad_field(spark, scratch, bad):
    # Made up for the test: a money sign in a double column, a fraction in an int column.
    first = bad if bad.startswith('"') else "1.0"
    qs = bad if not bad.startswith('"') else "5"
    path = _write(os.path.join(scratch, "bad.csv"), f"h\n\"c\",\"g\",\"k\",1,\"Exact\",{qs},{first},1.0\n")
    with pytest.raises(Exception):
        read_input_csv(spark, path, schemas.KW_ATTRIBUTES)


def test_csv_tells_empty_text_from_null_and_takes_line_breaks(spark, scratch):
    # Made up for the test: an empty keyword, a missing one, and one over two lines.
    lines = 'h\n"c","g","",1,"Exact",5,1.5,1.0\n"c","g",,2,"Exact",5,1.5,1.0\n"c","g","two\nlines",3,"Exact",5,1.5,1.0\n'
    path = _write(os.path.join(scratch, "kw.csv"), lines)
    rows = read_input_csv(spark, path, schemas.KW_ATTRIBUTES, multi_line=True).collect()
    assert {r["kw_id"]: r["keyword"] for r in rows} == {1: "", 2: None, 3: "two\nlines"}


def test_csv_refuses_numbers_with_a_type_letter(spark, scratch):
    # Made up for the test: a number as some languages write it.
    path = _write(os.path.join(scratch, "bad.csv"), 'h\n"c","g","k",1,"Exact",5,2.5d,1.0\n')
    with pytest.raises(Exception, match="no number"):
        read_input_csv(spark, path, schemas.KW_ATTRIBUTES)


def _at(day: int, hour: int) -> dt.datetime:
    return dt.datetime(2026, 8, day, hour, tzinfo=dt.timezone.utc)


def _report_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.KW_DAILY_REPORT)


def test_merge_is_idempotent_and_latest_wins(spark, scratch):
    day = dt.date(2026, 8, 1)
    base = (day, 1, "c", "g", "k", "Exact", "mobile")
    rows = [
        (*base, 10, 1, 1.0, 0, _at(2, 1)),
        (*base, 10, 1, 1.0, 2, _at(5, 1)),   # restated three days later
        (*base, 10, 1, 1.0, 2, _at(5, 1)),   # repeated exactly
        (day, 2, "c", "g", "k", "Exact", "desktop", 5, 1, 1.0, 1, _at(2, 3)),
    ]
    report = _report_rows(spark, rows)
    table = f"{scratch}/merged"
    assert merge.merge_daily_arrivals(spark, report, table) == 2
    assert merge.merge_daily_arrivals(spark, report, table) == 0
    assert not merge.apply_batch(spark, table, "2026-08-05", report)
    out = {r["kw_id"]: r["conversions"] for r in merge.read_merged(spark, table).collect()}
    assert out == {1: 2, 2: 1}


def test_merge_reads_rows_that_come_late_for_a_day_or_for_an_earlier_one(spark, scratch):
    def row(kw_id, report_day, *arrived):
        return (dt.date(2026, 8, report_day), kw_id, "c", "g", "k", "Exact", "mobile", 10, 1, 1.0, 0, _at(*arrived))

    table = f"{scratch}/merged"
    rows = [row(1, 1, 5, 1), row(2, 2, 5, 2)]
    assert merge.merge_daily_arrivals(spark, _report_rows(spark, rows), table) == 1
    rows.append(row(3, 2, 5, 9))  # more rows on an applied day
    assert merge.merge_daily_arrivals(spark, _report_rows(spark, rows), table) == 1
    untouched = merge._live(spark, table)[0]["2026-08-01"]
    rows.append(row(4, 3, 4, 1))  # an earlier day, after a compaction
    assert merge.merge_daily_arrivals(spark, _report_rows(spark, rows), table, compact_after=False) == 1
    assert sorted(r["kw_id"] for r in merge.read_merged(spark, table).collect()) == [1, 2, 3, 4]
    merge.compact(spark, table)
    assert sorted(r["kw_id"] for r in merge.read_merged(spark, table).collect()) == [1, 2, 3, 4]
    assert merge._live(spark, table)[0]["2026-08-01"] == untouched
    assert merge.merge_daily_arrivals(spark, _report_rows(spark, rows), table) == 0


def test_a_batch_delivered_again_rewrites_nothing(spark, scratch):
    day = dt.date(2026, 8, 1)
    rows = [(day, n, None, "g", None, "Exact", "mobile", 1, 1, 1.0, n, _at(2, n)) for n in range(1, 5)]
    for name, some in [("one", rows[:3]), ("two", rows[2:]), ("again", rows[2::-1])]:
        merge.apply_batch(spark, scratch, name, _report_rows(spark, some))
        before = merge._live(spark, scratch)[0]
        merge.compact(spark, scratch)
        dates, batches, _ = merge._live(spark, scratch)
        assert not batches and (dates == before) == (name == "again")
    # The same values in other columns are other rows.
    moved = [(day, 1, "g", None, None, "Exact", "mobile", 1, 1, 1.0, 1, _at(2, 1)), *rows[1:3]]
    merge.apply_batch(spark, scratch, "moved", _report_rows(spark, moved))
    merge.compact(spark, scratch)
    merged = {r.kw_id: (r.campaign, r.ad_group) for r in merge.read_merged(spark, scratch).collect()}
    assert merged == {1: ("g", None), 2: (None, "g"), 3: (None, "g"), 4: (None, "g")}


def test_texts_travel_once_for_each_keyword_id(spark, capsys):
    day = dt.date(2026, 8, 1)
    rows = [(day + dt.timedelta(n % 50), kw, "c", text, None, "Exact", "mobile", 1, 1, 1.0, 0, _at(2, 1))
            for n in range(100) for kw, text in [(1, "g"), (1, None), (None, "g"), (0, "h")]]
    report = _report_rows(spark, rows)
    together = daily.by_keyword(report)
    assert sorted(map(str, together.drop("id").collect())) == sorted(map(str, report.collect()))
    daily.current_versions(together, ("id",)).explain("formatted")
    shuffles = [part for part in capsys.readouterr().out.split("\n\n") if ") Exchange\n" in part]
    (sent,) = [part for part in shuffles if "REPARTITION_BY_COL" in part]
    assert "conversions" in sent and "ad_group" not in sent and "texts" not in sent
    # The others bring the texts; the pick of versions has none of its own.
    assert len(shuffles) == 3 and not any("report_date" in part for part in shuffles if part != sent)


def test_merge_resumes_after_the_last_batch(spark, scratch):
    day = dt.date(2026, 8, 1)
    rows = [(day, 1, None, "g", "k", "Exact", "mobile", 1, 1, 1.0, n, _at(d, 2)) for d, n in [(2, 0), (3, 1), (4, 3)]]
    report = _report_rows(spark, rows)
    table = f"{scratch}/merged"
    merge.apply_batch(spark, table, "2026-08-02", report.where(F.col("conversions") == 0))
    assert merge.merge_daily_arrivals(spark, report, table, compact_after=False) == 2
    assert [r["conversions"] for r in merge.read_merged(spark, table).collect()] == [3]


def test_days_are_stored_without_a_shuffle_and_count_once_published(spark, scratch, monkeypatch):
    """A merge stops after it has published the first of three days; the rows of the others lie beside it."""
    day = dt.date(2026, 8, 1)
    rows = [(day, n, None, "g", "k", "Exact", "mobile", 1, 1, 1.0, n, _at(n + 1, 2)) for n in (3, 1, 2)]
    report, table, publish_one = _report_rows(spark, rows).coalesce(1), f"{scratch}/merged", merge.publish.commit

    def stop_after_one(*args):
        publish_one(*args)
        raise InterruptedError

    monkeypatch.setattr(merge.publish, "commit", stop_after_one)
    with pytest.raises(InterruptedError):
        merge.merge_daily_arrivals(spark, report, table)
    monkeypatch.setattr(merge.publish, "commit", publish_one)
    (first,) = merge.batches_after(spark, table, "").values()
    assert [r["kw_id"] for r in spark.read.parquet(first["path"]).collect()] == [3, 1, 2]  # as they came
    assert [r["kw_id"] for r in merge.read_merged(spark, table).collect()] == [1]
    assert merge.merge_daily_arrivals(spark, report, table) == 2
    assert sorted(r["kw_id"] for r in merge.read_merged(spark, table).collect()) == [1, 2, 3]


def test_pricing_from_a_load_matches_pricing_from_tables(spark, scratch):
    inputs = example_inputs(spark)
    target = f"{scratch}/loaded"
    version = f"{target}/v1"
    paths = {}
    for name, df in (("kw_attributes", inputs.keywords), ("kw_performance", inputs.performance),
                     ("inventory_current_onsite", inputs.inventory_current),
                     ("inventory_historical", inputs.inventory_history), ("make_model_asr", inputs.revenue)):
        paths[name] = f"{version}/{name}"
        df.write.parquet(paths[name])
    rollup_paths = load.write_rollups(inputs, version)
    publish.commit(spark, target, "v1", {"path": version, "tables": paths, "rollups": rollup_paths})
    run = pricing.run_pricing(spark, load.loaded_inputs(spark, target), f"{scratch}/out",
                              levels=load.stored_levels(spark, target))
    stored = sorted(tuple(r) for r in spark.read.parquet(run.bids).collect())
    direct = sorted(tuple(r) for r in coded.keyword_bids(inputs).collect())
    assert [k for k, _ in stored] == [k for k, _ in direct]
    assert all(abs(a[1] - b[1]) < 1e-9 for a, b in zip(stored, direct))


def test_load_reads_five_files_and_fails_whole_on_a_missing_one(spark, scratch):
    inputs = example_inputs(spark)
    source = f"{scratch}/delivered"
    os.makedirs(source)
    tables = {"kw_attributes": inputs.keywords, "kw_performance": inputs.performance,
              "inventory_current_onsite": inputs.inventory_current,
              "inventory_historical": inputs.inventory_history, "make_model_asr": inputs.revenue}
    names = dict(schemas.INPUT_FILE_NAMES, make_model_asr="Make_Model_ARS.csv")
    for name, df in list(tables.items())[:4]:
        rows = df.toPandas()
        rows.to_csv(os.path.join(source, names[name]), index=False)
    with pytest.raises(FileNotFoundError):
        load.load_inputs(spark, source, f"{scratch}/target")
    assert publish.latest(spark, f"{scratch}/target") is None
    tables["make_model_asr"].toPandas().to_csv(os.path.join(source, names["make_model_asr"]), index=False)
    load.load_inputs(spark, source, f"{scratch}/target")
    counts = {r["table_name"]: r["row_count"] for r in load.load_counts(spark, f"{scratch}/target").collect()}
    assert counts == {name: df.count() for name, df in tables.items()}
