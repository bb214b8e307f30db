"""Files, sinks and the resumable fetch: exact round trips on hand-made and odd rows."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from trackline.plans import fetch
from trackline.schemas import EXPORT_RENAMES, schema_of
from trackline.sources.chunked import TargetFolder, append_in_chunks, loaded_chunks
from trackline.sources.files import HeaderMismatchError, scan_export, write_csv, write_export_csv
from trackline.sources.sinks import FolderTransport, prepare_for_load, read_loaded, send_json_chunks
from trackline.sources.tables import Tables

from table_compare import rows_of

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_export_csv_round_trip(spark, odd, tmp_path):
    lines = Tables(spark, odd).punctuality
    # Made-up awkward values for the test: quotes, separators, new lines, accents, a BOM-like
    # character, leading zeros, trailing spaces and an empty string.
    extra = spark.createDataFrame(
        [(10_000_000, "2024-01", "National", "Gare “Nord” ; A", "0123 ", *[None] * 3, 'say "hi";\nnext line', *[None] * 18)],
        schema_of("punctuality"),
    ).withColumn("departure_delay_comment", F.lit(""))
    source = lines.unionByName(extra)
    path = str(tmp_path / "export")
    write_export_csv(source, path)
    first = sorted(glob.glob(f"{path}/*.csv"))[0]
    assert open(first, "rb").read(3) == b"\xef\xbb\xbf"
    records, rejected = scan_export(spark, path, schema_of("punctuality"))
    expected = source.select(
        *[F.when(~F.isnan(c), F.col(c)).alias(c) if t == "double" else F.col(c) for c, t in source.dtypes]
    )
    assert rejected.count() == 0
    assert rows_of(records) == rows_of(expected)


def test_export_header_must_match(spark, tmp_path):
    df = spark.createDataFrame([(1, "x")], "row_id bigint, wrong string")
    path = str(tmp_path / "bad")
    write_export_csv(df, path)
    with pytest.raises(HeaderMismatchError):
        scan_export(spark, path, spark.createDataFrame([], "row_id bigint, period string").schema)


def test_unparseable_records_are_set_aside(spark, tmp_path):
    path = tmp_path / "raw"
    path.mkdir()
    (path / "part.csv").write_text("row_id;period\n1;2024-01\nnot-a-number;2024-02\n3;2024-03\n", encoding="utf-8")
    records, rejected = scan_export(spark, str(path), spark.createDataFrame([], "row_id bigint, period string").schema)
    assert sorted(r[0] for r in records.collect()) == [1, 3]
    assert [r[0] for r in rejected.collect()] == ["not-a-number;2024-02"]


def test_chunks_of_500_with_explicit_nulls(spark, tmp_path):
    rows = [(i, float("nan") if i % 7 == 0 else i / 2, None if i % 5 == 0 else f"t{i}") for i in range(1201)]
    df = spark.createDataFrame(rows, "row_id bigint, mean_delay_over_15_air_competing_min double, s string").coalesce(1)
    ready = prepare_for_load(df, EXPORT_RENAMES)
    folder = str(tmp_path / "drop")
    stats = send_json_chunks(ready, "t", FolderTransport(folder)).collect()
    assert [(r["rows"], r["chunks"]) for r in stats] == [(1201, 3)]
    sizes = sorted(len(json.load(open(f))) for f in glob.glob(f"{folder}/t/*.json"))
    assert sizes == [201, 500, 500]
    first = json.load(open(glob.glob(f"{folder}/t/*.json")[0]))[0]
    assert set(first) == {"row_id", "retard_moyen_trains_retard_15_vol", "s"}
    back = read_loaded(spark, folder, "t", "row_id bigint, retard_moyen_trains_retard_15_vol double, s string")
    assert rows_of(back) == rows_of(ready)


def test_identifier_limit():
    from trackline.plans.punctuality import IdentifierTooLongError, check_identifier_lengths

    with pytest.raises(IdentifierTooLongError):
        check_identifier_lengths(["a" * 64])


class CountingFetcher:
    """A fake weather service for the test: fixed series, failing for chosen positions."""

    def __init__(self, log_dir: str, fail: tuple = ()):
        self.log_dir = log_dir
        self.fail = set(fail)

    def fetch(self, positions, start_date, end_date, variables, timezone):
        with open(f"{self.log_dir}/{len(positions)}-{positions[0]}", "w") as handle:
            handle.write("called")
        if any(p in self.fail for p in positions):
            # Made-up error text for the test.
            raise RuntimeError("HTTP 429 Too Many Requests")
        days = (end_date - start_date).days + 1
        start_s = (start_date - dt.date(1970, 1, 1)).days * 86400
        return [
            {"utc_offset_s": 0, "start_s": start_s, "end_s": start_s + days * 86400, "step_s": 86400, **{m: [1.0] * days for m in variables}}
            for _ in positions
        ]


def test_each_batch_is_kept_in_one_file(spark, tmp_path):
    rows = spark.range(60, numPartitions=6).selectExpr("id", "id % 4 AS batch_no")
    kept = fetch.write_by_batch(rows, str(tmp_path / "kept"))
    assert sorted(kept.collect()) == sorted(rows.collect())
    assert len(kept.inputFiles()) == 4
    assert len(kept.where("batch_no = 2").select("_metadata.file_path").distinct().collect()) == 1


def test_fetch_resumes_and_retries_failures(spark, tmp_path):
    stations = spark.createDataFrame(
        [(f"S{i}", 40.0 + i, 2.0) for i in range(23)] + [("S0 bis", 40.0, 2.0)], "station string, latitude double, longitude double"
    )
    calls = tmp_path / "calls"
    calls.mkdir()
    saved = str(tmp_path / "saved")

    def run(run_no: int, fail: tuple = (), end=dt.date(2024, 1, 31)):
        requests = fetch.plan_batches(stations, F.lit(dt.date(2024, 1, 1)), F.lit(end)).cache()
        fetch.fetch_batches(requests, fetch.ask_service(CountingFetcher(str(calls), fail)), saved, run_no)
        return fetch.saved_answers(spark, saved).where(F.col("run_no") == run_no)

    first = run(1, fail=((51.0, 2.0),))
    got = {(r["batch_no"], r["status"]) for r in first.collect()}
    assert {b for b, _ in got} == {1, 2, 3}
    assert (2, "error") in got and all(s == "ok" for b, s in got if b != 2)
    assert all("429" in r["error_text"] for r in first.where("status = 'error'").collect())
    assert fetch.asked_positions(first).where("status = 'ok'").select(F.min("days")).first()[0] == 31
    # The service was asked once for each batch.
    assert len(list(calls.iterdir())) == 3
    second = run(2)
    assert second.count() == 10 and {r["status"] for r in second.collect()} == {"ok"}
    assert run(3).count() == 0
    assert run(4, end=dt.date(2024, 2, 29)).count() == 23


def test_damaged_answers_are_asked_for_again(spark, tmp_path):
    from trackline.sources.files import unreadable_files

    stations = spark.createDataFrame([(f"S{i}", 40.0 + i, 2.0) for i in range(25)], "station string, latitude double, longitude double")
    day = dt.date(2024, 1, 1)
    daily = spark.createDataFrame(
        [(40.0 + i, 2.0, day + dt.timedelta(k), *[1.0] * 9) for i in range(25) if i != 3 for k in (-1, 0, 0, 1)], schema_of("weather_daily")
    )
    requests = fetch.plan_batches(stations, F.lit(day), F.lit(dt.date(2024, 1, 31))).cache()
    ask, folder = fetch.ask_landed(requests, daily), str(tmp_path / "stage")
    fetch.fetch_batches(requests, ask, folder, run_no=1, last_batch=2)
    (damaged,) = glob.glob(f"{folder}/answers/run_no=1/batch_no=2/*.parquet")
    with open(damaged, "r+b") as file:
        file.truncate(100)
    assert [r["file_path"].rsplit("/")[-1] for r in unreadable_files(spark, f"{folder}/answers").collect()] == [damaged.rsplit("/")[-1]]
    fetch.fetch_batches(requests, ask, folder, run_no=2)
    asked = fetch.asked_positions(fetch.saved_answers(spark, folder)).where("run_no = 2")
    got = {r["latitude"] - 40: (r["batch_no"], r["status"], r["days"]) for r in asked.collect()}
    assert got == {3: (1, "error", 0)} | {i: (2 if i < 20 else 3, "ok", 2) for i in range(10, 25)}


def test_weather_stage_in_two_runs_equals_one(spark, sf001, tmp_path):
    from trackline.plans.weather import request_batches, weather_monthly_from_daily

    asked = fetch.weather_stage_resumed(spark, sf001, str(tmp_path))
    written = spark.read.parquet(str(tmp_path / "weather_monthly"))
    assert rows_of(written) == rows_of(weather_monthly_from_daily(spark, sf001))
    batches = {(r["latitude"], r["longitude"]): r["batch_no"] for r in request_batches(spark, sf001).collect()}
    with_data = {(r[0], r[1]) for r in Tables(spark, sf001).weather_daily.select("latitude", "longitude").distinct().collect()}
    half = max(batches.values()) // 2
    expected = {(1, p, b, "ok" if p in with_data else "error") for p, b in batches.items() if b <= half}
    expected |= {(2, p, b, "ok" if p in with_data else "error") for p, b in batches.items() if b > half or p not in with_data}
    assert {(r["run_no"], (r["latitude"], r["longitude"]), r["batch_no"], r["status"]) for r in asked.collect()} == expected


def test_refresh_loads_every_row_once(spark, odd, tmp_path):
    from trackline.plans.publish import TARGET_TABLES, refresh_all_tables, tables_to_publish

    report = refresh_all_tables(spark, odd, str(tmp_path)).collect()
    assert [r["table_name"] for r in sorted(report, key=lambda r: r["load_order"])] == TARGET_TABLES
    expected = {name: df.collect() for name, df in tables_to_publish(Tables(spark, odd)).items()}
    for r in report:
        rows = expected[r["table_name"]]
        assert r["row_count"] == len(rows) and r["chunks"] == -(-len(rows) // 500)
        assert r["missing_values"] == sum(v is None or v != v for row in rows for v in row)


class RefusingFolder(TargetFolder):
    """A target for the test that refuses the third chunk until its marker file exists."""

    def __init__(self, folder: str, marker: str):
        super().__init__(folder)
        self.marker = marker

    def send(self, out, chunk_no, records):
        if chunk_no == 3 and not os.path.exists(self.marker):
            raise OSError("disk full")
        super().send(out, chunk_no, records)


def test_a_failed_chunk_is_named_and_leaves_the_target_as_it_was(spark, tmp_path):
    df = spark.range(2350).selectExpr("id", "if(id % 7 = 0, double('nan'), id / 2) AS half", "concat('é\u2028', id) AS name")
    target = RefusingFolder(str(tmp_path / "target"), str(tmp_path / "marker"))
    append_in_chunks(df.where("id < 700"), target, "t", ["id"])
    with pytest.raises(Exception, match="t chunk 3: disk full"):
        append_in_chunks(df, target, "t", ["id"])
    assert loaded_chunks(spark, target, "t").count() == 2
    assert len(glob.glob(f"{tmp_path}/target/t/loads/*")) == 1
    (tmp_path / "marker").write_text("")
    append_in_chunks(df, target, "t", ["id"])
    append_in_chunks(df.limit(0), target, "empty", ["id"])
    assert loaded_chunks(spark, target, "empty").count() == 0
    chunks = [json.loads(r["records"]) for r in loaded_chunks(spark, target, "t").collect()]
    assert sorted(map(len, chunks)) == [200, 350, 500, 500, 500, 500, 500]
    rows = [(r["id"], r["half"], r["name"]) for c in chunks for r in c]
    once = [(i, None if i % 7 == 0 else i / 2, f"é\u2028{i}") for i in range(2350)]
    assert sorted(rows, key=repr) == sorted(once + once[:700], key=repr)


def test_loaded_files_are_smaller_than_their_text(spark, tmp_path):
    target = TargetFolder(str(tmp_path / "target"))
    df = spark.range(2000).selectExpr("id", "id % 7 AS a_column_with_a_long_name", "id % 5 AS another_column_with_a_long_name")
    append_in_chunks(df, target, "t", ["id"])
    text = sum(len(r["records"]) for r in loaded_chunks(spark, target, "t").collect())
    assert sum(os.path.getsize(f) for f in glob.glob(f"{tmp_path}/target/t/parts/*")) < text / 4


def test_inferred_scan_keeps_numbers_numeric_with_na(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text("a,b,c,d\n1,1.5,true,x\nNA,,False,\n3,n/a,NULL,0012\n", encoding="utf-8")
    from trackline.sources.files import scan_csv_inferred

    df = scan_csv_inferred(spark, str(path))
    assert df.dtypes == [("a", "bigint"), ("b", "double"), ("c", "boolean"), ("d", "string")]
    assert [tuple(r) for r in df.collect()] == [(1, 1.5, True, "x"), (None, None, False, None), (3, None, None, "0012")]


def test_delimited_landing_keeps_codes_as_text(spark, tmp_path):
    from trackline.plans.stages import land_delimited_sources

    com = tmp_path / "communes.csv"
    com.write_text("row_id,typecom,com,dep,reg,commune_name\n1,COM,01053,01,84,Bourg\n", encoding="utf-8")
    dep = tmp_path / "departments.csv"
    dep.write_text("row_id;department_code;department_name;region_code;region_name\n1;01;Ain;84;Rhône\n", encoding="utf-8")
    out = land_delimited_sources(
        spark, {"communes": (str(com), ","), "departments": (str(dep), ";")}, str(tmp_path / "landed")
    )
    assert {name: (df.count(), len(df.columns)) for name, df in out.items()} == {"communes": (1, 6), "departments": (1, 5)}
    landed = spark.read.parquet(str(tmp_path / "landed" / "communes"))
    assert landed.first()["com"] == "01053"
    with pytest.raises(FileNotFoundError):
        land_delimited_sources(spark, {"communes": (str(tmp_path / "absent.csv"), ",")}, str(tmp_path / "x"))


def test_delimited_landing_keeps_line_breaks_and_undeclared_columns(spark, tmp_path):
    from trackline.plans.stages import profile_delimited_sources

    # Made-up texts with every kind of line break, quotes and outer spaces.
    texts = ["a\nb", "a\r\nb", "\r", "a\x0b\x0c\x85\u2028b", ' "x"; ', "\t01", None]
    folder = tmp_path / "departments"
    write_csv(spark.createDataFrame(list(enumerate(texts)), "surface int, department_name string"), str(folder))
    got = profile_delimited_sources(spark, {"departments": (str(folder), ",")}, str(tmp_path / "landed"))
    assert rows_of(got) == sorted([("departments", "department_name", 7, 1, sum(len(t) for t in texts if t)), ("departments", "surface", 7, 0, 7)], key=repr)
    landed = spark.read.parquet(str(tmp_path / "landed" / "departments"))
    assert landed.dtypes == [("department_name", "string"), ("surface", "string")]
    assert {int(r["surface"]): r["department_name"] for r in landed.collect()} == dict(enumerate(texts))


def test_write_batches_replaces_only_rewritten_batch(spark, tmp_path):
    from trackline.sources.files import write_batches

    path = str(tmp_path / "b")
    write_batches(spark.createDataFrame([(1, "a"), (2, "b")], "batch_no int, v string"), path, "batch_no")
    write_batches(spark.createDataFrame([(2, "c")], "batch_no int, v string"), path, "batch_no")
    assert sorted((r["batch_no"], r["v"]) for r in spark.read.parquet(path).collect()) == [(1, "a"), (2, "c")]


def test_strict_date_parsing_fails_on_bad_text(spark):
    from trackline.functions.dates import parse_date

    good = spark.createDataFrame([("2024-02",), ("2024-02-29",)], "t string")
    assert [str(r[0]) for r in good.select(parse_date(F.col("t"))).collect()] == ["2024-02-01", "2024-02-29"]
    with pytest.raises(Exception):
        spark.createDataFrame([("not a date",)], "t string").select(parse_date(F.col("t"))).collect()


def test_export_records_round_trip_and_chunks(spark, odd):
    from trackline.plans.punctuality import export_json_records

    lines = Tables(spark, odd).punctuality
    out = export_json_records(spark, odd)
    renamed = [EXPORT_RENAMES.get(c, c) for c in lines.columns]
    ddl = ", ".join(f"{n} {t}" for n, (_, t) in zip(renamed, lines.dtypes))
    parsed = out.select("chunk_no", F.from_json("record", ddl).alias("r")).select("chunk_no", "r.*")
    expected = lines.select(
        *[(F.when(~F.isnan(c), F.col(c)) if t == "double" else F.col(c)).alias(EXPORT_RENAMES.get(c, c)) for c, t in lines.dtypes]
    )
    assert rows_of(parsed.drop("chunk_no")) == rows_of(expected)
    ids = sorted(r[0] for r in lines.select("row_id").collect())
    chunks = dict(out.select("row_id", "chunk_no").collect())
    assert all(chunks[rid] == i // 500 + 1 for i, rid in enumerate(ids))
    first = json.loads(out.first()["record"])
    assert set(first) == set(renamed)


def test_required_inputs_error_names_every_violation(spark, sf001, tmp_path):
    from trackline.operators.quality import MissingInputError
    from trackline.plans.stages import check_inputs

    folder = tmp_path / "src"
    t = Tables(spark, sf001)
    t.punctuality.drop("period").limit(5).write.parquet(str(folder / "punctuality.parquet"))
    t.communes.limit(5).write.parquet(str(folder / "communes.parquet"))
    with pytest.raises(MissingInputError) as err:
        check_inputs(spark, str(folder))
    message = str(err.value)
    assert "punctuality.period" in message
    assert "table station_registry" in message and "table departments" in message


def test_publish_tables_sends_every_row_in_small_chunks(spark, sf001, tmp_path):
    from trackline.plans.publish import TARGET_TABLES, publish_tables, tables_to_publish

    folder = str(tmp_path / "published")
    stats = {r["table_name"]: r for r in publish_tables(spark, sf001, FolderTransport(folder)).collect()}
    assert list(stats) == TARGET_TABLES
    expected = {name: df.count() for name, df in tables_to_publish(Tables(spark, sf001)).items()}
    for name in TARGET_TABLES:
        files = glob.glob(f"{folder}/{name}/*.json")
        sizes = [len(json.load(open(f))) for f in files]
        assert sum(sizes) == expected[name] == stats[name]["rows"]
        assert max(sizes) <= 500 and len(files) == stats[name]["chunks"]
    fact = json.load(open(glob.glob(f"{folder}/regularite_liaisons/*.json")[0]))[0]
    assert "prct_retard_cause_voyageurs" in fact and "pct_delay_cause_passenger_handling" not in fact


def test_drop_folder_keeps_every_record_in_small_chunks(spark, tmp_path):
    from trackline.sources.sinks import write_json_chunks

    df = spark.range(0, 2350, numPartitions=2).selectExpr("id", "if(id % 7 = 0, null, concat('é', id)) AS name")
    stats = write_json_chunks(df, "t", str(tmp_path), chunk_size=500).collect()
    assert sorted((r["table_name"], r["rows"], r["chunks"]) for r in stats) == [("t", 1175, 3)] * 2
    written = spark.read.parquet(str(tmp_path / "t"))
    assert written.groupBy("partition", "chunk").count().agg({"count": "max"}).first()[0] == 500
    back = written.selectExpr("from_json(record, 'id long, name string') AS r").select("r.*")
    assert sorted(back.collect()) == sorted(df.collect())


def test_rest_transport_posts_records_and_names_what_was_refused(monkeypatch):
    import io
    import json
    import urllib.error

    import pytest

    from trackline.sources import sinks

    posted = []

    def accept(request, timeout):
        posted.append(request)
        return io.BytesIO(b"")

    # A made-up address and key; nothing is sent.
    transport = sinks.RestTransport("https://db.example/", "made-up-key")
    monkeypatch.setattr(sinks.urllib.request, "urlopen", accept)
    transport.send("stations", 1, ['{"a": 1}', '{"a": null}'])
    assert posted[0].full_url == "https://db.example/rest/v1/stations" and posted[0].get_method() == "POST"
    assert json.loads(posted[0].data) == [{"a": 1}, {"a": None}]
    assert posted[0].get_header("Apikey") == "made-up-key"

    def refuse(request, timeout):
        raise urllib.error.HTTPError(request.full_url, 409, "Conflict", {}, io.BytesIO(b"duplicate key"))

    monkeypatch.setattr(sinks.urllib.request, "urlopen", refuse)
    with pytest.raises(sinks.LoadError, match="stations chunk 7: 409 duplicate key"):
        transport.send("stations", 7, ["{}"])


@pytest.mark.parametrize("marked", [False, True])
def test_long_delimited_tables_are_written_in_several_files(spark, tmp_path, monkeypatch, marked):
    from trackline.plans.stages import infer_delimited_schema, profile_delimited_sources
    from trackline.sources import files

    monkeypatch.setattr(files, "CSV_FILE_RECORDS", 100)
    df = spark.range(0, 950, 1, 1).selectExpr("id", "concat('a\n;', id) AS text")
    path = str(tmp_path / "t")
    (files.write_export_csv if marked else files.write_csv)(df, path, sep=";")
    assert len(glob.glob(f"{path}/*.csv")) == 10
    records, rejected = files.scan_export(spark, path, df.schema)
    assert sorted(map(tuple, records.collect())) == [(i, f"a\n;{i}") for i in range(950)] and rejected.isEmpty()
    types = infer_delimited_schema(spark, {"t": (path, ";")}).collect()
    assert [(r["column_name"], r["inferred_type"]) for r in types] == [("id", "bigint"), ("text", "string")]
    profile = profile_delimited_sources(spark, {"t": (path, ";")}, str(tmp_path / "landed")).collect()
    assert {r["row_count"] for r in profile} == {950}
