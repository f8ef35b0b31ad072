"""Column expressions, fixed-width parsing, CSV round trips and file reports, on small
hand-made rows (including malformed ones)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationlab.functions import haversine_km, int_value, obs_date, round_half_up_ratio
from stationlab.sources import fixed_width, sinks
from stationlab.sources.files import file_block_report, file_catalog, list_files


def test_obs_date_types_only_real_calendar_days(spark):
    cases = [
        ("20200230", None),
        ("20190230", None),
        ("17630101", dt.date(1763, 1, 1)),
        ("20201231", dt.date(2020, 12, 31)),
        ("20200229", dt.date(2020, 2, 29)),
        ("20191301", None),
        ("1999-07-04", None),
        ("2020022", None),
        (" 2020022", None),
        ("00000101", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "d string")
    got = [r[0] for r in df.select(obs_date("d")).collect()]
    assert got == [want for _, want in cases]


def test_obs_date_of_every_day_and_of_near_misses(spark):
    days = [dt.date(y, 1, 1) + dt.timedelta(n) for y in (1, 999, 1000, 1582, 1900, 2000, 2023, 9999) for n in range(365)]
    cases = [(f"{d.year:04}{d.month:02}{d.day:02}", d) for d in days]
    cases += [(text, None) for text in (
        "+2020101", "-2020101", "2020101 ", "2020101.", "20200001", "20200100", "20200132", "20200431", "19000229",
        "120200101", "2020010", "", "\u0661" * 4, "\u0661" * 8,
    )]
    df = spark.createDataFrame(cases, "d string, want date")
    assert df.where(~obs_date("d").eqNullSafe(F.col("want"))).collect() == []


def test_int_value_accepts_only_optional_minus_and_digits(spark):
    cases = [("70.0", None), (" 12", None), ("12 ", None), ("+5", None), ("-9999", -9999),
             ("9999", 9999), ("0", 0), ("-0", 0), ("007", 7), (None, None), ("", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "v string")
    got = [r[0] for r in df.select(int_value("v")).collect()]
    assert got == [want for _, want in cases]


def test_round_half_up_ratio_is_exact_on_halves(spark):
    df = spark.createDataFrame(
        [(1005, 1000), (-1005, 1000), (1, 3), (2, 3), (5, 0), (None, 0), (1, 8)], "s long, n long"
    )
    got = [r[0] for r in df.select(round_half_up_ratio(F.col("s"), F.col("n"))).collect()]
    assert got == [1.01, -1.01, 0.33, 0.67, None, None, 0.13]


@pytest.mark.parametrize(
    "lon1,lat1,lon2,lat2,km",
    [
        (0, 0, 1, 0, 111.19),
        (179.5, 0, -179.5, 0, 111.19),
        (0, 0, 0, 90, 10007.54),
        (0, 0, 180, 0, 20015.09),
        (-61.7833, 17.1333, -61.7833, 17.1333, 0.0),
    ],
)
def test_haversine_known_distances(spark, lon1, lat1, lon2, lat2, km):
    row = spark.range(1).select(
        F.round(haversine_km(F.lit(lon1), F.lit(lat1), F.lit(lon2), F.lit(lat2)), 2)
    ).first()
    assert row[0] == pytest.approx(km, abs=0.01)


def test_haversine_null_in_null_out(spark):
    df = spark.createDataFrame([(None, 0.0, 1.0, 1.0)], "a double, b double, c double, d double")
    assert df.select(haversine_km("a", "b", "c", "d")).first()[0] is None


def test_fixed_width_short_line_gives_blank_text_and_null_numbers(spark):
    # Made-up station lines: one full, one ending after the name, one with blank numbers.
    lines = spark.createDataFrame(
        [
            ("ACW00011647  17.1333  -61.7833   19.2    ST JOHNS                       GSN HCN 12345",),
            ("ACW00011648  17.1333  -61.7833   19.2    ST JOHNS",),
            ("ACW00011649                              ST JOHNS",),
        ],
        "line string",
    )
    rows = fixed_width.parse_stations(lines).orderBy("station_id").collect()
    assert rows[0].latitude == 17.1333 and rows[0].longitude == -61.7833
    assert (rows[0].gsn_flag, rows[0].hcn_crn_flag, rows[0].wmo_id) == ("GSN", "HCN", "12345")
    assert (rows[1].gsn_flag, rows[1].hcn_crn_flag, rows[1].wmo_id, rows[1].state_code) == ("", "", "", "")
    assert rows[2].latitude is None and rows[2].elevation is None
    assert rows[2].station_name == "ST JOHNS"


def test_country_lines_trim_and_keep_inner_spaces(spark):
    lines = spark.createDataFrame(
        [("US United States   ",), ("AQ Some Islands [United States]",), ("X",)], "line string"
    )
    got = {tuple(r) for r in fixed_width.parse_countries(lines).collect()}
    assert got == {("US", "United States"), ("AQ", "Some Islands [United States]"), ("X", "")}


def test_csv_round_trip_keeps_blank_and_null_apart(spark, tmp_path):
    df = spark.createDataFrame([("a", ""), ("b", None)], "k string, flag string")
    path = str(tmp_path / "out")
    sinks.write_csv_gzip(df, path)
    back = {tuple(r) for r in sinks.read_csv(spark, path, df.schema, header=True).collect()}
    assert back == {("a", ""), ("b", None)}


def test_single_csv_writes_one_ordered_file(spark, tmp_path):
    df = spark.range(0, 500).select(((F.col("id") * 7919) % 500).alias("v"))
    path = tmp_path / "one"
    sinks.write_single_csv(df, str(path), order_by=["v"], header=False)
    parts = [p for p in path.iterdir() if p.name.startswith("part-")]
    assert len(parts) == 1
    values = [int(x) for x in parts[0].read_text().split()]
    assert values == sorted(values) and len(values) == 500


def test_block_report_counts_blocks_and_mean_size(spark):
    files = spark.createDataFrame(
        [("archive/daily/2010.csv.gz", 232080599), ("archive/daily/_SUCCESS", 0),
         ("archive/daily/2020.csv.gz", 31626590)],
        "path string, bytes long",
    )
    got = {r.file_name: (r.blocks, r.avg_block_bytes) for r in file_block_report(files).collect()}
    assert got == {"2010.csv.gz": (2, 116040299), "_SUCCESS": (0, None), "2020.csv.gz": (1, 31626590)}


def test_catalog_of_real_files(spark, tmp_path):
    root = tmp_path / "archive"
    (root / "daily").mkdir(parents=True)
    (root / "daily" / "1999.csv.gz").write_bytes(b"x" * 10)
    (root / "daily" / "2021.csv.gz.tmp").write_bytes(b"")
    (root / "stations").write_bytes(b"abc")
    listing = list_files(spark, str(root)).select(
        F.regexp_extract("path", r"(archive/.*)$", 1).alias("path"), "bytes"
    )
    got = {(r.dataset, r.file_name, r.year, r.bytes) for r in file_catalog(listing).collect()}
    # Spark's file listing skips the zero-byte file.
    assert got == {("daily", "1999.csv.gz", 1999, 10), ("stations", "stations", None, 3)}


def test_catalog_of_a_listing_table_keeps_empty_files(spark):
    listing = spark.createDataFrame(
        [("archive/daily/1999.csv.gz", 10), ("archive/daily/2021.csv.gz.tmp", 0),
         ("archive/daily/_SUCCESS", 0), ("archive/stations", 3), ("archive/daily/199.csv.gz", 1)],
        "path string, bytes long",
    )
    got = {(r.dataset, r.file_name, r.year, r.bytes) for r in file_catalog(listing).collect()}
    assert got == {
        ("daily", "1999.csv.gz", 1999, 10),
        ("daily", "2021.csv.gz.tmp", None, 0),
        ("daily", "_SUCCESS", None, 0),
        ("stations", "stations", None, 3),
        ("daily", "199.csv.gz", None, 1),
    }
