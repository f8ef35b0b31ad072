"""Reading the archive's own file formats: yearly gzip CSV files and a GeoJSON feature
collection, built by the tests from small rows."""

from __future__ import annotations

import gzip
import json

from pyspark.sql import functions as F

from stationlab.plans import archive, rainfall
from stationlab.sources import daily_csv, files, tables

# Made-up observation lines, including malformed dates and values.
LINES_2015 = [
    "NZ000936150,20150101,TMAX,305,,,S,",
    "NZ000936150,20150101,TMIN,121,,,S,0700",
    "NZ000936150,20150230,PRCP,0,,,S,",
    "NZ000936150,2015-01-02,PRCP,3,,,S,",
]
LINES_2016 = [
    "US000000001,20160101,SNWD,70.0,,,C,",
    "US000000001,20160102,TAVG,195,H,,S,",
    "US000000001,20160103,PRCP, 12,,X,S,",
]


def write_archive(root):
    daily = root / "daily"
    daily.mkdir(parents=True)
    for year, lines in ((2015, LINES_2015), (2016, LINES_2016)):
        with gzip.open(daily / f"{year}.csv.gz", "wt") as f:
            f.write("\n".join(lines) + "\n")


def test_read_all_and_chosen_years(spark, tmp_path):
    write_archive(tmp_path)
    everything = daily_csv.read_daily_csv(spark, str(tmp_path))
    assert everything.count() == 7
    assert everything.columns[-2:] == ["source_file", "loaded_at"]
    chosen = daily_csv.read_daily_csv(spark, str(tmp_path), [2016, 2017])
    assert {r.source_file for r in chosen.collect()} == {"daily/2016.csv.gz"}
    assert chosen.count() == 3
    assert daily_csv.read_daily_csv(spark, str(tmp_path), [2017]).count() == 0


def test_loaded_rows_are_typed_and_carry_the_year_of_their_file(spark, tmp_path):
    write_archive(tmp_path)
    rows = archive.load_yearly_files(spark, str(tmp_path), [2016]).collect()
    assert [(r.element, r.value, r.file_year) for r in rows] == [
        ("SNWD", None, 2016), ("TAVG", 195, 2016), ("PRCP", None, 2016)
    ]


def test_ingest_types_dirty_fields_to_null(spark, tmp_path):
    write_archive(tmp_path)
    out = str(tmp_path / "typed")
    typed = archive.ingest_daily_csv(spark, str(tmp_path), out)
    rows = {(r.element, r.source_file): r for r in typed.collect()}
    assert typed.count() == 7
    assert rows[("TMAX", "daily/2015.csv.gz")].value == 305
    assert rows[("TMIN", "daily/2015.csv.gz")].obs_time == "0700"
    assert rows[("SNWD", "daily/2016.csv.gz")].value is None
    assert rows[("PRCP", "daily/2016.csv.gz")].value is None
    bad_dates = [r for r in typed.collect() if r.element == "PRCP" and r.source_file.endswith("2015.csv.gz")]
    assert all(r.obs_date is None and r.year is None for r in bad_dates)
    again = archive.ingest_daily_csv(spark, str(tmp_path), out)
    assert again.count() == 7


def write_feature_collection(spark, data_dir, path):
    features = [
        {
            "type": "Feature",
            "id": r.feature_id,
            "properties": {"name": r.feature_name},
            "geometry": json.loads(r.geometry),
        }
        for r in tables.map_features(spark, data_dir).collect()
    ]
    path.write_text(json.dumps({"type": "FeatureCollection", "features": features}, indent=1))


def test_geojson_features_round_trip(spark, sf001, tmp_path):
    path = tmp_path / "world.geojson"
    write_feature_collection(spark, sf001, path)
    got = {r.feature_id: r for r in files.read_geojson_features(spark, str(path)).collect()}
    want = {r.feature_id: r for r in tables.map_features(spark, sf001).collect()}
    assert set(got) == set(want)
    kinds = set()
    for fid, r in want.items():
        assert got[fid].feature_name == r.feature_name
        assert json.loads(got[fid].geometry) == json.loads(r.geometry)
        kinds.add(json.loads(r.geometry)["type"])
    assert kinds <= {"Polygon", "MultiPolygon"}


def test_choropleth_from_geojson_matches_table(spark, sf001, tmp_path):
    path = tmp_path / "world.geojson"
    write_feature_collection(spark, sf001, path)
    from_file = {
        r.feature_id: r.prcp_mm
        for r in rainfall.rainfall_choropleth_from_geojson(spark, sf001, str(path)).collect()
    }
    from_table = {
        r.feature_id: r.prcp_mm for r in rainfall.rainfall_choropleth_table(spark, sf001).collect()
    }
    assert from_file == from_table
    assert any(v is not None for v in from_table.values())


def test_positional_csv_keeps_leading_columns(spark, tmp_path):
    path = tmp_path / "codes.csv"
    # Made-up lookup rows with an extra trailing column.
    path.write_text("Country,Alpha2,Alpha3,Extra\nNew Zealand,NZ,NZL,x\nThe Somewhere,,SMW,y\n")
    df = files.read_positional_csv(spark, str(path), ["country_name", "code2", "iso3"])
    assert df.columns == ["country_name", "code2", "iso3"]
    assert {tuple(r) for r in df.collect()} == {("New Zealand", "NZ", "NZL"), ("The Somewhere", None, "SMW")}
    assert df.where(F.col("code2").isNull()).count() == 1


def test_quarantine_and_valid_rows_make_up_the_input(spark, odd):
    quarantined, valid = archive.split_observations(spark, odd)
    total = tables.observations(spark, odd).count()
    assert quarantined.count() + valid.count() == total
    assert quarantined.where(F.col("reason").isNull()).count() == 0
    assert valid.where(F.col("obs_date").isNull()).count() == 0
