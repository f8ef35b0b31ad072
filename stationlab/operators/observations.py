"""Observation rows: typing, the current daily value per key, and row counts.

Everything here is a narrow projection or a hash aggregate with map-side partial
aggregation, so a station holding a large share of all rows is absorbed by the
partial aggregates instead of landing in one reducer.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlab.functions import country_code, int_value, obs_date, obs_year
from stationlab.schemas import CORE_ELEMENTS

KEY = ("station_id", "obs_date", "element")


def filter_core_elements(raw: DataFrame, elements: Sequence[str] = CORE_ELEMENTS) -> DataFrame:
    """Rows of the core elements only; an ``IN`` list the Parquet scan evaluates."""
    return raw.where(F.col("element").isin(list(elements)))


def with_element_indicators(df: DataFrame, elements: Sequence[str] = ("TMIN", "TMAX")) -> DataFrame:
    """Adds a 0/1 column per element (named after it) marking the rows of that element."""
    return df.withColumns(
        {e: F.when(F.col("element") == e, F.lit(1)).otherwise(F.lit(0)) for e in elements}
    )


def typed_observations(raw: DataFrame) -> DataFrame:
    """Every raw row with a typed date and value; nothing dropped or deduplicated.

    ``obs_date`` becomes a date (NULL unless a valid ``yyyyMMdd`` day) and ``value`` an
    integer (NULL unless optional minus and digits). The other columns pass unchanged.
    """
    return raw.select(
        "station_id",
        obs_date("obs_date").alias("obs_date"),
        "element",
        int_value("value").alias("value"),
        "m_flag",
        "q_flag",
        "s_flag",
        "obs_time",
        "source_file",
        "loaded_at",
    )


def daily_values(raw: DataFrame, elements: Sequence[str] | None = None) -> DataFrame:
    """The current value per station, valid date and element: the latest delivery wins.

    Among rows of one key the latest ``loaded_at`` wins; ties go to the greater value,
    a NULL value losing. The winner is ``max`` over a struct ordered that way, which
    Spark aggregates partially on the map side, so repeated deliveries of hot keys
    collapse before the shuffle. The choice is a total order on rows, so merging
    deliveries in any order, in batches, or twice gives the same table.
    """
    rows = raw
    if elements is not None:
        rows = rows.where(F.col("element").isin(list(elements)))
    typed = rows.select(
        "station_id",
        obs_date("obs_date").alias("obs_date"),
        "element",
        F.struct(
            F.col("loaded_at"),
            int_value("value").alias("value"),
            F.col("m_flag"),
            F.col("q_flag"),
            F.col("s_flag"),
            F.col("obs_time"),
        ).alias("delivery"),
    ).where(F.col("obs_date").isNotNull())
    latest = typed.groupBy(*KEY).agg(F.max("delivery").alias("delivery"))
    return latest.select(
        *KEY,
        "delivery.value",
        "delivery.m_flag",
        "delivery.q_flag",
        "delivery.s_flag",
        "delivery.obs_time",
        "delivery.loaded_at",
    )


def observation_counts_by_year(raw: DataFrame) -> DataFrame:
    """Rows per valid-date year plus a total over all rows, in one aggregation.

    ``rollup`` yields the per-year groups and the grand total from a single scan; the
    group of rows without a valid date is kept only inside the total.
    """
    counted = raw.select(obs_year("obs_date").alias("year")).rollup("year").agg(
        F.count(F.lit(1)).alias("n"), F.grouping("year").alias("g")
    )
    return counted.where(F.col("year").isNotNull() | (F.col("g") == 1)).select(
        F.when(F.col("g") == 1, F.lit(None)).otherwise(F.col("year")).cast("int").alias("year"),
        (F.col("g") == 1).alias("is_total"),
        "n",
    )


def yearly_file_name(year: int) -> str:
    return f"daily/{year}.csv.gz"


def observation_counts_by_file(
    spark: SparkSession, raw: DataFrame, years: Iterable[int]
) -> DataFrame:
    """Rows delivered in the yearly files of the chosen years, per file and together.

    Rows are chosen by the file they came in (``source_file``), so a late row counts in
    its delivering file. The file filter is an ``IN`` list on a plain column, which the
    Parquet scan evaluates against row-group statistics. Chosen years without rows get 0.
    """
    years = sorted(set(int(y) for y in years))
    files = [yearly_file_name(y) for y in years]
    counts = (
        raw.where(F.col("source_file").isin(files))
        .select(F.regexp_extract("source_file", r"([0-9]{4})\.csv\.gz$", 1).cast("int").alias("file_year"))
        .groupBy("file_year")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    chosen = spark.createDataFrame([(y,) for y in years], "file_year int")
    per_year = chosen.join(F.broadcast(counts), "file_year", "left").select(
        "file_year", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )
    total = per_year.agg(F.sum("n").cast("long").alias("n")).select(
        F.lit(None).cast("int").alias("file_year"), "n"
    )
    return per_year.unionByName(total)


def core_element_counts(raw: DataFrame, elements: Sequence[str] = CORE_ELEMENTS) -> DataFrame:
    """Rows with a valid date per core element, most first."""
    return (
        filter_core_elements(raw, elements)
        .where(obs_date("obs_date").isNotNull())
        .groupBy("element")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "element")
    )


def busiest_stations(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stations with the most rows and their share of all rows.

    The total is the sum of the per-station counts, a scalar subquery over the same
    aggregate, so the scan is not repeated for it.
    """
    per_station = raw.groupBy("station_id").agg(F.count(F.lit(1)).alias("n"))
    total = per_station.agg(F.sum("n")).scalar()
    ranked = per_station.orderBy(F.desc("n"), "station_id").limit(k)
    w = Window.orderBy(F.desc("n"), "station_id")
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "station_id",
        "n",
        (F.col("n") / total).alias("share"),
    )


def quality_flag_summary(raw: DataFrame) -> DataFrame:
    """Rows per element and quality flag, and the flag's share of the element's rows.

    The share's denominator is a window over the already aggregated (element, flag)
    rows, a handful per element, not over observations.
    """
    counts = raw.groupBy("element", "q_flag").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("element")
    return counts.select("element", "q_flag", "n", (F.col("n") / F.sum("n").over(w)).alias("share"))


def station_day_presence(raw: DataFrame, elements: Sequence[str] = CORE_ELEMENTS) -> DataFrame:
    """TMIN and TMAX row counts for every station-day with a core-element row."""
    marked = with_element_indicators(filter_core_elements(raw, elements))
    return (
        marked.select("station_id", obs_date("obs_date").alias("obs_date"), "TMIN", "TMAX")
        .where(F.col("obs_date").isNotNull())
        .groupBy("station_id", "obs_date")
        .agg(F.sum("TMIN").alias("n_tmin"), F.sum("TMAX").alias("n_tmax"))
    )


def unpaired_days(raw: DataFrame, has: str = "TMIN", lacks: str = "TMAX") -> DataFrame:
    """Station-days with exactly one ``has`` row and no ``lacks`` row.

    Only the two elements can decide the answer, so only they are shuffled; a day
    without a ``has`` row can never qualify.
    """
    return (
        raw.where(F.col("element").isin(has, lacks))
        .select("station_id", obs_date("obs_date").alias("obs_date"), "element")
        .where(F.col("obs_date").isNotNull())
        .groupBy("station_id", "obs_date")
        .agg(
            F.count_if(F.col("element") == has).alias("n_has"),
            F.count_if(F.col("element") == lacks).alias("n_lacks"),
        )
        .where((F.col("n_has") == 1) & (F.col("n_lacks") == 0))
        .select("station_id", "obs_date")
    )


def unpaired_summary(unpaired: DataFrame) -> DataFrame:
    """How many unpaired days, and from how many stations."""
    return unpaired.agg(
        F.count(F.lit(1)).alias("days"), F.count_distinct("station_id").alias("stations")
    )


def stations_per_country_year(raw: DataFrame) -> DataFrame:
    """Exact distinct reporting stations and rows per country and valid-date year."""
    rows = raw.select(
        country_code("station_id").alias("country_code"),
        obs_year("obs_date").alias("year"),
        "station_id",
    ).where(F.col("year").isNotNull())
    # Two-phase distinct count: per (country, year, station) first, which also
    # collapses a hot station's rows map-side before the second shuffle.
    per_station = rows.groupBy("country_code", "year", "station_id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return per_station.groupBy("country_code", "year").agg(
        F.count(F.lit(1)).alias("stations"), F.sum("rows").cast("long").alias("rows")
    )


def distinct_station_count(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Distinct station IDs in observations, in the station list, and in both."""
    seen = raw.select("station_id").distinct()
    listed = stations.select("station_id").where(F.col("station_id").isNotNull()).distinct()
    both = seen.join(listed, "station_id", "left_semi")
    return (
        seen.agg(F.count(F.lit(1)).alias("in_observations"))
        .select(
            "in_observations",
            F.lit(listed.agg(F.count(F.lit(1))).scalar()).alias("in_stations"),
            F.lit(both.agg(F.count(F.lit(1))).scalar()).alias("in_both"),
        )
        .select(
            F.col("in_observations").cast("long"),
            F.col("in_stations").cast("long"),
            F.col("in_both").cast("long"),
        )
    )


def element_coverage_by_decade(raw: DataFrame, elements: Sequence[str] = CORE_ELEMENTS) -> DataFrame:
    """Per country, decade and core element: distinct stations with a valid-dated row of
    the element, and the rows behind them.

    Distinct stations are counted in two phases, per station first, so a station with a
    large share of the rows is collapsed map-side before the second, small shuffle.
    """
    rows = filter_core_elements(raw, elements).select(
        country_code("station_id").alias("country_code"),
        (F.floor(obs_year("obs_date") / 10) * 10).cast("int").alias("decade"),
        "element",
        "station_id",
    ).where(F.col("decade").isNotNull())
    per_station = rows.groupBy("country_code", "decade", "element", "station_id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return per_station.groupBy("country_code", "decade", "element").agg(
        F.count(F.lit(1)).alias("stations"), F.sum("rows").cast("long").alias("rows")
    )


def source_flag_mix(raw: DataFrame) -> DataFrame:
    """Per country and decade of valid-dated rows: rows per source flag (NULL its own
    group) and the flag's share of the country-decade. The share's denominator is a
    window over the already aggregated rows, a few per country-decade."""
    counts = (
        raw.select(
            country_code("station_id").alias("country_code"),
            (F.floor(obs_year("obs_date") / 10) * 10).cast("int").alias("decade"),
            "s_flag",
        )
        .where(F.col("decade").isNotNull())
        .groupBy("country_code", "decade", "s_flag")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("country_code", "decade")
    return counts.select(
        "country_code", "decade", "s_flag", "n", (F.col("n") / F.sum("n").over(w)).alias("share")
    )
