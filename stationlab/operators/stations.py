"""The station dimension: lookups, the inventory profile and station census counts.

Station metadata is small next to observations (one row per station), but it still
grows with the archive, so nothing here is broadcast except the fixed lookup files
(one line per country or state). Inventory is profiled in a single aggregation: the
year span, element counts, core/other split and temperature-only flag all come from
one ``groupBy`` instead of one pass per question.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlab.functions import country_code
from stationlab.schemas import CORE_ELEMENTS, TEMPERATURE_ELEMENTS


def unique_lookup(lookup: DataFrame, key: str, value: str) -> DataFrame:
    """A code lookup with one row per code (the smallest name if a code repeats), so
    a join against it never multiplies rows."""
    return lookup.groupBy(key).agg(F.min(value).alias(value))


def with_country_code(df: DataFrame, id_col: str = "station_id") -> DataFrame:
    return df.withColumn("country_code", country_code(id_col))


def join_countries(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Adds ``country_name`` by ``country_code``, keeping rows without a match.

    The countries file has one line per country, a fixed, tiny table: broadcast."""
    lookup = unique_lookup(countries, "country_code", "country_name")
    return df.join(F.broadcast(lookup), "country_code", "left")


def join_states(df: DataFrame, states: DataFrame) -> DataFrame:
    """Adds ``state_name`` to US stations by ``state_code``. The states file shares its
    code space with Canadian provinces, so other countries never get a state name."""
    lookup = unique_lookup(states, "state_code", "state_name").withColumnRenamed(
        "state_code", "_state_code"
    )
    joined = df.join(
        F.broadcast(lookup),
        (F.col("country_code") == "US") & (F.col("state_code") == F.col("_state_code")),
        "left",
    )
    return joined.drop("_state_code")


def _is_core(element: Column, core: Sequence[str]) -> Column:
    return element.isin(list(core))


def inventory_profile(
    inventory: DataFrame,
    core: Sequence[str] = CORE_ELEMENTS,
    temperature: Sequence[str] = TEMPERATURE_ELEMENTS,
) -> DataFrame:
    """Per inventory station: year span, distinct element counts, core/other split and
    whether every element is a temperature element. Repeated rows count once."""
    element = F.col("element")
    return inventory.groupBy("station_id").agg(
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        F.count_distinct(element).alias("element_count"),
        F.count_distinct(F.when(_is_core(element, core), element)).alias("core_count"),
        F.count_distinct(F.when(~_is_core(element, core), element)).alias("other_count"),
        F.bool_and(element.isin(list(temperature))).alias("only_temp"),
    )


def station_active_span(inventory: DataFrame) -> DataFrame:
    return inventory.groupBy("station_id").agg(
        F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year")
    )


def station_element_count(inventory: DataFrame) -> DataFrame:
    return (
        inventory.groupBy("station_id")
        .agg(F.count_distinct("element").alias("element_count"))
        .orderBy(F.desc("element_count"), "station_id")
    )


def station_core_other_counts(inventory: DataFrame, core: Sequence[str] = CORE_ELEMENTS) -> DataFrame:
    profile = inventory_profile(inventory, core)
    return profile.select("station_id", "core_count", "other_count")


def stations_all_core(inventory: DataFrame, core: Sequence[str] = CORE_ELEMENTS) -> DataFrame:
    """Stations whose inventory covers every core element."""
    return (
        inventory.where(F.col("element").isin(list(core)))
        .groupBy("station_id")
        .agg(F.count_distinct("element").alias("core_count"))
        .where(F.col("core_count") == len(set(core)))
    )


def stations_only_temperature(
    inventory: DataFrame, elements: Sequence[str] = TEMPERATURE_ELEMENTS
) -> DataFrame:
    """Stations whose every inventory row is one of ``elements``."""
    return (
        inventory.groupBy("station_id")
        .agg(F.bool_and(F.col("element").isin(list(elements))).alias("ok"))
        .where("ok")
        .select("station_id")
    )


def station_element_sets(inventory: DataFrame) -> DataFrame:
    """The sorted set of element codes per station. A station measures at most a few
    dozen elements, so the set is bounded."""
    return inventory.groupBy("station_id").agg(
        F.sort_array(F.collect_set("element")).alias("elements")
    )


ENRICHED_COLUMNS = (
    "station_id",
    "country_code",
    "country_name",
    "latitude",
    "longitude",
    "elevation",
    "state_code",
    "state_name",
    "station_name",
    "gsn_flag",
    "hcn_crn_flag",
    "wmo_id",
    "first_year",
    "last_year",
    "element_count",
    "core_count",
    "other_count",
    "five_core",
    "only_temp",
)


def enrich_stations(
    stations: DataFrame,
    countries: DataFrame,
    states: DataFrame,
    inventory: DataFrame,
    core: Sequence[str] = CORE_ELEMENTS,
) -> DataFrame:
    """The station dimension: one row per station with country and state names and the
    inventory profile (NULL profile for a station without inventory).

    ``five_core`` is 'Yes' when all core elements are measured and ``only_temp`` 'Yes'
    when the station has inventory and every element is TMAX or TMIN; both 'No'
    otherwise. The profile is joined by ``station_id`` with a shuffle join: both sides
    grow with the number of stations and AQE may still pick a broadcast at run time.
    """
    profile = inventory_profile(inventory, core)
    dim = join_states(join_countries(with_country_code(stations), countries), states)
    dim = dim.join(profile, "station_id", "left")
    return dim.select(
        *[c for c in ENRICHED_COLUMNS if c not in ("five_core", "only_temp")],
        F.when(F.col("core_count") == len(set(core)), "Yes").otherwise("No").alias("five_core"),
        F.when(F.coalesce(F.col("only_temp"), F.lit(False)), "Yes").otherwise("No").alias(
            "only_temp"
        ),
    )


def station_activity_counts(enriched: DataFrame, year: int = 2020, cutoff: int = 2000) -> DataFrame:
    """All stations, those active in ``year`` and those last active by ``cutoff``."""
    return enriched.agg(
        F.count_distinct("station_id").alias("total"),
        F.count_if(F.lit(year).between(F.col("first_year"), F.col("last_year"))).alias("active"),
        F.count_if(F.col("last_year") <= cutoff).alias("closed"),
    )


def hemisphere_counts(stations: DataFrame) -> DataFrame:
    lat = F.col("latitude")
    return stations.agg(
        F.count_if(lat > 0).alias("north"),
        F.count_if(lat < 0).alias("south"),
        F.count_if(lat == 0).alias("equator"),
    )


def network_counts(stations: DataFrame) -> DataFrame:
    """Distinct stations per network flag and in two networks at once."""
    sid = F.col("station_id")
    return stations.agg(
        F.count_distinct(F.when(F.col("gsn_flag") == "GSN", sid)).alias("gsn"),
        F.count_distinct(F.when(F.col("hcn_crn_flag") == "HCN", sid)).alias("hcn"),
        F.count_distinct(F.when(F.col("hcn_crn_flag") == "CRN", sid)).alias("crn"),
        F.count_distinct(
            F.when((F.col("gsn_flag") != "") & (F.col("hcn_crn_flag") != ""), sid)
        ).alias("two_networks"),
    )


def territory_counts(
    named_stations: DataFrame, name: str = "United States", code: str = "US"
) -> DataFrame:
    """Stations of a country with its territories, and of the territories alone.

    Territories are countries whose name contains ``name`` under another code."""
    in_name = F.coalesce(F.col("country_name").contains(name), F.lit(False))
    is_code = F.col("country_code") == code
    return named_stations.agg(
        F.count_if(in_name | is_code).alias("total"),
        F.count_if(in_name & ~is_code).alias("territories"),
    )


def stations_per_country(stations: DataFrame, countries: DataFrame) -> DataFrame:
    """Stations per country code with the country name; aggregate, then name."""
    counts = (
        with_country_code(stations).groupBy("country_code").agg(F.count(F.lit(1)).alias("n"))
    )
    return join_countries(counts, countries).select("country_code", "n", "country_name")


def stations_per_state(stations: DataFrame, states: DataFrame) -> DataFrame:
    """US stations per state code with the state name."""
    counts = (
        stations.where(F.col("station_id").startswith("US") & (F.col("state_code") != ""))
        .groupBy("state_code")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    lookup = unique_lookup(states, "state_code", "state_name")
    return counts.join(F.broadcast(lookup), "state_code", "left").select(
        "state_code", "n", "state_name"
    )


def top_by(df: DataFrame, k: int, order: Sequence[Column | str], columns: Sequence[str]) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank`` column.

    ``orderBy().limit()`` plans as a take-ordered (per-partition top-k, then a merge of
    k rows per partition), so no full sort or single-partition shuffle happens; the
    rank is numbered over those k rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *columns)


def country_station_profile(enriched: DataFrame, year: int = 2020, cutoff: int = 2000) -> DataFrame:
    """Per country: stations, inventory coverage, activity, networks and hemisphere."""
    return enriched.groupBy("country_code").agg(
        F.min("country_name").alias("country_name"),
        F.count(F.lit(1)).alias("stations"),
        F.count_if(F.col("first_year").isNotNull()).alias("with_inventory"),
        F.count_if(F.lit(year).between(F.col("first_year"), F.col("last_year"))).alias(
            "active_2020"
        ),
        F.count_if(F.col("last_year") <= cutoff).alias("closed_by_2000"),
        F.count_if(F.col("five_core") == "Yes").alias("all_core"),
        F.count_if(F.col("only_temp") == "Yes").alias("only_temp"),
        F.count_if(F.col("gsn_flag") == "GSN").alias("gsn"),
        F.count_if(F.col("hcn_crn_flag") != "").alias("hcn_or_crn"),
        F.count_if(F.col("latitude") < 0).alias("south"),
    )


def unknown_lookup_codes(stations: DataFrame, countries: DataFrame, states: DataFrame) -> DataFrame:
    """Stations whose country code, or (for US stations) state code, is not in the
    lookup files. Semi/anti joins against the broadcast lookups keep it one pass."""
    c_codes = unique_lookup(countries, "country_code", "country_name").select(
        F.col("country_code").alias("_c"), F.lit(True).alias("_c_known")
    )
    s_codes = unique_lookup(states, "state_code", "state_name").select(
        F.col("state_code").alias("_s"), F.lit(True).alias("_s_known")
    )
    marked = (
        with_country_code(stations)
        .join(F.broadcast(c_codes), F.col("country_code") == F.col("_c"), "left")
        .join(F.broadcast(s_codes), F.col("state_code") == F.col("_s"), "left")
    )
    problem = F.when(F.col("_c_known").isNull(), "country").when(
        F.col("station_id").startswith("US")
        & (F.col("state_code") != "")
        & F.col("_s_known").isNull(),
        "state",
    )
    return marked.select("station_id", problem.alias("problem")).where(F.col("problem").isNotNull())


def inventory_coordinate_mismatch(
    inventory: DataFrame, stations: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Distinct inventory rows whose coordinates differ from the station list's by more
    than ``tolerance`` degrees, or whose station has no coordinate."""
    inv = inventory.select("station_id", "element", "latitude", "longitude").distinct()
    st = stations.select(
        "station_id", F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lon")
    )
    j = inv.join(st, "station_id", "inner")
    d_lat = F.col("latitude") - F.col("s_lat")
    d_lon = F.col("longitude") - F.col("s_lon")
    bad = (
        F.col("s_lat").isNull()
        | F.col("s_lon").isNull()
        | (F.abs(d_lat) > tolerance)
        | (F.abs(d_lon) > tolerance)
    )
    return j.where(bad).select("station_id", "element", d_lat.alias("d_lat"), d_lon.alias("d_lon"))
