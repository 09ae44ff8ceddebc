"""Jobs that link airports to weather stations, and reports over the link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.files import local_file_name, observation_url
from ..operators import spatial, stations
from ..settings import LINK_BAND_RAD, OBSERVATION_BASE_URL
from ..sources import tables as src
from ..schemas import LINKS
from ..sources.store import Store, checkpointed
from .common import compute_links, open_store, station_table, stored_links


def airport_points(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct reported airport positions: the input of station linking."""
    return spatial.airport_points(src.strike_reports(spark, tables))


def link_airports_nearest_station(spark: SparkSession, tables: str, store: Store | None = None) -> DataFrame:
    """Link every airport id to its nearest active station and store the link table.

    The table is written as a full replacement, so running the job twice never duplicates links.
    """
    store = open_store(spark, store, "links")
    return stored_links(spark, tables, store)


def link_airports_banded(spark: SparkSession, tables: str, store: Store | None = None,
                         band_rad: float = LINK_BAND_RAD) -> DataFrame:
    """Link every airport id to its nearest station within ``band_rad`` radians of latitude."""
    store = open_store(spark, store, "links-banded")
    return stored_links(spark, tables, store, table="links_banded", band_rad=band_rad)


def nearest_station_miles(spark: SparkSession, tables: str) -> DataFrame:
    """Link every airport id with the distance formula fed degrees (approximate miles)."""
    return compute_links(spark, tables, metric="miles")


def approx_nearest_station(spark: SparkSession, tables: str, tolerance: float = 0.05) -> DataFrame:
    """Link every airport id to a station at most ``1 + tolerance`` times the nearest distance.

    The grid search settles a position as soon as its best candidate is within that factor of
    the distance beyond its block, so fewer positions need the coarser levels.
    """
    points = spatial.airport_points(src.strike_reports(spark, tables))
    links = spatial.link_airports(points, station_table(spark, tables), accept_factor=1.0 + tolerance)
    return links.select("airport_id", "meteostation_id", "distance")


def link_new_airports(spark: SparkSession, tables: str, store: Store | None = None) -> DataFrame:
    """Link the airport ids of the newer export that have no link yet; stored links stay as they are.

    Starting from the stored link table (computed over the reports when the store has none), new
    ids are linked over their positions in both exports and appended. Running it again finds
    every id linked and appends nothing.
    """
    store = open_store(spark, store, "link-new-airports")
    if store.read(spark, "links", LINKS).isEmpty():
        stored_links(spark, tables, store)
    add_links_for_new_airports(spark, tables, store)
    return store.read(spark, "links", LINKS)


def add_links_for_new_airports(spark: SparkSession, tables: str, store: Store) -> None:
    """Append links for airport ids of the newer export that the stored link table lacks."""
    stored = store.read(spark, "links", LINKS)
    reports, updates = src.strike_reports(spark, tables), src.strike_updates(spark, tables)
    update_points = spatial.airport_points(updates)
    new_ids = (update_points.select("AIRPORT_ID").distinct()
               .join(stored.select(F.col("airport_id").alias("AIRPORT_ID")), "AIRPORT_ID", "left_anti"))
    points = (spatial.airport_points(reports).unionByName(update_points).distinct()
              .join(new_ids, "AIRPORT_ID", "left_semi"))
    fresh = checkpointed(spatial.link_airports(points, station_table(spark, tables)))
    if not fresh.isEmpty():
        store.append(fresh, "links")


def station_link_changes(spark: SparkSession, tables: str, store: Store | None = None) -> DataFrame:
    """Bring the link table in line with a later station catalogue and show what changed for every airport id.

    The stored links become those of the later catalogue.
    """
    store = open_store(spark, store, "link-changes")
    points = spatial.airport_points(src.strike_reports(spark, tables))
    later = stations.station_catalogue(src.read_table(spark, tables, "isd_history_later"))
    old = stored_links(spark, tables, store)
    new = store.replace(spatial.refresh_links(old, points, station_table(spark, tables), later), "links")
    one, two = ([F.col(c).alias(f"{version}_{c}") for c in ("meteostation_id", "distance", "rn")] for version in ("old", "new"))
    both = old.select("airport_id", *one).join(new.select("airport_id", *two), "airport_id", "full_outer")
    same = F.col("old_meteostation_id").eqNullSafe(F.col("new_meteostation_id")) & F.col("old_rn").eqNullSafe(F.col("new_rn"))
    return both.select("airport_id", "old_meteostation_id", "new_meteostation_id", "old_distance", "new_distance", (~same).alias("station_changed"))


def list_linked_stations(spark: SparkSession, tables: str, links: DataFrame | None = None) -> DataFrame:
    """Distinct non-null station ids of the link table: the stations whose files are needed."""
    links = links if links is not None else compute_links(spark, tables)
    return links.select("meteostation_id").filter(F.col("meteostation_id").isNotNull()).distinct()


def observation_download_manifest(spark: SparkSession, tables: str, years: tuple[int, ...] = (2018,),
                                  base_url: str = OBSERVATION_BASE_URL,
                                  store: Store | None = None) -> DataFrame:
    """One address per (linked station, year), also written as a text file, one per line."""
    store = open_store(spark, store, "manifest")
    linked = list_linked_stations(spark, tables)
    year_rows = F.explode(F.array(*[F.lit(int(y)) for y in years])) if years else F.explode(F.array().cast("array<int>"))
    manifest = (linked.select("meteostation_id", year_rows.alias("year"))
                .withColumn("url", observation_url(base_url, "year", "meteostation_id")))
    manifest.select("url").write.mode("overwrite").text(store.path("manifest_urls"))
    return manifest


def manifest_local_file_names(spark: SparkSession, tables: str, years: tuple[int, ...] = (2018,),
                              base_url: str = OBSERVATION_BASE_URL) -> DataFrame:
    """Each manifest address with the local name it is saved under (``<year>-<file>``)."""
    manifest = observation_download_manifest(spark, tables, years, base_url)
    return manifest.select("url", local_file_name("url").alias("local_name"))


def link_distance_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Link counts and distance statistics of the plain and banded links, and how many ids differ.

    ``changed`` counts airport ids whose station differs between the two methods or that one
    method lacks; it is one number, computed by a full outer join on airport id.
    """
    plain = checkpointed(compute_links(spark, tables).select("airport_id", "meteostation_id", "distance"))
    banded = checkpointed(compute_links(spark, tables, band_rad=LINK_BAND_RAD)
                          .select("airport_id", "meteostation_id", "distance"))
    pres = (plain.select("airport_id", F.lit(True).alias("in_p"), F.col("meteostation_id").alias("p"))
            .join(banded.select("airport_id", F.lit(True).alias("in_b"), F.col("meteostation_id").alias("b")),
                  "airport_id", "full_outer"))
    changed = pres.agg(F.count(F.when(
        F.col("in_p").isNull() | F.col("in_b").isNull() | ~F.col("p").eqNullSafe(F.col("b")), 1))).first()[0]

    def stats(df: DataFrame, method: str) -> DataFrame:
        return df.agg(F.lit(method).alias("method"), F.count(F.lit(1)).alias("links"),
                      F.min("distance").alias("min_distance"), F.avg("distance").alias("avg_distance"),
                      F.max("distance").alias("max_distance"),
                      F.lit(int(changed)).cast("bigint").alias("changed"))

    return stats(plain, "plain").unionByName(stats(banded, "banded"))


def approx_link_distance_quantiles(spark: SparkSession, tables: str,
                                   quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                                   accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of link distances (rank error about n / ``accuracy``)."""
    links = compute_links(spark, tables)
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = links.agg(F.percentile_approx("distance", qs, accuracy).alias("d"))
    idx = F.explode(F.sequence(F.lit(0), F.lit(len(quantiles) - 1))).alias("i")
    return (est.select(idx, "d")
            .select(F.get(qs, F.col("i")).alias("quantile"), F.get(F.col("d"), F.col("i")).alias("distance")))
