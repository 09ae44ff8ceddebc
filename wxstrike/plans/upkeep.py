"""Keeping the enriched table up to date: revised reports, and several sources of weather in order of priority."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..operators import incidents as inc
from ..operators import service, temporal
from ..operators.temporal import ENRICHED_COLUMNS, WORKLIST_COLUMNS
from ..schemas import ENRICHED, LINKS
from ..sources import tables as src
from ..sources.store import Store, checkpointed
from .common import open_store, stored_links, worklist
from .enrichment import enrich_incidents_with_weather
from .linking import add_links_for_new_airports

ENRICHED_FROM = StructType([*ENRICHED.fields, StructField("source", StringType())])


def refresh_enriched(current: DataFrame, observations: DataFrame, store: Store) -> DataFrame:
    """Bring the stored enriched table in line with the ``current`` worklist.

    Incidents whose station and time are as stored keep their weather ('kept'). Those stored with another station or
    time ('revised') or not at all ('added') are enriched; stored ones that are no longer on the worklist go.
    The table is replaced as a whole and returned with the ``change`` of every row.
    """
    spark = current.sparkSession
    stored = store.read(spark, "enriched", ENRICHED).select("INDEX_NR", F.struct(*ENRICHED_COLUMNS).alias("was"))
    same = F.col("was.meteostation_id").eqNullSafe(F.col("meteostation_id")) & (F.col("was.raw_incidented_at") == F.col("raw_incidented_at"))
    change = F.when(F.col("was").isNull(), "added").when(same, "kept").otherwise("revised")
    compared = checkpointed(current.join(stored, "INDEX_NR", "left").withColumn("change", change))
    kept = compared.filter("change = 'kept'").select(*WORKLIST_COLUMNS, "was.observed_at", "was.json_data", "change")
    changed = compared.filter("change != 'kept'")
    fresh = temporal.attach_observation(changed.select(*WORKLIST_COLUMNS), observations)
    return store.replace(kept.unionByName(fresh.join(changed.select("INDEX_NR", "change"), "INDEX_NR")), "enriched")


def refresh_revised_incidents(spark: SparkSession, tables: str, store: Store | None = None) -> DataFrame:
    """Enrich the reports, then apply a later export of revised and new ones to the stored result.

    Airport ids that only the later export has are linked first. Corrected times and airports lead to another
    observation; changed costs, species or remarks do not.
    """
    store = open_store(spark, store, "refresh")
    if not store.has(spark, "enriched"):
        enrich_incidents_with_weather(spark, tables, store)
    add_links_for_new_airports(spark, tables, store)
    reports = inc.merge_reports(src.strike_reports(spark, tables), src.strike_updates(spark, tables))
    current = worklist(spark, tables, store.read(spark, "links", LINKS), reports=reports)
    return refresh_enriched(current, src.weather_obs(spark, tables), store)


def enrich_from_files_and_service(spark: SparkSession, tables: str, observations: DataFrame, store: Store | None = None) -> DataFrame:
    """Enrich every incident from the stored observation files, or else from the service's logged answers.

    ``source`` tells where an incident's weather comes from: 'files', 'service' or 'none'. Incidents that the
    enriched table holds already are left alone.
    """
    store = open_store(spark, store, "two-sources")
    wl = worklist(spark, tables, stored_links(spark, tables, store))
    done = store.read(spark, "enriched", ENRICHED).select("INDEX_NR")
    todo = checkpointed(wl.join(done, "INDEX_NR", "left_anti"))
    first = checkpointed(temporal.attach_observation(todo, observations))
    missing = first.filter(F.col("observed_at").isNull()).select(*WORKLIST_COLUMNS)
    asked = service.enrich_from_outcomes(missing, service.request_outcomes(src.api_responses(spark, tables)))
    second = asked.select(*ENRICHED_COLUMNS, F.when(F.col("status") == "ok", "service").otherwise("none").alias("source"))
    found = first.filter(F.col("observed_at").isNotNull()).withColumn("source", F.lit("files"))
    store.append(checkpointed(found.unionByName(second)), "enriched")
    return store.read(spark, "enriched", ENRICHED_FROM).select(*WORKLIST_COLUMNS, "source", "observed_at", "json_data")
