"""Structured Streaming versions of the incremental jobs.

Every job reads its input as a stream, keeps its progress in a checkpoint folder and can be
stopped and restarted at any point. ``foreachBatch`` writes what one micro-batch contributes (counts,
minima, maxima, best candidates) into its own ``batch_id`` partition, replacing that
partition. A batch replayed after a crash rewrites the same partition, so nothing is counted
twice; the result merges all partials with associative aggregates.

``run_until_caught_up`` drives a query with ``trigger(availableNow=True)``: it processes all
data present when it starts, in bounded batches, and stops.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType, DateType, LongType, StructField, StructType

from ..functions import times
from ..functions.weather import observation_json
from ..operators import incidents as inc
from ..operators import service, temporal
from ..schemas import ENRICHED, TABLE_SCHEMAS
from ..settings import CORE_OBSERVATION_COLUMNS
from ..sources import tables as src
from ..sources.store import Store, checkpointed


def table_stream(spark: SparkSession, tables: str, name: str, files_per_batch: int = 100) -> DataFrame:
    """Input table ``name`` of the folder ``tables`` read as a file stream with its fixed schema.

    A table stored as a folder of part files is streamed from that folder, ``files_per_batch``
    files per micro-batch; a table stored as one file is picked from ``tables`` by its name.
    """
    path = src.table_path(tables, name)
    files = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path).inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith("/" + f"{name}.parquet")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
    if single:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables)
    return reader.parquet(path)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Start ``writer`` with an available-now trigger and wait until it has caught up."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def partials_sink(store: Store, table: str, partial: Callable[[DataFrame], DataFrame]):
    """A ``foreachBatch`` function writing ``partial(batch)`` into the batch's own partition."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = partial(batch).withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        store.replace_partition(out, table, "batch_id")
    return write


def _stream_partials(stream: DataFrame, store: Store, table: str, checkpoint: str,
                     partial: Callable[[DataFrame], DataFrame]) -> DataFrame:
    run_until_caught_up(stream.writeStream.foreachBatch(partials_sink(store, table, partial)), checkpoint)
    schema = partial(stream.sparkSession.createDataFrame([], stream.schema)).schema
    return store.read(stream.sparkSession, table, StructType([*schema.fields, StructField("batch_id", LongType())]))


# --------------------------------------------------------------------------- observations

def hourly_observation_counts(stream: DataFrame, store: Store, checkpoint: str) -> DataFrame:
    """Observations per station in tumbling clock hours, whatever order and year they arrive in.

    Each batch contributes its counts per station and hour; the result sums them.
    """
    def partial(batch: DataFrame) -> DataFrame:
        return (batch.groupBy("STATION", times.floor_to_hour("DATE").alias("window_start"))
                .agg(F.count(F.lit(1)).alias("observations")))

    parts = _stream_partials(stream, store, "hourly_counts", checkpoint, partial)
    counts = parts.groupBy("STATION", "window_start").agg(F.sum("observations").alias("observations"))
    return counts.select("STATION", "window_start",
                         (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "observations")


def dedupe_observation_stream(stream: DataFrame, store: Store, checkpoint: str) -> DataFrame:
    """Append only the first copy of every 16-field observation to the observation store.

    The store is partitioned by day, and each batch is compared with the rows that other batches stored for its
    days only, so a copy is found however late it arrives; fields that are NULL in both rows count as equal.
    """
    spark = stream.sparkSession
    schema = StructType([*(stream.schema[c] for c in CORE_OBSERVATION_COLUMNS), StructField("day", DateType()), StructField("batch_id", LongType())])

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = checkpointed(batch.select(*CORE_OBSERVATION_COLUMNS).distinct().withColumn("day", F.to_date("DATE")))
        days = [r.day for r in fresh.select("day").distinct().collect()]  # calendar days, however many rows they have
        known = store.read(spark, "deduped_observations", schema).filter(F.col("batch_id") != int(batch_id))
        known = known.filter(F.col("day").isin([d for d in days if d]) | (F.col("day").isNull() & F.lit(None in days)))
        same = reduce(and_, (fresh[c].eqNullSafe(known[c]) for c in CORE_OBSERVATION_COLUMNS))
        out = checkpointed(fresh.join(known, same, "left_anti").repartitionByRange("DATE", "STATION"))  # few files a day
        store.replace_partition(out.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")),
                                "deduped_observations", "day", "batch_id")

    run_until_caught_up(stream.writeStream.foreachBatch(write), checkpoint)
    return store.read(spark, "deduped_observations", schema).select(*CORE_OBSERVATION_COLUMNS)


def latest_observation_per_station(stream: DataFrame, store: Store, checkpoint: str) -> DataFrame:
    """Each station's latest observation time, its TMP, and its row count, late rows included."""
    def partial(batch: DataFrame) -> DataFrame:
        return batch.groupBy("STATION").agg(F.max(F.struct("DATE", "TMP")).alias("latest"),
                                            F.count(F.lit(1)).alias("observations"))

    parts = _stream_partials(stream, store, "latest_per_station", checkpoint, partial)
    merged = parts.groupBy("STATION").agg(F.max("latest").alias("latest"), F.sum("observations").alias("observations"))
    return merged.select("STATION", F.col("latest.DATE").alias("last_observed_at"),
                         F.col("observations").cast("bigint").alias("observations"), F.col("latest.TMP").alias("TMP"))


# --------------------------------------------------------------------------- ledger and service

def load_duration(stream: DataFrame, store: Store, checkpoint: str) -> DataFrame:
    """Minutes between the first and the last load seen so far, rows in any order."""
    def partial(batch: DataFrame) -> DataFrame:
        return batch.agg(F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi"))

    parts = _stream_partials(stream, store, "load_bounds", checkpoint, partial)
    return parts.agg(times.minutes_between(F.min("lo"), F.max("hi")).alias("load_duration"))


def service_outcomes(stream: DataFrame, store: Store, checkpoint: str) -> DataFrame:
    """Each request's outcome from attempt logs arriving in any order and batching.

    Each batch contributes per-request partials (attempt count, usable and non-empty flags, best
    record candidate); merging them gives the same outcome as the whole log at once.
    """
    parts = _stream_partials(stream, store, "request_partials", checkpoint, service.request_partials)
    return service.outcomes_from_partials(service.merge_request_partials(parts))


# --------------------------------------------------------------------------- strike reports

def time_quality_counts(stream: DataFrame, store: Store, checkpoint: str) -> DataFrame:
    """Running count per time class; quarantined rows go to a side table as they arrive."""
    def write(batch: DataFrame, batch_id: int) -> None:
        classed = checkpointed(inc.with_time_class(batch.select("INDEX_NR", "TIME")))
        bid = F.lit(int(batch_id)).cast("bigint").alias("batch_id")
        store.replace_partition(classed.filter(F.col("reason") != "ok").select("INDEX_NR", "TIME", "reason", bid),
                                "quarantine", "batch_id")
        store.replace_partition(classed.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).select("*", bid),
                                "time_class_counts", "batch_id")

    run_until_caught_up(stream.writeStream.foreachBatch(write), checkpoint)
    return (store.read(stream.sparkSession, "time_class_counts", "reason string, n bigint, batch_id bigint").groupBy("reason")
            .agg(F.sum("n").cast("bigint").alias("n")))


def upsert_reports(stream: DataFrame, base: DataFrame, store: Store, checkpoint: str) -> DataFrame:
    """The incident table ``base`` with revised and new reports merged in by INDEX_NR as they arrive.

    Each batch stores its own reports only. Once the stream has caught up, those that the incident table does not
    have yet are folded into it in one pass, the newest batch that holds an INDEX_NR winning, and the table's next
    version takes over. Its batch_id tells how far it has come, so a restart folds nothing in twice. ``base`` is
    the table to begin with and is not read again later.
    """
    run_until_caught_up(stream.writeStream.foreachBatch(
        partials_sink(store, "incident_updates", lambda batch: batch.dropDuplicates(["INDEX_NR"]))), checkpoint)
    spark, schema = stream.sparkSession, StructType([*stream.schema.fields, StructField("batch_id", LongType())])
    begun = store.has(spark, "incidents")
    table = store.read(spark, "incidents", schema) if begun else base.withColumn("batch_id", F.lit(None).cast("bigint"))
    folded = table.agg(F.max("batch_id")).first()[0] if begun else None
    updates = store.read(spark, "incident_updates", schema).filter(F.col("batch_id") > (-1 if folded is None else folded))
    if not begun or not updates.isEmpty():
        newest = updates.groupBy("INDEX_NR").agg(F.max_by(F.struct(*updates.columns), "batch_id").alias("report"))
        table = store.replace(inc.merge_reports(table, newest.select("report.*")), "incidents")
    return table.select(*stream.columns)


def enrich_report_stream(stream: DataFrame, links: DataFrame, observations: DataFrame, store: Store,
                         checkpoint: str, pick: str = "earliest") -> DataFrame:
    """Enrich strike reports as they arrive against the stored links and observations.

    Per batch: rows with a bad time go to the quarantine side table; valid reports after the
    cutoff are linked, skipped when already enriched by an earlier batch (a repeated report adds
    nothing), enriched and written into the batch's own partition of the enriched table.
    """
    spark = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        bid = F.lit(int(batch_id)).cast("bigint").alias("batch_id")
        batch = checkpointed(batch)
        store.replace_partition(inc.quarantined_times(batch).select("*", bid), "quarantine", "batch_id")
        wl = temporal.build_worklist(inc.staged_incidents(batch), links)
        done = store.read(spark, "enriched_stream", StructType([*ENRICHED.fields, StructField("batch_id", LongType())]))
        wl = wl.join(done.filter(F.col("batch_id") != int(batch_id)).select("INDEX_NR"), "INDEX_NR", "left_anti")
        wl = checkpointed(wl)
        rows = temporal.attach_observation(wl, observations, pick)
        store.replace_partition(rows.select("*", bid), "enriched_stream", "batch_id")

    run_until_caught_up(stream.writeStream.foreachBatch(write), checkpoint)
    return store.read(spark, "enriched_stream", ENRICHED)


# --------------------------------------------------------------------------- observation files

def ingest_file_stream(spark: SparkSession, landing: str, store: Store, checkpoint: str,
                       files_per_batch: int = 100, pattern: str = "*.csv",
                       after_load: Callable[[DataFrame, int], None] | None = None) -> DataFrame:
    """Ingest observation files as they land in ``landing``, each file exactly once.

    The file source lists new files (only their paths are read here; the content column is
    never selected, so files are not loaded twice) and records which files each micro-batch
    took in the checkpoint. Each batch loads its files with the by-name reader, rejecting files
    that lack a core column, and replaces its own partition of the observation store and the
    ledger, so a replayed batch neither repeats nor skips a file. ``after_load`` is given each batch's
    good records once they are stored.
    """
    from ..plans.files import ingest_files, stored_observations
    from ..sources.files import BINARY_FILE_SCHEMA, file_address

    listing = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
               .option("pathGlobFilter", pattern).option("recursiveFileLookup", True)
               .option("maxFilesPerTrigger", files_per_batch).load(landing).select("path", file_address()))

    def write(batch: DataFrame, batch_id: int) -> None:
        # At most ``files_per_batch`` paths: the batch's file list, not its data.
        files = batch.collect()
        if files:
            listed = spark.createDataFrame([(r["file_path"],) for r in files], "file_path string")
            records = ingest_files(spark, [r["path"] for r in files], store, batch_id=batch_id, pattern=pattern, listed=listed)
            if after_load:
                after_load(records.filter("reason = 'ok'"), batch_id)

    run_until_caught_up(listing.writeStream.foreachBatch(write), checkpoint)
    return stored_observations(spark, store)


REVISED = StructType([*ENRICHED.fields, StructField("revised", BooleanType())])
LATE = "INDEX_NR bigint, observed_at timestamp_ntz, json_data string, batch_id bigint"


def enrich_late_observations(spark: SparkSession, landing: str, store: Store, checkpoint: str,
                             files_per_batch: int = 100, pattern: str = "*.csv") -> DataFrame:
    """Re-enrich stored incidents whose window gains an earlier observation from files that arrive late.

    The arriving observations look for the incidents, not the other way round: each batch stores, for the incidents
    that it touches, its earliest observation in their window. Once the stream has caught up, the enriched table
    takes what is earlier than its own and marks these rows as revised. A batch or a run that is repeated finds the
    same observations and changes nothing.
    """
    def look_for_incidents(records: DataFrame, batch_id: int) -> None:
        stored = store.read(spark, "enriched", ENRICHED).select(*temporal.WORKLIST_COLUMNS)
        found = temporal.pick_observation(temporal.observations_in_window(stored, records))
        late = found.select("INDEX_NR", "observed_at", observation_json(F.col("obs")).alias("json_data"))
        store.replace_partition(late.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")), "late_observations", "batch_id")

    ingest_file_stream(spark, landing, store, checkpoint, files_per_batch, pattern, look_for_incidents)
    late = store.read(spark, "late_observations", LATE).groupBy("INDEX_NR").agg(F.min(F.struct("observed_at", "json_data")).alias("late"))
    earlier = F.coalesce(F.col("late.observed_at") < F.coalesce("observed_at", F.lit(dt.datetime.max).cast("timestamp_ntz")), F.lit(False))
    stored = store.read(spark, "enriched", REVISED).join(late, "INDEX_NR", "left").withColumn("earlier", earlier)
    if not stored.filter("earlier").isEmpty():
        newest = [F.when(F.col("earlier"), F.col(f"late.{c}")).otherwise(F.col(c)).alias(c) for c in ("observed_at", "json_data")]
        store.replace(stored.select(*temporal.WORKLIST_COLUMNS, *newest, (F.col("earlier") | F.coalesce("revised", F.lit(False))).alias("revised")), "enriched")
    return store.read(spark, "enriched", REVISED).withColumn("revised", F.coalesce("revised", F.lit(False)))
