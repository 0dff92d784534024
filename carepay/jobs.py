"""Named jobs over a folder of raw tables.

Every job takes a ``SparkSession`` and ``source_dir``, the folder holding
the raw tables as ``<name>.parquet``:

* ``charge_feed`` and ``payment_feed``: topic messages
  (topic, partition, offset, published_at, value);
* ``charge_files``: lines of landed CSV files (file_name, line_no, line).

Query jobs derive the keyed table from the feed inside the same plan
(parse, quarantine, latest row per key), so Catalyst prunes and pushes
down through the whole job. With ``table``, the location of a stored keyed
table, they read that instead, and ``source_dir`` may be None. Jobs that store tables, run streams or write
files take an output location; without one they use a fresh folder under
the session's checkpoint folder. Every job returns a DataFrame and
collects nothing.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepay import tables
from carepay.operators import (
    clustered_copy,
    find_equal,
    find_values,
    latest_per_key,
    merge_keyed,
    read_grid,
    stored,
    to_documents,
    write_documents,
    write_grid,
)
from carepay.plans import charge_files as CF
from carepay.plans import feed_quality as FQ
from carepay.plans import charges as C
from carepay.plans import estimates as E
from carepay.plans import hospitals as H
from carepay.plans import payers as PY
from carepay.plans import payments as P
from carepay.plans import peers as PE
from carepay.plans import report as R
from carepay.plans import report_changes as RC
from carepay.schemas import (
    CHARGE_BATCH_COLUMNS,
    CHARGE_COLUMNS,
    CHARGES_BATCH_SCHEMA,
    CHARGES_SCHEMA,
    PAYMENT_COLUMNS,
    PAYMENTS_SCHEMA,
)
from carepay.sources import read_feed, read_feed_stream, read_landed_lines, read_numbered_lines, read_variants, table_path, variant_fields, write_kafka
from carepay.functions import total
from carepay.streaming import (
    LiveSums,
    Target,
    change_recorder,
    message_counts,
    read_live_sums,
    start_ingest,
    start_keyed_ingest,
    start_message_counts,
    start_preview,
)

log = logging.getLogger(__name__)

CHARGE_TOPICS = ["inpatient.charges.east", "inpatient.charges.west"]
PAYMENT_TOPICS = ["openpay.general"]

CHARGE_VERSION = T.StructType(
    [
        T.StructField("published_at", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)
PAYMENT_VERSION = T.StructType(
    [
        T.StructField("published_at", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("topic", T.StringType()),
    ]
)
FILE_VERSION = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
)

#: The topics of each dataset, and how their messages become rows.
DATASETS = {
    "charges": (CHARGE_TOPICS, C.parse_charge_messages, CHARGE_COLUMNS, CHARGES_SCHEMA, CHARGE_VERSION),
    "payments": (PAYMENT_TOPICS, P.parse_payment_messages, PAYMENT_COLUMNS, PAYMENTS_SCHEMA, PAYMENT_VERSION),
}


# Inputs --------------------------------------------------------------------


def charge_messages(spark: SparkSession, source_dir: str, topics=None) -> DataFrame:
    """Messages of the charge feed table, optionally only some topics."""
    return read_feed(spark, table_path(source_dir, "charge_feed"), topics)


def payment_messages(spark: SparkSession, source_dir: str, topics=None) -> DataFrame:
    """Messages of the payment feed table, optionally only some topics."""
    return read_feed(spark, table_path(source_dir, "payment_feed"), topics)


def charges(spark: SparkSession, source_dir: str, topics=None, table: str | None = None) -> DataFrame:
    """The keyed charges: those stored at ``table``, or else derived from the
    charge feed's topics (both charge topics unless others are named)."""
    if table:
        return read_charges_table(spark, table, compacted=True)
    return C.current_charges(C.parse_charge_messages(charge_messages(spark, source_dir, topics or CHARGE_TOPICS)))


def payments(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """The keyed payments: those stored at ``table``, or else derived from the payment feed."""
    if table:
        return read_payments_table(spark, table, compacted=True)
    return P.current_payments(P.parse_payment_messages(payment_messages(spark, source_dir)))


#: Landed files in a micro-batch at most, so that a large backlog is taken in several.
MAX_FILES = 200


def _stream(spark: SparkSession, source_dir: str, name: str, topics=None, max_files=None) -> DataFrame:
    # As a pattern the path finds a table stored as one file too; a plain one must be a folder.
    return read_feed_stream(spark, table_path(source_dir, name)[:-1] + "[t]", topics, max_files or MAX_FILES)


def _checkpoint(location: str) -> str:
    return location + "/_checkpoint"


# Charges: ingest -------------------------------------------------------------


def ingest_charges_stream(
    spark: SparkSession,
    source_dir: str,
    table: str | None = None,
    topics=None,
    trigger: str | None = None,
    legacy: bool = False,
    after_batch=None,
    max_files: int | None = None,
    query_name: str | None = None,
    messages: DataFrame | None = None,
) -> str:
    """Streams the charge topics, or any stream ``messages`` with the columns
    of the feed (one from ``sources.read_kafka_stream``, say), into the keyed table at ``table`` (created
    if missing) and returns its location. With the default trigger the
    stream processes everything available and stops; with an interval such
    as ``"2 seconds"`` it keeps running under ``query_name`` (see
    ``spark.streams``) until stopped."""
    table = table or tables.new_location(spark, "charges-legacy" if legacy else "charges")
    tables.create_keyed_table(spark, table, CHARGES_SCHEMA, CHARGE_VERSION)
    parser = C.parse_charge_messages_legacy if legacy else C.parse_charge_messages
    query = start_keyed_ingest(
        messages if messages is not None else _stream(spark, source_dir, "charge_feed", topics or CHARGE_TOPICS, max_files),
        parser,
        table,
        _checkpoint(table),
        CHARGE_COLUMNS,
        trigger=trigger,
        after_batch=after_batch,
        query_name=query_name,
    )
    if trigger in (None, "available_now"):
        query.awaitTermination()
    return table


def ingest_charges(spark: SparkSession, source_dir: str, table: str | None = None, topics=None) -> str:
    """Batch load of the charge feed into the keyed charges table; returns its
    location. The same input again changes nothing, another one is merged in."""
    table = table or tables.new_location(spark, "charges")
    tables.create_keyed_table(spark, table, CHARGES_SCHEMA, CHARGE_VERSION)
    parsed = C.parse_charge_messages(charge_messages(spark, source_dir, topics or CHARGE_TOPICS))
    tables.load_batch(parsed, table, "_id", CHARGE_COLUMNS, tables.input_run(spark, table_path(source_dir, "charge_feed")))
    return table


def compact_charges_table(spark: SparkSession, table: str, out: str | None = None) -> str:
    """Folds a keyed charges table (all its batch partitions) into one
    partition sorted by key at a new location and returns that location.
    Run it periodically behind a stream; readers then scan the compact copy."""
    out = out or tables.new_location(spark, "charges-compacted")
    tables.compact(spark, table, out, CHARGES_SCHEMA, CHARGE_VERSION)
    return out


def read_charges_table(spark: SparkSession, table: str, compacted: bool = False) -> DataFrame:
    """Current rows of a stored keyed charges table; ``compacted`` reads a
    table written by ``compact_charges_table`` without resolving keys."""
    if compacted:
        return tables.read_compacted(spark, table, CHARGES_SCHEMA, CHARGE_VERSION)
    return tables.read_current(spark, table, CHARGES_SCHEMA, CHARGE_VERSION)


def charge_stream_ingest(spark: SparkSession, source_dir: str, table: str | None = None, topics=None) -> DataFrame:
    """Streams charge messages into a keyed table, then reads its current rows."""
    return read_charges_table(spark, ingest_charges_stream(spark, source_dir, table, topics))


def charge_stream_ingest_exact(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """The ingest with the legacy parser, into its own keyed table."""
    return read_charges_table(spark, ingest_charges_stream(spark, source_dir, table, legacy=True))


def charge_rejects(spark: SparkSession, source_dir: str, topics=None) -> DataFrame:
    """Loads the keyed charges table and reads the quarantine stored beside it:
    every rejected message with its reason."""
    return tables.read_rejects(spark, ingest_charges(spark, source_dir, topics=topics))


def charge_incremental_upsert(
    spark: SparkSession, source_dir: str, cutoff: str = "2025-10-01 00:00:00", out: str | None = None
) -> DataFrame:
    """Loads messages published before ``cutoff`` as the existing table, then
    merges the later messages into it and writes the result to a new
    location (never over its input)."""
    out = out or tables.new_location(spark, "charges-merged")
    msgs = charge_messages(spark, source_dir, CHARGE_TOPICS)
    before = C.parse_charge_messages(msgs.where(F.col("published_at") < F.lit(cutoff).cast("timestamp")))
    later = C.parse_charge_messages(msgs.where(F.col("published_at") >= F.lit(cutoff).cast("timestamp")))
    existing_path = out + "/existing"
    tables.load_batch(before, existing_path, "_id", CHARGE_COLUMNS, "load", 0)
    existing = tables.read_current(spark, existing_path, CHARGES_SCHEMA, CHARGE_VERSION, keep_version=True)
    merged = merge_keyed(existing, C.accepted(later), "_id")
    tables.write_rows(merged, out + "/merged", "_id", "merge", 0)
    return read_charges_table(spark, out + "/merged")


# Charges: queries --------------------------------------------------------------


def charges_over_threshold(spark: SparkSession, source_dir: str, threshold: float = 2000.0, table: str | None = None) -> DataFrame:
    """Charge rows whose average total payment is strictly above the threshold."""
    return C.charges_over_threshold(charges(spark, source_dir, table=table), threshold)


def provider_payments(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Key, hospital name and average total payment of every charge row."""
    return C.provider_payments(charges(spark, source_dir, table=table))


def top_drg_by_count(spark: SparkSession, source_dir: str, k: int = 5, table: str | None = None) -> DataFrame:
    """The k DRG codes with the most current rows (hospitals billing them)."""
    return C.top_drg_by_count(charges(spark, source_dir, table=table), k)


def provider_report(spark: SparkSession, source_dir: str, table: str | None = None, view: str = "provider_charges") -> DataFrame:
    """The hospital-by-diagnosis report with its sort keys and report order.

    It reads a catalog view over the keyed charges table, which stays for
    reporting tools; without ``table`` the charges are loaded into a new one."""
    table = table or ingest_charges(spark, source_dir)
    tables.create_view(spark, view, table, CHARGE_COLUMNS)
    return R.provider_report(spark.table(view))


def provider_report_cell(
    spark: SparkSession,
    source_dir: str,
    state: str = "FL",
    provider_id: str = "100003",
    provider_name: str = "DORGAL HEART INSTITUTE, INC",
    drg_definition: str = "NON-ACUTE ENDOCRINE SEPSIS AGE >17",
    table: str | None = None,
) -> DataFrame:
    """One cell of the report, selected by exact state, hospital id, name and DRG text."""
    return R.provider_report_cell(charges(spark, source_dir, table=table), state, provider_id, provider_name, drg_definition)


def member_totals(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Table-wide covered-charge total and row count of every hospital and DRG description."""
    return R.member_totals(charges(spark, source_dir, table=table))


def charge_measure_defaults(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """One row of default measures: non-null counts of text columns, sums of measures, record count."""
    return C.charge_measure_defaults(charges(spark, source_dir, table=table))


def state_charge_totals(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Per state: hospitals, rows, discharges and covered charges."""
    return C.state_charge_totals(charges(spark, source_dir, table=table))


def drg_hospital_counts(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Per DRG description: hospitals billing it and total discharges."""
    return C.drg_hospital_counts(charges(spark, source_dir, table=table))


def drg_price_spread(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Spread of covered charges across hospitals for every DRG."""
    return C.drg_price_spread(charges(spark, source_dir, table=table))


def hospital_price_index(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Every hospital's charges against the usual prices of its own mix of diagnoses."""
    return C.hospital_price_index(charges(spark, source_dir, table=table))


def charge_legacy_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """What changes, key by key, on moving from the legacy parser's charges to the clean ones."""
    legacy = C.current_charges(C.parse_charge_messages_legacy(charge_messages(spark, source_dir, CHARGE_TOPICS)))
    return C.charge_table_differences(charges(spark, source_dir), legacy)


def charge_release_changes(spark: SparkSession, source_dir: str, topics=None) -> DataFrame:
    """How each charge key's measures moved between successive accepted messages."""
    return C.charge_release_changes(C.parse_charge_messages(charge_messages(spark, source_dir, topics or CHARGE_TOPICS)))


def charge_key_versions(spark: SparkSession, source_dir: str, topics=None) -> DataFrame:
    """Per charge key: accepted messages, distinct versions, first and last publication."""
    return C.charge_key_versions(C.parse_charge_messages(charge_messages(spark, source_dir, topics or CHARGE_TOPICS)))


def charge_table_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the streaming-shape and the batch-shape keyed charges tables."""
    batch = latest_per_key(CF.parse_charge_lines(read_landed_lines(spark, table_path(source_dir, "charge_files"))).where(F.col("reason").isNull()), "_id")
    return R.charge_table_counts(charges(spark, source_dir), batch)


def charges_view(spark: SparkSession, source_dir: str, table: str | None = None, name: str = "inpatient_charges") -> DataFrame:
    """Loads the keyed charges table and stores a catalog view over it."""
    table = ingest_charges_stream(spark, source_dir, table)
    tables.create_view(spark, name, table, CHARGE_COLUMNS)
    return spark.table(name)


# Charges: files ------------------------------------------------------------------


def charge_file_lines(spark: SparkSession, source_dir: str | None, csv_files: str | None = None) -> DataFrame:
    """The lines of landed charge files: CSV files at ``csv_files``, a folder or pattern, or else the table of their lines."""
    if csv_files:
        return read_numbered_lines(spark, csv_files)
    return read_landed_lines(spark, table_path(source_dir, "charge_files"))


def charge_batch_etl(spark: SparkSession, source_dir: str | None, table: str | None = None, csv_files: str | None = None) -> DataFrame:
    """Loads the landed charge files into the batch-shape keyed table, logs its
    row count and reads it back with the declared schema. Header names are checked first;
    the same files again change nothing, others are merged in. With ``csv_files``,
    a folder or pattern, CSV files are loaded in place of the table of their lines."""
    table = table or tables.new_location(spark, "charges-batch")
    lines = charge_file_lines(spark, source_dir, csv_files)
    bad = CF.header_problems(lines).limit(1).collect()
    if bad:
        raise ValueError("unexpected header in {}: {!r}".format(bad[0]["file_name"], bad[0]["header"]))
    parsed = CF.parse_charge_lines(lines)
    tables.create_keyed_table(spark, table, CHARGES_BATCH_SCHEMA, FILE_VERSION)
    run = tables.input_run(spark, csv_files or table_path(source_dir, "charge_files"))
    ok = parsed.where(F.col("reason").isNull()).select(*CHARGE_BATCH_COLUMNS, "_version")
    tables.write_rows(ok, table, "_id", run, 0)
    tables.write_rejects(CF.line_rejects(parsed), table, run, 0)
    loaded = tables.read_current(spark, table, CHARGES_BATCH_SCHEMA, FILE_VERSION)
    log.info("%d rows in %s", loaded.count(), table)
    return loaded


def charge_release_loads(spark: SparkSession, source_dir: str | None, table: str | None = None, csv_files: str | None = None) -> DataFrame:
    """Merges the landed charge files into the batch-shape keyed table and
    reports what each of them added, changed or left alone, in order of their names.
    ``csv_files`` is as in ``charge_batch_etl``."""
    table = table or tables.new_location(spark, "charges-batch")
    tables.create_keyed_table(spark, table, CHARGES_BATCH_SCHEMA, FILE_VERSION)
    held = tables.read_current(spark, table, CHARGES_BATCH_SCHEMA, FILE_VERSION, keep_version=True)
    tables.workspace(spark)
    # The report compares with the table as it is before the load.
    report = CF.file_outcomes(charge_file_lines(spark, source_dir, csv_files), held).checkpoint()
    charge_batch_etl(spark, source_dir, table, csv_files)
    return report


def publish_charge_files(
    spark: SparkSession,
    source_dir: str,
    topic_dir: str | None = None,
    topic: str = "inpatient.charges.files",
    kafka_servers: str | None = None,
) -> DataFrame:
    """Appends the data lines of the landed files, unchanged and unkeyed, to
    a topic folder (one subfolder per topic and call) and returns what this call published.
    With ``kafka_servers`` the lines are also sent to that Kafka topic."""
    topic_dir = topic_dir or tables.new_location(spark, "topics")
    lines = CF.data_lines(charge_file_lines(spark, source_dir))
    if kafka_servers:
        write_kafka(lines, kafka_servers, topic)
    published = "{}/topic={}/run={}".format(topic_dir, topic, uuid.uuid4().hex)
    lines = lines.select("file_name", "line_no", "value")
    lines.write.parquet(published)
    return spark.read.schema(lines.schema).parquet(published)


# Streams -----------------------------------------------------------------------


def ingest_all_topics(
    spark: SparkSession,
    messages: DataFrame,
    location: str | None = None,
    trigger: str | None = None,
    query_name: str | None = None,
) -> str:
    """Streams the topics of both datasets in one job into the keyed tables
    ``charges`` and ``payments`` under ``location``, and returns that. ``messages``
    has the columns of the feed. Triggers and restarts are as in ``ingest_charges_stream``."""
    location = location or tables.new_location(spark, "topics-ingest")
    targets = []
    for dataset, (topics, parser, columns, schema, version) in DATASETS.items():
        table = location + "/" + dataset
        tables.create_keyed_table(spark, table, schema, version)
        targets.append(Target(table, parser, columns, topics))
    query = start_ingest(messages, targets, _checkpoint(location), trigger, query_name=query_name)
    if trigger in (None, "available_now"):
        query.awaitTermination()
    return location


def topic_accounts(spark: SparkSession, location: str) -> DataFrame:
    """What became of every message that ``ingest_all_topics`` took in, per dataset and topic:
    accepted or rejected, and how many current rows come from the topic. A message
    loaded again, after a restart or in a replay, counts once."""
    accounts = []
    for dataset, (_, _, _, schema, version) in DATASETS.items():
        table = location + "/" + dataset
        current = tables.read_current(spark, table, schema, version, keep_version=True)
        parts = [
            tables.count_loaded(spark, table),
            tables.read_rejects(spark, table).groupBy("topic").agg(F.count("*").alias("rejected")),
            current.groupBy(F.col("_version.topic").alias("topic")).agg(F.count("*").alias("current_rows")),
        ]
        joined = parts[0].join(parts[1], "topic", "left").join(parts[2], "topic", "left").na.fill(0, ["rejected", "current_rows"])
        accounts.append(joined.select(F.lit(dataset).alias("dataset"), "topic", "messages", (F.col("messages") - F.col("rejected")).alias("accepted"), "rejected", "current_rows"))
    return accounts[0].unionByName(accounts[1])


def feed_message_counts(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Tails both feeds as one stream and keeps a running count per topic."""
    out = out or tables.new_location(spark, "message-counts")
    stream = _stream(spark, source_dir, "charge_feed").unionByName(_stream(spark, source_dir, "payment_feed"))
    start_message_counts(stream, out + "/totals", _checkpoint(out)).awaitTermination()
    return spark.read.parquet(out + "/totals").select("topic", "messages", "last_published_at")


def feed_message_counts_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same counts over the whole feed tables, as one batch query."""
    both = charge_messages(spark, source_dir).unionByName(payment_messages(spark, source_dir))
    return message_counts(both)


def stream_preview(spark: SparkSession, source_dir: str, out: str | None = None, rows: int = 3) -> DataFrame:
    """Three parsed charge records from every micro-batch of the charge stream."""
    out = out or tables.new_location(spark, "preview")
    start_preview(
        _stream(spark, source_dir, "charge_feed"), C.parse_charge_messages, out + "/rows", _checkpoint(out), rows, show=True
    ).awaitTermination()
    return spark.read.parquet(out + "/rows")


#: The cells of the hospital report, kept current beside a streamed charges table.
REPORT_CELLS = LiveSums("provider_report", R.REPORT_DIMENSIONS, [source for _, source in R.REPORT_SUMS], CHARGES_SCHEMA, CHARGE_VERSION)


def live_provider_report(spark: SparkSession, source_dir: str, table: str | None = None, max_files: int | None = None) -> DataFrame:
    """Streams charges into the keyed table, changes the report's cells with
    every micro-batch and returns the report when the stream stops. While it
    runs, ``read_provider_report`` gives the report as of the last batch."""
    table = table or tables.new_location(spark, "charges-live")
    tables.create_keyed_table(spark, table, CHARGES_SCHEMA, CHARGE_VERSION)
    ingest_charges_stream(spark, source_dir, table, after_batch=change_recorder(spark, table, REPORT_CELLS), max_files=max_files)
    return read_provider_report(spark, table)


def read_provider_report(spark: SparkSession, table: str) -> DataFrame:
    """The report that ``live_provider_report`` keeps beside the table."""
    cells = read_live_sums(spark, table, REPORT_CELLS)
    return R.report_of_cells(cells.withColumnsRenamed({source: name for name, source in R.REPORT_SUMS}))


def provider_report_changes(spark: SparkSession, source_dir: str, table: str | None = None, max_files: int | None = None) -> DataFrame:
    """Streams charges into a table of each day's last values and returns, day by day,
    the report's cells that were added, changed or removed. While the stream runs,
    ``read_report_changes`` gives them as of the last batch, late messages included."""
    table = table or tables.new_location(spark, "charges-daily")
    tables.create_keyed_table(spark, table, RC.DAILY_SCHEMA, CHARGE_VERSION)
    messages = _stream(spark, source_dir, "charge_feed", CHARGE_TOPICS, max_files)
    start_keyed_ingest(messages, RC.parse_daily_charges, table, _checkpoint(table), RC.DAILY_SCHEMA.fieldNames(), key=RC.DAILY_KEY).awaitTermination()
    return read_report_changes(spark, table)


def read_report_changes(spark: SparkSession, table: str) -> DataFrame:
    """The changes of the report in the table that ``provider_report_changes`` keeps."""
    return RC.report_changes(tables.read_current(spark, table, RC.DAILY_SCHEMA, CHARGE_VERSION, RC.DAILY_KEY))


# Payments: ingest --------------------------------------------------------------


def compact_payments_table(spark: SparkSession, table: str, out: str | None = None) -> str:
    """Folds a keyed payments table into one partition sorted by key at a new
    location and returns that location."""
    out = out or tables.new_location(spark, "payments-compacted")
    tables.compact(spark, table, out, PAYMENTS_SCHEMA, PAYMENT_VERSION)
    return out


def read_payments_table(spark: SparkSession, table: str, compacted: bool = False) -> DataFrame:
    """Current rows of a stored keyed payments table; ``compacted`` reads a
    table written by ``compact_payments_table`` without resolving keys."""
    if compacted:
        return tables.read_compacted(spark, table, PAYMENTS_SCHEMA, PAYMENT_VERSION)
    return tables.read_current(spark, table, PAYMENTS_SCHEMA, PAYMENT_VERSION)


def rebuild_payer_copy(spark: SparkSession, table: str, out: str) -> None:
    """Rewrites the payer-clustered copy of the keyed payments table."""
    clustered_copy(read_payments_table(spark, table), "payer", out, tie="_id")


def ingest_payments(spark: SparkSession, source_dir: str, table: str | None = None, payer_copy: str | None = None) -> str:
    """Batch load of the payment feed into the keyed payments table. The same
    input again changes nothing, another one is merged in. With ``payer_copy`` the payer-clustered
    copy is rebuilt after the load."""
    table = table or tables.new_location(spark, "payments")
    tables.create_keyed_table(spark, table, PAYMENTS_SCHEMA, PAYMENT_VERSION)
    parsed = P.parse_payment_messages(payment_messages(spark, source_dir))
    tables.load_batch(parsed, table, "_id", PAYMENT_COLUMNS, tables.input_run(spark, table_path(source_dir, "payment_feed")))
    if payer_copy:
        rebuild_payer_copy(spark, table, payer_copy)
    return table


def ingest_payments_stream(
    spark: SparkSession,
    source_dir: str,
    table: str | None = None,
    trigger: str | None = None,
    after_batch=None,
    max_files: int | None = None,
    query_name: str | None = None,
    messages: DataFrame | None = None,
    payer_copy: str | None = None,
) -> str:
    """Streams the payments topic, or any stream ``messages`` with the columns
    of the feed, into the keyed payments table and returns its location. With
    ``payer_copy`` the payer-clustered copy is rebuilt when the stream stops. With the default trigger the stream processes everything
    available and stops; with an interval such as ``"2 seconds"`` it keeps
    running under ``query_name`` (see ``spark.streams``) until stopped."""
    table = table or tables.new_location(spark, "payments-stream")
    tables.create_keyed_table(spark, table, PAYMENTS_SCHEMA, PAYMENT_VERSION)
    query = start_keyed_ingest(
        messages if messages is not None else _stream(spark, source_dir, "payment_feed", PAYMENT_TOPICS, max_files),
        P.parse_payment_messages,
        table,
        _checkpoint(table),
        PAYMENT_COLUMNS,
        trigger=trigger,
        after_batch=after_batch,
        query_name=query_name,
    )
    if trigger in (None, "available_now"):
        query.awaitTermination()
        if payer_copy:
            rebuild_payer_copy(spark, table, payer_copy)
    return table


def payment_ingest(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Loads the payment feed into a keyed payments table and reads its current rows."""
    return read_payments_table(spark, ingest_payments(spark, source_dir, table))


def payment_stream_ingest(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Streams the payment feed into a keyed payments table and reads its current rows."""
    return read_payments_table(spark, ingest_payments_stream(spark, source_dir, table))


def payment_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads the keyed payments table and reads the quarantine stored beside it:
    every rejected message with its reason."""
    return tables.read_rejects(spark, ingest_payments(spark, source_dir))


def payment_json_export(spark: SparkSession, source_dir: str, out: str | None = None, table: str | None = None) -> DataFrame:
    """Writes every payment as a JSON document (a JSON-lines folder) and
    returns the documents read back with their key."""
    out = out or tables.new_location(spark, "payment-docs")
    write_documents(to_documents(payments(spark, source_dir, table=table), "_id", PAYMENT_COLUMNS), out)
    docs = spark.read.text(out).select(F.col("value").alias("doc"))
    return docs.select(F.get_json_object("doc", "$._id").alias("_id"), "doc")


def document_scan(spark: SparkSession, source_dir: str, docs: str | None = None, table: str | None = None) -> DataFrame:
    """Reads exported payment documents by path, with no schema declared: every value has its own type."""
    if docs is None:
        docs = tables.new_location(spark, "payment-docs")
        write_documents(to_documents(payments(spark, source_dir, table=table), "_id", PAYMENT_COLUMNS), docs)
    return variant_fields(read_variants(spark, docs), {f.name: (f"$.{f.name}", f.dataType.simpleString()) for f in PAYMENTS_SCHEMA.fields})


def payer_clustered_copy(spark: SparkSession, source_dir: str, out: str | None = None, table: str | None = None) -> DataFrame:
    """Writes the payments clustered on payer and returns the copy read back."""
    out = out or tables.new_location(spark, "payments-by-payer")
    clustered_copy(payments(spark, source_dir, table=table), "payer", out, tie="_id")
    return spark.read.schema(PAYMENTS_SCHEMA).parquet(out)


#: Amounts per nature of payment, kept current beside a streamed payments table.
NATURE_TOTALS = LiveSums("nature_totals", ["nature_of_payment"], ["amount"], PAYMENTS_SCHEMA, PAYMENT_VERSION)


def live_nature_totals(spark: SparkSession, source_dir: str, table: str | None = None, k: int = 5, max_files: int | None = None) -> DataFrame:
    """Streams payments into the keyed table, changes the totals per nature with every
    micro-batch and returns the top natures when the stream stops. While it
    runs, ``read_nature_totals`` gives them as of the last batch."""
    table = table or tables.new_location(spark, "payments-live")
    tables.create_keyed_table(spark, table, PAYMENTS_SCHEMA, PAYMENT_VERSION)
    ingest_payments_stream(spark, source_dir, table, after_batch=change_recorder(spark, table, NATURE_TOTALS), max_files=max_files)
    return read_nature_totals(spark, table, k)


def read_nature_totals(spark: SparkSession, table: str, k: int = 5) -> DataFrame:
    """The top natures by total that ``live_nature_totals`` keeps beside the table."""
    sums = read_live_sums(spark, table, NATURE_TOTALS)
    return P.top_totals(sums.select("nature_of_payment", total("amount").alias("total")), "nature_of_payment", k)


#: The payments table with the recipient's state, and what each physician got from each payer there.
PAYMENTS_BY_STATE_SCHEMA = T.StructType([*PAYMENTS_SCHEMA.fields, T.StructField("recipient_state", T.StringType())])
PAID_BY_STATE = LiveSums("payment_map", ["recipient_state", "payer", "physician_id"], ["amount"], PAYMENTS_BY_STATE_SCHEMA, PAYMENT_VERSION)


def payment_map_report(spark: SparkSession, source_dir: str, table: str | None = None, max_files: int | None = None) -> DataFrame:
    """Streams payments into the keyed table and keeps what each manufacturer pays in
    each state, for a map of payments. A correction moves a payment whose state or payer
    changed. While the stream runs, ``read_payment_map`` gives the map as of the last batch."""
    table = table or tables.new_location(spark, "payments-map")
    tables.create_keyed_table(spark, table, PAYMENTS_BY_STATE_SCHEMA, PAYMENT_VERSION)
    start_keyed_ingest(
        _stream(spark, source_dir, "payment_feed", PAYMENT_TOPICS, max_files),
        P.parse_payment_messages,
        table,
        _checkpoint(table),
        PAYMENTS_BY_STATE_SCHEMA.fieldNames(),
        after_batch=change_recorder(spark, table, PAID_BY_STATE),
    ).awaitTermination()
    return read_payment_map(spark, table)


def read_payment_map(spark: SparkSession, table: str) -> DataFrame:
    """The map that ``payment_map_report`` keeps beside the table."""
    return P.payment_map(read_live_sums(spark, table, PAID_BY_STATE))


# Payments: queries -------------------------------------------------------------


def payments_over_2000(spark: SparkSession, source_dir: str, threshold: float = 2000.0, table: str | None = None) -> DataFrame:
    """Payments strictly above the threshold (2000 by default)."""
    return P.payments_over(payments(spark, source_dir, table=table), threshold)


def payments_over_1000(spark: SparkSession, source_dir: str, threshold: float = 1000.0, table: str | None = None) -> DataFrame:
    """Payments strictly above the threshold (1000 by default)."""
    return P.payments_over(payments(spark, source_dir, table=table), threshold)


def physician_amounts(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Key, physician id and amount of every payment."""
    return P.physician_amounts(payments(spark, source_dir, table=table))


def physician_ids(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Key and physician id of every payment."""
    return P.physician_ids(payments(spark, source_dir, table=table))


LOOKUP_COLUMNS = ["payer", "physician_id"]


def payment_lookup_copy(spark: SparkSession, source_dir: str, out: str | None = None, table: str | None = None) -> str:
    """Writes a copy of the payments that serves lookups by payer as well as by physician, and returns its location."""
    out = out or tables.new_location(spark, "payments-lookup")
    write_grid(payments(spark, source_dir, table=table), LOOKUP_COLUMNS, out)
    return out


def physician_exact(spark: SparkSession, source_dir: str, physician_id: str = "48213", table: str | None = None, copy: str | None = None) -> DataFrame:
    """Payments to exactly this physician id; reads only part of a ``payment_lookup_copy`` when given."""
    if copy:
        return P.physician_exact(find_equal(read_grid(spark, copy, PAYMENTS_SCHEMA, LOOKUP_COLUMNS), "physician_id", physician_id), physician_id)
    return P.physician_exact(payments(spark, source_dir, table=table), physician_id)


def top_nature_by_count(spark: SparkSession, source_dir: str, k: int = 5, table: str | None = None) -> DataFrame:
    """The k natures of payment with the most payments."""
    return P.top_nature_by_count(payments(spark, source_dir, table=table), k)


def nature_counts(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Payments per nature of payment, all natures, ranked by count."""
    return P.nature_counts(payments(spark, source_dir, table=table))


def large_payments_by_nature(spark: SparkSession, source_dir: str, threshold: float = 1000.0, table: str | None = None) -> DataFrame:
    """Payments above the threshold per nature, all natures, ranked by count."""
    return P.large_payments_by_nature(payments(spark, source_dir, table=table), threshold)


def top_nature_rounded(spark: SparkSession, source_dir: str, k: int = 5, table: str | None = None) -> DataFrame:
    """The k natures with the largest total of amounts rounded half-even to whole dollars."""
    return P.top_nature_rounded(payments(spark, source_dir, table=table), k)


def top_specialty_with_count(spark: SparkSession, source_dir: str, k: int = 5, table: str | None = None) -> DataFrame:
    """The k specialties (null dropped) by rounded total, with their payment counts."""
    return P.top_specialty_with_count(payments(spark, source_dir, table=table), k)


def top_specialty_rounded(spark: SparkSession, source_dir: str, k: int = 5, table: str | None = None) -> DataFrame:
    """The k specialties (null dropped) by rounded total."""
    return P.top_specialty_rounded(payments(spark, source_dir, table=table), k)


def top_specialty_total(spark: SparkSession, source_dir: str, k: int = 10, table: str | None = None) -> DataFrame:
    """The k specialties by total amount, the missing specialty a group of its own."""
    return P.top_specialty_total(payments(spark, source_dir, table=table), k)


def top_physician_revenue(spark: SparkSession, source_dir: str, k: int = 5, table: str | None = None) -> DataFrame:
    """The k physicians who received the most money."""
    return P.top_physician_revenue(payments(spark, source_dir, table=table), k)


def top_nature_total(spark: SparkSession, source_dir: str, k: int = 5, table: str | None = None) -> DataFrame:
    """The k natures of payment by total amount."""
    return P.top_nature_total(payments(spark, source_dir, table=table), k)


def specialty_summary(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Count and total per specialty, all specialties, ranked by total."""
    return P.specialty_summary(payments(spark, source_dir, table=table))


def prefix_physician(spark: SparkSession, source_dir: str, prefix: str = "48213", table: str | None = None) -> DataFrame:
    """Key, physician id and amount of payments whose key starts with the prefix."""
    return P.by_key_prefix(payments(spark, source_dir, table=table), prefix, ["_id", "physician_id", "amount"])


def prefix_specialty(spark: SparkSession, source_dir: str, prefix: str = "48213", table: str | None = None) -> DataFrame:
    """Key, specialty and amount of payments whose key starts with the prefix."""
    return P.by_key_prefix(payments(spark, source_dir, table=table), prefix, ["_id", "physician_specialty", "amount"])


def prefix_amounts(spark: SparkSession, source_dir: str, prefix: str = "48213", table: str | None = None) -> DataFrame:
    """Key and amount of payments whose key starts with the prefix."""
    return P.by_key_prefix(payments(spark, source_dir, table=table), prefix, ["_id", "amount"])


def find_prefix(spark: SparkSession, source_dir: str, prefix: str = "48213", table: str | None = None) -> DataFrame:
    """Document-style lookup by key prefix: key and amount."""
    return P.by_key_prefix(payments(spark, source_dir, table=table), prefix, ["_id", "amount"])


def month_physician(spark: SparkSession, source_dir: str, month: str = "02", table: str | None = None) -> DataFrame:
    """Key, physician id and amount of payments matching the wildcard month pattern."""
    return P.by_month_wildcard(payments(spark, source_dir, table=table), month, ["_id", "physician_id", "amount"])


def month_specialty(spark: SparkSession, source_dir: str, month: str = "02", table: str | None = None) -> DataFrame:
    """Key, specialty and amount of payments matching the wildcard month pattern."""
    return P.by_month_wildcard(payments(spark, source_dir, table=table), month, ["_id", "physician_specialty", "amount"])


def find_month_wildcard(spark: SparkSession, source_dir: str, month: str = "02", table: str | None = None) -> DataFrame:
    """Document-style lookup by the wildcard month pattern: key and amount."""
    return P.by_month_wildcard(payments(spark, source_dir, table=table), month, ["_id", "amount"])


def find_month_literal(spark: SparkSession, source_dir: str, month: str = "02", table: str | None = None) -> DataFrame:
    """Document-style lookup of payments dated in the month, matched precisely."""
    return P.by_month_literal(payments(spark, source_dir, table=table), month, ["_id", "nature_of_payment", "amount"])


def find_large_payments(spark: SparkSession, source_dir: str, threshold: float = 10000.0, table: str | None = None) -> DataFrame:
    """Document-style lookup of payments of at least the threshold (10000 by default)."""
    return P.find_large_payments(payments(spark, source_dir, table=table), threshold)


def find_first_five(spark: SparkSession, source_dir: str, n: int = 5, table: str | None = None) -> DataFrame:
    """The n payments with the smallest keys, all fields."""
    return P.find_first(payments(spark, source_dir, table=table), n)


def lookup_match_counts(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Row counts of the large-payment and literal-month lookups."""
    return P.lookup_match_counts(payments(spark, source_dir, table=table))


DEFAULT_PAYER = "Helixor Biologics, Inc."


def payer_exact(spark: SparkSession, source_dir: str, payer: str = DEFAULT_PAYER, table: str | None = None, copy: str | None = None) -> DataFrame:
    """Payments by exactly this payer name; reads only part of a ``payment_lookup_copy`` when given."""
    if copy:
        return P.payer_exact(find_equal(read_grid(spark, copy, PAYMENTS_SCHEMA, LOOKUP_COLUMNS), "payer", payer), payer, ["_id", "amount", "payer"])
    return P.payer_exact(payments(spark, source_dir, table=table), payer, ["_id", "amount", "payer"])


def find_payer(spark: SparkSession, source_dir: str, payer: str = DEFAULT_PAYER, clustered: str | None = None, table: str | None = None) -> DataFrame:
    """Payments by one payer; reads the payer-clustered copy when given."""
    source = spark.read.schema(PAYMENTS_SCHEMA).parquet(clustered) if clustered else payments(spark, source_dir, table=table)
    return P.payer_exact(source, payer, ["_id", "payer", "amount", "nature_of_payment"])


def payer_contains(spark: SparkSession, source_dir: str, text: str = "Biologics", table: str | None = None, copy: str | None = None) -> DataFrame:
    """Payments whose payer name contains the text, case-sensitive. With a
    ``payment_lookup_copy`` the names are searched first, then only their payments are read."""
    if copy:
        rows = read_grid(spark, copy, PAYMENTS_SCHEMA, LOOKUP_COLUMNS)
        return P.payer_contains(find_values(rows, copy, "payer", F.col("payer").contains(text)), text)
    return P.payer_contains(payments(spark, source_dir, table=table), text)


def distinct_payers(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """The distinct payer names."""
    return P.distinct_payers(payments(spark, source_dir, table=table))


def physician_profiles(spark: SparkSession, source_dir: str, physician_id: str | None = None) -> DataFrame:
    """Name, specialty, payments, payers and total of every physician, or of one."""
    return P.physician_profiles(P.parse_payment_messages(payment_messages(spark, source_dir)), physician_id)


def hospital_industry_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments to every teaching hospital beside its inpatient charges."""
    received = H.hospital_payments(P.parse_payment_messages(payment_messages(spark, source_dir)))
    return H.hospital_industry_payments(received, charges(spark, source_dir))


def payer_summary(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Count, total and largest amount per payer."""
    return P.payer_summary(payments(spark, source_dir, table=table))


def payer_nature_totals(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Count and total per payer and nature of payment."""
    return P.payer_nature_totals(payments(spark, source_dir, table=table))


def top_physicians_per_payer(spark: SparkSession, source_dir: str, k: int = 3, table: str | None = None) -> DataFrame:
    """For each payer, the k physicians it paid the most."""
    return P.top_physicians_per_payer(payments(spark, source_dir, table=table), k)


def monthly_payment_totals(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Count and total per calendar month of valid MM/dd/yyyy payment dates."""
    return P.monthly_payment_totals(payments(spark, source_dir, table=table))


def payer_monthly_trend(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Count and total per payer and month of the payment date."""
    return P.payer_monthly_trend(payments(spark, source_dir, table=table))


def approx_distinct_physicians(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Approximate distinct physicians overall and per nature of payment."""
    return P.approx_distinct_physicians(payments(spark, source_dir, table=table))


def approx_distinct_payers(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Approximate distinct payers per specialty."""
    return P.approx_distinct_payers(payments(spark, source_dir, table=table))


def payment_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments whose amount changed after first publication, with first and final amounts."""
    return P.payment_corrections(P.parse_payment_messages(payment_messages(spark, source_dir)))


def payment_stream_lag(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Delay between publication and load for every run of a streaming load, from
    the log of the payments table at ``table``, or else from the table ``payment_loads``."""
    loads = tables.read_loads(spark, table) if table else spark.read.parquet(table_path(source_dir, "payment_loads"))
    return FQ.load_delays(payment_messages(spark, source_dir), loads)


def payment_load_repair(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Finds the payment messages that a streaming load skipped or hasn't reached, loads
    them into its table and log, and returns the stretches of offsets that were missing.

    ``table`` is a streamed payments table with its own log. Without it the log is the
    table ``payment_loads``, and a new table is first made from what that says was loaded."""
    messages = payment_messages(spark, source_dir)
    loads = tables.read_loads(spark, table) if table else spark.read.parquet(table_path(source_dir, "payment_loads"))
    tables.workspace(spark)
    narrow = messages.select("topic", "partition", "offset")
    # The log is about to change, so what it lacks is stored first.
    report = FQ.missing_stretches(FQ.with_load_state(narrow, loads)).checkpoint()
    steps = {"repair-" + uuid.uuid4().hex: ~F.col("loaded")}
    if not table:
        table = tables.new_location(spark, "payments-repaired")
        tables.create_keyed_table(spark, table, PAYMENTS_SCHEMA, PAYMENT_VERSION)
        steps = {"logged": F.col("loaded")} | steps
    elif report.isEmpty():
        return report
    placed = FQ.with_load_state(messages, loads)
    for run, chosen in steps.items():
        rows = placed.where(chosen).select(*messages.columns)
        tables.load_batch(P.parse_payment_messages(rows), table, "_id", PAYMENT_COLUMNS, run)
        tables.log_load(rows, table, run, 0)
    return report


# Feed quality ---------------------------------------------------------------------


def charge_reject_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined charge messages counted per topic and reason."""
    return P.reject_summary(C.parse_charge_messages(charge_messages(spark, source_dir, CHARGE_TOPICS)))


def payment_reject_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined payment messages counted per topic and reason."""
    return P.reject_summary(P.parse_payment_messages(payment_messages(spark, source_dir)))


def payer_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manufacturer ids with several name spellings and names shared by ids."""
    return P.payer_name_variants(P.parse_payment_messages(payment_messages(spark, source_dir)))


def late_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Charge and payment messages published earlier than a message at a
    lower offset of the same topic partition, and by how much."""
    both = charge_messages(spark, source_dir).unionByName(payment_messages(spark, source_dir))
    return FQ.late_messages(both)


def payer_organisations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manufacturer ids and names joined into organisations, with the payments of each."""
    return PY.payer_organisations(P.parse_payment_messages(payment_messages(spark, source_dir)))


def payer_overlap(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Pairs of manufacturers that pay the same physicians, and how far their circles overlap."""
    return PY.payer_overlap(payments(spark, source_dir, table=table))


def hospital_peers(spark: SparkSession, source_dir: str, k: int = 10, table: str | None = None) -> DataFrame:
    """For each hospital the ones with the most similar mix of diagnoses."""
    return PE.hospital_peers(charges(spark, source_dir, table=table), k)


def charge_estimates(spark: SparkSession, source_dir: str, out: str | None = None, table: str | None = None) -> DataFrame:
    """What every charge should be, judging by the others.

    Writes a copy of the charges table to ``out`` with unreadable charges filled in, and
    logs how far the estimates are off readable charges.
    """
    found = stored(E.charge_estimates(charges(spark, source_dir, table=table)))
    out = out or tables.new_location(spark, "charges-estimated")
    E.with_estimated_charges(found).write.parquet(out)
    log.info("charges with estimates written to %s; half of the estimates are off by no more than %s of the charge", out, E.typical_error(found))
    return found.select("_id", E.CHARGE, "estimate")
