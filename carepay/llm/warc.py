"""Web archives: writing pages as WARC records, reading them back, and one index over all of them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_LINE = "\r\n"
_BASE32 = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest in the base 32 alphabet of WARC headers."""
    digits = F.sha1(payload)
    # 15 hexadecimal digits are 60 bits, or 12 digits of base 32.
    part = lambda start, n, to: F.lpad(F.conv(F.substring(digits, start, n), 16, 32), to, "0")
    return F.translate(F.concat(part(1, 15, 12), part(16, 15, 12), part(31, 10, 8)), *_BASE32)


def capture_roles(pages: DataFrame, page_id: str = "page_id", min_bytes: int = 0) -> DataFrame:
    """Adds ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` to (id, ``payload``, ...).

    Of pages with the same payload of at least ``min_bytes`` bytes the one with the
    largest id is the response and the others are revisits of it. Rows that share the
    largest id are all responses; a null id is less than any other.
    """
    measured = pages.withColumns({
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": base32_sha1(F.col("payload")),
    })
    # Only what is needed of repeated payloads: partial maxima leave each task, not its pages.
    repeated = measured.groupBy(F.col("payload_digest").alias("_digest")).agg(F.max(page_id).alias("_last"), F.count("*").alias("_n"))
    joined = measured.join(repeated.where("_n > 1").drop("_n"), F.col("payload_digest") == F.col("_digest"), "left")
    revisit = (F.col("payload_bytes") >= min_bytes) & ~F.col(page_id).eqNullSafe(F.col("_last")) & F.col("_last").isNotNull()
    return joined.withColumns({
        "record_type": F.when(revisit, "revisit").otherwise("response"),
        "refers_to": F.when(revisit, F.col("_last")),
    }).drop("_digest", "_last")


def write_archives(captures: DataFrame, folder: str, page_id: str = "page_id") -> str:
    """Writes compressed WARC files, one for each task, and returns the mark that begins every record.

    Each record starts with the version line and a field that holds the mark, a random
    one for each call. No payload can hold it, so a reader may cut the files there.
    """
    mark = f"WARC/1.1{_LINE}X-Archive-Run: {uuid.uuid4()}{_LINE}"
    urn = lambda i: F.concat(F.lit("<urn:page:"), i.cast("string"), F.lit(">"))
    length = F.when(F.col("record_type") == "response", F.col("payload_bytes")).otherwise(0)
    fields = {
        "WARC-Type": F.col("record_type"),
        "WARC-Record-ID": urn(F.col(page_id)),
        "WARC-Refers-To": urn(F.col("refers_to")),
        # Line breaks would end the field.
        "WARC-Target-URI": F.regexp_replace("url", "[\\r\\n]", ""),
        "WARC-Date": F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("payload_digest")),
        "X-Payload-Length": F.col("payload_bytes").cast("string"),
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": length.cast("string"),
    }
    head = F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(_LINE)), F.lit("")) for name, value in fields.items()])
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise("")
    record = F.concat(F.lit(mark), head, F.lit(_LINE), body)
    captures.select(record.alias("value")).write.option("lineSep", _LINE * 2).option("compression", "gzip").text(folder)
    return mark


def read_archives(spark: SparkSession, folder: str, mark: str) -> DataFrame:
    """One row for each record: its fields, and its payload with the length that the header states.

    ``payload_bytes`` and ``payload_digest`` of a response are measured anew from what was read.
    """
    raw = spark.read.option("lineSep", mark).text(folder).where("value <> ''")
    cut = F.instr("value", _LINE * 2)
    split = raw.select(F.substring("value", F.lit(1), cut + 1).alias("head"), F.col("value").cast("binary").alias("bytes"))
    field = lambda name: F.nullif(F.regexp_extract("head", f"(?m)^{name}: (.*)$", 1), F.lit(""))
    page = lambda name: F.regexp_extract("head", f"(?m)^{name}: <urn:page:(.*)>$", 1).try_cast("long")
    start = F.octet_length("head") + 3
    payload = F.substring("bytes", start, field("Content-Length").cast("int")).cast("string")
    response = F.col("record_type") == "response"
    return split.select(
        page("WARC-Record-ID").alias("page_id"),
        field("WARC-Target-URI").alias("url"),
        F.to_timestamp(field("WARC-Date"), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured_at"),
        field("WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
        payload.alias("payload"),
        field("X-Payload-Length").cast("long").alias("_length"),
        F.substring(field("WARC-Payload-Digest"), 6, 32).alias("_digest"),
    ).select(
        "*",
        F.when(response, F.octet_length("payload").cast("long")).otherwise(F.col("_length")).alias("payload_bytes"),
        F.when(response, base32_sha1(F.col("payload"))).otherwise(F.col("_digest")).alias("payload_digest"),
    ).drop("_length", "_digest")


def url_key(url: Column) -> Column:
    """The sort key of an address: host parts from the last, then port, path and query, all in lower case.

    Scheme, ``www.`` and fragment are left out; a null address has the empty key.
    """
    plain = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), "^[a-z][a-z0-9+.-]*://(www\\.)?|#.*$", "")
    host = F.regexp_extract(plain, "^[^/?:]*", 0)
    turned = F.array_join(F.reverse(F.split(host, "\\.")), ",")
    return F.when(plain == "", "").otherwise(F.concat(turned, F.lit(")"), F.substring(plain, F.length(host) + 1, F.length(plain))))


class LoserTree:
    """Merges sorted runs; each node keeps the loser of its match, so a step costs one match for each level."""

    def __init__(self, runs: list[list]):
        self.runs, self.at, self.n = runs, [0] * len(runs), len(runs)
        self.losers = [-1] * max(1, self.n)
        for run in range(self.n):
            self._play(run)

    def _before(self, a: int, b: int) -> bool:
        """Whether run a's head comes before that of run b; an ended run comes last, and ties go to the first run."""
        if self.at[a] == len(self.runs[a]) or self.at[b] == len(self.runs[b]):
            return self.at[a] < len(self.runs[a]) or self.at[b] == len(self.runs[b]) and a < b
        x, y = self.runs[a][self.at[a]], self.runs[b][self.at[b]]
        return x < y or x == y and a < b

    def _play(self, run: int) -> None:
        node = (run + self.n) // 2
        while node:
            held = self.losers[node]
            if held < 0:  # while the tree is built, the first to come waits for its match
                self.losers[node] = run
                return
            if self._before(held, run):
                self.losers[node], run = run, held
            node //= 2
        self.losers[0] = run

    def __iter__(self) -> Iterator:
        while self.n and self.at[run := self.losers[0]] < len(self.runs[run]):
            yield self.runs[run][self.at[run]]
            self.at[run] += 1
            self._play(run)


def merge_index(captures: DataFrame, carry: list[str]) -> DataFrame:
    """The captures' index in global order of (``url_key``, ``captured_at``), with ``carry``.

    Every task sorts its own captures into a run. Each output task gets one range of
    keys from all runs and merges them; the ranges follow one another, so the files in
    order are the history of every address. Ranges are cut by key and time, so one
    address with very many captures is spread over several tasks. ``run`` tells which
    run an entry came from.
    """
    keys = ["url_key", "captured_at"]
    entries = captures.select(url_key(F.col("url")).alias("url_key"), "captured_at", *carry).withColumn("run", F.spark_partition_id())
    runs = entries.sortWithinPartitions(*keys)
    ranged = runs.repartitionByRange(*keys)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        moment = table["captured_at"].cast(pa.int64()).fill_null(-(1 << 63)).to_pylist()
        runs: dict[int, list] = {}
        for row, entry in enumerate(zip(table["url_key"].to_pylist(), moment, table["run"].to_pylist(), strict=True)):
            runs.setdefault(entry[2], []).append((entry[0], entry[1], row))
        for run in runs.values():  # a block fetched in parts may come out of order; a sorted run costs one pass
            run.sort()
        order = [row for _, _, row in LoserTree([runs[k] for k in sorted(runs)])]
        yield from table.take(pa.array(order, pa.int64())).combine_chunks().to_batches(max_chunksize=10_000)

    return ranged.mapInArrow(merge, ranged.schema)
