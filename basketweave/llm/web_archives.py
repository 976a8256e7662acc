"""Captured web pages in WARC files, and their histories in order of URL and time.

A capture is written as a WARC record; one whose payload is the same as that of
another capture becomes a revisit record, which only refers to it.  The files
are gzipped texts whose line end is the mark between records, so Spark writes
and reads them on any storage.  Reading goes from record to record and holds
one at a time.

The index of what was read is put in order by an external merge.  Each task
sorts its captures into runs; runs are cut at the borders of key ranges, and for
every range one task merges its pieces with a loser tree, opening a piece only
when its first key is due.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from hashlib import sha1
from base64 import b32encode

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketweave.llm.text import broadcast_small
from basketweave.llm.url_filter import url_parts
from basketweave.session import save_counted, scratch_path
from basketweave.sources.tables import read_table

RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Captures in a range that one task merges, and keys looked at to place each range's border.
RANGE_ROWS = 2_000_000
KEYS_PER_RANGE = 50

_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_ID = "urn:capture:"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a binary or text column in upper-case base32, four digits from each five of the hex form."""
    hexed = F.sha1(payload.cast("binary"))
    groups = [F.lpad(F.conv(F.substring(hexed, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), *_BASE32_DIGITS)


def url_key(url: Column) -> Column:
    """A URL as ``com,example,www)/path?query``, which puts a site's pages together; null if it has no host."""
    host, _ = url_parts(url)
    rest = F.regexp_extract(url, "://[^/?#]*([^#]*)", 1)
    return F.when(host != "", F.concat(F.array_join(F.reverse(F.split(host, "\\.")), ","), F.lit(")"), rest))


def with_originals(captures: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``digest``, and ``original``: of captures with the same payload, the largest ``capture_id``.

    ``original`` is null for a payload that occurs once or is smaller than ``least_bytes``.
    """
    captures = captures.withColumn("digest", payload_digest(F.col("payload")))
    long_enough = captures.where(F.octet_length("payload") >= least_bytes)
    groups = long_enough.groupBy("digest").agg(F.max("capture_id").alias("original"), F.count(F.lit(1)).alias("copies"))
    groups, n = save_counted(groups.where("copies > 1"), "repeated-payloads")
    # a payload with a thousandth of all copies could fill a task, but there are at most a thousand of those
    copies = groups.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    common = groups.where(F.col("copies") * 1000 > copies).select("digest", F.col("original").alias("common"))
    others = groups.where(F.col("copies") * 1000 <= copies).select(F.col("digest").alias("other"), "original")
    # captures of common payloads look for nothing in the second join, each under a key of its own
    other = F.when(F.col("common").isNull(), F.col("digest")).otherwise(F.concat_ws(":", "digest", "capture_id"))
    found = captures.join(F.broadcast(common), "digest", "left").withColumn("other", other)
    found = found.join(broadcast_small(others, n), "other", "left")
    return found.withColumn("original", F.coalesce("common", "original")).drop("common", "other")


def warc_records(captures: DataFrame) -> DataFrame:
    """The WARC record of each capture as text, without the mark that ends it (column ``value``)."""
    revisit = F.col("original").isNotNull() & ~F.col("capture_id").eqNullSafe(F.col("original"))
    uri = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload").cast("string"), F.lit(RECORD_END),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    head = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit(f"WARC-Record-ID: <{_ID}"), F.coalesce(F.col("capture_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp("captured_at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: <{_ID}"), F.col("original").cast("string"), F.lit(">"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    )
    return captures.select(F.concat(head, F.lit(RECORD_END), block).alias("value"))


def write_archives(captures: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write captures as gzipped WARC files into the new folder ``path``.

    ``captures`` has ``capture_id`` (long), ``url``, ``captured_at`` and
    ``payload`` (text); other columns are ignored.  A null payload counts as
    empty; a null url or time is left out of the record.  Of captures with
    equal payloads of ``least_bytes`` or more, that with the largest id is kept
    whole and the others refer to it.  Rows that repeat it with its id are kept
    whole too, and so are copies of which none has an id.
    """
    captures = captures.select(F.col("capture_id").cast("long"), "url", "captured_at", F.coalesce("payload", F.lit("")).alias("payload"))
    records = warc_records(with_originals(captures, least_bytes))
    records.write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def _records(lines: Iterator[tuple[str, bytes]]) -> Iterator[tuple[str, dict[str, str], bytes]]:
    """File, header fields and block of each record, from the files' parts between record marks.

    A block may hold such marks itself, so its length decides where it ends.
    """
    mark = RECORD_END.encode()
    current, held, head, need = None, bytearray(), None, 0
    for file, line in lines:
        if file != current:
            current, held, head = file, bytearray(), None
        held += line
        held += mark
        while True:
            if head is None:
                end = held.find(mark)
                if end < 0:
                    break
                fields = (f.split(": ", 1) for f in held[:end].decode().split("\r\n")[1:])
                head = {name.lower(): value for name, value in fields}
                need = int(head["content-length"])
                del held[: end + len(mark)]
            if len(held) < need + len(mark):
                break
            yield file, head, bytes(held[:need])
            del held[: need + len(mark)]
            head = None


def _capture_number(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").removeprefix(_ID)
    return int(number) if number else None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the WARC files in ``path``, without its payload.

    ``capture_id, url, captured_at, record_type, payload_bytes,
    payload_digest, refers_to``; size and digest are taken from the payload
    itself where the record has it, else from what the record says about it.
    """
    names = ["capture_id", "url", "captured_at", "record_type", "payload_bytes", "payload_digest", "refers_to"]
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = ((file.as_py(), line.as_py()) for b in batches for file, line in zip(b["file"], b["value"], strict=True))
        rows = []
        for _, head, block in _records(lines):
            http, _, payload = block.partition(RECORD_END.encode())
            if head["warc-type"] == "revisit":
                size, digest = int(http.rsplit(b": ", 1)[1]), head["warc-payload-digest"].removeprefix("sha1:")
            else:
                size, digest = len(payload), b32encode(sha1(payload).digest()).decode()
            ids = _capture_number(head["warc-record-id"]), _capture_number(head.get("warc-refers-to"))
            rows.append((ids[0], head.get("warc-target-uri"), head.get("warc-date"), head["warc-type"], size, digest, ids[1]))
            if len(rows) == 10_000:
                yield _batch(rows, names, types)
                rows = []
        yield _batch(rows, names, types)

    parts = spark.read.option("lineSep", RECORD_END).text(path).select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary"))
    schema = "capture_id long, url string, captured_at string, record_type string, payload_bytes long, payload_digest string, refers_to long"
    return parts.mapInArrow(parsed, schema).withColumn("captured_at", F.col("captured_at").cast("timestamp"))


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


class LoserTree:
    """Finds the smallest head among several sorted sources.

    Each inner node remembers the source that lost there, so the next head of
    the winner only meets the losers on its own way up.  A source that has run
    out has the head None and loses to all others.
    """

    def __init__(self, heads: list):
        self.heads = heads
        winners = [0] * len(heads) + list(range(len(heads)))
        self.losers = [0] * len(heads)
        for node in range(len(heads) - 1, 0, -1):
            a, b = winners[2 * node], winners[2 * node + 1]
            winners[node], self.losers[node] = (b, a) if self._before(b, a) else (a, b)
        self.winner = winners[1]

    def _before(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return x is not None and (y is None or x < y)

    def replace(self, head) -> None:
        """Give the winning source its next head and find the new winner."""
        at = self.winner
        self.heads[at] = head
        node = (at + len(self.heads)) // 2
        while node:
            if self._before(self.losers[node], at):
                self.losers[node], at = at, self.losers[node]
            node //= 2
        self.winner = at


def merge_sorted(pieces: Iterator[list[tuple]], width: int) -> Iterator[tuple]:
    """All rows of sorted lists in order of their first ``width`` values.

    The lists come in order of their first rows; only those that overlap are held.
    """
    coming = next(pieces, None)
    tree, held, at = None, [], []
    while coming or tree:
        if coming and (tree is None or coming[0][:width] <= tree.heads[tree.winner]):
            left = [k for k, piece in enumerate(held) if at[k] < len(piece)]
            held, at = [*(held[k] for k in left), coming], [*(at[k] for k in left), 0]
            tree = LoserTree([piece[k][:width] for piece, k in zip(held, at, strict=True)])
            coming = next(pieces, None)
            continue
        piece, k = held[tree.winner], at[tree.winner]
        yield piece[k]
        at[tree.winner] = k + 1
        tree.replace(piece[k + 1][:width] if k + 1 < len(piece) else None)
        if tree.heads[tree.winner] is None:
            tree, held, at = None, [], []


def capture_histories(captures: DataFrame) -> DataFrame:
    """Add ``url_key`` and ``position``, which numbers all captures from 1 by URL key, time and id.

    ``captures`` has ``capture_id`` (long), ``url`` and ``captured_at``, and any
    other columns.  Null keys, times and ids come first; equal captures stand
    next to each other.
    """
    keys = ["_key", "_time", "_id"]
    least = F.lit(-(1 << 63)).cast("long")
    keyed = captures.withColumn("url_key", url_key(F.col("url"))).select(
        F.coalesce("url_key", F.lit("")).alias("_key"), F.coalesce(F.unix_micros("captured_at"), least).alias("_time"),
        F.coalesce("capture_id", least).alias("_id"), "url_key", *captures.columns,
    )
    runs, n = save_counted(keyed.sortWithinPartitions(*keys), "capture-runs")
    spark = captures.sparkSession
    ranges = max(n // RANGE_ROWS + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # only the sizes of the ranges depend on these keys
    some = sorted(map(tuple, runs.select(*keys).sample(min(1.0, ranges * KEYS_PER_RANGE / max(n, 1)), seed=1).collect()))
    borders = sorted({some[len(some) * i // ranges] for i in range(1, ranges)}) if some else []

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each sorted stretch of a run within a range, as one row."""
        for batch in batches:
            order = list(zip(*(batch[k].to_pylist() for k in keys), strict=True))
            places = [bisect_right(borders, key) for key in order]
            starts = [k for k in range(len(order)) if not k or places[k] != places[k - 1] or order[k] < order[k - 1]]
            pieces = []
            for a, b in zip(starts, [*starts[1:], len(order)], strict=True):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema) as out:
                    out.write_batch(batch.slice(a, b - a))
                pieces.append(sink.getvalue().to_pybytes())
            first = [order[a] for a in starts]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([places[a] for a in starts], pa.int32()), pa.array([k for k, *_ in first], pa.string()),
                    pa.array([t for _, t, _ in first], pa.int64()), pa.array([i for *_, i in first], pa.int64()), pa.array(pieces, pa.binary()),
                ],
                ["range", *keys, "piece"],
            )

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None

        def pieces() -> Iterator[tuple[int, list[tuple]]]:
            nonlocal schema
            for batch in batches:
                for part, piece in zip(batch["range"].to_pylist(), batch["piece"], strict=True):
                    table = pa.ipc.open_stream(piece.as_buffer()).read_all()
                    schema = table.schema
                    yield part, list(zip(*(c.to_pylist() for c in table.columns), strict=True))

        coming = pieces()
        ahead = next(coming, None)
        while ahead:
            part = ahead[0]

            def of_range() -> Iterator[list[tuple]]:
                nonlocal ahead
                while ahead and ahead[0] == part:
                    yield ahead[1]
                    ahead = next(coming, None)

            rows, place = [], 0
            for row in merge_sorted(of_range(), len(keys)):
                place += 1
                rows.append((*row[len(keys) :], part, place))
                if len(rows) == 10_000:
                    yield _batch(rows, *out_fields(schema))
                    rows = []
            if rows:
                yield _batch(rows, *out_fields(schema))

    def out_fields(schema: pa.Schema) -> tuple[list[str], list[pa.DataType]]:
        fields = list(schema)[len(keys) :]
        return [*(f.name for f in fields), "_range", "_place"], [*(f.type for f in fields), pa.int32(), pa.int64()]

    pieces = runs.mapInArrow(cut, "range int, _key string, _time long, _id long, piece binary")
    pieces = pieces.repartitionById(ranges, "range").sortWithinPartitions("range", *keys)
    ordered = runs.drop(*keys).withColumns({"_range": F.lit(0), "_place": F.lit(0).cast("long")}).schema
    ordered, _ = save_counted(pieces.mapInArrow(merged, ordered), "capture-histories")
    # one row for each range
    sizes = ordered.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = sizes.select("_range", before.alias("_before"))
    return ordered.join(F.broadcast(offsets), "_range").withColumn("position", F.col("_before") + F.col("_place")).drop("_range", "_place", "_before")


def page_captures(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Archive all ``pages`` in ``path`` (by default a new folder), read them back and put them in order.

    Pages have no capture time; their ids rise as they are crawled, so each id stands for its second.
    """
    path = path or scratch_path(spark, "web-archives")
    pages = read_table(spark, tables_dir, "pages")
    write_archives(
        pages.select(F.col("page_id").alias("capture_id"), "url", F.timestamp_seconds("page_id").alias("captured_at"), F.col("html").alias("payload")), path
    )
    return capture_histories(read_archives(spark, path)).select(
        F.col("capture_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "position"
    )
