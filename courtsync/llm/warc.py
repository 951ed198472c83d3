"""Write pages to WARC archives, read them back, and merge their captures into one index.

Of pages with equal payloads one is written in full and the others as revisits. Reading an
archive gives a run of captures sorted by URL key and time. The runs are merged by a loser
tree: each task takes one range of keys from all runs, so that together the tasks hold the
capture history of every URL in global order.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtsync.llm.common import keep, read
from courtsync.sources.storage import shared_root

ARCHIVE_BYTES = 64 << 20
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_CAPTURE = ("url_key string, captured_at string, page_id {id}, url string, payload_bytes long, payload_digest string, "
            "record_type string, refers_to {id}, archive string, offset long")


def url_key(url: str) -> str:
    """Host labels in reverse, then path and query in lower case, so that one site's captures sort together."""
    parts = urlsplit(url if "//" in url else f"//{url}")
    host = ",".join(reversed(parts.netloc.lower().split("@")[-1].split(":")[0].removeprefix("www.").split(".")))
    return f"{host}){parts.path.lower() or '/'}" + (f"?{parts.query.lower()}" if parts.query else "")


def record(page_id, url: str, captured_at: str, payload: bytes, refers_to) -> bytes:
    """One WARC record; ``refers_to`` is the page a revisit repeats, or None for a response."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
             f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))))}", f"WARC-Date: {captured_at}",
             f"WARC-Payload-Digest: sha1:{digest}", f"X-Payload-Length: {len(payload)}",
             "Content-Type: application/http; msgtype=response"]
    body = _HTTP
    if refers_to is None:
        body += payload
    else:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head = "\r\n".join([*lines, f"Content-Length: {len(body)}", "", ""]).encode()
    return gzip.compress(head + body + b"\r\n\r\n", 4, mtime=0)


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, payload) of each record of an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"])).partition(b"\r\n\r\n")[2]


def _open(path: str, write: bool = False):
    from pyarrow import fs
    files, name = fs.FileSystem.from_uri(path)
    if write:
        files.create_dir(name.rsplit("/", 1)[0], recursive=True)
        return files.open_output_stream(name, compression=None)
    return files.open_input_stream(name, compression=None)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs of (key, row) with a loser tree: each inner node keeps the run that lost there, the winner rises."""
    k = len(runs)
    heads = [iter(r) for r in runs]
    now = [next(h, None) for h in heads]

    def beats(a: int, b: int) -> bool:
        return now[a] is not None and (now[b] is None or (now[a][0], a) < (now[b][0], b))

    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if k > 1 else 0
    while k and now[best] is not None:
        yield now[best]
        now[best] = next(heads[best], None)
        node = (best + k) // 2
        while node:
            if beats(losers[node], best):
                best, losers[node] = losers[node], best
            node //= 2


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id, url, html, captured_at`` as gzipped WARC files below ``folder``; returns their paths.

    Each attempt of a task writes files of its own, and only those of successful attempts
    are returned, so a lost executor leaves no half-written archive in use.
    """
    pages = pages.withColumn("sha", F.sha1(F.col("html").cast("binary")))
    # Empty payloads can repeat too; null ids sort below all others.
    first = pages.groupBy("sha").agg(F.max("page_id").alias("response"))
    pages = pages.join(first, "sha").select("page_id", "url", "html", "captured_at", "response")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, size, paths = None, 0, []
        for batch in batches:
            for page_id, url, html, captured_at, response in zip(*(batch[c].tolist() for c in batch.columns)):
                if out is None:
                    paths.append(f"{folder}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz")
                    out, size = _open(paths[-1], write=True), 0
                own = response == page_id or response == ""
                data = record(page_id, url, captured_at, html.encode(), None if own else response)
                out.write(data)
                size += len(data)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pd.DataFrame({"archive": paths}, dtype=object)

    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("page_id", "url", "html", "captured_at", "response")]
    return keep(pages.select(*text).mapInPandas(write, "archive string"), "archives")


def read_captures(archives: DataFrame, id_type: str = "long") -> DataFrame:
    """The captures of each archive as one run sorted by URL key, time and page."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        page = re.compile(r"<urn:page:(.*)>")
        for batch in batches:
            for archive in batch["archive"]:
                found = []
                with _open(archive) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for number, (fields, body) in enumerate(records(stream)):
                        digest, revisit = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"] == "revisit"
                        if not revisit and base64.b32encode(hashlib.sha1(body).digest()).decode() != digest:
                            raise ValueError(f"{archive}: the payload of record {number} doesn't have its digest")
                        url = fields["warc-target-uri"]
                        found.append((url_key(url), fields["warc-date"], page.match(fields["warc-record-id"])[1], url,
                                      int(fields["x-payload-length"]) if revisit else len(body), digest, fields["warc-type"],
                                      page.match(fields["warc-refers-to"])[1] if revisit else None, archive, number))
                yield pd.DataFrame(sorted(found, key=lambda r: r[:3]), columns=[c.split()[0] for c in _CAPTURE.split(", ")])

    read_back = archives.repartition(max(1, archives.count())).mapInPandas(run, _CAPTURE.format(id="string"))
    return read_back.withColumns({c: F.expr(f"try_cast(nullif({c}, '') as {id_type})") for c in ("page_id", "refers_to")})


def merge_captures(runs: DataFrame) -> DataFrame:
    """All captures in global order of URL key, time and page: later partitions hold later keys."""
    columns, order = runs.columns, ["url_key", "captured_at", "page_id"]

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by_run: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in batch.astype(object).where(batch.notna(), None).itertuples(index=False, name=None):
                by_run.setdefault(row[columns.index("archive")], []).append(row)
        url, time, page = map(columns.index, order)
        # Rows of a run arrive in order; sorting them again only guards against a reordering shuffle.
        keyed = [sorted(((r[url], r[time], r[page] is not None, r[page] or 0, n), r) for n, r in enumerate(rows)) for rows in by_run.values()]
        merged = [row for _, row in merge_runs(keyed)]
        for at in range(0, max(len(merged), 1), 10_000):
            yield pd.DataFrame(merged[at:at + 10_000], columns=columns)

    return runs.repartitionByRange(*order, "archive").mapInPandas(merge, runs.schema)


def archive_pages(pages: DataFrame, folder: str, time_column: str | None = None,
                  captured_at: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write pages to archives below ``folder`` and return their merged capture index.

    Equal payloads, empty ones included, are stored once, with the largest page id; the other
    pages refer to it. Null html and urls count as empty. Rows that share an id and payload
    have the same part. Without ``time_column`` all captures carry the time ``captured_at``.
    """
    time = F.date_format(F.col(time_column), "yyyy-MM-dd'T'HH:mm:ss'Z'") if time_column else F.lit(captured_at)
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), time.alias("captured_at"))
    id_type = rows.schema["page_id"].dataType.simpleString()
    return merge_captures(keep(read_captures(write_archives(rows, folder), id_type), "capture-runs"))


def archive_all_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every row of ``pages`` in the shared folder and list the captures read back from it."""
    target = f"{shared_root(spark)}/llm/warc-{uuid.uuid4().hex}"
    return archive_pages(read(spark, folder, "pages"), target).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive", "offset")
