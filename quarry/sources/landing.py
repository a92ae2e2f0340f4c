"""Landing: fetch archives and expand their members, on the executors.

The registry is published as ZIP archives of headerless text files.  Spark has
no ZIP codec, so each archive is opened by one Python task and its members are
streamed out to the landing folder in bounded chunks; Spark's own text and CSV
readers then split the members across tasks.  Archives are first dealt over as
many tasks as there are archives, so they expand in parallel, in Arrow batches cut at ``spark.sql.execution.arrow.maxBytesPerBatch``, so a task holds
a bounded number of archives in memory at a time.  A single archive larger
than a binary value can hold (2 GiB) must be landed as a file and expanded
with :func:`expand_archive_files`, which streams it from storage.

Side effects inside tasks must survive retries: every file is written under a
temporary name and renamed into place, so a re-run task rewrites the same
final file and readers never see half a file.  The landing folder must be
shared storage on a cluster (any filesystem ``pyarrow.fs`` understands:
local, HDFS, S3, GCS).

Task functions import only the standard library, numpy, pandas and pyarrow, and
this module is pickled by value, so executors need no copy of the package.
"""

from __future__ import annotations

import hashlib
import logging
import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import bounded_broadcast, run_id

log = logging.getLogger(__name__)

RECEIPT_SCHEMA = ("url string, fetched_at timestamp, archive string, path string, "
                  "n_bytes long")
MEMBER_SCHEMA = ("url string, fetched_at timestamp, archive string, member string, "
                 "path string, n_bytes long, records long")
CHUNK_BYTES = 1 << 20
# Most tasks that the archives of one job are spread over.
MAX_TASKS = 10_000
# Upper bound on distinct archive addresses for which the latest-fetch table
# is broadcast; beyond it the filter becomes a shuffle join.
MAX_BROADCAST_URLS = 100_000


class LandingFolder:
    """A new folder below ``parent`` for the files that one run lands.

    They are copies of what the archives hold, so :meth:`remove` deletes the
    folder, and nothing else, once their records are stored.
    """

    def __init__(self, parent: str):
        self.path = f"{parent}/{run_id()}"

    def remove(self) -> None:
        try:
            fs, folder = storage_filesystem(self.path)
            fs.delete_dir(folder)
        except Exception as err:
            # Housekeeping only: the records are stored; the landed copies may stay.
            log.warning("could not remove landed files in %s: %s", self.path, err)


def archive_name(url: Column | str) -> Column:
    """The last '/'-separated segment of an address."""
    return F.substring_index(F.col(url) if isinstance(url, str) else url, "/", -1)


def spread(rows: DataFrame, count: int) -> DataFrame:
    """Deal ``count`` archives (or addresses) over as many tasks, so they are handled in parallel.

    Moving the compressed bytes once costs less than unpacking all of them in
    the few tasks that scan a small table.
    """
    return rows.repartition(max(1, min(count, MAX_TASKS)))


def latest_fetches(archives: DataFrame) -> DataFrame:
    """Keep, for every ``url``, only the row(s) with the latest ``fetched_at``.

    The latest-fetch table holds one small row per address and is computed
    without the archive bytes; it is broadcast after its row count is checked,
    so the archive bytes are never shuffled to apply the filter.
    """
    latest = archives.groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))
    return archives.join(bounded_broadcast(latest, MAX_BROADCAST_URLS),
                         ["url", "fetched_at"], "left_semi")


def storage_filesystem(uri: str):
    """``(pyarrow filesystem, path)`` for a storage URI, as tasks use it."""
    filesystem, _, _ = _worker_helpers()
    return filesystem(uri)


def _worker_helpers():
    """Helpers shipped to the tasks (nested so they pickle by value)."""
    import posixpath
    import re
    import uuid

    from pyarrow import fs as pafs

    def filesystem(uri: str):
        if uri.startswith("file:"):
            return pafs.LocalFileSystem(), re.sub(r"^file:(//)?", "", uri)
        if "://" in uri:
            # Hadoop's s3a scheme names the same object store pyarrow calls s3.
            return pafs.FileSystem.from_uri(re.sub(r"^s3a://", "s3://", uri))
        return pafs.LocalFileSystem(), uri

    def write_atomic(fs, path: str, chunks) -> int:
        fs.create_dir(posixpath.dirname(path), recursive=True)
        tmp = f"{path}.tmp-{uuid.uuid4().hex}"
        written = 0
        with fs.open_output_stream(tmp) as out:
            for chunk in chunks:
                out.write(chunk)
                written += len(chunk)
        fs.move(tmp, path)
        return written

    def check_member_name(archive: str, name: str) -> None:
        if name.startswith(("/", "\\")) or re.match(r"^[A-Za-z]:", name) or ".." in name:
            raise ValueError(f"unsafe member name {name!r} in archive {archive!r}")

    return filesystem, write_atomic, check_member_name


def address_folder(url: str) -> str:
    """A folder name of an address's own: archives of other addresses may share its file name."""
    return hashlib.sha256(url.encode()).hexdigest()[:32]


MEMBER_COLUMNS = ["url", "fetched_at", "archive", "member", "path", "n_bytes", "records"]


def _expander(dest: str, chunk_bytes: int, suffixes: tuple[str, ...] | None):
    """Task-side function extracting one open archive; returns its member rows."""
    import re
    import zipfile

    import numpy as np

    filesystem, write_atomic, check_member_name = _worker_helpers()
    fs, root = filesystem(dest)

    def counted(stream, counter):
        # Yields the member's bytes and counts non-empty lines on the way
        # (LF or CRLF ends; a final line end adds no record).
        unfinished = False
        while chunk := stream.read(chunk_bytes):
            data = np.frombuffer(chunk.translate(None, b"\r"), np.uint8)
            if len(data):
                ends = data == 10
                before = np.concatenate([[not unfinished], ends[:-1]])
                counter[0] += int(np.count_nonzero(ends & ~before))
                unfinished = not ends[-1]
            yield chunk
        counter[0] += unfinished

    def safe(name: str) -> str:
        return re.sub(r"[^A-Za-z0-9._-]", "_", name)

    def expand(url, fetched_at, archive: str, fileobj) -> list[tuple]:
        # Members are stored under a position and a name of plain characters,
        # so no path syntax (colons, glob characters, folders) reaches Spark's
        # readers; the listing keeps each member's name as stored.
        rows = []
        with zipfile.ZipFile(fileobj) as zf:
            infos = [i for i in zf.infolist() if not i.is_dir()]
            for info in infos:
                check_member_name(archive, info.filename)
            for position, info in enumerate(infos):
                if suffixes is not None and not info.filename.endswith(suffixes):
                    continue
                stored = f"{address_folder(url)}/{position:05d}-{safe(info.filename)}"
                counter = [0]
                with zf.open(info) as stream:
                    n = write_atomic(fs, f"{root}/{stored}", counted(stream, counter))
                rows.append((url, fetched_at, archive, info.filename, f"{dest}/{stored}", n,
                             counter[0]))
        return rows

    return expand


def _expand_batches(dest: str, chunk_bytes: int, suffixes: tuple[str, ...] | None = None):
    """Task function: archive rows in, one row per extracted member out."""
    def run(batches):
        import io

        import pandas as pd

        expand = _expander(dest, chunk_bytes, suffixes)
        for batch in batches:
            out = []
            for url, fetched_at, archive, content in zip(
                    batch["url"], batch["fetched_at"], batch["archive"], batch["content"]):
                out.extend(expand(url, fetched_at, archive, io.BytesIO(content)))
            yield pd.DataFrame(out, columns=MEMBER_COLUMNS)
    return run


def expand_archives(archives: DataFrame, dest: str,
                    suffixes: tuple[str, ...] | None = None) -> DataFrame:
    """Extract every member of every archive row into a folder of its address under ``dest``.

    ``archives`` has ``url``, ``fetched_at`` and ``content`` (the ZIP bytes).
    Returns one row per member: url, fetched_at, archive, member, path,
    n_bytes (uncompressed size) and records (non-empty lines).  An unreadable
    archive or a member name that is absolute or contains ``..`` fails the
    job.  With ``suffixes``, only members whose names end in one of them are
    extracted (every name is still checked).  The result is lazy: materialise
    it once (e.g. write it as a table), since every evaluation extracts again.
    """
    rows = spread(archives.select("url", "fetched_at", archive_name("url").alias("archive"), "content"),
                  archives.select("url").count())
    run = _expand_batches(dest.rstrip("/"), CHUNK_BYTES, suffixes)
    return rows.mapInPandas(run, MEMBER_SCHEMA)


def _land_batches(dest: str):
    def run(batches):
        import pandas as pd

        filesystem, write_atomic, _ = _worker_helpers()
        fs, root = filesystem(dest)
        for batch in batches:
            out = []
            for url, fetched_at, archive, content in zip(
                    batch["url"], batch["fetched_at"], batch["archive"], batch["content"]):
                stored = f"{address_folder(url)}/{archive}"
                n = write_atomic(fs, f"{root}/{stored}", [content])
                out.append((url, fetched_at, archive, f"{dest}/{stored}", n))
            yield pd.DataFrame(out, columns=["url", "fetched_at", "archive", "path", "n_bytes"])
    return run


def land_fetched(archives: DataFrame, dest: str) -> DataFrame:
    """Store fetched archive bytes as ``dest/<folder of the address>/<last url segment>``, one receipt each.

    Pass :func:`latest_fetches` output so that the latest copy of an address
    is the one kept.
    """
    rows = spread(archives.select("url", "fetched_at", archive_name("url").alias("archive"), "content"),
                  archives.select("url").count())
    return rows.mapInPandas(_land_batches(dest.rstrip("/")), RECEIPT_SCHEMA)


def _fetch_batches(dest: str, headers: dict, timeout: float, chunk_bytes: int):
    def run(batches):
        import datetime
        import urllib.request

        import pandas as pd

        filesystem, write_atomic, _ = _worker_helpers()
        fs, root = filesystem(dest)
        for batch in batches:
            out = []
            for url in batch["url"]:
                name = url.rstrip("/").rsplit("/", 1)[-1]
                request = urllib.request.Request(url, headers=headers)
                fetched_at = datetime.datetime.now(datetime.timezone.utc)
                with urllib.request.urlopen(request, timeout=timeout) as response:
                    status = getattr(response, "status", None)
                    if status is not None and status >= 400:
                        raise OSError(f"fetching {url} failed with HTTP {status}")
                    chunks = iter(lambda: response.read(chunk_bytes), b"")
                    stored = f"{address_folder(url)}/{name}"
                    n = write_atomic(fs, f"{root}/{stored}", chunks)
                out.append((url, fetched_at, name, f"{dest}/{stored}", n))
            yield pd.DataFrame(out, columns=["url", "fetched_at", "archive", "path", "n_bytes"])
    return run


def fetch(manifest: DataFrame, dest: str, headers: dict | None = None,
          timeout: float = 300.0) -> DataFrame:
    """Download every ``url`` of ``manifest`` to ``dest/<folder of the address>/<last path segment>``.

    Executors stream the bodies in chunks, one task per address; an HTTP error or an
    unreachable address fails the job.  ``http(s)://``, ``ftp://`` and
    ``file://`` addresses work.  Returns one receipt per address.
    """
    headers = {"User-Agent": "Mozilla/5.0", **(headers or {})}
    urls = manifest.select("url").distinct()
    urls = spread(urls, urls.count())
    return urls.mapInPandas(_fetch_batches(dest.rstrip("/"), headers, timeout, CHUNK_BYTES),
                            RECEIPT_SCHEMA)


def expand_archive_files(spark: SparkSession, pattern: str, dest: str) -> DataFrame:
    """Expand archives already stored as files (``pattern`` is a path glob).

    Only the file paths travel through Spark (the listing does not read file
    contents); each task opens its archive from storage with random access and
    streams the members out, so an archive never has to fit in memory.
    """
    paths = (spark.read.format("binaryFile").load(pattern)
             .select(F.col("path").alias("url"), F.col("modificationTime").alias("fetched_at")))
    paths = spread(paths, paths.count())

    def run(batches, dest=dest.rstrip("/"), chunk_bytes=CHUNK_BYTES):
        import pandas as pd

        filesystem, _, _ = _worker_helpers()
        expand = _expander(dest, chunk_bytes, None)
        for batch in batches:
            out = []
            for url, fetched_at in zip(batch["url"], batch["fetched_at"]):
                fs, path = filesystem(url)
                with fs.open_input_file(path) as f:
                    out.extend(expand(url, fetched_at, url.rsplit("/", 1)[-1], f))
            yield pd.DataFrame(out, columns=MEMBER_COLUMNS)
    return paths.mapInPandas(run, MEMBER_SCHEMA)


# Ship this module's task functions by value, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
