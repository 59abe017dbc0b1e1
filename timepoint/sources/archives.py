"""Read daily ``tar.gz`` archives of realtime snapshots, extracting them in memory on the executors.

``files`` is either the archives table or a listing from :mod:`timepoint.sources.folders`. Listed
archives are streamed from storage, so they can be of any size.
"""

from __future__ import annotations

import gzip
import re
import sys
import tarfile
import zlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnull, length, lit
from pyspark.sql.types import ArrayType, StructType

from timepoint.functions import paths
from timepoint.functions.shipping import register_module_by_value
from timepoint.session import by_default
from timepoint.sources.file_store import BUFFER_BYTES, FileStoreCache, in_batches
from timepoint.sources.scratch import materialize
from timepoint.tables import DATE, BOOLEAN, LONG, STRING, struct_of

register_module_by_value(__name__)

Opener = Callable[[], pa.NativeFile]

# Batches are copied several times between the JVM and Python, so keep them much smaller than the member buffer.
_BATCH_BYTES = 2 * 1024 * 1024

_SNAPSHOT_MEMBER = re.compile(paths.SNAPSHOT_PATH_PATTERN)
# Matches the tar header of a regular file whose numeric fields are all octal.
_PLAIN_HEADER = re.compile(
    rb"(?P<name>.{100})(?:[0-7]{7}\0){3}(?P<size>[0-7]{11})\0[0-7]{11}\0(?P<checksum>[0-7]{6})\0 0.{172}"
    rb"(?:[0-7]{7}\0|\0{8}){2}(?P<prefix>.{155}).{12}",
    re.DOTALL,
)
_GZIP_MAGIC = b"\x1f\x8b"
_CORRUPTION_ERRORS = (
    tarfile.TarError,
    gzip.BadGzipFile,
    zlib.error,
    EOFError,
    ValueError,
)


def filter_daily_archives(files: DataFrame) -> DataFrame:
    """Keep the files named like daily archives and add their ``archive_date``."""
    dated_df = files.withColumn("archive_date", paths.archive_day("file_path"))
    return dated_df.filter("archive_date IS NOT NULL")


def summarize_archive_days(files: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return the archive count and size per day. A day is ``pending`` if no agency has arrivals for it yet."""
    daily_totals_df = (
        filter_daily_archives(files)
        .groupBy("archive_date")
        .agg(
            count("*").alias("archives"),
            F.sum(_compressed_size(files)).alias("total_bytes"),
        )
    )
    loaded_dates_df = (
        arrivals.select("archive_date").distinct().withColumn("loaded", lit(True))
    )
    return daily_totals_df.join(loaded_dates_df, "archive_date", "left").select(
        "archive_date",
        paths.day_label("archive_date").alias("day_label"),
        "archives",
        "total_bytes",
        isnull("loaded").alias("pending"),
    )


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Send archives to Python in small Arrow batches for actions in this block. Spark defaults to 64 MB."""
    return by_default(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_BATCH_BYTES)
    )


def unpack_archives(
    files: DataFrame,
    agencies: Sequence[str] | None = None,
    buffer_bytes: int = BUFFER_BYTES,
) -> DataFrame:
    """Return one row per trip-update snapshot matching its archive's date, or one row for a corrupt archive.

    Members are deduplicated by name, keeping the last. Runs eagerly and reads each archive once.
    """
    with limit_arrow_batch_size(files.sparkSession):
        return resolve_staged_members(
            materialize(stage_members(files, agencies, buffer_bytes))
        )


def stage_members(
    files: DataFrame,
    agencies: Sequence[str] | None = None,
    buffer_bytes: int = BUFFER_BYTES,
) -> DataFrame:
    """Return staging rows for :func:`unpack_archives`: members numbered by ``member_no``, then a status row.

    Corruption may only show in the trailing checksum, after a large archive's members have been emitted. Each
    archive therefore ends with a status row holding a ``damaged`` flag and the invalidated member numbers in ``void``.
    Materialize these rows and any derived columns under :func:`limit_arrow_batch_size`, then call
    :func:`resolve_staged_members`.
    """
    member_schema = struct_of(
        member_no=LONG,
        member_path=STRING,
        member_text=STRING,
        damaged=BOOLEAN,
        void=ArrayType(LONG),
    )
    staged_df = _map_archives(
        files,
        partial(_read_members_with_status, buffer_bytes=buffer_bytes),
        member_schema,
        buffer_bytes,
    ).select(
        "archive_path",
        "member_path",
        "archive_date",
        paths.segment("member_path", 2).alias("agency"),
        *("member_text", "damaged", "member_no", "void"),
    )
    if agencies is None:
        return staged_df
    return staged_df.filter(isnull("member_no") | col("agency").isin(list(agencies)))


def resolve_staged_members(staged_df: DataFrame) -> DataFrame:
    """Filter materialized :func:`stage_members` output to valid members and the status rows of corrupt archives."""
    members_df = staged_df.filter("member_no IS NOT NULL OR damaged")
    invalidated_df = staged_df.select(
        "archive_path", explode("void").alias("member_no")
    )
    if invalidated_df.count():
        members_df = members_df.join(
            invalidated_df, ["archive_path", "member_no"], "left_anti"
        )
    return members_df.drop("member_no", "void")


def audit_archives(files: DataFrame) -> DataFrame:
    """Return each archive's ``status``, with content statistics if it is ``sound``.

    Otherwise the status is the first that applies of ``empty``, ``not_gzip``, ``truncated``, ``corrupt_gzip``
    and ``broken_tar``. ``files`` and ``unpacked_bytes`` cover all regular members. ``misfiled``
    counts the snapshots that ingestion skips because they are in another day's folder.
    Runs eagerly.
    """
    audit_schema = struct_of(
        status=STRING,
        files=LONG,
        unpacked_bytes=LONG,
        snapshots=LONG,
        agencies=LONG,
        misfiled=LONG,
    )
    with limit_arrow_batch_size(files.sparkSession):
        return materialize(
            _map_archives(files, _audit_archive, audit_schema, BUFFER_BYTES)
        )


def _compressed_size(files: DataFrame) -> Column:
    return (
        col("size") if "place" in files.columns else length("file_bytes").cast("long")
    )


def _map_archives(
    files: DataFrame,
    read_archive: Callable[[Opener, str], Iterator[tuple]],
    row_schema: StructType,
    buffer_bytes: int,
) -> DataFrame:
    """Call ``read_archive`` with each archive's opener and day label, prefixing its rows with path, date and size."""
    schema = StructType(
        [
            *struct_of(archive_path=STRING, archive_date=DATE, packed_bytes=LONG),
            *row_schema,
        ]
    )
    is_listing = "place" in files.columns

    def read_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        stores = FileStoreCache()
        for batch in batches:
            for path, archive_date, size, label, source in zip(*batch.columns):
                if is_listing:
                    opener = partial(
                        stores[source["root"].as_py()].open, source["file_path"].as_py()
                    )
                else:
                    opener = partial(pa.BufferReader, source.as_buffer())
                metadata = path.as_py(), archive_date.as_py(), size.as_py()
                yield from (
                    metadata + row for row in read_archive(opener, label.as_py())
                )

    return (
        filter_daily_archives(files)
        .select(
            "file_path",
            "archive_date",
            _compressed_size(files).alias("packed_bytes"),
            paths.day_label("archive_date").alias("label"),
            "place" if is_listing else "file_bytes",
        )
        .mapInArrow(
            lambda batches: in_batches(
                read_rows(batches), schema, min(buffer_bytes, _BATCH_BYTES)
            ),
            schema,
        )
    )


class _StrictTarInfo(tarfile.TarInfo):
    """Raises on invalid headers. By default, ``tarfile`` treats any invalid header after the first as EOF."""

    @classmethod
    def frombuf(cls, buf: bytes, encoding: str, errors: str) -> tarfile.TarInfo:
        """Decode only the name and size of a valid plain header. A full parse costs more than reading a small member."""
        header = _PLAIN_HEADER.fullmatch(buf)
        # The checksum is computed with the checksum field itself treated as spaces.
        if not header or int(header["checksum"], 8) != sum(buf) - sum(
            header["checksum"]
        ) + 7 * ord(" "):
            return super().frombuf(buf, encoding, errors)
        name = header["name"].partition(b"\0")[0]
        prefix = header["prefix"].partition(b"\0")[0]
        member = cls(
            (prefix + b"/" + name if prefix else name).decode(encoding, errors)
        )
        member.size = int(header["size"], 8)
        return member

    @classmethod
    def fromtarfile(cls, tar: tarfile.TarFile) -> tarfile.TarInfo:
        try:
            return super().fromtarfile(tar)
        except (tarfile.InvalidHeaderError, tarfile.TruncatedHeaderError) as exc:
            raise tarfile.ReadError(str(exc)) from exc
        except tarfile.EOFHeaderError as exc:
            if any(tar.fileobj.read(tarfile.BLOCKSIZE)):
                raise tarfile.ReadError("a header is blank") from exc
            raise


def _iter_regular_files(
    opener: Opener,
) -> Iterator[tuple[tarfile.TarFile, tarfile.TarInfo]]:
    """Yield an archive's regular files, reading through to EOF so that any corruption raises."""
    with opener() as raw_stream, gzip.GzipFile(
        fileobj=raw_stream, mode="rb"
    ) as gzip_stream:
        with tarfile.open(
            None,
            "r:",
            gzip_stream,
            tarinfo=_StrictTarInfo,
            encoding="utf-8",
            errors="replace",
        ) as tar:
            while member := tar.next():
                tar.members.clear()  # Otherwise tarfile keeps every header in memory.
                if member.isfile():
                    yield tar, member
        _drain(gzip_stream)


def _drain(gzip_stream: gzip.GzipFile) -> None:
    while gzip_stream.read(1024 * 1024):
        pass


def _snapshots(opener: Opener, label: str) -> Iterator[tuple[str, str]]:
    for tar, member in _iter_regular_files(opener):
        path_match = _SNAPSHOT_MEMBER.fullmatch(member.name)
        if path_match and path_match[2] == label:
            content = (
                tar.extractfile(member).read()
                if member.issparse()
                else tar.fileobj.read(member.size)
            )
            yield member.name, content.decode(errors="replace")


def _read_members_with_status(
    opener: Opener, label: str, buffer_bytes: int
) -> Iterator[tuple]:
    """Yield buffered member rows, then a status row. Only rows flushed on overflow can be invalidated later."""
    buffer = {}
    buffered_size = 0
    emitted = {}
    invalidated = []

    def flush_buffer() -> Iterator[tuple]:
        for path, (member_no, content) in buffer.items():
            if path in emitted:
                invalidated.append(emitted[path])
            emitted[path] = member_no
            yield member_no, path, content, False, None
        buffer.clear()

    try:
        for index, (name, text) in enumerate(_snapshots(opener, label)):
            buffer[name], buffered_size = (index, text), buffered_size + sys.getsizeof(
                name
            ) + sys.getsizeof(text)
            if buffered_size > buffer_bytes:
                yield from flush_buffer()
                buffered_size = 0
    except _CORRUPTION_ERRORS:
        yield None, None, None, True, [*invalidated, *emitted.values()]
    else:
        yield from flush_buffer()
        yield None, None, None, False, invalidated


def _audit_archive(opener: Opener, label: str) -> Iterator[tuple]:
    file_count = 0
    unpacked_bytes = 0
    agency_by_path = {}
    misfiled_paths = set()
    try:
        for _, member in _iter_regular_files(opener):
            file_count, unpacked_bytes = file_count + 1, unpacked_bytes + member.size
            path_match = _SNAPSHOT_MEMBER.fullmatch(member.name)
            if path_match and path_match[2] == label:
                agency_by_path[member.name] = path_match[1]
            elif path_match:
                misfiled_paths.add(member.name)
    except _CORRUPTION_ERRORS:
        yield _classify_corruption(opener), None, None, None, None, None
    else:
        yield "sound", file_count, unpacked_bytes, len(agency_by_path), len(
            set(agency_by_path.values())
        ), len(misfiled_paths)


def _classify_corruption(opener: Opener) -> str:
    """Return a corrupt archive's status. Gzip is checked separately, as its corruption first surfaces as a tar error."""
    with opener() as raw_stream:
        magic = raw_stream.read(len(_GZIP_MAGIC))
    if magic != _GZIP_MAGIC:
        return "not_gzip" if magic else "empty"
    try:
        with opener() as raw_stream, gzip.GzipFile(
            fileobj=raw_stream, mode="rb"
        ) as gzip_stream:
            _drain(gzip_stream)
    except EOFError:
        return "truncated"
    except (gzip.BadGzipFile, zlib.error):
        return "corrupt_gzip"
    return "broken_tar"
