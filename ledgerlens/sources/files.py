"""File sources and sinks: hand-over CSV files, staged texts, snapshots and folders.

Every read declares its schema. CSV options are chosen so a round trip is
lossless: RFC 4180 quoting (a quote is escaped by doubling it), no trimming of
leading or trailing white space on either side, null written as an empty
unquoted field and the empty string as ``""``, multi-line values allowed and
timestamps written with all six fraction digits.
"""

from __future__ import annotations

import itertools
import os
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import schemas

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

CSV_COMMON = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
}
CSV_WRITE = {
    **CSV_COMMON,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
}
# On reading, an unquoted empty field becomes the parser's null marker and a
# quoted ``""`` its empty value. Spark turns a field equal to ``nullValue`` into
# null, so the marker must differ from the empty string for the two to stay apart.
NULL_MARKER = "\u0000\ufffenull\ufffe\u0000"
CSV_READ = {
    **CSV_COMMON,
    "multiLine": "true",
    # Records end in LF, as written. Without this the parser guesses the line
    # separator from the first record and a bare CR inside a value can win.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "mode": "FAILFAST",
}

FEATURES = T.StructType([
    T.StructField("doc_path", T.StringType()),
    T.StructField("vendor_name", T.StringType()),
    T.StructField("phone_number", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("bank_account", T.StringType()),
])

OUTCOMES = T.StructType([
    T.StructField("invoice_ref", T.StringType()),
    T.StructField("vendor_name", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("checked_at", T.TimestampNTZType()),
])


def write_csv(df: DataFrame, path: str, header: bool, mode: str = "overwrite") -> None:
    df.write.mode(mode).options(**CSV_WRITE).option("header", str(header).lower()).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool) -> DataFrame:
    """Read a hand-over CSV strictly: a line that does not parse fails the read."""
    return spark.read.schema(schema).options(**CSV_READ).option("header", str(header).lower()).csv(path)


def write_features(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """The feature hand-over: header line, five string columns."""
    write_csv(df.select(*FEATURES.fieldNames()), path, header=True, mode=mode)


def read_features(spark: SparkSession, path: str, schema: T.StructType = FEATURES) -> DataFrame:
    return read_csv(spark, path, schema, header=True)


def write_outcomes(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """The outcome file: no header, quoted values, codes as integers."""
    write_csv(df.select(*OUTCOMES.fieldNames()), path, header=False, mode=mode)


def read_outcomes(spark: SparkSession, path: str, schema: T.StructType = OUTCOMES) -> DataFrame:
    return read_csv(spark, path, schema, header=False)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Columnar table or snapshot; the default mode replaces an earlier copy."""
    df.write.mode(mode).parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def stage_texts(texts: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store every recognised text keyed by document, apart from the scan folder."""
    write_parquet(texts.select("doc_path", "text"), path, mode)


def read_staged_texts(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, schemas.INVOICE_TEXTS)


def read_whole_texts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file of ``folder``: ``file_name`` and the file's bytes decoded as UTF-8.

    Line ends are kept, CR LF included.
    """
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    contents = read_binary_folder(spark, folder)
    return contents.select(name.alias("file_name"), F.col("content").cast("string").alias("text"))


def read_binary_folder(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """One row per file of ``folder``, empty ones included: ``path, length, content``.

    Files are read whole on the executors. Names starting with '_' or '.' are
    taken for markers of unfinished work and left out. A pattern such as
    ``folder/*.pdf`` reads only the files that match; ``recursive`` also reads the
    folders below.

    A folder that is mounted on all machines is listed by tasks too, so its size is
    no matter to the driver. Of patterns and of other stores, such as object stores,
    Spark's driver holds the list.
    """
    root = _mounted_folder(spark, folder)
    if root:
        return _mounted_files(spark, root, recursive, with_content=True).select("path", "length", "content")
    files = _binary_files(spark, folder, recursive)
    return files.select("path", "length", "content").unionByName(empty_files(spark, folder, recursive))


def list_files(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """``path, length, modification_time`` of each file of ``folder``; no file is read.

    Empty files have length 0 and no time.
    """
    root = _mounted_folder(spark, folder)
    modified = F.col("modificationTime").cast("timestamp_ntz").alias("modification_time")
    if root:
        return _mounted_files(spark, root, recursive).select("path", "length", F.when(F.col("length") > 0, modified).alias("modification_time"))
    known = _binary_files(spark, folder, recursive).select("path", "length", modified)
    return known.unionByName(empty_files(spark, folder, recursive).drop("content"), allowMissingColumns=True)


def empty_files(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """``path, length, content`` of each file without bytes, which Spark lists but gives no row.

    Where Spark has to list, they are what is left of its list once every file with a
    row is taken out. The list is dealt to the tasks as rows, so the plan stays small.
    """
    root = _mounted_folder(spark, folder)
    if root:
        empty = _mounted_files(spark, root, recursive).where("length = 0")
    else:
        files = _binary_files(spark, folder, recursive)
        listed = spark.createDataFrame([(name,) for name in files.inputFiles()], "name string")
        # Listed names are percent-encoded, and a plus sign stands for itself. Rows
        # name a file without a host as file:/..., the list as file:///...
        path = F.url_decode(F.replace("name", F.lit("+"), F.lit("%2B")))
        path = F.regexp_replace(path, "^([^:/]+):///", "$1:/")
        empty = listed.select(path.alias("path")).join(files.select("path"), "path", "left_anti")
    return empty.select("path", F.lit(0).cast("long").alias("length"), F.lit(b"").alias("content"))


FOLDERS_TO_DEAL = 200  # folders are opened level by level until there are so many to deal to the tasks
BYTES_PER_BATCH = 16 << 20
ROWS_PER_BATCH = 1_000


def _mounted_folder(spark: SparkSession, folder: str) -> str | None:
    """The local path of a folder on a mounted file system, None for anything else."""
    path = _qualified(spark, folder)
    local = path.removeprefix("file:")
    return local if local != path and os.path.isdir(local) else None


def _mounted_files(spark: SparkSession, root: str, recursive: bool, with_content: bool = False) -> DataFrame:
    """``path, length, modificationTime, content`` of a mounted folder's files, listed and read by tasks."""
    # Ship this module's code to the workers by value, so executors need no installed copy.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folders = spark.createDataFrame(_folders_to_deal(root, recursive), "folder binary, deep boolean")

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = _file_names(row["folder"], row["deep"])
                while some := list(itertools.islice(found, ROWS_PER_BATCH)):
                    yield pa.RecordBatch.from_arrays([pa.array(some, pa.binary())], ["name"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for name in batch["name"].to_pylist():
                about = os.stat(name)
                row = ["file:" + name.decode("utf-8", "replace"), about.st_mtime_ns // 1_000_000 * 1_000, about.st_size]
                if with_content:
                    with open(name, "rb") as file:
                        content = file.read()
                    row[2:] = len(content), content
                    size += len(content)
                rows.append(row)
                if size >= BYTES_PER_BATCH:
                    yield _file_batch(rows)
                    rows, size = [], 0
            if rows:
                yield _file_batch(rows)

    dealt = folders.repartition(min(parts, FOLDERS_TO_DEAL)).mapInArrow(names, "name binary").repartition(parts)
    return dealt.mapInArrow(read, T.StructType(BINARY_FILE.fields[: 4 if with_content else 3]))


def _file_batch(rows: list[list]) -> pa.RecordBatch:
    types = {"path": pa.string(), "modificationTime": pa.timestamp("us", "UTC"), "length": pa.int64(), "content": pa.binary()}
    columns = dict(zip(types, zip(*rows, strict=True)))  # content may be left out
    return pa.RecordBatch.from_pydict({name: pa.array(column, types[name]) for name, column in columns.items()})


def _is_marker(name: bytes) -> bool:
    """Whether Spark's file sources skip a file or folder of this name."""
    return name.startswith(b".") or (name.startswith(b"_") and b"=" not in name) or name.endswith(b"._COPYING_")


def _folders_to_deal(root: str, recursive: bool) -> list[tuple[bytes, bool]]:
    """Folders that together hold all files, each with whether the folders below it count as part of it."""
    opened, closed = [], [os.fsencode(root)]
    while recursive and closed and len(closed) < FOLDERS_TO_DEAL:
        opened += closed
        closed = [entry.path for folder in closed for entry in _entries(folder) if entry.is_dir()]
    return [(folder, False) for folder in opened] + [(folder, recursive) for folder in closed]


def _entries(folder: bytes) -> Iterator[os.DirEntry]:
    with os.scandir(folder) as entries:
        yield from (entry for entry in entries if not _is_marker(entry.name))


def _file_names(folder: bytes, deep: bool) -> Iterator[bytes]:
    for entry in _entries(folder):
        if not entry.is_dir():
            yield entry.path
        elif deep:
            yield from _file_names(entry.path, deep)


def _qualified(spark: SparkSession, folder: str) -> str:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def path_below(spark: SparkSession, folder: str) -> Column:
    """What follows ``folder`` in the column ``path``, from its first '/'."""
    return F.substring("path", len(_qualified(spark, folder).rstrip("/")) + 1, 2**31 - 1)


def _binary_files(spark: SparkSession, folder: str, recursive: bool) -> DataFrame:
    return spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower()).load(folder)


# The fixed schema of Spark's binary file source.
BINARY_FILE = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])


def stream_binary_folder(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of a scan folder as a stream of ``path, modification_time, length, content``.

    The file source's checkpointed log hands each new file to one micro-batch
    only, across restarts. Folders below are read too. Names starting with '_' or
    '.' are skipped. Empty files start a micro-batch but give no row; a job that is
    told the folder finds them with ``empty_files``.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select(
        "path", F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"), "length", "content"
    )
