"""Where jobs keep their tables: raw tables, ledger and fact snapshots, published marts.

Plain Parquet has no ``MERGE`` and Spark will not overwrite a table it is reading, so
tables that are rewritten from themselves (the ledger, the fact) are kept as numbered
snapshots: a run reads the newest complete snapshot and writes the next one. A snapshot is
complete once Spark's commit has written its ``_SUCCESS`` marker, so a run that dies
mid-write leaves the previous snapshot current.

Raw tables are appended to and partitioned by file version (a hash of the lake object key,
its content tag and size). Loading a file replaces only its own partition, so a retried load
rewrites what the failed attempt wrote instead of adding to it, while a changed file (new
tag or size) lands in a new partition next to the rows of its earlier version.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from ticketlake.functions.paths import literal_path
from ticketlake.operators.dedup import latest_per_key
from ticketlake.operators.merge import upsert

VERSION_COLUMN = "_file_version"
_SNAPSHOT = re.compile(r"^snapshot-(\d{6,})$")


def file_version(object_key: Column, etag: Column, size: Column, replaced: Column | None = None) -> Column:
    """Partition value of one version of one lake file: its key, content tag and size.

    Tag and size are what change detection compares. ``replaced`` says when the version before
    was loaded: a file that returns to an earlier content is then a new version too, while a
    load that is repeated before it was recorded finds the same one.
    """
    ident = F.concat_ws("#", object_key, etag, size.cast("string"), *([] if replaced is None else [replaced.cast("string")]))
    return F.substring(F.sha2(ident, 256), 1, 24)


def file_system(spark: SparkSession, path: str):
    """The file system of ``path`` and the path as it names it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def file_url(spark: SparkSession, path: str) -> str:
    """``path`` as a full URL, by which tasks can open it outside Spark's readers."""
    fs, jpath = file_system(spark, path)
    return fs.makeQualified(jpath).toUri().toASCIIString()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = file_system(spark, path)
    return fs.exists(jpath)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, jpath = file_system(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def open_files(spark: SparkSession, paths: Iterable[str], schema: StructType | None = None, kind: str = "parquet",
               **options: object) -> DataFrame:
    """The files or folders ``paths``, whose names are taken as they are, through one of Spark's readers.

    The reader lists more than a few paths, or partition folders, by a job with a task for each of
    them. Small files then cost more to find than to read, so here every task lists its share.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    usual = spark.conf.get(setting)
    reader = spark.read.options(**options)
    spark.conf.set(setting, str(min(int(usual), 4 * spark.sparkContext.defaultParallelism)))
    try:
        return (reader if schema is None else reader.schema(schema)).format(kind).load([literal_path(p) for p in paths])
    finally:
        spark.conf.set(setting, usual)


class SnapshotTable:
    """A table kept as numbered, immutable snapshots under one folder."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._made: set[int] = set()

    def numbers(self) -> list[int]:
        """The complete snapshots, oldest first."""
        out = []
        for name in list_children(self.spark, self.root):
            m = _SNAPSHOT.match(name)
            if m and path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                out.append(int(m.group(1)))
        return sorted(out)

    def latest_number(self) -> int | None:
        done = self.numbers()
        return done[-1] if done else None

    def path(self, number: int) -> str:
        return f"{self.root}/snapshot-{number:06d}"

    def read(self, number: int | None = None) -> DataFrame:
        """The given or newest complete snapshot; an empty table when there is none."""
        number = self.latest_number() if number is None else number
        if number is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path(number))

    def write(self, df: DataFrame, number: int | None = None) -> int:
        """Write ``df`` as the next snapshot (or as ``number``, replacing an incomplete one)."""
        if number is None:
            latest = self.latest_number()
            number = 0 if latest is None else latest + 1
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self.path(number))
        self._made.add(number)
        return number

    def made(self, number: int) -> bool:
        """Whether this object wrote the snapshot."""
        return number in self._made

    def delete(self, number: int) -> None:
        """Delete a snapshot that this object wrote; others are left to whoever made them."""
        if number not in self._made:
            raise PermissionError(f"snapshot {number} of {self.root} was not written by this run")
        fs, path = file_system(self.spark, self.path(number))
        fs.delete(path, True)
        self._made.discard(number)


BUCKET_COLUMN = "_bucket"
MANIFEST = StructType([StructField("bucket", IntegerType()), StructField("folder", StringType()),
                       StructField("rows", LongType()), StructField("newest", TimestampNTZType())])


class BucketedTable:
    """A table merged by key, in which a merge rewrites only the buckets that its keys fall in.

    Rows lie in buckets by a hash of their key. A snapshot is a small manifest: per bucket the
    folder that holds it, its number of rows and its greatest stamp. Buckets that a merge
    doesn't touch stay in the folders of earlier snapshots.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str,
                 stamp: str = "load_timestamp", buckets: int = 32):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.key, self.stamp, self.buckets = key, stamp, buckets
        self.manifests = SnapshotTable(spark, f"{self.root}/manifests", MANIFEST)

    def latest_number(self) -> int | None:
        return self.manifests.latest_number()

    def manifest(self, number: int | None = None) -> list:
        """The manifest's rows, at most one per bucket."""
        return self.manifests.read(number).collect()

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _rows(self, manifest: list) -> DataFrame:
        if not manifest:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[literal_path(r.folder) for r in manifest])

    def read(self, number: int | None = None) -> DataFrame:
        """The given or newest snapshot; an empty table when there is none."""
        return self._rows(self.manifest(number))

    def newest(self, number: int | None = None):
        """The greatest stamp of a snapshot, from its manifest; None when it has none."""
        return max((r.newest for r in self.manifest(number) if r.newest is not None), default=None)

    def write(self, df: DataFrame, untouched: list = ()) -> int:
        """Write ``df`` as the next snapshot, together with the ``untouched`` manifest rows."""
        latest = self.latest_number()
        number = 0 if latest is None else latest + 1
        folder = f"{self.root}/rows/snapshot-{number:06d}"
        df.select(*self.schema.fieldNames()).withColumn(BUCKET_COLUMN, self._bucket()).hint("rebalance", BUCKET_COLUMN) \
            .write.mode("overwrite").partitionBy(BUCKET_COLUMN).parquet(folder)
        stored = self.spark.read.schema(StructType([*self.schema.fields, StructField(BUCKET_COLUMN, IntegerType())])).parquet(literal_path(folder))
        written = stored.groupBy(F.col(BUCKET_COLUMN).alias("bucket")).agg(
            F.count(F.lit(1)).alias("rows"), F.max(self.stamp).alias("newest")).collect()
        rows = [(r.bucket, f"{folder}/{BUCKET_COLUMN}={r.bucket}", r.rows, r.newest) for r in written]
        manifest = self.spark.createDataFrame([*rows, *map(tuple, untouched)], MANIFEST)
        return self.manifests.write(manifest.coalesce(1), number)

    def delete_older(self) -> None:
        """Delete the snapshots before the newest that this object wrote, and the row folders that
        no snapshot left refers to."""
        *older, newest = self.manifests.numbers()
        mine = [n for n in older if self.manifests.made(n)]
        kept = {r.folder.rsplit("/", 1)[0] for n in {*older, newest} - set(mine) for r in self.manifest(n)}
        for number in mine:
            folder = f"{self.root}/rows/snapshot-{number:06d}"
            if folder not in kept:
                fs, path = file_system(self.spark, folder)
                fs.delete(path, True)
            self.manifests.delete(number)

    def merge(self, changes: DataFrame) -> int:
        """Replace the rows of every key in ``changes``, a written table, and add its rows."""
        touched = {r.bucket for r in changes.select(self._bucket().alias("bucket")).distinct().collect()}
        before = self.manifest()
        target = self._rows([r for r in before if r.bucket in touched])
        return self.write(upsert(target, changes, [self.key]), [r for r in before if r.bucket not in touched])


SNAPSHOT_COLUMN = "_snapshot"


class MergeLog:
    """A table merged by key, whose snapshots each store only the rows that their merge brought in.

    The first snapshot is stored in full. A later one is what the full one before it holds, with the
    rows of every key replaced by those of its last change up to then; that merge is done when the
    snapshot is read. So a merge costs as much as its changes, however large the table is, and the
    changes of many snapshots can be written by one job, each to its own partition.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str):
        self.spark, self.root, self.schema, self.key = spark, root.rstrip("/"), schema, key
        self.full = SnapshotTable(spark, f"{self.root}/full", schema)
        self.changes = f"{self.root}/changes"
        self._made: set[int] = set()

    def _changed(self) -> list[int]:
        """The snapshots that are stored as changes, oldest first."""
        start = f"{SNAPSHOT_COLUMN}="
        return sorted(int(name.removeprefix(start)) for name in list_children(self.spark, self.changes) if name.startswith(start))

    def numbers(self) -> list[int]:
        """The complete snapshots, oldest first."""
        return sorted({*self.full.numbers(), *self._changed()})

    def latest_number(self) -> int | None:
        return max(self.numbers(), default=None)

    def write_changes(self, changes: DataFrame, numbers: Iterable[int]) -> None:
        """Write the snapshots ``numbers``: each is the one before it, merged with the rows of
        ``changes`` that carry its number. Those have a key once."""
        changes.select(*self.schema.fieldNames(), SNAPSHOT_COLUMN).hint("rebalance", SNAPSHOT_COLUMN).write \
            .mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(SNAPSHOT_COLUMN).parquet(self.changes)
        fs, _ = file_system(self.spark, self.changes)
        for number in {*numbers} - {*self._changed()}:  # a merge that changed nothing leaves a snapshot, too
            fs.mkdirs(self._folder(number))
        self._made.update(numbers)

    def _folder(self, number: int):
        return file_system(self.spark, f"{self.changes}/{SNAPSHOT_COLUMN}={number}")[1]

    def parts(self, number: int | None = None) -> tuple[DataFrame, DataFrame]:
        """The last full snapshot up to ``number`` (or the newest) and all changes since, with their snapshot."""
        number = self.latest_number() if number is None else number
        start = max((n for n in self.full.numbers() if n <= number), default=None) if number is not None else None
        base = self.spark.createDataFrame([], self.schema) if start is None else self.full.read(start)
        stored = StructType([*self.schema.fields, StructField(SNAPSHOT_COLUMN, IntegerType())])
        if start is None or not any(start < n <= number for n in self._changed()):
            return base, self.spark.createDataFrame([], stored)
        later = F.col(SNAPSHOT_COLUMN)
        return base, self.spark.read.schema(stored).parquet(self.changes).where((later > start) & (later <= number))

    def read(self, number: int | None = None) -> DataFrame:
        """The given or newest snapshot; an empty table when there is none."""
        base, changes = self.parts(number)
        return upsert(base, latest_per_key(changes, [self.key], [SNAPSHOT_COLUMN], self.schema.fieldNames()), [self.key])

    def row_counts(self) -> dict[int, int]:
        """Rows of every snapshot there is, from one pass over the keys.

        A key has its rows of the full snapshot until its first change, and one row from then on.
        """
        base, changes = self.parts()
        before = base.groupBy(self.key).agg(F.count(F.lit(1)).alias("before"))
        first = changes.groupBy(self.key).agg(F.min(SNAPSHOT_COLUMN).alias("first"))
        gained = {r.first: r.gained for r in first.join(before, self.key, "left").groupBy("first").agg(
            F.sum(1 - F.coalesce("before", F.lit(0))).alias("gained")).collect()}
        rows, counts = base.count(), {}
        for number in self.numbers():
            rows += gained.get(number, 0)
            counts[number] = rows
        return counts

    def delete_before(self, number: int) -> None:
        """Delete the snapshots before ``number``, which is stored in full first. All of them must
        have been written by this object."""
        if number not in self.full.numbers():
            self.full.write(self.read(number), number)
        for old in self.full.numbers():
            if old < number:
                self.full.delete(old)
        fs, _ = file_system(self.spark, self.changes)
        for old in self._changed():
            if old <= number:
                if old not in self._made:
                    raise PermissionError(f"snapshot {old} of {self.root} was not written by this run")
                fs.delete(self._folder(old), True)


class RawTable:
    """An append-only raw table partitioned by lake file version."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    @property
    def stored_schema(self) -> StructType:
        return StructType([*self.schema.fields, StructField(VERSION_COLUMN, StringType(), True)])

    def exists(self) -> bool:
        return path_exists(self.spark, self.root)

    def read(self) -> DataFrame:
        """Every stored row, with its version column."""
        if not self.exists():
            return self.spark.createDataFrame([], self.stored_schema)
        return open_files(self.spark, [self.root], self.stored_schema)

    def replace_versions(self, rows: DataFrame) -> None:
        """Write rows carrying ``_file_version``; each version present replaces its partition.

        Uses dynamic partition overwrite, so versions not present are untouched. The rebalance
        hint gathers each version's rows into few tasks (few files per partition) while
        adaptive execution still splits a very large lake file over several tasks.
        """
        (rows.select(*self.stored_schema.fieldNames()).hint("rebalance", VERSION_COLUMN).write
         .mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(VERSION_COLUMN).parquet(self.root))

    def empty_version(self, version: str) -> None:
        """Replace a version's rows by none."""
        self.spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(f"{self.root}/{VERSION_COLUMN}={version}")

    def append(self, rows: DataFrame, version: str) -> None:
        """Untracked append: rows go to a fresh partition, so running twice adds them twice."""
        tagged = rows.withColumn(VERSION_COLUMN, F.lit(version))
        (tagged.select(*self.stored_schema.fieldNames()).write
         .mode("append").partitionBy(VERSION_COLUMN).parquet(self.root))
