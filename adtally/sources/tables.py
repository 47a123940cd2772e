"""Versioned Parquet output tables with copy-on-write updates and atomic commits.

Parquet cannot be updated in place, and an interrupted overwrite leaves a partial table. Data is
therefore written to new directories and committed through a small manifest file that lists the
current ones: readers never see a partial update, and an interrupted job can safely be rerun.

A table supports one writer at a time. Each writer deletes only the obsolete files it created.
"""

from __future__ import annotations

import json
from collections import Counter, deque
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field, replace
from math import ceil
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.schemas import TableSpec
from adtally.sources.files import DataFile, Location, CreatedFileTracker
from adtally.sources.source import Source

BUCKET_BYTES = 256 * 2**20
MAX_BUCKETS = 2**16
SLICES_PER_CORE = 8

# Minimum salted slices per partition in an upsert, and the number of consecutive days that share a salt.
UPSERT_SLICES = 64
SLICE_DAYS = 14

# A log's last segment is rewritten on each append until it reaches this size.
SEGMENT_BYTES = 16 * 2**20

# Number of versions whose files are retained for in-flight readers.
RETAINED_VERSIONS = 4


class Epoch(NamedTuple):
    """Identifier of a streaming query's micro-batch, stable across replays."""

    stream: str
    number: int


@dataclass(frozen=True)
class Version:
    """Table manifest: each partition's directory and size, and each stream's last committed micro-batch."""

    number: int = 0
    buckets: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    sizes: dict[str, int] = field(default_factory=dict)
    epochs: dict[str, int] = field(default_factory=dict)

    def includes(self, epoch: Epoch) -> bool:
        return self.epochs.get(epoch.stream, -1) >= epoch.number


def create_empty_df(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Create an empty DataFrame with the table's schema."""
    null_exprs = [
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in spec.types.items()
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


class _VersionedStore:
    """Parquet directories under ``root``, with a manifest that lists those in the current version."""

    def __init__(self, root: Location, spec: TableSpec):
        self.spark = root.spark
        self.root = root
        self.spec = spec
        self._own = CreatedFileTracker(root)
        self._recent: deque[set[str]] = deque(maxlen=RETAINED_VERSIONS)

    def current(self) -> Version:
        manifests = [
            name for name in (self.root / "versions").names() if name.endswith(".json")
        ]
        return (
            Version(
                **json.loads((self.root / f"versions/{max(manifests)}").read_text())
            )
            if manifests
            else Version()
        )

    def exists(self) -> bool:
        return self.current().number > 0

    def has_applied(self, epoch: Epoch) -> bool:
        return self.current().includes(epoch)

    def next_epoch(self, stream: str) -> Epoch:
        """Return the epoch for a batch job's next run. It only advances once a run commits."""
        return Epoch(stream, self.current().epochs.get(stream, -1) + 1)

    def folders(self) -> list[str]:
        """List the current version's Parquet directories, for external readers and retention."""
        return sorted(
            f"{self.root.path}/{folder}" for folder in self.current().folders.values()
        )

    def files(self) -> list[DataFile]:
        return [
            file
            for folder in self.folders()
            for file in Location(self.spark, folder).data_files()
        ]

    def _scan(self, version: Version, partitions: Iterable[str]) -> DataFrame:
        paths = [
            f"{self.root.path}/{version.folders[partition]}"
            for partition in partitions
            if partition in version.folders
        ]
        return (
            self.spark.read.schema(self.spec.ddl).parquet(*paths)
            if paths
            else create_empty_df(self.spark, self.spec)
        )

    def _after(
        self,
        base: Version,
        dropped: Iterable[str],
        written: dict[str, str],
        epoch: Epoch | None,
    ) -> Version:
        retained = base.folders.keys() - set(dropped)
        self._own.add(written.values())
        return replace(
            base,
            number=base.number + 1,
            folders={partition: base.folders[partition] for partition in retained}
            | written,
            sizes={partition: base.sizes.get(partition, 0) for partition in retained}
            | {
                partition: (self.root / folder).size()
                for partition, folder in written.items()
            },
            epochs=base.epochs | ({epoch.stream: epoch.number} if epoch else {}),
        )

    def _publish(self, version: Version) -> None:
        manifest_path = f"versions/{version.number:012d}.json"
        temp_file = self.root / f"versions/_{uuid4().hex}"
        temp_file.create_text(json.dumps(asdict(version)))
        if not temp_file.publish_as(self.root / manifest_path):
            raise RuntimeError(
                f"another job is writing {self.spec.name}; a table has one writer at a time"
            )
        self._own.add([manifest_path])
        self._recent.append({manifest_path, *version.folders.values()})
        self._own.remove_all_but(set().union(*self._recent))


class Table(_VersionedStore):
    """A table partitioned by day and hash bucket, so that an update rewrites few partitions.

    Before the first write, reads return the same table from ``seed``, or an empty DataFrame. Unless
    ``buckets`` fixes the bucket count, the table is rebucketed when buckets reach twice their target size.
    """

    def __init__(
        self,
        root: Location,
        spec: TableSpec,
        seed: Source | None = None,
        buckets: int | None = None,
    ):
        super().__init__(root, spec)
        self._seed = seed
        self._buckets = buckets

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current version, pruned to the partitions that the rows of ``near`` map to, if given."""
        version = self.current()
        if not version.number:
            return (
                self._seed.read(self.spec)
                if self._seed
                else create_empty_df(self.spark, self.spec)
            )
        return self._scan(
            version, version.folders if near is None else self._touched(version, near)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.update(lambda _: df)

    def update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        near: DataFrame | None = None,
        epoch: Epoch | None = None,
        audit: Callable[[DataFrame], None] | None = None,
        fresh: DataFrame | None = None,
    ) -> None:
        """Replace the stored rows with ``transform(stored)``, at most once per ``epoch``.

        ``near`` holds the ``day_by`` and ``bucket_by`` values of every inserted, updated or deleted row;
        other partitions are left untouched. ``audit`` validates the new version before the commit and can
        raise to abort it. ``fresh`` rows are upserted into the transformed data without an extra shuffle,
        replacing all rows with the same key.
        """
        base = self.current()
        if epoch and base.includes(epoch):
            return
        if near is not None and self._bucket_count(base) < 2 * base.buckets:
            affected_partitions = self._touched(base, near)
            buckets = base.buckets
        else:
            affected_partitions = set(base.folders)
            buckets = self._bucket_count(base, self._seed)
        stored = self._scan(base, affected_partitions) if base.number else self.read()
        written = self._write(transform(stored), buckets, fresh)
        version = self._after(
            replace(base, buckets=buckets), affected_partitions, written, epoch
        )
        if audit:
            audit(self._scan(version, version.folders))
        self._publish(version)

    def _bucket_count(self, base: Version, seed: Source | None = None) -> int:
        """Compute the bucket count for the largest day, or for the whole table if not partitioned by day."""
        if self.spec.bucket_by is None:
            return 1
        bytes_per_day = Counter()
        for partition, size in base.sizes.items():
            bytes_per_day[partition.rpartition("_")[0]] += size
        size = max(0, *bytes_per_day.values(), seed.size(self.spec) if seed else 0)
        min_buckets = (
            1
            if self.spec.day_by
            else ceil(self.spark.sparkContext.defaultParallelism / 2)
        )
        return min(self._buckets or max(size // BUCKET_BYTES, min_buckets), MAX_BUCKETS)

    def _part(self, buckets: int) -> Column:
        bucket = (
            F.pmod(F.xxhash64(self.spec.bucket_by), F.lit(buckets))
            if buckets > 1
            else F.lit(0)
        )
        day = F.col(self.spec.day_by).cast("date") if self.spec.day_by else F.lit(None)
        return F.concat_ws("_", day.cast("string"), bucket.cast("string"))

    def _touched(self, version: Version, near: DataFrame) -> set[str]:
        """Collect affected partition names. The result is bounded by partition count, not the size of ``near``."""
        return {
            row[0]
            for row in near.select(self._part(version.buckets)).distinct().collect()
        }

    def _rebalanced(self, df: DataFrame, buckets: int, num_slices: int) -> DataFrame:
        """Salt each partition into slices, then rebalance to split oversized slices and coalesce small ones."""
        salt = F.pmod(F.hash(*(self.spec.key or self.spec.columns)), F.lit(num_slices))
        return df.withColumns({"part": self._part(buckets), "slice": salt}).hint(
            "rebalance", "part", "slice"
        )

    def _upserted(
        self, df: DataFrame, fresh: DataFrame, buckets: int, num_slices: int
    ) -> DataFrame:
        """Upsert ``fresh`` into ``df``. The salt co-locates equal keys, and adjacent days for better compression."""
        key, is_update = self.spec.key, F.col("is_fresh")
        if not key or not {self.spec.bucket_by, self.spec.day_by} <= {*key, None}:
            raise ValueError(
                f"an upsert needs a key that decides a row's part, and {self.spec.name} has none"
            )
        salt_cols = [
            (
                F.floor(F.unix_date(name) / SLICE_DAYS)
                if self.spec.types[name] == "date"
                else name
            )
            for name in key
        ]
        salt = F.pmod(F.xxhash64(*salt_cols), F.lit(max(num_slices, UPSERT_SLICES)))
        # Match the file sort order so that the window and the write share one sort.
        key_window = Window.partitionBy(
            "part", *sorted(key, key=[*self.spec.sort_by, *key].index), "slice"
        )
        return (
            df.withColumn("is_fresh", F.lit(False))
            .union(fresh.select(*self.spec.columns, F.lit(True)))
            .withColumns({"part": self._part(buckets), "slice": salt})
            .repartition("part", "slice")
            .withColumn("stays", is_update == F.max(is_update).over(key_window))
            .filter("stays")
        )

    def _write(
        self, df: DataFrame, buckets: int, fresh: DataFrame | None
    ) -> dict[str, str]:
        data_path = f"data/{uuid4().hex}"
        folder = self.root / data_path
        df = df.select(self.spec.columns)
        if buckets == 1 and not self.spec.day_by and fresh is None:
            df.write.parquet(folder.path)
            return {"0": data_path}
        # With few partitions, salt each into slices so that even the largest is spread across all cores.
        num_slices = (
            1
            if self.spec.day_by
            else ceil(
                SLICES_PER_CORE * self.spark.sparkContext.defaultParallelism / buckets
            )
        )
        if fresh is None:
            df = self._rebalanced(df, buckets, num_slices)
        else:
            df = self._upserted(df, fresh, buckets, num_slices)
        (
            df.select(*self.spec.columns, "part")
            .sortWithinPartitions("part", *self.spec.sort_by)
            .write.partitionBy("part")
            .parquet(folder.path)
        )
        self._own.add([data_path])
        return {
            entry.removeprefix("part="): f"{data_path}/{entry}"
            for entry in folder.names()
            if entry.startswith("part=")
        }


class Log(_VersionedStore):
    """An append-only table with one entry per micro-batch. Small entries are compacted into one segment."""

    def __init__(self, root: Location, spec: TableSpec):
        super().__init__(
            root,
            replace(spec, types={**spec.types, "stream": "string", "epoch": "bigint"}),
        )

    def append(self, df: DataFrame, epoch: Epoch) -> None:
        """Append an epoch's rows idempotently. A replay overwrites the rows of the interrupted attempt."""
        base = self.current()
        segments = sorted(
            partition
            for partition in base.folders
            if partition.rpartition("_")[0] == epoch.stream
        )
        if segments and (
            base.includes(epoch) or base.sizes[segments[-1]] < SEGMENT_BYTES
        ):
            segment = segments[-1]
        else:
            segment = f"{epoch.stream}_{epoch.number:012d}"
        entry_df = df.withColumns(
            {"stream": F.lit(epoch.stream), "epoch": F.lit(epoch.number).cast("bigint")}
        )
        segment_df = entry_df.select(self.spec.columns)
        if segment in base.folders:
            segment_df = (
                self._scan(base, [segment])
                .filter(F.col("epoch") != epoch.number)
                .union(segment_df)
                .hint("rebalance")
            )
        data_path = f"data/{uuid4().hex}"
        sorted_df = (
            segment_df.sortWithinPartitions(*self.spec.sort_by)
            if self.spec.sort_by
            else segment_df
        )
        sorted_df.write.parquet(f"{self.root.path}/{data_path}")
        self._publish(self._after(base, [], {segment: data_path}, epoch))

    def entries(self) -> DataFrame:
        """Return all rows, each with the ``stream`` and ``epoch`` that appended it."""
        version = self.current()
        return self._scan(version, version.folders)

    def before(self, epoch: Epoch) -> DataFrame:
        """Return the entries from earlier micro-batches of the same stream."""
        return self.entries().filter(
            (F.col("stream") == epoch.stream) & (F.col("epoch") < epoch.number)
        )

    def read(self) -> DataFrame:
        return self.entries().drop("stream", "epoch")
