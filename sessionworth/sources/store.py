"""Merge-on-read upserts on plain Parquet, for jobs that make small updates to large tables.

Each table is hash-bucketed by key. An upsert writes only the changed rows to a new part; a lookup
reads only the buckets of the requested keys and returns the latest row per key. A small commit
file lists the active parts of every table in the store and records the job's progress, so tables
and progress are updated atomically.

A store supports one writer at a time. It never deletes data, because readers may still be using an
older commit; ``superseded`` lists the directories that a retention job can remove.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionworth.operators.key_filter import semi_join_by_keys, prefilter_by_keys
from sessionworth.sources import files

_BUCKET_PREFIX = "_bucket="
# Above this bucket count, writing one file per task and bucket would create too many small files.
_SMALL_BUCKET_COUNT = 64
# Stored tables are mostly IDs, which even the fastest Zstandard level compresses more than Snappy.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


class TableStore:
    """A snapshot of the tables under ``path`` at the latest commit, plus this instance's writes.

    A bucket is compacted into one part when its part count exceeds a threshold of at most
    ``max_parts``. New tables have ``spark.sessionworth.storeBuckets`` buckets, by default one per
    cluster core.

    Rows are rebalanced by bucket before writing. Full table loads produce large enough files
    without that shuffle, so ``bulk`` mode skips it unless the bucket count is high.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_parts: int = 32, *, bulk: bool = False
    ):
        self._spark = spark
        self._path = path
        self._max_parts = max_parts
        self._bulk = bulk
        self._commits = self._count_commits()
        last_commit = (
            files.read_json(spark, self._commit_file(self._commits - 1))
            if self._commits
            else {}
        )
        self._tables: dict[str, dict[str, Any]] = last_commit.get("tables", {})
        self.progress: dict[str, Any] = last_commit.get("progress", {})

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def claim(self, **job_identity: Any) -> None:
        """Record the owning job's identity. Raises ``ValueError`` if a stored value differs."""
        for name, value in job_identity.items():
            if self.progress.setdefault(name, value) != value:
                raise ValueError(
                    f"{self._path} has the {name} {self.progress[name]}, not {value}"
                )

    def read(self, table: str) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(table, self._versions(table))

    def lookup(self, table: str, keys_df: DataFrame, *key_exprs: str) -> DataFrame:
        """Return the latest rows matching ``keys_df`` on ``key_exprs`` (SQL over key columns)."""
        versions = self._versions(table, self._buckets_of(table, keys_df, key_exprs))
        return self._newest(table, semi_join_by_keys(versions, keys_df, *key_exprs))

    def keys(self, table: str) -> DataFrame:
        """Return the table's keys without a shuffle. Each key appears once per stored version."""
        return self._versions(table).select(*self._tables[table]["keys"])

    def upsert(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        bucket_by: Sequence[str] = (),
    ) -> DataFrame:
        """Upsert ``df``, which must have one row per key, and return the written rows.

        Rows are bucketed by the first key column unless ``bucket_by`` is given. They become
        visible to other readers after ``commit``.
        """
        default_buckets = str(self._spark.sparkContext.defaultParallelism)
        metadata = self._tables.get(table) or {
            "keys": list(keys),
            "bucket_by": list(bucket_by or keys[:1]),
            "buckets": int(
                self._spark.conf.get("spark.sessionworth.storeBuckets", default_buckets)
            ),
            "schema": df.selectExpr("*", "0L AS _version").schema.jsonValue(),
            "versions": 0,
            "parts": {},
        }
        version = metadata["versions"]
        part = f"{table}/{version}-{uuid4().hex}"
        bucketed_df = df.withColumns(
            {"_version": F.expr(f"{version}L"), "_bucket": _bucket(metadata)}
        )
        if not self._bulk or metadata["buckets"] > _SMALL_BUCKET_COUNT:
            bucketed_df = bucketed_df.hint("rebalance", "_bucket")
        bucketed_df.write.options(**_COMPRESSION_OPTIONS).parquet(
            f"{self._path}/{part}", None, "_bucket"
        )
        new_parts = {part: self._stored_buckets(part)}
        self._tables[table] = metadata | {
            "versions": version + 1,
            "parts": metadata["parts"] | new_parts,
        }
        return self._scan(table, new_parts).drop("_version")

    def add_new(
        self,
        table: str,
        df: DataFrame,
        key_cols: Sequence[str],
        bucket_by: Sequence[str] = (),
    ) -> DataFrame:
        """Insert and return the rows whose key is not stored yet. Stored rows are never updated."""
        if table in self:
            existing_df = self._versions(table, self._buckets_of(table, df, key_cols))
            df = df.join(
                prefilter_by_keys(existing_df, df, *key_cols),
                list(key_cols),
                "left_anti",
            )
        return self.upsert(table, df, keys=(), bucket_by=bucket_by or key_cols)

    def commit(self, **progress: Any) -> None:
        """Atomically commit all pending writes together with the given ``progress`` entries."""
        for table in self._tables:
            self._compact(table)
        self.progress |= progress
        manifest = {"progress": self.progress, "tables": self._tables}
        files.write_json(self._spark, self._commit_file(self._commits), manifest)
        self._commits += 1

    def superseded(self) -> list[str]:
        """List unreferenced bucket directories. Delete them only while no writer is running."""
        return [
            f"{self._path}/{table}/{name}/{_BUCKET_PREFIX}{bucket}"
            for table, metadata in self._tables.items()
            for name in files.list_dir(self._spark, f"{self._path}/{table}")
            for bucket in self._stored_buckets(f"{table}/{name}")
            if bucket not in metadata["parts"].get(f"{table}/{name}", ())
        ]

    def _compact(self, table: str) -> None:
        """Compact buckets over their part limit. Staggered limits spread this across commits."""
        metadata = self._tables[table]
        stagger_range = self._max_parts // 2 or 1
        part_counts = Counter(
            bucket for buckets in metadata["parts"].values() for bucket in buckets
        )
        to_compact = {
            bucket
            for bucket in part_counts
            if part_counts[bucket] > self._max_parts - bucket % stagger_range
        }
        if to_compact:
            latest_df = self._newest(table, self._versions(table, to_compact))
            remaining_parts = {
                part: sorted(set(buckets) - to_compact)
                for part, buckets in metadata["parts"].items()
            }
            metadata["parts"] = {
                part: buckets for part, buckets in remaining_parts.items() if buckets
            }
            self.upsert(table, latest_df, metadata["keys"])

    def _newest(self, table: str, versions: DataFrame) -> DataFrame:
        metadata = self._tables[table]
        if metadata["keys"] and len(metadata["parts"]) > 1:
            version_window = Window.partitionBy(*metadata["keys"]).orderBy(
                F.desc("_version")
            )
            ranked_df = versions.withColumn("_age", F.row_number().over(version_window))
            versions = ranked_df.filter("_age = 1").drop("_age")
        return versions.drop("_version")

    def _buckets_of(
        self, table: str, keys_df: DataFrame, key_exprs: Sequence[str]
    ) -> set[int] | None:
        """Return the buckets for ``keys_df``, or None if ``key_exprs`` omits a bucketing column."""
        metadata = self._tables[table]
        if not set(metadata["bucket_by"]) <= set(key_exprs):
            return None
        return {
            bucket
            for (bucket,) in keys_df.select(_bucket(metadata)).distinct().collect()
        }

    def _stored_buckets(self, part: str) -> list[int]:
        names = files.list_dir(self._spark, f"{self._path}/{part}")
        return sorted(
            int(name.removeprefix(_BUCKET_PREFIX))
            for name in names
            if name.startswith(_BUCKET_PREFIX)
        )

    def _versions(
        self, table: str, buckets: Collection[int] | None = None
    ) -> DataFrame:
        parts = {
            part: [
                bucket
                for bucket in active_buckets
                if buckets is None or bucket in buckets
            ]
            for part, active_buckets in self._tables[table]["parts"].items()
        }
        return self._scan(table, parts)

    def _scan(self, table: str, parts: Mapping[str, Sequence[int]]) -> DataFrame:
        """Read ``parts`` in one scan, as the optimizer would push a join into each union branch."""
        directories = []
        for part, buckets in parts.items():
            is_full_part = buckets == self._stored_buckets(part)
            directories += (
                [part]
                if is_full_part
                else [f"{part}/{_BUCKET_PREFIX}{bucket}" for bucket in buckets]
            )
        reader = self._spark.read.schema(
            StructType.fromJson(self._tables[table]["schema"])
        )
        paths = (f"{self._path}/{directory}" for directory in directories)
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _commit_file(self, commit_id: int) -> str:
        return f"{self._path}/commits/{commit_id}.json"

    def _count_commits(self) -> int:
        """Count commits by exponential search. IDs are contiguous, so no listing is needed."""

        def is_missing(commit_id: int) -> bool:
            return not files.exists(self._spark, self._commit_file(commit_id))

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound), True, lo=(upper_bound + 1) // 2, key=is_missing
        )


def _bucket(metadata: Mapping[str, Any]) -> Column:
    """Return the bucket ID column. Hashes depend on type, so keys are cast to the stored types."""
    schema = StructType.fromJson(metadata["schema"])
    bucket_cols = (
        F.col(name).cast(schema[name].dataType) for name in metadata["bucket_by"]
    )
    return F.pmod(F.xxhash64(*bucket_cols), F.lit(metadata["buckets"]))
