"""Hash-bucketed tables, where a key's folder is computed from its hash instead of found by a scan.

A partition with n buckets stores a row in ``bucket=<n + hash mod n>``. It starts with one bucket, and n doubles
whenever the buckets exceed their target size, so a small tenant has one file and a very large one has thousands of
similar size. As in a hash table, doubling rehashes the whole partition, at an amortized constant cost per added row.

n can be inferred from the folder names, since ``bucket=2``, ``bucket=4`` and so on exist up to ``bucket=<n>``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from carelake.functions.frames import KeyBounds, drop_matching, keep_matching, union_all
from carelake.storage.folders import Folder
from carelake.storage.tables import COMPACTION_INTERVAL, Table

BUCKET_BYTES = 16 << 20

# Parquet skips the pages of a sorted file that cannot contain a key, so a point lookup reads about this many rows.
_PAGE_ROWS = 200


class BucketSelection(NamedTuple):
    """Selected buckets as (partition, bucket ID) pairs, with the bucket ``counts`` of their partitions."""

    chosen: list[tuple[str, int]]
    counts: dict[str, int]


class BucketedTable(Table):
    """A table in which looking up or updating k keys reads at most k folders of about ``target_bytes`` each.

    At most one partition column is supported. Rows are hashed by ``sort_by`` if given, which co-locates rows with
    equal values, and otherwise by key. Rows with a null ``sort_by`` value fall back to the key hash.

    A scope that lacks a hash column selects all buckets in its partitions. Rows passed to ``replace`` must be
    within its scope.
    """

    PART = "bucket"

    def __init__(
        self,
        folder: Folder,
        schema: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        target_bytes: int = BUCKET_BYTES,
    ):
        if len(partition_by) > 1:
            raise ValueError("A bucketed table has at most one partition column.")
        super().__init__(folder, schema, key, partition_by, sort_by, target_bytes)
        self._hashed = list(sort_by) or self._row_key

    def compact(self) -> None:
        """Compact the small files in every bucket without changing the data."""
        self.recover()
        self._tidy(self._all_buckets(None), small_files=2)

    def _near(self, scope: DataFrame) -> tuple[DataFrame, DataFrame]:
        bounds = self._bounds(scope, *self.partition_by)
        existing = self._read_buckets(self._buckets_of(scope, bounds.partitions))
        return existing, existing.where(bounds.condition)

    def _add(self, df: DataFrame, scope: DataFrame) -> None:
        self._append(
            df,
            (
                self._buckets_of(scope, self._partitions_in(scope))
                if self.folder.exists()
                else None
            ),
        )

    def _add_new(self, df: DataFrame) -> None:
        bounds = self._bounds(df.select(*self._locators), *self.partition_by)
        buckets = self._buckets_of(df, bounds.partitions)
        self._append(
            drop_matching(
                df, self._read_buckets(buckets).where(bounds.condition), self.key
            ),
            buckets,
        )

    def _append(self, df: DataFrame, buckets: BucketSelection | None) -> None:
        """Append a file to each bucket that receives rows. ``buckets`` may be None on the table's first write."""
        self._save(
            self._by_folder(self._placed(df, buckets.counts if buckets else {})),
            "append",
        )
        self._tidy(buckets or self._all_buckets(None), COMPACTION_INTERVAL)

    def _exchange(
        self, scope: DataFrame, replace_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the scope's buckets in one staged step, whether or not they already contain any of its keys.

        A large scope cannot be broadcast, so existing rows are prefiltered with its Bloom filter before the join.
        """
        buckets = self._buckets_of(scope, self._partitions_in(scope))
        existing = self._read_buckets(buckets)
        is_large = (
            sum(sum(folder.file_sizes()) for folder in self._folders(buckets).values())
            > self.target_bytes
        )
        candidates, unaffected = (
            self._sifted(existing, scope) if is_large else (existing, existing.limit(0))
        )
        matched, unmatched = (
            join_fn(candidates, scope, scope.columns)
            for join_fn in (keep_matching, drop_matching)
        )
        incoming = self._placed(replace_fn(matched.drop(self.PART)), buckets.counts)
        # Fail on rows outside the selected buckets: they would overwrite a bucket whose existing rows were not read.
        in_scope = F.concat_ws("/", self._partition(), self.PART).isin(
            [f"{name}/{n}" for name, n in buckets.chosen]
        )
        bucket_id = F.when(in_scope, F.col(self.PART)).otherwise(
            F.raise_error("A row lies outside the scope.")
        )
        self._swap(
            existing,
            unaffected,
            unmatched.union(incoming.withColumn(self.PART, bucket_id)),
            is_large,
        ).remove()
        self._tidy(buckets, COMPACTION_INTERVAL)

    def _tidy(self, buckets: BucketSelection, small_files: int) -> None:
        """Compact buckets that have at least ``small_files`` small files, and rehash oversized partitions.

        The bucket count is based on total partition size, so one skewed bucket cannot trigger repeated doubling.
        """
        fragmented, oversized = [], set()
        for (name, bucket_id), folder in self._folders(buckets).items():
            sizes = folder.file_sizes()
            if sum(size < self.target_bytes / 2 for size in sizes) >= small_files:
                fragmented.append((name, bucket_id))
            elif sum(sizes) > self.target_bytes:
                oversized.add(name)
        if fragmented:
            existing = self._read_buckets(buckets._replace(chosen=fragmented))
            self._rewrite(existing, existing)
        if oversized:
            folders = self._partition_folders()
            targets = {
                name: 1 << (2 * folders[name].size() // self.target_bytes).bit_length()
                for name in oversized
            }
            if new_counts := {
                name: count
                for name, count in targets.items()
                if count > buckets.counts[name]
            }:
                self._rehash(new_counts)

    def _rehash(self, bucket_counts: Mapping[str, int]) -> None:
        """Redistribute whole partitions across more buckets.

        The power-of-two folders that encode the bucket count are created even if they receive no rows.
        """
        existing = self._read_buckets(self._all_buckets(list(bucket_counts)))
        powers = F.transform(
            F.sequence(F.lit(0), F.bit_count(self._count(bucket_counts) - 1)),
            lambda n: F.pow(2, n),
        )
        marker_ids = F.explode(powers.cast("array<bigint>").cast("array<string>"))
        marker_buckets = (
            existing.select(*self.partition_by)
            .distinct()
            .withColumn(self.PART, marker_ids)
        )
        self._rewrite(
            union_all(existing, marker_buckets), self._placed(existing, bucket_counts)
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return super()._writer(df).option("parquet.page.row.count.limit", _PAGE_ROWS)

    def _partitions_in(self, scope: DataFrame) -> list[str] | None:
        partition_cols = [name for name in self.partition_by if name in scope.columns]
        return (
            KeyBounds.of(scope.select(*partition_cols), *partition_cols).partitions
            if partition_cols
            else None
        )

    def _all_buckets(self, partitions: Sequence[str] | None) -> BucketSelection:
        """Return all buckets of the given partitions, written or not, or of every existing partition if None."""
        folders = self._partition_folders()
        counts = dict.fromkeys(
            folders if partitions is None or not self.partition_by else partitions, 1
        )
        for name in counts.keys() & folders.keys():
            while (folders[name] / f"{self.PART}={2 * counts[name]}").exists():
                counts[name] *= 2
        return BucketSelection(
            [
                (name, n)
                for name, count in counts.items()
                for n in range(count, 2 * count)
            ],
            counts,
        )

    def _buckets_of(
        self, scope: DataFrame, partitions: Sequence[str] | None
    ) -> BucketSelection:
        """Return the buckets that the scope's rows hash to, collecting at most one row per bucket to the driver."""
        buckets = self._all_buckets(partitions)
        if len(buckets.chosen) == len(buckets.counts) or not set(self._hashed) <= set(
            scope.columns
        ):
            return buckets
        if set(self.partition_by) <= set(scope.columns):
            scope_buckets = scope.select(
                self._partition(), self._bucket(scope, self._count(buckets.counts))
            )
            return buckets._replace(
                chosen=[tuple(row) for row in scope_buckets.distinct().collect()]
            )
        candidate_ids = F.array(
            *(
                self._bucket(scope, F.lit(count))
                for count in set(buckets.counts.values())
            )
        )
        bucket_ids = {
            n for (n,) in scope.select(F.explode(candidate_ids)).distinct().collect()
        }
        return buckets._replace(
            chosen=[(name, n) for name, n in buckets.chosen if n in bucket_ids]
        )

    def _read_buckets(self, buckets: BucketSelection) -> DataFrame:
        return self._read_folders(
            [folder for folder in self._folders(buckets).values() if folder.exists()]
        )

    def _folders(self, buckets: BucketSelection) -> dict[tuple[str, int], Folder]:
        folders = self._partition_folders()
        return {
            (name, n): folders[name] / f"{self.PART}={n}"
            for name, n in buckets.chosen
            if name in folders
        }

    def _partition_folders(self) -> dict[str, Folder]:
        return (
            self.folder.partitions(*self.partition_by)
            if self.partition_by
            else {"": self.folder}
        )

    def _partition(self) -> Column:
        return (
            F.col(*self.partition_by).cast("string") if self.partition_by else F.lit("")
        )

    def _count(self, bucket_counts: Mapping[str, int]) -> Column:
        """Return an expression for the number of buckets in each row's partition."""
        names_by_count = defaultdict(list)
        for name, count in bucket_counts.items():
            names_by_count[count].append(name)
        cases = (
            F.when(self._partition().isin(names), count)
            for count, names in names_by_count.items()
            if count > 1
        )
        return F.coalesce(*cases, F.lit(1))

    def _placed(self, df: DataFrame, bucket_counts: Mapping[str, int]) -> DataFrame:
        return self._conform(df).withColumn(
            self.PART, self._bucket(df, self._count(bucket_counts)).cast("string")
        )

    def _bucket(self, df: DataFrame, num_buckets: Column) -> Column:
        hashed = self._hash_of(self._hashed)
        if set(self._row_key) <= set(df.columns):
            hashed = F.when(
                reduce(or_, map(F.isnull, self._hashed)), self._hash_of(self._row_key)
            ).otherwise(hashed)
        return num_buckets + F.pmod(hashed, num_buckets)
