"""Merge-on-read upserts on plain Parquet, using a partitioned snapshot and versioned change batches."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    max_by,
    pmod,
    regexp_extract,
    struct,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import DateType, StructType

from tillbook.sources import files
from tillbook.sources.storage import COMMIT_MARKER, Output

DAYS_PER_PARTITION = 91
HASH_PARTITIONS = 32

# A sorted page of this many rows holds about one store, so pushed-down filters can skip irrelevant pages.
PAGE_OPTIONS = {"parquet.page.row.count.limit": 2000}

# Each scanned row is evaluated against the scan's range predicates, and a join may be repeated per scan. Limit both
# the number of filter values for which partitions are scanned separately and the number of ranges per scan.
MAX_FILTER_VALUES = 512
MAX_RANGES = 32

# When the filter values cover more than this fraction of their min-max range, few pages can be skipped.
DENSITY_THRESHOLD = 0.25

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_COMPACTED = "compacted"
_PARTITION = "part"


def _build_range_filter(col_name: str, values: Sequence[int]) -> Column:
    """Build a range filter that covers all the sorted ``values`` and excludes the largest gaps between them.

    With an IN list, Parquet would prune pages using only the list's minimum and maximum.
    """
    gaps = sorted(
        (gap for gap in pairwise(values) if gap[1] - gap[0] > 1),
        key=lambda gap: gap[0] - gap[1],
    )
    bounds = sorted(
        [
            values[0],
            values[-1],
            *[bound for gap in gaps[: MAX_RANGES - 1] for bound in gap],
        ]
    )
    predicates = [
        f"(`{col_name}` >= {low} AND `{col_name}` <= {high})"
        for low, high in zip(bounds[::2], bounds[1::2])
    ]
    while len(predicates) > 1:
        predicates = [
            f"({' OR '.join(predicates[i : i + 2])})"
            for i in range(0, len(predicates), 2)
        ]
    return expr(predicates[0])


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table that returns the latest row for each key. Key columns must not be null.

    An upsert writes only the changed rows to a separate directory, so its cost is independent of
    table size. Readers ignore uncommitted directories, so an interrupted write leaves the table
    unchanged. Every ``compact_after`` batches, compaction rewrites the changed partitions and
    supersedes their older directories.

    The table is partitioned on the key column ``partitioned_by``: by quarter for dates, otherwise by hash.
    It defaults to the first date column in the key, or the first key column if there is none.
    """

    output: Output
    key: Sequence[str]
    schema: StructType
    compact_after: int = 32
    partitioned_by: str | None = None

    @classmethod
    def open(cls, output: Output, key: Sequence[str]) -> "KeyedTable":
        """Open the existing table in ``output``, inferring its schema from the stored files."""
        markers = files.glob_paths(output.spark, output.path(f"*/{COMMIT_MARKER}"))
        if not markers:
            raise FileNotFoundError(f"{output.folder} holds no keyed table")
        return cls(
            output,
            key,
            output.read(min(markers).split("/")[-2]).drop(_PARTITION).schema,
        )

    def _partition(self) -> Column:
        date_cols = [
            col_name
            for col_name in self.key
            if self.schema[col_name].dataType == DateType()
        ]
        col_name = self.partitioned_by or (date_cols or self.key)[0]
        if col_name in date_cols:
            return floor(unix_date(col_name) / DAYS_PER_PARTITION)
        return pmod(xxhash64(col_name), lit(HASH_PARTITIONS))

    def _partitions_of(self, df: DataFrame) -> list[int]:
        return [
            part_id for (part_id,) in df.select(self._partition()).distinct().collect()
        ]

    def _versions(self, kind: str) -> list[int]:
        markers = files.glob_paths(
            self.output.spark, self.output.path(f"{kind}-*/{COMMIT_MARKER}")
        )
        return sorted(
            int(marker.split("/")[-2].removeprefix(f"{kind}-")) for marker in markers
        )

    def _live_versions(self) -> tuple[list[int], list[int], list[int]]:
        """Return the versions of the latest snapshot (if any), later compactions, and uncompacted changes."""
        snapshot = self._versions(_SNAPSHOT)[-1:]
        compactions = [
            version
            for version in self._versions(_COMPACTED)
            if version > max(snapshot, default=-1)
        ]
        changes = [
            version
            for version in self._versions(_CHANGES)
            if version > max(snapshot + compactions, default=-1)
        ]
        return snapshot, compactions, changes

    def _next_version(self) -> int:
        return max(sum(self._live_versions(), []), default=-1) + 1

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return self.output.spark.read.schema(self.schema).parquet(*paths)

    def _scan_changes(self, versions: Sequence[int]) -> DataFrame:
        return self._scan(
            [self.output.path(f"{_CHANGES}-{version}") for version in versions]
        )

    def _write_partitions(self, kind: str, version: int, df: DataFrame) -> None:
        partitioned_df = df.select(
            *self.schema.names, self._partition().alias(_PARTITION)
        )
        partitioned_df = partitioned_df.hint("rebalance", _PARTITION)
        options = {}
        if self.partitioned_by:
            partitioned_df = partitioned_df.sortWithinPartitions(
                _PARTITION, self.partitioned_by
            )
            options = PAGE_OPTIONS
        self.output.write(f"{kind}-{version}", partitioned_df, _PARTITION, options)

    def exists(self) -> bool:
        return self._next_version() > 0

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table with a new snapshot of ``df`` and return the stored rows."""
        self._write_partitions(_SNAPSHOT, self._next_version(), df)
        return self.read()

    def upsert(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert ``df``, which must have one row per key, and return the stored batch.

        Streaming jobs pass their batch ID as ``version`` to make the write idempotent: a batch replayed
        after a restart overwrites its earlier attempt.
        """
        version = self._next_version() if version is None else version
        self.output.write(f"{_CHANGES}-{version}", df.select(*self.schema.names))
        *_, changes = self._live_versions()
        if len(changes) >= self.compact_after:
            self._write_partitions(
                _COMPACTED, version, self.read(touched_by=self._scan_changes(changes))
            )
        return self._scan_changes([version])

    def read(self, touched_by: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally pruned to the partitions that the rows of ``touched_by`` map to."""
        return self._read(
            None if touched_by is None else self._partitions_of(touched_by)
        )

    def read_all(self) -> DataFrame:
        """Like ``read``, but scan the pending changes first so unchanged partitions can skip the anti-join."""
        snapshot, compactions, changes = self._live_versions()
        latest_paths = self._newest_folders(snapshot, compactions)
        changed_ids = self._partitions_of(self._scan_changes(changes))
        unchanged_paths = [
            path for part_id, path in latest_paths.items() if part_id not in changed_ids
        ]
        return self._read(changed_ids).unionByName(self._scan(unchanged_paths))

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read a superset of the current rows whose integer ``partitioned_by`` value appears in ``df``.

        Each partition is sorted by that column and filtered to its own values, so the data read scales with the
        number of values. Large or dense value sets fall back to a single min-max range scan.
        """
        col_name = self.partitioned_by
        values_by_partition = defaultdict(list)
        lookup_keys = sorted(
            df.select(col_name, self._partition())
            .distinct()
            .take(MAX_FILTER_VALUES + 1)
        )
        if not 0 < len(lookup_keys) <= MAX_FILTER_VALUES:
            return self.read(touched_by=df).filter(
                col(col_name).between(*df.agg(F.min(col_name), F.max(col_name)).first())
            )
        for value, part_id in lookup_keys:
            values_by_partition[part_id].append(value)
        min_value = lookup_keys[0][0]
        max_value = lookup_keys[-1][0]
        if len(lookup_keys) > DENSITY_THRESHOLD * (max_value - min_value):
            return self._read(list(values_by_partition)).filter(
                col(col_name).between(min_value, max_value)
            )
        filters = {
            part_id: _build_range_filter(col_name, values)
            for part_id, values in values_by_partition.items()
        }
        return self._read(list(filters), filters)

    def _newest_folders(
        self, snapshot: list[int], compactions: list[int]
    ) -> dict[int, str]:
        version_dirs = [f"{_SNAPSHOT}-{version}" for version in snapshot]
        version_dirs += [f"{_COMPACTED}-{version}" for version in compactions]
        return {
            int(path.rpartition("=")[2]): path
            for version_dir in version_dirs
            for path in files.glob_paths(
                self.output.spark, self.output.path(f"{version_dir}/{_PARTITION}=*")
            )
        }

    def _read(
        self, partitions: list[int] | None, filters: Mapping[int, Column] | None = None
    ) -> DataFrame:
        snapshot, compactions, changes = self._live_versions()
        latest_paths = self._newest_folders(snapshot, compactions)
        paths = {
            part_id: path
            for part_id, path in latest_paths.items()
            if partitions is None or part_id in partitions
        }
        scans = [
            self._scan([path]).filter(filters[part_id])
            for part_id, path in paths.items()
            if filters
        ]
        base_df = (
            reduce(DataFrame.union, scans)
            if scans
            else self._scan(list(paths.values()))
        )
        if not changes:
            return base_df
        changes_df = self._newest_changes(changes)
        if partitions is not None:
            changes_df = changes_df.filter(self._partition().isin(partitions))
        return changes_df.unionByName(
            base_df.join(changes_df, list(self.key), "left_anti")
        ).select(*self.schema.names)

    def _newest_changes(self, versions: list[int]) -> DataFrame:
        changes_df = self._scan_changes(versions)
        if len(versions) == 1:
            return changes_df
        version = regexp_extract(
            "_metadata.file_path", rf"/{_CHANGES}-(\d+)/[^/]+$", 1
        ).cast("long")
        values = struct(
            *[col_name for col_name in self.schema.names if col_name not in self.key]
        )
        latest_df = changes_df.groupBy(*self.key).agg(
            max_by(values, version).alias("newest")
        )
        return latest_df.select(*self.key, "newest.*")
