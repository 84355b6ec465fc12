"""A versioned Parquet table with atomic commits.

Plain Parquet has no MERGE, and overwriting a directory while reading from it loses data if the job
fails. Each change therefore writes new files and then commits a small manifest listing the table's
parts. A change that fails before its commit has no effect and can safely be retried.
"""

import json
import re
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct
from pyspark.sql.types import StructType

from cabstand.functions.names import quoted
from cabstand.operators.joins import broadcast_if_small, join_null_safe
from cabstand.sources.filesystem import Folder
from cabstand.sources.partitioned_files import write_partitioned
from cabstand.sources.workspace import checkpoint, materialize

# Captures the part name from a file URI: <write directory>/<file or partition directory>.
_PART_URI_PATTERN = r".*/_data/([^/]+/[^/]+)"

# Number of writes at one level that triggers compaction into a single write at the next level.
WRITES_PER_LEVEL = 8


class ChangeId(NamedTuple):
    """An idempotency key that ensures a change is applied to the table only once.

    Change numbers must increase within each source, like streaming batch IDs.
    """

    source: str
    number: int = 0


@dataclass
class _Version:
    number: int = 0
    parts: list[str] = field(default_factory=list)
    applied: dict[str, int] = field(default_factory=dict)
    schema: dict | None = None

    def includes(self, change: ChangeId | None) -> bool:
        return (
            change is not None and self.applied.get(change.source, -1) >= change.number
        )


class StoredTable:
    """A single-writer table stored at ``path``. It is empty until first written.

    Each part is a file covering a range of ``keys``, so updating a few keys rewrites few files.
    For low-cardinality keys with many rows each, ``partitioned`` makes each partition directory a
    part instead, written without a shuffle. Superseded parts are never deleted; a retention job
    can call ``paths`` to find the ones still in use.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        partitioned: bool = False,
    ) -> None:
        self._spark = spark
        self._path = path.rstrip("/")
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._keys = list(keys)
        self._partitioned = partitioned
        self._versions = Folder(spark, f"{self._path}/_versions")
        self._version = _Version()

    @classmethod
    def read_from(cls, spark: SparkSession, path: str) -> DataFrame:
        """Read the table at ``path`` using the schema in its latest manifest."""
        schema = cls(spark, path, StructType())._current().schema
        if schema is None:
            raise ValueError(f"There is no stored table in {path}")
        return cls(spark, path, StructType.fromJson(schema)).read()

    def read(self) -> DataFrame:
        """Read the current snapshot; later changes don't affect the returned DataFrame."""
        return self._read(self._current().parts)

    def paths(self) -> list[str]:
        """Return the Parquet files or directories in the current snapshot."""
        return [self._locate(part) for part in self._current().parts]

    def has_applied(self, change: ChangeId) -> bool:
        return self._current().includes(change)

    def append(
        self,
        rows: DataFrame,
        change: ChangeId | None = None,
        condense: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Append rows, then compact accumulated writes, applying ``condense`` during compaction.

        Only writes at the same compaction level are merged, so both the file count and the write
        amplification grow logarithmically with the number of appends.
        """
        version = self._current()
        if not version.includes(change):
            self._publish(version, self._write(rows), (), change)
        for level in range(self._current().number.bit_length()):
            parts = [
                part for part in self._version.parts if part.startswith(f"{level}-")
            ]
            if len({part.partition("/")[0] for part in parts}) >= WRITES_PER_LEVEL:
                compacted = self._write(condense(self._read(parts)), level + 1)
                self._publish(self._version, compacted, parts, None)

    def append_files(
        self, writer: DataFrameWriter, change: ChangeId | None = None
    ) -> None:
        """Append the output of ``writer``, preserving its file layout."""
        version = self._current()
        if not version.includes(change):
            self._publish(version, self._save(writer.parquet), (), change)

    def replace_files(self, writer: DataFrameWriter) -> None:
        """Overwrite the table with the output of ``writer``, preserving its file layout."""
        version = self._current()
        self._publish(version, self._save(writer.parquet), version.parts, None)

    def replace(self, rows: DataFrame, change: ChangeId | None = None) -> None:
        """Overwrite the table with ``rows``. Passing the table's own rows compacts its files."""
        version = self._current()
        if not version.includes(change):
            self._publish(version, self._write(rows), version.parts, change)

    def replace_partitions(
        self, rows: DataFrame, change: ChangeId | None = None
    ) -> None:
        """Overwrite only the partitions whose keys appear in ``rows``."""
        if not self._partitioned:
            raise ValueError("Only a partitioned table has partitions to replace")
        version = self._current()
        if not version.includes(change):
            replaced_parts = self._parts_with_keys(version, rows)
            self._publish(version, self._write(rows), replaced_parts, change)

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        change: ChangeId | None = None,
    ) -> None:
        """Insert, update and delete rows.

        ``merge_fn`` receives the union of the updates and all parts that share a key with them,
        and returns the rows that replace those parts. It must leave rows with other keys unchanged.
        Extra columns in ``updates`` are null for existing rows and are not persisted.
        """
        version = self._current()
        if version.includes(change):
            return
        affected_parts = version.parts
        # Rewriting a single part is faster than scanning it for matching keys.
        if len(affected_parts) > 1:
            updates = materialize(updates)
            affected_parts = self._parts_with_keys(version, updates)
        rows = self._read(affected_parts).unionByName(updates, allowMissingColumns=True)
        self._publish(version, self._write(merge_fn(rows)), affected_parts, change)

    def _locate(self, part: str) -> str:
        return f"{self._path}/_data/{part}"

    def _read(self, parts: Collection[str]) -> DataFrame:
        if not parts:
            # limit(0) tells the optimizer that the relation is empty.
            return self._spark.createDataFrame([], self._schema).limit(0)
        reader = self._spark.read.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*map(self._locate, sorted(parts)))

    def _parts_with_keys(self, version: _Version, rows: DataFrame) -> set[str]:
        if not version.parts:
            return set()
        stored_keys = self._read(version.parts).select(
            *self._keys, "_metadata.file_path"
        )
        lookup_keys = checkpoint(rows.select(*self._keys).distinct())
        leading_key = self._keys[0]
        # The range filter is pushed down to the Parquet reader, which skips parts outside it.
        low, high = (
            lookup_keys.agg(agg_fn(leading_key)).scalar() for agg_fn in (F.min, F.max)
        )
        in_range = stored_keys.where(
            col(leading_key).between(low, high) | isnull(leading_key)
        )
        matches = join_null_safe(
            in_range, broadcast_if_small(lookup_keys), self._keys, "left_semi"
        )
        files = matches.select("file_path").distinct().collect()
        return {re.match(_PART_URI_PATTERN, row.file_path)[1] for row in files}

    def _write(self, rows: DataFrame, level: int = 0) -> set[str]:
        rows = rows.selectExpr(*map(quoted, self._schema.names))
        if self._partitioned:
            # The key columns stay in the data files; this column is only used for partitioning.
            partition_col = F.hex(struct(*self._keys).cast("string"))
            output_df = rows.withColumn("part", partition_col)
            return self._save(
                lambda path: write_partitioned(output_df, path, ["part"]), level
            )
        if self._keys:
            rows = rows.repartitionByRange(*self._keys)
        elif level:
            rows = rows.hint("rebalance")
        return self._save(rows.write.parquet, level)

    def _save(self, write_fn: Callable[[str], None], level: int = 0) -> set[str]:
        write_id = f"{level}-{uuid.uuid4().hex}"
        write_dir = self._locate(write_id)
        write_fn(write_dir)
        return {f"{write_id}/{name}" for name in Folder(self._spark, write_dir).names()}

    def _publish(
        self,
        base: _Version,
        added: set[str],
        replaced: Collection[str],
        change: ChangeId | None,
    ) -> None:
        parts = sorted(set(base.parts).difference(replaced) | added)
        applied = (
            {**base.applied, change.source: change.number} if change else base.applied
        )
        version = _Version(base.number + 1, parts, applied, self._schema.jsonValue())
        self._versions.create_text(
            _format_version_file_name(version.number), json.dumps(asdict(version))
        )
        self._version = version

    def _current(self) -> _Version:
        # Version numbers are contiguous, so exponential search finds the latest in few lookups.
        number, step = self._version.number, 1
        while step:
            if self._versions.has(_format_version_file_name(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != self._version.number:
            self._version = _Version(
                **json.loads(
                    self._versions.read_text(_format_version_file_name(number))
                )
            )
        return self._version


def _format_version_file_name(version: int) -> str:
    return f"{version:012d}.json"
