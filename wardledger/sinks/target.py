"""A Parquet table with atomic loads.

Spark's own overwrite deletes the old files first, and its append can leave a partial write. Here each
load is written to a new subfolder, then committed with a small versioned manifest that lists the
table's subfolders. Readers use the latest manifest, so they never see a partial load.
Replaced subfolders are retained for in-flight readers; `superseded` lists them.
"""

import json
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardledger.storage import Folder

MAX_LOADS = 64


class LoadId(NamedTuple):
    """The idempotency key of a load. Loads from the same feed share a name and have increasing numbers."""

    name: str
    number: int = 0


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    schema: dict | None = None
    parts: list[dict] = field(default_factory=list)
    applied: dict[str, int] = field(default_factory=dict)

    def has(self, load_id: LoadId | None) -> bool:
        return (
            load_id is not None
            and load_id.name in self.applied
            and load_id.number <= self.applied[load_id.name]
        )


class TargetTable:
    """The table stored in the folder `path`. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._manifests = Folder(spark, self._folder.child("_manifests"))
        self._known = _Manifest()
        self.path = self._folder.path

    def exists(self) -> bool:
        return self._manifest().version > 0

    def version(self) -> int:
        """Return the number of loads committed to the table."""
        return self._manifest().version

    def has(self, load_id: LoadId | None) -> bool:
        return self._manifest().has(load_id)

    def applied(self) -> list[LoadId]:
        """Return the latest load id for each name ever applied, including replaced loads, sorted by number."""
        return sorted(
            map(LoadId._make, self._manifest().applied.items()),
            key=lambda load_id: load_id.number,
        )

    def loads(self) -> list[tuple[LoadId | None, int]]:
        """Return the id and row count of each load currently in the table, oldest first."""
        return [
            (part["load"] and LoadId(*part["load"]), part["rows"])
            for part in self._manifest().parts
        ]

    def load_names(self) -> list[str]:
        """Return the folder name of each of the `loads`. Names sort in load order and are never reused."""
        return [part["folder"] for part in self._manifest().parts]

    def row_count(self) -> int:
        return sum(row_count for _, row_count in self.loads())

    def read(self) -> DataFrame:
        manifest = self._manifest()
        if not manifest.version:
            raise FileNotFoundError(f"nothing has been loaded into {self.path}")
        return self._read(manifest, manifest.parts)

    def read_load(self, *names: str) -> DataFrame:
        """Read the given loads, identified by their `load_names`."""
        return self._read(self._manifest(), [{"folder": name} for name in names])

    def replace(self, df: DataFrame, load_id: LoadId | None = None) -> int:
        """Overwrite the table with `df`, which may be read from this table. Return the number of rows written."""
        return self._load(df, load_id, self._manifest(), kept=[])

    def append(self, df: DataFrame, load_id: LoadId | None = None) -> int:
        """Append rows matching the table's schema, creating the table if needed. Return the number of rows written."""
        manifest = self._manifest()
        if manifest.version:
            table_schema = StructType.fromJson(manifest.schema).simpleString()
            input_schema = df.schema.simpleString()
            if table_schema != input_schema:
                raise ValueError(
                    f"cannot append {input_schema} to {self.path}, which holds {table_schema}"
                )
        return self._load(df, load_id, manifest, kept=manifest.parts)

    def compact(self, most_loads: int = MAX_LOADS) -> None:
        """Compact the recent loads into one if the table has more than `most_loads` loads.

        An older load is included only if it is no larger than all later loads combined, so each
        row is rewritten a logarithmic number of times.
        """
        manifest = self._manifest()
        sizes = [part["rows"] for part in manifest.parts]
        if len(sizes) > most_loads:
            start = next(
                (
                    index
                    for index, size in enumerate(sizes)
                    if size <= sum(sizes[index + 1 :])
                ),
                0,
            )
            self._load(
                self._read(manifest, manifest.parts[start:]),
                None,
                manifest,
                kept=manifest.parts[:start],
            )

    def superseded(self) -> list[str]:
        """Return the subfolders that were replaced or never committed, for a retention policy to clean up.

        Loads that may still be in progress are excluded.
        """
        manifest = self._manifest()
        current = {part["folder"] for part in manifest.parts}
        candidates = (
            name
            for name in self._folder.names()
            if _load_prefix(0) < name < _load_prefix(manifest.version + 1)
        )
        return [self._folder.child(name) for name in candidates if name not in current]

    def _read(self, manifest: _Manifest, parts: list[dict]) -> DataFrame:
        paths = [self._folder.child(part["folder"]) for part in parts]
        return self.spark.read.schema(StructType.fromJson(manifest.schema)).parquet(
            *paths
        )

    def _load(
        self,
        df: DataFrame,
        load_id: LoadId | None,
        manifest: _Manifest,
        kept: list[dict],
    ) -> int:
        if manifest.has(load_id):
            return 0
        with self._folder.new_entry(_load_prefix(manifest.version + 1)) as name:
            path = self._folder.child(name)
            df.write.parquet(path)
            row_count = self.spark.read.schema(df.schema).parquet(path).count()
        new_manifest = _Manifest(
            version=manifest.version + 1,
            schema=df.schema.jsonValue(),
            parts=[*kept, {"folder": name, "rows": row_count, "load": load_id}],
            applied=(
                {**manifest.applied, load_id.name: load_id.number}
                if load_id
                else manifest.applied
            ),
        )
        self._manifests.publish_text(
            _manifest_name(new_manifest.version), json.dumps(asdict(new_manifest))
        )
        self._known = new_manifest
        return row_count

    def _manifest(self) -> _Manifest:
        """Return the latest manifest. Once one is cached, the folder is listed only if a newer version exists."""
        if self._known.version and not self._manifests.holds(
            _manifest_name(self._known.version + 1)
        ):
            return self._known
        if names := self._manifests.names():
            self._known = _Manifest(**json.loads(self._manifests.read_text(names[-1])))
        return self._known


def _manifest_name(version: int) -> str:
    return f"{version:012d}.json"


def _load_prefix(version: int) -> str:
    return f"load-{version:012d}"
