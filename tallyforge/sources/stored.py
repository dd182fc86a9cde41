"""Parquet tables with exactly-once writes, keyed by delivery name.

Plain Parquet cannot append rows and record the delivery atomically, so a failure between the two
would lose or duplicate it. Instead, every write goes to a new folder and is committed by publishing
a small versioned JSON manifest that names the delivery and lists the live folders. A pointer keyed
by delivery name refers to that manifest, so manifests need not list earlier deliveries. Small
folders are compacted as they accumulate. Nothing is modified in place or deleted, and a table
supports only one writer at a time.
"""

import bisect
import hashlib
import json
import logging
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyforge.sources.deliveries import get_delivery_source
from tallyforge.sources.files import (
    list_names,
    make_folder,
    path_exists,
    publish_bytes,
    read_bytes,
    size_in_bytes,
)

# Compact once a size tier has this many folders. Folders of _LARGE_BYTES or more are excluded.
COMPACTION_FAN_IN = 8
_SMALL_BYTES, _LARGE_BYTES = 1 << 20, 1 << 35

_log = logging.getLogger(__name__)


class StoredTable:
    """The latest snapshot of the table in ``folder``; the folder need not exist yet."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._commits = self._count_commits()
        self._manifest = (
            self._read_manifest(self._commits) if self.exists else {"parts": []}
        )

    @property
    def exists(self) -> bool:
        """Whether any delivery has been committed."""
        return self._commits > 0

    @property
    def last_delivery(self) -> str | None:
        """The name of the most recently committed delivery, if any."""
        return self._manifest.get("delivery")

    @property
    def partitions(self) -> list[str]:
        """The sorted values of all non-empty partitions."""
        return sorted({part["partition"] for part in self._manifest["parts"]} - {None})

    def has(self, delivery: str) -> bool:
        """Return whether the delivery is committed. Raise if its source's content has changed."""
        return self._manifest_of(delivery) is not None

    def skips(self, delivery: str) -> bool:
        """Like ``has``, but also log a warning that a committed delivery is being skipped."""
        if is_committed := self.has(delivery):
            _log.warning("skipped %s, which %s already holds", delivery, self.folder)
        return is_committed

    def live_folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """List the data folders in use. Anything else in ``data`` can be deleted between runs."""
        return self._folders(self._manifest["parts"], partitions)

    def read(
        self, partitions: Collection[str] | None = None, delivery: str | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to ``partitions`` or the rows ``delivery`` wrote."""
        if not self.exists:
            raise FileNotFoundError(f"no stored table in {self.folder}")
        parts = self._manifest["parts"]
        if delivery is not None:
            parts = (self._manifest_of(delivery) or {}).get("written", [])
        return self._read(self._folders(parts, partitions))

    def append(
        self,
        delivery: str,
        df: DataFrame,
        partition_by: str | None = None,
        tidy: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append ``df`` unless already committed. ``tidy`` transforms rows during compaction."""
        if not self.skips(delivery):
            written = self._write(df, partition_by)
            self._commit(delivery, df.schema, self._fold(partition_by, tidy), written)

    def replace(
        self, delivery: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Overwrite the table, or only the partitions present in ``df`` if ``partition_by`` is set.

        This is a no-op if the delivery is already committed.
        """
        if not self.skips(delivery):
            written = self._write(df, partition_by)
            replaced = {part["partition"] for part in written}
            existing = self._manifest["parts"] if partition_by else []
            retained = [part for part in existing if part["partition"] not in replaced]
            self._commit(delivery, df.schema, retained, written)

    def _folders(
        self, parts: list[dict], partitions: Collection[str] | None = None
    ) -> list[str]:
        selected = (
            part
            for part in parts
            if partitions is None or part["partition"] in partitions
        )
        return [f"{self.folder}/{part['folder']}" for part in selected]

    def _read(self, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._manifest["schema"])
        return self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.folder}/manifests/{version:012d}.json"

    def _read_manifest(self, version: int) -> dict:
        return json.loads(read_bytes(self.spark, self._manifest_path(version)))

    def _pointers(self, delivery: str) -> str:
        digest = hashlib.sha256(get_delivery_source(delivery).encode()).hexdigest()
        return f"{self.folder}/deliveries/{digest}"

    def _manifest_of(self, delivery: str) -> dict | None:
        """Find the delivery's manifest. Pointers are written before the commit, so verify each."""
        for version in map(int, list_names(self.spark, self._pointers(delivery))):
            if version <= self._commits:
                manifest = self._read_manifest(version)
                if manifest["delivery"] == delivery:
                    return manifest
                if get_delivery_source(manifest["delivery"]) == get_delivery_source(
                    delivery
                ):
                    raise ValueError(
                        f"{get_delivery_source(delivery)} was delivered with other content"
                    )
        return None

    def _count_commits(self) -> int:
        """Binary search the consecutive versions to avoid listing thousands of manifests."""

        def is_missing(version: int) -> bool:
            return not path_exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 4
        return bisect.bisect_left(range(1, upper_bound), True, key=is_missing)

    def _write(self, df: DataFrame, partition_by: str | None) -> list[dict]:
        folder = f"data/{uuid.uuid4().hex}"
        path = f"{self.folder}/{folder}"
        if partition_by is None:
            df.write.parquet(path)
            return [self._part(folder, None)]
        df.withColumn("part", col(partition_by)).write.parquet(path, partitionBy="part")
        names = list_names(self.spark, path)
        return [self._part(f"{folder}/{name}", name.split("=")[1]) for name in names]

    def _part(self, folder: str, partition: str | None) -> dict:
        size = size_in_bytes(self.spark, f"{self.folder}/{folder}")
        return {"folder": folder, "partition": partition, "bytes": size}

    def _fold(
        self, partition_by: str | None, tidy: Callable[[DataFrame], DataFrame]
    ) -> list[dict]:
        """Compact full size tiers and return the live parts. Tiering limits write amplification."""
        tiers = defaultdict(list)
        for part in self._manifest["parts"]:
            if part["bytes"] < _LARGE_BYTES:
                tier = math.ceil(
                    math.log(max(part["bytes"] / _SMALL_BYTES, 1), COMPACTION_FAN_IN)
                )
                tiers[part["partition"], tier].append(part)
        to_compact = [
            part
            for parts in tiers.values()
            if len(parts) >= COMPACTION_FAN_IN
            for part in parts
        ]
        compacted = (
            self._write(tidy(self._read(self._folders(to_compact))), partition_by)
            if to_compact
            else []
        )
        return [
            part for part in self._manifest["parts"] if part not in to_compact
        ] + compacted

    def _commit(
        self,
        delivery: str,
        schema: StructType,
        retained: list[dict],
        written: list[dict],
    ) -> None:
        manifest = {
            "schema": schema.jsonValue(),
            "delivery": delivery,
            "written": written,
            "parts": retained + written,
        }
        version = self._commits + 1
        make_folder(self.spark, f"{self._pointers(delivery)}/{version}")
        publish_bytes(
            self.spark, self._manifest_path(version), json.dumps(manifest).encode()
        )
        self._commits, self._manifest = version, manifest
        _log.info("applied %s to %s", delivery, self.folder)
