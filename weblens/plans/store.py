"""Versioned request-table store.

Layout under a store root (any Hadoop-compatible path)::

    versions/<seq>-<uuid>/table     request rows that one write added
    versions/<seq>-<uuid>/manifest  per-file ingest manifest of a load
    versions/<seq>-<uuid>/rollup    minute rollup of the whole table
    versions/<seq>-<uuid>/reports   answers to report requests
    commits/<seq>.json              one record per committed state of the table

Files are never changed once written. A commit record names the folders that
make up the table, the days of each that later writes replaced, and the rollup
that belongs to them. Readers take the newest record, so they see the old state
or the new one; a write that fails before its record leaves readers on the old
state. A record is created only if its number is free, so of two writers that
started from the same state the second one fails.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weblens.schema import LOG_SCHEMA, MANIFEST_SCHEMA, ROLLUP_SCHEMA, SOURCE_SCHEMA
from weblens.session import write_new_file
from weblens.sources.tables import scan_log_table

COMMIT_SCHEMA = (
    "seq long, version string, parts array<struct<path: string, external: boolean, replaced_days: array<string>>>, "
    "rollup string, reports string, rows long, upload_id long, "
    "upload struct<seq: long, files: long, accepted_files: long, rows: long>, committed_at timestamp_ntz, note string"
)


class EmptyLoadError(RuntimeError):
    """A load gave no rows; the stored table was left as it was."""


def _day() -> Column:
    """A row's day; rows without one share the empty day."""
    return F.coalesce("log_day", F.lit(""))


class LogStore:
    """A request table kept as committed states under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- commit log ---------------------------------------------------------

    @property
    def commits_path(self) -> str:
        return f"{self.root}/commits"

    def commits(self) -> DataFrame:
        """The commit log (empty when nothing was committed yet)."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(self.commits_path)
        except Exception as err:  # a missing commit folder means an empty store
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], COMMIT_SCHEMA)
            raise

    def current(self) -> dict | None:
        """The newest commit record, or None."""
        latest = self.commits().orderBy(F.col("seq").desc_nulls_last()).limit(1).collect()
        return latest[0].asDict(recursive=True) if latest else None

    def _require_current(self) -> dict:
        cur = self.current()
        if cur is None:
            raise FileNotFoundError(f"no committed table under {self.root}")
        return cur

    def commit(self, previous: dict | None, **changes) -> dict:
        """Make ``previous`` with ``changes`` the table's new state; fails if another writer came first."""
        state = previous or {"seq": 0, "version": None, "parts": [], "rollup": None, "reports": None, "rows": 0}
        own = {"upload_id": None, "upload": None, "note": "", "committed_at": _dt.datetime.now().isoformat()}
        record = state | own | changes
        record["seq"] = state["seq"] + 1
        if "parts" in changes:  # reports answer for the rows that they were made from
            record["reports"] = None
        write_new_file(self.spark, f"{self.commits_path}/{record['seq']:08d}.json", json.dumps(record, default=str))
        return record

    # -- reads --------------------------------------------------------------

    def read(self, extra: StructType | None = None) -> DataFrame:
        """The committed request table with its explicit schema; ``extra`` columns are NULL where a load kept none."""
        schema = StructType([*LOG_SCHEMA.fields, *(extra.fields if extra else ())])
        parts = [self._read_part(part, schema) for part in self._require_current()["parts"]]
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], schema)

    def _read_part(self, part: dict, schema: StructType = LOG_SCHEMA) -> DataFrame:
        if part["external"]:
            missing = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema.fields[len(LOG_SCHEMA) :]]
            rows = scan_log_table(self.spark, part["path"]).select(*LOG_SCHEMA.names, *missing)
        else:
            rows = self.spark.read.schema(schema).parquet(part["path"])
        return rows.where(~_day().isin(part["replaced_days"])) if part["replaced_days"] else rows

    def read_manifest(self) -> DataFrame:
        """The per-file manifest of the latest load."""
        version = self._require_current()["version"]
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.root}/versions/{version}/manifest")

    def read_rollup(self) -> DataFrame:
        """The rollup of the committed table; an error when the table changed since it was built."""
        path = self._require_current()["rollup"]
        if path is None:
            raise FileNotFoundError(f"the table under {self.root} has no rollup of its current rows")
        return self.spark.read.schema(ROLLUP_SCHEMA).parquet(path)

    def read_reports(self) -> DataFrame:
        """The stored reports of the committed table; an error when the table changed since they were made."""
        path = self._require_current()["reports"]
        if path is None:
            raise FileNotFoundError(f"the table under {self.root} has no reports of its current rows")
        return self.spark.read.parquet(path)

    # -- writes -------------------------------------------------------------

    def _new_version(self, previous: dict | None) -> str:
        return f"{(previous['seq'] if previous else 0) + 1:08d}-{uuid.uuid4().hex[:12]}"

    def _write_rows(self, rows: DataFrame, version: str) -> tuple[dict, DataFrame]:
        path = f"{self.root}/versions/{version}/table"
        # Rebalance lets adaptive execution split a heavy day over several
        # writers and merge light days, instead of one task per day.
        names = [name for name in [*LOG_SCHEMA.names, *SOURCE_SCHEMA.names] if name in rows.columns]
        rows.select(*names).hint("rebalance", "log_day").write.partitionBy("log_day").parquet(path)
        part = {"path": path, "external": False, "replaced_days": []}
        return part, self._read_part(part)

    def _write_rollup(self, rollup: DataFrame, version: str) -> str:
        path = f"{self.root}/versions/{version}/rollup"
        rollup.write.parquet(path)
        return path

    def register(self, path: str) -> dict:
        """Make the request table at ``path`` the current one, where it lies and without a copy."""
        part = {"path": path, "external": True, "replaced_days": []}
        rows = self._read_part(part).count()
        return self.commit(self.current(), parts=[part], rows=rows, rollup=None, note="registered")

    def replace(self, rows: DataFrame, manifest: DataFrame | None = None, allow_empty: bool = False, note: str = "") -> dict:
        """Write ``rows`` as the whole new table and switch readers to it.

        An empty load is refused (``EmptyLoadError``) unless ``allow_empty``,
        and the previous table stays current.
        """
        cur = self.current()
        version = self._new_version(cur)
        part, written = self._write_rows(rows, version)
        if manifest is not None:
            manifest.write.parquet(f"{self.root}/versions/{version}/manifest")
        count = written.count()
        if count == 0 and not allow_empty:
            raise EmptyLoadError("the load gave no rows; the stored table is unchanged")
        return self.commit(cur, version=version, parts=[part], rows=count, rollup=None, note=note)

    def append(self, rows: DataFrame, rollup: DataFrame | None = None) -> dict:
        """Add ``rows``, numbered after the largest stored id, together with the ``rollup`` of the grown table."""
        cur = self._require_current()
        version = self._new_version(cur)
        part, written = self._write_rows(self._numbered_after(rows), version)
        path = self._write_rollup(rollup, version) if rollup is not None else None
        return self.commit(cur, version=version, parts=[*cur["parts"], part], rows=cur["rows"] + written.count(), rollup=path)

    def write_rollup(self, rollup: DataFrame) -> dict:
        """Store the rollup of the current table."""
        cur = self._require_current()
        return self.commit(cur, rollup=self._write_rollup(rollup, self._new_version(cur)))

    def write_reports(self, reports: DataFrame) -> dict:
        """Store reports made from the current table."""
        cur = self._require_current()
        path = f"{self.root}/versions/{self._new_version(cur)}/reports"
        reports.write.parquet(path)
        return self.commit(cur, reports=path)

    def upsert_days(self, rows: DataFrame) -> dict:
        """Replace the days present in ``rows``; other days keep their files.

        New rows are numbered after the largest stored id. They are written
        beside the old files, and one commit record switches all days at once.
        """
        cur = self._require_current()
        version = self._new_version(cur)
        part, written = self._write_rows(self._numbered_after(rows), version)
        days = [day for (day,) in written.select(_day()).distinct().collect()]
        kept = [old | {"replaced_days": sorted({*old["replaced_days"], *days})} for old in cur["parts"]]
        state = [*kept, part]
        count = reduce(DataFrame.unionByName, [self._read_part(x) for x in state]).count()
        return self.commit(cur, version=version, parts=state, rows=count, rollup=None)

    def _numbered_after(self, rows: DataFrame) -> DataFrame:
        top = self.read().agg(F.max("id")).first()[0] or 0
        return rows.withColumn("id", F.col("id") + F.lit(top))
