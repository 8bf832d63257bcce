"""The warehouse: a star schema of parquet tables that can be appended to and replaced.

Parquet has no UPDATE, DELETE or MERGE, so each table is a folder of
versions. A *delta* version holds appended rows; a *full* version replaces
everything before it. A version counts only once Spark's commit has written
its ``_SUCCESS`` marker, so a reader sees the old state until a write is
complete and never a half-written one. Reading a table means reading the
newest full version together with every later delta in one scan.

Facts and quarantined rows lie in a folder per month inside each version.
A *months* version replaces only the months whose folders it has, so upkeep
leaves the files of all other months alone, and a read of some months opens
no file of another.

A warehouse may sit on top of a read-only *seed*: an exported copy of the
tables (see :mod:`closingbell.sources.tables`). Until a table gets its first
full version, the seed file is its base, so a new warehouse location can
replay jobs over an export without copying it.

Writes assume a single writer per table, as scheduled ingest does.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from closingbell import schemas
from closingbell.sources.tables import export_path

# Which exported file seeds each warehouse table.
SEED_FILES = {
    "dim_stock": "stock_master",
    "dim_date": "trade_calendar",
    "fact_prices": "price_facts",
    "error_log": "error_log",
    "pipeline_runs": "run_ledger",
}

# The month (yyyymm) of a row, for tables kept in a folder per month; null where it has no date.
MONTHS = {
    "fact_prices": "cast(date_id div 100 as int)",
    "error_log": "year(logged_at) * 100 + month(logged_at)",
}
# Columns that number the rows of a table.
ROW_IDS = {"fact_prices": "price_id", "error_log": "error_id"}

_VERSION = re.compile(r"^v(\d{8})\.(full|delta|months)$")
_NO_MONTH = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Version:
    number: int
    kind: str
    path: str
    months: tuple[int | None, ...] = ()

    def month_path(self, month: int | None) -> str:
        return f"{self.path}/month={_NO_MONTH if month is None else month}"


def month_of(name: str) -> Column:
    return F.expr(MONTHS[name])


def months_between(first: dt.date | int, last: dt.date | int) -> list[int]:
    """The months (yyyymm) from one date or date key to another, both included."""
    a, b = (x // 100 if isinstance(x, int) else x.year * 100 + x.month for x in (first, last))
    return [m for m in range(a, b + 1) if 1 <= m % 100 <= 12]


class _FileSystem:
    """Listing and existence checks through Hadoop's FileSystem, for any scheme."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path_cls(root).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path_cls(path)))

    def matching(self, pattern: str) -> list[str]:
        """Paths that match a glob, in one call."""
        return [str(s.getPath().toString()) for s in self._fs.globStatus(self._path_cls(pattern)) or []]

    def create_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path_cls(path))


class Warehouse:
    """Tables of one warehouse location, optionally over a read-only seed export.

    ``root`` is where new versions go; ``None`` makes a read-only view of the
    seed. ``seed`` is a folder of exported ``<name>.parquet`` files.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, seed: str | None = None,
                 seed_files: dict[str, str] | None = None):
        if root is None and seed is None:
            raise ValueError("a warehouse needs a root, a seed, or both")
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.seed = seed.rstrip("/") if seed else None
        self.seed_files = dict(SEED_FILES if seed_files is None else seed_files)
        self._fs = _FileSystem(spark, self.root or self.seed)
        self.last_written: str | None = None
        # Per table the last version written and the largest row id in it.
        self.last_ids: dict[str, tuple[int, int | None]] = {}

    # -- reading -----------------------------------------------------------
    def table_path(self, name: str) -> str:
        self._require_root()
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[Version]:
        """Committed versions of a table, oldest first."""
        if self.root is None:
            return []
        base, content = self.table_path(name), {}
        for path in self._fs.matching(f"{base}/v*/*"):
            version, child = path.split("/")[-2:]
            content.setdefault(version, []).append(child)
        found = []
        for version, children in sorted(content.items()):
            m = _VERSION.match(version)
            if m and "_SUCCESS" in children:
                months = [c.removeprefix("month=") for c in children if c.startswith("month=")]
                found.append(Version(int(m.group(1)), m.group(2), f"{base}/{version}",
                                     tuple(None if x == _NO_MONTH else int(x) for x in months)))
        return found

    def current(self, name: str) -> list[Version]:
        """The versions that make up the table now: the newest full one, if any, and every later one."""
        versions = self.versions(name)
        newest = max((i for i, v in enumerate(versions) if v.kind == "full"), default=0)
        return versions[newest:]

    def last_version(self, name: str) -> int:
        """Number of the newest version, 0 if only the seed is there."""
        return max((v.number for v in self.versions(name)), default=0)

    @staticmethod
    def _month_folders(versions: list[Version]) -> tuple[dict[int | None, list[str]], set[int | None]]:
        """The folders of each month, and the months that take no rows from the seed any more."""
        folders, settled = {}, set()
        for v in versions:
            for month in v.months:
                if v.kind == "months":
                    folders[month] = []
                    settled.add(month)
                folders.setdefault(month, []).append(v.month_path(month))
        return folders, settled

    def months(self, name: str) -> list[int]:
        """The months of a monthly table that hold rows; rows without a month are left out."""
        versions = self.current(name)
        folders, settled = self._month_folders(versions)
        found = {m for m, paths in folders.items() if any(self._fs.matching(f"{p}/part-*") for p in paths)}
        seed = self._seed_rows(name, versions)
        if seed is not None:
            found |= {r[0] for r in seed.select(month_of(name)).distinct().collect()} - settled
        return sorted(found - {None})

    def crowded_months(self, name: str, max_folders: int) -> list[int | None]:
        """Months whose rows are spread over more than ``max_folders`` versions."""
        return [m for m, paths in self._month_folders(self.current(name))[0].items() if len(paths) > max_folders]

    def delta_count(self, name: str) -> int:
        """How many appended versions a read of the table has to open."""
        return sum(v.kind == "delta" for v in self.current(name))

    def _seed_path(self, name: str) -> str | None:
        if self.seed is None or name not in self.seed_files:
            return None
        path = export_path(self.seed, self.seed_files[name])
        return path if self._fs.exists(path) else None

    def exists(self, name: str) -> bool:
        return bool(self.versions(name)) or self._seed_path(name) is not None

    def _seed_rows(self, name: str, versions: list[Version]) -> DataFrame | None:
        """The seed's rows, as long as no full version has replaced them."""
        path = self._seed_path(name)
        if path is None or (versions and versions[0].kind == "full"):
            return None
        return self._read(name, [path])

    def _read(self, name: str, paths: list[str]) -> DataFrame:
        schema = schemas.WAREHOUSE_TABLES[name]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.fieldNames())

    def table(self, name: str, months: Collection[int | None] | None = None) -> DataFrame:
        """The current rows of a table, of the given months only if there are any."""
        versions = self.current(name)
        seed = self._seed_rows(name, versions)
        if name not in MONTHS:
            paths = [v.path for v in versions]
            return self._read(name, [self._seed_path(name), *paths] if seed is not None else paths)
        folders, settled = self._month_folders(versions)
        paths = [p for m, found in folders.items() if months is None or m in months for p in found]
        if seed is None:
            return self._read(name, paths)
        if months is None and not settled:
            return self._read(name, [self._seed_path(name), *paths])
        month = F.coalesce(month_of(name), F.lit(0))
        numbers = lambda found: [m or 0 for m in found]
        if settled:
            seed = seed.filter(~month.isin(numbers(settled)))
        if months is not None:
            seed = seed.filter(month.isin(numbers(months)))
        return seed.unionByName(self._read(name, paths)) if paths else seed

    def rows_since(self, name: str, version: int) -> DataFrame:
        """Rows of a monthly table written after the given version; merged months appear in it again."""
        return self._read(name, [v.month_path(m) for v in self.current(name) if v.number > version for m in v.months])

    # -- writing -----------------------------------------------------------
    def _require_root(self) -> None:
        if self.root is None:
            raise PermissionError("this warehouse view is read-only (no root)")

    def _next_version(self, name: str) -> int:
        """One above every version, also those that were never committed."""
        taken = [_VERSION.match(p.split("/")[-1]) for p in self._fs.matching(f"{self.table_path(name)}/v*")]
        return max((int(m.group(1)) for m in taken if m), default=0) + 1

    def _write(self, name: str, df: DataFrame, kind: str, sort_by: list[str] | None,
               months: Collection[int | None] = ()) -> int:
        self._require_root()
        schema = schemas.WAREHOUSE_TABLES[name]
        shaped = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        obs, top = Observation(f"{name}_{kind}"), F.max(ROW_IDS[name]) if name in ROW_IDS else F.lit(None)
        shaped = shaped.observe(obs, F.count(F.lit(1)).alias("rows"), top.alias("top"))
        order = list(sort_by or [])
        if name in MONTHS:
            shaped, order = shaped.withColumn("month", month_of(name)), ["month", *order]
        if order:
            # Sorted files let row-group statistics skip data on key predicates.
            shaped = shaped.sortWithinPartitions(*order)
        number = self._next_version(name)
        version = Version(number, kind, f"{self.table_path(name)}/v{number:08d}.{kind}")
        for month in months:  # a month without rows needs its folder as well
            self._fs.create_folder(version.month_path(month))
        writer = shaped.write.mode("append" if months else "errorifexists")
        (writer.partitionBy("month") if name in MONTHS else writer).parquet(version.path)
        self.last_written = version.path
        self.last_ids[name] = number, obs.get.get("top")
        return int(obs.get.get("rows", 0))

    def append(self, name: str, df: DataFrame, sort_by: list[str] | None = None) -> int:
        """Adds rows as a new delta version; returns how many were written."""
        return self._write(name, df, "delta", sort_by)

    def replace(self, name: str, df: DataFrame, sort_by: list[str] | None = None) -> int:
        """Replaces the table whole with a new full version; returns its row count.

        ``df`` may read the table itself: the new version is written beside
        the old one, which stays readable until the commit marker appears.
        """
        return self._write(name, df, "full", sort_by)

    def replace_months(self, name: str, df: DataFrame, months: Collection[int | None], sort_by: list[str] | None = None) -> int:
        """Replaces the given months of a monthly table by ``df``, whose rows all lie in them; returns its row count."""
        return self._write(name, df, "months", sort_by, months)

    def read_version(self, path: str, name: str) -> DataFrame:
        """The rows of one written version, e.g. ``last_written``."""
        return self._read(name, [path])

    def create(self, name: str) -> bool:
        """Creates an empty typed table unless it already exists; True if created."""
        if self.exists(name):
            return False
        self.replace(name, self.spark.createDataFrame([], schemas.WAREHOUSE_TABLES[name]))
        return True
