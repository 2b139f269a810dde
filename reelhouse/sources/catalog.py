"""The layered catalog: read tables from a source folder, write new versions elsewhere.

Plain Parquet has no UPDATE or MERGE, and overwriting a path while reading it deletes
the input first.  So a job never writes where it reads: every change is written as a
new version folder under a work folder, and later reads of that table see the newest
committed version plus any appends made after it.  The source folder is only read.

Layout under the work folder::

    <work>/<table>/00001-full/     a complete new version of the table
    <work>/<table>/00002-append/   rows appended to the version before it
    <work>/<table>/00003-dropped/  the table is gone; versions before it no longer count

A large table whose rows are changed by key is cut into slots by a hash of the key, one
partition folder each, so that a change of few keys writes few of them anew::

    <work>/<table>/00004-slots/    a complete version, in ``slot=N`` folders
    <work>/<table>/00005-changed/  new contents of the slots that ``_touched`` names

Tables whose names start with '_' are a job's own working tables (worklists, status
lists, reports); they are not listed among the catalog's tables.

A version counts once Spark has committed it (``_SUCCESS`` present), so a job that
stops half-way leaves the previous state readable and can simply be rerun; the
version numbers are read back from disk, so a new process resumes where an old one
stopped.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.sources import files
from reelhouse.sources.schemas import CREDIT_PARENTS, SCHEMAS


KINDS = ("full", "append", "dropped", "slots", "changed")

#: The column whose values decide a row's slot, where it isn't ``id``.
KEYS = CREDIT_PARENTS

#: Slots are made this large, but there are no more than so many.
SLOT_BYTES, MOST_SLOTS = 128 << 20, 4096

#: So many tables are written at the same time when several are copied.
AT_ONCE = 4


def _base_name(name: str) -> str:
    """A table name without a trailing _YYYYMMDD_HHMMSS snapshot stamp."""
    return re.sub(r"_\d{8}_\d{6}$", "", name)


class Catalog:
    """Tables of one catalog, by name.

    ``source`` holds the stored tables as ``<name>.parquet``; ``work`` receives every
    version the jobs write.  With ``work=None`` the catalog is read-only.  Tables changed by
    key are kept in slots of about ``slot_bytes``.
    """

    def __init__(self, spark: SparkSession, source: str, work: str | None = None, slot_bytes: int = SLOT_BYTES):
        self.spark = spark
        self.source = source.rstrip("/")
        self.work = work.rstrip("/") if work else None
        self.slot_bytes = slot_bytes
        self.created: list[str] = []
        # Listings are remembered per table: the work folder is written only through
        # this object (which forgets a table's listing when it writes it) and the
        # source folder only read, so a listing stays true until then.
        self._listed: dict[str, list[tuple[int, str, str]]] = {}
        self._in_source: dict[str, bool] = {}
        # Types of the full versions written here, so that reading one needs no look at its files.
        self._types: dict[str, StructType] = {}

    # ----- reading -------------------------------------------------------------
    def source_path(self, name: str) -> str:
        return f"{self.source}/{name}.parquet"

    def _versions(self, name: str) -> list[tuple[int, str, str]]:
        if not self.work:
            return []
        if name in self._listed:
            return self._listed[name]
        base = f"{self.work}/{name}"
        out = []
        for entry in files.list_names(self.spark, base):
            seq, _, kind = entry.partition("-")
            if not seq.isdigit() or kind not in KINDS:
                continue
            path = f"{base}/{entry}"
            if files.exists(self.spark, f"{path}/_SUCCESS"):
                out.append((int(seq), kind, path))
        self._listed[name] = sorted(out)
        return self._listed[name]

    def _has_source(self, name: str) -> bool:
        if name not in self._in_source:
            self._in_source[name] = files.exists(self.spark, self.source_path(name))
        return self._in_source[name]

    def paths(self, name: str) -> list[str]:
        """Files that make up the current state of ``name``; empty if absent."""
        if self._slotted(name):
            return [path for folders in self._slots(name).values() for path in folders]
        versions = self._current(name)
        if versions and versions[0][1] != "append":
            return [path for _, kind, path in versions if kind != "dropped"]
        base = [self.source_path(name)] if self._has_source(name) else []
        return base + [path for _, _, path in versions]

    def _current(self, name: str) -> list[tuple[int, str, str]]:
        """The versions from the last one on that replaced or dropped the whole table."""
        versions = self._versions(name)
        starts = [i for i, (_, kind, _) in enumerate(versions) if kind not in ("append", "changed")]
        return versions[starts[-1]:] if starts else versions

    def _slotted(self, name: str) -> bool:
        return any(kind == "slots" for _, kind, _ in self._current(name)[:1])

    def _slots(self, name: str) -> dict[int, list[str]]:
        """The folders that hold each slot's rows now."""
        held: dict[int, list[str]] = {}
        for _, kind, path in self._current(name):
            if kind in ("slots", "changed"):
                held |= {int(slot): [] for slot in files.list_names(self.spark, f"{path}/_touched")}
            for folder in files.list_names(self.spark, path):
                if folder.startswith("slot="):
                    held[int(folder.removeprefix("slot="))].append(f"{path}/{folder}")
        return held

    def has(self, name: str) -> bool:
        return self._slotted(name) or bool(self.paths(name))

    def read(self, name: str) -> DataFrame:
        """The table as it stands; an absent table reads as empty with its schema."""
        paths = self.paths(name)
        schema = SCHEMAS.get(name)
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"table {name} is absent")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        # Stored tables are read with their declared schema; versions this catalog
        # wrote carry their own exact types (a retyped table keeps its new ones).
        if schema is None or paths[0] != self.source_path(name):
            schema = self._types.get(paths[0])
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    # ----- writing -------------------------------------------------------------
    def _next_path(self, name: str, kind: str) -> str:
        if not self.work:
            raise PermissionError("this catalog is read-only")
        versions = self._versions(name)
        seq = versions[-1][0] + 1 if versions else 1
        # Leave room for a half-written folder of the same number from a stopped run.
        while any(files.exists(self.spark, f"{self.work}/{name}/{seq:05d}-{k}") for k in KINDS):
            seq += 1
        return f"{self.work}/{name}/{seq:05d}-{kind}"

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the new full version of ``name`` and return it as read back."""
        path = self._next_path(name, "full")
        if path in self.paths(name):
            raise ValueError("refusing to write a table onto the files it is read from")
        try:
            df.write.mode("errorifexists").parquet(path)
        finally:
            self._listed.pop(name, None)
        self.created.append(path)
        self._types[path] = df.schema
        return self.read(name)

    def replace_all(self, tables: dict[str, DataFrame]) -> None:
        """``replace`` for several tables, some at the same time: while the last tasks of one
        run, the next ones use the free cores.  The first error is raised, and tables not begun
        by then are left out."""
        with ThreadPoolExecutor(AT_ONCE) as pool:
            written = [pool.submit(inheritable_thread_target(self.spark)(self.replace), *table) for table in tables.items()]
            try:
                for table in written:
                    table.result()
            finally:
                pool.shutdown(wait=False, cancel_futures=True)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add the rows of ``df`` to ``name`` without rewriting what is there; returns
        the appended rows as read back."""
        path = self._next_path(name, "append")
        if self.has(name):
            current = self.read(name)
            df = df.select(*[df[c].cast(current.schema[c].dataType).alias(c) for c in current.columns])
        try:
            if self._slotted(name):
                self._write_slots(df, path, len(self._slots(name)), KEYS.get(name, "id"))
            else:
                df.write.mode("errorifexists").parquet(path)
        finally:
            self._listed.pop(name, None)
        self.created.append(path)
        return self.spark.read.schema(df.schema).option("recursiveFileLookup", "true").parquet(path)

    def _write_slots(self, df: DataFrame, path: str, slots: int, key: str) -> None:
        slot = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(slots))
        df.withColumn("slot", slot).hint("rebalance", "slot").write.mode("append").partitionBy("slot").parquet(path)

    def change(self, name: str, touched: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``change`` to the rows of ``name`` whose keys are in ``touched`` (``id``).

        ``change`` gets rows of other keys too and must keep them as they are.  A table of
        less than two slots is written whole.  A larger one is cut into slots when it is
        changed first; from then on only the slots that hold a touched key are read and
        written.  Returns the table as read back.
        """
        key = KEYS.get(name, "id")
        if self._slotted(name):
            held = self._slots(name)
            slot = F.pmod(F.xxhash64(F.col("id").cast("long")), F.lit(len(held)))
            hit = sorted(r["slot"] for r in touched.select(slot.alias("slot")).distinct().collect())
            folders = [path for s in hit for path in held[s]]
            if not folders:
                return self.read(name)
            rows, count, kind = self.spark.read.schema(self.read(name).schema).parquet(*folders), len(held), "changed"
        else:
            count = min(MOST_SLOTS, sum(files.size(self.spark, p) for p in self.paths(name)) // self.slot_bytes)
            if count < 2:
                return self.replace(name, change(self.read(name)))
            rows, hit, kind = self.read(name), range(count), "slots"
        path = self._next_path(name, kind)
        try:
            for s in hit:  # named before the rows are written: a slot may end up without any
                files.touch(self.spark, f"{path}/_touched/{s}")
            self._write_slots(change(rows), path, count, key)
        finally:
            self._listed.pop(name, None)
        self.created.append(path)
        return self.read(name)

    def take_over_source(self) -> None:
        """Copy each table of the source folder to the work folder, unless it has a version
        there; from then on the catalog no longer depends on the source."""
        self.replace_all({name: self.read(name) for name in self.table_names() if not self._versions(name)})

    def drop(self, name: str) -> None:
        """Take ``name`` out of the catalog.

        Files that this catalog wrote in this run are deleted; those of earlier runs and of
        the source folder stay on disk, but are no longer part of any table.
        """
        own = [p for p in self.paths(name) if p in self.created]
        path = self._next_path(name, "dropped")
        try:
            self.spark.createDataFrame([], "dropped BOOLEAN").write.parquet(path)
            for p in own:
                files.remove_tree(self.spark, p)
        finally:
            self._listed.pop(name, None)

    def table_names(self) -> list[str]:
        """The catalog's tables present: its declared tables in the source folder
        (other data sets sharing the folder are not part of it) and every table
        written to the work folder."""
        names = {n[: -len(".parquet")] for n in files.list_names(self.spark, self.source)
                 if n.endswith(".parquet")}
        names = {n for n in names if _base_name(n) in SCHEMAS}
        if self.work:
            names |= {n for n in files.list_names(self.spark, self.work) if self._versions(n)}
        return sorted(n for n in names if not n.startswith("_") and self.has(n))
