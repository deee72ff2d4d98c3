"""Parquet tables under one root, changed by whole loads.

A load writes the rows of each table into a new folder of their own, then one
small file under ``loads`` that names all these folders. Readers follow that
list, so every table of a load becomes visible in the same step, and the files
of a load that stopped are never read. A load may also take files out of the
list, which is how stored rows are replaced, and leave marks that say what it has
processed. There is one writer at a time.

The raw layer lies in ``<root>/raw_data/<table>``, the normalised layer in
``<root>/car_shop/<table>``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RAW_NS = "raw_data"
SHOP_NS = "car_shop"

# One row per change: 'table' (created), 'add' and 'remove' (files, relative to the root), 'mark'.
LOADS = "load_no bigint, namespace string, table string, change string, path string"


@dataclass(frozen=True)
class Change:
    """One entry of a load. Written files count only once published."""

    namespace: str
    table: str
    change: str
    path: str | None = None


@dataclass
class _State:
    """What the published loads say: files by table, marks, and the last load."""

    tables: dict[tuple[str, str], dict[str, int]] = field(default_factory=dict)
    marks: set[str] = field(default_factory=set)
    last: int = 0

    def add(self, load_no: int, changes: Iterable[Change]) -> None:
        for c in sorted(changes, key=lambda c: c.change != "remove"):
            if c.change == "mark":
                self.marks.add(c.path)
                continue
            files = self.tables.setdefault((c.namespace, c.table), {})
            if c.change == "add":
                files[c.path] = load_no
            elif c.change == "remove":
                files.pop(c.path, None)
        self.last = max(self.last, load_no)


class TableStore:
    """Folder-backed tables: create once, read with a schema, add whole loads.

    A store remembers the loads it has read or written; :meth:`refresh` looks
    for those of another session.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: _State | None = None

    def path(self, namespace: str, table: str) -> str:
        return f"{self.root}/{namespace}/{table}"

    @property
    def loads_path(self) -> str:
        return f"{self.root}/loads"

    def refresh(self) -> _State:
        """Read the list of loads, one small row per changed folder."""
        state = _State()
        try:
            rows = self.spark.read.schema(LOADS).parquet(self.loads_path).collect()
        except AnalysisException:
            rows = []  # no load yet
        by_load: dict[int, list[Change]] = {}
        for r in rows:
            by_load.setdefault(r["load_no"], []).append(Change(r["namespace"], r["table"], r["change"], r["path"]))
        for load_no in sorted(by_load):
            state.add(load_no, by_load[load_no])
        self._known = state
        return state

    @property
    def _state(self) -> _State:
        return self._known or self.refresh()

    def exists(self, namespace: str, table: str) -> bool:
        return (namespace, table) in self._state.tables

    def marked(self, mark: str) -> bool:
        """Whether a published load left this mark."""
        return mark in self._state.marks

    def files(self, namespace: str, table: str) -> dict[str, int]:
        """The table's folders and files, relative to the root, with the load that added them."""
        return dict(self._state.tables.get((namespace, table), {}))

    def read(self, namespace: str, table: str, schema: StructType) -> DataFrame:
        """The table's rows; an absent table reads as empty."""
        return self.read_files(self.files(namespace, table), schema)

    def read_stored(self, namespace: str, table: str, schema: StructType) -> DataFrame:
        """The table's rows; an absent table is an error."""
        if not self.exists(namespace, table):
            raise FileNotFoundError(f"no stored table {self.path(namespace, table)}")
        return self.read(namespace, table, schema)

    def read_files(self, files: Iterable[str], schema: StructType) -> DataFrame:
        paths = [f"{self.root}/{f}" for f in files]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.no_rows(schema)

    def no_rows(self, schema: StructType) -> DataFrame:
        """An empty table that is known to be empty when a query is planned, so that joins with it cost nothing."""
        return self.spark.range(1).where(F.lit(False)).select([F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])

    def create_if_absent(self, namespace: str, table: str) -> None:
        """CREATE TABLE IF NOT EXISTS: an empty table, entered once."""
        if not self.exists(namespace, table):
            self.publish([Change(namespace, table, "table")])

    def stage(self, namespace: str, table: str, rows: DataFrame, schema: StructType) -> Change:
        """Write rows, in the table's column order and types, that no reader sees until published."""
        typed = rows.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        folder = f"{namespace}/{table}/{uuid.uuid4().hex}"
        typed.write.parquet(f"{self.root}/{folder}")
        return Change(namespace, table, "add", folder)

    def publish(self, changes: list[Change], marks: Iterable[str] = ()) -> int:
        """Make a load visible: all its changes and marks take effect with one file. Returns its number."""
        changes = [*changes, *(Change("", "", "mark", m) for m in marks)]
        load_no = self._state.last + 1
        entries = [(load_no, c.namespace, c.table, c.change, c.path) for c in changes]
        self.spark.createDataFrame(entries, LOADS).coalesce(1).write.mode("append").parquet(self.loads_path)
        self._state.add(load_no, changes)
        return load_no

    def append(self, namespace: str, table: str, rows: DataFrame, schema: StructType) -> None:
        """Add rows to one table, as a load of its own."""
        self.publish([self.stage(namespace, table, rows, schema)])

    def stage_replacement(self, namespace: str, table: str, key: str, outdated: DataFrame, rows: DataFrame,
                          schema: StructType) -> list[Change]:
        """Changes that replace the stored rows whose ``key`` is in ``outdated`` by ``rows``.

        Only files that hold such a row are written anew; all others stay as they are.
        """
        stored = self.read(namespace, table, schema)
        place = f"/{namespace}/{table}/"
        touched = (stored.select(key, F.col("_metadata.file_path").alias("file")).join(outdated.select(key), key, "left_semi")
                   .select("file").distinct().collect())
        touched = {place[1:] + unquote(r["file"]).split(place, 1)[1] for r in touched}
        changes = []
        for entry in self.files(namespace, table):
            own = {f for f in touched if f == entry or f.startswith(entry + "/")}
            if own:
                inside = {place[1:] + unquote(f).split(place, 1)[1] for f in self.spark.read.schema(schema).parquet(f"{self.root}/{entry}").inputFiles()}
                changes += [Change(namespace, table, "remove", entry), *(Change(namespace, table, "add", f) for f in sorted(inside - own))]
        kept = self.read_files(sorted(touched), schema).join(outdated.select(key), key, "left_anti")
        return [*changes, self.stage(namespace, table, kept.unionByName(rows.select(*kept.columns)), schema)]
