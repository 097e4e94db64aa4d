"""Named tables with whole-table replacement, a history of writes, and readable earlier versions.

Stock Spark cannot replace a table in place while a plan reads it, and has no
snapshot log. A `Warehouse` gives both with ordinary calls:

1. every write goes to a fresh folder `<root>/<namespace>/<table>/v_<id>`;
2. when it has finished, one file of one line is added to the namespace's history (through
   the Hadoop FileSystem API, so it costs no Spark job). This file is the commit: readers find the newest version
   there and see the old or the new table whole, never a part;
3. the SQL name `namespace.table` follows the history. It is set again before any statement
   runs, so every process that knows `root` finds all tables, whoever wrote them.

It assumes one writer per table at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HISTORY = "_history"
NAMESPACES = "_namespaces"
# Whole tables are written again and again, so files are kept small; a caller's own options go first.
COMPRESSION = {"parquet": {"compression": "zstd"}}

def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _nullable(columns: T.StructType) -> T.StructType:
    """The same columns, each of which may be null, as in any file."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in columns.fields])


class Warehouse:
    """Tables under `root`, named `namespace.table` in SQL."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._read: dict[str, list[dict]] = {}

    # -- records -----------------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jpath

    def _exists(self, path: str) -> bool:
        fs, jpath = self._fs_path(path)
        return fs.exists(jpath)

    def _put(self, path: str, records: list[dict]) -> None:
        """Create a file with one line of JSON; fails rather than overwrite an existing one."""
        fs, jpath = self._fs_path(path)
        out = fs.create(jpath, False)
        try:
            out.write(bytearray((json.dumps(records) + "\n").encode("utf-8")))
        finally:
            out.close()

    def _records(self, folder: str) -> list[dict]:
        """All records in the files of a folder. Files never change, so each is opened once."""
        fs, jpath = self._fs_path(folder)
        found = []
        for status in fs.listStatus(jpath) if fs.exists(jpath) else []:
            path = status.getPath().toString()
            if path not in self._read:
                opened = fs.open(status.getPath())
                try:
                    text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(opened, "UTF-8")
                finally:
                    opened.close()
                if not text.endswith("\n"):  # still being written
                    continue
                self._read[path] = json.loads(text)
            found += self._read[path]
        return found

    # -- namespaces -------------------------------------------------------
    def create_namespace(self, namespace: str) -> None:
        """Create the namespace unless it exists, in this warehouse's record and as a SQL name."""
        if not self._exists(f"{self.root}/{NAMESPACES}/{namespace}.json"):
            self._put(f"{self.root}/{NAMESPACES}/{namespace}.json", [{"namespace": namespace}])
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote(namespace)}")

    def namespaces(self) -> list[str]:
        """Namespaces created through this warehouse, in any process."""
        return sorted(r["namespace"] for r in self._records(f"{self.root}/{NAMESPACES}"))

    def list_namespaces(self) -> DataFrame:
        """`default` and the namespaces created through this warehouse, as column `namespace`."""
        return self.spark.createDataFrame([(n,) for n in sorted({"default", *self.namespaces()})], "namespace string")

    # -- writes -----------------------------------------------------------
    def replace_table(
        self, namespace: str, name: str, df: DataFrame, format: str = "parquet",
        options: Mapping[str, str] | None = None, partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Create the table or replace its rows and schema whole; return the new version's rows.

        The new rows are written to a fresh folder before the history names it, so a
        table rebuilt from its own current rows is safe, and a failed write leaves
        the old version in place with no history entry. Any Spark file `format` will do that holds the
        columns, with its `options`. Reading one value of a `partition_by` column opens only its files.
        """
        self.create_namespace(namespace)
        self.commit(namespace, [self.stage(namespace, name, df, format, options, partition_by)])
        return self.table(namespace, name)

    def stage(
        self, namespace: str, name: str, df: DataFrame, format: str = "parquet",
        options: Mapping[str, str] | None = None, partition_by: Sequence[str] = (),
    ) -> dict:
        """Write the next version of a table where no reader looks; `commit` makes it current."""
        path = f"{self.root}/{namespace}/{name}/v_{uuid.uuid4().hex[:12]}"
        written = Observation()
        counted = df.observe(written, F.count(F.lit(1)).alias("rows"))
        counted.write.mode("errorifexists").format(format).options(**{**COMPRESSION.get(format, {}), **(options or {})}).partitionBy(*partition_by).save(path)
        rows = written.get["rows"]  # counted while writing, without a second pass
        return {"table_name": name, "row_count": rows, "path": path, "format": format, "options": dict(options or {}), "columns": df.schema.json()}

    def read_staged(self, staged: dict) -> DataFrame:
        """The rows of a version, committed or not, with the columns they were written with."""
        columns = T.StructType.fromJson(json.loads(staged["columns"]))
        rows = self.spark.read.format(staged["format"]).options(**staged["options"]).schema(_nullable(columns)).load(staged["path"])
        return rows.select(*columns.names)

    def commit(self, namespace: str, staged: Iterable[dict]) -> None:
        """Make staged versions current, all at once: one history file holds them all."""
        current = self._current(namespace)
        now = datetime.now(timezone.utc).isoformat(timespec="milliseconds")
        entries = [{**s, "version": (current[s["table_name"]]["version"] if s["table_name"] in current else 0) + 1, "committed_at": now} for s in staged]
        # The file's name holds the next versions, so of two writers that started from the same ones, one fails.
        names = "+".join(f"{e['table_name']}-v{e['version']:08d}" for e in entries)
        self._put(f"{self.root}/{namespace}/{HISTORY}/{names}.json", entries)
        for entry in entries:
            self._point(namespace, entry)

    def _point(self, namespace: str, entry: dict) -> None:
        """Let the SQL name of a table stand for one of its versions."""
        name, path = entry["table_name"], entry["path"]
        source = f"parquet.{_quote(path)}"
        if entry["format"] != "parquet":  # other formats don't keep their columns' types, so a table declares them
            source = f"{_quote(namespace)}.{_quote(path.rsplit('/', 1)[1])}"
            columns = _nullable(T.StructType.fromJson(json.loads(entry["columns"])))
            if not self.spark.catalog.tableExists(source):
                self.spark.catalog.createTable(source, path, entry["format"], columns, **entry["options"])
        self.spark.sql(f"CREATE OR REPLACE VIEW {_quote(namespace)}.{_quote(name)} AS SELECT * FROM {source}")

    def _history(self, namespace: str) -> list[dict]:
        """The entries of all completed writes, older versions first."""
        return sorted(self._records(f"{self.root}/{namespace}/{HISTORY}"), key=lambda e: e["version"])

    def _current(self, namespace: str) -> dict[str, dict]:
        """The newest history entry of each table of a namespace."""
        return {e["table_name"]: e for e in self._history(namespace)}

    def stored_tables(self, namespace: str) -> list[str]:
        """Names of the tables stored in a namespace, exactly as written."""
        return sorted(self._current(namespace))

    # -- reads ------------------------------------------------------------
    def table(self, namespace: str, name: str, version: int | None = None) -> DataFrame:
        """Rows of `namespace.name`, the current ones or those of an earlier `version`, whoever wrote them."""
        return self.read_staged(self._entry(namespace, name, version))

    def _entry(self, namespace: str, name: str, version: int | None = None) -> dict:
        found = [e for e in self._history(namespace) if e["table_name"] == name and version in (None, e["version"])]
        if not found:
            raise KeyError(f"no table {namespace}.{name}" + (f" with version {version}" if version is not None else ""))
        return found[-1]

    def current_path(self, namespace: str, name: str) -> str:
        return self._entry(namespace, name)["path"]

    def history(self, namespace: str, name: str) -> DataFrame:
        """One row per completed write of the table: version, row_count, committed_at."""
        writes = [(e["version"], e["row_count"], datetime.fromisoformat(e["committed_at"])) for e in self._history(namespace) if e["table_name"] == name]
        return self.spark.createDataFrame(writes, "version bigint, row_count bigint, committed_at timestamp")

    def list_tables(self, namespace: str) -> DataFrame:
        """The tables this warehouse stores in a namespace, as `table_name`.

        Temporary views, the history and names that other warehouses use in the same session are left out.
        """
        return self.spark.createDataFrame([(t,) for t in self.stored_tables(namespace)], "table_name string")

    def table_files(self, namespace: str, name: str) -> DataFrame:
        """One row per data file of the current version: file_name, file_size, row_count."""
        files = self.table(namespace, name).select("_metadata.file_name", "_metadata.file_size")
        return files.groupBy("file_name", "file_size").agg(F.count(F.lit(1)).alias("row_count"))

    def attach(self, namespaces: Sequence[str] | None = None) -> None:
        """Let the SQL names of all stored tables stand for their current versions."""
        for ns in namespaces if namespaces is not None else self.namespaces():
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote(ns)}")
            for entry in self._current(ns).values():
                self._point(ns, entry)

    # -- SQL --------------------------------------------------------------
    def sql(self, statements: Sequence[str]) -> DataFrame:
        """Run statements one by one over the stored tables and return the last one's rows.

        Table names stand for this warehouse's current versions, in a process that wrote none of
        them too. A failing statement stops the run with its error. The session's current
        namespace is restored afterwards, so a `USE` applies to these statements only.
        """
        if not statements:
            raise ValueError("no statement to run")
        self.attach()
        before = self.spark.catalog.currentDatabase()
        try:
            result = None
            for text in statements:
                result = self.spark.sql(text)
            return result
        finally:
            self.spark.catalog.setCurrentDatabase(before)
