"""Layered table storage with write-audit-publish.

Every table lives in its own folder under ``root/<layer>/<table>/``; each write goes
to a new version folder and is never changed afterwards. A write becomes visible only
when a *commit* names it: a small JSON file ``root/_commits/<id>.json`` that maps every
table to its current version. Creating that one file is the publish step, so several
tables (all staging tables, both marts, or all of them) change together or not at all, and
a failed or stopped write leaves only an unnamed folder that readers never see.

``Warehouse.tables`` reads tables as one commit names them. The catalog entries (external
parquet tables, one schema per layer) follow the commit one after the other, for SQL users;
if that is interrupted, the next ``init_tables`` brings them up to date.

Old versions are kept, unless ``delete_superseded`` is called, which deletes only what the same
run has written; removing others is left to the operator's retention policy. One writer per warehouse at a
time is assumed (a daily refresh).
"""

from __future__ import annotations

import json
import time
import uuid
import zlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..schemas import MART_TABLES, RAW_TABLES, STAGING_TABLES, TableSpec

LAYERS = ("raw", "staging", "marts")
ALL_TABLES = RAW_TABLES + STAGING_TABLES + MART_TABLES
#: Most stored bytes are ids of hexadecimal digits, which zstd halves and snappy leaves as they are.
COMPRESSION = "zstd"


def new_version_id() -> str:
    """Sortable, unique id: nanosecond clock then a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


@dataclass
class Written:
    spec: TableSpec
    path: str
    rows: int
    metrics: dict


class Warehouse:
    """Raw, staging and mart tables under ``root``, registered in the session catalog
    under schemas ``<prefix>raw``, ``<prefix>staging`` and ``<prefix>marts``.

    By default the prefix follows from ``root``, so that two warehouses never share a table.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: set[str] = set()  # version folders that this object has named
        self.prefix = f"store_{zlib.crc32(self.root.encode()):08x}_" if prefix is None else prefix

    # --- names and paths ---------------------------------------------------------
    def schema_name(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def table_name(self, spec: TableSpec) -> str:
        return f"{self.schema_name(spec.layer)}.{spec.name}"

    def _layer_dir(self, layer: str) -> str:
        return f"{self.root}/{layer}"

    # --- file system through Spark's Hadoop configuration ------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        p, fs = self._fs_path(path)
        return bool(fs.exists(p))

    def _write_small_file(self, path: str, text: str) -> None:
        p, fs = self._fs_path(path)
        out = fs.create(p, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def _read_small_file(self, path: str) -> str:
        p, fs = self._fs_path(path)
        jvm = self.spark.sparkContext._jvm
        stream = fs.open(p)
        try:
            return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    # --- commits -------------------------------------------------------------------
    def _committed(self) -> dict[str, dict[str, str]]:
        """Layer -> entry name -> version folder, from the latest commit."""
        commits = f"{self.root}/_commits"
        if not self.exists(commits):
            return {}
        p, fs = self._fs_path(commits)
        names = [s.getPath().getName() for s in fs.listStatus(p) if s.getPath().getName().endswith(".json")]
        return json.loads(self._read_small_file(f"{commits}/{max(names)}"))["layers"] if names else {}

    def current(self, layer: str) -> dict[str, str]:
        """Entry name -> committed version folder of one layer."""
        return self._committed().get(layer, {})

    def commit_paths(self, layers: dict[str, dict[str, str | None]]) -> None:
        """Publish entries (layer -> name -> version folder) in one new commit file;
        entries not named keep their current folder, and those without a folder (None) end."""
        committed = self._committed()
        merged = {layer: {**committed.get(layer, {}), **paths} for layer, paths in layers.items()}
        self.replace_entries({layer: {name: path for name, path in paths.items() if path is not None} for layer, paths in merged.items()})

    def replace_entries(self, layers: dict[str, dict[str, str]]) -> None:
        """Publish the whole entries of some layers in one new commit file."""
        committed = {**self._committed(), **layers}
        commit_id = new_version_id()
        self._write_small_file(f"{self.root}/_commits/{commit_id}.json",
                               json.dumps({"commit": commit_id, "layers": committed}, sort_keys=True))

    def new_folder(self, layer: str, name: str) -> str:
        """A fresh, never-used version folder for entry ``name`` of ``layer``."""
        folder = f"{self._layer_dir(layer)}/{name}/v={new_version_id()}"
        self._made.add(folder)
        return folder

    def superseded(self) -> list[str]:
        """All version folders that the latest commit does not name: old or never published ones."""
        p, fs = self._fs_path(self.root)
        folders = [p] if fs.exists(p) else []
        for _ in ("layer", "table", "version"):
            folders = [s.getPath() for folder in folders for s in fs.listStatus(folder)
                       if s.isDirectory() and not s.getPath().getName().startswith("_")]
        current = [path for entries in self._committed().values() for path in entries.values()]
        named = {"/".join(path.split("/")[-3:]) for path in current}
        return sorted(path for path in (f"{self.root}/{'/'.join(f.toString().split('/')[-3:])}" for f in folders)
                      if "/".join(path.split("/")[-3:]) not in named)

    def delete_superseded(self) -> None:
        """Delete those of the ``superseded`` folders that this object has made."""
        for path in self._made.intersection(self.superseded()):
            p, fs = self._fs_path(path)
            fs.delete(p, True)
            self._made.discard(path)

    def commit(self, versions: dict[TableSpec, str], replace_schema: bool = False,
               others: dict[str, dict[str, str | None]] | None = None) -> None:
        """Publish new versions of some tables, of one or more layers, in one step; then the
        catalog follows. Tables not named keep their current version. ``others`` are entries
        without a catalog table (layer -> name -> version folder) that belong to the same step."""
        layers = {layer: dict(paths) for layer, paths in (others or {}).items()}
        for spec, path in versions.items():
            self._check_owner(spec)
            layers.setdefault(spec.layer, {})[spec.name] = path
        self.commit_paths(layers)
        for spec, path in versions.items():
            self._point(spec, path, replace_schema)

    def _check_owner(self, spec: TableSpec) -> None:
        name = self.table_name(spec)
        if self.spark.catalog.tableExists(name):
            held = self._location(name)
            if not f"{held}/".startswith(f"{self._location_of(self.root)}/"):
                raise ValueError(f"{name} belongs to another warehouse, at {held}; give this one a prefix of its own")

    def _point(self, spec: TableSpec, path: str, replace_schema: bool) -> None:
        name = self.table_name(spec)
        exists = self.spark.catalog.tableExists(name)
        if exists:
            columns = [(f.name, f.dataType) for f in self.spark.table(name).schema.fields]
            replace_schema = replace_schema and columns != [(f.name, f.dataType) for f in spec.schema.fields]
        # Readers find the old or the new version; only a changed schema needs a new entry.
        if exists and not replace_schema:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            self.spark.sql(f"REFRESH TABLE {name}")
            return
        if exists:
            # External table: dropping the catalog entry keeps every version folder.
            self.spark.sql(f"DROP TABLE {name}")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{path}'")

    def _location_of(self, path: str) -> str:
        """A path with its file system, as the catalog writes it."""
        p, fs = self._fs_path(path)
        return self.spark.sparkContext._jvm.java.net.URI(fs.makeQualified(p).toString()).getPath().rstrip("/")

    def _location(self, name: str) -> str:
        """Where the files of a catalog table lie."""
        rows = self.spark.sql(f"DESCRIBE FORMATTED {name}").where("col_name = 'Location'").collect()
        return self._location_of(rows[0]["data_type"])

    def _mkdirs(self, path: str) -> None:
        p, fs = self._fs_path(path)
        fs.mkdirs(p)

    # --- setup -------------------------------------------------------------------
    def _schema_dir(self, layer: str) -> str:
        """A folder apart from the tables' files, as dropping a schema deletes its folder."""
        return f"{self.root}/_schemas/{layer}"

    def init_layers(self, layers=LAYERS) -> None:
        """Create the layer schemas if absent."""
        for layer in layers:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.schema_name(layer)} "
                           f"LOCATION '{self._schema_dir(layer)}'")

    def forget(self) -> None:
        """Take this warehouse's tables and then empty schemas out of the catalog. All files stay,
        and ``tables`` can still read what was committed."""
        committed = self._committed()
        for layer, entries in committed.items():
            schema = self.schema_name(layer)
            if not self.spark.catalog.databaseExists(schema):
                continue
            for name in entries:
                if self.spark.catalog.tableExists(f"{schema}.{name}") and self.spark.catalog.getTable(f"{schema}.{name}").tableType == "EXTERNAL":
                    self.spark.sql(f"DROP TABLE {schema}.{name}")
        for schema, folder in ((self.schema_name(layer), self._schema_dir(layer)) for layer in {*LAYERS, *committed}):
            if (self.spark.catalog.databaseExists(schema) and not self.spark.catalog.listTables(schema)
                    and self._location_of(self.spark.catalog.getDatabase(schema).locationUri) == self._location_of(folder)):
                self.spark.sql(f"DROP DATABASE {schema}")

    def init_tables(self, specs=ALL_TABLES, own: bool = False) -> None:
        """Create typed, empty tables where none exist, and let the catalog follow the latest
        commit. A table that this warehouse never wrote, whoever made it, is left alone, or
        refused if ``own`` is set, as it must be for tables that only this warehouse may fill."""
        self.init_layers(sorted({s.layer for s in specs}))
        committed = self._committed()
        missing = {}
        for spec in specs:
            path = committed.get(spec.layer, {}).get(spec.name)
            if path is not None:
                self._check_owner(spec)
                self._point(spec, path, replace_schema=True)
            elif own:
                self._check_owner(spec)
            if path is None and not self.spark.catalog.tableExists(self.table_name(spec)):
                # An empty version folder; the declared schema comes from the catalog entry.
                missing[spec] = self.new_folder(spec.layer, spec.name)
                self._mkdirs(missing[spec])
        if missing:
            self.commit(missing)

    # --- data ----------------------------------------------------------------------
    def write(self, df: DataFrame, spec: TableSpec, metrics: list | None = None,
              columns: list | None = None) -> Written:
        """Write ``df`` as a new, unpublished version of ``spec``; returns its path and
        row count. Row checks passed as ``metrics`` are observed in the same pass, over
        all columns of ``df``; ``columns`` (default: all) are what is written."""
        path = self.new_folder(spec.layer, spec.name)
        obs = Observation(f"write_{spec.layer}_{spec.name}_{uuid.uuid4().hex[:6]}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"), *(metrics or []))
        if columns is not None:
            observed = observed.select(*columns)
        observed.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        values = obs.get
        return Written(spec, path, int(values.get("rows", 0)), values)

    def tables(self, *specs: TableSpec) -> list[DataFrame]:
        """Tables as one commit names them, so that tables published together are read together.
        A table made outside this warehouse is read from the catalog."""
        committed = self._committed()
        paths = [committed.get(spec.layer, {}).get(spec.name) for spec in specs]
        return [self.spark.table(self.table_name(spec)) if path is None else self.spark.read.schema(spec.schema).parquet(path)
                for spec, path in zip(specs, paths)]

    def table(self, spec: TableSpec) -> DataFrame:
        return self.tables(spec)[0]

    def row_count(self, spec: TableSpec) -> int:
        return self.table(spec).count()
