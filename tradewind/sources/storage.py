"""Stored tables that readers always see whole.

A table is written into a folder of its own and becomes current when a small release
file names that folder, so a write that stops halfway leaves the old table in place.
One release can name several tables, which are then switched together:

- ``<root>/<layer>/_versions/<name>/<id>`` holds one version of a table;
- ``<root>/<layer>/_releases/<number>`` lists the current version of every table.

Earlier versions stay, since readers may still use them; :func:`superseded_versions`
lists what can be removed. A table that other means put at ``<root>/<layer>/<name>``,
such as a stream's sink, is read from there.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, layer: str, name: str) -> str:
    """Plain folder of table ``name`` in ``layer`` under ``root``."""
    return f"{root.rstrip('/')}/{layer}/{name}"


def write_tables(tables: Mapping[str, DataFrame], root: str, layer: str,
                 partition_by: Mapping[str, tuple[str, ...]] | None = None) -> None:
    """Replace several tables of a layer at once.

    Every table is written whole first; then one release makes all of them current.
    Readers see either all old or all new tables, wherever this stops. Other tables of
    the layer stay as they are. A release by someone else in the meantime is an error.
    """
    if not tables:
        return
    spark = next(iter(tables.values())).sparkSession
    number, current = _release(spark, root, layer)
    for name, df in tables.items():
        version = uuid.uuid4().hex
        columns = (partition_by or {}).get(name, ())
        df.write.partitionBy(*columns).parquet(f"{table_path(root, layer, '_versions')}/{name}/{version}")
        current = {**current, name: version}
    marker = f"{table_path(root, layer, '_releases')}/{number + 1:012d}"
    if path_exists(spark, marker):
        raise RuntimeError(f"another release of {layer} was published first: {marker}")
    write_marker(spark, marker, json.dumps(current))


def write_table(df: DataFrame, root: str, layer: str, name: str,
                partition_by: tuple[str, ...] = ()) -> str:
    """Replace table ``layer.name`` with the rows of ``df``; returns the new version's folder."""
    write_tables({name: df}, root, layer, {name: partition_by})
    return stored_path(df.sparkSession, root, layer, name)


def _release(spark: SparkSession, root: str, layer: str) -> tuple[int, dict[str, str]]:
    folder = table_path(root, layer, "_releases")
    numbers = [name for name in list_names(spark, folder) if name.isdigit()]
    if not numbers:
        return 0, {}
    return int(numbers[-1]), json.loads(read_marker(spark, f"{folder}/{numbers[-1]}"))


def stored_path(spark: SparkSession, root: str, layer: str, name: str) -> str:
    """Folder that holds the current rows of table ``layer.name``."""
    version = _release(spark, root, layer)[1].get(name)
    return f"{table_path(root, layer, '_versions')}/{name}/{version}" if version else table_path(root, layer, name)


def superseded_versions(spark: SparkSession, root: str, layer: str) -> list[str]:
    """Folders of table versions that are no longer current or never became it."""
    current, folder = _release(spark, root, layer)[1], table_path(root, layer, "_versions")
    return [f"{folder}/{name}/{version}" for name in list_names(spark, folder)
            for version in list_names(spark, f"{folder}/{name}") if current.get(name) != version]


def read_table(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    """Scan the current version of table ``layer.name``."""
    return spark.read.parquet(stored_path(spark, root, layer, name))


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows of a table, for inspection; no row is repeated."""
    return df.limit(n)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, n_rows)`` per table, every row counted.

    Each count is a distributed aggregate; the union runs them as one job.
    """
    frames = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, df in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    _, hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Publish a small text file holding ``text`` at ``path``.

    The text is written to a uniquely named sibling and renamed into place,
    so a reader sees either no marker or a complete one. Markers are never
    replaced: a later state gets a new marker name.
    """
    jvm, hpath, fs = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.inprogress")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, hpath):
        raise RuntimeError(f"could not publish marker {path}")


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Text of a marker file, or None when it does not exist."""
    jvm, hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (empty when it is missing)."""
    _, hpath, fs = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath))


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this process created (never a caller's table)."""
    _, hpath, fs = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
