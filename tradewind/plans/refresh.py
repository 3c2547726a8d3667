"""End-to-end refresh: raw files to bronze, silver and gold in one run.

Each run writes its 13 tables into its own folder, ``<dest>/runs/<run_id>``,
and publishes itself by adding the marker ``<dest>/commits/<run_id>`` once
every table is stored. Readers resolve the newest committed run, so they
never see a half-built layer or a gold table from another silver.

A run stopped at any point is resumed by the next call with the same
manifest: tables whose write completed (Spark's ``_SUCCESS`` file) are kept,
and the first incomplete table and everything built after it are written
again, replacing partial output. Nothing is appended, so a resumed run ends
with the same rows as an uninterrupted one.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.plans import layers
from tradewind.schemas import SOURCE_TABLES
from tradewind.sources.storage import (
    list_names,
    path_exists,
    read_marker,
    read_table,
    stored_path,
    write_marker,
)

STAGES = ("bronze", "silver", "gold")


def _plan(manifest: dict[str, str]) -> list[tuple[str, str]]:
    return ([("bronze", n) for n in manifest] + [("silver", n) for n in layers.SILVER_TABLES]
            + [("gold", n) for n in layers.GOLD_TABLES])


def committed_runs(spark: SparkSession, dest: str) -> list[str]:
    """Committed run ids, oldest first."""
    return [n for n in list_names(spark, f"{dest}/commits") if not n.endswith(".inprogress")]


def current_run(spark: SparkSession, dest: str) -> str | None:
    """The newest committed run id, or None before the first commit."""
    runs = committed_runs(spark, dest)
    return runs[-1] if runs else None


def current_root(spark: SparkSession, dest: str) -> str:
    """Folder of the newest committed run; readers take tables from here."""
    run = current_run(spark, dest)
    if run is None:
        raise FileNotFoundError(f"no committed run under {dest}")
    return f"{dest}/runs/{run}"


def _resumable_run(spark: SparkSession, dest: str, manifest_text: str) -> str | None:
    done = set(committed_runs(spark, dest))
    for run in reversed(list_names(spark, f"{dest}/runs")):
        if run in done:
            return None
        if read_marker(spark, f"{dest}/runs/{run}/_MANIFEST") == manifest_text:
            return run
    return None


def refresh(spark: SparkSession, manifest: dict[str, str], dest: str, until: str = "gold") -> str:
    """Build (or resume building) a run up to ``until`` and commit it when complete.

    Returns the run id. ``until`` stops after the bronze or silver stage
    without committing; a later call resumes the same run.
    """
    if until not in STAGES:
        raise ValueError(f"until must be one of {STAGES}")
    manifest_text = json.dumps(manifest, sort_keys=True)
    run = _resumable_run(spark, dest, manifest_text)
    if run is None:
        run = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
        write_marker(spark, f"{dest}/runs/{run}/_MANIFEST", manifest_text)
    root = f"{dest}/runs/{run}"
    rebuild = False
    for layer, name in _plan(manifest):
        if STAGES.index(layer) > STAGES.index(until):
            return run
        if not rebuild and path_exists(spark, f"{stored_path(spark, root, layer, name)}/_SUCCESS"):
            continue
        rebuild = True
        if layer == "bronze":
            layers.write_bronze(spark, manifest, root, (name,))
        elif layer == "silver":
            layers.write_silver_table(spark, root, root, name)
        else:
            layers.write_gold_table(spark, root, root, name)
    if until == "gold":
        write_marker(spark, f"{dest}/commits/{run}", root)
    return run


def run_counts(spark: SparkSession, root: str, names: tuple[str, ...] = SOURCE_TABLES) -> DataFrame:
    """``(layer, table_name, n_rows)`` for the 13 tables of a run folder."""
    frames = [read_table(spark, root, "bronze", n).agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit("bronze").alias("layer"), F.lit(n).alias("table_name"), "n_rows") for n in names]
    frames += [layers.read_orders_enriched(spark, root).agg(F.count(F.lit(1)).alias("n_rows"))
               .select(F.lit("silver").alias("layer"), F.lit("orders_enriched").alias("table_name"), "n_rows")]
    frames += [read_table(spark, root, "silver", "reviews_clean").agg(F.count(F.lit(1)).alias("n_rows"))
               .select(F.lit("silver").alias("layer"), F.lit("reviews_clean").alias("table_name"), "n_rows")]
    frames += [read_table(spark, root, "gold", n).agg(F.count(F.lit(1)).alias("n_rows"))
               .select(F.lit("gold").alias("layer"), F.lit(n).alias("table_name"), "n_rows")
               for n in layers.GOLD_TABLES]
    return layers._union(frames)


def end_to_end_refresh(spark: SparkSession, manifest: dict[str, str], dest: str) -> DataFrame:
    """Run (or resume) a full refresh and report the rows of every stored table."""
    refresh(spark, manifest, dest)
    return run_counts(spark, current_root(spark, dest), tuple(manifest))
