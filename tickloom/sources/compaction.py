"""Remove superseded and uncommitted rows from a feature store without reading ticks.

``compact`` rewrites only the batches that mix current and superseded days, leaving all stale rows
in unreferenced directories. ``copy_store`` copies the current rows to a new location.

Both write to a staging directory, publish each completed batch with a single rename, and update the
manifest last. Batch names are derived from the store's state, so a retry reuses the batches that an
interrupted call completed. Current rows are never lost, and no partially written batch is left in a
table. Like any other write, they must not run concurrently with another writer.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.runtime import checkpoint, run_concurrently
from tickloom.sources.feature_store import FAMILIES, STORED_DAY, FeatureStore
from tickloom.sources.files import (
    append_if_absent,
    get_dir_size,
    literal_path,
    matching_paths,
    write_clustered,
)

# Key columns for each of the store's small log tables.
_LOG_TABLE_KEYS = {
    "added_features": ["position"],
    "rejected_requests": ["request_id"],
    **{
        f"late_loads/{family}": [*STORED_DAY, "run", "load_date"] for family in FAMILIES
    },
}


def compact(store: FeatureStore) -> dict[str, int]:
    """Compact a store in place, preserving each day's run number and the dataset listings.

    Obsolete directories that this process wrote through ``store`` are deleted, so previously loaded
    DataFrames must be reloaded. Those from other writers are never modified: they are returned with
    their sizes in bytes and can be deleted entirely. Compaction is idempotent.
    """
    store, batch, spark = (
        store.widened(),
        _get_compaction_batch_name(store),
        store.spark,
    )

    def rewrite_mixed_batches(family: str) -> None:
        days_df = store.stored_days(family)
        mixed_batches_df = (
            days_df.groupBy("run", "batch", "batch_days")
            .count()
            .where("count < batch_days")
        )
        # Relocating a day does not count as an additional write of that day.
        relocated_df = days_df.join(
            mixed_batches_df, ["run", "batch"], "left_semi"
        ).withColumn("superseded", F.lit(-1))
        _rewrite_days(store, store, family, relocated_df, batch)

    run_concurrently(store.spark, rewrite_mixed_batches, FAMILIES)
    remaining_dirs = (
        path
        for path in find_obsolete_dirs(store)
        if not store.own_folders.discard(spark, path)
    )
    return {path: get_dir_size(spark, path) for path in remaining_dirs}


def copy_store(store: FeatureStore, root: str) -> FeatureStore:
    """Copy the current rows and their metadata to a new store, leaving the source unchanged.

    An interrupted copy resumes on retry, and repeating a completed copy is a no-op. A target that
    contains any other data, such as a copy made before the latest run, is rejected.
    """
    source = store.widened()
    batch = _get_compaction_batch_name(store)
    target = replace(source, root=root)
    spark = store.spark
    if any(
        existing_batch != batch
        for family in FAMILIES
        for _, existing_batch in _list_batches(target, family)
    ):
        raise ValueError(
            f"{root} holds other rows than this store's; copy into a new folder"
        )

    def copy_family(family: str) -> None:
        days_df = source.stored_days(family).join(
            source.superseded_writes(family), STORED_DAY
        )
        _rewrite_days(source, target, family, days_df, batch)

    for log_table, keys in _LOG_TABLE_KEYS.items():
        if matching_paths(spark, source.path(log_table), "*.parquet"):
            append_if_absent(
                spark.read.parquet(literal_path(source.path(log_table))),
                target.path(log_table),
                keys,
            )
    run_concurrently(spark, copy_family, FAMILIES)
    target.record_datasets(source.datasets(), replaced=target.datasets())
    return replace(store, root=root)


def find_obsolete_dirs(store: FeatureStore) -> list[str]:
    """Return the batch directories with no current days and any orphaned staging directories."""
    staging_dirs = matching_paths(store.spark, store.path("staging"), "*")
    obsolete_dirs = [
        store.path(f"staging/{path.rpartition('/')[2]}") for path in staging_dirs
    ]
    for family in FAMILIES:
        live_batches = set(
            store.stored_days(family).select("run", "batch").distinct().collect()
        )
        obsolete_dirs += [
            store.batch_folder(family, *key)
            for key in _list_batches(store, family) - live_batches
        ]
    return sorted(obsolete_dirs)


def _get_compaction_batch_name(store: FeatureStore) -> str:
    """Return a batch name that is stable until the next write and sorts after existing batches."""
    return (
        f"c{store.next_run():09}-{hashlib.sha256(store.root.encode()).hexdigest()[:12]}"
    )


def _list_batches(store: FeatureStore, family: str) -> set[tuple[int, str]]:
    """Return the run number and batch name of every batch directory in storage."""
    batch_dirs = matching_paths(store.spark, store.path(family), "run=*/batch=*")
    matches = (re.search(r"run=(\d+)/batch=([^/]+)$", path) for path in batch_dirs)
    return {(int(match[1]), match[2]) for match in matches if match}


def _rewrite_days(
    source: FeatureStore,
    target: FeatureStore,
    family: str,
    days_df: DataFrame,
    batch: str,
) -> None:
    """Rewrite the given days into a new ``batch`` in the target, one directory per original run."""
    spark = source.spark
    owned_dirs = target.own_folders
    days_df = checkpoint(days_df.drop("batch_days").withColumn("batch", F.lit(batch)))
    day_counts_df = days_df.groupBy("run").agg(F.count("*").alias("batch_days"))
    runs = [row.run for row in day_counts_df.collect()]
    published_batches = _list_batches(target, family)
    if not runs:
        return

    if pending_runs := [run for run in runs if (run, batch) not in published_batches]:
        features_df = source.read(
            family, days_df.where(F.col("run").isin(pending_runs))
        )
        staging_dir = owned_dirs.claim(
            spark, target.path(f"staging/{uuid.uuid4().hex}")
        )
        try:
            partition_cols = "run", "batch", "session", "date_string"
            # Each source file already holds a single date, so no shuffle is needed.
            write_clustered(
                features_df.withColumn("batch", F.lit(batch)),
                staging_dir,
                partition_cols,
                gathered=True,
            )
            for run in pending_runs:
                owned_dirs.publish(
                    spark, staging_dir, f"run={run}/batch={batch}", target.path(family)
                )
        finally:
            owned_dirs.discard(spark, staging_dir)

    # Directory renames are not atomic on object stores, so a failure can still leave a partial batch.
    written_df = target.held_rows(family).where(
        (F.col("batch") == batch) & F.col("run").isin(runs)
    )
    if written_df.count() != source.read(family, days_df).count():
        raise OSError(
            f"batch {batch} under {target.path(family)} is incomplete; delete it first"
        )
    manifest_df = days_df.join(day_counts_df, "run").withColumn(
        "superseded", F.col("superseded").cast("long")
    )
    append_if_absent(
        manifest_df, target.path(f"manifest/{family}"), [*STORED_DAY, "batch"]
    )
