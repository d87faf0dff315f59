"""The fold over a lake folder of landed objects equals the fold over the feed tables."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from matchfold.jobs import Lake, ObjectLake
from matchfold.plans import fold as fold_plan
from tests.compare import assert_same_rows


def _lay_out(tables_dir: str, root: str) -> None:
    """Write every feed object of the tables as its own file, landed at its listed time."""
    listing = pq.read_table(os.path.join(tables_dir, "landed_files.parquet")).to_pylist()
    feeds = {name: pq.read_table(os.path.join(tables_dir, f"{name}.parquet"))
             for name in ("bet_rows", "odds_ticks", "match_versions")}
    route_table = {"bets": "bet_rows", "odds": "odds_ticks", "match_result": "match_versions"}
    for obj in listing:
        key = obj["file_key"]
        parts = key.split("/")
        if len(parts) < 4 or parts[1] not in route_table or not parts[2].startswith("day="):
            continue
        table = feeds[route_table[parts[1]]]
        rows = table.filter(pc.equal(table["file_key"], key)).drop_columns(["file_key", "day"])
        path = os.path.join(root, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        pq.write_table(rows, path)
        stamp = obj["landed_at"].timestamp()
        os.utime(path, (stamp, stamp))


def test_fold_over_object_folder_equals_fold_over_tables(spark, sf001):
    root = tempfile.mkdtemp(prefix="lake-")
    _lay_out(sf001, root)
    tables = Lake(spark, sf001)
    folder = ObjectLake(spark, root, os.path.join(sf001, "h2h_base.parquet"))
    keys = {r.file_key for r in folder.objects.collect()}
    # The listing of the folder is the listed feed objects with a day label.
    objects = tables.objects.where(F.col("file_key").isin(list(keys)))
    want, _ = fold_plan.fold_objects(tables.state, objects, tables.bets, tables.matches, tables.ticks)
    got, _ = fold_plan.fold_objects(folder.state, folder.objects, folder.bets, folder.matches, folder.ticks)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], "object lake")
