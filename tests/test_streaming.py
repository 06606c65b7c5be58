"""Streaming mediation and daily usage: equal to the batch result, across a stop, a restart and a replayed batch."""

from __future__ import annotations

import os

import pandas as pd
from callmeter.sources import versions

INGEST = "2026-04-30T12:00:00Z"


def _split_messages(tables_dir: str, target: str, parts: int) -> list[str]:
    msgs = pd.read_parquet(os.path.join(tables_dir, "cdr_messages.parquet")).sort_values(
        ["msg_offset", "topic", "partition_id"])
    paths = []
    for i in range(parts):
        chunk = msgs.iloc[i::parts]
        path = os.path.join(target, f"part-{i:03d}.parquet")
        chunk.to_parquet(path, index=False)
        paths.append(path)
    return paths


def _forget_last_commit(checkpoint: str) -> None:
    """Leave the checkpoint as a job does that died after writing its last batch, before committing it."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_merged_batch_can_run_again(spark, scratch_dir):
    table = os.path.join(scratch_dir, "table")
    for batch in range(4):
        versions.add_batch(spark.range(batch * 10, batch * 10 + 10), table, batch)
    before = versions.read_version(spark, table)
    assert versions.merge_parts(spark, table, before=4, merge_at=2)
    versions.add_batch(spark.range(10, 13), table, 1)
    assert sorted(r["id"] for r in versions.read_version(spark, table).collect()) == [*range(13), *range(20, 40)]
    assert before.count() == 40  # a reader that began earlier still sees its version
