"""Session helpers: the shared checkpoint folder and unique scratch paths."""

from __future__ import annotations

import os

from sheaf.session import checkpoint_root, ensure_checkpoint_dir, scratch_path


def test_checkpoint_root_reads_the_setting(spark):
    root = checkpoint_root(spark)
    assert root and not root.endswith("/")
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    ensure_checkpoint_dir(spark)
    assert spark.sparkContext.getCheckpointDir() is not None


def test_scratch_paths_are_new_and_unique(spark):
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b
    assert a.startswith(checkpoint_root(spark))
    local = a.split(":", 1)[-1] if a.startswith("file:") else a
    assert not os.path.exists(local)
