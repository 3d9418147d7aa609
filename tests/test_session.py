"""Working folders live under the shared checkpoint root, one new folder per run."""

import os
import subprocess
import sys

from fundlake.session import checkpoint_root, ensure_checkpoint_dir, work_dir


def test_work_dirs_are_new_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert ensure_checkpoint_dir(spark) == root
    assert spark.sparkContext.getCheckpointDir()


def test_a_local_session_without_the_setting_gets_a_folder(tmp_path):
    """In a process of its own, since a session's settings stay with its process."""
    script = (
        "from fundlake.session import build_session, checkpoint_root, work_dir\n"
        "s = build_session('local[1]')\n"
        "assert s.conf.get('spark.checkpoint.dir', None) is None\n"
        "assert work_dir(s, 'job').startswith(checkpoint_root(s)) and checkpoint_root(s) == checkpoint_root(s)\n"
    )
    env = {**os.environ, "SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join(sys.path)}
    subprocess.run([sys.executable, "-c", script], check=True, env=env, timeout=120)
