"""Working folders come from the session's checkpoint setting."""

from tagset.session import ensure_checkpoint_dir, scratch_path


def test_scratch_folders_live_under_the_checkpoint_folder(spark):
    base = ensure_checkpoint_dir(spark)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert base.replace("file:", "").startswith(configured.replace("file:", ""))
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b
    assert a.startswith(base.rstrip("/") + "/") and b.startswith(base.rstrip("/") + "/")
