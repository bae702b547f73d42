from opslake.session import checkpoint_root, new_work_dir, pin_utc


def test_work_dirs_live_below_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/")) and a != b


def test_pin_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    pin_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
