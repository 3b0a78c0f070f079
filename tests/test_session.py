import pytest

from orderlake import session as sess
from orderlake.sinks import write_table


def test_work_dir_is_the_checkpoint_folder(spark):
    # spark.checkpoint.dir is fixed when a session starts; this session sets
    # its checkpoint folder on the context instead, and jobs write under it.
    folder = spark.sparkContext.getCheckpointDir().rstrip("/")
    assert sess.work_dir(spark) == (spark.conf.get("spark.checkpoint.dir", None) or folder)
    assert sess.new_table_path(spark, "t").startswith(sess.work_dir(spark) + "/t/")


def test_configure_sets_the_charset_flags(spark):
    sess.configure(spark)
    assert spark.conf.get("spark.sql.legacy.javaCharsets") == "true"
    assert spark.conf.get("spark.sql.legacy.codingErrorAction") == "true"


def test_write_table_refuses_inputs_and_existing_paths(spark, scratch):
    df = spark.range(3)
    for target in (f"{scratch}/in", f"{scratch}/in/part", scratch):
        with pytest.raises(ValueError):
            write_table(df, target, [f"{scratch}/in"])
    out = write_table(df, f"{scratch}/out", [f"{scratch}/in"])
    assert out.count() == 3
    with pytest.raises(Exception):
        write_table(df, f"{scratch}/out")
