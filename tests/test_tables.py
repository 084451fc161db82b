"""Reading tables whose rows are large."""

from gridwarp import tables


def test_tiles_are_read_in_small_batches_unless_the_session_says_otherwise(spark, data_dir):
    before = spark.conf.get(tables.BATCH_CONF)
    try:
        for given, used in (("4096", "64"), ("500", "500")):
            spark.conf.set(tables.BATCH_CONF, given)
            tables.tiles(spark, f"{data_dir}/sf0.001")
            assert spark.conf.get(tables.BATCH_CONF) == used
    finally:
        spark.conf.set(tables.BATCH_CONF, before)
