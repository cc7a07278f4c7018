"""Intermediate tables leave nothing behind of what was shuffled for them."""

import pytest

from logweave.llm import windows
from logweave.llm.stored import shuffles_freed, stored
from logweave.llm.suffix_tree import text_tokens

SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@pytest.fixture
def shuffled(spark):
    """Bytes that shuffles take on this machine's disk."""
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def size():
        files = blocks.getAllFiles()
        files = [files.apply(i) for i in range(files.size())]
        return sum(f.length() for f in files if f.getName().startswith("shuffle_"))

    return size


def test_stored_tables_free_their_shuffles(spark, shuffled):
    before = shuffled()
    rows = spark.range(100_000).repartition(3)
    assert stored(rows).count() == 100_000
    assert shuffled() <= before + 10_000  # of the count
    assert rows.count() == 100_000


def test_counters_free_their_shuffles(spark, shuffled):
    rows = spark.createDataFrame([("", b"%d %d" % (i, i * i)) for i in range(5000)], "`group` string, text binary")
    before = shuffled()
    windows.frequent_phrases(rows, text_tokens, 2, 3)
    assert shuffled() <= before


@pytest.mark.parametrize("value", [None, "false", "true"])
def test_setting_is_put_back(spark, value):
    if value:
        spark.conf.set(SETTING, value)
    try:
        with pytest.raises(ValueError), shuffles_freed(spark):
            assert spark.conf.get(SETTING) == "true"
            raise ValueError
        assert spark.conf.get(SETTING, None) == value
    finally:
        spark.conf.unset(SETTING)
