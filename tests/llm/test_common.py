from vidmart.llm.common import remove_stored, stored
from vidmart.session import new_run_dir


def test_only_written_intermediates_are_removed(spark):
    remove_stored(spark)
    result = new_run_dir(spark, "result")
    kept = stored(spark.range(5), "numbers")
    folder = kept.inputFiles()[0].rsplit("/", 1)[0]
    kept.write.parquet(result)
    assert remove_stored(spark) == 1 and remove_stored(spark) == 0
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    assert not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
    assert spark.read.parquet(result).count() == 5
