import itertools

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame


@pytest.fixture()
def changing_cluster(spark, monkeypatch):
    """Files are cut and dealt out anew after every write and checkpoint, as when executors come and go."""
    names = "spark.sql.files.maxPartitionBytes", "spark.sql.leafNodeDefaultParallelism", "spark.sql.files.openCostInBytes"
    before = {name: spark.conf.get(name, None) for name in names}
    settings = itertools.cycle([("1k", 40, "1"), ("128m", 1, "4m"), ("3k", 7, "100")])

    def changed(method):
        def run(self, *args, **more):
            out = method(self, *args, **more)
            for name, value in zip(names, next(settings)):
                spark.conf.set(name, value)
            return out
        return run

    monkeypatch.setattr(DataFrameWriter, "parquet", changed(DataFrameWriter.parquet))
    monkeypatch.setattr(DataFrame, "checkpoint", changed(DataFrame.checkpoint))
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)
