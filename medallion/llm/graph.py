"""Tables kept between steps, and groups of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.session import new_run_dir


class Steps:
    """A fresh shared folder where a job writes what it reads again.

    A written table survives lost executors and ends the plan that made it.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.folder, self.saved = spark, new_run_dir(spark, label), []

    def save(self, table: DataFrame) -> DataFrame:
        path = f"{self.folder}/{len(self.saved) + 1}"
        table.write.parquet(path)
        saved = self.spark.read.schema(table.schema).parquet(path)
        self.saved.append((saved, path))
        return saved

    def remove(self, *tables: DataFrame) -> None:
        """Delete tables that ``save`` returned and that nothing reads any more."""
        context = self.spark.sparkContext
        for path in (path for saved, path in self.saved if any(saved is table for table in tables)):
            path = context._jvm.org.apache.hadoop.fs.Path(path)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)

    def replace(self, old: DataFrame, new: DataFrame) -> DataFrame:
        """Save a table that was made from ``old``, which goes."""
        saved = self.save(new)
        self.remove(old)
        return saved


def linked_groups(links: DataFrame, steps: Steps) -> DataFrame:
    """node and its group (the smallest node that links lead to) for links a, b.

    Groups take over smaller names from their neighbours, then from their own
    name's group, so long chains shrink by half or more in each round.
    """
    both = steps.save(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    groups = steps.save(both.groupBy("a").agg(F.least("a", F.min("b")).alias("group")).withColumnRenamed("a", "node"))
    while True:
        near = both.join(groups, both.b == groups.node).groupBy("a").agg(F.min("group").alias("near"))
        nearer = groups.join(near, groups.node == near.a).select("node", F.least("group", "near").alias("next"), "group")
        jump = nearer.select(F.col("node").alias("_node"), F.col("next").alias("_next"))
        moved = nearer.join(jump, nearer.next == jump._node, "left").select("node", F.least("next", "_next").alias("group"), F.col("group").alias("before"))
        groups = steps.replace(groups, moved)
        if groups.where("group < before").isEmpty():
            steps.remove(both)
            return groups.select("node", "group")
