"""The operator-maintained user blacklist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwake.files import HadoopPath
from cartwake.sources.tables import BLACKLIST, SCHEMAS


class OperatorBlacklist:
    """A Parquet table of ``user_id`` values that can be updated while streams are running."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> OperatorBlacklist:
        """Open the blacklist at ``path``, creating an empty one if it does not exist."""
        HadoopPath(spark, path).create()
        return cls(spark, path)

    def read(self) -> DataFrame:
        """Return the current blacklist.

        A DataFrame does not pick up files added later, so call this for every batch.
        """
        return (
            self._spark.read.schema(SCHEMAS[BLACKLIST]).parquet(self._path).distinct()
        )

    def add(self, users_df: DataFrame) -> None:
        """Append the users that are not already blacklisted."""
        new_users_df = users_df.select("user_id").dropna().subtract(self.read())
        new_users_df.write.parquet(self._path, mode="append")
