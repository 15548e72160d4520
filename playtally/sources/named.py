"""A partitioned table registered in the Spark catalog, so that it can be queried by name."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtally.session import overriding
from playtally.sources.partitioned import (
    NULL_PARTITION_LABEL,
    PartitionedTable,
    partition_label,
    create_empty_df,
)


@dataclass(frozen=True, kw_only=True)
class CatalogTable(PartitionedTable):
    """A table that is read and written through the catalog, so that new partitions are registered.

    Intended for small partitions. As in any `PartitionedTable`, updates are staged under the table's
    location first and recovered from there after a failure.
    """

    name: str

    @classmethod
    def open(
        cls, spark: SparkSession, name: str, schema: StructType, partition_column: str
    ) -> CatalogTable:
        """Open the table `name`, creating it as Parquet if it does not exist."""
        if not spark.catalog.tableExists(name):
            create_empty_df(spark, schema).write.partitionBy(
                partition_column
            ).saveAsTable(name, "parquet")
        columns = spark.catalog.listColumns(name)
        if [column.name.lower() for column in columns if column.isPartition] != [
            partition_column
        ]:
            raise ValueError(f"{name} must be partitioned by {partition_column} alone")
        if {column.name.lower() for column in columns} != set(schema.names):
            raise ValueError(
                f"{name} must have exactly the columns {', '.join(schema.names)}"
            )
        details = spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": name}
        ).collect()
        location = [row.data_type for row in details if row.col_name == "Location"][-1]
        return cls(spark, location, schema, partition_column, name=name)

    def _stored(self, labels: Collection[str] | None) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        partition_col = F.col(self.partition_column)
        if labels is not None:
            predicate = partition_col.isin(
                [label for label in labels if label != NULL_PARTITION_LABEL]
            )
            df = df.filter(
                predicate | partition_col.isNull()
                if NULL_PARTITION_LABEL in labels
                else predicate
            )
        return df.select(
            *[
                F.col(column.name).cast(column.dataType).alias(column.name)
                for column in self.schema
            ]
        )

    def _write(self, df: DataFrame, mode: str) -> list[str]:
        repartitioned = df.repartition(
            self.spark.sparkContext.defaultParallelism, self.partition_column
        )
        with overriding(
            df.sparkSession, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
        ):
            repartitioned.select(*self.spark.table(self.name).columns).write.insertInto(
                self.name, mode == "overwrite"
            )
        return sorted(
            df.agg(F.collect_set(partition_label(self.partition_column))).first()[0]
        )
