"""Tables that must change together: all of them are views of one table, whose location names the version they show.

A version is a folder with one subfolder of Parquet files for each table. Pointing the
one table to another version is a single change in the catalog, so readers see either all old or
all new tables, wherever a job stops.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelterlake.sources.layers import drop_table


@dataclass
class TableGroup:
    """Tables of ``layer`` that are published as versions below ``location``, under the name of the group."""

    spark: SparkSession
    layer: str
    name: str
    location: str
    made: list[str] = field(default_factory=list)  # folders of the versions written through this object and still stored

    def begin(self) -> str:
        """The folder of a new version, which nobody sees before it is published."""
        folder = f"{self.location.rstrip('/')}/{self.layer}/{self.name}/{uuid.uuid4().hex}"
        self.made.append(folder)
        return folder

    def write(self, folder: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write ``tables`` into a version's folder; returns them as stored."""
        for table, df in tables.items():
            df.write.parquet(f"{folder}/{table}")
        return {table: self.spark.read.parquet(f"{folder}/{table}") for table in tables}

    def publish(self, folder: str, tables: dict[str, DataFrame]) -> None:
        """Let all ``tables`` show the version in ``folder``, also one that was published before."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.layer}`")
        whole = f"`{self.layer}`.`{self.name}`"
        columns = {f.name: f for df in tables.values() for f in df.schema.fields}
        if not self.spark.catalog.tableExists(f"{self.layer}.{self.name}"):
            options = {"path": folder, "recursiveFileLookup": "true"}
            self.spark.catalog.createTable(f"{self.layer}.{self.name}", source="parquet", schema=StructType(list(columns.values())), **options)
        else:
            new = [f"`{c}` {f.dataType.simpleString()}" for c, f in columns.items() if c not in self.spark.table(whole).columns]
            if new:  # older versions just have no values in them
                self.spark.sql(f"ALTER TABLE {whole} ADD COLUMNS ({', '.join(new)})")
            self.spark.sql(f"ALTER TABLE {whole} SET LOCATION '{folder}'")
            self.spark.catalog.refreshTable(f"{self.layer}.{self.name}")
        for table, df in tables.items():
            if not self._shows(table, df.columns):  # only at the first publication, with other columns, or after the table was replaced on its own
                if not self._is_view(table):
                    drop_table(self.spark, self.layer, table)
                names = ", ".join(f"`{c}`" for c in df.columns)
                self.spark.sql(f"CREATE OR REPLACE VIEW `{self.layer}`.`{table}` AS SELECT {names} FROM {whole} WHERE _metadata.file_path LIKE '%/{table}/%'")

    def _is_view(self, table: str) -> bool:
        name = f"{self.layer}.{table}"
        return self.spark.catalog.tableExists(name) and self.spark.catalog.getTable(name).tableType == "VIEW"

    def _shows(self, table: str, columns: list[str]) -> bool:
        return self._is_view(table) and self.spark.table(f"{self.layer}.{table}").columns == columns

    def current(self) -> str | None:
        """The folder of the version that readers see."""
        if not self.spark.catalog.tableExists(f"{self.layer}.{self.name}"):
            return None
        return self.spark.sql(f"DESCRIBE FORMATTED `{self.layer}`.`{self.name}`").where("col_name = 'Location'").first()["data_type"].removeprefix("file:")

    def keep_latest(self, n: int) -> None:
        """Remove the stored files of versions written through this object, except the ``n`` latest and the one that readers see."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for folder in self.made[:-n]:
            if not (self.current() or "").endswith(folder.rsplit("/", 1)[1]):
                path = jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(conf).delete(path, True)
                self.made.remove(folder)
