"""Expose sources and results as session catalog tables that any SQL tool can query."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leadmart.functions.text import escape_glob, quoted, sql_text
from leadmart.sources.declared import SourceError
from leadmart.sources.schemas import SCHEMAS
from leadmart.sources.warehouse import Warehouse


def read_named(spark: SparkSession, schema: str, name: str) -> DataFrame:
    """Read a source's declared columns from the catalog table `<schema>.<name>`."""
    if not spark.catalog.tableExists(f"{schema}.{name}"):
        raise SourceError(
            f"Source {name!r} is missing from the catalog schema {schema}."
        )
    return spark.table(f"{schema}.{name}").to(StructType.fromDDL(SCHEMAS[name]))


def register_source(warehouse: Warehouse, schema: str, name: str) -> None:
    """Register a source in the catalog, copying it first unless it is plain Parquet."""
    if not warehouse.stored(name):
        path, fmt = warehouse.sources.locate(name)
        if fmt == "parquet":
            _set_table_location(
                warehouse, schema, name, StructType.fromDDL(SCHEMAS[name]), path
            )
            return
    source_df = warehouse.read(name).to(StructType.fromDDL(SCHEMAS[name]))
    warehouse.table(f"named_{name}").replace(source_df)
    register_table(warehouse, schema, name, stored_as=f"named_{name}")


def register_table(
    warehouse: Warehouse, schema: str, name: str, stored_as: str | None = None
) -> None:
    """Point a catalog table at the current data of a full-refresh warehouse table."""
    table = warehouse.table(stored_as or name)
    [part] = table.commit.parts
    _set_table_location(warehouse, schema, name, table.schema, table.path_of(part))


def _set_table_location(
    warehouse: Warehouse, schema: str, name: str, columns: StructType, path: str
) -> None:
    """Create an external table, or update its location in place so it stays available."""
    spark = warehouse.spark
    location = f"LOCATION {sql_text(escape_glob(path))}"
    if spark.catalog.tableExists(f"{schema}.{name}"):
        spark.sql(f"ALTER TABLE {schema}.{name} SET {location}")
        return
    schema_location = sql_text(warehouse.path("schemas", schema))
    columns_ddl = ", ".join(
        f"{quoted(c.name)} {c.dataType.simpleString()}" for c in columns
    )
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {schema_location}")
    spark.sql(f"CREATE TABLE {schema}.{name} ({columns_ddl}) USING parquet {location}")
