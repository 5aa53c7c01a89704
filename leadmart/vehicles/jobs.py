"""Jobs that apply and maintain the vehicle lookup table."""

from pyspark.sql import DataFrame, SparkSession

from leadmart.sources.warehouse import Warehouse
from leadmart.vehicles.discovery import discover_vehicles
from leadmart.vehicles.lookup_table import standardize_vehicles, suggest_entries


def normalize_vehicles(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Map each settlement's free-text vehicle entry to a standard make and model."""
    read = Warehouse(spark, source_dir, warehouse_dir).read
    return standardize_vehicles(read("settlements"), read("vehicle_lookup")).select(
        "row_id", "vehicle_entry", "make", "model", "matched", "changed"
    )


def suggest_lookup_entries(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List unmatched free-text vehicle entries, each with the closest lookup entry."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return suggest_entries(
        _union_case_vehicles(warehouse), warehouse.read("vehicle_lookup")
    )


def discover_new_vehicles(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find vehicles missing from the lookup and export the proposed lookup rows as CSV."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    new_entries = discover_vehicles(
        _union_case_vehicles(warehouse), warehouse.read("vehicle_lookup")
    )
    lookup_rows = new_entries.select("original_entry", "make", "model")
    warehouse.export_csv(
        "lookup_additions", lookup_rows.toDF("Original Entry", "Make", "Model")
    )
    return new_entries


def _union_case_vehicles(warehouse: Warehouse) -> DataFrame:
    columns = ["vehicle_entry", "make", "model"]
    settlements = warehouse.read("settlements")
    open_cases = warehouse.read("open_cases")
    return settlements.select(columns).union(open_cases.select(columns))
