"""Locate declared sources in a directory and read them in batch or streaming mode."""

from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from leadmart.functions.text import escape_glob
from leadmart.sources import text_formats
from leadmart.sources.files import Folder
from leadmart.sources.schemas import SCHEMAS

# Formats supported for every source. The files contain the declared columns.
_TABULAR_FORMATS = {
    "parquet": {"format": "parquet"},
    "jsonl": {"format": "json", "mode": "FAILFAST", "timeZone": "UTC"},
}

# Some sources can also be read in the native format delivered by the CRM or the office.
_NATIVE_READERS = {
    ("contact_pages", "json"): text_formats.read_page_files,
    ("contact_properties", "json"): text_formats.read_catalogue_json,
    ("pull_state", "json"): text_formats.read_state_json,
    ("settlements", "csv"): text_formats.read_settlements_csv,
    ("settlements", "multiline.csv"): partial(
        text_formats.read_settlements_csv, multi_line=True
    ),
    ("settlement_csv", "csv"): text_formats.read_csv_lines,
    ("vehicle_lookup", "csv"): text_formats.read_lookup_csv,
    ("coefficient_sets", "csv"): text_formats.read_coefficients_csv,
}


class SourceError(LookupError):
    """Raised when a source is undeclared, is missing or does not match its declaration."""


class Sources:
    """A directory containing each source as a file or subdirectory named `<name>.<format>`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def has(self, name: str) -> bool:
        """Return whether the source exists in any supported format."""
        return any(self.folder.has(f"{name}.{fmt}") for fmt in _supported_formats(name))

    def locate(self, name: str) -> tuple[str, str]:
        """Return the path and format of a source."""
        if name not in SCHEMAS:
            raise SourceError(
                f"{name!r} is not a declared source; these are {', '.join(SCHEMAS)}."
            )
        for fmt in _supported_formats(name):
            if self.folder.has(f"{name}.{fmt}"):
                return self.folder.child(f"{name}.{fmt}"), fmt
        raise SourceError(f"Source {name!r} is missing from {self.folder.path}.")

    def read(self, name: str, all_columns: bool = False) -> DataFrame:
        """Read a source with its declared schema to avoid schema inference.

        With `all_columns`, also read any undeclared columns found in Parquet files.
        """
        path, fmt = self.locate(name)
        if fmt not in _TABULAR_FORMATS:
            return _NATIVE_READERS[name, fmt](self.spark.read, escape_glob(path))
        schema = self.stored_schema(name) if all_columns else SCHEMAS[name]
        return self.spark.read.load(
            escape_glob(path), schema=schema, **_TABULAR_FORMATS[fmt]
        )

    def stream(
        self, name: str, reader: DataStreamReader, schema: StructType | None = None
    ) -> DataFrame:
        """Read a source as a file stream, using its declared schema by default."""
        path, fmt = self.locate(name)
        # Spark can only stream a single file through a glob, so build one matching just this path.
        pattern = f"{escape_glob(path[:-1])}[{path[-1]}]"
        if (name, fmt) == ("contact_pages", "json"):
            return text_formats.read_page_files(reader, pattern)
        if fmt not in _TABULAR_FORMATS:
            raise SourceError(
                f"Source {name!r} cannot be streamed as {fmt}; land it as Parquet."
            )
        return reader.load(
            pattern, schema=schema or SCHEMAS[name], **_TABULAR_FORMATS[fmt]
        )

    def stored_schema(self, name: str) -> StructType:
        """Return the declared schema plus any extra columns in the source's Parquet files.

        Raise `SourceError` if the Parquet data is missing a declared column.
        """
        path, fmt = self.locate(name)
        declared = StructType.fromDDL(SCHEMAS[name])
        if fmt != "parquet":
            return declared
        try:
            inferred = self.spark.read.parquet(
                escape_glob(path), mergeSchema=True
            ).schema
        except AnalysisException as error:
            # A landing directory is empty until its first file arrives.
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return declared
            raise
        inferred_names = {column.name.lower() for column in inferred}
        if missing := [
            column for column in declared.names if column not in inferred_names
        ]:
            raise SourceError(
                f"Source {name!r} lacks the columns {', '.join(missing)}."
            )
        extra_columns = [
            column for column in inferred if column.name.lower() not in declared.names
        ]
        return StructType([*declared, *extra_columns])


def _supported_formats(name: str) -> list[str]:
    return [
        *_TABULAR_FORMATS,
        *(fmt for source, fmt in _NATIVE_READERS if source == name),
    ]
