"""Test helpers for building small sources and comparing results regardless of row order.

All contacts, emails and vehicles that tests build with these helpers are synthetic.
"""

import csv
import importlib
import io
import itertools
import json
import math
import uuid
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadmart.catalog import PACKAGES, get_all_jobs, get_package_jobs
from leadmart.plans import quarter_close
from leadmart.sources.files import Folder
from leadmart.sources.schemas import SCHEMAS
from leadmart.sources.tables import Table

# All jobs, with a fixed clock for those that depend on the current time.
JOBS = {name: getattr(quarter_close, name, job) for name, job in get_all_jobs().items()}

EXPECTED_SQL = {
    name: sql
    for package in PACKAGES
    for name in get_package_jobs(package)
    if (
        sql := vars(importlib.import_module(f"leadmart.{package}.expected_sql")).get(
            name.upper()
        )
    )
}

_file_numbers = itertools.count()


def at(text):
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def version(contact, updated, load_seq, **values):
    """Build a raw contact version row. The creation date defaults to 2024-01-01."""
    defaults = {"createdat": at("2024-01-01"), "loaded_at": at("2025-01-01")}
    version_fields = {
        "id": contact,
        "updatedat": updated and at(updated),
        "load_seq": load_seq,
    }
    return defaults | version_fields | values


def record(
    contact,
    updated="2025-05-01T00:00:00Z",
    created="2024-01-01T00:00:00Z",
    **properties,
):
    """Build an API contact record. `hs_lastmodifieddate` defaults to `updated`."""
    properties = {"hs_lastmodifieddate": updated} | properties
    return {
        "id": contact,
        "createdAt": created,
        "updatedAt": updated,
        "properties": properties,
    }


def page(page_id, *records, after=None, **values):
    """Build a raw API response page with the given records and next-page cursor `after`."""
    body = {"results": list(records)}
    if after is not None:
        body["paging"] = {"next": {"after": after}}
    defaults = {"pull_id": 1, "endpoint": "list", "fetched_at": at("2025-05-02")}
    return (
        defaults
        | {"page_id": page_id, "http_status": 200, "body": json.dumps(body)}
        | values
    )


def catalogue(*names):
    """Build one property catalogue row per name."""
    return [{"property_name": name} for name in names]


def make_arrow_table(name, rows):
    """Build an Arrow table from dicts using the named source's schema. Missing columns are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def frame(spark, name, rows):
    """Build a DataFrame from dicts using the named source's schema. Missing columns are null."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_sources(source_dir, **sources):
    """Append one Parquet file to each named source, from dicts or from an Arrow table."""
    for name, rows in sources.items():
        folder = Path(source_dir, f"{name}.parquet")
        folder.mkdir(exist_ok=True)
        table = rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
        # Write to a temporary file and rename it so a running stream never reads a partial file.
        temp_path = folder / "_draft"
        pq.write_table(table, temp_path)
        temp_path.rename(folder / f"part-{next(_file_numbers):05d}.parquet")


def read_source_table(source_dir, name):
    """Read a Parquet source as an Arrow table."""
    return pq.read_table(Path(source_dir, f"{name}.parquet"))


def stored(spark, warehouse_dir, name):
    """Read a warehouse table as a DataFrame."""
    return Table(spark, f"{warehouse_dir}/tables/{name}").read()


def read_csv_export(warehouse_dir, name):
    """Return the parsed rows of each CSV file in an export."""
    files = sorted(Path(warehouse_dir, "exports", name).glob("*/*.csv"))
    return [list(csv.reader(io.StringIO(file.read_text("utf-8")))) for file in files]


def collect_dicts(df):
    """Collect a DataFrame's rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected = collect_dicts(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in selected), key=_sort_key)


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def collect_task_metrics(spark, action):
    """Call `action` and return the metrics of each Spark task it triggered."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tasks_by_stage = [
        jvm_sc.statusStore().taskList(stage_id, 0, 1 << 20) for stage_id in stage_ids
    ]
    return [
        tasks.apply(n).taskMetrics().get()
        for tasks in tasks_by_stage
        for n in range(tasks.size())
    ]


def run_sql(source_dir, sql):
    """Run a DuckDB query over the sources in `source_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(source_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def assert_matches_sql(actual, source_dir, sql):
    """Assert that an Arrow table has the same columns and rows as a DuckDB query result."""
    expected = run_sql(source_dir, sql)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual, expected, tolerance=1e-7):
    """Assert that two lists of dicts are equal as multisets, within a floating-point tolerance."""
    actual, expected = (
        [_normalize_values(row.values()) for row in rows] for rows in (actual, expected)
    )
    extra = sorted(
        (Counter(actual) - Counter(expected)).elements(), key=_floats_last_sort_key
    )
    missing = sorted(
        (Counter(expected) - Counter(actual)).elements(), key=_floats_last_sort_key
    )
    assert len(actual) == len(expected), f"extra {extra[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing, strict=True):
        all_close = all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all_close, f"got {actual_row}, expected {expected_row}"


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def stop_before_commit(table_name):
    """Inject a failure just before a commit to the named table and assert that the block raises.

    Pass "tables" to fail before the atomic commit that publishes multiple tables.
    """
    original_publish = Folder.publish_text

    def publish_or_fail(folder, name, text):
        if folder.path.endswith(f"/{table_name}") and (
            not text or json.loads(text)["parts"]
        ):
            raise OSError("Stopped by the test.")
        original_publish(folder, name, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish_text", publish_or_fail)
        with pytest.raises(Exception, match="Stopped by the test"):
            yield


def _normalize_values(values):
    def normalize(value):
        if isinstance(value, datetime):
            return value.astimezone(UTC)
        return tuple(value) if isinstance(value, list) else value

    return tuple(map(normalize, values))


def _sort_key(row):
    return [(value is not None, value) for value in row]


def _floats_last_sort_key(row):
    floats = [value for value in row if isinstance(value, float)]
    return repr([value for value in row if not isinstance(value, float)]), floats


def _is_close(first, second, tolerance):
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=tolerance)
    return first == second
