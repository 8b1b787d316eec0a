"""Helpers for building small tables and comparing results."""

import io
import uuid
import zipfile
from collections import Counter
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from trialyard.operators.skew import HOT_ROWS_SETTING
from trialyard.schema import TABLE_SCHEMAS

# Force small tables through the large-data code paths: disable broadcast joins, salt keys and split groups.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_ROWS_SETTING: "1",
}

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts; missing columns are null. ``schema`` is DDL or a table name."""
    fields = dict(
        field.split() for field in TABLE_SCHEMAS.get(schema, schema).split(",")
    )
    records = [row if isinstance(row, dict) else dict(zip(fields, row)) for row in rows]
    return pa.Table.from_pylist(
        records, pa.schema({name: ARROW_TYPES[dtype] for name, dtype in fields.items()})
    )


def create_df(spark, schema, rows):
    return spark.createDataFrame(arrow_table(schema, rows))


def write_tables(data_dir, tables):
    """Write every registry table as Parquet; tables missing from ``tables`` are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    """Run a query in DuckDB and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def listed(df):
    """Collect the rows as a list of tuples, preserving order."""
    return [tuple(row) for row in df.collect()]


def row_multiset(rows):
    """Return the rows of a DataFrame or list as a multiset, with floats rounded to nine significant digits."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(tuple(_normalize_value(value) for value in row) for row in rows)


def make_zip(members, compression=zipfile.ZIP_DEFLATED):
    """Build a zip archive from a mapping of member names to contents and return its bytes."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with metrics for the Spark stages run inside the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    tracked_stage_ids = filter(
        sc.statusTracker().getStageInfo,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    stages.extend(map(jvm_sc.statusStore().lastStageAttempt, tracked_stage_ids))


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    return tuple(value) if isinstance(value, list) else value
