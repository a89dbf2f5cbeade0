"""Test helpers for building small archives and comparing results."""

import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from tempfile import TemporaryDirectory
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinreach import schemas
from kinreach.queries.sql import statement, prepend_shared_definitions

TABLE_SCHEMAS = {
    "bid_log": schemas.BID_LOG_SCHEMA,
    "idmap_lines": schemas.IDMAP_LINES_SCHEMA,
    "match_lines": schemas.MATCH_LINES_SCHEMA,
    "training_rows": schemas.TRAINING_ROWS_SCHEMA,
    "tag_lines": schemas.TAG_LINES_SCHEMA,
    "device_tags": schemas.DEVICE_TAGS_SCHEMA,
    "campaigns": schemas.CAMPAIGNS_SCHEMA,
    "ua_rules": schemas.UA_RULES_SCHEMA,
}
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "DOUBLE[]": "array<double>"}


def _to_arrow_table(rows: Iterable[Sequence[Any]], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_archive(folder: Path, **tables: list[tuple]) -> str:
    """Write the tables as a Parquet archive and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def make_match_line(
    agsid: str,
    evid: str = "e",
    channel: str = "display",
    device: str = "pc",
    cid: str = "1",
) -> str:
    fields = ["-"] * 25
    fields[0], fields[6], fields[11], fields[23], fields[24] = (
        cid,
        agsid,
        evid,
        channel,
        device,
    )
    return "\t".join(fields)


def connect_duckdb(archive: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{archive}/{name}.parquet").create_view(name)
    return connection


def run_named_statement(archive: str, name: str) -> list[tuple]:
    """Run the named library SQL statement in DuckDB and return its rows."""
    return connect_duckdb(archive).execute(statement(name)).fetchall()


def run_sql(archive: str, query: str) -> list[tuple]:
    """Run a query in DuckDB with the library's shared SQL definitions in scope and return its rows."""
    return connect_duckdb(archive).execute(prepend_shared_definitions(query)).fetchall()


def assert_matches_statement(result_df: DataFrame, archive: str, name: str) -> None:
    connection = connect_duckdb(archive)
    expected = connection.sql(statement(name))
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(result_df, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"{found}, expected {wanted}"


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def floats_last_key(row: tuple) -> tuple:
        return [repr(value) for value in row if not isinstance(value, float)], [
            v for v in row if isinstance(v, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=floats_last_key,
    )


def _values_match(found: Any, wanted: Any) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=2e-12)
    return found == wanted


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Collect task metrics for the enclosed block from the Spark event log.

    The yielded counter is populated on exit with ``spilled`` and ``shuffled`` (both in bytes),
    ``shuffled_rows`` and ``read_rows``.
    """
    jvm = spark._jvm
    sc = spark._jsc.sc()
    totals = Counter()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield totals
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        for line in Path(log_dir, "events").read_bytes().splitlines():
            if task_metrics := json.loads(line).get("Task Metrics"):
                totals["spilled"] += task_metrics["Disk Bytes Spilled"]
                totals["shuffled"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                totals["shuffled_rows"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                totals["read_rows"] += task_metrics["Input Metrics"]["Records Read"]
    assert totals, "the block ran no task"


class RecordingListener(list):
    """A listener that records each event as an ``(event, payload)`` tuple."""

    def __call__(self, event: str, payload: dict[str, Any]) -> None:
        self.append((event, payload))

    def named(self, name: str) -> list[dict[str, Any]]:
        return [payload for event, payload in self if event == name]
