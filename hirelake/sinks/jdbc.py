"""The serving table in a relational database, kept current by staged upserts.

Each batch of updates is written to a stage table of the job's own (replaced
as a whole, truncated rather than dropped so its definition stays), then
merged into the serving table with one set-based statement run through the
database's JDBC driver.  Known ids get all nine value columns and the batch's
``updated_at``; new ids are inserted; nothing is deleted.  Credentials and the
driver class come from the caller in ``properties``.

Two statement forms are offered: standard ``MERGE`` and PostgreSQL's
``INSERT ... ON CONFLICT``.  Append-only tables fed by a stream use
``append_batch_once``, which makes a replayed micro-batch add no rows.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession

from hirelake.schemas import GOLD_COLUMNS, GOLD_VALUE_COLUMNS

# Column types of the serving table in the database.
SERVING_TABLE_DDL = """CREATE TABLE {table} (
    id VARCHAR(255) NOT NULL PRIMARY KEY,
    job_title VARCHAR(4000) NOT NULL,
    location_name VARCHAR(4000),
    published TIMESTAMP,
    job_description CLOB,
    application_url VARCHAR(4000),
    company_name VARCHAR(4000),
    salary_min DOUBLE PRECISION,
    salary_max DOUBLE PRECISION,
    salary_currency VARCHAR(64),
    updated_at TIMESTAMP NOT NULL
)"""


#: What PostgreSQL has instead: texts of any length, exact numbers of any scale, instants.
POSTGRES_TYPES = {r"VARCHAR\(\d+\)|CLOB": "TEXT", "DOUBLE PRECISION": "NUMERIC", "TIMESTAMP": "TIMESTAMP WITH TIME ZONE"}


def serving_table_ddl(table: str, dialect: str = "merge") -> str:
    """The statement that creates the serving table with its key and constraints."""
    ddl = SERVING_TABLE_DDL.format(table=table)
    if dialect == "postgres":
        for standard, own in POSTGRES_TYPES.items():
            ddl = re.sub(standard, own, ddl)
    return ddl


def merge_statement(table: str, stage: str, dialect: str = "merge") -> str:
    """The one statement that folds the stage into the serving table.

    The statement has one parameter: the batch's ``updated_at``.
    """
    cols = ["id", *GOLD_VALUE_COLUMNS]
    if dialect == "postgres":
        updates = ", ".join(f"{c} = EXCLUDED.{c}" for c in [*GOLD_VALUE_COLUMNS, "updated_at"])
        return (
            f"INSERT INTO {table} ({', '.join(cols)}, updated_at) "
            f"SELECT {', '.join(cols)}, ? FROM {stage} "
            f"ON CONFLICT (id) DO UPDATE SET {updates}"
        )
    if dialect != "merge":
        raise ValueError(f"unknown dialect {dialect!r}")
    sets = ", ".join(f"{c} = s.{c}" for c in GOLD_VALUE_COLUMNS)
    return (
        f"MERGE INTO {table} t USING (SELECT s0.*, CAST(? AS TIMESTAMP) AS batch_time FROM {stage} s0) s "
        f"ON t.id = s.id "
        f"WHEN MATCHED THEN UPDATE SET {sets}, updated_at = s.batch_time "
        f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}, updated_at) "
        f"VALUES ({', '.join('s.' + c for c in cols)}, s.batch_time)"
    )


def epoch_millis(time: dt.datetime) -> int:
    """The instant of a time, which is UTC unless it names another zone; the machine's own zone plays no part."""
    aware = time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)
    return round(aware.timestamp() * 1000)


def _execute(spark: SparkSession, url: str, properties: dict[str, str], sql: str, params=()) -> int:
    """Run one statement on the driver through the JDBC driver; returns the update count."""
    return _execute_all(spark, url, properties, [(sql, params)])[0]


def _execute_all(spark: SparkSession, url: str, properties: dict[str, str], statements) -> list[int]:
    """Run (sql, params) statements in one transaction; returns their update counts."""
    jvm = spark._jvm
    driver = properties.get("driver")
    if driver:
        jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(driver)
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        counts = []
        for sql, params in statements:
            stmt = conn.prepareStatement(sql)
            for i, p in enumerate(params, start=1):
                if isinstance(p, dt.datetime):
                    stmt.setTimestamp(i, jvm.java.sql.Timestamp(epoch_millis(p)))
                else:
                    stmt.setObject(i, p)
            counts.append(stmt.executeUpdate())
        conn.commit()
        return counts
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def create_serving_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                         start: DataFrame | None = None, dialect: str = "merge") -> None:
    """Create the serving table with its keys and constraints, optionally filled from ``start``."""
    _execute(spark, url, properties, serving_table_ddl(table, dialect))
    if start is not None:
        start.select(*GOLD_COLUMNS).write.jdbc(url, table, mode="append", properties=properties)


def upsert_batch(updates: DataFrame, url: str, table: str, stage: str, properties: dict[str, str],
                 now: dt.datetime, dialect: str = "merge") -> int:
    """Stage one batch (one row per id, value columns) and merge it in one statement."""
    stage_props = {**properties, "truncate": "true"}
    updates.select("id", *GOLD_VALUE_COLUMNS).write.jdbc(url, stage, mode="overwrite", properties=stage_props)
    return _execute(updates.sparkSession, url, properties, merge_statement(table, stage, dialect), (now,))


def append_statements(table: str, stage: str) -> list[str]:
    """Remove what an earlier attempt of the batch appended, then append the staged batch."""
    return [f"DELETE FROM {table} WHERE batch_id = ?", f"INSERT INTO {table} SELECT * FROM {stage}"]


def append_batch_once(batch: DataFrame, batch_id: int, url: str, table: str, stage: str,
                      properties: dict[str, str]) -> None:
    """Append one micro-batch to a table so that a replayed batch adds no rows.

    Rows carry their ``batch_id``; the batch is staged, then the rows of any
    earlier attempt of the same batch are deleted and the stage inserted, in
    one transaction.  Arrays are stored as JSON text, which every database
    accepts.
    """
    from pyspark.sql import functions as F

    staged = batch.select(*[
        F.to_json(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "array" else F.col(f.name)
        for f in batch.schema.fields
    ]).withColumn("batch_id", F.lit(batch_id).cast("long"))
    # Creates the table from the batch's columns when it does not exist yet; writes no rows.
    staged.limit(0).write.jdbc(url, table, mode="append", properties=properties)
    staged.write.jdbc(url, stage, mode="overwrite", properties={**properties, "truncate": "true"})
    _execute_all(batch.sparkSession, url, properties,
                 list(zip(append_statements(table, stage), [(batch_id,), ()])))
