"""Statements of the database upsert (no database is started by the tests)."""

import datetime as dt

from hirelake.schemas import GOLD_VALUE_COLUMNS
from hirelake.sinks.jdbc import SERVING_TABLE_DDL, epoch_millis, merge_statement, serving_table_ddl


def test_merge_statement_updates_every_value_column():
    sql = merge_statement("gold", "gold_stage")
    assert sql.startswith("MERGE INTO gold t USING")
    for c in GOLD_VALUE_COLUMNS:
        assert f"{c} = s.{c}" in sql
    assert "updated_at = s.batch_time" in sql and "DELETE" not in sql
    assert sql.count("?") == 1


def test_postgres_statement():
    sql = merge_statement("gold", "gold_stage", "postgres")
    assert "ON CONFLICT (id) DO UPDATE SET" in sql
    assert all(f"{c} = EXCLUDED.{c}" in sql for c in GOLD_VALUE_COLUMNS)
    assert sql.count("?") == 1


def test_table_definition_has_constraints():
    ddl = SERVING_TABLE_DDL.format(table="gold")
    assert "PRIMARY KEY" in ddl and "job_title VARCHAR(4000) NOT NULL" in ddl and "updated_at TIMESTAMP NOT NULL" in ddl


def test_append_once_statements():
    from hirelake.sinks.jdbc import append_statements
    delete, insert = append_statements("skill_events", "skill_events_stage")
    assert delete == "DELETE FROM skill_events WHERE batch_id = ?"
    assert insert == "INSERT INTO skill_events SELECT * FROM skill_events_stage"


def test_postgres_table_keeps_long_texts_and_exact_salaries():
    ddl = serving_table_ddl("gold", "postgres")
    assert "job_title TEXT NOT NULL" in ddl and "job_description TEXT" in ddl and "salary_min NUMERIC," in ddl
    assert "updated_at TIMESTAMP WITH TIME ZONE NOT NULL" in ddl and "CLOB" not in ddl and "VARCHAR" not in ddl


def test_clock_is_an_instant():
    time = dt.datetime(2030, 1, 1, 12)
    assert epoch_millis(time) == epoch_millis(time.replace(tzinfo=dt.timezone(dt.timedelta(hours=2)))) + 7_200_000 == 1_893_499_200_000
