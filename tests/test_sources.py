"""Source reader tests: schema validation and JDBC reads from an embedded, in-process database."""

from dataclasses import replace
from uuid import uuid4

import pytest

from fallow.plans.candidates import expiry_candidates
from fallow.sources.database import Database
from fallow.sources.schemas import SchemaError
from fallow.sources.tables import scan_table
from tests.helpers import at, create_dataframe, sort_rows, collect_sorted_rows

SETUP_SQL = """
CREATE TABLE registry.services (id INT, pointer SMALLINT, entity_name VARCHAR(99), created_at TIMESTAMP);
CREATE TABLE registry.revisions
    (entity_id INT, revision INT, entity_uri CLOB, entity_type VARCHAR(99), state VARCHAR(99));
CREATE TABLE activity.metadata
    (entity_id INT, revision INT, "KEY" VARCHAR(99), "VALUE" VARCHAR(99), created_at TIMESTAMP);
CREATE TABLE activity.log (entity_name VARCHAR(99), stamp TIMESTAMP);
INSERT INTO registry.services VALUES (1, 0, 'urn:é', '2023-01-01 00:00:00'), (2, 0, 'urn:b', '2023-01-01 00:00:00'),
    (50, 0, NULL, '2023-01-01 00:00:00'), (70, 0, 'urn:padded', '2023-01-01 00:00:00');
INSERT INTO registry.revisions SELECT id, 0, entity_name, 'saml20-sp', 'testaccepted' FROM registry.services;
UPDATE registry.revisions SET state = 'testaccepted ' WHERE entity_id = 70;
INSERT INTO activity.metadata VALUES (1, 0, 'coin:gadgetbaseurl', '', NULL);
INSERT INTO activity.metadata VALUES (1, 0, 'AssertionConsumerService:0:Location', ' ', NULL);
INSERT INTO activity.metadata VALUES (1, 0, 'name:en', NULL, NULL);
INSERT INTO activity.log VALUES ('urn:é', '2023-03-12 02:30:00.000001'), ('urn:é', '2023-03-12 02:30:00.000001'),
    ('urn:b', '2024-06-30 00:00:00'), ('urn:b', NULL), (NULL, '2024-01-01 00:00:00')
"""
OLD_LOGIN = ("urn:é", at("2023-03-12 02:30:00.000001"))
LOGINS = sort_rows(
    [
        OLD_LOGIN,
        OLD_LOGIN,
        ("urn:b", at("2024-06-30")),
        ("urn:b", None),
        (None, at("2024-01-01")),
    ]
)
EXPECTED_CANDIDATES = [(1, "stale"), (50, "never_used")]


@pytest.fixture(scope="module")
def database(spark) -> Database:
    url = f"jdbc:derby:memory:test{uuid4().hex}"
    connection = spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    for statement in SETUP_SQL.split(";"):
        connection.createStatement().execute(statement)
    connection.close()
    return Database(
        url,
        tables={
            "entities": "registry.services",
            "revisions": "registry.revisions",
            "entity_attributes": "activity.metadata",
            "logins": "activity.log",
        },
        columns={
            "entities": {"entity_id": "id", "current_revision": "pointer"},
            "entity_attributes": {"attr_key": "key", "attr_value": "value"},
            "logins": {"login_at": "stamp"},
        },
        connections=4,
    )


@pytest.mark.parametrize("connections", [1, 4])
def test_partitioned_jdbc_read_preserves_rows_and_types(spark, database, connections):
    logins = scan_table(spark, replace(database, connections=connections), "logins")
    assert logins.rdd.getNumPartitions() == connections
    assert logins.dtypes == [("entity_name", "string"), ("login_at", "timestamp_ntz")]
    assert collect_sorted_rows(logins) == LOGINS


def test_string_comparison_is_exact_when_database_ignores_trailing_spaces(
    spark, database
):
    assert (
        collect_sorted_rows(expiry_candidates(spark, database), "entity_id", "reason")
        == EXPECTED_CANDIDATES
    )


def test_missing_jdbc_table_or_column_raises(spark, database):
    with pytest.raises(Exception, match="does not exist"):
        scan_table(spark, replace(database, tables={}), "logins")
    with pytest.raises(SchemaError, match="attr_key, attr_value"):
        scan_table(spark, replace(database, columns={}), "entity_attributes")


def test_missing_parquet_table_or_column_raises(spark, tmp_path):
    create_dataframe(spark, "logins", LOGINS).drop("login_at").write.parquet(
        str(tmp_path / "logins.parquet")
    )
    with pytest.raises(SchemaError, match="lacks the column.* login_at"):
        scan_table(spark, tmp_path, "logins")
    with pytest.raises(SchemaError, match="no table entities"):
        scan_table(spark, tmp_path, "entities")


def test_column_type_mismatch_raises(spark):
    logins = create_dataframe(
        spark, {"entity_name": "string", "login_at": "bigint"}, [("a", 1_700_000_000)]
    )
    with pytest.raises(SchemaError, match="logins.login_at is bigint"):
        scan_table(spark, {"logins": logins}, "logins")
