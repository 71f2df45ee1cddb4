"""Database-specific SQL settings: table DDL and unique constraint violation codes."""

from dataclasses import dataclass

from logweir.operators.constraints import LENGTH_LIMITS

# Lowercasing can double the length of a string.
_COLUMN_WIDTHS = {**LENGTH_LIMITS, "id_key": 2 * LENGTH_LIMITS["event_id"]}

# `id_key` is the normalized ID and is compared exactly, so uniqueness does not depend on the database's collation.
# `load_id` identifies the write that inserted a row.
_EVENT_TABLE_DDL = """
CREATE TABLE "{table}" (
    "row_id" BIGINT {identity} PRIMARY KEY,
    "id_key" {text}({id_key}) {exact} NOT NULL UNIQUE,
    "event_id" {text}({event_id}) NOT NULL,
    "source" {text}({source}) NOT NULL,
    "level" {text}({level}) NOT NULL,
    "message" {long_text} NOT NULL,
    "partition_key" {text}({partition_key}),
    "event_ts" {time} NOT NULL,
    "enqueued_at" {time},
    "sequence_number" BIGINT,
    "created_at" {time} DEFAULT {now} NOT NULL,
    "load_id" BIGINT NOT NULL
)
"""
_ID_TABLE_DDL = 'CREATE TABLE "{table}" ("id_key" {text}({id_key}) {exact} NOT NULL)'


@dataclass(frozen=True)
class Dialect:
    """SQL dialect settings, defaulting to standard SQL as implemented by Derby.

    `event_table` and `id_table` are DDL templates rendered from the other fields. An error is a unique constraint
    violation if its SQLSTATE is in `conflict_states` or its vendor error code is in `conflict_codes`.
    """

    identity: str = "GENERATED ALWAYS AS IDENTITY"
    text: str = "VARCHAR"
    exact: str = ""
    long_text: str = "CLOB"
    time: str = "TIMESTAMP"
    now: str = "CURRENT_TIMESTAMP"
    conflict_states: tuple[str, ...] = ("23505",)
    conflict_codes: tuple[int, ...] = (2627, 2601)
    event_table: str = _EVENT_TABLE_DDL
    id_table: str = _ID_TABLE_DDL

    def statement(self, template: str, table: str) -> str:
        return template.format(table=table, **vars(self), **_COLUMN_WIDTHS)


DIALECTS = {
    "standard": Dialect(),
    "postgresql": Dialect(long_text="TEXT"),
    "tsql": Dialect(
        identity="IDENTITY(1,1)",
        text="NVARCHAR",
        exact="COLLATE Latin1_General_100_BIN2",
        long_text="NVARCHAR(MAX)",
        time="DATETIME2(6)",
        now="SYSUTCDATETIME()",
    ),
}
