"""Database targets of the table load: host, port and table resolution."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_PORT = "5432"
DEFAULT_TABLE = "etl_output"


def resolve_db_targets(targets: DataFrame) -> DataFrame:
    """Host, port, table and address each configured target connects to.

    The host is ``db_host`` up to its first ':' (a port written into the
    host is always discarded; nothing is trimmed); the port is ``db_port``
    or 5432; the table is ``db_table`` or ``etl_output``.  Credentials never
    appear in the result.
    """
    host = F.substring_index(F.col("db_host"), ":", 1)
    port = F.coalesce(F.col("db_port"), F.lit(DEFAULT_PORT))
    return targets.select(
        "target_id",
        host.alias("host"),
        port.alias("port"),
        "db_name",
        F.coalesce(F.col("db_table"), F.lit(DEFAULT_TABLE)).alias("table_name"),
        F.concat(host, F.lit(":"), port, F.lit("/"), F.col("db_name")).alias("address"),
    )


RESOLVE_DB_TARGETS_SQL = """
SELECT target_id, split_part(db_host, ':', 1) AS host, coalesce(db_port, '5432') AS port,
       db_name, coalesce(db_table, 'etl_output') AS table_name,
       split_part(db_host, ':', 1) || ':' || coalesce(db_port, '5432') || '/' || db_name AS address
FROM db_targets
"""


@dataclass(frozen=True)
class DbTarget:
    """Connection settings of one database target, as the table load uses them."""

    host: str
    db_name: str
    user: str
    password: str = ""
    port: str | None = None
    table: str | None = None

    @property
    def resolved_host(self) -> str:
        return self.host.split(":")[0]

    @property
    def resolved_port(self) -> str:
        return self.port or DEFAULT_PORT

    @property
    def table_name(self) -> str:
        return self.table or DEFAULT_TABLE

    def postgres_url(self) -> str:
        return f"jdbc:postgresql://{self.resolved_host}:{self.resolved_port}/{self.db_name}"
