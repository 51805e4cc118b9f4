"""Staff jobs."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from shopledger.operators import access
from shopledger.session import output_dir
from shopledger.sources.sinks import write_table
from shopledger.sources.tables import Ledger, table_path

#: The time stamped on staff that the shop registers.
REGISTRATION_NOW = dt.datetime(2025, 12, 31, 18, 0, 0)


def user_access(spark: SparkSession, folder: str) -> DataFrame:
    """The staff access report."""
    t = Ledger(spark, folder)
    return access.user_access(t.users, t.user_rights)


def register_users(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The roster with the waiting registrations as active staff; the new roster and the rejected requests, with their
    reason, are written as tables."""
    roster, rejected = access.register_users(
        Ledger(spark, folder).users, spark.read.parquet(table_path(folder, "registration_requests")), REGISTRATION_NOW)
    target = target or output_dir(spark, "register_users", hashlib.sha1(folder.encode()).hexdigest()[:16])
    write_table(rejected, f"{target}/rejected")
    write_table(roster, f"{target}/users")
    return spark.read.parquet(f"{target}/users")


USER_ACCESS_SQL = """
WITH r AS (
  SELECT rtrim(lower(user_id), ' ') AS k,
         list({'module_name': module_name, 'can_save': can_save, 'can_update': can_update, 'can_delete': can_delete,
               'can_view': can_view}
              ORDER BY module_name NULLS FIRST, can_save NULLS FIRST, can_update NULLS FIRST, can_delete NULLS FIRST,
                       can_view NULLS FIRST) AS rights
  FROM user_rights GROUP BY 1)
SELECT u.user_id, u.name, u.user_type, u.email,
       COALESCE(lower(regexp_replace(u.active, '^[\\s\\p{Z}\\x{85}]+|[\\s\\p{Z}\\x{85}]+$', '', 'g')) IN ('1', 'true'), false)
         AS is_active,
       COALESCE(r.rights, []) AS rights
FROM users u LEFT JOIN r ON r.k = rtrim(lower(u.user_id), ' ')
"""
