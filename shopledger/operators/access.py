"""Staff: the access report (users with their module rights) and registration of new staff."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.periods import Moment, ts_lit
from shopledger.functions.text import clean_key, is_blank, ledger_key, strip_ws

RIGHT_FIELDS = ["module_name", "can_save", "can_update", "can_delete", "can_view"]
USER_COLUMNS = ["user_id", "name", "user_type", "email", "contact_no", "joined_ts", "active", "payroll_type"]


def is_active(col: F.Column) -> F.Column:
    """The roster's active flag: '1' or 'true' after trimming and lower-casing; anything else is inactive."""
    return F.coalesce(clean_key(col).isin("1", "true"), F.lit(False))


def user_access(users: DataFrame, rights: DataFrame) -> DataFrame:
    """Every roster row with is_active and its rights (user ids matched ignoring case and trailing blanks),
    sorted by module then flags with NULL before false before true; an empty list when there are none."""
    per_user = rights.groupBy(ledger_key(F.col("user_id")).alias("k")).agg(
        F.sort_array(F.collect_list(F.struct(*RIGHT_FIELDS))).alias("rights"))
    return (users.withColumn("k", ledger_key(F.col("user_id"))).join(per_user, "k", "left")
            .select("user_id", "name", "user_type", "email", is_active(F.col("active")).alias("is_active"),
                    F.coalesce(F.col("rights"), F.array().cast(per_user.schema["rights"].dataType)).alias("rights")))


def register_users(users: DataFrame, requests: DataFrame, now: Moment) -> tuple[DataFrame, DataFrame]:
    """Append registration requests to the roster as active staff stamped ``now``.

    Requests carry the profile columns (user_id, name, user_type, email, contact_no, payroll_type). A request
    whose id is blank is rejected. Returns (new roster, rejected requests with a reason).
    """
    ok = ~is_blank(F.col("user_id"))
    accepted = requests.where(ok).select(
        strip_ws(F.col("user_id")).alias("user_id"), "name", "user_type", "email", "contact_no",
        ts_lit(now).alias("joined_ts"), F.lit("1").alias("active"), "payroll_type")
    rejected = requests.where(~ok).withColumn("reason", F.lit("empty_user_id"))
    return users.select(*USER_COLUMNS).unionByName(accepted), rejected
