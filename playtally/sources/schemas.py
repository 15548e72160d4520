"""Schemas for all tables. Every log column is nullable, and logs may contain duplicate rows."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TIME = TimestampNTZType()
DAY = DateType()
TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and columns. The daily report needs only the `required` columns."""

    name: str
    required: dict[str, DataType]
    optional: dict[str, DataType] = field(default_factory=dict)

    @property
    def types(self) -> dict[str, DataType]:
        return self.required | self.optional

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.types.items()]
        )


class Log(Table):
    """An event table. `load_time`, where present, is the time a row was ingested into the database."""

    @property
    def time(self) -> str:
        """The name of the event-time column."""
        return next(iter(self.required))


SIGNUP_LOG = Log(
    "signup_log",
    required={"log_time": TIME, "device_key": TEXT},
    optional={
        "account_idx": BIGINT,
        "location": INT,
        "app_store": INT,
        "load_time": TIME,
    },
)
LOGIN_SNAPSHOT = Log(
    "daily_unique_login",
    required={"login_date": TIME, "account_idx": BIGINT},
    optional={"load_time": TIME},
)
PURCHASE_LOG = Log(
    "purchase_cash_log",
    required={"log_time": TIME, "account_idx": BIGINT, "real_price": BIGINT},
    optional={"order_key": TEXT, "load_time": TIME},
)
CCU_LOG = Log(
    "ccu_log",
    required={"ccu_time": TIME, "ccu_count": INT},
    optional={"load_time": TIME},
)
WITHDRAWAL_LOG = Log(
    "withdrawal_log",
    required={"log_time": TIME, "log_type": INT},
    optional={"account_idx": BIGINT, "load_time": TIME},
)
LOGOUT_LOG = Log(
    "logout_log",
    required={"log_time": TIME, "play_time_sec": BIGINT},
    optional={"account_idx": BIGINT, "load_time": TIME},
)
LOGIN_LOG = Log(
    "login_log",
    required={"log_time": TIME},
    optional={"account_idx": BIGINT, "device_key": TEXT, "load_time": TIME},
)
EFFECTIVE_SIGNUP_LOG = Log(
    "effective_signup",
    required={"create_time": TIME},
    optional={"account_idx": BIGINT, "load_time": TIME},
)
LOGS = (
    SIGNUP_LOG,
    LOGIN_SNAPSHOT,
    PURCHASE_LOG,
    CCU_LOG,
    WITHDRAWAL_LOG,
    LOGOUT_LOG,
    LOGIN_LOG,
    EFFECTIVE_SIGNUP_LOG,
)

# Values of withdrawal_log.log_type.
CLOSURE = 1
CANCELLATION = 0

# Sentinel value for a row aggregated across all locations or all app stores.
ALL = -1

STAT_KEY = ("created_date", "type", "location", "app_store")
STAT_VALUE_COLUMNS = {
    "value_int": BIGINT,
    "value_bigint": BIGINT,
    "value_nvarchar": TEXT,
    "value_date": TIME,
}
REPORT_COLUMNS = {
    "created_date": DAY,
    "type": INT,
    **STAT_VALUE_COLUMNS,
    "location": INT,
    "app_store": INT,
}

GAME_STAT = Table("game_stat", required={**REPORT_COLUMNS, "refresh_time": TIME})
STAGED_STAT = Table(
    "staged_stat", required={"batch_id": BIGINT, "row_no": INT, **REPORT_COLUMNS}
)

EXCLUDED_ACCOUNT = Table(
    "excluded_account",
    {"account_idx": BIGINT},
    optional={"reason": TEXT, "listed_time": TIME},
)
