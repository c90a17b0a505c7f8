"""Declared model of the operator's data: tables, keys, rules and relationships.

Everything the load and integrity jobs enforce is stated here once, as data, so that
the jobs themselves stay generic: a column's type, length limit, enumeration domain and
default; each table's primary key and unique columns; the value checks; and the
foreign-key edges with their update and delete actions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
TOTAL = T.DecimalType(20, 2)
LONG = T.LongType()
INT = T.IntegerType()
TEXT = T.StringType()
DATE = T.DateType()
STAMP = T.TimestampNTZType()

# Enumeration domains, in declaration order.
ACTIVE_INACTIVE = ("active", "inactive")
ROLE = ("support", "network_admin")
ELEMENT_TYPE = ("tower", "router", "switch")
PROMOTION_STATUS = ("active", "expired")
BILL_STATUS = ("paid", "unpaid", "pending")
PAYMENT_STATUS = ("completed", "failed", "pending")
TRANSACTION_TYPE = ("deposit", "withdraw", "transfer")
TRANSACTION_STATUS = ("success", "failed", "pending")
USAGE_TYPE = ("call", "sms", "data")
SUPPORT_TYPE = ("technical", "billing")
TICKET_STATUS = ("open", "closed", "in_progress")
PRIORITY = ("low", "medium", "high")
PART_OF_DAY = ("morning", "afternoon", "evening", "night")

# Defaults of omitted columns: the load time, or NULL.
LOAD_TIME = "load_time"
NULL = "null"


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool = True
    max_length: int | None = None
    domain: tuple[str, ...] | None = None
    default: str | None = None


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    unique: tuple[str, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str
    parent_key: str
    on_update: str = "restrict"
    on_delete: str = "restrict"


@dataclass(frozen=True)
class Check:
    """A value rule: the row fails when ``predicate`` is false; NULL passes."""

    table: str
    column: str
    predicate: str


def _c(name, dtype, required=True, max_length=None, domain=None, default=None) -> Column:
    return Column(name, dtype, required, max_length, domain, default)


TABLES: dict[str, Table] = {
    t.name: t
    for t in (
        Table(
            "geo_location",
            (
                _c("location_id", LONG),
                _c("city", TEXT, required=False, max_length=50),
                _c("country", TEXT, required=False, max_length=50),
            ),
            key=("location_id",),
            unique=("city", "country"),
        ),
        Table(
            "service_plan",
            (
                _c("plan_id", LONG),
                _c("plan_name", TEXT, max_length=100),
                _c("price", MONEY, required=False),
                _c("data_limit_gb", MONEY),
                _c("call_minutes", INT),
                _c("sms_count", INT),
                _c("validity_days", INT),
                _c("status", TEXT, domain=ACTIVE_INACTIVE),
            ),
            key=("plan_id",),
        ),
        Table(
            "promotion",
            (
                _c("promotion_id", LONG),
                _c("name", TEXT, max_length=100),
                _c("description", TEXT),
                _c("discount_value", MONEY),
                _c("start_date", DATE),
                _c("end_date", DATE),
                _c("status", TEXT, domain=PROMOTION_STATUS),
                _c("plan_id", LONG),
            ),
            key=("promotion_id",),
        ),
        Table(
            "customer_profile",
            (
                _c("customer_id", LONG),
                _c("full_name", TEXT, max_length=100),
                _c("phone", TEXT, required=False, max_length=20),
                _c("email", TEXT, required=False, max_length=100),
                _c("location_id", LONG),
                _c("registration_date", DATE),
                _c("status", TEXT, domain=ACTIVE_INACTIVE),
            ),
            key=("customer_id",),
            unique=("phone",),
        ),
        Table(
            "subscription",
            (
                _c("subscription_id", LONG),
                _c("start_date", DATE),
                _c("end_date", DATE),
                _c("status", TEXT, domain=ACTIVE_INACTIVE),
                _c("customer_id", LONG),
                _c("plan_id", LONG),
            ),
            key=("subscription_id",),
        ),
        Table(
            "subscription_promotion",
            (
                _c("subscription_id", LONG),
                _c("promotion_id", LONG),
                _c("applied_date", DATE),
            ),
            key=("subscription_id", "promotion_id"),
        ),
        Table(
            "billing",
            (
                _c("billing_id", LONG),
                _c("billing_period_start", DATE),
                _c("billing_period_end", DATE),
                _c("issue_date", DATE),
                _c("due_date", DATE),
                _c("discount_amount", MONEY),
                _c("total_amount", MONEY),
                _c("status", TEXT, domain=BILL_STATUS),
                _c("subscription_id", LONG),
            ),
            key=("billing_id",),
        ),
        Table(
            "payment",
            (
                _c("payment_id", LONG),
                _c("payment_date", STAMP, default=LOAD_TIME),
                _c("amount_paid", MONEY),
                _c("payment_status", TEXT, domain=PAYMENT_STATUS),
                _c("billing_id", LONG),
            ),
            key=("payment_id",),
        ),
        Table(
            "ledger",
            (
                _c("transaction_id", LONG),
                _c("transaction_type", TEXT, domain=TRANSACTION_TYPE),
                _c("amount", MONEY),
                _c("transaction_date", STAMP, default=LOAD_TIME),
                _c("status", TEXT, domain=TRANSACTION_STATUS),
                _c("description", TEXT),
                _c("customer_id", LONG),
            ),
            key=("transaction_id",),
        ),
        Table(
            "time_dim",
            (
                _c("time_id", LONG),
                _c("full_timestamp", STAMP),
            ),
            key=("time_id",),
        ),
        Table(
            "usage_data",
            (
                _c("usage_id", LONG),
                _c("usage_type", TEXT, domain=USAGE_TYPE),
                _c("amount", MONEY),
                _c("subscription_id", LONG),
                _c("network_element_id", LONG),
                _c("time_id", LONG),
            ),
            key=("usage_id",),
        ),
        Table(
            "customer_support",
            (
                _c("support_id", LONG),
                _c("support_type", TEXT, domain=SUPPORT_TYPE),
                _c("description", TEXT),
                _c("status", TEXT, domain=TICKET_STATUS),
                _c("created_at", STAMP, default=LOAD_TIME),
                _c("closed_at", STAMP, required=False, default=NULL),
                _c("priority", TEXT, required=False, domain=PRIORITY),
                _c("customer_id", LONG),
                _c("employee_id", LONG),
            ),
            key=("support_id",),
        ),
        Table(
            "employee",
            (
                _c("employee_id", LONG),
                _c("full_name", TEXT, max_length=100),
                _c("email", TEXT, required=False, max_length=100),
                _c("created_at", STAMP, default=LOAD_TIME),
                _c("role", TEXT, domain=ROLE),
                _c("status", TEXT, domain=ACTIVE_INACTIVE),
            ),
            key=("employee_id",),
            unique=("email",),
        ),
        Table(
            "network_element",
            (
                _c("network_element_id", LONG),
                _c("name", TEXT, required=False, max_length=100),
                _c("element_type", TEXT, domain=ELEMENT_TYPE),
                _c("status", TEXT, domain=ACTIVE_INACTIVE),
                _c("location_id", LONG),
                _c("employee_id", LONG),
            ),
            key=("network_element_id",),
        ),
        Table(
            "customer_change",
            (
                _c("change_seq", LONG),
                _c("changed_at", STAMP),
                _c("customer_id", LONG),
                _c("full_name", TEXT, required=False),
                _c("phone", TEXT, required=False),
                _c("email", TEXT, required=False),
                _c("location_id", LONG),
                _c("registration_date", DATE),
                _c("status", TEXT, required=False, domain=ACTIVE_INACTIVE),
            ),
            key=("change_seq",),
        ),
        Table(
            "plan_usage_summary",
            (
                _c("plan_id", LONG),
                _c("total_call_minutes", TOTAL, required=False),
                _c("total_data_mb", TOTAL, required=False),
                _c("total_sms_count", LONG, required=False),
                _c("report_generated_at", STAMP, default=LOAD_TIME),
            ),
            key=("plan_id", "report_generated_at"),
        ),
    )
}

# The twelve tables that the nightly load replaces. Staff, network elements and the feed of
# customer changes are delivered apart; the snapshot history is written by a job.
BASE_TABLES: tuple[str, ...] = (
    "geo_location",
    "service_plan",
    "promotion",
    "customer_profile",
    "subscription",
    "subscription_promotion",
    "billing",
    "payment",
    "ledger",
    "time_dim",
    "usage_data",
    "customer_support",
)
SNAPSHOT_TABLE = "plan_usage_summary"

# Foreign-key edges among the delivered tables. An unstated action restricts.
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("customer_profile", "location_id", "geo_location", "location_id"),
    ForeignKey("subscription", "customer_id", "customer_profile", "customer_id", on_update="cascade"),
    ForeignKey("subscription", "plan_id", "service_plan", "plan_id"),
    ForeignKey("promotion", "plan_id", "service_plan", "plan_id"),
    ForeignKey(
        "subscription_promotion", "subscription_id", "subscription", "subscription_id",
        on_update="cascade", on_delete="cascade",
    ),
    ForeignKey(
        "subscription_promotion", "promotion_id", "promotion", "promotion_id",
        on_update="cascade", on_delete="cascade",
    ),
    ForeignKey("billing", "subscription_id", "subscription", "subscription_id"),
    ForeignKey("payment", "billing_id", "billing", "billing_id"),
    ForeignKey("ledger", "customer_id", "customer_profile", "customer_id", on_update="cascade"),
    ForeignKey("usage_data", "subscription_id", "subscription", "subscription_id", on_update="cascade"),
    ForeignKey("usage_data", "time_id", "time_dim", "time_id"),
    ForeignKey("customer_support", "customer_id", "customer_profile", "customer_id", on_update="cascade"),
)

# References of and to staff and network elements, which are delivered apart from the base tables.
STAFF_AND_NETWORK_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("network_element", "location_id", "geo_location", "location_id"),
    ForeignKey("network_element", "employee_id", "employee", "employee_id"),
    ForeignKey("customer_support", "employee_id", "employee", "employee_id"),
    ForeignKey("usage_data", "network_element_id", "network_element", "network_element_id"),
)

# Value checks; NULL passes.
CHECKS: tuple[Check, ...] = (
    Check("service_plan", "price", "price > 0"),
    Check("payment", "amount_paid", "amount_paid >= 0"),
)

# Start strictly before end. Promotions are deliberately not checked.
DATE_ORDER: tuple[tuple[str, str, str], ...] = (
    ("subscription", "start_date", "end_date"),
    ("billing", "billing_period_start", "billing_period_end"),
)

# Customer email shape: text without '@', one '@', then text, a dot and text.
EMAIL_TABLE, EMAIL_COLUMN = "customer_profile", "email"
EMAIL_SHAPE = r"^[^@]+@[^@]+\.[^@]+\z"


def edges_into(parent: str) -> list[ForeignKey]:
    """The foreign keys whose parent is ``parent``."""
    return [fk for fk in FOREIGN_KEYS if fk.parent == parent]
