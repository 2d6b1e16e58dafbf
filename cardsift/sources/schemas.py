"""Explicit schema definitions. The library never infers a schema from data."""

from __future__ import annotations

from dataclasses import dataclass

# Allowed values for categorical columns.
CHANNELS = ("CARD_PRESENT", "ONLINE", "RECURRING", "ATM", "CONTACTLESS")
AUTHORIZATION_STATUSES = ("APPROVED", "DECLINED", "PENDING_REVIEW")
INITIAL_DECISIONS = ("APPROVE", "REVIEW", "DECLINE")
CUSTOMER_TIERS = ("STANDARD", "GOLD", "PLATINUM")
KYC_STATUSES = ("VERIFIED", "PENDING", "FAILED")
RISK_LEVELS = ("LOW", "MEDIUM", "HIGH")
RESOLUTIONS = ("CHARGEBACK_WON", "CHARGEBACK_PARTIAL", "WRITTEN_OFF", "DISPUTED")
FRAUD_TYPES = (
    "CARD_TESTING",
    "GEOGRAPHIC_ANOMALY",
    "ACCOUNT_TAKEOVER",
    "CRYPTO_RAMP_FRAUD",
    "MERCHANT_COLLUSION",
    "SYNTHETIC_IDENTITY",
    "FIRST_PARTY_FRAUD",
)

Schema = dict[str, str]
"""Ordered mapping of column names to Spark SQL types."""

LOADER_COLUMNS: Schema = {"loaded_at": "timestamp_ntz", "load_seq": "bigint"}


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def select_fields(schema: Schema, *names: str) -> Schema:
    return {name: schema[name] for name in names}


@dataclass(frozen=True)
class Field:
    name: str
    data_type: str = "string"
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    bounds: tuple[int, int] | None = None
    references: str | None = None


@dataclass(frozen=True)
class Feed:
    """A CSV landing directory and its append-only target table. The first field is the record key."""

    folder: str
    table: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> Schema:
        """The schema of the source records."""
        return {field.name: field.data_type for field in self.fields}

    @property
    def schema(self) -> Schema:
        """The schema of the target table, including load metadata columns."""
        return self.columns | LOADER_COLUMNS


TRANSACTIONS = Feed(
    "transactions",
    "card_transactions",
    (
        Field("transaction_id", max_length=30),
        Field("customer_id", max_length=20, references="cardholders"),
        Field("merchant_id", max_length=20, references="merchants"),
        Field("amount_usd", "decimal(14,2)"),
        Field("currency", max_length=10),
        Field("transaction_ts", "timestamp_ntz"),
        Field("channel", max_length=20, allowed=CHANNELS),
        Field("card_present", "boolean"),
        Field("device_id", max_length=100),
        Field("ip_address", max_length=50),
        Field("ip_country", max_length=50),
        Field("mcc_code", max_length=10),
        Field("authorization_status", max_length=20, allowed=AUTHORIZATION_STATUSES),
        Field("risk_score", "int", bounds=(0, 100)),
        Field("initial_decision", max_length=20, allowed=INITIAL_DECISIONS),
    ),
)

CARDHOLDERS = Feed(
    "customers",
    "cardholders",
    (
        Field("customer_id", max_length=20),
        Field("full_name", max_length=100),
        Field("email", max_length=255),
        Field("phone", max_length=20),
        Field("date_of_birth", "date"),
        Field("home_city", max_length=50),
        Field("home_country", max_length=50),
        Field("account_open_date", "date"),
        Field("avg_monthly_spend_usd", "decimal(12,2)"),
        Field("customer_tier", max_length=20, allowed=CUSTOMER_TIERS),
        Field("kyc_status", max_length=20, allowed=KYC_STATUSES),
        Field("risk_tier", max_length=20, allowed=RISK_LEVELS),
    ),
)

MERCHANTS = Feed(
    "merchants",
    "merchants",
    (
        Field("merchant_id", max_length=20),
        Field("merchant_name", max_length=150),
        Field("merchant_category", max_length=100),
        Field("mcc_code", max_length=10),
        Field("city", max_length=50),
        Field("country", max_length=50),
        Field("registered_date", "date"),
        Field("chargeback_rate_pct", "decimal(5,2)"),
        Field("merchant_risk_rating", max_length=20, allowed=RISK_LEVELS),
        Field("is_high_risk_category", "boolean"),
    ),
)

FRAUD_CASES = Feed(
    "historical_fraud_cases",
    "fraud_cases",
    (
        Field("case_id", max_length=30),
        Field("customer_id", max_length=20, references="cardholders"),
        Field("fraud_type", max_length=50, allowed=FRAUD_TYPES),
        Field("first_fraud_txn_ts", "timestamp_ntz"),
        Field("detected_at_ts", "timestamp_ntz"),
        Field("total_loss_usd", "decimal(14,2)"),
        Field("num_fraudulent_txns", "bigint"),
        Field("resolution", max_length=30, allowed=RESOLUTIONS),
        Field("root_cause_summary"),
    ),
)

FEEDS = (TRANSACTIONS, CARDHOLDERS, MERCHANTS, FRAUD_CASES)

ACCOUNT_EVENTS_SCHEMA: Schema = {
    "event_id": "bigint",
    "customer_id": "string",
    "event_ts": "timestamp_ntz",
    "event_type": "string",
    "device_id": "string",
    "amount_usd": "decimal(14,2)",
    "loaded_at": "timestamp_ntz",
}

INPUT_SCHEMAS: dict[str, Schema] = {
    **{feed.table: feed.schema for feed in FEEDS},
    "account_events": ACCOUNT_EVENTS_SCHEMA,
    "landing_files": {
        "file_path": "string",
        "modified_at": "timestamp_ntz",
        "content": "string",
    },
    "agent_runs": {
        "run_id": "bigint",
        "transaction_id": "string",
        "model": "string",
        "started_at": "timestamp_ntz",
        "finished_at": "timestamp_ntz",
        "response": "string",
        "tool_calls": "array<struct<tool: string, millis: int>>",
        "cost_usd": "decimal(10,4)",
    },
    "analyst_verdicts": {
        "verdict_id": "bigint",
        "transaction_id": "string",
        "decision": "string",
        "pattern_matched": "string",
        "reviewed_at": "timestamp_ntz",
    },
    "ip_ranges": {"first_ip": "bigint", "last_ip": "bigint", "kind": "string"},
    "home_zones": {
        "home_country": "string",
        "home_city": "string",
        "time_zone": "string",
    },
    "playbook_docs": {"doc_id": "string", "pattern_id": "string", "body": "string"},
}
