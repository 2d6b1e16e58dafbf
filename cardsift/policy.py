"""Fraud policy constants shared across jobs: decision labels, code lists and thresholds."""

from __future__ import annotations

from typing import NamedTuple

AUTO_BLOCK = "AUTO_BLOCK"
ESCALATE = "ESCALATE"
DISMISS = "DISMISS"
DECISIONS = (AUTO_BLOCK, ESCALATE, DISMISS)


class Verdict(NamedTuple):
    pattern: str
    decision: str
    confidence: int


# Fraud patterns, each with the decision and confidence assigned on a match.
CARD_TESTING = Verdict("P-001", AUTO_BLOCK, 92)
GEOGRAPHIC_ANOMALY = Verdict("P-002", AUTO_BLOCK, 90)
ACCOUNT_TAKEOVER = Verdict("P-003", AUTO_BLOCK, 95)
CRYPTO_SCAM = Verdict("P-004", ESCALATE, 80)
FREQUENT_TRAVELER = Verdict("P-005", DISMISS, 85)
NO_PATTERN = Verdict("NONE", ESCALATE, 60)
VERDICTS = (
    CARD_TESTING,
    GEOGRAPHIC_ANOMALY,
    ACCOUNT_TAKEOVER,
    CRYPTO_SCAM,
    FREQUENT_TRAVELER,
    NO_PATTERN,
)
PATTERNS = tuple(verdict.pattern for verdict in VERDICTS)

# The keys of a decision object, and the tools that a rule-based decision reports.
DECISION_KEYS = (
    "decision",
    "confidence",
    "pattern_matched",
    "justification",
    "tools_used",
)
RULE_TOOLS = ("transaction_history_analyst", "fraud_pattern_search")
MAX_JUSTIFICATION_LENGTH = 1500

# Thresholds for the upstream risk score, decision confidence and amounts.
REVIEW_SCORE = 70
DECLINE_SCORE = 95
MIN_BLOCK_CONFIDENCE = 90
BURST_SIZE = 3
SMALL_AMOUNT_USD = 10
ROUND_AMOUNT_USD = 1000
HIGH_VALUE_SPEND_MULTIPLE = 5
NEW_MERCHANT_MONTHS = 12
ESTABLISHED_DEVICE_DAYS = 30

# Merchant category codes. Range bounds are inclusive.
CRYPTO_MCCS = ("6051", "4829")
CARD_TESTING_MCCS = ("5815", "5816", "5967")
RESALE_MCCS = ("5944", "5732", "4829")
AIRLINE_MCC_RANGES = (("3000", "3299"), ("4511", "4511"))
HOTEL_MCC_RANGES = (("3501", "3999"), ("7011", "7011"))
RIDE_MCC_RANGES = (("4121", "4121"),)

# Sentinel values for the device ID and IP address on recurring charges.
NO_DEVICE = "SYSTEM"
NO_ADDRESS = "N/A"

# Label for a missing grouping key in reports.
UNKNOWN = "UNKNOWN"
