"""Jobs for each fraud playbook detector and for the full playbook.

All jobs read the latest version of each transaction, drop transactions with no customer or timestamp, and use
nulls for missing profiles.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.detectors import (
    card_testing,
    compromise,
    geography,
    logins,
    scams,
    takeover,
    travel,
)
from cardsift.detectors.account_log import get_account_activity, get_account_changes
from cardsift.detectors.payments import (
    Payments,
    add_columns,
    get_current_payments,
    with_cardholder,
    with_merchant,
)
from cardsift.detectors.playbook import playbook_verdicts
from cardsift.detectors.proxies import PROXY_KINDS, with_proxy_flags
from cardsift.detectors.responses import RESPONSE_STEP_SCHEMA, build_response_steps
from cardsift.functions.payments import is_crypto
from cardsift.plans.calendar import LAST_QUARTER, YEAR_CLOSE
from cardsift.session import materialize, new_scratch_path, temporary_folder
from cardsift.sources.inputs import Inputs
from cardsift.sources.store import Outbox
from cardsift.triage.playbook_desk import PlaybookDesk

ID_COLUMNS = ("transaction_id", "customer_id")


def time_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer's rolling 15-minute and 1-day count, sum and mean for each payment."""
    signals = card_testing.velocity_signals()
    return _payments(spark, data_dir).evaluate(signals).select(*ID_COLUMNS, *signals)


def micro_charge_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute card-testing micro-charge flags for each payment."""
    inputs = Inputs(spark, data_dir)
    signals = card_testing.micro_charge_traits()
    payments_df = with_cardholder(
        get_current_payments(inputs.card_transactions), inputs.cardholders
    )
    return add_columns(with_merchant(payments_df, inputs.merchants), signals).select(
        *ID_COLUMNS, *signals
    )


def bust_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect large charges after a burst of test charges; report bursts with no large charge at low priority."""
    return card_testing.prioritize_bursts(_payments(spark, data_dir))


def card_testing_response(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enqueue freeze, decline and reversal work orders for each bust-out."""
    output_dir = output or new_scratch_path(spark, "work-orders")
    outbox = Outbox(
        spark, output_dir, card_testing.WORK_ORDER_SCHEMA, "transaction_id", "action"
    )
    outbox.post(card_testing.build_work_orders(_payments(spark, data_dir)))
    return outbox.read()


def risky_merchants(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_CLOSE.date()
) -> DataFrame:
    """List merchants in the clusters commonly targeted for card testing."""
    return card_testing.find_card_testing_merchants(
        Inputs(spark, data_dir).merchants, as_of
    )


def first_time_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payments to merchants that the customer has not used before."""
    signals = takeover.first_time_merchant_signals()
    return (
        _payments(spark, data_dir)
        .evaluate(signals)
        .select(*ID_COLUMNS, "merchant_id", *signals)
    )


def recent_account_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each payment with credential or contact changes from the preceding 24 hours."""
    inputs = Inputs(spark, data_dir)
    signals_df = _payments_with_account_events(inputs).evaluate(
        takeover.recent_change_signals(get_account_changes(inputs.account_events))
    )
    return signals_df.select(
        *ID_COLUMNS,
        "change_count",
        "has_recent_change",
        "last_change_type",
        "last_change_ts",
    )


def enrolled_device_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag new devices, except during the one-week grace period after a customer-confirmed enrollment."""
    inputs = Inputs(spark, data_dir)
    signals_df = _payments_with_account_events(inputs).evaluate(
        takeover.suspect_device_signals(inputs.account_events)
    )
    return signals_df.select(
        *ID_COLUMNS, "device_id", "is_unseen_device", "in_grace", "is_suspect_device"
    )


def txn_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's payments and count merchants per session."""
    return takeover.sessionize_payments(_payments(spark, data_dir))


def home_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert payment timestamps to the customer's home time zone and flag those between 02:00 and 05:00."""
    inputs = Inputs(spark, data_dir)
    signals = takeover.home_night_signals()
    payments_df = with_cardholder(
        get_current_payments(inputs.card_transactions), inputs.cardholders
    )
    with_time_zone_df = takeover.with_home_time_zone(payments_df, inputs.home_zones)
    return add_columns(with_time_zone_df, signals).select(
        *ID_COLUMNS, "time_zone", *signals
    )


def takeover_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect account takeover: a high-value payment from a new device to an unfamiliar merchant at night (home time)."""
    inputs = Inputs(spark, data_dir)
    payments = _payments_with_account_events(inputs).transform(
        with_cardholder, inputs.cardholders
    )
    signals = takeover.takeover_signals(inputs.account_events)
    signals_df = payments.evaluate(
        signals, context=lambda df: takeover.with_home_time_zone(df, inputs.home_zones)
    )
    return signals_df.select(
        *ID_COLUMNS, *takeover.TAKEOVER_FLAGS, "is_favored_mcc", "is_takeover"
    )


def login_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag logins from an unseen device, at night in the home time zone, or shortly after an account change."""
    return logins.screen_logins(Inputs(spark, data_dir))


def compromised_card_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payments on cards recently used at a merchant that was already known to be compromised."""
    inputs = Inputs(spark, data_dir)
    return compromise.find_exposed_payments(
        inputs.card_transactions, inputs.fraud_cases
    )


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect card-present payments made in a different country too soon after the previous payment."""
    return geography.detect_impossible_travel(_payments(spark, data_dir))


def foreign_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's payments into foreign trips and flag platinum customers with more than four in a year."""
    return geography.build_trips(
        _payments_with_profiles(Inputs(spark, data_dir), *travel.TRAVELER_COLUMNS)
    )


def geo_anomaly_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag foreign payments not explained by recent travel spending, and include additional risk factors."""
    payments = _payments_with_profiles(
        Inputs(spark, data_dir), *geography.ANOMALY_COLUMNS
    )
    foreign_df = payments.evaluate(geography.geo_anomaly(), only=geography.is_foreign())
    risk_columns = [
        "is_third_country_ip",
        "is_favored_mcc",
        "is_lone_high_value",
        "is_first_foreign",
    ]
    return foreign_df.select(
        *ID_COLUMNS, "txn_country", "is_geo_anomaly", *risk_columns
    )


def travel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the customer has an established travel history at each payment."""
    signals = travel.travel_history_signals()
    return (
        _payments_with_profiles(Inputs(spark, data_dir), *travel.TRAVELER_COLUMNS)
        .evaluate(signals)
        .select(*ID_COLUMNS, *signals)
    )


def travel_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for a recent flight, hotel or ride purchase that explains each payment's location."""
    inputs = Inputs(spark, data_dir)
    signals = travel.travel_evidence_signals()
    payments = Payments.of(inputs.card_transactions).transform(
        with_merchant, inputs.merchants
    )
    return payments.evaluate(signals).select(*ID_COLUMNS, "txn_country", *signals)


def device_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each payment's device has been on the account for 30 days."""
    signals = travel.device_continuity_signals()
    return (
        _payments(spark, data_dir)
        .evaluate(signals)
        .select(*ID_COLUMNS, "device_id", *signals)
    )


def proxy_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each payment's IP address against known Tor, datacenter and VPN ranges."""
    inputs = Inputs(spark, data_dir)
    flagged_df = with_proxy_flags(
        get_current_payments(inputs.card_transactions), inputs.ip_ranges
    )
    return flagged_df.select("transaction_id", "ip_number", *PROXY_KINDS, "is_proxy")


def travel_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the four traveler alert suppression criteria to each foreign payment."""
    foreign_df = travel.screen_foreign_payments(Inputs(spark, data_dir))
    criteria_columns = [
        "has_travel_history",
        "recent_travel",
        "is_established_device",
        "is_proxy",
    ]
    return foreign_df.select(
        *ID_COLUMNS, *criteria_columns, "criteria_met", "outcome", "adjusted_score"
    )


def first_crypto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each customer's first payment to a crypto exchange or money-transfer service."""
    signals = scams.first_crypto_signals()
    return (
        _payments(spark, data_dir)
        .where(is_crypto())
        .evaluate(signals)
        .select(*ID_COLUMNS, *signals)
    )


def customer_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer age and account tenure at each payment, and flag profiles unusual for crypto buyers."""
    inputs = Inputs(spark, data_dir)
    signals = scams.demographic_signals()
    payments_df = with_cardholder(
        get_current_payments(inputs.card_transactions), inputs.cardholders
    )
    return add_columns(payments_df, signals).select(*ID_COLUMNS, *signals)


def recent_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the account received funds in the two days before each crypto payment."""
    inputs = Inputs(spark, data_dir)
    signals = scams.recent_funding_signals(inputs.account_events)
    return (
        _payments_with_account_events(inputs)
        .where(is_crypto())
        .evaluate(signals)
        .select(*ID_COLUMNS, *signals)
    )


def split_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect crypto payments split across several days."""
    crypto_payments = _payments(spark, data_dir).where(is_crypto()).stored("amount_usd")
    signals = scams.split_payment_signals(crypto_payments)
    return crypto_payments.evaluate(signals).select(*ID_COLUMNS, *signals)


def declined_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find retries of previously declined payments."""
    signals = scams.prior_decline_signals()
    retries_df = (
        _payments(spark, data_dir).evaluate(signals).where(F.col("prior_declines") > 0)
    )
    return retries_df.select(*ID_COLUMNS, "merchant_id", "amount_usd", *signals)


def scam_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each crypto payment on four scam victim signals."""
    inputs = Inputs(spark, data_dir)
    scored_df = _crypto_with_cardholder(inputs).evaluate(
        scams.scam_score_signals(inputs.account_events)
    )
    return scored_df.select(
        *ID_COLUMNS, *scams.VICTIM_FLAGS, "signal_count", "is_probable_victim"
    )


def scam_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag crypto payments in the 90 days after a customer was identified as a probable scam victim."""
    inputs = Inputs(spark, data_dir)
    return scams.find_watchlist_payments(
        _crypto_with_cardholder(inputs), inputs.account_events
    )


def playbook_triage(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Apply the playbook to each review transaction and write audit rows, decisions, blocks and messages."""
    desk = PlaybookDesk(spark, output or new_scratch_path(spark, "playbook"))
    desk.run(playbook_verdicts(Inputs(spark, data_dir)), now)
    return desk.decisions()


def playbook_audit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_times: tuple[datetime, datetime] = (LAST_QUARTER, YEAR_CLOSE),
) -> DataFrame:
    """Run the playbook on two dates and return the audit log of new, revised and withdrawn decisions."""
    desk = PlaybookDesk(
        spark, output or new_scratch_path(spark, "playbook"), follows_wording=False
    )
    first_run_time, second_run_time = run_times
    for now, loaded_before in [
        (first_run_time, first_run_time),
        (second_run_time, None),
    ][desk.audit.version :]:
        desk.run(playbook_verdicts(Inputs(spark, data_dir, loaded_before)), now)
    desk.finish()
    return (
        desk.audit.read()
        .drop("decision")
        .withColumnRenamed("parsed_decision", "decision")
    )


def playbook_response(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enqueue the playbook's response steps, each with its priority and due time."""
    key_columns = ("transaction_id", "pattern_matched", "action")
    outbox = Outbox(
        spark,
        output or new_scratch_path(spark, "response"),
        RESPONSE_STEP_SCHEMA,
        *key_columns,
    )
    with temporary_folder(spark, "matches") as temp_dir:
        verdicts_df = materialize(
            playbook_verdicts(Inputs(spark, data_dir)).drop("decision"), temp_dir
        )
        work_orders_df = materialize(
            card_testing.build_work_orders(_payments(spark, data_dir)), temp_dir
        )
        outbox.post(build_response_steps(verdicts_df, work_orders_df))
    return outbox.read()


def _payments(spark: SparkSession, data_dir: str) -> Payments:
    return Payments.of(Inputs(spark, data_dir).card_transactions)


def _payments_with_profiles(inputs: Inputs, *columns: str) -> Payments:
    return Payments.of(inputs.card_transactions).with_profiles(
        inputs.cardholders, inputs.merchants, *columns
    )


def _payments_with_account_events(inputs: Inputs) -> Payments:
    return Payments.of(
        inputs.card_transactions, get_account_activity(inputs.account_events)
    )


def _crypto_with_cardholder(inputs: Inputs) -> Payments:
    return (
        _payments_with_account_events(inputs)
        .where(is_crypto())
        .transform(with_cardholder, inputs.cardholders)
    )
