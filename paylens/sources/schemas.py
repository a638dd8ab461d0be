"""Declared schemas of the raw source tables.

Sources are read with these schemas instead of inferring one, so a renamed or
retyped upstream column fails loudly at the scan rather than deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _S, _D, _DT, _TS = T.LongType(), T.StringType(), T.DoubleType(), T.DateType(), T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


LOAN_ACCOUNTS = _schema(
    ("account_id", _L),
    ("customer_id", _S),
    ("current_account_status", _S),
    ("account_type", _S),
    ("updated_at", _TS),
    ("company_region", _S),
    ("account_created_at", _TS),
    ("phone_number", _S),
)

CREDIT_HISTORY = _schema(
    ("schedule_id", _L),
    ("customer_id", _L),
    ("country", _S),
    ("account_id", _L),
    ("account_ref", _S),
    ("account_type", _S),
    ("account_status", _S),
    ("deposit_amount", _D),
    ("installment_amount", _D),
    ("total_payplan_amount", _D),
    ("total_number_payments", _D),
    ("payment_sequence", _L),
    ("installment_type", _S),
    ("expected_date", _DT),
    ("expected_amount", _D),
    ("final_amount_paid", _D),
    ("final_paid_date", _DT),
    ("amount_due", _D),
    ("days_late", _D),
    ("is_fully_paid", _D),
    ("is_due", _D),
    ("overdue_balance", _D),
    ("total_balance", _D),
    ("future_balance", _D),
    ("sync_timestamp", _TS),
)

MONTHLY_PAYMENTS = _schema(
    ("country", _S),
    ("customer_id", _L),
    ("payment_month", _DT),
    ("customer_type", _S),
    ("total_payment_count", _L),
    ("total_payment_amount", _D),
    ("customer_created_date", _DT),
    ("customer_wallet_id", _S),
    ("sync_timestamp", _TS),
)

DEVICE_TELEMETRY = _schema(
    ("country", _S),
    ("device_timestamp_month", _DT),
    ("customer_id", _L),
    ("device_id_count", _L),
    ("account_id_count", _L),
    ("days_with_data", _L),
    ("total_time_interval_mins", _L),
    ("avg_time_interval_mins", _D),
    ("avg_energy_consumption_kwh", _D),
    ("total_energy_consumption_kwh", _D),
    ("total_telemetry_record_count", _L),
    ("firmware_channel", _S),
    ("sync_timestamp", _TS),
)

STATUS_CHANGES = _schema(("account_id", _S), ("current_status", _S), ("status_date", _DT))

CUSTOMER_REGISTER = _schema(("customerid", _S))

INSTALLMENT_PAYMENTS = _schema(
    ("payment_id", _L),
    ("account_id", _L),
    ("schedule_id", _L),
    ("amount_paid", _D),
    ("paid_date", _DT),
)

INSTALLMENT_SCHEDULES = _schema(
    ("schedule_id", _L),
    ("customer_id", _L),
    ("expected_amount", _D),
    ("expected_date", _DT),
)

PREDICTION_LOG = _schema(
    ("customer_id", _L),
    ("phone_number", _S),
    ("account_type", _S),
    ("current_account_status", _S),
    ("prediction_month", _DT),
    ("expected_date", _DT),
    ("par30_probability", _D),
    ("risk_segment", _S),
    ("action", _S),
    ("created_at", _TS),
)

SOURCES: dict[str, T.StructType] = {
    "loan_accounts": LOAN_ACCOUNTS,
    "credit_history": CREDIT_HISTORY,
    "monthly_payments": MONTHLY_PAYMENTS,
    "device_telemetry": DEVICE_TELEMETRY,
    "status_changes": STATUS_CHANGES,
    "customer_register": CUSTOMER_REGISTER,
    "installment_payments": INSTALLMENT_PAYMENTS,
    "installment_schedules": INSTALLMENT_SCHEDULES,
    "prediction_log": PREDICTION_LOG,
}

# Typed current-credit table written by the credit loader.
CURRENT_CREDIT_COLUMNS: tuple[str, ...] = (
    "schedule_id",
    "customer_id",
    "account_id",
    "account_type",
    "installment_type",
    "payment_sequence",
    "expected_date",
    "month",
    "expected_amount",
    "final_amount_paid",
    "final_paid_date",
    "amount_due",
    "days_late",
    "total_balance",
    "country",
    "sync_timestamp",
)
