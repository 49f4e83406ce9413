"""Schemas for all input tables."""

from collections.abc import Mapping

from holdfast.columns import CUSTOMER, MONTH

Schema = Mapping[str, str]

CUSTOMER_INFO = {
    CUSTOMER: "string",
    MONTH: "date",
    "contract_status": "string",
    "contract_dd_cancels": "bigint",
    "dd_cancel_60_day": "bigint",
    "ooc_days": "bigint",
    "technology": "string",
    "speed": "bigint",
    "line_speed": "double",
    "sales_channel": "string",
    "crm_package_name": "string",
    "tenure_days": "bigint",
}

CEASE = {
    CUSTOMER: "string",
    "cease_placed_date": "date",
    "cease_completed_date": "date",
    "reason_description": "string",
    "reason_description_insight": "string",
}

CALLS = {
    CUSTOMER: "string",
    "event_date": "date",
    "call_type": "string",
    "talk_time_seconds": "double",
    "hold_time_seconds": "double",
}

DAILY_USAGE = {
    CUSTOMER: "string",
    "calendar_date": "date",
    "usage_download_mbs": "string",
    "usage_upload_mbs": "string",
}

USAGE_MONTHLY = {
    CUSTOMER: "string",
    "year_month": "date",
    "avg_download_mbs": "double",
    "avg_upload_mbs": "double",
    "total_download_mbs": "double",
    "total_upload_mbs": "double",
    "usage_days_recorded": "bigint",
}

MODEL_SCORES = {CUSTOMER: "string", MONTH: "date", "model": "string", "score": "double"}

DELIVERED_LINES = {"file_name": "string", "line_no": "bigint", "line_text": "string"}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
