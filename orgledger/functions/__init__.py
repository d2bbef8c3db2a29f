"""Column expressions shared by the reports (all built-in Spark functions)."""

from orgledger.functions.json import json_array, json_list_size, json_text
from orgledger.functions.labels import (
    activity_no,
    catalog_url,
    coalesce_default,
    compliance_url,
    criterion_label,
    doc_no,
    doc_url,
    dpia_need_label,
    dpia_reference_label,
    prefixed,
    requirement_status,
    sorted_distinct_text,
)
from orgledger.functions.time import tenure_days, round_years, utc_timestamp, version_id

__all__ = [
    "activity_no",
    "catalog_url",
    "coalesce_default",
    "compliance_url",
    "criterion_label",
    "doc_no",
    "doc_url",
    "dpia_need_label",
    "dpia_reference_label",
    "json_array",
    "json_list_size",
    "json_text",
    "prefixed",
    "requirement_status",
    "round_years",
    "sorted_distinct_text",
    "tenure_days",
    "utc_timestamp",
    "version_id",
]
