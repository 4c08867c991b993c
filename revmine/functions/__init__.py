"""Column expressions shared by the jobs; all run inside whole-stage codegen."""

from revmine.functions.columns import (  # re-exported for callers
    csv_fields,
    md5_bucket,
    nfc,
    fold_case,
    nfc_frame,
    normalize_city,
    render_itemset,
    split_categories,
    split_checkin_times,
    text_length,
    trim_payload,
    word_tokens,
    year_prefix,
)

__all__ = [
    "csv_fields",
    "md5_bucket",
    "nfc",
    "fold_case",
    "nfc_frame",
    "normalize_city",
    "render_itemset",
    "split_categories",
    "split_checkin_times",
    "text_length",
    "trim_payload",
    "word_tokens",
    "year_prefix",
]
