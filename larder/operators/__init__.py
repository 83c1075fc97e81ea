"""DataFrame-to-DataFrame steps; each chains with ``df.transform``."""

from larder.operators.cleaning import (active_products, all_present, dedupe, drop_incomplete, high_sodium,
                                       low_score, within_range)
from larder.operators.columns import (derive, drop_columns, flatten_struct, keep_columns, normalize_names,
                                      profile_columns, rename_columns, require_columns, type_columns)
from larder.operators.reports import (brand_counts, category_stats, sort_by, stage_table, take_rows, top_k,
                                      top_per_group, value_counts)

__all__ = [
    "active_products", "all_present", "brand_counts", "category_stats", "dedupe", "derive", "drop_columns",
    "drop_incomplete", "flatten_struct", "high_sodium", "keep_columns", "low_score", "normalize_names",
    "profile_columns", "rename_columns", "require_columns", "sort_by", "stage_table", "take_rows", "top_k",
    "top_per_group", "type_columns", "value_counts", "within_range",
]
