"""The batch jobs. Each takes a session and a data folder, and returns its result.

A job that stores something also takes `out_dir`. Without it the job is a trial run, whose outputs
lie in scratch space until the application ends. Input tables are never changed.
"""

from ludorank.plans.load import (
    clean_payloads,
    extract_ratings_for_item,
    load_item_catalog,
    load_item_ratings,
    malformed_payloads,
    strict_refresh,
)
from ludorank.plans.merge import (
    extend_user_dictionary,
    merge_catalog,
    merge_ratings,
    rating_changes_between_crawls,
    remap_user_factors,
)
from ludorank.plans.predictions import (
    approx_error_quantiles,
    evaluate_saved_model,
    join_predictions,
    lookup_user_ids,
    model_error_by_activity,
    predict_requested_ratings,
    predict_with_fallback,
)
from ludorank.plans.reports import (
    approx_distinct_raters,
    approx_most_rated_items,
    item_rating_summary,
    latest_ratings,
    rating_coverage,
    rating_graph_components,
    top_games_per_year,
    user_rating_summary,
    validate_ratings,
)

__all__ = [
    "load_item_catalog",
    "load_item_ratings",
    "strict_refresh",
    "clean_payloads",
    "malformed_payloads",
    "extract_ratings_for_item",
    "merge_catalog",
    "merge_ratings",
    "extend_user_dictionary",
    "rating_changes_between_crawls",
    "remap_user_factors",
    "validate_ratings",
    "latest_ratings",
    "rating_coverage",
    "item_rating_summary",
    "user_rating_summary",
    "top_games_per_year",
    "rating_graph_components",
    "approx_distinct_raters",
    "approx_most_rated_items",
    "lookup_user_ids",
    "predict_requested_ratings",
    "predict_with_fallback",
    "join_predictions",
    "evaluate_saved_model",
    "approx_error_quantiles",
    "model_error_by_activity",
]
