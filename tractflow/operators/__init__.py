"""Reusable relational and spatial operators over DataFrames."""

from tractflow.operators.relational import (
    bounded_broadcast, count_by, drop_sentinels, enrich, filter_ci, filter_years, join_all,
    pivot_sum, preview, sum_by, top_k,
)
from tractflow.operators.sampling import keyed_sample
from tractflow.operators.spatial import (
    bounding_boxes, count_in_boxes, count_points, point_in_box_join,
)

__all__ = [
    "bounded_broadcast", "bounding_boxes", "count_by", "count_in_boxes", "count_points",
    "drop_sentinels", "enrich", "filter_ci", "filter_years", "join_all", "keyed_sample",
    "pivot_sum", "point_in_box_join", "preview", "sum_by", "top_k",
]
