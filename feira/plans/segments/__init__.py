"""K-Means segmentation of customers."""

from feira.plans.segments.segmentation import (
    customer_segments,
    rfm_kmeans_fixed_start,
    segment_profiles,
    segment_scoring,
    segment_transitions,
)
from feira.plans.segments.selection import (
    loyalty_class_silhouette,
    segment_count_selection,
    vip_churn_segments,
)

__all__ = [
    "customer_segments",
    "loyalty_class_silhouette",
    "rfm_kmeans_fixed_start",
    "segment_count_selection",
    "segment_profiles",
    "segment_scoring",
    "segment_transitions",
    "vip_churn_segments",
]
