"""DataFrame-to-DataFrame operators shared by the batch and streaming jobs."""

from carepay.operators.components import connected_groups, stored
from carepay.operators.latest import latest_per_key, merge_keyed
from carepay.operators.ranking import median_per_group, rank_all, top_k, top_k_per_group
from carepay.operators.lookup import find_documents, count_matches
from carepay.operators.export import clustered_copy, to_documents, write_documents
from carepay.operators.grid import find_equal, find_values, read_grid, write_grid

__all__ = [
    "clustered_copy",
    "connected_groups",
    "count_matches",
    "to_documents",
    "write_documents",
    "find_documents",
    "find_equal",
    "find_values",
    "latest_per_key",
    "merge_keyed",
    "median_per_group",
    "rank_all",
    "stored",
    "top_k",
    "read_grid",
    "top_k_per_group",
    "write_grid",
]
