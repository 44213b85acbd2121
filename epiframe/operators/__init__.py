"""Relational operators: filters, joins, aggregations, windows and unions that several jobs share."""

from .as_of import as_of_join
from .relational import (NATIONAL, correlation, dedupe_keep_best, groups_having, join_dimension, latest_per_key,
                         left_join_default, max_then_sum, national_rows, running_total, top_ranks_per_group,
                         union_labelled)
