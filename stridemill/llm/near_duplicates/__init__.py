"""Group and remove exact and near-duplicate documents."""

from stridemill.llm.near_duplicates.grouping import (
    drop_near_duplicates,
    near_duplicate_groups,
)
from stridemill.llm.near_duplicates.signatures import Resemblance

__all__ = ["Resemblance", "drop_near_duplicates", "near_duplicate_groups"]
