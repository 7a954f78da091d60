"""Exact substring deduplication: group repeated byte strings in a corpus, and remove all but the first occurrence.

A corpus-wide suffix array would not fit in a single task, and is not needed. Each window of ``length``
bytes has an anchor, a short substring determined only by the window's content.
Windows with a unique anchor are not shuffled. The rest are partitioned by anchor as short pieces
of text, so identical windows reach the same task. Each task builds a suffix array over its
pieces and scans the longest common prefix (LCP) interval tree for maximal repeats.
"""

from stridemill.llm.repeats.groups import repeat_groups
from stridemill.llm.repeats.removal import remove_repeats

__all__ = ["remove_repeats", "repeat_groups"]
