"""A distributed, class-balanced random forest with no depth limit (Breiman, 2001).

The forest's size scales with its training data, so unlike MLlib's, which is also capped at depth
30, it need not fit on one machine. As in Panda et al. (2009), the top of each tree (the *crown*)
is built from histograms over all rows. Below the crown, each node's rows fit in a single task,
which builds that *subtree* to completion. Trees are trained in batches (*waves*) to bound both the
shuffled copies of the rows and the crowns held in memory. The forest is stored as a distributed
table that can be joined with input rows.
"""

from rarefind.models.forest.model import RandomForest
from rarefind.models.forest.splits import ForestParams

__all__ = ["ForestParams", "RandomForest"]
