"""Models that predict the daily productivity score.

A *planning* model uses only features known in the morning. A *retrospective* model also uses what
happened during the day. Both modes compare three candidate models using chronological splits: a
model is always evaluated on days later than all of its training data.
"""

PLANNING = "planning"
RETROSPECTIVE = "retrospective"
MODES = [PLANNING, RETROSPECTIVE]

LINEAR = "linear_regression"
TREE = "decision_tree"
FOREST = "random_forest"
BASELINE = "baseline"

# Ordered simplest first, since model selection breaks ties in favour of the earlier candidate.
CANDIDATES = [LINEAR, TREE, FOREST]

SEED = 42
