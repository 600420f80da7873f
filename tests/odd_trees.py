"""Hand-built tree models and test rows with missing features or values at split thresholds."""

from itertools import product

from tests.support import make_table
from textscreen.operators.lookups import create_local_dataframe


def make_leaf(value):
    return {"feature": None, "leaf_value": value}


def split(feature, threshold, missing_left, left, right, gain=1.0):
    names = ("feature", "threshold", "missing_left", "left_node", "right_node", "gain")
    return dict(zip(names, (feature, threshold, missing_left, left, right, gain)))


STUMP = [split("a", 0.5, True, 1, 2, gain=4.0), make_leaf(-1.0), make_leaf(2.0)]
# Child nodes may precede their parent in the node list.
UNORDERED_TREE = [
    split("b", 3.0, False, 4, 1),
    make_leaf(0.3),
    make_leaf(-0.7),
    make_leaf(0.1),
]
UNORDERED_TREE += [split("a", 0.0, False, 3, 2, gain=2.0)]
MODELS = {
    ("wide", 7, 1): [STUMP, UNORDERED_TREE, [make_leaf(0.0)]],
    ("wide", 7, 2): [UNORDERED_TREE],
    ("wide", 8, 1): [[make_leaf(-0.25)]],
    ("narrow", 7, 1): [STUMP, STUMP],
}
_VALUES = product([None, float("nan"), float("-inf"), -0.0, 0.5, 0.6], [None, 3, 4])
ROWS = [
    {"id": id_, "a": a, "b": b, "judgement": id_ % 2}
    for id_, (a, b) in enumerate(_VALUES)
]


def make_trees(spark):
    rows = [
        (*key, n, nodes)
        for key, model in MODELS.items()
        for n, nodes in enumerate(model, 1)
    ]
    return make_table(spark, "saved_trees", rows[::-1])


def make_features(spark):
    rows = [row.values() for row in ROWS]
    return create_local_dataframe(
        spark, rows, "id bigint, a double, b bigint, judgement int"
    )
