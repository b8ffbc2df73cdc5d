"""The car-pricing domain: its columns, classes and default training parameters."""

from bandwright.model import Penalty, Task, penalty_grid

# The columns of the training CSV files, in order.
CSV_COLUMNS = (
    "buying",
    "maintenance",
    "doors",
    "person",
    "lug_boot_size",
    "safety",
    "car_class",
)

# The price bands, and the features required in every price request.
BANDS = ("vhigh", "high", "med", "low")
FEATURE_COLUMNS = ("maintenance", "doors", "lug_boot_size", "safety", "car_class")
PRICE_TASK = Task("buying", BANDS, FEATURE_COLUMNS)

# Every column that a price model may be configured to use.
CANDIDATE_FEATURES = (*FEATURE_COLUMNS, "person")

CAR_CLASSES = ("unacc", "acc", "good", "vgood")

# Grid search defaults: L1 ratios, regularization strengths, selection metric and number of folds.
DEFAULT_PARAM_GRID = penalty_grid(
    (0.5, 1), (0.0002, 0.0004, 0.0005, 0.0007, 0.0009, 0.001)
)
DEFAULT_METRIC = "weightedRecall"
DEFAULT_NUM_FOLDS = 3

# Used wherever a model is fitted without a grid search.
DEFAULT_PENALTY = Penalty(elastic_net=0.5, reg=0.001)
