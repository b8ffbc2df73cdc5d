"""The classification task (`Task`), its regularisation parameters (`Penalty`) and the fitted model (`Model`)."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from bandwright.functions.text import all_present, require_string_columns

MODEL_SCHEMA = (
    "elastic_net double, reg double, labels array<string>, intercepts array<double>, "
    "features array<struct<"
    "name string, levels array<string>, deviation double, weights array<double>, levels_table string>>"
)
MODEL_COLUMNS = ("elastic_net", "reg", "labels", "intercepts", "features")
LEVELS_SCHEMA = "category string, code bigint"


class NoTrainingRowsError(ValueError):
    def __init__(self) -> None:
        super().__init__("there are no usable rows to train on")


@dataclass(frozen=True)
class Task:
    """A classification task: predict the `label` column, one of `classes`, from the string columns `features`."""

    label: str
    classes: tuple[str, ...]
    features: tuple[str, ...]

    def __post_init__(self) -> None:
        if not self.classes or not self.features:
            raise ValueError("a task needs at least one class and one feature")
        if len(set(self.columns)) < len(self.columns):
            raise ValueError(
                f"the label and the features must all differ: {', '.join(self.columns)}"
            )

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.label, *self.features)

    def is_usable(self) -> Column:
        """Return a predicate for valid training rows: a known class and no null or empty features."""
        return F.col(self.label).isin(*self.classes) & all_present(self.columns)

    def usable_rows(self, df: DataFrame) -> DataFrame:
        """Validate the schema against the task and filter to valid training rows."""
        require_string_columns(df, self.columns)
        return df.filter(self.is_usable())


class Penalty(NamedTuple):
    """Adds ``reg * (elastic_net * sum|w| + (1 - elastic_net) * sum(w*w) / 2)`` to the mean log loss."""

    elastic_net: float
    reg: float


def penalty_grid(
    elastic_nets: Iterable[float], regs: Iterable[float]
) -> tuple[Penalty, ...]:
    """Return all parameter combinations in input order, with the elastic-net mixing ratio as the outer loop."""
    return tuple(
        Penalty(float(l1_ratio), float(reg))
        for l1_ratio, reg in product(elastic_nets, regs)
    )


@dataclass(frozen=True)
class Feature:
    """A categorical feature. Each value is encoded as its index in `levels`; `weights` has one entry per label.

    A vocabulary too large to store inline stays distributed: `levels` is then empty, and `levels_table` is the path
    to a Parquet table with schema `LEVELS_SCHEMA`.
    """

    name: str
    levels: tuple[str, ...]
    deviation: float
    weights: tuple[float, ...]
    levels_table: str | None = None

    @property
    def slopes(self) -> tuple[float, ...]:
        """The change in each label's score per unit increase in the encoded value."""
        return tuple(
            weight / self.deviation if self.deviation else 0.0
            for weight in self.weights
        )


@dataclass(frozen=True)
class Model:
    """A multinomial logistic regression model and the feature encoding used to train it.

    A label's score is its intercept plus the sum of weight * code / deviation over all features.
    Features with zero deviation contribute nothing.
    """

    elastic_net: float
    reg: float
    labels: tuple[str, ...]
    intercepts: tuple[float, ...]
    features: tuple[Feature, ...]

    def __post_init__(self) -> None:
        if not self.labels or not self.features:
            raise ValueError("a model needs at least one label and one feature")
        if any(
            len(v) != len(self.labels)
            for v in (self.intercepts, *(f.weights for f in self.features))
        ):
            raise ValueError(
                "the model's intercepts and weights do not line up with its labels"
            )

    @property
    def feature_names(self) -> tuple[str, ...]:
        return tuple(feature.name for feature in self.features)

    @classmethod
    def from_row(cls, row: Row) -> Model:
        """Build a model from a row that has the columns of `MODEL_SCHEMA`."""
        features = tuple(
            Feature(
                f.name, tuple(f.levels), f.deviation, tuple(f.weights), f.levels_table
            )
            for f in row.features
        )
        return cls(
            row.elastic_net, row.reg, tuple(row.labels), tuple(row.intercepts), features
        )
