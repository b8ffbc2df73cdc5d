"""Training run settings, fully validated before any data is read."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

from bandwright.cars import (
    CANDIDATE_FEATURES,
    FEATURE_COLUMNS,
    PRICE_TASK,
    DEFAULT_NUM_FOLDS,
    DEFAULT_PARAM_GRID,
    DEFAULT_METRIC,
)
from bandwright.functions.metrics import METRIC_NAMES
from bandwright.model import Penalty, Task, penalty_grid

_NUMBER_PATTERN = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)
_INTEGER_PATTERN = re.compile(r"\s*[+-]?\d{1,18}\s*", re.ASCII)


class InvalidSettings(ValueError):
    """Raised with all validation errors, so the configuration can be fixed in one pass."""

    def __init__(self, problems: list[str]) -> None:
        super().__init__("; ".join(problems))
        self.problems = problems


@dataclass(frozen=True)
class TrainingSettings:
    """The features, parameter grid, selection metric and number of folds for a training run.

    If `encode_on_all` is False, holdout rows are also excluded when computing vocabularies and standard deviations.
    """

    features: tuple[str, ...] = FEATURE_COLUMNS
    grid: tuple[Penalty, ...] = DEFAULT_PARAM_GRID
    metric: str = DEFAULT_METRIC
    folds: int = DEFAULT_NUM_FOLDS
    encode_on_all: bool = True

    def __post_init__(self) -> None:
        if problems := list(self._problems()):
            raise InvalidSettings(problems)

    @property
    def task(self) -> Task:
        return replace(PRICE_TASK, features=tuple(self.features))

    @classmethod
    def from_text(
        cls,
        *,
        elastic_nets: str | None,
        regs: str | None,
        metric: str | None,
        folds: str | None,
        features: str | None,
    ) -> TrainingSettings:
        """Parse settings from raw configuration strings.

        Lists are comma-separated. Numbers may have surrounding whitespace; names must match exactly.
        """
        return cls(
            features=tuple(features.split(",")) if features else (),
            grid=penalty_grid(_numbers(elastic_nets), _numbers(regs)),
            metric=metric or "",
            folds=int(folds) if _INTEGER_PATTERN.fullmatch(folds or "") else 0,
        )

    def _problems(self) -> Iterator[str]:
        if not self.grid:
            yield "the grid is empty"
        if not all(0 <= penalty.elastic_net <= 1 for penalty in self.grid):
            yield "the elastic-net shares must be a list of numbers from 0 to 1"
        if not all(0 <= penalty.reg < math.inf for penalty in self.grid):
            yield "the penalty strengths must be a list of non-negative numbers"
        if self.metric not in METRIC_NAMES:
            yield (
                f"unknown metric {self.metric!r}"
                if self.metric
                else "no metric is given"
            )
        if not isinstance(self.folds, int) or self.folds < 2:
            yield "the fold count must be an integer above 1"
        if not self.features:
            yield "no features are given"
        for name in dict.fromkeys(self.features):
            if name not in CANDIDATE_FEATURES:
                yield f"unknown feature {name!r}"
            elif self.features.count(name) > 1:
                yield f"repeated feature {name!r}"


def _numbers(text: str | None) -> list[float]:
    """Parse comma-separated numbers. A missing or malformed entry becomes NaN, which fails every range check."""
    return [
        float(entry) if _NUMBER_PATTERN.fullmatch(entry) else math.nan
        for entry in (text or "").split(",")
    ]
