"""Tests that settings are parsed strictly and all validation errors are reported together."""

from pathlib import Path

import pytest

from bandwright.model import Penalty
from bandwright.settings import InvalidSettings, TrainingSettings
from bandwright.sources.config_files import AppConfig

VALID_SETTINGS = {
    "elastic_nets": " 0, 1 ",
    "regs": "3e-3,.5",
    "metric": "f1",
    "folds": " 4",
    "features": "person,doors",
}


def test_numeric_settings_allow_whitespace_and_preserve_order():
    grid = (Penalty(0, 0.003), Penalty(0, 0.5), Penalty(1, 0.003), Penalty(1, 0.5))
    assert TrainingSettings.from_text(**VALID_SETTINGS) == TrainingSettings(
        ("person", "doors"), grid, "f1", 4
    )


@pytest.mark.parametrize(
    ("name", "texts"),
    [
        ("elastic_nets", ["1.5", "-0.1", "0.5;1"]),
        ("regs", ["-1", "0.1,", "nan", "inf", "1e999", "1_0", "１"]),
        ("metric", ["F1", " f1"]),
        ("folds", ["1", "2.5", "-3", "three"]),
        ("features", ["doors, safety", "doors,doors", "doors,", "buying", "trim_code"]),
    ],
)
def test_invalid_setting_reports_one_error(name, texts):
    for text in (None, "", *texts):
        with pytest.raises(InvalidSettings) as exc_info:
            TrainingSettings.from_text(**VALID_SETTINGS | {name: text})
        assert len(exc_info.value.problems) == 1, text


def test_all_validation_errors_are_reported_together():
    with pytest.raises(InvalidSettings) as exc_info:
        TrainingSettings.from_text(**dict.fromkeys(VALID_SETTINGS))
    assert len(exc_info.value.problems) == 5


def test_example_config_matches_default_settings():
    assert (
        AppConfig(str(Path(__file__).parents[1] / "examples/pricing.ini")).training
        == TrainingSettings()
    )
