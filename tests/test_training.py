"""Tests for the model recipes used in tracked training runs."""

import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import (
    LinearSVC,
)

from gridcast.models import recipes
from gridcast.plans.features import FEATURES
from gridcast.scratch import materialize
from tests.support import Outcome, to_pandas

FEATURE_COLUMNS = list(FEATURES)


def index_by_result_id(result):
    pdf = result.to_pandas() if isinstance(result, Outcome) else to_pandas(result)
    return pdf.set_index("result_id").sort_index()


def test_custom_recipe_rejects_non_probabilistic_classifier(spark):
    with pytest.raises(TypeError, match="no probabilities"):
        recipes.custom_recipe(LinearSVC(), "Margin", "margin", {})
