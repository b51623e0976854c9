"""Training configurations: classifiers with the names and hyperparameters logged for each run.

The default arguments define the standard models. Hyperparameter names match those already stored in the run
tables, so that old and new runs can be compared.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier

from gridcast.models.classifier import Classifier
from gridcast.models.examples import Examples
from gridcast.models.forest import Forest, Growth
from gridcast.models.groves import Grove
from gridcast.models.linear import LinearClassifier
from gridcast.models.mllib import MllibClassifier

# Model and run names for the standard models, as they appear in tables and reports.
LOGISTIC = "LogisticRegression"
FOREST = "RandomForest"
BOOSTED = "BoostedTrees"
RUN_NAMES = {
    LOGISTIC: "Model_1_LogisticRegression",
    FOREST: "Model_2_RandomForest",
    BOOSTED: "Model_3_BoostedTrees",
}

TREES_PER_BATCH = 30
# Each feature has at most MAX_BINS - 1 candidate split thresholds.
MAX_BINS = 256


@dataclass(frozen=True)
class ModelRecipe:
    """Training configuration for one model. `fit` applies balanced class weights."""

    model_name: str
    run_name: str
    params: Mapping[str, object]
    fit: Callable[[Examples], Classifier]


def custom_recipe(
    classifier: Estimator, model_name: str, run_name: str, params: Mapping[str, object]
) -> ModelRecipe:
    """Build a recipe for any probabilistic MLlib classifier, using balanced class weights if supported."""
    if not classifier.hasParam("probabilityCol"):
        raise TypeError(f"{type(classifier).__name__} gives no probabilities")
    return ModelRecipe(
        model_name, run_name, params, partial(MllibClassifier.fit, estimator=classifier)
    )


def logistic_regression(c: float = 1.0, max_iter: int = 1000) -> ModelRecipe:
    """Build a recipe for L2-regularized logistic regression on unscaled features.

    The objective is `c` times the weighted log loss plus half the sum of squared coefficients.
    """
    params = {
        "C": c,
        "max_iter": max_iter,
        "class_weight": "balanced",
        "solver": "newton",
        "random_state": 42,
    }
    fit = partial(LinearClassifier.fit, c=c, max_iterations=max_iter)
    return ModelRecipe(LOGISTIC, RUN_NAMES[LOGISTIC], params, fit)


def random_forest(
    n_estimators: int = 300,
    max_depth: int = 15,
    min_samples_leaf: int = 2,
    random_state: int = 42,
    max_bins: int = MAX_BINS,
) -> ModelRecipe:
    """Build a random forest recipe with Gini impurity, bootstrapping and sqrt(n_features) features per split."""

    def build_tree_batch(start_index: int) -> Grove:
        num_trees = min(TREES_PER_BATCH, n_estimators - start_index)
        return Grove(
            num_trees,
            max_depth,
            min_samples_leaf,
            seed=random_state + (start_index << 32),
        )

    params = {
        "n_estimators": n_estimators,
        "max_depth": max_depth,
        "min_samples_leaf": min_samples_leaf,
        "class_weight": "balanced",
        "random_state": random_state,
        "max_bins": max_bins,
    }
    tree_batches = [
        build_tree_batch(start_index)
        for start_index in range(0, n_estimators, TREES_PER_BATCH)
    ]
    return ModelRecipe(
        FOREST,
        RUN_NAMES[FOREST],
        params,
        partial(Forest.fit, groves=tree_batches, bins=max_bins),
    )


def random_forests(depths: Sequence[int], **forest_params: int) -> list[ModelRecipe]:
    """Build a `random_forest` recipe per depth. When fitted on the same rows, shared levels are trained once."""
    shared_trainer = Growth(
        **random_forest(max_depth=max(depths), **forest_params).fit.keywords
    )
    return [
        replace(
            random_forest(max_depth=depth, **forest_params),
            fit=partial(shared_trainer.fit, max_depth=depth),
        )
        for depth in depths
    ]


def boosted_trees(
    n_estimators: int = 20,
    max_depth: int = 3,
    learning_rate: float = 0.1,
    random_state: int = 42,
    max_bins: int = MAX_BINS,
) -> ModelRecipe:
    """Build a gradient-boosted trees recipe. Also serves as an example of using `custom_recipe`."""
    classifier = GBTClassifier(
        maxIter=n_estimators,
        maxDepth=max_depth,
        stepSize=learning_rate,
        seed=random_state,
        maxBins=max_bins,
    )
    params = {
        "n_estimators": n_estimators,
        "max_depth": max_depth,
        "learning_rate": learning_rate,
        "class_weight": "balanced",
        "random_state": random_state,
        "max_bins": max_bins,
    }
    return custom_recipe(classifier, BOOSTED, RUN_NAMES[BOOSTED], params)
