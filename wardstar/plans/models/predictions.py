"""Predict an admission's test result, length of stay and billing amount.

All three are regularised linear models on hashed features. Hashing needs no vocabulary, which saves a pass
over the data, and a missing or unseen hospital or medication contributes nothing. Admissions with identical
features are first aggregated into one weighted row, so solver iterations never scan the fact table.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.errors import NoDataError
from wardstar.operators.joins import lookup
from wardstar.plans.reports.headline import is_abnormal
from wardstar.plans.stays.timelines import dated_stays
from wardstar.plans.warehouse.facts import with_period
from wardstar.schema import CALENDAR, FACTS, PATIENT, PLAUSIBLE_AGES
from wardstar.sources.scratch import materialize
from wardstar.sources.store import TableStore
from wardstar.sources.tables import Tables

logger = logging.getLogger(__name__)

# Use far more hash buckets than features: a collision between two common values noticeably degrades predictions.
NUM_HASH_FEATURES = 2**15

MAX_ITERATIONS = 30
TOLERANCE = 1e-4

# Regularisation is worth roughly this many admissions: it stabilises small samples and barely affects large ones.
PENALTY_ROWS = 50


@dataclass(frozen=True)
class PredictionTask:
    """The target, source facts and feature columns of a prediction model."""

    name: str
    facts: Callable[[Tables], DataFrame]
    outcome: str
    prediction: str
    categories: tuple[str, ...]
    numbers: tuple[str, ...]
    is_yes_or_no: bool = False

    @property
    def inputs(self) -> list[str]:
        return [*self.categories, *self.numbers]


def _get_facts_with_test_results(tables: Tables) -> DataFrame:
    return (
        tables[FACTS]
        .dropna(subset="test_results")
        .withColumn("abnormal", is_abnormal())
    )


ABNORMAL_RESULT = PredictionTask(
    name="abnormal_result",
    facts=_get_facts_with_test_results,
    outcome="abnormal",
    prediction="probability",
    categories=("condition_id", "admission_kind", "age_band"),
    numbers=("age_offset",),
    is_yes_or_no=True,
)
STAY_LENGTH = PredictionTask(
    name="stay_length",
    facts=dated_stays,
    outcome="stay_days",
    prediction="predicted_days",
    categories=("condition_id", "admission_kind", "age_band"),
    numbers=("age_offset",),
)
EXPECTED_BILLING = PredictionTask(
    name="expected_billing",
    facts=dated_stays,
    outcome="billing_amount",
    prediction="expected_billing",
    categories=(
        "condition_id",
        "admission_kind",
        "hospital_id",
        "medication_id",
        "stay_band",
    ),
    numbers=("log_days",),
)


def build_examples(
    task: PredictionTask, facts_df: DataFrame, tables: Tables
) -> DataFrame:
    """Add the task's feature columns to the fact rows. The target column is only required for training."""
    examples_df = facts_df.withColumn(
        "admission_kind", F.lower(F.trim("admission_type"))
    )
    if "age_band" in task.inputs:
        ages_df = (
            tables[PATIENT.table]
            .select("patient_id", "age")
            .filter(F.col("age").between(*PLAUSIBLE_AGES))
        )
        # Centre age at 50 so that a missing age, which contributes zero, behaves like a typical one.
        examples_df = lookup(
            examples_df, ages_df, ["patient_id"], salted=True
        ).withColumns(
            {
                "age_band": F.floor(F.col("age") / 10),
                "age_offset": (F.col("age") - 50) / 10,
            }
        )
    if "log_days" in task.inputs:
        log_days = F.log1p("stay_days")
        examples_df = examples_df.withColumns(
            {"log_days": log_days, "stay_band": F.floor(2 * log_days)}
        )
    return examples_df


def _build_weighted_examples(task: PredictionTask, examples_df: DataFrame) -> DataFrame:
    """Aggregate examples with identical features into `label` and `weight` rows that produce the same fit.

    Length of stay and billing targets are log-transformed to limit the influence of outliers.
    """
    target = F.col(task.outcome).cast("double")
    weight = F.count("*").alias("weight")
    if task.is_yes_or_no:
        return examples_df.groupBy(*task.inputs, target.alias("label")).agg(weight)
    return examples_df.groupBy(*task.inputs).agg(
        F.avg(F.log1p(F.abs(target))).alias("label"), weight
    )


def train(task: PredictionTask, examples_df: DataFrame) -> PipelineModel:
    """Fit a model to the output of `build_examples`."""
    weighted_df = materialize(_build_weighted_examples(task, examples_df))
    total_weight = weighted_df.agg(F.sum("weight")).first()[0]
    if not total_weight:
        raise NoDataError(f"there are no admissions to learn {task.name} from")
    hasher = FeatureHasher(
        inputCols=task.inputs,
        categoricalCols=list(task.categories),
        numFeatures=NUM_HASH_FEATURES,
        outputCol="features",
    )
    estimator = (
        LogisticRegression(family="binomial")
        if task.is_yes_or_no
        else LinearRegression(solver="l-bfgs")
    )
    estimator.setParams(
        weightCol="weight",
        regParam=PENALTY_ROWS / total_weight,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    return Pipeline(stages=[hasher, estimator]).fit(weighted_df)


def score(
    task: PredictionTask, model: PipelineModel, examples_df: DataFrame
) -> DataFrame:
    """Return the model's prediction for each example, along with the target column if present."""
    target_cols = [task.outcome] if task.outcome in examples_df.columns else []
    if task.is_yes_or_no:
        prediction = vector_to_array("probability")[1]
    else:
        prediction = F.greatest(F.expm1("prediction"), F.lit(0.0))
    return model.transform(examples_df).select(
        "admission_id", *target_cols, prediction.alias(task.prediction)
    )


def publish_model(
    store: TableStore, task: PredictionTask, model: PipelineModel
) -> None:
    draft = store.draft()
    model.save(draft.attach(f"{task.name}_model"))
    draft.publish()


def load_model(store: TableStore, task: PredictionTask) -> PipelineModel:
    """Load the task's latest published model, for use with `build_examples` and `score` on later loads."""
    return PipelineModel.load(store.snapshot().attachments[f"{task.name}_model"])


def train_and_score_latest_year(
    task: PredictionTask, tables: Tables, store: TableStore
) -> DataFrame:
    """Train on all years except the latest, publish the model, and score the latest year.

    With only one year there is no training data, so no model is published and a constant default is predicted.
    """
    facts_df = with_period(task.facts(tables), tables[CALENDAR])
    is_latest_year = F.col("cal_year") == F.lit(
        facts_df.agg(F.max("cal_year")).first()[0]
    )
    holdout_df = build_examples(task, facts_df.filter(is_latest_year), tables)
    try:
        model = train(
            task, build_examples(task, facts_df.filter(~is_latest_year), tables)
        )
    except NoDataError as error:
        logger.warning("%s", error)
        default_prediction = F.lit(0.5 if task.is_yes_or_no else 0.0)
        return holdout_df.select(
            "admission_id", task.outcome, default_prediction.alias(task.prediction)
        )
    publish_model(store, task, model)
    return score(task, model, holdout_df)
