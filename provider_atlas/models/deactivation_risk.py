"""Estimate a record's deactivation probability from its age, entity type and specialty."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    quarter,
    unix_date,
    year,
)

from provider_atlas import scratch
from provider_atlas.changes.deactivations import aggregate_notices_by_provider
from provider_atlas.models.holdout import Evaluation, data_split
from provider_atlas.operators.lookup import Lookup

INPUT_COLUMNS = [
    "entity_type",
    "taxonomy_grouping",
    "enumeration_date",
    "last_update_date",
]
YEAR_CENTER = 2015
YEAR_SCALE = 25
DEFAULT_RISK = 0.5


def build_labelled_examples(providers: DataFrame, notices: DataFrame) -> DataFrame:
    """Return each provider's model inputs with `data_split` and the `deactivated` label."""
    notice_lookup = Lookup.of(
        aggregate_notices_by_provider(notices).select("npi", "latest_date"), "npi"
    )
    return notice_lookup.attach(providers, unique=True).select(
        "npi",
        data_split().alias("data_split"),
        isnotnull("latest_date").alias("deactivated"),
        *INPUT_COLUMNS,
    )


def _features() -> dict[str, Column]:
    def year_offset(date_column: str) -> Column:
        """Return years since `YEAR_CENTER` at quarterly resolution, clipped to a plausible range."""
        offset = coalesce(
            year(date_column) - YEAR_CENTER + quarter(date_column) / 4, lit(0)
        )
        return least(greatest(offset, lit(-YEAR_SCALE)), lit(YEAR_SCALE))

    return {
        "updated": year_offset("last_update_date"),
        "registered": floor(year_offset("enumeration_date")),
        "undated": isnull("last_update_date").cast("double"),
        "kind": col("entity_type"),
        "grouping": coalesce("taxonomy_grouping", lit("")),
    }


def train(examples: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression, or return None if there are no training examples.

    Examples with identical features and label are aggregated in a single pass. The optimizer
    iterates over these weighted rows, whose number does not grow with the registry.
    """
    features = _features()
    weighted_examples, row_count = scratch.materialize_with_count(
        scratch.checkpoint,
        examples.withColumns(features).groupBy(*features, "deactivated").count(),
    )
    if not row_count:
        return None
    stages = [
        FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=1 << 14
        ),
        LogisticRegression(weightCol="count", regParam=1e-3, maxIter=50, tol=1e-5),
    ]
    return Pipeline(stages=stages).fit(
        weighted_examples.withColumn("label", col("deactivated").cast("int"))
    )


def predict(model: PipelineModel | None, providers: DataFrame) -> DataFrame:
    """Add a `risk` score between 0 and 1. `providers` must contain the `INPUT_COLUMNS`."""
    if model is None:
        return providers.withColumn("risk", lit(DEFAULT_RISK))
    scored = model.transform(providers.withColumns(_features()))
    return scored.select(
        *providers.columns, (1 - vector_to_array("probability")[0]).alias("risk")
    )


def evaluate(predictions: DataFrame) -> Evaluation:
    """Compute test ROC AUC for the model and a baseline that ranks by time since last update."""
    staleness = coalesce(
        -unix_date("last_update_date").cast("double"), lit(float("-inf"))
    )
    test_predictions, (row_count, positive_count) = scratch.materialize_with_metrics(
        scratch.checkpoint,
        predictions.filter("data_split = 'test'").select(
            col("deactivated").cast("int").alias("label"),
            "risk",
            staleness.alias("staleness"),
        ),
        count("*"),
        F.sum("label"),
    )
    if positive_count in (0, row_count):
        return Evaluation("area_under_roc", row_count, None, None)
    model_auc, baseline_auc = (
        BinaryClassificationEvaluator(
            rawPredictionCol=score_column, numBins=0
        ).evaluate(test_predictions)
        for score_column in ("risk", "staleness")
    )
    return Evaluation("area_under_roc", row_count, model_auc, baseline_auc)
