"""Lead conversion scoring with a model trained on closed leads."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from leadmart.functions.holdout import split_name
from leadmart.functions.numbers import whole_number
from leadmart.functions.text import normalize_text
from leadmart.functions.traffic import traffic_channel
from leadmart.leads.staging import is_lost, is_retained
from leadmart.operators.lineage import materialize

# Use only features known at lead creation; later activity would cause target leakage.
CATEGORICAL_COLUMNS = (
    "source_traffic",
    "utm_campaign",
    "utm_source",
    "utm_medium",
    "utm_term",
    "utm_content",
    "marketing_organic_lead_status",
)
NEUTRAL_SCORE = 50
NUM_HASH_FEATURES = 1 << 15

_FEATURE_COLUMNS = ["score", "channel", *CATEGORICAL_COLUMNS]
# With this L2 penalty, a category needs about 100 leads to reach half its unregularized weight.
_PENALTY = 20.0
# At this scale the score needs only a small coefficient, which regularization barely shrinks.
_SCORE_SCALE = 5.0
_MAX_PASSES = 2000


def score_conversions(
    contacts: DataFrame, num_features: int = NUM_HASH_FEATURES
) -> DataFrame:
    """Return each lead's `probability` of being retained, with its `label` and `lead_set`.

    Fit a logistic regression on the "train" split of closed leads. The "test" split is held out
    for evaluation, and "open" leads are the ones to prioritize by probability. Raise
    `RuntimeError` if training does not converge.

    Categorical values are hashed into `num_features` buckets, so model size is independent of the
    number of campaigns and terms. Colliding values share a weight; set `num_features` well above
    the number of distinct values to keep hash collisions rare.
    """
    leads = materialize(_build_labelled_features(contacts))
    train_df = leads.where(col("lead_set") == "train")
    n_closed, n_retained = train_df.agg(count("*"), count_if(col("label") == 1)).first()
    if 0 < n_retained < n_closed:
        # Aggregate identical examples into one weighted row to speed up each training iteration.
        weighted_train_df = train_df.groupBy("label", *_FEATURE_COLUMNS).count()
        estimator = LogisticRegression(
            weightCol="count",
            regParam=_PENALTY / n_closed,
            standardization=False,
            maxIter=_MAX_PASSES,
        )
        hasher = FeatureHasher(
            inputCols=_FEATURE_COLUMNS, outputCol="features", numFeatures=num_features
        )
        model = estimator.fit(hasher.transform(weighted_train_df))
        if model.summary.totalIterations >= _MAX_PASSES:
            raise RuntimeError(
                f"The lead scores did not converge in {_MAX_PASSES} passes."
            )
        scored = model.transform(hasher.transform(leads))
        probability = vector_to_array(col("probability"))[1]
    else:
        # With fewer than two classes there is nothing to fit, so use the smoothed base rate.
        scored = leads
        probability = lit((n_retained + 1) / (n_closed + 2))
    return scored.select(
        "contact_id", "label", "lead_set", probability.alias("probability")
    )


def _build_labelled_features(contacts: DataFrame) -> DataFrame:
    label = when(is_retained("hs_lead_status"), 1).when(is_lost("hs_lead_status"), 0)
    score = coalesce(whole_number("qualified_score"), lit(NEUTRAL_SCORE))
    clipped_score = least(greatest(score, lit(0)), lit(100))
    return contacts.select(
        col("id").alias("contact_id"),
        label.alias("label"),
        when(label.isNull(), "open").otherwise(split_name("id")).alias("lead_set"),
        ((clipped_score - NEUTRAL_SCORE) / _SCORE_SCALE).alias("score"),
        traffic_channel("source_traffic").alias("channel"),
        *(
            coalesce(normalize_text(name), lit("")).alias(name)
            for name in CATEGORICAL_COLUMNS
        ),
    )
