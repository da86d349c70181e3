"""Predict from a session's first event whether the session will convert to a purchase."""

from datetime import datetime, timedelta

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    pmod,
    regexp_extract,
    struct,
)

from tillhouse.analytics.sessions import SESSION_KEY
from tillhouse.functions.dates import timestamp_literal, time_bucket
from tillhouse.models.learning import fit_logistic
from tillhouse.scratch import materialize

FEATURE_COLUMNS = (
    "event_type",
    "device",
    "browser",
    "referrer",
    "section",
    "quarter_of_day",
)
NUM_HASHED_FEATURES = 4096


def build_session_features(events: DataFrame) -> DataFrame:
    """Return each session's start time, first-event features and purchase flag."""
    features = struct(
        *("event_type", "device", "browser"),
        coalesce("referrer", lit("")).alias("referrer"),
        regexp_extract("page", r"^/?([^/?#]*)", 1).alias("section"),
        pmod(time_bucket("timestamp", timedelta(hours=6)), lit(4))
        .cast("string")
        .alias("quarter_of_day"),
    )
    sessions = events.groupBy(*SESSION_KEY).agg(
        F.min(struct("timestamp", "event_id", features.alias("traits"))).alias("first"),
        bool_or(col("event_type") == "purchase").alias("purchased"),
    )
    return sessions.select(
        *SESSION_KEY,
        col("first.timestamp").alias("started_at"),
        "first.traits.*",
        "purchased",
    )


def predict_conversion(events: DataFrame, train_cutoff: datetime) -> DataFrame:
    """Predict the purchase ``probability`` for each session that starts at or after ``train_cutoff``.

    Feature hashing keeps the model size fixed and handles unseen values. Sessions with the same features
    and label are aggregated into one weighted example, which keeps the training set small.
    """
    sessions = materialize(build_session_features(events), "sessions")
    is_train = col("started_at") < timestamp_literal(train_cutoff)
    hasher = FeatureHasher(
        inputCols=list(FEATURE_COLUMNS),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    examples = sessions.filter(is_train).groupBy(
        *FEATURE_COLUMNS, col("purchased").cast("double").alias("label")
    )
    model = fit_logistic(
        hasher.transform(
            materialize(examples.agg(count("*").alias("weight")), "examples")
        )
    )

    test_sessions = sessions.filter(~is_train)
    if isinstance(model, float):
        return test_sessions.select(
            *SESSION_KEY, lit(model).alias("probability"), "purchased"
        )
    predictions = model.transform(hasher.transform(test_sessions))
    return predictions.select(
        *SESSION_KEY,
        vector_to_array("probability")[1].alias("probability"),
        "purchased",
    )
