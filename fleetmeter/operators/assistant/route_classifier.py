"""A classifier, trained on labelled questions, that routes questions without an LLM call.

It uses naive Bayes over character n-grams, which need no word boundaries and so work for both
Japanese and English. Training is a single counting pass, so it does not depend on partitioning.
"""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    lit,
    regexp_replace,
    when,
)

from fleetmeter.functions.text import char_ngrams
from fleetmeter.operators.skew import get_parallelism

DATA, GENERAL = "DATA", "GENERAL"

_NGRAM_LENGTHS = (2, 3)

# N-grams are hashed into this many features, which bounds the size of the model.
_NUM_FEATURES = 2**16

# Capped because each partial aggregation task sends all its counts to a single reducer. The cap
# does not limit the parallelism of reading and hashing the questions.
_MAX_COUNTING_TASKS = 2000


def predict_routes(labelled_df: DataFrame, questions: DataFrame) -> DataFrame:
    """Add the ``p_data`` score and ``predicted_route`` to ``questions``, using only their text.

    Trains on the rows of ``labelled_df`` whose ``route_label`` is DATA or GENERAL. If either
    label is missing, every question is scored with the Laplace-smoothed prior for DATA.
    """
    train_df = labelled_df.filter(col("route_label").isin(DATA, GENERAL)).select(
        "question", (col("route_label") == DATA).cast("double").alias("label")
    )
    total_count, data_count = train_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if 0 < data_count < total_count:
        features_df = _with_features(train_df).select("label", "features")
        model = NaiveBayes().fit(
            features_df.repartition(
                min(get_parallelism(features_df), _MAX_COUNTING_TASKS)
            )
        )
        scored_df = model.transform(_with_features(questions))
        p_data = vector_to_array("probability")[1]
    else:
        scored_df = questions
        p_data = lit((data_count + 1) / (total_count + 2))

    route = when(col("p_data") >= 0.5, DATA).otherwise(GENERAL)
    scored_df = scored_df.select(*questions.columns, p_data.alias("p_data"))
    return scored_df.withColumn("predicted_route", route)


def _with_features(questions: DataFrame) -> DataFrame:
    text = regexp_replace("question", "[0-9]+", "0")
    ngrams = concat(*(char_ngrams(text, n) for n in _NGRAM_LENGTHS))
    hashing_tf = HashingTF(
        numFeatures=_NUM_FEATURES, binary=True, inputCol="ngrams", outputCol="features"
    )
    return hashing_tf.transform(questions.withColumn("ngrams", ngrams))
