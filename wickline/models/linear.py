"""Softmax regression baseline for checking whether boosted trees are worth their cost."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.models.pooled import PROBABILITY_COLUMNS
from wickline.models.scaling import standardize_columns
from wickline.operators.folds import CLASSES, feature_column_names
from wickline.schema import CANDLE_KEY


def fit_predict_logistic(df: DataFrame, l2_penalty: float = 0.005) -> DataFrame:
    """Fit on the rows whose ``role`` is train and return class probabilities for the test rows.

    The model minimises the mean log loss plus ``l2_penalty`` times the sum of all squared coefficients.
    The intercepts are penalised too, which makes the optimum unique even if a class never occurs.
    """
    train_df = df.filter("role = 'train'")
    feature_exprs = [
        F.lit(1.0),
        *standardize_columns(train_df, feature_column_names(df)),
    ]
    features = array_to_vector(F.array(*feature_exprs)).alias("features")

    # MLlib does not regularise its own intercept and ignores constant features. So the intercept is passed as a
    # feature, and all-zero dummy rows give it variance. They contribute no gradient and ensure every class is
    # present. Their total weight equals that of the data, which halves the loss just as MLlib halves the penalty.
    dummy_df = df.sparkSession.range(len(CLASSES), numPartitions=1).select(
        array_to_vector(F.array_repeat(F.lit(0.0), len(feature_exprs))),
        F.col("id").cast("int"),
        F.lit(max(train_df.count(), 1) / len(CLASSES)),
    )
    model = LogisticRegression(
        family="multinomial",
        weightCol="weight",
        regParam=l2_penalty,
        fitIntercept=False,
        standardization=False,
        tol=1e-12,
        maxIter=200,
    ).fit(
        train_df.select(features, "label", F.lit(1.0).alias("weight")).union(dummy_df)
    )

    probabilities = vector_to_array("probability")
    scored_df = model.transform(
        df.filter("role = 'test'").select(*CANDLE_KEY, "label", features)
    )
    return scored_df.select(
        *CANDLE_KEY,
        "label",
        *(probabilities[i].alias(name) for i, name in enumerate(PROBABILITY_COLUMNS))
    )
