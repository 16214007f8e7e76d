"""The five-dimensional numeric feature space used to compare clients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, greatest, lit, log1p

from ebbline.features.clients import impute_missing, median_age
from ebbline.functions.arithmetic import signed_log
from ebbline.operators.scaling import ScalingStats

VARIABLES = ("salary", "amount_total", "fixedrate_mean", "nb_produits", "age")


def with_points(clients: DataFrame) -> DataFrame:
    """Return each client's churn flag, features and ``point``, the median-imputed, standardised feature vector.

    Salary and amount span many orders of magnitude, so they are log-transformed before scaling.
    """
    default_age = median_age(clients)
    features = {name: impute_missing(name, default_age) for name in VARIABLES}
    features["salary"] = log1p(greatest(features["salary"], lit(0.0)))
    features["amount_total"] = signed_log(features["amount_total"])
    point = array(*features.values())
    unscaled_df = clients.select(
        "customer_no", "churn", *VARIABLES, point.alias("point")
    )
    return unscaled_df.withColumn(
        "point", ScalingStats.fit(unscaled_df, "point").apply("point")
    )


def coordinate_columns() -> list[Column]:
    """Return one column for each of the five coordinates of ``point``."""
    return [col("point")[axis] for axis in range(len(VARIABLES))]


def centroid() -> Column:
    """Return an aggregate expression for the centroid of a group's points."""
    return array(*(avg(coordinate) for coordinate in coordinate_columns()))
