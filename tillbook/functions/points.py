"""Expressions on points, represented as equal-length arrays of doubles."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, col, lit, zip_with


def centroid(column: str) -> Column:
    """Aggregate a group's points into their element-wise mean."""
    return vector_to_array(Summarizer.mean(array_to_vector(col(column))))


def squared_distance(left: Column | str, right: Column | str) -> Column:
    squared_diffs = zip_with(left, right, lambda x, y: (x - y) * (x - y))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
