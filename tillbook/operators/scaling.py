"""Z-score standardization using the mean and population standard deviation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, lit, stddev_pop, when

from tillbook.functions.aggregates import has_multiple_values
from tillbook.session import create_local_dataframe
from tillbook.sources.storage import Output


@dataclass(frozen=True)
class Scaling:
    """Standard scaler whose per-column means and standard deviations are fitted once and reused on new data.

    Spark ML's ``StandardScaler`` uses the sample standard deviation and operates on vectors; this class uses
    the population standard deviation and preserves named columns. A constant column has a standard deviation
    of 0 and scales to 0.
    """

    columns: list[str]
    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaling":
        means = [coalesce(avg(name), lit(0.0)) for name in columns]
        stddevs = [
            when(has_multiple_values(name), stddev_pop(name)).otherwise(0.0)
            for name in columns
        ]
        return cls(list(columns), *df.agg(array(*means), array(*stddevs)).first())

    def scaled_columns(self, fill_value: float | None = None) -> dict[str, Column]:
        """Return a scaling expression per column. If set, ``fill_value`` replaces nulls before scaling."""
        scaled_cols = {}
        for name, mean, stddev in zip(self.columns, self.means, self.deviations):
            value = col(name) if fill_value is None else coalesce(name, lit(fill_value))
            scaled_cols[name] = (value - mean) / stddev if stddev > 0 else lit(0.0)
        return scaled_cols

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their scaled values."""
        return df.withColumns(self.scaled_columns())

    def point(self) -> Column:
        """Assemble the scaled columns into a feature array."""
        return array(*self.scaled_columns().values())

    def save(self, output: Output) -> None:
        stats_df = create_local_dataframe(
            output.spark,
            position=range(len(self.columns)),
            column_name=self.columns,
            mean=self.means,
            deviation=self.deviations,
        )
        output.write("scaling", stats_df.coalesce(1))

    @classmethod
    def load(cls, output: Output) -> "Scaling":
        stats = output.read("scaling").toArrow().sort_by("position").to_pydict()
        return cls(stats["column_name"], stats["mean"], stats["deviation"])
