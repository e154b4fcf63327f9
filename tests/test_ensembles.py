from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tests.builders import week
from tillbook.session import CoreLimiter
from tillbook.sources.storage import materialize

FEATURES = ["a", "b", "c", "noise"]


def generate_examples(n_rows: int, seed: int) -> pd.DataFrame:
    """Generate synthetic sales that depend on ``a``, its interaction with ``b``, and whether ``c`` is missing."""
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(rng.random((n_rows, 4)), columns=FEATURES).assign(
        store=range(n_rows), dept=1
    )
    pdf.loc[pdf.c < 0.2, "c"] = None
    sales = (
        20
        + 40 * pdf.a
        + 15 * pdf.a * (pdf.b > 0.5)
        + 8 * pdf.c.isna()
        + rng.normal(0, 2, n_rows)
    )
    return pdf.assign(week_date=week(0), weekly_sales=sales)


TRAINING = generate_examples(13_000, seed=1)
TEST = generate_examples(2000, seed=2)


def collect_forecasts(spark, model) -> np.ndarray:
    return (
        model.forecast(spark.createDataFrame(pa.table(TEST)))
        .orderBy("store")
        .toPandas()
        .forecast.to_numpy()
    )


@pytest.fixture(scope="module")
def training(spark):
    return materialize(spark.createDataFrame(pa.table(TRAINING)))


def test_core_limiter_blocks_while_cores_are_reserved_but_always_allows_one_task():
    limiter = CoreLimiter()

    def borrow_one_core() -> None:
        with limiter.borrow(1, of_cores=4):
            pass

    with ThreadPoolExecutor() as pool:
        with limiter.reserve(4):
            pool.submit(borrow_one_core).result(timeout=10)
        with limiter.borrow(1, of_cores=4):
            with limiter.reserve(3), pytest.raises(TimeoutError):
                (blocked_future := pool.submit(borrow_one_core)).result(timeout=0.2)
            blocked_future.result(timeout=10)
