"""Running several jobs side by side, which is much quicker on small data than one after another."""

from collections.abc import Callable, Hashable, Mapping
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

CONCURRENT_JOBS = 6


class Results:
    """The rows of some jobs by name. A job's error is raised only in the tests that ask for it."""

    def __init__(self, jobs: Mapping[Hashable, Callable[[], DataFrame]]) -> None:
        with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
            self._futures = {
                name: pool.submit(lambda job=job: job().toArrow())
                for name, job in jobs.items()
            }

    def table(self, name: Hashable) -> pa.Table:
        return self._futures[name].result()

    def __getitem__(self, name: Hashable) -> pd.DataFrame:
        return self.table(name).to_pandas()
