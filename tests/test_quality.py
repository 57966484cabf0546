import os

import numpy as np
import pandas as pd

from citylens.plans.quality import describe_numeric, describe_numeric_approx


def test_approximate_quartiles_within_rank_tolerance(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    exact = {(r["table_name"], r["column_name"]): r for r in describe_numeric(spark, base).collect()}
    approx = {(r["table_name"], r["column_name"]): r for r in describe_numeric_approx(spark, base).collect()}
    assert exact.keys() == approx.keys()
    for (table, col), a in approx.items():
        e = exact[(table, col)]
        assert (a["count"], a["min"], a["max"]) == (e["count"], e["min"], e["max"])
        values = pd.read_parquet(os.path.join(base, f"{table}.parquet"), columns=[col])[col].astype(float).to_numpy()
        values = np.sort(values[np.isfinite(values)])
        n = len(values)
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            if n == 0:
                assert a[name] is None
                continue
            lo = np.searchsorted(values, a[name], side="left")
            hi = np.searchsorted(values, a[name], side="right")
            target = q * (n - 1)
            assert lo - 0.01 * n <= target <= hi - 1 + 0.01 * n
