"""Model laws of cross-fitting, stacking and rank blending on a made-up planted signal."""

import math
import random
from fieldcast.plans.stacks import rank_blend


def test_rank_blend_laws(spark):
    df = spark.createDataFrame([(f"r{i}", i / 10.0, (i % 4) / 4.0, 0.5, 0.1 * i, 1.0 - i / 10.0) for i in range(10)],
                               "ID string, p0 double, p1 double, p2 double, p3 double, p4 double")
    out = {r["ID"]: r["blend"] for r in rank_blend(df).collect()}
    assert math.isclose(max(out.values()), 1 - 1e-6)
    assert all(1e-6 <= v <= 1 - 1e-6 for v in out.values())
