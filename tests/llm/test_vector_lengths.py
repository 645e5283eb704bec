"""Tables that hold vectors of several lengths."""

import numpy as np
from pyspark.sql import functions as F

from lapsekit.llm.neighbours import nearest_vectors


def test_vectors_of_each_length_have_their_own_neighbours(spark):
    rng = np.random.default_rng(8)
    rows = [(i, rng.standard_normal(8 if i % 2 else 12).tolist()) for i in range(200)] + [(200, [1.0] * 13)]
    got = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") < 10, rows_per_part=60).toPandas()
    for q in range(10):
        unit = {i: np.array(v) / np.linalg.norm(v) for i, v in rows if len(v) == len(rows[q][1]) and i != q}
        want = sorted(unit, key=lambda i: -(unit[i] @ np.array(rows[q][1])))[:5]
        assert got[got["query_id"] == q].sort_values("rank")["vec_id"].tolist() == want
