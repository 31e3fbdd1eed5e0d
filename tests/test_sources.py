import numpy as np
import pandas as pd
import pytest

from quarry.functions.udfs import register_text_functions
from quarry.plans import samples as S
from tests.conftest import duck


def test_sql_registered_pandas_udf(spark, small):
    name = register_text_functions(spark)[0]
    spark.read.parquet(f"{small}/reviews.parquet").createOrReplaceTempView("udf_reviews")
    got = spark.sql(f"SELECT review_id, {name}(text) AS n FROM udf_reviews").toPandas()
    src = duck(small, "SELECT review_id, text FROM reviews")
    import re
    exp = [None if t is None else len({w for w in re.split(r"\s+", t.lower()) if w}) for t in src.text]
    assert [None if pd.isna(x) else int(x) for x in got.n] == exp


def test_spearman_correlations(spark, small):
    got = S.sample_correlations(spark, small, method="spearman").toPandas()
    s = duck(small, "SELECT features, target FROM samples WHERE target IS NOT NULL")
    rows = [np.append(np.asarray(f, dtype=float), t) for f, t in zip(s.features, s.target)
            if isinstance(f, (list, np.ndarray)) and len(f) == 16 and not np.isnan(np.asarray(f, dtype=float)).any()]
    X = pd.DataFrame(rows)
    r = X[0].rank().corr(X[16].rank())
    assert got[(got.a == "x0") & (got.b == "target")].r.iloc[0] == pytest.approx(r, rel=1e-9)
