"""Jobs over tables without rows."""

from __future__ import annotations

import os

import pytest

from millrace.plans import ratings


@pytest.mark.parametrize("job", [ratings.load_film_ratings])
def test_no_rows_in_no_rows_out(spark, odd, tmp_path, job):
    for name in ("members", "occupations", "films", "film_ratings", "vector_lines"):
        spark.read.parquet(os.path.join(odd, f"{name}.parquet")).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = job(spark, str(tmp_path))
    assert found.count() == 0 and found.columns == job(spark, odd).columns
