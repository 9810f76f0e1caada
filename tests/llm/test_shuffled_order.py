import pytest
from pyspark.sql import functions as F

from tillroll.llm.shuffled_order import top_n_by_hash


@pytest.mark.parametrize(
    "n_rows, n", [(0, 5), (3, 5), (210, 5), (200_000, 1), (200_000, 1000)]
)
def test_top_n_by_hash_matches_full_sort_with_limit(spark, n_rows, n):
    df = spark.range(n_rows, numPartitions=7)
    hash_col = F.xxhash64("id")
    expected = df.orderBy(hash_col, "id").limit(n).collect()
    assert top_n_by_hash(df, n, hash_col, ["id"]).collect() == expected
