from pyspark.sql.functions import col

from quaymart.llm.steps import split_by_bloom_filter
from tests.comparison import assert_same_rows


def test_bloom_filter_split_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("int(nullif(id, 1)) AS cell", "id AS bits")
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, df["cell"], spark.range(0, 20_000, 10)
    )
    assert (
        unmatched_df.filter(col("cell") % 10 == 0).isEmpty()
        and candidates_df.count() < 2_300
    )
    assert_same_rows(candidates_df.union(unmatched_df), df)
