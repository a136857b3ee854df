"""Results must not depend on the number of shuffle partitions or on input order."""

from __future__ import annotations

import pytest

from compare import rows_of_spark
from clickflow.plans import ads, clickstream, layout, products
from clickflow.sources.tables import read_table

JOBS = [clickstream.run_hot_categories, clickstream.run_top_sessions_per_category,
        clickstream.run_page_conversion, products.run_area_top_products_remark,
        ads.run_ad_user_daily_counts, layout.run_slice_max_salary]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__[4:] for j in JOBS])
def test_same_result_for_any_partition_count(spark, data_root, job):
    data_dir = f"{data_root}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(rows_of_spark(job(spark, data_dir)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_page_conversion_ignores_input_order(spark, data_root):
    acts = read_table(spark, f"{data_root}/odd", "user_actions")
    shuffled = acts.orderBy("city_id", "page_id").repartition(5)
    assert rows_of_spark(clickstream.page_conversion(acts)) == rows_of_spark(clickstream.page_conversion(shuffled))
