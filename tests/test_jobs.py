"""The whole retail study lands the same results as the single-report jobs."""

import os

from basketledger.plans import retail_jobs


def test_study_counts_match_single_jobs(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    counts = {r.result: r.rows for r in retail_jobs.retail_analysis_job(spark, folder, scratch).collect()}
    assert counts["basket_lines"] == spark.read.parquet(f"{folder}/basket_lines.parquet").count()
    for name in ("daily_transactions", "pack_size_histogram", "brand_pairs", "brand_pairs_unordered",
                 "segment_summary", "basket_breadth", "market_rules", "price_tests"):
        assert counts[name] == getattr(retail_jobs, name)(spark, folder).count(), name
    for name in counts:
        assert os.path.isdir(os.path.join(scratch, name)), name
