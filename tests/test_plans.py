"""Physical plans: filters reach the scans, no Cartesian products, skewed cards are salted."""

import os

import pytest

from basketledger.plans import credit_jobs, retail_jobs


def plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_statement_filter_reaches_scans(spark, folder):
    ledger = credit_jobs.payment_ledger(spark, folder, contract=(1, 5))
    text = plan(ledger)
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert len(pushed) == 2
    assert all("EqualTo(merchant_id,1)" in x and "EqualTo(contract_number,5)" in x for x in pushed)


@pytest.mark.parametrize("name", ["debt_report", "debt_report_corrected", "contract_exposure", "payment_ledger",
                                  "segment_summary", "brand_pairs_unordered", "daily_transactions", "price_tests",
                                  "line_describe_numeric", "market_rules"])
def test_no_cartesian_product(spark, folder, name):
    job = getattr(credit_jobs, name, None) or getattr(retail_jobs, name)
    text = plan(job(spark, folder))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_scan_reads_only_needed_columns(spark, folder):
    text = plan(retail_jobs.word_frequencies(spark, folder))
    assert "ReadSchema: struct<prod_name:string>" in text


def test_enrichment_salts_hot_cards(spark, folder):
    text = plan(retail_jobs.enriched(spark, folder))
    assert "xxhash64" in text


def test_brand_aliases_parse_each_name_once(spark, folder):
    assert "prod_name" not in plan(retail_jobs.brand_alias_proposals(spark, folder))


def test_brand_aliases_of_odd_names(spark, scratch):
    # Made-up names: missing, blank, a salsa, one word in two spellings and a line that comes twice.
    names = [None, "  ", "GrnWves 90g", "GRNWVES 90g", "GrainWaves 90g", "GrainWaves 90g", "Gr Salsa 90g", "Red 90g"]
    lines = spark.createDataFrame([(1, n) for n in names], "line_seq long, prod_name string")
    lines.write.parquet(os.path.join(scratch, "basket_lines.parquet"))
    assert [tuple(r) for r in retail_jobs.brand_alias_proposals(spark, scratch).collect()] == [("grnwves", "grainwaves", 2, 2)]
