"""Declared schemas of the two feeds. Reads always apply these instead of inferring types."""

from __future__ import annotations

from pyspark.sql import types as T

CONTRACT_KEY = ["merchant_id", "contract_number"]

CREDIT_CONTRACTS = T.StructType(
    [
        T.StructField("contract_number", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("phone_id", T.LongType()),
        T.StructField("color_id", T.ShortType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("date_purch", T.DateType()),
        T.StructField("qu_inst", T.IntegerType()),
        T.StructField("inst", T.IntegerType()),
    ]
)

# Columns a contract row may not lack; price, date_purch and inst may be missing.
CONTRACT_REQUIRED = ["contract_number", "client_id", "phone_id", "color_id", "merchant_id", "qu_inst"]

CREDIT_PAYMENTS = T.StructType(
    [
        T.StructField("merchant_id", T.LongType()),
        T.StructField("contract_number", T.LongType()),
        T.StructField("date_payment", T.DateType()),
        T.StructField("payment", T.IntegerType()),
    ]
)

CONTRACT_BUYERS = T.StructType(
    [T.StructField("client_id", T.LongType()), T.StructField("client_name", T.StringType())]
)
MERCHANTS = T.StructType(
    [T.StructField("merchant_id", T.LongType()), T.StructField("merchant_name", T.StringType())]
)
HANDSETS = T.StructType(
    [
        T.StructField("phone_id", T.LongType()),
        T.StructField("brand_id", T.LongType()),
        T.StructField("phone_name", T.StringType()),
    ]
)
HANDSET_BRANDS = T.StructType(
    [T.StructField("brand_id", T.LongType()), T.StructField("brand_name", T.StringType())]
)
HANDSET_COLOURS = T.StructType(
    [T.StructField("color_id", T.ShortType()), T.StructField("color_name", T.StringType())]
)

BASKET_LINES = T.StructType(
    [
        T.StructField("line_seq", T.LongType()),
        T.StructField("date_serial", T.IntegerType()),
        T.StructField("store_nbr", T.IntegerType()),
        T.StructField("card", T.LongType()),
        T.StructField("txn", T.LongType()),
        T.StructField("prod_nbr", T.IntegerType()),
        T.StructField("prod_name", T.StringType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("tot_sales", T.DecimalType(12, 2)),
    ]
)

LOYALTY_SEGMENTS = T.StructType(
    [
        T.StructField("card", T.LongType()),
        T.StructField("lifestage", T.StringType()),
        T.StructField("tier", T.StringType()),
    ]
)

# Enriched till lines, as exported for the segment analyses.
ENRICHED_LINES = T.StructType(
    [
        T.StructField("line_seq", T.LongType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("card", T.LongType()),
        T.StructField("txn", T.LongType()),
        T.StructField("prod_name", T.StringType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("tot_sales", T.DecimalType(12, 2)),
        T.StructField("lifestage", T.StringType()),
        T.StructField("tier", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("pack_size", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
    ]
)

TABLES = {
    "credit_contracts": CREDIT_CONTRACTS,
    "credit_payments": CREDIT_PAYMENTS,
    "contract_buyers": CONTRACT_BUYERS,
    "merchants": MERCHANTS,
    "handsets": HANDSETS,
    "handset_brands": HANDSET_BRANDS,
    "handset_colours": HANDSET_COLOURS,
    "basket_lines": BASKET_LINES,
    "loyalty_segments": LOYALTY_SEGMENTS,
}
