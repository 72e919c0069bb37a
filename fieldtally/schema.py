"""Schemas of the entry history, the device feed and the raw export lines."""

from pyspark.sql import types as T

# The eleven columns of a sales entry, in the field app's export order.
ENTRY_COLUMNS = [
    "ENTRY_ID",
    "SALES_REP_ID",
    "SALES_REP",
    "CUSTOMER_ID",
    "CUSTOMER_CODE",
    "CUSTOMER_NAME",
    "SKU_NAME",
    "UNIT_SOLD",
    "TOTAL_VALUE_SOLD",
    "CHECKIN_TIME",
    "CHECKOUT_TIME",
]

ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("ENTRY_ID", T.LongType()),
        T.StructField("SALES_REP_ID", T.DoubleType()),
        T.StructField("SALES_REP", T.StringType()),
        T.StructField("CUSTOMER_ID", T.LongType()),
        T.StructField("CUSTOMER_CODE", T.StringType()),
        T.StructField("CUSTOMER_NAME", T.StringType()),
        T.StructField("SKU_NAME", T.StringType()),
        T.StructField("UNIT_SOLD", T.DoubleType()),
        T.StructField("TOTAL_VALUE_SOLD", T.DoubleType()),
        T.StructField("CHECKIN_TIME", T.StringType()),
        T.StructField("CHECKOUT_TIME", T.StringType()),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
    + ENTRY_SCHEMA.fields
)

EXPORT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("file_modified", T.TimestampNTZType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

VISIT_SCHEMA = T.StructType(
    [
        T.StructField("VISIT_ID", T.LongType()),
        T.StructField("SALES_REP_ID", T.DoubleType()),
        T.StructField("CUSTOMER_ID", T.LongType()),
        T.StructField("UNIT_SOLD", T.DoubleType()),
        T.StructField("TOTAL_VALUE_SOLD", T.DoubleType()),
        T.StructField("CHECKIN_TIME", T.StringType()),
        T.StructField("CHECKOUT_TIME", T.StringType()),
    ]
)
