"""Record shapes of the raw feeds and of the keyed tables."""

from pyspark.sql import types as T

# A topic message, as a Kafka source or a landed topic table delivers it.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# One physical line of a landed CSV file.
FILE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Arrival order of a message: the greatest tuple is the current version.
MESSAGE_ORDER = ["published_at", "topic", "partition", "offset"]

CHARGE_TEXT_COLUMNS = [
    "_id",
    "drg_code",
    "drg_definition",
    "provider_id",
    "provider_name",
    "provider_address",
    "provider_city",
    "provider_state",
    "provider_zip",
    "provider_region",
]
CHARGE_MEASURES = [
    "total_discharges",
    "avg_covered_charges",
    "avg_total_payments",
    "avg_medicare_payments",
]
CHARGE_COLUMNS = CHARGE_TEXT_COLUMNS + CHARGE_MEASURES

CHARGES_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in CHARGE_TEXT_COLUMNS]
    + [T.StructField(c, T.DoubleType()) for c in CHARGE_MEASURES]
)

# The batch shape of landed charge files: DRG text unsplit, region named
# hospital_description, key built from provider, region and DRG text.
CHARGE_BATCH_TEXT_COLUMNS = [
    "_id",
    "drg_definition",
    "provider_id",
    "provider_name",
    "provider_address",
    "provider_city",
    "provider_state",
    "provider_zip",
    "hospital_description",
]
CHARGE_BATCH_COLUMNS = CHARGE_BATCH_TEXT_COLUMNS + CHARGE_MEASURES
CHARGES_BATCH_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in CHARGE_BATCH_TEXT_COLUMNS]
    + [T.StructField(c, T.DoubleType()) for c in CHARGE_MEASURES]
)

# Header of a landed charge file, in field order, and the stored name of
# each field once the padding spaces are stripped.
CHARGE_FILE_HEADER = [
    ("DRG Definition", "drg_definition"),
    ("Provider Id", "provider_id"),
    ("Provider Name", "provider_name"),
    ("Provider Street Address", "provider_address"),
    ("Provider City", "provider_city"),
    ("Provider State", "provider_state"),
    ("Provider Zip Code", "provider_zip"),
    ("Hospital Referral Region Description", "hospital_description"),
    ("Total Discharges", "total_discharges"),
    ("Average Covered Charges", "avg_covered_charges"),
    ("Average Total Payments", "avg_total_payments"),
    ("Average Medicare Payments", "avg_medicare_payments"),
]

PAYMENT_COLUMNS = [
    "_id",
    "physician_id",
    "date_payment",
    "payer",
    "amount",
    "physician_specialty",
    "nature_of_payment",
]
PAYMENTS_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("physician_id", T.StringType()),
        T.StructField("date_payment", T.StringType()),
        T.StructField("payer", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("physician_specialty", T.StringType()),
        T.StructField("nature_of_payment", T.StringType()),
    ]
)

# Zero-based positions of the stored fields in a 49-field payment line.
PAYMENT_FIELD_POSITIONS = {
    "physician_id": 5,
    "physician_specialty": 19,
    "payer": 27,
    "amount": 30,
    "date_payment": 31,
    "nature_of_payment": 34,
    "record_id": 45,
    "payer_id": 26,
    "recipient_state": 13,
}
PAYMENT_FIELD_COUNT = 49
PAYMENT_HEADER_FIRST_FIELD = "Change_Type"

CHARGE_FIELD_COUNT = 12

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

# What a streamed table logs of its micro-batches; run and batch are folders.
LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("block", T.LongType()),
        T.StructField("first_offset", T.LongType()),
        T.StructField("last_offset", T.LongType()),
        T.StructField("seen", T.BinaryType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("run", T.StringType()),
        T.StructField("batch", T.LongType()),
    ]
)
