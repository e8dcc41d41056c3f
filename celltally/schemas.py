"""Schemas for records, messages, lookup tables and published summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampType()
DATE = DateType()
BINARY = BinaryType()
BOOLEAN = BooleanType()


def build_schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `parts`, followed by `columns` as nullable fields."""
    fields = [field for part in parts for field in part]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


# A call detail record, with field names matching the JSON keys that towers send.
RECORD_SCHEMA = build_schema(
    towerId=TEXT,
    eventDate=TIME,
    imei=TEXT,
    fromNumber=TEXT,
    toNumber=TEXT,
    billingType=TEXT,
    duration=INT,
    bytes=INT,
    protocol=INT,
    port=INT,
    uri=TEXT,
    cost=DOUBLE,
)
STORED_RECORD_SCHEMA = build_schema(
    **{field.name.lower(): field.dataType for field in RECORD_SCHEMA}
)

# A record's message envelope, as delivered by the broker and as stored in the archive.
MESSAGE_SCHEMA = build_schema(
    sequencenumber=LONG,
    partitionid=TEXT,
    enqueuedtime=TIME,
    partitionkey=TEXT,
    body=BINARY,
)
ARCHIVED_MESSAGE_SCHEMA = build_schema(
    sequencenumber=LONG, enqueuedtimeutc=TEXT, body=BINARY
)

TOWERS_SCHEMA = build_schema(
    towerId=TEXT, Name=TEXT, Address=TEXT, City=TEXT, Longitude=DOUBLE, Latitude=DOUBLE
)
SUBSCRIBERS_SCHEMA = build_schema(
    subscribernumber=TEXT, subscribername=TEXT, dataplan=TEXT
)
WEBSITES_SCHEMA = build_schema(uri=TEXT, sitename=TEXT, category=TEXT)
OFFERS_SCHEMA = build_schema(uri=TEXT, offer=TEXT, costpermb=DOUBLE)

SUBSCRIBER_CHANGES_SCHEMA = build_schema(
    changeid=LONG,
    subscribernumber=TEXT,
    changedat=TIME,
    changetype=TEXT,
    subscribername=TEXT,
    dataplan=TEXT,
)
FRAUD_CASES_SCHEMA = build_schema(
    caseid=LONG, subscribernumber=TEXT, openedat=TIME, fraud=BOOLEAN
)

# The fields that the dashboard expects, in order.
DASHBOARD_ROW_SCHEMA = build_schema(
    towerId=TEXT,
    eventDate=TEXT,
    towername=TEXT,
    toweraddress=TEXT,
    towercity=TEXT,
    towerlongitude=TEXT,
    towerlatitude=TEXT,
    imei=TEXT,
    fromNumber=TEXT,
    toNumber=TEXT,
    billingType=TEXT,
    duration=INT,
    bytes=INT,
    protocol=INT,
    port=INT,
    uri=TEXT,
    cost=DOUBLE,
)

# The fields of a ten-minute summary in the document store.
CALL_DOCUMENT_SCHEMA = build_schema(
    windowstart=TEXT,
    windowend=TEXT,
    billingtype=TEXT,
    subscriberid=TEXT,
    callednumber=TEXT,
    callduration=LONG,
    smscount=LONG,
    uri=TEXT,
    mb=DOUBLE,
    costpermb=DOUBLE,
    uricost=DOUBLE,
    dataoffer=TEXT,
)

# The columns of the billing summary that the warehouse loads.
HOUR_PARTITION_SCHEMA = build_schema(Year=INT, Month=INT, Day=INT, Hour=INT)
BILLING_SUMMARY_SCHEMA = build_schema(
    EventDate=TIME,
    BillingType=TEXT,
    SubscriberNumber=TEXT,
    CalledNumber=TEXT,
    CallDuration=LONG,
    SMSCount=LONG,
    URI=TEXT,
    MB=DOUBLE,
    CostPerMB=DOUBLE,
    URICost=DOUBLE,
    Dataplan=TEXT,
    DataOffer=TEXT,
)
HOURLY_SUMMARY_SCHEMA = build_schema(HOUR_PARTITION_SCHEMA, BILLING_SUMMARY_SCHEMA)
