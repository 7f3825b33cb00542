"""Fixed schemas and column lists shared by every layer."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

def with_fields(schema: StructType, *fields: tuple[str, str]) -> StructType:
    """A new schema: ``schema`` followed by ``(name, type)`` fields (the original is left as it is)."""
    out = StructType(list(schema.fields))
    for name, dtype in fields:
        out = out.add(name, dtype)
    return out


# The posting record as it is parsed from a message and stored in Silver.
POSTING_SCHEMA = StructType([
    StructField("id", StringType()),
    StructField("title", StringType()),
    StructField("location", StringType()),
    StructField("published", StringType()),
    StructField("description", StringType()),
    StructField("application_url", StringType()),
    StructField("has_remote", BooleanType()),
    StructField("salary_min", DoubleType()),
    StructField("salary_max", DoubleType()),
    StructField("salary_currency", StringType()),
    StructField("company", StructType([StructField("name", StringType())])),
])
SILVER_COLUMNS = [f.name for f in POSTING_SCHEMA.fields]

# Columns of a message-log source (the layout of a Kafka topic read).
MESSAGE_LOG_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
])
MESSAGE_ID = ["topic", "partition", "offset"]
# Arrival order of messages: producer time, then partition, then offset.
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]

# Serving table (Gold): one row per posting id.
GOLD_VALUE_COLUMNS = [
    "job_title", "location_name", "published", "job_description", "application_url",
    "company_name", "salary_min", "salary_max", "salary_currency",
]
GOLD_COLUMNS = ["id"] + GOLD_VALUE_COLUMNS + ["updated_at"]
GOLD_SCHEMA = StructType([
    StructField("id", StringType(), False),
    StructField("job_title", StringType(), False),
    StructField("location_name", StringType()),
    StructField("published", TimestampType()),
    StructField("job_description", StringType()),
    StructField("application_url", StringType()),
    StructField("company_name", StringType()),
    StructField("salary_min", DoubleType()),
    StructField("salary_max", DoubleType()),
    StructField("salary_currency", StringType()),
    StructField("updated_at", TimestampType(), False),
])

# Fixed error text carried by every dead letter.
DEAD_LETTER_ERROR = "Unable to parse job payload or missing job id"

# Skill-topic event as parsed; the producer's own timestamp is dropped.
SKILL_EVENT_SCHEMA = StructType([
    StructField("job_id", StringType()),
    StructField("title", StringType()),
    StructField("skills", ArrayType(StringType())),
])

# Record of the older poller's dump files.
LEGACY_RECORD_SCHEMA = StructType([
    StructField("id", StringType()),
    StructField("title", StringType()),
    StructField("created", StringType()),
    StructField("description", StringType()),
    StructField("company", StructType([StructField("display_name", StringType())])),
    StructField("location", StructType([
        StructField("display_name", StringType()),
        StructField("area", ArrayType(StringType())),
    ])),
    StructField("contract_type", StringType()),
    StructField("salary_min", DoubleType()),
])

# The fields of such a record that a posting has, too.
LEGACY_POSTING_SCHEMA = StructType([
    *(StructField(name, StringType()) for name in ("id", "title", "created", "description", "redirect_url")),
    StructField("salary_min", DoubleType()),
    StructField("salary_max", DoubleType()),
    StructField("company", StructType([StructField("display_name", StringType())])),
    StructField("location", StructType([StructField("display_name", StringType())])),
])
