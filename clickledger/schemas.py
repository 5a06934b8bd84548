"""Schema definitions for all tables."""

from __future__ import annotations

from pyspark.sql.types import (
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

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by nullable ``columns``, in order."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def like(schema: StructType) -> StructType:
    """Return the schema with all columns nullable, regardless of inferred nullability."""
    return build_schema(**{field.name: field.dataType for field in schema})


def with_string_ids(schema: StructType) -> StructType:
    """Replace BIGINT with STRING for reading text files, where IDs may appear as ``98.0``."""
    return build_schema(
        **{c.name: STRING if c.dataType == BIGINT else c.dataType for c in schema}
    )


TRACKING = build_schema(
    create_time=STRING,
    bid=DOUBLE,
    campaign_id=BIGINT,
    custom_track=STRING,
    group_id=BIGINT,
    job_id=BIGINT,
    publisher_id=BIGINT,
    ts=TIMESTAMP,
)

HOURLY_METRICS = build_schema(
    job_id=BIGINT,
    publisher_id=BIGINT,
    campaign_id=BIGINT,
    group_id=BIGINT,
    Date=DATE,
    Hour=INT,
    spend_hour=DOUBLE,
    clicks=BIGINT,
    bid_set=DOUBLE,
    conversion=BIGINT,
    qualified=BIGINT,
    unqualified=BIGINT,
)

HOURLY_FACT = build_schema(HOURLY_METRICS, sources=STRING, company_id=BIGINT)

WAREHOUSE_EVENTS = build_schema(
    id=BIGINT,
    job_id=BIGINT,
    dates=DATE,
    hours=INT,
    disqualified_application=BIGINT,
    qualified_application=BIGINT,
    conversion=BIGINT,
    company_id=BIGINT,
    group_id=BIGINT,
    campaign_id=BIGINT,
    publisher_id=BIGINT,
    bid_set=DOUBLE,
    clicks=BIGINT,
    impressions=BIGINT,
    spend_hour=DOUBLE,
    sources=STRING,
)

JOB = build_schema(id=BIGINT, campaign_id=BIGINT, group_id=BIGINT, company_id=BIGINT)

JOB_LOOKUP = build_schema(
    job_id=BIGINT, campaign_id=BIGINT, group_id=BIGINT, company_id=BIGINT
)

AUDIT = build_schema(
    id=BIGINT,
    created_by=STRING,
    created_date=TIMESTAMP,
    last_modified_by=STRING,
    last_modified_date=TIMESTAMP,
    is_active=INT,
)

JOB_GROUP = build_schema(
    AUDIT,
    name=STRING,
    budget_group=DOUBLE,
    status=INT,
    company_id=BIGINT,
    campaign_id=BIGINT,
    number_of_pacing=INT,
)

# "is_agree_conditon" here and "curency" below are spelled as in the operational database.
COMPANY = build_schema(
    AUDIT,
    name=STRING,
    is_agree_conditon=INT,
    is_agree_sign_deal=INT,
    sign_deal_user=STRING,
    billing_id=BIGINT,
    manage_type=INT,
    customer_type=INT,
    status=INT,
    publisher_id=BIGINT,
    flat_rate=DOUBLE,
    percentage_of_click=DOUBLE,
    logo=STRING,
)

MASTER_PUBLISHER = build_schema(
    AUDIT,
    publisher_name=STRING,
    email=STRING,
    access_token=STRING,
    publisher_type=INT,
    publisher_status=INT,
    publisher_frequency=INT,
    curency=INT,
    time_zone=STRING,
    cpc_increment=DOUBLE,
    bid_reading=INT,
    min_bid=DOUBLE,
    max_bid=DOUBLE,
    countries=STRING,
    data_sharing=STRING,
)

JOB_APPLICATION = build_schema(
    AUDIT,
    first_name=STRING,
    last_name=STRING,
    phone_number=STRING,
    city=STRING,
    postal_code=STRING,
    status=INT,
    cv_url=STRING,
    is_review=INT,
    is_match=INT,
    is_contacted=INT,
    is_rejected=INT,
    score=DOUBLE,
    email=STRING,
    job_id=BIGINT,
    user_id=BIGINT,
    conversation_id=BIGINT,
    country=STRING,
    is_notification_email=INT,
    is_notification_sms=INT,
    publisher_id=BIGINT,
)

CHAT_CONVERSATION = build_schema(AUDIT, name=STRING, description=STRING)

USER_CLIENT_ASSIGNEE = build_schema(AUDIT, user_id=BIGINT, company_id=BIGINT)

MAJOR_CATEGORY = build_schema(AUDIT, name=STRING, description=STRING)

MINOR_CATEGORY = build_schema(MAJOR_CATEGORY, major_id=BIGINT)

ROLE = build_schema(
    AUDIT, role_name=STRING, role_code=STRING, description=STRING, status=INT
)

USER_ROLE = build_schema(AUDIT, user_id=BIGINT, role_id=BIGINT, status=INT)

# Text files stored as one row per line; line_no starts at 1.
FILE_LINES = build_schema(file_name=STRING, line_no=BIGINT, line=STRING)

RELATIONAL_TABLES = {
    "job": JOB,
    "job_group": JOB_GROUP,
    "company": COMPANY,
    "master_publisher": MASTER_PUBLISHER,
    "job_application": JOB_APPLICATION,
    "chat_conversation": CHAT_CONVERSATION,
    "user_client_assignee": USER_CLIENT_ASSIGNEE,
    "warehouse_events": WAREHOUSE_EVENTS,
    "master_major_category": MAJOR_CATEGORY,
    "master_minor_category": MINOR_CATEGORY,
    "master_role": ROLE,
    "user_role": USER_ROLE,
}

TABLES = {
    "tracking": TRACKING,
    "staged_result_csv": FILE_LINES,
    "company_csv": FILE_LINES,
    **RELATIONAL_TABLES,
}
