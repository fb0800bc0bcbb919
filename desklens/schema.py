"""Help desk data model: table schemas and canonical label values."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Allowed label values for a valid ticket.
CATEGORIES = (
    "Login Issues",
    "Performance",
    "Billing",
    "Security",
    "API Integration",
    "Database",
    "Networking",
    "Storage",
)
PRIORITIES = ("Low", "Medium", "High", "Critical")
STATUSES = ("New", "In Progress", "Resolved", "Closed", "Escalated")

FINISHED_STATUSES = ("Resolved", "Closed")
OPEN_STATUSES = ("New", "In Progress", "Escalated")
MIN_SCORE, MAX_SCORE = 1, 5


def columns(**types: DataType) -> list[StructField]:
    """Build nullable fields from column names and types."""
    return [StructField(name, data_type) for name, data_type in types.items()]


def required_fields(**types: DataType) -> list[StructField]:
    """Build non-nullable fields from column names and types."""
    return [
        StructField(name, data_type, nullable=False)
        for name, data_type in types.items()
    ]


TICKET = StructType(
    required_fields(ticket_id=StringType())
    + columns(
        customer_id=StringType(),
        issue_category=StringType(),
        priority=StringType(),
        status=StringType(),
        creation_date=TimestampType(),
        resolution_date=TimestampType(),
        satisfaction_score=IntegerType(),
        description=StringType(),
    )
)

ENRICHED_TICKET = StructType(
    TICKET.fields
    + columns(
        resolution_time_hours=DoubleType(),
        creation_hour=IntegerType(),
        creation_day=IntegerType(),
        sla_status=StringType(),
    )
)

CUSTOMER_METRICS = StructType(
    columns(
        customer_id=StringType(),
        total_tickets=LongType(),
        avg_satisfaction=DoubleType(),
        sla_breaches=LongType(),
    )
)

PROCESSED_TICKET = StructType(
    [TICKET["customer_id"]]
    + [
        field
        for field in [*ENRICHED_TICKET, *CUSTOMER_METRICS]
        if field.name != "customer_id"
    ]
)

DAILY_METRICS = StructType(
    columns(
        date=StringType(),
        total_tickets=LongType(),
        avg_resolution_time=DoubleType(),
        avg_satisfaction=DoubleType(),
        sla_breaches=LongType(),
    )
)

TICKET_UPDATE = StructType(
    required_fields(
        update_id=LongType(),
        change_type=StringType(),
        updated_at=TimestampType(),
        received_at=TimestampType(),
    )
    + TICKET.fields
)

INBOX_MESSAGE = StructType(
    required_fields(message_id=LongType(), received_at=TimestampType())
    + columns(payload=StringType())
)

TICKET_LINK = StructType(
    required_fields(
        link_id=LongType(), ticket_id=StringType(), linked_ticket_id=StringType()
    )
    + columns(link_type=StringType())
    + required_fields(linked_at=TimestampType())
)

CUSTOMER_ACCOUNT = StructType(
    required_fields(customer_id=StringType())
    + columns(
        account_name=StringType(),
        support_plan=StringType(),
        time_zone=StringType(),
        parent_customer_id=StringType(),
    )
)

SLA_POLICY = StructType(
    required_fields(
        policy_id=LongType(),
        support_plan=StringType(),
        priority=StringType(),
        limit_hours=IntegerType(),
        valid_from=TimestampType(),
    )
)

PRIORITY_SELECTION = StructType(
    required_fields(selection_id=LongType())
    + columns(priorities=ArrayType(StringType()))
)
