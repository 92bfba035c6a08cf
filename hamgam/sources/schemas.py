"""Explicit table schemas. Nothing is inferred, so schema drift fails at read time rather than in the CRM."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from hamgam.tables import SOURCE_TABLES, names

STRING = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
# Timestamps are stored without a time zone and interpreted as UTC.
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(38, 2)


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_versioned_schema(**columns: DataType) -> StructType:
    return build_schema(
        idd=LONG,
        **columns,
        is_change=BOOLEAN,
        fetch_status=STRING,
        fetch_message=STRING
    )


SCHEMAS = {
    "memberships": _build_versioned_schema(
        person_vid=STRING,
        member_vid=STRING,
        target_id=LONG,
        creator_id=LONG,
        modifier_id=LONG,
        membership_code=LONG,
        account_code=LONG,
        first_name=STRING,
        last_name=STRING,
        national_code=STRING,
        address=STRING,
        landline=STRING,
        mobile=STRING,
        debtor_amount=LONG,
        description=STRING,
        gender=INT,
        job_post=STRING,
        birthday=STRING,
        membership_date=STRING,
        recognition_method=STRING,
        wallet=INT,
    ),
    "services": _build_versioned_schema(
        service_vid=STRING,
        target_id=LONG,
        product_type=INT,
        product_code=LONG,
        title=STRING,
        unit_ref=INT,
        service_group=STRING,
        price=LONG,
    ),
    "invoice_headers": _build_versioned_schema(
        invoice_vid=STRING,
        target_id=LONG,
        title=STRING,
        organization_vid=STRING,
        creator_vid=STRING,
        person_ref=STRING,
        tax_percent=MONEY,
        issue_date=DATE,
        sell_date=DATE,
        addition_deduction=MONEY,
        is_delete=BOOLEAN,
    ),
    "invoice_items": _build_versioned_schema(
        invoice_vid=STRING,
        item_vid=STRING,
        target_id=LONG,
        title=STRING,
        product_vid=STRING,
        quantity=LONG,
        unit_price=LONG,
        discount=MONEY,
        unit_ref=INT,
        product_type=INT,
        line_index=LONG,
        is_delete=BOOLEAN,
    ),
    "service_invoices": _build_versioned_schema(
        invoice_vid=STRING,
        target_id=LONG,
        title=STRING,
        organization_vid=STRING,
        creator_vid=STRING,
        person_ref=STRING,
        tax_percent=MONEY,
        issue_date=TIMESTAMP,
        sell_date=TIMESTAMP,
        sell_type=INT,
        service_title=STRING,
        product_vid=STRING,
        quantity=LONG,
        unit_price=MONEY,
        discount=MONEY,
        unit_ref=INT,
        product_type=INT,
        line_index=INT,
        is_delete=BOOLEAN,
    ),
    "receipts": _build_versioned_schema(
        receipt_vid=STRING,
        target_id=LONG,
        receipt_date=DATE,
        person_ref=STRING,
        full_name=STRING,
        title=STRING,
        amount=LONG,
        pay_method=STRING,
        receive_type=STRING,
        bank_name=STRING,
        cheque_number=STRING,
        cheque_date=DATE,
        bank_account=STRING,
        creator_id=LONG,
        modifier_id=LONG,
        is_delete=BOOLEAN,
    ),
    "id_mappings": build_schema(
        mapping_id=LONG,
        map_type=STRING,
        source_id=STRING,
        source_name=STRING,
        target_value=STRING,
    ),
    "deal_triggers": build_schema(
        product_id=LONG,
        product_title=STRING,
        product_category=STRING,
        added_on=TIMESTAMP,
        funnel_id=LONG,
        funnel_level_id=LONG,
    ),
    "deal_links": build_schema(
        link_id=LONG,
        invoice_vid=STRING,
        item_key=STRING,
        deal_id=LONG,
        created_on=TIMESTAMP,
    ),
    "api_responses": build_schema(
        response_id=LONG,
        answered_at=TIMESTAMP,
        source_table=STRING,
        record_key=STRING,
        call_type=STRING,
        status_code=INT,
        body=STRING,
        net_error=STRING,
        elapsed_ms=INT,
    ),
    "sync_log": build_schema(
        log_id=LONG,
        job_id=STRING,
        logged_at=TIMESTAMP,
        run_status=STRING,
        message=STRING,
        duration_s=DoubleType(),
        details=STRING,
    ),
    "sync_log_details": build_schema(log_id=LONG, details=STRING),
    "operator_requests": build_schema(
        request_id=LONG,
        requested_at=TIMESTAMP,
        request_type=STRING,
        subject=STRING,
        record_key=STRING,
        body=STRING,
    ),
    "lookup_responses": build_schema(
        lookup_id=LONG,
        answered_at=TIMESTAMP,
        lookup_type=STRING,
        organization_id=LONG,
        status_code=INT,
        body=STRING,
        net_error=STRING,
    ),
}
# Rows from a subsequent read of the source database. Each row's values are in the struct column named by `source_table`.
SCHEMAS["next_rows"] = build_schema(
    read_id=LONG,
    source_table=STRING,
    idd=LONG,
    **{name: SCHEMAS[name][1:] for name in names(SOURCE_TABLES)}
)
# Responses from a delivery tool that records which row version each request was made for.
SCHEMAS["next_responses"] = StructType(
    [*SCHEMAS["api_responses"], StructField("version_idd", LONG)]
)


def get_id_column(table: str) -> str:
    """Return the name of the table's primary key, which is always the first column."""
    return SCHEMAS[table].names[0]
