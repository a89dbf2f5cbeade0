"""Input table schemas and schema validation."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
STRING = StringType()
DATE = DateType()
MOMENT = TimestampNTZType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


BID_LOG_SCHEMA = make_schema(
    aguserid=STRING,
    site=STRING,
    time=STRING,
    ip=STRING,
    browser=STRING,
    ua=STRING,
    app=BOOLEAN,
    tenant=STRING,
    log_day=DATE,
    log_hour=INT,
)
IDMAP_LINES_SCHEMA = make_schema(line=STRING, log_day=DATE)
MATCH_LINES_SCHEMA = make_schema(line=STRING, cid=STRING, log_day=DATE, log_hour=INT)
TAG_LINES_SCHEMA = make_schema(line=STRING, cid=STRING, run_day=DATE)
TRAINING_TABLE_SCHEMA = make_schema(
    agsid=STRING,
    hourcount=LONG,
    sitenum=DOUBLE,
    bidnum=DOUBLE,
    bidhourrate=INT,
    sitehourrate=INT,
    label=INT,
)
TRAINING_ROWS_SCHEMA = StructType(
    [*TRAINING_TABLE_SCHEMA, *make_schema(cid=STRING, run_day=DATE)]
)
DEVICE_TAGS_SCHEMA = make_schema(uid=STRING, tag=STRING)
CAMPAIGNS_SCHEMA = make_schema(cid=STRING, audience_size=LONG)
UA_RULES_SCHEMA = make_schema(rule_no=LONG, kind=STRING, token=STRING, family=STRING)


class SchemaMismatchError(ValueError):
    """Raised when an input's columns or types differ from the expected schema."""


def check_schema(actual: StructType, expected: StructType, source: str) -> None:
    """Raise ``SchemaMismatchError`` unless both schemas have the same column names and types, in any order."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    differences = [
        f"{name} is {actual_types.get(name, 'absent')}, expected {expected_types.get(name, 'absent')}"
        for name in expected_types | actual_types
        if actual_types.get(name) != expected_types.get(name)
    ]
    if differences:
        raise SchemaMismatchError(f"{source}: {'; '.join(differences)}")
