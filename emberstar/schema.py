"""The incident model: column roles and the declared warehouse schemas.

Operators take column names as arguments; this module is the one place that
says which names the incident load uses.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "string": StringType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
    "boolean": BooleanType(),
}

# Attribute columns of the two dimensions, in hash order.
BATTALION_ATTRS = ["battalion", "station_area"]
DISTRICT_ATTRS = ["neighborhood_district", "city", "zipcode"]
DIMENSION_ATTRS = BATTALION_ATTRS + DISTRICT_ATTRS

# Columns that describe the landed file rather than the incident.
FILE_COLS = ["source_file", "extract_day"]

PARTITION_COLS = ["year", "month", "day"]

BUSINESS_KEY = "id"
BATTALION_KEY = "id_battalion"
DISTRICT_KEY = "id_district"
DATE_COLUMN = "incident_date"

# Payload of one incident row as delivered, between the key and the load columns.
PAYLOAD_DDL = """
incident_number bigint, exposure_number int, address string, incident_date timestamp_ntz,
call_number bigint, alarm_dttm timestamp_ntz, arrival_dttm timestamp_ntz,
close_dttm timestamp_ntz, box string, suppression_units int, suppression_personnel int,
ems_units int, ems_personnel int, other_units int, other_personnel int,
first_unit_on_scene string, estimated_property_loss int, estimated_contents_loss double,
fire_fatalities int, fire_injuries int, civilian_fatalities int, civilian_injuries int,
number_of_alarms int, primary_situation string, mutual_aid string,
action_taken_primary string, property_use string, detectors_present string,
supervisor_district int, point string
"""

LOAD_DDL = "date_load timestamp_ntz, year int, month int, day int"

# The raw extract as landed (also the declared schema when reading CSV files:
# codes such as station 01, box 0042 and zip codes stay text).
EXTRACT_DDL = """
source_file string, extract_day date, id bigint, incident_number bigint, exposure_number int,
address string, incident_date string, call_number bigint, alarm_dttm timestamp_ntz,
arrival_dttm timestamp_ntz, close_dttm timestamp_ntz, box string, suppression_units int,
suppression_personnel int, ems_units int, ems_personnel int, other_units int,
other_personnel int, first_unit_on_scene string, estimated_property_loss int,
estimated_contents_loss double, fire_fatalities int, fire_injuries int,
civilian_fatalities int, civilian_injuries int, number_of_alarms int,
primary_situation string, mutual_aid string, action_taken_primary string,
property_use string, detectors_present string, supervisor_district int, battalion string,
station_area string, neighborhood_district string, city string, zipcode string, point string
"""

STAGED_DDL = f"id bigint, id_district string, id_battalion string, {PAYLOAD_DDL}, {LOAD_DDL}"
FACT_DDL = (
    f"id bigint, sk_district bigint, sk_battalion bigint, sk_date bigint, {PAYLOAD_DDL}, {LOAD_DDL}"
)

BATTALION_STAGED_DDL = "id_battalion string, battalion string, station_area string"
DISTRICT_STAGED_DDL = (
    "id_district string, neighborhood_district string, city string, zipcode string"
)
DIM_BATTALION_DDL = f"sk_battalion bigint, {BATTALION_STAGED_DDL}"
DIM_DISTRICT_DDL = f"sk_district bigint, {DISTRICT_STAGED_DDL}"
DIM_DATE_DDL = (
    "sk_date bigint, date timestamp_ntz, year int, month int, quarter int, "
    "d_o_w string, d_o_m string, d_o_y string"
)


def struct(ddl: str) -> StructType:
    """Turn a flat ``name type, ...`` column list into a nullable ``StructType``."""
    fields = []
    for item in ddl.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


EXTRACT_SCHEMA = struct(EXTRACT_DDL)
STAGED_SCHEMA = struct(STAGED_DDL)
FACT_SCHEMA = struct(FACT_DDL)
BATTALION_STAGED_SCHEMA = struct(BATTALION_STAGED_DDL)
DISTRICT_STAGED_SCHEMA = struct(DISTRICT_STAGED_DDL)
DIM_BATTALION_SCHEMA = struct(DIM_BATTALION_DDL)
DIM_DISTRICT_SCHEMA = struct(DIM_DISTRICT_DDL)
DIM_DATE_SCHEMA = struct(DIM_DATE_DDL)

PAYLOAD_COLS = struct(PAYLOAD_DDL).fieldNames()
