"""Column-level functions: parsing, cleaning and JSON wire formats."""

from feedyard.functions.columns import (
    age_group, blank_to_null, coordinate_pair, full_name, is_whole_number, parse_count,
    parse_timestamp, placeholder_to_null, strip_text, to_double, to_int, to_long, utc_year,
    wire_time,
)
from feedyard.functions.wire import (
    batch_envelope, batch_envelope_records, decode_envelope, encode_record, format_temporals,
    is_object, parse_record,
    parse_stream_envelope, parsed_once, record_struct, stream_envelope,
)

__all__ = [
    "age_group", "blank_to_null", "coordinate_pair", "full_name", "is_whole_number",
    "parse_count", "parse_timestamp", "placeholder_to_null", "strip_text", "to_double",
    "to_int", "to_long", "utc_year", "wire_time", "batch_envelope", "batch_envelope_records",
    "decode_envelope", "encode_record", "format_temporals", "is_object", "parse_record", "parse_stream_envelope", "parsed_once",
    "record_struct", "stream_envelope",
]
