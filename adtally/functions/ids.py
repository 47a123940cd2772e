"""Column expressions for parsing and validating line item, flight, placement and import ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtally.schemas import FLIGHT, ID, ID_TYPE, ID_TYPES, IMPORT, LINE_ITEM

# A line item code is a prefix of this length, such as "LI-", followed by the flight id.
PREFIX_LENGTH = 3


def extract_flight_id(li_code: str = "li_code") -> Column:
    """Extract the flight id from a line item code by stripping the fixed-length prefix, regardless of its value."""
    return F.substr(F.col(li_code), F.lit(PREFIX_LENGTH + 1))


def parse_placement_id(vendor_id: str = "vendor_id") -> Column:
    """Cast a vendor id to a placement id, or null if the cast does not round-trip ('007' does not match 7).

    Casting the mappings rather than the facts lets the large table use a numeric join key.
    """
    placement_id = F.col(vendor_id).try_cast("bigint")
    return F.when(placement_id.cast("string") == F.col(vendor_id), placement_id)


def request_error(id_type: Column, value: Column) -> Column:
    """Return the validation error code for a request's type and id, or null if they are valid."""
    return (
        F.when(id_type.isNull() | value.isNull(), "bad_field")
        .when(~id_type.isin(*ID_TYPES), "unknown_type")
        .when((id_type == IMPORT) & ~value.rlike(r"\A[0-9]{1,18}\z"), "bad_import_id")
    )


def requested_import_id() -> Column:
    """Return the numeric id of an import request ('007' becomes 7), or null for other request types."""
    return F.when(F.col(ID_TYPE) == IMPORT, F.col(ID).try_cast("bigint"))


def requested_flight_id() -> Column:
    """Return the flight id whose rows a line item or flight request may tombstone, or null for other request types."""
    return F.when(F.col(ID_TYPE) == LINE_ITEM, extract_flight_id(ID)).when(
        F.col(ID_TYPE) == FLIGHT, F.col(ID)
    )


def canonical_scope_id() -> Column:
    """Normalize a request's id so that equivalent scopes compare equal."""
    return F.coalesce(requested_import_id().cast("string"), F.col(ID))
