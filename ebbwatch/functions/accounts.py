"""Account keys and customer attributes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, substring

from ebbwatch.functions.recode import UNKNOWN, map_values

MASTER_ACCOUNT_LENGTH = 6

# Codes for the customer categories the model distinguishes, and the fallback code for the rest.
CATEGORY_CODES = {"KDS": 1, "SSG": 0}
OTHER_CATEGORY = 9

# Default values for null customer attributes.
ATTRIBUTE_DEFAULTS = {
    "age": 0,
    "gender": UNKNOWN,
    "branch_code": UNKNOWN,
    "channel": UNKNOWN,
}


def master_account(code: Column | str, length: int = MASTER_ACCOUNT_LENGTH) -> Column:
    """Extract the master account prefix of a sub-account code. Shorter codes are unchanged."""
    return substring(code, 1, length)


def attribute_or_default(attribute: str) -> Column:
    """Return a customer attribute with nulls replaced by its default."""
    return coalesce(attribute, lit(ATTRIBUTE_DEFAULTS[attribute]))


def category_code(category: str, codes: Mapping[str, int] = CATEGORY_CODES) -> Column:
    """Encode a customer category as an integer; unmapped or null values get ``OTHER_CATEGORY``."""
    return map_values(category, codes, OTHER_CATEGORY)
