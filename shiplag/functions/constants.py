"""Array and map literals built from Python lists and dictionaries."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant(value: Sequence | Mapping, data_type: str) -> Column:
    """Build an array or map literal from one JSON string instead of one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
