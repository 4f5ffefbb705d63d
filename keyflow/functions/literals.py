"""Embed small Python collections as literals in a query plan."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def collection_literal(value: Any, data_type: str) -> Column:
    """Convert a list or dict to a single literal; ``F.lit`` would build and analyze one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
