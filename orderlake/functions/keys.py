"""Row keys of the keyed store."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key(record_id: Column | str) -> Column:
    """The store's row key: the record ID reversed character by character.

    ``1200`` is stored as ``0021``; leading zeros stay, as the key is text.
    Sequential IDs end in varying digits, so reversed keys spread evenly.
    """
    record_id = F.col(record_id) if isinstance(record_id, str) else record_id
    return F.reverse(record_id)
