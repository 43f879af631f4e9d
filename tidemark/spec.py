"""Column roles of a change log.

Every operator takes a :class:`ChangeLogSpec` instead of hard-coded column
names, so the same code serves any keyed change log: composite keys and any
number of attribute columns are allowed.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import types as T


@dataclass(frozen=True)
class ChangeLogSpec:
    """Names the key, clock, operation and attribute columns of a change log.

    ``event_ts`` is business time: it orders an entity's timeline.
    ``ingestion_ts`` is load time: it decides what is new and which of several
    deliveries of one event wins.  ``attributes`` are the payload columns; a
    NULL attribute means "unchanged" and is filled from earlier events.  Their
    order is also the tie-break order among deliveries with the same stamp.
    """

    keys: tuple[str, ...] = ("employee_id",)
    event_ts: str = "event_ts"
    op: str = "op"
    ingestion_ts: str = "ingestion_ts"
    attributes: tuple[str, ...] = ("full_name", "department", "salary")
    delete_op: str = "delete"
    accepted_ops: tuple[str, ...] = ("create", "update", "delete")

    @property
    def identity(self) -> list[str]:
        """Columns that identify one event: the key plus event time."""
        return [*self.keys, self.event_ts]

    @property
    def staged_columns(self) -> list[str]:
        return [*self.keys, *self.attributes, self.op, self.event_ts, self.ingestion_ts]

    def with_attributes(self, attributes) -> "ChangeLogSpec":
        return replace(self, attributes=tuple(attributes))


# The employee change log of the HR source system.
EMPLOYEE_SPEC = ChangeLogSpec()

# Marker and interval columns of the two marts.
EFFECTIVE_AS_OF = "effective_as_of"
IS_ACTIVE = "is_active"
VALID_FROM = "valid_from"
VALID_TO = "valid_to"
LAST_INGESTION_TS = "last_ingestion_ts"

# The raw employee log as its loads deliver it: every column nullable, ingestion
# stamps zoned (an instant), event times zoneless and meaning UTC.
RAW_EMPLOYEE_SCHEMA = T.StructType(
    [
        T.StructField("employee_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("salary", T.DecimalType(10, 2)),
        T.StructField("op", T.StringType()),
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("ingestion_ts", T.TimestampType()),
    ]
)
