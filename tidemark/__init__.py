"""Change-data-capture and temporal analytics on Spark.

tidemark turns a keyed log of create / update / delete events -- duplicated,
partial, late or redelivered -- into a clean staged log, a current-state table
(slowly changing dimension type 1) and a full history table (type 2), keeps
them up to date batch by batch or as a stream, and answers point-in-time
questions over them.  Everything is plain DataFrame work that Catalyst plans.
"""

from tidemark.spec import EMPLOYEE_SPEC, ChangeLogSpec

__all__ = ["ChangeLogSpec", "EMPLOYEE_SPEC"]
