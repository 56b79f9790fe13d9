"""Shared pieces of the SQL statements that restate jobs for testing (DuckDB dialect).

Each job module keeps its statements as ``<JOB>_SQL`` constants beside the
job; they run over the input tables registered as views under their names.
"""

from darkq.functions.names import CLASSIFY_SQL, NORMALIZED_QNAME_SQL

# Distinct events (copies of a redelivered event are identical rows) with the
# normalised name, its label, and UTC day and hour of capture.
EVENTS_CTE = f"""e AS (
  SELECT *, {NORMALIZED_QNAME_SQL} AS name,
         CAST(make_timestamp((epoch_us(ts) // 86400000000) * 86400000000) AS DATE) AS day,
         make_timestamp((epoch_us(ts) // 3600000000) * 3600000000) AS hour
  FROM (SELECT DISTINCT * FROM dns_events)
), c AS (SELECT *, {CLASSIFY_SQL.format(name='name')} AS classification FROM e)"""
