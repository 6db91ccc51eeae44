"""Reference SQL (DuckDB dialect) for the line audit and re-delivery jobs."""

from __future__ import annotations

FIRST = ("SELECT * FROM flow_csv_lines l WHERE arrived_at = "
         "(SELECT min(arrived_at) FROM flow_csv_lines m WHERE m.file_name = l.file_name)")

INGEST_FLOW_CSV_SQL = f"""
SELECT line_id, file_name, line_no, CAST(length(line) - length(replace(line, ',', '')) + 1 AS INT) AS n_fields,
       CASE WHEN regexp_full_match(line, '\\s*') THEN 'blank'
            WHEN split_part(line, ',', 2) = 'Flow ID' AND string_split(line, ',')[-1] = 'Label' THEN 'header'
            WHEN length(line) - length(replace(line, ',', '')) + 1 <> 85 THEN 'field_count'
            ELSE 'accepted' END AS status
FROM ({FIRST})
"""

REDELIVERED_FILES_SQL = """
WITH d AS (SELECT file_name, arrived_at, count(*) AS n_lines FROM flow_csv_lines GROUP BY ALL),
f AS (SELECT file_name, count(*) AS n_deliveries, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
             arg_min(n_lines, arrived_at) AS n_lines_first FROM d GROUP BY file_name HAVING count(*) >= 2),
c AS (SELECT l.file_name, l.arrived_at, list_sort(list((l.line_no, l.line))) AS content
      FROM flow_csv_lines l JOIN f USING (file_name) GROUP BY ALL),
v AS (SELECT c.file_name, bool_and(c.content = c0.content) AS same_content
      FROM c JOIN f USING (file_name) JOIN c c0 ON c0.file_name = c.file_name AND c0.arrived_at = f.first_arrival
      GROUP BY c.file_name)
SELECT f.file_name, f.n_deliveries, f.first_arrival, f.last_arrival, CAST(f.n_lines_first AS BIGINT) AS n_lines_first,
       v.same_content FROM f JOIN v USING (file_name)
"""
