-- Reference result in DuckDB SQL over the tables registered as views.
WITH lines AS (
    SELECT file_name, line_no, landed_at, regexp_replace(line, '\r$', '') AS text, ends_with(line, chr(13)) AS cr
    FROM csv_lines
),
files AS (
    SELECT file_name, min(landed_at) AS landed_at,
           max(CASE WHEN line_no = 1 THEN text END) AS header,
           count(*) FILTER (WHERE line_no > 1) AS data_lines,
           bool_or(cr) AS crlf,
           string_agg(CAST(line_no AS VARCHAR) || chr(31) || text, chr(30) ORDER BY line_no) AS body
    FROM lines GROUP BY file_name
),
cols AS (SELECT file_name, CAST(len(string_split(header, ',')) AS INTEGER) AS columns FROM files),
valid AS (
    SELECT l.file_name, count(*) FILTER (WHERE l.line_no > 1 AND len(string_split(l.text, ',')) = c.columns) AS valid_lines
    FROM lines l JOIN cols c USING (file_name) GROUP BY l.file_name
)
SELECT f.file_name, f.landed_at, f.header, c.columns, f.data_lines, v.valid_lines,
       f.data_lines - v.valid_lines AS quarantined_lines, f.crlf,
       (SELECT min(o.file_name) FROM files o WHERE o.file_name <> f.file_name AND o.body = f.body) AS same_as
FROM files f JOIN cols c USING (file_name) JOIN valid v USING (file_name)
