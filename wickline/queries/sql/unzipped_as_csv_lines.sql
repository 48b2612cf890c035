-- The fetch rides along inside the line number, so that the lines can be typed like any others.
SELECT * REPLACE ([fetch_id, line_no] AS line_no) FROM unzipped
