-- Text and PDF files directly in the guidance folder, with sizes; text files decoded.
WITH named AS (
    SELECT path, length, content, regexp_extract(path, '[^/]*$') AS file_name FROM guidance_files
),
listed AS (
    SELECT *, regexp_extract(file_name, '\.[^.]*$') AS extension FROM named
    WHERE (file_name LIKE '%.txt' OR file_name LIKE '%.pdf')
      AND regexp_matches(path, '/guidance/[^/]*$')
)
SELECT file_name, regexp_replace(file_name, '\.[^.]*$', '') AS stem, extension,
       length AS size_bytes, length / 1048576 AS size_mb,
       CASE WHEN extension = '.txt' THEN replace(replace(decode(content), chr(13) || chr(10), chr(10)), chr(13), chr(10)) END AS text
FROM listed
