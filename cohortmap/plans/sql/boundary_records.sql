-- The attributes and sizes of the shapefile records that are not deleted.
-- Bytes are addressed from 1. The .shx index gives each shape's place, in 16-bit words.
WITH file_sets AS (
    SELECT file_name[:-5] AS file_stem,
           max(file_bytes) FILTER (file_name LIKE '%.shp') AS shp,
           max(file_bytes) FILTER (file_name LIKE '%.shx') AS shx,
           max(file_bytes) FILTER (file_name LIKE '%.dbf') AS dbf
    FROM census_file
    GROUP BY ALL
    HAVING shp IS NOT NULL
),
headers AS (
    SELECT *, ('0x' || hex(dbf[10:10] || dbf[9:9]))::INTEGER AS header_bytes,
           ('0x' || hex(dbf[12:12] || dbf[11:11]))::INTEGER AS record_bytes
    FROM file_sets
),
fields AS (
    SELECT file_stem, rtrim(decode(descriptor[1:11]), chr(0)) AS field,
           ('0x' || hex(descriptor[17:17]))::INTEGER AS width,
           (1 + sum(width) OVER (PARTITION BY file_stem ORDER BY place))::INTEGER AS last_byte
    FROM (
        SELECT file_stem, place, dbf[32 * place + 1:32 * place + 32] AS descriptor
        FROM (SELECT *, unnest(range(1, header_bytes // 32)) AS place FROM headers)
    )
),
records AS (
    SELECT file_stem, (place + 1)::INTEGER AS record_no,
           dbf[header_bytes + place * record_bytes + 1:header_bytes + (place + 1) * record_bytes] AS attributes,
           2 * ('0x' || hex(shx[101 + 8 * place:104 + 8 * place]))::INTEGER AS shape_at,
           shp[shape_at + 9:shape_at + 52] AS shape
    FROM (SELECT *, unnest(range((octet_length(shx) - 100) // 8)) AS place FROM headers)
),
texts AS (
    SELECT file_stem, record_no, shape, field,
           nullif(trim(decode(attributes[last_byte - width + 1:last_byte]), ' '), '') AS content
    FROM records
    JOIN fields USING (file_stem)
    WHERE attributes[1:1] != '*'::BLOB
)
SELECT file_stem, record_no,
       max(content) FILTER (field = 'CNTRY_NAME') AS country,
       max(content) FILTER (field = 'ENUTS2') AS region_key,
       max(content) FILTER (field = 'REGION_NM') AS region_name,
       CASE WHEN hex(shape[1:1]) = '05'
           THEN ('0x' || hex(shape[40:40] || shape[39:39] || shape[38:38] || shape[37:37]))::INTEGER
       END AS ring_count,
       CASE WHEN hex(shape[1:1]) = '05'
           THEN ('0x' || hex(shape[44:44] || shape[43:43] || shape[42:42] || shape[41:41]))::INTEGER
       END AS point_count
FROM texts
GROUP BY file_stem, record_no, shape
