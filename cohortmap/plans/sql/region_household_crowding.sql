-- Households, and those with more members than rooms, by extract and region.
-- uses: census_microdata
WITH households AS (
    SELECT extract_name, household, count(DISTINCT member) AS members, min(enuts2_2013) AS region,
           min(rooms) FILTER (rooms BETWEEN 1 AND 98) AS room_count
    FROM census_microdata
    WHERE household IS NOT NULL AND member IS NOT NULL
    GROUP BY ALL
)
SELECT extract_name, region, count(*) AS household_count, count(*) FILTER (members > room_count) AS crowded_count,
       crowded_count / household_count AS crowded_share
FROM households
WHERE region IS NOT NULL AND room_count IS NOT NULL
GROUP BY extract_name, region
