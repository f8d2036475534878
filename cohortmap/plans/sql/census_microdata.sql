-- One typed row per census line.
-- uses: census_fields
SELECT line_id, extract_name,
       max(number) FILTER (variable = 'YEAR') AS year,
       max(number) FILTER (variable = 'HOUSEHOLD') AS household,
       max(number) FILTER (variable = 'MEMBER') AS member,
       max(number) FILTER (variable = 'ENUTS2_2013') AS enuts2_2013,
       max(field) FILTER (variable = 'LOCALITY') AS locality,
       max(number) FILTER (variable = 'ROOMS') AS rooms,
       max(number / 10 ** decimals) FILTER (variable = 'WEIGHT') AS weight,
       max(number) FILTER (variable = 'AGE') AS age,
       max(number) FILTER (variable = 'SEX') AS sex,
       max(number) FILTER (variable = 'EDUCPL') AS educpl,
       max(number) FILTER (variable = 'WORK') AS work,
       max(number) FILTER (variable = 'INCOME') AS income
FROM census_line
LEFT JOIN census_fields USING (line_id, extract_name)
GROUP BY ALL
