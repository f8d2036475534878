-- The layout and description of every variable.
-- uses: variable_elements
SELECT extract_name, variable,
       regexp_extract(own_part, 'StartPos="(\d+)"', 1)::INTEGER AS start_pos,
       regexp_extract(own_part, 'width="(\d+)"', 1)::INTEGER AS width,
       coalesce(try_cast(regexp_extract(own_part, 'dcml="(\d+)"', 1) AS INTEGER), 0) AS decimals,
       regexp_extract(own_part, '<varFormat[^>]* type="([^"]*)"', 1) AS var_type,
       regexp_extract(own_part, '(?s)<labl>\s*(.*?)\s*</labl>', 1)
           .replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&') AS label,
       coalesce(nullif(regexp_extract(own_part, '(?s)<txt>\s*(.*?)\s*</txt>', 1)
                           .replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&'), ''),
                'description metadata not available') AS description
FROM variable_elements
