-- Each codebook with its CDATA sections rewritten as escaped text, so that patterns can find its elements.
SELECT file_name[:-5] AS extract_name,
       array_to_string(list_transform(
           regexp_split_to_array(decode(file_bytes), '<!\[CDATA\[|\]\]>'),
           lambda part, place: if(place % 2 = 0, part.replace('&', '&amp;').replace('<', '&lt;'), part)), '') AS xml
FROM census_file
WHERE file_name LIKE '%.xml'
