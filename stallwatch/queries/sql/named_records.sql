-- The data records of every file, with the fields assigned by header name.
SELECT file_id, record_no,
       nullif(fields[list_position(names, 'date')], '') AS date,
       nullif(fields[list_position(names, 'admin1')], '') AS admin1,
       nullif(fields[list_position(names, 'admin2')], '') AS admin2,
       nullif(fields[list_position(names, 'market')], '') AS market,
       nullif(fields[list_position(names, 'market_id')], '') AS market_id,
       nullif(fields[list_position(names, 'latitude')], '') AS latitude,
       nullif(fields[list_position(names, 'longitude')], '') AS longitude,
       nullif(fields[list_position(names, 'category')], '') AS category,
       nullif(fields[list_position(names, 'commodity')], '') AS commodity,
       nullif(fields[list_position(names, 'commodity_id')], '') AS commodity_id,
       nullif(fields[list_position(names, 'unit')], '') AS unit,
       nullif(fields[list_position(names, 'priceflag')], '') AS priceflag,
       nullif(fields[list_position(names, 'pricetype')], '') AS pricetype,
       nullif(fields[list_position(names, 'currency')], '') AS currency,
       nullif(fields[list_position(names, 'price')], '') AS price,
       nullif(fields[list_position(names, 'usdprice')], '') AS usdprice,
       status, names, len(fields) > len(names) AS overlong
FROM file_records JOIN file_headers USING (file_id)
WHERE record_no > 0
