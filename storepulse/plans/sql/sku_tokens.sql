SELECT id, sku_name,
       regexp_extract_all(regexp_replace(lower(coalesce(sku_name, '')), '(\p{Han})', ' \1 ', 'g'), '\p{Han}|[\p{L}\p{N}]+') AS tokens
FROM order_line_records
