SELECT table_name, texts, array_to_string(names, ',') AS header_line, array_to_string(
    [if(regexp_matches(t, '[,"\r\n]'), '"' || replace(t, '"', '""') || '"', coalesce(t, '')) FOR t IN texts], ','
) AS csv_record
FROM ${warehouse_texts}
