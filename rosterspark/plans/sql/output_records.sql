-- The CSV text of every record of the five outputs.
SELECT
    entity,
    array_to_string(
        [
            if(regexp_matches(field, '[,"\r\n]'), '"' || replace(field, '"', '""') || '"', coalesce(field, ''))
            FOR field IN fields
        ],
        ','
    ) AS record
FROM $output_fields
