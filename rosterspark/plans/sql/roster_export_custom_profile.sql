SELECT * FROM ${output_records with custom_output_fields as output_fields}
