FROM ${output_records with merged_extract as schedule_extract, edited_extract as demographic_extract}
