WITH headers (entity, names) AS (VALUES
    ('Students', ['User ID', 'Student Number', 'First Name', 'Last Name', 'Date of Birth', 'Grade', 'EnrollStatus',
        'SchoolCode', 'Homeroom', 'PreRegSchoolCode', 'Preferred First Name', 'Preferred Last Name', 'Community Hours',
        'Literacy Test Completed', 'Email Address']),
    ('Staff', ['User ID', 'First Name', 'Last Name', 'Email', 'Role', 'School ID']),
    ('Family', ['First Name', 'Last Name', 'Email', 'Student User ID']),
    ('Classes', ['Class ID', 'Name', 'Grade', 'School ID', 'Start Date', 'End Date']),
    ('Enrollments', ['Class ID', 'User ID', 'Role', 'School ID'])
), cells AS (
    SELECT entity, unnest(names) AS field_name, nullif(unnest(fields), '') AS text
    FROM $output_fields JOIN headers USING (entity)
), transformed AS (
    SELECT *,
        entity || '.' || field_name IN ('Students.PreRegSchoolCode', 'Staff.School ID') AS is_number,
        CASE
            WHEN is_number THEN NOT regexp_full_match(trim(text, $SPACE), '[0-9]+')
            WHEN field_name = 'Email' THEN NOT contains(text, '@')
        END AS raises,
        CASE
            WHEN is_number AND text IS NOT NULL THEN greatest(length(ltrim(trim(text, $SPACE), '0')), 1)
            -- A dotted capital I becomes two code points in lower case.
            WHEN field_name = 'Email' THEN length(replace(text, 'İ', 'i.'))
            ELSE length(text)
        END AS size
    FROM cells
)
SELECT entity, field_name, coalesce(bool_or(raises), false) AS failed, if(failed, 0, count(text)) AS filled_rows,
    if(failed, 0, coalesce(max(size), 0))::INT AS max_length
FROM transformed
GROUP BY entity, field_name
